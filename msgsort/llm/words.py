"""Word shingles of one text."""

from __future__ import annotations

from itertools import accumulate


def shingles(words: list, size: int) -> list:
    """Runs of ``size`` words joined by spaces, repeats included; all words when there are fewer."""
    if not words:
        return []
    space = b" " if isinstance(words[0], bytes) else " "
    joined = space.join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    return [joined[s:e - 1] for s, e in zip([0, *ends], ends[size - 1:])] or [joined]
