"""A gated recurrent next-word model in numpy, with class-factored outputs.

Words are numbered by frequency.  The output distribution is the product of a
softmax over classes of neighbouring numbers and one over the words of a class.
There are about as many classes as words in each, so a prediction costs two sums
of about the vocabulary's square root in place of one over all of it.  The
last class has no words of its own: it stands for every word outside the
vocabulary.  Biases start at the words' frequencies, so an untrained model
predicts like word counts.
"""

from __future__ import annotations

import math

import numpy as np

WINDOW = 20  # steps that gradients flow back
LANE_WORDS = 1000  # words that one lane reads in turn: 50 windows, so a stream of any length gives as many updates
SHORT_RUN = 8


def new_model(frequencies: np.ndarray, rest: float, inputs: int, hidden: int = 32) -> dict[str, np.ndarray]:
    """A model for words with these frequencies; ``rest`` is that of all others together."""
    rng = np.random.Generator(np.random.PCG64(11))
    size = math.ceil(len(frequencies) ** 0.5)
    classes = -(-len(frequencies) // size)
    table = np.full(classes * size, 1e-9)
    table[:len(frequencies)] = frequencies
    table = table.reshape(classes, size)
    normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return {
        "input": normal(inputs, 3 * hidden), "state": normal(hidden, 3 * hidden),
        "gate": np.zeros(3 * hidden, np.float32),
        "class": np.zeros((hidden, classes + 1), np.float32),
        "class_bias": np.log(np.append(table.sum(axis=1), max(rest, 1e-9))).astype(np.float32),
        "word": np.zeros((classes, hidden, size), np.float32),
        "word_bias": np.log(np.maximum(table, 1e-12)).astype(np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(m: dict, h: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The next state of every lane after reading inputs ``x``, and what the gradient needs."""
    n = h.shape[1]
    own, past = m["input"][x], h @ m["state"] + m["gate"]
    gates = _sigmoid(own[:, :2 * n] + past[:, :2 * n])
    reset, keep = gates[:, :n], gates[:, n:]
    new = np.tanh(own[:, 2 * n:] + reset * past[:, 2 * n:])
    return new + keep * (h - new), (h, x, reset, keep, new, past[:, 2 * n:])


def _log_total(x: np.ndarray) -> np.ndarray:
    """Logarithm of every row's sum of exponentials, as a column."""
    top = x.max()
    total = np.exp(x - top) @ np.ones(x.shape[1], x.dtype)
    if total.min() < 1e-30:  # some row lies far below the others
        top = x.max(axis=1)
        total = np.exp(x - top[:, None]).sum(axis=1)
    return (top + np.log(total))[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    return np.exp(x - _log_total(x))


def _sums(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of the rows from each edge up to the next: short runs side by side, long ones each by itself."""
    sizes, out = np.diff(np.append(edges, len(rows))), rows[edges]
    for k in range(1, SHORT_RUN):
        more = np.flatnonzero((sizes > k) & (sizes <= SHORT_RUN))
        out[more] += rows[edges[more] + k]
    ones = np.ones(sizes.max(initial=0), rows.dtype)
    for i in np.flatnonzero(sizes > SHORT_RUN).tolist():
        out[i] = ones[:sizes[i]] @ rows[edges[i]:edges[i] + sizes[i]]
    return out


def _by_class(y: np.ndarray, classes: int, size: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that sorts the words ``y`` by class, and each class's part of it; words outside the vocabulary have none."""
    own = np.minimum(y // size, classes).astype(np.int16 if classes < 2 ** 15 else np.int64)
    order = np.argsort(own, kind="stable")
    edges = np.searchsorted(own[order], np.arange(classes + 1)).tolist()
    return order[:edges[-1]], [(c, slice(edges[c], edges[c + 1])) for c in range(classes) if edges[c] < edges[c + 1]]


def log_chance(m: dict, h: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Natural log probability of word ``y`` after each state; large numbers mean any word outside."""
    classes, _, size = m["word"].shape
    rows = np.arange(len(y))
    scores = h @ m["class"] + m["class_bias"]
    out = (scores[rows, np.minimum(y // size, classes)] - _log_total(scores)[:, 0]).astype(float)
    order, parts = _by_class(y, classes, size)
    h, place, within = h[order], y[order] % size, np.zeros(len(order))
    for c, at in parts:
        scores = h[at] @ m["word"][c] + m["word_bias"][c]
        within[at] = scores[np.arange(len(scores)), place[at]] - _log_total(scores)[:, 0]
    out[order] += within
    return out


def train(m: dict, x: np.ndarray, y: np.ndarray, starts: np.ndarray, lanes: int | None = None, rate: float = 0.08,
          seen: dict | None = None, per: int | None = None) -> dict:
    """One pass over a word stream by truncated backpropagation with adaptive steps.

    ``starts`` marks where documents begin.  The stream is read in parallel
    lanes of ``LANE_WORDS``, or in as many as ``lanes`` says; states are carried from window to window and cleared at starts.
    What lanes of equal length leave over is read last, in one lane, and weighs
    no more than in its own.  ``seen`` keeps the step sizes when the stream comes
    in several calls; slopes are divided by ``per``, the number of lanes by default.
    """
    m = {k: v.copy() for k, v in m.items()}
    seen = {} if seen is None else seen
    for k, v in m.items():
        # Weights that every word uses start with smaller steps, or the first ones overshoot.
        seen.setdefault(k, np.full(v.shape, 0.1 if k in ("state", "gate") else 1e-3, np.float32))
    lanes = lanes or max(1, round(len(x) / LANE_WORDS))
    per = per or lanes
    length = len(x) // lanes
    left = [a[lanes * length:] for a in (x, y, starts)]
    x, y, starts = (a[:lanes * length].reshape(lanes, length).T for a in (x, y, starts))
    classes, n, words = m["word"].shape
    h = np.zeros((lanes, n), np.float32)
    by_input, by_state = np.empty((2, WINDOW, lanes, 3 * n), np.float32)  # slopes of the gates

    def move(name: str, slope: np.ndarray, at=slice(None)) -> None:
        seen[name][at] += slope * slope
        m[name][at] -= rate * slope / np.sqrt(seen[name][at])

    for begin in range(0, length, WINDOW):
        states, held = [], []
        for t in range(begin, min(begin + WINDOW, length)):
            h = h * ~starts[t][:, None]
            h, kept = step(m, h, x[t])
            states.append(h)
            held.append(kept)
        steps, read = len(states), len(states) * lanes
        flat, target = np.concatenate(states), y[begin:begin + steps].ravel()
        miss = _softmax(flat @ m["class"] + m["class_bias"])
        miss[np.arange(read), np.minimum(target // words, classes)] -= 1
        miss /= per
        back = miss @ m["class"].T
        move("class", flat.T @ miss)
        move("class_bias", miss.sum(axis=0))
        order, parts = _by_class(target, classes, words)
        own, place = flat[order], target[order] % words
        slopes = np.empty_like(own)
        for c, at in parts:
            miss = _softmax(own[at] @ m["word"][c] + m["word_bias"][c])
            miss[np.arange(len(miss)), place[at]] -= 1
            miss /= per
            slopes[at] = miss @ m["word"][c].T
            move("word", own[at].T @ miss, c)
            move("word_bias", miss.sum(axis=0), c)
        back[order] += slopes
        back = back.reshape(steps, lanes, n)
        later = np.zeros((lanes, n), np.float32)
        for t in range(steps - 1, -1, -1):
            past, _, reset, keep, new, candidate = held[t]
            later = later + back[t]
            fresh = later * (1 - keep) * (1 - new * new)
            own, through = by_input[t], by_state[t]
            own[:, :n] = fresh * candidate * reset * (1 - reset)
            own[:, n:2 * n] = later * (past - new) * keep * (1 - keep)
            through[:, :2 * n] = own[:, :2 * n]
            own[:, 2 * n:] = fresh
            through[:, 2 * n:] = fresh * reset
            later = (later * keep + through @ m["state"].T) * ~starts[begin + t][:, None]
        own, through = (a[:steps].reshape(read, 3 * n) for a in (by_input, by_state))
        move("state", np.clip(np.concatenate([k[0] for k in held]).T @ through, -5, 5))
        move("gate", np.clip(np.ones(read, np.float32) @ through, -5, 5))
        inputs = x[begin:begin + steps].ravel()
        order = np.argsort(inputs, kind="stable")
        inputs = inputs[order]
        edges = np.flatnonzero(np.append(True, inputs[1:] != inputs[:-1]))
        move("input", np.clip(_sums(own[order], edges), -5, 5), inputs[edges])
    return train(m, *left, lanes=1, rate=rate, seen=seen, per=per) if len(left[0]) else m


def score(m: dict, texts: list[tuple[np.ndarray, np.ndarray]], first: int, at_once: int = 32_768) -> np.ndarray:
    """Natural log probability of each whole text, given its words as inputs and as outputs.

    Every text starts from input ``first``.  All texts are read side by side,
    the longest first; states are carried on, so a text of any length is
    scored in one piece.
    """
    sizes = np.array([len(y) for _, y in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    sizes, total = sizes[order], np.zeros(len(texts))
    flat_x = np.concatenate([np.append(first, texts[i][0][:-1]) if len(texts[i][0]) else texts[i][0] for i in order]
                            or [np.zeros(0, np.int64)])
    flat_y = np.concatenate([texts[i][1] for i in order] or [np.zeros(0, np.int64)])
    begins = np.cumsum(sizes) - sizes
    h = np.zeros((len(texts), m["state"].shape[0]), np.float32)
    states, owners, targets, held = [], [], [], 0
    active = len(texts)
    for t in range(int(sizes.max(initial=0))):
        while sizes[active - 1] <= t:
            active -= 1
        at = begins[:active] + t
        h = step(m, h[:active], flat_x[at])[0]
        states.append(h)
        owners.append(np.arange(active))
        targets.append(flat_y[at])
        held += active
        if held >= at_once or t == sizes[0] - 1:
            total += np.bincount(np.concatenate(owners),
                                 log_chance(m, np.concatenate(states), np.concatenate(targets)), len(texts))
            states, owners, targets, held = [], [], [], 0
    out = np.zeros(len(texts))
    out[order] = total
    return out
