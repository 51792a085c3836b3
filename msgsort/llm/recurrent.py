"""Language-model scores of whole documents.

Word counts cover every training document.  The most frequent words form the
vocabulary of a gated recurrent network (``gru``), which reads every training document
once, in several tasks at a time, and is averaged after each round.
Words outside its vocabulary are predicted as one class by the network
and by their counts within it, so every text gets a true probability.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsort.llm import gru
from msgsort.session import work_dir

# Counts of at most so many words travel with each task; those of rarer words are joined.
FREQUENT = 100_000
# The network's vocabulary grows with the cube root of the training words: 5,600 for 100 million, 26,000 for 10 billion.
VOCABULARY_GROWTH = 12
ENDINGS = 1024  # inputs for words outside the vocabulary, by their last letters
ROUNDS = 2  # each reads its share of the documents
INPUT_WORDS = 100  # words that a task reads for each input of its network, so that models are small against texts
HELD_WORDS = 500_000  # at most held by a task at a time
PART = 4096  # numbers of a model that are averaged in one piece


def is_held_out(id_col: str) -> F.Column:
    """Whether the CRC-32 of the id as text leaves 1 when divided by 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 1, F.lit(False))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hashed) and ``n`` over the binary column ``text``; A-Z are lower-cased."""
    def run(batches):
        counts = Counter()

        def out():
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh64_intdigest(w) - 2 ** 63 for w in counts], pa.int64()),
                 pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update((text or b"").lower().split())
                if len(counts) > 500_000:
                    yield from out()
        yield from out()

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The most frequent of ``word, n``, at most ``most``.

    Words go in by steps of about one per cent in ``n``, whole steps only, so a
    short histogram decides and no task sends more than its share.
    """
    step = F.floor(F.log2("n") * 64)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect()
    total = accumulate(r["words"] for r in sizes)
    lowest = min((r["step"] for r, n in zip(sizes, total) if n <= most), default=2 ** 31)
    return counts.where(step >= lowest).orderBy(F.desc("n"), "word")


class Words(dict):
    """Numbers of the frequent words; 0 is the end of a text, the next ones the network's vocabulary.

    As a dictionary it maps a word's bytes to its number and network input in
    one integer.  Words without a number are looked up by their ending each
    time, and their hashes gather in ``missing``.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, ends: int, vocabulary: int):
        self.number = {h: i + 1 for i, h in enumerate(hashes.tolist())}
        self.counts = np.append(ends, counts)
        self.size = min(vocabulary, len(hashes)) + 1
        self.inputs = self.size + ENDINGS
        self.missing: list[int] = []

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word) - 2 ** 63
        ending = self.size + xxhash.xxh32_intdigest(word[-3:]) % ENDINGS
        if (i := self.number.get(h)) is None:
            self.missing.append(h)
            return len(self.counts) * self.inputs + ending
        self[word] = code = i * self.inputs + (i if i < self.size else ending)
        return code

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Inputs and numbers of a text's words and its end, and the hashes of words without a number."""
        self.missing = []
        numbers, inputs = np.divmod(np.array([*map(self.__getitem__, text.lower().split()), 0], np.int64), self.inputs)
        return inputs, numbers, self.missing


def _average(models: DataFrame, like: dict) -> dict:
    """Mean of the trainers' models, weighted by the words that each has read; made part by part in tasks."""
    def run(table):
        weights = table["words"].to_numpy().astype(float)
        parts = np.stack([np.frombuffer(p, np.float32) for p in table["part"].to_pylist()])
        mean = (weights @ parts / weights.sum()).astype(np.float32)
        return pa.table({"at": table["at"][:1], "part": pa.array([mean.tobytes()])})

    rows = {r["at"]: r["part"] for r in models.groupBy("at").applyInArrow(run, "at long, part binary").toLocalIterator()}
    if not rows:
        return like
    flat = np.frombuffer(b"".join(rows[i] for i in sorted(rows)), np.float32)
    out, at = {}, 0
    for k, v in like.items():
        out[k] = flat[at:at + v.size].reshape(v.shape)
        at += v.size
    return out


def _train(texts: DataFrame, shared, model: dict, total: int, rounds: int) -> dict:
    """Rounds of training in parallel tasks; together they read every text once."""
    trainers = max(1, min(round(total / rounds / INPUT_WORDS / len(model["input"])), 10_000))
    spark = texts.sparkSession

    for turn in range(rounds):
        start = spark.sparkContext.broadcast(model)

        def run(batches):
            words, new, seen, done = Words(*shared.value), start.value, {}, 0

            def learn(read):
                y = np.concatenate([y for _, y in read])
                x = np.concatenate([np.append(0, x[:-1]) for x, _ in read])
                starts = np.zeros(len(y), bool)
                starts[np.cumsum([0] + [len(y) for _, y in read[:-1]])] = True
                # What is left over at the end weighs no more than its share of a full load.
                per = HELD_WORDS // gru.LANE_WORDS if done else None
                return gru.train(new, x, np.where(y < words.size, y, 2 ** 31), starts, seen=seen, per=per)

            read, held = [], 0
            for batch in batches:
                for text in batch.column(1):
                    read.append(words.read(text.as_py() or b"")[:2])
                    held += len(read[-1][1])
                    if held >= HELD_WORDS:
                        new, done, read, held = learn(read), done + held, [], 0
            if read:
                new, done = learn(read), done + held
            if not done:
                return
            flat = np.concatenate([v.ravel() for v in new.values()])
            parts = [flat[i:i + PART].tobytes() for i in range(0, len(flat), PART)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array([done] * len(parts)), pa.array(parts)],
                                             ["at", "words", "part"])

        picked = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(rounds)) == turn).select("id", "text")
        model = _average(picked.repartition(trainers).sortWithinPartitions(F.xxhash64("id", F.lit(turn)), "text")
                         .mapInArrow(run, "at long, words long, part binary"), model)
    return model


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Log probability of every whole text, learnt from those that aren't held out.

    Words are separated by ASCII white space, with A-Z lower-cased; each text
    ends in one more token.  Returns ``doc_id, held_out, n_tokens, n_known``
    (tokens that training texts have), ``train_tokens``, ``base_score`` (from
    smoothed counts alone) and ``score`` (the network's), both as log10.

    Null texts are empty.  Repeated rows each get their row; rows without an id
    are training texts.  Without training texts every score is that of one
    unseen word after another.
    """
    work_dir(docs.sparkSession)
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), is_held_out(id_col).alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    training = rows.where("NOT held_out")
    counts = word_counts(training).checkpoint()
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = words + ends, distinct + (ends > 0)
    top = frequent_words(counts).toPandas()
    frequent = (top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64), ends, round(VOCABULARY_GROWTH * total ** (1 / 3)))
    numbered = Words(*frequent)
    mass = total + 0.5 * (distinct + 1)
    own = numbered.counts[:numbered.size] + 0.5
    rest = mass - own.sum()  # of all words outside the network's vocabulary, the unseen one included
    shared = spark.sparkContext.broadcast(frequent)
    model = gru.new_model(own / mass, rest / mass, numbered.inputs)
    if ends:
        model = _train(training, shared, model, total, rounds)
    final = spark.sparkContext.broadcast(model)

    def run(batches):
        words = Words(*shared.value)
        logs = np.append(np.log10(words.counts + 0.5), 0.0)  # words without a number are added later
        for batch in batches:
            read = [words.read(t or b"") for t in batch.column(2).to_pylist()]
            outside = [logs[y[y >= words.size]].sum() for _, y, _ in read]
            chance = gru.score(final.value, [(x, np.where(y < words.size, y, 2 ** 31)) for x, y, _ in read], 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(y) for _, y, _ in read], pa.int64()),
                 pa.array([float(logs[y].sum()) for _, y, _ in read]),
                 pa.array(chance / math.log(10) + outside),
                 pa.array([int((y >= words.size).sum()) for _, y, _ in read], pa.int64()),
                 pa.array([m for _, _, m in read], pa.list_(pa.int64()))],
                ["id", "held_out", "n_tokens", "base", "chance", "n_outside", "missing"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"id {kind}, held_out boolean, n_tokens long, base double, chance double, "
                                  "n_outside long, missing array<long>")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = (scored.select("row", F.explode("missing").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                                F.sum(F.col("n").isNull().cast("long")).alias("unknown")))
    more, unseen_end = F.coalesce("more", F.lit(0.0)), int(ends == 0)
    return scored.join(rare, "row", "left").select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - unseen_end).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * math.log10(mass)).alias("base_score"),
        (F.col("chance") + more - F.col("n_outside") * math.log10(max(rest, 0.5))).alias("score"))
