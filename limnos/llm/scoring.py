"""Text scores under a hashed maximum-entropy language model with a class-factored softmax.

A word is predicted by the words before it: first its class, then a class within that one,
down to the word. Every choice is a softmax over the classes' shares of all words and the
weights of the context's features (the last word, the word before it, and both). Words
seen often are leaves of their own; all others share a leaf by their last two bytes, so
unseen words have a leaf too, and divide it by their counts. Leaves are ordered by those
bytes, so that words of like endings share classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.words import blocks, hash_words, mix, split_words
from limnos.session import materialize

#: A word seen less often shares a leaf, as too little is known of its contexts.
MIN_SEEN = 5
#: The hashed weights follow the number of tokens, between these limits.
MIN_WEIGHTS, MAX_WEIGHTS = 1 << 16, 1 << 23
#: Words whose counts are sent to every task; the counts of all others are joined.
MAX_KNOWN = 1 << 19
_END, _START = mix(np.array([1, 2], np.uint64))
_BATCH = 1 << 9
#: Classes at every choice.
WIDTH = 16
_ONES = np.ones(WIDTH, np.float32)
_PARTS = 64


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, last two bytes and text number of every word and of one end per text."""
    data, starts, ends, text = split_words([t.lower() for t in texts])
    total = len(starts) + len(texts)
    h, tail, number = np.full(total, _END, np.uint64), np.zeros(total, np.int64), np.empty(total, np.int64)
    at = np.arange(len(starts)) + text
    h[at] = hash_words(data, starts, ends)
    tail[at] = data[ends - 1].astype(np.int64) << 8 | np.where(ends - starts > 1, data[ends - 2], 0)
    number[at] = text
    counts = np.bincount(text, minlength=len(texts))
    number[np.cumsum(counts + 1) - 1] = np.arange(len(texts))
    return h, tail, number


def _context(h: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Hashed features of every token's context, one row a feature."""
    back = []
    for k in (1, 2):
        b = np.full(len(h), _START, np.uint64)
        b[k:] = np.where(number[k:] == number[:-k], h[:-k], _START)
        back.append(b)
    return np.stack([mix(back[0]), mix(back[1] + np.uint64(1)), mix(back[0] * np.uint64(3) + back[1])])


@dataclass
class Classes:
    """Leaves in order, in nested classes: up to WIDTH of about equal weight at every choice."""

    first: np.ndarray  # per leaf, where its choices start; one more at the end
    choices: np.ndarray  # the choices on the way to every leaf
    taken: np.ndarray  # which class is taken at each
    shares: np.ndarray  # log share of every class of a choice, one row a choice

    @classmethod
    def over(cls, sizes: np.ndarray) -> Classes:
        total, step = np.concatenate([[0.0], np.cumsum(sizes)]), np.arange(WIDTH + 1)
        low, high, n = np.array([0])[: len(sizes) > 1], np.array([len(sizes)])[: len(sizes) > 1], 0
        leaves, choices, taken, shares = ([np.zeros(0, int)] for _ in range(4))
        shares[0] = np.zeros((0, WIDTH), np.float32)
        while len(low):
            low, high = low[:, None], high[:, None]
            cuts = np.searchsorted(total, total[low] + (total[high] - total[low]) * step / WIDTH)
            cuts = np.maximum.accumulate(np.maximum(cuts - step, low), axis=1) + step  # no class is empty
            cuts = np.minimum(np.minimum(cuts, np.maximum(high - WIDTH + step, low + step)), high)  # unless leaves run out
            weight = np.diff(total[cuts], axis=1)
            shares.append(np.log(np.maximum(weight / weight.sum(1, keepdims=True), 1e-30)).astype(np.float32))
            width = np.diff(cuts, axis=1).ravel()
            below = np.repeat(np.arange(len(width)), width)
            leaves.append(np.concatenate([np.arange(a, b) for a, b in zip(low[:, 0], high[:, 0])]))
            choices.append(n + below // WIDTH)
            taken.append(below % WIDTH)
            n += len(low)
            low, high = cuts[:, :-1].ravel()[width > 1], cuts[:, 1:].ravel()[width > 1]
        leaves = np.concatenate(leaves)
        order = np.argsort(leaves, kind="stable")
        first = np.concatenate([[0], np.cumsum(np.bincount(leaves, minlength=len(sizes)))]).astype(np.int32)
        return cls(first, np.concatenate(choices)[order].astype(np.int32), np.concatenate(taken)[order].astype(np.int8), np.concatenate(shares))

    def paths(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every choice on the way to the leaves: place in `leaves`, choice, class taken."""
        depth = self.first[leaves + 1] - self.first[leaves]
        at = np.repeat(np.arange(len(leaves)), depth)
        step = np.arange(len(at)) + np.repeat(self.first[leaves] - np.cumsum(depth) + depth, depth)
        return at, self.choices[step], self.taken[step]


@dataclass
class Vocabulary:
    """Training counts: the known words, sorted by hash, and the leaves of all words."""

    hashes: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray  # of the known words
    tails: np.ndarray  # leaf of each pair of last bytes
    log_sizes: np.ndarray  # log10 of each leaf's tokens + distinct words + 1
    classes: Classes

    def leaf(self, h: np.ndarray, tail: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return self.tails[tail]
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        return np.where(self.hashes[at] == h, self.leaves[at], self.tails[tail])


def _choose(classes: Classes, weights: np.ndarray, context: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every choice on the way to the leaves: place, class taken, probabilities of all its classes, and the rows of weights used."""
    at, choice, taken = classes.paths(leaves)
    mixed = (context[:, at] ^ mix(choice.astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    rows = (mixed >> np.uint64(65 - len(weights).bit_length())).astype(np.int64)
    odds = classes.shares.take(choice, axis=0)
    for row in rows:
        odds += weights.take(row, axis=0)
    odds = np.exp(np.minimum(odds, 60, out=odds), out=odds)
    odds /= (odds @ _ONES)[:, None]
    return at, taken, odds, rows


def _log_probabilities(classes: Classes, weights: np.ndarray, context: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Natural log probability of each token's leaf."""
    at, taken, p, _ = _choose(classes, weights, context, leaves)
    return np.bincount(at, np.log(np.maximum(p[np.arange(len(p)), taken], 1e-30)), minlength=len(leaves))


def _descend(classes: Classes, weights: np.ndarray, memory: np.ndarray, context: np.ndarray, leaves: np.ndarray, rate: float) -> None:
    """One gradient update on a batch, with steps scaled by the past gradients of each row of weights."""
    _, taken, error, rows = _choose(classes, weights, context, leaves)
    if not len(error):
        return
    error[np.arange(len(error)), taken] -= 1
    size = (error * error) @ _ONES
    for row in rows:  # one that occurs more than once takes its last gradient
        past = memory.take(row) + size
        memory[row] = past
        weights[row] = weights.take(row, axis=0) - error * (rate / np.sqrt(past + 1))[:, None]


def count_words(training: DataFrame) -> DataFrame:
    """(h, tail, n) of every distinct token of the training texts."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h, tail, n = map(np.concatenate, zip(*parts))
        distinct, first, which = np.unique(h, return_index=True, return_inverse=True)
        return distinct, tail[first], np.bincount(which, n).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        emit = lambda h, tail, n: pa.record_batch([pa.array(h.view(np.int64)), pa.array(tail), pa.array(n)], ["h", "tail", "n"])
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in blocks(texts):
                h, tail, _ = _tokens(texts[a:b])
                parts.append(merged([(h, tail, np.ones(len(h)))]))
                size += len(parts[-1][0])
                if size > 4_000_000:
                    parts = [merged(parts)]
                    size = len(parts[0][0])
                    if size > 2_000_000:
                        yield emit(*parts[0])
                        parts, size = [], 0
        if parts:
            yield emit(*merged(parts))

    rows = training.select("text").mapInArrow(count, "h long, tail long, n long")
    return rows.groupBy("h").agg(F.min("tail").alias("tail"), F.sum("n").alias("n"))


def learn_vocabulary(words: DataFrame) -> Vocabulary:
    """The most frequent words, up to MAX_KNOWN, and classes with their sizes."""
    levels = words.groupBy("n").count().orderBy(F.desc("n"))  # distinct counts: few, as most words are rare
    least, known = None, 0
    for n, size in levels.toLocalIterator():
        if (known := known + size) > MAX_KNOWN:
            break
        least = n
    top = (words.where(F.col("n") >= least) if least is not None else words.limit(0)).select("h", "tail", "n").toArrow()
    hashes, ends, counts = top["h"].to_numpy().view(np.uint64), top["tail"].to_numpy(), top["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, ends, counts = hashes[order], ends[order], counts[order]
    single = counts >= MIN_SEEN

    rest = words.where(F.col("n") < max(MIN_SEEN, least)) if least is not None else words
    shared = rest.groupBy("tail").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow()  # 65,536 rows at most
    shared_ends = shared["tail"].to_numpy()
    # The last leaf is for words with an ending that no word sharing a leaf has.
    all_ends = np.concatenate([ends[single], shared_ends, [1 << 16]])
    sizes = np.concatenate([counts[single] + 2, shared["n"].to_numpy() + shared["v"].to_numpy() + 1, [1]]).astype(float)
    order = np.argsort(all_ends, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    tails = np.full(1 << 16, place[-1])
    tails[shared_ends] = place[single.sum() : -1]
    leaves = tails[ends]
    leaves[single] = place[: single.sum()]
    return Vocabulary(hashes, counts, leaves, tails, np.log10(sizes[order]), Classes.over(sizes[order]))


def train(training: DataFrame, vocabulary: Vocabulary, tokens: int, rate: float = 0.3) -> np.ndarray:
    """Weights from one pass of gradient updates in every partition, averaged by the gradients seen."""
    context = training.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    size = min(MAX_WEIGHTS, max(MIN_WEIGHTS, 1 << (4 * tokens).bit_length())) // WIDTH
    step = size // _PARTS

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, memory = np.zeros((size, WIDTH), np.float32), np.zeros(size, np.float32)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in blocks(texts):
                h, tail, number = _tokens(texts[a:b])
                features, leaves = _context(h, number), shared.value.leaf(h, tail)
                for i in range(0, len(h), _BATCH):
                    _descend(shared.value.classes, weights, memory, features[:, i : i + _BATCH], leaves[i : i + _BATCH], rate)
        if memory.any():
            for i in range(_PARTS):
                part = slice(i * step, (i + 1) * step)
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([weights[part].astype("<f2").tobytes()]), pa.array([memory[part].astype("<f4").tobytes()])], names)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, own, seen in zip(*(column.to_pylist() for column in batch.columns)):
                seen = np.frombuffer(seen, "<f4")[:, None]
                total = totals.setdefault(part, [np.zeros((step, WIDTH), np.float32), np.zeros((step, 1), np.float32)])
                total[0] += np.frombuffer(own, "<f2").reshape(step, WIDTH) * seen
                total[1] += seen
        for part, (total, seen) in totals.items():
            mean = (total / np.maximum(seen, 1e-9)).astype("<f2")
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([mean.tobytes()]), pa.array([b""])], names)

    names, kind = ["part", "weights", "seen"], "part int, weights binary, seen binary"
    # As many tables as tasks run at once: each is as large as the model.
    trained = training.select("text").coalesce(context.defaultParallelism).mapInArrow(descend, kind)
    weights = np.zeros((size, WIDTH), np.float32)
    for part, values, _ in trained.repartition(_PARTS, "part").mapInArrow(average, kind).collect():  # _PARTS rows
        weights[part * step : (part + 1) * step] = np.frombuffer(values, "<f2").reshape(step, WIDTH)
    return weights


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all texts with a model of those not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under add-one smoothed word
    counts) and score (log10 probability under the model), one row per document. A NULL
    text is empty: its only token is the end. A NULL `held_out` means training.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    training = texts.where("not held_out")
    words = materialize(count_words(training), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = learn_vocabulary(words)
    shared = spark.sparkContext.broadcast((vocabulary, train(training, vocabulary, tokens)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, weights), row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in blocks(texts):
                h, tail, number = _tokens(texts[a:b])
                features, leaves = _context(h, number), known.leaf(h, tail)
                logs = -known.log_sizes[leaves]
                for i in range(0, len(h), _BATCH):
                    own = _log_probabilities(known.classes, weights, features[:, i : i + _BATCH], leaves[i : i + _BATCH])
                    logs[i : i + _BATCH] += own / np.log(10)
                at = np.minimum(np.searchsorted(known.hashes, h), max(0, len(known.hashes) - 1))
                found = known.hashes[at] == h if len(known.hashes) else np.zeros(len(h), bool)
                counts = np.where(found, known.counts[at], 0) if len(known.hashes) else np.zeros(len(h))
                total = lambda x: np.bincount(number, x, minlength=b - a)
                rare, bounds = h[~found].view(np.int64), np.concatenate([[0], np.cumsum(total(~found))]).astype(np.int32)
                yield pa.record_batch(
                    [
                        pa.array(np.arange(row, row + b - a)), batch.column(1).slice(a, b - a), batch.column(2).slice(a, b - a),
                        pa.array(total(None).astype(np.int64)), pa.array(total(found).astype(np.int64)),
                        pa.array(total(np.log10(counts + 1))), pa.array(total(logs)),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(rare)),
                    ],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "shared", "model", "rare"],
                )
                row += b - a

    kind = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, shared double, model double, rare array<long>"
    rated = materialize(texts.mapInArrow(rate, kind), "rated-texts")
    # Both scores hold log10(count + 1) of every token; the counts of rare words are joined here.
    rare = rated.select("row", F.explode("rare").alias("h")).join(words.select("h", "n"), "h")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    joined = rated.drop("rare").join(rare, "row", "left").fillna(0, ["more", "rest"])
    counted = F.col("shared") + F.col("rest")
    return joined.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (counted + F.col("model")).alias("score"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
