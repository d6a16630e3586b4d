"""Hard negatives for contrastive training, found by inner-product joins with thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnos.session import materialize

#: Anchors searched for at once; their vectors are the only ones sent to every task.
ANCHORS = 4096
_STEP = 8  # dimensions in an inverted list
_PAIRS = 1 << 22  # partial scores held at once
_HITS = "anchor_id long, slot long, id long, score double"


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    width = width or int(sizes.max(initial=1))
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    at, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[at[place < width], place[place < width]] = values[place < width]
    return out


def _first(group: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of each group's first `count` rows, by descending score, then id; repeated rows count once."""
    order = np.lexsort([ids, -scores, group])
    g, i = group[order], ids[order]
    new = np.ones(len(order), bool)
    new[1:] = (g[1:] != g[:-1]) | (i[1:] != i[:-1])
    order, g = order[new], g[new]
    return order[np.arange(len(g)) - np.searchsorted(g, g) < count]


class SuffixIndex:
    """Inverted lists over the anchors' weighty dimensions.

    Each anchor's leading dimensions, ordered from light to weighty, are left out as long
    as no row could reach the anchor's threshold through them alone.
    """

    def __init__(self, vectors: np.ndarray, thresholds: np.ndarray, norm: float):
        self.dims = np.argsort((vectors**2).sum(0), kind="stable")
        vectors = vectors[:, self.dims]
        norms = np.sqrt(np.cumsum(vectors**2, axis=1))
        cut = (norms * norm < thresholds[:, None]).sum(1) // _STEP * _STEP
        self.order = np.argsort(cut, kind="stable")  # so every list holds the first anchors
        self.vectors, self.cut = vectors[self.order], cut[self.order]
        self.lists = {b: int((self.cut <= b).sum()) for b in range(0, vectors.shape[1], _STEP)}
        self.left_out = np.where(np.arange(vectors.shape[1]) < self.cut[:, None], self.vectors, 0)
        self.left_norm = np.sqrt((self.left_out**2).sum(1))

    def search(self, rows: np.ndarray, thresholds: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all fitting pairs that reach the anchor's threshold."""
        rows, limit = rows[:, self.dims], thresholds[self.order, None]
        partial = np.zeros((len(self.vectors), len(rows)))
        for start, n in self.lists.items():
            dims = slice(start, start + _STEP)
            partial[:n] += self.vectors[:n, dims] @ rows[:, dims].T
        norms = np.sqrt(np.concatenate([np.zeros((len(rows), 1)), np.cumsum(rows**2, axis=1)], axis=1))[:, ::_STEP].T
        # What the left-out dimensions can add is bounded by the norms there; 1 covers rounding, as scores are whole.
        close = partial + self.left_norm[:, None] * norms[self.cut // _STEP] >= limit - 1
        a, i = np.nonzero(close & fits[self.order])
        scores = partial[a, i]
        for part in (slice(k, k + (1 << 16)) for k in range(0, len(a), 1 << 16)):
            scores[part] += np.einsum("pj,pj->p", self.left_out[a[part]], rows[i[part]])
        reached = scores >= limit[a, 0]
        return self.order[a[reached]], i[reached], scores[reached]


class _Windows:
    """Score windows of a block of anchors, each to be filled with its first rows."""

    def __init__(self, table: pa.Table, norm: float, same_label: bool, count: int):
        anchor = table["anchor_id"].to_numpy()
        self.anchors, first, self.anchor = np.unique(anchor, return_index=True, return_inverse=True)
        self.slot, self.low, self.high = (table[c].to_numpy() for c in ("slot", "low", "high"))
        self.labels = table["anchor_label"].to_numpy()[first]
        vectors = _matrix(table["anchor_vector"].combine_chunks().take(pa.array(first)))
        self.width, self.same_label, self.count = vectors.shape[1], same_label, count
        self.index = SuffixIndex(vectors, self._thresholds(self.low), norm)
        order = np.argsort(self.anchor, kind="stable")
        place = np.arange(len(order)) - np.searchsorted(self.anchor[order], self.anchor[order])
        self.by_place = [np.full(len(self.anchors), -1) for _ in range(place.max() + 1)]
        for p, windows in enumerate(self.by_place):
            windows[self.anchor[order[place == p]]] = order[place == p]

    def _thresholds(self, low: np.ndarray) -> np.ndarray:
        out = np.full(len(self.anchors), np.inf)
        np.minimum.at(out, self.anchor, low)
        return out

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first rows of every window among a task's rows. Full windows raise the threshold for later rows."""
        low, found = self.low.copy(), (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows, size = _matrix(batch.column(2), self.width), max(1, _PAIRS // len(self.anchors))
            for part in (slice(k, k + size) for k in range(0, len(ids), size)):
                fits = (self.labels[:, None] == labels[part]) == self.same_label
                fits &= self.anchors[:, None] != ids[part]
                a, i, scores = self.index.search(rows[part], self._thresholds(low), fits)
                hits = [found]
                for windows in self.by_place:
                    w = windows[a]
                    inside = (w >= 0) & (scores >= low[w]) & (scores <= self.high[w])
                    hits.append((w[inside], ids[part][i[inside]], scores[inside]))
                w, at, scores = map(np.concatenate, zip(*hits))
                kept = _first(w, at, scores, self.count)
                found = w[kept], at[kept], scores[kept]
                last = np.flatnonzero(np.bincount(found[0], minlength=len(low)) == self.count)
                low[last] = found[2][np.searchsorted(found[0], last, side="right") - 1]
        w, at, scores = found
        yield pa.record_batch([pa.array(x) for x in (self.anchors[self.anchor[w]], self.slot[w], at, scores)], ["anchor_id", "slot", "id", "score"])


def _fill(rows: DataFrame, windows: DataFrame, norm: float, same_label: bool, count: int) -> DataFrame:
    """The first `count` rows of each window: (anchor_id, slot, id, score).

    `lows` holds each window's lower ends in falling order. Windows that are not full at
    one are searched again down to the next; the last is the window's true end.
    """
    context, done = rows.sparkSession.sparkContext, []
    levels = windows.agg(F.max(F.size("lows"))).first()[0] or 0
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    for level in range(levels):
        blocks, found = ceil(windows.select("anchor_id").distinct().count() / ANCHORS), []
        for block in range(blocks):
            mine = windows.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == block)
            table = mine.withColumn("low", F.col("lows")[level]).drop("lows").toArrow()  # about ANCHORS anchors
            if table.num_rows:
                shared = context.broadcast(_Windows(table, norm, same_label, count))
                hits = rows.mapInArrow(lambda batches, shared=shared: shared.value.scan(batches), _HITS)
                found.append(materialize(hits.distinct().withColumn("rank", rank).where(F.col("rank") <= count), "window-hits"))
                shared.destroy()
        if not found:
            break
        hits = reduce(DataFrame.union, found)
        full = hits.where(F.col("rank") == count).select("anchor_id", "slot")
        if level < levels - 1:
            done.append(hits.join(full, ["anchor_id", "slot"], "left_semi"))
            windows = materialize(windows.join(full, ["anchor_id", "slot"], "left_anti"), "open-windows")
        else:
            done.append(hits)
    if not done:
        return rows.sparkSession.createDataFrame([], f"{_HITS}, rank int")
    return reduce(DataFrame.unionByName, done)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vector: str = "embedding", scale: int = 256, count: int = 5, least_percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score a little less.

    `vectors` has vec_id, a whole-number label and the named vector column. Components are
    scaled and rounded down; scores are inner products of those whole numbers, exact below
    2**53. Higher scores come first, ties by vec_id. The positives of an anchor are its
    first `count` other rows of its label; the negatives of a positive are the first
    `count` rows of other labels that score between `least_percent` per cent of the
    positive's score and that score.

    Rows with a NULL id, label or vector, or a component that is NULL or not finite, take no
    part. Shorter vectors count as ending in zeros; repeated rows count once. Other columns
    are ignored. Anchors without positives, and positives without negatives, give no row.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
    rows = usable.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    rows = materialize(rows, "whole-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    norm = rows.agg(F.max(length)).first()[0] or 0.0
    anchors = rows.where("anchor").select(F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector"), length.alias("length"))
    rows = rows.select("id", "label", "vector")

    lows = F.array(F.col("length") * norm * 0.5, F.col("length") * norm * 0.25, F.lit(float("-inf")))
    nearest = anchors.select("anchor_id", "anchor_label", "anchor_vector", F.lit(0).cast("long").alias("slot"), lows.alias("lows"), F.lit(float("inf")).alias("high"))
    positives = materialize(
        _fill(rows, nearest, norm, True, count).select("anchor_id", F.col("id").alias("slot"), F.col("score").alias("high")), "positives",
    )
    lows = F.array(*[F.ceil(F.col("high") * percent / 100).cast("double") for percent in ((least_percent + 300) // 4, least_percent)])
    below = anchors.drop("length").join(positives, "anchor_id").withColumn("lows", lows).where(F.col("lows")[1] <= F.col("high"))
    negatives = _fill(rows, below, norm, False, count)
    return negatives.join(positives, ["anchor_id", "slot"]).select(
        "anchor_id", F.col("slot").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("high").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"),
    )
