"""Packing of tokenized documents into training sequences with hardly any padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from limnos.llm.tokens import tokenizer_path, word_cache
from limnos.session import materialize

CAPACITY = 2048
SALTS = 64
#: So many bytes of text are encoded at a time, which takes a worker some 25 times as much memory.
_BYTES = 6 << 20


def text_slices(texts: pa.Array, most: int = _BYTES) -> Iterator[tuple[int, int]]:
    """Split texts into runs, as (first, number), of at most so many bytes or of one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, end - start
        start = end


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those longer than `capacity`.

    Each document's ids end with `end_id`. Longer documents are cut into pieces of
    `capacity` ids, of which the first may be shorter. Returns doc_id, piece, start
    (ids of the document before the piece), length, ids_crc32 and, on request, the ids
    as little-endian unsigned 32-bit numbers. A NULL text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer)
        for batch in batches:
            for start, number in text_slices(batch.column(1)):
                part, rows = batch.slice(start, number), []
                for doc, ids in zip(part.column(0).to_pylist(), cache.encode(part.column(1))):
                    ids += end
                    n = len(ids) // 4
                    at = piece = 0
                    while at < n:
                        to = at + (capacity if at or n % capacity == 0 else n % capacity)
                        data = ids[4 * at : 4 * to]
                        rows.append((doc, piece, at, to - at, zlib.crc32(data), data if keep_ids else None))
                        at, piece = to, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    out = texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return out if keep_ids else out.drop("ids")


def _pair(free: np.ndarray, total: int) -> tuple[int, ...] | None:
    """Two available lengths of that sum, the most unequal ones."""
    a = np.arange(1, total // 2 + 1)
    fits = (free[a] > 0) & (free[total - a] > (a == total - a))
    return (int(a[fits.argmax()]), total - int(a[fits.argmax()])) if fits.any() else None


def _complement(free: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """One, two or three available lengths, `most` of them, that fill a gap exactly."""
    if gap == 0:
        return ()
    if free[gap]:
        return (gap,)
    if most > 1 and (found := _pair(free, gap)):
        return found
    if most < 3:
        return None
    for c in np.flatnonzero(free[: gap - 1])[::-1]:
        free[c] -= 1
        found = _pair(free, gap - int(c))
        free[c] += 1
        if found:
            return (int(c), *found)
    return None


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """The best of three plans, which fill gaps exactly with up to one, two or three pieces.

    Larger combinations fill more sequences, but where short pieces are scarce they use
    them up too early.
    """
    return min((_plan(counts, most) for most in (3, 2, 1)), key=lambda p: sum(times for _, times in p))


def _plan(counts: np.ndarray, most: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, as (lengths, number of such sequences).

    `counts[n]` is the number of pieces of length n, up to the capacity. From the
    longest down, pieces are joined by up to `most` others that fill the sequence
    exactly, as often as all of them last; the rest goes best-fit into the fullest
    sequence with room. The work depends on the number of lengths, not of pieces.
    """
    free, capacity = counts.copy(), len(counts) - 1
    full: list[tuple[tuple[int, ...], int]] = []
    rest: list[tuple[int, int]] = []
    for n in range(capacity, 0, -1):
        while free[n]:
            free[n] -= 1
            others = _complement(free, capacity - n, most)
            free[n] += 1
            if others is None:
                rest.append((n, int(free[n])))
                free[n] = 0
                break
            lengths, uses = np.unique([n, *others], return_counts=True)
            times = int((free[lengths] // uses).min())
            free[lengths] -= times * uses
            full.append(((n, *others), times))
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for n, left in rest:
        while left:
            gap = min((g for g in room if g >= n), default=None)
            if gap is None:
                per = capacity // n
                lengths, times = ((n,) * per, left // per) if left >= per else ((n,) * left, 1)
                left -= times * len(lengths)
            else:
                lengths, available = room[gap].pop()
                times = min(available, left)
                if available > times:
                    room[gap].append((lengths, available - times))
                if not room[gap]:
                    del room[gap]
                lengths, left = (*lengths, n), left - times
            room.setdefault(capacity - sum(lengths), []).append((lengths, times))
    return full + [group for groups in room.values() for group in groups]


def pack(pieces: DataFrame, order: list[str | Column], capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence_id and an offset in it, in as few sequences as the plan finds.

    `pieces` needs a column `length` from 1 to `capacity` and must be a stored table, as
    it is read twice; `order` names columns that tell its rows apart. Only the number of
    pieces of each length reaches the driver. Pieces are then numbered within their
    length, in SALTS parts so that a frequent length is not one task's work, and the
    number says which place of the plan is theirs. All columns are kept.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int"))
    counts = np.zeros((capacity + 1, SALTS), np.int64)
    for length, salt, n in salted.groupBy("length", "_salt").count().collect():  # capacity * SALTS rows at most
        counts[length, salt] = n
    before = np.cumsum(counts, axis=1) - counts

    slots: list[tuple[int, int, int, int]] = []  # length, first number, first sequence, offset
    used, sequence = np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan(counts.sum(1)):
        offset = 0
        for n in lengths:
            slots.append((n, int(used[n]), sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    stride = int(used.max()) + 1
    keys = table[:, 0] * stride + table[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, salt: pa.Array, number: pa.Array) -> pa.Array:
        n, number = length.to_numpy(), number.to_numpy()
        number = before[n, salt.to_numpy()] + number - 1
        slot = table[np.searchsorted(keys, n * stride + number, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 2] + number - slot[:, 1]), pa.array(slot[:, 3])], ["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order))
    placed = salted.withColumn("_number", number).withColumn("_place", place(F.col("length").cast("long"), "_salt", F.col("_number").cast("long")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack whole documents: one row per piece with its sequence and offset."""
    pieces = materialize(token_pieces(docs, tokenizer, capacity=capacity), "token-pieces")
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
