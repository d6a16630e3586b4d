"""Token ids on disk: one concatenated array per shard, document boundaries in Elias-Fano code.

A store is a folder of Parquet files, so Spark can write and read it on any file system.
Each row is a shard with these fields:

- `partition`, `first`: the range of doc_ids it belongs to, and its ids' place in that range;
- `doc_ids`: the documents, ascending;
- `n_ids`, `ids`: the ids of all documents, as little-endian unsigned numbers of `width` bytes;
- `low_bits`, `low`, `high`, `samples`: the boundaries, see `EliasFano`.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.tokens import tokenizer_path, word_cache
from limnos.session import work_dir

SHARD_IDS = 1 << 22
SAMPLE = 256
_TEXTS = 4096


@dataclass
class EliasFano:
    """A non-decreasing sequence in about 2 + log2(universe / length) bits a value.

    Each value's lowest `low_bits` bits stand in `low`. `high` has a 1 bit for value i at
    place (value >> low_bits) + i. `samples` holds the place of every SAMPLE-th 1 bit, so
    finding value i reads a short stretch of `high` only.
    """

    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.int64)
        bits = max(0, int(int(values[-1]) // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits) & 1).astype(np.uint8)
        places = (values >> bits) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        pack = lambda b: np.packbits(b, bitorder="little").tobytes()
        return cls(bits, pack(low.ravel()), pack(high), places[::SAMPLE].astype("<u4").tobytes())

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = np.frombuffer(self.low, np.uint8)[at >> 3] >> (at & 7) & 1
        return (bits.astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def select(self, i: int) -> int:
        """Value i."""
        start = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, start >> 3
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8, offset=byte, count=1), bitorder="little")) + 8 * byte
        ones, step = ones[ones >= start], 64
        while len(ones) <= left:
            byte += 1
            part = np.frombuffer(self.high, np.uint8, offset=byte, count=min(step, len(self.high) - byte))
            ones = np.concatenate([ones, np.flatnonzero(np.unpackbits(part, bitorder="little")) + 8 * byte])
            byte += len(part) - 1
        return ((int(ones[left]) - i) << self.low_bits) + int(self._low(np.array([i]))[0])

    def values(self, n: int) -> np.ndarray:
        """The first n values at once."""
        i = np.arange(n)
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n]
        return ((places - i) << self.low_bits) + self._low(i)


_SHARD = (
    "partition int, first long, doc_ids array<long>, n_ids long, width int, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)
_TYPES = [
    pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary(),
]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts, end each with `end_id`, and write them in ascending doc_id order.

    NULL texts count as empty, a NULL doc_id sorts first, and repeated rows are all written.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, partition, first = word_cache(tokenizer), TaskContext.get().partitionId(), 0
        width = 2 if max(cache.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], f"<u{width}").tobytes()
        ids, doc_ids, bounds = [], [], [0]

        def shard() -> pa.RecordBatch:
            code = EliasFano.encode(np.array(bounds))
            row = [partition, first, doc_ids, bounds[-1], width, b"".join(ids), code.low_bits, code.low, code.high, code.samples]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _TYPES)], names)

        names = [field.split()[0] for field in _SHARD.split(", ")]
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(i, _TEXTS)
                for doc, data in zip(part.column(0).to_pylist(), cache.encode(part.column(1))):
                    ids.append((data if width == 4 else np.frombuffer(data, "<u4").astype("<u2").tobytes()) + end)
                    doc_ids.append(doc)
                    bounds.append(bounds[-1] + len(ids[-1]) // width)
                if bounds[-1] >= SHARD_IDS:
                    yield shard()
                    first += bounds[-1]
                    ids, doc_ids, bounds = [], [], [0]
        if doc_ids:
            yield shard()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, _SHARD).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, on request, ids.

    Ids are checked and returned as little-endian unsigned 32-bit numbers.
    """
    store = spark.read.schema(_SHARD).parquet(path)
    sizes = dict(store.groupBy("partition").agg(F.sum("n_ids")).collect())  # one number per written partition
    before, total = {}, 0
    for partition in sorted(sizes):
        before[partition] = total
        total += sizes[partition]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                code = EliasFano(row["low_bits"], row["low"], row["high"], row["samples"])
                bounds = code.values(len(row["doc_ids"]) + 1)
                data = np.frombuffer(row["ids"], f"<u{row['width']}")
                ids = [data[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(bounds[:-1] + row["first"] + before[row["partition"]]),
                        pa.array(np.diff(bounds)), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                        pa.array(ids if with_ids else [None] * len(ids), pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    out = store.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return out if with_ids else out.drop("ids")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as a token store and read back."""
    path = work_dir(spark, "token-store")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, path)
