"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.components import connected_components
from limnos.llm.words import mix
from limnos.session import materialize

SEED = 42
MAX_BITS = 2
#: The fingerprint's bits in five blocks. Two texts that differ in two bits agree in three blocks at least.
BLOCKS = [(1 << hi) - (1 << lo) for lo, hi in ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))]
#: Reference fingerprints that all others are measured against.
PIVOTS = mix(np.arange(1, 9, dtype=np.uint64))
#: Keys shared by more fingerprints than this are linked by their common neighbours instead of in pairs.
MAX_GROUP = 512
_SLICE = 1 << 16


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    ones, spans = np.zeros(64, np.int64), list(zip(starts.tolist(), last.tolist()))
    for i in range(0, len(spans), _SLICE):
        hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[i : i + _SLICE]], "<u8")
        ones += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash (as a long) of a text's lower-cased word shingles; 0 without words."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array(np.array([_fingerprint(x.as_py(), shingle) for x in column], np.uint64).view(np.int64))

    return simhash(F.coalesce(text.cast("binary"), F.lit(b"")))


def _signed(x: int) -> Column:
    return F.lit(int(np.uint64(x).astype(np.int64)))


def near_pairs(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within MAX_BITS differing bits.

    Each distinct fingerprint `f` is measured against the pivots within each block of
    bits. A pair within the limit has equal distances in some three blocks, so it meets
    under a key of those distances; of the pairs that meet, those whose distance to any
    pivot differs by more than the limit cannot be close and are dropped, and the
    differing bits of the rest are counted.

    Fingerprints under a key shared by more than MAX_GROUP are linked exactly and in
    linear size instead: two are within two bits if and only if some value is within
    one bit of both, and at most 65 fingerprints are within one bit of any value.
    """
    distance = [[F.bit_count(F.col("f").bitwiseXOR(_signed(p)).bitwiseAND(_signed(b))) for p in PIVOTS] for b in BLOCKS]
    table = fingerprints.select(
        "f", *[F.array(*d).alias(f"block{i}") for i, d in enumerate(distance)],
        F.array(*[F.bit_count(F.col("f").bitwiseXOR(_signed(p))) for p in PIVOTS]).alias("pivots"),
    )
    keys = [F.xxhash64(F.lit(i), *[f"block{b}" for b in three]) for i, three in enumerate(combinations(range(len(BLOCKS)), 3))]
    keyed = materialize(table.select("f", "pivots", F.explode(F.array(*keys)).alias("key")), "pivot-keys")
    sizes = materialize(keyed.groupBy("key").count().where("count > 1"), "pivot-key-sizes")

    left = keyed.join(sizes.where(F.col("count") <= MAX_GROUP), "key").select("key", F.col("f").alias("a"), F.col("pivots").alias("p"))
    right = keyed.select("key", F.col("f").alias("b"), F.col("pivots").alias("q"))
    apart = [F.abs(F.col("p")[i] - F.col("q")[i]) <= MAX_BITS for i in range(len(PIVOTS))]
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    condition = reduce(and_, [left["key"] == right["key"], F.col("a") < F.col("b"), *apart, close])
    pairs = left.join(right, condition).select("a", "b")

    crowded = keyed.join(sizes.where(F.col("count") > MAX_GROUP), "key", "left_semi").select("f").distinct()
    near = F.array(F.col("f"), *[F.col("f").bitwiseXOR(_signed(1 << i)) for i in range(64)])
    stars = (
        crowded.select("f", F.explode(near).alias("centre")).groupBy("centre").agg(F.collect_list("f").alias("f"))
        .where(F.size("f") > 1).select(F.array_min("f").alias("a"), F.explode("f").alias("b")).where("a <> b")
    )
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    The fingerprint is written as 16 hexadecimal digits. Documents are linked at
    MAX_BITS or fewer differing bits; `component_id` is the smallest doc_id reachable
    over links. Texts without words and NULL texts have fingerprint zero and are linked
    like any other. Repeated rows are returned as often as they occur; a NULL doc_id
    never names a group unless the group has no other.
    """
    hashed = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("f")), "fingerprints")
    distinct = materialize(hashed.groupBy("f").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(near_pairs(distinct.select("f"))).select(F.col("node").alias("f"), "component")
    rooted = materialize(distinct.join(linked, "f", "left").withColumn("component", F.coalesce("component", "f")), "rooted")
    named = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = materialize(rooted.join(named, "component").select("f", "component_id"), "groups")
    return hashed.join(groups, "f").select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id names its near-duplicate group, so one document of each stays."""
    groups = near_duplicates(docs)
    names = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("name")).distinct()
    return docs.join(names, F.col("doc_id").eqNullSafe(F.col("name")), "left_semi")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
