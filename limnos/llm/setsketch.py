"""Near-duplicate documents by SetSketch registers over sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos.llm.components import connected_components
from limnos.llm.words import blocks, hash_words, mix, split_words
from limnos.session import materialize

#: Bands of registers. Documents at the required similarity share no band once in 100 million pairs.
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
#: Registers hold floor(1 - log_BASE(x)) of the least x among exponential variates of this rate.
BASE, RATE = 1.001, 20.0
#: A pair is dropped unread if the required similarity is e**12 times less likely than the likeliest one.
DOUBT = 12.0
#: A band's documents are compared in pairs while that takes at most so many comparisons a document.
COMPARED = 512
#: One bit of each register's minimum, in words of 64 bits.
BITS = [f"bits_{i}" for i in range(-(-REGISTERS // 64))]
_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))
_FACTORS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word shingles, one text after the other, and their number per text.

    A text with fewer words has one shingle of all of them, a text without words none.
    """
    data, starts, ends, text = split_words([t.lower() for t in texts])
    h, n = hash_words(data, starts, ends), len(starts)
    count = np.bincount(text, minlength=len(texts))
    place = np.arange(n) - np.repeat(np.cumsum(count) - count, count)
    left = count[text] - place  # words from here to the text's end
    total = np.zeros(n, np.uint64)
    for k in range(min(words, n)):
        total[: n - k] += np.where(left[: n - k] > k, h[k:], 0).astype(np.uint64) * _FACTORS[k]
    begins = (left >= words) | (place == 0)
    total, size = mix(total[begins]), np.bincount(text[begins], minlength=len(texts))
    ends = np.cumsum(size)
    sets = [np.unique(total[a:b]) for a, b in zip((ends - size).tolist(), ends.tolist())]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.array([len(s) for s in sets], np.int64)


def _registers(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """SetSketch registers of sets, one row each, and a bit of each minimum.

    The larger registers of two sets are those of their union.
    """
    least = np.empty((REGISTERS, len(starts)), np.uint64)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat((hashes ^ _SEEDS[i]) * _FACTORS[i], starts)
    variate = -np.log1p(-(least.T.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-50)) / RATE
    bits = np.zeros((len(starts), 64 * len(BITS)), np.uint8)
    bits[:, :REGISTERS] = least.T >> np.uint64(8) & np.uint64(1)
    return np.clip(np.floor(1 - np.log(variate) / np.log(BASE)), 0, 65535).astype("<u2"), np.packbits(bits, axis=1).view("<i8")


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(3).to_pylist()
        for a, b in blocks(texts):
            hashes, size = shingle_sets(texts[a:b], words)
            some = np.flatnonzero(size)
            starts = (np.cumsum(size) - size)[some]
            sums, sketches, bits = np.zeros((2, b - a), np.uint64), [None] * (b - a), np.zeros((b - a, len(BITS)), np.int64)
            if len(some):
                for k, seed in enumerate(_SEEDS[:2]):
                    sums[k, some] = np.add.reduceat(mix(hashes ^ seed), starts)
                registers, bits[some] = _registers(hashes, starts)
                for i, row in zip(some.tolist(), registers):
                    sketches[i] = row.tobytes()
            names = ["doc_id", "text_1", "text_2", "n", "set_1", "set_2", "registers", *BITS]
            columns = [*(batch.column(i).slice(a, b - a) for i in range(3)), pa.array(size), *(pa.array(s.view(np.int64)) for s in sums)]
            columns += [pa.array(sketches, pa.binary()), *map(pa.array, bits.T)]
            yield pa.record_batch(columns, names)


def similarity_likelihood(greater: np.ndarray, less: np.ndarray, equal: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Log likelihood of a Jaccard similarity, given how many registers of two sets of known sizes are greater, less and equal."""
    u, v = a / (a + b), b / (a + b)
    share = lambda x: -np.log1p(-np.maximum(x, 1e-12) * (BASE - 1) / BASE) / np.log(BASE)
    more, fewer = share(u - v * similarity), share(v - u * similarity)
    return greater * np.log(more) + less * np.log(fewer) + equal * np.log(np.maximum(1 - more - fewer, 1e-12))


def _plausible(percent: int):
    """Whether the registers of two sets leave the required similarity possible."""

    @F.arrow_udf("boolean")
    def plausible(left: pa.Array, right: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), "<u2").reshape(-1, REGISTERS) for c in (left, right))
        a, b = a.to_numpy().astype(float), b.to_numpy().astype(float)
        seen = (x > y).sum(1), (x < y).sum(1), (x == y).sum(1), a, b
        low, high = np.zeros(len(a)), np.minimum(a, b) / np.maximum(a, b)
        needed = similarity_likelihood(*seen, np.minimum(percent / 100, high))
        for _ in range(30):  # the likelihood has one maximum
            third = (high - low) / 3
            rising = similarity_likelihood(*seen, low + third) < similarity_likelihood(*seen, high - third)
            low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
        likeliest = (low + high) / 2
        return pa.array((likeliest >= percent / 100) | (similarity_likelihood(*seen, likeliest) - needed <= DOUBT))

    return plausible


def _similar(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose full shingle sets are similar enough. Each text of a batch is split once."""
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in range(2))
        if not len(a):
            continue
        _, first, which = np.unique(np.concatenate([a, b]), return_index=True, return_inverse=True)
        texts, sets = [batch.column(2 + int(i >= len(a)))[int(i % len(a))].as_py() for i in first], []
        for start, end in blocks(texts):
            hashes, size = shingle_sets(texts[start:end], words)
            sets += np.split(hashes, np.cumsum(size)[:-1])
        size, left, right = np.array([len(s) for s in sets]), which[: len(a)], which[len(a) :]
        order = np.argsort(left, kind="stable")
        linked = []
        for run in np.split(order, np.flatnonzero(np.diff(left[order])) + 1):
            for part in np.split(run, range(256, len(run), 256)):
                mine, others = sets[left[part[0]]], np.concatenate([sets[i] for i in right[part]])
                found = mine[np.minimum(np.searchsorted(mine, others), len(mine) - 1)] == others
                both = np.add.reduceat(found, np.cumsum(size[right[part]]) - size[right[part]], dtype=np.int64)
                linked.append(part[100 * both >= percent * (len(mine) + size[right[part]] - both)])
        kept = np.concatenate(linked)
        yield pa.record_batch([pa.array(a[kept]), pa.array(b[kept])], ["a", "b"])


def _read(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """One text of each of the sets: (text_1, text_2, text)."""
    # Written first, so that a short list is broadcast and the texts need no shuffle.
    wanted = materialize(sets.select("text_1", "text_2").distinct(), "wanted-texts")
    found = texts.join(wanted, ["text_1", "text_2"], "left_semi").groupBy("text_1", "text_2").agg(F.first("text").alias("text"))
    return materialize(found, "compared-texts")


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among candidate pairs: likely by their registers, then compared in full."""
    # Written first, so that the registers of sets without a candidate are not shuffled.
    nodes = materialize(pairs.select("a").union(pairs.select("b")).distinct().toDF("node"), "candidate-nodes")
    sets = materialize(sets.select("node", "n", "registers", "text_1", "text_2").join(nodes, "node"), "candidate-sets")
    side = lambda name: sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in sets.columns if c != "node"])
    sizes = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    close = pairs.join(side("b"), "b").join(side("a"), "a").where(sizes).where(_plausible(percent)("a_registers", "b_registers", "a_n", "b_n"))
    close = materialize(close.drop("a_registers", "b_registers"), "likely-pairs")
    read = _read(close.select("a_text_1", "a_text_2").union(close.select("b_text_1", "b_text_2")).toDF("text_1", "text_2"), texts)
    for x in "ba":
        close = close.join(read.toDF(f"{x}_text_1", f"{x}_text_2", f"{x}_text"), [f"{x}_text_1", f"{x}_text_2"])
    rows = close.select("a", "b", "a_text", "b_text")
    return materialize(rows.mapInArrow(lambda batches: _similar(batches, words, percent), "a long, b long"), "confirmed-links")


def _shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """A row for each distinct shingle of each text."""
    for batch in batches:
        texts, nodes = batch.column(1).to_pylist(), batch.column(0).to_numpy()
        for a, b in blocks(texts):
            hashes, size = shingle_sets(texts[a:b], words)
            yield pa.record_batch([pa.array(np.repeat(nodes[a:b], size)), pa.array(hashes.view(np.int64))], ["node", "h"])


def _rare_pairs(open_sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs of different components that can be similar enough, found by their rarest shingles.

    In an order of all shingles from rare to frequent, two similar sets share one of their
    first few. A set with too many shingles of its own is thereby settled at once, however
    many others resemble it. `open_sets` has node, n, component, text_1 and text_2.
    """
    written = open_sets.join(texts, ["text_1", "text_2"]).select("node", "text")
    shingles = materialize(written.mapInArrow(lambda batches: _shingles(batches, words), "node long, h long"), "open-shingles")
    common = materialize(shingles.groupBy("h").count().where("count > 1"), "common-shingles")
    lists = shingles.join(common, "h").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("count", "h"))).alias("common"))
    own = F.col("n") - F.size("common")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - own
    rows = open_sets.join(lists, "node").withColumn("own", own).withColumn("first", first.cast("int")).where("first > 0")
    rows = rows.select("node", "n", "component", "own", F.posexplode(F.slice("common", F.lit(1), F.col("first"))).alias("at", "shingle"))
    rows = materialize(rows.select("node", "n", "component", (F.col("n") - F.col("own") - F.col("at")).alias("left"), "shingle.h"), "rare-shingles")
    mixed = rows.groupBy("h").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("h")
    rows = materialize(rows.join(mixed, "h"), "mixed-shingles")
    a, b = (rows.select("h", *[F.col(c).alias(f"{x}_{c}") for c in ("node", "n", "component", "left")]) for x in "ab")
    # From the first shingle they share on, both must have enough left.
    enough = (100 + percent) * F.least("a_left", "b_left") >= percent * (F.col("a_n") + F.col("b_n"))
    fits = (F.col("a_node") < F.col("b_node")) & (F.col("a_component") != F.col("b_component")) & enough
    return a.join(b, "h").where(fits).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def _similar_sets(sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of all sets with a link.

    Sets that share a band are candidates. First each band's sets are compared with one of
    them, which connects most that belong together. Of the sets still in different
    components within a band, those with rare shingles in common are then compared in pairs.
    """
    width = 2 * ROWS
    keys = [F.xxhash64(F.lit(i), F.substring("registers", width * i + 1, width)) for i in range(BANDS)]
    keyed = materialize(sets.select("node", F.explode(F.array(*keys)).alias("key")), "band-keys")
    turned = lambda node: F.col(node).bitwiseXOR(F.xxhash64("key"))  # so that every band has another least set
    pivots = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min(turned("node")).alias("least")).where("size > 1")
    pivots = materialize(pivots.select("key", turned("least").alias("pivot")), "band-pivots")
    members = materialize(keyed.join(pivots, "key"), "band-members")
    pairs = members.where("node <> pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    links = _confirmed(materialize(pairs, "pivot-pairs"), sets, texts, words, percent)

    components = materialize(connected_components(links), "pivot-components")
    members = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = materialize(members.select("key", "node", "component"), "members")
    mixed = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("key")
    open_nodes = members.join(mixed, "key").select("node", "component").distinct()
    open_sets = materialize(open_nodes.join(sets.select("node", "n", "text_1", "text_2"), "node"), "open-sets")
    read = _read(open_sets, texts)
    pairs = materialize(_rare_pairs(open_sets, read, words, percent), "rare-pairs")
    return connected_components(links.union(_confirmed(pairs, sets, read, words, percent)))


def near_duplicate_sets(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """Near-duplicate group of every document: (doc_id, n_shingles, component_id, kept).

    Texts are lower-cased (A-Z) and compared as sets of shingles of `words` words; a text
    with fewer words is one shingle. Two documents are linked if their intersection is at
    least `percent` per cent of their union, which is confirmed on the full sets.
    `component_id` is the smallest doc_id reachable over links, and `kept` marks that
    document.

    NULL texts and texts without words have no shingles and are linked with nothing.
    Repeated rows are returned as often as they occur; a NULL doc_id names no group that has
    another. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_1"), F.xxhash64(F.lit(1), text).alias("text_2"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_1 long, text_2 long, n long, set_1 long, set_2 long, registers binary, " + ", ".join(f"{c} long" for c in BITS)
    sketched = materialize(texts.mapInArrow(lambda batches: _sketch(batches, words), schema), "set-sketches")
    same = ["set_1", "set_2", "n"]
    sets = sketched.where("n > 0").groupBy(same).agg(
        F.min("doc_id").alias("first"), F.min(F.struct("text_1", "text_2")).alias("text"), *[F.first(c).alias(c) for c in ("registers", *BITS)],
    )
    sets = materialize(sets.select(F.monotonically_increasing_id().alias("node"), *same, "first", "text.*", "registers", *BITS), "distinct-sets")
    linked = _similar_sets(sets, texts.drop("doc_id"), words, percent)
    rooted = sets.select("node", *same, "first").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rooted = materialize(rooted, "rooted-sets")
    named = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = materialize(rooted.join(named, "component").select(*same, "component_id"), "set-groups")
    alone = sketched.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    joined = sketched.select("doc_id", *same).join(groups, same).select("doc_id", "n", "component_id").union(alone)
    return joined.select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and near-duplicate group."""
    return near_duplicate_sets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
