"""Prefix trie of conversations, so that shared beginnings are found and need encoding once."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnos.llm.radix_tree import RadixTree
from limnos.session import materialize

#: Bytes of a turn id: 12 of a hash of role and text, then 4 of the text's length.
TURN = 16
#: A task builds one tree from at most so many conversations or so many bytes of their turn ids.
TREE_ROWS, TREE_BYTES = 50_000, 1 << 26
#: Conversation ids that a row of written ids holds.
_IDS = 512
_NO_IDS = sha256(b"").hexdigest()
_PART = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, chars long, ids string"
)
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _turn_id(role: Column, text: Column) -> Column:
    digits = lambda value, n: F.lpad(F.hex(value), n, "0")
    more = F.xxhash64(F.lit(1), role, text).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.concat(digits(F.xxhash64(role, text), 16), digits(more, 8), digits(F.length(text), 8)))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): each conversation's turn ids in the order of `turn`, one after the other."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", _turn_id(role, text).alias("id"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType), F.lit(None).cast("binary")))
    path = F.coalesce(F.expr("listagg(id) within group (order by turn, id)"), F.lit(b""))
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(path.alias("path"))


class _Nodes:
    """The trie nodes of one tree, parents before children, with the sums over their subtrees.

    A node on the way to the tree's first or last path may go on in a neighbouring tree.
    Such an open node has a name, and its sums leave out the open nodes below it.
    """

    def __init__(self, paths: list[bytes], ends: list[list[int]]):
        tree = RadixTree()
        for i, path in enumerate(paths):
            tree.insert(path, i)
        self.depth, self.parent, self.chars, self.ends = [0], [-1], [0], [None]
        self.name, sides = [blake2b(digest_size=16)], [(True, True)]
        above: list[int] = []  # the last trie node on the way to each tree node
        for key, start, end, value, parent in tree.edges():
            at = above[parent] if parent >= 0 else 0
            for stop in range(start // TURN * TURN + TURN, end + 1, TURN):
                turn = slice(stop - TURN, stop)
                side = tuple(on and key[turn] == edge[turn] for on, edge in zip(sides[at], (paths[0], paths[-1])))
                name = None
                if any(side):
                    name = self.name[at].copy()
                    name.update(key[turn])
                self.depth.append(stop // TURN)
                self.parent.append(at)
                self.chars.append(int.from_bytes(key[stop - 4 : stop]))
                self.ends.append(None)
                self.name.append(name)
                sides.append(side)
                at = len(sides) - 1
            above.append(at)
            if value is not None:
                self.ends[at] = ends[value]
        n = len(self.depth)
        self.first = [e[0] if e else None for e in self.ends]
        self.n_convs = [len(e) if e else 0 for e in self.ends]
        self.n_children, self.n_leaves, self.saved = [0] * n, [0] * n, [0] * n
        for i in range(n - 1, -1, -1):
            p = self.parent[i]
            if self.name[i] is None:
                self.n_leaves[i] += self.n_children[i] == 0
                self.saved[i] += (self.n_convs[i] - 1) * self.chars[i]
                self.n_children[p] += 1
                self.n_leaves[p] += self.n_leaves[i]
                self.saved[p] += self.saved[i]
            if p >= 0:
                self.n_convs[p] += self.n_convs[i]
                self.first[p] = self.first[i] if self.first[p] is None else min(self.first[p], self.first[i])

    def rows(self) -> Iterator[tuple]:
        named = [name and name.digest() for name in self.name]
        for i, name in enumerate(named):
            p, ends = self.parent[i], self.ends[i] or []
            closed = p >= 0 and named[p] is None
            digest = None if name else sha256(",".join(map(str, ends)).encode()).hexdigest()
            yield (
                name, None if closed or p < 0 else named[p], self.first[i], self.depth[i], self.first[p] if closed else None,
                self.n_convs[i], self.n_children[i], self.n_leaves[i], self.saved[i], digest, self.chars[i], None,
            )
            for j in range(0, len(ends) if name else 0, _IDS):
                yield (name, None, ends[j], *[None] * 8, ",".join(map(str, ends[j : j + _IDS])))


def _tries(batches: Iterator[pa.RecordBatch], tree_rows: int) -> Iterator[pa.RecordBatch]:
    """Trie nodes of conversations sorted by path and id, a tree at a time."""
    fields = [f.split() for f in _PART.split(", ")]
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in fields])

    def emit(rows: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
        runs = [(path, [conv for _, conv in run]) for path, run in groupby(rows, key=lambda row: row[0])]
        out = list(_Nodes(*map(list, zip(*runs))).rows())
        for i in range(0, len(out), 10_000):
            columns = zip(*out[i : i + 10_000])
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    rows, size = [], 0
    for batch in batches:
        for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows.append(row)
            size += len(row[0])
            if len(rows) >= tree_rows or size >= TREE_BYTES:
                yield from emit(rows)
                rows, size = [], 0
    if rows:
        yield from emit(rows)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each open node's conversation ids, read in order and never held together."""
    node, digest = None, None
    emit = lambda: pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
    for batch in batches:
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if digest:
                    yield emit()
                node, digest = name, sha256()
            digest.update(ids.encode())
    if digest:
        yield emit()


def _add_subtrees(nodes: DataFrame) -> DataFrame:
    """Add the sums of all nodes below to each node's own, doubling the distance covered in every round."""
    sums = materialize(nodes.select("node", F.col("parent").alias("up"), "n_leaves", "saved_tokens"), "trie-sums")
    while not sums.where("up is not null").isEmpty():
        below = sums.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
        above = sums.select(F.col("node").alias("up"), F.col("up").alias("next"))
        sums = sums.join(below, "node", "left").join(above, "up", "left").select(
            "node", F.col("next").alias("up"),
            (F.col("n_leaves") + F.coalesce("l", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("s", F.lit(0))).alias("saved_tokens"),
        )
        sums = materialize(sums, "trie-sums")
    return nodes.drop("n_leaves", "saved_tokens").join(sums.drop("up"), "node")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Every node of the trie of conversations, a node being a distinct sequence of first turns.

    `turns` has conv_id, turn, role and text; `conversations`, if given, names further
    conv_ids that may have no turns. Turns are ordered by `turn`, NULL first, and where that
    is equal by a hash. NULL roles and texts are empty. Rows without conv_id are left out,
    repeated rows are turns of their own, and an empty table has no trie.

    Returns per node conv_id (its smallest member), depth, parent_conv_id (NULL for the
    root), n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens
    (characters of repeated turns in the subtree) and ends_sha256 (digest of the ids of the
    conversations that end here, ascending, with commas between).

    Conversations are range-partitioned by path and id, so neither a common beginning nor
    many copies of one conversation land in one task. Each task builds adaptive radix trees
    from stretches of that order; only nodes on a stretch's edge are combined across tasks.
    One conversation's turn ids are held at once, and the ids of copies are hashed in
    sequence, as SHA-256 asks.
    """
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths").select("path", "conv_id")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = materialize(ordered.mapInArrow(lambda batches: _tries(batches, tree_rows), _PART), "trie-parts")

    same = [F.first(c).alias(c) for c in ("parent", "depth", "chars")]
    summed = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    opened = parts.where("node is not null and ids is null").groupBy("node").agg(F.min("conv_id").alias("conv_id"), *same, *summed)
    opened = materialize(opened, "open-nodes")
    ids = parts.where("ids is not null").repartition("node").sortWithinPartitions("node", "conv_id").select("node", "ids")
    ends = ids.mapInArrow(_hash_ids, "node binary, ends_sha256 string")
    children = opened.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    counted = opened.join(children, "node", "left").join(ends, "node", "left").withColumns(
        {
            "n_children": F.col("n_children") + F.coalesce("more", F.lit(0)),
            "ends_sha256": F.coalesce("ends_sha256", F.lit(_NO_IDS)),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars"),
        }
    ).withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
    merged = materialize(_add_subtrees(materialize(counted, "counted-nodes")), "merged-nodes")

    parents = opened.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = parts.where("node is null")
    below = inner.where("parent is not null").drop("parent_conv_id").join(parents, "parent")
    root = merged.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    tables = [inner.where("parent is null"), below, merged.join(parents, "parent"), root]
    out = tables[0].select(_COLUMNS)
    for table in tables[1:]:
        out = out.union(table.select(_COLUMNS))
    return out
