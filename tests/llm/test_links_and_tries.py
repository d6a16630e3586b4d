"""Near-duplicate sets, hard negatives and the conversation trie against brute-force versions."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("limnos.llm")
from limnos.llm.conversations import prefix_trie
from limnos.llm.negatives import hard_negatives
from limnos.llm.radix_tree import RadixTree
from limnos.llm.setsketch import near_duplicate_sets

DOCS = "doc_id long, text string"


def _shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _groups(rows, percent=85):
    """Every pair is compared."""
    sets, root = [_shingles(text) for _, text in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)), key=lambda k: rows[k][0])
                root[y] = x
    return sorted((doc, len(s), rows[find(i)][0]) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def test_near_duplicate_sets_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=n) for n in (60, 60, 90, 200, 12, 700)]
    texts = [None, "", " \n ", "one two", "ONE  two", "one two three", "é é é é é é", "x " * 3000]
    for text in base * 14:  # near copies with edits, so that similarities lie on both sides of the limit
        edited = list(text)
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts += [" ".join(edited)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = near_duplicate_sets(spark.createDataFrame(rows, DOCS).withColumns({"n": F.lit("n"), "key": F.lit(1), "registers": F.lit(0)}))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = got.collect()
    assert sorted(tuple(r)[:3] for r in found) == _groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicate_sets_of_odd_tables(spark):
    assert near_duplicate_sets(spark.createDataFrame([], DOCS)).collect() == []
    assert near_duplicate_sets(spark.createDataFrame([(1, None), (2, "")], DOCS)).count() == 2
    rows = [(None, "a b c"), (4, "A b c"), (4, "a b c"), (None, None)]
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicate_sets(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(None, 1, 4, False), (4, 1, 4, True), (None, 0, None, True)}


def _negatives(rows, count, percent):
    out = set()
    rows = {r[0]: (r[0], np.floor(256 * np.array(r[1], float)), r[2]) for r in rows}.values()
    width = max(len(r[1]) for r in rows)
    rows = [(i, np.pad(v, (0, width - len(v))), label) for i, v, label in rows]
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        ranked = sorted(((int(-v @ vector), i, other) for i, v, other in rows if i != anchor))
        for p, positive, _ in [r for r in ranked if r[2] == label][:count]:
            window = [r for r in ranked if r[2] != label and percent * -p <= 100 * -r[0] <= 100 * -p]
            out |= {(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(window[:count])}
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_hard_negatives_equal_a_full_search(spark, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, 20)) * 0.2
    rows = [(i, (centres[i % 5] + rng.normal(size=20) * 0.1).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(300 + i, rows[10][1], i % 3) for i in range(40)]  # copies of one vector tie
    rows += [(1000, [0.5, 0.5], 0), (1001, [-3.0] * 20, 1), rows[5]]
    odd = [(2000, None, 1), (2010, [float("nan")] * 20, 1), (2020, [float("inf")] * 20, 1), (2030, [None] * 20, 1), (2040, [1.0] * 20, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x")).repartition(5)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, count=3, least_percent=70)
    assert {tuple(r) for r in got.collect()} == _negatives(rows, 3, 70)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def _trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.append((min(members[path]), len(path), parent, len(members[path]), len(children[path]), leaves[path], saved[path], sha256(ends.encode()).hexdigest()))
    return sorted(map(str, out))


@pytest.mark.parametrize("tree_rows", [1, 7, 1000])
def test_trie_equals_sets_of_beginnings(spark, tree_rows):
    """Made-up turns; small trees put every node on some tree's edge."""
    rng = random.Random(11)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "hi", "é😀", "hello there"]))
    conversations = {c: tuple(turn() for _ in range(rng.choice([0, 1, 2, 3, 9]))) for c in range(120)}
    conversations |= {c: (("user", "hi"),) * 40 for c in range(200, 230)}  # many copies of a long one
    rows = [(c, None if i == 0 else i, role or None, text or None, "extra") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "of no conversation", "extra")], "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(str(tuple(r)) for r in prefix_trie(turns, ids, tree_rows).collect()) == _trie(conversations)


def test_an_empty_table_has_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_radix_tree_keeps_every_key_in_all_layouts():
    rng = random.Random(2)
    keys = {bytes(rng.randrange(256) for _ in range(rng.randrange(5))) for _ in range(3000)} | {b"", b"a" * 5000}
    tree = RadixTree()
    for i, key in enumerate(keys):
        tree.insert(key, i)
    nodes = list(tree.edges())
    assert {key[:end]: value for key, _, end, value, _ in nodes if value is not None} == {key: i for i, key in enumerate(keys)}
    assert all(nodes[parent][2] == start for _, start, _, _, parent in nodes[1:]) and len(tree.root.children) == 256
