"""Quality selection, rules, repeated lines, near-duplicates and benchmark leaks on small built tables."""

import itertools
import random

import pytest
import xxhash

pytest.importorskip("limnos.llm")
from limnos.llm import components, contamination, lines, quality, rules, simhash

DOCS = "doc_id long, text string, source string, row string"


def _words(seed, n, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) for _ in range(n))


def _odd(spark, rows=()):
    """The given texts with NULL, empty, blank and repeated rows; the column `row` clashes with internal names."""
    extra = [(None, "no id here", None, "x"), (901, None, "s", None), (902, "", "s", "x"), (903, " \n\t", "s", "x"), (904, "twice", "s", "x"), (904, "twice", "s", "x")]
    return spark.createDataFrame([*[(i, t, "s", "x") for i, t in rows], *extra], DOCS)


def test_importance_sample_prefers_texts_like_the_good_ones(spark):
    good = [(i, _words(i, 300)) for i in range(60)]
    bad = [(100 + i, _words(i, 300, "uvwxyz")) for i in range(20)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:40]] + [(100 + i, 0) for i in range(8)] + [(None, 1), (5, None)], "doc_id long, quality int")
    docs = _odd(spark, good + bad)
    kept = [r.doc_id for r in quality.importance_sample(docs, labels).collect()]
    assert {i for i, _ in good} <= set(kept) and not set(kept) & {i for i, _ in bad}
    assert kept.count(904) == 2 and None in kept
    assert quality.importance_sample(docs, labels, k=5).count() == 5
    assert quality.importance_sample(docs.limit(0), labels).count() == 0
    assert quality.importance_sample(docs, labels.limit(0)).count() == docs.count()


def test_kth_largest_equals_sorting(spark):
    values = [float(x) for x in random.Random(1).choices(range(50), k=300)] + [1e12, -1e12]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 77, 302):
        assert quality.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def _measures(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    rows = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return (
        len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(rows) - len(set(rows)), len(covered),
    )


def test_rules_count_like_a_plain_loop_and_reject_repetition(spark):
    texts = {i: _words(i, 200) for i in range(30)}
    texts |= {50: "a b c d a b c é ñ", 51: "x # y\nx # y\n\n \nz", 52: "tick tock boom " * 90, 53: "a b c", 54: _words(7, 40000)}
    docs = _odd(spark, texts.items())
    out = rules.judge(docs).collect()
    assert len(out) == docs.count()
    texts |= {None: "no id here", 901: None, 902: "", 903: " \n\t", 904: "twice"}
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(texts[r.doc_id]) if r.doc_id != 54 else r.n_words == 40000
        assert not (r.base_failed and r.kept)
    verdict = {r.doc_id: r.kept for r in out}
    assert all(verdict[i] for i in range(30)) and not verdict[52] and not verdict[901]
    assert rules.judge(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n_words", [240, 1000])
def test_copies_do_not_set_the_compression_bands(spark, n_words):
    noise = _words(999, n_words, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    rows = [(i, _words(i, n_words)) for i in range(120)] + [(1000 + i, noise) for i in range(200)]
    verdict = {r.doc_id: r.kept for r in rules.judge(_odd(spark, rows)).collect()}
    assert all(verdict[i] for i in range(120)) and not any(verdict[1000 + i] for i in range(200))


def test_repeated_passages_keep_their_first_copy(spark):
    docs = _odd(spark, [(1, "a\nb\nc\nd"), (2, "x\n b\n\nc\nd\ny"), (3, "a\nb\nc\nd"), (4, "a\nb"), (5, "p\nq\nr\np\nq\nr")])
    rows = lines.remove_repeated_lines(docs).collect()
    text = {r.doc_id: r.text for r in rows}
    assert text == {1: "a\nb\nc\nd", 2: "x\ny", 3: "", 4: "a\nb", 5: "p\nq\nr", None: "no id here", 901: None, 902: "", 903: " \n\t", 904: "twice"}
    assert {r.doc_id: r.removed_lines for r in rows}[2] == 4
    assert rows[0].asDict().keys() == {*docs.columns, "removed_lines"} and len(rows) == docs.count()
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("max_group", [512, 3])
def test_near_pairs_join_what_brute_force_joins(spark, monkeypatch, max_group):
    monkeypatch.setattr(simhash, "MAX_GROUP", max_group)
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(60)}
    for v in list(values)[:12]:
        values |= {v ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for _ in range(8)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "f long")
    found = {r.node: r.component for r in components.connected_components(simhash.near_pairs(table)).collect()}
    root = {v: v for v in signed}
    for _ in signed:
        for a, b in itertools.combinations(signed, 2):
            if (a ^ b).bit_count() <= 2 or ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
        if all(root[root[v]] == root[v] for v in signed):
            break
    assert {v: found.get(v, v) for v in signed} == root


def test_near_duplicates_of_odd_texts(spark):
    text = _words(1, 400)
    docs = _odd(spark, [(7, text), (3, text.upper()), (8, text + " end"), (9, _words(2, 400))])
    out = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert all(int(out[i].fingerprint, 16) == _simhash(t) for i, t in ((7, text), (904, "twice"), (901, None)))
    assert out[7].component_id == out[3].component_id == 3 and out[9].component_id == 9
    assert {out[i].component_id for i in (901, 902, 903)} == {901}
    kept = [r.doc_id for r in simhash.one_per_group(docs).collect()]
    assert 3 in kept and 7 not in kept and 901 in kept and 902 not in kept
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_leaks_are_found_with_other_numbers_and_names(spark):
    # Questions made up for the test.
    item = "A farmer named Joan picks 12 apples in 3 hours and gives Joan twin baskets weighing 4 kg each to her old friend Marta before noon."
    other = item.replace("Joan", "Pedro").replace("12", "250").replace("Marta", "Lucy").replace("kg", "lb")
    mixed = item.replace("Joan", "Pedro", 1).replace("12", "3")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (None, "")], "item_id long, text string")
    docs = _odd(spark, [(1, f"{_words(1, 50)}. {item} {_words(2, 50)}"), (2, other), (3, mixed), (4, _words(3, 900))])
    found = {(r.doc_id, r.item_id): r.changed for r in contamination.leaked_items(docs, benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): True}
    kept = contamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert contamination.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_with_other_names_at_the_start_of_sentences(spark):
    # A question made up for the test.
    item = "Maria has 12 apples. Maria buys 5 more apples at the shop. Maria gives 3 to Ben."
    docs = _odd(spark, [(1, item.replace("Maria", "Tom").replace("12", "40")), (2, item.lower().replace("maria", "Maria").replace("ben", "Ben"))])
    found = contamination.leaked_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.changed) for r in found} == {(1, True), (2, False)}


def test_leaks_are_found_when_values_merge_split_or_change_once(spark):
    # Questions made up for the test.
    item = "A baker sells {} loaves to old Joan in the morning and {} rolls to the friend of Joan before the shop closes for lunch."
    benchmark = spark.createDataFrame([(1, item.format(12, 3)), (2, item.format(5, 5).replace("baker", "farmer that also bakes"))], "item_id long, text string")
    merged, split = item.format(7, 7), item.format(6, 8).replace("baker", "farmer that also bakes")
    docs = _odd(spark, [(1, merged), (2, split), (3, item.format(12, 3).replace("Joan", "Lucy", 1))])
    found = {(r.doc_id, r.item_id) for r in contamination.leaked_items(docs, benchmark).collect()}
    assert {(1, 1), (2, 2), (3, 1)} <= found


def test_lists_of_numbers_and_short_items_leak_only_word_for_word(spark):
    items = {1: "2 3 5 7 11 13 17 19 23 29 what comes next", 2: "Name the largest moon of Saturn", 3: "Who knows"}
    texts = {
        10: "Monthly sales were 410 395 377 502 618 440 391 287 305 512 in all shops.",
        11: "A riddle: 2 3 5 7 11 13 17 19 23 29 what comes next?",
        12: "They asked us to name the largest moon of Saturn, twice.",
        13: "They asked us to name the largest moon of Jupiter. Who knows?",
    }
    docs = spark.createDataFrame([*texts.items(), (None, texts[12]), (None, texts[13])], DOCS.split(", source")[0])
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in contamination.leaked_items(docs, benchmark).collect()}
    assert found == {(11, 1, False), (12, 2, False), (None, 2, False)}
    kept = contamination.without_leaks(docs, benchmark).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["10", "13", "None"] and texts[13] in [r.text for r in kept if r.doc_id is None]
