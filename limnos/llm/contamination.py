"""Benchmark items that leaked into documents, also with other numbers, names or units.

Texts are brought to templates: every number, name and unit becomes a placeholder of
its type. Windows of templates are joined by hash, and a match counts only if the
values behind the placeholders correspond. A capitalised word that begins a sentence may
be a name or not, so every text is compared both ways.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.words import blocks, hash_words, mix
from limnos.session import materialize

WINDOW = 8
#: A window with fewer plain words than this is no template: its own numbers and names must stand in the document.
PLAIN_WORDS = 3
#: Items shorter than a window are searched for as they stand, from this many words on.
SHORTEST = 4
FILTER_SIZE = 1 << 24  # flags, addressed by a key's upper 24 bits
#: Units that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometres kilometers "
    "mg g kg lb lbs oz gram grams kilograms pound pounds ounce ounces ton tons tonnes ml l litre litres liter liters gallon gallons "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "c f k degrees percent usd eur gbp dollar dollars cent cents euro euros kmh kph mph w kw v hz j n pa"
).split()

_byte = np.arange(256)
_DIGIT = (_byte >= 48) & (_byte <= 57)
_UPPER = (_byte >= 65) & (_byte <= 90)
_WORD = _DIGIT | _UPPER | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 128)
_STOP = np.isin(_byte, list(b".!?:\n"))
_LOWER = np.where(_UPPER, _byte + 32, _byte).astype(np.uint8)
_NUMBER, _NAME, _UNIT = mix(np.arange(1, 4, dtype=np.uint64))
_WEIGHTS = mix(np.arange(11, 11 + WINDOW, dtype=np.uint64)) | np.uint64(1)


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer((" " + " ".join(UNITS) + " ").encode(), np.uint8)
    gaps = np.flatnonzero(data == 32)
    return np.sort(hash_words(data, gaps[:-1] + 1, gaps[1:]))


_UNIT_HASHES = _unit_hashes()


def _templates(texts: list[bytes]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Template hashes and placeholder values (0 for other words) of a block's tokens, their own hashes and text numbers.

    The first two come twice: with the capitalised words that begin a sentence as plain words, and
    as names. Values of numbers and units are odd, those of names even.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    digit = _DIGIT[data]
    word = _WORD[data]
    # A point or comma between digits belongs to the number.
    word[1:-1] |= digit[:-2] & digit[2:] & ((data[1:-1] == 44) | (data[1:-1] == 46))
    edge = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts, ends = edge[0::2], edge[1::2]
    value = hash_words(_LOWER[data], starts, ends)
    stops = np.concatenate([[0], np.cumsum(_STOP[data] & ~word)])
    opens = np.diff(stops[starts], prepend=0) > 0  # a sentence ends between this word and the one before
    accented = (data[starts] == 0xC3) & (data[starts + 1] >= 0x80) & (data[starts + 1] <= 0x9E)
    number = digit[starts]
    capital = ~number & (_UPPER[data[starts]] | accented)
    unit = ~number & np.isin(value, _UNIT_HASHES) & np.concatenate([[False], number[:-1]])
    slot = value & ~np.uint64(1) | (number | unit)
    readings = []
    for name in (capital & ~opens, capital):
        token = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value)
        readings.append((token, np.where(number | name | unit, slot, np.uint64(0))))
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return readings, value, np.searchsorted(bounds, starts, side="right")


def _window_keys(token: np.ndarray, length: int) -> np.ndarray:
    n = len(token) - length + 1
    key = np.full(n, length, np.uint64)
    for i in range(length):
        key += token[i : i + n] * _WEIGHTS[i]
    return mix(key)


def template_windows(table: DataFrame, id_column: str, wanted: np.ndarray | None = None, lengths: Sequence[int] = ()) -> DataFrame:
    """(id, at, reading, key, slots) per window of WINDOW template tokens; slots are the placeholder values as `_templates` gives them.

    Without `wanted`, a text of SHORTEST words or more that is shorter than that is a window
    of its own. With it, a table of FILTER_SIZE flags, only windows whose key may be wanted
    are returned, also those of the given shorter lengths.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text").to_pylist()
            for a, b in blocks(texts):
                readings, value, text = _templates(texts[a:b])
                words = np.bincount(text, minlength=b - a)
                for length in (*(range(SHORTEST, WINDOW) if wanted is None else lengths), WINDOW):
                    if len(text) < length:
                        continue
                    whole, own = text[: len(text) - length + 1] == text[length - 1 :], _window_keys(value, length)
                    if wanted is None and length < WINDOW:
                        whole &= words[text[: len(whole)]] == length
                    for reading, (token, slot) in enumerate(readings if length == WINDOW else [(value, np.zeros_like(value))]):
                        plain = np.concatenate([[0], np.cumsum(slot == 0)])
                        few = plain[length:] - plain[:-length] < PLAIN_WORDS
                        key = np.where(few, own, _window_keys(token, length))
                        at = np.flatnonzero(whole if wanted is None else whole & wanted[(key >> np.uint64(40)).astype(np.int64)])
                        first = np.searchsorted(text, text[at])
                        slots = np.lib.stride_tricks.sliding_window_view(slot, length)[at].ravel().view(np.int64)
                        yield pa.record_batch(
                            [
                                ids.take(pa.array(text[at] + a)), pa.array((at - first).astype(np.int32)),
                                pa.array(np.full(len(at), reading, np.int32)), pa.array(key[at].view(np.int64)),
                                pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * length), pa.array(slots)),
                            ],
                            ["id", "at", "reading", "key", "slots"],
                        )

    texts = table.where("text is not null").select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(windows, "id long, at int, reading int, key long, slots array<long>")


def _corresponds(tokens: Column) -> Column:
    """Whether the document's placeholder values can stem from the item's, given the (i, slot, value) of all matched tokens.

    They can if they correspond one to one. Where most tokens are plain words, these tell
    a leak well enough for less: each name of the item always has the same name in the
    document, while every quantity may change by itself, or all values but one in ten,
    and at least one, are the item's own.
    """
    slots = F.filter(tokens, lambda t: t["slot"] != 0)
    pairs = lambda found: F.array_distinct(F.transform(found, lambda t: F.struct(t["slot"], t["value"])))
    distinct = lambda found, field: F.size(F.array_distinct(F.transform(found, lambda t: t[field])))
    names = F.filter(slots, lambda t: t["slot"].bitwiseAND(F.lit(1)) == 0)
    one_to_one = (distinct(slots, "slot") == F.size(pairs(slots))) & (distinct(slots, "value") == F.size(pairs(slots)))
    renamed = distinct(names, "slot") == F.size(pairs(names))
    nearly_equal = F.size(F.filter(slots, lambda t: t["slot"] != t["value"])) <= F.greatest(F.lit(1), F.size(slots) / 10)
    return one_to_one | (2 * F.size(slots) <= F.size(tokens)) & (renamed | nearly_equal)


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Benchmark items found in documents, one row per pair.

    An item counts as found if at least `min_share` of its template windows stand in the
    document, in order, with placeholder values that correspond to its own. Returns
    doc_id, item_id, matched_windows, item_windows and `changed` (some value differs from
    the item's). Items of fewer than WINDOW words must stand in the document word for word;
    those of fewer than SHORTEST cannot tell a leak from chance and match nothing. NULL
    texts have no windows. Repeated rows give one pair.
    """
    items = materialize(template_windows(benchmark, "item_id").distinct(), "benchmark-windows")
    wanted = np.zeros(FILTER_SIZE, bool)  # a filter of fixed size; the join below is exact
    for row in items.select(F.shiftrightunsigned("key", 40).alias("i")).distinct().toLocalIterator():
        wanted[row["i"]] = True

    lengths = [r[0] for r in items.select(F.size("slots")).distinct().collect() if r[0] < WINDOW]  # a few numbers
    found = template_windows(docs, "doc_id", wanted, lengths).withColumnsRenamed({"id": "doc_id", "at": "place", "slots": "values"})
    totals = items.groupBy("id").agg(F.countDistinct("at").alias("item_windows"))
    tokens = F.arrays_zip(F.sequence("at", F.col("at") + F.size("slots") - 1).alias("i"), F.col("slots").alias("slot"), F.col("values").alias("value"))
    aligned = (
        found.join(items, ["key", "reading"])
        .groupBy("doc_id", "id", "reading", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set(tokens))).alias("tokens"))
    )
    return (
        aligned.where(_corresponds(F.col("tokens"))).groupBy("doc_id", "id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("at")))).cast("long").alias("matched_windows"),
            F.max(F.exists("tokens", lambda t: t["slot"] != t["value"])).alias("changed"),
        )
        .join(totals, "id")
        .where(F.col("matched_windows") >= min_share * F.col("item_windows"))
        .select("doc_id", F.col("id").alias("item_id"), "matched_windows", "item_windows", "changed")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` in which no benchmark item was found, those without a doc_id included."""
    row = F.xxhash64("doc_id", "text")
    leaks = leaked_items(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked_row")).distinct()
    return docs.join(leaks, row == F.col("leaked_row"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
