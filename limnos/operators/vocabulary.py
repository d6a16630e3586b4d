"""Characteristic names: the parameter crosswalk, the vocabulary and name checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos import settings
from limnos.sources.sinks import write_text_file

log = logging.getLogger("limnos")


def crosswalk(param_groups: DataFrame) -> DataFrame:
    """One row per (listed name, parameter) of the configuration, repeats and NULL names kept."""
    return param_groups.select(F.explode("char_names").alias("characteristic"), F.col("parameter"))


def vocabulary(char_vocab: DataFrame) -> DataFrame:
    """Distinct non-NULL valid names; the empty string is a name like any other."""
    return char_vocab.select("characteristic").where(F.col("characteristic").isNotNull()).distinct()


def select_characteristics(
    names: DataFrame, vocab: DataFrame, parameters: Sequence[str] = settings.SELECTED_PARAMETERS
) -> DataFrame:
    """Distinct names listed under a chosen parameter that are also valid names."""
    chosen = names.where(F.col("parameter").isin(*parameters)).select("characteristic")
    return chosen.join(vocab, "characteristic", "left_semi").distinct()


def validate_characteristics(names: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each distinct configured name with is_valid, true when it is in the vocabulary."""
    distinct_names = names.select("characteristic").where(F.col("characteristic").isNotNull()).distinct()
    marks = vocab.select("characteristic", F.lit(True).alias("is_valid"))
    return distinct_names.join(marks, "characteristic", "left").select(
        "characteristic", F.coalesce("is_valid", F.lit(False)).alias("is_valid")
    )


def invalid_characteristics(names: DataFrame, vocab: DataFrame, warn: bool = True) -> DataFrame:
    """Configured names missing from the vocabulary; optionally logs a warning that names them all."""
    invalid = validate_characteristics(names, vocab).where(~F.col("is_valid")).select("characteristic")
    if warn:
        missing = [r.characteristic for r in invalid.orderBy("characteristic").collect()]  # configured names only
        if missing:
            log.warning("characteristic names not in the vocabulary: %s", missing)
    return invalid


def similar_characteristics(
    param_groups: DataFrame,
    names: DataFrame,
    vocab: DataFrame,
    parameters: Sequence[str] = settings.SELECTED_PARAMETERS,
    max_distance: float = 0.1,
) -> DataFrame:
    """Vocabulary names that approximately contain a chosen parameter's name, ignoring case.

    A name v is similar to parameter p when some substring of v is within
    k = ceil(max_distance * len(p)) Levenshtein edits of p. Of k + 1 pieces of p, one
    is then untouched by the edits, so names and parameters are joined on equal pieces
    and only the substrings around such a piece are measured. selected tells whether v
    is listed under p.
    """
    params = (
        param_groups.select("parameter")
        .where(F.col("parameter").isin(*parameters))
        .distinct()
        .withColumn("_p", F.lower("parameter"))
        .withColumn("_m", F.length("_p"))
        .withColumn("_k", F.ceil(F.col("_m") * float(max_distance)).cast("int"))
    )
    cut = lambda i: F.floor(i * F.col("_m") / (F.col("_k") + 1)).cast("int")
    pieces = params.withColumn("_i", F.explode(F.sequence(F.lit(0), "_k"))).select(
        "*", cut(F.col("_i")).alias("_start"), F.substring("_p", cut(F.col("_i")) + 1, cut(F.col("_i") + 1) - cut(F.col("_i"))).alias("_piece")
    )
    lengths = pieces.agg(F.collect_set(F.length("_piece"))).scalar()
    words = vocab.withColumn("_v", F.lower("characteristic")).withColumn("_n", F.explode(lengths)).where(F.length("_v") >= F.col("_n"))
    words = words.withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("_v") - F.col("_n") + 1)))
    words = words.withColumn("_piece", F.substring("_v", F.col("_at"), F.col("_n")))
    # Where the whole parameter would begin, give or take the edits.
    begin = F.col("_at") - F.col("_start")
    near = F.exists(
        F.sequence(F.greatest(begin - F.col("_k"), F.lit(1)), F.greatest(begin + F.col("_k"), F.lit(1))),
        lambda i: F.exists(
            F.sequence(F.greatest(F.col("_m") - F.col("_k"), F.lit(0)), F.col("_m") + F.col("_k")),
            lambda n: F.levenshtein(F.substring(F.col("_v"), i, n), F.col("_p")) <= F.col("_k"),
        ),
    )
    similar = words.join(pieces, "_piece").where(near).select("parameter", "characteristic").distinct()
    listed = names.select("parameter", "characteristic").distinct().withColumn("selected", F.lit(True))
    return similar.join(listed, ["parameter", "characteristic"], "left").select(
        "parameter", "characteristic", F.coalesce("selected", F.lit(False)).alias("selected")
    )


def names_report(similar: DataFrame) -> DataFrame:
    """Report rows: per parameter a 'selected' and a 'not selected' section of similar names."""
    return similar.select(
        "parameter",
        F.when(F.col("selected"), F.lit("selected")).otherwise(F.lit("not selected")).alias("section"),
        F.col("characteristic").alias("line"),
    ).orderBy(F.col("parameter").asc_nulls_last(), F.col("section").desc(), F.col("line").asc_nulls_last())


def write_names_report(report: DataFrame, path: str, parameters: Sequence[str]) -> dict[str, str]:
    """One text file per parameter: its selected names under a heading, an empty line, and the others.

    An earlier run's file of the same parameter is replaced. The report is as small as
    the vocabulary. Returns each parameter's file.
    """
    lines: dict[tuple[str, str], set[str]] = {}
    for parameter, section, line in report.collect():
        lines.setdefault((parameter, section), set()).add(line)
    files = {}
    for parameter in parameters:
        listed, others = (sorted(lines.get((parameter, s), ())) for s in ("selected", "not selected"))
        files[parameter] = f"{path}/{parameter.replace('/', '_')}.txt"
        write_text_file(report.sparkSession, files[parameter], ["selected", *listed, "", "not selected", *others])
    return files


__all__ = [
    "crosswalk",
    "vocabulary",
    "select_characteristics",
    "validate_characteristics",
    "invalid_characteristics",
    "similar_characteristics",
    "names_report",
    "write_names_report",
]
