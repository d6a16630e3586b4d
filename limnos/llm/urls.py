"""URL filter: listed rules first, then a tree of path templates per host."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.session import materialize


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty if it is NULL or has no `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both NULL if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _share(blocked: Column, labelled: Column, prior: Column, strength: float) -> Column:
    return (blocked + strength * prior) / (labelled + strength)


def path_templates(paths: DataFrame, depth: int = 6, min_labelled: int = 5, z: float = 3.0, strength: float = 10.0) -> DataFrame:
    """Template and smoothed blocked share of every distinct (host, path).

    `paths` has host, path, labelled and blocked counts. The tree grows one segment at a
    time. A branch with `min_labelled` labels keeps its own segment if its blocked share
    differs from that of all its parent's pages by more than `z` standard errors; those
    that do not differ are merged under `+`. Segments too variable to gather as many
    labels are merged under `*`. A branch of `min_labelled` paths without any label is no
    such segment and stays by itself, as its neighbours' labels do not speak for it.
    Segments beyond `depth` do not split templates further. A template's share is drawn
    towards its host's, and that towards one half; without labels it is one half.
    """
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tree = materialize(paths.select("*", segments.alias("segments"), F.lit("").alias("template")), "url-paths")
    for level in range(depth):
        segment = F.get("segments", F.lit(level))
        below = tree.where(segment.isNotNull())
        parents = below.where("labelled > 0").groupBy("host", "template")
        parents = parents.agg(F.sum("labelled").alias("all"), (F.sum("blocked") / F.sum("labelled")).alias("share"))
        children = below.groupBy("host", "template", segment.alias("segment")).agg(*sums, F.count("*").alias("paths"))
        silent = (F.col("labelled") == 0) & (F.col("paths") >= min_labelled)
        error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), 1 / F.col("all")) / F.col("labelled"))
        differs = F.abs(F.col("blocked") / F.col("labelled") - F.col("share")) > z * error
        branches = children.where((F.col("labelled") >= min_labelled) | silent).join(parents, ["host", "template"])
        name = F.when(silent | differs, F.col("segment")).otherwise("+")
        branches = materialize(branches.select("host", "template", "segment", name.alias("name")), "url-branches")
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("name", F.lit("*"))))
        joined = tree.withColumn("segment", segment).join(branches, ["host", "template", "segment"], "left")
        tree = materialize(joined.select(*paths.columns, "segments", F.concat("template", step).alias("template")), "url-paths")

    hosts = tree.groupBy("host").agg(*sums)
    hosts = materialize(hosts.select("host", _share(F.col("blocked"), F.col("labelled"), F.lit(0.5), strength).alias("prior")), "url-hosts")
    shares = tree.groupBy("host", "template").agg(*sums).join(hosts, "host")
    share = F.when(F.col("labelled") > 0, _share(F.col("blocked"), F.col("labelled"), F.col("prior"), strength)).otherwise(0.5)
    shares = materialize(shares.select("host", "template", share.alias("blocked_share")), "url-templates")
    return tree.join(shares, ["host", "template"]).select("host", "path", "template", "blocked_share")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, max_blocked: float = 0.8) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict, template, blocked_share.

    A fitting rule decides. The pages so decided are the labels of the template tree,
    which blocks the others where the template's smoothed blocked share exceeds
    `max_blocked`. NULL URLs and those without `://` have an empty host and path and
    are judged like any other. Repeated rows are returned as often as they occur.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    name, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    ruled = materialize(split.withColumns({"rule": name, "listed": verdict}), "ruled-urls")
    paths = ruled.groupBy("host", "path").agg(F.count("listed").alias("labelled"), F.count_if(F.col("listed") == "block").alias("blocked"))
    templates = materialize(path_templates(paths), "path-templates")
    learned = F.when(F.col("blocked_share") > max_blocked, "block").otherwise("allow")
    return ruled.join(templates, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("listed", learned).alias("verdict"), "template", "blocked_share"
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL filter's verdict on every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
