"""URL filtering by rules and by templates of paths.

Given rules decide the urls they fit. They also label those urls, and the rest is judged by what
the labels say about urls that look alike. For each host the paths form a tree; segments that vary
(they have digits, or few pages share them) become wildcards. Branches of different hosts are merged
if they have the same template and take up a similar share of their host's pages, which is known for
labelled and unlabelled ones. A merged branch is rejected if the smoothed share of blocked pages
among its labelled ones is above one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case. Path:
    then up to ``?``, ``#`` or the end. Both are empty for a null or a url without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls. A rule such as
    ``("block", "example.com/en/")`` fits its host and all subdomains, from its path on."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _segments(path: Column) -> Column:
    """The path's segments; those with digits are wildcards."""
    return F.transform(F.split(F.btrim(path, F.lit("/")), "/+"), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def _templates(shapes: DataFrame, min_share: float) -> DataFrame:
    """Add ``template``: going down level by level, segments that few pages of their branch share become wildcards."""
    shapes = staged(shapes.withColumns({"template": F.col("segments"), "depth": F.size("segments")}), "url-shapes")
    for level in range(shapes.agg(F.max("depth")).first()[0] or 0):
        nodes = shapes.where(F.col("depth") > level).groupBy("host", "depth", F.slice("template", 1, level + 1).alias("node")).agg(F.sum("pages").alias("pages"))
        branches = nodes.groupBy("host", "depth", F.slice("node", 1, level).alias("branch")).agg(F.sum("pages").alias("all_pages"))
        rare = (nodes.withColumn("branch", F.slice("node", 1, level)).join(branches, ["host", "depth", "branch"])
                .where(F.col("pages") < min_share * F.col("all_pages")).select("host", "depth", "node", F.lit(True).alias("rare")))
        wild = F.transform("template", lambda s, n: F.when(n == level, F.lit("*")).otherwise(s))
        shapes = staged(shapes.withColumn("node", F.slice("template", 1, level + 1)).join(rare, ["host", "depth", "node"], "left")
                        .withColumn("template", F.when(F.col("rare"), wild).otherwise(F.col("template"))).drop("rare", "node"), "url-shapes")
    return shapes


def rejected_templates(labelled: DataFrame, min_share: float = 0.01, smoothing: float = 10.0, classes: int = 10) -> DataFrame:
    """Templates to reject, from rows (``host``, ``segments``, ``blocked``: 0, 1 or null).

    Returns (``host``, ``segments``), one row for each distinct pair whose template is rejected.
    ``classes`` is the number of steps in which shares of a host's pages are told apart, on a scale on
    which chance moves large and small shares alike.
    """
    shapes = _templates(labelled.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("known"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")), min_share)
    hosts = shapes.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    share = F.asin(F.sqrt(F.col("pages") / F.col("host_pages"))) / F.asin(F.lit(1.0))
    branches = (shapes.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("pages", "known", "bad")])
                .join(hosts, "host").withColumn("class", F.floor(share * classes)))
    totals = shapes.agg(F.sum("bad"), F.sum("known")).first()
    prior = totals[0] / totals[1] if totals[1] else 0.0
    judged = (branches.groupBy("template", "class").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
              .where((F.col("known") > 0) & ((F.col("bad") + smoothing * prior) / (F.col("known") + smoothing) > 0.5)))
    rejected = branches.join(judged, ["template", "class"], "left_semi").select("host", "template")
    return shapes.join(rejected, ["host", "template"], "left_semi").select("host", "segments")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_column: str = "page_id",
               url_column: str = "url", **settings) -> DataFrame:
    """One row per input row: its id, ``host``, ``path``, ``rule`` (or null) and ``verdict``.

    Urls that no rule fits are allowed if no similar branch has labelled pages: there is no evidence
    against them. Null and malformed urls have an empty host and path and are judged the same way.
    Other columns are ignored.
    """
    host, path = host_and_path(F.col(url_column))
    parsed = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({"rule": rule, "ruled": verdict, "segments": _segments(F.col("path"))})
    rejected = rejected_templates(parsed.select(
        "host", "segments", F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("int")).alias("blocked")), **settings)
    return (parsed.join(rejected.withColumn("rejected", F.lit(True)), ["host", "segments"], "left")
            .select(F.col("id").alias(id_column), "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict")))
