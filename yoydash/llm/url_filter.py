"""Judge web addresses by explicit rules and, beyond them, by a tree of path templates.

Per host, the tree grows one path segment at a time. Segments seen on few
pages are variable and become a wildcard; branches whose share of blocked
pages does not differ statistically from their siblings' merge into it. A leaf
is a template such as ``/de/*``. Templates whose labelled pages are blocked
almost without exception, after smoothing, are rejected with all their pages.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yoydash.llm.text import ascii_lower

ANY = "*"


@dataclasses.dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[UrlRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its name and verdict."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _differs(part: str, whole: str) -> Column:
    """Whether a branch's share of ``part`` differs from its siblings' at two standard errors."""
    n, rest = F.col("pages"), F.col("all_pages") - F.col("pages")
    pooled = F.col(whole) / F.col("all_pages")
    error = F.sqrt(pooled * (1 - pooled) * (1 / n + F.try_divide(F.lit(1.0), rest)))
    gap = F.abs(F.col(part) / n - F.try_divide(F.col(whole) - F.col(part), rest))
    return F.coalesce((error > 0) & (gap > 2 * error), F.lit(False))


def grow_templates(shapes: DataFrame, depth: int, min_pages: int) -> DataFrame:
    """Add ``template`` to rows of ``host``, ``segments``, ``pages``, ``blocked`` and ``allowed``."""
    grown = shapes.withColumn("template", F.lit(""))
    for level in range(depth):
        segment = F.get("segments", F.lit(level)) if level < depth - 1 else F.nullif(
            F.array_join(F.slice("segments", depth, F.greatest(F.size("segments"), F.lit(1))), "/"), F.lit(""))
        grown = grown.withColumn("segment", segment)
        branches = (grown.where(F.col("segment").isNotNull()).groupBy("host", "template", "segment")
                    .agg(*[F.sum(c).alias(c) for c in ("pages", "blocked", "allowed")]))
        siblings = branches.groupBy("host", "template").agg(
            *[F.sum(c).alias(f"all_{c}") for c in ("pages", "blocked", "allowed")])
        own = (branches.join(siblings, ["host", "template"])
               .where((F.col("pages") >= min_pages)
                      & (_differs("blocked", "all_blocked") | _differs("allowed", "all_allowed")))
               .select("host", "template", "segment", F.lit(True).alias("own")))
        grown = (grown.join(own, ["host", "template", "segment"], "left")
                 .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(
                     F.concat("template", F.lit("/"), F.when(F.col("own"), F.col("segment")).otherwise(F.lit(ANY)))))
                 .drop("own", "segment"))
    return grown


def judge_urls(pages: DataFrame, rules: list[UrlRule], labels: Column | None = None, depth: int = 3,
               min_pages: int = 5, purity: float = 0.9) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``template``. Pages under a rule are labelled by it; other
    pages by ``labels``, an optional boolean column (true: blocked). A template
    is rejected if (blocked + 1) / (labelled + 2) reaches ``purity``, so one
    without labels is allowed. Segments past ``depth`` are read as one.

    A null address, or one without ``://``, has an empty host and path and no
    rule. Repeated rows each get a row. An empty table gives an empty result.
    """
    known = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          (labels if labels is not None else F.lit(None)).cast("boolean").alias("label"))
             .withColumn("found", matching_rule(rules))
             .withColumn("bad", F.coalesce(F.col("found.verdict") == "block", F.col("label")))
             # Numbers are variable by nature; folding them here keeps the tree small.
             .withColumn("shape", F.regexp_replace("path", "[0-9]+", "#")))
    shapes = (known.groupBy("host", "shape")
              .agg(F.count("*").alias("pages"), F.count_if("bad").alias("blocked"), F.count_if(~F.col("bad")).alias("allowed"))
              .withColumn("segments", F.filter(F.split("shape", "/"), lambda s: s != "")))
    grown = grow_templates(shapes, depth, min_pages)
    judged = grown.groupBy("host", "template").agg(
        ((F.sum("blocked") + 1) / (F.sum("blocked") + F.sum("allowed") + 2) >= purity).alias("rejected"))
    by_shape = (grown.select("host", "template", "shape").join(judged, ["host", "template"])
                .select("host", "shape", "template", "rejected"))
    return (known.join(by_shape, ["host", "shape"])
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
                    "template"))
