"""Product ranges as sketches that can be joined, intersected and subtracted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.functions.windows import ReportWindows

#: Sketches keep up to 2 ** 14 products exactly; beyond that, estimates are off by about 1% of the joint range.
PRECISION = 14


def range_sketches(scoped: DataFrame, windows: ReportWindows) -> DataFrame:
    """One sketch of the products sold per market, category and year.

    The day that both years share counts in both. ``scoped`` holds the lines of
    both windows and is read once.
    """
    day = F.col("business_date")
    years = F.array_compact(F.array(F.when(windows.in_cy(day), F.lit("current")), F.when(windows.in_py(day), F.lit("prior"))))
    return (scoped.select("market", "unified_category", F.explode(years).alias("year"), "product_key")
            .groupBy("market", "unified_category", "year").agg(F.theta_sketch_agg("product_key", PRECISION).alias("products")))


def range_changes(sketches: DataFrame, *groups: str) -> DataFrame:
    """Estimated number of products that each group kept, dropped and added between the years."""
    none = F.lit(None).cast("long")
    year = lambda name: F.theta_union_agg(F.when(F.col("year") == name, F.col("products")), PRECISION)
    merged = sketches.groupBy(*groups).agg(year("current").alias("now"), year("prior").alias("before"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), none).cast("long")
    return merged.select(*groups, count(F.theta_intersection("now", "before")).alias("kept"),
                         count(F.theta_difference("before", "now")).alias("dropped"), count(F.theta_difference("now", "before")).alias("added"))
