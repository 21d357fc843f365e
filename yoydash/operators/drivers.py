"""The combinations of attributes in which a category's sales grew or fell most."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yoydash.sources.sinks import materialize

ATTRIBUTES = ("market", "unified_sub_category", "brand", "manufacturer", "size_desc", "promotion_type")

#: A segment: its category, the attributes it uses (one bit each) and their values; unused ones are null.
SEGMENT = ("unified_category", "used", *ATTRIBUTES)


def _only_used(used: Column) -> list[Column]:
    return [F.when(used.bitwiseAND(1 << i) != 0, F.col(a)).alias(a) for i, a in enumerate(ATTRIBUTES)]


def _same_segment(left: str, right: str) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in SEGMENT])


def large_segments(rows: DataFrame, totals: DataFrame, min_share: float, most_attributes: int) -> DataFrame:
    """All segments of up to ``most_attributes`` attributes that carry ``min_share`` of their category's sales.

    A part of a segment is never larger than the whole, so each level extends
    only the segments that were large enough one level before. At most
    1 / ``min_share`` segments with the same attributes can be, however many
    rows there are.
    """
    found, level = None, rows.withColumn("used", F.explode(F.array(*[F.lit(1 << i) for i in range(len(ATTRIBUTES))])))
    for size in range(1, most_attributes + 1):
        large = materialize(
            level.select("unified_category", "used", *_only_used(F.col("used")), "sales_cy", "sales_py", "volume")
            .groupBy(*SEGMENT).agg(*[F.sum(c).alias(c) for c in ("sales_cy", "sales_py", "volume")])
            .join(F.broadcast(totals), "unified_category")
            .where((F.col("volume") > 0) & (F.col("volume") >= F.lit(min_share).cast("decimal(9,6)") * F.col("all_volume"))))
        found = large if found is None else found.unionByName(large)
        if size < most_attributes:
            whole = F.struct("unified_category", "used", *_only_used(F.col("used")))
            grown = level.withColumn("segment", whole).alias("l").join(
                F.broadcast(large.select(F.struct(*SEGMENT).alias("large"))), _same_segment("segment", "large"), "left_semi")
            higher = F.filter(F.array(*[F.lit(1 << i) for i in range(len(ATTRIBUTES))]), lambda bit: bit > F.col("used"))
            level = (grown.withColumn("_bit", F.explode(higher)).withColumn("used", F.col("used").bitwiseOR(F.col("_bit")))
                     .drop("_bit", "segment"))
    return found


def _excess() -> Column:
    """Sales beyond the category's own pace, in whole cents, halves away from zero."""
    cents = lambda c: (F.col(c) * 100).cast("decimal(18,0)")
    over = (cents("sales_cy") * cents("all_py") - cents("sales_py") * cents("all_cy")).cast("decimal(38,0)")
    return F.signum(over).cast("long") * F.call_function("div", F.abs(over) * 2 + cents("all_py"), cents("all_py") * 2)


def growth_drivers(weekly: DataFrame, min_share: float = 0.02, most_attributes: int = 3, top: int = 10) -> DataFrame:
    """Segments whose sales differ most from what the category's growth would have given them.

    A segment is left out if fewer of its attributes already explain as much in
    the same direction. Categories without prior-year sales are left out.
    """
    zero = lambda c: F.coalesce(c, F.lit(0).cast("decimal(38,2)"))
    sums = [F.sum(zero("sales_cy")).alias("sales_cy"), F.sum(zero("sales_py")).alias("sales_py"),
            F.sum(F.abs(zero("sales_cy")) + F.abs(zero("sales_py"))).alias("volume")]
    rows = materialize(weekly.where("unified_category IS NOT NULL").groupBy("unified_category", *ATTRIBUTES).agg(*sums))
    totals = rows.groupBy("unified_category").agg(
        F.sum("sales_cy").alias("all_cy"), F.sum("sales_py").alias("all_py"), F.sum("volume").alias("all_volume")).where("all_py > 0")
    segments = materialize(large_segments(rows, totals, min_share, most_attributes).withColumn("cents", _excess()).where("cents != 0"))

    # Every way to leave attributes out names a wider segment; all of them are large enough to be known.
    masks = F.filter(F.sequence(F.lit(1), F.lit((1 << len(ATTRIBUTES)) - 1)),
                     lambda m: (m.bitwiseAND(F.col("used")) == m) & (m != F.col("used")))
    parts = segments.select(F.struct(*SEGMENT).alias("segment"), F.col("cents").alias("own"), *SEGMENT).withColumn("used", F.explode(masks))
    wider = parts.select("segment", "own", F.struct("unified_category", "used", *_only_used(F.col("used"))).alias("part"))
    known = segments.select(F.struct(*SEGMENT).alias("known"), "cents")
    explained = wider.join(known, _same_segment("part", "known")).where("sign(own) = sign(cents) AND abs(cents) >= abs(own)").select("segment")
    left = segments.withColumn("own_segment", F.struct(*SEGMENT)).join(explained, _same_segment("own_segment", "segment"), "left_anti")

    best = Window.partitionBy("unified_category").orderBy(F.desc(F.abs("cents")))
    names = F.array_join(F.array_compact(F.array(*[F.when(F.col("used").bitwiseAND(1 << i) != 0, a) for i, a in enumerate(ATTRIBUTES)])), ",")
    return (left.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= top)
            .select("unified_category", names.alias("attributes"), *ATTRIBUTES, F.col("sales_cy").cast("decimal(38,2)"),
                    F.col("sales_py").cast("decimal(38,2)"), (F.col("cents").cast("decimal(38,0)") / 100).cast("decimal(38,2)").alias("excess")))
