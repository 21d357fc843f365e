"""Site attributes as dated versions, from notices that arrive in any order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("business_unit", "region", "market")


def reported_values(notices: DataFrame) -> DataFrame:
    """One row per site and effective date: each attribute's value with the time it was received.

    The value received last counts, the greatest among those received together.
    Rows of the result can be reduced again together with further ones.
    """
    return notices.groupBy("site_number", "effective_date").agg(*[F.max(a).alias(a) for a in ATTRIBUTES])


def from_notices(site_change: DataFrame) -> DataFrame:
    """Notices in the form that :func:`reported_values` reduces; attributes that a notice leaves alone are null."""
    return site_change.select("site_number", "effective_date", *[
        F.when(F.col(a).isNotNull(), F.struct("received_at", F.col(a).alias("value"))).alias(a) for a in ATTRIBUTES])


def site_versions(reported: DataFrame) -> DataFrame:
    """The longest periods in which no attribute of a site changes, numbered by date.

    Every attribute is carried forward on its own until a later date reports it
    again. The last version has no ``valid_to``.
    """
    by_date = Window.partitionBy("site_number").orderBy("effective_date")
    carried = reported.select("site_number", F.col("effective_date").alias("valid_from"), *[
        F.last(f"{a}.value", ignorenulls=True).over(by_date).alias(a) for a in ATTRIBUTES])
    order = Window.partitionBy("site_number").orderBy("valid_from")
    same = reduce(lambda x, y: x & y, [F.col(a).eqNullSafe(F.lag(a).over(order)) for a in ATTRIBUTES])
    first = F.row_number().over(order) == 1
    return (carried.withColumn("_starts", first | ~same).where("_starts")
            .select("site_number", F.row_number().over(order).alias("version"), "valid_from",
                    F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), *ATTRIBUTES))
