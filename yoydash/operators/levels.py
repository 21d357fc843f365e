"""Lasting changes in the level of site sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def site_level_shifts(ledger: DataFrame, last_week: dt.date, min_explained: float = 0.5, min_weeks: int = 13) -> DataFrame:
    """Sites whose sales moved to a new level against the chain, and the week in which they did.

    A week's level is the site's sales over the average site's, so seasons
    cancel out. The shift is where two constant levels fit a site's weeks best;
    running sums over the weeks compare all splits in one pass. ``explained`` is
    the share of the variation that the two levels account for.
    """
    weekly = (ledger.where((F.col("week_end_date") <= F.lit(last_week)) & F.col("sales_usd").isNotNull())
              .groupBy("site_number", "week_end_date").agg(F.sum("sales_usd").cast("double").alias("sales")))
    chain = weekly.groupBy("week_end_date").agg(F.avg("sales").alias("mean")).where("mean > 0")
    site = Window.partitionBy("site_number")
    upto, before = site.orderBy("week_end_date"), site.orderBy("week_end_date").rowsBetween(Window.unboundedPreceding, -1)
    levels = (weekly.join(chain, "week_end_date").withColumn("level", F.col("sales") / F.col("mean"))
              .withColumn("overall", F.avg("level").over(site)).withColumn("weeks", F.count("*").over(site))
              .where(F.col("weeks") >= 2 * min_weeks).withColumn("off", F.col("level") - F.col("overall")))
    splits = levels.select(
        "site_number", "week_end_date", "overall", "weeks", (F.row_number().over(upto) - 1).alias("n"),
        F.sum("off").over(before).alias("gone"), F.sum(F.col("off") * F.col("off")).over(site).alias("all"))
    later = F.col("weeks") - F.col("n")
    gain = F.col("gone") * F.col("gone") * (1 / F.col("n") + 1 / later)
    best = Window.partitionBy("site_number").orderBy(F.desc("gain"), "week_end_date")
    return (splits.where((F.col("n") >= min_weeks) & (later >= min_weeks) & (F.col("all") > 1e-18 * F.col("weeks")))
            .withColumn("gain", gain).withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
            .select("site_number", F.col("week_end_date").alias("shift_week"), (F.col("overall") + F.col("gone") / F.col("n")).alias("level_before"),
                    (F.col("overall") - F.col("gone") / later).alias("level_after"), (F.col("gain") / F.col("all")).alias("explained"))
            .where(F.col("explained") >= min_explained))
