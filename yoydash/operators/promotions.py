"""Promotions that run at the same time, and how units react to price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def promotion_overlaps(scoped: DataFrame) -> DataFrame:
    """Periods in which at least two promotions ran for a product at a site on every day.

    A promotion runs from the first to the last day on which it sold there. Its
    start and the day after its end are events; a running count over them, day
    by day, gives the periods without comparing promotions in pairs.
    """
    item = ["site_number", "product_key"]
    run = Window.partitionBy(*item, "promotion_key")
    sold = (scoped.where("promotion_key IS NOT NULL").groupBy(*item, "promotion_key", F.col("business_date").alias("day"))
            .agg(F.sum("sales_usd").alias("sales"))
            .withColumn("first", F.min("day").over(run)).withColumn("last", F.max("day").over(run)))
    event = lambda day, started, ended, sales: F.struct(day.alias("day"), F.lit(started).alias("started"), F.lit(ended).alias("ended"), sales.alias("sales"))
    nothing = F.lit(None).cast("decimal(28,2)")
    events = F.array_compact(F.array(
        event(F.col("day"), 0, 0, F.col("sales")), F.when(F.col("day") == F.col("first"), event(F.col("day"), 1, 0, nothing)),
        F.when(F.col("day") == F.col("last"), event(F.date_add("day", 1), 0, 1, nothing))))
    days = (sold.select(*item, F.explode(events).alias("e")).groupBy(*item, "e.day")
            .agg(F.sum("e.started").alias("started"), F.sum("e.ended").alias("ended"), F.sum("e.sales").alias("sales")))
    by_day = Window.partitionBy(*item).orderBy("day")
    counted = (days.withColumn("running", F.sum(F.col("started") - F.col("ended")).over(by_day))
               .withColumn("begins", (F.col("running") >= 2) & (F.coalesce(F.lag("running").over(by_day), F.lit(0)) < 2))
               .withColumn("until", F.date_sub(F.lead("day").over(by_day), 1))
               .withColumn("period", F.count_if("begins").over(by_day)).where("running >= 2"))
    # Those running on the first day, and every later start, are different promotions.
    return (counted.groupBy(*item, "period")
            .agg(F.min("day").alias("from_date"), F.max("until").alias("to_date"),
                 F.sum(F.when(F.col("begins"), F.col("running")).otherwise(F.col("started"))).alias("promotions"),
                 F.max("running").alias("most_at_once"), F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,2)").alias("sales_usd"))
            .drop("period"))


def price_response(scoped: DataFrame) -> DataFrame:
    """How units follow price within each category: the slope of log units over log price.

    Every product is compared with itself at the same site, week by week, so
    levels of price and demand cancel out. Moments merge, so no product's weeks
    have to be together for long.
    """
    series = ["unified_category", "site_number", "product_key"]
    weeks = (scoped.where("single_units IS NOT NULL AND sales_usd IS NOT NULL").groupBy(*series, "week_end_date")
             .agg(F.sum("single_units").alias("units"), F.sum("sales_usd").cast("double").alias("sales")).where("units > 0 AND sales > 0"))
    moments = (weeks.select(*series, F.ln(F.col("sales") / F.col("units")).alias("x"), F.ln("units").alias("y")).groupBy(*series)
               .agg(F.count("*").alias("n"), F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx")).where("n >= 2"))
    xx, xy = F.sum(F.col("xx") * F.col("n")), F.sum(F.col("xy") * F.col("n"))
    return moments.groupBy("unified_category").agg(
        F.count("*").alias("series_count"), F.sum("n").alias("week_count"), F.when(xx >= 1e-12, xy / xx).alias("response"))
