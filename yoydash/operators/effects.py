"""Why sales moved: price against volume, promotions, and days a site was closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_volume_mix(weekly: DataFrame) -> DataFrame:
    """Price, volume, mix and range effects that add up to each category's sales change.

    Products with units in both years are continuing and carry the first three
    effects; all others carry the range effect.
    """
    def total(col: str):
        return F.coalesce(F.sum(col), F.lit(0))

    products = weekly.groupBy("unified_category", "product_key").agg(
        total("units_cy").cast("double").alias("u1"), total("units_py").cast("double").alias("u0"),
        total("sales_cy").alias("cy"), total("sales_py").alias("py"))
    both = (F.col("u1") > 0) & (F.col("u0") > 0)
    s1, s0 = F.col("cy").cast("double"), F.col("py").cast("double")

    def over(rows, value):
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0.0))

    sums = products.groupBy("unified_category").agg(
        F.sum("cy").cast("decimal(38,2)").alias("sales_cy"), F.sum("py").cast("decimal(38,2)").alias("sales_py"),
        over(both, F.col("u1")).alias("u1"), over(both, F.col("u0")).alias("u0"), over(both, s0).alias("s0"),
        over(both, s1).alias("s1"), over(both, F.col("u1") * s0 / F.col("u0")).alias("at_old_prices"),
        over(~both, s1 - s0).alias("range_effect"))
    old_price = F.coalesce(F.try_divide("s0", "u0"), F.lit(0.0))
    return sums.select(
        "unified_category", "sales_cy", "sales_py", (F.col("s1") - F.col("at_old_prices")).alias("price_effect"),
        ((F.col("u1") - F.col("u0")) * old_price).alias("volume_effect"),
        (F.col("at_old_prices") - F.col("u1") * old_price).alias("mix_effect"), "range_effect")


def promotion_uplift(scoped: DataFrame) -> DataFrame:
    """Units sold under each promotion against the same products' and sites' daily rate without one.

    Products that a site never sold without promotion, or not on balance, have
    no rate to compare with and are left out.
    """
    pair = ["site_number", "product_key", "unified_category"]
    daily = scoped.groupBy(*pair, "promotion_key", "business_date").agg(
        F.coalesce(F.sum("single_units"), F.lit(0.0)).alias("units"))
    sold = daily.groupBy(*pair, "promotion_key").agg(F.sum("units").alias("units"), F.count("*").alias("days"))
    base = F.max(F.when(F.col("promotion_key").isNull(), F.col("units") / F.col("days"))).over(Window.partitionBy(*pair))
    return (sold.withColumn("base", base).where("promotion_key IS NOT NULL AND base > 0")
            .groupBy("promotion_key", "unified_category")
            .agg(F.count("*").alias("pair_count"), F.sum("units").alias("promoted_units"),
                 F.sum(F.col("base") * F.col("days")).alias("expected_units"))
            .withColumn("uplift", F.col("promoted_units") / F.col("expected_units") - 1))


def site_trading_weeks(site_weeks: DataFrame, sales: DataFrame, site_calendar: DataFrame) -> DataFrame:
    """Whether each site traded in each week, was open without sales, or was closed.

    A day counts as closed if any calendar row says so, else as open if one
    does. ``sales`` holds all lines, in scope or not.
    """
    week = ["site_number", "week_end_date"]
    days = site_weeks.select(*week).distinct().withColumn(
        "day", F.explode(F.sequence(F.date_sub("week_end_date", 6), F.col("week_end_date"))))
    spans = (site_calendar.where(F.col("status").isin("Open", "Closed") & F.col("from_date").isNotNull())
             .select(F.col("site_number").alias("site"), "from_date", "to_date", "status").distinct())
    covers = ((F.col("site_number") == F.col("site")) & (F.col("day") >= F.col("from_date"))
              & (F.col("to_date").isNull() | (F.col("day") <= F.col("to_date"))))
    # "Closed" comes before "Open", so the least status of a day decides.
    known = days.join(spans, covers, "left").groupBy(*week, "day").agg(F.min("status").alias("status"))
    sold = sales.select("site_number", F.col("business_date").alias("day"), F.lit(True).alias("sold")).distinct()

    def count(condition, name):
        return F.count_if(condition).cast("int").alias(name)

    closed = F.col("status") == "Closed"
    return (known.join(sold, ["site_number", "day"], "left").groupBy(*week)
            .agg(count(F.col("status") == "Open", "open_days"), count(closed, "closed_days"),
                 count(F.col("status").isNull(), "unknown_days"), count(F.col("sold"), "sale_days"),
                 count(closed & F.col("sold"), "closed_sale_days"))
            .withColumn("week_status", F.when(F.col("sale_days") > 0, "Traded").when(F.col("closed_days") == 7, "Closed")
                        .when(F.col("open_days") > 0, "No sales").otherwise("Unknown")))


def closure_sales_impact(scoped: DataFrame, site_calendar: DataFrame, first: dt.date, last: dt.date,
                         shift_days: int = 364) -> DataFrame:
    """Prior-year sales that each closure between ``first`` and ``last`` leaves without a counterpart.

    Closed days in a row are one closure, however many calendar rows report
    them. ``scoped`` holds the in-scope lines of both years; ``sales_py`` are
    those dated ``shift_days`` before the closed days. Sales on the closed days
    themselves (``sales_cy``) mean that the tills contradict the calendar.
    """
    start = F.greatest("from_date", F.lit(first))
    end = F.least(F.coalesce("to_date", F.lit(last)), F.lit(last))
    closed = (site_calendar.where((F.col("status") == "Closed") & F.col("from_date").isNotNull()
                                  & (F.coalesce("to_date", F.lit(last)) >= F.col("from_date")) & (start <= end))
              .select("site_number", F.explode(F.sequence(start, end)).alias("day")).distinct())
    # Within a run of days, a day less its place in the order is constant.
    place = F.row_number().over(Window.partitionBy("site_number").orderBy("day"))
    runs = closed.withColumn("run", F.date_sub("day", place))
    daily = (scoped.groupBy(F.col("site_number").alias("site"), F.col("business_date").alias("sold_on"))
             .agg(F.sum("sales_usd").alias("sales")))
    # Each closed day looks up two days of sales: itself and its counterpart a year before.
    looked_up = runs.select("site_number", "run", "day", F.explode(F.array(
        F.struct(F.lit(True).alias("now"), F.col("day").alias("at")),
        F.struct(F.lit(False).alias("now"), F.date_sub("day", shift_days).alias("at")))).alias("look"))

    def money(rows, name: str):
        return F.coalesce(F.sum(F.when(rows, F.col("sales"))), F.lit(0)).cast("decimal(28,2)").alias(name)

    return (looked_up.join(daily, (F.col("site_number") == F.col("site")) & (F.col("look.at") == F.col("sold_on")), "left")
            .groupBy("site_number", "run")
            .agg(F.min("day").alias("closed_from"), F.max("day").alias("closed_to"),
                 F.count_if("look.now").cast("int").alias("closed_days"),
                 money(~F.col("look.now"), "sales_py"), money(F.col("look.now"), "sales_cy"))
            .drop("run"))
