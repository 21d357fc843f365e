"""Franchise lookup, business-unit repair, scoping and the fiscal calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.joins import bounded_broadcast
from yoydash.functions.windows import ReportWindows


def franchise_sites(site_info: DataFrame, config: ReportConfig) -> DataFrame:
    """Distinct (site, region, division, business-unit name) rows of franchise divisions."""
    return (site_info
            .where(F.col("division_desc").isin(*config.franchise_divisions))
            .select("site_number", "region_id", "division_desc", "bu_simplified_name")
            .distinct())


def repair_business_unit(sales: DataFrame, franchise: DataFrame, config: ReportConfig) -> DataFrame:
    """Give franchise sales reported under the unknown business unit their franchise's name.

    Sales are matched to franchise rows on site **and** region. Every match
    yields a row (a site listed under two divisions doubles its lines), a sale
    without a match is kept once. ``business_unit_raw`` keeps the reported value.
    The franchise lookup is broadcast when its size allows, so the sales side is
    never shuffled for this join.
    """
    lookup = bounded_broadcast(
        franchise.select(F.col("site_number").alias("_fr_site"),
                         F.col("region_id").alias("_fr_region"),
                         F.col("bu_simplified_name").alias("_fr_bu")),
        config.broadcast_max_rows)
    joined = sales.join(lookup, (sales["site_number"] == lookup["_fr_site"])
                        & (sales["region"] == lookup["_fr_region"]), "left")
    repaired = (F.when((F.col("business_unit") == config.unknown_business_unit)
                       & F.col("_fr_site").isNotNull(), F.col("_fr_bu"))
                .otherwise(F.col("business_unit")))
    return (joined
            .withColumn("business_unit_raw", F.col("business_unit"))
            .withColumn("business_unit", repaired)
            .drop("_fr_site", "_fr_region", "_fr_bu"))


def known_business_unit(config: ReportConfig):
    """Null-rejecting test: the repaired unit is present and not the sentinel."""
    return F.coalesce(F.col("business_unit") != config.unknown_business_unit, F.lit(False))


def scope_sales(sales: DataFrame, franchise: DataFrame, config: ReportConfig,
                start, end) -> DataFrame:
    """In-scope categories, business dates in ``[start, end]``, repaired known unit.

    The category and date predicates are applied before the repair join so they
    reach the Parquet scan; only the unit test has to wait for the join.
    """
    narrowed = sales.where(F.col("unified_category").isin(*config.categories)
                           & F.col("business_date").between(F.lit(start), F.lit(end)))
    return repair_business_unit(narrowed, franchise, config).where(known_business_unit(config))


def fiscal_calendar(calendar_date: DataFrame, fiscal_week: DataFrame, fiscal_period: DataFrame,
                    windows: ReportWindows, shift_days: int = 364) -> DataFrame:
    """One row per day of both windows with its fiscal week and last-year dates.

    The result has one row per calendar day in a two-year window, so it is small
    by construction and safe to broadcast into the sales joins.
    """
    days = calendar_date.where(F.col("calendar_date").between(F.lit(windows.py_start), F.lit(windows.end)))
    weeks = fiscal_week.select("fiscal_week_key", "fiscal_period_key", "fiscal_week_end_date",
                               "fiscal_week_number")
    periods = fiscal_period.select("fiscal_period_key", "fiscal_year_key")
    return (days.select("calendar_date", "fiscal_week_key")
            .join(weeks, "fiscal_week_key", "inner")
            .join(periods, "fiscal_period_key", "inner")
            .select(F.col("calendar_date").alias("business_date"),
                    F.col("fiscal_week_end_date").alias("week_end_date"),
                    F.col("fiscal_year_key").cast("int").alias("fiscal_year"),
                    F.col("fiscal_week_number").cast("int").alias("fiscal_week"))
            .withColumn("fiscal_year_week", F.concat_ws("-", "fiscal_year", "fiscal_week"))
            .withColumn("same_day_ly", F.date_sub("business_date", shift_days))
            .withColumn("same_week_end_ly", F.date_sub("week_end_date", shift_days)))


def align_prior_year(py_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Give each prior-year sale the fiscal week of the day 364 days later.

    Sales whose shifted day is missing from the calendar are dropped.
    """
    cal = F.broadcast(calendar.select(
        F.col("same_day_ly").alias("_cal_src"),
        F.col("business_date").alias("aligned_date"),
        F.col("week_end_date").alias("_cal_week"),
        F.col("fiscal_year").alias("_cal_year"),
        F.col("fiscal_week").alias("_cal_fw")))
    joined = py_sales.join(cal, py_sales["business_date"] == cal["_cal_src"], "inner")
    return (joined
            .withColumn("week_end_date", F.col("_cal_week"))
            .withColumn("fiscal_year", F.col("_cal_year"))
            .withColumn("fiscal_week", F.col("_cal_fw"))
            .drop("_cal_src", "_cal_week", "_cal_year", "_cal_fw"))
