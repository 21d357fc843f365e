"""Weekly current-year versus prior-year comparison.

The comparison reads the sales of both windows in one scan and aggregates
once. Each scoped line is expanded into the periods it belongs to (two for
the day both windows share), prior-year lines take the fiscal week of the
day 364 days later from a broadcast calendar, and a single grouped sum puts
both years side by side. Rows of one year contribute zeros to the other
year's measures, which reproduces a null-safe full outer join of two yearly
rollups without ever running one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.columns import clean_brand, item_upc_desc
from yoydash.functions.windows import ReportWindows

SITE_COLUMNS = ("site_number", "country", "state", "business_unit", "region", "market",
                "latitude", "longitude")
WEEK_COLUMNS = ("week_end_date", "fiscal_year", "fiscal_week")
HIERARCHY_COLUMNS = ("unified_department", "unified_category", "unified_sub_category",
                     "department_desc", "category_desc", "sub_category_desc")
PRODUCT_COLUMNS = ("product_key", "item_upc_desc", "item_desc", "brand", "manufacturer",
                   "size_desc", "package_qty")
PROMOTION_COLUMNS = ("promotion_key", "promotion_id", "promotion_desc", "promotion_type")

# The 29 columns of one weekly comparison row's key.
GRAIN = (SITE_COLUMNS + WEEK_COLUMNS + HIERARCHY_COLUMNS + PRODUCT_COLUMNS
         + ("sys_environment_name",) + PROMOTION_COLUMNS)
# The part of it that the site dimension and the same-site status behind it depend on.
SITE_GRAIN = SITE_COLUMNS + ("week_end_date", "unified_category", "unified_sub_category", "item_desc", "brand", "manufacturer")
MEASURES = ("units_cy", "units_py", "sales_cy", "sales_py")


def grain_columns(week_source: str | None = None) -> list[Column]:
    """Grain expressions over a sales line; week columns optionally from a struct."""
    cols: list[Column] = []
    for name in GRAIN:
        if name == "item_upc_desc":
            cols.append(item_upc_desc().alias(name))
        elif name == "brand":
            cols.append(clean_brand().alias(name))
        elif name == "sys_environment_name":
            cols.append(F.col("environment_name").alias(name))
        elif week_source and name in WEEK_COLUMNS:
            cols.append(F.col(f"{week_source}.{name}").alias(name))
        else:
            cols.append(F.col(name))
    return cols


def weekly_current(cy_sales: DataFrame) -> DataFrame:
    """Current-year lines summed by grain in each sale's own fiscal week."""
    return (cy_sales.groupBy(*grain_columns())
            .agg(F.sum("single_units").alias("units_cy"), F.sum("sales_usd").alias("sales_cy")))


def weekly_prior(aligned_py_sales: DataFrame, units_col: str = "package_qty") -> DataFrame:
    """Prior-year lines summed by grain in the aligned fiscal week.

    Units are summed from ``units_col``; historically that is the pack quantity.
    """
    return (aligned_py_sales.groupBy(*grain_columns())
            .agg(F.sum(units_col).alias("units_py"), F.sum("sales_usd").alias("sales_py")))


def _aligned(scoped: DataFrame, calendar: DataFrame) -> DataFrame:
    """Scoped lines with the fiscal week of the day 364 days later (null when that day is missing)."""
    cal = F.broadcast(calendar.select(
        F.col("same_day_ly").alias("_py_day"),
        F.col("week_end_date").alias("_py_week_end"),
        F.col("fiscal_year").alias("_py_year"),
        F.col("fiscal_week").alias("_py_week")))
    return scoped.join(cal, scoped["business_date"] == cal["_py_day"], "left")


def _periods(windows: ReportWindows) -> list[Column]:
    """The current-year and prior-year memberships of a line, as nullable structs."""
    day = F.col("business_date")
    cy = F.when(windows.in_cy(day), F.struct(
        F.lit(True).alias("is_cy"), F.col("week_end_date"), F.col("fiscal_year"), F.col("fiscal_week")))
    py = F.when(windows.in_py(day) & F.col("_py_day").isNotNull(), F.struct(
        F.lit(False).alias("is_cy"), F.col("_py_week_end").alias("week_end_date"),
        F.col("_py_year").alias("fiscal_year"), F.col("_py_week").alias("fiscal_week")))
    return [cy, py]


def _sum_years(periods: DataFrame, keys: list[Column], config: ReportConfig) -> DataFrame:
    is_cy = F.col("_period.is_cy")
    zero_units = F.lit(0.0)
    zero_money = F.lit(0).cast("decimal(18,2)")
    sales = F.col("sales_usd").cast("decimal(18,2)")
    return (periods
            .groupBy(*keys)
            .agg(F.sum(F.when(is_cy, F.col("single_units")).otherwise(zero_units)).alias("units_cy"),
                 F.sum(F.when(~is_cy, F.col(config.py_units_col).cast("double"))
                       .otherwise(zero_units)).alias("units_py"),
                 F.sum(F.when(is_cy, sales).otherwise(zero_money)).alias("sales_cy"),
                 F.sum(F.when(~is_cy, sales).otherwise(zero_money)).alias("sales_py"))
            .withColumn("sales_cy", F.col("sales_cy").cast("decimal(38,2)"))
            .withColumn("sales_py", F.col("sales_py").cast("decimal(38,2)")))


def compare_periods(scoped: DataFrame, calendar: DataFrame, windows: ReportWindows,
                    config: ReportConfig) -> DataFrame:
    """One row per grain with both years' units and sales.

    ``scoped`` holds the repaired, in-scope lines of both windows. Current-year
    lines keep their own fiscal week, prior-year lines take the week of the
    aligned calendar day and are dropped when that day is missing.
    """
    return _sum_years(_in_periods(scoped, calendar, windows), grain_columns("_period"), config)


def _in_periods(scoped: DataFrame, calendar: DataFrame, windows: ReportWindows) -> DataFrame:
    """Scoped lines, once for each year they count in."""
    return _aligned(scoped, calendar).withColumn("_period", F.explode(F.array_compact(F.array(*_periods(windows)))))


def day_periods(days: DataFrame, calendar: DataFrame, windows: ReportWindows) -> DataFrame:
    """In which year and week :func:`compare_periods` counts sales of these days."""
    return _in_periods(days, calendar, windows).select("business_date", "_period.*")


def site_weeks(scoped: DataFrame, calendar: DataFrame, windows: ReportWindows) -> DataFrame:
    """The site-weeks that :func:`compare_periods` has rows for."""
    return _in_periods(scoped, calendar, windows).select("site_number", "_period.week_end_date").distinct()


def compare_report_dates(scoped: DataFrame, calendar: DataFrame, dated: list[tuple], config: ReportConfig,
                         columns: tuple[str, ...] = GRAIN) -> DataFrame:
    """The weekly comparison of several report dates at once, keyed by ``as_of``.

    ``dated`` lists ``(as_of, windows)``; ``scoped`` and ``calendar`` must cover
    the union of the windows. Windows only move forward from one report date to
    the next, so a day counts in an unbroken run of them. Lines are summed by
    the grain ``columns`` and that run first, and only the sums are repeated per
    report date. A week at the edge of a window can come in two parts, which add up.
    """
    dated = sorted(dated)
    day = F.col("business_date")

    def run(member, **period) -> Column:
        inside = [F.when(member(w), F.lit(as_of)) for as_of, w in dated]
        ends = (inside[0], inside[0]) if len(inside) == 1 else (F.least(*inside), F.greatest(*inside))
        return F.when(ends[0].isNotNull(), F.struct(
            ends[0].alias("first"), ends[1].alias("last"), *[c.alias(name) for name, c in period.items()]))

    cy = run(lambda w: w.in_cy(day), is_cy=F.lit(True), week_end_date=F.col("week_end_date"),
             fiscal_year=F.col("fiscal_year"), fiscal_week=F.col("fiscal_week"))
    py = run(lambda w: w.in_py(day) & F.col("_py_day").isNotNull(), is_cy=F.lit(False), week_end_date=F.col("_py_week_end"),
             fiscal_year=F.col("_py_year"), fiscal_week=F.col("_py_week"))
    periods = _aligned(scoped, calendar).withColumn("_period", F.explode(F.array_compact(F.array(cy, py))))
    grain = [c for name, c in zip(GRAIN, grain_columns("_period")) if name in columns]
    sums = _sum_years(periods, [F.col("_period.first").alias("_first"), F.col("_period.last").alias("_last"), *grain], config)
    dates = F.filter(F.array(*[F.lit(as_of) for as_of, _ in dated]), lambda d: d.between(F.col("_first"), F.col("_last")))
    return sums.withColumn("as_of", F.explode(dates)).drop("_first", "_last")
