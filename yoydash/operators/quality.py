"""Checks and audits that explain what the refresh keeps, drops or multiplies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.joins import bounded_broadcast
from yoydash.functions.ordering import least_key, pick_one
from yoydash.functions.windows import ReportWindows
from yoydash.operators import periods
from yoydash.sources.tables import Sources

# Preference among deliveries of one sale line: latest load, then the larger
# value, then the smaller identifiers; nulls rank lowest throughout.
LATEST_VERSION_ORDER = (
    ("loaded_at", "desc"),
    ("sales_usd", "desc"),
    ("single_units", "desc"),
    ("site_number", "asc"),
    ("business_date", "asc"),
    ("product_key", "asc"),
    ("promotion_key", "asc"),
)

REQUIRED_SALE_FIELDS = ("sale_line_id", "site_number", "business_date", "product_key", "unified_category",
                        "single_units", "sales_usd")


def _key_text(*cols: str):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _duplicates(df: DataFrame, lookup: str, keys: tuple[str, ...]) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(lookup).alias("lookup"), _key_text(*keys).alias("key_text"), "row_count"))


def validate_lookups(sources: Sources, config: ReportConfig) -> DataFrame:
    """Lookup keys that match more than one row and would multiply sales."""
    franchise = periods.franchise_sites(sources.site_info, config)
    return (_duplicates(franchise, "franchise", ("site_number", "region_id"))
            .unionByName(_duplicates(sources.brand_mapping, "brand_mapping",
                                     ("brand_desc", "country", "category")))
            .unionByName(_duplicates(sources.site_fixture, "site_fixture", ("site_number",))))


def full_calendar(sources: Sources) -> DataFrame:
    """Every calendar day with its fiscal week end, year and week number (missing parts null)."""
    weeks = sources.fiscal_week.select("fiscal_week_key", "fiscal_period_key", "fiscal_week_end_date",
                                       "fiscal_week_number")
    return (sources.calendar_date.select("calendar_date", "fiscal_week_key")
            .join(weeks, "fiscal_week_key", "left")
            .join(sources.fiscal_period.select("fiscal_period_key", "fiscal_year_key"), "fiscal_period_key",
                  "left")
            .select("calendar_date", "fiscal_week_key", "fiscal_period_key", "fiscal_week_end_date",
                    "fiscal_week_number", "fiscal_year_key",
                    F.col("fiscal_week_end_date").isNotNull().alias("_has_week"),
                    F.col("fiscal_year_key").isNotNull().alias("_has_period")))


def annotate_validation(sources: Sources, config: ReportConfig) -> DataFrame:
    """Every sales line with ``reason``: the first integrity rule it breaks, or null.

    The calendar holds one row per day, so it is broadcast after a size check
    and the sales side streams through without a shuffle.
    """
    cal = bounded_broadcast(full_calendar(sources).select(
        F.col("calendar_date").alias("_day"), F.col("fiscal_week_end_date").alias("_cal_week_end"),
        F.col("fiscal_year_key").alias("_cal_year"), F.col("fiscal_week_number").alias("_cal_week")),
        config.broadcast_max_rows)
    sales = sources.pos_sales
    joined = sales.join(cal, sales["business_date"] == cal["_day"], "left")
    missing = F.lit(False)
    for c in REQUIRED_SALE_FIELDS:
        missing = missing | F.col(c).isNull()
    mismatch = (~F.col("week_end_date").eqNullSafe(F.col("_cal_week_end"))
                | ~F.col("fiscal_year").eqNullSafe(F.col("_cal_year"))
                | ~F.col("fiscal_week").eqNullSafe(F.col("_cal_week")))
    reason = (F.when(missing, "missing_field")
              .when(F.col("_day").isNull(), "no_calendar_day")
              .when(mismatch, "week_mismatch"))
    return (joined.withColumn("reason", reason)
            .drop("_day", "_cal_week_end", "_cal_year", "_cal_week"))


def sales_row_validation(sources: Sources, config: ReportConfig) -> DataFrame:
    """Sales lines that break an integrity rule, with the first rule they break."""
    return annotate_validation(sources, config).where(F.col("reason").isNotNull())


def calendar_coverage_check(sources: Sources, config: ReportConfig, windows: ReportWindows) -> DataFrame:
    """Days of both windows the fiscal calendar cannot resolve, and the prior-year lines each drops."""
    spark = sources.pos_sales.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(windows.py_start), F.lit(windows.end)))
                                 .alias("missing_date"))
    cal = full_calendar(sources).select(F.col("calendar_date").alias("missing_date"), "_has_week",
                                        "_has_period")
    resolved = days.join(cal, "missing_date", "left")
    reason = (F.when(F.col("_has_week").isNull(), "no_day")
              .when(~F.col("_has_week"), "no_week")
              .when(~F.col("_has_period"), "no_period"))
    gaps = resolved.withColumn("reason", reason).where(F.col("reason").isNotNull())
    lost = (sources.pos_sales
            .where(F.col("unified_category").isin(*config.categories)
                   & F.col("business_date").between(F.lit(windows.py_start), F.lit(windows.end)))
            .groupBy(F.date_add("business_date", config.window_days).alias("missing_date"))
            .agg(F.count(F.lit(1)).alias("py_rows_lost")))
    return (gaps.join(lost, "missing_date", "left")
            .select("missing_date", "reason", F.coalesce("py_rows_lost", F.lit(0)).cast("long")
                    .alias("py_rows_lost")))


def unrepaired_business_units(sources: Sources, config: ReportConfig, windows: ReportWindows) -> DataFrame:
    """Sites whose in-scope lines are dropped because the unit stays unknown or null."""
    narrowed = sources.pos_sales.where(F.col("unified_category").isin(*config.categories)
                                       & windows.in_either(F.col("business_date")))
    repaired = periods.repair_business_unit(narrowed, periods.franchise_sites(sources.site_info, config),
                                            config)
    dropped = repaired.where(~periods.known_business_unit(config))
    return (dropped.groupBy("site_number", "business_unit_raw")
            .agg(F.count(F.lit(1)).alias("dropped_rows"), F.sum("sales_usd").alias("dropped_sales")))


def brand_mapping_gaps(weekly_with_key: DataFrame, brand_mapping: DataFrame, config: ReportConfig) -> DataFrame:
    """In-scope brands without a brand-group row, with the sales that fall into ``Other``."""
    mapping = bounded_broadcast(
        brand_mapping.select("brand_desc", "country", F.col("category").alias("unified_category")).distinct(),
        config.broadcast_max_rows)
    misses = weekly_with_key.join(mapping, ["brand_desc", "country", "unified_category"], "left_anti")
    return (misses.groupBy("brand_desc", "country", "unified_category")
            .agg(F.sum("sales_cy").cast("decimal(38,2)").alias("sales_cy"),
                 F.sum("sales_py").cast("decimal(38,2)").alias("sales_py")))


def scope_drop_audit(sources: Sources, config: ReportConfig, windows: ReportWindows,
                     calendar: DataFrame) -> DataFrame:
    """Every sales line under the first rule that excludes it, or ``kept``.

    Whether any repaired copy of a line has a known unit depends only on its
    site, region and reported unit, so a per-(site, region) lookup answers it
    without multiplying lines; the count therefore equals the input row count.
    """
    franchise = periods.franchise_sites(sources.site_info, config)
    good_name = (F.col("bu_simplified_name").isNotNull()
                 & (F.col("bu_simplified_name") != config.unknown_business_unit))
    repairable = bounded_broadcast(
        franchise.groupBy(F.col("site_number").alias("_fr_site"), F.col("region_id").alias("_fr_region"))
        .agg(F.max(good_name).alias("_repairable")), config.broadcast_max_rows)
    cal_days = F.broadcast(calendar.select(F.col("business_date").alias("_aligned_day")).distinct())
    sales = sources.pos_sales.select("site_number", "region", "business_unit", "unified_category",
                                     "business_date")
    joined = (sales
              .join(repairable, (sales["site_number"] == repairable["_fr_site"])
                    & (sales["region"] == repairable["_fr_region"]), "left")
              .join(cal_days, F.date_add(sales["business_date"], config.window_days) == cal_days["_aligned_day"],
                    "left"))
    bu = F.col("business_unit")
    known = F.coalesce((bu.isNotNull() & (bu != config.unknown_business_unit))
                       | ((bu == config.unknown_business_unit)
                          & F.coalesce(F.col("_repairable"), F.lit(False))), F.lit(False))
    day = F.col("business_date")
    outcome = (F.when(~F.coalesce(F.col("unified_category").isin(*config.categories), F.lit(False)),
                      "out_of_scope_category")
               .when(~F.coalesce(windows.in_either(day), F.lit(False)), "outside_windows")
               .when(~known, "unknown_business_unit")
               .when(windows.in_py(day) & ~windows.in_cy(day) & F.col("_aligned_day").isNull(),
                     "unaligned_prior_year")
               .otherwise("kept"))
    return joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))


def sales_dedup_latest(sales: DataFrame) -> DataFrame:
    """One current version per sale line: latest load wins, ties broken by value then identifiers."""
    return pick_one(sales, ["sale_line_id"], LATEST_VERSION_ORDER)


def restatement_report(sales: DataFrame) -> DataFrame:
    """Sale lines delivered more than once, with copies, distinct versions and first/last values.

    Exact copies are folded by a first aggregate over all columns, then one
    aggregate per sale line counts copies and versions. Few lines repeat, so
    rows are dealt by sale line once, which serves both.
    """
    versions = sales.repartition("sale_line_id").groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.struct(F.col("loaded_at"), F.col("sales_usd").isNull().alias("n"), (-F.col("sales_usd")).alias("v"))
    last = F.struct(F.col("loaded_at"), F.col("sales_usd"))
    return (versions.groupBy("sale_line_id")
            .agg(F.sum("_copies").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 (-F.min(first)["v"]).cast("decimal(18,2)").alias("sales_first"),
                 F.max(last)["sales_usd"].alias("sales_last"))
            .where(F.col("copies") > 1))


def late_arrival_report(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per fiscal week: lines, late lines, the largest delay and the late sales value."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("business_date"))
    late = lag > late_after_days
    return (sales.groupBy("week_end_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.max(lag).cast("int").alias("max_lag_days"),
                 F.sum(F.when(late, F.col("sales_usd"))).alias("late_sales")))


def product_key_conflicts(dim_product: DataFrame) -> DataFrame:
    """Product keys with more than one product-dimension row."""
    rows = dim_product.groupBy(*dim_product.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (rows.groupBy("product_key")
            .agg(F.sum("_n").alias("dim_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("brand_group").alias("brand_groups"),
                 F.count_distinct("item_upc_desc").alias("item_labels"))
            .where(F.col("dim_rows") > 1))


def status_duplication_report(status: DataFrame) -> DataFrame:
    """Site-weeks where one sub-category name carries status rows of several categories."""
    return (status.groupBy("site_number", "week_end_date", "unified_sub_category")
            .agg(F.count(F.lit(1)).alias("status_rows"),
                 F.count_distinct("unified_category").alias("categories"),
                 F.count_distinct("same_site").alias("statuses"))
            .where(F.col("status_rows") > 1))


SITE_ATTRIBUTES = ("country", "state", "business_unit", "region", "market", "latitude", "longitude",
                   "sys_environment_name")


def site_attribute_changes(weekly: DataFrame) -> DataFrame:
    """Sites whose descriptive attributes changed inside the two windows."""
    tuples = (weekly.groupBy("site_number", *SITE_ATTRIBUTES)
              .agg(F.min("week_end_date").alias("_first"), F.max("week_end_date").alias("_last")))
    return (tuples.groupBy("site_number")
            .agg(F.count(F.lit(1)).alias("tuples"),
                 F.count_distinct("market").alias("markets"),
                 F.min("_first").alias("first_week"),
                 F.max("_last").alias("last_week"))
            .where(F.col("tuples") > 1))


def product_renames(sales: DataFrame) -> DataFrame:
    """Products seen under more than one description, with when each was seen."""
    from pyspark.sql import Window

    pairs = (sales.where(F.col("item_desc").isNotNull())
             .groupBy("product_key", "item_desc")
             .agg(F.min("business_date").alias("first_seen"), F.max("business_date").alias("last_seen"),
                  F.count(F.lit(1)).alias("line_count")))
    per_product = Window.partitionBy("product_key")
    return (pairs.withColumn("_descs", F.count(F.lit(1)).over(per_product))
            .where(F.col("_descs") > 1).drop("_descs"))


def refresh_reconciliation(scoped_cy: DataFrame, aligned_py: DataFrame, weekly: DataFrame) -> DataFrame:
    """Scoped input money against weekly comparison money, per year; the difference must be 0.

    Each total is a global aggregate evaluated as a scalar subquery, so the
    two result rows are assembled without joining anything.
    """
    zero = F.lit(0).cast("decimal(38,2)")

    def total(col: str):
        return F.coalesce(F.sum(col).cast("decimal(38,2)"), zero)

    out = weekly.select(F.struct(total("sales_cy").alias("cy"), total("sales_py").alias("py"))).scalar()
    rows = F.array(
        F.struct(F.lit("CY").alias("period"), scoped_cy.select(total("sales_usd")).scalar().alias("source_total"),
                 out["cy"].alias("output_total")),
        F.struct(F.lit("PY").alias("period"), aligned_py.select(total("sales_usd")).scalar().alias("source_total"),
                 out["py"].alias("output_total")))
    spark = weekly.sparkSession
    return (spark.range(1).select(F.inline(rows))
            .withColumn("difference", (F.col("output_total") - F.col("source_total")).cast("decimal(38,2)")))


def bridge_consistency_check(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Fact site-week-categories missing from the bridge; empty unless the bridge is broken."""
    keys = ["site_number", "week_end_date", "unified_category"]
    return fact.select(*keys).distinct().join(bridge.select(*keys), keys, "left_anti")


def report_change_explained(sales: DataFrame, config: ReportConfig, previous: dt.date) -> DataFrame:
    """Why weekly sales differ between two report dates: new days, late deliveries or restated lines.

    A report date knows the lines loaded by then, and uses the current version
    of each. Both versions come out of one aggregate by sale line.
    """
    loaded = F.to_date("loaded_at")
    order = (*LATEST_VERSION_ORDER, ("week_end_date", "asc"), ("unified_category", "asc"))
    row = F.struct(least_key(sales, order).alias("_order"), "week_end_date", "unified_category", "business_date", "sales_usd")
    known = lambda date: F.min(F.when(loaded <= F.lit(date), row))
    lines = (sales.where(loaded <= F.lit(max(previous, config.as_of))).groupBy("sale_line_id")
             .agg(known(previous).alias("before"), known(config.as_of).alias("after")))
    amount = lambda condition: F.when(condition, F.col("after.sales_usd"))
    unseen, traded = F.col("before").isNull(), F.col("after.business_date") >= F.lit(previous)
    nothing = F.lit(None).cast("decimal(18,2)")

    def part(side: str, before, after, new, late):
        return F.when(F.col(side).isNotNull(), F.struct(
            F.col(f"{side}.week_end_date").alias("week_end_date"), F.col(f"{side}.unified_category").alias("unified_category"),
            before.alias("sales_before"), after.alias("sales_after"), new.alias("new_sales"), late.alias("late_sales")))

    parts = F.array_compact(F.array(part("before", F.col("before.sales_usd"), nothing, nothing, nothing),
                                    part("after", nothing, F.col("after.sales_usd"), amount(unseen & traded), amount(unseen & ~traded))))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c)
    columns = ("sales_before", "sales_after", "new_sales", "late_sales")
    return (lines.select(F.explode(parts).alias("p")).select("p.*").where(F.col("unified_category").isin(*config.categories))
            .groupBy("week_end_date", "unified_category").agg(*[total(c) for c in columns])
            .withColumn("restated_sales", F.expr("sales_after - sales_before - new_sales - late_sales").cast("decimal(28,2)")))
