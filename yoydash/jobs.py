"""Runnable jobs: each takes a session and the folder holding the source tables.

Source tables are read as ``{base_dir}/{table}.parquet``. Every job uses the
default :class:`~yoydash.config.ReportConfig` unless a config is passed, so a
scheduler can call ``job(spark, base_dir)`` for the standard report date or
pass another ``as_of``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.columns import brand_key as key_of_brand
from yoydash.functions.columns import clean_brand, item_upc_desc
from yoydash.operators import (classify, compare, dimensions, drivers, effects, enrich, levels, neighbours, periods, promotions,
                               quality, ranges, reports, similar_names)
from yoydash.plans import history, ingest, pipeline, site_history
from yoydash.sources.sinks import ensure_database, materialize, publish_table
from yoydash.sources.tables import read_sources, read_table
from yoydash.streaming import closure_sales
from yoydash.streaming import sales_streams as ss

DEFAULT = ReportConfig()


def _sources(spark: SparkSession, base_dir: str):
    return read_sources(spark, base_dir)


# ---- core comparison and fact -------------------------------------------------

def weekly_comparison(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly grain rows with current- and prior-year units and sales side by side."""
    return pipeline.weekly_comparison(_sources(spark, base_dir), config)


def same_site_status(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per site, week, category and sub-category: did the site trade comparably in both years."""
    return pipeline.same_site_status(_sources(spark, base_dir), config)


def sales_fact(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """The enriched weekly fact."""
    return pipeline.build_fact(_sources(spark, base_dir), config)


def _fact_and_sources(spark, base_dir, config):
    sources = _sources(spark, base_dir)
    return pipeline.build_fact(sources, config), sources


def dim_product(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return dimensions.dim_product(fact)


def dim_site(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, sources = _fact_and_sources(spark, base_dir, config)
    return dimensions.dim_site(fact, pipeline.franchise(sources, config), config)


def dim_date(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return dimensions.dim_date(fact)


def site_week_bridge(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return dimensions.site_week_bridge(fact)


def dim_promotion(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return dimensions.dim_promotion(fact)


def dashboard_refresh(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                      targets: pipeline.RefreshTargets = pipeline.RefreshTargets()) -> DataFrame:
    """Overwrite the five dashboard tables; one row per table with its row count."""
    return pipeline.refresh(_sources(spark, base_dir), config, targets)


def publish_sales_fact(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                       targets: pipeline.RefreshTargets = pipeline.RefreshTargets()) -> DataFrame:
    """Write the enriched fact as a table and return the key columns read back."""
    written = pipeline.publish_fact(_sources(spark, base_dir), config, targets)
    return written.select("site_number", "week_end_date", "unified_category", "unified_sub_category",
                          "product_key", "units_cy", "units_py", "sales_cy", "sales_py", "brand_group",
                          "same_site", "site_week_key")


# ---- single stages of the pipeline --------------------------------------------

def franchise_sites(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Full-franchise sites of the site master."""
    return pipeline.franchise(_sources(spark, base_dir), config)


def repair_business_unit(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Every sales line with its repaired and its reported business unit."""
    sources = _sources(spark, base_dir)
    repaired = periods.repair_business_unit(sources.pos_sales, pipeline.franchise(sources, config), config)
    return repaired.select("sale_line_id", "site_number", "region", "business_unit_raw", "business_unit")


def _scoped_window(spark, base_dir, config, current: bool):
    sources = _sources(spark, base_dir)
    w = pipeline.windows_for(config)
    start, end = (w.cy_start, w.cy_end) if current else (w.py_start, w.py_end)
    return pipeline.scoped_sales(sources, config, start, end), sources


def scope_sales_current(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Current-year in-scope lines with a known business unit."""
    scoped, _ = _scoped_window(spark, base_dir, config, True)
    return scoped.select("sale_line_id", "site_number", "business_date", "unified_category", "business_unit",
                         "single_units", "sales_usd")


def scope_sales_prior(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Prior-year in-scope lines with a known business unit."""
    scoped, _ = _scoped_window(spark, base_dir, config, False)
    return scoped.select("sale_line_id", "site_number", "business_date", "unified_category", "business_unit",
                         "package_qty", "sales_usd")


def fiscal_calendar(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Day-level fiscal calendar over both windows with last-year dates."""
    return pipeline.calendar(_sources(spark, base_dir), config)


def _aligned(spark, base_dir, config):
    scoped, sources = _scoped_window(spark, base_dir, config, False)
    return periods.align_prior_year(scoped, pipeline.calendar(sources, config))


def align_prior_year(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Prior-year lines with the fiscal week of the day 364 days later."""
    return _aligned(spark, base_dir, config).select(
        "sale_line_id", "site_number", "business_date", "aligned_date", "week_end_date", "fiscal_year",
        "fiscal_week", "package_qty", "sales_usd")


def item_label(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Dashboard item label and cleaned brand of every sales line."""
    sales = _sources(spark, base_dir).pos_sales
    return sales.select("sale_line_id", item_upc_desc().alias("item_upc_desc"), clean_brand().alias("brand"))


def brand_key(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Brand-group lookup key for each distinct category, manufacturer and brand."""
    sales = _sources(spark, base_dir).pos_sales
    return (sales.select("unified_category", "manufacturer", "brand").distinct()
            .withColumn("_clean", clean_brand())
            .withColumn("brand_desc", key_of_brand(config, brand="_clean"))
            .drop("_clean"))


def category_horizon(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Fact rows inside each category's reporting horizon."""
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return dimensions.category_horizon(fact, config).select(
        "site_number", "week_end_date", "unified_category", "unified_sub_category", "product_key",
        "units_cy", "units_py", "same_site")


_GRAIN_SAMPLE = ("site_number", "week_end_date", "unified_category", "unified_sub_category", "product_key",
                 "item_upc_desc", "brand", "package_qty", "promotion_key")


def weekly_current(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Current-year lines rolled up to the weekly grain in their own fiscal week."""
    scoped, _ = _scoped_window(spark, base_dir, config, True)
    return compare.weekly_current(scoped).select(*_GRAIN_SAMPLE, "units_cy", "sales_cy")


def weekly_prior(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Prior-year lines rolled up to the weekly grain in the aligned fiscal week."""
    return (compare.weekly_prior(_aligned(spark, base_dir, config), config.py_units_col)
            .select(*_GRAIN_SAMPLE, "units_py", "sales_py"))


def tb_share(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Measure totals and touch-button liquor share per site, week, category and sub-category."""
    return classify.tb_share(weekly_comparison(spark, base_dir, config), config)


def liquor_qualification(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per Liquor site-week and sub-category, whether each year qualifies."""
    shares = classify.tb_share(weekly_comparison(spark, base_dir, config), config)
    liquor = shares.where(F.col("unified_category").isin(*config.share_rule_categories))
    return classify.liquor_qualification(liquor, config).select(
        "site_number", "week_end_date", "unified_sub_category", "liquor_site_cy", "liquor_site_py")


def enrich_brand(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly rows with their brand group."""
    sources = _sources(spark, base_dir)
    weekly = enrich.with_brand_key(pipeline.weekly_comparison(sources, config), config)
    return enrich.enrich_brand(weekly, sources.brand_mapping, config).select(
        "site_number", "week_end_date", "unified_category", "product_key", "country", "brand_desc",
        "brand_group", "sales_cy", "sales_py")


def enrich_fixtures(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly rows with store fixture flags."""
    sources = _sources(spark, base_dir)
    return enrich.enrich_fixtures(pipeline.weekly_comparison(sources, config), sources.site_fixture,
                                  config).select(
        "site_number", "week_end_date", "product_key", *enrich.FIXTURE_FLAGS, "fixture_group", "sales_cy")


def attach_status(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly rows with the same-site status of their site, week and sub-category."""
    weekly = weekly_comparison(spark, base_dir, config)
    return classify.status_by_window(weekly, config, config.status_by_category).select(
        "site_number", "week_end_date", "unified_category", "unified_sub_category", "product_key",
        "units_cy", "units_py", "same_site")


def franchise_flag(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Whether each site of the fact is a full franchise."""
    fact, sources = _fact_and_sources(spark, base_dir, config)
    return enrich.franchise_flag(fact.select("site_number").distinct(), pipeline.franchise(sources, config),
                                 config)


def active_span(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return dimensions.active_span(fact)


def dense_grid(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return dimensions.dense_grid(fact)


def site_totals(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return dimensions.site_totals(fact, config)


# ---- corrected readings -------------------------------------------------------

_VARIANT_COLUMNS = _GRAIN_SAMPLE + ("market", "business_unit", "units_cy", "units_py", "sales_cy", "sales_py")


def weekly_comparison_single_units(spark: SparkSession, base_dir: str,
                                   config: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly comparison with prior-year units counted from units sold."""
    cfg = dataclasses.replace(config, py_units_col="single_units")
    return weekly_comparison(spark, base_dir, cfg).select(*_VARIANT_COLUMNS)


def weekly_comparison_whole_weeks(spark: SparkSession, base_dir: str,
                                  config: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly comparison over two windows of 52 whole weeks without a shared day."""
    cfg = dataclasses.replace(config, include_start=False)
    return weekly_comparison(spark, base_dir, cfg).select(*_VARIANT_COLUMNS)


def sales_fact_status_by_category(spark: SparkSession, base_dir: str,
                                  config: ReportConfig = DEFAULT) -> DataFrame:
    """Enriched fact whose status is matched on category too."""
    cfg = dataclasses.replace(config, status_by_category=True)
    return sales_fact(spark, base_dir, cfg).select(
        "site_number", "week_end_date", "unified_category", "unified_sub_category", "product_key",
        "brand_group", "fixture_group", "units_cy", "units_py", "sales_cy", "sales_py", "same_site",
        "site_week_key")


# ---- checks and audits --------------------------------------------------------

def validate_lookups(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Lookup keys matching more than one row (franchise, brand mapping, site fixture)."""
    return quality.validate_lookups(_sources(spark, base_dir), config)


def sales_row_validation(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                         quarantine_table: str | None = "dashboard.sales_quarantine") -> DataFrame:
    """Sales lines failing an integrity rule, written with their reason to a quarantine table."""
    bad = quality.sales_row_validation(_sources(spark, base_dir), config)
    if quarantine_table:
        ensure_database(spark, quarantine_table.split(".")[0])
        bad = publish_table(bad, quarantine_table)
    return bad.select("sale_line_id", "business_date", "reason")


def calendar_coverage_check(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Report days the fiscal calendar cannot resolve and the prior-year lines each drops."""
    return quality.calendar_coverage_check(_sources(spark, base_dir), config, pipeline.windows_for(config))


def unrepaired_business_units(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return quality.unrepaired_business_units(_sources(spark, base_dir), config, pipeline.windows_for(config))


def brand_mapping_gaps(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    sources = _sources(spark, base_dir)
    weekly = enrich.with_brand_key(pipeline.weekly_comparison(sources, config), config)
    return quality.brand_mapping_gaps(weekly, sources.brand_mapping, config)


def scope_drop_audit(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    sources = _sources(spark, base_dir)
    return quality.scope_drop_audit(sources, config, pipeline.windows_for(config),
                                    pipeline.calendar(sources, config))


def sales_dedup_latest(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """One current version per sale line."""
    # The order of versions looks at these columns alone, so the others need not be read.
    return quality.sales_dedup_latest(_sources(spark, base_dir).pos_sales.select(
        "sale_line_id", "site_number", "business_date", "product_key", "promotion_key",
        "single_units", "sales_usd", "loaded_at"))


def restatement_report(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return quality.restatement_report(_sources(spark, base_dir).pos_sales)


def late_arrival_report(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return quality.late_arrival_report(_sources(spark, base_dir).pos_sales)


def product_key_conflicts(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return quality.product_key_conflicts(dimensions.dim_product(fact))


def status_duplication_report(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return quality.status_duplication_report(same_site_status(spark, base_dir, config))


def site_attribute_changes(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return quality.site_attribute_changes(weekly_comparison(spark, base_dir, config))


def product_renames(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return quality.product_renames(_sources(spark, base_dir).pos_sales)


def refresh_reconciliation(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Money in against money out of the weekly comparison, per year."""
    sources = _sources(spark, base_dir)
    w = pipeline.windows_for(config)
    scoped_cy = pipeline.scoped_sales(sources, config, w.cy_start, w.cy_end)
    aligned = periods.align_prior_year(pipeline.scoped_sales(sources, config, w.py_start, w.py_end),
                                       pipeline.calendar(sources, config))
    return quality.refresh_reconciliation(scoped_cy, aligned, pipeline.weekly_comparison(sources, config))


def bridge_consistency_check(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    # The check reads these columns of the fact twice; they are staged once in shared storage.
    fact = materialize(fact.select("site_number", "week_end_date", "unified_category"))
    return quality.bridge_consistency_check(fact, dimensions.site_week_bridge(fact))


# ---- dashboard figures --------------------------------------------------------

def same_site_sales_growth(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Comparable-site sales growth per week and category (status matched on category)."""
    cfg = dataclasses.replace(config, status_by_category=True)
    return reports.same_site_sales_growth(sales_fact(spark, base_dir, cfg))


def category_week_totals(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return reports.category_week_totals(weekly_comparison(spark, base_dir, config))


def franchise_sales_yoy(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    sources = _sources(spark, base_dir)
    weekly = pipeline.weekly_comparison(sources, config)
    flagged = enrich.franchise_flag(weekly, pipeline.franchise(sources, config), config)
    return reports.franchise_sales_yoy(flagged)


def brand_group_mix(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    sources = _sources(spark, base_dir)
    weekly = enrich.with_brand_key(pipeline.weekly_comparison(sources, config), config)
    return reports.brand_group_mix(enrich.enrich_brand(weekly, sources.brand_mapping, config))


def promotion_type_yoy(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return reports.promotion_type_yoy(weekly_comparison(spark, base_dir, config))


def wine_fixture_lift(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    sources = _sources(spark, base_dir)
    fixtured = enrich.enrich_fixtures(pipeline.weekly_comparison(sources, config), sources.site_fixture, config)
    return reports.wine_fixture_lift(fixtured)


def top_products_by_category(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return reports.top_products_by_category(weekly_comparison(spark, base_dir, config))


def site_week_coverage(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    fact, _ = _fact_and_sources(spark, base_dir, config)
    return reports.site_week_coverage(dimensions.site_profiles(fact))


def price_volume_mix(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Price, volume, mix and range effects behind each category's sales change."""
    return effects.price_volume_mix(weekly_comparison_single_units(spark, base_dir, config))


def promotion_uplift(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Units sold under each promotion against the same products' rate on other days."""
    scoped, _ = _scoped_window(spark, base_dir, config, True)
    return effects.promotion_uplift(scoped)


def site_trading_weeks(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Whether each site of the bridge traded in each of its weeks, had no sales or was closed."""
    fact, sources = _fact_and_sources(spark, base_dir, config)
    return effects.site_trading_weeks(dimensions.site_week_bridge(fact), sources.pos_sales,
                                      read_table(spark, base_dir, "site_calendar"))


def closure_sales_impact(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Prior-year sales that each site closure of the current year leaves without a counterpart."""
    w = pipeline.windows_for(config)
    return effects.closure_sales_impact(pipeline.scoped_sales(_sources(spark, base_dir), config),
                                        read_table(spark, base_dir, "site_calendar"), w.cy_start, w.end, config.window_days)


def comparable_sales_drilldown(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Comparable-site sales at every level of geography and product hierarchy (status matched on category)."""
    cfg = dataclasses.replace(config, status_by_category=True)
    return reports.comparable_sales_drilldown(sales_fact(spark, base_dir, cfg))


def brand_mapping_suggestions(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """A brand group for each unmapped brand, from the most similar mapped name."""
    return similar_names.brand_mapping_suggestions(brand_mapping_gaps(spark, base_dir, config),
                                                   _sources(spark, base_dir).brand_mapping)


def refresh_change_log(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                       previous: dt.date | None = None) -> DataFrame:
    """Rows each dashboard table gains and loses against the report date a week earlier, or ``previous``."""
    return history.refresh_change_log(_sources(spark, base_dir), config, previous or config.as_of - dt.timedelta(days=7))


def market_same_site_yoy(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    cfg = dataclasses.replace(config, status_by_category=True)
    return reports.market_same_site_yoy(sales_fact(spark, base_dir, cfg))


def returns_by_category_week(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    scoped, _ = _scoped_window(spark, base_dir, config, True)
    return reports.returns_by_category_week(scoped)


def site_status_counts(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    return reports.site_status_counts(dim_site(spark, base_dir, config))


def approx_distinct_products(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    scoped, _ = _scoped_window(spark, base_dir, config, True)
    return reports.approx_distinct_products(scoped)


def approx_site_week_sales_quantiles(spark: SparkSession, base_dir: str,
                                     config: ReportConfig = DEFAULT) -> DataFrame:
    return reports.approx_site_week_sales_quantiles(weekly_comparison(spark, base_dir, config))


def audit_sample_lines(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                       rate: float = 0.01, seed: int = 20261104) -> DataFrame:
    scoped = scope_sales_current(spark, base_dir, config)
    return reports.audit_sample_lines(scoped, rate, seed)


def weekly_sales_forecast(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Next-quarter weekly sales per site and category with a drift label."""
    weekly = weekly_comparison(spark, base_dir, config)
    return reports.weekly_sales_forecast(weekly, config, pipeline.windows_for(config).end)


# ---- curated sales, incremental and streaming jobs ----------------------------

def sales_ingest_curated(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                         curated_table: str = "curated.pos_sales",
                         quarantine_table: str = "curated.pos_sales_quarantine") -> DataFrame:
    """Load the raw sales of ``base_dir`` into a curated, de-duplicated, day-partitioned table."""
    table = ingest.ingest_sales(spark, base_dir, _sources(spark, base_dir), config, curated_table,
                                quarantine_table)
    return table.select("sale_line_id", "site_number", "business_date", "product_key", "single_units",
                        "sales_usd", "loaded_at")


def streaming_weekly_totals(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                            table: str = "streams.weekly_totals") -> DataFrame:
    """Stream the sales files of ``base_dir`` into running totals per site, week and category."""
    stream = ss.sales_stream(spark, f"{base_dir}/pos_sales*.parquet")
    return ss.run_to_table(ss.weekly_totals(stream), table, "weekly_totals", base_dir)


def streaming_dedup_sales(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                          table: str = "streams.current_sales") -> DataFrame:
    """Stream the sales files of ``base_dir`` into a table of current line versions."""
    stream = ss.sales_stream(spark, f"{base_dir}/pos_sales*.parquet")
    result = ss.follow_versions(stream, table, "current_sales", base_dir)
    return result.select("sale_line_id", "loaded_at", "single_units", "sales_usd")


def closed_site_sales_live(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Sales on days on which their site was reported closed, followed as sales and reports arrive."""
    return closure_sales.follow_closed_sales(ss.sales_stream(spark, f"{base_dir}/pos_sales*.parquet"),
                                             closure_sales.calendar_stream(spark, f"{base_dir}/site_calendar*.parquet"), base_dir)


def replay_load_batches(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per load day, how many same-site statuses the day's lines change."""
    return history.replay_load_batches(_sources(spark, base_dir), config)


def as_of_snapshots(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                    dates=None, table: str = "dashboard.dim_site_snapshots") -> DataFrame:
    """Site dimension for the report date and each of the 13 weekly report dates before it."""
    dates = dates or history.report_dates(config.as_of - dt.timedelta(days=7 * 13), config.as_of)
    snaps = history.as_of_snapshots(_sources(spark, base_dir), config, dates, table)
    return snaps.select("as_of", "site_number", "business_unit", "market", "unified_category", "same_site",
                        "franchise_flag")


def forecast_backtest(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                      horizon_weeks: int = 13) -> DataFrame:
    """Accuracy of the weekly forecast on the last ``horizon_weeks`` weeks, held out from its input."""
    past = config.with_as_of(config.as_of - dt.timedelta(days=7 * horizon_weeks))
    sources = _sources(spark, base_dir)
    # The earlier report sees only lines loaded by its own report date.
    seen = sources.replace(pos_sales=sources.pos_sales.where(
        F.to_date("loaded_at") <= F.lit(past.as_of)))
    past_weekly = pipeline.weekly_comparison(seen, past)
    past_end = pipeline.windows_for(past).end
    forecast = reports.weekly_sales_forecast(past_weekly, past, past_end, horizon_weeks)
    actual = pipeline.weekly_comparison(sources, config)
    return reports.forecast_backtest(forecast, actual, past_weekly, past_end, horizon_weeks)


def market_range_breadth(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct products per market and week, merged from per-site-week sketches."""
    w = pipeline.windows_for(config)
    scoped = pipeline.scoped_sales(_sources(spark, base_dir), config, w.cy_start, w.cy_end)
    return reports.market_range_breadth(reports.product_sketches(scoped))


def dim_site_history(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                     tables: site_history.HistoryTables = site_history.HistoryTables()) -> DataFrame:
    """Dated versions of every site's attributes, written anew from all notices."""
    site_history.start_history(read_table(spark, base_dir, "site_change"), tables)
    return site_history.publish_history(neighbours.site_activity(weekly_comparison(spark, base_dir, config)), tables)


def growth_drivers(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Combinations of market, product and promotion attributes that moved each category's sales most."""
    return drivers.growth_drivers(weekly_comparison(spark, base_dir, config))


def nearest_comparable_sites(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Every site beside its five nearest sites that traded in both years."""
    return neighbours.nearest_comparable_sites(neighbours.site_activity(weekly_comparison(spark, base_dir, config)))


def _current_sales(spark: SparkSession, base_dir: str, config: ReportConfig) -> DataFrame:
    return _scoped_window(spark, base_dir, config, True)[0]


def promotion_overlaps(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Periods in which several promotions ran for one product at one site."""
    return promotions.promotion_overlaps(_current_sales(spark, base_dir, config))


def price_response(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Percent by which units change with one percent more price, per category."""
    return promotions.price_response(_current_sales(spark, base_dir, config))


def site_level_shifts(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Sites whose booked sales moved to a lasting new level, with the week of the change."""
    return levels.site_level_shifts(read_table(spark, base_dir, "weekly_ledger"), pipeline.windows_for(config).end)


def market_range_changes(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                         table: str = "dashboard.market_range_sketches") -> DataFrame:
    """Products that each market kept, dropped and added, from stored sketches per market, category and year."""
    ensure_database(spark, table.rpartition(".")[0])
    sketches = ranges.range_sketches(pipeline.scoped_sales(_sources(spark, base_dir), config), pipeline.windows_for(config))
    return ranges.range_changes(publish_table(sketches, table), "market")


def report_change_explained(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                            previous: dt.date | None = None) -> DataFrame:
    """Why each week's sales differ from those of the report a week earlier."""
    return quality.report_change_explained(_sources(spark, base_dir).pos_sales, config, previous or config.as_of - dt.timedelta(days=7))
