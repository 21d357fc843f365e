"""Dashboard figures computed from the weekly comparison and the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.columns import growth, ratio
from yoydash.operators.dimensions import observed_values

def _zero_money():
    return F.lit(0).cast("decimal(38,2)")


def _money_sum(col: str, precision: int = 38):
    return F.coalesce(F.sum(col), F.lit(0)).cast(f"decimal({precision},2)").alias(col)


def _units_sum(col: str):
    return F.coalesce(F.sum(col), F.lit(0.0)).cast("double").alias(col)


def _with_growth(df: DataFrame) -> DataFrame:
    return df.withColumn("growth", growth(F.col("sales_cy"), F.col("sales_py")))


def same_site_sales_growth(fact: DataFrame) -> DataFrame:
    """Comparable-site sales and growth per week and category."""
    same = fact.where(F.col("same_site") == "Same Site")
    return _with_growth(same.groupBy("week_end_date", "unified_category")
                        .agg(F.count_distinct("site_number").alias("site_count"),
                             _money_sum("sales_cy"), _money_sum("sales_py")))


def category_week_totals(weekly: DataFrame) -> DataFrame:
    """Both years' units and sales per fiscal week and category."""
    return (weekly.groupBy("week_end_date", "unified_category")
            .agg(_units_sum("units_cy"), _units_sum("units_py"), _money_sum("sales_cy"),
                 _money_sum("sales_py")))


def franchise_sales_yoy(weekly_flagged: DataFrame) -> DataFrame:
    """Franchise against other sites' sales by category across the two years."""
    return _with_growth(weekly_flagged.groupBy("franchise_flag", "unified_category")
                        .agg(F.count_distinct("site_number").alias("site_count"),
                             _money_sum("sales_cy"), _money_sum("sales_py")))


def brand_group_mix(branded: DataFrame) -> DataFrame:
    """Share of current-year sales by brand group within each country and category.

    The share's denominator is a window over the already aggregated groups, so
    each window partition holds one row per brand group only.
    """
    groups = (branded.groupBy("country", "unified_category", "brand_group")
              .agg(_money_sum("sales_cy"), _money_sum("sales_py")))
    per_market = Window.partitionBy("country", "unified_category")
    return groups.withColumn("share_cy", ratio(F.col("sales_cy"), F.sum("sales_cy").over(per_market)))


def promotion_type_yoy(weekly: DataFrame) -> DataFrame:
    """Promoted against unpromoted sales by promotion type and category."""
    return (weekly.groupBy("unified_category", "promotion_type")
            .agg(F.count(F.lit(1)).alias("line_count"), _units_sum("units_cy"), _money_sum("sales_cy"),
                 _money_sum("sales_py")))


def wine_fixture_lift(fixtured: DataFrame) -> DataFrame:
    """Average weekly wine sales per site with and without a wine fixture."""
    site_weeks = (fixtured.where(F.col("unified_category") == "Wine")
                  .groupBy("wine_fixture", "site_number", "week_end_date")
                  .agg(F.sum("sales_cy").alias("_week_sales")))
    return (site_weeks.groupBy("wine_fixture")
            .agg(F.count_distinct("site_number").alias("site_count"),
                 F.count(F.when(F.col("_week_sales") != 0, 1)).alias("site_weeks"),
                 F.coalesce(F.sum("_week_sales"), F.lit(0)).cast("decimal(38,2)").alias("sales_cy"))
            .withColumn("avg_weekly_sales", ratio(F.col("sales_cy"), F.col("site_weeks"))))


def top_products_by_category(weekly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of the current year in each category.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so each category's task receives at most ``k`` rows per partition.
    """
    totals = (weekly.where(F.col("product_key").isNotNull())
              .groupBy("unified_category", "product_key")
              .agg(_money_sum("sales_cy")))
    order = Window.partitionBy("unified_category").orderBy(F.col("sales_cy").desc(), F.col("product_key").asc())
    return (totals.withColumn("product_rank", F.row_number().over(order))
            .where(F.col("product_rank") <= k)
            .select("unified_category", F.col("product_rank").cast("int"), "product_key", "sales_cy"))


def site_week_coverage(profiles: DataFrame) -> DataFrame:
    """Per site: weeks in its bridge span, weeks with sales, and weeks the bridge filled in.

    Reads the per-site profiles the bridge is built from: the span holds every
    observed week between the site's first and last week, and the site's own
    week set holds the weeks it has fact rows in.
    """
    weeks = observed_values(profiles, "_weeks")
    first = F.array_position(weeks, F.col("site_min_date"))
    last = F.array_position(weeks, F.col("site_max_date"))
    return (profiles.where(F.col("site_min_date").isNotNull())
            .select("site_number", F.col("site_min_date").alias("first_week"),
                    F.col("site_max_date").alias("last_week"),
                    (last - first + 1).cast("long").alias("span_weeks"),
                    F.size("_weeks").cast("long").alias("active_weeks"))
            .withColumn("gap_weeks", F.col("span_weeks") - F.col("active_weeks")))


def market_same_site_yoy(fact: DataFrame) -> DataFrame:
    """Comparable-site sales by country, state and market."""
    same = fact.where(F.col("same_site") == "Same Site")
    return _with_growth(same.groupBy("country", "state", "market")
                        .agg(F.count_distinct("site_number").alias("site_count"),
                             _money_sum("sales_cy"), _money_sum("sales_py")))


def returns_by_category_week(scoped_cy: DataFrame) -> DataFrame:
    """Return lines and refunded value per category and week of the current year."""
    return (scoped_cy.groupBy("week_end_date", "unified_category")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count(F.when(F.col("single_units") < 0, 1)).alias("return_lines"),
                 F.coalesce(F.sum(F.when(F.col("sales_usd") < 0, F.col("sales_usd"))), F.lit(0))
                 .cast("decimal(28,2)").alias("return_sales"))
            .withColumn("return_rate", ratio(F.col("return_lines"), F.col("line_count"))))


def site_status_counts(dim_site: DataFrame) -> DataFrame:
    """Sites and rows per category, same-site status and franchise flag."""
    return (dim_site.groupBy("unified_category", "same_site", "franchise_flag")
            .agg(F.count_distinct("site_number").alias("site_count"), F.count(F.lit(1)).alias("row_count")))


def approx_distinct_products(scoped_cy: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct products per site and week from HLL sketches.

    Sketches stay exact while they hold few values and have about 1.6% relative
    error at the default size; they merge map-side like any aggregate.
    """
    return (scoped_cy.groupBy("site_number", "week_end_date")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("product_key", lg_config_k)), F.lit(0))
                 .cast("long").alias("products")))


def approx_site_week_sales_quantiles(weekly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of site-week sales per category.

    ``percentile_approx`` keeps a bounded summary per partition and merges them,
    so a large category never has to be sorted in one task.
    """
    site_weeks = (weekly.groupBy("site_number", "week_end_date", "unified_category")
                  .agg(F.sum("sales_cy").alias("v"))
                  .where(F.col("v").isNotNull() & (F.col("v") != 0)))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (site_weeks.groupBy("unified_category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("unified_category", "n",
                    *[F.col("_q")[i].cast("decimal(38,2)").alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))]))


def audit_sample_lines(scoped_cy: DataFrame, rate: float = 0.01, seed: int = 20261104) -> DataFrame:
    """Independent random sample of lines, the same for a seed however the input is stored.

    A line is drawn by a hash of its values; identical lines are numbered, so
    that each has a draw of its own.
    """
    columns = scoped_cy.columns
    copies = scoped_cy.groupBy(*columns).agg(F.count("*").alias("_copies"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_copy"), *columns), F.lit(1_000_000_007)) / 1_000_000_007
    return (copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
            .where(draw < rate).select(*columns))


def weekly_sales_forecast(weekly: DataFrame, config: ReportConfig, end: dt.date,
                          horizon_weeks: int = 13) -> DataFrame:
    """Forecast the next ``horizon_weeks`` weekly sales per site and category.

    The level is the site's average weekly sales over the last ``horizon_weeks``
    weeks. A seasonal factor moves it by how last year's next quarter compared
    with last year's same quarter, pooled over all sites of the category
    (1 without history). The pooled table holds one
    row per category, so it is broadcast.
    ``trend`` is the recent current-year over prior-year ratio, and ``drift``
    labels sites whose sales are falling away from last year, which puts their
    comparable status at risk.
    """
    days = config.window_days
    per_week = (weekly.groupBy("site_number", "unified_category", "week_end_date")
                .agg(F.coalesce(F.sum("sales_cy"), _zero_money()).cast("double").alias("cy"),
                     F.coalesce(F.sum("sales_py"), _zero_money()).cast("double").alias("py")))
    recent_start = end - dt.timedelta(days=7 * (horizon_weeks - 1))
    next_ly_start = end + dt.timedelta(days=7) - dt.timedelta(days=days)
    next_ly_end = end + dt.timedelta(days=7 * horizon_weeks) - dt.timedelta(days=days)
    week = F.col("week_end_date")
    recent = week.between(F.lit(recent_start), F.lit(end))
    next_ly = week.between(F.lit(next_ly_start), F.lit(next_ly_end))
    profile = (per_week.groupBy("site_number", "unified_category")
               .agg(F.sum(F.when(recent, F.col("cy")).otherwise(0.0)).alias("_recent_cy"),
                    F.sum(F.when(recent, F.col("py")).otherwise(0.0)).alias("_recent_py"),
                    F.sum(F.when(next_ly, F.col("cy")).otherwise(0.0)).alias("_next_ly")))
    # Seasonality is pooled over all sites of a category: one site's quarter is too noisy.
    pooled = (profile.groupBy("unified_category")
              .agg(F.sum("_next_ly").alias("_cat_next_ly"), F.sum("_recent_py").alias("_cat_recent_py")))
    profile = profile.join(F.broadcast(pooled), "unified_category", "left")
    seasonal = F.when((F.col("_cat_recent_py") > 0) & (F.col("_cat_next_ly") > 0),
                      F.col("_cat_next_ly") / F.col("_cat_recent_py")).otherwise(F.lit(1.0))
    trend = ratio(F.col("_recent_cy"), F.col("_recent_py"))
    drift = (F.when(F.col("trend").isNull(), "No History")
             .when(F.col("trend") < 0.9, "Declining")
             .when(F.col("trend") > 1.1, "Growing")
             .otherwise("Stable"))
    horizon = F.sequence(F.lit(end + dt.timedelta(days=7)),
                         F.lit(end + dt.timedelta(days=7 * horizon_weeks)), F.expr("INTERVAL 7 DAYS"))
    return (profile
            .withColumn("level", F.col("_recent_cy") / horizon_weeks)
            .withColumn("seasonal", seasonal)
            .withColumn("trend", trend)
            .withColumn("drift", drift)
            .withColumn("forecast_week_end_date", F.explode(horizon))
            .withColumn("forecast_sales", F.col("level") * F.col("seasonal"))
            .select("site_number", "unified_category", "forecast_week_end_date", "level", "seasonal", "trend",
                    "forecast_sales", "drift"))


def forecast_backtest(forecast: DataFrame, actual_weekly: DataFrame, recent_weekly: DataFrame,
                      end: dt.date, horizon_weeks: int = 13) -> DataFrame:
    """Held-out accuracy of a forecast made at an earlier report date.

    ``forecast`` was made with weeks up to ``end`` only; ``actual_weekly`` is a
    later weekly comparison whose current year covers the forecast weeks. Per
    category, the weighted absolute percentage error (WAPE) of the forecast is
    set beside that of a naive forecast repeating each site's average of the
    last ``horizon_weeks`` weeks before ``end`` (taken from ``recent_weekly``).
    """
    keys = ["site_number", "unified_category"]
    first = end + dt.timedelta(days=7)
    last = end + dt.timedelta(days=7 * horizon_weeks)
    actual = (actual_weekly.where(F.col("week_end_date").between(F.lit(first), F.lit(last)))
              .groupBy(*keys, F.col("week_end_date").alias("forecast_week_end_date"))
              .agg(F.coalesce(F.sum("sales_cy"), _zero_money()).cast("double").alias("actual")))
    naive = (recent_weekly.where(F.col("week_end_date").between(
                 F.lit(end - dt.timedelta(days=7 * (horizon_weeks - 1))), F.lit(end)))
             .groupBy(*keys).agg((F.coalesce(F.sum("sales_cy"), _zero_money()).cast("double") / horizon_weeks)
                                 .alias("naive")))
    pairs = (actual.join(forecast.select(*keys, "forecast_week_end_date", "forecast_sales"),
                         [*keys, "forecast_week_end_date"], "full_outer")
             .join(naive, keys, "left")
             .fillna(0.0, subset=["actual", "forecast_sales", "naive"]))
    return (pairs.groupBy("unified_category")
            .agg(F.count(F.lit(1)).alias("site_weeks"),
                 F.sum("actual").alias("actual_sales"),
                 F.sum(F.abs(F.col("forecast_sales") - F.col("actual"))).alias("_err"),
                 F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("_naive_err"))
            .withColumn("wape", ratio(F.col("_err"), F.col("actual_sales")))
            .withColumn("naive_wape", ratio(F.col("_naive_err"), F.col("actual_sales")))
            .drop("_err", "_naive_err"))


def product_sketches(scoped_cy: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """One mergeable HLL sketch of product keys per site and week, with the site's market.

    Stored once, the sketches answer distinct-product questions for any group
    of sites and weeks by merging, without rereading sales lines.
    """
    return (scoped_cy.groupBy("site_number", "country", "state", "market", "week_end_date")
            .agg(F.hll_sketch_agg("product_key", lg_config_k).alias("products_sketch"),
                 F.count(F.lit(1)).alias("line_count")))


def market_range_breadth(sketches: DataFrame) -> DataFrame:
    """Estimated distinct products per country, state, market and week, merged from site sketches."""
    return (sketches.groupBy("country", "state", "market", "week_end_date")
            .agg(F.count_distinct("site_number").alias("site_count"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("products_sketch")), F.lit(0))
                 .cast("long").alias("products")))


GEOGRAPHY = {"country": "country", "state": "state", "market": "market", "site": "site_number"}
PRODUCTS = {"department": "unified_department", "category": "unified_category", "sub_category": "unified_sub_category"}


def comparable_sales_drilldown(fact: DataFrame) -> DataFrame:
    """Comparable-site sales with subtotals at every level of geography and product hierarchy.

    Each level includes those above it. ``geo_level`` and ``product_level`` name
    a row's levels, which tells the null columns below them from missing values.
    """
    places, products = list(GEOGRAPHY.values()), list(PRODUCTS.values())
    # Summed at the finest level first, so that the subtotals expand few rows.
    finest = (fact.where(F.col("same_site") == "Same Site").groupBy(*places, *products)
              .agg(F.sum("sales_cy").alias("cy"), F.sum("sales_py").alias("py"))
              .withColumn("site", F.col("site_number")))
    levels = [places[:g] + products[:p] for g in range(len(places) + 1) for p in range(len(products) + 1)]

    def level(names: dict[str, str]):
        deepest_first = [F.when(F.grouping(column) == 0, name) for name, column in reversed(names.items())]
        return F.coalesce(*deepest_first, F.lit("all"))

    def money(column: str, name: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)").alias(name)

    return _with_growth(
        finest.groupingSets(levels, *places, *products)
        .agg(level(GEOGRAPHY).alias("geo_level"), level(PRODUCTS).alias("product_level"),
             F.count_distinct("site").alias("site_count"), money("cy", "sales_cy"), money("py", "sales_py"))
        .select("geo_level", "product_level", *places, *products, "site_count", "sales_cy", "sales_py"))
