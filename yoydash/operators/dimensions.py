"""The dashboard tables derived from the enriched weekly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.columns import activity_status, site_week_key
from yoydash.functions.windows import horizon_start
from yoydash.operators.enrich import franchise_flag
from yoydash.sources.sinks import materialize

PRODUCT_COLUMNS = ("product_key", "unified_department", "unified_category", "unified_sub_category",
                   "sub_category_desc", "manufacturer", "brand_group", "brand", "size_desc",
                   "package_qty", "item_upc_desc")
SITE_COLUMNS = ("site_number", "business_unit", "region", "market", "latitude", "longitude", "state",
                "country", "wine_fixture", "pb_rack", "fixture_group", "breezer_cooler",
                "standing_cooler", "unified_category")
DATE_COLUMNS = ("week_end_date", "fiscal_year", "fiscal_week", "fiscal_year_week")
PROMOTION_COLUMNS = ("promotion_key", "promotion_id", "promotion_desc", "promotion_type")
SITE_WEEK_COLUMNS = ("site_week_key", "site_number", "week_end_date", "unified_category")


def extract_dimension(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct tuples of ``columns``; nulls compare equal."""
    return df.select(*columns).distinct()


def to_decimal(df: DataFrame, columns: tuple[str, ...], precision: int = 9, scale: int = 2) -> DataFrame:
    """Fixed-point copies of ``columns`` rounded half up; values that do not fit become null."""
    return df.withColumns({c: F.col(c).try_cast(f"decimal({precision},{scale})") for c in columns})


def category_horizon(fact: DataFrame, config: ReportConfig, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Full-window categories keep every week; others keep week-ends in ``[as_of - 91, as_of]``.

    The horizon hangs from the report date itself, not from the last week-end.
    When the fact is keyed by report date, each row uses its own ``as_of``.
    """
    if "as_of" in extra_keys:
        as_of = F.col("as_of")
        in_horizon = F.col("week_end_date").between(F.date_sub(as_of, config.horizon_days), as_of)
    else:
        start = horizon_start(config.as_of, config.horizon_days)
        in_horizon = F.col("week_end_date").between(F.lit(start), F.lit(config.as_of))
    return fact.where(F.col("unified_category").isin(*config.full_window_categories) | in_horizon)


def site_totals(fact: DataFrame, config: ReportConfig, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Units per site attributes and category inside each category's horizon.

    The two horizons are disjoint on category, which is a grouping key, so one
    filter and one aggregate cover both.
    """
    return (category_horizon(fact, config, extra_keys)
            .groupBy(*extra_keys, *SITE_COLUMNS)
            .agg(F.sum("units_cy").alias("units_cy"), F.sum("units_py").alias("units_py")))


def dim_product(fact: DataFrame, precision: int = 9, scale: int = 2) -> DataFrame:
    """Distinct product attributes, then pack quantity as a fixed-point decimal.

    Rounding follows the distinct step, so rows that differ only in the third
    decimal of the pack quantity become identical rows; both are kept. A value
    that does not fit becomes null instead of failing the refresh.
    """
    return to_decimal(extract_dimension(fact, PRODUCT_COLUMNS), ("package_qty",), precision, scale)


def dim_site(fact: DataFrame, franchise: DataFrame, config: ReportConfig,
             extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Site attributes per category with same-site status over the horizon and a franchise flag."""
    totals = site_totals(fact, config, extra_keys)
    labelled = totals.select(*extra_keys, *SITE_COLUMNS,
                             activity_status(F.col("units_cy"), F.col("units_py")).alias("same_site"))
    return franchise_flag(labelled, franchise, config).select(*extra_keys, *SITE_COLUMNS, "same_site",
                                                              "franchise_flag")


def dim_date(fact: DataFrame) -> DataFrame:
    return extract_dimension(fact, DATE_COLUMNS)


def dim_promotion(fact: DataFrame) -> DataFrame:
    """Distinct promotions; sales without one contribute a single all-null row."""
    return extract_dimension(fact, PROMOTION_COLUMNS)


def active_span(fact: DataFrame) -> DataFrame:
    """First and last week of each site across every category and both years."""
    return (fact.groupBy("site_number")
            .agg(F.min("week_end_date").alias("site_min_date"),
                 F.max("week_end_date").alias("site_max_date")))


def site_profiles(fact: DataFrame) -> DataFrame:
    """Per site: first and last week, and the sets of weeks and categories it has rows in.

    The sets are bounded by the reporting window and the category scope. The
    frame holds one row per site, and it is checkpointed to shared storage so
    that the fact behind it is computed once however many times it is read.
    """
    return materialize(fact.groupBy("site_number")
                       .agg(F.min("week_end_date").alias("site_min_date"),
                            F.max("week_end_date").alias("site_max_date"),
                            F.collect_set("week_end_date").alias("_weeks"),
                            F.collect_set("unified_category").alias("_categories")))


def observed_values(profiles: DataFrame, column: str):
    """Sorted array of the values in the per-site sets, as a scalar subquery.

    The sets are exploded and re-collected with a partial-then-final aggregate,
    so no task ever holds more than the bounded set of distinct values.
    """
    return (profiles.select(F.explode(column).alias("_v"))
            .select(F.sort_array(F.collect_set("_v"))).scalar())


def clip_to_span(spans: DataFrame, weeks) -> DataFrame:
    """One row per observed week between each site's first and last week.

    A site's first and last week are themselves observed weeks, so its span is
    one contiguous slice of the sorted week array; weeks never observed are
    never created.
    """
    first = F.array_position(weeks, F.col("site_min_date"))
    last = F.array_position(weeks, F.col("site_max_date"))
    return (spans.where(F.col("site_min_date").isNotNull())
            .withColumn("week_end_date", F.explode(F.slice(weeks, first, last - first + 1))))


def dense_grid(fact: DataFrame) -> DataFrame:
    """Every observed site crossed with every observed week and category.

    Each site expands into the bounded week and category arrays, so no join is
    needed to build the grid.
    """
    profiles = site_profiles(fact)
    return (profiles.select("site_number")
            .withColumn("week_end_date", F.explode(observed_values(profiles, "_weeks")))
            .withColumn("unified_category", F.explode(observed_values(profiles, "_categories"))))


def site_week_bridge(fact: DataFrame) -> DataFrame:
    """Gap-filled site by week by category rows within each site's active span.

    Every site gets every observed category, for every observed week of its
    span, whether or not it sold that category that week.
    """
    profiles = site_profiles(fact)
    return (clip_to_span(profiles.select("site_number", "site_min_date", "site_max_date"),
                         observed_values(profiles, "_weeks"))
            .withColumn("unified_category", F.explode(observed_values(profiles, "_categories")))
            .withColumn("site_week_key", site_week_key())
            .select(*SITE_WEEK_COLUMNS))
