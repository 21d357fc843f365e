"""The weekly fact and the full dashboard refresh."""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.columns import fiscal_year_week, site_week_key
from yoydash.functions.windows import ReportWindows, reporting_windows
from yoydash.operators import classify, compare, dimensions, enrich, periods
from yoydash.sources.sinks import ensure_database, publish_table, qualified, stage
from yoydash.sources.tables import Sources, catalog_sources

FACT_COLUMNS = (compare.GRAIN + compare.MEASURES
                + ("brand_desc", "brand_group") + enrich.FIXTURE_FLAGS
                + ("fixture_group", "same_site", "fiscal_year_week", "site_week_key"))

DASHBOARD_TABLES = ("dim_product", "dim_site", "dim_date", "site_week", "dim_promotion")


def windows_for(config: ReportConfig) -> ReportWindows:
    return reporting_windows(config.as_of, config.window_days, config.include_start)


def franchise(sources: Sources, config: ReportConfig) -> DataFrame:
    return periods.franchise_sites(sources.site_info, config)


def calendar(sources: Sources, config: ReportConfig) -> DataFrame:
    return periods.fiscal_calendar(sources.calendar_date, sources.fiscal_week, sources.fiscal_period,
                                   windows_for(config), config.window_days)


def scoped_sales(sources: Sources, config: ReportConfig, start=None, end=None) -> DataFrame:
    w = windows_for(config)
    return periods.scope_sales(sources.pos_sales, franchise(sources, config), config,
                               start or w.py_start, end or w.end)


def weekly_comparison(sources: Sources, config: ReportConfig) -> DataFrame:
    """Weekly grain rows with both years' units and sales."""
    return compare.compare_periods(scoped_sales(sources, config), calendar(sources, config),
                                   windows_for(config), config)


def same_site_status(sources: Sources, config: ReportConfig) -> DataFrame:
    return classify.same_site_status(weekly_comparison(sources, config), config)


def check_lookups(sources: Sources, config: ReportConfig) -> None:
    """Raise when a lookup key matches more than one row (strict mode)."""
    from yoydash.operators.quality import validate_lookups

    problems = validate_lookups(sources, config)
    if count := problems.count():
        listed = ", ".join(f"{r.lookup}:{r.key_text} x{r.row_count}" for r in problems.limit(20).collect())
        more = f" and {count - 20} more (validate_lookups lists all)" if count > 20 else ""
        raise ValueError(f"{count} lookup keys match more than one row: {listed}{more}")


def enrich_weekly(weekly: DataFrame, sources: Sources, config: ReportConfig,
                  extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Weekly rows with same-site status, brand key and group, and store fixtures.

    ``extra_keys`` (such as ``as_of``) are carried through status and matched
    when attaching it.
    """
    if config.validate_lookups:
        check_lookups(sources, config)
    # Status comes from the weekly rows themselves, before lookups can multiply them.
    with_status = classify.status_by_window(weekly, config, config.status_by_category, extra_keys)
    branded = enrich.enrich_brand(enrich.with_brand_key(with_status, config), sources.brand_mapping, config)
    return enrich.enrich_fixtures(branded, sources.site_fixture, config)


def build_fact(sources: Sources, config: ReportConfig) -> DataFrame:
    """The enriched weekly fact every dashboard table derives from.

    Weekly rows get a brand key and brand group, store fixtures and the
    same-site status of their site, week and sub-category, then the composite
    keys the dashboard relates tables on.
    """
    return (enrich_weekly(weekly_comparison(sources, config), sources, config)
            .withColumn("fiscal_year_week", fiscal_year_week())
            .withColumn("site_week_key", site_week_key())
            .select(*FACT_COLUMNS))


def dashboard_tables(fact: DataFrame, sources: Sources, config: ReportConfig) -> dict[str, DataFrame]:
    """The five published tables, in publishing order."""
    return {
        "dim_product": dimensions.dim_product(fact),
        "dim_site": dimensions.dim_site(fact, franchise(sources, config), config),
        "dim_date": dimensions.dim_date(fact),
        "site_week": dimensions.site_week_bridge(fact),
        "dim_promotion": dimensions.dim_promotion(fact),
    }


@dataclasses.dataclass(frozen=True)
class RefreshTargets:
    """Where a refresh publishes: a database in the session catalog and a table format.

    ``names`` gives single tables a catalog name of their own.
    """

    database: str = "dashboard"
    fmt: str = "parquet"
    fact_table: str = "sales_fact"
    names: dict[str, str] = dataclasses.field(default_factory=dict)

    def name(self, table: str) -> str:
        return self.names.get(table) or qualified(self.database, table)


def refresh(sources: Sources, config: ReportConfig, targets: RefreshTargets = RefreshTargets()) -> DataFrame:
    """Rebuild and overwrite the five dashboard tables for one report date.

    ``config.as_of`` is fixed before anything is read, the fact is built once,
    and each table is overwritten with schema replacement. A re-run, or a run
    after a stop part way, rebuilds all five from the sources. Returns one row
    per written table with the number of rows written.
    """
    spark = sources.pos_sales.sparkSession
    ensure_database(spark, targets.database)
    # The five tables read the fact nine times; it is built once and read back from shared storage.
    fact, discard = stage(build_fact(sources, config), "fact")
    counts = []
    for name, table in dashboard_tables(fact, sources, config).items():
        written = publish_table(table, targets.name(name), targets.fmt)
        counts.append((name, written.count()))
    discard()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_fact(sources: Sources, config: ReportConfig, targets: RefreshTargets = RefreshTargets()) -> DataFrame:
    """Write the enriched fact itself as a table and return what was written."""
    spark = sources.pos_sales.sparkSession
    ensure_database(spark, targets.database)
    return publish_table(build_fact(sources, config), qualified(targets.database, targets.fact_table),
                         targets.fmt)


def refresh_catalog(spark: SparkSession, source_names: dict[str, str], targets: RefreshTargets,
                    config: ReportConfig) -> DataFrame:
    """Refresh the dashboard from and to catalog tables, and describe what the catalog then shows.

    All sources are checked before anything is written. Returns one row per
    target and column, with the target's rows and how many have a value there.
    """
    written = refresh(catalog_sources(spark, source_names), config, targets)
    described = []
    for (name,) in written.select("table_name").collect():
        table = spark.table(targets.name(name))
        filled = [F.struct(F.lit(i).alias("position"), F.lit(f.name.lower()).alias("column_name"),
                           F.lit(f.dataType.simpleString()).alias("data_type"), F.count("*").alias("row_count"),
                           F.count(f.name).alias("filled_count")) for i, f in enumerate(table.schema.fields, 1)]
        described.append(table.agg(F.array(*filled).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    return functools.reduce(DataFrame.union, described)
