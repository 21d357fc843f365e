"""Site status through time: replays of load batches and past report dates."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.columns import activity_status, contains_text, share_qualifies
from yoydash.operators import classify, compare, dimensions, enrich, periods
from yoydash.plans import pipeline
from yoydash.sources.sinks import (ensure_database, location_has_data, materialize, publish_table, register_table,
                                   replace_partitions, stage)
from yoydash.sources.tables import Sources


def periodized_lines(sources: Sources, config: ReportConfig) -> DataFrame:
    """Scoped lines expanded into the periods they count in, before any aggregation.

    Each row carries the status key, its year flag and the measures it adds.
    """
    w = pipeline.windows_for(config)
    cal = F.broadcast(pipeline.calendar(sources, config).select(
        F.col("same_day_ly").alias("_py_day"), F.col("week_end_date").alias("_py_week_end")))
    scoped = pipeline.scoped_sales(sources, config)
    day = F.col("business_date")
    joined = scoped.join(cal, day == cal["_py_day"], "left")
    cy = F.when(w.in_cy(day), F.struct(F.lit(True).alias("is_cy"), F.col("week_end_date").alias("week")))
    py = F.when(w.in_py(day) & F.col("_py_day").isNotNull(),
                F.struct(F.lit(False).alias("is_cy"), F.col("_py_week_end").alias("week")))
    return (joined.withColumn("_p", F.explode(F.array_compact(F.array(cy, py))))
            .select("site_number", F.col("_p.week").alias("week_end_date"), "unified_category",
                    "unified_sub_category", F.col("_p.is_cy").alias("is_cy"), "item_desc", "single_units",
                    F.col(config.py_units_col).alias("_py_units"), "sales_usd", "loaded_at"))


def replay_load_batches(sources: Sources, config: ReportConfig) -> DataFrame:
    """How many same-site statuses each day's load changes, replaying loads in date order.

    Status depends only on six sums per status key, and sums accumulate, so
    the status after load day ``D`` follows from running sums over load days
    up to ``D``. A window per status key walks its load days in order, carrying
    the sums as state; a key can change only on a day it receives lines.
    """
    keys = list(classify.STATUS_KEYS)
    lines = periodized_lines(sources, config).withColumn("load_date", F.to_date("loaded_at"))
    tb = contains_text("item_desc", config.touch_button_text)
    zero = F.lit(0).cast("decimal(18,2)")
    daily = (lines.groupBy(*keys, "load_date")
             .agg(F.sum(F.when(F.col("is_cy"), F.col("single_units"))).alias("u_cy"),
                  F.sum(F.when(~F.col("is_cy"), F.col("_py_units"))).alias("u_py"),
                  F.sum(F.when(F.col("is_cy"), F.col("sales_usd")).otherwise(zero)).alias("s_cy"),
                  F.sum(F.when(~F.col("is_cy"), F.col("sales_usd")).otherwise(zero)).alias("s_py"),
                  F.sum(F.when(F.col("is_cy") & tb, F.col("sales_usd")).otherwise(zero)).alias("t_cy"),
                  F.sum(F.when(~F.col("is_cy") & tb, F.col("sales_usd")).otherwise(zero)).alias("t_py")))
    upto = Window.partitionBy(*keys).orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        *keys, "load_date",
        *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("u_cy", "u_py", "s_cy", "s_py",
                                                                          "t_cy", "t_py")])
    cy_ok = share_qualifies(F.col("s_cy"), F.col("t_cy"), config)
    py_ok = share_qualifies(F.col("s_py"), F.col("t_py"), config)
    share_status = (F.when(cy_ok & py_ok, "Same Site").when(cy_ok, "CY Only").when(py_ok, "PY Only"))
    status = (F.when(F.col("unified_category").isin(*config.share_rule_categories), share_status)
              .otherwise(activity_status(F.col("u_cy"), F.col("u_py"))))
    order = Window.partitionBy(*keys).orderBy("load_date")
    changes = (running.withColumn("status", status)
               .withColumn("_before", F.lag("status").over(order))
               .where(~F.col("status").eqNullSafe(F.col("_before")))
               .groupBy("load_date").agg(F.count(F.lit(1)).alias("keys_changed")))
    batches = (sources.pos_sales.groupBy(F.to_date("loaded_at").alias("load_date"))
               .agg(F.count(F.lit(1)).alias("batch_rows")))
    return (batches.join(changes, "load_date", "left")
            .select("load_date", "batch_rows", F.coalesce("keys_changed", F.lit(0)).cast("long")
                    .alias("keys_changed")))


def report_dates(first: dt.date, last: dt.date, step_days: int = 7) -> list[dt.date]:
    out, day = [], first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=step_days)
    return out


def as_of_snapshots(sources: Sources, config: ReportConfig, dates: list[dt.date], table: str,
                    fmt: str = "parquet") -> DataFrame:
    """Site dimension for each past report date, one table partition per date.

    All report dates share one scan of the sales. Lines are summed to what a
    site depends on before they are repeated per report date, and the comparison,
    status, fact and site dimension carry ``as_of`` as an extra key. Only the partitions of the
    given dates are replaced, so re-running one date leaves the others as they
    were, and a date without sales ends up without rows.
    """
    spark = sources.pos_sales.sparkSession
    if "." in table:
        ensure_database(spark, table.split(".")[0].strip("`"))
    dated = [(d, pipeline.windows_for(config.with_as_of(d))) for d in sorted(set(dates))]
    first = min(w.py_start for _, w in dated)
    last = max(w.end for _, w in dated)
    span = dataclasses.replace(dated[-1][1], py_start=first, end=last)
    scoped = pipeline.scoped_sales(sources, config, first, last)
    calendar = periods.fiscal_calendar(sources.calendar_date, sources.fiscal_week, sources.fiscal_period,
                                       span, config.window_days)
    weekly = compare.compare_report_dates(enrich.site_lines(scoped, sources.brand_mapping, config), calendar, dated, config,
                                          compare.SITE_GRAIN)
    keys = ("as_of",)
    fact = pipeline.enrich_weekly(weekly, sources, config, extra_keys=keys)
    snaps = dimensions.dim_site(fact, pipeline.franchise(sources, config), config, extra_keys=keys)
    if not spark.catalog.tableExists(table) and location_has_data(spark, table):
        register_table(spark, table, fmt, ("as_of",))
    if spark.catalog.tableExists(table):
        replace_partitions(snaps, table, "as_of", dates)
    else:
        publish_table(snaps, table, fmt, partition_by=("as_of",))
    spark.catalog.refreshTable(table)
    return spark.table(table).where(F.col("as_of").isin(*dates))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows of both tables with how often each has them (``rows_before``, ``rows_after``)."""
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    return both.groupBy(*before.columns).agg(F.count_if(~F.col("_new")).alias("rows_before"),
                                             F.count_if("_new").alias("rows_after"))


def changed_weeks(sources: Sources, config: ReportConfig, previous: ReportConfig) -> dict[dt.date, list[dt.date]]:
    """Weeks to which the two report dates do not count the same days of sales alike, with all days that either counts."""
    days = sources.pos_sales.select("business_date", *compare.WEEK_COLUMNS).distinct()
    old, new = [compare.day_periods(days, pipeline.calendar(sources, c), pipeline.windows_for(c)) for c in (previous, config)]
    weeks = (changed_rows(old, new).where("week_end_date IS NOT NULL").groupBy("week_end_date")
             .agg(F.bool_or(F.expr("rows_before != rows_after")).alias("changed"), F.collect_set("business_date").alias("days")))
    return {r["week_end_date"]: r["days"] for r in weeks.where("changed").collect()}


def refresh_change_log(sources: Sources, config: ReportConfig, previous: dt.date,
                       database: str = "dashboard", fmt: str = "parquet") -> DataFrame:
    """How many rows each dashboard table gains and loses between two report dates.

    Both dates read the same sources. The rows themselves go to tables named
    ``TABLE_changes``, marked ``added`` or ``removed`` in column ``change`` and
    repeated as often as they came or went.

    The fact of a week depends on the sales that count in that week alone. So
    the previous fact is computed only for weeks that count other days by now,
    and shares all others with the new one.
    """
    spark = sources.pos_sales.sparkSession
    ensure_database(spark, database)
    earlier = config.with_as_of(previous)
    weeks = changed_weeks(sources, config, earlier)
    in_changed = F.col("week_end_date").isin(list(weeks))
    their_sales = sources.pos_sales.where(F.col("business_date").isin(list(set().union(*weeks.values()))))
    fact, discard = stage(pipeline.build_fact(sources, config), "fact")
    replaced, discard_replaced = stage(
        pipeline.build_fact(sources.replace(pos_sales=their_sales), earlier).where(in_changed), "fact")
    before = pipeline.dashboard_tables(fact.where(~in_changed).unionByName(replaced), sources, earlier)
    after = pipeline.dashboard_tables(fact, sources, config)
    counted = []
    for name, table in before.items():
        rows = materialize(changed_rows(table, after[name]))
        gain = F.col("rows_after") - F.col("rows_before")
        changes = (rows.where(gain != 0)
                   .withColumn("change", F.when(gain > 0, "added").otherwise("removed"))
                   .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs(gain)))))
        publish_table(changes.select("change", *table.columns), pipeline.qualified(database, f"{name}_changes"), fmt)
        totals = [F.coalesce(F.sum(value), F.lit(0).cast("long"))
                  for value in ("rows_before", "rows_after", F.greatest(gain, F.lit(0)), F.greatest(-gain, F.lit(0)))]
        counted.append((name, *rows.agg(*totals).first()))
    discard()
    discard_replaced()
    return spark.createDataFrame(counted, "table_name string, rows_before long, rows_after long, added long, removed long")
