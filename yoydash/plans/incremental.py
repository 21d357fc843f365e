"""Keep a stored weekly comparison current from newly loaded sales lines.

A batch touches the site-weeks its lines count in. Those, and only those, are
computed anew from all sales lines loaded so far and replace the stored rows.
The result does not depend on what was stored for them, so a batch that is
applied twice, or again after a stop at any point, is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.joins import bounded_broadcast
from yoydash.operators import compare
from yoydash.plans import pipeline
from yoydash.sources.sinks import ensure_database, materialize, overwrite_partitions, publish_table
from yoydash.sources.tables import Sources

WEEK_PARTITION = "week_end_date"
SITE_WEEK = ["site_number", WEEK_PARTITION]


def store_weekly(sources: Sources, config: ReportConfig, table: str, fmt: str = "parquet") -> DataFrame:
    """Write the weekly comparison of ``sources`` partitioned by week."""
    if "." in table:
        ensure_database(sources.pos_sales.sparkSession, table.rpartition(".")[0].strip("`"))
    return publish_table(pipeline.weekly_comparison(sources, config), table, fmt, partition_by=(WEEK_PARTITION,))


def lines_of(sales: DataFrame, touched: DataFrame, config: ReportConfig) -> DataFrame:
    """Sales lines that can count in the touched site-weeks, in their own year or as the prior year of the next.

    Each site-week is listed once in ``touched``, so that neither join repeats a line.
    """
    a_year_on = F.next_day(F.date_add("business_date", config.window_days - 1), "Sun")
    found = sales
    for mark, week in (("_own", F.col(WEEK_PARTITION)), ("_next", a_year_on)):
        keys = touched.select(F.col("site_number").alias(f"{mark}_site"), F.col(WEEK_PARTITION).alias(f"{mark}_week"))
        keys = bounded_broadcast(keys, config.broadcast_max_rows)
        found = found.join(keys, (F.col("site_number") == F.col(f"{mark}_site")) & (week == F.col(f"{mark}_week")), "left")
    return found.where("_own_site IS NOT NULL OR _next_site IS NOT NULL").select(*sales.columns)


def apply_batch(sources: Sources, batch: DataFrame, config: ReportConfig, table: str) -> None:
    """Bring the stored weekly table up to date after ``batch`` was loaded.

    ``sources.pos_sales`` holds all lines loaded so far, the batch included.
    """
    spark = batch.sparkSession
    arrived = sources.replace(pos_sales=batch)
    touched = bounded_broadcast(materialize(compare.site_weeks(
        pipeline.scoped_sales(arrived, config), pipeline.calendar(arrived, config), pipeline.windows_for(config))),
        config.broadcast_max_rows)
    affected = sources.replace(pos_sales=lines_of(sources.pos_sales, touched, config))
    fresh = pipeline.weekly_comparison(affected, config).join(touched, SITE_WEEK, "left_semi")
    stored = spark.table(table)
    others = (stored.join(touched.select(WEEK_PARTITION).distinct(), WEEK_PARTITION, "left_semi")
              .join(touched, SITE_WEEK, "left_anti"))
    overwrite_partitions(materialize(others.select(*stored.columns).unionByName(fresh.select(*stored.columns))), table)
