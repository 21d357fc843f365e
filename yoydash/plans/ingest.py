"""Curated sales: declared-schema load, quarantine, de-duplication and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.operators import quality
from yoydash.sources.sinks import ensure_database, publish_table
from yoydash.sources.tables import POS_SALES_SCHEMA, Sources, read_pos_sales

SALE_COLUMNS = tuple(f.name for f in POS_SALES_SCHEMA.fields)


def curate_sales(sources: Sources, config: ReportConfig) -> tuple[DataFrame, DataFrame]:
    """Split the raw lines of ``sources.pos_sales`` into (curated, rejected).

    Rejected lines carry the first integrity rule they break; the others keep
    one current version per sale line.
    """
    annotated = quality.annotate_validation(sources, config)
    rejected = annotated.where(F.col("reason").isNotNull())
    passing = annotated.where(F.col("reason").isNull()).drop("reason")
    return quality.sales_dedup_latest(passing).select(*SALE_COLUMNS), rejected


def ingest_sales(spark: SparkSession, raw_dir: str, sources: Sources, config: ReportConfig,
                 curated_table: str, quarantine_table: str, fmt: str = "parquet") -> DataFrame:
    """Load raw sales with the declared schema into a curated table partitioned by business day.

    A raw file lacking a declared column fails the load. Rejected lines go to
    the quarantine table with their reason. The curated table is rebuilt from
    the raw lines on every run, so a re-run or a run after a stop leaves the
    same table. Returns the curated table as written.
    """
    raw = read_pos_sales(spark, raw_dir)
    curated, rejected = curate_sales(sources.replace(pos_sales=raw), config)
    for table in (curated_table, quarantine_table):
        if "." in table:
            ensure_database(spark, table.split(".")[0].strip("`"))
    publish_table(rejected, quarantine_table, fmt)
    return publish_table(curated, curated_table, fmt, partition_by=("business_date",))


def merge_latest(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Current versions after applying ``increment``, keyed by sale line.

    A new sale line is inserted; a known one is replaced only when the incoming
    row wins the latest-version order. The result depends only on the union of
    all rows seen, so any split into batches, in any order, and re-applying a
    batch give the same table.
    """
    cols = list(current.columns)
    return quality.sales_dedup_latest(current.unionByName(increment.select(*cols))).select(*cols)


def write_base(base: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Start a curated table from the current versions of ``base``."""
    spark = base.sparkSession
    if "." in table:
        ensure_database(spark, table.split(".")[0].strip("`"))
    return publish_table(quality.sales_dedup_latest(base).select(*base.columns), table, fmt)


def upsert(table: str, increment: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Merge ``increment`` into ``table`` by sale line and return the new table, written once as a new version."""
    return publish_table(merge_latest(increment.sparkSession.table(table), increment), table, fmt)
