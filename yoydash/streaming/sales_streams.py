"""Running weekly totals and a current-version table from a stream of sales files.

Both jobs read Parquet files as they land in a folder, keep their state and the
list of processed files in a checkpoint, and publish the full result to a table
after every micro-batch. A restart from the same
checkpoint resumes where it stopped: files already processed are not read
again and the state already holds their contribution, so nothing is counted
twice.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yoydash.functions.ordering import preference_key, split_repeated
from yoydash.operators.quality import LATEST_VERSION_ORDER
from yoydash.sources.sinks import (KEPT_VERSIONS, VERSION, checkpoint_root, delete_folder, ensure_database, newest_complete,
                                   publish_table, register_table, table_location)
from yoydash.sources.tables import POS_SALES_SCHEMA


def sales_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines of the Parquet files in ``folder`` as a stream, under the declared schema.

    ``folder`` may be a pattern that matches files, folders of files, or both.
    """
    reader = spark.readStream.schema(POS_SALES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def weekly_totals(sales: DataFrame) -> DataFrame:
    """Line count, units and sales per site, week and category; any input order gives the same totals."""
    return (sales.groupBy("site_number", "week_end_date", "unified_category")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("single_units").alias("units"),
                 F.sum("sales_usd").alias("sales")))


def current_versions(sales: DataFrame) -> DataFrame:
    """Winning version per sale line under the latest-version order, of a table or as the state of a stream.

    A line arriving later but loaded earlier than one already seen simply
    loses the comparison, so arrival order does not matter.
    """
    payload = [c for c in sales.columns if c != "sale_line_id"]
    best = F.max(F.struct(preference_key(sales, LATEST_VERSION_ORDER).alias("_pref"),
                          F.struct(*[F.col(c) for c in payload]).alias("_row")))
    return (sales.groupBy("sale_line_id").agg(best.alias("_best"))
            .select("sale_line_id", *[F.col(f"_best._row.{c}").alias(c) for c in payload]))


def checkpoint_for(spark: SparkSession, job: str, table: str, source: str) -> str:
    """The checkpoint of the stream that publishes ``table`` from ``source``; a restart finds the same one."""
    identity = f"{table_location(spark, table)} {source}"
    return f"{checkpoint_root(spark)}/streams/{job}-{hashlib.sha256(identity.encode()).hexdigest()[:16]}"


def publish_each_batch(result: DataFrame, table: str, checkpoint: str, fmt: str = "parquet",
                       available_now: bool = True) -> StreamingQuery:
    """Run ``result`` in complete mode and overwrite ``table`` with it after each micro-batch."""
    def overwrite(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, table, fmt)

    writer = (result.writeStream.outputMode("complete").foreachBatch(overwrite)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _finish(spark: SparkSession, query: StreamingQuery, table: str, fmt: str) -> DataFrame:
    """Wait for the stream to process what is there, then return the published table."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    register_table(spark, table, fmt)  # without new files nothing was published in this session
    spark.catalog.refreshTable(table)
    return spark.table(table)


def run_to_table(result: DataFrame, table: str, job: str, source: str, fmt: str = "parquet") -> DataFrame:
    """Process everything available in ``source``, then return the published table."""
    spark = result.sparkSession
    if "." in table:
        ensure_database(spark, table.rpartition(".")[0].strip("`"))
    query = publish_each_batch(result, table, checkpoint_for(spark, job, table, source), fmt)
    return _finish(spark, query, table, fmt)


def follow_versions(sales: DataFrame, table: str, job: str, source: str, fmt: str = "parquet") -> DataFrame:
    """Process all sales lines available in ``source``, then return the table of their current versions.

    The state, one row per sale line, lies as files beside the progress of the
    stream, so it needs no memory between micro-batches. Each micro-batch is
    merged with the state before it into a new one. After a stop midway, the
    micro-batch starts again from the same state, so the table comes out the same.
    """
    spark = sales.sparkSession
    if "." in table:
        ensure_database(spark, table.rpartition(".")[0].strip("`"))
    home = checkpoint_for(spark, job, table, source)
    written: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        name = f"{VERSION}{batch_id:020d}"
        before = newest_complete(session, f"{home}/lines", name)
        lines = session.read.schema(batch.schema).parquet(before).unionByName(batch) if before else batch
        written.append(f"{home}/lines/{name}-{uuid.uuid4().hex}")
        single, repeated = split_repeated(lines, ["sale_line_id"])
        single.unionByName(current_versions(repeated)).write.parquet(written[-1])
        publish_table(session.read.schema(batch.schema).parquet(written[-1]), table, fmt)
        while len(written) > KEPT_VERSIONS:
            delete_folder(session, written.pop(0))

    query = (sales.writeStream.foreachBatch(merge).option("checkpointLocation", f"{home}/progress")
             .trigger(availableNow=True).start())
    return _finish(spark, query, table, fmt)
