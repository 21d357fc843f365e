"""Sales rung up while their site was reported closed, from a stream of sales and one of site calendars.

Either side may arrive first, sales up to months late, so both are kept as
state: a join with a time limit would lose rows. Only the columns of the report
are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yoydash.streaming.sales_streams import checkpoint_for

SITE_CALENDAR_SCHEMA = T.StructType([
    T.StructField("site_number", T.LongType()),
    T.StructField("from_date", T.DateType()),
    T.StructField("to_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
])

SALE_COLUMNS = ("sale_line_id", "site_number", "business_date", "product_key", "single_units", "sales_usd", "loaded_at")

#: Parts into which the sales of a site are dealt, so that a flagship site does not fill one task. Closures are few and
#: go to every part.
PARTS = 16


def calendar_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Reported open and closed periods of the Parquet files in ``folder`` (or of a pattern) as a stream."""
    return spark.readStream.schema(SITE_CALENDAR_SCHEMA).parquet(folder)


def sales_while_closed(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each sale beside each closure of its site that covers its day.

    Both dates of a closure count; without ``to_date`` it has no end. Works on
    streams and on tables. Copies on either side give copies of the result.
    """
    closed = (calendar.where("status = 'Closed'")
              .select(F.col("site_number").alias("closed_site"), "from_date", "to_date", "reason",
                      F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("closed_part")))
    sold = sales.select(*SALE_COLUMNS, F.pmod(F.xxhash64("sale_line_id"), F.lit(PARTS)).cast("int").alias("part"))
    covers = (F.col("business_date") >= F.col("from_date")) & (F.col("to_date").isNull() | (F.col("business_date") <= F.col("to_date")))
    # A period that ends before it begins covers no day.
    return (sold.join(closed, (F.col("site_number") == F.col("closed_site")) & (F.col("part") == F.col("closed_part")) & covers)
            .select(*SALE_COLUMNS, "from_date", "to_date", "reason"))


def follow_closed_sales(sales: DataFrame, calendar: DataFrame, source: str) -> DataFrame:
    """Process what has arrived in both streams, and return all distinct rows found so far.

    The rows lie beside the progress of the stream. Spark records with each
    batch which files belong to it, so a stopped run goes on where it was and
    neither loses nor repeats rows.
    """
    spark = sales.sparkSession
    home = checkpoint_for(spark, "closed_site_sales", "closed_site_sales", source)
    found = sales_while_closed(sales, calendar)
    query = (found.writeStream.format("parquet").option("path", f"{home}/rows").option("checkpointLocation", f"{home}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(found.schema).parquet(f"{home}/rows").distinct()
