"""Sales on closed days: the stream ends with the rows of a plain join, in whatever order files arrive."""

import os
import tempfile

from pyspark.sql import functions as F

from yoydash.sources.tables import read_pos_sales, read_table
from yoydash.streaming import closure_sales
from yoydash.streaming.sales_streams import sales_stream


def test_restarts_neither_lose_nor_repeat_rows(spark, sf001):
    folder = tempfile.mkdtemp(prefix="closures-")
    sales, calendar = read_pos_sales(spark, sf001), read_table(spark, sf001, "site_calendar")
    half = lambda df, key, i: df.where(F.pmod(F.xxhash64(key), F.lit(2)) == i)

    def run():
        return closure_sales.follow_closed_sales(sales_stream(spark, f"{folder}/sales"),
                                                 closure_sales.calendar_stream(spark, f"{folder}/calendar"), folder)

    half(sales, "sale_line_id", 0).write.parquet(f"{folder}/sales")
    os.makedirs(f"{folder}/calendar")
    assert run().count() == 0  # sales came first
    half(calendar, "from_date", 0).write.mode("append").parquet(f"{folder}/calendar")
    first = run().count()
    half(calendar, "from_date", 1).write.mode("append").parquet(f"{folder}/calendar")
    half(sales, "sale_line_id", 1).write.mode("append").parquet(f"{folder}/sales")
    got, want = run(), closure_sales.sales_while_closed(sales, calendar).distinct()
    assert 0 < first < want.count() == got.count() and got.exceptAll(want).isEmpty()
    assert run().count() == want.count()
