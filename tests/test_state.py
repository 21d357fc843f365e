"""Merges, incremental folds, streams and replays agree with a from-scratch computation."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from pyspark.sql import functions as F

from yoydash import jobs
from yoydash.config import ReportConfig
from yoydash.functions.ordering import split_repeated
from yoydash.operators import quality, reports
from yoydash.plans import history, incremental, ingest
from yoydash.sources.sinks import ensure_database, publish_table
from yoydash.sources.tables import read_sources
from yoydash.streaming import sales_streams as ss
from yoydash.streaming.sales_streams import checkpoint_for


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_is_order_free_and_idempotent(spark, sf001):
    sales = read_sources(spark, sf001).pos_sales
    want = quality.sales_dedup_latest(sales).select(*sales.columns)
    parts = sales.randomSplit([0.3, 0.3, 0.4], seed=7)
    for order in ([0, 1, 2], [2, 0, 1]):
        table = f"curated.merge_test_{order[0]}"
        ingest.write_base(parts[order[0]], table)
        for i in order[1:] + order[1:]:  # every increment applied twice
            ingest.upsert(table, parts[i])
        assert same_rows(spark.table(table).select(*sales.columns), want)


def test_incremental_weekly_equals_full(spark, sf001):
    config = ReportConfig()
    sources = read_sources(spark, sf001)
    cutoff = F.lit(dt.datetime(2026, 3, 1)).cast("timestamp_ntz")
    base = sources.pos_sales.where(F.col("loaded_at") < cutoff)
    late = sources.pos_sales.where(F.col("loaded_at") >= cutoff)
    table = "dashboard.weekly_store_test"
    incremental.store_weekly(sources.replace(pos_sales=base), config, table)
    for _ in range(2):  # again, as after a stop before the caller noted the batch as done
        incremental.apply_batch(sources, late, config, table)
    full = jobs.weekly_comparison(spark, sf001)
    assert same_rows(spark.table(table).select(*full.columns), full)


def test_ingest_rerun_gives_same_table(spark, sf001):
    first = jobs.sales_ingest_curated(spark, sf001, curated_table="curated.ingest_test",
                                      quarantine_table="curated.ingest_test_bad").collect()
    again = jobs.sales_ingest_curated(spark, sf001, curated_table="curated.ingest_test",
                                      quarantine_table="curated.ingest_test_bad")
    assert sorted(first) == sorted(again.collect())
    assert again.groupBy("sale_line_id").count().where("count > 1").count() == 0
    bad = spark.table("curated.ingest_test_bad")
    assert bad.count() == jobs.sales_row_validation(spark, sf001, quarantine_table=None).count()


def _write_files(spark, sales, folder, pieces):
    """Write the lines as several files in a folder, in load-time pieces."""
    os.makedirs(folder, exist_ok=True)
    parts = sales.randomSplit([1.0] * pieces, seed=3)
    for i, part in enumerate(parts):
        tmp = tempfile.mkdtemp(prefix="piece-")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "out"))
        for name in os.listdir(os.path.join(tmp, "out")):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(tmp, "out", name), os.path.join(folder, f"pos_sales_{i:03d}.parquet"))


def test_streams_resume_without_double_counting(spark, sf001):
    sales = read_sources(spark, sf001).pos_sales
    folder = tempfile.mkdtemp(prefix="stream-src-")
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    _write_files(spark, sales, staging, 4)
    names = sorted(os.listdir(staging))
    for name in names[:2]:
        shutil.copy(os.path.join(staging, name), folder)
    table = "streams.totals_test"
    stream = ss.sales_stream(spark, folder, "pos_sales*.parquet", max_files_per_trigger=1)
    ss.run_to_table(ss.weekly_totals(stream), table, "totals_test", folder)
    for name in names[2:]:  # more files land; the restarted stream picks up only these
        shutil.copy(os.path.join(staging, name), folder)
    stream = ss.sales_stream(spark, folder, "pos_sales*.parquet", max_files_per_trigger=1)
    got = ss.run_to_table(ss.weekly_totals(stream), table, "totals_test", folder)
    want = ss.weekly_totals(sales)
    assert same_rows(got.select(*want.columns), want)


def test_streams_read_a_table_stored_as_a_folder(spark, sf001):
    sales = read_sources(spark, sf001).pos_sales
    folder = tempfile.mkdtemp(prefix="stream-folder-")
    sales.repartition(5).write.parquet(f"{folder}/pos_sales.parquet")
    got = jobs.streaming_weekly_totals(spark, folder, table="streams.folder_totals")
    assert same_rows(got, ss.weekly_totals(sales).select(*got.columns))
    # A second run finds its checkpoint, reads no file again and still has the table.
    assert same_rows(jobs.streaming_weekly_totals(spark, folder, table="streams.folder_totals"), got)
    assert len(os.listdir(f"{checkpoint_for(spark, 'weekly_totals', 'streams.folder_totals', folder)}/offsets".replace("file:", ""))) == 2


def test_publishing_keeps_the_old_version_until_the_new_one_is_complete(spark):
    ensure_database(spark, "publishing")
    a, b = "spark_catalog.publishing.first", "spark_catalog.publishing.second"
    publish_table(spark.createDataFrame([(1, "x"), (2, "y")], "n int, part string"), a, partition_by=("part",))
    publish_table(spark.range(3), b)
    broken = spark.range(4).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        publish_table(broken, b)
    assert spark.table(b).count() == 3 and spark.table(a).count() == 2
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        publish_table(spark.createDataFrame([(3, "x", 0.5)], "n int, part string, more double"), a, partition_by=("part",))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.table(a).select("n", "part", "more").collect()] == [(3, "x", 0.5)]


def test_audit_sample_does_not_depend_on_partitions(spark, sf001):
    lines = jobs.scope_sales_current(spark, sf001)
    four, twelve = (reports.audit_sample_lines(lines.repartition(n), 0.1) for n in (4, 12))
    assert four.count() > 0 and same_rows(four, twelve)


def test_stream_dedup_equals_batch(spark, sf001):
    sales = read_sources(spark, sf001).pos_sales
    folder = tempfile.mkdtemp(prefix="stream-dedup-")
    _write_files(spark, sales, folder, 3)
    stream = ss.sales_stream(spark, folder, "pos_sales*.parquet", max_files_per_trigger=1)
    got = ss.run_to_table(ss.current_versions(stream), "streams.dedup_test", "dedup_test", folder)
    want = quality.sales_dedup_latest(sales)
    assert same_rows(got.select(*want.columns), want)


def test_only_rows_of_repeated_keys_are_compared(spark):
    rows = spark.range(1000).selectExpr("nullif(id, 7) AS k", "id AS v").union(spark.createDataFrame([(3, -1), (None, -2)], "k long, v long"))
    single, repeated = split_repeated(rows, ["k"])
    assert {3, 7, -1, -2} <= {r.v for r in repeated.collect()}
    assert repeated.count() < 10 and same_rows(single.union(repeated), rows)


def test_followed_versions_survive_a_restart(spark, sf001):
    sales = read_sources(spark, sf001).pos_sales
    folder, staging = tempfile.mkdtemp(prefix="stream-follow-"), tempfile.mkdtemp(prefix="stream-follow-staging-")
    _write_files(spark, sales, staging, 3)
    for names in (sorted(os.listdir(staging))[:1], sorted(os.listdir(staging))[1:]):
        for name in names:
            shutil.copy(os.path.join(staging, name), folder)
        stream = ss.sales_stream(spark, folder, "pos_sales*.parquet", max_files_per_trigger=1)
        got = ss.follow_versions(stream, "streams.followed", "followed", folder)
    want = quality.sales_dedup_latest(sales)
    assert same_rows(got.select(*want.columns), want)
    assert "lines" in os.listdir(checkpoint_for(spark, "followed", "streams.followed", folder).replace("file:", ""))


def test_a_batch_reads_lines_of_its_weeks_without_shuffling_all_sales(spark, sf001):
    sales = read_sources(spark, sf001).pos_sales
    touched = sales.limit(1).select("site_number", "week_end_date").localCheckpoint()
    site, week = touched.first()
    found = incremental.lines_of(sales, touched, ReportConfig())
    near = F.col("business_date").between(F.lit(week - dt.timedelta(days=370)), F.lit(week - dt.timedelta(days=364)))
    assert same_rows(found, sales.where((F.col("site_number") == site) & ((F.col("week_end_date") == week) | near)))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().toString()


def test_replay_matches_recomputing_each_day(spark, sf001):
    config = ReportConfig()
    sources = read_sources(spark, sf001)
    # Load times folded onto four days so every state can be recomputed from scratch.
    days = [dt.date(2026, 1, 5), dt.date(2026, 4, 5), dt.date(2026, 7, 5), dt.date(2026, 10, 5)]
    bucket = F.pmod(F.xxhash64("sale_line_id", "loaded_at"), F.lit(4))
    folded = sources.pos_sales.withColumn(
        "loaded_at", F.element_at(F.array(*[F.lit(dt.datetime.combine(d, dt.time(3))).cast("timestamp_ntz")
                                            for d in days]), (bucket + 1).cast("int")))
    src = sources.replace(pos_sales=folded)
    got = {r.load_date: (r.batch_rows, r.keys_changed) for r in history.replay_load_batches(src, config).collect()}

    from yoydash.plans import pipeline

    keys = ["site_number", "week_end_date", "unified_category", "unified_sub_category"]
    previous = None
    for d in days:
        upto = src.replace(pos_sales=folded.where(F.to_date("loaded_at") <= F.lit(d)))
        status = pipeline.same_site_status(upto, config)
        if previous is None:
            changed = status.count()
        else:
            a, b = status.alias("a"), previous.alias("b")
            on = None
            for k in keys:
                cond = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
                on = cond if on is None else on & cond
            joined = a.join(b, on, "full_outer")
            changed = joined.where(~F.col("a.same_site").eqNullSafe(F.col("b.same_site"))).count()
        rows = folded.where(F.to_date("loaded_at") == F.lit(d)).count()
        assert got[d] == (rows, changed)
        previous = status.cache()


def test_snapshot_rerun_replaces_one_date(spark, sf001):
    dates = [dt.date(2026, 10, 28), dt.date(2026, 11, 4)]
    table = "dashboard.snapshot_test"
    both = jobs.as_of_snapshots(spark, sf001, dates=dates, table=table)
    n = both.count()
    for d in dates:
        single = jobs.dim_site(spark, sf001, ReportConfig(as_of=d))
        snap = both.where(F.col("as_of") == F.lit(d)).drop("as_of")
        assert same_rows(snap, single.select(*snap.columns))
    again = jobs.as_of_snapshots(spark, sf001, dates=dates[1:], table=table)
    assert spark.table(table).count() == n
    one = jobs.dim_site(spark, sf001, ReportConfig(as_of=dates[1]))
    assert same_rows(again.drop("as_of"), one.select(*again.drop("as_of").columns))


def test_refresh_publishes_the_dimension_queries(spark, sf001):
    counts = {r.table_name: r.row_count for r in jobs.dashboard_refresh(spark, sf001).collect()}
    expected = {"dim_product": jobs.dim_product, "dim_site": jobs.dim_site, "dim_date": jobs.dim_date,
                "site_week": jobs.site_week_bridge, "dim_promotion": jobs.dim_promotion}
    for name, job in expected.items():
        want = job(spark, sf001)
        assert counts[name] == want.count()
        assert same_rows(spark.table(f"dashboard.{name}").select(*want.columns), want)
    jobs.dashboard_refresh(spark, sf001)
    assert counts == {r.table_name: r.row_count
                      for r in jobs.dashboard_refresh(spark, sf001).collect()}


def test_published_fact_round_trips(spark, sf001):
    got = jobs.publish_sales_fact(spark, sf001)
    want = jobs.sales_fact(spark, sf001).select(*got.columns)
    assert same_rows(got, want)


def test_jobs_continue_when_the_catalog_forgets_tables(spark, sf001):
    first = {r.table_name: r.row_count for r in jobs.dashboard_refresh(spark, sf001).collect()}
    dates = [dt.date(2026, 10, 28), dt.date(2026, 11, 4)]
    table = "dashboard.snapshot_forget_test"
    jobs.as_of_snapshots(spark, sf001, dates=dates, table=table)
    n = spark.table(table).count()
    # A catalog that does not persist between sessions loses these entries; the files stay.
    for name in ["dashboard.dim_product", "dashboard.dim_site", "dashboard.dim_date", "dashboard.site_week",
                 "dashboard.dim_promotion", table]:
        assert spark.catalog.getTable(name).tableType == "EXTERNAL"
        spark.sql(f"DROP TABLE {name}")
    again = {r.table_name: r.row_count for r in jobs.dashboard_refresh(spark, sf001).collect()}
    assert again == first
    jobs.as_of_snapshots(spark, sf001, dates=dates[1:], table=table)
    assert spark.table(table).count() == n
