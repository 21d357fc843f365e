"""Site history from late notices, growth drivers, neighbours, overlaps and level shifts on small made-up rows."""

import datetime as dt
import itertools
import math
import os
import random

from pyspark.sql import functions as F

from yoydash import jobs
from yoydash.operators.drivers import ATTRIBUTES, growth_drivers
from yoydash.operators.levels import site_level_shifts
from yoydash.operators.neighbours import nearest_comparable_sites
from yoydash.operators.promotions import price_response
from yoydash.operators.ranges import range_changes, range_sketches
from yoydash.functions.windows import reporting_windows
from yoydash.plans.site_history import HistoryTables, add_notices, publish_history, start_history
from yoydash.sources.sinks import publish_table, table_location

NOTICES = "site_number long, effective_date date, business_unit string, region int, market string, received_at timestamp_ntz"


def test_history_is_the_same_however_notices_arrive(spark):
    day, at = lambda n: dt.date(2025, 1, n), lambda n: dt.datetime(2025, 2, n)
    rows = [(1, day(1), "East", 1, "A", at(1)), (1, day(10), None, None, "B", at(2)), (1, day(10), None, None, "C", at(5)),
            (1, day(5), "West", None, None, at(9)), (1, day(20), "West", 1, None, at(3)), (1, day(25), None, None, "C", at(4)),
            (2, day(3), None, None, None, at(1)), (2, day(4), None, 7, None, at(1)), (2, day(4), None, 8, None, at(1))]
    want = [(1, 1, day(1), day(4), "East", 1, "A", "Same Site"), (1, 2, day(5), day(9), "West", 1, "A", "Same Site"),
            (1, 3, day(10), None, "West", 1, "C", "Same Site"),
            (2, 1, day(3), day(3), None, None, None, None), (2, 2, day(4), None, None, 8, None, None)]
    tables = HistoryTables("history_test.reported", "history_test.history", buckets=3)
    status = spark.createDataFrame([(1, "Same Site")], "site_number long, same_site string")
    for seed in range(3):
        mixed = random.Random(seed).sample(rows, len(rows))
        loads = [spark.createDataFrame(mixed[i::3], NOTICES) for i in range(3)]
        start_history(loads[0], tables)
        for load in (*loads[1:], loads[1]):
            add_notices(load, tables)
        assert sorted(map(tuple, publish_history(status, tables).collect()), key=lambda r: r[:2]) == want


def test_growth_drivers_equal_a_full_enumeration(spark):
    rng = random.Random(2)
    rows = [("Beer", *(rng.choice([None, "a", "b", "c"][:n]) for n in (4, 3, 2, 4, 3, 2)), rng.randint(-50, 900), rng.choice([None, rng.randint(-50, 900)]))
            for _ in range(300)]
    weekly = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("unified_category", *ATTRIBUTES)) + ", sales_cy long, sales_py long")
    weekly = weekly.withColumns({c: F.col(c).cast("decimal(38,2)") for c in ("sales_cy", "sales_py")})
    volume, s1, s0 = sum(abs(r[7]) + abs(r[8] or 0) for r in rows), sum(r[7] for r in rows), sum(r[8] or 0 for r in rows)
    segments = {}
    for size in (1, 2, 3):
        for used in itertools.combinations(range(6), size):
            for values in {tuple(r[1 + i] for i in used) for r in rows}:
                own = [r for r in rows if tuple(r[1 + i] for i in used) == values]
                if sum(abs(r[7]) + abs(r[8] or 0) for r in own) >= 0.05 * volume:
                    exact = 100 * (sum(r[7] for r in own) * s0 - sum(r[8] or 0 for r in own) * s1)
                    segments[used, values] = int(math.copysign((2 * abs(exact) + s0) // (2 * s0), exact))
    left = {(u, v): x for (u, v), x in segments.items() if x and not any(
        segments.get((tuple(u[i] for i in part), tuple(v[i] for i in part)), 0) * (x // abs(x)) >= abs(x)
        for n in range(1, len(u)) for part in itertools.combinations(range(len(u)), n))}
    tenth = sorted(map(abs, left.values()), reverse=True)[9]
    want = {(",".join(ATTRIBUTES[i] for i in u), v): x for (u, v), x in left.items() if abs(x) >= tenth}
    got = {(r["attributes"], tuple(r[a] for a in r["attributes"].split(","))): int(r["excess"] * 100) for r in growth_drivers(weekly, 0.05).collect()}
    assert got == want


def test_nearest_sites_near_and_far(spark):
    rng = random.Random(3)
    places = [(rng.gauss(45, 0.1), rng.gauss(-75, 0.1)) for _ in range(60)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(0.0, 179.999), (0.0, -179.999), (90.0, 10.0), (90.0, -170.0)] + [(45.0, -75.0)] * 12 + [(None, None)]
    rows = [(i, "Same Site" if i % 4 else "CY Only", i, 0, *p) for i, p in enumerate(places)]
    got = nearest_comparable_sites(spark.createDataFrame(
        rows, "site_number long, same_site string, sales_cy long, sales_py long, latitude double, longitude double")).collect()

    def distance(a, b):
        (p, q), (r, s) = [tuple(map(math.radians, places[i])) for i in (a, b)]
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    for i in range(len(places) - 1):
        others = sorted((round(distance(i, j), 6), j) for j in range(len(places) - 1) if j != i and j % 4)[:5]
        own = sorted((r["rank"], round(r["distance_km"], 6), r["neighbour_site"]) for r in got if r["site_number"] == i)
        assert [r[1] for r in own] == [d for d, _ in others]
        assert {n for _, d, n in own if d < others[-1][0]} == {n for d, n in others if d < others[-1][0]}
    assert len(got) == 5 * (len(places) - 1)


def test_planted_slopes_and_shifts_are_found(spark):
    lines = [("Wine", site, 1, dt.date(2026, 1, 4) + dt.timedelta(weeks=w), units := 100 * site * (1 + w % 5) ** -2.0, site * (1 + w % 5) * units)
             for site in (1, 2, 3) for w in range(20)]
    scoped = spark.createDataFrame([(*r[:5], float(r[5])) for r in lines], "unified_category string, site_number long, product_key long, "
                                   "week_end_date date, single_units double, sales_usd double")
    found = price_response(scoped).first()
    assert abs(found["response"] + 2) < 1e-9 and (found["series_count"], found["week_count"]) == (3, 60)
    weeks = [dt.date(2024, 1, 7) + dt.timedelta(weeks=w) for w in range(100)]
    rng = random.Random(4)
    ledger = [(site, week, (100 + 40 * math.sin(i / 8)) * (1 if site or i < 60 else 0.5) * rng.uniform(0.9, 1.1))
              for site in range(30) for i, week in enumerate(weeks)]
    shifts = site_level_shifts(spark.createDataFrame(ledger, "site_number long, week_end_date date, sales_usd double"), weeks[-1]).collect()
    assert [(r["site_number"], r["shift_week"]) for r in shifts] == [(0, weeks[60])]


def test_range_changes_of_large_ranges_stay_close(spark):
    windows = reporting_windows(dt.date(2026, 11, 4))
    days = F.when(F.col("id") % 2 == 0, F.lit(windows.end)).otherwise(F.lit(windows.py_start))
    # Products 0 to 39,999 this year, 20,000 to 79,999 last year.
    sales = spark.range(200_000).where("id % 2 = 0 AND id < 80000 OR id % 2 = 1 AND id >= 40000 AND id < 160000").select(
        F.lit("north").alias("market"), F.concat(F.lit("c"), F.col("id") % 3).alias("unified_category"), days.alias("business_date"),
        F.floor(F.col("id") / 2).alias("product_key"))
    got = range_changes(range_sketches(sales, windows), "market").first()
    for estimate, exact in zip(got[1:], (20_000, 40_000, 20_000)):
        assert abs(estimate - exact) < 0.05 * 80_000


def test_publishing_again_and_again_keeps_the_table_and_the_disk(spark):
    name = "default.published_often"
    for i in range(6):
        assert publish_table(spark.range(i), name).count() == i
        assert spark.catalog.tableExists(name)
    folder = table_location(spark, name).removeprefix("file:")
    assert len(os.listdir(folder)) == 2
    assert publish_table(spark.range(3).selectExpr("id AS other"), name).columns == ["other"]
    assert spark.table(name).count() == 3


def test_snapshot_without_sales_loses_its_rows(spark, sf001, tmp_path):
    dates, table = [dt.date(2026, 10, 28), dt.date(2026, 11, 4)], "dashboard.snapshots_without_sales"
    jobs.as_of_snapshots(spark, sf001, dates=dates, table=table)
    kept = spark.table(table).where(F.col("as_of") == dates[0]).count()
    for name in os.listdir(sf001):
        if name != "pos_sales.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    spark.read.parquet(os.path.join(sf001, "pos_sales.parquet")).limit(0).write.parquet(str(tmp_path / "pos_sales.parquet"))
    assert kept and jobs.as_of_snapshots(spark, str(tmp_path), dates=dates[1:], table=table).count() == 0
    assert spark.table(table).count() == kept
