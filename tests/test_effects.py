"""Effects, uplift and trading weeks on built rows, and a refresh between catalog tables."""

import datetime as dt

import pytest

from yoydash.config import ReportConfig
from yoydash.operators import effects
from yoydash.plans import pipeline
from yoydash.sources.tables import MissingColumnsError, read_sources


def test_effects_of_price_volume_mix_and_range(spark):
    rows = [("Beer", 1, 10.0, 5.0, "30.00", "10.00"), ("Beer", 2, 5.0, 5.0, "20.00", "20.00"), ("Beer", 3, 1.0, None, "7.00", None),
            ("Wine", 4, None, 2.0, None, "9.00")]
    weekly = spark.createDataFrame(rows, "unified_category string, product_key long, units_cy double, units_py double, cy string, py string"
                                   ).selectExpr("*", "cast(cy as decimal(18,2)) sales_cy", "cast(py as decimal(18,2)) sales_py")
    got = {r[0]: [float(x) for x in r[1:]] for r in effects.price_volume_mix(weekly).collect()}
    # Old prices are 2 and 4, on average 3; 15 units instead of 10 were sold.
    assert got == {"Beer": pytest.approx([57, 30, 10, 15, -5, 7]), "Wine": pytest.approx([0, 9, 0, 0, 0, -9])}


def test_a_closed_day_wins_over_an_open_one(spark):
    week = dt.date(2026, 1, 7)
    site_weeks = spark.createDataFrame([(s, week) for s in (1, 1, 2, 3)], "site_number long, week_end_date date")
    spans = [(1, dt.date(2020, 1, 1), None, "Open"), (1, dt.date(2026, 1, 6), dt.date(2026, 1, 9), "Closed"),
             (2, dt.date(2020, 1, 1), None, "Closed"), (3, dt.date(2026, 1, 5), dt.date(2026, 1, 4), "Open")]
    sales = spark.createDataFrame([(1, week), (1, week)], "site_number long, business_date date")
    calendar = spark.createDataFrame(spans, "site_number long, from_date date, to_date date, status string")
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in effects.site_trading_weeks(site_weeks, sales, calendar).collect())
    assert got == [(1, 5, 2, 0, 1, 1, "Traded"), (2, 0, 7, 0, 0, 0, "Closed"), (3, 0, 0, 7, 0, 0, "Unknown")]


def test_refresh_between_catalog_tables(spark, sf001):
    sources = read_sources(spark, sf001)
    names = {}
    for name, table in vars(sources).items():
        names[name] = f"source_{name}"
        table.createOrReplaceTempView(names[name])
    spark.sql("CREATE DATABASE IF NOT EXISTS board")
    spark.range(3).selectExpr("id AS old_id").write.mode("overwrite").saveAsTable("board.sites")
    targets = pipeline.RefreshTargets(names={"dim_site": "board.sites"})
    spark.range(1).createOrReplaceTempView("no_fixtures")
    with pytest.raises(MissingColumnsError):
        pipeline.refresh_catalog(spark, {**names, "site_fixture": "no_fixtures"}, targets, ReportConfig())
    assert spark.table("board.sites").columns == ["old_id"]
    first = sorted(pipeline.refresh_catalog(spark, names, targets, ReportConfig()).collect())
    tables = pipeline.dashboard_tables(pipeline.build_fact(sources, ReportConfig()), sources, ReportConfig())
    assert {(r["table_name"], r["column_name"]) for r in first} == {(n, c) for n, t in tables.items() for c in t.columns}
    assert spark.table("board.sites").exceptAll(tables["dim_site"]).isEmpty()
    assert sorted(pipeline.refresh_catalog(spark, names, targets, ReportConfig()).collect()) == first
