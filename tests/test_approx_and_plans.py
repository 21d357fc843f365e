"""Estimates stay inside their error bounds, samples behave, and plans stay JVM-side."""

import math

import pytest
from pyspark.sql import functions as F
from yoydash import jobs, sql
from yoydash.config import ReportConfig


def test_distinct_products_estimate(spark, sf01):
    from yoydash.plans import pipeline
    from yoydash.sources.tables import read_sources

    config = ReportConfig()
    w = pipeline.windows_for(config)
    scoped = pipeline.scoped_sales(read_sources(spark, sf01), config, w.cy_start, w.cy_end)
    exact = scoped.groupBy("site_number", "week_end_date").agg(F.count_distinct("product_key").alias("exact"))
    est = jobs.approx_distinct_products(spark, sf01)
    rows = est.join(exact, ["site_number", "week_end_date"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.products is not None and r.exact is not None
        if r.exact < 20:
            assert r.products == r.exact
        else:
            assert abs(r.products - r.exact) <= 0.05 * r.exact


def test_market_breadth_from_merged_sketches(spark, sf01):
    from yoydash.plans import pipeline
    from yoydash.sources.tables import read_sources

    config = ReportConfig()
    w = pipeline.windows_for(config)
    scoped = pipeline.scoped_sales(read_sources(spark, sf01), config, w.cy_start, w.cy_end)
    keys = ["country", "state", "market", "week_end_date"]
    exact = scoped.groupBy(*keys).agg(F.count_distinct("product_key").alias("exact"))
    rows = jobs.market_range_breadth(spark, sf01).join(exact, keys, "full_outer").collect()
    assert rows
    for r in rows:
        if r.exact < 20:
            assert r.products == r.exact
        else:
            assert abs(r.products - r.exact) <= 0.05 * r.exact


def test_sales_quantiles_rank_bounds(spark, sf01):
    got = {r.unified_category: r for r in jobs.approx_site_week_sales_quantiles(spark, sf01).collect()}
    weekly = jobs.weekly_comparison(spark, sf01)
    values = (weekly.groupBy("site_number", "week_end_date", "unified_category")
              .agg(F.sum("sales_cy").alias("v")).where("v is not null and v != 0"))
    per_cat = {}
    for r in values.collect():
        per_cat.setdefault(r.unified_category, []).append(r.v)
    assert set(per_cat) == set(got)
    for cat, vs in per_cat.items():
        vs.sort()
        n = len(vs)
        assert got[cat].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == getattr(got[cat], name)]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_audit_sample(spark, sf01):
    population = jobs.scope_sales_current(spark, sf01)
    n = population.count()
    a = jobs.audit_sample_lines(spark, sf01)
    b = jobs.audit_sample_lines(spark, sf01)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.exceptAll(population).count() == 0


def test_forecast_is_level_times_season(spark, sf01):
    rows = jobs.weekly_sales_forecast(spark, sf01).collect()
    assert rows
    for r in rows:
        assert r.forecast_sales == pytest.approx(r.level * r.seasonal)
        assert 0.5 <= r.seasonal <= 2.0
    per_site = {}
    for r in rows:
        per_site.setdefault((r.site_number, r.unified_category), set()).add(r.forecast_week_end_date)
    assert {len(v) for v in per_site.values()} == {13}


def test_forecast_holds_up_on_held_out_weeks(spark, sf01):
    scores = jobs.forecast_backtest(spark, sf01).collect()
    assert scores
    total_err = sum(r.wape * r.actual_sales for r in scores)
    naive_err = sum(r.naive_wape * r.actual_sales for r in scores)
    # Measured on weeks the forecast never saw: no worse than repeating the recent average.
    assert total_err <= naive_err * 1.05


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_comparison_scans_sales_once_with_pushdown(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(jobs.weekly_comparison(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert plan.count("pos_sales.parquet") == 1
    assert "GreaterThanOrEqual(business_date" in plan and "LessThanOrEqual(business_date" in plan
    assert _shuffles_outside_broadcasts(plan) == 1


def _shuffles_outside_broadcasts(plan: str) -> int:
    """Shuffle exchanges that are not inside the subtree of a broadcast lookup."""
    count, broadcast_depth = 0, None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if broadcast_depth is not None and depth <= broadcast_depth:
            broadcast_depth = None
        if "BroadcastExchange" in line and broadcast_depth is None:
            broadcast_depth = depth
        elif "Exchange hashpartitioning" in line and broadcast_depth is None:
            count += 1
    return count


@pytest.mark.parametrize("name", ["weekly_comparison", "sales_fact", "dim_site", "site_week_bridge",
                                  "sales_dedup_latest", "replay_load_batches"])
def test_no_python_in_plans(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_bridge_plan_has_no_join(spark, sf01):
    from yoydash.operators import dimensions
    fact = jobs.sales_fact(spark, sf01)
    plan = dimensions.site_week_bridge(fact)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "CartesianProduct" not in _plan(dimensions.site_week_bridge(fact))
