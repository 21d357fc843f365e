"""Properties that must hold for any input: money is conserved and plans do not change results."""

from collections import Counter
from decimal import Decimal

from yoydash import jobs


def test_weekly_comparison_conserves_money(spark, sf01):
    for r in jobs.refresh_reconciliation(spark, sf01).collect():
        assert r.difference == Decimal("0.00"), r


def test_bridge_covers_every_fact_key(spark, odd):
    assert jobs.bridge_consistency_check(spark, odd).count() == 0


def test_results_do_not_depend_on_partitioning_or_ansi_mode(spark, sf001):
    baseline = Counter(jobs.sales_fact(spark, sf001).collect())
    status = Counter(jobs.same_site_status(spark, sf001).collect())
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.ansi.enabled",
                                             "spark.sql.adaptive.enabled")}
    try:
        for partitions, ansi, adaptive in (("3", "false", "false"), ("37", "true", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            assert Counter(jobs.sales_fact(spark, sf001).collect()) == baseline
            assert Counter(jobs.same_site_status(spark, sf001).collect()) == status
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
