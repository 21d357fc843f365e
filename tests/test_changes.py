"""Suggested brand groups against a plain edit distance, and what changes between two refreshes."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from yoydash import jobs
from yoydash.operators.similar_names import brand_mapping_suggestions
from yoydash.plans import pipeline
from yoydash.plans.history import changed_rows, changed_weeks
from yoydash.sources.tables import read_sources


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_match_plain_search(spark):
    names = ["", "a", "ab", "Élan", "elan", " Elan\t", "elans", "planes", "Zentas", "zenta", "sentaz", "aaaa", "aaaaaa"]
    mapping = [(n, c, k, f"{n}-{c}") for n, c, k in itertools.product(names[::2], ("CA", "US"), ("Beer", "Wine"))] * 2
    gaps = [(n, c, k, None) for n, c, k in itertools.product([*names, None, "nothing near"], ("US", None), ("Beer", "Other"))]
    got = brand_mapping_suggestions(
        spark.createDataFrame(gaps, "brand_desc string, country string, unified_category string, sales_cy decimal(38,2)"),
        spark.createDataFrame(mapping, "brand_desc string, country string, category string, brand_group string")).collect()

    def best(name, country, category):
        plain = lambda s: s.strip(" \t\r\n").lower()
        found = [(edits(plain(name), plain(n)), c != country, n, c, g) for n, c, k, g in mapping if name is not None and k == category]
        found = [f for f in found if f[0] <= 2]
        return (*min(found)[2:], min(found)[0]) if found else (None,) * 4

    assert len(got) == len(gaps)
    assert all(tuple(r)[4:] == best(*tuple(r)[:3]) for r in got)


def test_equal_rows_pair_off_one_to_one(spark):
    schema = "a int, b string"
    before = spark.createDataFrame([(1, None)] * 3 + [(2, "x")], schema)
    after = spark.createDataFrame([(1, None), (2, "X"), (2, "X")], schema)
    assert sorted(map(tuple, changed_rows(before, after).collect()), key=str) == [(1, None, 3, 1), (2, "X", 0, 2), (2, "x", 1, 0)]


def test_change_log_swaps_with_its_dates(spark, sf001):
    config = jobs.DEFAULT
    earlier = config.as_of - dt.timedelta(days=7)
    there = {r[0]: tuple(r)[1:] for r in jobs.refresh_change_log(spark, sf001).collect()}
    removed = spark.table("dashboard.dim_site_changes").where("change = 'removed'").count()
    assert removed == there["dim_site"][3]
    back = {r[0]: tuple(r)[1:] for r in jobs.refresh_change_log(spark, sf001, config.with_as_of(earlier), config.as_of).collect()}
    assert back == {name: (b, a, gone, new) for name, (a, b, new, gone) in there.items()}
    assert all(b - a == new - gone for a, b, new, gone in there.values())
    assert {r[0]: r[1] for r in jobs.dashboard_refresh(spark, sf001).collect()} == {n: v[1] for n, v in there.items()}


def test_report_dates_share_the_fact_of_all_weeks_but_those_at_the_edges(spark, sf001):
    sources, config = read_sources(spark, sf001), jobs.DEFAULT
    earlier = config.with_as_of(config.as_of - dt.timedelta(days=7))
    weeks = changed_weeks(sources, config, earlier)
    assert 0 < len(weeks) < 6
    # Sums of doubles depend on the order of the rows in their last digits.
    old, new = [pipeline.build_fact(sources, c).where(~F.col("week_end_date").isin(list(weeks)))
                .withColumns({u: F.round(u, 6) for u in ("units_cy", "units_py")}) for c in (earlier, config)]
    assert old.count() > 0 and old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
