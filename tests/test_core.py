import pytest

from tests.oracle import assert_same, duck
from yoydash import jobs, sql

CORE = ["weekly_comparison", "same_site_status", "sales_fact", "dim_product", "dim_site", "dim_date",
        "dim_promotion", "site_week_bridge"]


@pytest.mark.parametrize("name", CORE)
def test_core_query_matches_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same(df, duck(sf01), sql.load(name))


@pytest.mark.parametrize("name", ["weekly_comparison", "sales_fact", "site_week_bridge", "dim_site"])
def test_core_query_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck(odd), sql.load(name))
