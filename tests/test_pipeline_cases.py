"""Edge cases of the refresh on tiny source tables built here.

All rows are made up for the test; the report date is Wednesday 2026-11-04, so
the current year is 2025-11-02 .. 2026-11-01 and the prior year
2024-11-03 .. 2025-11-02.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.operators import compare, dimensions, enrich
from yoydash.plans import history, pipeline
from yoydash.sources.tables import POS_SALES_SCHEMA, Sources

FRANCHISE = "7100 - East Full Franchise POS"


def week_end(d: dt.date) -> dt.date:
    return d + dt.timedelta(days=(6 - d.weekday()) % 7)


def sale(day, site=1, units=1.0, usd="10.00", category="Beer", sub="Beer-0", desc="ITEM", upc="000000000001",
         product=100, qty=6.0, bu="BU1", region=1, market="M1", promo=None, line=None, brand="B1"):
    we = week_end(day)
    row = dict(sale_line_id=line or hash((day, site, units, usd, desc, product)) % 10**9, site_number=site,
               region=region, business_unit=bu, country="US", state="ST", market=market, latitude=1.0,
               longitude=2.0, business_date=day, week_end_date=we, fiscal_year=we.year, fiscal_week=int(we.strftime("%U")),
               unified_department="Alcohol", unified_category=category, unified_sub_category=sub,
               department_desc="ALCOHOL", category_desc=category.upper(),
               sub_category_desc=sub.upper() if sub else None, product_key=product, upc=upc, item_desc=desc,
               brand=brand, manufacturer="MFR", size_desc="12 OZ", package_qty=qty, environment_name="ENV",
               promotion_key=promo, promotion_id=None if promo is None else f"P{promo}",
               promotion_desc=None if promo is None else "x% off", promotion_type=None,
               single_units=units, sales_usd=None if usd is None else Decimal(usd),
               loaded_at=dt.datetime.combine(day, dt.time(3)))
    return tuple(row[f.name] for f in POS_SALES_SCHEMA.fields)


def build(spark, rows, missing_days=(), sites=((1, 1, "DIV-X", "BU1"),)):
    days = [dt.date(2024, 10, 1) + dt.timedelta(days=i) for i in range(800)]
    days = [d for d in days if d not in missing_days]
    cal = spark.createDataFrame([(d, int(week_end(d).strftime("%Y%m%d"))) for d in days],
                                "calendar_date date, fiscal_week_key bigint")
    ends = sorted({week_end(d) for d in days})
    weeks = spark.createDataFrame([(int(e.strftime("%Y%m%d")), e.year * 100 + 1, e, int(e.strftime("%U")))
                                   for e in ends],
                                  "fiscal_week_key bigint, fiscal_period_key bigint, fiscal_week_end_date date, "
                                  "fiscal_week_number int")
    periods = spark.createDataFrame([(y * 100 + 1, y) for y in range(2023, 2028)],
                                    "fiscal_period_key bigint, fiscal_year_key int")
    site_info = spark.createDataFrame(list(sites), "site_number bigint, region_id int, division_desc string, "
                                                   "bu_simplified_name string")
    brands = spark.createDataFrame([("B1", "US", "Wine", "Premium")],
                                   "brand_desc string, country string, category string, brand_group string")
    fixtures = spark.createDataFrame([(1, "Yes", None, None, None, None)],
                                     "site_number bigint, wine_fixture string, pb_rack string, "
                                     "breezer_cooler string, standing_cooler string, fixture_group string")
    sales = spark.createDataFrame(rows, POS_SALES_SCHEMA)
    return Sources(sales, site_info, cal, weeks, periods, brands, fixtures)


CONFIG = ReportConfig()


def test_shared_day_counts_in_both_years(spark):
    src = build(spark, [sale(dt.date(2025, 11, 2), usd="10.00")])
    rows = pipeline.weekly_comparison(src, CONFIG).collect()
    by_week = {r.week_end_date: (r.sales_cy, r.sales_py) for r in rows}
    assert by_week == {dt.date(2025, 11, 2): (Decimal("10.00"), Decimal("0.00")),
                       dt.date(2026, 11, 1): (Decimal("0.00"), Decimal("10.00"))}


def test_prior_units_come_from_pack_quantity(spark):
    d = dt.date(2025, 1, 8)
    src = build(spark, [sale(d, units=1.0, qty=6.0, line=1), sale(d, units=-1.0, qty=6.0, line=2)])
    (row,) = pipeline.weekly_comparison(src, CONFIG).collect()
    assert row.units_py == 12.0 and row.units_cy == 0.0


def test_null_promotions_merge_across_years(spark):
    src = build(spark, [sale(dt.date(2026, 1, 7)), sale(dt.date(2025, 1, 8))])
    rows = pipeline.weekly_comparison(src, CONFIG).collect()
    assert len(rows) == 1 and rows[0].sales_cy == Decimal("10.00") and rows[0].sales_py == Decimal("10.00")


def test_all_null_units_stay_null_unless_other_year_has_rows(spark):
    src = build(spark, [sale(dt.date(2026, 1, 7), units=None, usd=None)])
    (row,) = pipeline.weekly_comparison(src, CONFIG).collect()
    assert row.units_cy is None and row.sales_cy is None and row.units_py == 0.0


def test_shared_sub_category_duplicates_fact_rows(spark):
    d = dt.date(2026, 1, 7)
    rows = [sale(d, category="Beer", sub="Other", product=1), sale(d, category="Wine", sub="Other", product=2)]
    src = build(spark, rows)
    assert pipeline.build_fact(src, CONFIG).count() == 4
    by_category = ReportConfig(status_by_category=True)
    assert pipeline.build_fact(src, by_category).count() == 2


def test_null_sub_category_is_compared_but_not_in_fact(spark):
    src = build(spark, [sale(dt.date(2026, 1, 7), sub=None)])
    assert pipeline.weekly_comparison(src, CONFIG).count() == 1
    assert pipeline.build_fact(src, CONFIG).count() == 0


def test_prior_sale_with_missing_calendar_day_is_dropped(spark):
    src = build(spark, [sale(dt.date(2025, 3, 16))], missing_days=(dt.date(2026, 3, 15),))
    assert pipeline.weekly_comparison(src, CONFIG).count() == 0


def test_business_unit_repair(spark):
    d = dt.date(2026, 1, 7)
    sites = ((1, 1, FRANCHISE, "FR-A"), (2, 9, FRANCHISE, "FR-B"))
    rows = [sale(d, site=1, bu="Unknown", line=1), sale(d, site=2, region=1, bu="Unknown", line=2),
            sale(d, site=3, bu=None, line=3)]
    units = {r.site_number: r.business_unit for r in pipeline.weekly_comparison(build(spark, rows, sites=sites),
                                                                              CONFIG).collect()}
    # Site 1 is repaired; site 2's region disagrees, so it stays unknown and drops; a null unit drops.
    assert units == {1: "FR-A"}


def test_item_label_and_touch_button_text(spark):
    d = dt.date(2026, 1, 7)
    rows = [sale(d, upc=None, desc="cola", category="Liquor", sub="L", product=1, usd="50.00"),
            sale(d, desc="tb liquor misc", category="Liquor", sub="L", product=2, usd="50.00")]
    weekly = pipeline.weekly_comparison(build(spark, rows), CONFIG)
    assert {r.item_upc_desc for r in weekly.collect()} == {"cola", "000000000001||tb liquor misc"}
    from yoydash.operators import classify
    (share,) = classify.tb_share(weekly, CONFIG).collect()
    assert share.tb_sales_cy == Decimal("0.00")


def test_bridge_fills_gaps_inside_each_span(spark):
    w1, w2, w4 = dt.date(2026, 1, 7), dt.date(2026, 1, 14), dt.date(2026, 1, 28)
    rows = [sale(w1, site=1, line=1), sale(w4, site=1, line=2), sale(w2, site=2, line=3)]
    fact = pipeline.build_fact(build(spark, rows), CONFIG)
    bridge = {(r.site_number, r.week_end_date) for r in dimensions.site_week_bridge(fact).collect()}
    assert bridge == {(1, week_end(w1)), (1, week_end(w2)), (1, week_end(w4)), (2, week_end(w2))}


def test_market_change_splits_site_rows(spark):
    rows = [sale(dt.date(2026, 10, 7), market="NEW", line=1), sale(dt.date(2025, 10, 8), market="OLD", line=2)]
    src = build(spark, rows)
    fact = pipeline.build_fact(src, CONFIG)
    sites = {(r.market, r.same_site) for r in dimensions.dim_site(fact, pipeline.franchise(src, CONFIG),
                                                                  CONFIG).collect()}
    assert sites == {("NEW", "CY Only"), ("OLD", "PY Only")}


def test_no_sales_gives_empty_tables_with_schemas(spark):
    src = build(spark, [sale(dt.date(2020, 1, 1))])
    fact = pipeline.build_fact(src, CONFIG)
    tables = pipeline.dashboard_tables(fact, src, CONFIG)
    assert all(df.count() == 0 for df in tables.values())
    assert tables["dim_product"].schema["package_qty"].dataType.simpleString() == "decimal(9,2)"


def test_report_dates_share_sums_however_many_products_a_site_sells(spark):
    day, dates = dt.date(2026, 10, 21), [dt.date(2026, 10, 28), dt.date(2026, 11, 4)]
    # The mapping lists B1 twice, which doubles its return and so cancels the two units of B2.
    rows = [sale(day, product=p, upc=str(p), desc=f"ITEM {p}", category="Wine", brand="B2", units=u) for p, u in enumerate([5.0, -5.0, 2.0])]
    src = build(spark, rows + [sale(day, product=9, category="Wine", units=-1.0)])
    src = src.replace(brand_mapping=src.brand_mapping.union(src.brand_mapping))
    dated = [(d, pipeline.windows_for(CONFIG.with_as_of(d))) for d in dates]
    lines = enrich.site_lines(pipeline.scoped_sales(src, CONFIG), src.brand_mapping, CONFIG)
    weekly = compare.compare_report_dates(lines, pipeline.calendar(src, CONFIG), dated, CONFIG, compare.SITE_GRAIN)
    assert sorted(r.as_of for r in weekly.collect()) == [dates[0]] * 2 + [dates[1]] * 2
    snaps = history.as_of_snapshots(src, CONFIG, dates, "dashboard.snapshots_of_products")
    for d in dates:
        config = CONFIG.with_as_of(d)
        want = dimensions.dim_site(pipeline.build_fact(src, config), pipeline.franchise(src, config), config)
        assert snaps.where(F.col("as_of") == d).select(*want.columns).collect() == want.collect() != []
        assert want.first().same_site == "PY Only"
