"""Hand-computed cases for windows, thresholds and labels, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from yoydash.config import ReportConfig
from yoydash.functions.columns import activity_status, share_qualifies
from yoydash.functions.windows import horizon_start, reporting_windows
from yoydash.operators import dimensions


@pytest.mark.parametrize("as_of,end,cy_start,py_start", [
    (dt.date(2001, 10, 28), dt.date(2001, 10, 28), dt.date(2000, 10, 29), dt.date(1999, 10, 31)),
    (dt.date(2001, 10, 31), dt.date(2001, 10, 28), dt.date(2000, 10, 29), dt.date(1999, 10, 31)),
    (dt.date(2001, 11, 3), dt.date(2001, 10, 28), dt.date(2000, 10, 29), dt.date(1999, 10, 31)),
    (dt.date(2026, 11, 4), dt.date(2026, 11, 1), dt.date(2025, 11, 2), dt.date(2024, 11, 3)),
])
def test_reporting_windows(as_of, end, cy_start, py_start):
    w = reporting_windows(as_of)
    assert (w.end, w.cy_start, w.py_start) == (end, cy_start, py_start)
    assert w.py_end == w.cy_start  # the shared boundary day


def test_whole_weeks_share_no_day():
    w = reporting_windows(dt.date(2026, 11, 4), include_start=False)
    assert (w.cy_start, w.cy_end, w.py_start, w.py_end) == (
        dt.date(2025, 11, 3), dt.date(2026, 11, 1), dt.date(2024, 11, 4), dt.date(2025, 11, 2))


def test_horizon_hangs_from_as_of():
    assert horizon_start(dt.date(2026, 11, 4), 91) == dt.date(2026, 8, 5)


LIQUOR_CASES = [
    ("50.00", "9.99", True), ("50.00", "10.00", False), ("100.00", "20.00", True),
    ("99.99", "50.00", False), ("100.00", "75.00", True), ("100.00", "75.01", False),
    ("100.00", "100.00", False), ("50.00", "-5.00", True), ("0.00", "0.00", False),
    ("-10.00", "0.00", False), (None, None, False),
]


def test_liquor_share_thresholds(spark):
    rows = [(Decimal(s) if s else None, Decimal(t) if t else None, want) for s, t, want in LIQUOR_CASES]
    df = spark.createDataFrame(rows, "sales decimal(38,2), tb decimal(38,2), want boolean")
    got = df.select(share_qualifies(F.col("sales"), F.col("tb"), ReportConfig()).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_activity_status(spark):
    rows = [(3.0, 2.0, "Same Site"), (3.0, 0.0, "CY Only"), (0.0, 2.0, "PY Only"), (0.0, 0.0, "PY Only"),
            (-1.0, 2.0, "Same Site"), (None, 2.0, "PY Only")]
    df = spark.createDataFrame(rows, "cy double, py double, want string")
    got = df.select(activity_status(F.col("cy"), F.col("py")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_dim_product_rounds_after_distinct(spark):
    cols = dimensions.PRODUCT_COLUMNS
    base = {c: None for c in cols}
    rows = []
    for qty in (1.001, 1.002, 2.0 / 3.0, 1e12):
        r = dict(base, product_key=7, package_qty=qty, brand="B")
        rows.append(tuple(r[c] for c in cols))
    schema = ", ".join(f"{c} {'bigint' if c == 'product_key' else 'double' if c == 'package_qty' else 'string'}"
                       for c in cols)
    out = sorted((r.package_qty for r in dimensions.dim_product(spark.createDataFrame(rows, schema)).collect()),
                 key=lambda v: (v is None, v))
    # 1.001 and 1.002 stay two rows with the same rounded value; too large becomes null.
    assert out == [Decimal("0.67"), Decimal("1.00"), Decimal("1.00"), None]
