"""Small column builders used by several operators."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from yoydash.config import ReportConfig


def item_upc_desc(upc: str = "upc", desc: str = "item_desc") -> Column:
    """UPC and description joined by ``||``; null parts are skipped."""
    return F.concat_ws("||", F.col(upc), F.col(desc))


def clean_brand(brand: str = "brand") -> Column:
    """Brand with leading and trailing spaces removed (tabs are kept)."""
    return F.trim(F.col(brand))


def brand_key(config: ReportConfig, category: str = "unified_category",
              manufacturer: str = "manufacturer", brand: str = "brand") -> Column:
    """Key for the brand-group lookup: the manufacturer for Beer, else the brand."""
    return (F.when(F.col(category).isin(*config.manufacturer_brand_categories), F.col(manufacturer))
            .otherwise(F.col(brand)))


def contains_text(col: str, text: str) -> Column:
    """Case-sensitive containment; null never contains anything."""
    return F.coalesce(F.col(col).contains(text), F.lit(False))


def share_qualifies(sales: Column, flagged: Column, config: ReportConfig) -> Column:
    """True when a year's sales look like a genuine liquor seller.

    Sales must be positive, and the touch-button part must be under the low
    share, or within ``[low, high]`` with sales of at least the minimum. The
    comparison multiplies instead of dividing so that it stays exact.
    """
    low = F.lit(config.share_low)
    high = F.lit(config.share_high)
    min_sales = F.lit(config.share_min_sales)
    under_low = flagged < sales * low
    middle = (flagged >= sales * low) & (flagged <= sales * high) & (sales >= min_sales)
    return F.coalesce((sales > 0) & (under_low | middle), F.lit(False))


def activity_status(units_cy: Column, units_py: Column) -> Column:
    """``Same Site`` when both years moved units, ``CY Only`` when only this year did."""
    cy = F.coalesce(units_cy, F.lit(0)) != 0
    py = F.coalesce(units_py, F.lit(0)) != 0
    return (F.when(cy & py, "Same Site")
            .when(cy, "CY Only")
            .otherwise("PY Only"))


def fiscal_year_week(year: str = "fiscal_year", week: str = "fiscal_week", sep: str = "|") -> Column:
    return F.concat_ws(sep, F.col(year), F.col(week))


def site_week_key(site: str = "site_number", week: str = "week_end_date") -> Column:
    """``site|yyyy-MM-dd``."""
    return F.concat_ws("|", F.col(site), F.col(week))


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def money(col: Column, precision: int = 38) -> Column:
    return col.cast(f"decimal({precision},2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth(cy: Column, py: Column) -> Column:
    return F.when(py != 0, cy.cast("double") / py.cast("double") - 1.0)


def decimal_literal(value: Decimal | int | str) -> Column:
    return F.lit(Decimal(str(value)))


def null_safe_equal(left_cols: Iterable[Column], right_cols: Iterable[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left_cols, right_cols):
        cond = cond & a.eqNullSafe(b)
    return cond
