"""Business constants and options for one dashboard refresh."""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

# Product categories the dashboard covers (age-restricted goods).
AGE_RESTRICTED_CATEGORIES = (
    "Beer",
    "Wine",
    "Liquor",
    "Cigarettes",
    "Instant Lottery Sales",
    "Online Lotto Sales",
    "Other Tobacco Products",
    "E-Cigs Pods",
    "E-Cigs Devices",
)

# Site-master divisions whose sites are full franchises.
FRANCHISE_DIVISIONS = (
    "7100 - East Full Franchise POS",
    "7200 - North Full Franchise POS",
)

# Item descriptions of touch-button liquor sales contain this text (case-sensitive).
TOUCH_BUTTON_TEXT = "TB LIQUOR"

DEFAULT_AS_OF = dt.date(2026, 11, 4)


@dataclasses.dataclass(frozen=True)
class ReportConfig:
    """Everything that decides one refresh.

    ``as_of`` is fixed once per run so that every published table describes the
    same report date. The options default to the historical behaviour of the
    dashboard; each one names the corrected reading it switches on.
    """

    as_of: dt.date = DEFAULT_AS_OF
    categories: tuple[str, ...] = AGE_RESTRICTED_CATEGORIES
    franchise_divisions: tuple[str, ...] = FRANCHISE_DIVISIONS
    unknown_business_unit: str = "Unknown"
    # Window length in days between the two years and the shift between them.
    window_days: int = 364
    # False drops the shared boundary day, giving two windows of 52 whole weeks.
    include_start: bool = True
    # Prior-year units are historically summed from pack quantity.
    py_units_col: str = "package_qty"
    # Categories whose brand key is the manufacturer rather than the brand.
    manufacturer_brand_categories: tuple[str, ...] = ("Beer",)
    # Liquor is classified by the touch-button share rule.
    share_rule_categories: tuple[str, ...] = ("Liquor",)
    touch_button_text: str = TOUCH_BUTTON_TEXT
    share_low: Decimal = Decimal("0.20")
    share_high: Decimal = Decimal("0.75")
    share_min_sales: Decimal = Decimal("100")
    # Site status looks back this many days from as_of, except for full-window categories.
    horizon_days: int = 91
    full_window_categories: tuple[str, ...] = ("Wine",)
    # True also matches the category when attaching status to weekly rows.
    status_by_category: bool = False
    # True raises when a lookup key matches more than one row.
    validate_lookups: bool = False
    brand_group_default: str = "Other"
    fixture_flag_default: str = "No"
    fixture_group_default: str = "None"
    # Lookups with at most this many rows are broadcast; larger ones are shuffled.
    broadcast_max_rows: int = 2_000_000

    def with_as_of(self, as_of: dt.date) -> "ReportConfig":
        return dataclasses.replace(self, as_of=as_of)
