"""Reporting windows: the current year and the prior year, 364 days apart."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class ReportWindows:
    end: dt.date
    cy_start: dt.date
    cy_end: dt.date
    py_start: dt.date
    py_end: dt.date

    @property
    def first_day(self) -> dt.date:
        return self.py_start

    def in_cy(self, day: Column) -> Column:
        return day.between(F.lit(self.cy_start), F.lit(self.cy_end))

    def in_py(self, day: Column) -> Column:
        return day.between(F.lit(self.py_start), F.lit(self.py_end))

    def in_either(self, day: Column) -> Column:
        return day.between(F.lit(self.py_start), F.lit(self.end))


def week_end_on_or_before(day: dt.date) -> dt.date:
    """Latest Sunday on or before ``day``."""
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def reporting_windows(as_of: dt.date, days: int = 364, include_start: bool = True) -> ReportWindows:
    """Current year ``[end - days, end]`` and prior year ``[end - 2*days, end - days]``.

    ``end`` is the latest Sunday on or before ``as_of``. With ``include_start``
    both windows hold ``days + 1`` days and share the day ``end - days``; without
    it each window starts one day later, so they hold whole weeks and share nothing.
    The bounds are computed once on the driver and reach the scans as literals.
    """
    end = week_end_on_or_before(as_of)
    offset = days if include_start else days - 1
    cy_start = end - dt.timedelta(days=offset)
    py_end = end - dt.timedelta(days=days)
    py_start = py_end - dt.timedelta(days=offset)
    return ReportWindows(end=end, cy_start=cy_start, cy_end=end, py_start=py_start, py_end=py_end)


def horizon_start(as_of: dt.date, horizon_days: int) -> dt.date:
    return as_of - dt.timedelta(days=horizon_days)
