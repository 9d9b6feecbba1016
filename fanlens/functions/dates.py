"""``yyyyMMdd`` date helpers.  Dates stay strings; arithmetic goes through ``to_date``."""

from __future__ import annotations

import datetime as _dt

DATE_FORMAT = "%Y%m%d"


def shift_days(day: str, days: int) -> str:
    """``day`` moved by ``days`` calendar days, as ``yyyyMMdd``."""
    d = _dt.datetime.strptime(day, DATE_FORMAT).date() + _dt.timedelta(days=days)
    return d.strftime(DATE_FORMAT)


def window_start(as_of: str, days: int = 30) -> str:
    """First day of the inclusive ``days``-day window that ends on ``as_of``."""
    return shift_days(as_of, -(days - 1))


def days_between(first: str, last: str) -> int:
    """Calendar days from ``first`` to ``last``."""
    a, b = (_dt.datetime.strptime(day, DATE_FORMAT) for day in (first, last))
    return (b - a).days
