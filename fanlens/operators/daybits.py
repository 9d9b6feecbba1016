"""Active days of users as bitmaps: one pass over the activity table serves many dates.

Bit i of a user's bitmap says whether the user was active on the i-th day of a stretch of
days.  The active days of any window are the bits set in it, so windows that end on
different days need no further reading or shuffling.  Stretches of any length are kept in
as many words as they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.dates import days_between, shift_days
from fanlens.functions.sql import quote
from fanlens.operators.enrich import MAIN_CHANNEL

WORD_DAYS = 63  # keeps the sign bit free
COUNTERS = {"tran": "tran_cnt", "orig": "orig_cnt"}


def day_bitmaps(daily_posts: DataFrame, start: str, end: str,
                channel: tuple[str, str] = MAIN_CHANNEL) -> DataFrame:
    """``uid, tran_<w>, orig_<w>``: days in ``[start, end]`` with a repost and an original post.

    Word w holds the days from ``start`` + 63 w on.  Repeated, late and re-delivered rows set
    the same bits again.
    """
    posts = daily_posts.where(f"dt BETWEEN {quote(start)} AND {quote(end)} "
                              f"AND platform_code = {quote(channel[0])} "
                              f"AND app_class_code = {quote(channel[1])}")
    day = posts.selectExpr("uid", *COUNTERS.values(), f"datediff(try_to_date(dt, 'yyyyMMdd'), "
                                                      f"to_date({quote(start)}, 'yyyyMMdd')) AS day")
    words = range(days_between(start, end) // WORD_DAYS + 1)
    bits = [f"coalesce(bit_or(if({counter} > 0 AND day DIV {WORD_DAYS} = {w}, "
            f"shiftleft(1L, day % {WORD_DAYS}), 0L)), 0L) AS {name}_{w}"
            for name, counter in COUNTERS.items() for w in words]
    return day.groupBy("uid").agg(*map(F.expr, bits))


def days_in_window(name: str, start: str, first: str, last: str) -> str:
    """SQL for the days of bitmap ``name`` that lie in ``[first, last]``; ``start`` is its first
    day, which must not be after ``first``.  NULL bitmaps (no activity at all) give 0."""
    low, high = days_between(start, first), days_between(start, last)
    parts = []
    for word in range(low // WORD_DAYS, high // WORD_DAYS + 1):
        a, b = max(low - word * WORD_DAYS, 0), min(high - word * WORD_DAYS, WORD_DAYS - 1)
        mask = (1 << b + 1) - (1 << a)
        parts.append(f"bit_count(coalesce({name}_{word}, 0L) & {mask}L)")
    return "(" + " + ".join(parts) + ")"


def active_days_by_date(daily_posts: DataFrame, dates: Sequence[str], days: int = 30) -> DataFrame:
    """``uid, as_of, tran_days, orig_days``: active days in the ``days`` up to each of ``dates``.

    For every date the rows are those of :func:`fanlens.operators.enrich.active_days`.
    """
    start = shift_days(min(dates), 1 - days)
    cells = ", ".join(
        f"named_struct('as_of', {quote(d)}, " + ", ".join(
            f"'{n}_days', cast({days_in_window(n, start, shift_days(d, 1 - days), d)} AS bigint)"
            for n in COUNTERS) + ")" for d in dates)
    return (day_bitmaps(daily_posts, start, max(dates)).selectExpr("uid", f"inline(array({cells}))")
            .where("tran_days > 0 OR orig_days > 0"))
