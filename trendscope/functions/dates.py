"""Calendar expressions.

Trending dates arrive as text in year.day.month order (``20.18.09`` is
2020-09-18). The parser below is built from a shape check and ``make_date``
rather than a datetime pattern, so the result is the same whatever the
session's ANSI mode or ``spark.sql.legacy.timeParserPolicy`` say: a pattern
parser raises under the EXCEPTION policy and reads ``99`` as 1999 under
LEGACY. Timestamps are turned into UTC days through epoch arithmetic, which
does not depend on the session time zone either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shape of a trending date: two digits each for year, day and month.
TRENDING_DATE_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"



def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trending_date(text: Column | str) -> Column:
    """Parse ``yy.dd.MM`` text to a DATE; NULL for any other shape or an impossible date.

    Years are 2000-2099. ``20.09.18`` (month 18), ``2020-09-18`` and ``junk``
    give NULL.
    """
    t = _as_column(text)
    shaped = t.rlike(TRENDING_DATE_SHAPE)
    year = F.substring(t, 1, 2).try_cast("int") + F.lit(2000)
    day = F.substring(t, 4, 2).try_cast("int")
    month = F.substring(t, 7, 2).try_cast("int")
    first_of_month = F.when(shaped & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.when(
        day.between(F.lit(1), F.dayofmonth(F.last_day(first_of_month))),
        F.date_add(first_of_month, day - F.lit(1)),
    )


def format_report_date(d: Column | str) -> Column:
    """Format a DATE back to the ``yy.dd.MM`` text used in report documents."""
    return F.date_format(_as_column(d), "yy.dd.MM")


def week_start(d: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding the date."""
    return F.trunc(_as_column(d), "week")


def month_start(d: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_as_column(d), "month")


def epoch_day(d: Column | str) -> Column:
    """Days since 1970-01-01 of a DATE."""
    return F.datediff(_as_column(d), _epoch())


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(_as_column(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(_epoch(), days)


def utc_midnight_seconds(d: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a DATE."""
    return epoch_day(d).cast("long") * F.lit(86_400)
