"""Birth-date parsing and age arithmetic as native Spark column expressions.

Two readings of a birth-date text exist because the two coverage variants
read dates differently:

* ``strict_date``  - exactly ``dd/MM/yyyy`` (two-digit day and month, four-digit
  year), a real calendar date, nothing before or after;
* ``lenient_date`` - ``d/M/yyyy`` with one- or two-digit day and month, also a
  real calendar date and nothing else in the text.

Both yield null instead of failing; ``try_to_date`` rejects impossible dates
such as 31/02 and the regular expression rejects padding, times and ISO text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
LENIENT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Days per year used by the day-count age formula.
DAYS_PER_YEAR = 365.25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: _dt.date | str | Column | None) -> Column:
    """A date literal from a ``date``, an ISO string or an existing column; today without a value."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def strict_date(text: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a date; anything else (null included) is null."""
    t = _col(text)
    return F.when(t.rlike(STRICT_PATTERN), F.try_to_date(t, "dd/MM/yyyy"))


def lenient_date(text: Column | str) -> Column:
    """``d/M/yyyy`` text (one- or two-digit day and month) to a date, else null."""
    t = _col(text)
    return F.when(t.rlike(LENIENT_PATTERN), F.try_to_date(t, "d/M/yyyy"))


def has_date_layout(text: Column | str) -> Column:
    """True when the text has the day/month/four-digit-year digit layout."""
    return _col(text).rlike(LENIENT_PATTERN)


def age_by_days(birth: Column | str, as_of) -> Column:
    """Approximate years: whole days from birth to ``as_of`` over 365.25, floored."""
    days = F.datediff(date_lit(as_of), _col(birth))
    return F.floor(days / F.lit(DAYS_PER_YEAR)).cast("int")


def age_calendar(birth: Column | str, as_of) -> Column:
    """Completed years: the year difference, less one before this year's birthday."""
    b = _col(birth)
    ref = date_lit(as_of)
    md_ref = F.month(ref) * 100 + F.dayofmonth(ref)
    md_birth = F.month(b) * 100 + F.dayofmonth(b)
    return (F.year(ref) - F.year(b) - (md_ref < md_birth).cast("int")).cast("int")


def month_start(ref_month: Column | str) -> Column:
    """First day of a ``YYYYMM`` month."""
    return F.to_date(_col(ref_month), "yyyyMM")


def month_end(ref_month: Column | str) -> Column:
    """Last day of a ``YYYYMM`` month."""
    return F.last_day(month_start(ref_month))


def shift_month(ref_month: Column | str, months: int) -> Column:
    """``YYYYMM`` text moved by a number of calendar months."""
    return F.date_format(F.add_months(month_start(ref_month), months), "yyyyMM")


def month_number(ref_month: Column | str) -> Column:
    """Months since year 0 of a ``YYYYMM`` month, so that neighbours differ by one."""
    digits = _col(ref_month).cast("int")
    return (F.floor(digits / 100) * 12 + digits % 100 - 1).cast("int")


def month_of_number(number: Column | str) -> Column:
    """The ``YYYYMM`` text of a month number."""
    n = _col(number)
    return F.lpad((F.floor(n / 12) * 100 + n % 12 + 1).cast("string"), 6, "0")


def next_month_start_utc(ref_month: Column | str) -> Column:
    """The instant 00:00 UTC of the first day of the month after ``ref_month``."""
    nxt = F.add_months(month_start(ref_month), 1)
    return F.make_timestamp(
        F.year(nxt), F.month(nxt), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_text(ts: Column | str) -> Column:
    """An instant rendered as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.date_format(
        F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM-dd HH:mm:ss"
    )
