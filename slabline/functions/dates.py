"""Day parsing and business-day arithmetic.

Working days are Monday to Friday minus a holiday list. The number of
working days before a day ``d`` is counted in closed form from a fixed
Monday, so the lead time of a line needs no calendar table, no join and no
Python::

    n(d) = days from the anchor Monday to d
    W(d) = 5 * floor(n / 7) + min(n mod 7, 5) - holidays before d

and the working days in ``[a, b)`` are ``W(b) - W(a)``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from slabline.functions.text import _col, ascii_only

# A Monday (day 4 after 1970-01-01); any Monday works as the anchor of the
# weekly count.
_EPOCH = _dt.date(1970, 1, 1)
_ANCHOR_UNIX_DAY = 4
_DAY_SHAPE = r"\A\d{4}-\d{1,2}-\d{1,2}\z"
_ISO_DAY_SHAPE = r"\A\d{4}-\d{2}-\d{2}\z"
_EVENT_TIME_SHAPE = r"\A(\d{4}-\d{2}-\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"


def parse_day(c) -> Column:
    """A real calendar day written year-month-day, where month and day may
    lack leading zeros and nothing may follow; NULL otherwise
    ('2017-02-30' is NULL)."""
    c = _col(c)
    return F.when(c.rlike(_DAY_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def parse_iso_day(c) -> Column:
    """A real day written exactly yyyy-MM-dd; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DAY_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def received_day(c="receivedDate") -> Column:
    """Received day: the first 10 characters, non-ASCII then deleted (some
    values start with an invisible mark), read as a day."""
    return parse_day(ascii_only(F.substring(_col(c), 1, 10)))


def installed_day(c="installationDate") -> Column:
    """Installation day: the whole text read as a day."""
    return parse_day(_col(c))


def event_time(c="eventDate") -> Column:
    """Event time written exactly 'yyyy-MM-dd HH:mm:ss', read as a UTC
    instant whatever the session time zone; NULL when it does not match
    or is not a real date and time."""
    c = _col(c)
    # Once the shape matches, every field sits at a fixed position.
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    seconds = (
        F.substring(c, 12, 2).cast("long") * 3600
        + F.substring(c, 15, 2).cast("long") * 60
        + F.substring(c, 18, 2).cast("long")
    )
    instant = F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + seconds)
    return F.when(c.rlike(_EVENT_TIME_SHAPE), F.when(day.isNotNull(), instant))


def epoch_day(c) -> Column:
    """Days since 1970-01-01 of a date column."""
    return F.unix_date(_col(c))


def month_of(day) -> Column:
    """yyyy-MM text of a date column."""
    return F.date_format(_col(day), "yyyy-MM")


def _holiday_dates(holidays: Sequence) -> tuple[_dt.date, ...]:
    days = set()
    for h in holidays:
        d = h if isinstance(h, _dt.date) else _dt.date.fromisoformat(str(h))
        if d.weekday() < 5:
            days.add(d)
    return tuple(sorted(days))


def _count_below(u: Column, bounds: Sequence[int]) -> Column:
    """Number of ``bounds`` (sorted) strictly below ``u``, by binary search:
    about log2(len(bounds)) comparisons per row and a small expression."""
    if not bounds:
        return F.lit(0)
    mid = len(bounds) // 2
    return F.when(
        u > F.lit(bounds[mid]), _count_below(u, bounds[mid + 1 :]) + (mid + 1)
    ).otherwise(_count_below(u, bounds[:mid]))


def working_days_before(day, holidays: Sequence = ()) -> Column:
    """Working days from the anchor Monday up to, not including, ``day``
    (negative before the anchor). Holidays on weekends are ignored."""
    u = epoch_day(_col(day))
    n = u - F.lit(_ANCHOR_UNIX_DAY)
    rest = F.pmod(n, F.lit(7))
    count = ((n - rest) / 7).cast("int") * 5 + F.least(rest, F.lit(5))
    bounds = [(h - _EPOCH).days for h in _holiday_dates(holidays)]
    return (count - _count_below(u, bounds)).cast("long")


def business_lead_time(
    start, end, holidays: Sequence = (), reversed_range: str = "antisymmetric"
) -> Column:
    """Working days in ``[start, end)`` plus one, as a bigint.

    When ``end`` precedes ``start`` the count runs backwards:
    ``antisymmetric`` gives one minus the working days in ``[end, start)``;
    ``exclude_end`` gives one minus the working days in ``(end, start]``.
    The one is added even when ``end`` is not a working day.
    """
    start, end = _col(start), _col(end)
    forward = working_days_before(end, holidays) - working_days_before(start, holidays) + F.lit(1).cast("long")
    if reversed_range == "antisymmetric":
        return forward
    if reversed_range != "exclude_end":
        raise ValueError(f"unknown reversed_range: {reversed_range}")
    backward = (
        F.lit(1).cast("long")
        - working_days_before(F.date_add(start, 1), holidays)
        + working_days_before(F.date_add(end, 1), holidays)
    )
    return F.when(end < start, backward).otherwise(forward)


def calendar_lead_time(start, end) -> Column:
    """Signed calendar days from ``start`` to ``end``, nothing added."""
    return F.datediff(_col(end), _col(start))
