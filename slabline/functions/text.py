"""Text folding used to build report keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_only(c) -> Column:
    """Delete every character outside 7-bit ASCII (non-breaking spaces,
    fractions, invisible marks); NULL stays NULL. Pure-ASCII text (as many
    characters as UTF-8 bytes) skips the regular expression."""
    c = _col(c)
    return F.when(F.length(c) == F.octet_length(c), c).otherwise(
        F.regexp_replace(c, r"[^\x00-\x7F]", "")
    )


def event_day(c="eventDate") -> Column:
    """The report day: the first 10 characters of the event time, kept as
    text and not validated, so a malformed prefix stays visible."""
    return F.substring(_col(c), 1, 10)


def fold_case(c) -> Column:
    """Lower-case by Unicode rules without trimming: 'GRANITE' and 'granite'
    meet, 'Quartz ' and 'quartz' stay apart."""
    return F.lower(_col(c))


def material_key(c="material") -> Column:
    """Lower-cased, trimmed, inner white space collapsed to one space: the
    key under which spelling variants of one material meet."""
    collapsed = F.regexp_replace(F.lower(_col(c)), r"\s+", " ")
    return F.regexp_replace(collapsed, r"^\s+|\s+$", "")
