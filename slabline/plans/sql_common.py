"""SQL fragments for the DuckDB queries that test the reports.

These queries state each report's result in plain SQL with other
methods than the Spark plans use (two group-bys and UNION ALL for the
unnumbered rows, a calendar table for working days), so that agreement
between the two is a real check.
"""

from __future__ import annotations

from slabline.config import HOLIDAYS_2017, ORDER_TYPES, REGIONS, STATUSES

QUANTITY_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def ascii_sql(c: str) -> str:
    return f"regexp_replace({c}, '[^\\x00-\\x7F]', '', 'g')"


def quantity_sql(c: str = "itemQuantity", empty_as_zero: bool = True) -> str:
    a = ascii_sql(c)
    number = (
        f"TRY_CAST(trunc(TRY_CAST(regexp_replace({a}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS BIGINT)"
    )
    expr = f"(CASE WHEN regexp_matches({a}, '{QUANTITY_RE}') THEN {number} END)"
    if empty_as_zero:
        expr = f"(CASE WHEN {c} = '' THEN CAST(0 AS BIGINT) ELSE {expr} END)"
    return expr


def day_sql(c: str) -> str:
    """A real yyyy-M-d day, else NULL."""
    padded = (
        f"split_part({c}, '-', 1) || '-' || lpad(split_part({c}, '-', 2), 2, '0') || '-' "
        f"|| lpad(split_part({c}, '-', 3), 2, '0')"
    )
    return f"(CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') THEN TRY_CAST({padded} AS DATE) END)"


def iso_day_sql(c: str) -> str:
    """A real yyyy-MM-dd day, else NULL."""
    return f"(CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({c} AS DATE) END)"


def received_sql(c: str = "receivedDate") -> str:
    return day_sql(ascii_sql(f"substr({c}, 1, 10)"))


def installed_sql(c: str = "installationDate") -> str:
    return day_sql(c)


def values_sql(values, name: str) -> str:
    rows = ", ".join("('" + v.replace("'", "''") + "')" for v in values)
    return f"(VALUES {rows}) AS {name}({name})"


def in_list_sql(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


STATUS_LIST = in_list_sql(STATUSES)
TYPE_LIST = in_list_sql(ORDER_TYPES)
REGION_LIST = in_list_sql(REGIONS)
HOLIDAY_LIST = "(" + ", ".join(f"DATE '{h}'" for h in HOLIDAYS_2017) + ")"

# Working days before each day, from a calendar table:
# cal(d, w) with w = working days strictly before d.
WORKING_CALENDAR_CTE = f"""cal AS (
  SELECT CAST(g.d AS DATE) AS d,
         coalesce(sum(CASE WHEN isodow(g.d) <= 5 AND CAST(g.d AS DATE) NOT IN {HOLIDAY_LIST} THEN 1 ELSE 0 END)
           OVER (ORDER BY g.d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS w
  FROM generate_series(TIMESTAMP '1899-01-01', TIMESTAMP '2031-12-31', INTERVAL 1 DAY) AS g(d)
)"""


def grid_sql(start: str, end: str, domains) -> str:
    """Calendar grid: eventDay text x each (name, values) domain."""
    parts = [
        f"(SELECT strftime(g.d, '%Y-%m-%d') AS eventDay FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) AS g(d)) AS days"
    ]
    for name, values in domains:
        parts.append(values_sql(values, name))
    return " CROSS JOIN ".join(parts)


NOT_SAMPLE = "lower(orderType) IS DISTINCT FROM 'sample'"
ALIASED_TYPE = "(CASE WHEN lower(orderType) IN ('model', 'pull off shelf') THEN 'Production' ELSE orderType END)"

# Unicode lower-casing maps capital I with dot above (U+0130) to 'i' and a
# combining dot (U+0307); DuckDB's lower() maps it to plain 'i'.
def unicode_lower_sql(c: str) -> str:
    return f"lower(replace({c}, chr(304), 'i' || chr(775)))"


UNICODE_LOWER_MATERIAL = unicode_lower_sql("material")

EVENT_DAY = "substr(eventDate, 1, 10)"
ISO_EVENT_DAY = None  # set below


def event_time_sql(c: str = "eventDate") -> str:
    return (
        f"(CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d$') "
        f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"
    )


def int_sql(c: str, target: str = "INTEGER") -> str:
    return (
        f"(CASE WHEN regexp_matches({c}, '^[+-]?\\d+(\\.\\d+)?$') "
        f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?\\d+)', 1) AS {target}) END)"
    )


def field_sql(parts: str, i: int) -> str:
    """Field i (1-based) of a split list; NULL when missing or \\N."""
    return f"(CASE WHEN {parts}[{i}] <> '\\N' THEN {parts}[{i}] END)"


ISO_EVENT_DAY = iso_day_sql(EVENT_DAY)
REGION_VALID = f"({NOT_SAMPLE} AND eventDate IS NOT NULL AND {quantity_sql()} IS NOT NULL)"
