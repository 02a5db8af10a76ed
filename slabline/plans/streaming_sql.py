"""DuckDB SQL stating the final results of the streaming and
incremental jobs over ``order_events`` and ``event_files``."""

from __future__ import annotations

from slabline.plans.reports_sql import DAILY_ORDERS_BY_TYPE_SQL
from slabline.plans.sql_common import ascii_sql
from slabline.plans.staging_sql import PARSED_EVENT_LINES_SQL
from slabline.schema import EVENT_COLUMNS

_ALL = ", ".join(EVENT_COLUMNS)
_PARSED = f"(SELECT {_ALL} FROM ({PARSED_EVENT_LINES_SQL}) AS parsed_lines)"

STREAMING_DAILY_BY_TYPE_SQL = DAILY_ORDERS_BY_TYPE_SQL.replace("FROM order_events\n", f"FROM {_PARSED} AS staged\n", 1)
UPSERT_DAILY_TYPE_TOTALS_SQL = DAILY_ORDERS_BY_TYPE_SQL.replace(
    "FROM order_events\n", f"FROM (SELECT {_ALL} FROM order_events UNION ALL {_PARSED}) AS all_rows\n", 1
)

DECIMAL_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
STREAMING_QUARANTINE_SQL = f"""WITH s AS (SELECT file_name, line_no, value, string_split(value, '|') AS p FROM event_files),
r AS (SELECT file_name, line_no, value, CASE
    WHEN regexp_matches(value, '^\\s*$') THEN 'empty_line'
    WHEN len(p) <> 15 THEN 'wrong_field_count'
    WHEN p[1] = '\\N' THEN 'event_date_null'
    WHEN p[5] = '\\N' OR NOT (p[5] = '' OR regexp_matches({ascii_sql('p[5]')}, '{DECIMAL_RE}')) THEN 'quantity_invalid'
    WHEN NOT (p[4] = '' OR p[4] = '\\N' OR regexp_matches(p[4], '^[+-]?\\d+(\\.\\d+)?$')) THEN 'order_number_invalid'
  END AS reason FROM s)
SELECT file_name, line_no, value, reason FROM r WHERE reason IS NOT NULL"""

STALLED_ORDER_ALERTS_SQL = f"""WITH l AS (
  SELECT orderNumber, lower(trim(orderStatus, ' ' || chr(9) || chr(10) || chr(13))) AS status, CAST(arrived_at AS DATE) AS day
  FROM ({PARSED_EVENT_LINES_SQL}) AS parsed JOIN (SELECT DISTINCT file_name, arrived_at FROM event_files) USING (file_name)
  WHERE orderNumber <> 0 AND orderStatus IS NOT NULL AND lower(orderType) IS DISTINCT FROM 'sample'),
f AS (SELECT orderNumber, status, min(day) AS day FROM l GROUP BY ALL),
p AS (SELECT orderNumber, day, max(status) AS status FROM f GROUP BY ALL),
n AS (SELECT *, lead(day) OVER (PARTITION BY orderNumber ORDER BY day) AS next_day FROM p)
SELECT orderNumber, day AS last_progress, status, day + 21 AS alert_day FROM n
WHERE (next_day IS NULL OR next_day > day + 21) AND day + 21 < (SELECT CAST(max(arrived_at) AS DATE) FROM event_files)
  AND NOT EXISTS (FROM f WHERE f.orderNumber = n.orderNumber AND f.status IN ('shipped', 'cancelled') AND f.day <= n.day)"""
