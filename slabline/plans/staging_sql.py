"""DuckDB SQL stating the staging and session views, over views
``event_files`` and ``session_lines``."""

from __future__ import annotations

from slabline.plans.sql_common import day_sql, field_sql, int_sql, iso_day_sql
from slabline.schema import EVENT_COLUMNS, SESSION_COLUMNS

EVENT_FILE_LINE_AUDIT_SQL = """WITH t AS (
  SELECT file_name, value, count(*) AS n, min(arrived_at) AS arrived_at FROM event_files GROUP BY file_name, value),
x AS (SELECT *, regexp_matches(value, '^\\s*$') AS empty,
             length(value) - length(replace(value, '|', '')) + 1 AS fields FROM t)
SELECT file_name, timezone('UTC', min(arrived_at)) AS arrived_at, CAST(sum(n) AS BIGINT) AS lines,
  CAST(sum(CASE WHEN empty THEN n ELSE 0 END) AS BIGINT) AS empty_lines,
  CAST(sum(CASE WHEN NOT empty AND fields = 15 THEN n ELSE 0 END) AS BIGINT) AS well_formed,
  CAST(sum(CASE WHEN NOT empty AND fields < 15 THEN n ELSE 0 END) AS BIGINT) AS short_lines,
  CAST(sum(CASE WHEN NOT empty AND fields > 15 THEN n ELSE 0 END) AS BIGINT) AS long_lines,
  CAST(sum(CASE WHEN ends_with(value, chr(13)) THEN n ELSE 0 END) AS BIGINT) AS cr_lines,
  CAST(sum(n - 1) AS BIGINT) AS repeated_lines
FROM x GROUP BY file_name"""

LATE_ARRIVING_LINES_SQL = f"""WITH x AS (
  SELECT file_name, {iso_day_sql("substr(split_part(value, '|', 1), 1, 10)")} AS d,
         CAST(floor(epoch(arrived_at) / 86400) AS BIGINT) AS arrival FROM event_files),
y AS (SELECT file_name, CAST(arrival - (d - DATE '1970-01-01') AS INTEGER) AS lateness FROM x)
SELECT file_name, count(lateness) AS dated_lines, count(*) FILTER (WHERE lateness > 2) AS late_lines,
       max(lateness) AS max_lateness FROM y GROUP BY file_name"""


def _parsed_events_sql() -> str:
    cols = []
    for i, name in enumerate(EVENT_COLUMNS, start=1):
        f = field_sql("p", i)
        if name == "orderNumber":
            f = int_sql(f)
        elif name == "plannedCompletionDate":
            f = day_sql(f)
        cols.append(f"{f} AS {name}")
    return f"""WITH s AS (SELECT file_name, line_no, string_split(value, '|') AS p FROM event_files)
SELECT file_name, line_no, {', '.join(cols)} FROM s"""


PARSED_EVENT_LINES_SQL = _parsed_events_sql()


def _parsed_sessions_sql(source: str = "session_lines", keep: str = "file_name, line_no, ") -> str:
    cols = []
    for i, name in enumerate(SESSION_COLUMNS, start=1):
        f = field_sql("p", i)
        if name in ("session_create_date", "session_first_complete_date"):
            f = day_sql(f)
        elif name in ("address_id", "ech_row_num", "veo_row_num", "period"):
            f = int_sql(f)
        elif name == "builder_id":
            f = f"substr({f}, 1, 15)"
        elif name == "job_type":
            f = f"substr({f}, 1, 25)"
        cols.append(f"{f} AS {name}")
    return f"""WITH s AS (SELECT {keep}string_split(value, chr(1)) AS p FROM {source})
SELECT {keep}{', '.join(cols)} FROM s"""


READ_SESSION_LINES_SQL = _parsed_sessions_sql()

SESSION_COMPLETION_DAYS_SQL = f"""WITH d AS (SELECT DISTINCT value FROM session_lines),
p AS ({_parsed_sessions_sql('d', '')}),
v AS (SELECT * FROM p WHERE session_id IS NOT NULL AND session_create_date IS NOT NULL)
SELECT job_type, strftime(session_create_date, '%Y-%m') AS month, count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN session_first_complete_date IS NOT NULL THEN session_id END) AS completed,
       avg(CASE WHEN session_first_complete_date IS NOT NULL THEN session_first_complete_date - session_create_date END) AS avg_days
FROM v GROUP BY ALL"""

LATEST_SESSION_PER_ADDRESS_SQL = f"""WITH p AS ({READ_SESSION_LINES_SQL}),
v AS (SELECT * FROM p WHERE address_id IS NOT NULL AND session_id IS NOT NULL AND session_create_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY address_id
        ORDER BY session_create_date DESC, ech_row_num DESC NULLS LAST, session_id DESC, builder_id DESC) AS rn,
        count(DISTINCT session_id) OVER (PARTITION BY address_id) AS sessions FROM v)
SELECT address_id, session_id, builder_id, session_create_date, sessions FROM r WHERE rn = 1"""

EXPORT_EVENTS_BY_MONTH_SQL = f"""SELECT CASE WHEN {iso_day_sql("substr(eventDate, 1, 10)")} IS NOT NULL THEN substr(eventDate, 1, 7)
       ELSE '__unknown__' END AS event_month, {', '.join(EVENT_COLUMNS)}
FROM order_events"""
