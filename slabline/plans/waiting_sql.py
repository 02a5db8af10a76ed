"""DuckDB SQL of the waiting and repair views, by comparing every order with
every day or every other order."""

from __future__ import annotations

from slabline.plans.sql_common import (
    ISO_EVENT_DAY, NOT_SAMPLE, event_time_sql, installed_sql, quantity_sql, received_sql, unicode_lower_sql,
)

_FIRST_DAYS = f"""r AS (
  SELECT orderNumber, lower(trim(orderStatus, ' ' || chr(9) || chr(10) || chr(13))) AS stage, {ISO_EVENT_DAY} AS day
  FROM order_events WHERE orderNumber <> 0 AND orderStatus IS NOT NULL AND {NOT_SAMPLE})"""

OPEN_ORDER_SURVIVAL_SQL = f"""WITH {_FIRST_DAYS},
s AS (SELECT orderNumber, stage, min(day) AS day FROM r WHERE day <= DATE '2017-12-31' GROUP BY ALL),
o AS (SELECT orderNumber, min(day) FILTER (stage = 'accepted') AS a, min(day) FILTER (stage IN ('shipped', 'cancelled')) AS c,
        min(day) FILTER (stage = 'shipped') AS sh FROM s GROUP BY orderNumber),
d AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2016-01-01', DATE '2018-01-01', INTERVAL 1 DAY)),
open AS (SELECT * FROM o JOIN d ON a <= d AND (c IS NULL OR c > d)),
staged AS (
  SELECT orderNumber, d, sh, arg_max(stage, (s.day, stage)) AS stage, d - max(s.day) AS k
  FROM open JOIN s USING (orderNumber) WHERE s.day <= d GROUP BY orderNumber, d, sh),
past AS (SELECT * FROM staged WHERE d <= DATE '2017-12-03')
SELECT now.orderNumber, now.stage, CAST(now.k AS INTEGER) AS days_in_stage, count(past.d) AS cases,
  avg(CASE WHEN past.d IS NULL THEN NULL WHEN past.sh <= past.d + 7 THEN 1 ELSE 0 END) AS ships_within_7,
  avg(CASE WHEN past.d IS NULL THEN NULL WHEN past.sh <= past.d + 14 THEN 1 ELSE 0 END) AS ships_within_14,
  avg(CASE WHEN past.d IS NULL THEN NULL WHEN past.sh <= past.d + 28 THEN 1 ELSE 0 END) AS ships_within_28
FROM staged AS now LEFT JOIN past ON past.stage = now.stage AND past.k = now.k
WHERE now.d = DATE '2017-12-31' GROUP BY ALL"""

LOAD_DURING_STAGE_SQL = f"""WITH {_FIRST_DAYS},
o AS (SELECT orderNumber, min(day) FILTER (stage = 'accepted') AS a, min(day) FILTER (stage = 'fabricated') AS f,
        min(day) FILTER (stage IN ('fabricated', 'shipped', 'cancelled')) AS e FROM r WHERE day IS NOT NULL GROUP BY orderNumber),
w AS (SELECT *, coalesce(e, DATE '9999-01-01') AS stop FROM o WHERE a IS NOT NULL AND (e IS NULL OR e > a))
SELECT m.orderNumber, m.a AS accepted_day, m.f AS fabricated_day, CAST(m.f - m.a AS INTEGER) AS waited_days,
  count(*) FILTER (x.a < m.e AND x.stop > m.a) AS orders_alongside,
  count(*) FILTER (x.f = x.e AND x.a > m.a AND x.f < m.f) AS overtaken_by
FROM w AS m JOIN w AS x ON x.orderNumber <> m.orderNumber
WHERE m.f = m.e GROUP BY ALL"""

RECOVER_ORDER_NUMBERS_SQL = f"""WITH items AS (
  SELECT customerCode AS c, materialcode AS m, materialDesc AS d, {received_sql()} AS r,
    count(DISTINCT orderNumber) AS orders, min(orderNumber) AS one
  FROM order_events WHERE orderNumber <> 0 GROUP BY ALL)
SELECT e.*, coalesce(orders, 0) AS candidates, CASE WHEN orders = 1 THEN one END AS recovered_order
FROM order_events AS e LEFT JOIN items
  ON c = customerCode AND m = materialcode AND d = materialDesc AND r = {received_sql()}
WHERE orderNumber IS NULL OR orderNumber = 0"""

_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _tidy(c: str) -> str:
    return f"nullif(trim(regexp_replace({unicode_lower_sql(c)}, '{_SPACE}', ' ', 'g')), '')"


_TIME = r"""CASE WHEN regexp_full_match(eventDate, '.{10}T.{8}[+-]\d\d:\d\d') THEN substr(eventDate, 1, 10) || ' ' || substr(eventDate, 12, 8)
  WHEN regexp_matches(eventDate, '^\d\d/\d\d/\d{4} ') THEN substr(eventDate, 7, 4) || '-' || substr(eventDate, 1, 2) || '-' || substr(eventDate, 4, 2) || substr(eventDate, 11)
  ELSE eventDate END"""

CLEAN_EVENT_TABLE_SQL = f"""WITH lost AS ({RECOVER_ORDER_NUMBERS_SQL}),
rows AS (
  SELECT DISTINCT * EXCLUDE (candidates) FROM lost
  UNION ALL SELECT DISTINCT *, orderNumber FROM order_events WHERE orderNumber <> 0),
timed AS (SELECT *, {_TIME} AS t FROM rows)
SELECT {event_time_sql('t')} AS event_time, customerName, customerCode, recovered_order AS orderNumber, {quantity_sql()} AS sqft,
  {_tidy('material')}, materialcode, materialDesc, {_tidy('thickness')}, {_tidy('orderStatus')}, {_tidy('orderType')},
  CASE WHEN installationDate <> '1900-01-01' THEN {installed_sql()} END, {received_sql()}, plannedCompletionDate, {_tidy('regionName')}
FROM timed"""
