"""DuckDB SQL stating the order, customer, trend and audit views,
over a view ``order_events``. Each constant states what one view returns;
views whose result is approximate by design have none."""

from __future__ import annotations

from slabline.config import REGIONS, STATUSES
from slabline.plans.sql_common import (
    ALIASED_TYPE,
    EVENT_DAY,
    ISO_EVENT_DAY,
    NOT_SAMPLE,
    REGION_LIST,
    REGION_VALID,
    STATUS_LIST,
    TYPE_LIST,
    UNICODE_LOWER_MATERIAL,
    WORKING_CALENDAR_CTE,
    ascii_sql,
    event_time_sql,
    grid_sql,
    installed_sql,
    iso_day_sql,
    quantity_sql,
    received_sql,
    unicode_lower_sql,
)

NUMBERED = "orderNumber IS NOT NULL AND orderNumber <> 0"
QTY0 = quantity_sql()
DECIMAL_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

ORDER_STATUS_HISTORY_SQL = f"""WITH r AS (
  SELECT orderNumber, orderStatus, {ISO_EVENT_DAY} AS day FROM order_events
  WHERE {NUMBERED} AND orderStatus IS NOT NULL)
SELECT orderNumber, orderStatus, min(day) AS first_day, max(day) AS last_day,
       count(*) AS rows, CAST(count(DISTINCT day) AS INTEGER) AS days
FROM r WHERE day IS NOT NULL GROUP BY orderNumber, orderStatus"""

ORDER_LATEST_STATUS_SQL = f"""WITH r AS (
  SELECT orderNumber, orderStatus, {event_time_sql()} AS t FROM order_events
  WHERE {NUMBERED} AND orderStatus IS NOT NULL),
v AS (SELECT * FROM r WHERE t IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY orderNumber ORDER BY t DESC, orderStatus DESC) AS rn FROM v)
SELECT orderNumber, max(CASE WHEN rn = 1 THEN orderStatus END) AS latest_status, max(t) AS latest_time,
       min(t) AS first_time, CAST(count(DISTINCT orderStatus) AS INTEGER) AS statuses
FROM ranked GROUP BY orderNumber"""

OPEN_ORDER_BACKLOG_SQL = f"""WITH r AS (
  SELECT orderNumber, {ISO_EVENT_DAY} AS day, lower(trim(orderStatus, ' ' || chr(9) || chr(10) || chr(13))) AS st
  FROM order_events WHERE {NUMBERED} AND {NOT_SAMPLE}),
o AS (
  SELECT orderNumber, min(CASE WHEN st = 'accepted' THEN day END) AS a,
         min(CASE WHEN st IN ('shipped', 'cancelled') THEN day END) AS c
  FROM r WHERE day IS NOT NULL GROUP BY orderNumber),
oo AS (SELECT * FROM o WHERE a IS NOT NULL),
days AS (SELECT CAST(g.d AS DATE) AS day FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2018-01-20', INTERVAL 1 DAY) AS g(d))
SELECT days.day,
       count(oo.orderNumber) FILTER (WHERE oo.a <= days.day AND (oo.c IS NULL OR oo.c > days.day)) AS open_orders,
       count(oo.orderNumber) FILTER (WHERE oo.a = days.day) AS accepted,
       count(oo.orderNumber) FILTER (WHERE oo.c = days.day) AS closed
FROM days CROSS JOIN oo GROUP BY days.day"""

STATUS_TRANSITION_COUNTS_SQL = f"""WITH r AS (
  SELECT orderNumber, orderStatus, {event_time_sql()} AS t FROM order_events
  WHERE {NUMBERED} AND orderStatus IS NOT NULL),
f AS (SELECT orderNumber, orderStatus, min(t) AS t FROM r WHERE t IS NOT NULL GROUP BY ALL),
p AS (SELECT orderStatus AS from_status,
             lead(orderStatus) OVER (PARTITION BY orderNumber ORDER BY t, orderStatus) AS to_status FROM f)
SELECT from_status, to_status, count(*) AS orders FROM p WHERE to_status IS NOT NULL GROUP BY ALL"""

CANCELLATION_RATE_BY_TYPE_SQL = f"""WITH r AS (
  SELECT orderNumber, {ALIASED_TYPE} AS type, {ISO_EVENT_DAY} AS day, orderStatus
  FROM order_events WHERE {NUMBERED} AND {NOT_SAMPLE} AND orderType IS NOT NULL),
v AS (SELECT * FROM r WHERE day IS NOT NULL),
o AS (SELECT orderNumber, strftime(min(day), '%Y-%m') AS month,
             bool_or(coalesce(orderStatus = 'Cancelled', false)) AS cancelled FROM v GROUP BY orderNumber),
ot AS (SELECT DISTINCT orderNumber, type FROM v)
SELECT month, type, count(*) AS orders, CAST(sum(CASE WHEN cancelled THEN 1 ELSE 0 END) AS BIGINT) AS cancelled,
       sum(CASE WHEN cancelled THEN 1 ELSE 0 END) / count(*) AS rate
FROM ot JOIN o USING (orderNumber) GROUP BY month, type"""

LATE_INSTALLATIONS_SQL = f"""WITH r AS (
  SELECT orderNumber, plannedCompletionDate AS p, {installed_sql()} AS i FROM order_events
  WHERE {NUMBERED} AND plannedCompletionDate IS NOT NULL AND installationDate <> '1900-01-01'),
o AS (SELECT orderNumber, min(p) AS planned_day, max(i) AS installed_day FROM r WHERE i IS NOT NULL GROUP BY orderNumber)
SELECT orderNumber, planned_day, installed_day, CAST(installed_day - planned_day AS INTEGER) AS days_late
FROM o WHERE installed_day - planned_day > 0"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""WITH r AS (
  SELECT regionName AS region, orderNumber, {QTY0} AS q FROM order_events
  WHERE {REGION_VALID} AND orderStatus = 'Accepted' AND {NUMBERED} AND regionName IS NOT NULL),
s AS (SELECT region, orderNumber, sum(q) AS size FROM r GROUP BY ALL),
b AS (SELECT *, CASE WHEN size >= 500 THEN '>=500' WHEN size >= 200 THEN '200-500' WHEN size >= 100 THEN '100-200'
                     WHEN size >= 50 THEN '50-100' WHEN size >= 25 THEN '25-50' ELSE '<25' END AS band FROM s)
SELECT region, band, count(*) AS orders, CAST(sum(size) AS BIGINT) AS sqFt FROM b GROUP BY ALL"""

_ACCEPTED_CUSTOMER = f"""SELECT {EVENT_DAY} AS eventDay, customerCode, regionName AS region, coalesce(orderNumber, 0) AS o, {QTY0} AS q
  FROM order_events WHERE {REGION_VALID} AND orderStatus = 'Accepted' AND customerCode IS NOT NULL"""

CUSTOMER_DAILY_VOLUME_SQL = f"""WITH r AS ({_ACCEPTED_CUSTOMER})
SELECT eventDay, customerCode, count(DISTINCT CASE WHEN o <> 0 THEN o END) AS orders, count(*) AS lines,
       CAST(sum(q) AS BIGINT) AS sqFt FROM r GROUP BY ALL"""

TOP_CUSTOMERS_BY_SQFT_SQL = f"""WITH r AS ({_ACCEPTED_CUSTOMER}),
c AS (SELECT region, customerCode, CAST(sum(q) AS BIGINT) AS sqFt, count(DISTINCT CASE WHEN o <> 0 THEN o END) AS orders
      FROM r WHERE region IN {REGION_LIST} GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY sqFt DESC, customerCode ASC) AS rank FROM c)
SELECT region, CAST(rank AS INTEGER) AS rank, customerCode, sqFt, orders FROM k WHERE rank <= 10"""

CUSTOMER_FIRST_ORDERS_SQL = f"""WITH r AS (
  SELECT customerCode, {ISO_EVENT_DAY} AS day, orderNumber, orderStatus, {QTY0} AS q FROM order_events
  WHERE customerCode IS NOT NULL)
SELECT customerCode, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT CASE WHEN orderNumber <> 0 THEN orderNumber END) AS orders,
       CAST(coalesce(sum(CASE WHEN orderStatus = 'Accepted' THEN q END), 0) AS BIGINT) AS accepted_sqft
FROM r WHERE day IS NOT NULL GROUP BY customerCode"""


def _daily(status_cond: str, extra: str = "") -> str:
    return f"""SELECT {EVENT_DAY} AS eventDay, orderStatus AS status, regionName AS region, {QTY0} AS q
  FROM order_events WHERE {REGION_VALID} {status_cond} {extra}"""


ROLLING_7DAY_SQFT_BY_STATUS_SQL = f"""WITH r AS ({_daily('')}),
d AS (SELECT eventDay, status, sum(q) AS s FROM r GROUP BY ALL),
g AS (SELECT * FROM {grid_sql('2016-12-26', '2018-01-20', [('status', STATUSES)])}),
dense AS (SELECT g.eventDay, g.status, coalesce(d.s, 0) AS s FROM g LEFT JOIN d USING (eventDay, status)),
w AS (SELECT eventDay, status, s, sum(s) OVER (PARTITION BY status ORDER BY eventDay ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7 FROM dense)
SELECT eventDay, status, CAST(s AS BIGINT) AS sqft_day, CAST(s7 AS BIGINT) AS sqft_7d FROM w WHERE eventDay >= '2017-01-01'"""

CUMULATIVE_SQFT_BY_REGION_SQL = f"""WITH r AS ({_daily("AND orderStatus = 'Shipped'")}),
d AS (SELECT eventDay, region, sum(q) AS s FROM r GROUP BY ALL),
g AS (SELECT * FROM {grid_sql('2017-01-01', '2018-01-20', [('region', REGIONS)])}),
dense AS (SELECT g.eventDay, g.region, coalesce(d.s, 0) AS s FROM g LEFT JOIN d USING (eventDay, region))
SELECT eventDay, region, CAST(s AS BIGINT) AS shipped_sqft,
       CAST(sum(s) OVER (PARTITION BY region ORDER BY eventDay) AS BIGINT) AS shipped_sqft_to_date FROM dense"""

SQFT_ANOMALY_DAYS_SQL = f"""WITH r AS ({_daily("AND orderStatus = 'Accepted'")}),
d AS (SELECT eventDay, sum(q) AS s FROM r GROUP BY ALL),
g AS (SELECT * FROM {grid_sql('2016-12-04', '2018-01-20', [])}),
dense AS (SELECT g.eventDay, coalesce(d.s, 0) AS y FROM g LEFT JOIN d USING (eventDay)),
w AS (SELECT eventDay, y,
        avg(y) OVER (ORDER BY eventDay ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28,
        stddev_pop(y) OVER (ORDER BY eventDay ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS std_28 FROM dense)
SELECT eventDay, CAST(y AS BIGINT) AS sqft, mean_28, std_28 FROM w
WHERE eventDay >= '2017-01-01' AND y > mean_28 + 3 * std_28"""

DAILY_STATUS_PIVOT_BY_REGION_SQL = f"""WITH r AS ({_daily('')}),
d AS (SELECT eventDay, region,
        sum(CASE WHEN status = 'Accepted' THEN q ELSE 0 END) AS a, sum(CASE WHEN status = 'Cancelled' THEN q ELSE 0 END) AS c,
        sum(CASE WHEN status = 'Fabricated' THEN q ELSE 0 END) AS f, sum(CASE WHEN status = 'Shipped' THEN q ELSE 0 END) AS s
      FROM r GROUP BY ALL),
g AS (SELECT * FROM {grid_sql('2017-01-01', '2018-01-20', [('region', REGIONS)])})
SELECT g.eventDay, g.region, CAST(coalesce(a, 0) AS BIGINT) AS accepted_sqft, CAST(coalesce(c, 0) AS BIGINT) AS cancelled_sqft,
       CAST(coalesce(f, 0) AS BIGINT) AS fabricated_sqft, CAST(coalesce(s, 0) AS BIGINT) AS shipped_sqft
FROM g LEFT JOIN d USING (eventDay, region)"""

_TYPE_VALID = f"""SELECT {EVENT_DAY} AS eventDay, coalesce(orderNumber, 0) AS o, orderStatus AS status, {ALIASED_TYPE} AS type,
         {QTY0} AS q FROM order_events WHERE {REGION_VALID}"""

DAILY_ORDERS_ROLLUP_SQL = f"""WITH r AS ({_TYPE_VALID}),
v AS (SELECT * FROM r WHERE {iso_day_sql('eventDay')} IS NOT NULL
      AND eventDay BETWEEN '2017-01-01' AND '2018-01-20' AND status IN {STATUS_LIST} AND type IN {TYPE_LIST})
SELECT CAST(3 - grouping(eventDay) - grouping(status) - grouping(type) AS INTEGER) AS level,
       eventDay, status, type, count(DISTINCT CASE WHEN o <> 0 THEN o END) AS orders, CAST(sum(q) AS BIGINT) AS sqFt
FROM v GROUP BY ROLLUP (eventDay, status, type)"""

WEEKLY_ORDERS_BY_TYPE_SQL = f"""WITH r AS ({_TYPE_VALID}),
v AS (SELECT *, {iso_day_sql('eventDay')} AS day FROM r)
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, status, type,
       count(DISTINCT CASE WHEN o <> 0 THEN o END) AS orders, CAST(sum(q) AS BIGINT) AS sqFt
FROM v WHERE day IS NOT NULL AND status IS NOT NULL AND type IS NOT NULL GROUP BY ALL"""

MONTHLY_SQFT_BY_REGION_SQL = f"""WITH r AS (
  SELECT {ISO_EVENT_DAY} AS day, regionName AS region, orderStatus AS status, coalesce(orderNumber, 0) AS o, {QTY0} AS q
  FROM order_events WHERE {REGION_VALID})
SELECT strftime(day, '%Y-%m') AS month, region, status, count(DISTINCT CASE WHEN o <> 0 THEN o END) AS orders,
       CAST(sum(q) AS BIGINT) AS sqFt
FROM r WHERE day IS NOT NULL AND region IS NOT NULL AND status IS NOT NULL GROUP BY ALL"""

_MATERIAL_VALID = f"""SELECT {ISO_EVENT_DAY} AS day, regionName AS region, {UNICODE_LOWER_MATERIAL} AS material, orderNumber,
         {quantity_sql(empty_as_zero=False)} AS q
  FROM order_events
  WHERE {NOT_SAMPLE} AND material IS DISTINCT FROM '' AND eventDate IS NOT NULL AND material IS NOT NULL
    AND {quantity_sql(empty_as_zero=False)} IS NOT NULL AND orderNumber IS NOT NULL AND orderStatus IS NOT NULL"""

MONTHLY_ORDERS_BY_MATERIAL_AND_REGION_SQL = f"""WITH r AS ({_MATERIAL_VALID})
SELECT strftime(day, '%Y-%m') AS month, region, material, count(DISTINCT orderNumber) AS orders, CAST(sum(q) AS BIGINT) AS sqFt
FROM r WHERE day IS NOT NULL AND region IS NOT NULL GROUP BY ALL"""

REGION_MATERIAL_SHARE_SQL = f"""WITH r AS ({_MATERIAL_VALID}),
m AS (SELECT strftime(day, '%Y-%m') AS month, region, material, CAST(sum(q) AS BIGINT) AS sqFt
      FROM r WHERE day IS NOT NULL AND region IN {REGION_LIST} GROUP BY ALL),
t AS (SELECT month, region, sum(sqFt) AS total FROM m GROUP BY ALL)
SELECT m.month, m.region, m.material, m.sqFt, CASE WHEN t.total <> 0 THEN m.sqFt / t.total END AS share
FROM m JOIN t USING (month, region)"""

LEAD_TIME_BY_REGION_SQL = f"""WITH {WORKING_CALENDAR_CTE},
l AS (
  SELECT {ISO_EVENT_DAY} AS day, regionName AS region, {installed_sql()} AS inst, {received_sql()} AS recv
  FROM order_events
  WHERE {NOT_SAMPLE} AND installationDate IS DISTINCT FROM '1900-01-01'
    AND eventDate IS NOT NULL AND {quantity_sql(empty_as_zero=False)} IS NOT NULL
    AND {installed_sql()} IS NOT NULL AND {received_sql()} IS NOT NULL
    AND orderNumber IS NOT NULL AND orderStatus IS NOT NULL),
x AS (SELECT l.day, l.region, ci.w - cr.w + 1 AS lead FROM l JOIN cal ci ON ci.d = l.inst JOIN cal cr ON cr.d = l.recv)
SELECT strftime(day, '%Y-%m') AS month, region, count(*) AS lines, avg(lead) AS avg_lead,
       CAST(min(lead) AS BIGINT) AS min_lead, CAST(max(lead) AS BIGINT) AS max_lead
FROM x WHERE day IS NOT NULL AND region IS NOT NULL GROUP BY ALL"""

QUANTITY_PARSE_AUDIT_SQL = f"""SELECT itemQuantity, count(*) AS rows,
  CASE WHEN itemQuantity = '' THEN 'empty' WHEN {quantity_sql(empty_as_zero=False)} IS NOT NULL THEN 'ok' ELSE 'invalid' END AS outcome,
  {QTY0} AS value
FROM order_events GROUP BY itemQuantity"""

DATE_PARSE_AUDIT_SQL = f"""SELECT 'installationDate' AS field, installationDate AS raw, count(*) AS rows,
       {installed_sql()} AS parsed, coalesce(installationDate = '1900-01-01', false) AS placeholder
FROM order_events GROUP BY installationDate
UNION ALL
SELECT 'receivedDate' AS field, receivedDate AS raw, count(*) AS rows, {received_sql()} AS parsed, false AS placeholder
FROM order_events GROUP BY receivedDate"""

_ALL = ("eventDate, customerName, customerCode, orderNumber, itemQuantity, material, materialcode, materialDesc, "
        "thickness, orderStatus, orderType, installationDate, receivedDate, plannedCompletionDate, regionName")

DUPLICATE_EVENT_ROWS_SQL = f"""SELECT {_ALL}, count(*) AS copies FROM order_events GROUP BY {_ALL} HAVING count(*) > 1"""

DATA_QUALITY_DAILY_SQL = f"""WITH c AS (SELECT {_ALL}, count(*) AS copies FROM order_events GROUP BY {_ALL})
SELECT {EVENT_DAY} AS eventDay, CAST(sum(copies) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN lower(orderType) = 'sample' THEN copies ELSE 0 END) AS BIGINT) AS sample_rows,
  CAST(sum(CASE WHEN installationDate = '1900-01-01' THEN copies ELSE 0 END) AS BIGINT) AS placeholder_rows,
  CAST(sum(CASE WHEN material = '' THEN copies ELSE 0 END) AS BIGINT) AS empty_material_rows,
  CAST(sum(CASE WHEN orderNumber IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_order_rows,
  CAST(sum(CASE WHEN orderNumber = 0 THEN copies ELSE 0 END) AS BIGINT) AS zero_order_rows,
  CAST(sum(CASE WHEN itemQuantity = '' THEN copies ELSE 0 END) AS BIGINT) AS empty_quantity_rows,
  CAST(sum(CASE WHEN itemQuantity IS NULL OR (itemQuantity <> '' AND NOT regexp_matches({ascii_sql('itemQuantity')}, '{DECIMAL_RE}'))
           THEN copies ELSE 0 END) AS BIGINT) AS invalid_quantity_rows,
  CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
FROM c GROUP BY {EVENT_DAY}"""

MATERIAL_SPELLING_VARIANTS_SQL = f"""WITH r AS (SELECT material, regexp_replace(regexp_replace({unicode_lower_sql('material')}, '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g') AS material_key
                    FROM order_events WHERE material IS NOT NULL)
SELECT material_key, list_sort(list(DISTINCT material)) AS variants, CAST(count(DISTINCT material) AS INTEGER) AS variant_count,
       count(*) AS rows FROM r GROUP BY material_key"""

EVENTS_OUTSIDE_CALENDAR_SQL = f"""WITH r AS ({_TYPE_VALID}),
x AS (SELECT *, CASE
    WHEN NOT (coalesce({iso_day_sql('eventDay')} IS NOT NULL AND eventDay BETWEEN '2017-01-01' AND '2018-01-20', false)) THEN 'day'
    WHEN NOT coalesce(status IN {STATUS_LIST}, false) THEN 'status'
    WHEN NOT coalesce(type IN {TYPE_LIST}, false) THEN 'type' END AS reason FROM r)
SELECT reason, CASE reason WHEN 'day' THEN eventDay WHEN 'status' THEN status ELSE type END AS value,
       count(*) AS rows, CAST(sum(q) AS BIGINT) AS sqFt
FROM x WHERE reason IS NOT NULL GROUP BY ALL"""

UNNUMBERED_ORDER_LINES_SQL = f"""SELECT {EVENT_DAY} AS eventDay, regionName,
  CASE WHEN orderNumber IS NULL THEN 'missing' ELSE 'zero' END AS marker, count(*) AS lines,
  CAST(coalesce(sum({QTY0}), 0) AS BIGINT) AS sqFt, count(*) FILTER (WHERE {QTY0} IS NULL) AS bad_quantity_lines
FROM order_events WHERE (orderNumber IS NULL OR orderNumber = 0) AND eventDate IS NOT NULL GROUP BY ALL"""

QUARANTINE_INVALID_EVENTS_SQL = f"""WITH r AS (SELECT *, [
    CASE WHEN eventDate IS NULL THEN 'event_date_null' END,
    CASE WHEN itemQuantity = '' THEN 'quantity_empty' END,
    CASE WHEN itemQuantity IS NULL OR NOT regexp_matches({ascii_sql('itemQuantity')}, '{DECIMAL_RE}') THEN 'quantity_invalid' END,
    CASE WHEN {installed_sql()} IS NULL THEN 'installation_date_invalid' END,
    CASE WHEN {received_sql()} IS NULL THEN 'received_date_invalid' END] AS reasons FROM order_events),
u AS (SELECT unnest(reasons) AS reason, * EXCLUDE (reasons) FROM r)
SELECT reason, {_ALL} FROM u WHERE reason IS NOT NULL"""

ORDER_CYCLE_TIMES_SQL = f"""WITH r AS (
  SELECT orderNumber, regionName, orderStatus, {ISO_EVENT_DAY} AS day FROM order_events
  WHERE {NUMBERED} AND {NOT_SAMPLE}),
o AS (SELECT orderNumber, min(day) FILTER (WHERE orderStatus = 'Accepted') AS accepted,
             min(day) FILTER (WHERE orderStatus = 'Shipped') AS shipped, min(regionName) AS region
      FROM r WHERE day IS NOT NULL GROUP BY orderNumber),
c AS (SELECT region, strftime(accepted, '%Y-%m') AS month, shipped - accepted AS days
      FROM o WHERE region IS NOT NULL AND shipped >= accepted)
SELECT month, region, count(*) AS orders, avg(days) AS avg_days, CAST(min(days) AS INTEGER) AS min_days,
       CAST(max(days) AS INTEGER) AS max_days, count(*) FILTER (WHERE days <= 7) AS within_week
FROM c GROUP BY month, region"""

REWORK_RATE_BY_MATERIAL_SQL = f"""WITH r AS (
  SELECT orderNumber, {UNICODE_LOWER_MATERIAL} AS material,
         coalesce(lower(orderType) IN ('rework', 'remake'), false) AS rework
  FROM order_events WHERE {NUMBERED} AND {NOT_SAMPLE} AND material IS NOT NULL AND material <> ''),
o AS (SELECT orderNumber, bool_or(rework) AS rework FROM r GROUP BY orderNumber),
p AS (SELECT DISTINCT orderNumber, material FROM r)
SELECT material, count(*) AS orders, CAST(sum(CASE WHEN rework THEN 1 ELSE 0 END) AS BIGINT) AS reworked,
       sum(CASE WHEN rework THEN 1 ELSE 0 END) / count(*) AS rate
FROM p JOIN o USING (orderNumber) GROUP BY material"""

REGION_BACKLOG_BY_DAY_SQL = f"""WITH r AS (
  SELECT orderNumber, regionName, {ISO_EVENT_DAY} AS day, lower(trim(orderStatus, ' ' || chr(9) || chr(10) || chr(13))) AS st
  FROM order_events WHERE {NUMBERED} AND {NOT_SAMPLE}),
o AS (
  SELECT orderNumber, min(CASE WHEN st = 'accepted' THEN day END) AS a,
         min(CASE WHEN st IN ('shipped', 'cancelled') THEN day END) AS c, min(regionName) AS region
  FROM r WHERE day IS NOT NULL GROUP BY orderNumber),
oo AS (SELECT * FROM o WHERE a IS NOT NULL AND region IN {REGION_LIST}),
g AS (SELECT CAST(eventDay AS DATE) AS day, region FROM {grid_sql('2017-01-01', '2018-01-20', [('region', REGIONS)])})
SELECT g.day, g.region,
       count(oo.orderNumber) FILTER (WHERE oo.a <= g.day AND (oo.c IS NULL OR oo.c > g.day)) AS open_orders,
       count(oo.orderNumber) FILTER (WHERE oo.a = g.day) AS accepted,
       count(oo.orderNumber) FILTER (WHERE oo.c = g.day) AS closed
FROM g LEFT JOIN oo ON oo.region = g.region GROUP BY g.day, g.region"""
