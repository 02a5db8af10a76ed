"""DuckDB SQL stating the planning, cohort and restatement views, over
views ``order_events``, ``event_files``, ``session_lines`` and
``holidays``."""

from __future__ import annotations

from slabline.plans.sql_common import (
    ISO_EVENT_DAY,
    NOT_SAMPLE,
    REGION_VALID,
    event_time_sql,
    installed_sql,
    quantity_sql,
)
from slabline.plans.staging_sql import PARSED_EVENT_LINES_SQL, READ_SESSION_LINES_SQL

_STRICT_QUANTITY = quantity_sql(empty_as_zero=False)
_STATUS = r"lower(regexp_replace(orderStatus, '^\s+|\s+$', '', 'g'))"
_KEPT = f"orderNumber <> 0 AND {NOT_SAMPLE} AND {ISO_EVENT_DAY} IS NOT NULL"

_DOCUMENT_CTES = f"""e AS (SELECT *, {event_time_sql()} AS t, {_STRICT_QUANTITY} AS q FROM order_events WHERE orderNumber <> 0),
d AS (SELECT * FROM e WHERE t IS NOT NULL),
i AS (SELECT orderNumber, materialcode, materialDesc, thickness,
        (list(q ORDER BY t DESC, q DESC) FILTER (WHERE q IS NOT NULL))[1] AS sqft
      FROM d GROUP BY ALL)"""

ORDER_DOCUMENTS_SQL = f"""WITH {_DOCUMENT_CTES},
s AS (SELECT orderNumber, orderStatus AS status, min(t) AS t FROM d WHERE orderStatus IS NOT NULL GROUP BY ALL),
sl AS (SELECT orderNumber, list({{'status': status, 'day': CAST(t AS DATE)}} ORDER BY t, status) AS timeline FROM s GROUP BY ALL),
il AS (SELECT orderNumber, CAST(coalesce(sum(sqft), 0) AS BIGINT) AS total_sqft,
         list({{'materialcode': materialcode, 'materialDesc': materialDesc, 'thickness': thickness, 'sqft': sqft}}
              ORDER BY materialcode NULLS FIRST, materialDesc NULLS FIRST, thickness NULLS FIRST) AS items
       FROM i GROUP BY ALL),
c AS (SELECT orderNumber, list(DISTINCT customerCode) FILTER (WHERE customerCode IS NOT NULL) AS customers,
         list(DISTINCT regionName) FILTER (WHERE regionName IS NOT NULL) AS regions FROM d GROUP BY ALL)
SELECT orderNumber, coalesce(list_sort(customers), []) AS customers, coalesce(list_sort(regions), []) AS regions,
       coalesce(timeline, []) AS timeline, items, total_sqft
FROM c JOIN il USING (orderNumber) LEFT JOIN sl USING (orderNumber)"""

SLAB_REQUIREMENTS_BY_WEEK_SQL = f"""WITH {_DOCUMENT_CTES},
o AS (SELECT orderNumber, CAST(date_trunc('week', max(plannedCompletionDate)) AS DATE) AS planned_week
      FROM order_events WHERE {_KEPT} GROUP BY orderNumber
      HAVING bool_or({_STATUS} = 'accepted')
         AND NOT coalesce(bool_or({_STATUS} IN ('fabricated', 'shipped', 'cancelled')), false))
SELECT planned_week, materialcode, thickness, count(DISTINCT orderNumber) AS orders,
       CAST(coalesce(sum(sqft), 0) AS BIGINT) AS sqft
FROM o JOIN i USING (orderNumber) GROUP BY planned_week, materialcode, thickness"""

# Tries the 400 days after each installation one by one.
INSTALLATION_CONFLICTS_SQL = f"""WITH o AS (
  SELECT orderNumber, min(customerCode) AS customerCode,
         max({installed_sql()}) FILTER (WHERE installationDate <> '1900-01-01') AS day
  FROM order_events WHERE {_KEPT} GROUP BY orderNumber
  HAVING bool_or({_STATUS} = 'accepted') AND NOT coalesce(bool_or({_STATUS} IN ('shipped', 'cancelled')), false)),
n AS (SELECT o.*, CAST(o.day + CAST(g.k AS INTEGER) AS DATE) AS d, g.k FROM o, range(0, 400) AS g(k) WHERE o.day IS NOT NULL),
h AS (SELECT DISTINCT calendar, day FROM holidays),
c AS (SELECT n.*, isodow(n.d) > 5 AS weekend, co.day IS NOT NULL AS company, b.day IS NOT NULL AS builder
      FROM n LEFT JOIN h co ON co.calendar = 'COMPANY' AND co.day = n.d
             LEFT JOIN h b ON b.calendar = n.customerCode AND b.day = n.d)
SELECT orderNumber, any_value(customerCode) AS customerCode, any_value(day) AS installation_day,
       max(CASE WHEN k = 0 THEN CASE WHEN weekend THEN 'weekend' WHEN company THEN 'company' ELSE 'builder' END END) AS reason,
       min(d) FILTER (WHERE k > 0 AND NOT (weekend OR company OR builder)) AS next_open_day
FROM c GROUP BY orderNumber HAVING bool_or(k = 0 AND (weekend OR company OR builder))"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""WITH f AS (
  SELECT customerCode, orderNumber, date_trunc('month', min({ISO_EVENT_DAY})) AS m FROM order_events
  WHERE {_KEPT} AND orderStatus = 'Accepted' AND customerCode IS NOT NULL GROUP BY ALL),
c AS (SELECT customerCode, min(m) AS cohort FROM f GROUP BY ALL),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY ALL),
g AS (SELECT cohort, cohort_size, k FROM s, range(0, 1200) AS r(k)
      WHERE datediff('month', cohort, (SELECT max(m) FROM f)) >= k),
x AS (SELECT cohort, datediff('month', cohort, m) AS k, count(DISTINCT customerCode) AS customers, count(*) AS orders
      FROM f JOIN c USING (customerCode) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(k AS INTEGER) AS months_after, cohort_size,
       coalesce(customers, 0) AS customers, coalesce(orders, 0) AS orders, coalesce(customers, 0) / cohort_size AS retention
FROM g LEFT JOIN x USING (cohort, k)"""

BUILDER_SESSION_VOLUME_SQL = f"""SELECT builder_id, strftime(session_create_date, '%Y-%m') AS month,
  count(DISTINCT session_id) AS sessions, count(DISTINCT address_id) AS addresses
FROM ({READ_SESSION_LINES_SQL}) WHERE session_id IS NOT NULL AND session_create_date IS NOT NULL GROUP BY ALL"""

# Compares every published total with the final one through a self-join.
PUBLISHED_TOTAL_RESTATEMENTS_SQL = f"""WITH p AS ({PARSED_EVENT_LINES_SQL}),
l AS (SELECT {ISO_EVENT_DAY} AS event_day, CAST(timezone('UTC', arrived_at) AS DATE) AS a, {quantity_sql()} AS q
      FROM p JOIN (SELECT file_name, line_no, arrived_at FROM event_files) USING (file_name, line_no) WHERE {REGION_VALID}),
s AS (SELECT event_day, a, sum(q) AS q FROM l WHERE event_day IS NOT NULL GROUP BY ALL),
t AS (SELECT x.event_day, x.a, sum(y.q) AS t FROM s x JOIN s y ON x.event_day = y.event_day AND y.a <= x.a GROUP BY ALL),
f AS (SELECT event_day, sum(q) AS final FROM s GROUP BY ALL),
w AS (SELECT event_day, a, t, final, 100 * abs(final - t) <= abs(final) AS near FROM t JOIN f USING (event_day))
SELECT event_day, min(a) AS first_published, CAST(arg_min(t, a) AS BIGINT) AS first_sqft,
       CAST(any_value(final) AS BIGINT) AS final_sqft,
       min(a) FILTER (WHERE NOT EXISTS (SELECT 1 FROM w z WHERE z.event_day = w.event_day AND z.a >= w.a AND NOT z.near)) AS settled_day
FROM w GROUP BY event_day"""
