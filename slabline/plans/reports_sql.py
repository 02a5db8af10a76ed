"""DuckDB SQL stating the dashboard reports, over a view
``order_events``. Each constant states what one report returns."""

from __future__ import annotations

from slabline.config import ORDER_TYPES, REGIONS, STATUSES
from slabline.plans.sql_common import (
    UNICODE_LOWER_MATERIAL,
    ALIASED_TYPE,
    NOT_SAMPLE,
    WORKING_CALENDAR_CTE,
    grid_sql,
    installed_sql,
    quantity_sql,
    received_sql,
)


def _dense_sql(dim_expr: str, dim: str, values, end: str = "2018-01-20", merged: bool = False) -> str:
    grid = grid_sql("2017-01-01", end, [("status", STATUSES), (dim, values)])
    if merged:
        totals = f"""totals AS (
  SELECT eventDay, status, {dim}, count(DISTINCT CASE WHEN o <> 0 THEN o END) AS orders, sum(q) AS sqFt
  FROM valid GROUP BY eventDay, status, {dim})"""
    else:
        totals = f"""totals AS (
  SELECT eventDay, status, {dim}, count(DISTINCT o) AS orders, sum(q) AS sqFt
  FROM valid WHERE o <> 0 GROUP BY eventDay, status, {dim}
  UNION ALL
  SELECT eventDay, status, {dim}, 0 AS orders, sum(q) AS sqFt
  FROM valid WHERE o = 0 GROUP BY eventDay, status, {dim})"""
    return f"""WITH valid AS (
  SELECT substr(eventDate, 1, 10) AS eventDay, coalesce(orderNumber, 0) AS o,
         orderStatus AS status, {dim_expr} AS {dim}, {quantity_sql()} AS q
  FROM order_events
  WHERE {NOT_SAMPLE} AND eventDate IS NOT NULL AND {quantity_sql()} IS NOT NULL
),
{totals}
SELECT g.eventDay, g.status, g.{dim},
       CAST(coalesce(t.orders, 0) AS BIGINT) AS orders, CAST(coalesce(t.sqFt, 0) AS BIGINT) AS sqFt
FROM {grid}
AS g LEFT JOIN totals t ON g.eventDay = t.eventDay AND g.status = t.status AND g.{dim} = t.{dim}"""


def _fix_grid(sql: str) -> str:
    # The grid is a cross join of derived tables; wrap it so it can be aliased.
    return sql.replace("FROM (SELECT strftime", "FROM (SELECT * FROM (SELECT strftime").replace(
        "\nAS g LEFT JOIN", ") AS g LEFT JOIN"
    )


DAILY_ORDERS_BY_TYPE_SQL = _fix_grid(_dense_sql(ALIASED_TYPE, "type", ORDER_TYPES))
DAILY_ORDERS_BY_TYPE_MERGED_SQL = _fix_grid(_dense_sql(ALIASED_TYPE, "type", ORDER_TYPES, merged=True))
DAILY_ORDERS_BY_REGION_SQL = _fix_grid(_dense_sql("regionName", "region", REGIONS))
DAILY_ORDERS_BY_REGION_MERGED_SQL = _fix_grid(_dense_sql("regionName", "region", REGIONS, merged=True))

DAILY_ORDERS_BY_STATUS_SQL = f"""WITH valid AS (
  SELECT substr(eventDate, 1, 10) AS eventDay, coalesce(orderNumber, 0) AS o,
         orderStatus AS status, {quantity_sql()} AS q
  FROM order_events
  WHERE {NOT_SAMPLE} AND eventDate IS NOT NULL AND {quantity_sql()} IS NOT NULL
),
totals AS (
  SELECT eventDay, status, count(DISTINCT CASE WHEN o <> 0 THEN o END) AS orders, sum(q) AS sqFt,
         sum(CASE WHEN o = 0 THEN q ELSE 0 END) AS unnumbered_sqFt
  FROM valid GROUP BY eventDay, status
),
grid AS (SELECT * FROM {grid_sql("2017-01-01", "2018-01-20", [("status", STATUSES)])})
SELECT g.eventDay, g.status, CAST(coalesce(t.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(t.sqFt, 0) AS BIGINT) AS sqFt, CAST(coalesce(t.unnumbered_sqFt, 0) AS BIGINT) AS unnumbered_sqFt
FROM grid g LEFT JOIN totals t ON g.eventDay = t.eventDay AND g.status = t.status"""

DAILY_ORDERS_BY_TYPE_AND_REGION_SQL = f"""WITH valid AS (
  SELECT substr(eventDate, 1, 10) AS eventDay, coalesce(orderNumber, 0) AS o,
         orderStatus AS status, {ALIASED_TYPE} AS type, regionName AS region, {quantity_sql()} AS q
  FROM order_events
  WHERE {NOT_SAMPLE} AND eventDate IS NOT NULL AND {quantity_sql()} IS NOT NULL
),
totals AS (
  SELECT eventDay, status, type, region, count(DISTINCT CASE WHEN o <> 0 THEN o END) AS orders, sum(q) AS sqFt
  FROM valid GROUP BY ALL
),
grid AS (SELECT * FROM {grid_sql("2017-01-01", "2018-01-20", [("status", STATUSES), ("type", ORDER_TYPES), ("region", REGIONS)])})
SELECT g.eventDay, g.status, g.type, g.region, CAST(coalesce(t.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(t.sqFt, 0) AS BIGINT) AS sqFt
FROM grid g LEFT JOIN totals t
  ON g.eventDay = t.eventDay AND g.status = t.status AND g.type = t.type AND g.region = t.region"""


def _lead_sql(exclude_end: bool) -> str:
    return f"""{_lead_lines_sql(exclude_end)}
SELECT eventDay, status, leadTime, CAST(count(DISTINCT o) AS BIGINT) AS orders, CAST(sum(q) AS BIGINT) AS sqFt
FROM leads GROUP BY eventDay, status, leadTime"""


def _lead_lines_sql(exclude_end: bool) -> str:
    """WITH clause ending in ``leads``: the lead-time report's lines with
    their ``leadTime``."""
    if exclude_end:
        lead = """CASE WHEN inst < recv THEN 1 - (cr1.w - ci1.w) ELSE ci.w - cr.w + 1 END"""
        joins = """JOIN cal ci ON ci.d = l.inst JOIN cal cr ON cr.d = l.recv
  JOIN cal ci1 ON ci1.d = l.inst + 1 JOIN cal cr1 ON cr1.d = l.recv + 1"""
    else:
        lead = "ci.w - cr.w + 1"
        joins = "JOIN cal ci ON ci.d = l.inst JOIN cal cr ON cr.d = l.recv"
    return f"""WITH {WORKING_CALENDAR_CTE},
lines AS (
  SELECT substr(eventDate, 1, 10) AS eventDay, orderNumber AS o, orderStatus AS status,
         {quantity_sql(empty_as_zero=False)} AS q, {installed_sql()} AS inst, {received_sql()} AS recv
  FROM order_events
  WHERE {NOT_SAMPLE} AND installationDate IS DISTINCT FROM '1900-01-01'
    AND eventDate IS NOT NULL AND {quantity_sql(empty_as_zero=False)} IS NOT NULL
    AND {installed_sql()} IS NOT NULL AND {received_sql()} IS NOT NULL
    AND orderNumber IS NOT NULL AND orderStatus IS NOT NULL
),
leads AS (SELECT l.*, CAST({lead} AS BIGINT) AS leadTime FROM lines l {joins})"""


DAILY_ORDERS_BY_LEAD_TIME_SQL = _lead_sql(False)
DAILY_ORDERS_BY_LEAD_TIME_EXCLUDE_END_SQL = _lead_sql(True)

MATERIAL_LINES_SQL = f"""SELECT substr(eventDate, 1, 10) AS eventDay, orderNumber, orderStatus, {UNICODE_LOWER_MATERIAL} AS material,
         {quantity_sql(empty_as_zero=False)} AS q
  FROM order_events
  WHERE {NOT_SAMPLE} AND material IS DISTINCT FROM ''
    AND eventDate IS NOT NULL AND material IS NOT NULL AND {quantity_sql(empty_as_zero=False)} IS NOT NULL
    AND orderNumber IS NOT NULL AND orderStatus IS NOT NULL"""

DAILY_ORDERS_BY_MATERIAL_SQL = f"""WITH lines AS ({MATERIAL_LINES_SQL})
SELECT eventDay, orderStatus AS status, material, CAST(count(DISTINCT orderNumber) AS BIGINT) AS orders,
       CAST(sum(q) AS BIGINT) AS sqFt
FROM lines GROUP BY eventDay, orderStatus, material"""

ORDER_TOTALS_BY_MATERIAL_SQL = f"""WITH lines AS ({MATERIAL_LINES_SQL})
SELECT eventDay, orderNumber, orderStatus, material, CAST(sum(q) AS BIGINT) AS Sqrft
FROM lines GROUP BY eventDay, orderNumber, orderStatus, material"""

COMPLETE_DAILY_BY_TYPE_SQL = f"""WITH valid AS (
  SELECT substr(eventDate, 1, 10) AS eventDay, coalesce(orderNumber, 0) AS o,
         orderStatus AS status, orderType AS type, {quantity_sql()} AS q
  FROM order_events
  WHERE {NOT_SAMPLE} AND material IS DISTINCT FROM '' AND installationDate IS DISTINCT FROM '1900-01-01'
    AND eventDate IS NOT NULL AND {quantity_sql()} IS NOT NULL
    AND orderStatus IS NOT NULL AND orderType IS NOT NULL
)
SELECT eventDay, status, type, CAST(count(DISTINCT o) AS BIGINT) AS orders, CAST(sum(q) AS BIGINT) AS sqFt
FROM valid WHERE o <> 0 GROUP BY eventDay, status, type
UNION ALL
SELECT eventDay, status, type, CAST(0 AS BIGINT) AS orders, CAST(sum(q) AS BIGINT) AS sqFt
FROM valid WHERE o = 0 GROUP BY eventDay, status, type"""


def _order_totals_sql(dim: str) -> str:
    return f"""SELECT substr(eventDate, 1, 10) AS eventDay, orderNumber, orderStatus, {dim},
       CAST(sum({quantity_sql(empty_as_zero=False)}) AS BIGINT) AS Sqrft
FROM order_events
WHERE eventDate IS NOT NULL AND {quantity_sql(empty_as_zero=False)} IS NOT NULL
  AND orderNumber IS NOT NULL AND orderStatus IS NOT NULL AND {dim} IS NOT NULL
GROUP BY ALL"""


ORDER_TOTALS_BY_TYPE_SQL = _order_totals_sql("orderType")
ORDER_TOTALS_BY_REGION_SQL = _order_totals_sql("regionName")

LINE_LEAD_TIMES_SQL = f"""SELECT substr(eventDate, 1, 10) AS eventDay, orderNumber,
       {quantity_sql(empty_as_zero=False)} AS Sqrft, installationDate, receivedDate,
       CAST(datediff('day', {received_sql()}, {installed_sql()}) AS INTEGER) AS leadTime, orderStatus
FROM order_events
WHERE eventDate IS NOT NULL AND {quantity_sql(empty_as_zero=False)} IS NOT NULL
  AND {installed_sql()} IS NOT NULL AND {received_sql()} IS NOT NULL"""

__all__ = [n for n in dir() if n.endswith("_SQL")]


def _as_combined(report: str, sql: str, dim: str) -> str:
    return (
        f"SELECT '{report}' AS report, eventDay, status, CAST({dim} AS VARCHAR) AS dimension, orders, sqFt "
        f"FROM ({sql}) AS {report}_report"
    )


COMBINED_DAILY_REPORTS_SQL = "\nUNION ALL\n".join(
    [
        _as_combined("type", _fix_grid(_dense_sql("orderType", "type", ORDER_TYPES, end="2017-12-31")), "type"),
        _as_combined("region", _fix_grid(_dense_sql("regionName", "region", REGIONS, end="2017-12-31")), "region"),
        _as_combined("lead", DAILY_ORDERS_BY_LEAD_TIME_SQL, "leadTime"),
        _as_combined("material", DAILY_ORDERS_BY_MATERIAL_SQL, "material"),
    ]
)
DEDUPLICATED_DAILY_BY_TYPE_SQL = DAILY_ORDERS_BY_TYPE_SQL.replace(
    "FROM order_events\n", "FROM (SELECT DISTINCT * FROM order_events) AS distinct_events\n", 1
)
__all__ = [n for n in dir() if n.endswith("_SQL")]


LINE_BUSINESS_LEAD_TIMES_SQL = f"""WITH {WORKING_CALENDAR_CTE},
l AS (SELECT eventDate, orderNumber, {received_sql()} AS received_day, {installed_sql()} AS installed_day FROM order_events),
v AS (SELECT * FROM l WHERE received_day IS NOT NULL AND installed_day IS NOT NULL)
SELECT v.eventDate, v.orderNumber, v.received_day, v.installed_day,
       CAST(ci.w - cr.w + 1 AS BIGINT) AS lead_antisymmetric,
       CAST(CASE WHEN v.installed_day < v.received_day THEN 1 - (cr1.w - ci1.w) ELSE ci.w - cr.w + 1 END AS BIGINT) AS lead_exclude_end,
       CAST(v.installed_day - v.received_day AS INTEGER) AS calendar_days
FROM v JOIN cal ci ON ci.d = v.installed_day JOIN cal cr ON cr.d = v.received_day
  JOIN cal ci1 ON ci1.d = v.installed_day + 1 JOIN cal cr1 ON cr1.d = v.received_day + 1"""

LEAD_TIME_HISTOGRAM_DENSE_SQL = f"""{_lead_lines_sql(False)},
b AS (SELECT eventDay, status, CASE WHEN leadTime < 1 THEN '<=0' WHEN leadTime > 10 THEN '>10' ELSE CAST(leadTime AS VARCHAR) END AS bucket, o, q FROM leads),
t AS (SELECT eventDay, status, bucket, count(DISTINCT o) AS orders, sum(q) AS sqFt FROM b GROUP BY ALL),
g AS (SELECT * FROM {grid_sql('2017-01-01', '2018-01-20', [('status', STATUSES), ('bucket', ('<=0', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '>10'))])})
SELECT g.eventDay, g.status, g.bucket, CAST(coalesce(t.orders, 0) AS BIGINT) AS orders, CAST(coalesce(t.sqFt, 0) AS BIGINT) AS sqFt
FROM g LEFT JOIN t ON g.eventDay = t.eventDay AND g.status = t.status AND g.bucket = t.bucket"""
__all__ = [n for n in dir() if n.endswith("_SQL")]
