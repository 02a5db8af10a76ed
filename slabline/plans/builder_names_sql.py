"""DuckDB SQL of the builder name matches, by comparing all names."""

from __future__ import annotations

from slabline.plans.sql_common import unicode_lower_sql

BUILDER_NAME_MATCHES_SQL = f"""WITH r AS (SELECT DISTINCT customerName AS name, customerCode AS code FROM order_events WHERE customerName IS NOT NULL),
n AS (SELECT DISTINCT name, ' ' || trim(regexp_replace({unicode_lower_sql("name")}, '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) || ' ' AS t FROM r),
p AS (SELECT DISTINCT name, substr(t, i, 3) AS piece FROM (SELECT name, t, unnest(range(1, length(t) - 1)) AS i FROM n WHERE trim(t) <> '')),
k AS (SELECT name, count(*) AS k FROM p GROUP BY name),
s AS (SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared
  FROM p AS a JOIN p AS b ON a.piece = b.piece AND a.name < b.name GROUP BY ALL),
m AS (SELECT name_a, name_b, shared, x.k + y.k - shared AS either
  FROM s JOIN k AS x ON x.name = name_a JOIN k AS y ON y.name = name_b WHERE 5 * shared >= 4 * (x.k + y.k - shared))
SELECT name_a, name_b, shared / either AS similarity, count(DISTINCT code) AS customers
FROM m JOIN r ON r.name = name_a OR r.name = name_b GROUP BY ALL"""
