"""Order-event analytics for a stone-countertop fabricator, built on Spark.

The package reads the fabricator's order-event table (every line item of an
order, logged again each time the order reaches a status), cleans it with
native Spark expressions and reports daily order counts and square feet by
status, split by order type, region, business-day lead time or material.

Layout:

* ``functions``  column expressions: text folding, quantity and date parsing,
  business-day arithmetic.
* ``operators``  DataFrame building blocks: report lines, order counting,
  calendar grids, series windows.
* ``sources``    readers and writers: delimited staging files, catalog
  tables, JSON feeds, partitioned exports.
* ``plans``      the reports and audits themselves, as functions of
  DataFrames.
* ``streaming``  Structured Streaming jobs over staged event files.
* ``jobs``       one entry point per report, taking a session and the folder
  that holds the tables.
"""

from slabline.config import ReportConfig, COMBINED_RUN, DEFAULT

__all__ = ["ReportConfig", "DEFAULT", "COMBINED_RUN"]
