"""Entry points: one function per report or job, taking a session and the
folder that holds the tables (``<folder>/<table>.parquet``).

Jobs that publish results (feeds, quarantine tables, exports) also take an
output folder; by default they write under the session's shared folder
(``spark.checkpoint.dir``).
"""
