"""Schemas of the order-event table and the linked-address session table."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the pipe-delimited order-event table, in file order.
EVENT_FIELDS = (
    ("eventDate", T.StringType()),
    ("customerName", T.StringType()),
    ("customerCode", T.StringType()),
    ("orderNumber", T.IntegerType()),
    ("itemQuantity", T.StringType()),
    ("material", T.StringType()),
    ("materialcode", T.StringType()),
    ("materialDesc", T.StringType()),
    ("thickness", T.StringType()),
    ("orderStatus", T.StringType()),
    ("orderType", T.StringType()),
    ("installationDate", T.StringType()),
    ("receivedDate", T.StringType()),
    ("plannedCompletionDate", T.DateType()),
    ("regionName", T.StringType()),
)
EVENT_COLUMNS = tuple(name for name, _ in EVENT_FIELDS)
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Columns of the \x01-delimited linked-address session files, in file order.
# builder_id and job_type are declared varchar(15) and varchar(25).
SESSION_FIELDS = (
    ("session_id", T.StringType()),
    ("session_create_date", T.DateType()),
    ("session_first_complete_date", T.DateType()),
    ("builder_id", T.StringType()),
    ("address_id", T.IntegerType()),
    ("job_type", T.StringType()),
    ("ech_row_num", T.IntegerType()),
    ("veo_row_num", T.IntegerType()),
    ("period", T.IntegerType()),
)
SESSION_COLUMNS = tuple(name for name, _ in SESSION_FIELDS)
SESSION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SESSION_FIELDS])
# Declared varchar lengths; longer text is cut, as the table type demands.
SESSION_VARCHAR_LENGTHS = {"builder_id": 15, "job_type": 25}

# Staged text files as line tables: one row per line of a delivered file.
STAGED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), False),
    ]
)

# Field separators of the two staged formats.
EVENT_SEPARATOR = "|"
SESSION_SEPARATOR = "\x01"
# Hive text marker for NULL.
NULL_MARKER = "\\N"
