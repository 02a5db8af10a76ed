"""Linked-address sessions: parsed staged lines, completion times and the
latest session per address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabline.sources.delimited import parse_session_lines


def read_session_lines(lines: DataFrame) -> DataFrame:
    """The nine typed session columns of each staged line, keyed by file
    name and line number."""
    return parse_session_lines(lines, keep=("file_name", "line_no"))


def session_completion_days(lines: DataFrame) -> DataFrame:
    """Sessions created and completed per job type and month of creation,
    and the average days to completion. Lines with equal text count once."""
    distinct_lines = lines.select("value").distinct()
    sessions = parse_session_lines(distinct_lines).where(
        F.col("session_id").isNotNull() & F.col("session_create_date").isNotNull()
    )
    done = F.col("session_first_complete_date").isNotNull()
    return sessions.groupBy(
        "job_type", F.date_format("session_create_date", "yyyy-MM").alias("month")
    ).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(done, F.col("session_id"))).alias("completed"),
        F.avg(
            F.when(done, F.datediff("session_first_complete_date", "session_create_date"))
        ).alias("avg_days"),
    )


def latest_session_per_address(lines: DataFrame) -> DataFrame:
    """The latest session of each address (by creation day, then row
    number, then session id) with its builder, and the address's number
    of distinct sessions."""
    sessions = parse_session_lines(lines).where(
        F.col("address_id").isNotNull()
        & F.col("session_id").isNotNull()
        & F.col("session_create_date").isNotNull()
    )
    # Creation day and row number (missing ones first) as one number, whose
    # greatest is found per session before sessions are compared.
    row = F.coalesce(F.col("ech_row_num").cast("long") + (1 << 31) + 1, F.lit(0))
    order = F.unix_date("session_create_date").cast("long") * (1 << 33) + row
    per_session = sessions.groupBy("address_id", "session_id", "builder_id").agg(F.max(order).alias("order"))
    per_address = per_session.groupBy("address_id").agg(
        F.max(F.struct("order", "session_id", "builder_id")).alias("latest"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return per_address.select(
        "address_id",
        F.col("latest.session_id").alias("session_id"),
        F.col("latest.builder_id").alias("builder_id"),
        F.date_from_unix_date(F.shiftright("latest.order", 33).cast("int")).alias("session_create_date"),
        "sessions",
    )


def builder_session_volume(lines: DataFrame) -> DataFrame:
    """Distinct sessions and addresses per builder and month of creation,
    to see which builders bring the work. A missing builder is a group of
    its own."""
    sessions = parse_session_lines(lines).where(
        F.col("session_id").isNotNull() & F.col("session_create_date").isNotNull()
    )
    return sessions.groupBy(
        "builder_id", F.date_format("session_create_date", "yyyy-MM").alias("month")
    ).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("address_id").alias("addresses"),
    )
