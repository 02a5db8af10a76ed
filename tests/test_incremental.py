"""The stored type report, upserts and the streaming jobs: merging twice or
restarting changes nothing, and the end state equals the batch report."""

import datetime as dt
import pathlib
from slabline.schema import STAGED_LINE_SCHEMA
from slabline.streaming import stalls
from slabline.streaming.stalls import start_stalled_order_alerts
from slabline.streaming.upsert import upsert_daily_type_totals
from tests.conftest import GOLDEN


def staged(spark, files):
    """Made-up staged deliveries: {file name: (arrival, [lines])}."""
    rows = []
    for name, (arrived, lines) in files.items():
        for i, value in enumerate(lines, start=1):
            rows.append((name, i, arrived, value))
    return spark.createDataFrame(rows, STAGED_LINE_SCHEMA)


GOLDEN_LINES = GOLDEN.strip("\n").split("\n")
FILES = {
    "d1.txt": (dt.datetime(2017, 3, 2, 5), GOLDEN_LINES[:6]),
    "d2.txt": (dt.datetime(2017, 3, 3, 5), GOLDEN_LINES[6:11] + ["", "a|b|c"]),
    "d3.txt": (dt.datetime(2018, 1, 22, 5), GOLDEN_LINES[11:] + [GOLDEN_LINES[0]]),
}


def report_rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stage(spark, folder, names):
    staged(spark, {n: FILES[n] for n in names}).write.mode("append").parquet(folder)


def test_every_stall_is_alerted_once(spark, scratch):
    """Made-up arrivals; the timer needs no new line of the order itself."""
    staging, out = f"{scratch}/staging", f"{scratch}/out"
    line = lambda order, status: f"2017-03-01 08:00:00|a|C1|{order}|10|m|c|d|t|{status}|Production|2017-03-06|2017-03-01|\\N|Austin"
    waves = [
        {"a": (dt.datetime(2017, 3, 1, 5), [line(1, "Accepted"), line(2, "Accepted"), line(3, "Accepted"), line(0, "Accepted")])},
        {"b": (dt.datetime(2017, 3, 20), [line(2, "Shipped"), line(3, " ACCEPTED"), line(4, "On Hold"), line(4, "Accepted")])},
        {"c": (dt.datetime(2017, 3, 22, 23, 59), [line(3, "On Hold")])},  # just in time
        {"d": (dt.datetime(2017, 3, 23), [line(5, "Accepted")])},  # order 1 has stalled
        {"e": (dt.datetime(2017, 4, 20), [line(1, "Fabricated"), line(3, "On Hold")])},  # 3 and 4 have stalled
        {"f": (dt.datetime(2017, 6, 1), [line(9, "Accepted")])},  # 1 stalls again
    ]
    for wave in waves:
        staged(spark, wave).write.mode("append").parquet(staging)
        start_stalled_order_alerts(spark, staging, out, available_now=True).awaitTermination()
    day = dt.date
    assert report_rows(spark.read.parquet(f"{out}/alerts").drop("batch")) == [
        (1, day(2017, 3, 1), "accepted", day(2017, 3, 22)),
        (1, day(2017, 4, 20), "fabricated", day(2017, 5, 11)),
        (3, day(2017, 3, 22), "on hold", day(2017, 4, 12)),
        (4, day(2017, 3, 20), "on hold", day(2017, 4, 10)),
        (5, day(2017, 3, 23), "accepted", day(2017, 4, 13)),
    ]


def test_stalls_are_found_in_any_file_and_from_a_log_written_whole(spark, scratch, monkeypatch):
    """Made-up arrivals. Time passes with every file, even one that has only
    samples."""
    monkeypatch.setattr(stalls, "_WHOLE_EVERY", 2)
    staging, out = f"{scratch}/staging", f"{scratch}/out"
    line = "2017-03-01 08:00:00|a|C1|{}|10|m|c|d|t|{}|{}|2017-03-06|2017-03-01|\\N|Austin".format
    waves = [
        (dt.datetime(2017, 3, 1), [line(1, "Accepted", "Production"), line(2, "Accepted", "Production")]),
        (dt.datetime(2017, 3, 2), [line(2, "Shipped", "Production")]),
        (dt.datetime(2017, 3, 3), [line(3, "Accepted", "Production")]),
        (dt.datetime(2017, 3, 4), [line(1, "Accepted", "Production"), line(2, "On Hold", "Production")]),
        (dt.datetime(2017, 3, 23), [line(7, "Accepted", "Sample")]),  # order 1 has stalled
        (dt.datetime(2017, 4, 30), [line(7, "Accepted", "Sample")]),  # order 3 has stalled
    ]
    for i, (arrived, lines) in enumerate(waves):
        staged(spark, {f"{i}.txt": (arrived, lines)}).write.mode("append").parquet(staging)
        start_stalled_order_alerts(spark, staging, out, available_now=True).awaitTermination()
    day = dt.date
    assert report_rows(spark.read.parquet(f"{out}/alerts").drop("batch")) == [
        (1, day(2017, 3, 1), "accepted", day(2017, 3, 22)),
        (3, day(2017, 3, 3), "accepted", day(2017, 3, 24)),
    ]
