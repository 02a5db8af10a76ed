"""Column functions: quantity and day parsing, business days, integers."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from slabline.config import HOLIDAYS_2017
from slabline.functions import (
    business_lead_time,
    event_time,
    hive_int,
    material_key,
    parse_day,
    quantity_outcome,
    received_day,
    whole_quantity,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


QUANTITIES = [
    ("12.9", 12, "ok"),
    ("-3.9", -3, "ok"),
    (" 7.5 ", 7, "ok"),
    ("1e2", 100, "ok"),
    ("1.2e2", 120, "ok"),
    ("12.5 ", 12, "ok"),
    ("1½", 1, "ok"),
    ("12½", 12, "ok"),
    ("0.99999999999999999", 1, "ok"),
    (".5", 0, "ok"),
    ("+4.", 4, "ok"),
    ("", 0, "empty"),
    (None, None, "invalid"),
    (" ", None, "invalid"),
    ("abc", None, "invalid"),
    ("1,200", None, "invalid"),
    ("1,200.5", None, "invalid"),
    ("N/A", None, "invalid"),
    ("NaN", None, "invalid"),
    ("inf", None, "invalid"),
    ("12d", None, "invalid"),
    ("5f", None, "invalid"),
    ("0x1p3", None, "invalid"),
    ("1e400", None, "invalid"),
    (" ", None, "invalid"),
]


def test_whole_quantity(spark):
    df = one_col(spark, [q for q, _, _ in QUANTITIES])
    rows = df.select(
        "c",
        whole_quantity("c", True).alias("zero"),
        whole_quantity("c", False).alias("strict"),
        quantity_outcome("c").alias("outcome"),
    ).collect()
    got = {r["c"]: (r["zero"], r["strict"], r["outcome"]) for r in rows}
    for raw, value, outcome in QUANTITIES:
        strict = None if raw == "" else value
        assert got[raw] == (value, strict, outcome), raw


def test_parse_day(spark):
    cases = {
        "2017-1-5": dt.date(2017, 1, 5),
        "2017-01-05": dt.date(2017, 1, 5),
        "1900-01-01": dt.date(1900, 1, 1),
        "2017-02-30": None,
        "2017": None,
        "2017-01-05 ": None,
        " 2017-01-05": None,
        "20171-01-05": None,
        "2017-01-05x": None,
        "": None,
        None: None,
    }
    rows = one_col(spark, list(cases)).select("c", parse_day("c").alias("d")).collect()
    assert {r["c"]: r["d"] for r in rows} == cases


def test_received_day_reads_prefix_without_marks(spark):
    # Made-up received values: an invisible mark before the day, a time after it.
    rows = one_col(spark, ["​2017-03-01 07:00", "2017-03-01 07:00:00", "2017-3-1"]).select(
        received_day("c").alias("d")
    ).collect()
    assert [r["d"] for r in rows] == [None, dt.date(2017, 3, 1), dt.date(2017, 3, 1)]


def test_event_time_is_utc_and_strict(spark):
    rows = one_col(
        spark, ["2017-03-01 08:00:00", "2017-03-01T08:00:00", "2017-02-30 08:00:00", "2017-03-01 24:00:00", None]
    ).select(F.unix_seconds(event_time("c")).alias("s")).collect()
    expected = int(dt.datetime(2017, 3, 1, 8, tzinfo=dt.timezone.utc).timestamp())
    assert [r["s"] for r in rows] == [expected, None, None, None, None]


LEAD_CASES = [
    ("2017-03-01", "2017-03-01", 1, 1),
    ("2017-03-03", "2017-03-06", 2, 2),
    ("2017-03-03", "2017-03-04", 2, 2),
    ("2017-03-04", "2017-03-05", 1, 1),
    ("2017-11-22", "2017-11-27", 2, 2),
    ("2017-12-29", "2018-01-02", 3, 3),
    ("2017-03-08", "2017-03-06", -1, -1),
    ("2017-03-06", "2017-03-04", 1, 0),
]


def test_business_lead_time_cases(spark):
    df = spark.createDataFrame(
        [(dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b, _, _ in LEAD_CASES], "r date, i date"
    )
    rows = df.select(
        business_lead_time("r", "i", HOLIDAYS_2017, "antisymmetric").alias("a"),
        business_lead_time("r", "i", HOLIDAYS_2017, "exclude_end").alias("e"),
    ).collect()
    assert [(r["a"], r["e"]) for r in rows] == [(a, e) for _, _, a, e in LEAD_CASES]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.dates(dt.date(2015, 1, 1), dt.date(2019, 12, 31)),
            st.dates(dt.date(2015, 1, 1), dt.date(2019, 12, 31)),
        ),
        min_size=1,
        max_size=200,
    )
)
def test_business_lead_time_matches_numpy(spark, pairs):
    """Brute force: NumPy's business-day count over the same holidays."""
    df = spark.createDataFrame(pairs, "r date, i date")
    got = [
        (r["a"], r["e"])
        for r in df.select(
            business_lead_time("r", "i", HOLIDAYS_2017, "antisymmetric").alias("a"),
            business_lead_time("r", "i", HOLIDAYS_2017, "exclude_end").alias("e"),
        ).collect()
    ]
    holidays = np.array(HOLIDAYS_2017, dtype="datetime64[D]")
    for (r, i), (a, e) in zip(pairs, got):
        r64, i64 = np.datetime64(r), np.datetime64(i)
        if i >= r:
            expected = int(np.busday_count(r64, i64, holidays=holidays)) + 1
            assert a == e == expected
        else:
            assert a == 1 - int(np.busday_count(i64, r64, holidays=holidays))
            shifted = np.busday_count(i64 + 1, r64 + 1, holidays=holidays)
            assert e == 1 - int(shifted)


def test_hive_int(spark):
    cases = {"123": 123, "-7": -7, "12.7": 12, "+3.0": 3, " 9 ": None, "A-17": None, "": None,
             "12.": 12, "12\r": None, "12\n": None, "99999999999": None, None: None}
    rows = one_col(spark, list(cases)).select("c", hive_int("c").alias("v")).collect()
    assert {r["c"]: r["v"] for r in rows} == cases


def test_material_key(spark):
    rows = one_col(spark, ["  Quartz ", "QUARTZ", "quartz  white", "Quartz\tWhite", ""]).select(
        material_key("c").alias("k")
    ).collect()
    assert [r["k"] for r in rows] == ["quartz", "quartz", "quartz white", "quartz white", ""]
