"""Learned views on made-up orders with a planted effect: held-out error
must beat the plain baseline, and segments and forecasts must follow the
planted structure."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from slabline.plans import models
from tests.conftest import events_from_rows

REGIONS = ["Austin", "Dallas", "Houston", "San Antonio"]


def made_up_orders(n_orders=1200, seed=11):
    """Made-up orders: lead time set by region, cancellation by order type,
    two kinds of customers buying different materials."""
    rng = random.Random(seed)
    rows = []
    for o in range(1, n_orders + 1):
        region = rng.choice(REGIONS)
        otype = rng.choice(["Production", "Rework"])
        customer = f"C{rng.randrange(60):04d}"
        material = "Granite" if int(customer[1:]) % 2 else "Marble"
        received = dt.date(2017, 1, 2) + dt.timedelta(days=rng.randrange(300))
        lead_days = {"Austin": 3, "Dallas": 8, "Houston": 14, "San Antonio": 20}[region] + rng.randrange(2)
        installed = received + dt.timedelta(days=lead_days)
        day = received.isoformat()
        base = [f"{day} 08:00:00", "Made Up Co", customer, o, "25", material, "M", "d", "3cm"]
        tail = [installed.isoformat(), f"{day} 07:00:00", installed, region]
        rows.append(tuple(base + ["Accepted", otype] + tail))
        cancel_p = 0.6 if otype == "Rework" else 0.05
        if rng.random() < cancel_p:
            rows.append(tuple(base + ["Cancelled", otype] + tail))
    return rows


@pytest.fixture(scope="module")
def orders(spark):
    return events_from_rows(spark, made_up_orders()).cache()


def test_lead_time_model_beats_mean(orders):
    rows = {r["split"]: r for r in models.lead_time_model(orders).collect()}
    test = rows["test"]
    assert test["rows"] > 100
    assert test["mae"] < 0.5 * test["baseline_mae"]


def test_cancellation_model_beats_chance(orders):
    predictions = models.cancellation_model(orders).cache()
    assert predictions.count() == 1200
    assert models.area_under_roc(predictions.where("split = 'test'")) > 0.75


def test_segments_follow_material_mix(orders):
    seg = models.customer_mix_clusters(orders, k=2).collect()
    by_material = {}
    for r in seg:
        kind = int(r["customerCode"][1:]) % 2
        by_material.setdefault(kind, set()).add(r["segment"])
    assert all(len(v) == 1 for v in by_material.values())
    assert by_material[0] != by_material[1]


def test_forecast_extends_each_region(spark, orders):
    out = models.daily_volume_forecast(orders, horizon=14)
    rows = out.collect()
    assert len(rows) == 14 * 4
    days = sorted({r["eventDay"] for r in rows})
    last = dt.date.fromisoformat(orders.agg(F.max("eventDate")).first()[0][:10])
    assert days == [(last + dt.timedelta(days=i)).isoformat() for i in range(1, 15)]
    assert all(r["forecast_sqft"] >= 0 for r in rows)


def test_forecast_recovers_weekly_pattern(spark):
    # Made-up series: 70 sq ft on weekdays, nothing at weekends, in Austin.
    rows = []
    day = dt.date(2017, 1, 2)
    for i in range(200):
        d = day + dt.timedelta(days=i)
        if d.weekday() < 5:
            rows.append((f"{d} 09:00:00", "Made Up Co", "C1", 1000 + i, "70", "Granite", "G", "d", "3cm",
                         "Accepted", "Production", d.isoformat(), f"{d} 07:00:00", d, "Austin"))
    events = events_from_rows(spark, rows)
    out = models.daily_volume_forecast(events, horizon=7, end="2017-07-20")
    austin = {r["eventDay"]: r["forecast_sqft"] for r in out.collect() if r["region"] == "Austin"}
    for day_text, value in austin.items():
        weekend = dt.date.fromisoformat(day_text).weekday() >= 5
        assert abs(value - (0 if weekend else 70)) < 1e-6


def event(order, day, status, region="Austin", customer="C1", material="Granite"):
    """A made-up event row."""
    return (f"{day} 09:00:00", "Made Up Co", customer, order, "25", material, "M", "d", "3cm", status, "Production",
            "2017-12-01", f"{day} 07:00:00", day, region)


def test_only_later_cancellations_count(spark):
    day = dt.date(2017, 3, 1)
    rows = [event(1, day, "Accepted"), event(1, day + dt.timedelta(1), "Cancelled"),
            event(2, day, "Accepted"), event(2, day - dt.timedelta(1), "Cancelled"),
            event(3, day, "Accepted"), event(4, day, "Cancelled")]
    labels = models.cancellation_examples(events_from_rows(spark, rows)).select("orderNumber", "label").collect()
    assert sorted(map(tuple, labels)) == [(1, 1.0), (2, 0.0), (3, 0.0)]


def test_segments_ignore_how_much_a_customer_buys(spark):
    day, rows = dt.date(2017, 3, 1), []
    for c in range(12):  # made-up customers of 2 or 200 lines, of one material each
        material = "Granite" if c % 2 else "Marble"
        rows += [event(1000 * c + i + 1, day, "Accepted", customer=f"C{c}", material=material) for i in range(200 if c < 4 else 2)]
    segments = {r["customerCode"]: r["segment"] for r in models.customer_mix_clusters(events_from_rows(spark, rows), k=2).collect()}
    assert len({s for c, s in segments.items() if int(c[1:]) % 2}) == 1
    assert len(set(segments.values())) == 2


def test_ship_days_follow_region_and_working_days(spark):
    # Made-up orders that ship 3 (Austin) or 10 (Dallas) working days after acceptance.
    start, rows = dt.date(2017, 1, 2), []
    working = [d for d in (start + dt.timedelta(i) for i in range(260)) if d.weekday() < 5]
    for i in range(150):
        for region, wait, order in (("Austin", 3, i + 1), ("Dallas", 10, i + 1001)):
            rows += [event(order, working[i], "Accepted", region), event(order, working[i + wait], "Shipped", region)]
    today = working[160]
    rows += [event(5001, today, "Accepted", "Austin"), event(5002, today, "Accepted", "Dallas"),
             event(5003, working[100], "Accepted", "Austin"), event(5004, today, "Cancelled", "Austin")]
    holidays = spark.createDataFrame([("COMPANY", working[161], "closed"), (None, None, None)], "calendar string, day date, reason string")
    out = {r["orderNumber"]: r["expected_ship_day"] for r in models.expected_ship_days(events_from_rows(spark, rows), holidays).collect()}
    assert set(out) == {5001, 5002, 5003}
    assert abs(working.index(out[5001]) - 164) <= 1 and abs(working.index(out[5002]) - 171) <= 1
    assert out[5003] == working[162]  # overdue: the next working day
