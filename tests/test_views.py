"""Order, trend, customer and approximate views against brute-force
versions computed in plain Python over the same made-up rows."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from slabline.config import DEFAULT
from slabline.plans import orders
from slabline.plans.reports import  daily_by_type
from slabline.sources.feeds import report_feed
from tests.conftest import events_from_rows


def made_up_events(n=3000, seed=7):
    """Random made-up events over early 2017: statuses, regions, orders,
    a hot customer, repeated rows and a few dirty values."""
    rng = random.Random(seed)
    statuses = ["Accepted", "Cancelled", "Fabricated", "Shipped", "accepted", None]
    regions = ["Austin", "Dallas", "Houston", "San Antonio", "Waco", None]
    types = ["Production", "Rework", "Model", "Sample", None]
    rows = []
    for _ in range(n):
        day = dt.date(2016, 12, 20) + dt.timedelta(days=rng.randrange(120))
        t = f"{day.isoformat()} {rng.randrange(24):02d}:{rng.randrange(60):02d}:00"
        qty = rng.choice([f"{rng.uniform(-5, 90):.2f}", "", "N/A", None, "12"])
        cust = "C000001" if rng.random() < 0.3 else f"C{rng.randrange(200):07d}"
        order = rng.choice([None, 0] + list(range(1000, 1400)))
        row = (
            t if rng.random() > 0.01 else None, "Made Up Co", cust, order, qty,
            rng.choice(["Granite", "granite", "Quartz ", ""]), "G-1", "desc", "3cm",
            rng.choice(statuses), rng.choice(types),
            (day + dt.timedelta(days=rng.randrange(-3, 20))).isoformat(),
            (day - dt.timedelta(days=rng.randrange(0, 10))).isoformat() + " 07:00:00",
            day + dt.timedelta(days=7), rng.choice(regions),
        )
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return rows


@pytest.fixture(scope="module")
def events(spark):
    return events_from_rows(spark, made_up_events()).cache()


@pytest.fixture(scope="module")
def pyrows(events):
    return [r.asDict() for r in events.collect()]


def _qty(q):
    if q == "":
        return 0
    try:
        return int(float(q)) if q not in (None, "N/A") else None
    except ValueError:
        return None


def _region_lines(rows):
    for r in rows:
        if (r["orderType"] or "").lower() == "sample" and r["orderType"] is not None:
            continue
        q = _qty(r["itemQuantity"])
        if r["eventDate"] is None or q is None:
            continue
        yield r, q


def test_backlog_matches_brute_force(events, pyrows):
    per_order = defaultdict(lambda: [None, None])
    for r in pyrows:
        o, t = r["orderNumber"], r["orderType"]
        if o in (None, 0) or (t is not None and t.lower() == "sample") or r["eventDate"] is None:
            continue
        day = dt.date.fromisoformat(r["eventDate"][:10])
        st = (r["orderStatus"] or "").strip().lower()
        if st == "accepted":
            per_order[o][0] = min(filter(None, [per_order[o][0], day]))
        if st in ("shipped", "cancelled"):
            per_order[o][1] = min(filter(None, [per_order[o][1], day]))
    got = {r["day"]: (r["open_orders"], r["accepted"], r["closed"]) for r in orders.open_order_backlog(events).collect()}
    start = dt.date(2017, 1, 1)
    for i in range(385):
        d = start + dt.timedelta(days=i)
        acc = [(a, c) for a, c in per_order.values() if a is not None]
        open_n = sum(1 for a, c in acc if a <= d and (c is None or c > d))
        assert got[d] == (open_n, sum(1 for a, _ in acc if a == d), sum(1 for _, c in acc if c == d))


def test_feed_order_and_round_trip(events):
    report = daily_by_type(events)
    feed = [json.loads(r["record"]) for r in report_feed(report, "type").collect()]
    rows = sorted(map(tuple, report.collect()))
    assert sorted(tuple(r.values()) for r in feed) == rows
    assert list(feed[0]) == ["eventDay", "status", "type", "orders", "sqFt"]
    pos_s = {s: i for i, s in enumerate(DEFAULT.statuses)}
    pos_t = {t: i for i, t in enumerate(DEFAULT.order_types)}
    keys = [(r["eventDay"], pos_s[r["status"]], pos_t[r["type"]], r["orders"]) for r in feed]
    assert keys == sorted(keys)
