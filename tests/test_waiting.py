"""Waiting and repair views on made-up orders, worked out by hand."""

import datetime as dt
from slabline.plans.waiting import load_during_stage, open_order_survival
from slabline.schema import EVENT_COLUMNS, EVENT_SCHEMA


def log(spark, rows):
    """Event rows from dicts; columns not named are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in EVENT_COLUMNS) for r in rows], EVENT_SCHEMA)


def statuses(spark, orders):
    """An order's statuses with the day of June 2017 on which each began."""
    return log(spark, [
        {"orderNumber": n, "orderStatus": status, "eventDate": f"2017-06-{day:02} 08:00:00"}
        for n, days in orders.items() for status, day in days.items()])


def test_survival_counts_orders_that_never_shipped(spark):
    events = statuses(spark, {
        1: {"Accepted": 1, "Shipped": 4},  # open on days 0 to 2 of accepted
        2: {"Accepted": 1, " accepted ": 3, "Cancelled": 9},  # never ships
        3: {"Accepted": 2, "Fabricated": 3, "Shipped": 10},
        4: {"Accepted": 28},  # open today, for two days
        5: {"Fabricated": 10, "Accepted": 20},  # in accepted for ten days
        6: {"Shipped": 1, "Accepted": 5},  # closed before it was accepted
        7: {"Accepted": 30, "On Hold": 30},  # the greater text wins a tie
    })
    found = {r.orderNumber: tuple(r)[1:] for r in open_order_survival(events, dt.date(2017, 6, 30), (1, 7)).collect()}
    assert found == {
        4: ("accepted", 2, 3, 1 / 3, 1 / 3),  # beside orders 1, 2 and 5
        5: ("accepted", 10, 0, None, None),
        7: ("on hold", 0, 0, None, None),
    }


def test_orders_alongside_and_overtaking(spark):
    events = statuses(spark, {
        1: {"Accepted": 1, "Fabricated": 20},
        2: {"Accepted": 2, "Fabricated": 5},  # overtakes 1
        3: {"Accepted": 5, "Shipped": 9},  # comes when 2 is done
        4: {"Accepted": 19},  # waits still
        5: {"Accepted": 20, "Fabricated": 21},  # comes when 1 is done
        6: {"Accepted": 7, "Fabricated": 7},  # never waited
        7: {"Accepted": 2, "Fabricated": 5, "Cancelled": 3},  # ended by the cancellation
        8: {"Accepted": 1, "Fabricated": 5},  # as early as 1, so it overtakes nobody
    })
    day = lambda n: dt.date(2017, 6, n)
    assert sorted(map(tuple, load_during_stage(events).collect())) == [
        (1, day(1), day(20), 19, 5, 1),
        (2, day(2), day(5), 3, 3, 0),
        (5, day(20), day(21), 1, 1, 0),
        (8, day(1), day(5), 4, 3, 0),
    ]
    assert load_during_stage(events.where("false")).count() == 0


ITEM = {"customerCode": "C1", "materialcode": "G1", "materialDesc": "slab", "receivedDate": "2017-06-01 07:00:00"}
