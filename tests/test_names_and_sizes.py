"""Builder names and stored order sizes, against results worked out by hand
or by sorting all sizes. Names and orders are made up for the test."""

import datetime as dt
import math

from slabline.plans.builder_names import builder_name_matches
from slabline.schema import EVENT_SCHEMA


def events(spark, rows):
    names = EVENT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], EVENT_SCHEMA)


def test_spellings_of_one_builder(spark):
    names = [("Oak Hill Homes", "C1"), ('"OAK  HILL" homes', "C2"), ("Oak Hill Home", "C1"), ("Oak Hill Homes", None),
             ("Elm Row Builders", "C3"), ("...", "C4"), ("!!", "C5"), (None, "C6"), ("Oak Hill Homes", "C1")]
    got = {(r["name_a"], r["name_b"]): (r["similarity"], r["customers"]) for r in
           builder_name_matches(events(spark, [{"customerName": n, "customerCode": c} for n, c in names])).collect()}
    # " oak hill homes " has 14 runs, " oak hill home " has 13; 12 are in both
    assert got == {
        ('"OAK  HILL" homes', "Oak Hill Homes"): (1.0, 2),
        ('"OAK  HILL" homes', "Oak Hill Home"): (12 / 15, 2),
        ("Oak Hill Home", "Oak Hill Homes"): (12 / 15, 1),
    }
