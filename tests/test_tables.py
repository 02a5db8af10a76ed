"""Loading staged lines into the event table, reloading it, exporting it
by month and publishing feed files."""

import datetime as dt
import json
from slabline.schema import EVENT_COLUMNS, STAGED_LINE_SCHEMA
from slabline.sources.feeds import write_feed
from tests.conftest import GOLDEN


def golden_lines(spark):
    lines = GOLDEN.strip("\n").split("\n") + ["", "a|b"]
    rows = [("g.txt", i + 1, dt.datetime(2017, 3, 2), v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, STAGED_LINE_SCHEMA)


def test_text_table_over_staged_folder(spark, scratch):
    from slabline.sources.tables import refresh_table, register_text_table

    folder = f"{scratch}/staged_text"
    import os

    os.makedirs(folder)
    lines = GOLDEN.strip("\n").split("\n")
    with open(f"{folder}/a.txt", "w", newline="") as f:
        f.write("\n".join(lines[:8]) + "\n")
    rows = register_text_table(spark, "t_staged_text", folder)
    assert rows.count() == 8 and rows.columns == list(EVENT_COLUMNS)
    with open(f"{folder}/b.txt", "w", newline="") as f:
        f.write("\n".join(lines[8:]) + "\n")
    refresh_table(spark, "t_staged_text")
    assert spark.table("t_staged_text_rows").count() == 16
    assert spark.table("t_staged_text_rows").where("orderNumber = 0").count() == 1


def test_feed_of_several_parts(spark, scratch):
    rows = spark.range(5000).selectExpr("string(id % 97) eventDay", "'s' status", "string(id) material", "1L orders", "id sqFt")
    path = f"{scratch}/large.json"
    write_feed(rows.repartition(7), "material", path)
    with open(path) as f:
        records = json.load(f)
    keys = [(r["eventDay"], r["status"], r["material"]) for r in records]
    assert len(keys) == 5000 and keys == sorted(keys)
    write_feed(rows.where("false"), "material", path)
    with open(path) as f:
        assert f.read() == "[]\n"
