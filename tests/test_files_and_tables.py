"""CSV round trips, keyed-table upserts and per-batch outputs.

The product and sales rows below are made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from tessera.plans.retail.export import PRODUCT_REVENUE_SCHEMA, SALES_SCHEMA
from tessera.sources.batches import BatchFolders
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.keyed import KeyedTable

TRICKY = [
    (0, "1", "A", '7" FRAME, RED', 1, dt.datetime(2022, 1, 3, 8, 5), D("1.500"), 20398.0, "France"),
    (1, "2", "B", "  padded  doubled  blanks ", 2, None, D("0.001"), 1.0, "Côte d'Ivoire"),
    (2, "3", "C", None, 3, dt.datetime(2023, 12, 31, 23, 59), D("123456789.999"), 13000.0, "Ísland"),
    (3, "4", "D", "", 4, dt.datetime(2022, 6, 1, 0, 0), D("2.000"), 5.0, "a,b"),
    (4, "5", "E", "multi ''quotes'' and \"\"", 5, dt.datetime(2022, 6, 1, 0, 0), D("3.000"), 6.0, "x"),
]


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(TRICKY, SALES_SCHEMA)
    path = os.path.join(scratch, "sales")
    write_csv(df, path)
    back = read_csv(spark, path, SALES_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as f:
        assert f.readline().startswith("line_no,invoice,stock_code")


def test_csv_read_fails_on_bad_row(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "x.csv"), "w") as f:
        f.write("code,total,description\nA1,12.5,ok\nB2,not-a-number,bad\n")
    with pytest.raises(Exception):
        read_csv(spark, path, "code string, total decimal(33,3), description string").collect()


def _revenue(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_REVENUE_SCHEMA)


def test_keyed_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "pr"), ["product_code"])
    table.upsert(_revenue(spark, [("A1", D("12"), "MUG"), ("B2", D("4"), "FRAME")]))
    table.upsert(_revenue(spark, [("A1", D("15"), "MUG")]))
    once = sorted(tuple(r) for r in table.read().collect())
    assert once == [("A1", D("15.000"), "MUG"), ("B2", D("4.000"), "FRAME")]
    table.upsert(_revenue(spark, [("A1", D("15"), "MUG")]))
    assert sorted(tuple(r) for r in table.read().collect()) == once


def test_keyed_by_code_and_total_keeps_both_rows(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "pr2"), ["product_code", "product_total_revenue"])
    table.upsert(_revenue(spark, [("A1", D("12"), "MUG"), ("B2", D("4"), "FRAME")]))
    table.upsert(_revenue(spark, [("A1", D("15"), "MUG")]))
    assert table.read().count() == 3


def test_keyed_versions_replay_and_ignore_uncommitted(spark, scratch):
    root = os.path.join(scratch, "pr3")
    table = KeyedTable(spark, root, ["product_code"])
    table.upsert(_revenue(spark, [("A1", D("1"), "x")]), version=0)
    first = table.upsert(_revenue(spark, [("B2", D("2"), "y")]), version=1)
    # A replay of batch 1 with other rows must not write again.
    assert table.upsert(_revenue(spark, [("C3", D("3"), "z")]), version=1) == first
    # A half-written folder (no commit marker) is never read.
    os.makedirs(os.path.join(root, "version-0000000002-" + "0" * 32))
    assert sorted(r.product_code for r in table.read().collect()) == ["A1", "B2"]


def test_keyed_rejects_repeated_incoming_keys_and_drops_null_keys(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "pr4"), ["product_code"])
    with pytest.raises(Exception, match="repeat a key"):
        table.upsert(_revenue(spark, [("A1", D("1"), "x"), ("A1", D("2"), "y")]))
    table.upsert(_revenue(spark, [("A1", D("1"), "x"), (None, D("2"), "y")]))
    assert [r.product_code for r in table.read().collect()] == ["A1"]
    ordered = KeyedTable(spark, os.path.join(scratch, "pr5"), ["product_code"])
    ordered.upsert(_revenue(spark, [("A1", D("1"), "x"), ("A1", D("2"), "y")]), order_by="product_total_revenue")
    assert [tuple(r) for r in ordered.read().collect()] == [("A1", D("2.000"), "y")]


def test_batch_folders_write_each_batch_once(spark, scratch):
    folders = BatchFolders(spark, os.path.join(scratch, "out"))
    df = spark.createDataFrame([(1,)], "x int")
    calls = []

    def rows(path):
        calls.append(path)
        df.write.parquet(path)

    folders.write(0, {"rows": rows})
    folders.write(0, {"rows": rows})
    folders.write(1, {"rows": rows})
    assert len(calls) == 2
    assert folders.read("rows", "x int").count() == 2
