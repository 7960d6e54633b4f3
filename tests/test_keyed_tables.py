"""Keyed tables laid out in ranges: partial loads, deletion and clean-up. The rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.sources import keyed
from tessera.sources.keyed import KeyedTable

SALES = "customer int, line int, units int"


@pytest.fixture()
def ranged(spark):
    """Keep small tables in several ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def table_of(spark, scratch, **kind):
    table = KeyedTable(spark, os.path.join(scratch, "sales"), ["customer", "line"], cluster_by=["customer", "line"], **kind)
    table.replace(spark.range(4000).select((F.col("id") / 40).cast("int").alias("customer"), F.col("id").cast("int").alias("line"), F.lit(1).alias("units")))
    return table


def rows(table):
    return {(r.customer, r.line): r.units for r in table.read().collect()}


def data_files(table):
    return {os.path.join(d, f) for d, _, files in os.walk(table.path) for f in files if f.endswith(".parquet")}


def test_an_upsert_keeps_the_ranges_it_does_not_touch(spark, scratch, ranged):
    table = table_of(spark, scratch)
    before = table.version()
    expected = rows(table)
    assert len(before.ranges) > 4
    for key in [(7, 283), (-5, 1), (999, 1)]:  # stored, before the first range and after the last
        table.upsert(spark.createDataFrame([(*key, 5)], SALES))
        expected[key] = 5
        assert rows(table) == expected
    after = table.version()
    assert sum(after.ranges[r] == folder for r, folder in before.ranges.items()) >= len(before.ranges) - 3
    table.upsert(spark.range(4000).selectExpr("cast(id / 40 as int) customer", "cast(id as int) line", "2 units"))
    assert set(rows(table).values()) == {2, 5}


def test_a_deleted_customer_is_in_no_file(spark, scratch, ranged):
    table = table_of(spark, scratch)
    table.upsert(spark.createDataFrame([(7, 1, 9), (8, 1, 9)], SALES))
    expected = {k: v for k, v in rows(table).items() if k[0] != 7}
    table.delete(spark.createDataFrame([(7,)], "customer int"))
    assert rows(table) == expected
    table.remove_older()
    assert rows(table) == expected
    held = spark.read.schema(SALES).parquet(*data_files(table)).where("customer = 7")
    assert held.count() == 0
    latest = table.version()
    assert table.delete(spark.createDataFrame([(7,), (None,)], "customer int")) is None
    assert table.version() == latest


def test_loads_leave_few_versions_and_readers_keep_theirs(spark, scratch, ranged):
    table = table_of(spark, scratch, keep=2)
    for units in range(10):
        earlier = table.read()
        table.upsert(spark.createDataFrame([(units, units * 40, units + 10)], SALES))
        assert earlier.count() == 4000
    assert len(table.committed_versions()) == 2
    assert len([f for f in os.listdir(table.path) if f.startswith("version-")]) <= 12
    assert len(data_files(table)) <= 30
    assert rows(table)[9, 360] == 19


def test_files_of_earlier_processes_are_named_but_not_removed(spark, scratch, ranged, monkeypatch):
    table = table_of(spark, scratch)
    monkeypatch.setattr(keyed, "_WRITTEN", set())
    before = data_files(table)
    table.delete(spark.createDataFrame([(7,)], "customer int"))
    table.remove_older()
    assert before <= data_files(table)
    left = table.outdated()
    held = [f for f in data_files(table) if spark.read.schema(SALES).parquet(f).where("customer = 7").count()]
    assert held and all(any(f.startswith(folder) for folder in left) for f in held)


def test_everything_can_be_deleted(spark, scratch):
    table = table_of(spark, scratch)
    table.delete(spark.range(100).select(F.col("id").cast("int").alias("customer")))
    assert table.read().collect() == []
    table.upsert(spark.createDataFrame([(1, 1, 1)], SALES))
    assert rows(table) == {(1, 1): 1}
