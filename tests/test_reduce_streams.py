"""Reducers that read the values of a key one by one."""

import math

import pytest

from tessera.operators import udf


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_hot_key_is_reduced_without_holding_its_values(spark):
    rows = spark.range(1_000_000).selectExpr("if(id % 1000 = 0, id % 7, -1) AS k", "repeat('x', 600) AS v")

    def count_and_measure(key, values):
        # The memory of the worker may grow by a few batches, not by the 600 MB that the hot key's values take.
        import resource

        before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        n = sum(1 for _ in values)
        yield key, n, (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024

    reduced = udf.map_reduce(
        rows, lambda r: [(r["k"], r["v"])], count_and_measure, "bigint", "string", "k bigint, n bigint, mb bigint", num_partitions=2, stream=True
    )
    found = {r.k: (r.n, r.mb) for r in reduced.collect()}
    assert found[-1][0] == 999_000 and sum(n for n, _ in found.values()) == 1_000_000
    assert found[-1][1] < 150


def test_unread_values_are_skipped_and_rows_sent_on_as_they_come(spark, small_batches):
    rows = spark.range(1000).selectExpr("id % 3 AS k", "id AS v")
    first = udf.map_reduce(
        rows, lambda r: [(r["k"], r["v"])], lambda k, vs: [(k, next(vs))], "bigint", "bigint", "k bigint, v bigint",
        num_partitions=1, order_by="v", stream=True,
    )
    assert sorted(map(tuple, first.collect())) == [(0, 0), (1, 1), (2, 2)]
    every = udf.map_reduce(
        rows, lambda r: [(r["k"], r["v"])], lambda k, vs: ((k, v) for v in vs for _ in range(30)), "bigint", "bigint",
        "k bigint, v bigint", stream=True,
    )
    assert every.count() == 30_000 and every.distinct().count() == 1000


def test_null_and_nan_keys_form_one_group_each(spark, small_batches):
    rows = spark.createDataFrame([(None,), (math.nan,), (1.0,)] * 300, "k double")
    for stream in (False, True):
        counted = udf.map_reduce(
            rows, lambda r: [(r["k"], 1)], lambda k, vs: [(str(k), sum(vs))], "double", "int", "k string, n int", stream=stream
        )
        assert sorted(map(tuple, counted.collect())) == [("1.0", 300), ("None", 300), ("nan", 300)]


def test_no_rows_give_no_groups(spark):
    none = spark.range(0).selectExpr("id AS k")
    reduced = udf.map_reduce(none, lambda r: [(r["k"], 1)], lambda k, vs: [(k,)], "bigint", "int", "k bigint", stream=True)
    assert reduced.count() == 0
