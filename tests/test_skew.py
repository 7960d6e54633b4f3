"""Keys holding a third of all rows: salted joins spread them over several tasks, exactly.

The rows below are generated for the test.
"""

import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import hot_keys, salted_join


@pytest.fixture()
def no_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _tables(spark):
    fact = spark.range(6000).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 3 == 0, F.lit(13000)).otherwise(20000 + F.col("id") % 500).cast("int").alias("customer_id"),
    )
    lookup = spark.range(20000, 20500).select(F.col("id").cast("int").alias("customer_id"), F.lit("other").alias("name"))
    lookup = lookup.unionByName(spark.createDataFrame([(13000, "hot")], "customer_id int, name string"))
    return fact, lookup


def test_hot_key_gets_salts_in_proportion(spark, no_broadcast):
    fact, _ = _tables(spark)
    counts = fact.groupBy("customer_id").agg(F.count("*").alias("n"))
    hot = {r.customer_id: r._salts for r in hot_keys(counts, ["customer_id"], partitions=16).collect()}
    assert hot == {13000: 6}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_is_exact_and_spreads_the_hot_key(spark, no_broadcast, how):
    fact, lookup = _tables(spark)
    fact = fact.unionByName(spark.createDataFrame([(99999, 1)], "line_id long, customer_id int"))
    joined = salted_join(fact, lookup, "customer_id", how, spread_by=["line_id"])
    plain = fact.join(lookup, "customer_id", how)
    assert sorted(joined.collect()) == sorted(plain.collect())
    tasks = joined.where("customer_id = 13000").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks >= 4
