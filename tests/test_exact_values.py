"""Values that must come through unchanged: wide inputs, line breaks, microseconds, nullable integers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators import linalg, measurements, udf
from tessera.plans.retail import etl
from tessera.sources import csv


def test_products_with_a_very_long_vector(spark):
    d = 10_001
    vector = [0.1 * i for i in range(d)]
    rows = spark.createDataFrame([(1, "r", [1.0] * d), (2, "r", [2.0] * d)], "line_no bigint, row_id string, values array<double>")
    expected = pytest.approx([sum(vector), 2 * sum(vector)])
    # Two rows share their row_id: each keeps its own product.
    assert sorted(r["dot"] for r in linalg.matrix_vector_product(rows, vector, keep=("row_id",)).collect()) == expected
    sparse = linalg.sparsify(rows)
    assert sorted(r["dot"] for r in linalg.sparse_matrix_vector_product(sparse, vector, keep=("row_id",)).collect()) == expected


def test_wide_least_squares_is_exact_and_fails_on_nan(spark):
    random = np.random.default_rng(0)
    x, beta = random.normal(size=(300, 65)), random.normal(size=65)
    rows = [(i, [float(v) for v in r], float(r @ beta)) for i, r in enumerate(x)]
    schema = "obs_id bigint, features array<double>, label double"
    got = {r["feature_index"]: r["coefficient"] for r in linalg.least_squares(spark.createDataFrame(rows, schema)).collect()}
    assert [got[i] for i in range(65)] == pytest.approx(beta.tolist(), rel=1e-6)
    rows[7][1][3] = float("nan")
    with pytest.raises(ValueError, match="non-finite"):
        linalg.least_squares(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("end", ["\r", "\n", " "])
def test_numbers_followed_by_blanks_or_line_breaks_are_malformed(spark, end):
    reading = spark.createDataFrame([(1, f"1950\t1\t3\t0.25{end}")], "line_no bigint, value string")
    matrix = spark.createDataFrame([(1, f"r\t1;2;{end}")], "line_no bigint, value string")
    for parsed in (measurements.parse_readings(reading), linalg.parse_matrix_lines(matrix)):
        with pytest.raises(PySparkException):
            parsed.collect()


def test_csv_keeps_microseconds_and_line_breaks(spark, scratch):
    rows = [(1, dt.datetime(2022, 1, 3, 8, 5, 1, 250001), 'two\nlines, "quoted"\r\n'), (2, None, ""), (3, dt.datetime(2022, 1, 3), None)]
    df = spark.createDataFrame(rows, "id int, at timestamp_ntz, text string")
    csv.write_csv(df, scratch + "/csv")
    assert sorted(map(tuple, csv.read_csv(spark, scratch + "/csv", df.schema).collect())) == rows


def test_user_functions_get_and_return_exact_integers_and_nulls(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(big, 1), (None, 2), (big, None)], "k bigint, v bigint")
    flat = udf.flat_map(df, lambda r: [(r["k"], r["v"])], "k bigint, v bigint")
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(flat.collect()) == order([(big, 1), (None, 2), (big, None)])
    reduced = udf.map_reduce(
        df, lambda r: [(r["k"], r["v"])], lambda k, vs: [(k, len(vs), vs.count(None))], "bigint", "bigint", "k bigint, n int, nulls int"
    )
    assert order(reduced.collect()) == order([(big, 2, 1), (None, 1, 0)])


def test_a_hot_customer_is_spread_even_without_line_ids(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        lines = spark.range(4000).select(
            F.lit(None).cast("long").alias("id"),
            F.when(F.col("id") % 2 == 0, 13000).otherwise(F.col("id")).cast("long").alias("customer_id"),
            F.lit(dt.datetime(2022, 1, 3)).cast("timestamp_ntz").alias("invoice_date"),
            F.concat(F.lit("p"), F.col("id") % 97).alias("product_code"),
            F.lit(1).alias("quantity"),
        )
        customer = lines.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("n_lines"))
        for name in ("email", "phone_number", "country", "postcode", "house_number", "has_loyalty_card"):
            customer = customer.withColumn(name, F.lit("x"))
        product = lines.select(F.col("product_code").alias("code"), F.lit("d").alias("description"), F.lit(1.0).alias("unit_price")).distinct()
        inv = lines.select("*")
        tasks = etl.customer_invoice(inv, customer, product.hint("broadcast")).where("customer_id = 13000")
        assert tasks.count() == 2000
        assert tasks.select(F.spark_partition_id()).distinct().count() >= 3
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
