"""Streaming jobs fed one file at a time, stopped and restarted, end equal to the batch jobs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.operators import linalg
from tessera.plans import batch
from tessera.plans.retail import jobs as retail
from tessera.sources.tables import read_table
from tessera.streaming import streams


def _split(spark, folder, table, target, parts, reverse=False, order=None):
    """Copy ``table`` into ``parts`` Parquet files under ``target``, by line_no range, in ``order``."""
    df = read_table(spark, folder, table)
    bounded = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("line_no")))
    paths = []
    order = order or (range(parts, 0, -1) if reverse else range(1, parts + 1))
    for i in order:
        path = os.path.join(target, f"part-{len(paths):03d}.parquet")
        bounded.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream(spark, source_root, schema_df):
    return spark.readStream.schema(schema_df.schema).option("maxFilesPerTrigger", 1).parquet(source_root + "/*/*.parquet")


def _run_in_two_stops(spark, folder, table, scratch, start, reverse=False, order=None):
    """Feed the first half of the files, stop, then feed the rest with the same checkpoint."""
    staging = os.path.join(scratch, "staging")
    files = _split(spark, folder, table, staging, 4, reverse=reverse, order=order)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    schema_df = read_table(spark, folder, table)
    for step in (files[:2], files[2:]):
        for f in step:
            os.symlink(f, os.path.join(source, os.path.basename(f)))
        query, handle = start(_stream(spark, source, schema_df))
        query.awaitTermination()
    # A third start with no new input must change nothing.
    query, handle = start(_stream(spark, source, schema_df))
    query.awaitTermination()
    return handle


@pytest.fixture(scope="module")
def folder():
    from conftest import data_root

    return f"{data_root()}/sf0.001"


def test_word_count_restarts(spark, folder, scratch):
    def start(stream):
        return streams.maintain_word_counts(stream, scratch + "/counts", scratch + "/ck")

    table = _run_in_two_stops(spark, folder, "text_lines", scratch, start)
    expected = batch.run_filtered_word_count(read_table(spark, folder, "text_lines"), scratch + "/batch").collect()
    assert_same_rows(streams.word_counts(table).collect(), expected)


def test_monthly_average_restarts(spark, folder, scratch):
    def start(stream):
        return streams.maintain_monthly_sums(stream, scratch + "/sums", scratch + "/ck")

    table = _run_in_two_stops(spark, folder, "reading_lines", scratch, start, reverse=True)
    expected = batch.run_monthly_average(read_table(spark, folder, "reading_lines"), scratch + "/batch").collect()
    assert_same_rows(streams.monthly_averages(table).collect(), expected)


def test_clean_sales_restarts(spark, folder, scratch):
    out = scratch + "/clean"

    def start(stream):
        return streams.maintain_clean_sales(stream, out, scratch + "/ck"), out

    _run_in_two_stops(spark, folder, "retail_lines", scratch, start)
    assert_same_rows(spark.read.parquet(out).collect(), retail.clean_sales(spark, folder).collect())


def test_daily_revenue_revalues_earlier_days(spark, folder, scratch):
    def start(stream):
        return streams.maintain_daily_revenue(stream, scratch + "/tables", scratch + "/ck")

    tables = _run_in_two_stops(spark, folder, "retail_lines", scratch, start, reverse=True)
    assert_same_rows(streams.daily_revenue(tables).collect(), retail.daily_revenue(spark, folder).collect())


def test_product_totals_restarts(spark, folder, scratch):
    def start(stream):
        return streams.maintain_product_totals(stream, scratch + "/products", scratch + "/ck")

    table = _run_in_two_stops(spark, folder, "retail_lines", scratch, start, reverse=True)
    revenue = {r.product_code: r for r in retail.product_revenue(spark, folder).collect()}
    units = {r.product_code: r for r in retail.product_sale_counts(spark, folder).collect()}
    got = {r.product_code: r for r in streams.product_totals(table).collect()}
    assert got.keys() == revenue.keys() == units.keys()
    for code, r in got.items():
        assert r.product_total_revenue == revenue[code].product_total_revenue
        assert r.product_total_quantity_sold == units[code].product_total_quantity_sold
        assert r.product_description == revenue[code].product_description


def test_customer_invoice_restarts_with_late_lines(spark, folder, scratch):
    def start(stream):
        return streams.maintain_customer_invoice(stream, scratch + "/tables", scratch + "/ck")

    tables = _run_in_two_stops(spark, folder, "retail_lines", scratch, start, reverse=True)
    expected = retail.wide(spark, folder).collect()
    assert_same_rows(streams.customer_invoice(tables).collect(), expected)


@pytest.mark.parametrize("order", [(1, 2, 3, 4), (1, 3, 2, 4)], ids=["in_order", "late_batch"])
def test_customer_invoice_appends_in_order_batches(spark, folder, scratch, order):
    def start(stream):
        return streams.maintain_customer_invoice(stream, scratch + "/tables", scratch + "/ck")

    tables = _run_in_two_stops(spark, folder, "retail_lines", scratch, start, order=order)
    expected = retail.wide(spark, folder).collect()
    assert_same_rows(streams.customer_invoice(tables).collect(), expected)
    states = [r.states_current for r in tables.progress.read().collect()]
    assert states == [True]


def test_books_restarts_write_each_book_once(spark, folder, scratch):
    authors = read_table(spark, folder, "authors")

    def start(stream):
        return streams.maintain_books_with_authors(stream, authors, scratch + "/books", scratch + "/ck")

    folders = _run_in_two_stops(spark, folder, "books", scratch, start)
    expected = batch.run_books_with_authors(read_table(spark, folder, "books"), authors, scratch + "/batch").collect()
    assert_same_rows(folders.read("rows", "author string, title string, year string").collect(), expected)
    assert folders.read_text("text").count() == len(expected)


def test_matrix_restarts_write_each_line_once(spark, folder, scratch):
    vector = linalg.first_vector(read_table(spark, folder, "vector_lines"))

    def start(stream):
        return streams.maintain_matrix_vector_product(stream, vector, scratch + "/products", scratch + "/ck")

    folders = _run_in_two_stops(spark, folder, "matrix_lines", scratch, start)
    expected = batch.matrix_vector_product(spark, folder).collect()
    assert_same_rows(folders.read("rows", "line_no bigint, row_id string, dot double").collect(), expected)
    assert folders.read_text("text").count() == len(expected)


def test_malformed_line_stops_the_stream(spark, scratch):
    lines = spark.createDataFrame([(0, "1990\t1\t2\t0.5"), (1, "1990\tx\t2\t0.5")], "line_no bigint, value string")
    src = scratch + "/src"
    lines.write.parquet(src)
    stream = spark.readStream.schema(lines.schema).parquet(src)
    query, _ = streams.maintain_monthly_sums(stream, scratch + "/sums", scratch + "/ck")
    with pytest.raises(Exception, match="malformed reading line"):
        query.awaitTermination()
