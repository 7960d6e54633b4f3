"""Streaming jobs over a data folder: each reads its input table as a file stream.

Each function takes ``(spark, folder)``, starts its streaming query over the
table files with fresh output and checkpoint folders under the session's
checkpoint root, runs it until all available input is processed and returns
the final output as a DataFrame. A failing stream raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import linalg
from tessera.session import new_run_dir
from tessera.sources.tables import read_table
from tessera.streaming import streams

BOOK_SCHEMA = "author string, title string, year string"
PRODUCT_SCHEMA = "line_no bigint, row_id string, dot double"


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts maintained by a stream over the text lines."""
    run = new_run_dir(spark, "streaming_word_count")
    lines = streams.stream_table(spark, folder, "text_lines")
    query, table = streams.maintain_word_counts(lines, f"{run}/counts", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.word_counts(table)


def streaming_monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly averages maintained by a stream over the reading lines."""
    run = new_run_dir(spark, "streaming_monthly_average")
    lines = streams.stream_table(spark, folder, "reading_lines")
    query, table = streams.maintain_monthly_sums(lines, f"{run}/sums", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.monthly_averages(table)


def streaming_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines appended exactly once by a stream over the sales lines."""
    run = new_run_dir(spark, "streaming_clean_sales")
    raw = streams.stream_table(spark, folder, "retail_lines")
    query = streams.maintain_clean_sales(raw, f"{run}/clean", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/clean")


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue maintained by a stream over the sales lines."""
    run = new_run_dir(spark, "streaming_daily_revenue")
    raw = streams.stream_table(spark, folder, "retail_lines")
    query, tables = streams.maintain_daily_revenue(raw, f"{run}/tables", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.daily_revenue(tables)


def streaming_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Product revenue and units maintained by a stream over the sales lines."""
    run = new_run_dir(spark, "streaming_product_totals")
    raw = streams.stream_table(spark, folder, "retail_lines")
    query, table = streams.maintain_product_totals(raw, f"{run}/products", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.product_totals(table)


def streaming_customer_invoice_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed customer-invoice table maintained by a stream over the sales lines."""
    run = new_run_dir(spark, "streaming_customer_invoice_upsert")
    raw = streams.stream_table(spark, folder, "retail_lines")
    query, tables = streams.maintain_customer_invoice(raw, f"{run}/tables", f"{run}/checkpoint")
    query.awaitTermination()
    return streams.customer_invoice(tables)


def streaming_books_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Books joined to current author names by a stream over the books."""
    run = new_run_dir(spark, "streaming_books_with_authors")
    books = streams.stream_table(spark, folder, "books")
    authors = read_table(spark, folder, "authors")
    query, folders = streams.maintain_books_with_authors(books, authors, f"{run}/books", f"{run}/checkpoint")
    query.awaitTermination()
    return folders.read("rows", BOOK_SCHEMA)


def streaming_matrix_vector_product(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix products written exactly once by a stream over the matrix lines."""
    run = new_run_dir(spark, "streaming_matrix_vector_product")
    vector = linalg.first_vector(read_table(spark, folder, "vector_lines"))
    matrix = streams.stream_table(spark, folder, "matrix_lines")
    query, folders = streams.maintain_matrix_vector_product(matrix, vector, f"{run}/products", f"{run}/checkpoint")
    query.awaitTermination()
    return folders.read("rows", PRODUCT_SCHEMA)
