"""Batch jobs over a data folder: text, readings, books, matrices and least squares.

Each function takes ``(spark, folder)``, reads its input tables from
``folder`` and returns its result as a DataFrame. Jobs whose product is a text
file write it into a fresh run folder under the session's checkpoint root
(``spark.checkpoint.dir``); their result is written there once first, so
writing the text and returning the rows do not compute it twice.

The ``run_*`` functions are the same jobs with explicit input DataFrames and
output paths, for use outside a data folder layout.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tessera.functions.tokens import STOP_WORDS, python_kept_words
from tessera.operators import linalg, measurements, udf, words
from tessera.operators.joins import books_with_authors as join_books_with_authors
from tessera.operators.linalg import solve_normal_equations
from tessera.session import materialise, new_run_dir
from tessera.sources.tables import read_table
from tessera.sources.text import write_delimited



def _materialise_and_write(result: DataFrame, path: str, columns) -> DataFrame:
    """Write ``result`` once to the shared checkpoint folder, write it as text lines, return it."""
    stored = materialise(result, "result")
    write_delimited(stored, path, columns)
    return stored


# ---------------------------------------------------------------- words


def run_filtered_word_count(lines: DataFrame, output: str, text_col: str = "value") -> DataFrame:
    """Count the kept words of ``lines`` and write ``word<TAB>count`` lines to ``output``."""
    return _materialise_and_write(words.filtered_word_count(lines, text_col), output, ["word", "count"])


def filtered_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the text lines, also written as ``word<TAB>count`` lines."""
    lines = read_table(spark, folder, "text_lines")
    return run_filtered_word_count(lines, new_run_dir(spark, "filtered_word_count") + "/words")


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every word of the text lines the lines that contain it."""
    return words.inverted_index(read_table(spark, folder, "text_lines"))


def principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix rows reduced to the five coordinates that keep most of their variance."""
    return linalg.principal_components(linalg.parse_matrix_lines(read_table(spark, folder, "matrix_lines")))


def word_rows(rec: dict) -> Iterable[tuple]:
    """User map function: (position, word, 1) for each kept token of one text line."""
    return [(pos, w, 1) for pos, w in python_kept_words(rec["value"], STOP_WORDS)]


def flat_map_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, position, word, 1) per kept token, through the user flat-map operator."""
    lines = read_table(spark, folder, "text_lines")
    return udf.flat_map(lines, word_rows, "position int, word string, value bigint", keep=("line_no",))


def word_pairs(rec: dict) -> Iterable[tuple]:
    """User map function: (word, 1) for each kept token of one text line."""
    return [(w, 1) for _, w in python_kept_words(rec["value"], STOP_WORDS)]


def sum_values(key, values: list):
    """Combiner: the sum of one key's values."""
    return int(sum(values))


def count_word(key, values: list) -> Iterable[tuple]:
    """User reduce function: (word, sum of its values)."""
    return [(key, int(sum(values)))]


def run_map_reduce_word_count(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Word counts of ``lines`` with user map, combine and reduce functions over ``partitions``."""
    return udf.map_reduce(
        lines.select("value"),
        word_pairs,
        count_word,
        "string",
        "bigint",
        "word string, count bigint",
        combiner=sum_values,
        num_partitions=partitions,
    )


def map_reduce_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts through the user map/reduce operator."""
    return run_map_reduce_word_count(read_table(spark, folder, "text_lines"))


# ---------------------------------------------------------------- readings


def parse_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings; a malformed line fails the job."""
    return measurements.parse_readings(read_table(spark, folder, "reading_lines"))


def run_monthly_average(
    lines: DataFrame, output: str, min_quality: float = measurements.DEFAULT_MIN_QUALITY
) -> DataFrame:
    """Monthly averages of good readings, written as ``year<TAB>month<TAB>average`` lines."""
    result = measurements.monthly_average(measurements.parse_readings(lines), min_quality)
    return _materialise_and_write(result, output, ["year", "month", "average"])


def monthly_average_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly averages of good readings, also written as text lines."""
    lines = read_table(spark, folder, "reading_lines")
    return run_monthly_average(lines, new_run_dir(spark, "monthly_average_temperature") + "/averages")


# ---------------------------------------------------------------- books


def run_books_with_authors(books: DataFrame, authors: DataFrame, output: str) -> DataFrame:
    """Books with current author names, written as ``author<TAB>title<TAB>year`` lines."""
    return _materialise_and_write(join_books_with_authors(books, authors), output, ["author", "title", "year"])


def books_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Every book with its author's current name, also written as text lines."""
    books = read_table(spark, folder, "books")
    authors = read_table(spark, folder, "authors")
    return run_books_with_authors(books, authors, new_run_dir(spark, "books_with_authors") + "/books")


# ---------------------------------------------------------------- matrices


def parse_matrix_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix rows as (line_no, row_id, values)."""
    return linalg.parse_matrix_lines(read_table(spark, folder, "matrix_lines"))


def sparsify_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per matrix row: dim, zeros, sparse flag and non-zero entries."""
    return linalg.sparsify(linalg.parse_matrix_lines(read_table(spark, folder, "matrix_lines")))


def run_matrix_vector_product(matrix_lines: DataFrame, vector_lines: DataFrame, output: str) -> DataFrame:
    """Dot product of every matrix row with the first vector line, written as ``row_id<TAB>dot``."""
    vector = linalg.first_vector(vector_lines)
    result = linalg.matrix_vector_product(linalg.parse_matrix_lines(matrix_lines), vector)
    return _materialise_and_write(result, output, ["row_id", "dot"])


def matrix_vector_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each matrix row times the first vector line, also written as ``row_id<TAB>dot`` lines."""
    matrix = read_table(spark, folder, "matrix_lines")
    vector = read_table(spark, folder, "vector_lines")
    return run_matrix_vector_product(matrix, vector, new_run_dir(spark, "matrix_vector_product") + "/products")


def sparse_matrix_vector_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each matrix row times the first vector line, from its non-zero entries."""
    vector = linalg.first_vector(read_table(spark, folder, "vector_lines"))
    sparse = linalg.sparsify(linalg.parse_matrix_lines(read_table(spark, folder, "matrix_lines")))
    return linalg.sparse_matrix_vector_product(sparse, vector)


# ---------------------------------------------------------------- least squares


def normal_equations(spark: SparkSession, folder: str) -> DataFrame:
    """X^T X and X^T y of the observations in long form."""
    return linalg.normal_equations(read_table(spark, folder, "observations"))


def least_squares_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of the observations."""
    return linalg.least_squares(read_table(spark, folder, "observations"))


def outer_products(rec: dict) -> Iterable[tuple]:
    """User map function: key 1 with the flattened (x x^T, x y) of one example."""
    x = np.asarray(rec["features"], dtype=float)
    y = float(rec["label"])
    return [(1, np.concatenate([np.outer(x, x).ravel(), x * y]).tolist())]


def sum_arrays(key, values: list):
    """Combiner: the element-wise sum of equally long arrays."""
    lengths = {len(v) for v in values}
    if len(lengths) > 1:
        raise ValueError("feature arrays differ in length")
    return np.sum(np.stack([np.asarray(v, dtype=float) for v in values]), axis=0).tolist()


def solve_summed(key, values: list) -> Iterable[tuple]:
    """User reduce function: sum the outer products and solve the normal equations."""
    total = np.asarray(sum_arrays(key, values), dtype=float)
    d = int(round((-1 + np.sqrt(1 + 4 * len(total))) / 2))
    if d * d + d != len(total):
        raise ValueError("feature arrays differ in length")
    beta = solve_normal_equations(total[: d * d].reshape(d, d), total[d * d :])
    return [(i, float(b)) for i, b in enumerate(beta)]


def run_map_reduce_least_squares(obs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Least squares with user map (outer products), combine (sums) and reduce (solve) functions."""
    fitted = udf.map_reduce(
        obs.select("features", "label"),
        outer_products,
        solve_summed,
        "int",
        "array<double>",
        "feature_index int, coefficient double",
        combiner=sum_arrays,
        num_partitions=partitions,
    )
    return fitted


def map_reduce_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients through the user map/reduce operator."""
    return run_map_reduce_least_squares(read_table(spark, folder, "observations"))


def regression_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Standard errors, t values and variance explained of the least-squares fit."""
    return linalg.regression_diagnostics(read_table(spark, folder, "observations"))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly average temperatures against the 1961 to 1990 normal of their calendar month."""
    return measurements.temperature_anomalies(measurements.parse_readings(read_table(spark, folder, "reading_lines")))
