"""Word count, readings, books, matrices, least squares and map/reduce on small hand-made inputs.

All text lines, readings, names and numbers below are made up for the test.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import linalg, measurements, udf, words
from tessera.operators.joins import books_with_authors
from tessera.plans import batch
from tessera.sources.text import read_lines, write_delimited

TEXT = ["The cat, the HAT", "to be , or To, be.", "", "  1,000\tcat"]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no bigint, value string")


def test_word_count_fixture(spark):
    got = {r.word: r["count"] for r in words.filtered_word_count(_lines(spark, TEXT)).collect()}
    assert got == {"cat": 2, "hat": 1, "be": 1, "be.": 1, "or": 1, "1000": 1, "": 1}


def test_word_count_unicode_and_odd_blanks(spark):
    # Vertical tab and no-break space belong to tokens; full Unicode lower-casing.
    lines = ["ΛΌΓΟΣ İzmir STRASSE ß", "a\x0bb c\xa0d", "\f\r\nx"]
    got = {r.word: r["count"] for r in words.filtered_word_count(_lines(spark, lines)).collect()}
    assert got == {"λόγος": 1, "i̇zmir": 1, "strasse": 1, "ß": 1, "a\x0bb": 1, "c\xa0d": 1, "x": 1}


def test_word_count_reads_text_and_writes_lines(spark, scratch):
    src = os.path.join(scratch, "corpus.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("\n".join(TEXT) + "\n")
    out = os.path.join(scratch, "out")
    result = batch.run_filtered_word_count(read_lines(spark, src), out)
    assert result.count() == 7
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert "\t1" in written and "cat\t2" in written


def test_word_count_empty_input(spark):
    assert words.filtered_word_count(_lines(spark, [])).count() == 0


def test_flat_map_positions_count_dropped_tokens(spark):
    rows = batch.udf.flat_map(_lines(spark, TEXT), batch.word_rows, "position int, word string, value bigint", keep=("line_no",))
    got = sorted(tuple(r) for r in rows.collect())
    assert (0, 1, "cat", 1) in got and (0, 3, "hat", 1) in got
    assert (1, 1, "be", 1) in got and (1, 2, "", 1) in got
    assert all(r[0] != 2 for r in got)


@pytest.mark.parametrize("partitions", [1, 2, 16])
def test_map_reduce_fixture(spark, partitions):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x long")

    def mapper(rec):
        return [(rec["x"] % 2, rec["x"]), (9, rec["x"])]

    def reducer(key, values):
        return [(key, int(sum(values)))]

    for combiner in (None, lambda k, vs: int(sum(vs))):
        out = udf.map_reduce(df, mapper, reducer, "long", "long", "key long, total long", combiner=combiner, num_partitions=partitions)
        assert sorted(tuple(r) for r in out.collect()) == [(0, 2), (1, 4), (9, 6)]


def test_map_reduce_values_follow_order_column_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        df = spark.createDataFrame([(i, i % 2) for i in range(20)], "pos long, k long").repartition(4)

        def mapper(rec):
            return [(rec["k"], rec["pos"])]

        def reducer(key, values):
            return [(key, ",".join(str(v) for v in values))]

        out = udf.map_reduce(df, mapper, reducer, "long", "long", "key long, seen string", num_partitions=2, order_by="pos")
        got = dict(tuple(r) for r in out.collect())
        assert got == {0: ",".join(str(i) for i in range(0, 20, 2)), 1: ",".join(str(i) for i in range(1, 20, 2))}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("partitions", [1, 3])
def test_map_reduce_word_count_equals_word_count(spark, partitions):
    lines = _lines(spark, TEXT * 5)
    mr = sorted(tuple(r) for r in batch.run_map_reduce_word_count(lines, partitions).collect())
    direct = sorted(tuple(r) for r in words.filtered_word_count(lines).collect())
    assert mr == direct


READINGS = [
    "1990\t8\t1\t0.25",
    "1990\t8\t1\t0.9",
    "1990\t8\t2\t0.5\tignored",
    "1990\t8\t99\t0.24",
    "1990\t12\t-4\t1.0",
    "1990\t12\t50\tNaN",
    "1991\t1\t7\t0.1",
]


def test_monthly_average_fixture(spark):
    parsed = measurements.parse_readings(_lines(spark, READINGS))
    got = {(r.year, r.month): r.average for r in measurements.monthly_average(parsed, 0.25).collect()}
    assert got == {(1990, 8): pytest.approx(4 / 3), (1990, 12): -4.0}


@pytest.mark.parametrize("bad", ["1990\t8\twarm\t0.5", "1990\t8\t1", "1990\t8\t 1\t0.5", "1990\t8\t1\t0.5x", "99999999999\t1\t1\t0.5"])
def test_malformed_reading_fails(spark, bad):
    parsed = measurements.parse_readings(_lines(spark, READINGS + [bad]))
    with pytest.raises(Exception, match="malformed reading line"):
        measurements.monthly_average(parsed).collect()
    with pytest.raises(Exception, match="malformed reading line"):
        parsed.collect()


AUTHORS = [(0, 1, "Ada"), (1, 2, "Bo"), (2, 1, "Ada L.")]
BOOKS = [(0, 1, "1999", '"Quoted" title'), (1, 1, "2004", "Second"), (2, 3, "0042", "Orphan"), (3, 1, "", "Second")]


def test_books_with_authors_fixture(spark, scratch):
    authors = spark.createDataFrame(AUTHORS, "line_no bigint, author_id bigint, name string")
    books = spark.createDataFrame(BOOKS, "line_no bigint, author_id bigint, year string, title string")
    got = sorted((tuple(r) for r in books_with_authors(books, authors).collect()), key=repr)
    expected = [("Ada L.", '"Quoted" title', "1999"), ("Ada L.", "Second", "2004"), (None, "Orphan", "0042"), ("Ada L.", "Second", "")]
    assert got == sorted(expected, key=repr)
    out = os.path.join(scratch, "books")
    batch.run_books_with_authors(books, authors, out)
    assert "null\tOrphan\t0042" in {r.value for r in spark.read.text(out).collect()}


MATRIX = ["r0\t1;1;1;1", "r1\t0;3;0;4;", "r2\t0;0;-0.0;0.0", "r3\t0;-1;2;5.0000E-01"]


def test_matrix_products_fixture(spark):
    rows = linalg.parse_matrix_lines(_lines(spark, MATRIX))
    sparse = linalg.sparsify(rows)
    s = {r.row_id: r for r in sparse.collect()}
    assert s["r1"].nonzeros == {1: 3.0, 3: 4.0} and s["r1"].is_sparse and s["r1"].dim == 4
    assert s["r2"].nonzeros == {} and s["r2"].zeros == 4
    assert not s["r0"].is_sparse and not s["r3"].is_sparse
    for vector, expected in (([1.0, 2.0, 3.0, 4.0], [10.0, 22.0, 0.0, 6.0]), ([0.0, 2.0, 0.0, 1.0], [3.0, 10.0, 0.0, -1.5])):
        dense = [r.dot for r in linalg.matrix_vector_product(rows, vector).orderBy("line_no").collect()]
        sp = [r.dot for r in linalg.sparse_matrix_vector_product(sparse, vector).orderBy("line_no").collect()]
        assert dense == expected and sp == expected


def test_dense_and_sparse_products_agree(spark):
    rows = linalg.parse_matrix_lines(_lines(spark, MATRIX))
    vector = [1.0, 2.0, 3.0, 4.0]
    dense = [r.dot for r in linalg.matrix_vector_product(rows, vector).orderBy("line_no").collect()]
    sp = [r.dot for r in linalg.sparse_matrix_vector_product(linalg.sparsify(rows), vector).orderBy("line_no").collect()]
    assert dense == [10.0, 22.0, 0.0, 6.0] and sp == dense


def test_matrix_bad_rows_fail(spark):
    rows = linalg.parse_matrix_lines(_lines(spark, MATRIX + ["r4\t1;2;3"]))
    with pytest.raises(Exception, match="row length differs"):
        linalg.matrix_vector_product(rows, [1.0, 2.0, 3.0, 4.0]).collect()
    for bad in ["r5 1;2;3;4", "r6\t1;;3;4", "r7\t1;2;3;x", "r8\t1;2;3;4;;"]:
        with pytest.raises(Exception, match="malformed matrix line"):
            linalg.parse_matrix_lines(_lines(spark, [bad])).collect()


def test_vector_is_first_line(spark):
    vec = spark.createDataFrame([(2, "9;9"), (0, "1;2;"), (1, "5;5")], "line_no bigint, value string")
    assert linalg.first_vector(vec) == [1.0, 2.0]


def _obs(spark, rows):
    return spark.createDataFrame(rows, "features array<double>, label double")


def test_regression_fixture(spark):
    obs = _obs(spark, [([1.0, 0.0], 1.0), ([1.0, 1.0], 3.0), ([1.0, 2.0], 5.0), ([1.0, 3.0], 8.0)])
    ne = {(r.i, r.j): r.value for r in linalg.normal_equations(obs).collect()}
    assert ne == {(0, 0): 4.0, (0, 1): 6.0, (1, 0): 6.0, (1, 1): 14.0, (0, 2): 17.0, (1, 2): 37.0}
    beta = [r.coefficient for r in linalg.least_squares(obs).orderBy("feature_index").collect()]
    assert beta == pytest.approx([0.8, 2.3])
    mr = [r.coefficient for r in batch.run_map_reduce_least_squares(obs, 2).orderBy("feature_index").collect()]
    assert mr == pytest.approx([0.8, 2.3])


def test_regression_singular_and_empty(spark):
    singular = _obs(spark, [([1.0, 2.0], 1.0), ([2.0, 4.0], 2.0), ([3.0, 6.0], 3.0)])
    with pytest.raises(ValueError, match="singular"):
        linalg.least_squares(singular)
    with pytest.raises(Exception, match="singular"):
        batch.run_map_reduce_least_squares(singular).collect()
    empty = _obs(spark, [])
    assert linalg.least_squares(empty).count() == 0
    assert linalg.normal_equations(empty).count() == 0
    assert batch.run_map_reduce_least_squares(empty).count() == 0
    ragged = _obs(spark, [([1.0, 2.0], 1.0), ([1.0], 2.0)])
    with pytest.raises(ValueError, match="differ in length"):
        linalg.least_squares(ragged)


def test_regression_with_features_of_very_different_size(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([np.ones(200), rng.normal(size=(200, 3)) * [1, 100, 1e4]])
    y = x @ np.array([1.0, 2.0, -3.0, 0.5]) + rng.normal(size=200)
    obs = _obs(spark, [(list(map(float, a)), float(b)) for a, b in zip(x, y)])
    beta = [r.coefficient for r in linalg.least_squares(obs).orderBy("feature_index").collect()]
    assert beta == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0], rel=1e-6)


def test_delimited_output_keeps_columns_for_nulls(spark, scratch):
    df = spark.createDataFrame([(None, "t", "1"), ("a", None, "")], "a string, b string, c string")
    out = os.path.join(scratch, "t")
    write_delimited(df, out, ["a", "b", "c"])
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a\tnull\t", "null\tt\t1"]


def test_word_count_keeps_hot_word_partial(spark):
    plan = words.filtered_word_count(_lines(spark, TEXT))._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_jvm_word_rows_equal_the_user_function(spark):
    lines = _lines(spark, TEXT + ["ΛΌΓΟΣ to, the,"])
    jvm = sorted(tuple(r) for r in words.word_occurrences(lines, keep=("line_no",)).collect())
    python = sorted((r.line_no, r.position, r.word) for r in udf.flat_map(lines, batch.word_rows, "position int, word string, value bigint", keep=("line_no",)).collect())
    assert jvm == python
