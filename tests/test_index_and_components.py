"""The search index and the principal components against plain Python and NumPy. The lines are made up for the test."""

import numpy as np
import pytest

from tessera.functions.tokens import python_kept_words
from tessera.operators import linalg, words
from tessera.plans import batch
from tessera.sources.tables import read_table


def test_index_lists_every_line_once_per_word(spark, sf0001):
    odd = [(5, "To be, BE the be."), (2, " , be"), (9, ""), (1, "ΛΌΓΟΣ x ΛΌΓΟΣ x"), (7, None)]
    made = spark.createDataFrame(odd, "line_no bigint, value string")
    for lines, rows in ((made, odd), (read_table(spark, sf0001, "text_lines").select("line_no", "value"), None)):
        expected = {}
        for number, text in sorted(map(tuple, rows or lines.collect())):
            for word in {w for _, w in python_kept_words(text)}:
                expected.setdefault(word, []).append(number)
        found = {r.word: (r.lines, r.line_nos) for r in words.inverted_index(lines).collect()}
        assert found == {word: (len(numbers), numbers) for word, numbers in expected.items()}


def test_components_equal_a_singular_value_decomposition(spark, sf0001):
    rows = batch.principal_components(spark, sf0001).orderBy("line_no").collect()
    parsed = linalg.parse_matrix_lines(read_table(spark, sf0001, "matrix_lines")).orderBy("line_no").collect()
    values = np.array([r["values"] for r in parsed])
    centred = values - values.mean(0)
    _, _, directions = np.linalg.svd(centred, full_matrices=False)
    directions = directions[:5] * np.sign([v[np.abs(v).argmax()] for v in directions[:5]])[:, None]
    np.testing.assert_allclose([r.coordinates for r in rows], centred @ directions.T, rtol=1e-6, atol=1e-6)
    assert [r.row_id for r in rows] == [r.row_id for r in parsed]


def test_components_of_odd_matrices(spark):
    table = lambda rows: spark.createDataFrame(rows, "line_no int, values array<double>")
    assert linalg.principal_components(table([])).collect() == []
    assert linalg.principal_components(table([(1, [2.0, 3.0])])).first().coordinates == [0.0, 0.0]
    with pytest.raises(ValueError, match="differ in length"):
        linalg.principal_components(table([(1, [1.0]), (2, [1.0, 2.0])]))
