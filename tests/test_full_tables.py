"""Jobs without reference SQL, checked on the full test tables against brute force or exact results."""

import collections
import re

import numpy as np
import pandas as pd
import pytest

from tessera.plans import batch
from tessera.plans.retail import jobs as retail
from tessera.streaming import jobs as streaming

TOKEN = re.compile(r"[^ \t\n\r\f]+")


def _python_word_count(values):
    counts = collections.Counter()
    for v in values:
        for tok in TOKEN.findall(v or ""):
            w = tok.lower().replace(",", "")
            if w not in ("the", "to"):
                counts[w] += 1
    return dict(counts)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def text_values(folder):
    return pd.read_parquet(f"{folder}/text_lines.parquet")["value"].tolist()


def test_filtered_word_count_matches_python(spark, folder, text_values):
    got = {r.word: r["count"] for r in batch.filtered_word_count(spark, folder).collect()}
    assert got == _python_word_count(text_values)


def test_map_reduce_word_count_matches_python(spark, folder, text_values):
    got = {r.word: r["count"] for r in batch.map_reduce_word_count(spark, folder).collect()}
    assert got == _python_word_count(text_values)


def test_streaming_word_count_matches_python(spark, folder, text_values):
    got = {r.word: r["count"] for r in streaming.streaming_word_count(spark, folder).collect()}
    assert got == _python_word_count(text_values)


def test_flat_map_tokens_matches_python(spark, folder):
    table = pd.read_parquet(f"{folder}/text_lines.parquet")
    expected = []
    for line_no, v in zip(table["line_no"], table["value"]):
        for pos, tok in enumerate(TOKEN.findall(v or "")):
            w = tok.lower().replace(",", "")
            if w not in ("the", "to"):
                expected.append((int(line_no), pos, w, 1))
    got = [tuple(r) for r in batch.flat_map_tokens(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_least_squares_matches_numpy(spark, folder):
    obs = pd.read_parquet(f"{folder}/observations.parquet")
    x = np.stack(obs["features"].to_numpy())
    y = obs["label"].to_numpy()
    exact = np.linalg.lstsq(x, y, rcond=None)[0]
    got = [r.coefficient for r in batch.least_squares_regression(spark, folder).orderBy("feature_index").collect()]
    assert got == pytest.approx(exact, rel=1e-6)
    mr = [r.coefficient for r in batch.map_reduce_least_squares(spark, folder).orderBy("feature_index").collect()]
    assert mr == pytest.approx(exact, rel=1e-6)


def test_approx_distinct_counts_within_five_percent(spark, folder):
    exact = {r.pct: r for r in retail.distinct_counts(spark, folder).collect()}
    approx = {r.pct: r for r in retail.distinct_counts_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys() == {20, 40, 60, 80, 100}
    for pct, e in exact.items():
        a = approx[pct]
        for name in ("invoices", "customers", "products", "ids"):
            assert abs(a[name] - e[name]) <= 0.05 * e[name]
            assert 0 <= a[name] <= e["ids"]


def test_approx_describe_quartiles_have_close_ranks(spark, folder):
    exact = {(r.pct, r.column): r for r in retail.describe_table(spark, folder).collect()}
    approx = {(r.pct, r.column): r for r in retail.describe_table_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    kept = {r.pct: r for r in retail.prefix_sample(spark, folder).groupBy("pct").count().collect()}
    raw = pd.read_parquet(f"{folder}/retail_lines.parquet")
    for (pct, column), a in approx.items():
        e = exact[(pct, column)]
        assert a["count"] == e["count"] and a["min"] == e["min"] and a["max"] == e["max"]
        assert a["mean"] == pytest.approx(e["mean"], rel=1e-9)
        assert a["std"] == pytest.approx(e["std"], rel=1e-9)
        assert kept[pct]["count"] == e["count"]
    ids = retail.prefix_sample(spark, folder).toPandas()
    lines = raw.merge(ids, on="line_no")
    lines["customer_id"] = lines["customer_id"].astype(float)
    for (pct, column), a in approx.items():
        values = np.sort(lines.loc[lines.pct == pct, column].astype(float).to_numpy())
        n = len(values)
        for p, q in ((0.25, a["q25"]), (0.5, a["q50"]), (0.75, a["q75"])):
            assert q in set(values)
            lo = np.searchsorted(values, q, "left") + 1
            hi = np.searchsorted(values, q, "right")
            assert min(abs(r - p * n) for r in (lo, hi)) <= 0.01 * n or lo <= p * n <= hi
