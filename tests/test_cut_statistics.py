"""Summary statistics of nested prefixes against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import profile

CUTS = {100: 2000, 10: 200, 50: 1000, 1: 1, 0: 0}


@pytest.mark.parametrize("approx", [False, True])
def test_every_cut_equals_its_own_rows(spark, approx):
    random = np.random.default_rng(2)
    # A large offset shows cancellation, if squares were summed.
    columns = {"far": 1e9 + random.normal(0, 1, 2000), "tied": random.integers(0, 4, 2000).astype(float)}
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(zip(*columns.values()))], "rank int, far double, tied double")
    rows = rows.withColumn("late", F.when(F.col("rank") >= 1500, F.col("tied"))).repartition(7)
    columns["late"] = np.where(np.arange(2000) >= 1500, columns["tied"], np.nan)
    found = {(r.pct, r.column): r for r in profile.describe_cuts(rows, "rank", list(columns), CUTS, approx).collect()}
    assert len(found) == 15
    for (pct, name), row in found.items():
        values = columns[name][: CUTS[pct]]
        values = values[~np.isnan(values)]
        assert row["count"] == len(values)
        if not len(values):
            assert tuple(row)[3:] == (None,) * 7
            continue
        assert (row["min"], row["max"]) == (values.min(), values.max())
        assert row["mean"] == pytest.approx(values.mean(), rel=1e-12)
        assert row["std"] == (pytest.approx(values.std(ddof=1), rel=1e-6) if len(values) > 1 else None)
        for share, quartile in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)):
            if approx:
                low, high = (values < quartile).sum() + 1, (values <= quartile).sum()
                assert quartile in values and low - 0.01 * len(values) - 1 <= share * len(values) <= high + 0.01 * len(values) + 1
            else:
                assert quartile == pytest.approx(np.quantile(values, share), rel=1e-12)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "rank int, x double")
    assert [tuple(r) for r in profile.describe_cuts(rows, "rank", ["x"], {20: 0}).collect()] == [(20, "x", 0) + (None,) * 7]
