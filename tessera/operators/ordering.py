"""Exact 0-based positions in a total order, computed without a single-partition window.

``assign_positions`` gives every row the number of rows that come before it by a
unique order key (optionally counting only rows that satisfy a predicate). The
usual ``row_number().over(Window.orderBy(key))`` pulls the whole table into one
task; here the key range is cut into buckets of roughly equal size using
approximate quantiles, each bucket is numbered independently, and a small
table of per-bucket counts (one row per bucket) supplies the offsets.

Bucket boundaries only affect how work is spread, never the result: rows of a
lower bucket always precede rows of a higher one, so the offsets are exact
whatever the quantile error.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_pos_bucket"
# Buckets are dealt to partitions by hash; several for each even out what a partition gets.
BUCKETS_PER_PARTITION = 8


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return partitions * BUCKETS_PER_PARTITION if partitions > 1 else 1


def _boundaries(df: DataFrame, order_col: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(10_000, 20 * buckets)
    row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, accuracy).alias("b")).first()
    values = row["b"] if row is not None and row["b"] is not None else []
    return sorted(set(float(v) for v in values))


class PositionTotals:
    """Row counts behind each position column, computed on first use (one small job)."""

    def __init__(self, counts: DataFrame, names: list[str]):
        self._counts = counts
        self._names = names
        self._values: dict[str, int] | None = None

    def __getitem__(self, name: str) -> int:
        if self._values is None:
            row = self._counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in self._names]).first()
            self._values = {n: int(row[n]) for n in self._names}
        return self._values[name]

    def as_dict(self) -> dict[str, int]:
        return {n: self[n] for n in self._names}


def assign_positions(
    df: DataFrame,
    order_col: str,
    positions: dict[str, Column | None],
    buckets: int | None = None,
) -> tuple[DataFrame, PositionTotals]:
    """Add one position column per entry of ``positions``.

    For ``name -> None`` the column holds the number of rows with a smaller
    ``order_col``; for ``name -> predicate`` it holds the number of rows with a
    smaller ``order_col`` that satisfy the predicate, and is null on rows that
    do not satisfy it. ``order_col`` must be unique and non-null.

    Returns the DataFrame and the total row count behind each position column
    (n for a plain position, the number of matching rows for a predicate).
    One small job runs eagerly for the bucket boundaries, reading only the
    order key; the per-bucket counts and their running offsets are part of the
    returned plan (one row per bucket, broadcast to the numbering tasks).
    """
    n_buckets = _bucket_count(df, buckets)
    splits = [float("-inf"), *_boundaries(df, order_col, n_buckets), float("inf")]
    names = list(positions)
    flags = {name: (F.lit(True) if pred is None else F.coalesce(pred, F.lit(False))) for name, pred in positions.items()}

    if len(splits) > 2:
        with_key = df.withColumn("_pos_key", F.col(order_col).cast("double"))
        bucketed = Bucketizer(splits=splits, inputCol="_pos_key", outputCol=_BUCKET).transform(with_key).drop("_pos_key")
        bucketed = bucketed.withColumn(_BUCKET, F.col(_BUCKET).cast("int"))
    else:
        # One bucket (one partition requested, or every boundary equal): number the rows directly.
        bucketed = df.withColumn(_BUCKET, F.lit(0))
    for name, flag in flags.items():
        bucketed = bucketed.withColumn(f"_flag_{name}", flag.cast("int"))

    counts = bucketed.groupBy(_BUCKET).agg(*[F.sum(f"_flag_{name}").cast("long").alias(name) for name in names])
    # At most one row per bucket: the running totals of the buckets before each one.
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _BUCKET, *[F.coalesce(F.sum(name).over(before), F.lit(0)).cast("long").alias(f"_off_{name}") for name in names]
    )

    w = Window.partitionBy(_BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = bucketed
    for name in names:
        numbered = numbered.withColumn(f"_run_{name}", F.sum(f"_flag_{name}").over(w))
    numbered = numbered.join(F.broadcast(offsets), _BUCKET, "left")
    for name in names:
        numbered = numbered.withColumn(
            name,
            F.when(F.col(f"_flag_{name}") == 1, F.col(f"_off_{name}") + F.col(f"_run_{name}") - 1).cast("long"),
        )
    drop = [_BUCKET, *[f"_{k}_{name}" for name in names for k in ("flag", "run", "off")]]
    return numbered.drop(*drop), PositionTotals(counts, names)
