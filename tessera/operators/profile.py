"""Profiles of nested prefixes: distinct counts and summary statistics per cut.

The cuts keep the first ``cut(pct)`` rows by a dense rank, so a smaller cut is
a prefix of every larger one. That makes distinct counts cheap:

* exact: a value is present in a cut iff its *first* rank is below the cut, so
  one ``groupBy(value).min(rank)`` (partially aggregated before the shuffle)
  answers every cut at once;
* approximate: one HyperLogLog sketch per (column, segment between two cuts),
  merged cumulatively, so each row is sketched once whatever the number of
  cuts.

Summary statistics are taken once per segment between two cuts and merged
upwards: counts, means and squared deviations exactly, approximate quartiles
as sketches. Exact quartiles count every distinct value once, with the number
of rows that each cut keeps of it, and come from running counts over ranges of
the ordered values, so no task orders a whole column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialise

# Log2 of the number of HyperLogLog buckets; relative standard error is about 1.04 / sqrt(2**k).
HLL_LG_K = 14
# Size of the quantile sketches; ranks are off by about 0.1 % of the count.
KLL_K = 4096
# Quartiles reported by the summary statistics.
QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "q50", "q75")


def _cut_flags(rank: Column, cuts: dict[int, int]) -> list[Column]:
    return [F.sum(F.when(rank < F.lit(c), 1).otherwise(0)).cast("long").alias(f"c{p}") for p, c in cuts.items()]


def _every_group(spark: SparkSession, name: str, groups: Iterable[int]) -> DataFrame:
    """One row per group, so that groups without any input row are reported too."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(g) for g in groups])).alias(name))


def _segment(rank: Column, ordered: list[tuple[int, int]]) -> Column:
    """Index of the smallest of the ascending cuts that keeps a row; null if none does."""
    segment = F.lit(None).cast("int")
    for i, (_, cut) in reversed(list(enumerate(ordered))):
        segment = F.when(rank < F.lit(cut), F.lit(i)).otherwise(segment)
    return segment


def distinct_counts(
    rows: DataFrame,
    rank_col: str,
    keys: dict[str, Column],
    unique: dict[str, Column],
    cuts: dict[int, int],
) -> DataFrame:
    """Exact distinct counts per cut: one row per pct with one column per name.

    ``keys`` maps an output name to the column whose distinct values are
    counted; ``unique`` maps a name to a column known to be unique per row, whose
    distinct count in a cut is its row count. ``cuts`` maps pct -> cut.
    """
    rank = F.col(rank_col)
    entries = F.array(*[F.struct(F.lit(name).alias("kind"), col.cast("string").alias("value")) for name, col in keys.items()])
    firsts = (
        rows.select(rank.alias("_rank"), F.explode(entries).alias("e"))
        .where(F.col("e.value").isNotNull())
        .groupBy("e.kind", "e.value")
        .agg(F.min("_rank").alias("_rank"))
        .select("kind", "_rank")
    )
    per_row = [
        rows.where(col.isNotNull()).select(F.lit(name).alias("kind"), rank.alias("_rank")) for name, col in unique.items()
    ]
    both = firsts
    for part in per_row:
        both = both.unionByName(part)
    per_kind = both.groupBy("kind").agg(*_cut_flags(F.col("_rank"), cuts))
    return _kinds_to_rows(per_kind, list(keys) + list(unique), cuts)


def _kinds_to_rows(per_kind: DataFrame, names: list[str], cuts: dict[int, int]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(p).alias("pct"), F.col(f"c{p}").alias("n")) for p in cuts])
    long = per_kind.select("kind", F.explode(cells).alias("c")).select("kind", "c.pct", "c.n")
    wide = long.groupBy("pct").pivot("kind", names).agg(F.first("n"))
    wide = _every_group(per_kind.sparkSession, "pct", cuts).join(wide, "pct", "left")
    counts = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    return wide.select(F.col("pct").cast("int").alias("pct"), *counts)


def approx_distinct_counts(rows: DataFrame, rank_col: str, keys: dict[str, Column], cuts: dict[int, int]) -> DataFrame:
    """Approximate distinct counts per cut from mergeable HyperLogLog sketches.

    Estimates never exceed the number of rows in the cut.
    """
    ordered = sorted(cuts.items(), key=lambda kv: kv[1])
    entries = F.array(*[F.struct(F.lit(name).alias("kind"), col.cast("string").alias("value")) for name, col in keys.items()])
    sketches = (
        rows.select(_segment(F.col(rank_col), ordered).alias("seg"), F.explode(entries).alias("e"))
        .where(F.col("seg").isNotNull() & F.col("e.value").isNotNull())
        .groupBy("e.kind", "seg")
        .agg(F.hll_sketch_agg(F.col("e.value"), HLL_LG_K).alias("sketch"))
        .select("kind", "seg", "sketch")
    )
    pct_of = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(p).alias("pct"), F.lit(c).alias("cut")) for i, (p, c) in enumerate(ordered)]
    )
    spread = sketches.select("kind", "sketch", F.explode(F.filter(pct_of, lambda x: x["i"] >= F.col("seg"))).alias("t"))
    merged = spread.groupBy("kind", "t.pct", "t.cut").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    estimate = F.least(F.hll_sketch_estimate("sketch"), F.col("cut").cast("long"))
    long = merged.select("kind", "pct", estimate.alias("n"))
    names = list(keys)
    wide = long.groupBy("pct").pivot("kind", names).agg(F.first("n"))
    wide = _every_group(rows.sparkSession, "pct", cuts).join(wide, "pct", "left")
    counts = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    return wide.select(F.col("pct").cast("int").alias("pct"), *counts)


def _quartiles(values: DataFrame, keys: list[str], value_col: str, kept: list[Column]) -> DataFrame:
    """(*keys, cut, q25, q50, q75): exact quartiles of the rows that each condition of ``kept`` keeps of a group.

    ``cut`` is the position of the condition. Quartiles are interpolated between
    neighbouring values. Equal values are counted together and dealt, in order,
    to ranges of about equal size. Running counts over the ranges tell which of
    them hold a wanted position, at most six per group and cut, and only those
    are counted value by value.
    """
    counts = F.array(*[F.count(F.when(condition, True)) for condition in kept])
    counted = values.groupBy(*keys, value_col).agg(counts.alias("kept"))
    counted = counted.repartitionByRange(*keys, value_col).withColumn("range", F.spark_partition_id())
    counted = materialise(counted, "quartiles")

    group = Window.partitionBy(*keys, "cut")
    earlier = (Window.unboundedPreceding, -1)
    inside = F.array(*[F.sum(F.get("kept", F.lit(i))) for i in range(len(kept))])
    ranges = counted.groupBy(*keys, "range").agg(inside.alias("inside"))
    ranges = ranges.select(*keys, "range", F.posexplode("inside").alias("cut", "inside"))
    ranges = ranges.withColumns(
        {
            "total": F.sum("inside").over(group),
            "before": F.coalesce(F.sum("inside").over(group.orderBy("range").rowsBetween(*earlier)), F.lit(0)),
        }
    )
    places = [F.lit(share) * (F.col("total") - 1) for share in QUARTILES]
    ranks = F.array(*[end(place) for place in places for end in (F.floor, F.ceil)])

    def holds_rank(first: Column, rows: Column) -> Column:
        return F.exists(ranks, lambda rank: (rank >= first) & (rank < first + rows))

    wanted = ranges.where(holds_rank(F.col("before"), F.col("inside"))).drop("inside")
    # Groups are the few cuts and columns of a summary, so this is a small table whatever the number of rows.
    near = counted.join(F.broadcast(wanted), [*keys, "range"]).withColumn("n", F.get("kept", F.col("cut"))).where("n > 0")
    running = Window.partitionBy(*keys, "cut", "range").orderBy(value_col).rowsBetween(*earlier)
    near = near.withColumn("first", F.col("before") + F.coalesce(F.sum("n").over(running), F.lit(0)))
    near = near.where(holds_rank(F.col("first"), F.col("n")))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("first")) & (rank < F.col("first") + F.col("n")), F.col(value_col)))

    quartiles = []
    for name, place in zip(QUARTILE_NAMES, places):
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        quartiles.append((low + F.max(place - F.floor(place)) * (high - low)).alias(name))
    return near.groupBy(*keys, "cut").agg(*quartiles)


def _long(narrow: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """(by, column, value) for every value that is not null."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    return narrow.select(by, F.explode(entries).alias("e")).select(by, "e.column", "e.value").where(F.col("value").isNotNull())


def _moments(narrow: DataFrame, by: str, columns: list[str], sketch: bool = False) -> DataFrame:
    """(by, column, count, mean, squares, min, max): statistics that :func:`_merged` can merge, in one pass.

    ``squares`` is the sum of squared deviations from the mean. With ``sketch``
    a quantile sketch comes along.
    """
    stats = []
    for name in columns:
        value = F.col(name)
        fields = {
            "count": F.count(value),
            "mean": F.avg(value),
            "squares": F.var_pop(value) * F.count(value),
            "min": F.min(value),
            "max": F.max(value),
        }
        if sketch:
            fields["sketch"] = F.kll_sketch_agg_double(value, KLL_K)
        stats.append(F.struct(F.lit(name).alias("column"), *[field.alias(label) for label, field in fields.items()]))
    return narrow.groupBy(by).agg(F.array(*stats).alias("stats")).select(by, F.inline("stats")).where(F.col("count") > 0)


def _merged(parts: DataFrame, keys: list[str], sketch: bool = False) -> DataFrame:
    """(*keys, count, mean, std, min, max) of all parts of a group; with ``sketch`` also its approximate quartiles."""
    group = Window.partitionBy(*keys)
    parts = parts.withColumn("centre", F.sum(F.col("mean") * F.col("count")).over(group) / F.sum("count").over(group))
    squares = F.sum(F.col("squares") + F.col("count") * F.pow(F.col("mean") - F.col("centre"), F.lit(2)))
    total = F.sum("count")
    stats = [
        total.alias("count"),
        F.first("centre").alias("mean"),
        F.when(total > 1, F.sqrt(squares / (total - 1))).alias("std"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    ]
    if not sketch:
        return parts.groupBy(*keys).agg(*stats)
    merged = parts.groupBy(*keys).agg(*stats, F.kll_merge_agg_double("sketch", KLL_K).alias("sketch"))
    quartiles = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in zip(QUARTILE_NAMES, QUARTILES)}
    return merged.withColumns(quartiles)


def describe(rows: DataFrame, columns: list[str], by: str = "pct") -> DataFrame:
    """Summary statistics per (``by``, column): count, mean, sample std, min, quartiles, max.

    Quartiles interpolate linearly between the values at positions floor and
    ceil of p * (count - 1).
    """
    keys = [by, "column"]
    narrow = rows.select(F.col(by).cast("int").alias(by), *[F.col(c).cast("double").alias(c) for c in columns])
    # Moments and quartiles both read the values: write the narrow rows once.
    narrow = materialise(narrow, "describe")
    quartiles = _quartiles(_long(narrow, by, columns), keys, "value", [F.lit(True)])
    stats = _merged(_moments(narrow, by, columns), keys).join(quartiles, keys)
    return stats.select(*keys, "count", "mean", "std", "min", *QUARTILE_NAMES, "max")


def describe_cuts(rows: DataFrame, rank_col: str, columns: list[str], cuts: dict[int, int], approx: bool = False) -> DataFrame:
    """The statistics of :func:`describe` for the first rows by rank: one row per (pct, column).

    ``cuts`` maps pct -> number of rows kept. With ``approx`` the quartiles come
    from mergeable sketches and are values that occur. A cut that keeps no value
    of a column has count 0 and nulls.
    """
    keys = ["pct", "column"]
    ordered = sorted(cuts.items(), key=lambda kv: kv[1])
    segment = _segment(F.col(rank_col), ordered).alias("segment")
    narrow = rows.select(segment, *[F.col(c).cast("double").alias(c) for c in columns]).where(F.col("segment").isNotNull())
    if not approx:
        narrow = materialise(narrow, "describe")
    positions = F.array(*[F.struct(F.lit(i).alias("cut"), F.lit(p).alias("pct")) for i, (p, _) in enumerate(ordered)])
    parts = _moments(narrow, "segment", columns, sketch=approx)
    parts = parts.withColumn("at", F.explode(F.filter(positions, lambda at: at["cut"] >= F.col("segment"))))
    stats = _merged(parts.select("*", "at.pct"), keys, sketch=approx)
    if not approx:
        kept = [F.col("segment") <= i for i in range(len(ordered))]
        quartiles = _quartiles(_long(narrow, "segment", columns), ["column"], "value", kept)
        quartiles = quartiles.withColumn("pct", F.get(positions, F.col("cut"))["pct"])
        stats = stats.join(quartiles, keys)
    names = F.explode(F.array(*map(F.lit, columns))).alias("column")
    every = _every_group(rows.sparkSession, "pct", cuts).select("pct", names)
    stats = every.join(stats, keys, "left").fillna(0, ["count"])
    return stats.select(*keys, "count", "mean", "std", "min", *QUARTILE_NAMES, "max")
