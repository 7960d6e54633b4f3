"""Lookup joins: the current row per key, skew-safe dimension joins, books with authors.

A fact table often has keys that hold a large share of its rows (one customer
with a third of all sales lines, an author with thousands of books). A plain
shuffle join sends every row of such a key to one task. Spark's adaptive
skew handling splits those partitions only when both join inputs are plain
shuffles, not when the lookup side comes out of an aggregation, which is the
usual case here. ``salted_join`` therefore spreads hot keys itself:

* per-key row counts of the fact (a partial aggregation) mark a key as hot
  when it alone would fill at least two average partitions;
* a hot key with n_k rows gets S_k = ceil(n_k * P / total) salts: its fact rows
  take a deterministic salt in [0, S_k) and its lookup rows are repeated once
  per salt, so the join on (key, salt) spreads it over S_k tasks;
* the hot-key table has at most P rows (P = shuffle partitions) and the
  repeated lookup rows add at most P rows, so both are small by construction
  and are broadcast where needed.

Other keys join unchanged; the adaptive planner still broadcasts the lookup
side when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str, values) -> DataFrame:
    """One row per ``key``: the ``values`` of the row with the greatest ``order``.

    ``max(struct(order, values...))`` aggregates partially on every task, so a
    key repeated many times is reduced before the shuffle.
    """
    latest = F.max(F.struct(F.col(order).alias("_order"), *[F.col(v) for v in values])).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{v}").alias(v) for v in values])


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(counts: DataFrame, keys: list[str], count_col: str = "n", partitions: int | None = None) -> DataFrame:
    """(keys..., _salts) for keys whose rows alone would fill two or more average partitions."""
    p = partitions or _partitions(counts)
    total = counts.agg(F.sum(count_col)).scalar()
    salts = F.ceil(F.col(count_col) * F.lit(p) / total).cast("int")
    return counts.select(*keys, salts.alias("_salts")).where(F.col("_salts") >= 2)


def salted_join(
    fact: DataFrame,
    lookup: DataFrame,
    key,
    how: str = "inner",
    spread_by: list[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``fact`` to ``lookup`` (unique ``key``) with hot keys spread over several tasks.

    ``key`` is a column name or a list of them. ``spread_by`` names fact
    columns that tell rows of one key apart (a line id, say), hashed to pick
    each row's salt; by default all fact columns. ``counts`` may supply
    (keys..., n) fact row counts already at hand.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    keys = [key] if isinstance(key, str) else list(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    if counts is None:
        counts = fact.where(present).groupBy(*keys).agg(F.count("*").alias("n"))
    # At most one row per partition's worth of rows, so small by construction.
    hot = F.broadcast(hot_keys(counts, keys, partitions=_partitions(fact)))
    key = keys
    spread = [F.col(c) for c in (spread_by or fact.columns)]
    # Rows without a key match nothing and may go to any task.
    salts = F.coalesce("_salts", F.when(~present, F.lit(_partitions(fact))), F.lit(1))
    salted_fact = fact.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*spread), salts)).drop("_salts")
    replicas = F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.join(hot, key, "left").withColumn("_salt", F.explode(replicas)).drop("_salts")
    return salted_fact.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def books_with_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """(author, title, year) per book; author is the current name of its id, or null if unknown.

    Books of an author with very many books are spread over several tasks.
    """
    current = latest_per_key(authors, "author_id", "line_no", ["name"])
    joined = salted_join(books, current, "author_id", "left", spread_by=["line_no"] if "line_no" in books.columns else None)
    return joined.select(F.col("name").alias("author"), "title", "year")
