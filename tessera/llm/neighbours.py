"""The row that follows each row in the order of an id, without ordering the table in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, id_col: str, columns: list[str], buckets: int) -> DataFrame:
    """``df`` with ``next_<column>`` of the row with the next id; the first row follows the last.

    Rows with equal ids are ordered by ``columns``. Ranges of ids are ordered on
    their own; the last row of a range is followed by the first of the next one,
    which a small table supplies. A table with one row is followed by itself.
    """
    share = [i / buckets for i in range(1, buckets)] or [0.5]
    cuts = df.agg(F.percentile_approx(F.col(id_col).cast("double"), share, max(10_000, 20 * buckets))).first()[0]
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    numbered = df.withColumn("_id", F.col(id_col).cast("double"))
    dealt = Bucketizer(splits=splits, inputCol="_id", outputCol="_range", handleInvalid="keep").transform(numbered).drop("_id")

    firsts = dealt.where(F.col(id_col).isNotNull()).groupBy("_range").agg(F.min(id_col)).orderBy("_range").collect()
    follows = [(before[0], after[1]) for before, after in zip(firsts, firsts[1:] + firsts[:1])]
    heads = df.where(F.col(id_col).isin([head for _, head in follows])).groupBy(F.col(id_col).alias("_head"))
    heads = heads.agg(F.min(F.struct(*columns)).alias("_first"))
    follows = df.sparkSession.createDataFrame(follows, f"_range double, _head {df.schema[id_col].dataType.simpleString()}")
    heads = heads.join(follows, "_head").drop("_head")

    order = Window.partitionBy("_range").orderBy(id_col, *columns)
    following = F.lead(F.struct(*columns)).over(order)
    joined = dealt.withColumn("_next", following).join(heads, "_range", "left")
    following = F.coalesce("_next", "_first")
    return joined.select(*df.columns, *[following[c].alias(f"next_{c}") for c in columns])
