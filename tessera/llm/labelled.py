"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts per class that a classifier learns from. They travel to the driver, which fits the model.
TEXTS_PER_CLASS = 2_500
# Longest text in characters that is learned from. Longer ones are scored like any other.
LONGEST_TEXT = 50_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column | None = None, per_class: int = TEXTS_PER_CLASS
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``per_class`` labelled documents per class.

    ``usable`` is a condition on doc_id that says which labels may be learned
    from. The choice follows a hash of doc_id, so it is the same on every run.
    Null labels are ignored, null texts count as empty, and a document with both
    labels counts as 1. Of documents with the same id one text is taken, and texts
    of over ``LONGEST_TEXT`` characters are left out, so the driver never holds more
    than twice ``per_class`` texts of that length. The sampled ids are at most twice ``per_class`` rows,
    which every task gets to pick the texts without moving the documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("order"))
    chosen = [known.where(F.col("label") == y).orderBy("order", "doc_id").limit(per_class) for y in (0, 1)]
    ids = chosen[0].union(chosen[1]).groupBy("doc_id").agg(F.max("label").alias("label"))
    text = F.coalesce("text", F.lit("")).alias("text")
    found = docs.select("doc_id", text).where(F.length("text") <= LONGEST_TEXT).join(F.broadcast(ids), "doc_id")
    rows = found.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label")).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return rows["text"].tolist(), rows["label"].to_numpy(np.int64)
