"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of a text's word shingles, so similar texts differ in few bits. Two
fingerprints are linked when they differ in at most ``radius`` bits; documents
connected by links form one group.

Pairs are found with a covering family of 2^(radius+1) - 1 bit masks: every
bit carries a non-zero vector of radius+1 bits, and mask v keeps the bits whose
vector has an odd overlap with v. The vectors of any ``radius`` differing bits
leave some v with an even overlap to all of them, so that mask hides every
difference and the pair meets in its bucket. No pair within the radius is lost.

Equal texts are one fingerprint from the start. A bucket with more than
``LARGEST_BUCKET`` fingerprints is split by a covering family of the bits its
mask leaves free, until none is larger; few free bits bound it by themselves.
Inside a bucket only a spanning set of links leaves the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tessera.llm.components import connected_components
from tessera.operators.udf import ship_by_value
from tessera.session import RunFolder

BITS = 64
# Fingerprints compared with each other at once. A mask that leaves 12 bits free cannot hold more.
LARGEST_BUCKET = 4096
# Shingles hashed at a time, so that very long texts need little memory.
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 for a text without words.

    ASCII letters are lower-cased and words are split at ASCII white space.
    Repeated shingles vote repeatedly. A text of fewer words than a shingle is
    one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    votes = np.zeros(BITS, np.int64)
    count = max(1, len(words) - shingle + 1)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle - 1]
        if len(part) < shingle:
            grams = [b" ".join(part)]
        else:
            grams = list(map(b" ".join, zip(*(part[i:] for i in range(shingle)))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, [seed] * len(grams)), np.uint64, len(grams))
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """``fingerprint`` of a text column, as a bigint column."""
    ship_by_value(fingerprint)

    @pandas_udf("bigint")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    return run(text)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` of them are all left out by at least one mask."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        masks.append(sum(1 << bit for at, bit in enumerate(bits) if (v & (at % vectors + 1)).bit_count() % 2))
    return masks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _finer(mask: int, radius: int) -> list[int]:
    """Masks that keep the bits of ``mask`` and a covering family of the bits it leaves free."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [_signed(mask % (1 << BITS) | more) for more in covering_masks(free, radius)]


def _buckets(prints: DataFrame, radius: int, run: RunFolder) -> DataFrame:
    """(mask, key, fingerprint) rows of all buckets that hold two fingerprints or more, none above the limit."""
    masks = F.array(*map(F.lit, _finer(0, radius))).cast("array<bigint>")
    rows = prints.select(F.explode(masks).alias("mask"), "fingerprint")
    ready = None
    level = 0
    while True:
        level += 1
        rows = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("members")).where("members > 1")
        sizes = run.write(sizes, f"buckets-{level}")
        rows = run.write(rows.join(sizes, ["mask", "key"]), f"keys-{level}")
        fitting = rows.where(F.col("members") <= LARGEST_BUCKET).select("mask", "key", "fingerprint")
        ready = fitting if ready is None else ready.union(fitting)
        # At most as many masks as the families have, not one per bucket.
        crowded = [r["mask"] for r in sizes.where(F.col("members") > LARGEST_BUCKET).select("mask").distinct().collect()]
        if not crowded:
            return ready
        split = F.create_map(*[x for m in crowded for x in (F.lit(m), F.array(*map(F.lit, _finer(m, radius))).cast("array<bigint>"))])
        rows = rows.where(F.col("members") > LARGEST_BUCKET).select(
            F.explode(split[F.col("mask")]).alias("mask"), "fingerprint"
        )


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking rows ``left[i]`` and ``right[i]``; linked rows share their smallest label."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels = further


def spanning_links(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect all prints of the same bucket that are connected within ``radius`` bits.

    ``bucket`` numbers the buckets in ascending order. Each row is compared with
    the rows after it in its bucket, all buckets at once.
    """
    end = np.searchsorted(bucket, bucket, side="right")
    bits = prints.view(np.uint64)  # the bits of a negative number would be counted without its sign
    labels = np.arange(len(prints))
    rows = labels
    apart = 1
    while True:
        rows = rows[rows + apart < end[rows]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + apart]) <= radius]
        if len(near):
            labels = join_labels(labels, near, near + apart)
        apart += 1
    linked = np.flatnonzero(labels != np.arange(len(prints)))
    return prints[labels[linked]], prints[linked]


def near_links(prints: DataFrame, radius: int, run: RunFolder) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs differing in at most ``radius`` bits."""
    ship_by_value(near_links)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = (rows[:2, 1:] != rows[:2, :-1]).any(0)
            a, b = spanning_links(np.concatenate([[0], np.cumsum(new)]), np.ascontiguousarray(rows[2]), radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if held is not None:
                rows = np.concatenate([held, rows], axis=1)
            if not rows.shape[1]:
                continue
            # The last bucket may go on in the next batch.
            last = int(np.argmax((rows[:2] == rows[:2, -1:]).all(0)))
            held = rows[:, last:]
            if last:
                yield links(rows[:, :last])
        if held is not None:
            yield links(held)

    buckets = _buckets(prints, radius, run).repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
    return buckets.mapInArrow(find, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits. Null and empty texts have fingerprint 0 and are
    linked like any other. Repeated rows are kept; rows with a null id get the
    component of their fingerprint. An empty table gives no rows.
    """
    run = RunFolder(docs.sparkSession, "simhash")
    prints = run.write(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle, seed).alias("fingerprint")),
        "prints",
    )
    distinct = run.write(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    links = run.write(near_links(distinct.select("fingerprint"), radius, run).distinct(), "near")
    roots = connected_components(links, run).withColumnRenamed("node", "fingerprint")
    rooted = run.write(
        distinct.join(roots, "fingerprint", "left").select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        ),
        "rooted",
    )
    smallest = run.write(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    groups = run.write(rooted.join(smallest, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays. Documents without a doc_id cannot be
    named in the result of the comparison and all stay.
    """
    found = near_duplicates(docs, shingle, radius, seed).where("doc_id IS NOT NULL")
    run = RunFolder(docs.sparkSession, "one-per-group")
    ids = found.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("stays")
    )
    special = run.write(ids.where("rows > 1 OR NOT stays"), "special")
    single = docs.join(special, "doc_id", "left_anti")
    repeated = docs.join(special.where("stays"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).select(docs.columns)
