"""Exact top-k search by inner product, scored exhaustively term by term.

Vectors of whole numbers are treated as sparse: a non-zero component is a term
with a weight. Rows and queries are dealt into blocks of bounded size; for each
pair of blocks one task keeps the rows' postings (for every term the rows that
have it, with their weights), scatters each query's weighted postings into a
dense array of scores and selects the best k. The block results of a query are
then merged. All scores are whole numbers, so results are exact and do not
depend on the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.udf import ship_by_value
from tessera.session import RunFolder

ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 2_000


def fixed_point(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down to a whole number; null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _terms(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of every non-zero component."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    weights = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    term = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    some = weights != 0
    return row[some], term[some], weights[some]


def score_block(row_ids: np.ndarray, rows: pa.ChunkedArray, query_ids: np.ndarray, queries: pa.ChunkedArray, k: int):
    """Best k rows for each query as arrays (query position, row position, score); ties go to the smaller row id."""
    row, term, weight = _terms(rows)
    by_term = np.argsort(term, kind="stable")
    row, term, weight = row[by_term], term[by_term], weight[by_term]
    query, query_term, query_weight = _terms(queries)
    first = np.searchsorted(term, query_term, "left")
    last = np.searchsorted(term, query_term, "right")
    bounds = np.searchsorted(query, np.arange(len(query_ids) + 1))
    found = []
    for at, own in enumerate(query_ids):
        scores = np.zeros(len(row_ids), np.int64)
        for i in range(bounds[at], bounds[at + 1]):
            postings = slice(first[i], last[i])
            # A row has a term once, so plain indexing adds every posting.
            scores[row[postings]] += query_weight[i] * weight[postings]
        others = np.flatnonzero(row_ids != own)
        if len(others) > k:
            reach = scores[others]
            others = others[reach >= np.partition(reach, len(reach) - k)[len(reach) - k]]
        best = others[np.lexsort((row_ids[others], -scores[others]))[:k]]
        found.append((np.full(len(best), at), best, scores[best]))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner product for each query.

    Both tables hold a bigint id and ``vector`` (array<bigint>); they should be
    written tables, as they are counted first. A query is not compared with rows
    of its own id; fewer than k other rows are all returned. Ties go to the
    smaller id; rows that repeat an id are returned each. Rows with a null id
    or vector take no part, and of queries that repeat an id the one with the
    smallest vector counts. Vectors of different length are compared as if the
    shorter one ended in zeros. Scores must fit 64 bits.
    """
    rows = rows.where(F.col(id_col).isNotNull() & F.col("vector").isNotNull()).select(id_col, "vector")
    queries = queries.where(F.col(id_col).isNotNull() & F.col("vector").isNotNull())
    queries = queries.groupBy(F.col(id_col).alias("query_id")).agg(F.min("vector").alias("query"))
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    block = F.monotonically_increasing_id()
    every_row = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    every_query = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    left = rows.withColumn("row_block", (block % row_blocks).cast("int")).withColumn("query_block", every_query)
    right = queries.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
    right = right.withColumn("row_block", every_row)
    ship_by_value(exact_top_k)

    def score(some_rows: pa.Table, some_queries: pa.Table) -> pa.Table:
        row_ids = some_rows.column(id_col).to_numpy()
        query_ids = some_queries.column("query_id").to_numpy()
        query, row, scores = score_block(row_ids, some_rows.column("vector"), query_ids, some_queries.column("query"), k)
        return pa.table({"query_id": query_ids[query], "vec_id": row_ids[row], "score": scores})

    blocks = ("row_block", "query_block")
    found = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(score, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``exact_top_k`` of the rows that satisfy ``is_query`` against all rows, on components in fixed point."""
    vectors = embeddings.select("vec_id", is_query.alias("is_query"), fixed_point(F.col("embedding"), scale).alias("vector"))
    vectors = RunFolder(embeddings.sparkSession, "top-k").write(vectors.where("vector IS NOT NULL"), "vectors")
    return exact_top_k(vectors, vectors.where("is_query"), k)
