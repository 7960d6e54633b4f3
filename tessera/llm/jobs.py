"""The text operators applied to a data folder.

Each job is a function of (spark, folder); the folder holds one Parquet table
each for documents, labels, pages and embeddings. Jobs that tokenise find the
vocabulary in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import cutting, language, mixing, packing, quality, simhash, topk, toxicity, urls

# Hosts and path prefixes of the crawl policy, with what becomes of their pages.
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` shares dealt by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def evenly_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens, planned for all documents at once."""
    return cutting.pack_evenly(_table(spark, folder, "documents"), tokenizer_path())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings by inner product for every hundredth one, exactly."""
    return topk.search_embeddings(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the crawl policy says about every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of every document in a mix that reads no source more than twice."""
    texts = F.col("text")
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", mixing.estimated_tokens(texts).alias("counted"), F.xxhash64(texts).alias("text")
    )
    mixed = mixing.mix_sources(docs, most_repeats=2.0, tokens=F.col("counted"))
    return mixed.select("doc_id", "source", "tokens", "pass", "block", "place")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    return quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _share(4, 2))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the known languages is held out."""
    return language.predict_languages(_table(spark, folder, "documents"), _share(3, 1))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending sentences of every document; a fifth of the labels is held out."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _share(5, 0))
