"""From raw documents to packed training sequences.

Toxic and poor documents go, one document of each group of near duplicates
stays, sources are mixed to even weights and the result is packed. Every stage
is a function of (spark, docs, folder); its result is written and read back, so
a lost executor never sets the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, packing, quality, simhash, toxicity
from tessera.llm.jobs import tokenizer_path
from tessera.session import RunFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    weights = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), weights)["score"] < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least 0.7; all of them if the labels at hand do not show both good and poor ones."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    if not model.effect.any():
        return docs
    return docs.where(quality.score(F.col("text"), model) >= 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits."""
    return simhash.one_per_group(docs, shingle=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with those of small sources repeated, each at least once and no source more than twice."""
    return mixing.mix_sources(docs, most_repeats=2.0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's documents."""
    written = RunFolder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written.write(stage(spark, docs, folder), f"stage-{number}")
        written.remove(f"stage-{number - 1}")
    return docs
