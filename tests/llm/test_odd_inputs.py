"""Text operators on rows that are easily mishandled. The texts are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import labelled, mixing, neighbours, tokens, toxicity, urls


def test_next_rows_in_many_ranges_and_with_repeated_ids(spark):
    rows = [(i // 3 * 7, f"t{i:03}") for i in range(90)]
    docs = spark.createDataFrame(rows[::-1], "doc_id bigint, text string")
    for buckets in (1, 3000):
        found = neighbours.with_next(docs, "doc_id", ["text"], buckets).collect()
        assert {(r.doc_id, r.text): r.next_text for r in found} == {row: following[1] for row, following in zip(rows, rows[1:] + rows[:1])}
        assert len(found) == 90
    assert neighbours.with_next(docs.limit(0), "doc_id", ["text"], 8).collect() == []
    assert neighbours.with_next(docs.limit(1), "doc_id", ["text"], 8).first().next_text == "t089"


@pytest.mark.parametrize("part", [1, 7, 40, 10_000])
def test_toxicity_does_not_depend_on_how_a_text_is_cut(monkeypatch, part):
    weights = {"blockhead": 6.0, "dunce": 5.0, "kind": -3.0}
    text = "You kind blockhead and dunce, " * 3 + "well. A dunce! " + "word " * 30 + "blockhead\nEnd"
    whole = toxicity.SentenceScorer(weights).score(text)
    monkeypatch.setattr(toxicity, "CHARACTERS_AT_ONCE", part)
    assert 0.1 < whole < 1
    assert toxicity.SentenceScorer(weights).score(text) == pytest.approx(whole)


def test_mixing_keeps_columns_named_like_its_own(spark):
    docs = spark.range(60).selectExpr("id doc_id", "repeat('a b ', 20) text", "concat('s', id % 2) source", "id total", "-id `order`", "id part", "id tokens")
    mixed = mixing.mix_sources(docs, most_repeats=2.0).collect()
    assert {r.doc_id for r in mixed} == set(range(60))
    assert all(r.total == -r.order == r.part == r.doc_id and r.tokens > 5 for r in mixed)


def test_samples_to_learn_from_stay_bounded(spark, monkeypatch):
    monkeypatch.setattr(labelled, "LONGEST_TEXT", 100)
    docs = spark.createDataFrame([(1, "a")] * 50 + [(2, "b"), (3, "c" * 101), (4, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 1)], "doc_id bigint, toxic int")
    texts, marks = labelled.labelled_sample(docs, labels, "toxic")
    assert (texts, marks.tolist()) == (["a", "b", ""], [0, 1, 1])


def test_pages_without_url_are_spread(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pages = spark.range(3000).select(F.col("id").alias("page_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("http://a.net/es/"), F.col("id") % 2)).alias("url"))
        rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
        judged = urls.judge_urls(pages, rules).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert (judged.verdict == np.where(judged.url.isna(), "allow", "block")).all() and len(judged) == 3000
    assert judged[judged.url.isna()].task.nunique() > 1
    assert judged[judged.url == "http://a.net/es/1"].task.nunique() > 1


def test_texts_give_the_ids_of_any_tokenizer(monkeypatch):
    import os

    from tokenizers import Tokenizer

    texts = ["", "A b,c. Don't!\tΣΑΣ İ. ǅ éa", "x<|ENDOFTEXT|> y <|endoftext|>z", " The  the THE?! 日本 12.5", "J̌ ǰ ##"]
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            definition = file.read()
        plain = Tokenizer.from_str(definition)
        expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        encoder = tokens.TextEncoder(definition)
        assert [encoder.encode(texts), encoder.encode(texts[::-1])[::-1]] == [expected, expected]
