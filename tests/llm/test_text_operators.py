"""The text operators against brute-force versions and exact round trips, on small rows made up here.

The chat turns, insults and broken texts below are invented for the tests.
"""

import hashlib
import json
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import chat, components, imatch, language, mixing, packing, quality, simhash, topk, toxicity, urls
from tessera.session import RunFolder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(words))


# Chat formatting


def test_turns_with_control_strings_come_back_exactly(spark):
    said = [("user", "\\### Assistant: </turn> ok"), ("assistant", "a\\</turn>\n### b\\\\"), (None, None), ("a:b\\", ""), ("assistant", "é😀")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(chat.canonical_turns(rows, "conv_id", "turn"))
    row = formatted.select(chat.read_turns(F.col("text")).alias("turns"), chat.learned_texts(F.col("text"), F.col("loss_spans")).alias("learned")).first()
    assert [tuple(t) for t in row["turns"]] == [(r or "", t or "") for r, t in said]
    assert row["learned"] == [said[1][1], said[4][1]]


def test_layouts_are_found_by_their_fields(spark):
    nested = spark.createDataFrame(
        [(1, [("human", "hi"), ("gpt", "yo")], "x")], "id int, conversations array<struct<from: string, value: string>>, extra string"
    )
    columns = spark.createDataFrame([(1, "add", None, "3"), (2, "add", "1 2", "3")], "id int, instruction string, input string, output string")
    read = lambda df: [(r.conversation, r.role, r.text) for r in chat.canonical_turns(df, "id").orderBy("conversation", "part").collect()]
    assert read(nested) == [(1, "user", "hi"), (1, "assistant", "yo")]
    assert read(columns) == [(1, "user", "add"), (1, "assistant", "3"), (2, "user", "add"), (2, "user", "1 2"), (2, "assistant", "3")]
    with pytest.raises(ValueError, match="no layout"):
        chat.canonical_turns(spark.range(1), "id")


# Packing


def test_packing_fills_sequences_without_gaps_or_overlaps(spark):
    pick = random.Random(1)
    lengths = [pick.randint(1, 100) for _ in range(500)] + [100, 100, None]
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id int, length bigint, offset string")
    placed = packing.pack(rows, capacity=100).collect()
    assert len(placed) == len(lengths)
    sequences = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"] or 0))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) <= 1.02 * max(-(-sum(n or 0 for n in lengths) // 100), sum((n or 0) > 50 for n in lengths))


def test_bin_completion_beats_best_fit_where_that_is_not_optimal():
    lengths = [2, 2, 6, 3, 2, 4, 5, 6]
    assert len(packing.best_fit_decreasing(lengths, 10)) == 4
    bins = packing.bin_completion(lengths, 10)
    assert len(bins) == 3 and sorted(sum(bins, [])) == sorted(lengths) and all(sum(b) <= 10 for b in bins)


def test_token_pieces_equal_whole_text_encoding(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's the end. The END, of 3.14...", None, "", "Éá ß\tx\r\ny  z", "<|ENDOFTEXT|> a<|endoftext|>b.", prose(3, 300)]
    own = tokenizers.Tokenizer.from_file(path)
    pieces = packing.token_pieces(documents(spark, enumerate(texts)), path, max_tokens=50).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        mine = [p for p in pieces if p["doc_id"] == i]
        assert np.frombuffer(b"".join(p["ids"] for p in mine), "<u4").tolist() == ids
        assert [p["start"] for p in mine] == list(range(0, len(ids), 50))


# Top-k search


def test_top_k_equals_brute_force_with_ties(spark):
    pick = random.Random(2)
    vectors = {i: [pick.choice([0, 0, 1, -2, 3]) for _ in range(6)] for i in range(80)}
    rows = spark.createDataFrame(list(vectors.items()) + [(None, [1] * 6), (99, None)], "vec_id bigint, vector array<bigint>")
    got = topk.exact_top_k(rows, rows.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect()
    for q in range(0, 80, 10):
        score = lambda i: sum(a * b for a, b in zip(vectors[q], vectors[i]))
        best = sorted((i for i in vectors if i != q), key=lambda i: (-score(i), i))[:5]
        assert [(r["vec_id"], r["score"]) for r in got if r["query_id"] == q] == [(i, score(i)) for i in best]


def test_vectors_with_null_or_infinite_parts_take_no_part(spark):
    rows = spark.createDataFrame(
        [(0, [1.0, -0.5]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [0.0001, 1.0])],
        "vec_id bigint, embedding array<float>",
    )
    got = topk.search_embeddings(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 5, -512 * 1024)]


# SimHash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs_comparison(spark):
    texts = [prose(i) for i in range(30)] + [prose(i) + " end" for i in range(15)] + [prose(3), prose(3), None, "", "one", "One  "]
    rows = documents(spark, [(100 - i, t) for i, t in enumerate(texts)])
    prints = {100 - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(rows).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert sorted(r["doc_id"] for r in simhash.one_per_group(rows.union(rows)).collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_pair_within_the_radius_meets_under_some_mask(radius):
    masks = simhash.covering_masks(list(range(64)), radius)
    pick = random.Random(radius)
    for _ in range(2000):
        apart = sum(1 << b for b in pick.sample(range(64), radius))
        assert any(not mask & apart for mask in masks)


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", 4)
    values = [1 << i for i in range(20)] + [7 << 40, 1 << 63, 0b1111 << 50]
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    run = RunFolder(spark, "test")
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    linked = components.connected_components(simhash.near_links(prints, 2, run), run).collect()
    # Single bits differ by two; the two wide patterns are far from everything.
    assert {r["node"] for r in linked} | {r["root"] for r in linked} == set(values) - {7 << 40, 0b1111 << 50}
    assert len({r["root"] for r in linked}) == 1


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 7), (200, 201), (201, 200)]
    run = RunFolder(spark, "test")
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"), run).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 201: 200}
    empty = spark.createDataFrame([], "a bigint, b bigint")
    assert components.connected_components(empty, RunFolder(spark, "test")).count() == 0


# URL rules


def test_longest_rule_wins_and_others_fall_to_the_default(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("www.B.com", "/x/y", "allow"), ("net", "", "block"), (None, "/", "block")]
    cases = {
        "http://b.com/x/1": ("b.com/x/", "block"),
        "http://a.b.COM/x/1?q#f": ("b.com/x/", "block"),
        "https://www.b.com/x/yz": ("www.b.com/x/y", "allow"),
        "https://b.com": (None, "allow"),
        "https://notb.com/x/": ("com/", "allow"),
        "ftp://net?x": ("net", "block"),
        "b.com/x/1": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
        "http://x.org/" + "a/" * 20000: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*cases, "http://b.com/x/1"])], "page_id int, url string, host string")
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(cases) + 1
    assert all((r["rule"], r["verdict"]) == cases[r["url"]] for r in got)
    assert urls.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).where("verdict = 'allow'").count() == len(got)


# Mixing


def test_sources_get_their_share_and_no_document_is_lost(spark):
    rows = [(i, "a " * 9 + "b", "en", "big" if i < 800 else "small" if i < 1000 else None, 1) for i in range(1100)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, most_repeats=3.0)
    found = {r["source"]: (r["n"], r["ids"]) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert found["big"] == (800, 800)
    assert found[None][1] == 100 and abs(found[None][0] - 300) <= 1
    share = 200 * 4 ** (np.log(3) / np.log(8))  # exponent 1 - ln 3 / ln 8
    assert found["small"][1] == 200 and abs(found["small"][0] - share) <= 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_tokens_grow_with_the_text_in_every_script(spark):
    texts = ["今天天气很好" * 100, "สวัสดีครับ" * 100, "one\ttwo\n" * 100, "31415 " * 100, None, "", " \n\u3000"]
    rows = documents(spark, enumerate(texts))
    found = [r["tokens"] for r in mixing.mix_sources(rows, budget=None).where("pass = 0").orderBy("doc_id").collect()]
    assert found == [774, 1290, 258, 500, 1, 1, 1]


def test_entropy_target_is_met(spark):
    sources = spark.createDataFrame([(900, 0.9), (60, 0.06), (40, 0.04)], "tokens bigint, share double")
    mix = mixing.find_mix(sources, entropy=0.9)
    weights = np.array([0.9, 0.06, 0.04]) ** mix.exponent
    weights /= weights.sum()
    assert 0.9 <= -(weights * np.log(weights)).sum() < 0.9001


# Classifiers


def test_quality_learns_and_takes_any_text(spark):
    rows = [(i, prose(i) if i % 2 else " | ".join(prose(i).split())) for i in range(400)]
    docs = documents(spark, rows + [(1000, None), (1001, ""), (1002, "x" * 100_000)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(400)] + [(7, None, None)], "doc_id bigint, quality int, toxic int")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    got = {r["doc_id"]: r for r in quality.score_documents(docs, labels, held_out).collect()}
    assert len(got) == 403 and all(0 <= r["score"] <= 1 for r in got.values())
    test = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([got[i]["predicted"] == i % 2 for i in test]) >= 0.95
    assert quality.score_documents(docs, labels.limit(0), held_out).where("score = 0.5").count() == 403


@pytest.mark.parametrize("labels", [[], [(1, None, 0)], [(99, 1, 0), (98, 0, 0)], [(1, 0, 0)]])
def test_documents_stay_when_no_labels_tell_good_from_poor(spark, scratch, labels):
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_poor(spark, documents(spark, [(i, prose(i)) for i in range(5)]), scratch).count() == 5


def test_toxic_sentences_are_found_from_document_labels(spark):
    def text(i):
        sentences = [prose(10 * i + k, 8) for k in range(6)]
        if i % 3 == 0:
            sentences[i % 6] += " blockhead"
        return ". ".join(sentences) + "."

    docs = documents(spark, [(i, text(i)) for i in range(600)] + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], "doc_id bigint, quality int, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_documents(docs, labels, F.col("doc_id") >= 300).collect()}
    test = range(300, 600)
    assert np.mean([got[i]["predicted"] == (i % 3 == 0) for i in test]) >= 0.97
    for i in (300, 303):
        spans = [text(i)[s["start"] : s["start"] + s["length"]] for s in got[i]["sentences"]]
        assert any("blockhead" in s for s in spans)
    assert got[1000]["score"] == got[1001]["score"] == 0


# Language


def test_languages_are_told_apart_by_their_letters(spark):
    words = {"aa": "kata bako tako", "bb": "zürö müzö röz"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=9)), lang, "s", 1) for i in range(40) for lang in [["aa", "bb"][i % 2]]]
    odd = [(100, None, "aa", "s", 0), (101, "12 !?", None, "s", 0), (102, "", "bb", "s", 0)]
    got = {r["doc_id"]: r for r in language.predict_languages(spark.createDataFrame(rows + odd, DOCS), F.col("doc_id") % 5 == 0).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang, _, _ in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (100, 101, 102))


def test_ngrams_do_not_depend_on_how_a_text_is_cut(monkeypatch):
    letters = language.letter_table()
    text = "Ab, ab  c. " * 5
    whole = language.count_ngrams(text, letters)
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", size)
        assert all(map(np.array_equal, language.count_ngrams(text, letters), whole))


# I-Match


def test_fingerprints_are_equal_for_equal_texts_and_near_for_edited_ones(spark):
    texts = [prose(i, 200) for i in range(40)]
    edited = [t.rsplit(" ", 20)[0] for t in texts]
    docs = documents(spark, [*enumerate(texts), *enumerate(edited, 100), (200, texts[0]), (201, None), (202, ""), (203, "!")])
    prints = imatch.with_fingerprint(docs, "text", imatch.lexicon(docs, least_idf=0.5)).select("doc_id", "fingerprint")
    a, b = prints.alias("a"), prints.alias("b")
    near = imatch.likeness(F.col("a.fingerprint"), F.col("b.fingerprint"))
    likeness = lambda apart: [r[0] for r in a.join(b, F.col("b.doc_id") == F.col("a.doc_id") + apart).where("a.doc_id < 39").select(near).collect()]
    assert min(likeness(100)) > 0.4 and max(likeness(1)) < 0.2
    found = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert found[0] == found[200] and found[201] == found[202] != found[203]


def test_near_copies_of_a_much_copied_text_stay_alike(spark):
    """A third of the texts are copies or near copies of one, made up here."""
    much = prose(1000, 200)
    others = [prose(i, 200) for i in range(60)]
    near = [f"{much} {word}" for word in prose(2000, 15).split()]
    ended = [much.rsplit(" ", 50)[0] + " " + " ".join(t.split()[:50]) for t in others[:10]]
    docs = documents(spark, enumerate([much] * 10 + near + ended + others))
    prints = imatch.with_fingerprint(docs, "text", imatch.lexicon(docs)).select("doc_id", "fingerprint")
    first = prints.where("doc_id = 0").select(F.col("fingerprint").alias("first"))
    found = {r[0]: r[1] for r in prints.crossJoin(first).select("doc_id", imatch.likeness(F.col("fingerprint"), F.col("first"))).collect()}
    assert min(found[i] for i in range(10, 25)) > 0.8
    assert min(found[i] for i in range(25, 35)) > 0.3
    assert max(found[i] for i in range(35, 95)) < 0.2


def test_whole_result_digest_is_stable(spark):
    """The same rows in another order and partitioning give the same groups and scores."""
    docs = documents(spark, [(i, prose(i % 20)) for i in range(60)])
    digest = lambda df: hashlib.sha256(json.dumps(sorted(map(list, simhash.near_duplicates(df).collect()))).encode()).hexdigest()
    assert digest(docs) == digest(docs.repartition(5).orderBy(F.desc("doc_id")))
