"""Even packing: plans against a search over all packings, and an exact round trip of the token ids."""

import json
import os
import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest

from tessera.llm import cutting, packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def least_stored(lengths, capacity):
    """Fewest stored tokens of any packing of whole pieces."""
    cost = lambda filled: int(cutting.stored(np.array(filled), capacity))

    @lru_cache(None)
    def best(left):
        if not left:
            return 0
        found = []

        def extend(chosen, rest, filled):
            found.append(cost(filled) + best(rest))
            for at, length in enumerate(rest):
                if length <= chosen[-1] and filled + length <= capacity and (at == 0 or rest[at - 1] != length):
                    extend((*chosen, length), rest[:at] + rest[at + 1 :], filled + length)

        extend(left[:1], left[1:], left[0])
        return min(found)

    return best(tuple(sorted(lengths, reverse=True)))


def test_bin_completion_finds_the_fewest_bins():
    pick = random.Random(8)
    for _ in range(300):
        lengths = [pick.randint(1, 19) for _ in range(pick.randint(1, 11))]
        found = packing.bin_completion(lengths, 20)
        assert sorted(x for items in found for x in items) == sorted(lengths) and all(sum(items) <= 20 for items in found)
        assert len(found) == fewest_bins(lengths, 20)


def fewest_bins(lengths, capacity):
    """Over all ways to put each length into a bin that has room or a new one."""
    best = len(lengths)

    def put(at, room):
        nonlocal best
        if len(room) >= best:
            return
        if at == len(lengths):
            best = len(room)
            return
        for free in set(room):
            if free >= lengths[at]:
                left = list(room)
                left.remove(free)
                put(at + 1, [*left, free - lengths[at]])
        put(at + 1, [*room, capacity - lengths[at]])

    put(0, [])
    return best


def stored_by(found, capacity):
    return sum(times * int(cutting.stored(np.array(sum(k * n for k, n in p.items())), capacity)) for p, times in found)


def test_small_plans_are_within_one_sequence_of_the_best():
    pick = random.Random(5)
    for _ in range(120):
        capacity = pick.choice([10, 13, 16])
        lengths = [pick.randint(1, capacity - 1) for _ in range(9)]
        found = cutting.solve(dict(Counter(lengths)), capacity)
        used = sum((Counter({k: n * times for k, n in p.items()}) for p, times in found), Counter())
        assert used == Counter(lengths)
        best = least_stored(lengths, capacity)
        assert best <= stored_by(found, capacity) <= best + capacity


def test_linear_program_beats_first_fit_where_that_wastes():
    counts = {44: 300, 30: 300, 26: 300, 33: 400, 34: 200}
    runs = stored_by(cutting.first_fit_runs(counts, 100), 100)
    found = stored_by(cutting.solve(counts, 100), 100)
    total = sum(length * count for length, count in counts.items())
    assert total <= found <= total + 200 < runs


def test_every_token_is_dealt_to_one_place():
    pick = np.random.default_rng(1)
    for capacity, high in ((64, 40), (64, 65), (100, 60)):
        length = pick.integers(1, min(high, capacity) + 1, 500)
        length[:200] = 35  # two of these never share a sequence
        rank = np.zeros_like(length)
        for value in set(length.tolist()):
            rank[length == value] = np.arange((length == value).sum())
        planned = cutting.plan(dict(Counter(length.tolist())), capacity, 0.001)
        row, start, part, sequence, offset = cutting.deal(planned, length, rank)
        assert (part > 0).all()
        assert np.bincount(row, part).tolist() == length.tolist()
        order = np.lexsort((start, row))
        follows = np.diff(row[order]) == 0
        assert (start[order][1:][follows] == (start + part)[order][:-1][follows]).all()
        order = np.lexsort((offset, sequence))
        follows = np.diff(sequence[order]) == 0
        assert (offset[order][1:][follows] == (offset + part)[order][:-1][follows]).all()
        filled = np.bincount(sequence, part).astype(int)
        assert filled.max() <= capacity and (offset[order][np.r_[True, ~follows]] == 0).all()
        filled = filled[filled > 0]
        assert cutting.stored(filled, capacity).sum() <= 1.001 * length.sum()


@pytest.mark.parametrize("rows", [0, 40])
def test_pieces_give_back_the_ids(spark, rows):
    from tokenizers import Tokenizer

    pick = random.Random(2)
    texts = {i: " ".join(pick.choices(["The", "cat's", "sat.", "ä", "12", "on"], k=pick.choice([0, 3, 40, 130, 400]))) for i in range(rows)}
    table = [(i, t if i % 9 else None, "kept away") for i, t in texts.items()]
    table += table[5:8]  # repeated rows are further documents
    docs = spark.createDataFrame(table, "doc_id bigint, text string, length string")
    found = cutting.pack_evenly(docs, TOKENIZER, 128).collect()
    with open(TOKENIZER, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(json.dumps(json.load(file)))
    pieces = Counter()
    for row in found:
        text = texts[row.doc_id] if row.doc_id % 9 else ""
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert len(ids) == row.doc_tokens
        assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4").tobytes())
        pieces[row.doc_id] += row.length
        if row.start + row.length == len(ids):
            pieces[row.doc_id, "ends"] += 1
    assert all(pieces[i, "ends"] == sum(r[0] == i for r in table) for i in texts)
    assert all(pieces[r.doc_id] == r.doc_tokens * pieces[r.doc_id, "ends"] for r in found)
    filled = Counter()
    for row in found:
        filled[row.sequence_id] += row.length
    assert all(n <= 128 for n in filled.values())
    assert sum(int(cutting.stored(np.array(n), 128)) for n in filled.values()) <= 1.001 * sum(filled.values())
