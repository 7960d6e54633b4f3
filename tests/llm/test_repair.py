"""Repair of conversations, against a plain search over all edits. The turns are made up for the test."""

import hashlib
import itertools
import random
from functools import lru_cache

from tessera.llm import repair

TURNS = "conv_id bigint, turn bigint, role string, text string, place string"


def best_by_search(codes):
    """(cost, audit) over every sequence of edits, with the grammar as a small automaton."""
    step = {("start", "s"): "system", ("start", "u"): "half", ("system", "u"): "half", ("half", "a"): "pair", ("pair", "u"): "half"}

    @lru_cache(None)
    def best(row, state, inserted=0):
        found = []
        if row == len(codes) and state in ("start", "pair"):
            found.append((0, ""))
        options = []
        if inserted < 3:
            options += [(2, "I", x, row, inserted + 1) for x in "ua"]
        if row < len(codes):
            code = codes[row]
            found.append(tuple(map(sum, zip((3,), best(row + 1, state)[:1]))) + ("D" + best(row + 1, state)[1],))
            if code != "x":
                cut = int(code.isupper() or code == ":")
                options += [(cut, "K", code.lower(), row + 1, 0)] + [(2 + cut, "R", x, row + 1, 0) for x in "ua"]
        for cost, edit, letter, after, count in options:
            if (state, letter) in step:
                rest = best(after, step[state, letter], count)
                found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=(10**9, ""))

    return best(0, "start")


def test_edits_equal_a_search_over_all(monkeypatch):
    for block in (64, 3, 1):
        monkeypatch.setattr(repair, "BLOCK", block)
        for length in range(4):
            for codes in itertools.product("suaUx.", repeat=length):
                assert repair.cheapest_edits("".join(codes)) == best_by_search("".join(codes)), (block, codes)
        pick = random.Random(block)
        for _ in range(100):
            codes = "".join(pick.choices("suaSUA.:x", weights=(1, 9, 9, 1, 2, 2, 1, 1, 2), k=pick.randint(5, 150)))
            assert repair.cheapest_edits(codes) == best_by_search(codes), (block, codes)


def report(spark, rows):
    table = spark.createDataFrame([(*r, "kept away") for r in rows], TURNS)
    return {r.conv_id: r for r in repair.repair_report(table).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_edits_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 2, "user", "Hi."), (1, 5, "user", "More"), (1, 6, "assistant", " \n")]
    rows += [(2, None, None, None), (3, 4, "system", "Be kind."), (3, None, "user", "So?"), (4, 1, "assistant", "Well."), (4, 1, "assistant", "Well.")]
    found = report(spark, rows)
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 1, 9, "KKDDD")
    assert one.repaired_sha256 == digest("user:Hi.", "assistant:Yes.")
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit) == (0, 1, 3, "D")
    assert found[2].repaired_sha256 == digest()
    assert (found[3].audit, found[3].illegal) == ("KR", 1)
    assert found[3].repaired_sha256 == digest("user:So?", "assistant:Be kind.")
    assert (found[4].duplicate, found[4].cost, found[4].audit, found[4].gaps) == (1, 5, "IKD", 0)
    assert found[4].repaired_sha256 == digest("user:", "assistant:Well.")


def test_no_turns_give_no_rows(spark):
    assert report(spark, []) == {}


def test_long_conversation_is_repaired_whole(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i % 7]
    found = report(spark, rows)[1]
    codes = "".join("ua"[i % 2] for i in range(3000) if i % 7)
    assert (found.cost, found.audit) == repair.cheapest_edits(codes)
    assert found.gaps == 3000 - 1 - len(rows)
