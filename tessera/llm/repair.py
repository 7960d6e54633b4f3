"""Repair of conversations whose turns do not alternate.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. ``find_edits`` finds the cheapest edits
that make a conversation well-formed by aligning its turns to the grammar string
``uaua...`` (or ``suaua...``) with the Wagner-Fischer recurrence. All feasible
lengths of that string are prefixes of each other, so one table serves them all.
A quick repair gives a first cost, and cells that lie further off the diagonal
than that cost can pay for are left out (Ukkonen's band). Of equally cheap edits
those with the least audit text are taken.

Costs: keeping a turn 0, giving it the role user or assistant 2, deleting it 3,
inserting an empty user or assistant turn 2, and 1 for every truncated turn that
stays. Blank turns and repeated ones must go.

Long conversations are aligned in blocks of turns, from the last to the first;
a block needs to know only what each state of the grammar costs behind it. A task
therefore holds one short code per turn, and texts only pass through it.

Turns are ordered by turn number, nulls first, ties by role and text. Null roles
and texts count as one space. Rows that repeat another row are repeated turns. An
empty table gives no rows; columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.digests import digest_runs
from tessera.operators.udf import ship_by_value
from tessera.session import RunFolder

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States of the grammar: nothing said yet, a complete pair, a user turn without answer, only a system turn.
START, PAIR, HALF, SYSTEM = range(4)
# Inserted turns that end a conversation in each state.
CLOSING = ("", "", "I", "II")

BLOCK = 64
NEVER = 1 << 40

# Codes of turns: the role's initial (a dot for others), upper case if truncated, or a cross if the turn must go.
MUST_GO = "x"


def _targets(state: int, length: int) -> list[tuple[str, list[int]]]:
    """Grammar strings from ``state`` on, with the state after each of their prefixes."""
    pairs = lambda first: [(HALF, PAIR)[(i + first) % 2] for i in range(length)]
    if state == HALF:
        return [(("au" * length)[:length], [HALF, *pairs(1)])]
    plain = ("ua" * length)[:length]
    if state == START:
        return [(plain, [START, *pairs(0)]), ("s" + plain, [START, SYSTEM, *pairs(0)])]
    return [(plain, [state, *pairs(0)])]


def _place(code: str, letter: str) -> int:
    """Cost of a turn standing at a letter of the grammar string, kept or with a new role."""
    if code == MUST_GO:
        return NEVER
    cut = TRUNCATED if code.isupper() or code == ":" else 0
    if code.lower() == letter:
        return cut
    return NEVER if letter == "s" else REROLE + cut


def _quick_cost(codes: str, target: str, after: list[int], behind: tuple[int, ...]) -> int:
    """Cost of placing every turn that can stand at the next letter and deleting the others."""
    cost = at = 0
    for code in codes:
        placed = _place(code, target[at])
        if placed < NEVER:
            cost, at = cost + placed, at + 1
        else:
            cost += DELETE
    return cost + behind[after[at]]


def _align(codes: str, target: str, after: list[int], behind: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, audit and last state of the cheapest edits that turn ``codes`` into a prefix of ``target``."""
    turns = len(codes)
    spare = _quick_cost(codes, target, after, behind) - min(behind)
    deleted, inserted = spare // DELETE, spare // INSERT
    width = len(target)
    table = [[NEVER] * (width + 2) for _ in range(turns + 1)]
    for at in range(max(0, turns - deleted), min(width, turns + inserted) + 1):
        table[turns][at] = behind[after[at]]
    for row in range(turns - 1, -1, -1):
        line, below, code = table[row], table[row + 1], codes[row]
        for at in range(min(width - 1, row + inserted), max(0, row - deleted) - 1, -1):
            cost = min(DELETE + below[at], _place(code, target[at]) + below[at + 1])
            if target[at] != "s":
                cost = min(cost, INSERT + line[at + 1])
            line[at] = cost

    audit = []
    row = at = 0
    while row < turns:  # the first letter of D, I, K, R that costs no more than the best
        best, letter = table[row][at], target[at]
        placed = _place(codes[row], letter)
        if DELETE + table[row + 1][at] == best:
            audit.append("D")
            row += 1
        elif letter != "s" and INSERT + table[row][at + 1] == best:
            audit.append("I")
            at += 1
        else:
            audit.append("K" if codes[row].lower() == letter else "R")
            row, at = row + 1, at + 1
    return table[0][0], "".join(audit), after[at]


def _block_edits(codes: str, state: int, behind: tuple[int, ...], last: bool) -> tuple[int, str, int]:
    """Cheapest edits of one block entered in ``state``; ``behind`` says what each state costs after it."""
    found = []
    for target, after in _targets(state, 3 * len(codes) + 4):
        cost, audit, end = _align(codes, target, after, behind)
        found.append((cost, audit + (CLOSING[end] if last else ""), end))
    return min(found)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits of a conversation given by the codes of its turns."""
    behind = tuple(INSERT * len(letters) for letters in CLOSING)
    blocks = []
    for begin in reversed(range(0, len(codes), BLOCK)):
        part = codes[begin : begin + BLOCK]
        least = min(behind)
        rest = tuple(cost - least for cost in behind)
        edits = [_block_edits(part, state, rest, begin + BLOCK >= len(codes)) for state in range(4)]
        behind = tuple(least + cost for cost, _, _ in edits)
        blocks.append([(audit, end) for _, audit, end in edits])
    state, audit = START, []
    for edits in reversed(blocks):
        letters, state = edits[state]
        audit.append(letters)
    return behind[START], "".join(audit)


def ordered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """(conversation, place, turn, role, text, fault, code) of every turn, counted from 1 in each conversation.

    ``fault`` is the first that fits of blank, duplicate (role and text were
    said before) and truncated (the last visible character ends no sentence).
    """
    said = turns.select(
        conversation,
        F.col(turn).alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    order = Window.partitionBy(conversation).orderBy("turn", "role", "text")
    same = Window.partitionBy(conversation, "role", "text").orderBy("turn")
    # The second window finds its rows already together, by conversation.
    numbered = said.withColumn("place", F.row_number().over(order)).withColumn("said", F.row_number().over(same))
    visible = F.rtrim(F.col("text"), F.lit(" \t\n\u000b\f\r"))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("said") > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial)
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.coalesce(F.upper(known), F.lit(":")))
        .otherwise(F.coalesce(known, F.lit(".")))
    )
    return numbered.withColumn("fault", fault).withColumn("code", code).drop("said")


def find_edits(ordered: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its cheapest edits.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns that the
    grammar does not allow, and ``audit`` names the edits in order: (K)eep,
    (R)erole, (D)elete, (I)nsert.
    """
    conversation = ordered.columns[0]
    ship_by_value(find_edits)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    allowed = {"su", "ua", "au"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = lambda: {"codes": [], "turns": 0, "first": None, "last": None, "role": None, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        current, seen, started = None, empty(), False
        repaired = lru_cache(50_000)(cheapest_edits)  # many conversations have the same roles and faults

        def finished() -> tuple:
            gaps = 0 if seen["last"] is None else seen["last"] - seen["first"] + 1 - seen["turns"]
            cost, audit = repaired("".join(seen["codes"]))
            return (current, gaps, seen["blank"], seen["duplicate"], seen["truncated"], seen["illegal"], cost, audit)

        for batch in batches:
            done = []
            for name, turn, initial, fault, code in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or name != current:
                    if started:
                        done.append(finished())
                    current, seen, started = name, empty(), True
                if turn is not None and turn != seen["last"]:
                    seen["first"] = turn if seen["first"] is None else seen["first"]
                    seen["last"] = turn
                    seen["turns"] += 1
                if fault:
                    seen[fault] += 1
                if seen["role"] is not None and seen["role"] + initial not in allowed:
                    seen["illegal"] += 1
                seen["role"] = initial
                seen["codes"].append(code)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=labels)
        if started:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(finished(), types)], names=labels)

    id_type = ordered.schema[conversation].dataType
    types = [to_arrow_type(id_type), *[pa.int64()] * len(names), pa.string()]
    labels = [conversation, *names, "audit"]
    schema = T.StructType(
        [T.StructField(conversation, id_type), *[T.StructField(n, T.LongType()) for n in names], T.StructField("audit", T.StringType())]
    )
    rows = ordered.select(conversation, "place", F.col("turn").cast("bigint"), F.substring("role", 1, 1).alias("initial"), "fault", "code")
    together = rows.repartition(conversation).sortWithinPartitions(conversation, "place")
    return together.drop("place").mapInArrow(run, schema)


def apply_edits(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """(conversation, role, text) of the repaired turns, each conversation's together and in order in one partition.

    ``edits`` holds the audits that ``find_edits`` gave for the same turns.
    """
    conversation = ordered.columns[0]
    ship_by_value(apply_edits)
    audits = edits.select(conversation, F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = audits.unionByName(ordered.select(conversation, "place", "role", "text"))
    together = rows.repartition(conversation).sortWithinPartitions(conversation, "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, before = "", 0, ""
        for batch in batches:
            rows = []

            def say(name, role: str, text: str) -> None:
                nonlocal before
                rows.append((name, role, text))
                before = role[:1]

            expected = lambda: "assistant" if before == "u" else "user"
            for name, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    audit, at, before = text, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        say(name, role if edit == "K" else expected(), text)
                while at < len(audit) and audit[at] == "I":
                    say(name, expected(), "")
                    at += 1
            if rows:
                types = [batch.schema.types[0], pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[conversation, "role", "text"])

    schema = T.StructType(
        [ordered.schema[conversation], T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]
    )
    return together.mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Faults, cheapest edits and the SHA-256 of the repaired ``role:text`` lines of every conversation."""
    written = RunFolder(turns.sparkSession, "conversation-repair")
    ordered = written.write(ordered_turns(turns, conversation, turn), "turns")
    edits = written.write(find_edits(ordered), "edits")
    repaired = apply_edits(ordered, edits).withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = digest_runs(repaired, conversation, "line", "\n").select(F.col(conversation).alias("of"), F.col("sha256").alias("repaired_sha256"))
    nothing = F.sha2(F.lit(""), 256)
    return (
        edits.join(digests, F.col(conversation).eqNullSafe(F.col("of")), "left")
        .drop("of")
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
    )
