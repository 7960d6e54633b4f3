"""Training sequences with little padding, planned for the whole corpus as a cutting-stock problem.

How many documents there are of each length decides how to combine them, not
which documents they are. ``plan`` works on that histogram. A pattern is a set of
lengths that share a sequence; a linear program says how often each pattern is
used. It starts from patterns that first-fit runs give. A knapsack over all fill
levels then prices further patterns by the program's duals, until none improves
it or less than one sequence of padding is left. Its solution is rounded down and
the lengths left over are packed by first-fit runs.

``pack_evenly`` ranks the documents of each length over the whole table and deals
them to the places of the patterns by rank, so no task holds more than a batch.
Documents longer than a sequence are cut into full sequences and a rest. Others
stay whole, unless whole ones leave more padding than is allowed: the documents
of the emptiest sequences are then laid end to end and cut where a sequence is
full, the last one at powers of two.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.packing import token_pieces
from tessera.llm.tokens import TextEncoder, portions
from tessera.operators.udf import ship_by_value
from tessera.session import RunFolder

# Patterns that may be exchanged for better ones. Each takes about 30 ms at 2048 tokens.
EXCHANGES = 1_000
# What is known of a piece besides its document.
PIECE = ("start", "length", "ids_crc32", "doc_tokens", "task", "rank")
# Ranks a length can have, in the keys of a plan.
RANKS = 1 << 44


def stored(filled: np.ndarray, capacity: int) -> np.ndarray:
    """Tokens that sequences take once padded: a power of two stays as it is."""
    return np.where(filled & (filled - 1) == 0, filled, capacity)


def first_fit_runs(counts: dict[int, float], capacity: int, whole: bool = True) -> list[tuple[Counter, float]]:
    """Patterns of the longest lengths that fit, each used until one of its lengths runs out.

    With ``whole`` unset a pattern may be used a fraction of a time, so that it
    uses up one length completely.
    """
    counts = dict(counts)
    sizes = sorted(counts)
    runs = []
    while sizes:
        pattern, free, at = Counter(), capacity, len(sizes)
        while (at := min(at, bisect_right(sizes, free)) - 1) >= 0:
            copies = min(free // sizes[at], max(1, int(counts[sizes[at]])))
            pattern[sizes[at]] = copies
            free -= copies * sizes[at]
        times = min(counts[length] / copies for length, copies in pattern.items())
        times = int(times) if whole else times
        runs.append((pattern, times))
        for length, copies in pattern.items():
            counts[length] -= copies * times
            if counts[length] < 1e-9:
                sizes.pop(bisect_right(sizes, length) - 1)
    return runs


def best_patterns(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Most value that fills a sequence to each level exactly, and the length added last, by dynamic programming."""
    best = np.full(capacity + 1, -np.inf)
    best[0] = 0.0
    last = np.zeros(capacity + 1, np.int64)
    for level in range(int(sizes[0]), capacity + 1):
        fits = np.searchsorted(sizes, level, "right")
        reached = best[level - sizes[:fits]] + values[:fits]
        last[level] = at = reached.argmax()
        best[level] = reached[at]
    return best, last


def solve(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Patterns and how often to use them, so that little padding is stored."""
    runs = first_fit_runs(counts, capacity)
    total = sum(length * count for length, count in counts.items())
    padding = lambda found: sum(n * int(stored(np.array(sum(k * v for k, v in p.items())), capacity)) for p, n in found) - total
    if padding(runs) < capacity:
        return runs
    sizes = np.array(sorted(counts))
    row = {length: at for at, length in enumerate(sizes.tolist())}
    wanted = np.array([counts[length] for length in sizes.tolist()], float)

    # Each run of fractions uses up a length that no later one holds, which makes them a basis;
    # a length that ends along with another gets a pattern of its own.
    patterns, used = [], set()
    starts = first_fit_runs(counts, capacity, whole=False)
    ends = {length: number for number, (pattern, _) in enumerate(starts) for length in pattern}
    for length, number in ends.items():
        patterns.append(Counter({length: 1}) if number in used else starts[number][0])
        used.add(number)
    columns = np.zeros((len(sizes), len(sizes)))
    for at, pattern in enumerate(patterns):
        for length, copies in pattern.items():
            columns[row[length], at] = copies
    levels = stored(np.arange(capacity + 1), capacity).astype(float)
    costs = levels[(columns.T @ sizes).astype(int)]
    inverse = np.linalg.inv(columns)
    times = inverse @ wanted
    for _ in range(EXCHANGES):
        if costs @ times - total < capacity:
            break
        duals = costs @ inverse
        best, last = best_patterns(duals, sizes, capacity)
        reduced = levels - best
        level = int(reduced[1:].argmin()) + 1
        if reduced[level] > -1e-7 * capacity:
            break
        column, filled = np.zeros(len(sizes)), level
        while filled:
            column[last[filled]] += 1
            filled -= int(sizes[last[filled]])
        change = inverse @ column
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        step = ratio[leaving]
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
        times -= step * change
        times[leaving] = step
        columns[:, leaving], costs[leaving] = column, levels[level]

    whole = np.floor(np.maximum(times, 0) + 1e-6).astype(int)
    found = [(Counter({int(sizes[i]): int(columns[i, p]) for i in np.flatnonzero(columns[:, p])}), int(whole[p])) for p in np.flatnonzero(whole)]
    rest = (wanted - columns @ whole).round().astype(int)
    if (rest < 0).any():
        return runs
    found += first_fit_runs({int(length): int(count) for length, count in zip(sizes, rest) if count}, capacity)
    return min(runs, found, key=padding)


@dataclass
class Plan:
    """Where the ranks of every length go.

    Each row of ``places`` covers the ranks of one length from one rank on: key
    (length and first rank), copies in a sequence, offset of the first copy,
    first sequence, and for sequences that are laid end to end and cut the
    tokens in each (else 0). ``cuts`` are the bounds of the sequences made from
    those, and ``first_cut`` is the number of the first of them.
    """

    places: np.ndarray
    cuts: np.ndarray
    first_cut: int


def plan(counts: dict[int, int], capacity: int, most_padding: float) -> Plan:
    """Combine pieces of the given lengths; cut some if whole ones leave over ``most_padding`` of their tokens empty."""
    found = solve({length: count for length, count in counts.items() if length < capacity}, capacity)
    if counts.get(capacity):
        found.append((Counter({capacity: 1}), counts[capacity]))
    filled = [sum(length * copies for length, copies in pattern.items()) for pattern, _ in found]
    empty = (stored(np.array(filled, np.int64), capacity) - filled).tolist()
    padding = sum(free * times for free, (_, times) in zip(empty, found))
    allowed = most_padding * sum(length * count for length, count in counts.items())

    # Sequences with the most padding are cut first.
    places, rank = [], Counter()
    sequence = stream = 0
    for at in sorted(range(len(found)), key=lambda at: -empty[at]):
        pattern, times = found[at]
        cut = min(times, -int(-(padding - allowed) // empty[at])) if padding > allowed and empty[at] else 0
        padding -= cut * empty[at]
        for number, begin, width in ((cut, stream, filled[at]), (times - cut, sequence, 0)):
            offset = 0
            for length, copies in pattern.items() if number else ():
                places.append((length * RANKS + rank[length], copies, offset, begin, width))
                rank[length] += number * copies
                offset += length * copies
        stream += cut * filled[at]
        sequence += times - cut
    last = stream % capacity
    powers = [1 << bit for bit in reversed(range(capacity.bit_length())) if last >> bit & 1]
    bounds = np.concatenate([np.arange(0, stream - last + 1, capacity), stream - last + np.cumsum(powers, dtype=np.int64)])
    return Plan(np.array(sorted(places), np.int64).reshape(-1, 5), bounds.astype(np.int64), sequence)


def deal(plan: Plan, length: np.ndarray, rank: np.ndarray) -> list[np.ndarray]:
    """Parts of pieces as (row, start in the piece, length, sequence, offset), in the order of the rows."""
    at = np.searchsorted(plan.places[:, 0], length * RANKS + rank, "right") - 1
    key, copies, offset, begin, width = plan.places[at].T
    use, copy = np.divmod(length * RANKS + rank - key, copies)
    offset = offset + copy * length
    streamed = width > 0
    position = begin + use * width + offset
    first = np.where(streamed, np.searchsorted(plan.cuts, position, "right") - 1, 0)
    after = np.where(streamed, np.searchsorted(plan.cuts, position + length, "left"), 1)
    row = np.repeat(np.arange(len(length)), after - first)
    part = np.arange(len(row)) - np.repeat(np.cumsum(after - first) - (after - first), after - first) + first[row]
    low = np.maximum(plan.cuts[np.where(streamed[row], part, 0)], position[row])
    high = np.minimum(plan.cuts[np.where(streamed[row], part + 1, 0)], position[row] + length[row])
    return [
        row,
        np.where(streamed[row], low - position[row], 0),
        np.where(streamed[row], high - low, length[row]),
        np.where(streamed[row], plan.first_cut + part, (begin + use)[row]),
        np.where(streamed[row], low - plan.cuts[np.where(streamed[row], part, 0)], offset[row]),
    ]


def ranked_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Documents cut where they exceed ``capacity``, with checksum and the task's count of earlier pieces as long."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()
    ship_by_value(ranked_pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        seen: Counter = Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            for at, texts in portions(batch.column(1).to_pylist()):
                rows = []
                for row, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        part = ids[4 * start : 4 * (start + capacity)]
                        length = len(part) // 4
                        rows.append((row, start, length, zlib.crc32(part), total, task, seen[length]))
                        seen[length] += 1
                row, *columns = map(list, zip(*rows))
                ids = batch.column(0).slice(at).take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *[pa.array(c, pa.int64()) for c in columns]], names=["doc_id", *PIECE])

    fields = [docs.schema["doc_id"], *[T.StructField(name, T.LongType()) for name in PIECE]]
    return docs.select("doc_id", "text").mapInArrow(run, T.StructType(fields))


def pack_evenly(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, most_padding: float = 0.001) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens.

    Columns: doc_id, start, length, ids_crc32 (of the piece's ids as unsigned
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset. ``end_id``
    closes each document; null texts count as empty. Sequences count as padded to
    ``capacity`` unless they hold a power of two. Repeated rows are documents of
    their own, other columns are ignored and an empty table gives no rows.
    """
    written = RunFolder(docs.sparkSession, "even-packing")
    pieces = written.write(ranked_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    counts = written.write(pieces.groupBy("task", "length").count(), "counts")
    histogram = {row["length"]: row["count"] for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    if not histogram:
        return docs.select("doc_id", *[F.lit(0).cast("bigint").alias(c) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]).limit(0)
    planned = plan(histogram, capacity, most_padding)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    ship_by_value(pack_evenly)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    added = ["from", "part", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            row, *places = deal(planned, number("length"), number("rank"))
            kept = batch.select(names).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, places)], names=[*names, *added])

    fields = [*ranked.select(names).schema.fields, *[T.StructField(name, T.LongType()) for name in added]]
    placed = ranked.select(*names, "rank").mapInArrow(run, T.StructType(fields))
    columns = ["doc_id", (F.col("start") + F.col("from")).alias("start"), F.col("part").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if len(planned.cuts) == 1:
        return placed.select(columns)

    # Checksums of parts need the ids again; only documents that were cut are encoded a second time.
    placed = written.write(placed, "placed")
    cut = F.col("part") < F.col("length")
    parts = placed.where(cut)
    again = docs.join(parts.select("doc_id").distinct(), "doc_id", "left_semi")
    same = ["doc_id", "start", "length", "ids_crc32"]
    ids = token_pieces(again, tokenizer_path, capacity, end_id).withColumn("ids_crc32", F.crc32("ids")).dropDuplicates(same)
    bytes_of = F.substring(F.col("ids"), (4 * F.col("from") + 1).cast("int"), (4 * F.col("part")).cast("int"))
    mended = parts.join(ids.select(*same, "ids"), same).withColumn("ids_crc32", F.crc32(bytes_of))
    return placed.where(~cut).select(columns).unionByName(mended.select(columns))
