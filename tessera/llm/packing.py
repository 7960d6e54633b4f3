"""Token sequences of bounded length, packed with as little padding as possible.

``token_pieces`` tokenises whole documents and cuts only those that are longer
than one sequence. ``pack`` places pieces into sequences by bin completion:
starting from a best-fit-decreasing packing, a branch-and-bound search builds
one sequence at a time around the largest piece left, tries the fillings that
no other filling dominates, least waste first, and gives up a branch once the
waste so far rules out an improvement.

Pieces are dealt evenly over groups of ``pieces_per_group`` and each group is
packed by one task, so the work scales out and one group costs at most about
one partly filled sequence. Packing needs lengths only: a task holds a few
numbers per piece, whatever the texts.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tokens import TextEncoder, portions
from tessera.operators.udf import ship_by_value
from tessera.session import RunFolder

# Search effort per group: fillings that may be looked at in all, and how many of a bin are sorted at a time.
SEARCH_STEPS = 200_000
FILLINGS_AT_ONCE = 24


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces (id, piece, start, length, ids) of every document's token ids.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers;
    ``start`` counts the document's ids before the piece. ``end_id`` closes each
    document. A document longer than ``max_tokens`` is cut into pieces of that
    length, the last one shorter; others are one piece. Null texts count as
    empty and give one piece holding only ``end_id``. Repeated rows are separate
    documents; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * max_tokens
    ship_by_value(token_pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        for batch in batches:
            for at, texts in portions(batch.column(1).to_pylist()):
                part = batch.slice(at, len(texts))
                encoded = encoder.encode(texts)
                rows, piece, start, ids = [], [], [], []
                for row, code in enumerate(encoded):
                    code += end
                    for number, offset in enumerate(range(0, len(code), width)):
                        rows.append(row)
                        piece.append(number)
                        start.append(offset // 4)
                        ids.append(code[offset : offset + width])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=[id_col, "piece", "start", "length", "ids"],
                )

    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack lengths, longest first, each into the fullest bin that still has room."""
    room: list[int] = []  # distinct free spaces, ascending
    bins_with: dict[int, list[int]] = {}
    bins: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_right(room, length - 1)
        if at == len(room):
            number, free = len(bins), capacity
            bins.append([])
        else:
            free = room[at]
            number = bins_with[free].pop()
            if not bins_with[free]:
                del bins_with[free]
                room.pop(at)
        bins[number].append(length)
        free -= length
        if free:
            if free not in bins_with:
                insort(room, free)
                bins_with[free] = []
            bins_with[free].append(number)
    return bins


def fillings(sizes: list[int], counts: dict[int, int], capacity: int) -> Iterator[tuple[int, tuple[int, ...]] | None]:
    """Undominated ways to fill a bin around the largest length, as (waste, lengths), longest lengths first.

    A filling is dominated when a length still at hand would fit beside it, or
    could take the place of a shorter one in it; None stands for those. ``sizes``
    are the lengths at hand, ascending.
    """
    chosen = [sizes[-1]]
    left = lambda length: counts[length] > chosen.count(length)

    def undominated(waste: int) -> bool:
        for length in set(chosen):
            at = bisect_right(sizes, length)
            while at < len(sizes) and sizes[at] <= length + waste:
                if left(sizes[at]):
                    return False
                at += 1
        return True

    def extend(free: int, top: int) -> Iterator[tuple[int, tuple[int, ...]] | None]:
        """Add lengths of index below ``top``."""
        full = True
        for at in range(min(top, bisect_right(sizes, free)) - 1, -1, -1):
            if left(length := sizes[at]):
                full = False
                chosen.append(length)
                yield from extend(free - length, at + 1)
                chosen.pop()
        if full:
            yield (free, tuple(chosen)) if undominated(free) else None

    return extend(capacity - sizes[-1], len(sizes))


def _least_waste_first(found: Iterator[tuple[int, tuple[int, ...]] | None]) -> Iterator[tuple[int, tuple[int, ...]] | None]:
    """Fillings in sorted portions, with a place for each that was looked at."""
    while portion := list(islice(found, FILLINGS_AT_ONCE)):
        yield from sorted(filter(None, portion))
        yield from [None] * portion.count(None)


def bin_completion(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack lengths into as few bins of ``capacity`` as the search finds.

    The best-fit-decreasing packing is the first incumbent. It is optimal when
    it meets the volume bound, or when each bin holds a length of over half the
    capacity; otherwise a depth-first search completes one bin at a time and
    replaces the incumbent when it needs fewer bins. The search ends with the
    proof that there is no better packing, or after ``SEARCH_STEPS`` fillings.
    """
    best = best_fit_decreasing(lengths, capacity)
    total = sum(lengths)
    fewest = max(-(-total // capacity), sum(2 * length > capacity for length in lengths))
    if max(map(len, best), default=0) > 500:  # pieces this short fill every gap but the last
        return best
    steps = 0
    while len(best) > fewest:
        # Waste that a packing with one bin less can afford.
        spare = (len(best) - 1) * capacity - total
        counts = dict(Counter(lengths))
        sizes = sorted(counts)
        packed: list[tuple[int, tuple[int, ...]]] = []
        searches = [_least_waste_first(fillings(sizes, counts, capacity))]
        while sizes:
            if steps >= SEARCH_STEPS:
                return best
            steps += 1
            found = next(searches[-1], "none")
            if found == "none":  # every filling of this bin failed: undo the one before it
                searches.pop()
                if not packed:
                    return best
                waste, items = packed.pop()
                spare += waste
                for length in items:
                    if length not in counts:
                        counts[length] = 0
                        insort(sizes, length)
                    counts[length] += 1
            elif found and found[0] <= spare:
                packed.append(found)
                spare -= found[0]
                for length in found[1]:
                    counts[length] -= 1
                    if not counts[length]:
                        del counts[length]
                        sizes.pop(bisect_right(sizes, length) - 1)
                if sizes:
                    searches.append(_least_waste_first(fillings(sizes, counts, capacity)))
        best = [list(items) for _, items in packed]
    return best


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every length."""
    order = np.argsort(-lengths, kind="stable")
    waiting: dict[int, list[int]] = {}
    for row in order[::-1].tolist():
        waiting.setdefault(int(lengths[row]), []).append(row)
    full = waiting.pop(capacity, [])
    partly = [int(x) for x in lengths if 0 < x < capacity]
    bins = [[capacity]] * len(full) + bin_completion(partly, capacity)
    waiting[capacity] = full
    number = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    for at, items in enumerate(bins):
        used = 0
        for length in items:
            row = waiting[length].pop()
            number[row], offset[row] = at, used
            used += length
    return number, offset


def pack(
    pieces: DataFrame, capacity: int = 4096, length_col: str = "length", pieces_per_group: int = 50_000
) -> DataFrame:
    """``pieces`` with the sequence they go to (``sequence_id``) and their ``offset`` there.

    Offsets in a sequence are gapless from 0 and its lengths add up to at most
    ``capacity``. ``pieces`` should be a written table, since it is counted
    first. Null lengths and lengths of 0 count as 0 and share the first
    sequence of their group; a length above ``capacity`` is an error. Input
    columns named like the new ones are replaced; all others are kept.
    """
    kept = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-kept.count() // pieces_per_group))
    at = kept.columns.index(length_col)
    ship_by_value(pack)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = list(batches)
        if not group:
            return
        lengths = np.array([x or 0 for b in group for x in b.column(at).to_pylist()], np.int64)
        if len(lengths) and lengths.max() > capacity:
            raise ValueError(f"a piece of {lengths.max()} tokens does not fit a sequence of {capacity}")
        number, offset = place(lengths, capacity)
        number += TaskContext.get().partitionId() << 40
        begin = 0
        for batch in group:
            end = begin + batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(number[begin:end]), pa.array(offset[begin:end])],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )
            begin = end

    schema = T.StructType(
        [*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    return kept.repartition(groups).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its place in a packed sequence and the CRC-32 of its ids.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. The
    ids themselves follow from the text again, so only their checksum is stored.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(RunFolder(docs.sparkSession, "packing").write(narrow, "pieces"), capacity)
