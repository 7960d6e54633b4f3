"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent 1- to 3-grams of letters, most frequent
first, with one blank standing for everything between two words. A document is
given the language whose profile is nearest by out-of-place distance: the sum,
over the document's own most frequent n-grams, of how far each is from its rank
in the language's profile, at most the profile's length.

Profiles are counted over all documents of known language: tasks add up n-gram
counts per language and Spark sums them, so only counts travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tessera.operators.udf import ship_by_value

PROFILE_LENGTH = 300
UNKNOWN = "und"
# Characters counted at a time, so that very long texts need little memory.
CHARACTERS_AT_ONCE = 1_000_000
_BLANK = 32


def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _merge(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams, where = np.unique(grams, return_inverse=True)
    return grams, np.bincount(where, counts, len(grams)).astype(np.int64)


def count_ngrams(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct 1- to 3-grams, coded as numbers, and their counts; empty without a letter."""
    parts = []
    tail = np.array([_BLANK], np.uint64)
    text = text or ""
    for at in range(0, len(text), CHARACTERS_AT_ONCE):
        piece = text[at : at + CHARACTERS_AT_ONCE].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letters[codes], codes, _BLANK).astype(np.uint64)
        codes = np.concatenate([tail, codes])
        known = len(tail)
        if at + CHARACTERS_AT_ONCE >= len(text):
            codes = np.append(codes, np.uint64(_BLANK))
        # One blank for everything between words; the tail is kept as it was.
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)
        codes = codes[keep]
        one = codes[known:]
        two = codes[max(0, known - 1) :]
        three = codes[max(0, known - 2) :]
        grams = np.concatenate(
            [one[one != _BLANK], two[:-1] << np.uint64(21) | two[1:], three[:-2] << np.uint64(42) | three[1:-1] << np.uint64(21) | three[2:]]
        )
        parts.append(np.unique(grams, return_counts=True))
        tail = codes[-2:]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams, counts = parts[0] if len(parts) == 1 else _merge(*map(np.concatenate, zip(*parts)))
    some = grams >> np.uint64(21) != 0
    has_letter = len(grams) > some.sum()
    return (grams, counts) if has_letter else (grams[:0], counts[:0])


def most_frequent(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by code."""
    if len(grams) > length:
        reach = np.partition(counts, len(counts) - length)[len(counts) - length]
        often = counts >= reach
        grams, counts = grams[often], counts[often]
    return grams[np.lexsort((grams, -counts))[:length]]


def learn_profiles(docs: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """Profile of each non-null ``lang`` from all its texts.

    Languages without a letter in any text get no profile. The result holds at
    most ``length`` numbers per language.
    """
    ship_by_value(learn_profiles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(count_ngrams(text, letters))
            for lang, parts in by_lang.items():
                grams, counts = _merge(*map(np.concatenate, zip(*parts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )

    counted = docs.where("lang IS NOT NULL").select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for row in ranked.where(F.col("rank") <= length).orderBy("lang", "rank").select("lang", "gram").toLocalIterator():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class ProfileMatcher:
    """Nearest profile of a text."""

    def __init__(self, profiles: dict[str, list[int]], length: int = PROFILE_LENGTH):
        self.letters = letter_table()
        self.length = length
        self.langs = sorted(profiles)
        grams = np.array(sorted({g for p in profiles.values() for g in p}), np.uint64)
        # Rank of every n-gram in every profile; the last column stands for n-grams in none.
        self.ranks = np.full((len(self.langs), len(grams) + 1), length, np.int64)
        for at, lang in enumerate(self.langs):
            own = np.array(profiles[lang], np.uint64)
            self.ranks[at, np.searchsorted(grams, own)] = np.arange(len(own))
        self.grams = np.append(grams, np.uint64(2**64 - 1))
        self.none = len(grams)

    def match(self, text: str | None) -> tuple[str, float]:
        """Language and closeness (1 less the distance as a part of the largest possible one)."""
        own = most_frequent(*count_ngrams(text, self.letters), self.length)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[at] != own] = self.none
        ranks = self.ranks[:, at]
        apart = np.where(ranks == self.length, self.length, np.abs(ranks - np.arange(len(own)))).sum(1)
        best = int(np.argmin(apart))
        return self.langs[best], 1 - float(apart[best]) / (self.length * len(own))


def identify(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct (lang, score) of a text column: the nearest profile's language and its closeness from 0 to 1.

    A null text or one without a letter is ``und`` with score 0, as is every
    text when there are no profiles. Equally near languages: the first by name.
    """
    ship_by_value(identify)

    @pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = ProfileMatcher(profiles)
        for texts in batches:
            yield pd.DataFrame([matcher.match(t) for t in texts], columns=["lang", "score"])

    return run(text)


def predict_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document; profiles come from the documents not held out."""
    profiles = learn_profiles(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
