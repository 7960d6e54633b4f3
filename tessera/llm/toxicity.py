"""Toxicity by multiple-instance learning: document labels, sentence scores.

A document is toxic if at least one of its sentences is. Every sentence has a
probability from a logistic model of its words and their beginnings (so that
inflected forms count together), and the document's is their
noisy-or, 1 less the product of (1 - p). The model learns from document labels
alone: the gradient of a toxic document goes to the sentences most likely to be
the cause. The same scores then point out the offending sentences.

An ordinary sentence has fixed log odds of ``BACKGROUND``, so low that thousands
of them do not make a document toxic. Only features seen in several documents
of the sample get a weight, and those that explain little end at zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tessera.llm.labelled import labelled_sample
from tessera.operators.udf import ship_by_value

BACKGROUND = -8.0
LEAST_DOCUMENTS = 5
SPARSITY = 0.05
# Words whose weight a task remembers. Scores do not depend on it.
REMEMBERED_WORDS = 200_000
# Characters split at a time, at the end of a word.
CHARACTERS_AT_ONCE = 1_000_000

TOKEN = re.compile(r"[^\W_]+|[.!?\n]")
IN_WORD = re.compile(r"[^\W_]")
ENDS = frozenset(".!?\n")


def word_features(word: str) -> list[str]:
    """A word and its beginnings of 4 and 5 letters, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in (4, 5) if len(word) >= n)]


def split_text(text: str) -> Iterator[list[str]]:
    """Lower-case words and sentence ends of a text, in parts that end between two words."""
    start = 0
    while start < len(text):
        stop = start + CHARACTERS_AT_ONCE
        while stop < len(text) and IN_WORD.match(text, stop):
            stop += 1
        yield TOKEN.findall(text[start:stop].lower())
        start = stop


class WordFeatures(dict):
    """Numbers of the known features of each word met."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__(dict.fromkeys(ENDS, ()))
        self.numbers = numbers

    def __missing__(self, word: str) -> list[int]:
        found = self[word] = [self.numbers[x] for x in word_features(word) if x in self.numbers]
        return found


def _features_by_sentence(text: str, words: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the known features of a text, and the sentence each is in."""
    tokens = [token for part in split_text(text) for token in part]
    found = [words[token] for token in tokens]
    sentence = np.cumsum([token in ENDS for token in tokens], dtype=np.int64)
    return np.fromiter(chain.from_iterable(found), np.int64), np.repeat(sentence, [len(x) for x in found])


def train(texts: list[str], labels: np.ndarray, epochs: int = 10, rate: float = 0.5, batch: int = 64, seed: int = 0) -> dict[str, float]:
    """Weight of each feature in a sentence's log odds. Empty if the sample lacks a class."""
    if not len(labels) or labels.min() == labels.max():
        return {}
    # A beginning counts once for each different word of a document that has it.
    words = Counter(chain.from_iterable({word for part in split_text(text) for word in part} for text in texts))
    seen = Counter()
    for word, count in words.items():
        for feature in word_features(word):
            seen[feature] += count
    features = sorted(x for x, n in seen.items() if n >= LEAST_DOCUMENTS and x not in ENDS)
    numbers = {x: i for i, x in enumerate(features)}
    known = WordFeatures(numbers)
    docs = [_features_by_sentence(text, known) for text in texts]
    sentences = [int(sentence.max()) + 1 if len(sentence) else 0 for _, sentence in docs]
    weights = np.zeros(len(features))
    past = np.full(len(features), 1e-6)
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        order = random.permutation(len(docs))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            feature = np.concatenate([docs[i][0] for i in rows])
            first = np.cumsum([0, *(sentences[i] for i in rows)])
            sentence = np.concatenate([docs[i][1] + at for i, at in zip(rows, first)])
            odds = BACKGROUND + np.bincount(sentence, weights[feature], first[-1])
            chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            doc = np.repeat(np.arange(len(rows)), np.diff(first))
            clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(rows)))
            # Slope of the log loss of the noisy-or in each sentence's log odds.
            share = np.where(labels[rows] == 1, -clean / np.maximum(1 - clean, 1e-12), 1.0)
            slope = np.bincount(feature, (chance * share[doc])[sentence], len(features))
            past += slope**2
            step = rate / np.sqrt(past)
            weights -= step * slope
            weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
    return {x: float(w) for x, w in zip(features, weights) if w}


class WordWeights(dict):
    """Sum of the feature weights of each word met; infinity for the end of a sentence."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        super().__init__(dict.fromkeys(ENDS, np.inf))

    def __missing__(self, word: str) -> float:
        total = sum(self.weights.get(x, 0.0) for x in word_features(word))
        if len(self) < REMEMBERED_WORDS:
            self[word] = total
        return total


class SentenceScorer:
    """Scores of whole texts and their sentences."""

    def __init__(self, weights: dict[str, float]):
        self.words = WordWeights(weights)

    def score(self, text: str) -> float:
        """Noisy-or of all sentences that hold a word with a weight.

        A sentence may go on in the next part of a long text; its sum is carried over.
        """
        clean, carried, known = 0.0, 0.0, False
        for tokens in split_text(text):
            weights = np.fromiter(map(self.words.__getitem__, tokens), float, len(tokens))
            end = weights == np.inf
            sentence = np.cumsum(end)
            some = (weights != 0) & ~end
            last = int(sentence[-1]) if len(sentence) else 0
            odds = np.bincount(sentence[some], weights[some], last + 1)
            held = np.bincount(sentence[some], minlength=last + 1) > 0
            odds[0] += carried
            held[0] |= known
            clean -= np.logaddexp(0, BACKGROUND + odds[:-1][held[:-1]]).sum()
            carried, known = odds[-1], held[-1]
        if known:
            clean -= np.logaddexp(0, BACKGROUND + carried)
        return float(-np.expm1(clean))

    def locate(self, text: str, threshold: float) -> list[tuple[int, int, float]]:
        """(start, length, score) in characters of each sentence that reaches the threshold."""
        found = []
        for sentence in re.finditer(r"[^.!?\n]+[.!?]?", text):
            chance = self.score(sentence.group())
            if chance >= threshold:
                found.append((sentence.start(), len(sentence.group()), chance))
        return found


def score(text: Column, weights: dict[str, float], threshold: float = 0.5) -> Column:
    """Struct (score, sentences) of a text column.

    ``score`` is the probability (0 to 1) that the text is toxic; null, empty and
    unknown texts score 0. ``sentences`` lists start, length and score of the
    offending sentences of texts that reach ``threshold``.
    """
    ship_by_value(score)

    @pandas_udf("score double, sentences array<struct<start: int, length: int, score: double>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = SentenceScorer(weights)
        for texts in batches:
            scores = [scorer.score(t or "") for t in texts]
            places = [scorer.locate(t, threshold) if s >= threshold else [] for t, s in zip(texts, scores)]
            spans = [[{"start": a, "length": n, "score": s} for a, n, s in found] for found in places]
            yield pd.DataFrame({"score": scores, "sentences": spans})

    return run(text)


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> dict[str, float]:
    """Word weights for ``labels.toxic`` from a bounded sample; ``usable`` says which doc_ids may be learned from."""
    return train(*labelled_sample(docs, labels, "toxic", usable))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted, sentences) of every document; labels of held-out documents are not used."""
    found = score(F.col("text"), learn(docs, labels, ~held_out), threshold)
    scored = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= threshold).cast("int").alias("predicted"),
        "found.sentences",
    )
