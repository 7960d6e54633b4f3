"""Quality classifier with supervised subword embeddings.

A text's features are its blank-separated words and the character 3-grams
of each, hashed into a table of learned vectors, and one feature for
every word that repeats the word before it. The vectors of all
features are averaged and a softmax layer turns the average into class
probabilities; vectors and layer are learned together by stochastic gradient
descent in NumPy on a bounded sample of labelled texts.

Both layers are linear, so once learned every word adds one number to a text's
score. Tasks remember that number for the words they meet and score whole texts
with one lookup per word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tessera.llm.labelled import labelled_sample
from tessera.operators.udf import ship_by_value

# Texts per class to learn from.
TEXTS_PER_CLASS = 1_500
BUCKETS = 1 << 16
WIDTH = 8
# Feature of a word that repeats the one before it; no word is written like this.
REPEATED = " "
# Words whose part of the score a task remembers; beyond it the memory is emptied. Scores do not depend on it.
REMEMBERED_WORDS = 150_000


def word_features(word: str) -> list[int]:
    """Buckets of a word and of its byte 3-grams, the word's ends marked."""
    data = f"<{word}>".encode("utf-8", "surrogatepass")
    grams = [data[i : i + 3] for i in range(len(data) - 2)]
    return [zlib.crc32(x) % BUCKETS for x in (data, *grams)]


@dataclass(frozen=True)
class Model:
    """What each feature adds to the log odds of label 1, and the log odds of a text without features."""

    effect: np.ndarray
    bias: float


def train(texts: list[str], labels: np.ndarray, epochs: int = 5, rate: float = 0.3, batch: int = 32, seed: int = 0) -> Model:
    """Fit the embeddings and the softmax layer; classes weigh equally.

    Without texts of both classes nothing can be told apart: every score is
    then 0.5, or near the only label there is.
    """
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or not len(labels):
        return Model(np.zeros(BUCKETS, np.float32), 0.0 if not len(labels) else (5.0 if share else -5.0))
    known: dict[str, np.ndarray] = {}
    features, weights = [], []
    for text in texts:
        parts, counts = [np.zeros(0, np.int64)], [0]
        found = text.split()
        repeats = sum(map(str.__eq__, found[1:], found))
        for word, count in (Counter(found) + Counter({REPEATED: repeats})).items():
            if word not in known:
                known[word] = np.array(word_features(word))
            parts.append(known[word])
            counts.append(count)
        own, where = np.unique(np.concatenate(parts), return_inverse=True)
        count = np.bincount(where, np.repeat(counts, [len(x) for x in parts]), len(own))
        features.append(own)
        weights.append((count / max(count.sum(), 1)).astype(np.float32))

    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer = random.normal(0, 1, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    # Steps shrink with the gradients a parameter has seen, so rare features keep learning.
    seen = [np.full(x.shape, 1e-8, np.float32) for x in (vectors, layer, bias)]
    balance = np.array([0.5 / (1 - share), 0.5 / share], np.float32)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            index = np.concatenate([features[i] for i in rows])
            weight = np.concatenate([weights[i] for i in rows])
            row = np.repeat(np.arange(len(rows)), [len(features[i]) for i in rows])
            sums = [np.bincount(row, weight * vectors[index, d], len(rows)) for d in range(WIDTH)]
            average = np.stack(sums, 1).astype(np.float32)
            logits = average @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= balance[labels[rows], None]
            back = error @ layer.T
            used, where = np.unique(index, return_inverse=True)
            slope = np.stack([np.bincount(where, weight * back[row, d], len(used)) for d in range(WIDTH)], 1).astype(np.float32)
            seen[0][used] += slope**2
            vectors[used] -= rate * slope / np.sqrt(seen[0][used])
            for values, gradient, past in ((layer, average.T @ error, seen[1]), (bias, error.sum(0), seen[2])):
                past += gradient**2
                values -= rate * gradient / np.sqrt(past)
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


class WordEffects(dict):
    """Position of each word met in ``total`` (what its features add up to) and ``count`` (how many they are)."""

    def __init__(self, effect: np.ndarray):
        super().__init__()
        self.effect = effect.tolist()
        self.total = np.zeros(REMEMBERED_WORDS * 2)
        self.count = np.zeros(REMEMBERED_WORDS * 2)

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        if at == len(self.total):  # one text with very many words
            self.total = np.concatenate([self.total, np.zeros(at)])
            self.count = np.concatenate([self.count, np.zeros(at)])
        found = word_features(word)
        self.total[at] = sum(map(self.effect.__getitem__, found))
        self.count[at] = len(found)
        return at


def score(text: Column, model: Model) -> Column:
    """Probability (0 to 1) that a text has label 1. Null texts count as empty and get the score of no features."""
    ship_by_value(score)

    @pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordEffects(model.effect)
        for texts in batches:
            odds = np.full(len(texts), model.bias)
            for row, one in enumerate(texts):
                found = (one or "").split()
                if found:
                    at = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
                    repeats = np.count_nonzero(at[1:] == at[:-1])
                    same = words[REPEATED]
                    total = words.total[at].sum() + repeats * words.total[same]
                    odds[row] += total / (words.count[at].sum() + repeats * words.count[same])
                if len(words) > REMEMBERED_WORDS:
                    words.clear()
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return run(text)


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> Model:
    """Model of ``labels.quality`` from a bounded sample; ``usable`` says which doc_ids may be learned from."""
    return train(*labelled_sample(docs, labels, "quality", usable, TEXTS_PER_CLASS))


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; labels of held-out documents are not used."""
    model = learn(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
