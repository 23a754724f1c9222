"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained online by FTRL-proximal: every
feature has its own learning rate, and an L1 penalty keeps the weight of most
features at zero, so the trained weights are a few thousand numbers that go to
every task.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.common import text_of

BITS = 20
PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def features(text: str) -> np.ndarray:
    """Hashed words, pairs of neighbours, and pairs with one word between, each once; feature 0 is always there."""
    words = text.lower().encode().translate(PUNCTUATION).split()
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    skips = h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    mixed = np.concatenate([h, pairs, skips]) * np.uint64(0xD6E8FEB86659FD93)
    return np.append(mixed >> np.uint64(64 - BITS), np.uint64(0)).astype(np.int64)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(rows: list[np.ndarray], labels: list[int], passes: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights after ``passes`` over the rows, updated row by row."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0, (np.sign(z[i]) * l1 - z[i]) / ((1 + np.sqrt(n[i])) / rate + l2))
    for _ in range(passes):
        for i, y in zip(rows, labels):
            w = weights(i)
            gradient = sigmoid(w.sum()) - y
            z[i] += gradient - (np.sqrt(n[i] + gradient ** 2) - np.sqrt(n[i])) / rate * w
            n[i] += gradient ** 2
    return weights(slice(None))


def fit(sample: DataFrame, passes: int = 5, rate: float = 1.0, l1: float = 6.0, l2: float = 1.0) -> pd.DataFrame:
    """(feature, weight) of every feature with a weight, from a bounded ``sample`` of (text, label).

    Rows are taken in an order set by a hash of their text.  No rows, no weights.
    """
    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "text"])
        weights = train([np.unique(features(t)) for t in group.text], group.label.tolist(), passes, rate, l1, l2)
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": used, "weight": weights[used]})

    rows = sample.select("text", "label", F.xxhash64("text").alias("place"), F.lit(0).alias("model"))
    return rows.groupBy("model").applyInPandas(learn, "feature long, weight double").toPandas()


def score(docs: DataFrame, model: pd.DataFrame) -> DataFrame:
    """doc_id and the probability that the whole text is toxic; null and empty texts score alike."""
    feature, weight = model.feature.to_numpy(np.int64), model.weight.to_numpy(float)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros(1 << BITS)
        weights[feature] = weight
        for batch in batches:
            sums = []
            for text in batch.text:
                i = features(text)
                sums.append(weights[np.unique(i[weights[i] != 0])].sum())
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "score": sigmoid(np.array(sums, float))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")) \
        .mapInPandas(apply, "doc_id long, score double")
