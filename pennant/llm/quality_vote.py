"""Text quality by the vote of the most similar labelled documents.

A document is described by how it is written: short patterns of letter case,
digits and punctuation, and how soon words come back.  Latent-semantic
analysis turns these counts into short vectors.  The labelled vectors go to
every task, where each document is compared with all of them, block by block,
and its nearest neighbours' labels are weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.common import text_of

TERMS = 1024
REPEATS = 32


def byte_classes() -> np.ndarray:
    """One class for each UTF-8 byte: letters by case, digits, white space, other; ASCII punctuation as itself."""
    classes = np.zeros(256, np.uint32)
    for i in range(256):
        c = chr(i)
        classes[i] = (1 if i >= 128 or "a" <= c <= "z" else 2 if "A" <= c <= "Z" else 3 if c.isdigit()
                      else 4 if c == "\n" else 5 if c.isspace() else 6 if i < 32 or i == 127 else i)
    return classes


CLASSES = byte_classes()


def term_counts(text: str) -> np.ndarray:
    """log(1 + count) per 1,000 characters of hashed patterns of four characters, then of repeats by distance."""
    data = text.encode()
    c = CLASSES[np.frombuffer(data, np.uint8)]
    grams = ((c[:-3] * np.uint32(131) + c[1:-2]) * np.uint32(131) + c[2:-1]) * np.uint32(131) + c[3:]
    shapes = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(22), minlength=TERMS)
    words = data.split()
    h = np.fromiter(map(crc32, words), np.uint32, len(words))
    repeats = [np.count_nonzero(h[k:] == h[:-k]) for k in range(1, REPEATS + 1)]
    return np.log1p(np.concatenate([shapes * (1000 / max(len(data), 1)),
                                    np.array(repeats) * (200 / max(len(words), 1))])).astype(np.float32)


@dataclass
class Neighbours:
    """Labelled documents in the latent space; all arrays have a fixed largest size."""

    weights: np.ndarray  # inverse document frequency of each term
    centre: np.ndarray
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        v = (counts * self.weights - self.centre) @ self.axes
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray, nearest: int, block: int = 256) -> np.ndarray:
        """Share of label 1 among the ``nearest`` labelled documents, each weighted by its similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        k, scores = min(nearest, len(self.labels)), []
        for i in range(0, len(counts), block):
            similar = self.project(counts[i:i + block]) @ self.vectors.T
            top = np.argpartition(-similar, k - 1, axis=1)[:, :k]
            w = np.maximum(np.take_along_axis(similar, top, 1), 1e-6) ** 4
            scores.append((w * self.labels[top]).sum(1) / w.sum(1))
        return np.concatenate(scores) if scores else np.zeros(0)


def counts_of(texts: pd.Series) -> np.ndarray:
    return np.stack([term_counts(t) for t in texts]) if len(texts) else np.zeros((0, TERMS + REPEATS), np.float32)


def fit(sample: DataFrame, dimensions: int = 48) -> Neighbours:
    """Latent space and labelled vectors from a bounded ``sample`` of (text, label)."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"counts": [c.tobytes() for c in counts_of(batch.text)], "label": batch.label})

    rows = sample.mapInPandas(describe, "counts binary, label int").toPandas().sort_values(["counts", "label"])
    counts = np.frombuffer(b"".join(rows.counts), np.float32).reshape(-1, TERMS + REPEATS)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + np.float32(0.1)
    weighted = counts * weights
    centre = weighted.mean(0) if len(counts) else np.zeros(TERMS + REPEATS, np.float32)
    _, axes = np.linalg.eigh((weighted - centre).T @ (weighted - centre))
    found = Neighbours(weights, centre, np.ascontiguousarray(axes[:, ::-1][:, :dimensions], np.float32),
                       np.zeros((0, dimensions), np.float32), rows.label.to_numpy(np.float32))
    found.vectors = found.project(counts)
    return found


def with_score(docs: DataFrame, model: Neighbours, nearest: int = 25) -> DataFrame:
    """``docs`` with ``quality_score``, the vote for label 1; null counts as the empty text."""
    @F.pandas_udf("double")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.vote(counts_of(texts[i:i + 256]), nearest)
                                         for i in range(0, len(texts), 256)] or [np.zeros(0)]).astype(float))

    return docs.withColumn("quality_score", vote(text_of()))
