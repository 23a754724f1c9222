"""Hard negatives for contrastive training, found by inner product in R-trees.

For each anchor and each of its best rows of the same label, the highest
scoring rows of other labels within a window below that score are wanted.  Rows
are dealt to tiles of similar rows, and each tile is packed into an R-tree by
sort-tile-recursive: sorted by one coordinate, cut into slabs, each slab sorted
by the next, and so on.  A box of the tree bounds every coordinate, hence the
inner product with an anchor.  Boxes are opened best first, and those outside
the score window, or strictly below the worst score still wanted, never are.

Every tile meets all anchors, in blocks; each returns only its best rows, which
are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.session import stored

#: Rows of a tile, rows of a tree's leaf, and boxes below one box.
TILE, LEAF, FANOUT = 8192, 256, 8
#: Anchors that meet a tile together.
BLOCK = 4096
#: Scores are exact up to here.
LARGEST = float(1 << 53)

ROWS = "ids binary, labels binary, vectors binary"


def usable(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components as whole numbers, floor(scale * x).

    Rows with a null id, label or vector, or with any null or non-finite
    component, are left out.  Of rows that share an id, one counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()) \
        .where(finite).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")) \
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    found = np.zeros((len(vectors), width))
    for row, vector in zip(found, vectors):
        row[:len(vector)] = vector
    return found


def packed_order(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The order of rows in which every LEAF of them make a leaf, label by label."""
    def tiles(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
        leaves = -(-len(rows) // LEAF)
        if leaves < 2 or not len(by):
            return rows
        slab = -(-leaves // int(np.ceil(leaves ** (1 / len(by))))) * LEAF
        rows = rows[np.argsort(vectors[rows, by[0]], kind="stable")]
        return np.concatenate([tiles(rows[i:i + slab], by[1:]) for i in range(0, len(rows), slab)])

    order = []
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        cuts = int(np.log2(max(len(rows) / LEAF, 1))) + 1  # as many coordinates as can be cut in two
        order.append(tiles(rows, np.argsort(-np.ptp(vectors[rows], axis=0), kind="stable")[:cuts]))
    return np.concatenate(order)


class Tree:
    """An R-tree over rows in packed order; level 0 of the boxes holds the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        low, high, label_low, label_high, size = vectors, vectors, labels, labels, LEAF
        self.boxes: list[tuple[np.ndarray, ...]] = []
        while not self.boxes or len(low) > 1:
            cuts = np.arange(0, len(low), size)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            label_low, label_high = np.minimum.reduceat(label_low, cuts), np.maximum.reduceat(label_high, cuts)
            self.boxes.append((low, high, label_low, label_high))
            size = FANOUT

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the least and largest inner product of each anchor with anything in each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high, _, _ in self.boxes]

    def search(self, bounds: list[tuple[np.ndarray, np.ndarray]], anchor: np.ndarray, own: int, label: int, same: bool,
               windows: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(window, id, score) of the ``k`` best rows in each score window, best first, ties by smaller id.

        Rows have the anchor's label if ``same``, else another; the row with id ``own`` never counts.
        """
        least, most = windows.T.copy()
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(windows)
        top = len(self.boxes) - 1
        queue = [(-bounds[top][1][i], top, i) for i in range(len(self.boxes[top][0]))]
        heapify(queue)
        while queue:
            high, level, i = heappop(queue)
            wanted = -high >= least
            if not wanted.any():
                break  # every other box is lower still
            if not (wanted & (bounds[level][0][i] <= most)).any():
                continue
            _, _, label_low, label_high = self.boxes[level]
            if not label_low[i] <= label <= label_high[i] if same else label_low[i] == label == label_high[i]:
                continue
            if level:
                for child in range(i * FANOUT, min((i + 1) * FANOUT, len(self.boxes[level - 1][0]))):
                    heappush(queue, (-bounds[level - 1][1][child], level - 1, child))
                continue
            rows = slice(i * LEAF, (i + 1) * LEAF)
            scores, ids = self.vectors[rows] @ anchor, self.ids[rows]
            fits = ((self.labels[rows] == label) == same) & (ids != own)
            for w in np.flatnonzero(wanted):
                found = fits & (scores >= least[w]) & (scores <= most[w])
                if found.any():
                    s, x = np.append(best[w][0], scores[found]), np.append(best[w][1], ids[found])
                    order = np.lexsort((x, -s))[:k]
                    best[w] = s[order], x[order]
                    if len(order) == k:
                        least[w] = s[order[-1]]
        return [(w, int(x), int(s)) for w, found in enumerate(best) for s, x in zip(*found)]


def tiles(rows: DataFrame, width: int) -> DataFrame:
    """The rows in tiles of at most TILE, each in the order of its tree."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []

        def tile() -> pd.DataFrame:
            part = pd.concat(waiting, ignore_index=True)
            rest, part = part[TILE:], part[:TILE]
            waiting[:] = [rest] if len(rest) else []
            vectors, labels = matrix(part.vector, width), part.label.to_numpy(np.int64)
            order = packed_order(vectors, labels)
            return pd.DataFrame({"ids": [part.vec_id.to_numpy(np.int64)[order].tobytes()],
                                 "labels": [labels[order].tobytes()], "vectors": [vectors[order].tobytes()]})
        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= TILE:
                yield tile()
        if waiting:
            yield tile()

    parts = max(-(-rows.count() // TILE), 1)
    # The id is the last key, so that any number of equal vectors can be cut.
    return rows.withColumn("first", F.get("vector", F.lit(0))).repartitionByRange(parts, "label", "first", "vec_id") \
        .sortWithinPartitions("label", "first", "vec_id").select("vec_id", "label", "vector").mapInPandas(pack, ROWS)


def blocks(anchors: DataFrame, width: int) -> DataFrame:
    """The anchors (vec_id, label, vector, windows) in blocks; a window is (key, least, most)."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                part = batch[i:i + BLOCK]
                windows = [[(w["key"], w["least"], w["most"]) for w in ws] for ws in part.windows]
                yield pd.DataFrame({
                    "anchor_ids": [part.vec_id.to_numpy(np.int64).tobytes()],
                    "anchor_labels": [part.label.to_numpy(np.int64).tobytes()],
                    "anchors": [matrix(part.vector, width).tobytes()], "sizes": [np.array(list(map(len, windows))).tobytes()],
                    "windows": [np.array([w for ws in windows for w in ws], np.int64).tobytes()]})

    return anchors.select("vec_id", "label", "vector", "windows").mapInPandas(
        gather, "anchor_ids binary, anchor_labels binary, anchors binary, sizes binary, windows binary")


def best_rows(trees: DataFrame, anchors: DataFrame, width: int, same: bool, k: int) -> DataFrame:
    """(anchor_id, key, vec_id, score, rank) of the best ``k`` rows in each window of each anchor."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                tree = Tree(np.frombuffer(r.ids, np.int64), np.frombuffer(r.labels, np.int64),
                            np.frombuffer(r.vectors).reshape(-1, width))
                vectors = np.frombuffer(r.anchors).reshape(-1, width)
                of_block, found = tree.bounds(vectors), []
                windows = np.split(np.frombuffer(r.windows, np.int64).reshape(-1, 3),
                                   np.cumsum(np.frombuffer(r.sizes, np.int64))[:-1])
                for i, (own, label) in enumerate(zip(np.frombuffer(r.anchor_ids, np.int64).tolist(),
                                                     np.frombuffer(r.anchor_labels, np.int64).tolist())):
                    bounds = [(low[i], high[i]) for low, high in of_block]
                    found += [(own, int(windows[i][w][0]), x, s) for w, x, s in tree.search(
                        bounds, vectors[i], own, label, same, windows[i][:, 1:].astype(float), k)]
                yield pd.DataFrame(found, columns=["anchor_id", "key", "vec_id", "score"])

    # A few large rows on either side: each tile meets each block of anchors once.
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return trees.crossJoin(blocks(anchors, width)).mapInPandas(search, "anchor_id long, key long, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def window(key: Column, least: Column, most: Column) -> Column:
    return F.struct(key.cast("long").alias("key"), least.cast("long").alias("least"), most.cast("long").alias("most"))


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The best rows of other labels whose score is a given share of a positive's score.

    ``rows`` has vec_id, embedding and label; ``anchor`` says which rows are
    anchors.  An anchor's positives are its ``positives`` best other rows of its
    label.  Higher scores come first, ties by smaller id.  Columns: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.
    A positive without such rows gives none.  See ``usable`` for rows that take
    no part; vectors of different lengths are compared as if the shorter one
    ended in zeros.  Scores beyond 2**53 are rounded.
    """
    points = stored(usable(rows), "usable_vectors")
    width = max(points.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    trees = stored(tiles(points, width), "packed_tiles")
    anchors = points.where(anchor.alias("anchor"))
    everything = window(F.lit(0), F.lit(-int(LARGEST)), F.lit(int(LARGEST)))
    friends = stored(best_rows(trees, anchors.withColumn("windows", F.array(everything)), width, True, positives)
                     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                     "positives")
    score = F.col("positive_score")
    limits = friends.groupBy("anchor_id").agg(F.collect_list(window(  # at most ``positives`` of them
        F.col("positive_id"), F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100))).alias("windows"))
    found = best_rows(trees, anchors.join(limits, F.col("vec_id") == F.col("anchor_id")), width, False, negatives)
    return found.withColumnsRenamed({"key": "positive_id", "vec_id": "negative_id", "score": "negative_score"}) \
        .join(friends, ["anchor_id", "positive_id"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
