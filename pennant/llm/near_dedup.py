"""Near-duplicate documents by weighted min-hashing of TF-IDF shingles.

Documents are sets of five-word shingles, weighted by how often they occur in
the document and how rare they are in the corpus.  Improved consistent weighted
sampling gives each document a signature in which two documents agree at a
position with a probability equal to their weighted Jaccard similarity.
Documents that agree on a whole band of positions are compared exactly, and
similar ones are joined into groups.

This is done twice.  At first all shingles count as equally rare.  Of each group
found that way one text counts for the document frequencies, as the text that a
large group shares would otherwise seem usual and weigh less than its edits.
The second time decides, with the full TF-IDF weights.

Documents are first compared with a few leaders of each of their buckets, which
joins most of a large group without listing its pairs.  Where a bucket's members
are still in different groups, all of them that are apart are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.common import kept, text_of
from pennant.llm.exact_dedup import located
from pennant.session import stored, stored_by

SHINGLE = 5
BANDS, ROWS = 25, 5
#: Leaders that each member of a band's bucket is compared with at first.
LEADERS = 2
#: Shingles of a bucket's members that are compared in one block; a larger bucket takes several blocks.
BLOCK = 1 << 20
#: Rows of the table of random draws; shingles are dealt to them by hash.
DRAWS = 1 << 15
#: Shingles of the texts that are weighted together, and those whose document frequencies are counted together.
WEIGHTED_TOGETHER, COUNTED_TOGETHER = 1 << 20, 1 << 20
#: Texts whose shingles a worker holds at once before it passes them on.
DESCRIBED_TOGETHER = 500
#: One row for each different text: the part of the corpus it is weighted with, a digest of the text, and its shingles'
#: hashes (sorted, unsigned 32-bit) and weights (32-bit floating).
SETS = "part long, node string, hashes binary, weights binary"
#: The digest of each text, its number of shingles, and its band keys (none for texts without words).
SIGNATURES = "node string, size long, bands array<long>"


def node_of() -> Column:
    """A digest of the text."""
    return F.md5(text_of().cast("binary"))


def shingles(text: str) -> np.ndarray:
    """A hash of every run of five words (of all words, if there are fewer)."""
    words = text.encode().split()
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = max(len(h) - SHINGLE + 1, min(len(h), 1))
    mixed = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(h))):
        mixed = (mixed ^ h[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(32)).astype(np.uint32)


class Sampler:
    """Improved consistent weighted sampling with a fixed table of random draws.

    For each position, a shingle of weight S draws r and c from Gamma(2, 1) and
    b from [0, 1), and gets t = floor(ln S / r + b), y = exp(r (t - b)) and
    a = c / (y exp r).  The smallest a wins.  Since a follows from the shingle
    and t, two documents agree just where the smallest a is the same.  Shingles
    that share a row of the table are told apart by a small addition to ln a.
    """

    def __init__(self):
        random = np.random.default_rng(20)
        size = (DRAWS, BANDS * ROWS)

        def gamma() -> np.ndarray:  # the sum of two exponential draws
            return random.standard_exponential(size, np.float32) + random.standard_exponential(size, np.float32)
        self.r = gamma()
        self.b = random.random(size, np.float32)
        self.c = np.log(gamma())
        self.plain = self.c - self.r * (1 - self.b)  # ln a for S = 1, where t = 0

    def bands(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band."""
        at = hashes & np.uint32(DRAWS - 1)
        own = (hashes * np.uint32(2654435761) >> np.uint32(16)).astype(np.float32)[:, None] * np.float32(2.0 ** -24)
        one = weights == 1
        low = np.full(BANDS * ROWS, np.inf, np.float32)
        plain, own_plain = at[one], own[one]
        for i in range(0, len(plain), 1024):
            low = np.minimum(low, (self.plain[plain[i:i + 1024]] + own_plain[i:i + 1024]).min(0))
        other, own, size = at[~one], own[~one], np.log(weights[~one]).astype(np.float32)[:, None]
        for i in range(0, len(other), 1024):
            rows = other[i:i + 1024]
            r, b, c = (x[rows] for x in (self.r, self.b, self.c))
            t = np.floor(size[i:i + 1024] / r + b)
            low = np.minimum(low, (np.where(t == 0, self.plain[rows], c - r * (t - b) - r) + own[i:i + 1024]).min(0))
        rows = low.view(np.uint32).astype(np.uint64).reshape(BANDS, ROWS)
        key = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            key = (key ^ rows[:, k]) * np.uint64(0xD6E8FEB86659FD93)
            key ^= key >> np.uint64(32)
        return key.astype(np.int64)


def sampler() -> Sampler:
    return kept("sampler", Sampler)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """SETS of all different texts, weighted by how often a shingle occurs in the text (1 if once)."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for i in range(0, len(batch), DESCRIBED_TOGETHER):
                rows = batch[i:i + DESCRIBED_TOGETHER]
                sets = [np.unique(shingles(text), return_counts=True) for text in rows.text]
                ends = before + np.cumsum([len(h) for h, _ in sets], dtype=np.int64)
                before = ends[-1]
                yield pd.DataFrame({"part": first + ends // WEIGHTED_TOGETHER, "node": rows.node, "hashes": [h.tobytes() for h, _ in sets],
                                    "weights": [(1 + np.log(n)).astype(np.float32).tobytes() for _, n in sets]})

    return docs.select(node_of().alias("node"), text_of().alias("text")).dropDuplicates(["node"]).mapInPandas(describe, SETS)


def shared_shingles(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """(part, hashes, n): the shingles of each part that several of the ``texts`` have, and how many; ``copies`` don't count.

    Both are rows of SETS, and the copies are among the texts.  Every shingle
    is counted, in shards by ranges of the hashes.
    """
    shards = (texts.agg(F.sum(F.length("hashes"))).first()[0] or 0) // 4 // COUNTED_TOGETHER + 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (part, one), rows in batch.groupby(["part", "one"]):
                hashes, n = np.unique(np.frombuffer(b"".join(rows.hashes), np.uint32), return_counts=True)
                n = (one * n).astype(np.int32)
                found, starts = np.unique(hashes.astype(np.uint64) * np.uint64(shards) >> np.uint64(32), return_index=True)
                cuts = list(zip(starts, [*starts[1:], len(hashes)]))
                yield pd.DataFrame({"part": part, "one": one, "shard": found.astype(np.int64),
                                    "hashes": [hashes[a:b].tobytes() for a, b in cuts], "n": [n[a:b].tobytes() for a, b in cuts]})

    def count(shard: pd.DataFrame) -> pd.DataFrame:
        _, at = np.unique(np.frombuffer(b"".join(shard.hashes), np.uint32), return_inverse=True)
        n = np.bincount(at, np.frombuffer(b"".join(shard.n), np.int32))[at].astype(np.int32)
        ends = np.cumsum(shard.hashes.map(len) // 4)
        shard = shard.assign(n=[n[a:b] for a, b in zip([0, *ends], ends)])[shard.one > 0]
        return pd.DataFrame({"part": shard.part, "n": [n[n > 1].tobytes() for n in shard.n],
                             "hashes": [np.frombuffer(h, np.uint32)[n > 1].tobytes() for h, n in zip(shard.hashes, shard.n)]})

    return texts.select("part", "hashes", F.lit(1).alias("one")).union(copies.select("part", "hashes", F.lit(-1))) \
        .mapInPandas(deal, "part long, one int, shard long, hashes binary, n binary") \
        .groupBy("shard").applyInPandas(count, "part long, hashes binary, n binary").where(F.length("n") > 0)


def rarity(n: np.ndarray, total: int) -> np.ndarray:
    """Inverse document frequency of shingles in ``n`` of ``total`` texts, as a share of that of a shingle in one text."""
    return (1 + np.log((1 + total) / (1 + n))) / (1 + np.log((1 + total) / 2))


def weighed_by(total: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Gives SETS their TF-IDF weights, by the shared shingles of ``total`` texts."""
    def weigh(texts: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        if texts.empty or shared.empty:
            return texts
        common, n = np.frombuffer(b"".join(shared.hashes), np.uint32), np.frombuffer(b"".join(shared.n), np.int32)
        order = np.argsort(common)
        common, factors = common[order], rarity(n[order], total)
        hashes, weights = np.frombuffer(b"".join(texts.hashes), np.uint32), np.frombuffer(b"".join(texts.weights), np.float32)
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        weights = (weights * np.where(common[at] == hashes, factors[at], 1)).astype(np.float32).tobytes()
        ends = np.cumsum(texts.hashes.map(len))
        return texts.assign(weights=[weights[a:b] for a, b in zip([0, *ends], ends)])

    return weigh


def with_rarity(texts: DataFrame, shared: DataFrame, total: int) -> DataFrame:
    """The SETS with TF-IDF weights, by the ``shared`` shingles of ``total`` texts."""
    return texts.groupBy("part").cogroup(shared.groupBy("part")).applyInPandas(weighed_by(total), SETS)


def sign(sets: pd.DataFrame) -> pd.DataFrame:
    """The SIGNATURES of some SETS."""
    return pd.DataFrame({"node": sets.node, "size": sets.hashes.map(len) // 4, "bands": [
        sampler().bands(np.frombuffer(h, np.uint32), np.frombuffer(w, np.float32)) if h else np.zeros(0, np.int64)
        for h, w in zip(sets.hashes, sets.weights)]})


def signatures(sets: DataFrame) -> DataFrame:
    """The SIGNATURES of SETS by the weights they have."""
    return sets.select("node", "hashes", "weights").mapInPandas(lambda batches: map(sign, batches), SIGNATURES)


def signatures_with_rarity(texts: DataFrame, shared: DataFrame, total: int) -> DataFrame:
    """The SIGNATURES of SETS by their TF-IDF weights.

    Each part is weighed and signed in one call.  In two steps, every task
    would hold two Python workers at once, and they stay for later tasks.
    """
    weigh = weighed_by(total)
    return texts.groupBy("part").cogroup(shared.groupBy("part")) \
        .applyInPandas(lambda texts, shared: sign(weigh(texts, shared)), SIGNATURES)


def bucket_members(texts: DataFrame) -> DataFrame:
    """(key, node, size, leaders) of every text in every bucket that has others; ``texts`` has one row for each node.

    Leaders are chosen by the same order everywhere, so members that meet in
    many buckets are compared with few of them.  Until the buckets of one text
    are gone, a short ``id`` of ``texts`` stands for the node.
    """
    keys = texts.select("id", F.explode("bands").alias("key"))
    # Most keys are those of one text, and go before leaders are chosen.
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared_keys")
    keys = stored(keys.join(shared, "key").join(texts.select("id", "node", "size"), "id").drop("id"), "shared_buckets")
    ranks = [F.xxhash64("node", F.lit(i)) for i in range(LEADERS)]
    leaders = stored(keys.groupBy("key").agg(F.array(
        *[F.min(F.struct(r.alias("rank"), F.col("node")))["node"] for r in ranks]).alias("leaders")), "bucket_leaders")
    return keys.join(leaders, "key").select("key", "node", "size", "leaders")


def candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a text and a leader of one of its buckets."""
    return members.select("node", F.explode("leaders").alias("leader")).where("node != leader") \
        .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity is at least ``least``."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for ha, wa, hb, wb in zip(batch.hashes_a, batch.weights_a, batch.hashes_b, batch.weights_b):
                ha, hb = np.frombuffer(ha, np.uint32), np.frombuffer(hb, np.uint32)
                wa, wb = np.frombuffer(wa, np.float32), np.frombuffer(wb, np.float32)
                _, i, j = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
                both = np.minimum(wa[i], wb[j]).sum(dtype=float)
                keep.append(both >= least * (wa.sum(dtype=float) + wb.sum(dtype=float) - both) - 1e-6)
            yield batch.loc[keep, ["a", "b"]]

    side = {s: sets.select(F.col("node").alias(s), F.col("hashes").alias(f"hashes_{s}"),
                           F.col("weights").alias(f"weights_{s}")) for s in "ab"}
    return pairs.join(side["a"], "a").join(side["b"], "b").mapInPandas(compare, "a string, b string")


def groups(links: DataFrame) -> DataFrame:
    """(node, group): the connected parts of the links, each named by its smallest node.

    Every round, a node takes the smallest label among its neighbours and then
    its label's own label, so the rounds grow with the logarithm of a chain's
    length.
    """
    both = stored(links.union(links.select("b", "a")).toDF("node", "other"), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("group")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("group").alias("near"))
        lower = stored(labels.join(near, "node").select("node", F.col("group").alias("old"),
                                                        F.least("group", "near").alias("group")), "labels")
        jump = lower.select(F.col("node").alias("group"), F.col("group").alias("next"))
        after = stored(lower.join(jump, "group", "left").select(
            "node", "old", F.coalesce("next", "group").alias("group")), "labels")
        if after.where("old != group").isEmpty():
            return after.select("node", "group")
        labels = after.select("node", "group")


def open_blocks(members: DataFrame, labels: DataFrame, block: int) -> DataFrame:
    """(block, node, group): members of buckets that several groups share, so that any two of them that are apart meet.

    A bucket of more than ``block`` shingles is dealt into parts, and each block
    holds two of them.  Parts of the bucket's largest group don't meet each other.
    """
    named = members.join(labels, "node", "left").select("key", "node", "size", F.coalesce("group", "node").alias("group"))
    shared = named.groupBy("key", "group").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"),
        *[F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"digest_{i}") for i in range(2)])
    buckets = shared.groupBy("key").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("size").alias("all"),
        F.max(F.struct("size", "group")).alias("largest"),
        *[F.bit_xor(f"digest_{i}").alias(f"digest_{i}") for i in range(2)]) \
        .where("groups > 1 and n > 2").dropDuplicates(["n", "digest_0", "digest_1"])  # the same members in several bands
    whole, half = F.col("all") <= block, block / 2
    dealt = buckets.select(
        "key", F.col("largest.group").alias("largest"), whole.alias("whole"),
        F.when(whole, 1).otherwise(F.ceil((F.col("all") - F.col("largest.size")) / half)).cast("int").alias("others"),
        F.when(whole, 0).otherwise(F.ceil(F.col("largest.size") / half)).cast("int").alias("of_largest"))
    place = F.xxhash64("node", "key")
    part = F.when(F.col("whole"), 0).when(F.col("group") == F.col("largest"), F.col("others") + F.pmod(
        place, F.greatest("of_largest", F.lit(1)))).otherwise(F.pmod(place, "others")).cast("int")
    partners = F.sequence(F.lit(0), F.when(F.col("part") < F.col("others"), F.col("others") + F.col("of_largest"))
                          .otherwise(F.col("others")) - 1)
    return named.join(dealt, "key").withColumn("part", part).withColumn("partner", F.explode(partners)).select(
        F.xxhash64("key", F.least("part", "partner"), F.greatest("part", "partner")).alias("block"), "node", "group")


def joining_pairs(sets: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Similar pairs that connect all that the similar pairs among ``sets`` connect, given their present groups.

    Every set that is reached is compared with all that aren't reached yet.
    """
    sizes = np.array([len(h) for h, _ in sets])
    ends = np.cumsum(sizes)
    at = np.unique(np.concatenate([h for h, _ in sets]), return_inverse=True)[1]
    weights = np.concatenate([w for _, w in sets]).astype(float)
    sums, one = np.add.reduceat(weights, ends - sizes), np.zeros(at.max() + 1)
    left, left_at, left_weights = np.arange(len(sets)), at, weights
    pairs, reached = [], []
    while len(left):
        if reached:
            i = reached.pop()
            own = slice(ends[i] - sizes[i], ends[i])
            one[at[own]] = weights[own]
            both = np.add.reduceat(np.minimum(one[left_at], left_weights), np.cumsum(sizes[left]) - sizes[left])
            one[at[own]] = 0
            near = both >= least * (sums[i] + sums[left] - both) - 1e-6
            pairs += [(i, j) for j in left[near].tolist()]
        else:
            near = np.arange(len(left)) == 0
        if near.any():
            near = np.isin(groups[left], groups[left[near]])
            reached += left[near].tolist()
            stay = np.repeat(~near, sizes[left])
            left, left_at, left_weights = left[~near], left_at[stay], left_weights[stay]
    return pairs


def similar_in_blocks(blocks: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of similar texts that join the groups within each block."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, last = [], None

        def pairs() -> list[tuple[str, str]]:
            found = joining_pairs([(np.frombuffer(h, np.uint32), np.frombuffer(w, np.float32)) for _, _, h, w in waiting],
                                  np.unique([m[1] for m in waiting], return_inverse=True)[1], least)
            return [(waiting[i][0], waiting[j][0]) for i, j in found]
        for batch in batches:
            links = []
            for block, *member in batch.itertuples(index=False, name=None):
                if waiting and block != last:
                    links += pairs()
                    waiting.clear()
                last = block
                waiting.append(member)
            yield pd.DataFrame(links, columns=["a", "b"])
        if waiting:
            yield pd.DataFrame(pairs(), columns=["a", "b"])

    return blocks.join(sets, "node").repartition("block").sortWithinPartitions("block") \
        .select("block", "node", "group", "hashes", "weights").mapInPandas(compare, "a string, b string")


def connected(texts: DataFrame, signed: DataFrame, weigh: Callable[[DataFrame], DataFrame], least: float,
              block: int) -> tuple[DataFrame, DataFrame]:
    """(node, group) of the texts that are similar to others by the weights that ``weigh`` gives them, and their SETS.

    ``signed`` has the SIGNATURES of all texts by the same weights.
    """
    members = stored(bucket_members(stored(signed.withColumn("id", F.monotonically_increasing_id()), "signatures")), "bucket_members")
    pairs = stored(candidates(members), "candidate_pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(weigh(texts.join(paired, "node", "left_semi").select(*texts.columns)), "paired_sets")
    links = stored(similar(pairs, sets, least), "similar_pairs")
    labels = groups(links)
    blocks = stored(open_blocks(members, labels, block), "open_blocks")
    if not blocks.isEmpty():
        more = stored(similar_in_blocks(blocks, sets, least), "more_similar_pairs")
        if not more.isEmpty():
            labels = groups(links.union(more))
    return labels, sets


def near_groups(docs: DataFrame, least: float, block: int) -> DataFrame:
    """(node, group) of the texts that have near duplicates, ``node`` being a digest of the text."""
    # Both times, some of the texts are looked up by their node, which needn't move the others.
    texts = stored_by(shingle_sets(docs), "shingle_sets", "node")
    labels, sets = connected(texts, signatures(texts), lambda sets: sets, least, block)
    copies = sets.join(labels.where("group != node"), "node", "left_semi").select(*sets.columns)
    shared, total = stored(shared_shingles(texts, copies), "shared_shingles"), texts.count() - copies.count()
    return connected(texts, signatures_with_rarity(texts, shared, total), lambda sets: with_rarity(sets, shared, total),
                     least, block)[0]


def in_groups(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the ``group`` of their ``node``; a text without near duplicates is a group of its own."""
    return rows.join(labels, "node", "left").withColumn("group", F.coalesce("group", "node"))


def near_duplicates(docs: DataFrame, least: float = 0.8, block: int = BLOCK) -> DataFrame:
    """(doc_id, group_id) for every row: rows with the same ``group_id`` are near duplicates.

    ``group_id`` is the smallest ``doc_id`` of the group.  Texts are linked at a
    similarity of ``least`` or more, and groups are all that links connect.
    Equal texts are always together, also texts without words.  Null counts as
    the empty text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), node_of().alias("node"))
    named = in_groups(rows, near_groups(docs, least, block))
    # Stored, so that Spark can split the largest groups when it joins them.
    smallest = stored(named.groupBy("group").agg(F.min("doc_id").alias("group_id")), "group_ids")
    return named.join(smallest, "group").select("doc_id", "group_id")


def keep_one_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns unchanged.

    The row with the smallest id of its group stays (one without an id only if
    none has one), and of rows that share that id exactly one.
    """
    docs = located(docs)
    labels = near_groups(docs, least, BLOCK)
    place = docs.metadataColumn("_metadata")
    where = [place["file_path"].alias("file"), place["row_index"].alias("position")]
    rows = in_groups(docs.select(node_of().alias("node"), F.col("doc_id").cast("long").alias("doc_id"), *where), labels)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "file", "position")
    stays = rows.groupBy("group").agg(F.min_by(F.struct("file", "position"), order).alias("row")).select("row.*")
    return docs.select(F.struct(*docs.columns).alias("row"), *where).join(stays, ["file", "position"], "left_semi").select("row.*")
