"""Removing passages that occur more than once anywhere in a corpus.

A byte goes when some string of ``length`` bytes that covers it also starts
elsewhere.  Such strings are found by suffix sorting, which needs all
candidates together, so the corpus is first dealt into independent shards:

* Every string of ``length`` bytes is assigned to the smallest-hashed short
  gram inside it.  Equal strings have the same gram, so only stretches whose
  gram occurs in several different stretches, or comes again within one, can
  hold repeats that aren't plain copies of a whole stretch.
* Stretches that are equal as a whole are repeated throughout; counting finds
  them.
* Of the rest, each gram's different stretches go to one shard, whose suffixes
  are sorted by ``suffix_order``.  A gram with many stretches is split by where
  in the string it lies, which is the same for equal strings.
* A gram with so many stretches that even one place in the string holds too many
  for a task is counted instead of sorted: each of its strings by its digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.llm.common import kept, text_of
from pennant.llm.suffix_order import repeated_starts
from pennant.session import stored

GRAM = 64
#: Different stretches of one gram that are sorted together.
STRETCHES = 2_000
#: Bytes of stretches that one suffix sort takes at a time; a gram's stretches are never separated.
SHARD_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash's base, and of its inverse."""
    found = kept("powers", list)
    if not found or len(found[0]) < n:
        size = max(n, 1 << 17)
        found[:] = [np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, x, np.uint64))]) for x in (BASE, INVERSE)]
    return found


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts that share a gram: (first start, starts, gram hash, hash of all bytes covered, gram comes again).

    Also the hash of each gram, to tell where in a string its gram lies.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6
    up, down = powers(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * up[:len(data)]))
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    width = length - GRAM + 1
    padded = np.append(grams, np.full(-len(grams) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:len(grams) - width + 1], ahead[width - 1:len(grams)])
    first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    starts = np.diff(np.append(first, len(lowest)))
    content = mixed((sums[first + starts + length - 1] - sums[first]) * down[first] + starts.astype(np.uint64))
    again = np.fromiter((np.count_nonzero(grams[a:a + n + width - 1] == gram) > 1
                         for a, n, gram in zip(first, starts, lowest[first])), np.int64, len(first))
    return first, starts, lowest[first].view(np.int64), content.view(np.int64), again, grams.view(np.int64)


def index(texts: DataFrame, length: int) -> DataFrame:
    """One row for each stretch of each text: node, first, starts, gram, content, again."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in range(0, len(batch), 500):
                part = batch[rows:rows + 500]
                found = [stretches(t.encode(), length)[:5] for t in part.text]
                yield pd.DataFrame({"node": np.repeat(part.node.to_numpy(), [len(f[0]) for f in found]), **{
                    name: np.concatenate([f[i] for f in found])
                    for i, name in enumerate(("first", "starts", "gram", "content", "again"))}})

    return texts.mapInPandas(find, "node string, first long, starts long, gram long, content long, again long")


def with_stretches(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts that hold wanted stretches, each with a list of them."""
    lists = stored(wanted.groupBy("node").agg(
        F.collect_list(F.struct("first", "starts", "gram", "content", "parts")).alias("stretches")), "wanted_stretches")
    return texts.join(lists, "node").select("text", "stretches")


def cut_out(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted stretches, split into parts by where the gram lies in each string."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, stretch_list in zip(batch.text, batch.stretches):
                data = text.encode()
                grams = stretches(data, length)[5] if any(s["parts"] > 1 for s in stretch_list) else None
                for s in stretch_list:
                    first, end, cuts = s["first"], s["first"] + s["starts"], [0]
                    part = np.zeros(s["starts"], np.int64)
                    if s["parts"] > 1:
                        at = first + np.flatnonzero(grams[first:end + length - GRAM] == s["gram"])
                        begin = np.arange(first, end)
                        part = (at[np.searchsorted(at, begin)] - begin) * s["parts"] // (length - GRAM + 1)
                        cuts += (np.flatnonzero(part[1:] != part[:-1]) + 1).tolist()
                    rows += [(s["gram"], s["content"], int(part[a]), a, data[first + a:first + b + length - 1])
                             for a, b in zip(cuts, [*cuts[1:], s["starts"]])]
            yield pd.DataFrame(rows, columns=["gram", "content", "part", "skip", "data"])

    return with_stretches(texts, wanted) \
        .mapInPandas(read, "gram long, content long, part long, skip long, data binary") \
        .dropDuplicates(["gram", "content", "part", "skip"])


def sort_shards(pieces: DataFrame, length: int) -> DataFrame:
    """(gram, content, from, to): starts within a stretch that also begin in another one of its gram."""
    def sort(group: list[tuple]) -> pd.DataFrame:
        data = np.frombuffer(b"".join(p[3] for p in group), np.uint8)
        starts, at = np.zeros(len(data), bool), np.cumsum([0, *(len(p[3]) for p in group)])
        for begin, p in zip(at, group):
            starts[begin:begin + len(p[3]) - length + 1] = True
        found = np.append(repeated_starts(data, starts, length), False)
        edges = np.flatnonzero(found[1:] != found[:-1]) + 1
        edges = np.append(0, edges) if found[0] else edges
        rows = []
        owner = np.searchsorted(at, edges[::2], "right") - 1
        for i, begin, end in zip(owner, edges[::2], edges[1::2]):
            gram, content, skip, _ = group[i]
            rows.append((gram, content, skip + begin - at[i], skip + end - at[i]))
        return pd.DataFrame(rows, columns=["gram", "content", "from", "to"])

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size, last = [], 0, None
        for batch in batches:
            for gram, content, part, skip, data in batch.itertuples(index=False):
                if size > SHARD_BYTES and (gram, part) != last:
                    yield sort(waiting)
                    waiting, size = [], 0
                last = (gram, part)
                waiting.append((gram, content, skip, data))
                size += len(data)
        if waiting:
            yield sort(waiting)

    return pieces.repartition("gram", "part").sortWithinPartitions("gram", "part") \
        .select("gram", "content", "part", "skip", "data") \
        .mapInPandas(shards, "gram long, content long, `from` long, `to` long")


def counted_strings(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """What ``sort_shards`` gives, for grams with any number of stretches: every string's digest is counted."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, stretch_list in zip(batch.text, batch.stretches):
                data = text.encode()
                for s in stretch_list:
                    begin = range(s["first"], s["first"] + s["starts"])
                    yield pd.DataFrame({"gram": s["gram"], "content": s["content"], "at": range(len(begin)),
                                        "string": [blake2b(data[b:b + length], digest_size=16).digest() for b in begin]})

    strings = stored(with_stretches(texts, wanted).mapInPandas(digests, "gram long, content long, at long, string binary"), "strings")
    # Stored, so that the join can split a string that very many stretches hold.
    repeated = stored(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"), "repeated_strings")
    nth = F.row_number().over(Window.partitionBy("gram", "content").orderBy("at"))
    return strings.join(repeated, "string").withColumn("run", F.col("at") - nth).groupBy("gram", "content", "run") \
        .agg(F.min("at").alias("from"), (F.max("at") + 1).alias("to")).drop("run")


def repeated_passages(texts: DataFrame, length: int) -> DataFrame:
    """(node, spans): the repeated strings' starts in each text that has any, as (from, to)."""
    found = stored(index(texts, length), "stretches")
    different = stored(found.groupBy("gram", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("node", "first", "starts")).alias("one"),
        F.max("again").alias("again")), "different_stretches")
    many = stored(different.groupBy("gram").agg(F.ceil(F.count("*") / STRETCHES).alias("parts"), (F.count("*") + F.max("again")).alias("k")) \
        .where("k > 1").select("gram", "parts"), "repeated_grams")
    wanted = different.join(many, "gram").select("one.*", "gram", "content", "parts")
    crowded = F.col("parts") > length - GRAM + 1  # more parts than places in a string
    partly = sort_shards(cut_out(texts, wanted.where(~crowded), length), length)
    if not many.where(crowded).isEmpty():
        partly = partly.unionByName(counted_strings(texts, wanted.where(crowded), length))
    wholly = different.where("n > 1").select("gram", "content", F.lit(0).cast("long").alias("from"),
                                             F.col("one.starts").alias("to"))
    hits = stored(partly.unionByName(wholly), "repeated_stretches")
    return found.join(hits, ["gram", "content"]) \
        .select("node", F.struct((F.col("first") + F.col("from")).alias("from"),
                                 (F.col("first") + F.col("to")).alias("to")).alias("span")) \
        .groupBy("node").agg(F.collect_set("span").alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, the removed ``spans`` (start, end in bytes, apart from each other) and the ``kept`` bytes.

    Matches lie within one document on either side; all are judged on the
    texts as given.  Null text counts as empty.
    """
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.doc_id, batch.text, batch.spans):
                data, merged = text.encode(), []
                for s in sorted((s["from"], s["to"] + length - 1) for s in (spans if spans is not None else ())):
                    if merged and s[0] <= merged[-1][1]:
                        merged[-1] = (merged[-1][0], max(merged[-1][1], s[1]))
                    else:
                        merged.append(s)
                keep = [0, *(x for s in merged for x in s), len(data)]
                rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in merged],
                             b"".join(data[a:b] for a, b in zip(keep[::2], keep[1::2]))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5(text_of().cast("binary")).alias("node"),
                        text_of().alias("text"))
    spans = stored(repeated_passages(texts.select("node", "text"), length), "repeated_passages")
    return texts.join(spans, "node", "left").select("doc_id", "text", "spans").mapInPandas(
        remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
