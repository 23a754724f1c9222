"""Token ids in binary files with direct access to every token.

An id is split into chunks of eight bits, lowest first.  The first level of a
file holds the first chunk of every id and a bitmap that says which ids go on;
the next level holds the second chunks of those, and so on.  A directory counts
the set bits before each word of a bitmap, so the place of a token's next chunk
is known at once: any token is read without decoding those around it, and
common ids with small numbers take fewer bytes.

Spark writes and commits the files, so they can lie in any store that it reaches
and lost tasks leave nothing behind.  An index beside them says which tokens of
the corpus each file holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennant.llm.common import kept, text_of

MAGIC = 0x31_53_44_49_4E_4B_4F_54  # "TOKNIDS1" in the file's byte order
#: Tokens after which a file is closed; a document is never split.
FILE_TOKENS = 1 << 22
#: White space and the word after it.  Byte-level BPE never merges over the end of a word, nor from letters on to a mark or
#: digit, so a word is the same piece whatever follows it.  Beyond ASCII, what is a letter is left to the tokenizer.
PIECE = re.compile(r"\s*[A-Za-z]+(?=[\x00-@\[-`{-\x7f]|\Z)|\s*\S+|\s+")
#: Pieces whose ids a worker remembers, and texts whose new pieces are encoded in one call.
REMEMBERED, TOGETHER = 1 << 19, 100

Level = tuple[np.ndarray, np.ndarray, np.ndarray]  # chunks, bitmap words, set bits before each word


class Encoder:
    """Encodes texts by their pieces, each different one once."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        self.tokenizer, self.known = Tokenizer.from_str(tokenizer), {}
        # In a byte-level vocabulary every character of a token stands for one byte.
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [PIECE.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set(chain.from_iterable(pieces)).difference(self.known)):
            [found] = self.tokenizer.encode_batch_fast([new], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            # A piece's tokens end where as many bytes have been read as the pieces so far have.
            ends = np.cumsum([len(piece.encode()) for piece in new])
            ends = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")).tolist()
            self.known.update(zip(new, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), "<u4") for p in pieces]


def encoder(tokenizer: str) -> Encoder:
    """The encoder of a tokenizer's JSON description, made once for each worker."""
    return kept(f"tokenizer {zlib.crc32(tokenizer.encode())}", lambda: Encoder(tokenizer))


def levels_of(ids: np.ndarray) -> list[Level]:
    """The chunk levels of the ids."""
    levels = []
    while len(ids) or not levels:
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        words = np.append(bits, np.zeros(-len(bits) % 8, np.uint8)).view("<u8")
        before = np.cumsum(np.append(0, np.bitwise_count(words)[:-1]), dtype="<u4") if len(words) else np.zeros(0, "<u4")
        levels.append(((ids & 255).astype(np.uint8), words, before))
        ids = ids[more] >> 8
    return levels


class TokenFile:
    """The content of one file: ``doc_ids`` (with ``known`` false for null), ``starts`` of documents, and the levels."""

    def __init__(self, data: bytes):
        self.at, self.data = 0, data
        magic, self.part, self.number, documents, n_levels = self.take("<u8", 5).tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.doc_ids, self.known = self.take("<i8", documents), self.take(np.uint8, documents).astype(bool)
        self.starts = self.take("<u8", documents + 1).astype(np.int64)
        self.levels = []
        for size in self.take("<u8", n_levels).tolist():
            words = -(-size // 64)
            self.levels.append((self.take(np.uint8, size), self.take("<u8", words), self.take("<u4", words)))

    def take(self, kind, n: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, n, self.at)
        self.at += found.nbytes
        return found

    @staticmethod
    def build(part: int, number: int, documents: list[tuple[int | None, np.ndarray]]) -> bytes:
        """A file of (doc_id, ids); ``part`` and ``number`` give its place among the corpus' files."""
        levels = levels_of(np.concatenate([ids for _, ids in documents]))
        return b"".join(a.tobytes() for a in (
            np.array([MAGIC, part, number, len(documents), len(levels)], "<u8"),
            np.array([doc_id or 0 for doc_id, _ in documents], "<i8"),
            np.array([doc_id is not None for doc_id, _ in documents], np.uint8),
            np.cumsum([0, *(len(ids) for _, ids in documents)]).astype("<u8"),
            np.array([len(chunks) for chunks, _, _ in levels], "<u8"), *chain.from_iterable(levels)))

    def between(self, first: int, end: int) -> np.ndarray:
        """The tokens from ``first`` to ``end``, read through each level in order."""
        ids, asked = np.zeros(end - first, "<u4"), np.arange(end - first)
        for k, (chunks, words, before) in enumerate(self.levels):
            if not len(asked):
                break
            ids[asked] |= chunks[first:first + len(asked)].astype(np.uint32) << np.uint32(8 * k)
            bits = np.unpackbits(words[first >> 6:(first + len(asked) + 63) >> 6].view(np.uint8), bitorder="little")
            skipped = first & 63
            more = bits[skipped:skipped + len(asked)].astype(bool)
            first = int(before[first >> 6]) + int(np.count_nonzero(bits[:skipped]))
            asked = asked[more]
        return ids

    def tokens(self, at: np.ndarray) -> np.ndarray:
        """The tokens at any places of the file."""
        ids, asked = np.zeros(len(at), "<u4"), np.arange(len(at))
        for k, (chunks, words, before) in enumerate(self.levels):
            ids[asked] |= chunks[at].astype(np.uint32) << np.uint32(8 * k)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            more = (word >> bit & np.uint64(1)).astype(bool)
            asked, at, word, bit = asked[more], at[more], word[more], bit[more]
            at = before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
        return ids


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, file_tokens: int = FILE_TOKENS) -> None:
    """Write the ids of every text, each followed by ``end_id``, to the new ``folder``, in ascending order of doc_id.

    ``tokenizer`` is the JSON description of a byte-level BPE.  Null text
    counts as empty.  Null ids come first, and documents that share an id
    follow each other.
    """
    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, number, waiting, size = encoder(tokenizer), TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for i in range(0, len(batch), TOGETHER):
                rows = batch[i:i + TOGETHER]
                for doc_id, known, ids in zip(rows.doc_id.tolist(), rows.known, words.ids(rows.text.tolist())):
                    waiting.append((doc_id if known else None, np.append(ids, np.uint32(end_id))))
                    size += len(ids) + 1
                    if size >= file_tokens:
                        yield pd.DataFrame({"file": [TokenFile.build(part, number, waiting)]})
                        number, waiting, size = number + 1, [], 0
        if waiting:
            yield pd.DataFrame({"file": [TokenFile.build(part, number, waiting)]})

    order = ["known", "doc_id", "tie"]
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
                       F.col("doc_id").isNotNull().alias("known"), text_of().alias("text")) \
        .withColumn("tie", F.xxhash64("text"))
    # Written as text, one row for each file, the bytes stay as they are, with a line feed behind them.
    rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "known", "text") \
        .mapInPandas(files, "file binary").select(F.col("file").cast("string")) \
        .write.option("maxRecordsPerFile", 1).option("compression", "none").text(f"{folder}/tokens")
    spark = docs.sparkSession

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [TokenFile(data) for data in batch.content if data]
            yield pd.DataFrame({"path": batch.path[[bool(data) for data in batch.content]], "part": [f.part for f in found],
                                "number": [f.number for f in found], "tokens": [f.starts[-1] for f in found]})

    sizes = token_files(spark, folder).mapInPandas(describe, "path string, part long, number long, tokens long") \
        .groupBy("part").agg(F.sum("tokens").alias("all"), F.collect_list(F.struct("number", "path", "tokens")).alias("files"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task of the sort
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    sizes.withColumn("start", F.coalesce(F.sum("all").over(earlier), F.lit(0))).select("part", "start", F.inline("files")) \
        .select("path", (F.col("start") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).alias("start"), "tokens") \
        .write.parquet(f"{folder}/index")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/tokens").select("path", "content")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, ``start`` (tokens of the corpus before it) and ``ids`` (unsigned 32-bit, little-endian) of all documents."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, start in zip(batch.content, batch.start):
                f, first = TokenFile(data), 0
                while first < len(f.doc_ids):  # about 100,000 tokens at a time
                    end = max(first + 1, int(np.searchsorted(f.starts, f.starts[first] + 100_000)) - 1)
                    ids = f.between(int(f.starts[first]), int(f.starts[end])).tobytes()
                    cuts = 4 * (f.starts[first:end + 1] - f.starts[first])
                    yield pd.DataFrame({
                        "doc_id": pd.arrays.IntegerArray(f.doc_ids[first:end].copy(), ~f.known[first:end]),
                        "start": start + f.starts[first:end], "ids": [ids[a:b] for a, b in zip(cuts, cuts[1:])]})
                    first = end

    index = spark.read.parquet(f"{folder}/index").select("path", "start")
    return token_files(spark, folder).join(index, "path").select("content", "start") \
        .mapInPandas(decode, "doc_id long, start long, ids binary")


def read_range(spark: SparkSession, folder: str, start: int, length: int) -> np.ndarray:
    """The corpus' tokens from ``start`` on; only the files that hold them are opened."""
    wanted = spark.read.parquet(f"{folder}/index").where((F.col("start") < start + length) & (F.col("start") + F.col("tokens") > start))
    found = []
    for r in wanted.orderBy("start").collect():
        f = TokenFile(spark.read.format("binaryFile").load(r.path).first().content)
        found.append(f.tokens(np.arange(max(start - r.start, 0), min(start + length - r.start, r.tokens))))
    return np.concatenate(found) if found else np.zeros(0, "<u4")
