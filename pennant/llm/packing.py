"""Packing tokenised documents into fixed-length training sequences.

Only the lengths of the pieces decide how well they pack, and there are at
most ``capacity`` different lengths.  So the corpus is reduced to a count per
length, one small plan of fillings is searched over those counts, and each
piece then looks up its place by its rank among the pieces of its length.
Plan and search cost the same for a thousand documents and for a trillion.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.llm.common import kept, text_of
from pennant.session import stored

#: How byte-level BPE vocabularies of this family split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: White space too long for the pattern's look-ahead: all of it but the last character before a word is one piece.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{9999,}")
#: A place where the pattern always starts a new piece.
WORD_START = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def encoder(ranks_file: bytes) -> tuple:
    """Tokenizers of a rank file (one base64 token and its id per line), made once for each worker.

    The first is for text, the second for what is already known to be one piece.
    """
    def make() -> tuple:
        import tiktoken
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        return tuple(tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
                     for pattern in (PATTERN, "(?s:.+)"))
    return kept(f"ranks {zlib.crc32(ranks_file)}", make)


def spaced_ids(text: str, encoders: tuple) -> list[int]:
    """Ids of a text whose runs of white space are too long for the pattern."""
    words, whole = encoders
    ids, start = [], 0
    for space in LONG_SPACE.finditer(text):
        ids += words.encode(text[start:space.start()], allowed_special={END_OF_TEXT})
        last = space.end() == len(text) or text.startswith(END_OF_TEXT, space.end())
        start = space.end() - (not last)
        ids += whole.encode(text[space.start():start])
    return ids + words.encode(text[start:], allowed_special={END_OF_TEXT})


def token_ids(text: str, encoders: tuple, block: int = 1 << 20) -> np.ndarray:
    """Ids of the whole text; long texts are encoded in blocks cut where a word always starts."""
    parts, start = [], 0
    while len(text) - start > block and (cut := WORD_START.search(text, start + block)):
        parts.append(text[start:cut.start()])
        start = cut.start()
    parts.append(text[start:])
    ids = []
    for part in parts:
        try:
            ids.append(encoders[0].encode(part, allowed_special={END_OF_TEXT}))
        except ValueError:  # the look-ahead ran out of stack
            ids.append(spaced_ids(part, encoders))
    return np.concatenate([np.array(i, "<u4") for i in ids])


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, preceded by what is left over."""
    first = length % capacity or capacity
    return [(0, first), *((s, capacity) for s in range(first, length, capacity))] if length else []


def token_pieces(docs: DataFrame, ranks_file: bytes, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Each document's tokens and one ``separator``, cut to at most ``capacity`` tokens.

    Null text counts as empty and gives a piece that holds only the separator.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoders = encoder(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = np.append(token_ids(text, encoders), np.uint32(separator)).astype("<u4")
                rows += [(doc_id, k, start, n, zlib.crc32(ids[start:start + n].tobytes()))
                         for k, (start, n) in enumerate(cut(len(ids), capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]) \
                .astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInPandas(pieces, PIECES)


def fillings(counts: np.ndarray, room: int, width: int, tries: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from the lengths in ``counts``, least waste first, ``width`` at most.

    A filling is dominated when another available length still fits beside it
    or could replace one of its lengths by a longer one.  Every length is tried
    in every place, longest first.  The search stops at the first filling
    without waste, which dominates all others, or after ``tries`` steps.
    """
    found: dict[tuple[int, ...], int] = {}
    lengths = np.flatnonzero(counts[:room + 1]).tolist()
    counts = counts.tolist()

    def dominated(chosen: tuple[int, ...], waste: int) -> bool:
        for x in set(chosen):
            at = bisect_right(lengths, x)  # only lengths that are left, as few may be
            while at < len(lengths) and lengths[at] <= x + waste:
                if counts[lengths[at]] > chosen.count(lengths[at]):
                    return True
                at += 1
        return False

    stack = [((), room, room)]  # chosen so far, what is left, the longest that may follow
    while stack and (tries or not found):
        chosen, left, limit = stack.pop()
        tries = max(tries - 1, 0)
        if 0 < left <= limit and counts[left] > chosen.count(left):
            return [(*chosen, left)]
        at = bisect_right(lengths, min(left, limit)) - 1
        while at >= 0 and counts[lengths[at]] <= chosen.count(lengths[at]):
            at -= 1
        if at >= 0:
            stack += [(chosen, left, lengths[at] - 1), ((*chosen, lengths[at]), left - lengths[at], lengths[at])]
        elif not dominated(chosen, left):
            found[chosen] = left
    return sorted(found, key=found.get)[:width]


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no plan can beat.

    All tokens must fit, and of pieces longer than a (k + 1)th of a sequence at most k fit in one.
    """
    longer = np.cumsum(counts[::-1])[::-1]  # pieces of at least each length
    by_size = [-(-int(longer[capacity // (k + 1) + 1]) // k) for k in range(1, capacity)]
    return max(-(-int((np.arange(len(counts)) * counts).sum()) // capacity), *by_size, 0)


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """The incumbent to beat: always take the longest piece, then the longest that still fits."""
    counts, plan = counts.copy(), []
    while len(lengths := np.flatnonzero(counts)):
        chosen, left = [], capacity
        while len(lengths := lengths[lengths <= left]):
            x = int(lengths[-1])
            n = min(left // x, int(counts[x]))
            chosen += [x] * n
            left -= n * x
            lengths = lengths[:-1]
        times = min(int(counts[x]) // chosen.count(x) for x in set(chosen))
        for x in chosen:
            counts[x] -= times
        plan.append((tuple(chosen), times))
    return plan


def plan_sequences(counts: np.ndarray, capacity: int, width: int = 4, tries: int = 2_000,
                   nodes: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often each is used, for ``counts[n]`` pieces of each length ``n``.

    Bin completion: the longest remaining piece is completed by each of its
    undominated fillings in turn, least waste first, and a filling is repeated
    while its pieces last.  A branch ends when its waste leaves no way to beat
    the best plan so far; the search ends at the bound that no plan can beat,
    or after ``nodes`` steps with the best plan found.
    """
    total = int((np.arange(len(counts)) * counts).sum())
    best = best_fit(counts, capacity)
    used = sum(n for _, n in best)
    fewest = fewest_sequences(counts, capacity)
    stack = [(counts.astype(np.int64), (), 0, 0)]  # counts left, plan as a linked list, sequences, waste
    while stack and used > fewest and nodes:
        nodes -= 1
        left, plan, n, waste = stack.pop()
        if waste > (used - 1) * capacity - total:
            continue
        lengths = np.flatnonzero(left)
        if not len(lengths):
            used, best = n, []
            while plan:
                best.append(plan[0])
                plan = plan[1]
            continue
        longest = int(lengths[-1])
        left[longest] -= 1
        options = fillings(left, capacity - longest, width, tries)
        left[longest] += 1
        for filling in reversed(options):
            chosen = (longest, *filling)
            times = min(int(left[x]) // chosen.count(x) for x in set(chosen))
            after = left.copy()
            for x in chosen:
                after[x] -= times
            stack.append((after, ((chosen, times), plan), n + times, waste + times * (capacity - sum(chosen))))
    return best


def slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Per length and filling: the first rank it takes, its first sequence, copies in one sequence, offset."""
    rows, taken, sequence = [], {}, 0
    for chosen, times in plan:
        offset = 0
        for x in sorted(set(chosen), reverse=True):
            copies = chosen.count(x)
            rows.append((x, taken.get(x, 0), sequence, copies, offset))
            taken[x] = taken.get(x, 0) + times * copies
            offset += copies * x
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "copies", "offset"], dtype="int64") \
        .sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = 2048, rows_per_group: int = 2_000) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, in as few sequences as the plan finds.

    ``pieces`` is a stored table with the columns of ``token_pieces``; rows may
    repeat.  Ranks are counted in groups of about ``rows_per_group`` pieces, so
    a length that very many pieces share is dealt to many tasks.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = n
    table = slots(plan_sequences(counts, capacity))
    keys = ((table.length.to_numpy() << 45) + table["first"].to_numpy())
    values = table[["first", "sequence", "copies", "offset"]].to_numpy()

    groups = F.lit([int(-(-n // rows_per_group)) or 1 for n in counts])
    identity = [F.col(c) for c in ("doc_id", "piece", "start", "ids_crc32")]
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64(*identity), groups[F.col("length").cast("int")]))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "deal").count() \
        .select("length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "deal").orderBy(*identity))) \
        .join(starts, ["length", "deal"]) \
        .select(*pieces.columns, (F.col("before") + F.col("rank") - 1).alias("rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch.length.to_numpy(), batch["rank"].to_numpy()
            first, sequence, copies, offset = values[np.searchsorted(keys, (length << 45) + rank, "right") - 1].T
            at = rank - first
            yield batch.drop(columns="rank").assign(sequence_id=sequence + at // copies,
                                                    offset=offset + at % copies * length)

    return ranked.mapInPandas(place, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks_file: bytes, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Tokenise, cut and pack ``docs``; an empty table gives an empty result."""
    return pack(stored(token_pieces(docs, ranks_file, capacity, separator), "token_pieces"), capacity)
