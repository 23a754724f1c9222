"""Finding secrets: known credential formats, and values that would be costly to guess.

Assignments to credential names, access keys and long hexadecimal strings are
found by pattern.  Values in a wider set of credential contexts are judged by
how many guesses an attacker needs: the cheapest way to build the value from
words, dates, repeats, keyboard walks and brute-forced characters.  The words
are those that the corpus itself uses, the usual ones being tried first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import log10

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.common import text_of

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Names and phrases after which a value is likely to be a credential.  A name may end a longer one, as in DB_PASSWORD.
CONTEXT = re.compile(r"""(?<![A-Z0-9])(?:(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|credentials?|bearer|"""
                     r"""(?:secret[_-]?)?(?:api|access|private|auth|secret)[_-]?key)["']?"""
                     r"""(?:\s{0,3}[:=]>?\s{0,3}|\s+is\s+)["']?(?:bearer\s+)?|bearer\s+["']?)"""
                     r"""([^\s"'<>]{6,})""", re.ASCII | re.IGNORECASE)

#: Words that guessing tools try first, most common first.
COMMON = ("password admin welcome login letmein dragon monkey master sunshine princess football baseball shadow "
          "superman batman trustno michael jordan jennifer hunter soccer killer pepper summer winter spring autumn "
          "secret love hello test guest root user default changeme access flower cheese computer internet").split()
RANK = {word: log10(i + 2) for i, word in enumerate(COMMON)}
ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
STEPS = {a + b for row in ROWS for a, b in zip(row, row[1:])} | {b + a for row in ROWS for a, b in zip(row, row[1:])}
DATE = re.compile(r"(?:19|20)\d\d|(?:(?:19|20)\d\d)[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]?\d[-/.]?[01]?\d[-/.]?(?:19|20)\d\d")
WORD = re.compile(r"[A-Za-z]?[a-z]{2,}")
LETTERS = re.compile(r"(?<![^\W\d_])[A-Za-z]{3,32}(?![^\W\d_])")
LONGEST = 32
NO_WORDS: dict[str, float] = {}
#: A word of the dictionary occurs in this share of the documents, and in so many at least.
USUAL, LEAST_DOCUMENTS = 0.001, 10


def usual_words(docs: DataFrame) -> dict[str, float]:
    """The corpus' usual words in lower case, most frequent first, with log10 of the guesses that reach each.

    Values in credential contexts don't count as words.  There are at most
    (different words per document) / USUAL of them, however large the corpus is.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for text in batch.text:
                seen.update(set(LETTERS.findall(CONTEXT.sub(" ", text).lower())))
            yield pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": list(seen.values())})

    least = max(LEAST_DOCUMENTS, USUAL * docs.count())
    words = docs.select(text_of().alias("text")).mapInPandas(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas()
    words = words.sort_values(["n", "word"], ascending=[False, True]).word
    return {word: log10(len(COMMON) + rank) for rank, word in enumerate(words, 2)}


def span_cost(part: str, words: Mapping[str, float] = NO_WORDS) -> float:
    """log10 of the guesses for one span as a word, date or keyboard walk; infinite when it is none."""
    low = part.lower()
    cost = float("inf")
    if low in RANK:
        cost = RANK[low] + (low != part) * log10(2)
    elif low in words and WORD.fullmatch(part):
        cost = words[low] + (low != part) * log10(2)
    if DATE.fullmatch(part):
        cost = min(cost, 4.6)  # a day within about a century
    if len(low) > 2 and all(low[i:i + 2] in STEPS for i in range(len(low) - 1)):
        cost = min(cost, log10(2 * 47 * len(low)))
    return cost


def guess_cost(value: str, enough: float = float("inf"), words: Mapping[str, float] = NO_WORDS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs, or some figure above ``enough``."""
    alphabet = (26 * bool(re.search("[a-z]", value)) + 26 * bool(re.search("[A-Z]", value))
                + 10 * bool(re.search("[0-9]", value)) + 33 * bool(re.search("[^A-Za-z0-9]", value)))
    single, best = log10(max(alphabet, 10)), [0.0]
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + single
        for n in range(1, min(LONGEST, end) + 1):
            start = end - n
            if value[start:end] == value[start - n:start] and start >= n:
                cost = min(cost, best[start] + log10(2 * n))
            if n > 2 and best[start] < cost:
                cost = min(cost, best[start] + span_cost(value[start:end], words) + log10(2))
        best.append(cost)
        if min(best[-LONGEST:]) > enough:
            break
    return best[-1]


def secret_spans(text: str, min_cost: float,
                 words: Mapping[str, float] = NO_WORDS) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, cost) in code points, by start and then kind."""
    found = [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(kind, *m.span(), None) for kind, p in (("access", ACCESS), ("hex", HEX)) for m in p.finditer(text)]
    for m in CONTEXT.finditer(text):
        if (cost := guess_cost(m[1], min_cost, words)) >= min_cost:
            found.append(("guess", *m.span(1), cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, min_cost: float = 10.0) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end, cost) of every document.

    ``cost`` is log10 of the guesses a context value needs; values that need
    fewer than ``min_cost`` aren't reported.  Null text has no spans.
    """
    words = usual_words(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "cost"), s)) for s in secret_spans(t, min_cost, words)]
                     for t in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "spans": spans})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).mapInPandas(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long, cost: double>>")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def summarised(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the pattern spans, and all spans as text."""
    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *[of(k) for k in KINDS[:-1]], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), of("guess"))
