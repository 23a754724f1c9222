"""Quality rules: fixed limits, then robust multivariate outliers for each language and source.

A document's words, symbols and repetitions are counted with built-in
functions.  For every language and source, the minimum-covariance-determinant
method estimates where most documents lie.  From several starts it repeatedly
takes mean and covariance of the closest three quarters, until the covariance's
determinant stops falling, and the start with the smallest determinant wins.
Documents far from there, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.common import SPACES, join_summary, text_of
from pennant.session import stored

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: The transformed statistics, each with the least spread that counts as ordinary variation.
MEASURES = {"word_length": 0.05, "symbols": 0.05, "repeated_lines": 0.05, "repeated_words": 0.05}


def counted(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts the rules use; null text has no words."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    positions = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    windows = F.when(F.size("words") >= WINDOW,
                     F.transform(positions, lambda i: F.xxhash64(F.slice("words", i, WINDOW)))) \
        .otherwise(F.array().cast("array<bigint>"))
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.when(some_repeat, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))

    def beside(i: Column, h: Column) -> Column:
        return F.coalesce(F.get("ordered", i)["h"] == h, F.lit(False))
    twice = F.filter("ordered", lambda x, i: beside(i - 1, x["h"]) | beside(i + 1, x["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", text_of().alias("text")) \
        .select("doc_id", "lang", "source", words.alias("words"), lines.alias("lines"),
                F.length(F.translate("text", SPACES, "")).alias("word_chars"),
                (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols")) \
        .withColumn("windows", windows).withColumn("ordered", ordered) \
        .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
                F.col("word_chars").cast("long").alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
                F.size("lines").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def measures() -> list[Column]:
    """The statistics on scales on which ordinary documents of any length lie close together."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log((F.col("word_chars") + 1) / words).alias("word_length"),
            F.log1p(F.col("n_symbols") / words).alias("symbols"),
            (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_lines"),
            (F.col("n_repeat_words") / words).alias("repeated_words")]


def distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from a row's measures, its group's means and Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * z
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def factored(groups: DataFrame, names: list[str]) -> DataFrame:
    """The lower Cholesky factor of each group's covariance, widened by the least spreads."""
    for i, name in enumerate(names):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"cov_{i}_{j}"), F.lit(0.0)) + (MEASURES[name] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    det = reduce(mul, [F.col(f"l_{i}_{i}") ** 2 for i in range(len(names))])
    return groups.select("kind", det.alias("determinant"), *[f"mean_{i}" for i in range(len(names))],
                         *[f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def estimates(rows: DataFrame, names: list[str], share: float = 0.75, starts: int = 5) -> DataFrame:
    """Per group (``kind``): mean and Cholesky factor of the ``share`` of its rows that lie closest together.

    The first start is the median of the group, the others those of parts of
    it, dealt by hash.  All starts of all groups take their steps together.
    """
    start = F.explode(F.sequence(F.lit(0), F.lit(starts - 1)))
    trials = rows.select("kind", *names, start.alias("start"))
    in_start = (F.col("start") == 0) | (F.pmod(F.xxhash64("start", *names), F.lit(4)) == 0)
    trials = trials.select(F.concat_ws(" ", "start", "kind").alias("kind"), *names, in_start.alias("in_start"))
    found = trials.where("in_start").groupBy("kind").agg(
        *[F.percentile_approx(n, 0.5).alias(f"mean_{i}") for i, n in enumerate(names)])
    for i in range(len(names)):
        for j in range(i + 1):
            found = found.withColumn(f"cov_{i}_{j}", F.lit(0.0))
    found = stored(factored(found, names).withColumn("determinant", F.lit(float("inf"))), "group_estimates")
    while True:
        near = join_summary(trials, found, "kind").select("kind", *names, distance(names).alias("far"))
        limits = stored(near.groupBy("kind").agg(F.percentile_approx("far", share).alias("limit")), "group_limits")
        core = join_summary(near, limits, "kind").where("far <= limit")
        moments = core.groupBy("kind").agg(
            *[F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])
        before, found = found.select("kind", F.col("determinant").alias("before")), stored(factored(moments, names), "group_estimates")
        if found.join(before, "kind").where(F.col("determinant") < 0.99 * F.col("before")).isEmpty():
            break
    found = found.withColumn("kind", F.expr("substring(kind, 2 + length(substring_index(kind, ' ', 1)))"))
    return stored(found.groupBy("kind").agg(F.min_by(F.struct(*found.columns[1:]), "determinant").alias("best"))
                  .select("kind", "best.*"), "group_estimates")


def apply_rules(docs: DataFrame, least_words: int = 20, most_repeated: int = 30, cutoff: float = 60.0) -> DataFrame:
    """Each document's counts, whether it fails a fixed limit, and whether it is kept.

    Fixed limits: at least ``least_words`` words, at most ``most_repeated``
    percent of them in repeated passages.  Of the rest, documents further than
    ``cutoff`` (squared distance) from their language and source's centre are
    not kept.  Null languages and sources are groups of their own.
    """
    counts = stored(counted(docs).withColumn("kind", F.to_json(F.struct("lang", "source")))
                    .withColumn("base_failed", (F.col("n_words") < least_words)
                                | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))), "document_counts")
    names = list(MEASURES)
    usual = estimates(counts.where(~F.col("base_failed")).select("kind", *measures()), names)
    measured = counts.select("*", *measures())
    return join_summary(measured, usual, "kind", "left") \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & (distance(names) <= cutoff)).alias("kept"), distance(names).alias("distance"))
