"""Mixing document sources to target weights by Poisson replication.

A source that should make up more of the mixture than it does is repeated, one
that should make up less is thinned.  Each document's number of copies is drawn
from a Poisson distribution whose mean is its source's repetition rate, with a
hash of the document as the random number: the same seed always gives the same
mixture, whatever the cluster does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.common import join_summary, text_of
from pennant.session import stored

#: Larger means are drawn as a sum of draws of at most this mean, whose probabilities a double can hold.
LARGEST_MEAN = 500


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of the parts."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, temper: float = 0.7) -> DataFrame:
    """How often each source's documents should appear: (source, rate).

    ``weights`` (source, weight) gives the wanted shares of the mixture's
    characters; a source it doesn't name gets none.  Without it, shares are the
    sources' present ones to the power ``temper``, which lifts small sources.
    The mixture has about as many characters as ``docs``.  A null source is a
    source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(text_of()) + 1).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(temper)))
    else:
        wanted = weights.select(F.col("source").alias("wanted"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").drop("wanted") \
            .fillna(0.0, ["weight"])
    sizes = stored(sizes, "source_sizes")
    whole = sizes.where("weight > 0").agg(F.sum("weight").alias("weights"),
                                          F.lit(sizes.agg(F.sum("size")).first()[0]).alias("sizes"))
    return sizes.crossJoin(F.broadcast(whole)) \
        .select("source", (F.col("weight") / F.col("weights") * F.col("sizes") / F.col("size")).alias("rate")) \
        .fillna(0.0, ["rate"])


def cumulative_poisson(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where nothing is left to add."""
    terms = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 20).cast("int"))
    none = F.exp(-mean)
    start = F.struct(none.alias("p"), F.array(none).alias("sums"))

    def add(a: Column, k: Column) -> Column:
        p = a["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + p)).alias("sums"))
    return F.aggregate(terms, start, add, lambda a: a["sums"])


def mix(docs: DataFrame, rates: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` repeated at their source's rate, in random order over the whole result.

    Keeps all columns and adds none.  Rows that are alike in id and text get
    the same number of copies each; sources without a rate are left out.
    """
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    table = stored(rates.select("source", draws.alias("draws"), (F.col("rate") / draws).alias("mean"))
                   .select("source", "draws", cumulative_poisson(F.col("mean")).alias("sums")), "source_rates")
    me = [F.lit(seed), F.col("row.doc_id"), F.col("content")]
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, k: total + F.size(
        F.filter("sums", lambda p: p <= uniform(*me, k))))
    drawn = join_summary(docs.select(F.struct(*docs.columns).alias("row"), F.col("source"),
                                     F.xxhash64(text_of()).alias("content")), table, "source") \
        .select("row", "content", copies.alias("copies")).where("copies > 0") \
        .select("row", "content", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return drawn.withColumn("place", F.xxhash64(*me, F.col("copy"))).repartition("place") \
        .sortWithinPartitions(F.xxhash64("place")).select("row.*")
