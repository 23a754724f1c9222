"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read back as the next stage's ``docs``.  ``folder`` holds the
stored tables; the first stage learns from its ``labels`` and ``documents``.

Null texts count as empty in every stage: they are judged like any text, all
empty texts are copies of each other, and one that stays is packed as its
separator alone.  Rows that repeat an id are told apart by where they are
stored.  Extra columns stay until the last stage, and an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm import exact_dedup, mixing, near_dedup, packing, quality_vote
from pennant.llm.common import table
from pennant.llm.jobs import DECISION, byte_bpe_ranks, quality_model
from pennant.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that their labelled neighbours vote for."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    return quality_vote.with_score(rows, quality_model(spark, folder)) \
        .where(F.col("quality_score") >= DECISION).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents thinned and repeated so that small sources weigh more, in random order."""
    return mixing.mix(docs, mixing.repetition_rates(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(docs, byte_bpe_ranks())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
