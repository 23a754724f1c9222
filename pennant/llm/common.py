"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def kept(name: str, make: Callable[[], Any]) -> Any:
    """``make()``, called once in each Python worker, until the worker is asked for something else.

    This package travels with every task, so its own globals don't last from one task to the next.
    Workers outlive a stage, and what only an earlier one needed would fill their memory.
    """
    store = vars(sys.modules.setdefault("pennant_kept", ModuleType("pennant_kept")))
    if store.get("name") != name:
        store.pop("value", None)
        store.update(value=make(), name=name)
    return store["value"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def join_summary(rows: DataFrame, summary: DataFrame, on: str, how: str = "inner",
                 small_rows: int = 10_000) -> DataFrame:
    """Join ``rows`` to a stored per-key ``summary`` (one row for each value of ``on``, null included).

    Up to ``small_rows`` summary rows are broadcast, so that the large side
    isn't shuffled.  Beyond that both sides are shuffled, and Spark's adaptive
    execution splits keys that hold many rows.
    """
    few = summary.count() <= small_rows
    right = summary.withColumnRenamed(on, "_key")
    return rows.join(F.broadcast(right) if few else right, F.col(on).eqNullSafe(F.col("_key")), how).drop("_key")


def bucket_of(doc_id: str, n: int) -> Column:
    """crc32 of the id as text, modulo ``n``: a split of the rows that never changes.  A null id counts as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, size: int) -> DataFrame:
    """(text, label) of at most ``size`` labelled documents, chosen by a hash of their id.

    ``usable`` says which rows of ``labels`` may be learned from.  An id that is
    labelled more than once counts once, with its larger label.
    """
    chosen = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = docs.select("doc_id", text_of().alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id") \
        .agg(F.first("text").alias("text"), F.first("label").alias("label")).select("text", "label")
