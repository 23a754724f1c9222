"""Hourly scrape volume per league, counted as raw rows stream in.

Every batch writes the counts of its own rows, and readers add them up.  So no
state is kept between batches, and a row counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.operators.cleaning import rejection_reason
from pennant.streaming.common import read_sink, stream_source, write_batch_once

COUNTS = "league string, window_start timestamp, raw_rows long, rejected long, batch_id long"


def hourly_volume(rows: DataFrame) -> DataFrame:
    """Raw and rejected row counts per league and hour of scrape time."""
    rejected = rejection_reason(F.col("statistic"), F.col("player"), F.col("value")).isNotNull()
    counts = rows.groupBy("league", F.window("scraped_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.sum(rejected.cast("long")).alias("rejected"))
    return counts.select("league", F.col("w.start").alias("window_start"), "raw_rows", "rejected")


def start_scrape_volume(spark: SparkSession, source: str, counts_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Stream raw rows and write each batch's counts as its own batch folder."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(hourly_volume(batch), counts_path, batch_id)

    return (stream_source(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_volume(spark: SparkSession, counts_path: str) -> DataFrame:
    """The count of every (league, window) over the batches written so far."""
    return read_sink(spark, counts_path, COUNTS).groupBy("league", "window_start").agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("rejected").alias("rejected"))
