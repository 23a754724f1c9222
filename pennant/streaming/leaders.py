"""Streaming ingest of raw leader rows into the leaders table, and running counts.

Rows are cleaned exactly as ``build_leaders`` cleans a whole table.  A keyed
state store on disk remembers the smallest src_order of every entry ever seen
(same six cleaned columns, null equal to null), so a batch passes on just the
entries that are new, or come with a smaller src_order than before, and never
reads what earlier batches wrote.  Reading the table back keeps the smallest
src_order per entry, which makes the result independent of batch boundaries and
of arrival order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import vocab
from pennant.operators.cleaning import valid_entries
from pennant.streaming.common import read_sink, run, state_session, stream_source, write_batch_once


def first_entries(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """The cleaned entries of a stream of raw rows with their smallest src_order so far, and whether it ``is_new``.

    All rows of a batch share one timestamp, which the state keeps beside the
    smallest src_order: where it is the current batch's, that row has just come.
    """
    arrived = valid_entries(rows, aliases).withColumn("batch_time", F.current_timestamp())
    seen = arrived.groupBy(*vocab.ENTRY_COLUMNS).agg(F.min(F.struct("src_order", "batch_time")).alias("first"))
    is_new = F.col("first.batch_time") == F.current_timestamp()
    return seen.select("first.src_order", *vocab.ENTRY_COLUMNS, is_new.alias("is_new"))


def of_same_seasons(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """The part of a table stored by season that holds the seasons of ``entries`` (a short list of literals)."""
    seasons = [r.year for r in entries.select("year").distinct().collect()]
    wanted = F.col("year").isin([y for y in seasons if y is not None])
    return stored.where(wanted | F.col("year").isNull() if None in seasons else wanted)


ENTRY_SCHEMA = ("src_order long, year int, league string, statistic string, player string, "
                "team string, value double, batch_id long")


def write_entries(entries: DataFrame, target: str, batch_id: int) -> None:
    """Write a batch's new entries by season.

    Range-partitioning on (year, src_order) first keeps each season in a few
    files (a large season still spreads over several tasks), instead of one
    file per season per task.
    """
    write_batch_once(entries.repartitionByRange("year", "src_order"), target, batch_id, ("year",))


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The leaders table as ingested so far: one row per entry with its smallest src_order."""
    rows = read_sink(spark, target, ENTRY_SCHEMA)
    out = rows.groupBy(*vocab.ENTRY_COLUMNS).agg(F.min("src_order").alias("src_order"))
    return out.select("src_order", *vocab.ENTRY_COLUMNS)


def start_entry_stream(spark: SparkSession, source: str, aliases: DataFrame, checkpoint: str, handle,
                       max_files_per_trigger: int | None, trigger: dict | None):
    """Start a stream that passes each batch's first entries and its id to ``handle``."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        entries = batch.where("is_new").drop("is_new").persist()  # the state is updated once, however often the entries are read
        try:
            entries.count()  # also commits the state of a replayed batch, whose output isn't written again
            handle(entries, batch_id)
        finally:
            entries.unpersist()

    rows = stream_source(state_session(spark), source, max_files_per_trigger)
    return (first_entries(rows, aliases).writeStream.outputMode("update")
            .foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def start_leader_ingest(spark: SparkSession, source: str, aliases: DataFrame, target: str,
                        checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Start the ingest from the raw rows at ``source`` into ``target`` (by default it
    drains what is available and stops)."""
    return start_entry_stream(spark, source, aliases, checkpoint,
                              lambda entries, batch_id: write_entries(entries, target, batch_id), max_files_per_trigger, trigger)


def ingest_leader_stream(spark: SparkSession, source: str, aliases: DataFrame, target: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest until the source is drained and return the leaders table."""
    run(start_leader_ingest(spark, source, aliases, target, checkpoint, max_files_per_trigger))
    return read_ingested(spark, target)


def season_counts(entries: DataFrame) -> DataFrame:
    """Entries, distinct players and distinct statistics per season and league."""
    return entries.groupBy("year", "league").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("player").alias("players"),
        F.countDistinct("statistic").alias("statistics"))


def start_season_counts(spark: SparkSession, source: str, aliases: DataFrame, entries_path: str,
                        counts_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Stream raw rows, keep the de-duplicated entries, and refresh counts of the touched seasons.

    After each batch only the (year, league) groups with new entries are
    recounted, from the entries table pruned to those years, and written as
    that batch's folder of the counts table.
    """
    def count(entries: DataFrame, batch_id: int) -> None:
        write_entries(entries, entries_path, batch_id)
        touched = entries.select("year", "league").distinct()
        try:
            stored = entries.sparkSession.read.parquet(entries_path)
        except AnalysisException:
            return  # no entry has been stored yet, so there is nothing to count
        current = of_same_seasons(stored.where(F.col("batch_id") <= batch_id), entries)
        known = current.groupBy(*vocab.ENTRY_COLUMNS).agg(F.min("src_order").alias("src_order"))
        write_batch_once(season_counts(known).join(touched, ["year", "league"], "left_semi"), counts_path, batch_id)

    return start_entry_stream(spark, source, aliases, checkpoint, count, max_files_per_trigger, trigger)


def read_latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest count of every (year, league) across the batches written so far."""
    rows = read_sink(spark, counts_path, "year int, league string, entries long, players long, "
                                         "statistics long, batch_id long")
    latest = rows.groupBy("year", "league").agg(
        F.max_by(F.struct("entries", "players", "statistics"), "batch_id").alias("c"))
    return latest.select("year", "league", "c.entries", "c.players", "c.statistics")
