"""Streaming extraction of leader rows from pages as they are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.operators.cleaning import screen_raw_rows
from pennant.sources.html_rows import page_cells
from pennant.streaming.common import read_sink, stream_source, write_batch_once

ROW_COLUMNS = ("page_id", "year", "league", "statistic", "player", "team", "value")


def start_page_extraction(spark: SparkSession, source: str, rows_path: str, yield_path: str,
                          checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None):
    """Extract and screen rows of each micro-batch of pages; record rows found per page.

    The batch is parsed once (persisted for the two writes) and both outputs
    are laid out by batch id, so a replayed batch never adds its rows twice.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = screen_raw_rows(page_cells(batch)).select(*ROW_COLUMNS).persist()
        try:
            write_batch_once(rows, rows_path, batch_id)
            counts = rows.groupBy("page_id").agg(F.count(F.lit(1)).alias("rows_found"))
            found = (batch.select("page_id", "url", "year", "league").join(counts, "page_id", "left")
                          .withColumn("rows_found", F.coalesce("rows_found", F.lit(0)).cast("bigint")))
            write_batch_once(found, yield_path, batch_id)
        finally:
            rows.unpersist()

    return (stream_source(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def read_extracted(spark: SparkSession, rows_path: str) -> DataFrame:
    empty = "page_id long, year int, league string, statistic string, player string, team string, value string"
    return read_sink(spark, rows_path, empty).select(*ROW_COLUMNS)
