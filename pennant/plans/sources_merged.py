"""One leaders table out of every place where entries are found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import vocab
from pennant.functions.numbers import parse_number
from pennant.operators.cleaning import drop_null_keys, valid_entries, valid_loaded_entries
from pennant.plans.imports import header_field, with_file_parts
from pennant.plans.pages import extract_leader_rows
from pennant.plans.storage import publication, write_verified
from pennant.sources.csv_lines import csv_scan

SOURCES = ("pages", "rows", "events", "files")


def dropped_entries(lines: DataFrame) -> DataFrame:
    """Entries as text, year as a whole number, from the sound lines of every dropped events file.

    Columns are found by their names in the header; one that a file lacks is null.
    """
    scanned = with_file_parts(csv_scan(lines)).where((F.col("base") == "events.csv") & (F.size("fields") == F.size("header")))
    entries = scanned.select(*[header_field(c).alias(c) for c in vocab.ENTRY_COLUMNS])
    year = parse_number(F.col("year"))
    return drop_null_keys(entries.withColumn("year", F.when(year % 1 == 0, year.try_cast("int"))), ["year", "statistic", "player"])


def consolidate_leader_sources(pages: DataFrame, rows: DataFrame, events: DataFrame, lines: DataFrame,
                               aliases: DataFrame, root: str) -> DataFrame:
    """Merge the entries of stored pages, raw rows, loaded events and dropped files, each cleaned as usual.

    One row per distinct entry (null equal to null), with ``in_pages``,
    ``in_rows``, ``in_events`` and ``in_files`` saying where it was found.  The
    ``leaders`` and a ``report`` (entries of each source) are published together
    as the newest version under ``root``.
    """
    def of(source: str, entries: DataFrame) -> DataFrame:
        return entries.select(*vocab.ENTRY_COLUMNS, F.lit(source).alias("source"))

    raw = of("pages", extract_leader_rows(pages)).unionByName(of("rows", rows)).unionByName(of("files", dropped_entries(lines)))
    entries = valid_entries(raw, aliases).unionByName(of("events", valid_loaded_entries(events, aliases)))
    merged = entries.groupBy(*vocab.ENTRY_COLUMNS).agg(
        *[F.bool_or(F.col("source") == s).alias(f"in_{s}") for s in SOURCES])
    spark = pages.sparkSession
    with publication(spark, root) as target:
        write_verified(merged, f"{target}/leaders")
        leaders = spark.read.parquet(f"{target}/leaders")
        counts = F.array(*[F.struct(F.lit(s).alias("source"), F.count_if(f"in_{s}").alias("entries")) for s in SOURCES])
        write_verified(leaders.agg(counts.alias("counts")).select(F.inline("counts")), f"{target}/report")
    return leaders
