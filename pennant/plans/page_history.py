"""Leader entries through time: what each page showed when, and seasons scraped again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant import vocab
from pennant.operators.cleaning import build_leaders
from pennant.operators.reshape import build_players
from pennant.plans.pages import extract_leader_rows
from pennant.plans.storage import publication, publish_version, write_screened_rows, write_verified
from pennant.sources.html_rows import fetched_pages, latest_fetches

TEXT = ("statistic", "player", "team", "value")


def entry_history(pages: DataFrame) -> DataFrame:
    """When each leader entry appeared on its page and when it vanished.

    One row for each unbroken run of successful fetches of a URL that show the
    entry: ``valid_from`` is the time of the first, ``valid_to`` that of the
    next fetch after the run, null while the entry still stands.  Failed fetches
    play no part; a successful one without leader rows ends all runs.
    """
    by_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    # Only ids and times are sorted here, not the pages.
    fetches = fetched_pages(pages).select(
        "url", "page_id", F.col("fetched_at").alias("valid_from"), F.row_number().over(by_time).alias("n"),
        F.lead("fetched_at").over(by_time).alias("valid_to"))
    shown = extract_leader_rows(pages).select("page_id", "year", "league", *TEXT).distinct().join(fetches, "page_id")
    # Within a run, a fetch's number and the entry's own count of fetches rise together.
    nth = F.row_number().over(Window.partitionBy("url", *TEXT).orderBy("n"))
    first = F.min(F.struct("n", "page_id", "year", "league", "valid_from")).alias("first")
    runs = shown.withColumn("run", F.col("n") - nth).groupBy("url", *TEXT, "run").agg(
        first, F.max(F.struct("n", "valid_to")).alias("last"))
    return runs.select("url", "first.page_id", "first.year", "first.league", *TEXT, "first.valid_from", "last.valid_to")


def leader_entry_history(pages: DataFrame, root: str) -> DataFrame:
    """``entry_history``, published as the newest version under ``root`` and read back."""
    return pages.sparkSession.read.parquet(publish_version(entry_history(pages), root))


def leaders_as_of(history: DataFrame, aliases: DataFrame, time: dt.datetime) -> DataFrame:
    """The cleaned leaders table as the pages showed it at ``time``."""
    standing = (F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))
    return build_leaders(history.where(standing), aliases, "page_id")


def backfill_seasons(pages: DataFrame, events: DataFrame, players: DataFrame, aliases: DataFrame, root: str,
                     start: int = 2000, end: int = 2023) -> DataFrame:
    """Replace the seasons ``start`` to ``end`` of the stored leaders and player seasons by what their pages show now.

    A league's season is replaced when the latest successful fetches hold an
    entry for it; otherwise it stays as stored, like all other seasons.
    ``leaders``, ``players`` and a ``report`` (the league seasons in the range,
    with entries before and after, and whether they were replaced) are published
    together as the newest version under ``root``.  Returns the leaders;
    ``refreshed`` marks the new ones.
    """
    spark = pages.sparkSession
    with publication(spark, root) as target:
        # The latest fetches are chosen among all pages; only those of the range are parsed.
        current = pages.where(F.col("year").between(start, end)).join(latest_fetches(pages), "page_id", "left_semi")
        rows = write_screened_rows(current, f"{target}/screened_rows")
        write_verified(build_leaders(rows, aliases).select(*vocab.ENTRY_COLUMNS), f"{target}/fresh_leaders")
        fresh = spark.read.parquet(f"{target}/fresh_leaders")
        replaced = fresh.select(F.col("year").alias("new_year"), F.col("league").alias("new_league")).distinct()

        def among(table: DataFrame, how: str) -> DataFrame:
            same = table["year"].eqNullSafe(replaced["new_year"]) & table["league"].eqNullSafe(replaced["new_league"])
            return table.join(replaced, same, how)

        stored = events.select(*vocab.ENTRY_COLUMNS)
        write_verified(among(stored, "left_anti").withColumn("refreshed", F.lit(False))
                       .unionByName(fresh.withColumn("refreshed", F.lit(True))), f"{target}/leaders")
        again = among(build_players(rows, aliases), "left_semi")
        write_verified(among(players, "left_anti").unionByName(again), f"{target}/players")
        both = stored.where(F.col("year").between(start, end)).select("year", "league", F.lit(1).alias("old"), F.lit(0).alias("new")) \
            .unionByName(fresh.select("year", "league", F.lit(0).alias("old"), F.lit(1).alias("new")))
        report = both.groupBy("year", "league").agg(F.sum("old").alias("entries_before"), F.sum("new").alias("fresh_entries"))
        write_verified(report.withColumn("replaced", F.col("fresh_entries") > 0), f"{target}/report")
    return spark.read.parquet(f"{target}/leaders")
