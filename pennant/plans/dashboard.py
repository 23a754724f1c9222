"""The whole dashboard in one run: from stored pages, or for a list of filter selections."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import vocab
from pennant.operators.cleaning import build_leaders
from pennant.operators.reshape import build_players, player_seasons
from pennant.plans import reports
from pennant.plans.storage import publication, write_current_rows, write_verified


class Selection(NamedTuple):
    """What a user picks in the dashboard's filters; no year means the first or last season."""
    year_from: int | None = None
    year_to: int | None = None
    league: str = "Both"
    teams: tuple[str, ...] = ()
    statistic: str = "All"


#: Everything, one league's home runs for two clubs, and a recent pitching figure.
DEFAULT_SELECTIONS = (Selection(), Selection(1950, 1999, "AL", ("Herons", "Lanterns"), "Home Runs"),
                      Selection(2000, 2023, "NL", (), "ERA"))


def season_panels(seasons: DataFrame, stats=("home_runs", "batting_avg")) -> dict[str, DataFrame]:
    """The charts of player seasons; ``stats`` are the two that the decade chart compares."""
    return {"peak_by_season": reports.peak_by_season(seasons), "stat_histogram": reports.stat_histogram(seasons),
            "decade_compare": reports.decade_compare(seasons, *stats)}


def entry_panels(entries: DataFrame) -> dict[str, DataFrame]:
    """The heatmap and the table of leader entries."""
    return {"dominance_heatmap": reports.dominance_heatmap(entries), "leaders_table": reports.leaders_table(entries)}


def write_panels(panels: dict[str, DataFrame], folder: str) -> None:
    for name, panel in panels.items():
        write_verified(panel, f"{folder}/{name}")


def refresh_dashboard(pages: DataFrame, aliases: DataFrame, root: str) -> DataFrame:
    """Build the tables and every panel of the dashboard from each page's latest successful fetch.

    ``leaders``, ``players``, ``player_seasons``, ``page_rows`` (the rows found
    on each page used) and the ``panels`` are published together as the newest
    version under ``root``.  Returns the merged player seasons.
    """
    spark = pages.sparkSession
    with publication(spark, root) as target:
        rows = write_current_rows(pages, target)
        write_verified(build_leaders(rows, aliases).select("src_order.*", *vocab.ENTRY_COLUMNS), f"{target}/leaders")
        write_verified(build_players(rows, aliases), f"{target}/players")
        # An entry's place on the pages plays the part of its loading order.
        entries = spark.read.parquet(f"{target}/leaders").withColumn("entry_id", F.struct("page_id", "row_index"))
        write_verified(player_seasons(spark.read.parquet(f"{target}/players"), entries), f"{target}/player_seasons")
        seasons = spark.read.parquet(f"{target}/player_seasons")
        write_panels({
            "kpi_summary": reports.kpi_summary(seasons, entries), **season_panels(seasons), **entry_panels(entries),
            "team_appearances": reports.team_appearances(entries), "scatter_pairs": reports.scatter_pairs(seasons),
            "leaders_timeline": reports.leaders_timeline(entries), "raw_explorer": reports.raw_explorer(seasons),
            "filter_domains": reports.filter_domains(seasons, entries)}, f"{target}/panels")
    return seasons


def run_dashboard_selections(seasons: DataFrame, events: DataFrame, root: str,
                             selections: Iterable[Selection | tuple] = DEFAULT_SELECTIONS,
                             stats=("home_runs", "batting_avg")) -> DataFrame:
    """Store every panel for each filter selection, and return the headline figures, one row each.

    ``seasons`` is the merged player-season table, read several times, so best a
    stored one.  League and teams narrow the player seasons only, as in the
    dashboard.  The panels of the first selection are below ``1/``, and so on;
    with the ``summary`` they are published together as the newest version under
    ``root``.  A selection that matches nothing gives zeros and empty panels.
    """
    spark = seasons.sparkSession
    first, last = seasons.agg(F.min("year"), F.max("year")).first()
    if first is None:
        first, last = 1, 0  # No seasons: an empty range.
    with publication(spark, root) as target:
        headlines = []
        for n, selection in enumerate(selections, 1):
            s = Selection(*selection)
            years = (first if s.year_from is None else s.year_from, last if s.year_to is None else s.year_to)
            chosen = reports.filter_players(seasons, *years, s.league, list(s.teams))
            entries = reports.filter_events(events, *years, s.statistic)
            write_panels({**season_panels(chosen, stats), **entry_panels(entries)}, f"{target}/{n}")
            headlines.append(reports.kpi_summary(chosen, entries).select(F.lit(n).alias("selection"), "*"))
        if not headlines:
            headlines = [reports.kpi_summary(seasons, events).select(F.lit(0).alias("selection"), "*").limit(0)]
        write_verified(reduce(DataFrame.unionByName, headlines), f"{target}/summary")
    return spark.read.parquet(f"{target}/summary")
