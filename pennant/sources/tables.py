"""Readers for the stored tables of a folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``leader_rows``    - raw rows cut from leader pages, value still text.
* ``stat_events``    - the loaded long table of leader entries.
* ``season_players`` - the loaded wide player-season table.
* ``leader_pages``   - stored leader pages with fetch status and HTML.
* ``import_lines``   - lines of CSV files dropped for import.
* ``team_aliases``   - printed team name -> franchise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "leader_rows", "stat_events", "season_players", "leader_pages",
    "import_lines", "team_aliases",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def leader_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leader_rows")


def stat_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stat_events")


def season_players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "season_players")


def leader_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leader_pages")


def import_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "import_lines")


def team_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_aliases")
