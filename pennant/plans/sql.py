"""Running a user's own SQL over the leaders and players tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennant.sources import tables


def run_sql(spark: SparkSession, folder: str, text: str, args: list | None = None) -> DataFrame:
    """Run Spark SQL ``text`` with positional ``?`` parameters.

    The stored long table is visible as ``events`` and the wide table as
    ``players``.  They are registered in a child session, so these names do
    not replace views of the caller's session.  Errors are raised.
    """
    child = spark.newSession()
    tables.stat_events(child, folder).createOrReplaceTempView("events")
    tables.season_players(child, folder).createOrReplaceTempView("players")
    return child.sql(text, args=list(args or []))
