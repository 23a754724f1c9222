"""One name for each player in all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.names import fold_name
from pennant.operators.cleaning import valid_loaded_entries
from pennant.plans.storage import publication, write_verified


def player_spellings(events: DataFrame, players: DataFrame) -> DataFrame:
    """Every spelling of every player: ``player_id`` (the folded name), ``name``, ``rows`` that use it, and ``player``.

    ``player`` is the spelling to show: the one used most, of equally frequent ones the first in order.
    """
    names = events.select(F.col("player").alias("name")).unionByName(players.select(F.col("player_name").alias("name")))
    counted = names.where("name <> ''").groupBy("name").agg(F.count("*").alias("rows"))
    folded = counted.withColumn("player_id", fold_name(F.col("name")))
    shown = folded.groupBy("player_id").agg(F.min(F.struct(-F.col("rows"), "name"))["name"].alias("player"))
    return folded.join(shown, "player_id").select("player_id", "player", "name", "rows")


def unify_player_names(events: DataFrame, players: DataFrame, aliases: DataFrame, root: str) -> DataFrame:
    """Clean the loaded entries, with spellings that differ by accents, footnote marks, case or spacing as one player.

    Entries that are then equal become one, with the smallest ``entry_id``.
    These ``leaders``, the ``players`` table under the same names (otherwise as
    stored) and the ``spellings`` are published together as the newest version
    under ``root``.  Returns the leaders.
    """
    spark = events.sparkSession
    with publication(spark, root) as target:
        write_verified(player_spellings(events, players), f"{target}/spellings")
        # Read back, so that the joins below can split a name that very many rows have.
        names = spark.read.parquet(f"{target}/spellings").select("name", "player_id", F.col("player").alias("shown"))
        entries = valid_loaded_entries(events, aliases).join(names, F.col("player") == F.col("name"))
        keys = ["year", "league", "statistic", "player_id", F.col("shown").alias("player"), "team", "value"]
        leaders = entries.groupBy(*keys).agg(F.min("entry_id").alias("entry_id"))
        write_verified(leaders.select("entry_id", "year", "league", "statistic", "player_id", "player", "team", "value"),
                       f"{target}/leaders")
        renamed = players.join(names, F.col("player_name") == F.col("name"), "left") \
            .withColumn("player_name", F.coalesce("shown", "player_name"))
        write_verified(renamed.select(*players.columns), f"{target}/players")
    return spark.read.parquet(f"{target}/leaders")
