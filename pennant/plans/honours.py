"""What leader entries say about players and franchises over the years: shares, records, crowns and scores.

All functions take the cleaned long table (``operators.cleaning.clean_events``),
in which a row means that the player led that statistic in that league and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.text import decade_of

# Labels that name the same category.
SAME_CATEGORY = {"Runs Batted In": "RBI", "Earned Run Average": "ERA"}
CROWNS = {"batting": ("Batting Average", "Home Runs", "RBI"), "pitching": ("Wins", "Strikeouts", "ERA")}
# Points of the black-ink test for leading a category.
BLACK_INK = {
    "batting": {4: ("Batting Average", "Home Runs", "RBI"), 3: ("Runs", "Hits", "Slugging Average"),
                2: ("Doubles", "Base on Balls", "Stolen Bases"), 1: ("Games", "Triples")},
    "pitching": {4: ("Wins", "ERA", "Strikeouts"), 3: ("Innings Pitched", "Winning Percentage", "Saves"),
                 2: ("Complete Games",), 1: ("Games Pitched", "Shutouts")},
}


def looked_up(table: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in table.items() for x in pair])[key]


def category() -> Column:
    return F.coalesce(looked_up(SAME_CATEGORY, F.col("statistic")), F.col("statistic"))


def franchise_leader_share(entries: DataFrame) -> DataFrame:
    """Each franchise's share of all leader entries of a decade; entries without a team count in the whole."""
    counts = entries.groupBy(decade_of(F.col("year")).alias("decade"), F.col("team").alias("franchise")) \
        .agg(F.count("*").alias("entries"))
    whole = counts.groupBy("decade").agg(F.sum("entries").alias("decade_entries"))
    return counts.where("franchise IS NOT NULL").join(whole, "decade") \
        .select("franchise", "decade", "entries", "decade_entries", (F.col("entries") / F.col("decade_entries")).alias("share"))


def record_progression(entries: DataFrame) -> DataFrame:
    """Every record of a league and statistic: who set it, the record it beat, and the year it was beaten."""
    of = Window.partitionBy("league", "statistic").orderBy("year")
    best = entries.groupBy("league", "statistic", "year").agg(F.max("value").alias("value"))
    records = best.withColumn("previous", F.max("value").over(of.rowsBetween(Window.unboundedPreceding, -1))) \
        .where("previous IS NULL OR value > previous").withColumn("broken_in", F.lead("year").over(of))
    return entries.select("league", "statistic", "year", "player", "value").distinct() \
        .join(records, ["league", "statistic", "year", "value"]) \
        .select("league", "statistic", "year", "player", "value", "previous", "broken_in")


def triple_crown_seasons(entries: DataFrame) -> DataFrame:
    """Players who led all three categories of a crown in one league and year."""
    crown = looked_up({c: crown for crown, categories in CROWNS.items() for c in categories}, category())
    return entries.select("year", "league", "player", crown.alias("crown"), category().alias("category")) \
        .where("crown IS NOT NULL").groupBy("year", "league", "player", "crown") \
        .agg(F.countDistinct("category").alias("led")).where("led = 3").drop("led")


def black_ink_scores(entries: DataFrame) -> DataFrame:
    """Points of every player for the categories led, batting and pitching apart; each lead counts once."""
    leads = entries.select("player", "year", "league", category().alias("category")).distinct()
    points = {side: F.coalesce(looked_up({c: n for n, cs in by_points.items() for c in cs}, F.col("category")), F.lit(0))
              for side, by_points in BLACK_INK.items()}
    return leads.groupBy("player").agg(*[F.sum(p).cast("bigint").alias(side) for side, p in points.items()]) \
        .withColumn("total", F.col("batting") + F.col("pitching"))
