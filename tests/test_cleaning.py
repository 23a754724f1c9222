"""Cleaning, pivots and the preset joins on hand-built rows, plus laws over the odd-rows copy."""

from pyspark.sql import functions as F

from helpers import aliases, raw_rows, sorted_rows
from pennant.operators import cleaning, reshape
from pennant.operators.teams import map_team
from pennant.sources import tables

# Made-up leader rows of one season: repeats, header and junk rows, comma figures,
# a player in two leagues, a key with two teams and an empty team cell.
ROWS = [
    (1, 2001, "AL", "Home Runs", "Ann Vale", "Anaheim Angels", "47"),
    (2, 2001, "AL", "Home Runs", "Ann Vale", "Anaheim Angels", "47"),
    (3, 2001, "AL", "Batting Average", "Ann Vale", "Anaheim Angels", ".350"),
    (4, 2001, "AL", "Hits", "Bo Marsh", "Boston", "1,234"),
    (5, 2001, "AL", "ERA", "Cy Reed", "Oakland A's", "2.05"),
    (6, 2001, "AL", "Statistic", "Name", "Team", "1"),
    (7, 2001, "AL", "East", "Boston", "95", "67"),
    (8, 2001, "AL", "Wins", "95", "Boston", "67"),
    (9, 2001, "AL", "Wins", "Team | Roster", "Boston", "67"),
    (10, 2001, "AL", "Saves", "Di Holt", "Texas", "0"),
    (11, 2001, "AL", "Saves", "Di Holt", "Texas", "--"),
    (12, 2001, "AL", "Putouts", "Ed Lund", "Texas", "300"),
    (13, 2001, "AL", "Hits", "Flo Park", "Houston", "225"),
    (14, 2001, "AL", "Stolen Bases", "Flo Park", "Chicago", "56"),
    (15, 2001, "AL", "Strikeouts", "Gus Orr", "Milwaukee Brewers", "243"),
    (16, 2001, "NL", "Strikeouts", "Gus Orr", "Milwaukee Brewers", "243"),
    (17, 2001, "AL", "Wins", "Hal Finn", "", "20"),
]
ALIASES = [("Anaheim Angels", "Angels"), ("Oakland A's", "Athletics"), ("Milwaukee Brewers", "Brewers")]


def _inputs(spark):
    return raw_rows(spark, ROWS), aliases(spark, ALIASES)


def _as_events(leaders):
    return leaders.select(F.col("src_order").alias("entry_id"), "year", "league", "statistic", "player",
                          "team", "value", F.lit("2024-03-01 00:00:00").cast("timestamp").alias("loaded_at"))


def test_screen_keeps_eleven_rows(spark):
    rows, _ = _inputs(spark)
    kept = cleaning.screen_raw_rows(rows)
    assert sorted(r.src_order for r in kept.collect()) == [1, 2, 3, 4, 5, 12, 13, 14, 15, 16, 17]
    assert kept.schema == rows.schema


def test_leaders_and_quarantine(spark):
    rows, al = _inputs(spark)
    leaders = cleaning.build_leaders(rows, al)
    got = {r.src_order: r for r in leaders.collect()}
    assert sorted(got) == [1, 3, 4, 5, 13, 14, 15, 16, 17]
    assert got[1].team == "Angels" and got[4].value == 1234.0 and got[17].team is None
    reasons = {r.src_order: r.reason for r in cleaning.quarantine_rejected_rows(rows).collect()}
    assert reasons == {6: "bad_label", 7: "bad_label", 8: "junk_player", 9: "junk_player",
                       10: "zero_value", 11: "bad_value", 12: "bad_label"}


def test_players_pivot_reads_raw_rows(spark):
    rows, al = _inputs(spark)
    screened = cleaning.screen_raw_rows(rows)
    assert reshape.leader_row_groups(screened).count() == 6
    players = {(r.league, r.player_name): r for r in reshape.build_players(screened, al).collect()}
    assert len(players) == 5
    ann = players[("AL", "Ann Vale")]
    assert (ann.team, ann.home_runs, ann.batting_avg) == ("Angels", 47.0, 0.35)
    flo = players[("AL", "Flo Park")]
    assert (flo.team, flo.stolen_bases, flo.hits) == ("Chicago", 56.0, None)
    assert players[("AL", "Hal Finn")].team is None
    assert ("AL", "Bo Marsh") not in players and ("AL", "Cy Reed") not in players


def test_clean_events_is_idempotent(spark, odd):
    events, al = tables.stat_events(spark, odd), tables.team_aliases(spark, odd)
    once = cleaning.clean_events(events, al)
    twice = cleaning.clean_events(once, al)
    assert sorted_rows(once) == sorted_rows(twice)
    assert once.where(F.col("value").isNull() | (F.col("value") == 0)).count() == 0


def test_build_leaders_is_idempotent(spark, odd):
    rows, al = tables.leader_rows(spark, odd), tables.team_aliases(spark, odd)
    once = cleaning.build_leaders(rows, al)
    again = cleaning.build_leaders(
        once.withColumn("value", F.col("value").cast("string")).withColumn("team", F.coalesce("team", F.lit(""))), al)
    assert sorted_rows(once) == sorted_rows(again)


def test_quarantine_and_kept_rows_partition_the_input(spark, odd):
    rows = tables.leader_rows(spark, odd)
    bad = cleaning.quarantine_rejected_rows(rows).select("src_order")
    good = rows.where(cleaning.rejection_reason(F.col("statistic"), F.col("player"), F.col("value")).isNull())
    assert bad.count() + good.count() == rows.count()
    assert bad.join(good.select("src_order"), "src_order").count() == 0


def test_keyed_dedup_keeps_one_whole_row(spark, odd):
    players = tables.season_players(spark, odd)
    out = cleaning.dedup_keyed(players)
    assert out.count() == players.select("year", "league", "player_name").distinct().count()
    assert out.exceptAll(players).count() == 0


def test_clean_players_rows_come_from_input(spark, odd):
    players, al = tables.season_players(spark, odd), tables.team_aliases(spark, odd)
    out = cleaning.clean_players(players, al)
    mapped = map_team(players, al)
    assert out.exceptAll(mapped.select(*out.columns)).count() == 0
    assert out.count() == out.select("year", "league", "player_name").distinct().count()


def test_observed_cleaning_counts(spark, odd):
    from pennant.plans.storage import CleaningCounts
    events, al = tables.stat_events(spark, odd), tables.team_aliases(spark, odd)
    counts = CleaningCounts("events")
    out = counts.track(events, lambda ev: cleaning.clean_events(ev, al))
    n = out.count()
    report = counts.report()
    assert report["rows_before"] == events.count() and report["rows_after"] == n
    assert report["rows_removed"] == report["rows_before"] - n


def test_upsert_replaces_keys_and_keeps_the_rest(spark, odd):
    from pennant.plans.storage import upsert_season_players
    stored = tables.season_players(spark, odd)
    rows, al = tables.leader_rows(spark, odd), tables.team_aliases(spark, odd)
    fresh = reshape.build_players(cleaning.screen_raw_rows(rows), al)
    merged = upsert_season_players(stored, fresh)
    keys = ["year", "league", "player_name"]
    assert merged.join(fresh.select(*keys), keys, "left_semi").exceptAll(fresh).count() == 0
    assert fresh.exceptAll(merged).count() == 0
    untouched = stored.join(fresh.select(*keys), keys, "left_anti")
    rest = merged.join(fresh.select(*keys), keys, "left_anti")
    assert rest.exceptAll(untouched).count() == 0 and untouched.exceptAll(rest).count() == 0
    assert rest.where(F.col("player_name").isNull()).count() == stored.where(F.col("player_name").isNull()).count()


def test_team_map_gaps_finds_bare_cities_and_joined_clubs(spark):
    from pennant.operators.teams import team_map_gaps
    al = aliases(spark, [("New York Owls", "Owls"), ("New York Rams", "Rams"), ("Old York", "Rams"), ("NYC", "Owls")])
    # made-up team texts
    first = ["New York", " New York / Jays", "Jays / Jays ", "NEW YORK OWLS", "Owls", "NYC", "", None, "New", "Yor", "rams"]
    second = ["New York", "Jays/Rams"]
    found = team_map_gaps([spark.createDataFrame([(t,) for t in texts], "team string") for texts in (first, second)], al)
    assert {r.team: (r.rows, r.candidates) for r in found.collect()} == {
        "New York": (3, "Owls, Rams"), "Jays": (2, None), "NEW YORK OWLS": (1, "Owls"), "New": (1, "Owls, Rams"),
        "Yor": (1, None), "rams": (1, "Rams"), "Jays/Rams": (1, None)}
