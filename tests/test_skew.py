"""Results under a hot key, and independence from the shuffle partition count."""

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pennant import jobs
from pennant.operators import reshape
from pennant.sources import tables


@pytest.fixture(scope="module")
def skewed(spark, small, tmp_path_factory):
    """The small sample with one player holding about a third of all entries and player rows."""
    folder = tmp_path_factory.mktemp("skewed")
    for name in tables.TABLE_NAMES:
        if name not in ("stat_events", "season_players"):
            tables.read_table(spark, small, name).write.parquet(str(folder / f"{name}.parquet"))
    events = tables.stat_events(spark, small)
    hot = events.where(F.col("player").isNotNull()).select("player").first()[0]
    n = events.count()
    copies = spark.range(n // 2).select((F.col("id") + 10_000_000).alias("entry_id"))
    one = events.where(F.col("player") == hot).orderBy("entry_id").first()
    hot_rows = copies.select(*[F.col("entry_id") if c == "entry_id" else
                               F.lit(one[c]).cast(events.schema[c].dataType).alias(c) for c in events.columns])
    events.unionByName(hot_rows).write.parquet(str(folder / "stat_events.parquet"))
    players = tables.season_players(spark, small)
    first = players.where(F.col("player_name").isNotNull()).orderBy("year", "player_name").first()
    many = spark.range(players.count() // 2).select(
        *[F.lit(first[c]).cast(players.schema[c].dataType).alias(c) for c in players.columns])
    players.unionByName(many).write.parquet(str(folder / "season_players.parquet"))
    return str(folder)


def half_up(mean, places):
    return None if pd.isna(mean) else float(Decimal(repr(round(float(mean), 9))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def test_hot_key_team_leaders(spark, skewed):
    events = tables.stat_events(spark, skewed).toPandas()
    players = tables.season_players(spark, skewed).toPandas().dropna(subset=["player_name"])
    joined = events.merge(players[["player_name", "year", "home_runs"]].rename(columns={"player_name": "player"}),
                          on=["player", "year"], how="left")
    for row in jobs.team_stat_leaders(spark, skewed).collect():
        own = joined[joined.team.isna() if row.team is None else joined.team == row.team]
        assert tuple(row)[1:] == (own.league.min(), len(own), own.statistic.nunique(), own.player.nunique(),
                                  half_up(own.home_runs.mean(), 1))


def test_hot_key_home_runs_by_league(spark, skewed):
    events = tables.stat_events(spark, skewed).toPandas()
    players = tables.season_players(spark, skewed).toPandas().dropna(subset=["home_runs"])
    kinds = events.groupby(["league", "year"]).statistic.nunique()
    expected = {(*k, half_up(p.home_runs.mean(), 2), p.player_name.nunique(), kinds[k])
                for k, p in players.groupby(["league", "year"]) if k in kinds.index}
    assert {tuple(r) for r in jobs.hr_by_league(spark, skewed).collect()} == expected


STABLE = ["clean_events", "dedup_keyed", "clean_players", "player_dominance", "lookup_player",
          "stat_value_outliers", "late_row_profile", "dominance_heatmap", "stat_leader_margins",
          "build_players", "pivot_events_wide", "consecutive_year_leaders"]


@pytest.mark.parametrize("name", STABLE)
def test_partition_count_does_not_change_results(spark, odd, name):
    job = getattr(jobs, name)
    base = job(spark, odd).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = job(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(base, key=key) == sorted(other, key=key)


def test_split_hot_keys_join_equals_plain_join_and_spreads(spark):
    from pennant.operators.relations import split_hot_keys_join
    # made-up rows: key "hot" holds most of the big side
    big = spark.range(5000).select(
        F.col("id").alias("rid"),
        F.when(F.col("id") % 5 == 0, F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
         .otherwise(F.lit("hot")).alias("k"))
    small = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", float(i)) for i in range(0, 50, 5)],
                                  "sk string, v double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split = split_hot_keys_join(big, small, ["k"], ["sk"], "left", salt_by=["rid"], rows_per_task=200)
        plain = big.join(small, big.k == small.sk, "left")
        assert sorted(split.select("rid", "k", "v").collect()) == sorted(plain.select("rid", "k", "v").collect())
        tasks = (split.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p"))
                      .distinct().count())
        assert tasks > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_exact_copies_from_files_are_spread(spark, skewed):
    from pennant.operators.relations import split_hot_keys_join
    players = tables.season_players(spark, skewed)
    keys = ["year", "league", "player_name"]
    hot = players.groupBy(*keys).count().orderBy(F.desc("count")).first()
    small = players.select(*[F.col(k).alias(f"s_{k}") for k in keys]).distinct()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = split_hot_keys_join(players, small, keys, [f"s_{k}" for k in keys], "inner", rows_per_task=100)
        assert joined.count() == players.where(F.col("player_name").isNotNull()).count()
        hot_rows = joined.where((F.col("year") == hot.year) & (F.col("league") == hot.league)
                                & (F.col("player_name") == hot.player_name))
        assert hot_rows.select(F.spark_partition_id()).distinct().count() > 1
        assert "__row_key" not in joined.columns
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_full_outer_join_with_hot_and_null_keys(spark):
    from pennant.operators.relations import split_hot_keys_join
    # Made-up rows: a third share one key, a third have none, and two keys exist on one side only.
    big = spark.range(900).select(F.col("id").alias("rid"), F.when(F.col("id") % 3 == 0, "hot")
                                  .when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id") % 10)).alias("k"))
    small = spark.createDataFrame([("hot", 1), ("k1", 2), ("other", 3), (None, 4)], "sk string, v int")
    split = split_hot_keys_join(big, small, ["k"], ["sk"], "full_outer", salt_by=["rid"], rows_per_task=20)
    plain = big.join(small, big.k == small.sk, "full_outer")
    assert split.columns == plain.columns
    assert split.exceptAll(plain).isEmpty() and plain.exceptAll(split).isEmpty()


def test_reports_read_the_entries_once(spark, small):
    for job in (jobs.peak_by_season, jobs.decade_compare, jobs.scatter_pairs):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [entry_id") == 1


def test_reports_read_the_published_player_seasons(spark, small, tmp_path):
    root = str(tmp_path / "player_seasons")
    jobs.player_seasons(spark, small, root)
    for job in (jobs.kpi_summary, jobs.peak_by_season, jobs.stat_histogram, jobs.filter_domains):
        assert sorted(map(str, job(spark, small, root).collect())) == sorted(map(str, job(spark, small).collect()))


def test_cleaning_jobs_report_their_counts(spark, small):
    from pennant.plans.storage import CleaningCounts
    for job, before in ((jobs.clean_events, tables.stat_events), (jobs.build_leaders, tables.leader_rows)):
        counts = CleaningCounts("rows")
        kept = len(job(spark, small, counts=counts).collect())
        report = counts.report()
        assert (report["rows_before"], report["rows_after"]) == (before(spark, small).count(), kept)
        assert report["rows_removed"] == report["rows_before"] - kept > 0
