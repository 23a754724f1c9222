"""Analyses over cleaned leader entries and the wide table.

Most take ``entries``, the output of ``clean_events`` (or ``build_leaders``),
and answer questions the dashboard only hints at: who led each category,
careers, streaks, conflicting sources, name variants, distribution sketches
and outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pennant import vocab
from pennant.functions.names import fold_name
from pennant.functions.text import decade_of, empty_to_null, strip_text
from pennant.operators.cleaning import SQL_STRIP, with_clean_events
from pennant.operators.relations import group_leaders, split_hot_keys_join, weighted_median
from pennant.operators.reshape import PIVOT_EVENTS_WIDE_SQL, pivot_events_wide
from pennant.operators.teams import map_team


def season_stat_leaders(entries: DataFrame) -> DataFrame:
    """Per season, league and statistic, every entry holding the largest value, with the tie count."""
    keys = ["year", "league", "statistic"]
    leaders = group_leaders(entries, keys, "value",
                            salt_by=["entry_id"] if "entry_id" in entries.columns else None)
    return leaders.select(*keys, "player", "team", "value", "tied")


SEASON_STAT_LEADERS_SQL = with_clean_events("""
WITH kept AS (SELECT * FROM clean_events),
best AS (SELECT year, league, statistic, MAX(value) AS value FROM kept GROUP BY 1, 2, 3),
lead AS (SELECT k.* FROM kept k JOIN best b USING (year, league, statistic, value))
SELECT year, league, statistic, player, team, value,
       COUNT(*) OVER (PARTITION BY year, league, statistic) AS tied
FROM lead
""")


def player_career_summary(entries: DataFrame) -> DataFrame:
    """One line per player: entries, seasons, leagues, categories, franchises, first and last year."""
    return entries.groupBy("player").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("year").alias("seasons"),
        F.countDistinct("league").alias("leagues"),
        F.countDistinct("statistic").alias("categories"),
        F.countDistinct("team").alias("franchises"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


PLAYER_CAREER_SUMMARY_SQL = with_clean_events("""
SELECT player, COUNT(*) AS entries, COUNT(DISTINCT year) AS seasons,
       COUNT(DISTINCT league) AS leagues, COUNT(DISTINCT statistic) AS categories,
       COUNT(DISTINCT team) AS franchises, MIN(year) AS first_year, MAX(year) AS last_year
FROM clean_events GROUP BY player
""")


def franchise_decade_appearances(entries: DataFrame) -> DataFrame:
    """Entries per franchise and decade, with distinct players and statistics."""
    rows = entries.where(F.col("team").isNotNull()).withColumn("decade", decade_of(F.col("year")))
    return rows.groupBy("team", "decade").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("player").alias("players"),
        F.countDistinct("statistic").alias("statistics"),
    )


FRANCHISE_DECADE_APPEARANCES_SQL = with_clean_events("""
SELECT team, CAST(FLOOR(year / 10) * 10 AS INTEGER) AS decade, COUNT(*) AS entries,
       COUNT(DISTINCT player) AS players, COUNT(DISTINCT statistic) AS statistics
FROM clean_events WHERE team IS NOT NULL GROUP BY 1, 2
""")


def two_league_player_years(players: DataFrame, events: DataFrame) -> DataFrame:
    """Names listed in two or more leagues in one season, with their entry count.

    These are the rows a league-blind join of entries to players counts twice.
    """
    pairs = (players.where(F.col("player_name").isNotNull() & F.col("league").isNotNull())
                    .select("year", "player_name", "league").distinct())
    multi = (pairs.groupBy("year", "player_name")
                  .agg(F.array_join(F.array_sort(F.collect_list("league")), ",").alias("leagues"),
                       F.count(F.lit(1)).alias("league_count"))
                  .where(F.col("league_count") >= 2))
    counts = (events.where(F.col("player").isNotNull())
                    .groupBy(F.col("player").alias("e_player"), F.col("year").alias("e_year"))
                    .agg(F.count(F.lit(1)).alias("entries")))
    j = multi.join(counts, (multi.player_name == counts.e_player) & (multi.year == counts.e_year), "left")
    return j.select("year", "player_name", "leagues", "league_count",
                    F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"))


TWO_LEAGUE_PLAYER_YEARS_SQL = """
WITH m AS (
  SELECT year, player_name, STRING_AGG(league, ',' ORDER BY league) AS leagues,
         COUNT(*) AS league_count
  FROM (SELECT DISTINCT year, player_name, league FROM season_players
        WHERE player_name IS NOT NULL AND league IS NOT NULL)
  GROUP BY 1, 2 HAVING COUNT(*) >= 2
)
SELECT m.year, m.player_name, m.leagues, m.league_count,
       (SELECT COUNT(*) FROM stat_events e WHERE e.player = m.player_name AND e.year = m.year) AS entries
FROM m
"""


def consecutive_year_leaders(entries: DataFrame, min_seasons: int = 2) -> DataFrame:
    """Maximal runs of consecutive seasons a player led one statistic in one league.

    Gaps and islands: over the distinct seasons of each (player, league,
    statistic), ``year - row_number`` is constant along a run.
    """
    keys = ["player", "league", "statistic"]
    years = entries.where(F.col("year").isNotNull()).select(*keys, "year").distinct()
    w = Window.partitionBy(*keys).orderBy("year")
    runs = years.withColumn("__run", F.col("year") - F.row_number().over(w))
    out = (runs.groupBy(*keys, "__run")
               .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
               .withColumn("seasons", (F.col("last_year") - F.col("first_year") + 1).cast("int"))
               .where(F.col("seasons") >= min_seasons))
    return out.select(*keys, "first_year", "last_year", "seasons")


CONSECUTIVE_YEAR_LEADERS_SQL = with_clean_events("""
WITH y AS (SELECT DISTINCT player, league, statistic, year FROM clean_events WHERE year IS NOT NULL),
r AS (SELECT *, year - ROW_NUMBER() OVER (PARTITION BY player, league, statistic ORDER BY year) AS g FROM y)
SELECT player, league, statistic, MIN(year) AS first_year, MAX(year) AS last_year,
       CAST(MAX(year) - MIN(year) + 1 AS INTEGER) AS seasons
FROM r GROUP BY player, league, statistic, g HAVING MAX(year) - MIN(year) + 1 >= 2
""")


def cross_source_conflicts(players: DataFrame, events: DataFrame) -> DataFrame:
    """Player seasons where the stored wide row and the pivoted entries disagree on a shared stat."""
    keys = list(vocab.SEASON_KEY)
    wide = pivot_events_wide(events).select(*[F.col(k).alias(f"__w_{k}") for k in keys],
                                            *[F.col(s).alias("ev_" + s) for s in vocab.PLAYER_STATS])
    j = split_hot_keys_join(players, wide, keys, [f"__w_{k}" for k in keys], "inner")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).alias("players_value"), F.col("ev_" + s).alias("events_value"))
        for s in vocab.PLAYER_STATS]))
    out = j.select(*keys, pairs.alias("d")).select(*keys, "d.*")
    return out.where(F.col("players_value").isNotNull() & F.col("events_value").isNotNull()
                     & (F.col("players_value") != F.col("events_value")))


def name_variant_groups(events: DataFrame, players: DataFrame) -> DataFrame:
    """Names that differ only by accents, footnote marks, case or spacing.

    Rows are counted per exact name first, so the folding helper runs once
    per distinct name rather than once per row.
    """
    a = events.where(F.col("player").isNotNull() & (F.col("player") != "")).groupBy(
        F.col("player").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    b = players.where(F.col("player_name").isNotNull() & (F.col("player_name") != "")).groupBy(
        F.col("player_name").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    names = a.unionByName(b).groupBy("name").agg(F.sum("rows").alias("rows"))
    folded = names.withColumn("folded", fold_name(F.col("name")))
    g = folded.groupBy("folded").agg(
        F.array_join(F.array_sort(F.collect_list("name")), " | ").alias("variants"),
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("rows").cast("bigint").alias("rows"))
    return g.where(F.col("variant_count") >= 2)


def approx_distinct_players(events: DataFrame, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct players per season and league.

    A sketch takes few bytes while its group is small, and at most
    2 ** ``log_size`` in a large one; the standard error is then 0.7 %.
    """
    return events.groupBy("year", "league").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player", log_size)).cast("bigint").alias("players_est"))


def approx_stat_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of each statistic's values (rank error 1/accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    g = entries.where(F.col("value").isNotNull()).groupBy("statistic").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("statistic", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_frequent_leaders(entries: DataFrame, support: float = 0.001) -> DataFrame:
    """Players holding at least ``support`` of all entries, with their counts.

    Counting per player is a combinable aggregate, so it stays cheap however
    skewed the players are; the counts it reports are exact.
    """
    total = entries.select(F.count(F.lit(1))).scalar()
    counts = entries.groupBy("player").agg(F.count(F.lit(1)).alias("entries_est"))
    return counts.where(F.col("entries_est") >= total * F.lit(support))


def peak_trend_fit(players: DataFrame, leagues=("AL", "NL")) -> DataFrame:
    """Least-squares line through each league's peak home runs per season."""
    peaks = (players.where(F.col("league").isin(*leagues) & F.col("home_runs").isNotNull()
                           & F.col("year").isNotNull())
                    .groupBy("league", "year").agg(F.max("home_runs").alias("hr")))
    x, y = F.col("year").cast("double"), F.col("hr")
    g = peaks.groupBy("league").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") == 0, F.lit(1.0)).otherwise(F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return (g.where(F.col("seasons") >= 2)
             .select("league", "seasons", slope.alias("slope"),
                     (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2")))


def league_season_coverage(events: DataFrame) -> DataFrame:
    """Per league: first and last season, seasons present and seasons missing inside the span."""
    g = events.groupBy("league").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.countDistinct("year").alias("seasons"))
    return g.withColumn("missing", (F.col("last_year") - F.col("first_year") + 1 - F.col("seasons")).cast("bigint"))


LEAGUE_SEASON_COVERAGE_SQL = """
SELECT league, MIN(year) AS first_year, MAX(year) AS last_year, COUNT(DISTINCT year) AS seasons,
       MAX(year) - MIN(year) + 1 - COUNT(DISTINCT year) AS missing
FROM stat_events GROUP BY league
"""


def stat_percentile_ranks(entries: DataFrame) -> DataFrame:
    """Rank of each entry within its season, league and statistic (ties share a rank).

    The ranking window runs over distinct values with their counts, not over
    rows, and ranks join back on the value: a group with many equal or
    repeated figures costs only its distinct values.
    """
    keys = ["year", "league", "statistic"]
    counted = entries.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("__c"))
    w_desc = Window.partitionBy(*keys).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    ranks = (counted.withColumn("rank", (F.coalesce(F.sum("__c").over(w_desc), F.lit(0)) + 1).cast("bigint"))
                    .withColumn("__n", F.sum("__c").over(w_all))
                    .drop("__c"))
    ranks = ranks.select(*[F.col(c).alias(f"__r_{c}") for c in (*keys, "value")], "rank", "__n")
    j = split_hot_keys_join(entries, ranks, [*keys, "value"], [f"__r_{c}" for c in (*keys, "value")],
                            "inner", salt_by=["entry_id"], counts=counted.withColumnRenamed("__c", "__rows"))
    pct = F.when(F.col("__n") == 1, F.lit(1.0)).otherwise((F.col("__n") - F.col("rank")) / (F.col("__n") - 1))
    return j.select("entry_id", *keys, "player", "value", "rank", pct.cast("double").alias("pct"))


STAT_PERCENTILE_RANKS_SQL = with_clean_events("""
SELECT entry_id, year, league, statistic, player, value,
       RANK() OVER (PARTITION BY year, league, statistic ORDER BY value DESC) AS rank,
       CASE WHEN COUNT(*) OVER (PARTITION BY year, league, statistic) = 1 THEN 1.0
            ELSE (COUNT(*) OVER (PARTITION BY year, league, statistic)
                  - RANK() OVER (PARTITION BY year, league, statistic ORDER BY value DESC))
                 / (COUNT(*) OVER (PARTITION BY year, league, statistic) - 1.0) END AS pct
FROM clean_events
""")


def stat_value_outliers(entries: DataFrame, spread: float = 10.0) -> DataFrame:
    """Entries far from their statistic's median, measured in median absolute deviations.

    Both medians are exact.  They come from one table of per-value counts:
    the median of the values, then the median of each distinct value's
    distance from it weighted by its count.  Each statistic (a handful of very
    large groups) thus reduces to its distinct values, and the entries are
    read once more only to flag the outliers.
    """
    counted = (entries.where(F.col("value").isNotNull())
                      .groupBy("statistic", "value").agg(F.count(F.lit(1)).alias("__w")))
    # One row per statistic; cleaned entries carry only the valid labels, so
    # these tables have a fixed bound and are broadcast.
    m = weighted_median(counted, ["statistic"], "value", "__w", "median")
    dev = (counted.join(F.broadcast(m), "statistic")
                  .select("statistic", F.abs(F.col("value") - F.col("median")).alias("__dev"), "__w"))
    d = weighted_median(dev, ["statistic"], "__dev", "__w", "mad")
    limits = m.join(d, "statistic")
    j = entries.where(F.col("value").isNotNull()).join(F.broadcast(limits), "statistic")
    dist = F.abs(F.col("value") - F.col("median"))
    flag = (((F.col("mad") > 0) & (dist > spread * F.col("mad")))
            | ((F.col("mad") == 0) & (F.col("value") != F.col("median"))))
    return j.where(flag).select(
        "entry_id", "statistic", "player", "year", "value", "median",
        F.when(F.col("mad") > 0, dist / F.col("mad")).alias("score"))


STAT_VALUE_OUTLIERS_SQL = with_clean_events("""
WITH m AS (SELECT statistic, MEDIAN(value) AS median FROM clean_events GROUP BY statistic),
d AS (SELECT c.statistic, MEDIAN(ABS(c.value - m.median)) AS mad
      FROM clean_events c JOIN m USING (statistic) GROUP BY c.statistic)
SELECT c.entry_id, c.statistic, c.player, c.year, c.value, m.median,
       CASE WHEN d.mad > 0 THEN ABS(c.value - m.median) / d.mad END AS score
FROM clean_events c JOIN m USING (statistic) JOIN d USING (statistic)
WHERE (d.mad > 0 AND ABS(c.value - m.median) > 10 * d.mad)
   OR (d.mad = 0 AND c.value <> m.median)
""")


def late_row_profile(rows: DataFrame, buckets: int = 64) -> DataFrame:
    """How far scrape times run behind the latest earlier scrape, per league.

    A row's lag is the largest ``scraped_at`` among rows with a smaller
    ``src_order`` minus its own, when positive.  That prefix maximum is
    computed without a global window: rows are cut into ``buckets`` ranges of
    ``src_order``; each range's maximum is carried forward with a small
    window over the ranges, and the running maximum inside a range uses a
    window partitioned by range.
    """
    span = rows.select(F.struct(F.min("src_order").alias("lo"), F.max("src_order").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    width = F.greatest(F.lit(1).cast("bigint"), F.ceil((hi - lo + 1) / buckets))
    t = F.unix_micros(F.col("scraped_at"))
    based = rows.select("league", "src_order", t.alias("__t"),
                        F.floor((F.col("src_order") - lo) / width).cast("bigint").alias("__b"))
    bmax = based.groupBy("__b").agg(F.max("__t").alias("__bmax"))
    carry = bmax.withColumn(
        "__carry", F.max("__bmax").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)))
    w = Window.partitionBy("__b").orderBy("src_order").rowsBetween(Window.unboundedPreceding, -1)
    within = based.withColumn("__prev", F.max("__t").over(w))
    j = within.join(carry.select("__b", "__carry"), "__b")
    prev = F.greatest(F.col("__prev"), F.col("__carry"))
    lag = F.when(prev > F.col("__t"), prev - F.col("__t"))
    per_row = j.select("league", lag.alias("__lag"))
    return per_row.groupBy("league").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("__lag").alias("late_rows"),
        F.coalesce(F.floor(F.max("__lag") / 1_000_000), F.lit(0)).cast("bigint").alias("max_lag_seconds"))


LATE_ROW_PROFILE_SQL = """
WITH r AS (
  SELECT league, scraped_at,
         MAX(scraped_at) OVER (ORDER BY src_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM leader_rows
)
SELECT league, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE prev > scraped_at) AS late_rows,
       COALESCE(MAX(CASE WHEN prev > scraped_at
                    THEN FLOOR((EPOCH_US(prev) - EPOCH_US(scraped_at)) / 1000000) END), 0)::BIGINT
         AS max_lag_seconds
FROM r GROUP BY league
"""


CROSS_SOURCE_CONFLICTS_SQL = f"""
WITH w AS ({PIVOT_EVENTS_WIDE_SQL}),
j AS (SELECT p.*, {", ".join(f"w.{c} AS ev_{c}" for c in vocab.PLAYER_STATS)}
      FROM season_players p JOIN w
        ON p.year = w.year AND p.league = w.league AND p.player_name = w.player_name AND p.team = w.team)
{" UNION ALL ".join(
    f"SELECT year, league, player_name, team, '{c}' AS stat, {c} AS players_value, ev_{c} AS events_value "
    f"FROM j WHERE {c} IS NOT NULL AND ev_{c} IS NOT NULL AND {c} <> ev_{c}"
    for c in vocab.PLAYER_STATS)}
"""

PEAK_TREND_FIT_SQL = """
WITH p AS (
  SELECT league, year, MAX(home_runs) AS hr FROM season_players
  WHERE league IN ('AL', 'NL') AND home_runs IS NOT NULL AND year IS NOT NULL GROUP BY league, year
)
SELECT league, COUNT(*) AS seasons, REGR_SLOPE(hr, year) AS slope, REGR_INTERCEPT(hr, year) AS intercept,
       CASE WHEN VAR_POP(hr) = 0 THEN 1.0 ELSE REGR_R2(hr, year) END AS r2
FROM p GROUP BY league HAVING COUNT(*) >= 2
"""


def stat_leader_margins(entries: DataFrame) -> DataFrame:
    """How far each season's leader stood above the next value, per league and statistic.

    ``leader_value`` is the largest value, ``leaders`` the entries tied at it,
    ``runner_up_value`` the largest value below it (null when none) and
    ``margin`` their difference.  Works on distinct values with their counts:
    the top value is an aggregate, and the runner-up an aggregate over the
    values below it, so no group is ever sorted as a whole.
    """
    keys = ["year", "league", "statistic"]
    counted = (entries.where(F.col("value").isNotNull())
                      .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("__n")))
    top = counted.groupBy(*keys).agg(F.max_by(F.struct("value", "__n"), "value").alias("t"))
    below = counted.join(top, keys).where(F.col("value") < F.col("t.value"))
    second = below.groupBy(*keys).agg(F.max("value").alias("runner_up_value"))
    out = top.join(second, keys, "left")
    return out.select(*keys, F.col("t.value").alias("leader_value"), F.col("t.__n").alias("leaders"),
                      "runner_up_value", (F.col("t.value") - F.col("runner_up_value")).alias("margin"))


STAT_LEADER_MARGINS_SQL = with_clean_events("""
WITH c AS (
  SELECT year, league, statistic, value, COUNT(*) AS n FROM clean_events
  WHERE value IS NOT NULL GROUP BY year, league, statistic, value
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, league, statistic ORDER BY value DESC) AS rk FROM c
)
SELECT a.year, a.league, a.statistic, a.value AS leader_value, a.n AS leaders,
       b.value AS runner_up_value, a.value - b.value AS margin
FROM r a LEFT JOIN r b
  ON a.year = b.year AND a.league = b.league AND a.statistic = b.statistic AND b.rk = 2
WHERE a.rk = 1
""")


def player_peak_seasons(entries: DataFrame) -> DataFrame:
    """Each player's best season per statistic, against that player's own median.

    One row per (player, statistic): ``seasons`` with an entry, ``best_value``
    (largest value), ``best_year`` (earliest season holding it),
    ``median_value`` (exact median of the player's values, each entry
    counted) and ``above_median`` (best minus median).  The median works on
    per-value counts, so a player with very many entries costs only their
    distinct values.
    """
    keys = ["player", "statistic"]
    rows = entries.where(F.col("value").isNotNull() & F.col("player").isNotNull())
    # The largest value, and of the seasons that have it the earliest (a null season last).
    top = F.max(F.struct("value", (-F.col("year")).alias("before")))
    summary = rows.groupBy(*keys).agg(F.countDistinct("year").alias("seasons"), top.alias("__top")).select(
        *keys, "seasons", F.col("__top.value").alias("best_value"), (-F.col("__top.before")).alias("best_year"))
    counted = rows.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("__w"))
    median = weighted_median(counted, keys, "value", "__w", "median_value")
    out = summary.join(median, keys)
    return out.select(*keys, "seasons", "best_value", "best_year", "median_value",
                      (F.col("best_value") - F.col("median_value")).alias("above_median"))


PLAYER_PEAK_SEASONS_SQL = with_clean_events("""
WITH r AS (SELECT * FROM clean_events WHERE value IS NOT NULL AND player IS NOT NULL),
s AS (SELECT player, statistic, COUNT(DISTINCT year) AS seasons, MAX(value) AS best_value,
             MEDIAN(value) AS median_value
      FROM r GROUP BY player, statistic),
b AS (SELECT r.player, r.statistic, MIN(r.year) AS best_year
      FROM r JOIN s ON r.player = s.player AND r.statistic = s.statistic AND r.value = s.best_value
      GROUP BY r.player, r.statistic)
SELECT s.player, s.statistic, s.seasons, s.best_value, b.best_year, s.median_value,
       s.best_value - s.median_value AS above_median
FROM s JOIN b ON s.player = b.player AND s.statistic = b.statistic
""")


def franchise_name_timeline(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Printed team names behind each franchise per season, from raw leader rows.

    One row per (franchise, year) with a non-empty team: the distinct printed
    names (whitespace stripped, sorted, joined by `` | ``), their count and
    the rows.  A franchise printed under two names in one season, or under a
    new name from one season on, marks a rename or relocation.  Rows are
    counted per printed name first, so only distinct names are folded and
    collected.
    """
    printed = (rows.select("year", empty_to_null(strip_text(F.col("team"))).alias("printed"))
                   .where(F.col("printed").isNotNull())
                   .groupBy("year", "printed").agg(F.count(F.lit(1)).alias("__n")))
    mapped = map_team(printed.withColumn("franchise", F.col("printed")), aliases, "franchise")
    return mapped.groupBy("franchise", "year").agg(
        F.array_join(F.array_sort(F.collect_list("printed")), " | ").alias("printed_names"),
        F.count(F.lit(1)).alias("names"),
        F.sum("__n").cast("bigint").alias("rows"))


FRANCHISE_NAME_TIMELINE_SQL = f"""
WITH p AS (
  SELECT year, NULLIF(REGEXP_REPLACE(team, {SQL_STRIP}, '', 'g'), '') AS printed, COUNT(*) AS n
  FROM leader_rows GROUP BY 1, 2
)
SELECT COALESCE(a.franchise, p.printed) AS franchise, p.year,
       STRING_AGG(p.printed, ' | ' ORDER BY p.printed) AS printed_names, COUNT(*) AS names,
       SUM(p.n) AS rows
FROM p LEFT JOIN team_aliases a ON a.alias = p.printed
WHERE p.printed IS NOT NULL
GROUP BY 1, 2
"""


def leader_repeat_gaps(entries: DataFrame) -> DataFrame:
    """Seasons between successive leads of a player in one statistic and league.

    One row per (player, league, statistic) that led in at least two seasons:
    ``leads`` (distinct seasons), ``longest_gap`` and ``shortest_gap`` (years
    between consecutive lead seasons; 1 means back-to-back) and
    ``comebacks`` (gaps of more than one season).  The window runs over the
    distinct lead seasons of each key, which are bounded by the span of
    seasons, not over entries.
    """
    keys = ["player", "league", "statistic"]
    years = entries.where(F.col("year").isNotNull()).select(*keys, "year").distinct()
    w = Window.partitionBy(*keys).orderBy("year")
    gaps = years.withColumn("__gap", F.col("year") - F.lag("year").over(w))
    out = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("leads"),
        F.max("__gap").cast("int").alias("longest_gap"),
        F.min("__gap").cast("int").alias("shortest_gap"),
        F.count(F.when(F.col("__gap") > 1, True)).alias("comebacks"))
    return out.where(F.col("leads") >= 2)


LEADER_REPEAT_GAPS_SQL = with_clean_events("""
WITH y AS (SELECT DISTINCT player, league, statistic, year FROM clean_events WHERE year IS NOT NULL),
g AS (SELECT *, year - LAG(year) OVER (PARTITION BY player, league, statistic ORDER BY year) AS gap FROM y)
SELECT player, league, statistic, COUNT(*) AS leads, CAST(MAX(gap) AS INTEGER) AS longest_gap,
       CAST(MIN(gap) AS INTEGER) AS shortest_gap, COUNT(*) FILTER (WHERE gap > 1) AS comebacks
FROM g GROUP BY player, league, statistic HAVING COUNT(*) >= 2
""")
