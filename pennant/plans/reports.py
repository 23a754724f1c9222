"""Report datasets behind the dashboard panels.

``player_seasons`` (the merged wide table, see ``operators.reshape``) and the
long ``events`` table feed every panel; the filter functions narrow them the
way the dashboard's widgets do.  Panels that need a single global figure (a
minimum, a count) use scalar subqueries, so nothing is collected to the
driver and no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import vocab
from pennant.functions.numbers import round_half_even, settled_mean, whole_digits, whole_or_three_places
from pennant.functions.text import is_all_digits
from pennant.operators.relations import minmax_scale
from pennant.operators.reshape import SEASON_STATS, pivot_player_best, with_player_seasons

EVENT_VIEW = ("year", "league", "statistic", "player", "team", "value")


def filter_players(ps: DataFrame, year_from: int | None = None, year_to: int | None = None,
                   league: str = "Both", teams: list[str] | None = None) -> DataFrame:
    """Inclusive season range; one league unless ``Both``; a team list unless empty."""
    cond = F.lit(True)
    if year_from is not None:
        cond = cond & (F.col("year") >= year_from)
    if year_to is not None:
        cond = cond & (F.col("year") <= year_to)
    if league and league != "Both":
        cond = cond & (F.col("league") == league)
    if teams:
        cond = cond & F.col("team").isin(*teams)
    return ps.where(F.coalesce(cond, F.lit(False)))


def filter_events(events: DataFrame, year_from: int | None = None, year_to: int | None = None,
                  statistic: str = "All", league: str | None = None,
                  teams: list[str] | None = None) -> DataFrame:
    """Inclusive season range and one statistic unless ``All``.

    The dashboard applies no league or team filter to entries; pass
    ``league`` or ``teams`` to narrow them too.
    """
    cond = F.lit(True)
    if year_from is not None:
        cond = cond & (F.col("year") >= year_from)
    if year_to is not None:
        cond = cond & (F.col("year") <= year_to)
    if statistic and statistic != "All":
        cond = cond & (F.col("statistic") == statistic)
    if league and league != "Both":
        cond = cond & (F.col("league") == league)
    if teams:
        cond = cond & F.col("team").isin(*teams)
    return events.where(F.coalesce(cond, F.lit(False)))


def kpi_summary(ps: DataFrame, events: DataFrame) -> DataFrame:
    """Headline figures in one row; empty inputs give zeros.

    Both inputs are tagged and unioned so a single aggregate produces the row.
    """
    a = ps.select("player_name", "year", "home_runs", "batting_avg",
                  F.lit(1).alias("__ps"), F.lit(0).alias("__ev"))
    b = events.select(F.lit(None).cast("string").alias("player_name"), F.lit(None).cast("int").alias("year"),
                      F.lit(None).cast("double").alias("home_runs"), F.lit(None).cast("double").alias("batting_avg"),
                      F.lit(0).alias("__ps"), F.lit(1).alias("__ev"))
    u = a.unionByName(b)
    return u.agg(
        F.countDistinct("player_name").alias("players"),
        F.countDistinct("year").alias("seasons"),
        F.coalesce(F.max("home_runs").try_cast("bigint"), F.lit(0).cast("bigint")).alias("hr_max"),
        F.coalesce(F.max("batting_avg"), F.lit(0.0)).alias("ba_max"),
        F.coalesce(F.sum("__ev"), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.sum("__ps"), F.lit(0)).cast("bigint").alias("player_seasons"),
    )


def peak_by_season(ps: DataFrame) -> DataFrame:
    """Largest home-run total per season, ascending; a season without one shows null."""
    return (ps.where(F.col("year").isNotNull()).groupBy("year")
              .agg(F.max("home_runs").alias("home_runs")).orderBy("year"))


def stat_histogram(ps: DataFrame, column: str = "batting_avg", bins: int = 20) -> DataFrame:
    """Equal-width histogram of a stat between its minimum and maximum, with the mean.

    The bounds are scalar subqueries; values are binned by an expression and
    counted with a combinable aggregate, and the ``bins`` bin rows come from a
    one-row frame, so only per-bin counts are shuffled.
    """
    vals = ps.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                     F.avg("v").alias("mean"), F.count(F.lit(1)).alias("n"))
    # One scalar subquery carries both bounds; Spark evaluates it once.
    bounds = stats.select(F.struct("lo", "hi").alias("b")).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / bins
    bin_expr = (F.when(hi == lo, F.lit(1))
                 .otherwise(F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins)))).cast("int")
    counts = vals.select(bin_expr.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = stats.where(F.col("n") > 0).select(
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
                   .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
        "lo", "hi", "mean")
    w = (F.col("hi") - F.col("lo")) / bins
    out = frame.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("mean"),
    )
    return out.orderBy("bin")


def dominance_heatmap(events: DataFrame, top: int = 30, min_categories: int = 2) -> DataFrame:
    """Best value per player and stat for the players leading the most categories, scaled per stat.

    Stats are those with any row in the per-player bests, chosen before the
    cut.  The chosen players (at most ``top``, broadcast) are expanded over
    the twenty report columns with a generator instead of a cross join; the
    per-stat scaling window then sees at most ``top`` rows per stat.
    """
    best = pivot_player_best(events)
    cats = best.groupBy("player").agg(F.count(F.lit(1)).alias("categories"))
    chosen = (cats.where(F.col("categories") >= min_categories)
                  .orderBy(F.desc("categories"), F.asc("player")).limit(top))
    present = best.select("stat").distinct()
    grid = chosen.select("player", "categories",
                         F.explode(F.array(*[F.lit(s) for s in vocab.REPORT_STATS])).alias("stat"))
    grid = grid.join(F.broadcast(present), "stat", "left_semi")
    vals = best.join(F.broadcast(chosen.select("player")), "player", "left_semi").select(
        "player", "stat", F.col("best").alias("value"))
    cells = grid.join(vals, ["player", "stat"], "left")
    scaled = minmax_scale(cells, "stat", "value")
    labels = F.create_map(*[F.lit(x) for kv in vocab.REPORT_LABELS.items() for x in kv])
    label = F.try_element_at(labels, F.col("stat"))
    v = F.col("value")
    shown = F.when(v < 10, F.format_string("%.3f", F.bround(v, 3))).otherwise(whole_digits(v))
    text = F.when(v.isNull(), F.lit("")).otherwise(F.concat(label, F.lit(": "), shown))
    return scaled.select("player", F.col("categories").cast("bigint").alias("categories"), "stat",
                         label.alias("label"), "value", "scaled", text.alias("text"))


def decade_compare(ps: DataFrame, bar: str = "home_runs", line: str = "batting_avg") -> DataFrame:
    """Mean of two stats per decade, three places with halves to even, and a label."""
    cols = list(dict.fromkeys([bar, line]))
    g = (ps.where(F.col("decade").isNotNull()).groupBy("decade")
           .agg(*[round_half_even(settled_mean(F.col(c)), 3).alias(c) for c in cols]))
    return (g.select("decade", *cols, F.concat(F.col("decade").cast("string"), F.lit("s")).alias("decade_label"))
             .orderBy("decade"))


def leaders_table(events: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` newest entries after the junk and zero filters, with a display value."""
    stat_ok = F.col("statistic").isNull() | ~F.col("statistic").isin(*vocab.TABLE_JUNK_STATS)
    player_ok = F.col("player").isNull() | ~((F.col("player") == vocab.ROSTER_PLACEHOLDER) | is_all_digits(F.col("player")))
    rows = events.where(stat_ok & player_ok & F.col("value").isNotNull() & (F.col("value") != 0))
    top = rows.select(*EVENT_VIEW).orderBy(F.desc("year"), *[F.asc_nulls_last(c) for c in EVENT_VIEW[1:]]).limit(k)
    return top.withColumn("value_text", whole_or_three_places(F.col("value")))


def team_appearances(events: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` teams with the most entries, listed smallest first."""
    counts = (events.where(F.col("team").isNotNull()).groupBy("team")
                    .agg(F.count(F.lit(1)).alias("leader_appearances")))
    top = counts.orderBy(F.desc("leader_appearances"), F.asc("team")).limit(k)
    return top.orderBy(F.asc("leader_appearances"), F.desc("team"))


def scatter_pairs(ps: DataFrame, x: str = "home_runs", y: str = "batting_avg") -> DataFrame:
    """Player seasons holding both chosen stats."""
    return (ps.where(F.col(x).isNotNull() & F.col(y).isNotNull())
              .select(x, y, "player_name", "team", "year"))


def leaders_timeline(events: DataFrame) -> DataFrame:
    """Every entry, newest season first, uncapped.

    Later sort keys order rows within a season; they also let the range
    partitioner of the global sort split one large season over many tasks.
    """
    return events.select(*EVENT_VIEW).orderBy(F.desc("year"), *[F.asc_nulls_last(c) for c in EVENT_VIEW[1:]])


def raw_explorer(table: DataFrame) -> DataFrame:
    """A whole table, newest season first (other columns order rows within a season)."""
    rest = [F.asc_nulls_last(c) for c in table.columns if c != "year"]
    return table.orderBy(F.desc("year"), *rest)


def filter_domains(ps: DataFrame, events: DataFrame, stats=SEASON_STATS) -> DataFrame:
    """The choices the dashboard offers, as (dimension, value) rows.

    Season bounds, leagues and teams come from the player-season table,
    statistics from the entries, and stat columns are those with any value.
    The merged table is read twice (one aggregate, one distinct), then the
    parts are unioned.
    """
    # One aggregate gives the season bounds and each stat column's value count.
    summary = ps.agg(F.min("year").alias("lo"), F.max("year").alias("hi"),
                     *[F.count(c).alias(c) for c in stats])
    entries = F.array(
        F.struct(F.lit("year_min").alias("dimension"), F.col("lo").cast("string").alias("value")),
        F.struct(F.lit("year_max").alias("dimension"), F.col("hi").cast("string").alias("value")),
        *[F.struct(F.lit("stat_column").alias("dimension"),
                   F.when(F.col(c) > 0, F.lit(c)).alias("value")) for c in stats])
    fixed = summary.select(F.explode(entries).alias("d")).select("d.*").where(F.col("value").isNotNull())
    # One distinct pass gives the leagues and teams.
    labels = F.array(F.struct(F.lit("league").alias("dimension"), F.col("league").alias("value")),
                     F.struct(F.lit("team").alias("dimension"), F.col("team").alias("value")))
    named = (ps.select(F.explode(labels).alias("d")).select("d.*")
               .where(F.col("value").isNotNull()).distinct())
    statistics = events.where(F.col("statistic").isNotNull()).select(
        F.lit("statistic").alias("dimension"), F.col("statistic").alias("value")).distinct()
    return fixed.unionByName(named).unionByName(statistics)


# Plain-SQL statements of the report datasets (tables as views under their names).

KPI_SUMMARY_SQL = with_player_seasons("""
SELECT (SELECT COUNT(DISTINCT player_name) FROM player_seasons) AS players,
       (SELECT COUNT(DISTINCT year) FROM player_seasons) AS seasons,
       COALESCE((SELECT CAST(TRUNC(MAX(home_runs)) AS BIGINT) FROM player_seasons), 0) AS hr_max,
       COALESCE((SELECT MAX(batting_avg) FROM player_seasons), 0.0) AS ba_max,
       (SELECT COUNT(*) FROM stat_events) AS entries,
       (SELECT COUNT(*) FROM player_seasons) AS player_seasons
""")

PEAK_BY_SEASON_SQL = with_player_seasons("""
SELECT year, MAX(home_runs) AS home_runs FROM player_seasons WHERE year IS NOT NULL GROUP BY year
""")

STAT_HISTOGRAM_SQL = with_player_seasons("""
WITH v AS (SELECT batting_avg AS v FROM player_seasons WHERE batting_avg IS NOT NULL),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, AVG(v) AS mean, COUNT(*) AS n FROM v),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                  ELSE LEAST(CAST(FLOOR((v.v - s.lo) / ((s.hi - s.lo) / 20)) AS INTEGER) + 1, 20) END AS bin
      FROM v, s),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin),
bins AS (SELECT CAST(UNNEST(CASE WHEN hi = lo THEN [1] ELSE RANGE(1, 21) END) AS INTEGER) AS bin,
                lo, hi, mean FROM s WHERE n > 0)
SELECT bins.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bins.bin - 1) * ((hi - lo) / 20) END AS lo,
       CASE WHEN hi = lo THEN hi ELSE lo + bins.bin * ((hi - lo) / 20) END AS hi,
       COALESCE(c.n, 0) AS n, mean
FROM bins LEFT JOIN c ON bins.bin = c.bin
""")

DECADE_COMPARE_SQL = with_player_seasons("""
SELECT decade,
       CAST(ROUND_EVEN(AVG(CAST(home_runs AS DECIMAL(30,10))), 3) AS DOUBLE) AS home_runs,
       CAST(ROUND_EVEN(AVG(CAST(batting_avg AS DECIMAL(30,10))), 3) AS DOUBLE) AS batting_avg,
       CAST(decade AS VARCHAR) || 's' AS decade_label
FROM player_seasons WHERE decade IS NOT NULL GROUP BY decade
""")

LEADERS_TABLE_SQL = """
SELECT year, league, statistic, player, team, value,
       CASE WHEN value = FLOOR(value) THEN CAST(CAST(value AS DECIMAL(38,0)) AS VARCHAR)
            ELSE PRINTF('%.3f', value) END AS value_text
FROM stat_events
WHERE (statistic IS NULL OR statistic NOT IN ('East', 'West', 'Central', 'A.L.', 'N.L.'))
  AND (player IS NULL OR NOT (player = 'Team | Roster' OR REGEXP_FULL_MATCH(player, '[0-9]+')))
  AND value IS NOT NULL AND value <> 0
ORDER BY year DESC, league NULLS LAST, statistic NULLS LAST, player NULLS LAST, team NULLS LAST,
         value NULLS LAST
LIMIT 200
"""

TEAM_APPEARANCES_SQL = """
SELECT * FROM (
  SELECT team, COUNT(*) AS leader_appearances FROM stat_events WHERE team IS NOT NULL
  GROUP BY team ORDER BY leader_appearances DESC, team LIMIT 15
) ORDER BY leader_appearances, team DESC
"""

SCATTER_PAIRS_SQL = with_player_seasons("""
SELECT home_runs, batting_avg, player_name, team, year FROM player_seasons
WHERE home_runs IS NOT NULL AND batting_avg IS NOT NULL
""")

LEADERS_TIMELINE_SQL = """
SELECT year, league, statistic, player, team, value FROM stat_events ORDER BY year DESC
"""

RAW_EXPLORER_SQL = with_player_seasons("SELECT * FROM player_seasons ORDER BY year DESC")

FILTER_PLAYERS_SQL = """
SELECT * FROM season_players
WHERE year BETWEEN 1950 AND 1999 AND league = 'AL' AND team IN ('Herons', 'Lanterns')
"""

FILTER_EVENTS_SQL = """
SELECT * FROM stat_events WHERE year BETWEEN 1950 AND 1999 AND statistic = 'Home Runs'
"""

FILTER_DOMAINS_SQL = with_player_seasons(f"""
SELECT 'year_min' AS dimension, CAST(MIN(year) AS VARCHAR) AS value FROM player_seasons HAVING MIN(year) IS NOT NULL
UNION ALL SELECT 'year_max', CAST(MAX(year) AS VARCHAR) FROM player_seasons HAVING MAX(year) IS NOT NULL
UNION ALL SELECT DISTINCT 'league', league FROM player_seasons WHERE league IS NOT NULL
UNION ALL SELECT DISTINCT 'team', team FROM player_seasons WHERE team IS NOT NULL
UNION ALL SELECT DISTINCT 'statistic', statistic FROM stat_events WHERE statistic IS NOT NULL
UNION ALL SELECT 'stat_column', col FROM (
  SELECT UNNEST([{", ".join(f"'{c}'" for c in SEASON_STATS)}]) AS col,
         UNNEST([{", ".join(f"COUNT({c})" for c in SEASON_STATS)}]) AS n FROM player_seasons
) WHERE n > 0
""")
