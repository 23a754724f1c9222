"""Long-to-wide pivots and the merged player-season table.

Pivots are written as one ``groupBy`` with a conditional ``min_by`` per stat
column: a single shuffle with map-side combining, and the value list is fixed
by the vocabulary so the output schema never depends on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import vocab
from pennant.functions.numbers import parse_number
from pennant.functions.text import decade_of, map_values, slugify
from pennant.operators.relations import split_hot_keys_join
from pennant.operators.teams import map_team

WIDE_STATS = vocab.REPORT_STATS
# Column order of the merged player-season table.
SEASON_STATS = (
    "home_runs", "batting_avg", "hits", "stolen_bases", "era", "wins", "so", "rbi",
) + tuple(c for c in vocab.REPORT_STATS if c not in vocab.PLAYER_STATS)


def leader_row_groups(screened: DataFrame, order: str = "src_order") -> DataFrame:
    """Pivot screened raw rows to one row per year, league, player and raw team.

    The label is slugged and only the eight ingest stats are kept.  The figure
    is the value read as a number *without* removing commas, so ``1,234`` is
    lost here (the long table keeps it).  Each stat takes the figure of the
    group's earliest row (by ``order``) that holds it.
    """
    stat = map_values(slugify(F.col("statistic")), vocab.INGEST_STATS)
    figure = parse_number(F.col("value"), remove_commas=False)
    base = (screened.select("year", "league", "player", "team", F.col(order).alias("__ord"),
                            stat.alias("__stat"), figure.alias("__fig"))
                    .where(F.col("__stat").isNotNull() & F.col("__fig").isNotNull()))
    aggs = [F.min_by("__fig", F.when(F.col("__stat") == s, F.col("__ord"))).alias(s)
            for s in vocab.PLAYER_STATS]
    return base.groupBy("year", "league", "player", "team").agg(*aggs)


def build_players(screened: DataFrame, aliases: DataFrame, order: str = "src_order") -> DataFrame:
    """The wide player-season table the scraper writes.

    After the pivot, each year, league and player keeps only the group with
    the smallest raw team text; then the team is folded.  Choosing the group
    is an aggregate of one row per group (``min_by`` on the team), so a player
    with many rows is combined before any shuffle.
    """
    return players_from_groups(leader_row_groups(screened, order), aliases)


def players_from_groups(groups: DataFrame, aliases: DataFrame) -> DataFrame:
    """Keep the smallest-raw-team pivot group per year, league and player, then fold the team."""
    ordering = F.struct(F.col("team").isNull(), F.col("team"))
    best = (groups.groupBy("year", "league", F.col("player").alias("player_name"))
                  .agg(F.min_by(F.struct("team", *vocab.PLAYER_STATS), ordering).alias("g")))
    wide = best.select("year", "league", "player_name", "g.*")
    return map_team(wide, aliases).select(
        "year", "league", "player_name", "team", *vocab.PLAYER_STATS)


def pivot_events_wide(events: DataFrame, report_map=vocab.REPORT_MAP) -> DataFrame:
    """One wide row per year, league, player and team with the twenty report stats.

    Rows with an unmapped label or a null player, team or value drop.  Each
    column takes the value of the row first by statistic text then entry_id,
    so ``ERA`` beats ``Earned Run Average`` and ``RBI`` beats ``Runs Batted In``.
    """
    col = map_values(F.col("statistic"), report_map)
    base = (events.select("year", "league", "player", "team", "statistic", "entry_id", "value",
                          col.alias("__col"))
                  .where(F.col("__col").isNotNull() & F.col("player").isNotNull()
                         & F.col("team").isNotNull() & F.col("value").isNotNull()))
    # The labels of one column are tried in text order, each taking its earliest
    # entry: the same as ordering by (statistic, entry_id), with numeric buffers
    # only, so the pivot runs as a hash aggregate.
    labels: dict[str, list[str]] = {}
    for label, c in report_map:
        labels.setdefault(c, []).append(label)
    aggs = [F.coalesce(*[F.min_by("value", F.when(F.col("statistic") == lb, F.col("entry_id")))
                         for lb in sorted(lbs)]).alias(c)
            for c, lbs in labels.items()]
    out = base.groupBy("year", "league", "player", "team").agg(*aggs)
    return out.withColumnRenamed("player", "player_name")


def player_seasons(players: DataFrame, events: DataFrame) -> DataFrame:
    """Merge the wide player table with the pivoted events (full outer on four keys).

    Stored player values win for the eight shared stats and the events fill
    their gaps; the other twelve stats come from the events.  A null key never
    matches.  The events are read and pivoted once, and keys repeated very
    often in the stored table are spread over several tasks
    (``split_hot_keys_join``), which adaptive execution can't do for an outer
    join.
    """
    keys = list(vocab.SEASON_KEY)
    wide = pivot_events_wide(events)
    ev = wide.select(*[F.col(k).alias(f"__w_{k}") for k in keys],
                     *[F.col(c).alias("ev_" + c) for c in vocab.REPORT_STATS])
    merged = split_hot_keys_join(players, ev, keys, [f"__w_{k}" for k in keys], "full_outer").select(
        *[F.coalesce(F.col(k), F.col(f"__w_{k}")).alias(k) for k in keys],
        *[(F.coalesce(F.col(c), F.col("ev_" + c)) if c in vocab.PLAYER_STATS else F.col("ev_" + c)).alias(c)
          for c in SEASON_STATS])
    return merged.withColumn("decade", decade_of(F.col("year")))


def pivot_player_best(events: DataFrame, report_map=vocab.REPORT_MAP) -> DataFrame:
    """Long form of each player's best value per report column, with its season count."""
    col = map_values(F.col("statistic"), report_map)
    base = (events.select("player", "year", "value", col.alias("stat"))
                  .where(F.col("stat").isNotNull() & F.col("player").isNotNull()
                         & F.col("value").isNotNull()))
    return base.groupBy("player", "stat").agg(
        F.max("value").alias("best"), F.countDistinct("year").alias("seasons"))


def _sql_pairs(pairs) -> str:
    return ", ".join(f"('{a}', '{b}')" for a, b in pairs)


# The wide pivot of the loaded long table in plain SQL over stat_events.
PIVOT_EVENTS_WIDE_SQL = f"""
WITH m(statistic, col) AS (VALUES {_sql_pairs(vocab.REPORT_MAP)}),
b AS (
  SELECT e.year, e.league, e.player, e.team, e.statistic, e.entry_id, e.value, m.col
  FROM stat_events e JOIN m ON e.statistic = m.statistic
  WHERE e.player IS NOT NULL AND e.team IS NOT NULL AND e.value IS NOT NULL
)
SELECT year, league, player AS player_name, team,
  {", ".join(f"FIRST(value ORDER BY statistic, entry_id) FILTER (WHERE col = '{c}') AS {c}" for c in WIDE_STATS)}
FROM b GROUP BY year, league, player, team
"""

# The merged player-season table in plain SQL (a real full outer join).
PLAYER_SEASONS_SQL = f"""
WITH w AS ({PIVOT_EVENTS_WIDE_SQL})
SELECT COALESCE(p.year, w.year) AS year, COALESCE(p.league, w.league) AS league,
       COALESCE(p.player_name, w.player_name) AS player_name, COALESCE(p.team, w.team) AS team,
       {", ".join(f"COALESCE(p.{c}, w.{c}) AS {c}" if c in vocab.PLAYER_STATS else f"w.{c} AS {c}"
                  for c in SEASON_STATS)},
       CAST(FLOOR(COALESCE(p.year, w.year) / 10) * 10 AS INTEGER) AS decade
FROM season_players p FULL OUTER JOIN w
  ON p.year = w.year AND p.league = w.league AND p.player_name = w.player_name AND p.team = w.team
"""

# Each player's best value and season count per report column.
PIVOT_PLAYER_BEST_SQL = f"""
WITH m(statistic, col) AS (VALUES {_sql_pairs(vocab.REPORT_MAP)})
SELECT e.player, m.col AS stat, MAX(e.value) AS best, COUNT(DISTINCT e.year) AS seasons
FROM stat_events e JOIN m ON e.statistic = m.statistic
WHERE e.player IS NOT NULL AND e.value IS NOT NULL
GROUP BY e.player, m.col
"""


def with_player_seasons(body: str) -> str:
    """Prefix SQL that reads ``player_seasons`` with its definition."""
    body = body.strip()
    cte = f"player_seasons AS ({PLAYER_SEASONS_SQL})"
    if body[:4].upper() == "WITH":
        return f"WITH {cte},{body[4:]}"
    return f"WITH {cte}\n{body}"
