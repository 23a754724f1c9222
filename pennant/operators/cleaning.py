"""Screening and cleaning of leader rows and the loaded tables.

All de-duplication here is an aggregation (``groupBy`` + ``min``/``min_by``),
never a window or ``dropDuplicates``: aggregations combine on the map side, so
a key that holds a large share of the rows is reduced before the shuffle, and
the surviving row is chosen deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant import vocab
from pennant.functions.numbers import parse_number
from pennant.functions.text import junk_player
from pennant.operators.teams import map_team

LEADER_COLUMNS = ("src_order", "year", "league", "statistic", "player", "team", "value")
EVENT_COLUMNS = ("entry_id", "year", "league", "statistic", "player", "team", "value", "loaded_at")
PLAYER_COLUMNS = ("year", "league", "player_name", "team") + vocab.PLAYER_STATS


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    """Rows whose ``keys`` are all present (year, statistic and player for entries)."""
    return df.dropna(subset=list(keys))


def screen_condition(statistic: Column, player: Column, value: Column,
                     junk_stats=vocab.JUNK_STATS) -> Column:
    """True for a row a leader page reader keeps.

    Statistic, player and value must be non-empty; the statistic must not be a
    header word (case-insensitive), a navigation or section marker, or a
    division header; the player must not be all digits or the roster
    placeholder; the value must be a number other than 0.
    """
    header = F.lower(statistic).isin(*vocab.HEADER_WORDS)
    nav = F.lit(False)
    for marker in vocab.NAV_MARKERS:
        nav = nav | statistic.contains(marker)
    keep = (
        (statistic != "") & (player != "") & (value != "")
        & ~header & ~nav & ~statistic.isin(*junk_stats)
        & ~junk_player(player)
        & (F.coalesce(parse_number(value), F.lit(0.0)) != 0)
    )
    return F.coalesce(keep, F.lit(False))


def screen_raw_rows(rows: DataFrame) -> DataFrame:
    """Drop header, navigation, junk-player and non-numeric rows; value stays text."""
    return rows.where(screen_condition(F.col("statistic"), F.col("player"), F.col("value")))


def rejection_reason(statistic: Column, player: Column, value: Column,
                     valid_stats=vocab.VALID_STATS) -> Column:
    """The first leaders-cleaning test a row fails, or null when it passes."""
    number = parse_number(value)
    return (F.when(~F.coalesce(statistic.isin(*valid_stats), F.lit(False)), F.lit("bad_label"))
             .when(junk_player(player), F.lit("junk_player"))
             .when(number.isNull(), F.lit("bad_value"))
             .when(number == 0, F.lit("zero_value")))


def quarantine_rejected_rows(rows: DataFrame) -> DataFrame:
    """Raw rows the leaders cleaning rejects, each with the first failing test."""
    reason = rejection_reason(F.col("statistic"), F.col("player"), F.col("value"))
    return (rows.select(*[F.col(c) for c in LEADER_COLUMNS], reason.alias("reason"))
                .where(F.col("reason").isNotNull()))


def valid_entries(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows passing the leaders tests, value as a number and team folded."""
    kept = rows.where(rejection_reason(F.col("statistic"), F.col("player"), F.col("value")).isNull())
    kept = kept.withColumn("value", parse_number(F.col("value")))
    return map_team(kept, aliases)


def build_leaders(rows: DataFrame, aliases: DataFrame, order: str = "src_order") -> DataFrame:
    """Clean raw leader rows into the typed long leaders table.

    A row stays when its statistic is exactly a valid label, its player is not
    junk and its value is a number other than 0.  Team goes through the team
    map; rows then equal in year, league, statistic, player, team and value
    (null equal to null) become one row carrying the smallest ``order``.
    """
    entries = valid_entries(rows, aliases)
    keys = list(vocab.ENTRY_COLUMNS)
    out = entries.groupBy(*keys).agg(F.min(order).alias(order))
    return out.select(order, *keys)


def valid_loaded_entries(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Loaded entries with a valid label, no junk player and a value other than 0, team folded."""
    return map_team(events.where(
        F.coalesce(F.col("statistic").isin(*vocab.VALID_STATS), F.lit(False))
        & ~junk_player(F.col("player"))
        & F.col("value").isNotNull() & (F.col("value") != 0)), aliases)


def clean_events(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean the loaded long table: valid labels, no junk players, non-zero values, folded teams.

    Rows equal in the six entry columns become one, carrying the smallest
    ``entry_id`` and that row's ``loaded_at``.  Cleaning the result again
    changes nothing.
    """
    return dedup_exact(valid_loaded_entries(events, aliases))


def dedup_exact(events: DataFrame) -> DataFrame:
    """One row per distinct entry (six columns, null equal to null): the smallest entry_id."""
    keys = list(vocab.ENTRY_COLUMNS)
    # min and min_by keep fixed-width buffers, so Spark can use hash aggregation.
    out = events.groupBy(*keys).agg(F.min("entry_id").alias("entry_id"),
                                    F.min_by("loaded_at", "entry_id").alias("loaded_at"))
    return out.select("entry_id", *keys, "loaded_at")


def dedup_keyed(players: DataFrame, key=vocab.PLAYER_KEY) -> DataFrame:
    """One whole row per key (exact text, null a key of its own).

    The survivor is the smallest row by its remaining columns, which makes the
    choice deterministic and lets the aggregate combine map-side.
    """
    rest = [c for c in players.columns if c not in key]
    out = players.groupBy(*key).agg(F.min(F.struct(*rest)).alias("row"))
    return out.select(*[F.col(c) for c in key], "row.*").select(*players.columns)


def clean_players(players: DataFrame, aliases: DataFrame) -> DataFrame:
    """Drop junk names, fold teams, keep one whole row per year, league and name."""
    kept = players.where(~junk_player(F.col("player_name")))
    kept = map_team(kept, aliases)
    return dedup_keyed(kept.select(*PLAYER_COLUMNS))


def row_count_report(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``table_name, rows_before, rows_after, rows_removed``.

    Both counts come from a single aggregate over a tagged union, so the
    report is lazy and needs no join.
    """
    tagged = (before.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
              .unionByName(after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
    return counted_report(table_name, tagged, F.sum("b"), F.sum("a"))


def counted_report(table_name: str, rows: DataFrame, before: Column, after: Column) -> DataFrame:
    """``row_count_report`` with both counts given as aggregates over ``rows``."""
    agg = rows.agg(F.coalesce(before, F.lit(0)).cast("bigint").alias("rows_before"),
                   F.coalesce(after, F.lit(0)).cast("bigint").alias("rows_after"))
    return agg.select(F.lit(table_name).alias("table_name"), "rows_before", "rows_after",
                      (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


# Whitespace as Python's str.strip() sees it, as a regular-expression class for SQL.
SQL_SPACE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]"
SQL_STRIP = f"'^{SQL_SPACE}+|{SQL_SPACE}+$'"


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# The cleaned long table in plain SQL over stat_events and team_aliases.
CLEAN_EVENTS_SQL = f"""
WITH k AS (
  SELECT *, NULLIF(REGEXP_REPLACE(team, {SQL_STRIP}, '', 'g'), '') AS team_key
  FROM stat_events
  WHERE statistic IN ({_sql_list(vocab.VALID_STATS)})
    AND player IS NOT NULL AND player <> '' AND NOT REGEXP_FULL_MATCH(player, '[0-9]+')
    AND player <> 'Team | Roster' AND value IS NOT NULL AND value <> 0
)
SELECT MIN(k.entry_id) AS entry_id, k.year, k.league, k.statistic, k.player,
       COALESCE(a.franchise, k.team_key) AS team, k.value,
       ARG_MIN(k.loaded_at, k.entry_id) AS loaded_at
FROM k LEFT JOIN team_aliases a ON a.alias = k.team_key
GROUP BY k.year, k.league, k.statistic, k.player, COALESCE(a.franchise, k.team_key), k.value
"""


def with_clean_events(body: str) -> str:
    """Prefix SQL that reads ``clean_events`` with its definition as a common table expression."""
    body = body.strip()
    cte = f"clean_events AS ({CLEAN_EVENTS_SQL})"
    if body[:4].upper() == "WITH":
        return f"WITH {cte},{body[4:]}"
    return f"WITH {cte}\n{body}"


# Rows the page screen keeps, in plain SQL over leader_rows.
_NUM = f"REGEXP_REPLACE(REPLACE(value, ',', ''), {SQL_STRIP}, '', 'g')"
_NUMBER_RE = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
SCREEN_RAW_ROWS_SQL = f"""
SELECT src_order, year, league, statistic, player, team, value, scraped_at
FROM leader_rows
WHERE statistic <> '' AND player <> '' AND value <> ''
  AND LOWER(statistic) NOT IN ({_sql_list(vocab.HEADER_WORDS)})
  AND {" AND ".join(f"POSITION('{m}' IN statistic) = 0" for m in vocab.NAV_MARKERS)}
  AND statistic NOT IN ({_sql_list(vocab.JUNK_STATS)})
  AND NOT REGEXP_FULL_MATCH(player, '[0-9]+') AND player <> 'Team | Roster'
  AND REGEXP_MATCHES({_NUM}, '{_NUMBER_RE}')
  AND TRY_CAST({_NUM} AS DOUBLE) <> 0
"""

# The leaders table built from raw rows, in plain SQL.
BUILD_LEADERS_SQL = f"""
WITH k AS (
  SELECT src_order, year, league, statistic, player,
         NULLIF(REGEXP_REPLACE(team, {SQL_STRIP}, '', 'g'), '') AS team_key,
         CASE WHEN REGEXP_MATCHES({_NUM}, '{_NUMBER_RE}') THEN TRY_CAST({_NUM} AS DOUBLE) END AS v
  FROM leader_rows
  WHERE statistic IN ({_sql_list(vocab.VALID_STATS)})
    AND player IS NOT NULL AND player <> '' AND NOT REGEXP_FULL_MATCH(player, '[0-9]+')
    AND player <> 'Team | Roster'
)
SELECT MIN(k.src_order) AS src_order, k.year, k.league, k.statistic, k.player,
       COALESCE(a.franchise, k.team_key) AS team, k.v AS value
FROM k LEFT JOIN team_aliases a ON a.alias = k.team_key
WHERE k.v IS NOT NULL AND k.v <> 0
GROUP BY k.year, k.league, k.statistic, k.player, COALESCE(a.franchise, k.team_key), k.v
"""

# Raw rows the leaders cleaning rejects, with the first failing test.
QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT src_order, year, league, statistic, player, team, value,
    CASE WHEN statistic IS NULL OR statistic NOT IN ({_sql_list(vocab.VALID_STATS)}) THEN 'bad_label'
         WHEN player IS NULL OR player = '' OR REGEXP_FULL_MATCH(player, '[0-9]+')
              OR player = 'Team | Roster' THEN 'junk_player'
         WHEN NOT REGEXP_MATCHES({_NUM}, '{_NUMBER_RE}') THEN 'bad_value'
         WHEN TRY_CAST({_NUM} AS DOUBLE) = 0 THEN 'zero_value' END AS reason
  FROM leader_rows
) WHERE reason IS NOT NULL
"""

# Repeated entries of the loaded long table removed, earliest load kept.
DEDUP_EXACT_SQL = """
SELECT MIN(entry_id) AS entry_id, year, league, statistic, player, team, value,
       ARG_MIN(loaded_at, entry_id) AS loaded_at
FROM stat_events GROUP BY year, league, statistic, player, team, value
"""

# The number each raw value reads as.
COERCE_NUMERIC_SQL = f"""
SELECT src_order, value,
       CASE WHEN REGEXP_MATCHES({_NUM}, '{_NUMBER_RE}') THEN TRY_CAST({_NUM} AS DOUBLE) END AS number
FROM leader_rows
"""

# Every raw team text with its franchise and row count.
NORMALIZE_TEAM_SQL = f"""
WITH r AS (
  SELECT team AS raw_team, NULLIF(REGEXP_REPLACE(team, {SQL_STRIP}, '', 'g'), '') AS team_key,
         COUNT(*) AS rows
  FROM leader_rows GROUP BY team
)
SELECT r.raw_team, COALESCE(a.franchise, r.team_key) AS team, r.rows
FROM r LEFT JOIN team_aliases a ON a.alias = r.team_key
"""

# Unmapped team names in plain SQL, comparing every gap with every alias.
TEAM_MAP_GAPS_SQL = f"""
WITH texts AS (
  SELECT team FROM leader_rows UNION ALL SELECT team FROM stat_events UNION ALL SELECT team FROM season_players
), numbered AS (SELECT ROW_NUMBER() OVER () AS row_id, team FROM texts),
parts AS (
  SELECT DISTINCT row_id, REGEXP_REPLACE(UNNEST(STRING_SPLIT(team, ' / ')), {SQL_STRIP}, '', 'g') AS team FROM numbered
), gaps AS (
  SELECT team, COUNT(*) AS rows FROM parts
  WHERE team <> '' AND team NOT IN (SELECT alias FROM team_aliases UNION SELECT franchise FROM team_aliases)
  GROUP BY team
)
SELECT g.team, g.rows, STRING_AGG(DISTINCT a.franchise, ', ' ORDER BY a.franchise) AS candidates
FROM gaps g LEFT JOIN team_aliases a
  ON LOWER(g.team) IN (LOWER(a.alias), LOWER(a.franchise)) OR STARTS_WITH(LOWER(a.alias), LOWER(g.team) || ' ')
GROUP BY g.team, g.rows
"""

_PLAYER_SLUGS = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in vocab.INGEST_STATS.items())
_FIG = f"REGEXP_REPLACE(value, {SQL_STRIP}, '', 'g')"

# Pivot groups (year, league, player, raw team) of screened rows, before keeping one per key.
PLAYER_GROUPS_SQL = f"""
WITH s AS ({SCREEN_RAW_ROWS_SQL}),
b AS (
  SELECT year, league, player, team, src_order,
         CASE REGEXP_REPLACE(REGEXP_REPLACE(LOWER(statistic), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')
              {_PLAYER_SLUGS} END AS col,
         CASE WHEN REGEXP_MATCHES({_FIG}, '{_NUMBER_RE}') THEN TRY_CAST({_FIG} AS DOUBLE) END AS fig
  FROM s
)
SELECT year, league, player, team,
  {", ".join(f"FIRST(fig ORDER BY src_order) FILTER (WHERE col = '{c}') AS {c}" for c in vocab.PLAYER_STATS)}
FROM b WHERE col IS NOT NULL AND fig IS NOT NULL
GROUP BY year, league, player, team
"""

# The wide player table built from raw rows.
BUILD_PLAYERS_SQL = f"""
WITH g AS ({PLAYER_GROUPS_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year, league, player ORDER BY team) AS rn FROM g),
k AS (SELECT *, NULLIF(REGEXP_REPLACE(team, {SQL_STRIP}, '', 'g'), '') AS team_key FROM r WHERE rn = 1)
SELECT k.year, k.league, k.player AS player_name, COALESCE(a.franchise, k.team_key) AS team,
       {", ".join(f"k.{c}" for c in vocab.PLAYER_STATS)}
FROM k LEFT JOIN team_aliases a ON a.alias = k.team_key
"""

# Rows before and after cleaning for the leaders and players tables.
CLEANING_AUDIT_SQL = f"""
SELECT 'leaders' AS table_name, (SELECT COUNT(*) FROM leader_rows) AS rows_before,
       (SELECT COUNT(*) FROM ({BUILD_LEADERS_SQL})) AS rows_after,
       (SELECT COUNT(*) FROM leader_rows) - (SELECT COUNT(*) FROM ({BUILD_LEADERS_SQL})) AS rows_removed
UNION ALL
SELECT 'players', (SELECT COUNT(*) FROM ({PLAYER_GROUPS_SQL})), (SELECT COUNT(*) FROM ({BUILD_PLAYERS_SQL})),
       (SELECT COUNT(*) FROM ({PLAYER_GROUPS_SQL})) - (SELECT COUNT(*) FROM ({BUILD_PLAYERS_SQL}))
"""
