"""Relational steps shared by the queries: leader joins, group leaders, scaling, medians."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window



def player_match_summary(players: DataFrame, match_league: bool = False) -> DataFrame:
    """Aggregate the wide table to one row per (player_name, year[, league]).

    Leader entries join the wide table on player and year without league, so
    an entry repeats once per matching player row.  Reducing the wide side to
    its match count and sums first turns that many-to-many join into a
    many-to-one join with the same counts and means, and keeps a name listed
    thousands of times from multiplying rows in a shuffle.

    Columns: ``__player, __year, [__league,] __matches, __hr_sum, __hr_n, __rep``
    where ``__rep`` is the match with the smallest league (nulls last), used
    when one representative player row must be shown.
    """
    keys = [F.col("player_name").alias("__player"), F.col("year").alias("__year")]
    if match_league:
        keys.append(F.col("league").alias("__league"))
    rep_order = F.struct(F.col("league").isNull(), F.col("league"), F.col("home_runs").isNull(),
                         F.col("home_runs"), F.col("batting_avg").isNull(), F.col("batting_avg"))
    return (players.where(F.col("player_name").isNotNull() & F.col("year").isNotNull())
                   .groupBy(*keys)
                   .agg(F.count(F.lit(1)).alias("__matches"),
                        F.sum("home_runs").alias("__hr_sum"),
                        F.count("home_runs").alias("__hr_n"),
                        F.min_by(F.struct(F.col("league").alias("p_league"),
                                          F.col("home_runs").alias("p_home_runs"),
                                          F.col("batting_avg").alias("p_batting_avg")),
                                 rep_order).alias("__rep")))


def attach_player_summary(events: DataFrame, players: DataFrame) -> DataFrame:
    """Events left-joined to ``player_match_summary`` on player and year.

    ``__weight`` is the number of joined rows the entry stands for (its match
    count, or 1 when unmatched).
    """
    summary = player_match_summary(players)
    if "entry_id" in events.columns:
        # A (player, year) holding a large share of the entries is spread over
        # several tasks; entry ids are unique, so they place rows deterministically.
        j = split_hot_keys_join(events, summary, ["player", "year"], ["__player", "__year"], "left",
                                salt_by=["entry_id"])
    else:
        j = events.join(summary, (events.player == summary.__player) & (events.year == summary.__year), "left")
    return j.withColumn("__weight", F.coalesce(F.col("__matches"), F.lit(1)).cast("bigint"))


def group_leaders(df: DataFrame, keys: list[str], value: str, salt_by: list[str] | None = None,
                  tied: str = "tied") -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` of their group (ties kept), and how many do.

    ``tied`` names the column with the number of rows that share the lead.

    Written as an aggregate joined back on (keys, value) rather than a ranking
    window: rows are counted per value, the largest value keeps its count, and
    the join spreads a value holding a large share of the rows over several tasks (see
    ``split_hot_keys_join``; rows are placed by ``salt_by``, by default their
    file position or all columns).  Null keys and values never lead.
    """
    clean = df.where(F.col(value).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    counts = clean.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__rows"))
    best = counts.groupBy(*keys).agg(F.max(F.struct(value, "__rows")).alias("__best"))
    best = best.select(*[F.col(k).alias(f"__b_{k}") for k in keys], F.col("__best")[value].alias("__b_value"),
                       F.col("__best")["__rows"].alias(tied))
    return split_hot_keys_join(clean, best, [*keys, value], [*[f"__b_{k}" for k in keys], "__b_value"],
                               "inner", salt_by=salt_by, counts=counts).select(*df.columns, tied)


def minmax_scale(df: DataFrame, group: str, value: str, out: str = "scaled",
                 constant: float = 0.5) -> DataFrame:
    """``(v - min) / (max - min)`` within each group; ``constant`` for every row of a flat group."""
    w = Window.partitionBy(group)
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    scaled = (F.when(hi.isNull() | (hi <= lo), F.lit(constant))
               .otherwise((F.col(value) - lo) / (hi - lo)))
    return df.withColumn(out, scaled)


def weighted_median(counted: DataFrame, keys: list[str], value: str, weight: str,
                    out: str = "median") -> DataFrame:
    """Exact median per group of values given with their multiplicities.

    ``counted`` holds one row per (group, value) with its count in
    ``weight``.  A running sum over the distinct values, ordered, locates the
    middle position(s); for an even total the two middle values are averaged.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*keys)
    ranked = (counted.withColumn("__hi", F.sum(weight).over(w))
                     .withColumn("__n", F.sum(weight).over(wall))
                     .withColumn("__lo", F.col("__hi") - F.col(weight) + 1))
    lower = F.floor((F.col("__n") + 1) / 2)
    upper = F.ceil((F.col("__n") + 1) / 2)
    hit_lo = (F.col("__lo") <= lower) & (lower <= F.col("__hi"))
    hit_hi = (F.col("__lo") <= upper) & (upper <= F.col("__hi"))
    picked = ranked.where(hit_lo | hit_hi)
    return picked.groupBy(*keys).agg(
        ((F.max(F.when(hit_lo, F.col(value))) + F.max(F.when(hit_hi, F.col(value)))) / 2).alias(out))


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Rows are first counted per (group, value), a map-side combined
    aggregate, so a group holding a large share of the rows costs only as
    much as its distinct values.
    """
    counted = (df.where(F.col(value).isNotNull())
                 .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")))
    return weighted_median(counted, keys, value, "__c", out)


def with_row_key(df: DataFrame, name: str = "__row_key") -> DataFrame | None:
    """``df`` plus a stable per-row key from its source file position, or None.

    For data read from files, ``_metadata.file_path`` and
    ``_metadata.row_index`` identify every row, exact copies included, and
    stay the same when a task is retried.  Other inputs give None.
    """
    try:
        return df.withColumn(name, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    except AnalysisException:
        return None


def split_hot_keys_join(big: DataFrame, small: DataFrame, big_keys: list[str], small_keys: list[str],
                        how: str, salt_by: list[str] | None = None, rows_per_task: int = 2_000_000,
                        counts: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to ``small`` (at most one row per key) with hot keys spread over many tasks.

    A join whose small side is itself an aggregate cannot be split by
    adaptive execution, so a key holding a large share of ``big`` would land
    in one task.  Keys of ``big`` with more than ``rows_per_task`` rows (there
    are at most total / ``rows_per_task`` of them, so the list can be
    broadcast) get ``ceil(rows / rows_per_task)`` salt
    buckets: their big rows take a bucket from a hash of ``salt_by`` (a
    deterministic, preferably unique column, so a retried task reproduces
    the same placement), and their small row is repeated once per bucket.
    Other keys keep bucket 0.  Rows with a null key match nothing and are
    spread by the same hash.  The result equals the plain join, also for
    ``full_outer``.  ``counts`` (the keys and ``__rows``) saves counting the
    rows per key again where the caller has done so.

    Without ``salt_by``, rows are placed by their position in the source
    files when the input is a file scan (so even exact copies of one row
    spread out), else by a hash of all their columns.
    """
    drop_after = []
    if salt_by is None:
        keyed = with_row_key(big)
        if keyed is not None:
            big, salt_by, drop_after = keyed, ["__row_key"], ["__row_key"]
        else:
            salt_by = big.columns
    if counts is None:
        counts = big.groupBy(*[F.col(k) for k in big_keys]).agg(F.count(F.lit(1)).alias("__rows"))
    hot = (counts.where(F.col("__rows") > rows_per_task)
                 .select(*[F.col(k).alias(f"__h{i}") for i, k in enumerate(big_keys)],
                         F.ceil(F.col("__rows") / rows_per_task).cast("int").alias("__buckets")))
    hot_big = F.broadcast(hot)
    on_big = [big[k] == hot_big[f"__h{i}"] for i, k in enumerate(big_keys)]
    b = big.join(hot_big, on_big, "left")
    place = F.xxhash64(*[F.col(c) for c in salt_by])
    unmatched = reduce(or_, [F.col(k).isNull() for k in big_keys])
    salt = (F.when(unmatched, -1 - F.pmod(place, F.lit(1 << 20)))
             .when(F.col("__buckets").isNull(), F.lit(0))
             .otherwise(F.pmod(place, F.col("__buckets")))).cast("int")
    b = b.withColumn("__salt", salt).drop(*[f"__h{i}" for i in range(len(big_keys))], "__buckets")
    on_small = [small[k] == hot_big[f"__h{i}"] for i, k in enumerate(small_keys)]
    s = small.join(hot_big, on_small, "left")
    s = (s.withColumn("__salt_s", F.explode(F.when(F.col("__buckets").isNull(), F.array(F.lit(0)))
                                                .otherwise(F.sequence(F.lit(0), F.col("__buckets") - 1))))
          .withColumn("__copied", F.col("__buckets").isNotNull())
          .drop(*[f"__h{i}" for i in range(len(small_keys))], "__buckets"))
    cond = [b[bk] == s[sk] for bk, sk in zip(big_keys, small_keys)] + [b["__salt"] == s["__salt_s"]]
    joined = b.join(s, cond, how)
    if how == "full_outer":
        # A copied row belongs to a hot key, so it has matches, if not in this bucket.
        joined = joined.where(b["__salt"].isNotNull() | ~s["__copied"])
    return joined.drop("__salt", "__salt_s", "__copied", *drop_after)
