"""Folding printed team names to franchises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.text import empty_to_null, strip_text
from pennant.session import checkpoint_root


def team_key(c: Column) -> Column:
    """The lookup key of a team cell: whitespace stripped, empty as null."""
    return empty_to_null(strip_text(c))


def map_team(df: DataFrame, aliases: DataFrame, column: str = "team",
             output: str | None = None) -> DataFrame:
    """Replace ``column`` by its franchise: strip, empty -> null, exact alias -> franchise.

    One step only: a franchise that is itself an alias is not followed (see
    ``alias_closure`` for the full walk).  Names that are not aliases (bare
    cities, joined teams, other case) pass through stripped.

    The alias table is joined, not collected: Spark broadcasts it when its
    stored size is under the broadcast threshold and shuffles otherwise.
    Aliases are unique, so the join never multiplies rows.
    """
    key = "__team_key"
    amap = aliases.select(F.col("alias").alias("__alias"), F.col("franchise").alias("__franchise"))
    out = output or column
    return (df.withColumn(key, team_key(F.col(column)))
              .join(amap, F.col(key) == F.col("__alias"), "left")
              .withColumn(out, F.coalesce(F.col("__franchise"), F.col(key)))
              .drop(key, "__alias", "__franchise"))


def team_counts(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct raw team text with its franchise and row count.

    Rows are counted first (a map-side combined aggregate), so the alias join
    only touches one row per distinct text.
    """
    counted = rows.groupBy(F.col("team").alias("raw_team")).agg(F.count(F.lit(1)).alias("rows"))
    mapped = map_team(counted.withColumn("team", F.col("raw_team")), aliases)
    return mapped.select("raw_team", "team", "rows")


def bare_names(aliases: DataFrame) -> DataFrame:
    """(name, franchise) for every text that may stand for a franchise, in lower case.

    These are the aliases, the franchises, and an alias' first words (a bare
    city), so "starts with" becomes an equality join.
    """
    words = F.split(F.lower("alias"), " ")
    openings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    return aliases.select("franchise", F.explode(F.concat(openings, F.array(F.lower("franchise")))).alias("name")) \
        .select("name", "franchise").distinct()


def team_map_gaps(tables: list[DataFrame], aliases: DataFrame) -> DataFrame:
    """Team names in ``tables`` that ``aliases`` lacks: ``team, rows, candidates``.

    A text that joins several clubs by `` / `` names each of them.  ``rows``
    counts the rows that name the team, and ``candidates`` lists the franchises
    it may belong to (null if none).  Texts are counted before they are split,
    so the work after the first pass follows the number of different texts.
    """
    texts = [df.groupBy("team").agg(F.count("*").alias("n")) for df in tables]
    counted = texts[0]
    for other in texts[1:]:
        counted = counted.unionByName(other)
    clubs = F.array_distinct(F.transform(F.split("team", " / "), strip_text))
    named = counted.select(F.explode(clubs).alias("team"), "n").where("team != ''") \
        .groupBy("team").agg(F.sum("n").alias("rows"))
    known = aliases.select(F.explode(F.array("alias", "franchise")).alias("team")).distinct()
    gaps = named.join(known, "team", "left_anti")
    found = gaps.join(bare_names(aliases), F.lower("team") == F.col("name"), "left").groupBy("team", "rows") \
        .agg(F.array_sort(F.collect_set("franchise")).alias("franchises"))
    return found.select("team", "rows", F.when(F.size("franchises") > 0, F.array_join("franchises", ", ")).alias("candidates"))


def alias_closure(aliases: DataFrame) -> DataFrame:
    """Follow alias -> franchise until a name that is not an alias.

    Pointer doubling: each round joins the jump table with itself, doubling the
    path length it covers, so ``ceil(log2(n)) + 1`` rounds cover any chain of an
    ``n``-alias table.  A walk that enters a cycle ends on the cycle's smallest
    name with null steps.  Every round is a distributed join; nothing is
    collected but the alias count.

    Returns ``alias, final, steps``.
    """
    edges = aliases.groupBy("alias").agg(F.min("franchise").alias("franchise"))
    n = edges.count()
    rounds = max(1, (max(n, 1) - 1).bit_length() + 1)
    names = edges.select(F.col("alias").alias("name"))
    # jump: from each alias, the node reached after `length` steps (or earlier at
    # a terminal), the steps actually taken, whether it stopped, and the
    # smallest alias passed through.
    jump = (edges.join(names, edges.franchise == names.name, "left")
                 .select(F.col("alias").alias("src"), F.col("franchise").alias("dst"),
                         F.lit(1).alias("steps"), F.col("name").isNull().alias("done"),
                         F.col("alias").alias("path_min")))
    for i in range(rounds):
        nxt = jump.select(F.col("src").alias("n_src"), F.col("dst").alias("n_dst"),
                          F.col("steps").alias("n_steps"), F.col("done").alias("n_done"),
                          F.col("path_min").alias("n_min"))
        j = jump.join(nxt, (~jump.done) & (jump.dst == nxt.n_src), "left")
        jump = j.select(
            "src",
            F.when(j.done, j.dst).otherwise(j.n_dst).alias("dst"),
            F.when(j.done, j.steps).otherwise(j.steps + j.n_steps).alias("steps"),
            F.when(j.done, F.lit(True)).otherwise(j.n_done).alias("done"),
            F.when(j.done, j.path_min).otherwise(F.least(j.path_min, j.n_min)).alias("path_min"),
        )
        if (i + 1) % 4 == 0:
            # Cut the lineage so a lost executor recomputes a few rounds, not all.
            checkpoint_root(aliases.sparkSession)
            jump = jump.checkpoint()
    # Walks still not done after covering more than n steps are caught in a
    # cycle; dst is then a node on it, and its own window minimum covers the
    # whole cycle.
    on_cycle = jump.select(F.col("src").alias("c_src"), F.col("path_min").alias("cycle_min"))
    res = jump.join(on_cycle, (~jump.done) & (jump.dst == on_cycle.c_src), "left")
    return res.select(
        F.col("src").alias("alias"),
        F.when(res.done, res.dst).otherwise(res.cycle_min).alias("final"),
        F.when(res.done, res.steps).cast("int").alias("steps"),
    )
