"""Reading the dropped CSV files of all folders together, by file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.functions.numbers import parse_number
from pennant.operators.teams import map_team
from pennant.plans.imports import (clean_event_lines, clean_player_lines, field_counts, half_parses, header_field, is_sound,
                                   typed_field, with_file_parts, without_malformed)
from pennant.plans.storage import publication, published_path, write_verified
from pennant.session import stored
from pennant.sources.csv_lines import csv_scan, split_fields

#: How a table's lines are cleaned, and the columns that cleaning fills.
CLEANERS = {"events": (clean_event_lines, ("team", "value")), "players": (clean_player_lines, ("team",))}


def with_table_name(lines: DataFrame) -> DataFrame:
    """Add the name of the table that a line's file feeds: the file name without its folder and ``.csv``."""
    return with_file_parts(lines).withColumn("table_name", F.regexp_replace("base", r"\.csv$", ""))


def merged_columns(lines: DataFrame, good: DataFrame) -> DataFrame:
    """Every column of every table, typed by all its fields in the sound lines ``good`` of all files.

    Columns go by their names in the header, whatever their order.  Of a name
    that a header repeats only the first column counts.  ``place`` is the
    column's first place in any header.
    """
    headers = with_table_name(lines.where("line_no = 1")).select(
        "table_name", "file_name", F.posexplode(F.array_distinct(split_fields(F.col("line")))).alias("place", "column_name"))
    named = headers.groupBy("table_name", "column_name").agg(
        F.min("place").alias("place"), F.countDistinct("file_name").alias("files"))
    cells = good.select("table_name", "header", F.posexplode("fields").alias("pos", "field")) \
        .withColumn("column_name", F.col("header")[F.col("pos")]) \
        .where(F.array_position("header", F.col("column_name")) == F.col("pos") + 1)
    fields = cells.groupBy("table_name", "column_name").agg(*field_counts(F.col("field")))
    taken = good.groupBy("table_name").agg(F.count("*").alias("lines"))
    return named.join(fields, ["table_name", "column_name"], "left").join(taken, "table_name", "left").fillna(0) \
        .select("table_name", "column_name", "files", "lines", *half_parses(), "place") \
        .select("table_name", "column_name", "files", "lines", "non_null", "inferred_type", "nulls_added", "place")


def storable_names(names: list[str]) -> list[str]:
    """Names under which columns can be stored together: none empty, none equal to an earlier one in any case."""
    taken, out = set(), []
    for name in names:
        unique, n = name or "unnamed", 1
        while unique.lower() in taken:
            n += 1
            unique = f"{name or 'unnamed'} ({n})"
        taken.add(unique.lower())
        out.append(unique)
    return out


def merge_import_drops(lines: DataFrame, aliases: DataFrame, root: str) -> DataFrame:
    """Combine the files of the same name in all folders into one typed table each.

    Lines whose field count differs from their header's go to ``quarantine``;
    events and players are cleaned as in a normal import, with repeats in
    different folders counting as one.  All tables, the quarantine, the
    ``columns`` and the list of ``tables`` are published together as the newest
    version under ``root``; ``read_merged`` reads a table.  Returns the columns
    of all tables: the files that have each, the lines taken, and its type.

    One write runs for each different file name, of which there are few.
    """
    spark = lines.sparkSession
    with publication(spark, root) as target:
        good = without_malformed(stored(with_table_name(csv_scan(lines, "line")), "csv_rows"), f"{target}/quarantine")
        write_verified(merged_columns(lines, good), f"{target}/columns")
        columns = spark.read.parquet(f"{target}/columns")
        of_table = columns.groupBy("table_name").agg(
            F.array_sort(F.collect_list(F.struct("place", "column_name", "inferred_type"))).alias("columns"))
        written = []
        for n, table in enumerate(of_table.orderBy("table_name").collect()):
            rows, cleaned = good.where(F.col("table_name") == table.table_name), ()
            if table.table_name in CLEANERS:
                clean, cleaned = CLEANERS[table.table_name]
                rows = clean(rows, aliases, within=())
            names = [c.column_name for c in table["columns"]]
            typed = rows.select(*[
                typed_field(F.col(c.column_name) if c.column_name in cleaned else header_field(c.column_name), c.inferred_type).alias(name)
                for c, name in zip(table["columns"], storable_names(names))])
            written.append((table.table_name, f"tables/{n:05d}", write_verified(typed, f"{target}/tables/{n:05d}")))
        write_verified(spark.createDataFrame(written, "table_name string, path string, rows long").coalesce(1), f"{target}/tables_written")
    return columns.drop("place")


def read_merged(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table (``events`` for the files ``events.csv``) of the newest merge under ``root``."""
    version = published_path(spark, root)
    found = spark.read.parquet(f"{version}/tables_written").where(F.col("table_name") == table).first()
    if found is None:
        raise KeyError(f"no table {table!r} in {version}")
    return spark.read.parquet(f"{version}/{found.path}")


def club_records_and_leads(lines: DataFrame, entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each club's season record from the dropped standings beside the leads of its players.

    ``entries`` are cleaned leader entries.  ``leads`` counts the different
    pairs of player and statistic.  Where files disagree on a club's season,
    every version has a row, and ``records`` says how many there are.
    """
    club = ["year", "league", "team"]
    scanned = with_file_parts(csv_scan(lines)).where((F.col("base") == "standings.csv") & is_sound())
    found = map_team(scanned.select(*[header_field(c).alias(c) for c in (*club, "wins", "losses")]), aliases)
    year = parse_number(F.col("year"))
    records = found.select(F.when(year % 1 == 0, year.try_cast("int")).alias("year"), "league", "team",
                           *[parse_number(F.col(c)).alias(c) for c in ("wins", "losses")]).dropna().distinct()
    versions = records.groupBy(*club).agg(F.count("*").alias("records"))
    leads = entries.groupBy(*club).agg(F.countDistinct("player", "statistic").alias("leads"))
    games = F.col("wins") + F.col("losses")
    return records.join(versions, club).join(leads, club, "left").select(
        *club, "wins", "losses", F.when(games != 0, F.col("wins") / games).alias("pct"),
        F.coalesce("leads", F.lit(0)).alias("leads"), "records")
