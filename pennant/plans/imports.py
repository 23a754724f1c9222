"""Importing dropped CSV folders into typed tables.

A folder is a set of CSV files stored line by line (``import_lines``).  The
events and players files are required and cleaned; every file becomes a
table whose column types follow the half-parses rule.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pennant import vocab
from pennant.functions.numbers import NUMBER_PATTERN, parse_number
from pennant.functions.text import junk_player, strip_text
from pennant.operators.teams import map_team
from pennant.plans.storage import publication, published_path, write_verified
from pennant.session import stored
from pennant.sources.csv_lines import csv_scan

REQUIRED_FILES = ("events.csv", "players.csv")
# Columns the import adds to scanned lines; a file's column of the same name is read from its fields.
OWN_COLUMNS = ("folder", "file_name", "base", "line_no", "header", "fields")
# Partition column of the typed tables.
PARTITION = "import_folder"

log = logging.getLogger("pennant")


def with_file_parts(df: DataFrame) -> DataFrame:
    """Add ``folder`` and ``base`` (file name within the folder) from ``file_name``."""
    return (df.withColumn("folder", F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1))
              .withColumn("base", F.regexp_extract("file_name", r"([^/]*)$", 1)))


def ragged_files(scanned: DataFrame) -> DataFrame:
    """``file_name, ragged``: whether any line's field count differs from the header's."""
    return scanned.groupBy("file_name").agg(
        F.max((F.size("fields") != F.size("header")).cast("int")).cast("boolean").alias("ragged"))


def unusable_headers(scanned: DataFrame) -> DataFrame:
    """``file_name, unusable``: whether two columns of a file would have the same name, in any case, when stored."""
    names = F.transform(F.concat("header", F.array(F.lit(PARTITION))), F.lower)
    return scanned.groupBy("file_name").agg(
        F.max((F.size(F.array_distinct(names)) < F.size(names)).cast("int")).cast("boolean").alias("unusable"))


def field_counts(field: Column) -> list[Column]:
    """Aggregates that decide a column's type: its fields that are not null, that parse, and that parse to a fraction."""
    parsed = strip_text(field).rlike(NUMBER_PATTERN)
    value = F.when(parsed, strip_text(field).try_cast("double"))
    return [F.count(field).alias("non_null"), F.count_if(parsed).alias("parsed"), F.count_if(value % 1 != 0).alias("fractional")]


def half_parses() -> list[Column]:
    """``inferred_type, non_null, nulls_added`` of a column, from its ``field_counts``."""
    numeric = (F.col("parsed") >= 1) & (F.col("parsed") * 2 >= F.col("non_null"))
    kind = (F.when(numeric & (F.col("fractional") == 0), F.lit("BIGINT"))
             .when(numeric, F.lit("DOUBLE")).otherwise(F.lit("STRING")))
    return [kind.alias("inferred_type"), F.col("non_null").cast("bigint").alias("non_null"),
            F.when(numeric, F.col("non_null") - F.col("parsed")).otherwise(F.lit(0)).cast("bigint").alias("nulls_added")]


def infer_types(scanned: DataFrame) -> DataFrame:
    """Each column's type by the half-parses rule, over files without ragged lines.

    A column is numeric when at least one non-null field parses as a plain
    decimal (commas do not parse) and parsed fields are at least half of the
    non-null ones; BIGINT when every parsed value is whole, else DOUBLE;
    otherwise STRING.  ``nulls_added`` counts the non-null fields a numeric
    column turns to null.  ``position`` is 1-based.

    Fields are exploded with their position and counted per (file,
    position) in one combinable aggregate over all files at once; each cell
    also carries whether its line is ragged, so files with a ragged line are
    dropped from the per-column results instead of being filtered out of the
    lines first, and the lines are read once.
    """
    ragged_line = (F.size("fields") != F.size("header")).cast("int")
    cells = (scanned.select("file_name", "header", ragged_line.alias("ragged"),
                            F.posexplode("fields").alias("pos", "field"))
                    .withColumn("column_name", F.try_element_at(F.col("header"), (F.col("pos") + 1).cast("int"))))
    # column_name is fixed by (file, position), so grouping on it keeps the
    # same groups while carrying the name through a hash aggregate.
    stats = cells.groupBy("file_name", "pos", "column_name").agg(
        *field_counts(F.col("field")), F.max("ragged").alias("ragged"))
    ragged_files = stats.groupBy("file_name").agg(F.max("ragged").alias("file_ragged"))
    j = stats.join(ragged_files.where(F.col("file_ragged") == 0), "file_name", "left_semi")
    return j.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "column_name", *half_parses())


def header_field(name: str) -> Column:
    """The field of the column called ``name`` by the file's header, null when absent."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def clean_event_lines(scanned: DataFrame, aliases: DataFrame, within=("file_name",)) -> DataFrame:
    """Rows of events files cleaned as leader rows are: labels, players, numbers, teams, repeats.

    Keeps ``folder, header, fields`` and the columns of ``within``, the range in
    which repeats count as one, plus the six cleaned entry columns (value as a
    number, team folded).
    """
    ev = scanned.select(
        "folder", "file_name", "header", "fields",
        *[header_field(c).alias(c) for c in ("year", "league", "statistic", "player", "team", "value")])
    kept = ev.where(
        F.coalesce(F.col("statistic").isin(*vocab.VALID_STATS), F.lit(False))
        & ~junk_player(F.col("player"))
        & F.coalesce(parse_number(F.col("value")) != 0, F.lit(False)))
    kept = map_team(kept.withColumn("value", parse_number(F.col("value"))), aliases)
    keys = [*within, *vocab.ENTRY_COLUMNS]
    first = F.min(F.struct("header", "fields", "folder")).alias("r")
    return kept.groupBy(*keys).agg(first).select("r.folder", *keys, "r.header", "r.fields")


def clean_player_lines(scanned: DataFrame, aliases: DataFrame, within=("file_name",)) -> DataFrame:
    """Rows of players files: junk names dropped, teams folded, one row per season, league and name ``within`` a file."""
    pl = scanned.select("folder", "file_name", "header", "fields",
                        *[header_field(c).alias(c) for c in ("year", "league", "player_name", "team")])
    kept = map_team(pl.where(~junk_player(F.col("player_name"))), aliases)
    keys = [*within, "year", "league", "player_name"]
    first = F.min(F.struct("team", "header", "fields", "folder")).alias("r")
    return kept.groupBy(*keys).agg(first).select("r.folder", *keys, "r.team", "r.header", "r.fields")


def import_report(lines: DataFrame, aliases: DataFrame, scanned: DataFrame | None = None) -> DataFrame:
    """Per dropped file: ``folder, table_name, rows, error``.

    A folder without both required files reports an error for each of its
    files; a file with a ragged line reports an error; otherwise ``rows`` is
    what remains after its cleaner (events and players files) or its data
    line count.  All counts are aggregates over the whole drop at once.
    ``scanned`` saves splitting the lines again where the caller has done so.
    """
    if scanned is None:
        scanned = with_file_parts(csv_scan(lines))
    files = with_file_parts(lines.select("file_name").distinct())
    present = files.groupBy("folder").agg(
        *[F.max((F.col("base") == f).cast("int")).alias("has_" + f.split(".")[0]) for f in REQUIRED_FILES])
    ragged = ragged_files(scanned)
    data_rows = scanned.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    ev_rows = clean_event_lines(scanned.where(F.col("base") == "events.csv"), aliases).groupBy(
        "file_name").agg(F.count(F.lit(1)).alias("clean_rows"))
    pl_rows = clean_player_lines(scanned.where(F.col("base") == "players.csv"), aliases).groupBy(
        "file_name").agg(F.count(F.lit(1)).alias("clean_rows"))
    cleaned = ev_rows.unionByName(pl_rows)
    j = (files.join(present, "folder", "left").join(ragged, "file_name", "left")
              .join(unusable_headers(scanned), "file_name", "left")
              .join(data_rows, "file_name", "left").join(cleaned, "file_name", "left"))
    missing = (F.col("has_events") != 1) | (F.col("has_players") != 1)
    is_ragged = F.coalesce(F.col("ragged"), F.lit(False))
    cleaned_kind = F.col("base").isin(*REQUIRED_FILES)
    rows = F.when(cleaned_kind, F.coalesce(F.col("clean_rows"), F.lit(0))).otherwise(
        F.coalesce(F.col("data_rows"), F.lit(0)))
    error = (F.when(missing, F.lit("folder lacks events.csv or players.csv"))
              .when(is_ragged, F.lit("a line's field count differs from the header's"))
              .when(F.col("unusable"), F.lit("the header repeats a column name")))
    return j.select(
        "folder", F.regexp_replace("base", r"\.csv$", "").alias("table_name"),
        F.when(error.isNull(), rows).cast("bigint").alias("rows"), error.alias("error"))


def typed_field(field: Column, kind: str) -> Column:
    """A field as the inferred type; what doesn't parse in a numeric column is null."""
    text = field.cast("string")
    if kind == "STRING":
        return text
    number = parse_number(text, remove_commas=False)
    return number.try_cast("bigint") if kind == "BIGINT" else number


def typed_table(rows: DataFrame, types: list[tuple[str, str]]) -> DataFrame:
    """Cast a file's fields to the inferred ``(column_name, type)`` list.

    A column the cleaner already produced (a folded ``team``, a numeric
    ``value``) is taken from the cleaned rows instead of the raw field.
    """
    cols = []
    for i, (name, kind) in enumerate(types, start=1):
        cleaned = name in rows.columns and name not in OWN_COLUMNS
        cols.append(typed_field(F.col(name) if cleaned else F.try_element_at(F.col("fields"), F.lit(i)), kind).alias(name))
    return rows.select(F.col("folder").alias(PARTITION), *cols)


def write_typed_tables(scanned: DataFrame, report: DataFrame, aliases: DataFrame, target: str) -> None:
    """Write every file that ``report`` has without an error as a typed Parquet table below ``target``.

    Files that share a table name and inferred schema are written by one job,
    partitioned by folder, so the number of jobs follows the number of
    distinct schemas, not the number of files.  Every write is verified by
    reading its count back.  The table ``files`` says where each file went.
    """
    spark = scanned.sparkSession
    ok = report.where(F.col("error").isNull()).select("folder", "table_name")
    types = infer_types(scanned)
    schemas = (types.join(with_file_parts(types.select("file_name").distinct()), "file_name")
                    .withColumn("table_name", F.regexp_replace("base", r"\.csv$", ""))
                    .join(ok, ["folder", "table_name"], "left_semi")
                    .groupBy("file_name", "folder", "table_name")
                    .agg(F.array_sort(F.collect_list(F.struct("position", "column_name", "inferred_type"))).alias("cols")))
    place = F.concat(F.lit("tables/"), "table_name", F.lit("/schema="), F.substring(F.sha2(F.to_json("cols"), 256), 1, 16))
    write_verified(schemas.withColumn("path", place), f"{target}/files")
    schemas = spark.read.parquet(f"{target}/files")
    distinct = schemas.groupBy("path").agg(F.first("table_name").alias("table_name"), F.first("cols").alias("cols"),
                                           F.count(F.lit(1)).alias("files"))
    for r in distinct.orderBy("path").collect():
        table, cols = r["table_name"], [(c["column_name"], c["inferred_type"]) for c in r["cols"]]
        part = scanned.join(schemas.where(F.col("path") == r["path"]), "file_name", "left_semi")
        if table == "events":
            part = clean_event_lines(part, aliases)
        elif table == "players":
            part = clean_player_lines(part, aliases)
        written = write_verified(typed_table(part, cols), f"{target}/{r['path']}", [PARTITION])
        log.info("imported %s/%s: %d rows from %d files; columns %s", target, r["path"], written, r["files"],
                 ", ".join(c for c, _ in cols))


def write_import_tables(spark: SparkSession, lines: DataFrame, aliases: DataFrame, root: str) -> DataFrame:
    """Write every importable file as a typed Parquet table and return the import report.

    The tables and the report are published together as the newest version
    under ``root``; ``read_imported`` reads a file's table from there.
    """
    with publication(spark, root) as target:
        scanned = stored(with_file_parts(csv_scan(lines)), "csv_rows")
        write_verified(import_report(lines, aliases, scanned), f"{target}/report")
        report = spark.read.parquet(f"{target}/report")
        write_typed_tables(scanned, report, aliases, target)
    return report


def is_sound() -> Column:
    """Whether a scanned line has as many fields as its file's header."""
    return F.col("header").isNotNull() & (F.size("fields") == F.size("header"))


def without_malformed(scanned: DataFrame, quarantine: str) -> DataFrame:
    """The sound lines; the others are written to ``quarantine`` as they were dropped, with both field counts."""
    expected = F.when(F.col("header").isNotNull(), F.size("header"))
    write_verified(scanned.where(~is_sound()).select("file_name", "line_no", "line", expected.cast("long").alias("expected"),
                                                     F.size("fields").cast("long").alias("found")), quarantine)
    return scanned.where(is_sound()).drop("line")


def salvage_import_drops(lines: DataFrame, aliases: DataFrame, root: str) -> DataFrame:
    """Import the sound lines of every file, and set aside those whose field count differs from the header's.

    A file that an import refuses for a few malformed lines thus becomes a table
    of its other lines, cleaned and typed by these alone.  The tables, the
    ``quarantine`` and the ``report`` (the import report with the lines loaded
    and set aside in each file) are published together as the newest version
    under ``root``.  Returns the quarantine: each malformed line as it was
    dropped, with the field counts expected and found.  In a file without a
    header every line is malformed and ``expected`` is null.
    """
    spark = lines.sparkSession
    with publication(spark, root) as target:
        scanned = stored(with_file_parts(csv_scan(lines, "line")), "csv_rows")
        sound = is_sound()
        good = without_malformed(scanned, f"{target}/quarantine")
        counts = scanned.groupBy("folder", F.regexp_replace("base", r"\.csv$", "").alias("table_name")).agg(
            F.count_if(sound).alias("lines_loaded"), F.count_if(~sound).alias("lines_set_aside"))
        report = import_report(lines, aliases, good).join(counts, ["folder", "table_name"], "left")
        loaded = F.when(F.col("error").isNull(), F.coalesce("lines_loaded", F.lit(0))).otherwise(0)
        write_verified(report.withColumn("lines_loaded", loaded).fillna(0, ["lines_set_aside"]), f"{target}/report")
        write_typed_tables(good, spark.read.parquet(f"{target}/report"), aliases, target)
    return spark.read.parquet(f"{target}/quarantine")


def read_imported(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """The typed table of one dropped file (``folder/file.csv``) in the newest import under ``root``."""
    version = published_path(spark, root)
    place = spark.read.parquet(f"{version}/files").where(F.col("file_name") == file_name).first()
    if place is None:
        raise FileNotFoundError(f"{file_name} has no table in {version}")
    table = spark.read.parquet(f"{version}/{place.path}")
    types = StructType([StructField(PARTITION, StringType()) if f.name == PARTITION else f for f in table.schema])
    return spark.read.schema(types).parquet(f"{version}/{place.path}").where(F.col(PARTITION) == place.folder).drop(PARTITION)
