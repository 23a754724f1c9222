"""Writing and publishing tables.

Nothing here deletes or overwrites data.  Every write goes to a folder that
does not exist yet and is verified by reading its row count back.  A table
that is "replaced" is published as a new immutable version beside the old
ones (``<root>/v=<time>-<id>``); readers pick the newest complete version, so
they see the old table or the new one, never a mix, and old versions stay
until an operator retires them.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pennant import vocab
from pennant.operators.cleaning import build_leaders, counted_report, row_count_report, screen_raw_rows
from pennant.operators.relations import split_hot_keys_join
from pennant.operators.reshape import build_players, leader_row_groups, players_from_groups
from pennant.sources import tables
from pennant.sources.html_rows import latest_fetches, page_cells

log = logging.getLogger("pennant")


def write_verified(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   fmt: str = "parquet", **options) -> int:
    """Write ``df`` to the new folder ``path`` and check the stored count equals the written count.

    The folder must not exist (the write fails rather than replace data).
    The written count is observed during the write itself, so the input is
    not computed twice.
    """
    obs = Observation("written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    w = observed.write.mode("errorifexists").options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)
    written = obs.get["rows"]
    reader = df.sparkSession.read.options(**options).format(fmt)
    stored = reader.load(path).count()
    if stored != written:
        raise RuntimeError(f"{path}: stored {stored} rows but wrote {written}")
    return written


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root``, or None."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(name)
    return f"{root.rstrip('/')}/{max(done)}" if done else None


def new_version_path(root: str) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    return f"{root.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                    fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its folder."""
    path = new_version_path(root)
    write_verified(df, path, partition_by, fmt, **options)
    return path


@contextmanager
def publication(spark: SparkSession, root: str) -> Iterator[str]:
    """The folder of a new version that holds several tables.

    Its marker is written when the block ends without an error, so readers see
    all tables of one run or all of the run before, never some of each.
    """
    folder = new_version_path(root)
    yield folder
    marker, fs = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(marker, False).close()


def published_path(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete version under ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return path


def read_published(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The newest version of the table at ``root``, or of one ``table`` of several published together."""
    path = published_path(spark, root)
    return spark.read.parquet(f"{path}/{table}" if table else path)


class CleaningCounts:
    """Row counts of one cleaning step, gathered while the cleaned rows are computed.

    ``track`` attaches observations to the input and output; after any action
    on the returned output, ``report()`` gives the counts without another pass.
    """

    def __init__(self, name: str):
        self.name = name
        self._before = Observation(f"{name}_before")
        self._after = Observation(f"{name}_after")

    def track(self, before: DataFrame, clean) -> DataFrame:
        observed_in = before.observe(self._before, F.count(F.lit(1)).alias("rows"))
        return clean(observed_in).observe(self._after, F.count(F.lit(1)).alias("rows"))

    def report(self) -> dict:
        b, a = self._before.get["rows"], self._after.get["rows"]
        out = {"table_name": self.name, "rows_before": b, "rows_after": a, "rows_removed": b - a}
        log.info("%s: %d rows before cleaning, %d after, %d removed", self.name, b, a, b - a)
        return out


def store_leaders(rows: DataFrame, aliases: DataFrame, root: str, counts: CleaningCounts) -> DataFrame:
    """Build the leaders table from raw rows and publish it as the newest version under ``root``."""
    path = publish_version(counts.track(rows, lambda r: build_leaders(r, aliases)), root)
    counts.report()
    return rows.sparkSession.read.parquet(path)


def store_players(rows: DataFrame, aliases: DataFrame, root: str, counts: CleaningCounts) -> DataFrame:
    """Build the wide player table from screened raw rows and publish it as the newest version under ``root``.

    The counts are of pivoted groups before and after de-duplication by key.
    """
    groups = leader_row_groups(screen_raw_rows(rows))
    path = publish_version(counts.track(groups, lambda g: players_from_groups(g, aliases)), root)
    counts.report()
    return rows.sparkSession.read.parquet(path)


def cleaning_audit(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows before and after cleaning for the leaders and players tables built from raw rows."""
    leaders = row_count_report("leaders", rows, build_leaders(rows, aliases))
    # The players table has one row for each key of the pivoted groups.
    keys = leader_row_groups(screen_raw_rows(rows)).groupBy("year", "league", "player").agg(
        F.count(F.lit(1)).alias("groups"))
    return leaders.unionByName(counted_report("players", keys, F.sum("groups"), F.count(F.lit(1))))


def write_leaders_by_year(leaders: DataFrame, root: str) -> DataFrame:
    """Publish the leaders table with one folder per season and return the table read back.

    Rows are range-partitioned on (year, src_order) before the write, so a
    large season spreads over several tasks while each task writes few season
    folders, and are sorted by statistic and player inside each file so the
    row-group statistics let lookups by player, team or statistic skip data.
    A read filtered on year touches only that year's folder.
    """
    cols = leaders.columns
    laid_out = (leaders.repartitionByRange("year", "src_order")
                       .sortWithinPartitions("year", "statistic", "player", "team"))
    path = publish_version(laid_out, root, partition_by=["year"])
    return leaders.sparkSession.read.parquet(path).select(*cols)


def export_leaders_csv(leaders: DataFrame, root: str) -> DataFrame:
    """Publish the leaders table (without src_order) as headed CSV and return it read back as text.

    Fields holding a comma or quote are quoted with inner quotes doubled; a
    null team is an empty field.
    """
    out = leaders.select(*vocab.ENTRY_COLUMNS)
    opts = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    path = publish_version(out, root, fmt="csv", **opts)
    schema = ", ".join(f"{c} string" for c in vocab.ENTRY_COLUMNS)
    return leaders.sparkSession.read.options(**opts).schema(schema).csv(path)


def upsert_season_players(stored: DataFrame, fresh: DataFrame, root: str | None = None) -> DataFrame:
    """Replace stored rows whose (year, league, player_name) has a fresh row; keep all others.

    Stored rows without a fresh key stay exactly as they are (repeated keys,
    copies and null names included).  With ``root`` the result is published
    as a new version there and returned read back.
    """
    keys = list(vocab.PLAYER_KEY)
    cols = stored.columns
    fresh_keys = fresh.select(*[F.col(k).alias(f"__f_{k}") for k in keys])
    # A key repeated very often in the stored table is spread over several tasks.
    kept = split_hot_keys_join(stored, fresh_keys, keys, [f"__f_{k}" for k in keys], "left_anti")
    merged = kept.select(*cols).unionByName(fresh.select(*cols))
    if root is None:
        return merged
    version = publish_version(merged, root)
    return stored.sparkSession.read.parquet(version)


def catalog_summary(spark: SparkSession, folder: str, names=tables.TABLE_NAMES) -> DataFrame:
    """Each stored table with its row count and column names (comma and space separated)."""
    parts = []
    for name in names:
        df = tables.read_table(spark, folder, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(", ".join(df.columns)).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_screened_rows(pages: DataFrame, path: str) -> DataFrame:
    """The screened rows of ``pages``, written once so that the markup is parsed once, and read back.

    Rows are ordered by (page_id, row_index), which plays the part of extraction order.
    """
    write_verified(screen_raw_rows(page_cells(pages)).withColumn("src_order", F.struct("page_id", "row_index")), path)
    return pages.sparkSession.read.parquet(path)


def scrape_pages_to_tables(pages: DataFrame, aliases: DataFrame, root: str) -> DataFrame:
    """Whole scraper run over stored pages: extract, screen, write leaders and players tables.

    ``screened_rows``, ``leaders`` and ``players`` are published together as the
    newest version under ``root``.  Returns one row per written table:
    ``table_name, path, rows``.
    """
    spark = pages.sparkSession
    with publication(spark, root) as target:
        rows = write_screened_rows(pages, f"{target}/screened_rows")
        leaders = build_leaders(rows, aliases).select("src_order.page_id", "src_order.row_index", *vocab.ENTRY_COLUMNS)
        n_leaders = write_verified(leaders, f"{target}/leaders")
        n_players = write_verified(build_players(rows, aliases), f"{target}/players")
    return spark.createDataFrame(
        [("screened_rows", f"{target}/screened_rows", rows.count()),
         ("leaders", f"{target}/leaders", n_leaders),
         ("players", f"{target}/players", n_players)],
        "table_name string, path string, rows long")


def write_current_rows(pages: DataFrame, target: str) -> DataFrame:
    """Write the screened rows of each page's latest successful fetch, and how many each one holds; return the rows."""
    chosen = latest_fetches(pages)
    rows = write_screened_rows(pages.join(chosen, "page_id", "left_semi"), f"{target}/screened_rows")
    found = rows.groupBy("page_id").agg(F.count("*").alias("rows_found"))
    write_verified(chosen.join(found, "page_id", "left").fillna(0, ["rows_found"]), f"{target}/page_rows")
    return rows


def current_page_leaders(pages: DataFrame, aliases: DataFrame, root: str) -> DataFrame:
    """Rebuild the leaders and player-season tables from each page's latest successful fetch.

    A corrected page thus replaces its outdated rows, and one that has lost its
    table takes its rows away.  ``leaders``, ``players``, ``screened_rows`` and
    ``page_rows`` (the fetches used, with the rows found on each) are published
    together as the newest version under ``root``.  Returns the leaders, each
    entry with the smallest ``page_id`` that holds it.
    """
    spark = pages.sparkSession
    with publication(spark, root) as target:
        rows = write_current_rows(pages, target)
        write_verified(build_leaders(rows, aliases, "page_id"), f"{target}/leaders")
        write_verified(build_players(rows, aliases), f"{target}/players")
    return spark.read.parquet(f"{target}/leaders")
