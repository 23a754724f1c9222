"""Queries over stored leader pages: extraction, yield, manifest and refetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant import vocab
from pennant.operators.cleaning import screen_raw_rows
from pennant.sources.html_rows import fetched_pages, page_cells

ROW_COLUMNS = ("page_id", "year", "league", "statistic", "player", "team", "value")


def extract_leader_rows(pages: DataFrame) -> DataFrame:
    """Four-cell rows of successfully fetched pages that pass the page screen."""
    return screen_raw_rows(page_cells(pages)).select(*ROW_COLUMNS)


def rows_found(pages: DataFrame) -> DataFrame:
    """``page_id, rows_found`` for pages yielding at least one row."""
    return extract_leader_rows(pages).groupBy("page_id").agg(F.count(F.lit(1)).alias("rows_found"))


def page_yield(pages: DataFrame) -> DataFrame:
    """Every stored page with whether its fetch failed and how many rows it yields."""
    failed = (F.col("status") != 200) | F.col("html").isNull() | (F.col("html") == "")
    base = pages.select("page_id", "url", "year", "league", failed.alias("failed"))
    return (base.join(rows_found(pages), "page_id", "left")
                .select("page_id", "url", "year", "league", "failed",
                        F.coalesce(F.col("rows_found"), F.lit(0)).cast("bigint").alias("rows_found")))


def expected_pages(spark, base_url: str, start: int, end: int, leagues=vocab.MAJOR_LEAGUES) -> DataFrame:
    """One expected URL per season in ``start..end`` and league (``{base}/yr{year}{letter}.shtml``)."""
    pairs = F.array(*[F.struct(F.lit(lg).alias("league"), F.lit(letter).alias("letter")) for lg, letter in leagues])
    years = spark.range(start, end + 1).select(F.col("id").cast("int").alias("year"))
    grid = years.select("year", F.explode(pairs).alias("p"))
    url = F.format_string("%s/yr%d%s.shtml", F.lit(base_url.rstrip("/")), F.col("year"), F.col("p.letter"))
    return grid.select("year", F.col("p.league").alias("league"), url.alias("url"))


def page_manifest(pages: DataFrame, base_url: str, start: int = 2000, end: int = 2023) -> DataFrame:
    """Expected leader-page URLs with their fetch count and the latest fetch's status.

    The manifest has a known, small size (two URLs per season), so it is
    broadcast to cut the pages table down to matching URLs before grouping.
    """
    expected = expected_pages(pages.sparkSession, base_url, start, end)
    matching = pages.join(F.broadcast(expected.select("url")), "url", "left_semi")
    fetches = matching.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("latest_status"))
    return (expected.join(fetches, "url", "left")
                    .select("year", "league", "url",
                            F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches"),
                            F.col("latest_status").cast("int").alias("latest_status")))


def page_refetch_changes(pages: DataFrame) -> DataFrame:
    """URLs fetched successfully at least twice, with how many distinct page texts they returned.

    Page texts are compared through a SHA-256 digest with their length, so
    the grouping shuffles 40 bytes per page instead of the page itself.
    """
    ok = fetched_pages(pages).select(
        "url", "page_id", "fetched_at",
        F.concat_ws(":", F.length("html").cast("string"), F.sha2("html", 256)).alias("digest"))
    g = ok.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("digest").alias("versions"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("latest_page_id"))
    return g.where(F.col("fetches") >= 2)


def page_refetch_row_changes(pages: DataFrame) -> DataFrame:
    """Leader rows that a page's successful fetch has more or fewer times than the one before it."""
    text = ["statistic", "player", "team", "value"]
    before = F.lag("page_id").over(Window.partitionBy("url").orderBy("fetched_at", "page_id"))
    pairs = fetched_pages(pages).select("url", "page_id", before.alias("previous_page_id")) \
        .where("previous_page_id IS NOT NULL")
    counts = extract_leader_rows(pages).groupBy(F.col("page_id").alias("of"), *text).agg(F.count("*").alias("n"))
    later = pairs.join(counts, F.col("page_id") == F.col("of"))
    earlier = pairs.join(counts.withColumn("n", -F.col("n")), F.col("previous_page_id") == F.col("of"))
    return later.unionByName(earlier).groupBy("url", "previous_page_id", "page_id", *text).agg(F.sum("n").alias("more")) \
        .where("more != 0") \
        .select("url", "previous_page_id", "page_id", F.when(F.col("more") > 0, "added").otherwise("dropped").alias("change"),
                *text, F.abs("more").alias("copies"))


# The expected-page manifest in plain SQL (base URL and seasons as the job's defaults).
PAGE_MANIFEST_SQL = """
WITH e AS (
  SELECT CAST(y.range AS INTEGER) AS year, l.league,
         'https://leaders.example/yearly/yr' || CAST(y.range AS VARCHAR) || l.letter || '.shtml' AS url
  FROM range(2000, 2024) y, (VALUES ('AL', 'a'), ('NL', 'n')) l(league, letter)
), f AS (
  SELECT url, COUNT(*) AS fetches, FIRST(status ORDER BY fetched_at DESC, page_id DESC) AS latest_status
  FROM leader_pages GROUP BY url
)
SELECT e.year, e.league, e.url, COALESCE(f.fetches, 0) AS fetches, f.latest_status
FROM e LEFT JOIN f ON e.url = f.url
"""

PAGE_REFETCH_CHANGES_SQL = """
SELECT url, COUNT(*) AS fetches, COUNT(DISTINCT html) AS versions, MIN(fetched_at) AS first_fetch,
       MAX(fetched_at) AS last_fetch, FIRST(page_id ORDER BY fetched_at DESC, page_id DESC) AS latest_page_id
FROM leader_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
GROUP BY url HAVING COUNT(*) >= 2
"""
