"""Writing jobs: read-backs equal the in-memory results; catalog and CSV export round trips."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import sorted_rows
from pennant import jobs, vocab
from pennant.operators.cleaning import build_leaders, screen_raw_rows
from pennant.operators.reshape import build_players
from pennant.plans import storage
from pennant.sources import tables
from pennant.sources.html_rows import page_cells


def test_scrape_run_writes_both_tables(spark, small, tmp_path):
    pages, al = tables.leader_pages(spark, small), tables.team_aliases(spark, small)
    summary = {r.table_name: (r.path, r.rows) for r in storage.scrape_pages_to_tables(pages, al, str(tmp_path)).collect()}
    screened = screen_raw_rows(page_cells(pages)).withColumn("src_order", F.struct("page_id", "row_index"))
    want_leaders = build_leaders(screened, al).select(
        F.col("src_order.page_id").alias("page_id"), F.col("src_order.row_index").alias("row_index"),
        *vocab.ENTRY_COLUMNS)
    got_leaders = spark.read.parquet(summary["leaders"][0])
    assert sorted_rows(got_leaders) == sorted_rows(want_leaders)
    assert summary["leaders"][1] == want_leaders.count()
    got_players = spark.read.parquet(summary["players"][0])
    assert sorted_rows(got_players) == sorted_rows(build_players(screened, al))


def test_catalog_summary_matches_files(spark, small):
    got = {r.table_name: (r.rows, r.columns) for r in jobs.catalog_summary(spark, small).collect()}
    for name in tables.TABLE_NAMES:
        meta = pq.ParquetFile(tables.table_path(small, name))
        assert got[name] == (meta.metadata.num_rows, ", ".join(meta.schema_arrow.names))


def test_csv_export_round_trip(spark, odd):
    exported = jobs.leaders_csv_export(spark, odd)
    assert exported.columns == list(vocab.ENTRY_COLUMNS)
    leaders = build_leaders(tables.leader_rows(spark, odd), tables.team_aliases(spark, odd))
    back = exported.select(F.col("year").cast("int"), "league", "statistic", "player", "team",
                           F.col("value").cast("double"))
    assert sorted_rows(back) == sorted_rows(leaders.select(*vocab.ENTRY_COLUMNS))


def test_publishing_versions_never_replaces_data(spark, tmp_path):
    import os
    import time

    import pytest
    root = str(tmp_path / "table")
    # made-up tiny tables standing in for two loads of one table
    first = spark.createDataFrame([(1,), (2,)], "n int")
    second = spark.createDataFrame([(3,)], "n int")
    v1 = storage.publish_version(first, root)
    time.sleep(0.01)
    v2 = storage.publish_version(second, root)
    assert v1 != v2 and storage.latest_version(spark, root) == v2
    assert [r.n for r in storage.read_published(spark, root).collect()] == [3]
    assert sorted(r.n for r in spark.read.parquet(v1).collect()) == [1, 2]
    assert len([d for d in os.listdir(root) if d.startswith("v=")]) == 2
    with pytest.raises(Exception):
        storage.write_verified(second, v1)
