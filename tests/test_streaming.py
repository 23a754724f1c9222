"""Streaming jobs: results after stops and restarts equal the batch results."""

import os
import time

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import sorted_rows
from pennant.operators.cleaning import build_leaders
from pennant.plans.pages import extract_leader_rows
from pennant.sources import tables
from pennant.streaming import leaders as sl
from pennant.streaming import pages as sp
from pennant.streaming import volume as sv
from pennant.streaming.common import run

FIRST_ARRIVAL = time.time() - 100_000


def _land(table: pa.Table, folder: str, start: int, stop: int, chunk: int):
    """Write rows [start, stop) of a table sorted by its first column as files of ``chunk`` rows."""
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop, chunk):
        path = os.path.join(folder, f"part-{i:08d}.parquet")
        pq.write_table(table.slice(i, min(chunk, stop - i)), path)
        os.utime(path, (FIRST_ARRIVAL + i, FIRST_ARRIVAL + i))  # a stream takes files in order of their times


def _sorted_table(path: str, key: str) -> pa.Table:
    t = pq.read_table(path)
    return t.sort_by([(key, "ascending")])


def test_leader_ingest_survives_restarts(spark, small, tmp_path):
    src = _sorted_table(tables.table_path(small, "leader_rows"), "src_order")
    land, target, ckpt = str(tmp_path / "land"), str(tmp_path / "leaders"), str(tmp_path / "ckpt")
    al = tables.team_aliases(spark, small)
    n = src.num_rows
    _land(src, land, 0, n // 3, 400)
    run(sl.start_leader_ingest(spark, land, al, target, ckpt, max_files_per_trigger=1))
    _land(src, land, n // 3, n, 400)
    run(sl.start_leader_ingest(spark, land, al, target, ckpt, max_files_per_trigger=2))
    run(sl.start_leader_ingest(spark, land, al, target, ckpt))
    got = sl.read_ingested(spark, target)
    want = build_leaders(tables.leader_rows(spark, small), al)
    assert sorted_rows(got) == sorted_rows(want)
    stored = spark.read.parquet(target)
    assert stored.count() == want.count()


def test_out_of_order_batches_keep_smallest_src_order(spark, small, tmp_path):
    src = _sorted_table(tables.table_path(small, "leader_rows"), "src_order")
    land, target, ckpt = str(tmp_path / "land"), str(tmp_path / "leaders"), str(tmp_path / "ckpt")
    al, n = tables.team_aliases(spark, small), src.num_rows
    backwards = src.take(list(range(n - 1, -1, -1)))
    _land(backwards, land, 0, n, n // 4)
    run(sl.start_leader_ingest(spark, land, al, target, ckpt, max_files_per_trigger=1))
    assert sorted_rows(sl.read_ingested(spark, target)) == sorted_rows(build_leaders(tables.leader_rows(spark, small), al))


def test_a_batch_reads_no_earlier_entries(spark, small, tmp_path):
    src = _sorted_table(tables.table_path(small, "leader_rows"), "src_order")
    land, target, ckpt = str(tmp_path / "land"), str(tmp_path / "leaders"), str(tmp_path / "ckpt")
    _land(src, land, 0, 900, 300)
    query = sl.start_leader_ingest(spark, land, tables.team_aliases(spark, small), target, ckpt, max_files_per_trigger=1)
    run(query)
    plan = query._jsq.explainInternal(True)
    assert "StateStoreRestore" in plan and "leaders" not in plan, plan[-3000:]


def test_season_counts_stream(spark, small, tmp_path):
    src = _sorted_table(tables.table_path(small, "leader_rows"), "src_order")
    land = str(tmp_path / "land")
    al = tables.team_aliases(spark, small)
    n = src.num_rows
    _land(src, land, 0, n // 2, 500)
    args = (spark, land, al, str(tmp_path / "entries"), str(tmp_path / "counts"), str(tmp_path / "ckpt"))
    run(sl.start_season_counts(*args, max_files_per_trigger=1))
    _land(src, land, n // 2, n, 500)
    run(sl.start_season_counts(*args, max_files_per_trigger=3))
    got = sl.read_latest_counts(spark, str(tmp_path / "counts"))
    want = sl.season_counts(build_leaders(tables.leader_rows(spark, small), al))
    assert sorted_rows(got) == sorted_rows(want.select(*got.columns))


def test_scrape_volume_stream(spark, small, tmp_path):
    src = _sorted_table(tables.table_path(small, "leader_rows"), "src_order")
    land = str(tmp_path / "land")
    n = src.num_rows
    _land(src, land, 0, n // 2, 700)
    args = (spark, land, str(tmp_path / "counts"), str(tmp_path / "ckpt"))
    run(sv.start_scrape_volume(*args, max_files_per_trigger=1))
    _land(src, land, n // 2, n, 700)
    run(sv.start_scrape_volume(*args, max_files_per_trigger=1))
    got = sv.read_volume(spark, str(tmp_path / "counts"))
    from pennant.operators.cleaning import rejection_reason
    rows = tables.leader_rows(spark, small)
    want = rows.groupBy("league", F.window("scraped_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(rejection_reason(F.col("statistic"), F.col("player"), F.col("value")).isNotNull().cast("long")).alias("rejected"))
    assert sorted_rows(got) == sorted_rows(want)


def test_page_extraction_stream(spark, small, tmp_path):
    src = _sorted_table(tables.table_path(small, "leader_pages"), "page_id")
    land = str(tmp_path / "land")
    n = src.num_rows
    _land(src, land, 0, n // 2, 3)
    args = (spark, land, str(tmp_path / "rows"), str(tmp_path / "yield"), str(tmp_path / "ckpt"))
    run(sp.start_page_extraction(*args, max_files_per_trigger=2))
    _land(src, land, n // 2, n, 3)
    run(sp.start_page_extraction(*args))
    got = sp.read_extracted(spark, str(tmp_path / "rows"))
    want = extract_leader_rows(tables.leader_pages(spark, small))
    assert sorted_rows(got) == sorted_rows(want)


def test_crash_after_write_before_commit_is_replayed_once(spark, small, tmp_path, monkeypatch):
    src = _sorted_table(tables.table_path(small, "leader_rows"), "src_order")
    land, target, ckpt = str(tmp_path / "land"), str(tmp_path / "leaders"), str(tmp_path / "ckpt")
    al = tables.team_aliases(spark, small)
    _land(src, land, 0, src.num_rows, 500)
    calls = {"n": 0}
    real_write = sl.write_entries

    def crashing_write(entries, path, batch_id):
        real_write(entries, path, batch_id)
        calls["n"] += 1
        if calls["n"] == 2:
            # made-up failure: the batch's files are written but the batch never commits
            raise RuntimeError("simulated crash after writing batch output")

    monkeypatch.setattr(sl, "write_entries", crashing_write)
    query = sl.start_leader_ingest(spark, land, al, target, ckpt, max_files_per_trigger=1)
    with pytest.raises(Exception, match="simulated crash"):
        query.awaitTermination()
    monkeypatch.setattr(sl, "write_entries", real_write)
    run(sl.start_leader_ingest(spark, land, al, target, ckpt, max_files_per_trigger=1))
    want = build_leaders(tables.leader_rows(spark, small), al)
    assert sorted_rows(sl.read_ingested(spark, target)) == sorted_rows(want)
    assert spark.read.parquet(target).count() == want.count()


def test_counts_stream_with_only_rejected_rows(spark, small, tmp_path):
    # made-up raw rows that the cleaning rejects entirely
    rows = spark.createDataFrame(
        [(1, 2001, "AL", "East", "Boston", "", "5"), (2, 2001, "AL", "Wins", "Team | Roster", "", "3")],
        "src_order long, year int, league string, statistic string, player string, team string, value string")
    land = str(tmp_path / "land")
    rows.write.parquet(land)
    al = tables.team_aliases(spark, small)
    run(sl.start_season_counts(spark, land, al, str(tmp_path / "entries"), str(tmp_path / "counts"),
                               str(tmp_path / "ckpt")))
    assert sl.read_latest_counts(spark, str(tmp_path / "counts")).count() == 0


def test_ingest_after_an_empty_first_batch(spark, small, tmp_path):
    src = _sorted_table(tables.table_path(small, "leader_rows"), "src_order")
    land, target, ckpt = str(tmp_path / "land"), str(tmp_path / "leaders"), str(tmp_path / "ckpt")
    os.makedirs(land)
    # made-up first file whose only row the cleaning rejects (a division header)
    junk = src.slice(0, 1).to_pandas()
    junk["statistic"] = "East"
    junk["src_order"] = -1
    pq.write_table(pa.Table.from_pandas(junk, schema=src.schema, preserve_index=False),
                   os.path.join(land, "part-0000-first.parquet"))
    al = tables.team_aliases(spark, small)
    run(sl.start_leader_ingest(spark, land, al, target, ckpt))
    pq.write_table(src, os.path.join(land, "part-0001-rest.parquet"))
    run(sl.start_leader_ingest(spark, land, al, target, ckpt))
    want = build_leaders(tables.leader_rows(spark, small), al)
    assert sorted_rows(sl.read_ingested(spark, target)) == sorted_rows(want)
