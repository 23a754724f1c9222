"""Inputs and interruptions that must not lose, repeat or change data."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import RAW_SCHEMA, T0, aliases, sorted_rows
from pennant import cli, jobs
from pennant.plans import imports, storage
from pennant.sources.csv_lines import split_fields
from pennant.streaming import common, volume


def test_very_long_quoted_field(spark):
    long = "x" * 100_000
    line = f'a,"{long}""{long}",b'
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line")).alias("f")).first().f
    assert fields == ["a", f'{long}"{long}', "b"]


def test_retry_after_a_partly_finished_batch(spark, tmp_path):
    path, rows = str(tmp_path / "sink"), spark.range(10)
    # An attempt that stopped before it was complete, as a lost driver leaves it.
    rows.write.parquet(f"{path}/_attempts/0-earlier")
    os.remove(f"{path}/_attempts/0-earlier/_SUCCESS")
    assert common.write_batch_once(rows, path, 0) and not common.write_batch_once(rows, path, 0)
    assert spark.read.parquet(path).count() == 10


def test_late_rows_count(spark, tmp_path):
    # Made-up raw rows; the third was scraped 90 days before the others but arrives after them.
    def land(name, order, when):
        spark.createDataFrame([(order, 2001, "AL", "Wins", "Ann Vale", "Reds", "3", when)], RAW_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "land"))
    args = spark, str(tmp_path / "land"), str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    for order, when in enumerate([T0, T0 + dt.timedelta(hours=5), T0 - dt.timedelta(days=90), T0]):
        land("land", order, when)
        common.run(volume.start_scrape_volume(*args))
    assert sorted(r.raw_rows for r in volume.read_volume(spark, args[2]).collect()) == [1, 1, 2]


def test_import_of_awkward_column_names(spark, tmp_path):
    files = {"d/events.csv": ["year,league,statistic,player,team,value", "2001,AL,Wins,Ann Vale,Reds,3"],
             "d/players.csv": ["year,league,player_name,team", "2001,AL,Ann Vale,Reds"],
             "d/awards.csv": ["base,folder,line_no,fields", "first,second,7,fourth"],
             "d/standings.csv": ["team,Team", "Reds,Jays"]}
    lines = spark.createDataFrame([(f, i, x) for f, xs in files.items() for i, x in enumerate(xs, 1)],
                                  "file_name string, line_no long, line string")
    report = imports.write_import_tables(spark, lines, aliases(spark, [("Cincinnati", "Reds")]), str(tmp_path))
    assert {r.table_name: (r.rows, r.error) for r in report.collect()} == {
        "events": (1, None), "players": (1, None), "awards": (1, None),
        "standings": (None, "the header repeats a column name")}
    version = os.path.join(tmp_path, os.listdir(tmp_path)[0], "tables")
    assert sorted(os.listdir(version)) == ["awards", "events", "players"]
    awards = spark.read.parquet(f"{version}/awards/" + os.listdir(f"{version}/awards")[0])
    assert tuple(awards.select("base", "folder", "line_no", "fields").first()) == ("first", "second", 7, "fourth")


def test_csv_export_keeps_padding_and_line_breaks(spark, tmp_path):
    # Made-up names with padding and a line break.
    leaders = spark.createDataFrame([(1, 2001, "AL", "Wins", " Ann ", "Re\nds", 3.0)],
                                    "src_order long, year int, league string, statistic string, player string, "
                                    "team string, value double")
    row = storage.export_leaders_csv(leaders, str(tmp_path / "csv")).first()
    assert (row.player, row.team) == (" Ann ", "Re\nds")


def test_runs_with_one_root_publish_versions_of_one_table(spark, small, odd, tmp_path):
    root = str(tmp_path / "leaders")
    jobs.build_leaders(spark, small, root)
    second = jobs.build_leaders(spark, odd, root)
    assert sorted_rows(storage.read_published(spark, root)) == sorted_rows(second)


def test_a_restarted_stream_job_reads_only_new_files(spark, small, tmp_path):
    root = str(tmp_path / "stream")
    first = sorted_rows(jobs.stream_scrape_volume(spark, small, root))
    assert sorted_rows(jobs.stream_scrape_volume(spark, small, root)) == first
    assert len([d for d in os.listdir(f"{root}/counts") if d.startswith("batch_id=")]) == 1


def test_job_parameters_from_the_command_line(spark, small, tmp_path):
    out = str(tmp_path / "season")
    assert cli.main(["run", "lookup_year", small, "--set", "year=2001", "--out", out]) == 0
    assert {r.year for r in spark.read.parquet(out).select("year").distinct().collect()} == {2001}
