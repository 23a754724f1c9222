"""Jobs that publish several tables as one version: pages, dropped files, report batches and merged sources."""

import pytest
from pyspark.sql import functions as F

from helpers import aliases, dropped, fetches, page, sorted_rows
from pennant import cli, jobs, vocab
from pennant.operators.cleaning import build_leaders, clean_events
from pennant.plans import batch, imports, sources_merged, storage
from pennant.sources import tables

# Made-up leader rows.
HR, HITS, WINS = ("Home Runs", "Ann Vale", "Cincinnati", "47"), ("Hits", "Bo Reed", "", "1,200"), ("Wins", "Cy Lund", "Jays", "20")
FIXED = ("Home Runs", "Ann Vale", "Cincinnati", "48")
TEAMS = [("Cincinnati", "Reds")]


def test_latest_good_fetch_replaces_earlier_rows(spark, tmp_path):
    root, al = str(tmp_path), aliases(spark, TEAMS)
    first = [(1, "a", 0, 200, page(HR, HITS)), (2, "a", 5, 200, page(FIXED, HITS, HITS)), (3, "a", 9, 500, page(HR)),
             (4, "b", 1, 200, page(WINS)), (5, "b", 2, 200, "<p>No table</p>"), (6, "c", 3, 200, page(HITS)),
             (7, "c", 3, 200, page(WINS)), (8, "d", 0, 200, ""), (9, "d", 0, 404, None)]
    found = storage.current_page_leaders(fetches(spark, *first), al, root)
    assert sorted_rows(found) == [(2, 2001, "AL", "Hits", "Bo Reed", None, 1200.0), (2, 2001, "AL", "Home Runs", "Ann Vale", "Reds", 48.0),
                                  (7, 2001, "AL", "Wins", "Cy Lund", "Jays", 20.0)]
    players = {r.player_name: (r.team, r.home_runs, r.wins) for r in storage.read_published(spark, root, "players").collect()}
    assert players == {"Ann Vale": ("Reds", 48.0, None), "Cy Lund": ("Jays", None, 20.0)}
    assert sorted_rows(storage.read_published(spark, root, "page_rows"), ["page_id", "url", "rows_found"]) == [
        (2, "a", 3), (5, "b", 0), (7, "c", 1)]
    # A failed fetch changes nothing; an unchanged page fetched again changes at most page_id.
    entries = list(vocab.ENTRY_COLUMNS)
    for more in ((10, "a", 99, 503, None), (10, "a", 99, 200, page(FIXED, HITS, HITS))):
        again = storage.current_page_leaders(fetches(spark, *first, more), al, root)
        assert sorted_rows(again, entries) == sorted_rows(found, entries)


def test_a_run_that_fails_part_way_leaves_all_tables_as_they_were(spark, tmp_path, monkeypatch):
    root, al = str(tmp_path), aliases(spark, TEAMS)
    storage.scrape_pages_to_tables(fetches(spark, (1, "a", 0, 200, page(HR))), al, root)

    def fails(*_):
        raise RuntimeError("made-up failure after the leaders were written")
    monkeypatch.setattr(storage, "build_players", fails)
    with pytest.raises(RuntimeError, match="made-up"):
        storage.scrape_pages_to_tables(fetches(spark, (1, "a", 0, 200, page(FIXED))), al, root)
    assert [r.value for r in storage.read_published(spark, root, "leaders").collect()] == [47.0]
    monkeypatch.undo()
    storage.scrape_pages_to_tables(fetches(spark, (1, "a", 0, 200, page(FIXED))), al, root)
    assert [r.value for r in storage.read_published(spark, root, "leaders").collect()] == [48.0]
    assert [r.home_runs for r in storage.read_published(spark, root, "players").collect()] == [48.0]


# Made-up drops with malformed lines.
DROPS = {
    "1/events.csv": ["year,league,statistic,player,team,value", "2001,AL,Home Runs,Ann Vale,Cincinnati,47", "2001,AL,Hits",
                     '2001,AL,Hits,"Reed, Bo",Jays,"1,200"', "2001,AL,Hits,Reed, Bo,Jays,1200", ""],
    "1/players.csv": ["year,league,player_name,team,home_runs", "2001,AL,Ann Vale,Cincinnati,47", "2001,AL,Ann Vale,Cincinnati,47,9"],
    "1/awards.csv": ["year,award", "x", "x"],
    "2/events.csv": ["year,league,statistic,player,team,value", "short", "1999,NL,Wins,Cy Lund,Jays,20", "1999.5,NL,Wins,Di Holt,Jays,3"],
}


def test_sound_lines_are_loaded_and_malformed_ones_set_aside(spark, tmp_path):
    lines, root = dropped(spark, DROPS), str(tmp_path)
    found = imports.salvage_import_drops(lines, aliases(spark, TEAMS), root)
    assert sorted_rows(found) == sorted([
        ("1/events.csv", 3, "2001,AL,Hits", 6, 3), ("1/events.csv", 5, "2001,AL,Hits,Reed, Bo,Jays,1200", 6, 7),
        ("1/events.csv", 6, "", 6, 1), ("1/players.csv", 3, "2001,AL,Ann Vale,Cincinnati,47,9", 5, 6),
        ("1/awards.csv", 2, "x", 2, 1), ("1/awards.csv", 3, "x", 2, 1), ("2/events.csv", 2, "short", 6, 1)], key=str)
    events = imports.read_imported(spark, root, "1/events.csv")
    assert dict(events.dtypes)["year"] == "bigint"
    assert sorted_rows(events, ["player", "team"]) == [("Ann Vale", "Reds"), ("Reed, Bo", "Jays")]
    assert sorted_rows(imports.read_imported(spark, root, "1/players.csv")) == [(2001, "AL", "Ann Vale", "Reds", 47)]
    report = {(r.folder, r.table_name): (r.rows, r.lines_loaded, r.lines_set_aside)
              for r in storage.read_published(spark, root, "report").collect()}
    assert report == {("1", "events"): (2, 2, 3), ("1", "players"): (1, 1, 1), ("1", "awards"): (0, 0, 2), ("2", "events"): (None, 0, 1)}
    with pytest.raises(FileNotFoundError):  # its folder has no players file
        imports.read_imported(spark, root, "2/events.csv")


def test_salvage_accounts_for_every_line_and_equals_the_import_of_sound_files(spark, odd, tmp_path):
    lines = tables.import_lines(spark, odd)
    aside = jobs.salvage_import_drops(spark, odd, str(tmp_path / "salvaged"))
    texts = lines.join(aside.drop("line"), ["file_name", "line_no"])
    assert sorted_rows(texts, ["file_name", "line_no", "line"]) == sorted_rows(aside, ["file_name", "line_no", "line"])
    report = storage.read_published(spark, str(tmp_path / "salvaged"), "report")
    whole = jobs.import_csv_drops(spark, odd, str(tmp_path / "imported")).where("error IS NULL")
    assert whole.select("folder", "table_name", "rows").exceptAll(report.select("folder", "table_name", "rows")).count() == 0
    assert report.where("error IS NULL").count() > whole.count()
    sizes = report.where("error IS NULL").agg(F.sum(F.col("lines_loaded") + F.col("lines_set_aside") + 1)).first()[0]
    loaded = report.where("error IS NULL").select(F.concat_ws("", "folder", F.lit("/"), "table_name", F.lit(".csv")).alias("file_name"))
    assert sizes == lines.join(loaded, "file_name").count()


def test_a_second_import_replaces_the_first_for_readers(spark, tmp_path):
    root, al = str(tmp_path), aliases(spark, TEAMS)
    for runs in ("47", "52.5"):
        files = {"7/events.csv": ["year,league,statistic,player,team,value"],
                 "7/players.csv": ["year,league,player_name,team,home_runs", f"2001,AL,Ann Vale,Cincinnati,{runs}"]}
        imports.write_import_tables(spark, dropped(spark, files), al, root)
        assert [r.home_runs for r in imports.read_imported(spark, root, "7/players.csv").collect()] == [float(runs)]


def test_report_batch_from_the_command_line(spark, small, tmp_path):
    root = str(tmp_path / "batch")
    assert cli.main(["run", "run_report_batch", small, "--set", "requests=preset:top_avg; player:van der", "--set", f"root={root}"]) == 0
    assert sorted_rows(storage.read_published(spark, root, "requests"), ["kind", "argument"]) == [("player", "van der"), ("preset", "top_avg")]


def test_merged_sources_show_where_an_entry_was_found(spark, tmp_path):
    al, root = aliases(spark, TEAMS), str(tmp_path)
    pages = fetches(spark, (1, "a", 0, 200, page(HR, HR, WINS)))
    rows = spark.createDataFrame([(1, 2001, "AL", *HR), (2, 2001, "AL", *HITS), (3, 2001, "AL", "East", "Bo", "", "5")],
                                 "src_order long, year int, league string, statistic string, player string, team string, value string")
    events = spark.createDataFrame([(1, 1999, "NL", "Wins", "Cy Lund", "Jays", 20.0, None), (2, 2001, "AL", "Hits", "Bo Reed", " ", 1200.0, None)],
                                   "entry_id long, year int, league string, statistic string, player string, team string, value double, "
                                   "loaded_at timestamp")
    found = sources_merged.consolidate_leader_sources(pages, rows, events, dropped(spark, DROPS), al, root)
    assert {(r.player, r.year, r.value): tuple(r)[6:] for r in found.collect()} == {
        ("Ann Vale", 2001, 47.0): (True, True, False, True), ("Cy Lund", 2001, 20.0): (True, False, False, False),
        ("Bo Reed", 2001, 1200.0): (False, True, True, False), ("Reed, Bo", 2001, 1200.0): (False, False, False, True),
        ("Cy Lund", 1999, 20.0): (False, False, True, True)}
    report = {r.source: r.entries for r in storage.read_published(spark, root, "report").collect()}
    assert report == {"pages": 2, "rows": 2, "events": 2, "files": 3}


def test_merged_sources_agree_with_each_source_alone(spark, odd):
    found, al, entries = jobs.consolidate_leader_sources(spark, odd), tables.team_aliases(spark, odd), list(vocab.ENTRY_COLUMNS)
    assert sorted_rows(found.where("in_rows"), entries) == sorted_rows(build_leaders(tables.leader_rows(spark, odd), al), entries)
    assert sorted_rows(found.where("in_events"), entries) == sorted_rows(clean_events(tables.stat_events(spark, odd), al), entries)
    scraped = jobs.scrape_pages_to_tables(spark, odd).where("table_name = 'leaders'").first()
    assert sorted_rows(found.where("in_pages"), entries) == sorted_rows(spark.read.parquet(scraped.path), entries)
    assert found.where("NOT (in_pages OR in_rows OR in_events OR in_files)").count() == 0
