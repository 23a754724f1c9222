"""Jobs that rebuild stored tables: entry history, seasons scraped again, merged drops, unified names and whole dashboards."""

import datetime as dt

from helpers import DAY, EVENT_SCHEMA, PLAYER_SCHEMA, T0, aliases, dropped, fetches, page, sorted_rows
from pennant import jobs, vocab
from pennant.functions.names import fold_text
from pennant.operators import cleaning, reshape
from pennant.plans import dashboard, drops_merged, names_unified, page_history, storage
from pennant.session import stored
from pennant.sources import tables
from pennant.sources.html_rows import fetched_pages

# Made-up leader rows.
HR, HITS, WINS = ("Home Runs", "Ann Vale", "Cincinnati", "47"), ("Hits", "Bo Reed", "", "1,200"), ("Wins", "Cy Lund", "Jays", "20")
TEAMS = [("Cincinnati", "Reds")]


def events(spark, *rows):
    return spark.createDataFrame([(i, *r, T0) for i, r in enumerate(rows, 1)], EVENT_SCHEMA)


def players(spark, *rows):
    """rows: (year, league, player_name, team, home_runs)."""
    return spark.createDataFrame([(*r[:4], None, r[4], *[None] * 6) for r in rows], PLAYER_SCHEMA)


def hour(n):
    return DAY + dt.timedelta(hours=n)


def test_history_has_a_row_for_each_run_of_fetches_that_show_an_entry(spark, tmp_path):
    pages = fetches(spark, (1, "a", 0, 200, page(HR, HITS, HR)), (2, "a", 1, 200, page(HR)), (3, "a", 2, 500, page(HITS)),
                    (4, "a", 3, 200, "<p>No table</p>"), (5, "a", 4, 200, page(HITS, HR)), (6, "b", 2, 200, page(WINS)))
    found = page_history.leader_entry_history(pages, str(tmp_path))
    assert sorted_rows(found, ["page_id", "player", "valid_from", "valid_to"]) == sorted([
        (1, "Ann Vale", hour(0), hour(3)), (1, "Bo Reed", hour(0), hour(1)), (5, "Ann Vale", hour(4), None),
        (5, "Bo Reed", hour(4), None), (6, "Cy Lund", hour(2), None)], key=lambda r: tuple((x is None, str(x)) for x in r))
    al = aliases(spark, TEAMS)
    assert sorted(r.player for r in page_history.leaders_as_of(found, al, hour(1)).collect()) == ["Ann Vale"]
    assert sorted(r.player for r in page_history.leaders_as_of(found, al, hour(3)).collect()) == ["Cy Lund"]
    assert {(r.team, r.value) for r in page_history.leaders_as_of(found, al, hour(9)).collect()} == {
        ("Reds", 47.0), (None, 1200.0), ("Jays", 20.0)}


def test_history_matches_a_walk_through_the_fetches(spark, small):
    """Over the sample pages, against a plain walk through each URL's fetches in order."""
    pages = tables.leader_pages(spark, small)
    shown = {}
    for r in jobs.extract_leader_rows(spark, small).collect():
        shown.setdefault(r.page_id, set()).add((r.statistic, r.player, r.team, r.value))
    urls, expected = {}, []
    for r in sorted(fetched_pages(pages).drop("html").collect(), key=lambda r: (r.fetched_at, r.page_id)):
        urls.setdefault(r.url, []).append(r)
    for url, row in urls.items():
        standing = {}
        for fetch in row:
            entries = shown.get(fetch.page_id, set())
            for gone in [e for e in standing if e not in entries]:
                expected.append((url, standing.pop(gone), *gone, fetch.fetched_at))
            for e in entries:
                standing.setdefault(e, fetch.page_id)
        expected += [(url, first, *e, None) for e, first in standing.items()]
    found = page_history.entry_history(pages).select("url", "page_id", *page_history.TEXT, "valid_to").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected)) and expected


def test_backfill_replaces_only_seasons_that_pages_give(spark, tmp_path):
    al, root = aliases(spark, TEAMS), str(tmp_path)
    old = [(2001, "AL", "Home Runs", "Ann Vale", "Reds", 40.0), (2001, "AL", "East", None, None, 0.0),
           (2001, "NL", "Wins", "Di Holt", "Owls", 9.0), (2001, "NL", "Wins", "Di Holt", "Owls", 9.0), (1990, "AL", "Hits", "Ed Moss", None, 5.0)]
    wide = players(spark, (2001, "AL", "Old Name", "Reds", 40.0), (2001, "NL", "Di Holt", "Owls", None), (1990, "AL", "Ed Moss", None, 3.0))
    pages = fetches(spark, (1, "a", 0, 200, page(HITS)), (2, "a", 1, 200, page(HR, HR)), (3, "a", 2, 503, None))
    found = page_history.backfill_seasons(pages, events(spark, *old), wide, al, root)
    expected = sorted([(*r, False) for r in old[2:]] + [(2001, "AL", "Home Runs", "Ann Vale", "Reds", 47.0, True)], key=str)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert sorted(r.player_name for r in storage.read_published(spark, root, "players").collect()) == ["Ann Vale", "Di Holt", "Ed Moss"]
    assert {(r.league, r.entries_before, r.fresh_entries, r.replaced) for r in storage.read_published(spark, root, "report").collect()} == {
        ("AL", 2, 1, True), ("NL", 2, 0, False)}
    again = page_history.backfill_seasons(pages, found, wide, al, root)
    assert sorted(map(tuple, again.collect()), key=str) == expected
    # Outside the range nothing changes.
    kept = page_history.backfill_seasons(pages, events(spark, *old), wide, al, root, 2002, 2023)
    assert sorted_rows(kept, vocab.ENTRY_COLUMNS) == sorted_rows(events(spark, *old), vocab.ENTRY_COLUMNS)


# Made-up drops: other column orders, a repeated name, a malformed line, and folders without players.
DROPS = {
    "1/events.csv": ["year,league,statistic,player,team,value", "2001,AL,Home Runs,Ann Vale,Cincinnati,47", "2001,AL,Hits"],
    "2/events.csv": ["value,team,player,statistic,league,year,note", "47,Reds,Ann Vale,Home Runs,AL,2001,x", "0,Reds,Bo Reed,Hits,AL,2001,NA"],
    "2/standings.csv": ["year,league,team,wins,losses,wins", "2001,AL,Cincinnati,90,72,1", "2001,AL,Reds,90.0,72,2", "2001,AL,Reds,91,71,3",
                        "2001,AL,Owls,0,0,4", "2001.5,AL,Owls,1,1,5", "2001,NA,Owls,1,1,6", "2001,AL,Owls,1,1"],
    "3/standings.csv": ["Year,team", "x,Jays"],
    "3/empty.csv": ["a,A,,a"],
}


def test_merged_drops_match_columns_by_name(spark, tmp_path):
    root = str(tmp_path)
    found = drops_merged.merge_import_drops(dropped(spark, DROPS), aliases(spark, TEAMS), root)
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in found.collect()}
    assert rows["events", "value"] == (2, 3, 3, "BIGINT", 0)
    assert rows["events", "note"] == (1, 3, 1, "STRING", 0)
    assert rows["standings", "year"] == (1, 7, 6, "DOUBLE", 0) and rows["standings", "Year"] == (1, 7, 1, "STRING", 0)
    assert rows["standings", "team"][:3] == (2, 7, 7)
    assert rows["standings", "wins"] == (1, 7, 6, "BIGINT", 0)
    assert {c: rows["empty", c] for t, c in rows if t == "empty"} == dict.fromkeys(["a", "A", ""], (1, 0, 0, "STRING", 0))
    events = drops_merged.read_merged(spark, root, "events")
    assert [(r.year, r.player, r.team, r.value) for r in events.collect()] == [(2001, "Ann Vale", "Reds", 47)]
    assert drops_merged.read_merged(spark, root, "empty").columns == ["a", "A (2)", "unnamed"]
    assert drops_merged.read_merged(spark, root, "standings").count() == 7
    assert sorted_rows(storage.read_published(spark, root, "quarantine"), ["file_name", "line_no"]) == [("1/events.csv", 3), ("2/standings.csv", 8)]


def test_club_records_show_every_version_with_the_same_leads(spark):
    al = aliases(spark, TEAMS)
    entries = cleaning.clean_events(events(
        spark, (2001, "AL", "Home Runs", "Ann Vale", "Cincinnati", 47.0), (2001, "AL", "Home Runs", "Ann Vale", "Reds", 48.0),
        (2001, "AL", "Hits", "Ann Vale", "Reds", 5.0), (2002, "AL", "Hits", "Ann Vale", "Reds", 5.0)), al)
    found = drops_merged.club_records_and_leads(dropped(spark, DROPS), entries, al)
    assert sorted_rows(found) == [(2001, "AL", "Owls", 0.0, 0.0, None, 0, 1), (2001, "AL", "Reds", 90.0, 72.0, 90 / 162, 2, 2),
                                  (2001, "AL", "Reds", 91.0, 71.0, 91 / 162, 2, 2)]


def test_spellings_of_one_player_become_one_name(spark, tmp_path):
    root = str(tmp_path)
    log = events(spark, (2001, "AL", "Hits", "José Vale", "Reds", 5.0), (2001, "AL", "Hits", "JOSE  VALE *", "Cincinnati", 5.0),
                 (2001, "AL", "Hits", "Jose Vale", "Reds", 6.0), (2001, "AL", "Hits", "Bo Reed", None, 6.0), (2001, "AL", "Hits", "bo reed", " ", 6.0),
                 (2001, "AL", "Hits", None, None, 6.0))
    wide = players(spark, (2001, "AL", "Jose Vale", "Reds", 1.0), (2002, "AL", "José Vale*", "Reds", 2.0), (2003, "AL", None, "Reds", 2.0))
    found = names_unified.unify_player_names(log, wide, aliases(spark, TEAMS), root)
    assert sorted_rows(found, ["entry_id", "player_id", "player", "team", "value"]) == [
        (1, "jose vale", "Jose Vale", "Reds", 5.0), (3, "jose vale", "Jose Vale", "Reds", 6.0), (4, "bo reed", "Bo Reed", None, 6.0)]
    assert sorted_rows(storage.read_published(spark, root, "players"), ["year", "player_name"]) == [
        (2001, "Jose Vale"), (2002, "Jose Vale"), (2003, None)]


def test_unified_names_keep_every_entry(spark, small):
    expected = {}
    for r in jobs.clean_events(spark, small).collect():
        key = (r.year, r.league, r.statistic, fold_text(r.player), r.team, r.value)
        expected[key] = min(r.entry_id, expected.get(key, r.entry_id))
    found = jobs.unify_player_names(spark, small).collect()
    assert {(r.year, r.league, r.statistic, r.player_id, r.team, r.value): r.entry_id for r in found} == expected
    assert len(found) == len(expected)
    assert len({(r.player_id, r.player) for r in found}) == len({r.player_id for r in found}) == len({r.player for r in found})


def test_refreshed_dashboard_comes_from_the_latest_pages(spark, tmp_path):
    al, root = aliases(spark, TEAMS), str(tmp_path)
    first = [(1, "a", 0, 200, page(HITS)), (2, "a", 1, 200, page(HR, ("ERA", "Cy Lund", "Jays", "2.05"), ("Runs", "Ann Vale", "Reds", "99"),
                                                               ("Earned Run Average", "Cy Lund", "Jays", "3.05"), HITS))]
    found = dashboard.refresh_dashboard(fetches(spark, *first), al, root)
    shown = ["player_name", "team", "home_runs", "era", "runs", "hits"]
    # The players table knows earned runs by their long label only, and its figure comes before the entries'.
    # Figures with a comma are lost there, and entries without a team in the merged table.
    assert sorted_rows(found, shown) == [("Ann Vale", "Reds", 47.0, None, 99.0, None), ("Cy Lund", "Jays", None, 3.05, None, None)]
    panels = {name: storage.read_published(spark, root, f"panels/{name}") for name in
              ("kpi_summary", "leaders_timeline", "filter_domains", "raw_explorer", "leaders_table", "stat_histogram")}
    assert tuple(panels["kpi_summary"].first()) == (2, 1, 47, 0.0, 5, 2)
    assert panels["leaders_timeline"].count() == panels["leaders_table"].count() == 5
    assert panels["raw_explorer"].count() == 2 and panels["stat_histogram"].count() == 0
    again = dashboard.refresh_dashboard(fetches(spark, *first, (3, "a", 9, 500, page(WINS))), al, root)
    assert sorted_rows(again) == sorted_rows(found)


def test_each_selection_has_its_own_figures(spark, tmp_path):
    log = events(spark, (1990, "AL", "Hits", "Ed Moss", "Owls", 5.0), (2001, "NL", "Home Runs", "Ann Vale", "Reds", 7.0),
                 (2030, "NL", "Home Runs", None, "Reds", 7.0))
    seasons = stored(reshape.player_seasons(players(spark, (2001, "AL", "Bo Reed", None, 9.5)), log), "player_seasons")
    chosen = [(None, 2000), (1995, None, "NL", ["Reds"], "Home Runs"), (None, None, "AL", ["Reds"])]
    root = str(tmp_path)
    found = dashboard.run_dashboard_selections(seasons, log, root, chosen, ("hits", "era"))
    # No player is named in 2030, so the last season is 2001.
    assert sorted_rows(found) == [(1, 1, 1, 0, 0.0, 1, 1), (2, 1, 1, 7, 0.0, 1, 1), (3, 0, 0, 0, 0.0, 2, 0)]
    assert [tuple(r) for r in storage.read_published(spark, root, "1/decade_compare").collect()] == [(1990, 5.0, None, "1990s")]
    assert storage.read_published(spark, root, "3/peak_by_season").count() == 0
    # Without any season or selection there are no figures to find, but no failure either.
    assert tuple(dashboard.run_dashboard_selections(seasons.limit(0), log, root, [()]).first()) == (1, 0, 0, 0, 0.0, 0, 0)
    assert dashboard.run_dashboard_selections(seasons, log, root, []).count() == 0
