"""Runnable jobs: one ``(spark, folder)`` function per query.

``folder`` holds the stored tables (see ``sources.tables``).  Each job reads
the tables it needs, applies the library functions with their default
parameters and returns a DataFrame; nothing is collected.  Jobs that write
return what they wrote, read back.  They take a ``root``: with the same root,
each run publishes a new version of the same table
(``storage.read_published`` reads the newest), and streams go on where they
stopped.  Without it they use a new folder below the session's checkpoint root.
Reports on player seasons read the table that ``player_seasons`` published
under their ``root``, and merge it themselves without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennant.operators import cleaning, reshape, teams
from pennant.plans import (analysis, batch, dashboard, drops_merged, honours, imports, names_unified, page_history, pages, presets,
                           reports, sources_merged, storage)
from pennant.session import stored, work_path
from pennant.sources import tables as t
from pennant.sources.csv_lines import csv_scan as _csv_scan
from pennant.streaming import leaders as stream_leaders
from pennant.streaming import pages as stream_pages
from pennant.streaming import volume as stream_volume


def _clean_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_events(t.stat_events(spark, folder), t.team_aliases(spark, folder))


def _stored_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned entries, written once for queries that read them several times."""
    return stored(_clean_events(spark, folder), "clean_events")


def _player_seasons(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The merged table as ``player_seasons`` last published it under ``root``, or merged anew without one."""
    if root:
        return storage.read_published(spark, root)
    return reshape.player_seasons(t.season_players(spark, folder), t.stat_events(spark, folder))


# -- screening and cleaning ------------------------------------------------

def screen_raw_rows(spark, folder):
    """Raw leader rows a page reader keeps (headers, navigation, junk players and non-numbers
    dropped); value stays text."""
    return cleaning.screen_raw_rows(t.leader_rows(spark, folder))


def quarantine_rejected_rows(spark, folder):
    """Raw rows the leaders cleaning rejects, each with its first failing test, written aside for review."""
    rejected = cleaning.quarantine_rejected_rows(t.leader_rows(spark, folder))
    path = work_path(spark, "quarantine")
    storage.write_verified(rejected, path)
    return spark.read.parquet(path)


def clean_events(spark, folder, counts=None):
    """Cleaned long table; once it has run, ``counts`` (a ``CleaningCounts``) reports rows before, after and removed."""
    al = t.team_aliases(spark, folder)
    counts = counts or storage.CleaningCounts("events")
    return counts.track(t.stat_events(spark, folder), lambda ev: cleaning.clean_events(ev, al))


def clean_players(spark, folder, counts=None):
    """Cleaned wide table; once it has run, ``counts`` reports rows before, after and removed."""
    al = t.team_aliases(spark, folder)
    counts = counts or storage.CleaningCounts("players")
    return counts.track(t.season_players(spark, folder), lambda p: cleaning.clean_players(p, al))


def normalize_team(spark, folder):
    """Every raw team text with the franchise it folds to and how many rows carry it."""
    return teams.team_counts(t.leader_rows(spark, folder), t.team_aliases(spark, folder))


def team_map_gaps(spark, folder):
    """Team names that the alias map misses, with the franchises each may belong to."""
    return teams.team_map_gaps([t.leader_rows(spark, folder), t.stat_events(spark, folder), t.season_players(spark, folder)],
                               t.team_aliases(spark, folder))


def coerce_numeric(spark, folder):
    """Each raw row's text figure read as a number, null where it is not one."""
    from pyspark.sql import functions as F
    from pennant.functions.numbers import parse_number
    return t.leader_rows(spark, folder).select("src_order", "value", parse_number(F.col("value")).alias("number"))


def cleaning_audit(spark, folder):
    """Rows before and after cleaning for the leaders and players tables built from raw rows."""
    return storage.cleaning_audit(t.leader_rows(spark, folder), t.team_aliases(spark, folder))


def dedup_exact(spark, folder):
    """The loaded long table with repeated entries removed, keeping each entry's earliest load."""
    return cleaning.dedup_exact(t.stat_events(spark, folder))


def dedup_keyed(spark, folder):
    """The stored wide table with one whole row per season, league and player name."""
    return cleaning.dedup_keyed(t.season_players(spark, folder))


# -- building and storing tables ----------------------------------------------

def build_leaders(spark, folder, root=None, counts=None):
    """Clean raw rows into the typed long leaders table, write it, verify the stored count, read it back."""
    return storage.store_leaders(t.leader_rows(spark, folder), t.team_aliases(spark, folder),
                                 root or work_path(spark, "leaders"), counts or storage.CleaningCounts("leaders"))


def build_players(spark, folder, root=None, counts=None):
    """Pivot screened raw rows into the wide player-season table, write it and read it back."""
    return storage.store_players(t.leader_rows(spark, folder), t.team_aliases(spark, folder),
                                 root or work_path(spark, "players"), counts or storage.CleaningCounts("players"))


def write_leaders_by_year(spark, folder, root=None):
    """Store the leaders table in one folder per season (sorted files) and read it back."""
    leaders = cleaning.build_leaders(t.leader_rows(spark, folder), t.team_aliases(spark, folder))
    return storage.write_leaders_by_year(leaders, root or work_path(spark, "leaders_by_year"))


def leaders_csv_export(spark, folder, root=None):
    """Write the leaders table as headed CSV for download and read it back as text."""
    leaders = cleaning.build_leaders(t.leader_rows(spark, folder), t.team_aliases(spark, folder))
    return storage.export_leaders_csv(leaders, root or work_path(spark, "leaders_csv"))


def upsert_season_players(spark, folder, root=None):
    """Merge freshly pivoted player seasons into the stored wide table and publish a new version."""
    rows, aliases = t.leader_rows(spark, folder), t.team_aliases(spark, folder)
    fresh = reshape.build_players(cleaning.screen_raw_rows(rows), aliases)
    return storage.upsert_season_players(t.season_players(spark, folder), fresh,
                                         root or work_path(spark, "season_players"))


def catalog_summary(spark, folder):
    """Each stored table with its row count and column names."""
    return storage.catalog_summary(spark, folder)


def player_seasons(spark, folder, root=None):
    """The merged player-season table (stored wide rows plus pivoted entries), written for the reports."""
    root = root or work_path(spark, "player_seasons")
    return spark.read.parquet(storage.publish_version(_player_seasons(spark, folder), root))


# -- pages ------------------------------------------------------------------

def extract_leader_rows(spark, folder, report=None):
    """Leader rows cut from stored pages and screened as a page reader does.

    With ``report``, the rows found on each page (none for a failed or
    tableless one) are published as a table there.
    """
    if report:
        storage.publish_version(page_yield(spark, folder), report)
    return pages.extract_leader_rows(t.leader_pages(spark, folder))


def page_yield(spark, folder):
    """Rows each stored page yields, so failed, empty and tableless fetches show up."""
    return pages.page_yield(t.leader_pages(spark, folder))


def page_manifest(spark, folder):
    """Expected yearly leader-page URLs for 2000-2023 with fetch counts and the latest status."""
    return pages.page_manifest(t.leader_pages(spark, folder), "https://leaders.example/yearly", 2000, 2023)


def page_refetch_changes(spark, folder):
    """Pages fetched successfully more than once and how many distinct versions they returned."""
    return pages.page_refetch_changes(t.leader_pages(spark, folder))


def page_refetch_row_changes(spark, folder):
    """Leader rows added or dropped between successive successful fetches of a page."""
    return pages.page_refetch_row_changes(t.leader_pages(spark, folder))


def scrape_pages_to_tables(spark, folder, root=None):
    """Whole scraper run over stored pages: screened rows, leaders table and players table published together."""
    return storage.scrape_pages_to_tables(t.leader_pages(spark, folder), t.team_aliases(spark, folder),
                                          root or work_path(spark, "scrape"))


def current_page_leaders(spark, folder, root=None):
    """Leaders and player seasons rebuilt from each page's latest good fetch, so corrections replace outdated rows."""
    return storage.current_page_leaders(t.leader_pages(spark, folder), t.team_aliases(spark, folder),
                                        root or work_path(spark, "current_pages"))


def consolidate_leader_sources(spark, folder, root=None):
    """Leader entries of pages, raw rows, loaded events and dropped files in one table that shows where each was found."""
    return sources_merged.consolidate_leader_sources(
        t.leader_pages(spark, folder), t.leader_rows(spark, folder), t.stat_events(spark, folder),
        t.import_lines(spark, folder), t.team_aliases(spark, folder), root or work_path(spark, "all_leaders"))


def backfill_seasons(spark, folder, root=None, start=2000, end=2023):
    """Scrape the seasons ``start`` to ``end`` again and replace just those in the stored tables."""
    return page_history.backfill_seasons(
        t.leader_pages(spark, folder), t.stat_events(spark, folder), t.season_players(spark, folder), t.team_aliases(spark, folder),
        root or work_path(spark, "backfill"), int(start), int(end))


def leader_entry_history(spark, folder, root=None):
    """When each leader entry appeared on its page and when it vanished, for reports as of any date."""
    return page_history.leader_entry_history(t.leader_pages(spark, folder), root or work_path(spark, "entry_history"))


def refresh_dashboard(spark, folder, root=None):
    """The whole project in one go: stored pages in, tables and every dashboard panel out."""
    return dashboard.refresh_dashboard(t.leader_pages(spark, folder), t.team_aliases(spark, folder), root or work_path(spark, "dashboard"))


# -- CSV drops -----------------------------------------------------------------

def csv_scan(spark, folder):
    """Dropped CSV lines split into text fields under their file's header."""
    return _csv_scan(t.import_lines(spark, folder))


def infer_types(spark, folder):
    """Each dropped CSV column's type by the half-parses rule, with the values it turns to null."""
    return imports.infer_types(imports.with_file_parts(_csv_scan(t.import_lines(spark, folder))))


def import_csv_drops(spark, folder, root=None):
    """Load every dropped CSV folder into typed tables and report rows or an error per file."""
    return imports.write_import_tables(spark, t.import_lines(spark, folder), t.team_aliases(spark, folder),
                                       root or work_path(spark, "imported"))


def salvage_import_drops(spark, folder, root=None):
    """Load the sound lines of dropped CSV files, and set the malformed ones aside for mending."""
    return imports.salvage_import_drops(t.import_lines(spark, folder), t.team_aliases(spark, folder),
                                        root or work_path(spark, "salvaged"))


def merge_import_drops(spark, folder, root=None):
    """Combine the dropped files of all folders into one typed table per file name."""
    return drops_merged.merge_import_drops(t.import_lines(spark, folder), t.team_aliases(spark, folder),
                                           root or work_path(spark, "merged_drops"))


def club_records_and_leads(spark, folder):
    """Each club's season record from the dropped standings beside its players' leads."""
    return drops_merged.club_records_and_leads(t.import_lines(spark, folder), _clean_events(spark, folder),
                                               t.team_aliases(spark, folder))


# -- presets and lookups ---------------------------------------------------

def top_hr(spark, folder):
    """The twenty highest single-season home-run totals."""
    return presets.top_hr(t.season_players(spark, folder))


def top_avg(spark, folder):
    """The twenty highest single-season batting averages."""
    return presets.top_avg(t.season_players(spark, folder))


def hr_by_league(spark, folder):
    """Per league and season: mean home runs, distinct players and distinct leader statistics."""
    return presets.hr_by_league(t.season_players(spark, folder), t.stat_events(spark, folder))


def stat_leaders_by_year(spark, folder):
    """The fifty newest leader entries with the player's home runs and average."""
    return presets.stat_leaders_by_year(t.stat_events(spark, folder), t.season_players(spark, folder))


def team_stat_leaders(spark, folder):
    """The twenty teams with the most leader appearances."""
    return presets.team_stat_leaders(t.stat_events(spark, folder), t.season_players(spark, folder))


def player_dominance(spark, folder):
    """The twenty players who led most often."""
    return presets.player_dominance(t.stat_events(spark, folder), t.season_players(spark, folder))


def decade_summary(spark, folder):
    """Player seasons, mean home runs and mean average per decade."""
    return presets.decade_summary(t.season_players(spark, folder))


def events_by_year(spark, folder):
    """The fifty newest leader entries."""
    return presets.events_by_year(t.stat_events(spark, folder))


def al_vs_nl_hr(spark, folder):
    """Each season's AL and NL home-run leaders side by side."""
    return presets.al_vs_nl_hr(t.season_players(spark, folder))


def top_hitters_per_team(spark, folder):
    """Each team's best-ever batting average and who set it."""
    return presets.top_hitters_per_team(t.season_players(spark, folder))


def lookup_year(spark, folder, year=1998):
    """One season's player rows with every category they led in their league."""
    return presets.lookup_year(t.season_players(spark, folder), t.stat_events(spark, folder), year)


def lookup_player(spark, folder, name="mar"):
    """Players whose name contains ``name``, per season, with the categories they led."""
    return presets.lookup_player(t.season_players(spark, folder), t.stat_events(spark, folder), name)


def lookup_statistic(spark, folder, statistic="Runs"):
    """Leader entries whose label contains ``statistic``, newest first, with home runs and average."""
    return presets.lookup_statistic(t.stat_events(spark, folder), t.season_players(spark, folder), statistic)


def sql_passthrough(spark, folder):
    """An example of user SQL with a positional parameter over the events and players tables."""
    from pennant.plans.sql import run_sql
    return run_sql(spark, folder,
                   "SELECT year, league, COUNT(*) AS entries FROM events WHERE year >= ? "
                   "GROUP BY year, league ORDER BY year, league", [1950])


def run_named_query(spark, folder, name="top_hr"):
    """Run one preset chosen by name; ``preset_menu`` lists them."""
    return presets.run_preset(name, t.stat_events(spark, folder), t.season_players(spark, folder))


def preset_menu(spark, folder=None):
    """The presets that ``run_named_query`` can run, with what each answers."""
    return presets.preset_menu(spark)


def run_report_batch(spark, folder, requests=None, root=None):
    """Run a list of presets and lookups, keep each result, and list what ran (requests: "preset:top_hr;year:2012")."""
    if isinstance(requests, str):
        requests = batch.parse_requests(requests)
    return batch.run_report_batch(t.stat_events(spark, folder), t.season_players(spark, folder),
                                  root or work_path(spark, "report_batch"),
                                  batch.DEFAULT_REQUESTS if requests is None else requests)


# -- report datasets ------------------------------------------------------------

def pivot_events_wide(spark, folder):
    """The long table pivoted to one wide row per season, league, player and team."""
    return reshape.pivot_events_wide(t.stat_events(spark, folder))


def pivot_player_best(spark, folder):
    """Each player's best value and season count per report column."""
    return reshape.pivot_player_best(t.stat_events(spark, folder))


def kpi_summary(spark, folder, root=None):
    """The dashboard's headline figures."""
    return reports.kpi_summary(_player_seasons(spark, folder, root), t.stat_events(spark, folder))


def peak_by_season(spark, folder, root=None):
    """The largest home-run total of each season."""
    return reports.peak_by_season(_player_seasons(spark, folder, root))


def stat_histogram(spark, folder, root=None):
    """Batting average over player seasons in twenty equal-width bins, with the mean."""
    return reports.stat_histogram(stored(_player_seasons(spark, folder, root).select("batting_avg"), "batting_averages"))


def dominance_heatmap(spark, folder):
    """Best values of the thirty players leading most categories, scaled per stat, with labels."""
    return reports.dominance_heatmap(t.stat_events(spark, folder))


def decade_compare(spark, folder, root=None):
    """Mean home runs and batting average per decade."""
    return reports.decade_compare(_player_seasons(spark, folder, root))


def leaders_table(spark, folder):
    """The 200 newest leader entries after the display filters, with a display value."""
    return reports.leaders_table(t.stat_events(spark, folder))


def team_appearances(spark, folder):
    """The fifteen teams with the most leader entries, smallest first."""
    return reports.team_appearances(t.stat_events(spark, folder))


def scatter_pairs(spark, folder, root=None):
    """Player seasons holding both home runs and batting average."""
    return reports.scatter_pairs(_player_seasons(spark, folder, root))


def leaders_timeline(spark, folder):
    """Every leader entry, newest season first."""
    return reports.leaders_timeline(t.stat_events(spark, folder))


def raw_explorer(spark, folder, root=None):
    """The whole merged player-season table, newest season first."""
    return reports.raw_explorer(stored(_player_seasons(spark, folder, root), "player_seasons"))


def filter_players(spark, folder):
    """Player seasons 1950-1999 of the AL for two franchises."""
    return reports.filter_players(t.season_players(spark, folder), 1950, 1999, "AL", ["Herons", "Lanterns"])


def filter_events(spark, folder):
    """Home-run leader entries 1950-1999 in any league."""
    return reports.filter_events(t.stat_events(spark, folder), 1950, 1999, "Home Runs")


def filter_domains(spark, folder, root=None):
    """The seasons, leagues, teams, statistics and stat columns the dashboard offers."""
    return reports.filter_domains(stored(_player_seasons(spark, folder, root), "player_seasons"), t.stat_events(spark, folder))


def run_dashboard_selections(spark, folder, root=None, selections=dashboard.DEFAULT_SELECTIONS, stats=("home_runs", "batting_avg")):
    """The whole dashboard for each of a list of filter selections, with the headline figures of each."""
    return dashboard.run_dashboard_selections(stored(_player_seasons(spark, folder), "player_seasons"), t.stat_events(spark, folder),
                                              root or work_path(spark, "selections"), selections, stats)


# -- analyses ---------------------------------------------------------------------

def season_stat_leaders(spark, folder):
    """Who led each statistic in each league and season, ties kept."""
    return analysis.season_stat_leaders(_stored_entries(spark, folder))


def stat_leader_margins(spark, folder):
    """How far each season's leader stood above the runner-up."""
    return analysis.stat_leader_margins(_clean_events(spark, folder))


def player_peak_seasons(spark, folder):
    """Each player's best season per statistic against their own median."""
    return analysis.player_peak_seasons(_stored_entries(spark, folder))


def franchise_name_timeline(spark, folder):
    """Printed team names behind each franchise per season."""
    return analysis.franchise_name_timeline(t.leader_rows(spark, folder), t.team_aliases(spark, folder))


def leader_repeat_gaps(spark, folder):
    """Seasons between successive leads of a player in one statistic and league."""
    return analysis.leader_repeat_gaps(_clean_events(spark, folder))


def player_career_summary(spark, folder):
    """One line per player over all cleaned entries."""
    return analysis.player_career_summary(_clean_events(spark, folder))


def franchise_decade_appearances(spark, folder):
    """Leader entries per franchise and decade."""
    return analysis.franchise_decade_appearances(_clean_events(spark, folder))


def two_league_player_years(spark, folder):
    """Names listed in two leagues in one season, which league-blind joins count twice."""
    return analysis.two_league_player_years(t.season_players(spark, folder), t.stat_events(spark, folder))


def consecutive_year_leaders(spark, folder):
    """Runs of consecutive seasons a player led one statistic in one league."""
    return analysis.consecutive_year_leaders(_clean_events(spark, folder))


def cross_source_conflicts(spark, folder):
    """Player seasons where the stored wide row and the pivoted entries disagree."""
    return analysis.cross_source_conflicts(t.season_players(spark, folder), t.stat_events(spark, folder))


def name_variant_groups(spark, folder):
    """Player names that differ only by accents, footnote marks, case or spacing."""
    return analysis.name_variant_groups(t.stat_events(spark, folder), t.season_players(spark, folder))


def unify_player_names(spark, folder, root=None):
    """One name for each player in all tables, so that careers split by spelling count as one."""
    return names_unified.unify_player_names(t.stat_events(spark, folder), t.season_players(spark, folder), t.team_aliases(spark, folder),
                                            root or work_path(spark, "unified_names"))


def approx_distinct_players(spark, folder):
    """Estimated distinct leader players per season and league."""
    return analysis.approx_distinct_players(t.stat_events(spark, folder))


def approx_stat_quantiles(spark, folder):
    """Approximate median, 90th and 99th percentile of each statistic."""
    return analysis.approx_stat_quantiles(_clean_events(spark, folder))


def approx_frequent_leaders(spark, folder):
    """Players holding at least one in a thousand cleaned entries."""
    return analysis.approx_frequent_leaders(_clean_events(spark, folder))


def peak_trend_fit(spark, folder):
    """Straight-line trend of each major league's peak home runs per season."""
    return analysis.peak_trend_fit(t.season_players(spark, folder))


def league_season_coverage(spark, folder):
    """Seasons each league's entries cover and the gaps inside that span."""
    return analysis.league_season_coverage(t.stat_events(spark, folder))


def stat_percentile_ranks(spark, folder):
    """Rank of every cleaned entry within its season, league and statistic."""
    return analysis.stat_percentile_ranks(_stored_entries(spark, folder))


def stat_value_outliers(spark, folder):
    """Entries far from their statistic's median, such as mis-keyed figures."""
    return analysis.stat_value_outliers(_clean_events(spark, folder))


def late_row_profile(spark, folder):
    """How far scrape times run behind, per league, to size streaming lateness allowances."""
    rows = t.leader_rows(spark, folder)
    buckets = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")) * 4)
    return analysis.late_row_profile(rows, buckets)


def team_alias_closure(spark, folder):
    """Every alias followed through chains of renames to its final franchise."""
    return teams.alias_closure(t.team_aliases(spark, folder))


def franchise_leader_share(spark, folder):
    """Each franchise's share of a decade's leader entries, to compare eras."""
    return honours.franchise_leader_share(_clean_events(spark, folder))


def record_progression(spark, folder):
    """When each league's highest figure in a statistic was set, by whom, and how long it stood."""
    return honours.record_progression(_stored_entries(spark, folder))


def triple_crown_seasons(spark, folder):
    """Players who led all three classic batting or pitching categories of a league in one season."""
    return honours.triple_crown_seasons(_clean_events(spark, folder))


def black_ink_scores(spark, folder):
    """Career scores for categories led, the important ones weighing more."""
    return honours.black_ink_scores(_clean_events(spark, folder))


# -- streams ------------------------------------------------------------------------

def stream_leader_ingest(spark, folder, root=None):
    """Stream raw rows into the leaders table with a checkpoint; return the table."""
    base = root or work_path(spark, "stream_leader_ingest")
    return stream_leaders.ingest_leader_stream(
        spark, t.table_path(folder, "leader_rows"), t.team_aliases(spark, folder),
        f"{base}/leaders", f"{base}/checkpoint")


def stream_season_counts(spark, folder, root=None):
    """Stream raw rows and keep running entry, player and statistic counts per season and league."""
    base = root or work_path(spark, "stream_season_counts")
    q = stream_leaders.start_season_counts(
        spark, t.table_path(folder, "leader_rows"), t.team_aliases(spark, folder),
        f"{base}/entries", f"{base}/counts", f"{base}/checkpoint")
    from pennant.streaming.common import run
    run(q)
    return stream_leaders.read_latest_counts(spark, f"{base}/counts")


def stream_scrape_volume(spark, folder, root=None):
    """Stream raw rows and count them per league and hour of scrape time."""
    base = root or work_path(spark, "stream_scrape_volume")
    from pennant.streaming.common import run
    run(stream_volume.start_scrape_volume(spark, t.table_path(folder, "leader_rows"),
                                          f"{base}/counts", f"{base}/checkpoint"))
    return stream_volume.read_volume(spark, f"{base}/counts")


def stream_page_extraction(spark, folder, root=None):
    """Stream stored pages through extraction with a checkpoint; return the extracted rows."""
    base = root or work_path(spark, "stream_page_extraction")
    from pennant.streaming.common import run
    run(stream_pages.start_page_extraction(spark, t.table_path(folder, "leader_pages"),
                                           f"{base}/rows", f"{base}/yield", f"{base}/checkpoint"))
    return stream_pages.read_extracted(spark, f"{base}/rows")
