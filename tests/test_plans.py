"""Physical-plan checks: no cartesian products, no row-at-a-time Python, pruned scans."""

import pytest

from pennant import jobs

READ_ONLY_JOBS = [
    "screen_raw_rows", "clean_events", "clean_players", "normalize_team", "coerce_numeric",
    "cleaning_audit", "dedup_exact", "dedup_keyed", "extract_leader_rows", "page_manifest", "page_yield",
    "csv_scan", "infer_types", "lookup_year", "lookup_player", "lookup_statistic", "kpi_summary",
    "peak_by_season", "stat_histogram", "dominance_heatmap", "decade_compare", "leaders_table",
    "team_appearances", "top_hr", "top_avg", "hr_by_league", "stat_leaders_by_year", "team_stat_leaders",
    "player_dominance", "decade_summary", "events_by_year", "al_vs_nl_hr", "top_hitters_per_team",
    "scatter_pairs", "leaders_timeline", "raw_explorer", "season_stat_leaders", "player_career_summary",
    "franchise_decade_appearances", "two_league_player_years", "consecutive_year_leaders",
    "cross_source_conflicts", "name_variant_groups", "pivot_events_wide", "pivot_player_best",
    "filter_players", "filter_events", "filter_domains", "late_row_profile", "approx_distinct_players",
    "approx_stat_quantiles", "approx_frequent_leaders", "peak_trend_fit", "league_season_coverage",
    "stat_percentile_ranks", "stat_value_outliers", "page_refetch_changes", "stat_leader_margins",
    "player_peak_seasons", "franchise_name_timeline", "leader_repeat_gaps",
]

PYTHON_ALLOWED = {"extract_leader_rows", "page_yield", "name_variant_groups"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_shape(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_year_layout_prunes_partitions(spark, small):
    table = jobs.write_leaders_by_year(spark, small)
    year = table.select("year").first()[0]
    plan = _plan(table.where(table.year == year))
    pruning = plan[plan.index("PartitionFilters: ["):].split("]")[0]
    assert "isnotnull(year" in pruning and f"= {year})" in pruning
    assert table.where(table.year == year).count() == table.where(f"year = {year}").count()


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.top_hr(spark, small))
    assert "ReadSchema: struct<year:int,league:string,player_name:string,team:string,batting_avg:double,home_runs:double>" in plan
    plan = _plan(jobs.lookup_year(spark, small))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,1998)" in plan
