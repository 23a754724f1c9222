"""Shares, records, crowns, scores and page changes on small made-up tables, worked out by hand."""

import pytest

from pennant import jobs
from pennant.plans import honours, pages


@pytest.fixture(scope="module")
def entries(spark):
    rows = [(1998, "AL", "Home Runs", "Ann Vale", "Reds", 40.0), (1998, "AL", "Home Runs", "Bo Marsh", None, 40.0),
            (1998, "AL", "RBI", "Ann Vale", "Reds", 90.0), (1998, "AL", "Runs Batted In", "Ann Vale", "Reds", 90.0),
            (1998, "AL", "Batting Average", "Ann Vale", "Owls", .35), (1999, "AL", "Home Runs", "Cy Reed", "Owls", 40.0),
            (2003, "AL", "Home Runs", "Cy Reed", "Owls", 41.0), (2003, "NL", "Home Runs", "Cy Reed", "Owls", 30.0),
            (2003, "NL", "Putouts", "Di Holt", "Owls", 300.0)]
    return spark.createDataFrame(rows, "year int, league string, statistic string, player string, team string, value double")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_franchise_leader_share(entries):
    assert rows(honours.franchise_leader_share(entries)) == [
        ("Owls", 1990, 2, 6, 2 / 6), ("Owls", 2000, 3, 3, 1.0), ("Reds", 1990, 3, 6, 0.5)]


def test_record_progression(entries):
    found = [r for r in rows(honours.record_progression(entries)) if r[:2] == ("AL", "Home Runs")]
    assert found == [("AL", "Home Runs", 1998, "Ann Vale", 40.0, None, 2003), ("AL", "Home Runs", 1998, "Bo Marsh", 40.0, None, 2003),
                     ("AL", "Home Runs", 2003, "Cy Reed", 41.0, 40.0, None)]


def test_triple_crown_seasons(entries):
    assert rows(honours.triple_crown_seasons(entries)) == [(1998, "AL", "Ann Vale", "batting")]


def test_black_ink_scores(entries):
    # Runs batted in appear under two labels but are one lead.
    assert rows(honours.black_ink_scores(entries)) == [
        ("Ann Vale", 12, 0, 12), ("Bo Marsh", 4, 0, 4), ("Cy Reed", 12, 0, 12), ("Di Holt", 0, 0, 0)]


def test_page_refetch_row_changes(spark):
    def page(*figures):
        return "<table>" + "".join(f"<tr><td>Wins<td>{p}<td>Reds<td>{v}</tr>" for p, v in figures) + "</table>"
    fetches = [(1, "u", 1, 200, page(("Ann", 3), ("Bo", 4), ("Bo", 4))), (2, "u", 2, 503, None),
               (3, "u", 3, 200, page(("Ann", 5), ("Bo", 4))), (4, "u", 4, 200, page(("Bo", 4), ("Ann", 5))),
               (5, "v", 1, 200, page(("Ann", 3)))]
    table = spark.createDataFrame([(i, u, 2001, "AL", f"2024-03-0{d} 00:00:00", s, h) for i, u, d, s, h in fetches],
                                  "page_id long, url string, year int, league string, fetched_at string, status int, html string")
    assert rows(pages.page_refetch_row_changes(table)) == [
        ("u", 1, 3, "added", "Wins", "Ann", "Reds", "5", 1), ("u", 1, 3, "dropped", "Wins", "Ann", "Reds", "3", 1),
        ("u", 1, 3, "dropped", "Wins", "Bo", "Reds", "4", 1)]


@pytest.mark.parametrize("job", [jobs.franchise_leader_share, jobs.record_progression, jobs.black_ink_scores])
def test_laws_on_stored_tables(spark, odd, job):
    found = job(spark, odd).toPandas()
    if job is jobs.franchise_leader_share:
        assert (found.groupby("decade").share.sum() <= 1 + 1e-9).all() and (found.share > 0).all()
    elif job is jobs.record_progression:
        records = found.drop_duplicates(["league", "statistic", "year"]).sort_values("year")
        assert records.groupby(["league", "statistic"]).value.apply(lambda v: v.is_monotonic_increasing and v.is_unique).all()
    else:
        assert found.player.is_unique and (found.total == found.batting + found.pitching).all()
