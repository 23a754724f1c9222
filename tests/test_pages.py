"""Leader-page extraction: markup cases, a render-then-extract round trip, yield and manifest."""

import html

import pyarrow as pa
from pyspark.sql import functions as F

from helpers import page, sorted_rows
from pennant.functions.text import strip_text
from pennant.operators.cleaning import screen_raw_rows
from pennant.plans import pages
from pennant.sources import tables
from pennant.sources.html_rows import PAGES_TOGETHER, _extract_batches, page_cells, table_rows

PAGE_SCHEMA = "page_id long, url string, year int, league string, fetched_at timestamp, status int, html string"

# A made-up page exercising the markup the reader must cope with.
MESSY = """<html><head><script>var t = '<table><tr><td>Wins</td><td>Ghost</td><td>X</td><td>9</td></tr></table>';</script></head>
<body><TABLE class='boxed'>
<tr><th>Statistic</th><th>Name(s)</th><th>Team(s)</th><th>#</th></tr>
<tr><td colspan=4>Hitting Statistics League Leaderboard</td></tr>
<TR><TD>Home Runs<TD><a href='/p/1'>Ann Vale</a><TD>Angels<TD>47</TR>
<tr><td>&nbsp;Hits&nbsp;</td><td>Bo &amp; Co</td><td>Red<br>Sox</td><td>1,234</td><td>extra</td></tr>
<tr><td>Wins</td><td>Cy Reed</td><td>Texas</td></tr>
<tr><th>Saves</th><td>Di Holt</td><td>Texas</td><td>30</td></tr>
<tr><td>Runs</td><td><table><tr><td>Ed Lund</td><td>x</td><td>y</td><td>1</td></tr></table></td><td>Ohio</td><td>99</td></tr>
</TABLE><p>No more tables</p></body></html>"""


def test_table_rows_handles_messy_markup():
    rows = dict(table_rows(MESSY))
    cells = list(rows.values())
    assert ["Home Runs", "Ann Vale", "Angels", "47"] in cells
    assert ["Hits", "Bo & Co", "Red\nSox", "1,234", "extra"] in cells
    assert ["Wins", "Cy Reed", "Texas"] in cells
    assert ["Di Holt", "Texas", "30"] in cells
    assert ["Ed Lund", "x", "y", "1"] in cells
    nested_outer = [c for c in cells if c and c[0] == "Runs"][0]
    assert nested_outer[2:4] == ["Ed Lund", "x"]
    assert not any("Ghost" in " ".join(c) for c in cells)
    assert table_rows("<html><body><p>No leader table this season.</p></body></html>") == []


def test_extraction_screens_rows(spark):
    # made-up fetch records around the made-up page above
    pages_df = spark.createDataFrame(
        [(1, "u1", 2001, "AL", None, 200, MESSY), (2, "u2", 2001, "NL", None, 404, MESSY),
         (3, "u3", 2001, "NL", None, 200, ""), (4, "u4", 2001, "NL", None, 200, None)], PAGE_SCHEMA)
    got = sorted_rows(pages.extract_leader_rows(pages_df), ["statistic", "player", "team", "value"])
    assert got == [("Ed Lund", "x", "y", "1"), ("Hits", "Bo & Co", "Red\nSox", "1,234"),
                   ("Home Runs", "Ann Vale", "Angels", "47")]
    yields = {r.page_id: (r.failed, r.rows_found) for r in pages.page_yield(pages_df).collect()}
    assert yields == {1: (False, 3), 2: (True, 0), 3: (True, 0), 4: (True, 0)}


def _render(rows):
    body = "".join(
        "<tr><td>%s</td><td>%s</td><td>%s</td><td>%s</td></tr>" % tuple(html.escape(x) for x in r)
        for r in rows)
    return f"<html><body><table><tr><th>Statistic</th><th>Name</th><th>Team</th><th>#</th></tr>{body}</table></body></html>"


def test_render_then_extract_round_trip(spark, small):
    raw = tables.leader_rows(spark, small).orderBy("src_order").collect()
    by_page = {}
    for r in raw:
        by_page.setdefault((r.year, r.league), []).append((r.statistic, r.player, r.team, r.value))
    page_rows = [(i, f"u{i}", y, lg, None, 200, _render(rs)) for i, ((y, lg), rs) in enumerate(sorted(by_page.items()))]
    pages_df = spark.createDataFrame(page_rows, PAGE_SCHEMA)
    cols = ["year", "league", "statistic", "player", "team", "value"]
    extracted = pages.extract_leader_rows(pages_df).select(*cols)
    # Extraction strips cell text before screening; raw cells may carry padding.
    stripped = tables.leader_rows(spark, small)
    for c in ("statistic", "player", "team", "value"):
        stripped = stripped.withColumn(c, strip_text(F.col(c)))
    expected = screen_raw_rows(stripped).select(*cols)
    assert sorted_rows(extracted) == sorted_rows(expected)
    assert page_cells(pages_df).count() == len(raw)


def test_manifest_counts_fetches(spark):
    # made-up fetches of one expected page and one unrelated page
    pages_df = spark.createDataFrame(
        [(1, "https://h/yearly/yr2001a.shtml", 2001, "AL", None, 500, None),
         (2, "https://h/yearly/yr2001a.shtml", 2001, "AL", None, 200, "<html></html>"),
         (3, "https://h/circuits/x/2001.shtml", 2001, "X", None, 200, "<html></html>")], PAGE_SCHEMA)
    pages_df = pages_df.withColumn("fetched_at", F.lit("2024-03-01").cast("timestamp"))
    got = {(r.year, r.league): (r.fetches, r.latest_status)
           for r in pages.page_manifest(pages_df, "https://h/yearly", 2000, 2001).collect()}
    assert got == {(2000, "AL"): (0, None), (2000, "NL"): (0, None), (2001, "AL"): (2, 200), (2001, "NL"): (0, None)}


def test_extraction_publishes_rows_found_per_page(spark, odd, tmp_path):
    from pennant import jobs
    from pennant.plans.storage import read_published
    rows = jobs.extract_leader_rows(spark, odd, str(tmp_path / "report"))
    report = read_published(spark, str(tmp_path / "report"))
    found = {r.page_id: r.rows_found for r in report.collect()}
    assert len(found) == jobs.page_yield(spark, odd).count() and 0 in found.values()
    assert sum(found.values()) == rows.count()


def test_rows_leave_a_large_batch_of_pages_in_pieces():
    # However many pages arrive together, only the rows of a few are held at once.
    html = page(*[("Hits", f"Player {i}", "Team", i + 1) for i in range(10)])
    n = 10 * PAGES_TOGETHER + 1
    batch = pa.RecordBatch.from_pydict({"page_id": range(n), "year": pa.array([None] * n, pa.int32()),
                                        "league": ["AL"] * n, "html": [html] * n})
    pieces = list(_extract_batches(iter([batch])))
    assert len(pieces) == 11 and max(p.num_rows for p in pieces) == 10 * PAGES_TOGETHER
    assert [i for p in pieces for i in p["page_id"].to_pylist()] == [i for i in range(n) for _ in range(10)]
    assert {v for p in pieces for v in p["year"].to_pylist()} == {None}
