"""Small library parts: CSV files on storage, preset views, labels, null keys, SQL text."""

from pyspark.sql import functions as F

from pennant.functions.text import display_label
from pennant.operators.cleaning import drop_null_keys
from pennant.plans.sql import run_sql
from pennant.sources import tables
from pennant.sources.csv_lines import read_csv_files


def test_read_csv_files(spark, tmp_path):
    # made-up CSV text with quoting, padding and missing markers
    (tmp_path / "a.csv").write_text('year,team,note\n2001,"Red ""Sox""",NA\n2002, Cubs ,\n2003,"a,b",None\n')
    rows = sorted(tuple(r) for r in read_csv_files(spark, str(tmp_path)).collect())
    assert rows == [("2001", 'Red "Sox"', None), ("2002", " Cubs ", None), ("2003", "a,b", None)]


def test_display_label(spark):
    # made-up stat column names
    df = spark.createDataFrame([("era",), ("total_bases",), ("xyz_abc",)], "c string")
    assert [r[0] for r in df.select(display_label(F.col("c"))).collect()] == [
        "Earned Run Average", "Total Bases", "Xyz Abc"]


def test_drop_null_keys(spark):
    # made-up rows with missing keys
    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, None)], "year int, player string")
    assert drop_null_keys(df, ["year", "player"]).count() == 1


def test_sql_with_parameters(spark, small):
    out = run_sql(spark, small, "SELECT COUNT(*) AS n FROM events WHERE year >= ?", [2000])
    want = tables.stat_events(spark, small).where("year >= 2000").count()
    assert out.first().n == want
    assert "events" not in [t.name for t in spark.catalog.listTables()]


def test_display_values(spark):
    from pennant.functions.numbers import whole_or_three_places
    # made-up figures covering whole, negative, fractional and padded cases
    df = spark.createDataFrame([(-3.0,), (47.0,), (0.312,), (2.05,), (1234.0,), (None,)], "v double")
    got = [r[0] for r in df.select(whole_or_three_places(F.col("v"))).collect()]
    assert got == ["-3", "47", "0.312", "2.050", "1234", None]


def test_heatmap_text(spark):
    from pennant.plans import reports
    # made-up entries: one player leading two stats, one value below 10 and one above
    events = spark.createDataFrame(
        [(1, 2001, "AL", "ERA", "Ann", "T", 2.05), (2, 2001, "AL", "Home Runs", "Ann", "T", 47.9),
         (3, 2001, "AL", "Home Runs", "Bo", "T", 12.0), (4, 2001, "AL", "Wins", "Bo", "T", 20.0)],
        "entry_id long, year int, league string, statistic string, player string, team string, value double")
    text = {(r.player, r.stat): r.text for r in reports.dominance_heatmap(events).collect()}
    assert text[("Ann", "era")] == "Earned Run Average: 2.050"
    assert text[("Ann", "home_runs")] == "Home Runs: 47"
    assert text[("Ann", "wins")] == ""
