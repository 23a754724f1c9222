"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = ("src_order long, year int, league string, statistic string, player string, "
              "team string, value string, scraped_at timestamp")
EVENT_SCHEMA = ("entry_id long, year int, league string, statistic string, player string, "
                "team string, value double, loaded_at timestamp")
PLAYER_SCHEMA = ("year int, league string, player_name string, team string, batting_avg double, "
                 "home_runs double, rbi double, hits double, stolen_bases double, so double, "
                 "era double, wins double")

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def raw_rows(spark, rows):
    """rows: (src_order, year, league, statistic, player, team, value[, scraped_at])."""
    full = [tuple(r) + ((T0 + dt.timedelta(seconds=r[0]),) if len(r) == 7 else ()) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def aliases(spark, pairs):
    return spark.createDataFrame(pairs, "alias string, franchise string")


def sorted_rows(df, cols=None):
    rows = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


PAGES = "page_id long, url string, year int, league string, fetched_at timestamp, status int, html string"
LINES = "file_name string, line_no long, line string"
DAY = dt.datetime(2024, 3, 1)


def page(*rows):
    return "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows) + "</table>"


def fetches(spark, *rows):
    """rows: (page_id, url, hours after the first fetch, status, html)."""
    return spark.createDataFrame([(i, url, 2001, "AL", DAY + dt.timedelta(hours=h), status, html)
                                  for i, url, h, status, html in rows], PAGES)


def dropped(spark, files):
    return spark.createDataFrame([(f, i, x) for f, xs in files.items() for i, x in enumerate(xs, 1)], LINES)
