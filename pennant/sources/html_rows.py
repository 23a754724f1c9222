"""Cutting leader rows out of stored HTML pages.

Markup parsing is the one step Spark's built-in functions cannot express
(nested tables, unclosed cells, entities, script strings), so a small
tokenizer runs inside ``mapInArrow`` over Arrow batches of pages.  It only
splits rows into cell texts; screening, typing and counting run as Spark
expressions afterwards.  Pages are filtered before the Python step, since
filters cannot move below it.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run the tokenizer without needing a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = ("page_id long, year int, league string, row_index int, "
              "statistic string, player string, team string, value string")
#: Pages whose rows are in memory at once.
PAGES_TOGETHER = 64


class _Cell:
    __slots__ = ("parts", "is_td")

    def __init__(self, is_td: bool):
        self.parts: list[str] = []
        self.is_td = is_td


class _Row:
    __slots__ = ("index", "cells")

    def __init__(self, index: int):
        self.index = index
        self.cells: list[_Cell] = []


class _Frame:
    __slots__ = ("row", "cell")

    def __init__(self):
        self.row: _Row | None = None
        self.cell: _Cell | None = None


class LeaderTableParser(HTMLParser):
    """Collects every ``<tr>`` of every table once, with its ``<td>`` cell texts.

    A row's cells are all ``<td>`` elements inside it, nested tables included,
    in document order.  A cell ends at ``</td>``, the next cell of its row, or
    the end of its row or table.  Cell text has tags removed, entities decoded
    and ``<br>`` as a line break; script and style content is not markup.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.frames: list[_Frame] = []
        self.rows: list[_Row] = []
        self.skip = 0
        self.next_index = 0

    def _close_cell(self, frame: _Frame):
        frame.cell = None

    def _close_row(self, frame: _Frame):
        self._close_cell(frame)
        if frame.row is not None:
            self.rows.append(frame.row)
            frame.row = None

    def _open_row(self, frame: _Frame):
        frame.row = _Row(self.next_index)
        self.next_index += 1

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if self.skip:
            return
        if tag == "table":
            self.frames.append(_Frame())
        elif not self.frames:
            return
        elif tag == "tr":
            frame = self.frames[-1]
            self._close_row(frame)
            self._open_row(frame)
        elif tag in ("td", "th"):
            frame = self.frames[-1]
            self._close_cell(frame)
            if frame.row is None:
                self._open_row(frame)
            cell = _Cell(tag == "td")
            if cell.is_td:
                for f in self.frames:
                    if f.row is not None:
                        f.row.cells.append(cell)
            frame.cell = cell
        elif tag == "br":
            self._text("\n")

    def handle_startendtag(self, tag, attrs):
        if tag == "br" and not self.skip:
            self._text("\n")
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.skip or not self.frames:
            return
        frame = self.frames[-1]
        if tag == "table":
            self._close_row(frame)
            self.frames.pop()
        elif tag == "tr":
            self._close_row(frame)
        elif tag in ("td", "th"):
            self._close_cell(frame)

    def handle_data(self, data):
        if not self.skip:
            self._text(data)

    def _text(self, data: str):
        for f in self.frames:
            if f.cell is not None:
                f.cell.parts.append(data)

    def finish(self) -> list[_Row]:
        self.close()
        while self.frames:
            self._close_row(self.frames.pop())
        return sorted(self.rows, key=lambda r: r.index)


def table_rows(html: str) -> list[tuple[int, list[str]]]:
    """``(row_index, cell_texts)`` for every table row of a page, in document order."""
    parser = LeaderTableParser()
    parser.feed(html)
    return [(r.index, ["".join(c.parts).strip() for c in r.cells]) for r in parser.finish()]


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leader rows of each batch of pages, handed on after every few pages.

    A batch may hold thousands of pages, whose cells take many times the memory of their markup.
    """
    for batch in batches:
        text = batch.schema.field("html").type
        schema = pa.schema([("page_id", pa.int64()), ("year", pa.int32()), ("league", text), ("row_index", pa.int32()),
                            ("statistic", text), ("player", text), ("team", text), ("value", text)])
        for start in range(0, batch.num_rows, PAGES_TOGETHER):
            rows = []
            for page in batch.slice(start, PAGES_TOGETHER).to_pylist():
                rows += [(page["page_id"], page["year"], page["league"], index, *cells[:4])
                         for index, cells in table_rows(page["html"]) if len(cells) >= 4]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def fetched_pages(pages: DataFrame) -> DataFrame:
    """Pages whose fetch succeeded: status 200 and non-empty HTML."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """``url, page_id`` of each URL's newest successful fetch (of several at one time, the largest id)."""
    return fetched_pages(pages).groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))


def page_cells(pages: DataFrame) -> DataFrame:
    """Every table row with at least four ``<td>`` cells, as its first four cell texts.

    Only successful fetches are parsed.  Columns: page_id, year, league,
    row_index (document order within the page), statistic, player, team, value.
    """
    ok = fetched_pages(pages).select(F.col("page_id").cast("long").alias("page_id"), F.col("year").cast("int").alias("year"),
                                     "league", "html")
    # A page without a table tag yields nothing; skip it before the Python step.
    ok = ok.where(F.col("html").rlike("(?i)<table"))
    return ok.mapInArrow(_extract_batches, ROW_SCHEMA)
