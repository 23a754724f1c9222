"""Property tests: markup round trip and number parsing against a Python reference."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pennant.functions.numbers import parse_number
from pennant.sources.html_rows import table_rows

CELL = st.text(alphabet=st.sampled_from(list("abcXYZ019 .,&<>\"'-|*éñ \t")), max_size=12)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(CELL, min_size=1, max_size=6), max_size=8))
def test_render_then_tokenize_returns_cells(rows):
    body = "".join("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in r) + "</tr>" for r in rows)
    page = f"<html><body><table>{body}</table></body></html>"
    got = [cells for _, cells in table_rows(page)]
    assert got == [[c.strip() for c in r] for r in rows]


NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_number(text, remove_commas=True):
    t = text.replace(",", "") if remove_commas else text
    t = t.strip()
    return float(t) if NUMBER.fullmatch(t) else None


FIGURE = st.text(alphabet=st.sampled_from(list("0123456789+-.,eE naNif d")), max_size=10)


@settings(max_examples=3, deadline=None)
@given(st.lists(FIGURE, min_size=200, max_size=400))
def test_number_parsing_matches_reference(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.a, r.b) for r in df.select("i", parse_number(F.col("t")).alias("a"),
                                               parse_number(F.col("t"), remove_commas=False).alias("b")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (python_number(t), python_number(t, False)), t


MARKUP = st.lists(st.sampled_from([
    "<table>", "</table>", "<tr>", "</tr>", "<td>", "</td>", "<th>", "</th>", "<TD>", "<TR>",
    "<br>", "<br/>", "<script>", "</script>", "<!--", "-->", "<a href='x'>", "</a>", "&amp;",
    "&nbsp;", "&#", "&#x41;", "&bogus;", "<", ">", "\"", "'", "x", " ", "\n", "<![CDATA[", "]]>",
    "<!DOCTYPE html>", "<?php", "<td colspan=4", "=", "/",
]), max_size=60)


@settings(max_examples=500, deadline=None)
@given(MARKUP)
def test_tokenizer_never_fails_on_malformed_markup(parts):
    rows = table_rows("".join(parts))
    assert all(isinstance(c, str) for _, cells in rows for c in cells)


FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"x1-')), max_size=6)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(st.tuples(FIELD_TEXT, st.booleans(), st.sampled_from(["", "z", 'q"'])),
                         min_size=1, max_size=5), min_size=50, max_size=80))
def test_csv_split_matches_python_reader(spark, rows):
    import csv

    from pennant.sources.csv_lines import split_fields

    def render(text, quoted, tail):
        if quoted:
            return '"' + text.replace('"', '""') + '"' + tail
        return text.replace(",", "").replace('"', "")

    lines = [",".join(render(*f) for f in r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        # An empty line is one empty field here, so that every line yields a row.
        assert got[i] == (next(csv.reader([line])) or [""]), line
