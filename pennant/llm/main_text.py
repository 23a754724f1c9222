"""The main text of web pages, by markup and by comparing each page with its nearest neighbour.

Elements that never hold main text (menus, scripts, adverts and the like) go
first.  Then every page is paired with the page of the same host whose URL path
is nearest, never with another fetch of its own: both come from the same
template, so lines that the two have in common, in the same order, are the
template's.  What is left is the page's own text.  Where a page marks articles,
those with text of their own are kept whole, since an article may quote a line
of another, and marked parts that are the template's alone go.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.session import stored

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data dfn del em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
NEVER_TEXT = set("aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object "
                 "script select style svg template textarea title video".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that mark a part as something else than main text.
LABELS = re.compile(
    r"(?:^|\s|(?<!has)(?<!with)(?<!no)[_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disclaimer|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|"
    r"repl(?:y|ies)|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar)(?:$|[\s_-])", re.I)
#: Elements that end an open one of the same kind, and where the search for it stops.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
            "th": {"tr", "table"}, "option": {"select"}}


class Blocks(HTMLParser):
    """Collects the text blocks of a page, each with the number of the marked part that it is in (0: none).

    A marked part is an article with all that it contains, or a main element without its articles.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # element, dropped, marked part, in an article
        self.words: list[str] = []
        self.lines: list[str] = []
        self.parts: list[int] = []
        self.marked = 0

    def end_block(self):
        if text := " ".join("".join(self.words).split()):
            self.lines.append(text)
            self.parts.append(self.open[-1][2] if self.open else 0)
        self.words = []

    def close_to(self, tag: str, within: set[str] = frozenset()):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            self.close_to("p", {"button", "td", "th", "li", "div", "article", "section", "main", "body"})
            if tag in SIBLINGS:
                self.close_to(tag, SIBLINGS[tag])
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        attrs = {k: v or "" for k, v in attrs}
        _, dropped, part, article = self.open[-1] if self.open else ("", False, 0, False)
        role = attrs.get("role", "").lower()
        if not article and "article" in (tag, role) or not part and "main" in (tag, role):
            self.marked += 1
            part, article = self.marked, "article" in (tag, role)
        labelled = tag not in ("html", "body", "main") and (
            LABELS.search(attrs.get("class", "")) or LABELS.search(attrs.get("id", "")))
        dropped = bool(dropped or tag in NEVER_TEXT or tag == "header" and not part or role in ROLES or labelled
                       or "hidden" in attrs)
        self.open.append((tag, dropped, part, article))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self.close_to(tag)

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.words.append(data)


def blocks(html: str) -> tuple[list[str], list[int]]:
    """(text blocks of the page, each with single spaces; the marked part that each is in)."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page.lines, page.parts


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of the two lists."""
    where = defaultdict(list)
    for j, line in enumerate(b):
        where[line].append(j)
    ends: list[int] = []  # smallest end in b of a common subsequence of each length
    chain: list[tuple] = []  # the subsequence behind each end, as (position in a, rest)
    for i, line in enumerate(a):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            ends[k:k + 1] = [j]
            chain[k:k + 1] = [(i, chain[k - 1] if k else None)]
    found, link = set(), chain[-1] if chain else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def own_lines(lines: list[int], path: str, neighbours: list[tuple[str, list[int]]]) -> list[int]:
    """Positions in ``lines`` (digests) of those not shared with the neighbour of the nearest path.

    A neighbour with all the same lines is the same page under another path, and
    tells nothing.
    """
    others = [(p, x) for p, x in neighbours if x != lines]
    if not others:
        return list(range(len(lines)))
    _, nearest = max(others, key=lambda o: len(commonprefix([path, o[0]])))
    shared = common_lines(lines, nearest)
    return [i for i in range(len(lines)) if i not in shared]


def main_lines(parts: list[int], own: list[int]) -> list[int]:
    """Positions of the lines of the main text: the page's own, or all of the marked parts that have any of them.

    If all marked parts are shared with the neighbour, it has the same articles, and they stay.
    """
    marked = {part for part in parts if part}
    if not marked:
        return own
    chosen = marked & {parts[i] for i in own} or marked
    return [i for i, part in enumerate(parts) if part in chosen]


def neighbours(pages: DataFrame) -> DataFrame:
    """(host, path, previous, next) for each path of ``pages`` (page_id, host, path, lines): the pages of the paths beside it on its host.

    Of several fetches of a path, one stands for all, so that none is compared with
    another fetch of itself.  The order is made by a sort over all hosts, so a host may have any number
    of pages.
    """
    order = ["host", "path"]
    one_each = pages.groupBy(*order).agg(F.min(F.struct("page_id", "lines"))["lines"].alias("lines"))
    placed = stored(one_each.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "pages_by_path")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task of the sort
    starts = placed.groupBy(part.alias("part")).count() \
        .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    ranked = placed.withColumn("part", part).join(starts, "part").withColumn("rank", F.col("start") + within)
    result = ranked.select("host", "path", "rank")
    for name, step in (("previous", 1), ("next", -1)):
        other = ranked.select((F.col("rank") + step).alias("rank"), F.col("host").alias("other_host"),
                              F.struct("path", "lines").alias(name))
        result = result.join(other, "rank", "left") \
            .withColumn(name, F.when(F.col("host") == F.col("other_host"), F.col(name))).drop("other_host")
    return stored(result.drop("rank"), "page_neighbours")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; null html counts as empty, and text is empty if there is none."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url, html in zip(batch.url, batch.html):
                try:
                    at = urlsplit(url or "")
                except ValueError:  # a URL that isn't one
                    at = urlsplit("")
                rows.append((at.netloc.lower(), at.path.rstrip("/") + (at.query and "?" + at.query), *blocks(html)))
            yield batch[["page_id", "url"]].astype({"page_id": "Int64"}).join(
                pd.DataFrame(rows, columns=["host", "path", "texts", "parts"], index=batch.index))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path, texts, parts, lines, *beside in zip(batch.path, batch.texts, batch.parts, batch.lines,
                                                          batch.previous, batch.next):
                others = [(o["path"], list(o["lines"])) for o in beside if o is not None]
                own = own_lines(list(lines), path, others)
                found.append("\n".join(texts[i] for i in main_lines(list(parts), own)))
            yield batch[["page_id", "url"]].astype({"page_id": "Int64"}).assign(text=found)

    # Pages are parsed once for the digests of their lines and once for their text, which so is never stored.
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")) \
        .mapInPandas(parse, "page_id long, url string, host string, path string, texts array<string>, parts array<int>")
    lines = F.transform("texts", lambda line: F.xxhash64(line)).alias("lines")
    beside = neighbours(parsed.select("page_id", "host", "path", lines))
    return parsed.join(beside, ["host", "path"]).select("page_id", "url", "path", "texts", "parts", lines, "previous", "next") \
        .mapInPandas(compare, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
