"""Main text of web pages by differencing them with their nearest neighbour.

Pages of one host share menus, notices and footers. Pages are ordered by URL path within their
host, each is paired with the nearest page before it that differs, their lines are aligned by longest
common subsequence, and shared lines are deleted. Markup that names itself as something else than
the article is left out beforehand. If a page marks one article, its lines are kept even if the
neighbour copies or quotes them; several articles on a page may be teasers and aren't protected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.tables import read_table

#: Elements whose whole content is no article text.
LEFT_OUT = frozenset("head title script style noscript template nav header footer aside form button select textarea "
                     "iframe svg canvas object dialog menu".split())
CONTENT = frozenset(("article", "main"))
#: Elements that may stand in a page's head; any other one ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
#: Elements whose end tag may be missing: what each start tag closes, and the elements it doesn't look beyond.
CLOSED_BY = {tag: (frozenset(closed.split()), frozenset(within.split())) for tags, closed, within in (
    ("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
     "header hgroup hr main menu nav ol p pre search section summary table ul", "p", "table td th caption button object template"),
    ("li", "li", "ul ol menu table"), ("dt dd", "dt dd", "dl table"), ("option optgroup", "option", "select"),
    ("tr", "tr", "table"), ("td th", "td th", "tr table"), ("thead tbody tfoot", "thead tbody tfoot", "table"),
) for tag in tags.split()}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line; all others start a new one.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr img".split())
_ROLE = ("(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav[a-z]*|menu|breadcrumbs?|sidebar|footer|cookies?|consent|"
         "notice|popup|modal|newsletter|subscribe|share|social|related|comments?|disqus)")
_PART = ("(?:area|articles|bar|block|box|buttons?|container|form|inner|items?|left|links?|list|outer|panel|posts|reader|right|"
         "section|sign-?up|site|slot|stories|thread|top|bottom|unit|user|widget|wrap|wrapper)")
#: Names in class, id and role that say advertising, navigation, notices or readers' comments, with or without words
#: for a part of the page. Others, such as "has-sidebar", may belong to a wrapper of the article.
ROLES = re.compile(rf"(?<!\S)(?:{_PART}[_-]+)*{_ROLE}(?:[_-]+(?:{_ROLE}|{_PART}))*(?!\S)", re.IGNORECASE)


class _Lines(HTMLParser):
    """Text lines of a page, each with whether an article element holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.open: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.hidden = self.content = self.article = self.articles = 0

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.article > 0))
        self.text = []

    def close(self) -> None:
        super().close()
        self.end_line()

    def close_elements(self, count: int) -> None:
        for _ in range(count):
            name, hides = self.open.pop()
            self.hidden -= hides
            self.content -= name in CONTENT
            self.article -= name == "article"

    def close_implied(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends without an end tag."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.close_elements(1)
        closed, within = CLOSED_BY.get(tag, ((), ()))
        for count, (name, _) in enumerate(reversed(self.open) if closed else (), 1):
            if name in closed:
                return self.close_elements(count)
            if name in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        self.close_implied(tag)
        if tag in VOID:
            return
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        # A header inside the article holds its headline.
        role = tag not in ("html", "body", "main") and ROLES.search(named)
        # Articles inside another can be comments or adverts; outside, names such as "social" may be their subject.
        aside = bool(role) and (tag != "article" or self.article > 0 or "comment" in role[0].lower())
        hides = aside or (tag in LEFT_OUT and not (tag == "header" and self.content))
        self.open.append((tag, hides))
        self.hidden += hides
        self.content += tag in CONTENT
        if tag == "article":
            self.articles += not self.article and not self.hidden
            self.article += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for count, (name, _) in enumerate(reversed(self.open), 1):
            if name == tag:
                return self.close_elements(count)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.close_elements(1)
        if not self.hidden:
            self.text.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The visible lines of a page outside navigation, notices, adverts and forms.

    Each comes with whether it belongs to the only article that the page marks.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    return [(line, article and parser.articles == 1) for line, article in parser.lines]


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``others``.

    A row of the usual table of lengths is kept as one integer: bit j is 0 where line j of ``others`` makes the
    subsequence longer. A row then takes a few operations on whole integers.
    """
    same = 0
    while same < min(len(lines), len(others)) and lines[same] == others[same]:
        same += 1
    if same:
        return {*range(same), *(same + i for i in shared_lines(lines[same:], others[same:]))}
    known, common = set(lines), set(others)
    places: dict[str, int] = {}
    width = 0
    for line in others:
        if line in known:
            places[line] = places.get(line, 0) | 1 << width
            width += 1
    kept = [i for i, line in enumerate(lines) if line in common]
    row = full = (1 << width) - 1
    rows = [row]
    for i in kept:
        matches = row & places[lines[i]]
        row = ((row + matches) | (row - matches)) & full
        rows.append(row)
    found, i, j = set(), len(kept), width - 1
    while i and j >= 0:
        if rows[i] >> j & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> j & 1:
                found.add(kept[i])
                j -= 1
    return found


def _own_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]]) -> str:
    """The lines of the article and those that the neighbour doesn't share."""
    shared = shared_lines([line for line, _ in lines], [line for line, _ in neighbour])
    return " ".join(line for i, (line, article) in enumerate(lines) if article or i not in shared)


def _difference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare pages in order with the nearest one before them that differs; a host's first pages with the next such."""
    # Lines of the latest page and of the latest one that differs from it; pages that still wait for a different one.
    host, latest, different, waiting = None, [], [], []
    for batch in batches:
        rows = []
        for page_id, url, page_host, html in batch.itertuples(index=False):
            lines = page_lines(html)
            if page_host != host:
                rows += [(*page, _own_text(latest, [])) for page in waiting]
                host, latest, different, waiting = page_host, [], [], []
            if not lines:
                rows.append((page_id, url, ""))
                continue
            if latest and lines != latest:
                rows += [(*page, _own_text(latest, lines)) for page in waiting]
                different, waiting = latest, []
            latest = lines
            if different:
                rows.append((page_id, url, _own_text(lines, different)))
            else:
                waiting.append((page_id, url))
        yield pd.DataFrame(rows, columns=["page_id", "url", "text"])
    yield pd.DataFrame([(*page, _own_text(latest, [])) for page in waiting], columns=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, joined by one space; empty if there is
    none) and ``n_chars``. A page is compared with nothing if its host has no other page, or only copies
    of it. A host's pages stay in one partition, so results don't depend on the number of partitions. Null pages are empty, null URLs count as one host, and repeated rows
    are extracted one by one. Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1), F.lit("")))
    path = F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*([^?#]*)", 1), F.lit(""))
    keys = ["host", "path", "page_id"]
    return (pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("url").cast("string").alias("url"),
                         host.alias("host"), path.alias("path"), F.coalesce("html", F.lit("")).alias("html"))
            .repartition("host").sortWithinPartitions(*keys).select("page_id", "url", "host", "html")
            .mapInPandas(_difference, "page_id string, url string, text string")
            .select(F.col("page_id").cast("long").alias("page_id"), "url", "text",
                    F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
