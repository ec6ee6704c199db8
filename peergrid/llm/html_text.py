"""Main text of web pages by consensus of each host's pages.

Pages of one host share a template.  Each page scores its containers by the
running text they hold and votes for their *paths*: the chain of tags and
classes from the body down, with digits generalised.  The votes are summed
per host in Spark.  The path that won is widened to the article around it, or
to what holds the title and nearly all text, and every page is read again
there.  One odd page, such as one with a long comment thread, then follows the
template instead of its own statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.llm.url_blocks import url_host
from peergrid.session import scratch_path

CONTAINERS = frozenset("body main article section div td".split())
#: Elements that never hold main text.
DROPPED = frozenset("head title script style noscript template nav footer aside button select textarea "
                    "iframe object svg canvas dialog menu".split())
#: Names of classes, ids and roles of page furniture.  An element of such a name
#: is dropped, and so is a form, unless it is wrapped around the main text.
FURNITURE = re.compile(
    r"^(?!no-|has-|with-)(?:.*[-_])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?"
    r"|sidebar|footer|masthead|cookies?|consent|notice|popup|modal|overlay|comments?|disqus|respond|share|sharing|social"
    r"|related|recommended|newsletter|subscribe|signup|login|search|pagination|pager|widget|contentinfo|complementary)"
    r"(?:[-_](?:list|box|wrap|wrapper|area|container|section|bar|block|links?|form|\d+))*$", re.I)
#: Elements that do not part words.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Part of a text's score that a container passes up to the one around it.
PASSED_UP = 0.5
#: Share of a page's running text that counts as nearly all.
NEARLY_ALL = 0.9
#: Containers nested deeper count as part of the one at this depth.
MAX_DEPTH = 64


class _Page(HTMLParser):
    """Collects the text blocks of a page and the containers around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths, self.parents, self.depths = ["body"], [-1], [0]
        self.doubtful: dict[int, bool] = {}  # containers that furniture is named like, and whether they are forms
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.titles: list[int] = []  # containers of top headings
        self._open = [("", 0, False, False)]  # tag, container, dropped, inside an article
        self._parts: list[str] = []
        self._linked = self._in_link = 0
        self._in_title = False

    def _flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append((self._open[-1][1], text, self._linked))
            if self._in_title and len(text) > 2 * self._linked:
                self.titles.append(self._open[-1][1])
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self._in_link += tag == "a"
            return
        self._flush()
        self._in_title = tag == "h1"
        _, container, dropped, within = self._open[-1]
        if tag == "body":
            self._open = self._open[:1]
        elif tag in CONTAINERS or tag in DROPPED or tag in ("form", "header", "ul", "ol", "table"):
            given = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
            names = " ".join(given.values()).split()
            doubtful = tag == "form" or tag not in ("article", "main") and any(FURNITURE.match(n) for n in names)
            dropped = dropped or tag in DROPPED or (tag == "header" and not within)
            if (tag in CONTAINERS or doubtful) and not dropped and self.depths[container] < MAX_DEPTH:
                classes = sorted({re.sub(r"\d+", "#", c).replace(">", "_") for c in given.get("class", "").split()})
                self.paths.append(f"{self.paths[container]}>{'.'.join([tag, *classes])}")
                self.parents.append(container)
                self.depths.append(self.depths[container] + 1)
                container = len(self.paths) - 1
                if doubtful:
                    self.doubtful[container] = tag == "form"
            else:
                dropped = dropped or doubtful
            self._open.append((tag, container, dropped, within or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._in_link = max(0, self._in_link - (tag == "a"))
            return
        self._flush()
        self._in_title = False
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                self._in_link = 0
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            if self._in_link:
                self._linked += len(data)


    def drop_furniture(self) -> None:
        """Drop the text of doubtful containers but for one that is wrapped around
        the main text: it has most of the page's running text and, unless it is a
        form, the title."""
        held, titled = [0] * len(self.paths), [False] * len(self.paths)
        for at, text, linked in self.blocks:
            held[at] += max(0, len(text) - 2 * linked)
        for at in self.titles:
            titled[at] = True
        for at in range(len(held) - 1, 0, -1):  # a container stands before those in it
            held[self.parents[at]] += held[at]
            titled[self.parents[at]] |= titled[at]
        gone = [False] * len(held)
        for at in range(1, len(held)):
            wrapper = at not in self.doubtful or 2 * held[at] > held[0] and (titled[at] or self.doubtful[at])
            gone[at] = gone[self.parents[at]] or not wrapper
        self.blocks = [b for b in self.blocks if not gone[b[0]]]
        self.titles = [at for at in self.titles if not gone[at]]


def parse_page(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    page.close()
    page._flush()
    if page.doubtful:
        page.drop_furniture()
    return page


def container_scores(page: _Page) -> list[float]:
    """Characters of running text in each container; half of it counts for the
    container around, a quarter for the next, and so on."""
    scores = [0.0] * len(page.paths)
    for at, text, linked in page.blocks:
        worth = float(max(0, len(text) - 2 * linked))
        while at >= 0 and worth >= 1:
            scores[at] += worth
            at, worth = page.parents[at], worth * PASSED_UP
    return scores


def page_votes(page: _Page) -> list[tuple[str, float, float, float]]:
    """By container path: its share of the page's score, its share of the
    running text, and 1 if it holds a title or the page has none, else 0.
    Empty without text."""
    scores = container_scores(page)
    held, titled = [0.0] * len(scores), [not page.titles] * len(scores)
    for at, text, linked in page.blocks:
        held[at] += max(0, len(text) - 2 * linked)
    for at in page.titles:
        titled[at] = True
    for at in range(len(scores) - 1, 0, -1):  # a container stands before those in it
        held[page.parents[at]] += held[at]
        titled[page.parents[at]] |= titled[at]
    votes: dict[str, tuple[float, float, float]] = {}
    total = sum(scores)
    for at, path in enumerate(page.paths):
        if held[at]:
            score, share, title = votes.get(path, (0.0, 0.0, 0.0))
            votes[path] = score + scores[at] / total, share + held[at] / held[0], max(title, float(titled[at]))
    return [(path, *v) for path, v in votes.items()]


def path_and_outer(path: str) -> list[str]:
    """A path and those of all containers around it, from the body down."""
    steps = path.split(">")
    return [">".join(steps[:i + 1]) for i in range(len(steps))]


def widened(path: str, shares: dict[str, tuple[float, float]]) -> str:
    """The path of the whole main text around the best container.

    That is the outermost article around it, else the main element, else the
    smallest container with nearly all running text; where the title stands
    outside, the smallest one around that has it.  ``shares`` holds the share
    of the running text and of the titles by path.
    """
    outer = path_and_outer(path)
    tags = [p.rpartition(">")[2].partition(".")[0] for p in outer]
    marked = next((tags.index(t) for t in ("article", "main") if t in tags), None)
    for p in reversed(outer if marked is None else outer[:marked + 1]):
        held, titled = shares[p]
        if titled > 0.5 and (marked is not None or held >= NEARLY_ALL):
            return p
    return outer[0]


def main_text(html: str | None, path: str | None) -> str:
    """Text of the containers at ``path``; if the page has none there, of its
    own best container, widened.  Blocks are joined by one space, in page order."""
    page = parse_page(html)
    if path not in page.paths:
        votes = page_votes(page)
        path = widened(max(votes, key=lambda v: v[1])[0], {v[0]: v[2:] for v in votes}) if votes else "body"
    chosen = [p == path for p in page.paths]
    for i, parent in enumerate(page.parents):
        chosen[i] = chosen[i] or (parent >= 0 and chosen[parent])
    return " ".join(text for at, text, _ in page.blocks if chosen[at])


def _vote_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pd.Series([[dict(zip(("path", "score", "held", "titled"), v)) for v in page_votes(parse_page(html))]
                         for html in pages], dtype=object)


def _widened_batches(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for paths, outer in batches:
        yield pd.Series([widened(path, {o["path"]: (o["held"], o["titled"]) for o in around})
                         for path, around in zip(paths, outer)], dtype=object)


def _text_batches(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, paths in batches:
        yield pd.Series([main_text(html, path) for html, path in zip(pages, paths)], dtype=object)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The container path with most votes of each host's pages, widened to the
    whole main text: ``host`` and ``path``.  Of equal paths the last by name wins."""
    spark = pages.sparkSession
    kind = "array<struct<path: string, score: double, held: double, titled: double>>"
    votes = F.pandas_udf(_vote_batches, kind)(F.col(html_col))
    stored = scratch_path(spark, "path-votes")
    (pages.select(url_host(F.col(url_col)).alias("host"), F.explode(votes).alias("v"))
     .groupBy("host", "v.path").agg(F.sum("v.score").alias("score"), F.avg("v.held").alias("held"),
                                    F.avg("v.titled").alias("titled")).write.parquet(stored))
    voted = spark.read.parquet(stored)
    best = voted.groupBy("host").agg(F.max_by("path", F.struct(F.round("score", 6), "path")).alias("best"))
    steps = F.split("best", ">")
    outer = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), ">"))
    around = (best.select("host", "best", F.explode(outer).alias("path")).join(voted, ["host", "path"])
              .groupBy("host", "best").agg(F.collect_list(F.struct("path", "held", "titled")).alias("outer")))
    return around.select("host", F.pandas_udf(_widened_batches, "string")("best", "outer").alias("path"))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Main text of every page, read at its host's winning path.

    One row per input row: id, url, ``text`` (empty for null or textless
    html) and ``n_chars``.  Pages without a URL form one host.  The winning
    paths are stored as a table in the shared folder; as its size is then
    known, Spark ships it to all tasks when it is small and splits hot hosts
    in the join when it is not.
    """
    stored = scratch_path(pages.sparkSession, "host-paths")
    host_paths(pages, url_col, html_col).write.parquet(stored)
    winners = pages.sparkSession.read.parquet(stored)
    read = F.pandas_udf(_text_batches, "string")
    p = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html"), url_host(F.col(url_col)).alias("host"))
    return (p.join(winners, "host", "left").select(id_col, url_col, read("_html", "path").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
