"""Main text of web pages, by structure and by difference from the nearest page of the site.

Pages of a host are sorted by URL path. Each is aligned with its NEAR neighbours on either side,
all lines of both, by longest common subsequence. Lines that it shares with nearly all of
them are the site's own and go; one that stands in an article needs two neighbours at least, as
authors quote and repeat each other too. Pages that are copies of each other say nothing. Menus, adverts and the like differ from page to page too, so elements marked as
such go as well, and so does all that stands beside the articles of a page that has any.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.staging import read
from payrisk.session import ship_by_value

#: Pages on either side that a page is compared with.
NEAR = 3
#: A line that stands more often than this on a page only meets its twin of the same number.
REPEATED = 20
#: Elements that never hold main text.
OUTSIDE = set("head script style noscript template nav footer aside form button select textarea iframe svg object dialog menu".split())
#: Words in an element's class, id or role that mark it as beside the main text.
MARKS = set("ad ads advert adverts advertisement sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar "
            "complementary footer contentinfo cookie cookies consent notice notices alert popup modal newsletter subscribe share social "
            "related comment comments disqus replies search pagination banner masthead".split())
#: Elements whose content is never shown as lines of text.
HIDDEN = set("head script style noscript template select textarea iframe svg object".split())
BLOCKS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html "
             "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()) | OUTSIDE
VOID = set("area base br col embed hr img input link meta source track wbr".split())
MAIN = {"article", "main"}


class Blocks(HTMLParser):
    """Collects (text, stands in an article) for each block; None in place of the latter for marked elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.parts, self.marked, self.open, self.skip, self.hidden, self.main = [], [], [], [], 0, 0, 0

    def end_block(self):
        for parts, inside in ((self.parts, self.main > 0), (self.marked, None)):
            text = " ".join("".join(parts).split())
            if text:
                self.found.append((text, inside))
        self.parts, self.marked = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.handle_endtag("p")
        if tag in BLOCKS:
            self.end_block()
        if tag == "br":
            self.parts.append(" ")
            self.marked.append(" ")
        if tag in VOID:
            return
        marks = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
        skip = tag in OUTSIDE or (tag == "header" and not self.main) or (tag not in ("html", "body", *MAIN) and bool(marks & MARKS))
        self.open.append((tag, skip))
        self.skip += skip
        self.hidden += tag in HIDDEN
        self.main += tag in MAIN

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if any(t == tag for t, _ in self.open):
            while True:
                t, skip = self.open.pop()
                self.skip -= skip
                self.hidden -= t in HIDDEN
                self.main -= t in MAIN
                if t == tag:
                    break

    def handle_data(self, data):
        if not self.hidden:
            (self.marked if self.skip else self.parts).append(data)


def blocks_of(html: str) -> list[tuple[str, bool | None]]:
    """All lines of a page, and whether each stands in an article; None for those its elements set beside the main text."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    has_article = any(inside for _, inside in parser.found)
    return [(text, inside or None) if has_article else (text, inside) for text, inside in parser.found]


def _numbered(a: list[str], b: list[str]) -> list[list]:
    """Both lists with frequent lines told apart by their number, so that they don't meet all with all."""
    often = {t for lines in (a, b) for t, n in Counter(lines).items() if n > REPEATED}
    out = []
    for lines in (a, b):
        seen = Counter()
        out.append([])
        for t in lines:
            seen[t] += t in often
            out[-1].append((t, seen[t]))
    return out


def common_lines(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """A longest common subsequence, as (line of ``a``, line of ``b``)."""
    a, b = _numbered(a, b)
    places = defaultdict(list)
    for j in range(len(b) - 1, -1, -1):
        places[b[j]].append(j)
    ends, links = [], []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, j, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            elif j < ends[k]:
                ends[k], links[k] = j, link
    out, link = [], links[-1] if links else None
    while link:
        out.append(link[:2])
        link = link[2]
    return out[::-1]


def _copied(shared: list[str], a: list[str], b: list[str], article: bool) -> bool:
    """Whether two main texts share so much that one is a copy: all lines of one or, of articles, half the text of one."""
    size = lambda lines: sum(map(len, lines))
    return len(shared) >= min(len(a), len(b)) or (article and 2 * size(shared) >= min(size(a), size(b)))


class Page:
    """A page that waits for its neighbours, and on how many of them each of its lines stands."""

    def __init__(self, host: str, html: str, row):
        self.host, self.row, self.blocks = host, row, blocks_of(html)
        self.lines = [t for t, _ in self.blocks]
        self.main = {i: t for i, (t, inside) in enumerate(self.blocks) if inside is not None}
        self.article = any(inside for _, inside in self.blocks)
        self.near, self.shared = 0, Counter()

    def meet(self, other: "Page") -> None:
        """Count what two pages share, unless one is a copy of the other."""
        pairs = common_lines(self.lines, other.lines)
        for page, found in ((self, [i for i, _ in pairs]), (other, [j for _, j in pairs])):
            found = [i for i in found if i in page.main]
            theirs = other if page is self else self
            if not _copied([page.main[i] for i in found], list(page.main.values()), list(theirs.main.values()), page.article):
                page.near += 1
                page.shared.update(found)

    def text(self) -> str:
        # All neighbours must have the line, or all but one of more than three.
        least = max(self.near - (self.near > 3), 2 if self.article else 1)
        return "\n\n".join(t for i, t in self.main.items() if self.shared[i] < least)


def _extract(batches):
    """Texts of pages that arrive sorted by host and path; each waits for the next ones."""
    waiting = []
    for batch in batches:
        done = []
        for i, (host, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
            page = Page(host, html, batch.slice(i, 1))
            if waiting and waiting[-1].host != host:
                done, waiting = done + waiting, []
            # Those before the last NEAR have met all their neighbours.
            for other in waiting[-NEAR:]:
                other.meet(page)
            waiting.append(page)
            if len(waiting) > NEAR:
                done.append(waiting.pop(0))
        if done:
            yield _rows([p.row for p in done], [p.text() for p in done])
    if waiting:
        yield _rows([p.row for p in waiting], [p.text() for p in waiting])


def _rows(rows, texts):
    table = pa.Table.from_batches(rows).select(["row"]).combine_chunks()
    return pa.RecordBatch.from_arrays([table.column("row").combine_chunks(), pa.array(texts, pa.string())], ["row", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html, ...) with ``text`` in place of html.

    White space in a block becomes one space; blocks are joined by an empty line in page
    order. A null or empty page has an empty text. Pages without a URL form a host of
    their own. Pages at the edge of a partition have neighbours on one side. Repeated
    pages keep their text. An empty table stays empty.
    """
    ship_by_value(sys.modules[__name__])
    rest = [c for c in pages.columns if c not in ("html", "text")]
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:www\.|m\.)?([^/?#]*)", 1))
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://[^/?#]*([^?#]*)", 1)
    keyed = pages.select(F.struct(*rest).alias("row"), "html", host.alias("host"), path.alias("path"), F.xxhash64("html").alias("tie"))
    ordered = keyed.repartitionByRange("host", "path", "tie").sortWithinPartitions("host", "path", "tie")
    schema = ordered.select("row", F.lit("").alias("text")).schema
    return ordered.select("row", "host", "html").mapInArrow(_extract, schema).select(*[f"row.`{c}`" for c in rest], "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return main_text(read(spark, data_dir, "pages", "page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
