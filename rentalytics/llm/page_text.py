"""The main text of web pages, by wrappers learnt from the pages of each host.

The pages of a host share a template that is filled with changing content. The
block elements of its pages are aligned as trees (simple tree matching: the largest
ordered set of pairs of equal elements whose parents are paired too), and the union
of all of them is the host's wrapper. Repeated neighbours, such as paragraphs or
menu entries, are one slot of it. A slot with the same text on all pages belongs to
the template, and one that changes holds content.

The article is then looked for among the slots that change, by what the wrapper says of
all pages together: menus consist of links, and the article holds most of the other
text. Each page is aligned with its wrapper and gives the text of its article slot, less
marked adverts, comments, forms and the like.

Wrappers are built in each task and merged by host, so pages never move for it, and their
size follows from the host's markup, not from its number of pages.
"""

from __future__ import annotations

import json
import re
import zlib
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.store import free_name, read_table, runs_in_workers, stored, worker_cache
from rentalytics.llm.url_rules import url_host

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("applet audio button canvas datalist embed iframe math noscript object option script select style "
                   "svg template textarea title video".split())
# An opening tag on the left ends an open element on the right.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
OUTSIDE = frozenset("aside dialog footer form menu nav".split())
# Words of class, id and role that mark what is no part of an article.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo related search "
    "share sharing sidebar social sponsor sponsored subscribe widget".split())
TEMPLATE_PAGES = 8  # so many pages must agree before a text of an article counts as template
MENU_SHARE, ARTICLE_SHARE = 0.5, 0.6
ALIKE = 0.7
DEEPEST = 100
NODES_AT_ONCE = 200_000


class Block:
    """A block element: text and inner blocks in order, and which of its characters are links."""

    __slots__ = ("tag", "items", "links", "marked", "article")

    def __init__(self, tag: str, marked: bool = False):
        self.tag, self.items, self.links, self.marked, self.article = tag, [], 0, marked, False


class PageReader(HTMLParser):
    """Builds the tree of block elements; inline elements are part of the text around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.unread, self.in_link = [Block("")], None, False
        self.deeper: list[str] = []  # open elements beyond the deepest level, whose text goes to that level

    def handle_starttag(self, tag, attrs):
        if self.unread:
            return
        if tag in UNREAD:
            self.unread = None if tag in EMPTY else tag
        elif tag in INLINE:
            self.in_link = self.in_link or tag == "a"
            if tag == "br":
                self.handle_data(" ")
        else:
            self.in_link = False
            tags = [b.tag for b in self.open]
            if "p" in tags:
                self.end("p")
            elif tag in ENDS:
                within = max((i for i, t in enumerate(tags) if t in ("ul", "ol", "dl", "table")), default=0)
                for t in ENDS[tag].split():
                    if t in tags[within:]:
                        self.end(t)
                        break
            block = Block(tag, tag in OUTSIDE or is_marked(attrs))
            self.open[-1].items.append(block)
            if tag not in EMPTY:
                if len(self.open) < DEEPEST:
                    self.open.append(block)
                else:
                    self.deeper.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # as browsers do, a closing slash is ignored

    def handle_endtag(self, tag):
        if self.unread:
            self.unread = None if tag == self.unread else self.unread
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.end(tag)

    def end(self, tag):
        if tag in self.deeper:
            while self.deeper.pop() != tag:
                pass
            return
        self.deeper.clear()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                self.in_link = False
                break

    def handle_data(self, data):
        if not self.unread:
            items = self.open[-1].items
            if items and isinstance(items[-1], list):
                items[-1].append(data)
            else:
                items.append([data])
            if self.in_link:
                self.open[-1].links += len(data)


def is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name in ("class", "id", "role") and not OUTSIDE_WORDS.isdisjoint(re.split(r"[\s_-]+", (value or "").lower())):
            return True
        if name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value or "", re.I)):
            return True
    return False


def read_page(html: str | None) -> Block:
    html = html or ""
    last = html.rfind("<")
    if re.match(r"<[A-Za-z/!?][^>]*\Z", html[last:] if last >= 0 else ""):
        html = html[:last]  # the page was cut off within a tag
    reader = PageReader()
    reader.feed(html)
    reader.close()
    return reader.open[0]


class Slot:
    """Aligned blocks: ``text`` is a digest of what they say, or None once it has differed.

    ``blocks`` are a single page's own; wrappers have none.
    """

    __slots__ = ("tag", "pages", "chars", "links", "text", "inner", "blocks")

    def __init__(self, tag, pages, chars, links, text, inner, blocks=()):
        self.tag, self.pages, self.chars, self.links, self.text = tag, pages, chars, links, text
        self.inner, self.blocks = inner, blocks

    def to_list(self) -> list:
        return [self.tag, self.pages, self.chars, self.links, self.text, [s.to_list() for s in self.inner]]

    @staticmethod
    def from_list(x: list) -> Slot:
        return Slot(*x[:5], [Slot.from_list(y) for y in x[5]])

    def size(self) -> int:
        return 1 + sum(s.size() for s in self.inner)


def match_size(a: Slot, b: Slot) -> int:
    """How many pairs simple tree matching finds between two trees."""
    return 1 + sum(match_size(x, y) for x, y in match(a.inner, b.inner) if x and y) if a.tag == b.tag else 0


def match(left: list[Slot], right: list[Slot]) -> list[tuple[Slot | None, Slot | None]]:
    """Align two ordered lists of trees by the largest match; what has no partner stands alone."""
    if [s.tag for s in left] == [s.tag for s in right]:
        return list(zip(left, right))
    gains = [[match_size(a, b) for b in right] for a in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, row in enumerate(gains):
        for j, gain in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain)
    pairs, i, j = [], len(left), len(right)
    while i or j:
        if i and j and gains[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + gains[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            pairs.append((None, right[j]))
        else:
            i -= 1
            pairs.append((left[i], None))
    return pairs[::-1]


def merge(a: Slot, b: Slot, same_page: bool = False) -> Slot:
    """Both trees in one: slots of the same page follow one another, those of different pages are compared."""
    inner = [merge(x, y, same_page) if x and y else x or y for x, y in match(a.inner, b.inner)]
    text = zlib.crc32(f"{a.text} {b.text}".encode()) if same_page else a.text if a.text == b.text else None
    return Slot(a.tag, max(a.pages, b.pages) if same_page else a.pages + b.pages, a.chars + b.chars,
                a.links + b.links, text, fold(inner) if same_page else inner, [*a.blocks, *b.blocks])


def is_alike(a: Slot, b: Slot) -> bool:
    """Whether most nodes of two trees match."""
    return a.tag == b.tag and 2 * match_size(a, b) >= ALIKE * (a.size() + b.size())


def fold(slots: list[Slot]) -> list[Slot]:
    """Make neighbours of like structure one slot, and repeated groups of up to four neighbours one group."""
    out: list[Slot] = []
    for slot in slots:
        out.append(slot)
        size = 1
        while size <= min(4, len(out) // 2):
            if all(map(is_alike, out[-2 * size:-size], out[-size:])):
                out[-2 * size:] = [merge(x, y, True) for x, y in zip(out[-2 * size:-size], out[-size:])]
                size = 0
            size += 1
    return out


def outline(block: Block) -> Slot:
    """The slots of a page."""
    inner = [outline(x) for x in block.items if isinstance(x, Block)]
    own = [" ".join("".join(x).split()) for x in block.items if isinstance(x, list)]
    text = zlib.crc32("\n".join([*own, *(str(s.text) for s in inner)]).encode("utf-8", "replace"))
    return Slot(block.tag, 1, sum(map(len, own)) + sum(s.chars for s in inner), block.links + sum(s.links for s in inner),
                text, fold(inner), [block])


def is_template(slot: Slot) -> bool:
    return slot.text is not None and slot.pages >= TEMPLATE_PAGES


def article_slot(wrapper: Slot) -> Slot:
    """The innermost ``article`` or ``main``, else the innermost slot that holds most text which changes and is no menu."""
    at = wrapper
    while True:
        # Where a host's pages are all copies, nothing tells the template apart.
        content = [s for s in at.inner if s.chars and (is_template(at) or not is_template(s)) and s.tag not in OUTSIDE
                   and s.links <= MENU_SHARE * s.chars]
        named = [s for s in content if s.tag in ("article", "main")]
        most = max(named or content, key=lambda s: s.chars, default=None)
        if most is None or (not named and (
                at.tag in ("article", "main") or not most.inner or most.chars < ARTICLE_SHARE * at.chars
                or any(re.fullmatch("h[1-6]|header", s.tag) for s in content if s is not most))):
            return at
        at = most


def page_text(page: Slot, wrapper: Slot, article: Slot) -> str:
    """The page's blocks of text in the wrapper's article slot, one per line."""
    template = set()

    def align(own: Slot, slot: Slot, inside: bool):
        for b in own.blocks:
            b.article = slot is article
            if inside and is_template(slot):
                template.add(id(b))
        for x, y in match(own.inner, slot.inner):
            if x and y:
                align(x, y, inside or slot is article)

    def read(block: Block, inside: bool):
        inside = inside or block.article
        for x in block.items:
            if isinstance(x, Block):
                if not (inside and (x.marked or id(x) in template)):
                    read(x, inside)
            elif inside and (text := " ".join("".join(x).split())):
                lines.append(text)

    lines: list[str] = []
    # If all of an article is the same on every page, it is no template.
    align(page, wrapper, False)
    if is_template(article):
        template.clear()
    read(page.blocks[0], False)
    return "\n".join(lines)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One row ``(host, wrapper)`` per host of ``pages (host, html)``."""
    def learn(batches):
        found, held, part = {}, 0, TaskContext.get().partitionId()

        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([part] * len(found), pa.int32()),
                 pa.array([json.dumps(w.to_list()) for w in found.values()], pa.string())], ["host", "part", "wrapper"])

        for batch in batches:
            for host, html in zip(*batch.columns):
                page, host = outline(read_page(html.as_py())), host.as_py()
                strip(page)
                held -= found[host].size() if host in found else 0
                found[host] = merge(found[host], page) if host in found else page
                held += found[host].size()
                if held > NODES_AT_ONCE:
                    yield rows()
                    found, held = {}, 0
        yield rows()

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for x in frame["wrapper"]:
            wrapper = Slot.from_list(json.loads(x))
            whole = merge(whole, wrapper) if whole else wrapper
        return frame.head(1).assign(wrapper=json.dumps(whole.to_list()))

    schema = "host string, part int, wrapper string"
    parts = pages.select("host", "html").mapInArrow(learn, schema).withColumn("part", F.col("part") % 64)
    # In two steps, so that a host that is on every machine does not meet in one task at once.
    return parts.groupBy("host", "part").applyInPandas(join, schema).groupBy("host").applyInPandas(
        join, schema).select("host", "wrapper")


def strip(slot: Slot) -> None:
    """Forget the page's own blocks."""
    slot.blocks = ()
    for s in slot.inner:
        strip(s)


def known_wrapper(text: str) -> tuple[Slot, Slot]:
    cache = worker_cache().setdefault("wrappers", {})
    if text not in cache:
        if len(cache) > 1000:
            cache.clear()
        wrapper = Slot.from_list(json.loads(text))
        cache[text] = wrapper, article_slot(wrapper)
    return cache[text]


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``text``, the main text of each page; no row is dropped.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line ends. A null or empty page, or one without main text, gives an
    empty text. Pages without a URL form a host of their own. A host's first few pages
    are judged by what is marked and where most text is, since too few agree on a template.
    Other columns are kept, but for an old ``text``.
    """
    host, wrapper = free_name(pages, "host"), free_name(pages, "wrapper")
    kept = [c for c in pages.columns if c != html_col and c.lower() != "text"]
    with_host = pages.withColumn(host, url_host(F.col(url_col)))
    wrappers = stored(learn_wrappers(with_host.select(F.col(host).alias("host"), F.col(html_col).alias("html"))),
                      "page-wrappers")
    # Spark broadcasts the wrappers if their table is small, and otherwise sorts and merges.
    joined = with_host.join(wrappers.select(F.col("host").alias(host), F.col("wrapper").alias(wrapper)), host)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [page_text(outline(read_page(html.as_py())), *known_wrapper(w.as_py()))
                         for html, w in zip(some.column(0), some.column(1))]
                yield pa.RecordBatch.from_arrays([*some.columns[2:], pa.array(texts, pa.string())], [*kept, "text"])

    schema = pages.select(*kept, F.lit("").alias("text")).schema
    return joined.select(html_col, wrapper, *kept).mapInArrow(run, schema)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


runs_in_workers(__name__)
