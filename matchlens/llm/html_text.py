"""Main text of web pages: blocks are labelled content or boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.tables import read_corpus_table
from matchlens.session import ship_package

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown as prose.
SILENT = frozenset("button canvas head iframe noscript object option script select style svg template textarea title".split())
#: Elements that can stand in a page's head; any other one, or text, ends a head without an end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements inside a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math q ruby rb rp rt s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split()
)
#: Elements whose start ends an open one of these kinds, and the element that such an end never leaves.
ENDS_SIBLING = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)),
}
#: Elements that hold what surrounds an article.
SURROUNDINGS = frozenset("aside dialog footer form menu nav".split())
#: Names in a class, id or role that mark surroundings.
SURROUNDING_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: The ones that stay surroundings even if an article stands in them.
COMMENT_NAMES = frozenset("comment comments replies reply respond".split())
#: A name followed by one of these words names the same thing, as in "comment-list".
HOLDERS = frozenset("area bar block body box buttons container content form inner item items links list section slot unit wrap wrapper".split())
#: A name after one of these words tells about a page's state, as in "no-sidebar".
STATES = frozenset("has hide is no not show with without".split())
#: Elements that text of an article stands in.
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 p pre".split())

# The classifier's log-odds that a block is content.
IN_ARTICLE, IN_SURROUNDINGS, MOSTLY_LINKS, LONG_TEXT, SHORT_TEXT, IN_PROSE = 4.0, -12.0, -3.0, 2.0, -1.0, 1.5
LONG_CHARACTERS = 80
#: Cost of labelling two neighbouring blocks differently, divided by their distance in the document tree.
SMOOTHNESS = 2.0


def surrounding_name(name: str) -> str | None:
    """The surroundings that one class, id or role stands for."""
    words = re.findall(r"[a-z]+", name)
    if not words or words[0] in STATES:
        return None
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    return words[-1] if words[-1] in SURROUNDING_NAMES else None


@dataclass
class Block:
    """A block of text; ``above`` is the depth of the deepest element that it shares with the block before."""

    text: str
    element: int
    parent: int
    depth: int
    above: int
    log_odds: float


@dataclass
class Element:
    tag: str
    number: int
    depth: int
    #: Whether the element or one around it is surroundings, and whether those hold comments.
    around: bool
    comments: bool


class PageParser(HTMLParser):
    """Cuts a page into blocks of text and scores each by its place, links and length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = [Element("", 0, 0, False, False)]
        self.tags: Counter[str] = Counter()
        #: Open elements whose text is not shown.
        self.silent = 0
        self.parts: list[str] = []
        self.linked = self.count = self.above = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag in ENDS_PARAGRAPH and self.tags["p"]:
            self.handle_endtag("p")
        if tag in ENDS_SIBLING:
            self.end_sibling(*ENDS_SIBLING[tag])
        if tag in VOID:
            return
        self.count += 1
        names = {surrounding_name(n) for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()}
        outer, in_article = self.open[-1], self.tags["article"] + self.tags["main"] > 0
        comments = outer.comments or bool(names & COMMENT_NAMES)
        if tag in ("article", "main") and not in_article:
            around = comments
        else:
            own = tag in SURROUNDINGS or (tag == "header" and not in_article) or (tag not in ("html", "body", "main") and names != {None} and bool(names))
            around = outer.around or own
        self.open.append(Element(tag, self.count, outer.depth + (tag not in INLINE), around, comments))
        self.tags[tag] += 1
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        while self.tags[tag]:
            closed = self.open.pop()
            self.tags[closed.tag] -= 1
            self.silent -= closed.tag in SILENT
            self.above = min(self.above, self.open[-1].depth)
            if closed.tag == tag:
                return

    def end_sibling(self, tags: tuple[str, ...], holders: tuple[str, ...]) -> None:
        """Close an open element of ``tags`` that has no end tag, unless it stands outside the nearest of ``holders``."""
        if any(self.tags[t] for t in tags):
            for element in reversed(self.open):
                if element.tag in holders:
                    return
                if element.tag in tags:
                    self.handle_endtag(element.tag)
                    return

    def end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.handle_endtag("head")

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.tags["a"] else 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag not in INLINE)
            element = self.open[at]
            score = IN_ARTICLE if self.tags["article"] or self.tags["main"] else 0.0
            score += IN_SURROUNDINGS if self.open[-1].around else 0.0
            score += MOSTLY_LINKS if 2 * self.linked > len(text) else 0.0
            score += LONG_TEXT if len(text) >= LONG_CHARACTERS else SHORT_TEXT
            score += IN_PROSE if element.tag in PROSE else 0.0
            parent = next((e.number for e in reversed(self.open[:at]) if e.tag not in INLINE), -1)
            self.blocks.append(Block(text, element.number, parent, element.depth, self.above, score))
            self.above = element.depth
        self.parts, self.linked = [], 0


def smoothness_edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between blocks that follow each other, and between next blocks under one parent.

    An edge weighs less, the more steps lie between its blocks in the document tree.
    """
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            steps = blocks[i - 1].depth + block.depth - 2 * min(block.above, block.depth)
            edges.append((i - 1, i, SMOOTHNESS / max(1, steps)))
        sibling = last.get(block.parent, i - 1)
        if sibling != i - 1:
            edges.append((sibling, i, SMOOTHNESS / (1 if blocks[sibling].element == block.element else 2)))
        last[block.parent] = i
    return edges


def minimum_cut(log_odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (True: content) of least cost: log-odds given up, plus the edges between unlike labels.

    Positive log-odds are capacities from the source, negative ones to the
    sink.  The flow of each block from the source goes along shortest paths to
    blocks that still have room to the sink.  Once a block finds none, all it
    reached is cut off from the sink and is content.
    """
    excess = list(log_odds)
    room: list[dict[int, float]] = [{} for _ in excess]
    for a, b, w in edges:
        room[a][b] = room[a].get(b, 0.0) + w
        room[b][a] = room[b].get(a, 0.0) + w
    content = [False] * len(excess)
    for source in range(len(excess)):
        while excess[source] > 1e-9 and not content[source]:
            came, queue, end = {source: source}, deque([source]), None
            while queue and end is None:
                at = queue.popleft()
                for to, free in room[at].items():
                    if free > 1e-9 and to not in came and not content[to]:
                        came[to] = at
                        if excess[to] < -1e-9:
                            end = to
                            break
                        queue.append(to)
            if end is None:
                for i in came:
                    content[i] = True
                break
            path = [end]
            while path[-1] != source:
                path.append(came[path[-1]])
            steps = list(zip(path, path[1:], strict=False))
            flow = min(-excess[end], excess[source], *(room[a][b] for b, a in steps))
            excess[end] += flow
            excess[source] -= flow
            for b, a in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    labels = minimum_cut([b.log_odds for b in parser.blocks], smoothness_edges(parser.blocks))
    return "\n".join(b.text for b, content in zip(parser.blocks, labels, strict=True) if content)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Main text of every page: (id, text), without menus, adverts, notices, forms and comments.

    A null or empty page, or one without content, has an empty text.
    """
    ship_package(pages.sparkSession)
    id_type = pages.schema[id_col].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch["html"]], pa.string())
            yield pa.record_batch({**{c: batch[c] for c in batch.schema.names if c != "html"}, "text": texts})

    others = [c for c in pages.columns if c not in (id_col, html_col)]
    rows = pages.select(F.col(id_col).alias("id"), F.struct(*others, F.lit(None).cast("int").alias("_")).alias("others"), F.col(html_col).cast("string").alias("html"))
    out = rows.mapInArrow(extract, f"id {id_type}, others {rows.schema['others'].dataType.simpleString()}, text string")
    return out.select(F.col("id").alias(id_col), *(F.col("others")[c].alias(c) for c in others if c != "text"), "text")


def html_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_main_text(read_corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
