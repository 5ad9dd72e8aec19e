"""Extract the main text of web pages with a tree-structured graphical model.

Every block element of a page is a node that is main text or not. Its tag, its
class, id and role words, its length and its share of link text speak for one
side, and a potential between parent and child makes neighbours agree. Messages
passed up and down the tree (sum-product) give the exact marginal of each
node. The potentials are counted on labelled pages.

Null, empty and text-free pages give an empty text. Markup may be broken: open
elements end with their parent. White space in a block becomes one space.
Pages are handled one by one, so repeated rows get equal texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.llm.common import read_table

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Formulas are read as they stand in their line; their annotations repeat them in another notation.
INLINE |= frozenset("math semantics mi mn mo ms mtext mrow mfrac msqrt mroot mstyle mspace msub msup msubsup munder mover munderover mmultiscripts mpadded mphantom menclose mtable mtr mtd".split())
#: Elements that hold no readable text, and those that have no end tag.
SILENT = frozenset("annotation annotation-xml script style noscript template title svg iframe object select option textarea button canvas audio video".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Single pieces of text. Many links in them say little: an article may link whole sentences, and menus show by what holds them.
PIECES = frozenset("p blockquote h1 h2 h3 h4 h5 h6 figcaption caption pre".split())
#: Elements that end an open one of the second set when they begin.
ENDS = {tag: {"p"} for tag in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
ENDS |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "p"}, "td": {"p"}, "th": {"p"}, "option": {"option"}}
#: An open element is not ended from inside these.
SCOPES = frozenset("html body table td th ul ol dl div article section main aside nav form".split())


@dataclass
class Node:
    tag: str
    parent: int
    cues: set[str]
    marked: str | None = None
    size: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """Nodes in page order, and the text blocks as (node, text)."""

    html: str
    nodes: list[Node] = field(default_factory=lambda: [Node("", -1, set())])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.words, self.silent, self.links = [0], [], [], 0
        self.feed(self.html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.open[-1], text))
            self.nodes[self.open[-1]].size += len(text)
        self.words = []

    def handle_starttag(self, tag, attrs):
        if tag in SILENT:
            self.silent.append(tag)
        elif self.silent:
            return
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        elif tag == "a":
            self.links += 1
        if tag in INLINE or tag in EMPTY - {"hr"} or tag in SILENT or tag in ("td", "th", "head"):
            return  # a head may lack its end tag; what it holds is silent by itself
        self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            open_ = self.nodes[self.open[at]].tag
            if open_ in ENDS.get(tag, ()):
                del self.open[at:]
                break
            if open_ in SCOPES:
                break
        if tag == "hr":
            return
        named = dict(attrs)
        cues = {f"{key}:{word}" for key in ("class", "id", "role") for word in re.findall("[a-z]+", (named.get(key) or "").lower())}
        cues = {c.replace("id:", "class:") for c in cues} | {f"tag:{tag}"}
        parent = self.open[-1]
        self.nodes.append(Node(tag, parent, cues, named.get("data-main", self.nodes[parent].marked)))
        self.open.append(len(self.nodes) - 1)
        self.links = 0

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.silent.pop()

    def handle_endtag(self, tag):
        if tag in SILENT:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif not self.silent and tag not in INLINE and tag not in ("td", "th"):
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.nodes[self.open[i]].tag == tag), 0)
            if at:
                self.end_block()
                del self.open[at:]

    def handle_data(self, data):
        if not self.silent:
            self.words.append(data)
            self.nodes[self.open[-1]].linked += len(data.strip()) * bool(self.links)

    def evidence(self, node: Node) -> set[str]:
        """Cues of a node with its length and share of link text."""
        length = "none" if not node.size else "short" if node.size < 25 else "medium" if node.size < 80 else "long"
        links = "none" if not node.size else "many" if 2 * node.linked > node.size else "few"
        return node.cues | {f"length:{length}"} | (set() if node.tag in PIECES and links == "many" else {f"links:{links}"})


def log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@dataclass
class ContentModel:
    """Log potentials: of a cue as (other, main), and of parent and child labels."""

    cues: dict[str, tuple[float, float]]
    pairs: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, page: Page) -> list[float]:
        """Chance of each node to be main text, given the whole page."""
        nodes = page.nodes
        own = [[sum(self.cues[c][side] for c in page.evidence(n) if c in self.cues) for side in (0, 1)] for n in nodes]
        up = [[0.0, 0.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
            up[i] = [log_sum(*(own[i][side] + self.pairs[above][side] for side in (0, 1))) for above in (0, 1)]
            for side in (0, 1):
                own[nodes[i].parent][side] += up[i][side]
        chances = []
        for i, node in enumerate(nodes):
            if i:  # what the parent believes without this child; ``own`` already holds the full belief of the parent
                rest = [own[node.parent][side] - up[i][side] for side in (0, 1)]
                for side in (0, 1):
                    own[i][side] += log_sum(*(rest[above] + self.pairs[above][side] for above in (0, 1)))
            top = log_sum(*own[i])
            own[i] = [own[i][0] - top, own[i][1] - top]
            chances.append(math.exp(own[i][1]))
        return chances

    def text(self, html: str) -> str:
        page = Page(html)
        chances = self.marginals(page)
        return "\n\n".join(text for node, text in page.blocks if chances[node] >= 0.5)


def fit_content_model(pages: list[str]) -> ContentModel:
    """Count potentials on pages whose ``data-main`` attributes mark the main text."""
    seen, pairs, totals = {0: Counter(), 1: Counter()}, Counter(), Counter()
    for page in map(Page, pages):
        for node in page.nodes[1:]:
            side = int(node.marked == "1")
            seen[side].update(page.evidence(node))
            totals[side] += 1
            pairs[int(page.nodes[node.parent].marked == "1"), side] += 1
    chance = lambda cue, side: math.log((seen[side][cue] + 0.2) / (totals[side] + 0.4))
    step = lambda above, side: math.log((pairs[above, side] + 0.5) / (pairs[above, 0] + pairs[above, 1] + 1))
    return ContentModel({c: (chance(c, 0), chance(c, 1)) for c in seen[0] | seen[1]}, tuple((step(a, 0), step(a, 1)) for a in (0, 1)))


def labelled_pages() -> list[str]:
    """The layouts that come with the library."""
    return (files(__package__) / "labelled_pages.html").read_text("utf-8").split('<hr class="page">')


def main_text(html: str | Column, model: ContentModel | None = None) -> Column:
    """Main text of each page."""
    model = model or fit_content_model(labelled_pages())
    return F.pandas_udf(lambda pages: pages.map(lambda h: model.text(h or "")), "string")(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
