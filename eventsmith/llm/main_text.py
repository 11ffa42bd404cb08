"""The main text of web pages, by boosted trees over the nodes of each page's document tree.

Every element and every run of text is scored from its own and its subtree's
features. The decision for a page is then taken for the whole tree at once: a
node can only be kept with all that it stands in, and the set of kept nodes
with the highest total score wins.

The trees learn from pages that mark their article themselves. For half of
those pages the marks are hidden, so that the trees also learn to do without.

A mark such as ``sidebar`` or ``form`` on an element that holds the article only
names the layout, and does not speak against what is inside. An article's own ``header``
belongs to it, with its headline.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsmith.tables import load
from eventsmith.workers import ship_package

#: Pages that the trees are fitted on at most.
SAMPLE_PAGES = 300
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics annotation annotation-xml".split()
)
#: Inline elements that repeat a formula in another notation, which is not shown.
NOTATION = {"annotation", "annotation-xml"}
#: Elements whose text is never shown as text of the page.
SILENT = set("head script style noscript template svg iframe object canvas audio video select textarea button title".split())
#: An opening tag of the first kind ends an open element of the second.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
SCOPES = set("table ul ol dl html".split())
#: Words in a tag name, class, id or role that speak for the main text, and against it.
FOR = set("article main content post entry story body text".split())
READERS = set("comment comments reply replies disqus".split())
AGAINST = READERS | set(
    "nav navigation navbar menu header footer aside sidebar side ad ads advert advertisement banner sponsor sponsored promo "
    "notice cookie cookies consent popup modal newsletter subscribe form related "
    "share social breadcrumb breadcrumbs pagination widget login search copyright complementary contentinfo".split()
)
WORD = re.compile(r"[a-z]+")
#: Finds pages that may mark their article, for Spark to look for.
MARKED = rf"(?i)<(article|main)\b|\b(class|id|role)\s*=[^>]*(?<![a-z])({'|'.join(sorted(FOR))})(?![a-z])"
FEATURES = ("for", "against", "chars", "link_share", "depth", "siblings", "place", "page_share", "density", "is_text", "in_list")
#: Further features say whether a word that falls into each bucket names a node or the element around it.
WORD_BUCKETS = 32


@dataclass
class Node:
    """An element, or with ``text`` a run of text."""

    tag: str
    parent: int
    depth: int
    words: set[str]
    silent: bool
    text: str | None = None
    chars: int = 0
    link_chars: int = 0
    runs: int = 0
    marked_for: bool = False
    marked_against: bool = False
    children: list[int] = field(default_factory=list)


class PageTree(HTMLParser):
    """The block elements of a page and the runs of text between them, parents before children."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", -1, 0, set(), False)]
        self.open = [0]
        #: Where in ``open`` the elements of each tag are.
        self.places: dict[str, list[int]] = {}
        self.pieces: list[str] = []
        self.links = self.link_chars = self.notations = 0
        self.feed(html)
        self.close()
        self._end_run()
        for node in reversed(self.nodes[1:]):
            above = self.nodes[node.parent]
            above.chars += node.chars
            above.link_chars += node.link_chars
            above.runs += node.runs
        self._mark()

    def _mark(self) -> None:
        """Hand marks down from each element to all that it holds, but for those that only name the article's layout."""
        readers = [False] * len(self.nodes)
        for i, node in enumerate(self.nodes[1:], 1):
            readers[i] = readers[node.parent] or bool(node.words & READERS)
        named = [
            bool(n.words & FOR) and not r and (not n.words & AGAINST or n.tag in ("article", "main")) for n, r in zip(self.nodes, readers)
        ]
        most = max((n.chars for n, own in zip(self.nodes, named) if own), default=0)
        holds = [own and 2 * n.chars >= most for n, own in zip(self.nodes, named)]
        inside = list(holds)
        for i in range(len(self.nodes) - 1, 0, -1):
            holds[self.nodes[i].parent] |= holds[i]
        for i, node in enumerate(self.nodes[1:], 1):
            above = self.nodes[node.parent]
            headline = node.tag == "header" and inside[node.parent] and not node.words & AGAINST - {"header"}
            node.marked_for = above.marked_for or bool(node.words & FOR)
            node.marked_against = above.marked_against or (bool(node.words & AGAINST) and not holds[i] and not headline)
            inside[i] |= inside[node.parent]

    def _add(self, tag: str, words: set[str]) -> int:
        above = self.nodes[self.open[-1]]
        above.children.append(len(self.nodes))
        self.nodes.append(Node(tag, self.open[-1], above.depth + 1, words, above.silent or tag in SILENT))
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not self.nodes[self.open[-1]].silent:
            node = self.nodes[self._add("", set())]
            node.text, node.chars, node.link_chars, node.runs = text, len(text), min(self.link_chars, len(text)), 1
        self.pieces.clear()
        self.link_chars = 0

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        """End the innermost open element of ``tags``, and all in it, unless one of ``scopes`` is further in."""
        last, barrier = (max((self.places[tag][-1] for tag in some if self.places.get(tag)), default=0) for some in (tags, scopes))
        if last > barrier:
            for i in self.open[last:]:
                self.places[self.nodes[i].tag].pop()
            del self.open[last:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            self.notations += tag in NOTATION
            if tag in ("br", "mtd"):
                self.pieces.append(" ")
            return
        self._end_run()
        self.links = self.notations = 0
        if tag in VOID:
            return
        self._close({"p"}, SCOPES)
        if tag in CLOSES:
            self._close(CLOSES[tag], SCOPES - {"html"})
        words = {tag}.union(*[WORD.findall((value or "").lower()) for name, value in attrs if name in ("class", "id", "role")])
        if tag in ("html", "body"):
            words = set()
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(self._add(tag, words))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in NOTATION:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            self.notations = 0 if tag == "math" else max(0, self.notations - (tag in NOTATION))
        elif tag not in VOID:
            self._end_run()
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.notations:
            return
        self.pieces.append(data)
        if self.links:
            self.link_chars += len(data)

    def features(self, hide_marks: bool = False) -> np.ndarray:
        """A row for each node: ``FEATURES``, then the buckets of its words; ``hide_marks`` leaves out what names the article."""
        total = max(1, self.nodes[0].chars)
        rows = np.zeros((len(self.nodes), len(FEATURES) + WORD_BUCKETS))
        in_list = [False] * len(self.nodes)
        for i, node in enumerate(self.nodes):
            above = self.nodes[node.parent] if i else node
            in_list[i] = node.tag in ("li", "dd") or (i > 0 and in_list[node.parent])
            if not hide_marks:
                rows[i, [len(FEATURES) + crc32(word.encode()) % WORD_BUCKETS for word in node.words | above.words]] = 1
            rows[i, : len(FEATURES)] = (
                node.marked_for and not hide_marks, node.marked_against, np.log1p(node.chars), node.link_chars / max(1, node.chars),
                node.depth, len(above.children), 0.0, above.chars / total, np.log1p(node.chars / max(1, node.runs)),
                node.text is not None, in_list[i],
            )
        for node in self.nodes:
            for place, child in enumerate(node.children):
                rows[child, FEATURES.index("place")] = place / len(node.children)
        return rows

    def labels(self) -> np.ndarray | None:
        """Whether each node is or holds main text by the page's own marks; None for a page without marks."""
        own = [n.marked_for and not n.marked_against and not n.silent for n in self.nodes]
        for i in range(len(self.nodes) - 1, 0, -1):
            own[self.nodes[i].parent] |= own[i]
        return np.array(own, float) if any(own) else None

    def main_text(self, scores: np.ndarray) -> str:
        """The text of the best set of nodes in which each node's parent is kept too."""
        total = scores.copy()
        for i in range(len(self.nodes) - 1, 0, -1):
            if total[i] > 0:
                total[self.nodes[i].parent] += total[i]
        kept = np.zeros(len(self.nodes), bool)
        for i, node in enumerate(self.nodes):
            kept[i] = total[i] > 0 and (i == 0 or kept[node.parent])
        return "\n".join(node.text for node, keep in zip(self.nodes, kept) if keep and node.text is not None)


@dataclass
class Trees:
    """Boosted trees as arrays: for each node of each tree its feature, threshold, children and value."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: list[int]
    depth: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that each row is or holds main text."""
        total = np.zeros(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                left = rows[np.arange(len(rows)), self.feature[at]] <= self.threshold[at]
                at = np.where(left, self.below[at], self.above[at])
            total += self.value[at]
        return 2 * total


def _trees(model: GBTClassificationModel) -> Trees:
    """Copy a fitted model's trees out of the JVM. A leaf leads to itself."""
    nodes: list[list[float]] = []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth() > 0:
            nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[at][2] = add(node.leftChild(), weight)
            nodes[at][3] = add(node.rightChild(), weight)
        return at

    roots = [add(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    feature, threshold, below, above, value = map(np.array, zip(*nodes))
    return Trees(feature.astype(int), threshold, below.astype(int), above.astype(int), value, roots, model.getMaxDepth())


def learn_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Trees | None:
    """Fit trees on the nodes of ``sample_pages`` pages at most, chosen by a hash of ``html``.

    Only pages that mark an article are taken, and copies once. Returns None when there are none.
    """
    ship_package(pages.sparkSession)
    marked = pages.select("html", F.xxhash64("html").alias("hash")).where(F.col("html").rlike(MARKED))
    chosen = marked.select("hash").distinct().orderBy("hash").limit(sample_pages)
    sample = marked.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"]).select("html")

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch["html"]:
                page = PageTree(html)
                labels = page.labels()
                if labels is not None:
                    rows = page.features(hide_marks=len(html) % 2 == 0)
                    yield pd.DataFrame({"features": list(rows), "label": labels})

    rows = sample.mapInPandas(nodes, "features array<double>, label double").cache()
    if rows.select("label").distinct().count() < 2:
        return None
    classifier = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1)
    trees = _trees(classifier.fit(rows.select(array_to_vector("features").alias("features"), "label")))
    rows.unpersist()
    return trees


def main_text(html: Column, trees: Trees | None) -> Column:
    """The main text of a page: its blocks in order, one a line, with white space as single spaces.

    Null, empty and text-free pages give an empty string. Without ``trees``,
    all shown text that no mark speaks against is taken.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf(T.StringType())
    def texts(batch: pa.Array) -> pa.Array:
        found = []
        for html in batch:
            page = PageTree(html.as_py() or "")
            rows = page.features()
            found.append(page.main_text(trees.scores(rows) if trees else 0.5 - rows[:, FEATURES.index("against")]))
        return pa.array(found, pa.string())

    return texts(html)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """One row per page with its main text and that text's length."""
    pages = load(spark, root, "pages")
    text = main_text(pages["html"], learn_main_text(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
