"""Main text of web pages by a graphical model over the page tree.

Every block element and every run of text is a node that is content or not.  Node
potentials come from tags, names in ``class`` and ``id``, length and links; edge
potentials from how often children share their parent's state.  One pass of messages
up the tree and one down gives each node's exact marginal, and runs more likely than
not to be content make up the text.  Potentials are learned from labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.storage import read_table

#: Pages that potentials are learned from, at most.
LABEL_SAMPLE = 2_000
#: Elements that stand in a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page's text.
SILENT = set("script style noscript template title textarea select option button iframe svg canvas".split())
#: Elements that an opening tag ends; any block ends a paragraph.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Elements that keep those around them open.
KEEPS_OPEN = set("ul ol dl table article section div main aside nav body".split())
#: A comment, declaration or tag: closing slash, name, attributes.  Quotes count after = only.
TAG = re.compile(r"""<!--(?s:.*?)(?:-->|$)|<[!?][^>]*+(?:>|$)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|$)""")
NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")
#: Names in class and id, and elements, that mark parts beside the main text.
ASIDE = re.compile(r"(?:^|[^a-z])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|"
                   r"related|repl(?:y|ies)|respond|share(?!-?(?:price|holder|capital))|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[^a-z]|$)")
ASIDE_TAGS = set("nav aside footer form menu dialog".split())
#: Weight against content of the two above, and the limit of each learned weight.
ASIDE_WEIGHT, LIMIT = -12.0, 3.0
#: Share of children that may differ from their parent's state whatever was learned.
FREE = 0.005
FREE_EDGE = [[0.5, 0.5], [0.5, 0.5]]


@dataclass
class Tree:
    """Nodes in page order; a node's parent comes before it."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, parent: int, tag: str, names: str = "", text: str = "", linked: int = 0) -> int:
        for values, value in zip((self.parent, self.tag, self.names, self.text, self.linked), (parent, tag, names, text, linked)):
            values.append(value)
        return len(self.parent) - 1


class TreeBuilder:
    """Builds the tree of a page, however its tags are nested or cut off."""

    def __init__(self) -> None:
        self.tree = Tree()
        self.stack = [(self.tree.add(-1, "html"), "html")]
        self.links, self.parts, self.linked = 0, [], 0

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.tree.add(self.stack[-1][0], "#text", text=text, linked=self.linked)
            self.parts, self.linked = [], 0

    def close_to(self, tags: set[str]) -> None:
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][1] in tags:
                del self.stack[at:]
                return
            if self.stack[at][1] in KEEPS_OPEN:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.flush()
        self.close_to(CLOSES.get(tag, CLOSES["p"]))
        names = " ".join("".join(m).lower() for m in NAMES.findall(attributes)) if attributes else ""
        node = self.tree.add(self.stack[-1][0], tag, names)
        if tag not in VOID:
            self.stack.append((node, tag))

    def end(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self.flush()
            for at in range(len(self.stack) - 1, 0, -1):
                if self.stack[at][1] == tag:
                    del self.stack[at:]
                    break

    def data(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        self.parts.append(text)
        self.linked += len(text) if self.links else 0


def parse(html: str | None) -> Tree:
    """The tree of a page; an unfinished tag at its end is dropped."""
    page, build, at = html or "", TreeBuilder(), 0
    while found := TAG.search(page, at):
        if found.start() > at:
            build.data(page[at : found.start()])
        at = found.end()
        close, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if close:
            build.end(tag)
        elif tag in SILENT:
            end = re.compile(rf"</{tag}(?=[\s/>]|$)", re.I).search(page, at)
            at = end.start() if end else len(page)
        else:
            build.start(tag, attributes)
    build.data(page[at:])
    build.flush()
    return build.tree


def features(tree: Tree) -> list[tuple[str, ...]]:
    """What each node shows, as values that potentials are learned for."""
    found = []
    for tag, text, linked in zip(tree.tag, tree.text, tree.linked):
        if tag == "#text":
            size = min(6, len(text).bit_length() // 2)
            found.append((f"size {size}", f"links {round(4 * linked / len(text))}", f"stop {text[-1] in '.!?:;…'}"))
        else:
            found.append((f"tag {tag}",))
    return found


def aside(tree: Tree) -> tuple[list[bool], list[bool]]:
    """Elements whose tag or names say that they stand beside the main text, and all
    nodes in them."""
    own = [tag in ASIDE_TAGS or bool(names and ASIDE.search(names)) for tag, names in zip(tree.tag, tree.names)]
    within = own[:]
    for k in range(1, len(own)):
        within[k] |= within[tree.parent[k]]
    return own, within


def marked_up(tree: Tree) -> np.ndarray | None:
    """Labels of a page that marks its article: the nodes in it and not in a part
    beside the text.  None if no element or more than one is marked."""
    roots = [k for k, tag in enumerate(tree.tag) if tag == "article"]
    if len(roots) != 1:
        return None
    inside, (_, beside) = np.zeros(len(tree.tag), bool), aside(tree)
    for k, parent in enumerate(tree.parent):
        inside[k] = (k == roots[0] or (parent >= 0 and inside[parent])) and not beside[k]
    return inside


@dataclass(frozen=True)
class PageModel:
    """Log-odds of content by feature, and the chance of a child's state given its
    parent's, ``edges[is text][parent][child]``."""

    weights: dict[str, float]
    edges: list[list[list[float]]]

    def marginals(self, tree: Tree) -> list[float]:
        """Log-odds of content of every node, by sum-product messages: up to the root
        and down again.  A part beside the text says nothing about what holds it."""
        odds = [sum(self.weights.get(f, 0.0) for f in fs) for fs in features(tree)]
        apart, within = aside(tree)
        odds = [o + ASIDE_WEIGHT if w else o for o, w in zip(odds, within)]
        kinds = [FREE_EDGE if a else self.edges[tag == "#text"] for a, tag in zip(apart, tree.tag)]
        sent = [0.0] * len(odds)
        for k in range(len(odds) - 1, 0, -1):
            (a, b), (c, d) = kinds[k]
            o = exp(max(-300.0, min(300.0, odds[k])))
            sent[k] = log((c + d * o) / (a + b * o))
            odds[tree.parent[k]] += sent[k]
        for k in range(1, len(odds)):
            (a, b), (c, d) = kinds[k]
            o = exp(max(-300.0, min(300.0, odds[tree.parent[k]] - sent[k])))
            odds[k] += log((b + d * o) / (a + c * o))
        return odds

    def text(self, html: str | None) -> str:
        tree = parse(html)
        chosen = [o > 0 for o in self.marginals(tree)]
        return "\n".join(text for text, keep in zip(tree.text, chosen) if text and keep)


def learn(pages: Iterator[tuple[Tree, np.ndarray]]) -> PageModel:
    """Potentials from trees with a label for each node.  Unseen features say nothing,
    and no single one decides a page."""
    seen: dict[str, np.ndarray] = {}
    states, moves = np.ones(2), np.zeros((2, 2, 2))
    for tree, labels in pages:
        for fs, label in zip(features(tree), labels):
            states[int(label)] += 1
            for f in fs:
                seen.setdefault(f, np.ones(2))[int(label)] += 1
        for k in range(1, len(labels)):
            moves[int(tree.tag[k] == "#text"), int(labels[tree.parent[k]]), int(labels[k])] += 1
    weights = {f: float(np.clip(np.log(n[1] / states[1]) - np.log(n[0] / states[0]), -LIMIT, LIMIT)) for f, n in seen.items()}
    shares = (moves + [[1, 0], [0, 1]]) / (moves + [[1, 0], [0, 1]]).sum(axis=2, keepdims=True)
    return PageModel(weights, ((1 - FREE) * shares + FREE / 2).tolist())


def fit(pages: DataFrame) -> PageModel:
    """Learn from pages of ``pages(url, html)`` that mark their article themselves: at most
    ``LABEL_SAMPLE`` of under 200,000 characters, chosen by the hash of their content."""
    every = max(1, pages.count() // (4 * LABEL_SAMPLE))
    sample = pages.filter(F.pmod(F.xxhash64("html"), F.lit(every)) == 0)
    sample = sample.filter(F.col("html").rlike("(?i)<article") & (F.length("html") < 200_000)).select("html")
    rows = sample.orderBy(F.xxhash64("html"), "html").limit(LABEL_SAMPLE).toLocalIterator()
    trees = (parse(r.html) for r in rows)
    return learn((tree, labels) for tree in trees if (labels := marked_up(tree)) is not None)


def main_text(model: PageModel, html: str = "html") -> Column:
    """The main text of a column of pages, one line per block; empty if there is none."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(model.text, na_action=None) if len(pages) else pages.astype(str)

    return extracted(F.col(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", main_text(fit(pages)).alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
