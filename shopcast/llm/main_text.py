"""Main text of web pages by inference on the page's own tree.

Every block element of a page is a node that is main text or not.  A node's
tag, attribute words, text size and link share speak for one or the other, and
parent-child potentials let neighbours in the tree agree or differ.  Two
sum-product passes, from the leaves up and from the root down, give every
node its exact probability of being main text.  The potentials are trained by
maximum likelihood on labelled pages, with the same two passes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopcast.functions.shipping import ship_by_value
from shopcast.llm.labelled_pages import labelled_pages

ship_by_value(__name__)

WORD_FEATURES = 2048
NUMBERS = 6
LONG_TEXT = 300          # characters beyond which a text's length says nothing more
PAGE_BYTES = 4_000_000   # pages whose trees are solved together

# Elements whose content is never text to read.
SILENT = frozenset("""script style head template noscript svg iframe object select textarea button title
                       annotation annotation-xml""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small
                      span strike strong sub sup time tt u var
                      math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot
                      mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())
# All that can stand in these; anything else ends them, closing tag or not.
HOLDS = {"head": frozenset("base basefont bgsound link meta title noscript script style template head html".split()),
         "select": frozenset("option optgroup hr script template button div selectedcontent img svg".split()) | INLINE}
# An opening tag on the left ends an open element on the right, up to the nearest boundary.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
BOUNDARY = frozenset("ul ol dl table article section div main aside nav header footer body".split())


@dataclass
class Tree:
    """Block elements of several pages; a parent stands before its children."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    open_root: list[bool] = field(default_factory=list)     # html and body: they hold anything
    label: list[int] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    word_node: list[int] = field(default_factory=list)
    word: list[int] = field(default_factory=list)
    blocks: list[tuple[int, int, str]] = field(default_factory=list)   # page, node, text


class _Reader(HTMLParser):
    """Adds one page's block elements and text blocks to a tree."""

    def __init__(self, tree: Tree, page: int):
        super().__init__(convert_charrefs=True)
        self.tree, self.page, self.text, self.links = tree, page, [], 0
        self.silent: list[str] = []   # open elements from the silent one inwards
        self.stack: list[tuple[str, int]] = []
        self._add("html", [])

    def updatepos(self, i: int, j: int) -> int:
        return j   # line numbers are not needed

    def _add(self, tag: str, attrs: list) -> None:
        t, up = self.tree, next((n for _, n in reversed(self.stack) if n >= 0), -1)
        node = len(t.parent)
        words, label = {f"<{tag}>"}, t.label[up] if up >= 0 else 0
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                words.update(re.findall("[a-z]+", value.lower()))
            elif name == "data-main" and value:
                label = int(value == "1")
        t.parent.append(up)
        t.depth.append(t.depth[up] + 1 if up >= 0 else 0)
        t.open_root.append(tag in ("html", "body"))
        t.label.append(label)
        t.chars.append(0)
        t.linked.append(0)
        for w in words:
            t.word_node.append(node)
            t.word.append(zlib.crc32(w.encode()) % WORD_FEATURES)
        self.stack.append((tag, node))

    def flush(self) -> None:
        """End the current text block, which belongs to the innermost block element."""
        text = " ".join("".join(self.text).split())
        if text:
            node = next(n for _, n in reversed(self.stack) if n >= 0)
            self.tree.blocks.append((self.page, node, text))
            self.tree.chars[node] += len(text)
            self.tree.linked[node] += min(self.links, len(text))
        self.text, self.links = [], 0

    def _pop_to(self, at: int) -> None:
        self.flush()
        del self.stack[max(1, at):]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" and self.silent[:1] == ["head"]:
            self.silent = []
        inner = len(self.silent) - 1
        while inner > 0 and self.silent[inner] in ("option", "optgroup"):
            inner -= 1
        if self.silent and tag not in HOLDS.get(self.silent[inner], (tag,)):
            del self.silent[inner:]
        if self.silent:
            if tag not in VOID:
                self.silent.append(tag)
            return
        if tag in SILENT:
            self.silent = [tag]
            self.text.append(" ")
        elif tag in VOID:
            self.text.append(" ")
            if tag == "hr":
                self.flush()
        elif tag in INLINE:
            self.stack.append((tag, -1))
        else:
            ends = CLOSES.get(tag, ()) + ("p",)
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i][0] in ends:
                    self._pop_to(i)
                    break
                if self.stack[i][0] in BOUNDARY:
                    break
            self.flush()
            if tag != "html":
                self._add(tag, attrs)
            elif dict(attrs).get("data-main") == "1":
                self.tree.label[self.stack[0][1]] = 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            while self.silent.pop() != tag:
                pass
            return
        if self.silent:
            if tag in INLINE or all(t != tag for t, _ in self.stack[1:]):
                return
            self.silent = []   # an element around the silent one closes
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                if tag in INLINE:
                    del self.stack[i]
                else:
                    self._pop_to(i)
                return
            if tag in INLINE and self.stack[i][1] >= 0:
                return

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.text.append(data)
            if any(t == "a" for t, _ in reversed(self.stack[-4:])):
                self.links += len(data)


def read_pages(pages: list[str]) -> Tree:
    """Trees and text blocks of pages; markup may be broken or missing."""
    tree = Tree()
    for i, html in enumerate(pages):
        reader = _Reader(tree, i)
        reader.feed(html)
        reader.close()
        reader.flush()
    return tree


@dataclass
class MainTextModel:
    """Log potentials: per attribute word, per number, and per parent-child pair (inside pages, under the root)."""

    words: np.ndarray
    numbers: np.ndarray
    edges: np.ndarray   # 2 x 2 x 2: under an open root or not, parent state, child state


class _Forest:
    """A tree's arrays, ready for message passing level by level."""

    def __init__(self, tree: Tree):
        self.parent, depth = np.array(tree.parent, np.int64), np.array(tree.depth, np.int64)
        self.word_node, self.word = np.array(tree.word_node, np.int64), np.array(tree.word, np.int64)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1) if len(order) else []
        self.kind = np.array(tree.open_root, np.int64)[self.parent] if len(order) else depth
        own = np.array([tree.chars, tree.linked], np.float64)
        total = own.copy()
        for level in reversed(self.levels[1:]):
            for row in total:
                np.add.at(row, self.parent[level], row[level])
        self.numbers = np.stack([np.ones(len(depth)), np.log1p(np.minimum(own[0], LONG_TEXT)) / 5, own[1] / np.maximum(own[0], 1),
                                 np.log1p(np.minimum(total[0], LONG_TEXT)) / 5, total[1] / np.maximum(total[0], 1),
                                 (total[0] == 0).astype(float)], axis=1)

    def beliefs(self, model: MainTextModel) -> tuple[np.ndarray, np.ndarray]:
        """Probability of main text per node, and of each parent-child state pair per edge."""
        n = len(self.parent)
        score = np.zeros((n, 2))
        score[:, 1] = self.numbers @ model.numbers + np.bincount(self.word_node, model.words[self.word], n)
        edge = model.edges[self.kind]
        up, inside = np.zeros((n, 2)), score.copy()
        for level in reversed(self.levels[1:]):        # leaves to root
            up[level] = np.logaddexp(edge[level, :, 0] + inside[level, None, 0], edge[level, :, 1] + inside[level, None, 1])
            np.add.at(inside, self.parent[level], up[level])
        whole, pairs = inside.copy(), np.zeros((n, 2, 2))
        for level in self.levels[1:]:                  # root to leaves
            rest = whole[self.parent[level]] - up[level]
            joint = rest[:, :, None] + edge[level] + inside[level][:, None, :]
            joint -= joint.max(axis=(1, 2), keepdims=True)
            pairs[level] = np.exp(joint)
            pairs[level] /= pairs[level].sum(axis=(1, 2), keepdims=True)
            down = np.logaddexp(rest[:, 0, None] + edge[level, 0], rest[:, 1, None] + edge[level, 1])
            whole[level] = inside[level] + down
            whole[level] -= whole[level].max(axis=1, keepdims=True)
        return 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -50, 50))), pairs


def fit_main_text_model(pages: list[str] | None = None, steps: int = 250, rate: float = 0.1,
                        decay: float = 3e-5) -> MainTextModel:
    """Maximise the likelihood of labelled pages (``data-main`` attributes), by default the built-in ones."""
    tree = read_pages(labelled_pages() if pages is None else pages)
    forest, label = _Forest(tree), np.array(tree.label)
    model = MainTextModel(np.zeros(WORD_FEATURES), np.zeros(NUMBERS), np.zeros((2, 2, 2)))
    child = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (forest.kind[child], label[forest.parent[child]], label[child]), 1)
    weights = [model.words, model.numbers, model.edges]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, pairs = forest.beliefs(model)
        expected = np.stack([pairs[child][forest.kind[child] == k].sum(axis=0) for k in (0, 1)])
        miss = p - label
        grads = [np.bincount(forest.word, miss[forest.word_node], WORD_FEATURES), forest.numbers.T @ miss, expected - seen]
        for w, g, m, v in zip(weights, grads, mean, square):
            g = g / len(label) + decay * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return model


def extract_pages(model: MainTextModel, pages: list[str]) -> list[str]:
    """Main text of each page: its blocks in page order, one per line."""
    tree = read_pages(pages)
    p, _ = _Forest(tree).beliefs(model)
    out: list[list[str]] = [[] for _ in pages]
    for page, node, text in tree.blocks:
        if p[node] >= 0.5:
            out[page].append(text)
    return ["\n".join(blocks) for blocks in out]


def main_text(model: MainTextModel, html: Column) -> Column:
    """Main text of a column of pages; empty for null pages and pages without any."""
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out, lot, size = [], [], 0
            for page in column.to_pylist():
                lot.append(page or "")
                size += len(lot[-1])
                if size >= PAGE_BYTES:
                    out += extract_pages(model, lot)
                    lot, size = [], 0
            yield pa.array(out + (extract_pages(model, lot) if lot else []), pa.string())
    return extract(html)
