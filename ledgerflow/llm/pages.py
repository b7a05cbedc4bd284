"""The main text of web pages: flat text blocks and a decision tree.

A page is cut into blocks of text between block-level tags, whatever their
nesting.  A block is described by its words, the share of them inside links, the
same of the blocks before and after it, its kind, and whether the elements around
it are named for an article or for something beside one (menus, adverts, forms,
comments).  A decision tree, fitted on the small table ``labelled_blocks.txt``,
says which blocks are main text.
"""

from __future__ import annotations

import html
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.columns import in_slices

# Elements that do not end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
# Elements whose content is no text of the page.
SKIPPED = set("script style title noscript template textarea select button iframe object svg math canvas audio video".split())
# Elements that hold nothing and have no end tag.
VOID = set("area base br col embed hr input link meta param source track".split())
# Elements that may be left open; they say nothing about the place of what follows.
OPEN = set("p li dt dd tr td th thead tbody tfoot option html body head h1 h2 h3 h4 h5 h6".split())
# Names of elements, and words in class, id and role, that tell the place.
BESIDE = set(
    "nav aside footer form dialog menu navigation navbar navi breadcrumb breadcrumbs sidebar banner ad ads advert adverts"
    " advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice alert popup modal overlay"
    " newsletter subscribe subscription signup login register search share sharing social related recommended teaser widget"
    " comment comments respond reply replies disqus footnav copyright legal toolbar pagination pager skip masthead complementary"
    " contentinfo".split()
)
ARTICLE = set("article main articlebody".split())
KINDS = {**dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), 0), "p": 1, "li": 2}
_LABELS = {"h": 0, "p": 1, "li": 2, "div": 3}
_PLACES = {"article": 1, "aside": -1, "-": 0}

_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>""")
_PLAIN_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _place(tag: str, attributes: str, around: int) -> int:
    """1 inside an article, -1 beside it, 0 for neither; what lies beside an article
    or in a marked part of it stays there."""
    if around < 0 or tag in BESIDE:
        return -1
    names = {w.lower() for found in _NAMES.findall(attributes) for w in _WORD.findall("".join(found))} if attributes else set()
    if names & BESIDE or not around and (tag == "header" or "header" in names):
        return -1
    return 1 if around or tag in ARTICLE or names & ARTICLE else 0


@cache
def _end_of(tag: str) -> re.Pattern:
    return re.compile(f"</{tag}[^>]*>", re.I)


def text_blocks(page: str) -> list[tuple[str, int, int, int, int]]:
    """(text, kind, place, words, linked words) of each block of a page, in order.

    Every character is looked at a bounded number of times, however broken the
    page is.
    """
    blocks, parts = [], []  # parts: (text, in a link) of the block that is open
    around: list[tuple[str, int]] = []  # open elements that tell a place
    opened: dict[str, int] = {}
    never_ends: set[str] = set()
    kind, linked, at, tags = 3, False, 0, _TAG

    def close() -> None:
        if parts:
            decoded = [(html.unescape(text), link) for text, link in parts]
            words = "".join(text for text, _ in decoded).split()
            if words:
                in_links = sum(len(text.split()) for text, link in decoded if link)
                blocks.append((" ".join(words), kind, around[-1][1] if around else 0, len(words), min(in_links, len(words))))
            parts.clear()

    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            start = len(page)
        if start > at:
            parts.append((page[at:start], linked))
        if start == len(page):
            break
        follows = page[start + 1 : start + 2]
        if follows in ("!", "?"):  # comments and declarations
            end, size = (page.find("-->", start + 4), 3) if page.startswith("<!--", start) else (page.find(">", start), 1)
            at = end + size if end >= 0 else len(page)
            continue
        if not (follows == "/" or follows.isascii() and follows.isalpha()):
            parts.append(("<", linked))
            at = start + 1
            continue
        found = tags.match(page, start)
        if not found and tags is _TAG:  # a quote is never closed: ignore quotes from here on
            tags = _PLAIN_TAG
            found = tags.match(page, start)
        if not found:
            end = page.find(">", start)
            if end < 0:
                break  # the page ends within a tag
            at = end + 1
            continue
        at, tag, ends = found.end(), found[1].lower(), follows == "/"
        if tag in INLINE:
            linked = not ends if tag == "a" else linked
            continue
        if tag == "br":
            parts.append((" ", linked))
            continue
        if tag in SKIPPED and not ends:
            stop = None if tag in never_ends else _end_of(tag).search(page, at)
            if stop:
                at = stop.end()
            elif tag in ("script", "style"):
                at = len(page)
            else:
                never_ends.add(tag)
            continue
        close()
        linked, kind = False, 3 if ends else KINDS.get(tag, 3)
        if tag in VOID or tag in OPEN:
            continue
        if not ends:
            around.append((tag, _place(tag, found[2], around[-1][1] if around else 0)))
            opened[tag] = opened.get(tag, 0) + 1
        elif opened.get(tag):
            while True:
                name, _ = around.pop()
                opened[name] -= 1
                if name == tag:
                    break
    close()
    return blocks


def features(kind: np.ndarray, place: np.ndarray, words: np.ndarray, linked: np.ndarray, page: np.ndarray) -> np.ndarray:
    """One row per block; blocks of one ``page`` are neighbours, beyond its ends
    there are empty ones."""
    density = linked / np.maximum(words, 1)
    columns = [place, kind, words, density]
    for step in (1, -1):
        same = np.roll(page, step) == page
        same[0 if step == 1 else -1 :][:1] = False
        columns += [np.where(same, np.roll(words, step), 0), np.where(same, np.roll(density, step), 0)]
    return np.stack(columns, axis=1).astype(float) if len(words) else np.zeros((0, 8))


class Tree:
    """A decision tree of yes-or-no questions "is this feature at most so much?"."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 6):
        self.answer, self.split = bool(labels.mean() > 0.5), None
        best = _impurity(labels)
        if not depth or not best:
            return
        for j in range(rows.shape[1]):
            values = np.unique(rows[:, j])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, j] <= limit
                mixed = _impurity(labels[low]) + _impurity(labels[~low])
                if mixed < best - 1e-9:
                    best, self.split = mixed, (j, limit)
        if self.split:
            low = rows[:, self.split[0]] <= self.split[1]
            self.low, self.high = Tree(rows[low], labels[low], depth - 1), Tree(rows[~low], labels[~low], depth - 1)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if not self.split:
            return np.full(len(rows), self.answer)
        low = rows[:, self.split[0]] <= self.split[1]
        found = np.empty(len(rows), bool)
        found[low], found[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return found


def _impurity(labels: np.ndarray) -> float:
    """Gini impurity times the number of rows."""
    return 2 * len(labels) * labels.mean() * (1 - labels.mean()) if len(labels) else 0.0


def fit(table: str | None = None) -> Tree:
    """The tree for a labelled table in the format of ``labelled_blocks.txt``, by
    default that one."""
    lines = (table or Path(__file__).with_name("labelled_blocks.txt").read_text(encoding="utf-8")).splitlines()
    page = np.cumsum([not line for line in lines])
    rows = [(_LABELS[k], _PLACES[p], int(w), int(n), m == "yes", i) for line, i in zip(lines, page, strict=True)
            if line and line[0] != "#" for k, p, w, n, m in [line.split()]]
    kind, place, words, linked, main, page = map(np.array, zip(*rows, strict=True))
    return Tree(features(kind, place, words, linked, page), main)


def main_text(page: Column | str, tree: Tree | None = None) -> Column:
    """The main text of each whole HTML page, its blocks joined by line feeds.

    White space inside a block is one blank.  Null and empty pages, and pages
    without main text, give an empty text.
    """
    tree = tree or fit()

    def extract(pages: pa.Array) -> pa.Array:
        found = [text_blocks(text or "") for text in pages.to_pylist()]
        flat = [block for blocks in found for block in blocks]
        owner = np.repeat(np.arange(len(found)), [len(blocks) for blocks in found])
        numbers = np.array([block[1:] for block in flat], np.int64).reshape(-1, 4)
        main = tree.predict(features(*numbers.T, owner))
        texts: list[list[str]] = [[] for _ in found]
        for i in np.flatnonzero(main):
            texts[owner[i]].append(flat[i][0])
        return pa.array(["\n".join(t) for t in texts], pa.string())

    def run(pages: pa.Array) -> pa.Array:
        return in_slices(extract, pages)

    return F.arrow_udf(run, "string")(page)
