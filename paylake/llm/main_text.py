"""Extract the main text of web pages: boosted trees over DOM nodes and a hierarchical decoding.

Every block element is described by its subtree (how much text, in links, per tag), its attribute
names, its depth and how it stands among its siblings, and trees say how likely it lies in the main
text.  Labels are then chosen for the whole tree at once: on the way from the root a node may enter
the main text and leave it again (an advert within the article), but never enter it twice, so no
paragraph is kept of a part that is dropped.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import page_layouts as names
from paylake.llm.boosting import BoostedTrees
from paylake.llm.corpus import map_batches, table
from paylake.llm.page_layouts import Layouts

#: Elements whose text is never shown as text of the page.
SILENT = frozenset("script style noscript template head title textarea select option button svg math iframe object "
                   "canvas audio video datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags of block elements, by what they are for.
TAG_GROUPS = {name: group for group, tags in enumerate((
    "article main", "nav menu", "aside", "footer", "header", "form fieldset", "section div center body html",
    "p pre blockquote address", "h1 h2 h3 h4 h5 h6 hgroup", "ul ol dl", "li dt dd", "table tbody thead tfoot tr td th",
    "figure figcaption details summary dialog")) for name in tags.split()}
#: An opening tag closes an open element of the same group of these, up to the nearest list or table.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"})
HOLDERS = frozenset("ul ol dl table tbody thead tfoot body html div section article".split())
ATTRIBUTE_GROUPS = [frozenset(t for name in group for t in name.split("-")) - {"1", "list", "page", "more"} for group in (
    names.CONTENT_NAMES, names.AD_NAMES, names.SIDE_NAMES, names.COMMENT_NAMES + ["comment", "reply"], names.NOTICE_NAMES,
    names.FOOT_NAMES, names.HEAD_NAMES, names.MENU_NAMES, names.SHARE_NAMES)]
TOKEN = re.compile(r"[a-z]+")
TRAINING_PAGES = 800
#: Pages whose nodes are scored together.
PAGES_AT_ONCE = 100


class Page(HTMLParser):
    """Block elements of a page in page order, and its blocks of text.

    Text belongs to the innermost open block element; a block of text ends where any block element
    starts or ends.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.attributes = ["html"], [-1], [[]]
        self.blocks: list[tuple[int, list[str]]] = []
        self.link_chars, self.inline_tags = [0], [0]
        self.open, self.silent, self.links, self.fresh = [0], [], 0, True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in SILENT:
            self.silent.append((tag, len(self.open)))
        elif tag in TAG_GROUPS:
            self.silent = [s for s in self.silent if s[0] not in ("head", "title")]  # the page's body starts
            self._close_before(tag)
            self.tags.append(tag)
            self.parents.append(self.open[-1])
            self.attributes.append([(k, v or "") for k, v in attrs])
            self.link_chars.append(0)
            self.inline_tags.append(0)
            self.open.append(len(self.tags) - 1)
            self.links, self.fresh = 0, True
        elif tag == "br":
            self._add(" ")
        elif tag == "hr":
            self.fresh = True
        else:
            self.links += tag == "a"
            self.inline_tags[self.open[-1]] += 1

    def handle_startendtag(self, tag, attrs):
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def _close_before(self, tag):
        if self.tags[self.open[-1]] == "p":  # a block ends an open paragraph
            self.open.pop()
        group = next((g for g in SIBLINGS if tag in g), ())
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] in group:
                del self.open[at:]
                return
            if self.tags[self.open[at]] in HOLDERS and not (tag == "tr" and self.tags[self.open[at]] == "td"):
                return

    def handle_endtag(self, tag):
        if tag in SILENT:
            at = next((k for k, (name, _) in enumerate(self.silent) if name == tag), len(self.silent))
            del self.silent[at:]
        elif tag in TAG_GROUPS:
            self.fresh = True
            for at in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[at]] == tag:
                    del self.open[at:]
                    # An element ends with the block that it stands in, closed or not.
                    self.silent = [s for s in self.silent if s[1] <= len(self.open)]
                    break
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data):
        if not self.silent:
            self._add(data)

    def _add(self, text):
        node = self.open[-1]
        if self.fresh or self.blocks[-1][0] != node:
            self.blocks.append((node, []))
            self.fresh = False
        self.blocks[-1][1].append(text)
        if self.links:
            self.link_chars[node] += len(text)

    def texts(self) -> list[tuple[int, str]]:
        """Node and text of each block that has any, with white space as single spaces."""
        joined = ((node, " ".join("".join(parts).split())) for node, parts in self.blocks)
        return [(node, text) for node, text in joined if text]


def node_features(page: Page, texts: list[tuple[int, str]]) -> np.ndarray:
    """One row per block element, in page order."""
    count = len(page.tags)
    chars, marks, blocks, before = [0] * count, [0] * count, [0] * count, [0] * count
    links, tags = list(page.link_chars), [t + 1 for t in page.inline_tags]
    start = [1 << 60] * count
    at = 0
    for node, text in texts:
        chars[node] += len(text)
        marks[node] += text.count(".") + text.count(",")
        blocks[node] += 1
        start[node] = min(start[node], at)
        at += len(text)
    own = np.array(chars)
    siblings = [0] * count
    for node in range(count - 1, 0, -1):  # subtrees add up from the leaves
        parent = page.parents[node]
        chars[parent] += chars[node]
        marks[parent] += marks[node]
        blocks[parent] += blocks[node]
        links[parent] += links[node]
        tags[parent] += tags[node]
        start[parent] = min(start[parent], start[node])
        siblings[parent] += 1
    nothing = (False,) * len(ATTRIBUTE_GROUPS)
    depth, order, same = [0] * count, [0] * count, [False] * count
    own_names, above = [nothing] * count, [nothing] * count
    last_child: dict[int, int] = {}
    for node in range(1, count):
        parent = page.parents[node]
        depth[node] = depth[parent] + 1
        above[node] = above[parent]
        if page.attributes[node]:
            found = {t for name, value in page.attributes[node] if name in ("class", "id", "role", "itemprop", "aria-label")
                     for t in TOKEN.findall(value.lower())}
            own_names[node] = tuple(bool(found & group) for group in ATTRIBUTE_GROUPS)
            above[node] = tuple(map(max, above[parent], own_names[node]))
        previous = last_child.get(parent)
        if previous is not None:
            order[node] = order[previous] + 1
            before[node] = chars[previous]
            same[node] = page.tags[previous] == page.tags[node]
        last_child[parent] = node
    chars, marks, blocks, before, links, tags, start, order, siblings = map(
        np.array, (chars, marks, blocks, before, links, tags, start, order, siblings))
    parents = np.maximum(page.parents, 0)
    groups = np.array([TAG_GROUPS[t] for t in page.tags])
    parent_groups = groups[parents]
    whole = max(at, 1)
    numbers = np.stack([
        depth, np.log1p(chars), links / (chars + 1), chars / tags, marks / (chars + 1), np.log1p(blocks), chars / (blocks + 1),
        own / (chars + 1), order, siblings[parents], same, np.log1p(before), chars / (chars[parents] + 1), chars / whole,
        np.minimum(start, whole) / whole, np.full(count, log1p(whole)), parent_groups], axis=1)
    is_group = groups[:, None] == np.arange(max(TAG_GROUPS.values()) + 1)
    region = [0] * count  # the nearest telling tag above
    for node, group in enumerate(groups.tolist()):
        region[node] = group + 1 if group < 6 else region[page.parents[node]] if node else 0
    return np.concatenate([numbers, np.array(region)[:, None], is_group, own_names, above], axis=1)


def decode(parents: list[int], inside: np.ndarray) -> np.ndarray:
    """The likeliest labels of all nodes together, given each node's probability to be main text.

    States are before (0), in (1) and after (2) the main text; from a node to its children the state
    stays or moves on by one.
    """
    p = np.clip(inside, 1e-6, 1 - 1e-6)
    best = np.stack([np.log(1 - p), np.log(p), np.log(1 - p)], axis=1).tolist()
    for node in range(len(parents) - 1, 0, -1):
        before, within, after = best[node]
        total = best[parents[node]]
        total[0] += max(before, within)
        total[1] += max(within, after)
        total[2] += after
    state = [0] * len(parents)
    for node in range(1, len(parents)):
        first = state[parents[node]]
        state[node] = first if first == 2 or best[node][first] >= best[node][first + 1] else first + 1
    return np.array(state) == 1


def main_texts(htmls: list[str], trees: BoostedTrees) -> list[str]:
    """Blocks of each page's main text, joined by an empty line; empty if a page has none.

    The trees see the nodes of many pages at once, which costs far less than page by page.
    """
    pages = [Page(html) for html in htmls]
    texts = [page.texts() for page in pages]
    stops = np.cumsum([0] + [len(page.tags) for page in pages])
    features = [node_features(page, blocks) for page, blocks in zip(pages, texts)]
    inside = trees.predict(np.concatenate(features)) if features else np.zeros(0)
    out = []
    for page, blocks, start, stop in zip(pages, texts, stops, stops[1:]):
        kept = decode(page.parents, inside[start:stop])
        out.append("\n\n".join(text for node, text in blocks if kept[node]))
    return out


def train(pages: int = TRAINING_PAGES, seed: int = 1) -> BoostedTrees:
    """Fit the trees on generated pages of many layouts."""
    layouts, rows, labels = Layouts(seed), [], []
    for _ in range(pages):
        page = Page(layouts.page())
        inside = [False]
        for parent, attributes in zip(page.parents[1:], page.attributes[1:]):
            given = {name for name, _ in attributes}
            inside.append("data-not" not in given and ("data-main" in given or inside[parent]))
        rows.append(node_features(page, page.texts()))
        labels += inside
    return BoostedTrees(trees=60, depth=5, rate=0.25).fit(np.concatenate(rows), np.array(labels, dtype=float))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    A page that is missing, empty or without main text has the empty text; repeated rows each get a
    row; markup that is cut off or never closed is read as browsers do, as far as it goes.
    """
    trees = train()

    def make():
        def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
            htmls = batch.column(2).to_pylist()
            texts = [t for k in range(0, len(htmls), PAGES_AT_ONCE) for t in main_texts(htmls[k:k + PAGES_AT_ONCE], trees)]
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                              names=["page_id", "url", "text"])
        return handle
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    return map_batches(rows, make, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return (extract_main_text(table(spark, tables_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
