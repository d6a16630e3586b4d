"""Main text of web pages: boosted trees judge every block element, and a tree-wide decision picks the text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.html_layouts import BOILERPLATE, MAIN, example_page
from limnos.session import materialize

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
SILENT_TAGS = frozenset("button head iframe noscript object script select style svg template textarea title".split())
#: Elements that may stand in the head; any other, or text, ends a head without an end tag.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: An opening tag on the left ends an open element on the right.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_OPEN_TAG_AT_END = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
_TOKENS = re.compile(r"[a-z]+")
_TAGS = ["article", "aside", "blockquote", "div", "footer", "form", "h1", "header", "li", "main", "nav", "p", "section", "table", "td", "ul"]
_GROUPS = [*(frozenset(_TOKENS.findall(tokens)) for _, tokens in BOILERPLATE.values()), frozenset(MAIN[1].split())]


class _Tree(HTMLParser):
    """Block elements in page order, with the text pieces that stand directly in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.main = ["html"], [-1], [""], [True]
        self.texts: list[tuple[int, str, bool]] = []  # element, text, inside a link; an empty text ends a block
        self.stack: list[tuple[str, int]] = [("html", 0)]
        self.silent = self.links = 0
        self.feed(_OPEN_TAG_AT_END.sub("", html))
        self.close()

    def _pop(self, depth: int) -> None:
        for tag, _ in self.stack[depth:]:
            self.silent -= tag in SILENT_TAGS
            self.links -= tag == "a"
        del self.stack[depth:]
        self.texts.append((self.stack[-1][1], "", False))

    def _end_head(self) -> None:
        for depth, (tag, _) in enumerate(self.stack):
            if tag == "head":
                self._pop(depth)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.stack[-1][0] == "head" and tag not in HEAD_TAGS:
            self._end_head()
        if tag in VOID_TAGS:
            self.texts.append((self.stack[-1][1], "" if tag == "hr" else " ", False))
            return
        if tag in BLOCK_TAGS:
            ends = CLOSES.get(tag, frozenset()) | {"p"}
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth][0] in ends:
                    self._pop(depth)
                    break
                if self.stack[depth][0] in BLOCK_TAGS:
                    break
            if tag in ("html", "body") and len(self.stack) == 1:
                return
            values = dict(attrs)
            self.tags.append(tag)
            self.parents.append(self.stack[-1][1])
            self.names.append(f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower())
            self.main.append("data-main" in values)
            self.stack.append((tag, len(self.tags) - 1))
            self.texts.append((len(self.tags) - 1, "", False))
        else:
            self.silent += tag in SILENT_TAGS
            self.links += tag == "a"
            self.stack.append((tag, self.stack[-1][1]))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] == tag:
                if tag in BLOCK_TAGS or any(t in BLOCK_TAGS for t, _ in self.stack[depth:]):
                    self._pop(depth)
                else:
                    for inner, _ in self.stack[depth:]:
                        self.silent -= inner in SILENT_TAGS
                        self.links -= inner == "a"
                    del self.stack[depth:]
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] == "head" and data.strip():
            self._end_head()
        if not self.silent:
            self.texts.append((self.stack[-1][1], data, self.links > 0))


def node_features(tree: _Tree) -> np.ndarray:
    """Per block element: densities of its subtree, depth, siblings, tag and attribute tokens."""
    n = len(tree.tags)
    chars, linked, marks, blocks, elements = (np.zeros(n) for _ in range(5))
    for node, text, link in tree.texts:
        size = len(text) - text.count(" ")
        chars[node] += size
        linked[node] += size * link
        marks[node] += text.count(",") + text.count(".")
    own = chars.copy()
    blocks += own > 0
    elements += 1
    children, depth, place = np.zeros(n), np.zeros(n), np.zeros(n)
    for i in range(1, n):
        p = tree.parents[i]
        depth[i], place[i] = depth[p] + 1, children[p]
        children[p] += 1
    for i in range(n - 1, 0, -1):
        for total in (chars, linked, marks, blocks, elements):
            total[tree.parents[i]] += total[i]
    parents = np.maximum(tree.parents, 0)
    tokens = [set(_TOKENS.findall(name)) for name in tree.names]
    named = np.array([[bool(t & group) for group in _GROUPS] for t in tokens], float)
    above = named.copy()
    for i in range(1, n):
        above[i] = np.maximum(above[i], above[parents[i]])
    tags = np.array([[tag == t for t in _TAGS] for tag in tree.tags], float)
    return np.column_stack([
        np.log1p(chars), linked / np.maximum(chars, 1), marks / np.maximum(chars, 1), chars / max(chars[0], 1),
        chars / np.maximum(elements, 1), own / np.maximum(chars, 1), blocks, chars / np.maximum(chars[parents], 1),
        depth, children, children[parents], place / np.maximum(children[parents], 1), tags, tags[parents], named, above,
    ])


def choose(parents: list[int], logit: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which everything above a chosen element is chosen too."""
    n = len(parents)
    chosen, left_out = -np.logaddexp(0, -logit), -np.logaddexp(0, logit)
    for i in range(n - 1, 0, -1):
        chosen[parents[i]] += max(chosen[i], left_out[i])
        left_out[parents[i]] += left_out[i]
    keep = chosen >= left_out
    keep[0] = True
    for i in range(1, n):
        keep[i] &= keep[parents[i]]
    return keep


def main_text(tree: _Tree, keep: np.ndarray) -> str:
    """Text of the kept elements: white space inside a block as one space, blocks apart by an empty line."""
    blocks, block = [], []
    for node, text, _ in [*tree.texts, (0, "", False)]:
        if text:
            if keep[node]:
                block.append(text)
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n\n".join(b for b in blocks if b)


class BoostedTrees:
    """The trees of a fitted Spark model as arrays, to score element batches inside tasks."""

    def __init__(self, model):
        self.weights, self.trees = list(model.treeWeights), []
        for tree in model.trees:
            rows, todo = [], [(tree._java_obj.rootNode(), -1, 0)]
            while todo:
                node, parent, side = todo.pop()
                if parent >= 0:
                    rows[parent][2 + side] = len(rows)
                leaf = node.getClass().getSimpleName() == "LeafNode"
                split = None if leaf else node.split()
                rows.append([0 if leaf else split.featureIndex(), np.inf if leaf else split.threshold(), len(rows), len(rows), node.prediction()])
                if not leaf:
                    todo += [(node.leftChild(), len(rows) - 1, 0), (node.rightChild(), len(rows) - 1, 1)]
            self.trees.append(np.array(rows, float))

    def logit(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for weight, tree in zip(self.weights, self.trees):
            at = np.zeros(len(x), int)
            while True:
                node = tree[at]
                to = np.where(x[np.arange(len(x)), node[:, 0].astype(int)] <= node[:, 1], node[:, 2], node[:, 3]).astype(int)
                if (to == at).all():
                    break
                at = to
            total += weight * tree[at, 4]
        return 2 * total


def train(spark: SparkSession, pages: int = 1500, trees: int = 20, depth: int = 5) -> BoostedTrees:
    """Fit the element model on that many example pages."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column(0).to_pylist():
                tree = _Tree(example_page(seed))
                yield pa.record_batch([pa.array(list(node_features(tree))), pa.array(tree.main, pa.float64())], ["features", "label"])

    rows = spark.range(0, pages, 1, 8).mapInArrow(elements, "features array<double>, label double")
    # A few ten thousand rows, read again for every level of every tree: written once, in few partitions.
    rows = materialize(rows.coalesce(2), "page-elements").select(array_to_vector("features").alias("features"), "label")
    return BoostedTrees(GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(rows))


def extract(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    NULL and empty pages, and those without main text, give an empty text. Repeated rows
    are returned as often as they occur.
    """

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        out = []
        for html in column:
            tree = _Tree(html.as_py() or "")
            out.append(main_text(tree, choose(tree.parents, model.logit(node_features(tree)))))
        return pa.array(out, pa.string())

    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"), train(spark))
