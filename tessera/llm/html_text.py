"""Main text of web pages, found with a tree-structured graphical model.

Every block element and every run of text of a page is a node that is either
content or not. Node potentials come from simple features (what the markup
calls the part, length, share of links, punctuation); parent-child potentials
tie each node to the element around it. Messages are passed once from the
leaves to the root and once back (sum-product), which gives the exact
probability of each run of text being content.

The potentials are trained on labelled pages: pages whose own markup names
the article and the parts around it. Each is used twice, once with those names
hidden, so that the model also learns to tell parts apart by their text.

A missing or empty page has an empty text.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
SILENT = "script|style|template|noscript|svg|iframe|object|textarea|select|button|title|audio|video|canvas"
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
#: Opening one of these ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "dt": {"dt", "dd"},
          "dd": {"dt", "dd"}}
#: Names of elements, classes, ids and roles that mark parts around the article, or the article.
AROUND = frozenset("""ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
commentlist comments consent contentinfo cookie cookies copyright dialog discussion disclaimer disqus feedback footer
footnav form gdpr header login masthead menu modal nav navbar navigation newsletter notice notification notifications
pager pagination popup privacy promo promotion recommended related replies reply respond search share sharing sidebar
signup social sponsor sponsored subscribe subscription tags toolbar topbar warning widget widgets""".split())
ARTICLE = frozenset("article articlebody main post story entry content maincontent postcontent entrycontent".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>?)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\shidden\b|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
FEATURES = 20


class Page(NamedTuple):
    """Nodes in page order, parents first: parent, features, text (None for elements), what the markup says."""

    parent: list[int]
    features: list[list[int]]
    text: list[str | None]
    content: list[bool]


class TreeModel(NamedTuple):
    """Weight of each feature for a node being content, and the 2 x 2 log potentials of parent and child."""

    unary: np.ndarray
    pair: np.ndarray


def _role(tag: str, attributes: str, inside: bool) -> int:
    """-1 for a part around the article, 1 for the article, 0 if the markup does not say."""
    names = {tag}
    for found in NAMES.findall(attributes) if attributes else ():
        for name in re.split(r"\s+", "".join(found).lower()):
            names |= {name.replace("-", "").replace("_", ""), *re.split(r"[-_]+", name)}
    if HIDDEN.search(attributes):
        return -1
    if inside:  # an article's own heading is part of it
        names -= {"header", "content", "tags"}
    if names & AROUND and tag not in ("body", "html", "article", "main"):
        return -1
    return int(bool(names & ARTICLE))


def _text_features(text: str, linked: int, tag: str) -> list[int]:
    size = len(text)
    return [4 + (size >= 25) + (size >= 80) + (size >= 250), *([8] if 2 * linked > size else []),
            9 if text[-1:] in ".!?:…\"”»" else 10, *([11] if "©" in text[:200] else []),
            12 if tag == "p" else 13 if tag[:1] == "h" and tag[1:].isdigit() else 14 if tag == "li"
            else 15 if tag in ("div", "section", "body") else 17]


def parse_page(source: str | None) -> Page:
    """Build the tree of block elements and runs of text; wrong or cut markup is read as far as it goes."""
    page = Page([-1], [[0]], [None], [False])
    stack = [("", 0, 0)]  # tag, node, role of the nearest named part
    run: list[str] = []
    linked, link, last = 0, False, 0

    def flush() -> None:
        nonlocal linked
        if run:
            text = " ".join("".join(run).split())
            if text:
                tag, node, role = stack[-1]
                page.parent.append(node)
                page.features.append([1, *_text_features(text, linked, tag)])
                page.text.append(text)
                page.content.append(role > 0)
            run.clear()
        linked = 0

    source = source or ""
    for token in TOKEN.finditer(source):
        if token.start() > last:
            piece = source[last:token.start()]
            piece = html.unescape(piece) if "&" in piece else piece
            run.append(piece)
            linked += len(piece) * link
        last = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = not token[2]
        elif tag == "br":
            run.append(" ")
        elif tag == "hr":
            flush()
        elif tag in BLOCKS:
            flush()
            link = False
            if token[2]:
                at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if at:
                    del stack[at:]
                continue
            if stack[-1][0] in CLOSES.get(tag, ()) or stack[-1][0] == "p":
                stack.pop()
            _, node, role = stack[-1]
            own = _role(tag, token[4], role > 0)
            page.parent.append(node)
            page.features.append([2, *([3] if own < 0 else [16] if own > 0 else [])])
            page.text.append(None)
            stack.append((tag, len(page.parent) - 1, -1 if role < 0 else own or role))
            page.content.append(stack[-1][2] > 0)
    if last < len(source):
        piece = source[last:]
        run.append(html.unescape(piece) if "&" in piece else piece)
    flush()
    return page


class Forest(NamedTuple):
    """Several pages as one set of trees; ``levels`` holds the nodes of each depth below the roots."""

    parent: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]


def _forest(pages: list[Page]) -> Forest:
    sizes = np.array([len(p.parent) for p in pages])
    base = np.concatenate([[0], np.cumsum(sizes)])
    parent = np.concatenate([np.array(p.parent) + b * (np.array(p.parent) >= 0) for p, b in zip(pages, base)])
    x = np.zeros((len(parent), FEATURES))
    rows = np.repeat(np.arange(len(parent)), [len(f) for p in pages for f in p.features])
    x[rows, [k for p in pages for f in p.features for k in f]] = 1
    depth = np.zeros(len(parent), np.int64)
    for node in range(len(parent)):
        if parent[node] >= 0:
            depth[node] = depth[parent[node]] + 1
    return Forest(parent, x, [np.flatnonzero(depth == d) for d in range(1, int(depth.max()) + 1)])


def marginals(model: TreeModel, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over the trees: log beliefs of each node, and of each node's parent and itself."""
    n = len(forest.parent)
    up = np.zeros((n, 2))  # a node's potential times all messages from its children
    up[:, 1] = forest.features @ model.unary
    sent = np.zeros((n, 2))
    for nodes in reversed(forest.levels):
        sent[nodes] = np.logaddexp(*np.moveaxis(model.pair[None] + up[nodes][:, None, :], 2, 0))
        np.add.at(up, forest.parent[nodes], sent[nodes])
    belief, edge = up.copy(), np.full((n, 2, 2), -np.inf)
    for nodes in forest.levels:
        above = belief[forest.parent[nodes]] - sent[nodes]
        edge[nodes] = above[:, :, None] + model.pair[None] + up[nodes][:, None, :]
        belief[nodes] = np.logaddexp(edge[nodes][:, 0], edge[nodes][:, 1])
    norm = np.logaddexp(belief[:, 0], belief[:, 1])
    return belief - norm[:, None], edge - norm[:, None, None]


def _labels(page: Page) -> np.ndarray:
    """Runs of text as the markup says; an element is content if most text inside it is."""
    weight = np.array([len(t) * (1 if c else -1) if t else 0 for t, c in zip(page.text, page.content)])
    for node in range(len(weight) - 1, 0, -1):
        weight[page.parent[node]] += weight[node]
    return (weight > 0).astype(int)


def train_tree_model(pages: list[str | None], steps: int = 100, rate: float = 0.2, ridge: float = 2e-3) -> TreeModel:
    """Maximise the likelihood of the labels of pages that name their article."""
    # Without labelled pages: named parts and short linked text are not content.
    unary = np.zeros(FEATURES)
    unary[[3, 8, 11, 16, 7, 17]] = [-6, -2, -2, 4, 2, 0.5]
    pair = np.array([[2.0, -2.0], [0.0, 1.0]])
    prior = np.concatenate([unary, pair.ravel()])
    parsed = [p for p in map(parse_page, pages) if any(p.content)]
    if not parsed:
        return TreeModel(unary, pair)
    hidden = [p._replace(features=[[k for k in f if k not in (3, 16)] for f in p.features]) for p in parsed]
    forest = _forest(parsed + hidden)
    y = np.concatenate([_labels(p) for p in parsed] * 2)
    child = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[forest.parent[child]], y[child]), 1)
    w, size = prior.copy(), np.full(len(prior), 1e-6)
    for _ in range(steps):
        belief, edge = marginals(TreeModel(w[:FEATURES], w[FEATURES:].reshape(2, 2)), forest)
        g = np.concatenate([forest.features.T @ (np.exp(belief[:, 1]) - y),
                            (np.exp(edge[child]).sum(0) - seen).ravel()]) / len(y) + ridge * (w - prior)
        size += g * g
        w -= rate * g / np.sqrt(size)
    return TreeModel(w[:FEATURES], w[FEATURES:].reshape(2, 2))


def main_texts(model: TreeModel, sources: list[str | None]) -> list[str]:
    """The text of each page: its content runs in page order, one line each."""
    pages = [parse_page(s) for s in sources]
    if not pages:
        return []
    content = marginals(model, _forest(pages))[0][:, 1] > np.log(0.5)
    out, at = [], 0
    for page in pages:
        out.append("\n".join(t for t, c in zip(page.text, content[at:at + len(page.text)]) if t and c))
        at += len(page.text)
    return out


def extract_text(pages: DataFrame, training_pages: int = 200, together: int = 64) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``.

    The model is fitted on ``training_pages`` pages, picked by a hash of their
    id (of rows with the same id, one; rows without an id are not picked); every
    page is then read whole.
    """
    first = F.xxhash64("page_id"), F.col("page_id")
    named = pages.where("html is not null and page_id is not null")
    # Only ids are sorted; whole pages come to the driver for the picked ids alone.
    ids = named.select("page_id").distinct().orderBy(*first).limit(training_pages)
    sample = named.join(F.broadcast(ids), "page_id").groupBy("page_id").agg(F.min("html").alias("html")).orderBy(*first)
    model = train_tree_model([row["html"] for row in sample.collect()])
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, together):
                part = batch.slice(first, together)
                texts = main_texts(model, part.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
