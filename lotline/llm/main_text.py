"""The main text of web pages, found by what the pages of a host have in common.

1. Every page is read into containers (``article``, ``div``, ``section``, ...). Each has a
   generalised path: tags and classes from the top, with numbers replaced, so pages made
   from one template share it. A page votes for the deepest container that holds most of
   its running text; the vote weighs less where there is little text to judge by.
2. Spark adds up the votes of each host.
3. Every page is read again, and the text is taken from the containers on its host's
   winning path. Pages without that path use the container they voted for.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out by their tags, roles and class names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of a page's running text that its main container holds at least.
SHARE = 0.8
#: Running text (code points) at which a page's vote weighs half.
HALF = 500
#: Parts that the pages of one host are dealt to, as a host may hold a large share of all pages.
PARTS = 64
#: Deeper containers count as part of the one at this depth.
DEEPEST = 60

_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>|[!?/][^>]*(?:>|\Z))""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = {x: re.compile(rf"</{x}(?=[\s/>])", re.I) for x in ("script", "style", "title", "textarea", "noscript", "iframe", "template")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("article main section div td th center form fieldset details body".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address aside blockquote caption dd dl dt figcaption figure footer h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li nav ol p pre summary table tbody tfoot thead tr ul".split()
)
#: A start tag of these ends an open one of the same group, unless one of the last group lies between.
_ENDS = {x: (frozenset(a.split()), frozenset(b.split())) for x, a, b in [
    ("li", "li", "ul ol"), ("dt", "dt dd", "dl"), ("dd", "dt dd", "dl"), ("tr", "tr td th", "table"), ("td", "td th", "tr table"), ("th", "td th", "tr table"),
]}
_LEFT_OUT = frozenset("nav footer aside head select button svg object canvas dialog menu".split())
_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar".split())
#: Class and id names of page parts that are not the article, as a whole or as their first or last word.
_PARTS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs header masthead footer sidebar aside widget widgets
    notice notices alert cookie cookies consent gdpr banner popup modal ad ads adv advert adverts advertisement sponsor
    sponsored promo promotion comment comments disqus form newsletter subscribe signup login search share sharing social
    related recommended pagination pager""".split()
)
#: Words before or in such names that make them part of the article, or say what a page has.
_OWN = frozenset("has with without no article post entry story main content".split())


class Node(NamedTuple):
    """A container of a page."""

    path: str
    parent: int
    whole: bool  # an element that stands for the article as a whole


class Block(NamedTuple):
    """The text between two block boundaries."""

    node: int
    form: int  # the form around it, or -1
    text: str
    linked: int  # code points of it inside links


def _names(attributes: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if "=" in attributes else {}


def _is_left_out(tag: str, names: dict[str, str], in_article: bool) -> bool:
    if tag in _LEFT_OUT or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main") or not names:
        return False
    if names.get("role", "").lower() in _ROLES:
        return True
    for name in f"{names.get('class', '')} {names.get('id', '')}".split():
        words = [x.lower() for x in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        if not words or words[0] in ("has", "with", "without", "no"):
            continue
        if words[-1] in ("header", "form") and words[0] in _OWN:
            continue
        if words[0] in _PARTS or words[-1] in _PARTS:
            return True
    return False


def _step(tag: str, names: dict[str, str]) -> str:
    """One step of a generalised path."""
    return ".".join([tag, *sorted({re.sub(r"\d+", "0", x) for x in names.get("class", "").split()})])


def read_page(html: str) -> tuple[list[Node], list[Block]]:
    """The containers of a page and the blocks of text in them, without the parts that are left out."""
    nodes, blocks = [Node("", -1, False)], []
    stack: list[tuple[str, int, int, bool]] = []  # tag, container, form around, left out
    node, form, out, links = 0, -1, False, 0
    forms: list[bool] = []  # of each form, whether it holds the article
    text: list[str] = []
    linked, at = 0, 0

    def end_block() -> None:
        nonlocal linked
        if text:
            whole = " ".join("".join(text).split())
            if whole:
                blocks.append(Block(node, form, whole, linked))
            text.clear()
            linked = 0

    def leave(depth: int) -> None:
        nonlocal node, form, out, links
        links -= sum(x[0] == "a" for x in stack[depth:])
        del stack[depth:]
        node, form, out = stack[-1][1:] if stack else (0, -1, False)

    while match := _TAG.search(html, at):
        if not out and match.start() > at:
            piece = html[at : match.start()]
            piece = unescape(piece) if "&" in piece else piece
            text.append(piece)
            linked += len(piece) if links else 0
        at = match.end()
        tag = match[2]
        if tag is None:
            continue
        tag = tag.lower()
        if match[1]:
            block = tag in _BLOCKS
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    if block:
                        end_block()
                    leave(depth)
                    break
                if not block and stack[depth][0] in _BLOCKS:
                    break
            continue
        if tag in _RAW:
            close = _RAW[tag].search(html, at)
            at = close.start() if close else len(html)
            continue
        if tag == "br":
            text.append(" ")
        if tag in _BLOCKS:
            end_block()
            ended, limit = _ENDS.get(tag, (frozenset(), frozenset()))
            for depth in range(len(stack) - 1, -1, -1):
                name = stack[depth][0]
                if name == "p" or name in ended:
                    leave(depth)
                elif name in limit or (name in _BLOCKS and not ended):
                    break
        if tag in _VOID:
            continue
        if not out:
            names = _names(match[3])
            in_article = nodes[node].whole or "article" in nodes[node].path
            out = _is_left_out(tag, names, in_article)
            if form >= 0 and tag in ("article", "main", "h1"):
                forms[form] = True
            if tag == "form":
                form = len(forms)
                forms.append(False)
            if not out and tag in _CONTAINERS and tag != "body" and nodes[node].path.count("/") < DEEPEST:
                whole = tag in ("article", "main") or names.get("role", "").lower() in ("article", "main")
                nodes.append(Node(f"{nodes[node].path}/{_step(tag, names)}", node, whole))
                node = len(nodes) - 1
        links += tag == "a"
        stack.append((tag, node, form, out))
    if not out:
        text.append(unescape(html[at:]))
    end_block()
    return nodes, [x for x in blocks if x.form < 0 or forms[x.form]]


def main_container(nodes: list[Node], blocks: list[Block]) -> tuple[int, float]:
    """The container that a page votes for, and the running text it holds.

    Links count against a container. Where the text lies in parts of an ``article`` or
    ``main`` element, that element is chosen.
    """
    held = [0.0] * len(nodes)
    for block in blocks:
        held[block.node] += max(0, len(block.text) - 2 * block.linked)
    for k in range(len(nodes) - 1, 0, -1):
        held[nodes[k].parent] += held[k]
    best = max((k for k in range(len(nodes)) if held[k] >= SHARE * held[0]), key=lambda k: (nodes[k].path.count("/"), held[k]))
    above = best
    while above > 0 and not nodes[above].whole:
        above = nodes[above].parent
    best = above if above > 0 else best
    return best, held[best]


def text_below(nodes: list[Node], blocks: list[Block], path: str | None) -> tuple[str, str]:
    """The path that a page's text is taken from, and the text."""
    inside = [x.path == path for x in nodes]
    if not any(inside):
        best, _ = main_container(nodes, blocks)
        path = nodes[best].path
        inside = [k == best for k in range(len(nodes))]
    for k in range(1, len(nodes)):
        inside[k] |= inside[nodes[k].parent]
    return path, " ".join(x.text for x in blocks if inside[x.node])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for html in batch.column("html"):
            nodes, blocks = read_page(html.as_py())
            best, held = main_container(nodes, blocks)
            found.append((nodes[best].path, held / (held + HALF)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=["host", "path", "vote"],
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_below(*read_page(html.as_py()), path.as_py()) for html, path in zip(batch.column("html"), batch.column("path"), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.string())],
            names=["id", "url", "path", "text"],
        )


def host_of(url: Column) -> Column:
    """The host of an address in lower case, without user and port; NULL if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The winning container path of every host: ``host``, ``path`` and the weight of its ``votes``.

    Pages without a host don't vote. Ties go to the last path in code-point order.
    """
    rows = pages.select(host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))
    votes = rows.where("host is not null and html <> ''").mapInArrow(_votes, "host string, path string, vote double")
    # whole thousandths, so that the order of adding up changes nothing
    sums = votes.groupBy("host", "path").agg((F.sum(F.round(F.col("vote") * 1000).cast("bigint")) / 1000).alias("votes"))
    return sums.where("votes > 0").groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"), F.max("votes").alias("votes"))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: its id, address, the container ``path`` used, and ``text``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks follow each other in page order with one space between. NULL and empty pages
    have an empty text. Pages without an address are judged alone. Repeated rows give equal
    results; other columns are not read. An empty table gives an empty result.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"),
        host_of(F.col(url_column)).alias("host"), F.coalesce(html_column, F.lit("")).alias("html"),
    )
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "url"), F.lit(PARTS)).cast("int"))
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    joined = rows.join(host_paths(pages, url_column, html_column).select("host", "path", part), ["host", "part"], "left")
    kind = rows.schema["id"].dataType.simpleString()
    return joined.select("id", "url", "html", "path").mapInArrow(_texts, f"id {kind}, url string, path string, text string").select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), "path", "text"
    )


def main_texts_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its length in code points."""
    found = extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "path")
