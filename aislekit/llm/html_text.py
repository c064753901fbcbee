"""Extract the main text of web pages, host by host (wrapper induction).

Pages of one host come from a few templates. The DOM tree of every page is
aligned with that of a reference page of its host and type by simple tree
matching.
Nodes whose text stays the same on most pages are template; slots that vary
are content. Elements that say what they are (navigation, forms, adverts,
comments and so on) are left out as well. Where a page marks its article, only
that counts, without the blocks in it that the template holds. Headings and
code of an article are never template, nor is what near copies of an article share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from math import isqrt
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.tokens import broadcast_if_small, is_small
from aislekit.sources.staging import materialize

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
SPACE = re.compile(r"\s+")

RAW = frozenset(["script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "annotation", "annotation-xml"])
VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"])
BLOCKS = frozenset(["address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
                    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre",
                    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"])
#: Tags that end an open element of the same group, as in ``<p>one<p>two``.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SIDE_TAGS = frozenset(["nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"])

#: Classes, ids and roles that mark an element as something beside the article, alone or as the first part of a name (``comments-list``).
SIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog disqus disclaimer footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup
    promo promoted promotion related replies reply respond search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget widgets""".split())

#: What a name may begin with before the part that counts, as in ``site-footer``.
OWNER = re.compile(r"^(?:site|page|main|post)[-_]+")

#: Elements that hold the whole page or its article, whatever their classes say about the layout.
WHOLE = frozenset(["html", "body", "main", "article"])

#: Headings, whose ids are often made of their own words, and code, whose classes name what is coloured: their names say nothing.
PLAIN = frozenset(["h1", "h2", "h3", "h4", "h5", "h6", "pre", "code"])

#: A marked article is the page's text if it holds this share of what doesn't stand beside it; a shorter one is only a teaser.
ARTICLE_SHARE = 0.5

#: Elements of running text, as labels without a name.
FLOW = frozenset(f"{tag}." for tag in "p h1 h2 h3 h4 h5 h6 ul ol dl li blockquote pre table figure hr center details address".split())

#: At most this many reference pages are broadcast.
REFERENCES = 5000


@dataclass
class Node:
    """An element: its label for matching, its child elements and the marks of its own text blocks."""

    label: str | int
    side: bool
    article: bool
    children: list[Node] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)


@dataclass
class Page:
    """A page as a tree, and its text blocks in order, each with the element that holds it."""

    root: Node
    blocks: list[tuple[str, Node]]


@lru_cache(maxsize=10_000)
def is_beside(names: str) -> bool:
    """Whether one of an element's names says that it stands beside the article. ``has-comments`` or ``right-sidebar`` only describe a layout."""
    return any(re.split(r"[^a-z]+", OWNER.sub("", name), maxsplit=1)[0] in SIDE_NAMES for name in names.lower().split())


def mark(text: str, article: bool) -> int:
    """A text block as one number: its length, whether it belongs to a marked article, and its checksum."""
    return len(text) << 33 | article << 32 | crc32(text.encode("utf-8", "replace"))


def in_article(marked: int) -> bool:
    return bool(marked >> 32 & 1)


def parse(html: str) -> Page:
    """Build the tree of block elements of a page. Broken markup never fails; unclosed elements end with their parent."""
    root = Node("", False, False)
    stack: list[tuple[str, Node]] = [("", root)]
    blocks: list[tuple[str, Node]] = []
    pieces: list[str] = []

    def finish() -> None:
        if pieces:
            text = SPACE.sub(" ", unescape("".join(pieces))).strip()
            pieces.clear()
            if text:
                node = stack[-1][1]
                node.texts.append(mark(text, node.article))
                blocks.append((text, node))

    at = 0
    while match := MARKUP.search(html, at):
        pieces.append(html[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not match[1]:
                end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "br":
            pieces.append(" ")
        rest = match[3]
        named = NAMES.findall(rest) if rest else []
        if tag not in BLOCKS and not (named or tag in SIDE_TAGS or match[1]):
            continue
        words = {w for parts in named for w in re.split(r"[^a-z]+", " ".join(parts).lower())} if named else set()
        telling = named and tag not in WHOLE and tag not in PLAIN and not any(outer == "pre" for outer, _ in stack)
        side = (tag in SIDE_TAGS or bool(telling and is_beside(" ".join("".join(parts) for parts in named)))
                or bool(rest and tag not in ("html", "body") and HIDDEN.search(rest)))
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    finish()
                    del stack[depth:]
                    break
        elif tag in BLOCKS or side:
            finish()
            if tag in BLOCKS and stack[-1][0] == "p":
                stack.pop()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ENDS.get(tag, ()):
                    del stack[depth:]
                    break
                if stack[depth][0] in ("ul", "ol", "dl", "table", "menu"):
                    break
            if tag not in VOID:
                parent = stack[-1][1]
                side = side or (parent.side and tag != "main") or (tag == "header" and not parent.article)
                node = Node(tag + "." + ".".join(sorted(words)), side, parent.article or tag in ("article", "main") or "main" in words)
                parent.children.append(node)
                stack.append((tag, node))
    pieces.append(html[at:])
    finish()
    return Page(root, blocks)


def common(left: list[str], right: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of a longest common subsequence of two lists, last pair first.

    A row of the usual table of lengths is one integer, with a zero bit where
    the length grows, so long lists need little time. Only some rows are kept;
    those between them are computed again on the way back.
    """
    where: dict[str, int] = {}
    for j, label in enumerate(right):
        where[label] = where.get(label, 0) | 1 << j
    full = (1 << len(right)) - 1

    def rows(row: int, labels: list[str]) -> Iterator[int]:
        yield row
        for label in labels:
            hit = row & where.get(label, 0)
            row = (row + hit | row - hit) & full
            yield row

    step = isqrt(len(left)) + 1
    starts = [row for i, row in enumerate(rows(full, left)) if i % step == 0]
    j = len(right)
    for k in range(len(starts) - 1, -1, -1):
        table = list(rows(starts[k], left[k * step:(k + 1) * step]))
        i = len(table) - 1
        while i and j:
            if table[i] >> (j - 1) & 1:
                j -= 1
            elif not table[i - 1] >> (j - 1) & 1:
                i -= 1
            else:
                i, j = i - 1, j - 1
                yield k * step + i, j


def align(one: Node, other: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: pairs of nodes of two trees, order and ancestry kept.

    Children that agree from the front or the back are matched directly; what
    is left between them is matched by the longest common run of labels.
    """
    pairs, todo = [], [(one, other)]
    while todo:
        a, b = todo.pop()
        pairs.append((a, b))
        left, right = a.children, b.children
        front = 0
        while front < min(len(left), len(right)) and left[front].label == right[front].label:
            todo.append((left[front], right[front]))
            front += 1
        back = 0
        while back < min(len(left), len(right)) - front and left[-1 - back].label == right[-1 - back].label:
            todo.append((left[-1 - back], right[-1 - back]))
            back += 1
        left, right = left[front:len(left) - back], right[front:len(right) - back]
        if left and right:
            todo += [(left[i], right[j]) for i, j in common([x.label for x in left], [x.label for x in right])]
    return pairs


def open_blocks(page: Page) -> tuple[list[str], list[int]]:
    """The texts of a page that aren't beside the article by name, and their marks."""
    blocks = [(text, mark(text, node.article)) for text, node in page.blocks if not node.side]
    return [text for text, _ in blocks], [marked for _, marked in blocks]


def choose_text(texts: list[str], marks: list[int], template: set[int]) -> str:
    """The blocks that aren't template, joined by empty lines: those of the marked article, unless that is missing or only something short beside a longer text."""
    kept = [(text, in_article(marked)) for text, marked in zip(texts, marks) if marked not in template]
    article = [text for text, inside in kept if inside]
    enough = sum(map(len, article)) >= ARTICLE_SHARE * sum(len(text) for text, _ in kept)
    return "\n\n".join(article if enough else [text for text, _ in kept])


def main_text(page: Page, template: set[int]) -> str:
    """The main text of a page whose host has this template."""
    return choose_text(*open_blocks(page), template)


def structure(page: Page) -> int:
    """A checksum of what stands in the two levels below the body, equal for pages of one type.

    Paragraphs, headings, lists and the like without a name come and go with
    the text and don't count, nor does how often an element is repeated.
    """
    top = page.root
    while inner := next((x for x in top.children if x.label.startswith(("html.", "body."))), None):
        top = inner
    labels = {x.label for x in top.children} | {f"/{y.label}" for x in top.children for y in x.children}
    return crc32(" ".join(sorted(x for x in labels if x.strip("/") not in FLOW)).encode())


def pack(root: Node) -> list[int]:
    """A tree as numbers: the depth, label, number of texts and texts of each element, parents first.

    Texts that can't be template are left out: those beside the article, and headings and code in it.
    """
    numbers, todo = [], [(root, 0)]
    while todo:
        node, depth = todo.pop()
        fixed = node.side or (node.article and node.label.split(".")[0] in PLAIN)
        texts = [] if fixed else node.texts
        numbers += [depth, crc32(node.label.encode()), len(texts), *texts]
        todo += [(child, depth + 1) for child in reversed(node.children)]
    return numbers


def unpack(numbers: list[int]) -> Node:
    """The tree that :func:`pack` made into numbers."""
    path, at = [Node("", False, False)], 0
    while at < len(numbers):
        depth, label, count = numbers[at:at + 3]
        node = Node(label, False, False, texts=numbers[at + 3:at + 3 + count])
        del path[depth + 1:]
        path[-1].children.append(node)
        path.append(node)
        at += 3 + count
    return path[0].children[0]


def all_texts(root: Node) -> list[int]:
    texts, todo = [], [root]
    while todo:
        node = todo.pop()
        texts += node.texts
        todo += node.children
    return sorted(texts)


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn pages into what the template is learned from and applied to: ``structure``, ``tree``, and the open ``texts`` with their ``marks``."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            kinds, trees, texts, marks = [], [], [], []
            for html in part.column(4).to_pylist():
                page = parse(html)
                blocks = open_blocks(page)
                kinds.append(structure(page))
                trees.append(pack(page.root))
                texts.append(blocks[0])
                marks.append(blocks[1])
            yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(kinds, pa.int64()), pa.array(trees, pa.list_(pa.int64())),
                                              pa.array(texts, pa.list_(pa.string())), pa.array(marks, pa.list_(pa.int64()))],
                                             ["page_id", "url", "host", "hash", "structure", "tree", "texts", "marks"])


def constant_texts(reference: Node, page: Node) -> list[tuple[int, bool]]:
    """The reference's texts that have a counterpart on the page, and whether that is equal.

    A page with the same texts is a copy and proves nothing. An article that
    mostly equals the reference's is a near copy: its blocks don't count.
    """
    texts = all_texts(page)
    if texts == all_texts(reference):
        return []
    pairs = [(x, x == y) for a, b in align(reference, page) for x, y in zip(a.texts, b.texts)]
    shared = sum(x >> 33 for x, same in pairs if same and in_article(x))
    near_copy = 2 * shared > sum(x >> 33 for x in texts if in_article(x))
    return [(x, same) for x, same in pairs if not (near_copy and in_article(x))]


def compare_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page with the tree of its reference: which texts of the reference it repeats."""
    known: dict[tuple[str, int], Node] = {}
    for batch in batches:
        hosts, types, texts, same = [], [], [], []
        for host, kind, tree, reference in zip(*batch.columns):
            key = host.as_py(), kind.as_py()
            if key not in known:
                if len(known) > 100:
                    known.clear()
                known[key] = unpack(reference.as_py())
            for text, equal in constant_texts(known[key], unpack(tree.as_py())):
                hosts.append(key[0])
                types.append(key[1])
                texts.append(text)
                same.append(int(equal))
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *(pa.array(x, pa.int64()) for x in (types, texts, same))], ["host", "type", "text", "same"])


def find_templates(seen: DataFrame) -> DataFrame:
    """What most pages of one type have in common, for each host: ``host`` and ``text``, the mark of a constant text.

    ``seen`` is what :func:`read_pages` made of all pages. Pages of a host with
    the same structure are of one type; those of types with fewer than four
    pages are taken together. The reference page of a type is the one with the
    smallest hash, and equal pages count once. Elements beside the article
    don't count. Types with fewer than three other pages have no template.
    """
    pages = materialize(seen.where("size(texts) > 0").select("host", "hash", "structure", "tree").dropDuplicates(["host", "hash"]))
    sizes = materialize(pages.groupBy("host", "structure").agg(F.count(F.lit(1)).alias("n")))
    typed = (pages.join(broadcast_if_small(sizes), ["host", "structure"])
             .select("host", F.when(F.col("n") >= 4, F.col("structure")).otherwise(-1).alias("type"), "hash", "tree"))
    references = materialize(typed.groupBy("host", "type").agg(F.min_by("tree", "hash").alias("reference"), F.count(F.lit(1)).alias("n")).where("n >= 4").drop("n"))
    return (typed.join(broadcast_if_small(references, REFERENCES), ["host", "type"]).select("host", "type", "tree", "reference")
            .mapInArrow(compare_pages, "host string, type long, text long, same long").groupBy("host", "type", "text").agg(F.sum("same").alias("same"), F.count(F.lit(1)).alias("n"))
            .where("n >= 3 and 2 * same > n").select("host", "text").distinct())


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. One row per input row. White space within a block becomes one
    space, blocks are separated by an empty line, character references are
    decoded. Pages without a main text, NULL and empty ones give "". Pages
    without an address count as one host.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"),
                         F.xxhash64("html").alias("hash"), F.coalesce("html", F.lit("")).alias("html"))
    seen = materialize(pages.mapInArrow(read_pages, "page_id long, url string, host string, hash long, structure long, tree array<long>, texts array<string>, marks array<long>"))
    constant = materialize(find_templates(seen))
    templates = constant.groupBy("host").agg(F.collect_set("text").alias("template"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [choose_text(texts.as_py(), marks.as_py(), set(template.as_py() or ())) for texts, marks, template in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (seen.join(F.broadcast(templates) if is_small(constant) else templates, "host", "left").select("page_id", "url", "texts", "marks", "template")
            .mapInArrow(extract, "page_id long, url string, text string"))
