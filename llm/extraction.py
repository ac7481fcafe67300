"""Main text of web pages by composite text density.

A node's density is its characters per tag, lowered where links hold many of them. Summed over a
node's children it peaks at the element that holds the article; the article or main element around it
is taken whole. Parts beside it are kept when they are at least as dense as the thinnest node between it
and the body, or are headings or mostly plain text.

Page furniture is left out, unless a form or an element named like furniture turns out to wrap the
main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import table

#: Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are part of a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object", "head"}
#: Words in class, id and role values that mark page furniture and reader comments, and words that only say where or
#: in what shape. A name marks furniture if it holds one of the first and nothing but such words.
FURNITURE = r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav\w*|newsletter|" \
            r"notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget"
PLACE = r"site|page|global|top|bottom|left|right|main|primary|secondary|header|list|box|bar|block|wrap(?:per)?|container|" \
        r"section|area|links?|items?|icons?|buttons?|posts?|articles?|inner|outer|\d+"
MARKED = re.compile(rf"(?<!\S)(?:(?:{PLACE})[-_]*)*+(?:{FURNITURE})(?:[-_]*(?:{PLACE}|{FURNITURE}))*+(?!\S)", re.I)
HEADING = re.compile("h[1-6]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TAG = re.compile(r"""/?([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^">]*+"|'[^'>]*+'|["'])*+)>""")


class Node:
    """A block element: its measures cover everything below it, ``end`` is its last descendant."""

    __slots__ = ("name", "parent", "chars", "link_chars", "tags", "link_tags", "end")

    def __init__(self, name: str, parent: int):
        self.name, self.parent, self.end = name, parent, 0
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1


def read_page(html: str, wrappers: set[int] | None = frozenset()) -> tuple[list[Node], list[tuple[int, int, str]], int]:
    """Block elements in page order, texts as (innermost element, line, text), and how much text furniture holds.

    That text is left out. Elements in ``wrappers`` aren't furniture; with None, none is that could wrap the main text.
    """
    nodes, texts, stack, opened = [Node("body", -1)], [], [0], Counter()
    at = line = links = hidden = left_out = 0  # hidden: depth of the outermost open furniture element
    lower = ""

    def leave(depth: int) -> None:
        nonlocal hidden
        opened.subtract(nodes[k].name for k in stack[depth:])
        del stack[depth:]
        hidden = hidden if depth > hidden else 0

    last = html.rfind(">")  # what follows it has no whole tag
    while at < len(html):
        start = html.find("<", at) if at <= last else -1
        text = html[at:start] if start >= 0 else html[at:]
        if text and not hidden:
            texts.append((stack[-1], line, text))
            node, seen = nodes[stack[-1]], len(text.strip())
            node.chars += seen
            node.link_chars += seen * links
        elif text:
            left_out += len(text.strip())
        if start < 0:
            break
        if html.startswith(("<!", "<?"), start):
            closing = "-->" if html.startswith("<!--", start) else ">"
            end = html.find(closing, start + 2)
            at = end + len(closing) if end >= 0 else len(html)
            continue
        tag = TAG.match(html, start + 1)
        if not tag:
            if not hidden:
                texts.append((stack[-1], line, "<"))
            at = start + 1
            continue
        at, name, closes = tag.end(), tag[1].lower(), html[start + 1] == "/"
        if name in RAW:
            if not closes:
                lower = lower or "".join(c.lower() if "A" <= c <= "Z" else c for c in html)
                end = lower.find(f"</{name}", at)
                at = lower.find(">", end) + 1 or len(html) if end >= 0 else len(html)
        elif name in INLINE:
            links = int(not closes) if name == "a" else links
            if not hidden:
                if name == "br":
                    texts.append((stack[-1], line, " "))
                nodes[stack[-1]].tags += not closes
                nodes[stack[-1]].link_tags += links * (not closes)
        elif closes:
            line += 1
            if opened[name] > 0:
                links = 0
                leave(next(d for d in range(len(stack) - 1, 0, -1) if nodes[stack[d]].name == name))
        else:
            line += 1
            here = nodes[stack[-1]].name
            if here == "p" or here == name and name in ("li", "td", "th", "tr", "dt", "dd", "option"):
                leave(len(stack) - 1)  # its end tag was left out
            if name in VOID or name in ("html", "body"):
                continue
            within = opened["article"] + opened["main"] > 0
            nodes.append(Node(name, stack[-1]))
            stack.append(len(nodes) - 1)
            opened[name] += 1
            if not hidden and is_furniture(name, tag[2], within) and not (
                    may_wrap(name) and (wrappers is None or stack[-1] in wrappers)):
                hidden = len(stack) - 1
    for k in range(len(nodes) - 1, -1, -1):
        node = nodes[k]
        node.end = max(node.end, k)
        if k:
            parent = nodes[node.parent]
            for measure in ("chars", "link_chars", "tags", "link_tags"):
                setattr(parent, measure, getattr(parent, measure) + getattr(node, measure))
            parent.end = max(parent.end, node.end)
    return nodes, texts, left_out


def may_wrap(name: str) -> bool:
    """Whether an element taken for furniture can hold the main text: a form, or one judged by its class, id or role."""
    return name == "form" or name not in ASIDE and name != "header"


def is_furniture(name: str, attributes: str, within_article: bool) -> bool:
    if name in ASIDE or name == "header" and not within_article:
        return True
    return name not in ("article", "main") and not HEADING.fullmatch(name) \
        and any(MARKED.search("".join(v)) for v in NAMES.findall(attributes))


def density(node: Node, body: Node) -> float:
    """Characters per tag, times a factor that falls as links take up more of the node."""
    if not node.chars:
        return 0.0
    plain = max(node.chars - node.link_chars, 1)
    base = math.log(node.chars / plain * node.link_chars + body.link_chars / body.chars * node.chars + math.e)
    own = node.chars / max(node.link_chars, 1) * node.tags / max(node.link_tags, 1)
    return node.chars / node.tags * math.log(own + math.e) / math.log(base + math.e)


def densest(nodes: list[Node]) -> tuple[list[float], int]:
    """The density of every node, and the node whose children's densities have the largest sum."""
    dense, sums = [density(node, nodes[0]) for node in nodes], [0.0] * len(nodes)
    for k in range(1, len(nodes)):
        sums[nodes[k].parent] += dense[k]
    return dense, max(range(len(nodes)), key=lambda k: (sums[k], -k))


def upwards(nodes: list[Node], k: int) -> list[int]:
    """A node and all that it lies in, up to the body."""
    path = [k]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def wrappers_of_text(html: str) -> set[int]:
    """Elements around the main text when furniture counts too.

    They hold both the densest subtree and the densest single element, so a long list of comments beside an
    article isn't among them; or they hold the page's longest article or main element.
    """
    nodes, _, _ = read_page(html, None)
    dense, best = densest(nodes)
    around = set(upwards(nodes, best)) & set(upwards(nodes, max(range(len(nodes)), key=dense.__getitem__)))
    articles = [k for k, node in enumerate(nodes) if node.name in ("article", "main") and node.chars]
    return around | set(upwards(nodes, max(articles, key=lambda k: nodes[k].chars)) if articles else ())


def belongs(node: Node) -> bool:
    """Whether a thin element beside the main text is part of it: a heading, or mostly text that is no link."""
    return HEADING.fullmatch(node.name) is not None or 2 * node.link_chars < node.chars


def main_text(html: str | None) -> str:
    """The page's main text, one block a line; empty if there is none."""
    nodes, texts, left_out = read_page(html or "")
    if left_out > nodes[0].chars:
        nodes, texts, _ = read_page(html, wrappers_of_text(html))
    dense, best = densest(nodes)
    path = upwards(nodes, best)
    best = next((k for k in reversed(path) if nodes[k].name in ("article", "main")), best)
    path = upwards(nodes, best)
    least = min(dense[k] for k in path)
    kept, above = bytearray(len(nodes)), set(path)
    for k, node in enumerate(nodes):
        beside = k not in above and node.parent in above
        if k == best or beside and (dense[k] >= least or belongs(node)):
            kept[k:node.end + 1] = b"\1" * (node.end + 1 - k)
    lines: dict[int, list[str]] = {}
    for node, line, text in texts:
        if kept[node]:
            lines.setdefault(line, []).append(text)
    rows = (" ".join(unescape("".join(parts)).split()) for parts in lines.values())
    return "\n".join(row for row in rows if row)


def extract(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in column ``into``, which replaces one of that name.

    Null, empty and text-free pages give an empty text; a page without markup is its own text.
    Repeated rows and other columns stay as they are.
    """
    @F.pandas_udf("string")
    def text_of(pages_html: pd.Series) -> pd.Series:
        return pages_html.map(main_text)

    return pages.withColumn(into, text_of(F.col(html)))


def extract_table(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the folder."""
    return extract(table(spark, folder, "pages").select("page_id", "url", "html")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
