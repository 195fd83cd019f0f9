"""Main text of web pages by composite text density.

Every node of a page's tree gets a density, its characters per tag, corrected by
how much of its text is link text. A node's density sum adds up its children's
densities; the node with the largest sum, among those at least as dense as the
thinnest node on the way from it to the body, holds the article. Parts that name
themselves as something else (menus, forms, adverts, comments) are left out first,
unless they are wrappers: a part that holds the page's main element, its longest
article element or most of its text stays, whatever its name.

Odd rows: a null or empty html, or a page without such text, gives an empty text;
null page_ids and repeated rows pass through; an empty table gives an empty table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from deckstats.llm.tables import read

#: Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead "
                   "tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
LEFT_OUT = frozenset("head script style noscript template nav header footer aside form button select textarea iframe object "
                     "svg canvas dialog title".split())
#: Words in a class, id or role that mark a part as something other than the article.
OTHER_PARTS = frozenset("ad ads adv advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
                        "pagination popup promo promoted related replies reply respond search share sharing sidebar social "
                        "sponsor sponsored subscribe toolbar widget".split())
#: Those of them whose text is often longer than the article.
REPLIES = frozenset("comment comments disqus replies reply respond".split())
#: A part with more than this share of the page's text is a wrapper. For readers' replies, and for parts beside an
#: article or main element, nearly nothing may be outside.
WRAPPER_SHARE, STRICT_SHARE = 0.5, 0.95
#: An element that starts here ends an open element of the same group.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
ARTICLE = {"article", "main"}


class Node:
    __slots__ = ("tag", "parent", "parts", "names", "out", "chars", "links", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, names: set[str], out: bool):
        self.tag, self.parent, self.names, self.out = tag, parent, names, out
        self.parts: list[Node | str] = []

    def children(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node) and not x.out]


def _other_names(attributes: list) -> set[str]:
    """The words in an element's class, id and role that mark it as another part."""
    names = set()
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            names |= OTHER_PARTS & set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()))
    return names


def _is_other(tag: str, attributes: list, names: set[str]) -> bool:
    if tag in LEFT_OUT:
        return True
    return tag not in ARTICLE and (bool(names) or any(name == "hidden" for name, _ in attributes))


def _may_wrap(node: Node) -> bool:
    """Whether a part was left out for its name only, or is a form, which can hold a whole page."""
    return node.tag == "form" or bool(node.names) and node.tag not in LEFT_OUT


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, set(), False)
        self.nodes = [self.root]

    def _close(self, tags: set[str], within: frozenset | set) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` opened after it."""
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in IMPLIED_ENDS:
            self._close(IMPLIED_ENDS[tag], {"ul", "ol", "dl", "table"})
        names = _other_names(attrs)
        node = Node(tag, self.at, names, _is_other(tag, attrs, names))
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag):
        inline = tag not in BLOCKS
        self._close({tag}, BLOCKS if inline else frozenset())

    def handle_data(self, data):
        self.at.parts.append(data)


def _keep_wrappers(nodes: list[Node]) -> None:
    """Take back the left-out parts that hold the article."""
    if not any(x.out and _may_wrap(x) for x in nodes):
        return
    # text outside links, by the innermost left-out part and by the innermost article around it
    part, article, linked, in_marked, in_part, in_article = {}, {}, {}, {}, Counter(), Counter()
    for node in nodes:
        up = node.parent
        outer = part[up] if up else node
        part[node] = node if node.out and (outer is nodes[0] or _may_wrap(outer)) else outer
        article[node] = node if node.tag == "article" and not node.names else article.get(up)
        in_marked[node] = node.tag in ARTICLE or in_marked.get(up, False)
        linked[node] = node.tag == "a" or linked.get(up, False)
        if not linked[node] and (part[node] is nodes[0] or _may_wrap(part[node])):
            size = sum(len("".join(x.split())) for x in node.parts if isinstance(x, str))
            in_part[part[node]] += size
            if article[node]:
                in_article[article[node]] += size
    total = sum(n for x, n in in_part.items() if not x.names & REPLIES)
    holders = [x for x in nodes if x.tag == "main"] + [x for x, _ in in_article.most_common(1)]
    wrappers = []
    for x, n in in_part.items():
        replies = bool(x.names & REPLIES)
        strict = replies or bool(holders) and not in_marked[x]
        if n > (STRICT_SHARE if strict else WRAPPER_SHARE) * (total + n * replies):
            wrappers.append(x)
    for node in holders + wrappers:
        while node:
            if _may_wrap(node):
                node.out = False
            node = node.parent


def _measure(nodes: list[Node]) -> None:
    """Characters, tags and density of every node, children first (they come later in page order)."""
    for node in reversed(nodes):
        kept = node.children()
        own = sum(len(x) - x.count(" ") for x in node.parts if isinstance(x, str))
        node.chars = own + sum(x.chars for x in kept)
        node.tags = sum(x.tags + 1 for x in kept)
        link = node.tag == "a"
        node.links = node.chars if link else sum(x.links for x in kept)
        node.link_tags = sum(x.link_tags + (x.tag == "a") for x in kept)
    body = nodes[0]
    share = body.links / max(1, body.chars)
    for node in reversed(nodes):
        plain, per_tag = node.chars - node.links, node.chars / max(1, node.tags)
        base = math.log(node.chars / max(1, plain) * node.links + share * node.chars + math.e)
        ratio = node.chars / max(1, node.links) * max(1, node.tags) / max(1, node.link_tags)
        node.density = per_tag * math.log(max(ratio, 1.0)) / math.log(max(base, 1.1)) if node.chars else 0.0
        node.total = sum(x.density for x in node.children())


def _article(nodes: list[Node]) -> Node:
    kept, inside = [], {id(nodes[0])}
    for node in nodes[1:]:
        if id(node.parent) in inside and not node.out:
            inside.add(id(node))
            kept.append(node)
    best = max(kept, key=lambda x: x.total, default=nodes[0])
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(x.density for x in path)
    best = max([nodes[0], *(x for x in kept if x.density >= threshold)], key=lambda x: x.total)
    # an article in several sections: the whole article, not its longest section; a menu or column of links is no section
    section = lambda x: x.chars > 0 and 2 * x.links < x.chars and x.density >= threshold
    chosen, node = best, best
    while node.parent:
        if node.tag in ARTICLE or node.parent.parent and any(x is not node and x.tag == node.tag and section(x) for x in node.parent.children()):
            chosen = node if node.tag in ARTICLE else node.parent
        node = node.parent
    return chosen


def _blocks(node: Node) -> Iterator[str]:
    """The text under a node, with a line end at each end of a block and white space for each break."""
    stack: list[Node | str | None] = [node]
    while stack:
        x = stack.pop()
        if x is None:
            yield "\n"
        elif isinstance(x, str):
            yield re.sub(r"\s+", " ", x)
        elif x.tag == "br":
            yield " "
        elif not x.out:
            if x.tag in BLOCKS:
                stack.append(None)
                yield "\n"
            stack.extend(reversed(x.parts))


def extract(html: str | None) -> str:
    """The article of one page: its blocks in page order, one per line."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _keep_wrappers(tree.nodes)
    _measure(tree.nodes)
    lines = "".join(_blocks(_article(tree.nodes))).split("\n")
    return "\n".join(x for line in lines if (x := re.sub(r"\s+", " ", line).strip()))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``."""

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["html"].map(extract)
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": text,
                                "n_chars": text.str.len().astype("int64")})

    return pages.select("page_id", "url", "html").mapInPandas(extracted, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read(spark, tables_dir, "pages"))
