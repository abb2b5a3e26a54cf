"""HTML pages as small trees: parsing, simple tree matching and text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

# Comments, elements whose content is no text, tags and declarations.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|title|svg|iframe|select|button|object|canvas)\b.*?(?:</\1\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)
    |<[!?][^>]*+(?:>|\Z)""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""\s(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav",
          "ol", "p", "pre", "section", "summary", "table", "tbody", "thead", "tfoot", "tr", "ul", "aside", "caption"}
# A start tag of the first ends an open element of the second, unless a container lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}} | {tag: {"p"} for tag in BLOCKS - {"li", "dt", "dd", "tr"}}
CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "blockquote"}
# Parts of a page that are never its text: by element, and by the words of class, id and role.
ASIDE_TAGS = {"nav", "aside", "footer", "form", "head", "menu", "dialog"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comments", "comment",
               "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor",
               "sponsored", "subscribe", "widget"}
ARTICLE = {"article", "main"}
# Elements that make up a page's layout, down to this depth.
FRAMES = {"div", "section", "article", "main"}
FRAME_DEPTH = 3
# Elements deeper than this leave their text to the one around them, as in browsers.
DEEPEST = 200
# Siblings that differ between two pages are aligned in stretches of this many.
STRETCH = 200


class Node:
    """An element: its tag with its class words as ``key``, and elements and strings as ``children``.

    Elements of equal ``shape`` have equal keys all the way down; ``size`` counts them.
    """

    __slots__ = ("tag", "key", "children", "aside", "shape", "size")

    def __init__(self, tag: str, key: str = "", aside: bool = False):
        self.tag, self.key, self.children, self.aside = tag, key, [], aside

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


def parse(page: str) -> Node:
    """The page's tree without the parts that are never text; unclosed elements end where HTML ends them."""
    root = Node("html")
    open_nodes, at = [root], 0
    for token in TOKEN.finditer(page):
        if token.start() > at and not open_nodes[-1].aside:
            open_nodes[-1].children.append(html.unescape(page[at:token.start()]))
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if token["end"]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[depth].tag == tag:
                    _close(open_nodes, depth)
                    break
            continue
        if tag in ("html", "body"):
            continue
        ended = ENDS.get(tag, ())
        for depth in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[depth].tag in ended:
                _close(open_nodes, depth)
                break
            if open_nodes[depth].tag in CONTAINERS:
                break
        node = _node(tag, token["attributes"], open_nodes)
        if len(open_nodes) > DEEPEST and tag not in VOID:
            if tag in BLOCKS and not node.aside:
                open_nodes[-1].children.append(Node("hr", "hr"))
            node.children = open_nodes[-1].children
        elif not node.aside:
            open_nodes[-1].children.append(node)
        if tag not in VOID:
            open_nodes.append(node)
    if at < len(page) and not open_nodes[-1].aside:
        open_nodes[-1].children.append(html.unescape(page[at:]))
    _measure(root)
    return root


def _close(open_nodes: list[Node], depth: int) -> None:
    """End the elements from this depth on; a block too deep for the tree still ends a text block."""
    if depth > DEEPEST and open_nodes[depth].tag in BLOCKS and not open_nodes[depth].aside:
        open_nodes[depth].children.append(Node("hr", "hr"))
    del open_nodes[depth:]


def _measure(root: Node) -> None:
    nodes = [root]
    for node in nodes:
        nodes.extend(node.elements())
    for node in reversed(nodes):
        inner = node.elements()
        node.shape, node.size = hash((node.key, *(c.shape for c in inner))), 1 + sum(c.size for c in inner)


def _node(tag: str, attributes: str, open_nodes: list[Node]) -> Node:
    key, aside = tag, open_nodes[-1].aside or tag in ASIDE_TAGS
    if len(attributes) > 1:
        words = {w for label in LABELS.findall(attributes) for w in WORD.findall(label.lower())}
        key = " ".join([tag, *sorted(words)])
        aside = aside or bool(HIDDEN.search(attributes)) or tag not in ARTICLE and not words.isdisjoint(ASIDE_WORDS)
    if tag == "header" and not any(n.tag in ARTICLE for n in open_nodes):
        aside = True
    return Node(tag, key, aside)


def outline(root: Node) -> str:
    """The different frames around a page's text, down to its article or main element."""
    found, waiting = set(), [(root, "", 0)]
    while waiting:
        node, path, depth = waiting.pop()
        for child in node.children:
            if isinstance(child, Node) and child.tag in FRAMES:
                found.add(own := f"{path}/{child.key}")
                if child.tag not in ARTICLE and depth + 1 < FRAME_DEPTH:
                    waiting.append((child, own, depth + 1))
    return "\n".join(sorted(found))


def main_part(root: Node) -> list[Node]:
    """The outermost article or main elements, or the whole page if it has none."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node.tag in ARTICLE:
            found.append(node)
        else:
            waiting.extend(c for c in reversed(node.children) if isinstance(c, Node))
    return found or [root]


def blocks(node: Node) -> Iterator[tuple[Node, str]]:
    """Text blocks in page order with the element each is in; white space is one blank, empty ones are left out."""
    text: list[str] = []
    steps: list = [(node, child) for child in reversed(node.children)]
    owner = node

    def cut():
        joined = " ".join("".join(text).split())
        text.clear()
        return joined
    while steps:
        parent, step = steps.pop()
        if isinstance(step, str):
            text.append(step)
        elif step is None:  # the end of a block
            if joined := cut():
                yield owner, joined
            owner = parent
        elif step.tag in BLOCKS:
            if joined := cut():
                yield owner, joined
            steps.append((owner, None))
            owner = step
            steps.extend((step, child) for child in reversed(step.children))
        else:
            if step.tag in ("br", "td", "th"):
                text.append(" ")
            steps.extend((parent, child) for child in reversed(step.children))
    if joined := cut():
        yield owner, joined


def matched(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the largest set of node pairs that keeps keys, ancestors and order.

    Long rows of siblings that differ are aligned in stretches; what finds no
    partner there stays unmatched.
    """
    found, known = [(a, b)] if a.key == b.key else [], {}
    for x, y in found:
        found.extend(_pairs(x, y, known))
    return found


def _weight(a: Node, b: Node, known: dict) -> int:
    """How many pairs two elements with equal keys give; depends on their shapes only."""
    if a.shape == b.shape:
        return a.size
    if (a.shape, b.shape) not in known:
        known[a.shape, b.shape] = 1 + sum(_weight(x, y, known) for x, y in _pairs(a, b, known))
    return known[a.shape, b.shape]


def _pairs(a: Node, b: Node, known: dict) -> list[tuple[Node, Node]]:
    """The best pairs of the two elements' children."""
    left, right = a.elements(), b.elements()
    if a.shape == b.shape:
        return list(zip(left, right))
    found, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        if left[i].shape == right[j].shape:  # no first element has a better partner
            pairs = [(0, 0)]
        else:
            pairs = _best(left[i:i + STRETCH], right[j:j + STRETCH], known)
        found.extend((left[i + x], right[j + y]) for x, y in pairs)
        x, y = max(pairs, default=(STRETCH - 1, STRETCH - 1))
        i, j = i + x + 1, j + y + 1
    return found


def _best(left: list[Node], right: list[Node], known: dict) -> list[tuple[int, int]]:
    best = [[0] * (len(right) + 1)]
    for x in left:
        above, row = best[-1], [0]
        for j, y in enumerate(right):
            most = max(above[j + 1], row[j])
            row.append(max(most, above[j] + _weight(x, y, known)) if x.key == y.key else most)
        best.append(row)
    found, i, j = [], len(left), len(right)
    while i and j:
        # Later siblings give way first, so equal beginnings stay aligned.
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append((i, j))
    return found
