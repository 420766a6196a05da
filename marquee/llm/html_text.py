"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its proportion of links. The container
whose children have the highest total density holds the article. The minimum density on the path
from it to the body is the threshold that other parts of the article must reach.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.frames import with_text_fields

# HTML elements, grouped by how they behave in a page.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = ("script", "style", "title", "textarea", "iframe", "noembed", "noframes")
_INLINE = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup svg time tt u var""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup header".split())
_CONTAINERS = frozenset("article body center div form main section td".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog fieldset footer form label menu nav noscript object select
    svg template video""".split()
)
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice popup promo related replies share sidebar social sponsor sponsored
    subscribe""".split()
)
_NAME_PART = re.compile("[A-Z]?[a-z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_UNFINISHED_TAG = re.compile("<[A-Za-z/!?]")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article ``text`` extracted from each row's ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Unclosed and truncated markup is tolerated at any depth. A null or empty page
    yields an empty string. Rows are processed independently, with no deduplication or shuffle.
    """

    def extract_batch(batch: pa.Array) -> dict:
        texts = list(map(main_text, batch.to_pylist()))
        return {"text": texts, "n_chars": list(map(len, texts))}

    html_expr = "make_valid_utf8(coalesce(html, ''))"
    return with_text_fields(
        pages, extract_batch, "text STRING, n_chars BIGINT", html_expr
    )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = _Page(html)
    _compute_densities(page.nodes)
    for node in _find_article_subtrees(page.nodes[0]):
        node.chosen = True
    for node in page.nodes[1:]:
        node.chosen = (node.chosen or node.parent.chosen) and not node.furniture
    blocks = (
        "".join(text for node, text in block if node.chosen) for block in page.blocks
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


class _Node:
    chars = link_chars = tags = link_tags = loose_chars = 0
    density = density_sum = 0.0
    chosen = holds_headline = False
    densest: "_Node | None" = None

    def __init__(self, tag: str, parent: "_Node | None", is_boilerplate: bool):
        self.tag = tag
        self.parent = parent
        self.furniture = is_boilerplate
        self.block = parent.block if tag in _INLINE else self
        self.children: list[_Node] = []

    def path(self) -> Iterator["_Node"]:
        node = self
        while node:
            yield node
            node = node.parent


class _Page(HTMLParser):
    """A parsed page, with ``nodes`` in document order and ``blocks`` as lists of (node, text)."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT

    def __init__(self, html: str):
        super().__init__()
        self._current = _Node("body", None, False)
        self._open: Counter = Counter()
        self.nodes, self.blocks = [self._current], [[]]
        truncated_tag = _UNFINISHED_TAG.search(html, html.rfind(">") + 1)
        # Append a comment to flush trailing text and close any unterminated comment.
        self.feed(
            (html[: truncated_tag.start()] if truncated_tag else html) + "<!-- -->"
        )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.blocks.append([])
        if tag in _VOID or tag in _RAW_TEXT or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag("a")
        elif tag not in _INLINE:
            self.blocks.append([])
            while (
                block := self._current.block.tag
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
        node = _Node(tag, self._current, self._is_furniture(tag, dict(attrs)))
        self._current.children.append(node)
        self.nodes.append(node)
        self._open[tag] += 1
        self._current = node

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._current.tag
            if closed_tag not in _INLINE:
                if tag in _INLINE and tag not in _BOILERPLATE_TAGS:
                    return
                self.blocks.append([])
            self._open[closed_tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if self.cdata_elem:
            return
        node, chars = self._current, len(data.strip())
        node.chars += chars
        if self._open["a"]:
            node.link_chars += chars
        else:
            node.loose_chars += chars
        self.blocks[-1].append((node, data))

    def _is_furniture(self, tag: str, attributes: dict) -> bool:
        in_article = self._open["article"] or self._open["main"]
        if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
            return True
        if not attributes:
            return False
        if "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        ):
            return True
        labels = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        names = {
            part.lower() for part in _NAME_PART.findall(_STATE_CLASS.sub("", labels))
        }
        return not names.isdisjoint(_BOILERPLATE_NAMES) or (
            "header" in names and not in_article
        )


def _compute_densities(nodes: list[_Node]) -> None:
    """Set each node's density, its sum of child densities, and its subtree's densest container."""
    body = nodes[0]
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + 1
        node.parent.link_tags += node.link_tags + (node.tag == "a")
        node.parent.holds_headline |= node.holds_headline or node.tag in ("h1", "main")
    link_ratio = body.link_chars / (body.chars or 1)

    for node in reversed(nodes):
        node.density = composite_density(
            node.chars, node.link_chars, node.tags, node.link_tags, link_ratio
        )
        # Treat text directly inside a container as an additional child paragraph.
        if node.tag in _CONTAINERS:
            node.density_sum += composite_density(node.loose_chars, 0, 0, 0, link_ratio)
            if (
                node.density_sum >= (node.densest.density_sum if node.densest else 0)
                and node.chars
            ):
                node.densest = node
        node.furniture = _is_menu(node) or (
            node.furniture and not _is_wrapper(node, body)
        )
        parent = node.parent
        if parent and not node.furniture:
            parent.density_sum += node.density
            max_density_sum = parent.densest.density_sum if parent.densest else 0
            if node.densest and node.densest.density_sum >= max_density_sum:
                parent.densest = node.densest


def _is_menu(node: _Node) -> bool:
    """Return whether a node contains only several links and the separators between them."""
    only_links = node.chars - node.link_chars <= min(node.link_tags, 0.1 * node.chars)
    return node.link_tags >= 3 and only_links and not node.holds_headline


def _is_wrapper(node: _Node, body: _Node) -> bool:
    """Return whether apparent boilerplate wraps the main content, e.g. a page-wide form."""
    node_chars, page_chars = (
        element.chars - element.link_chars for element in (node, body)
    )
    return (
        node.tag in _CONTAINERS and node.holds_headline and 2 * node_chars > page_chars
    )


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, penalized for link text and tags. Zero divisors count as 1."""
    if not chars:
        return 0.0
    noise = chars / (chars - link_chars or 1) * link_chars + page_link_ratio * chars
    inverse_link_ratio = chars / (link_chars or 1) * (tags or 1) / (link_tags or 1)
    return (
        chars
        / (tags or 1)
        * math.log(inverse_link_ratio, math.log(max(noise, 1) + math.e))
    )


def _find_article_subtrees(body: _Node) -> list[_Node]:
    """Return the subtrees that make up the article.

    If an ``article`` or ``main`` element holds the densest container, the search is limited to it.
    """
    if not body.densest:
        return []
    path = list(body.densest.path())
    threshold = min(node.density for node in path)
    root = next((node for node in path if node.tag in ("article", "main")), body)

    dense_nodes, stack = set(), [root]
    while stack:
        node = stack.pop()
        if node.densest and node.density >= threshold and not node.furniture:
            dense_nodes.add(node.densest)
            stack += node.children

    # Headings and short paragraphs have low density, but belong with their dense siblings.
    ancestors = set(path[1 : path.index(root) + 1])
    siblings = (
        child for node in ancestors for child in node.children if child not in ancestors
    )
    # Density grows with size, so on pages with few links the whole path is denser than any
    # paragraph. Cap the sibling threshold at half the article's average block density.
    blocks = [
        node for node in body.densest.children if node.chars and not node.furniture
    ]
    avg_density = body.densest.density_sum / (len(blocks) or 1)
    cutoff = min(threshold, avg_density / 2)
    return [
        *dense_nodes,
        *(node for node in siblings if _is_article_sibling(root, node, cutoff)),
    ]


def _is_article_sibling(root: _Node, sibling: _Node, threshold: float) -> bool:
    if 2 * sibling.link_chars > sibling.chars:
        return False
    is_dense_block = sibling.tag not in _INLINE and sibling.density >= threshold
    is_paragraph = (root.tag == "main" or is_dense_block) and not sibling.densest
    return sibling.tag in _HEADINGS or root.tag == "article" or is_paragraph
