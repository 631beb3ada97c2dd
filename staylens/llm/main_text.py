"""Main content extraction from HTML using composite text density (Sun, Song and Liao 2011).

A node's density is its characters per tag, scaled down by its proportion of links. The node with the
largest sum of child densities is the article's core node. The minimum density on the path from the
body to the core is the threshold for including neighbouring and descendant nodes.
Elements marked up as boilerplate (such as menus, adverts or comments) count towards the densities, but
are never selected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame

from staylens.llm.page_tree import HEADING_TAGS, Node, parse_page
from staylens.llm.tasks import map_texts

# Elements that are part of the text flow, as opposed to layout containers.
_PROSE_TAGS = HEADING_TAGS.union(
    [""],
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot thead tr ul".split(),
)
_ARTICLE_TAGS = ("article", "main")
_ARTICLE_CLASS_PATTERN = re.compile(r"\b(article|entry|post|story)", re.IGNORECASE)


def extract_main_text(
    pages: DataFrame, passthrough_cols: Sequence[Column | str] = ("page_id", "url")
) -> DataFrame:
    """Extract the article ``text`` from each row's full ``html`` and return it with ``passthrough_cols``.

    Blocks are joined with a single space. The text is empty if the page is null or has no article.
    Rows are processed independently, so ids may be duplicated or null. Ties between subtrees go to the first.
    Other columns are ignored, and empty input returns no rows.
    """

    def extract(html: bytes) -> tuple[str]:
        return (" ".join(extract_main_blocks(html.decode(errors="replace"))),)

    return map_texts(pages, extract, "text string", passthrough_cols, "html")


def extract_main_blocks(html: str) -> list[str]:
    """Return the article's text runs in document order, with HTML entities decoded and whitespace collapsed."""
    extractor = _ContentExtractor(parse_page(html))
    core = extractor.densest()
    threshold = min(extractor.density[idx] for idx in extractor.path(core))
    return [
        text
        for root in extractor.article_around(core, threshold)
        for text in extractor.texts(root, core, threshold)
    ]


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted by a log factor that grows as link density falls relative to the page."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, node.link_tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_penalty = (
        node.chars / non_link_chars * node.link_chars
        + max(body.link_chars, 1) / body.chars * node.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    return (
        node.chars
        / tags
        * math.log(inverse_link_ratio, math.log(link_penalty + math.e))
    )


class _ContentExtractor:
    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.density = [composite_density(node, nodes[0]) for node in nodes]
        self._eligible = self._outside_furniture()
        self._sums = [0.0] * len(nodes)
        # Text runs in paragraphs, lists and quotations count towards the enclosing layout container.
        container_of = list(range(len(nodes)))
        for idx, node in enumerate(nodes[1:], 1):
            if node.tag in _PROSE_TAGS:
                container_of[idx] = container_of[node.parent]
            if self._eligible[idx] and (node.text or node.tag not in _PROSE_TAGS):
                self._sums[container_of[node.parent]] += (
                    self.density[idx] * self._eligible[idx] / node.chars
                )

    def densest(self) -> int:
        """Return the index with the largest density sum, searching within titled articles or ``<main>`` if present."""
        scopes = self._outermost("article", self._has_title) or self._outermost(
            "main", self._eligible.__getitem__
        )
        candidates = (
            idx for root in scopes or [0] for idx in range(root, self.nodes[root].end)
        )
        return max(candidates, key=self._sums.__getitem__)

    def path(self, idx: int) -> Iterator[int]:
        """Yield the indices of a node and its ancestors, up to the body."""
        while idx >= 0:
            yield idx
            idx = self.nodes[idx].parent

    def article_around(self, core: int, threshold: float) -> list[int]:
        """Return the article's roots: the ``<article>`` enclosing ``core``, or else ``core`` and its continuations."""
        enclosing_article = next(
            (idx for idx in self.path(core) if self.nodes[idx].tag == "article"), None
        )
        if enclosing_article is not None:
            return [enclosing_article]
        child_articles = [
            idx for idx in self._children(core) if self.nodes[idx].tag in _ARTICLE_TAGS
        ]
        if child_articles and not any(
            self.nodes[idx].tag in _PROSE_TAGS for idx in self._children(core)
        ):
            return child_articles
        roots, has_title = [core], self._has_title(core)
        for ancestor in list(self.path(core))[:-1]:
            for sibling in self._children(self.nodes[ancestor].parent):
                if sibling != ancestor and self._continues(
                    sibling, ancestor, core, threshold
                ):
                    roots.append(sibling)
                    has_title = has_title or self._has_title(sibling)
        titles = [
            idx
            for idx in range(core)
            if self.nodes[idx].tag == "h1" and self._eligible[idx]
        ]
        titles = [idx for idx in titles if self.nodes[idx].end <= core]
        return sorted(roots if has_title else roots + titles[-1:])

    def texts(self, root: int, core: int, threshold: float) -> Iterator[str]:
        """Yield the text runs under ``root``, skipping boilerplate and link lists at or below the density threshold."""
        idx = root
        while idx < self.nodes[root].end:
            node = self.nodes[idx]
            is_container = node.tag not in _PROSE_TAGS or node.tag in ("ul", "ol")
            is_link_list = (
                is_container
                and 2 * node.link_chars > node.chars
                and self.density[idx] <= threshold
            )
            if (
                not self._eligible[idx]
                or is_link_list
                and (not idx <= core < node.end or self._is_all_links(core))
            ):
                idx = node.end
                continue
            if node.text:
                yield node.text
            idx += 1

    def _continues(
        self, sibling: int, ancestor: int, core: int, threshold: float
    ) -> bool:
        """Return whether a sibling of ``ancestor`` continues the article, as a similar container or adjacent prose."""
        node = self.nodes[sibling]
        ancestor_node = self.nodes[ancestor]
        is_wrapped = (
            node.parent > 0 and self._eligible[ancestor] <= 1.25 * self._eligible[core]
        )
        if node.tag in _PROSE_TAGS and self.nodes[node.parent].tag not in _PROSE_TAGS:
            return (
                is_wrapped
                and 2 * node.link_chars <= node.chars
                or ancestor == core
                and self.density[sibling] >= threshold
            )
        if (node.tag, node.style) != (
            ancestor_node.tag,
            ancestor_node.style,
        ) or 2 * node.link_chars > node.chars:
            return False
        markup_matches = is_wrapped and (node.tag == "section" or bool(node.style))
        return (
            markup_matches
            or self.density[sibling] >= threshold
            and 4 * self._eligible[sibling] >= self._eligible[core]
        )

    def _outermost(self, tag: str, predicate: Callable[[int], object]) -> list[int]:
        matches, end = [], 0
        for idx, node in enumerate(self.nodes):
            if node.tag == tag and idx >= end:
                matches.append(idx)
                end = node.end
        return list(filter(predicate, matches))

    def _children(self, parent: int) -> Iterator[int]:
        idx = parent + 1
        while idx < self.nodes[parent].end:
            if self._eligible[idx]:
                yield idx
            idx = self.nodes[idx].end

    def _has_title(self, root: int) -> bool:
        return any(
            self.nodes[idx].tag == "h1" and self._eligible[idx]
            for idx in range(root, self.nodes[root].end)
        )

    def _is_all_links(self, idx: int) -> bool:
        return self.nodes[idx].link_chars >= 0.8 * self.nodes[idx].chars

    def _outside_furniture(self) -> list[int]:
        """Count the non-boilerplate characters in each node's subtree.

        The boilerplate flag is ignored for an article's own heading, and for an element that wraps both the
        page's heading or ``<main>`` and most of its text.
        """
        nodes = self.nodes
        has_h1_or_main = [node.tag in ("h1", "main") for node in nodes]
        paragraph_counts = [int(node.tag == "p") for node in nodes]
        for idx in range(len(nodes) - 1, 0, -1):
            has_h1_or_main[nodes[idx].parent] |= has_h1_or_main[idx]
            paragraph_counts[nodes[idx].parent] += paragraph_counts[idx]
        in_boilerplate = [False] * len(nodes)
        in_article = [False] * len(nodes)
        for idx, node in enumerate(nodes[1:], 1):
            is_article = node.tag in _ARTICLE_TAGS or bool(
                _ARTICLE_CLASS_PATTERN.search(node.style)
            )
            in_article[idx] = (
                in_article[node.parent]
                or is_article
                and not in_boilerplate[node.parent]
            )
            wraps_page = (
                has_h1_or_main[idx]
                and paragraph_counts[idx]
                and 2 * node.chars > nodes[0].chars
                and node.tag != "header"
            )
            is_title = node.tag == "h1" and in_article[idx]
            in_boilerplate[idx] = not is_title and (
                in_boilerplate[node.parent] or node.furniture and not wraps_page
            )
        char_counts = [
            0 if excluded else len(node.text)
            for node, excluded in zip(nodes, in_boilerplate)
        ]
        for idx in range(len(nodes) - 1, 0, -1):
            char_counts[nodes[idx].parent] += char_counts[idx]
        return char_counts
