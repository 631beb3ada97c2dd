"""Parse HTML into a tree of block elements and text runs, with boilerplate elements flagged."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea"
    " title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BLOCK_TAGS = (HEADING_TAGS | _BOILERPLATE_TAGS).union(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure hgroup hr legend li"
    " main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Start tag -> (open elements it implicitly closes, elements that act as a scope boundary).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ("div", "td")),
}
# ARIA roles, and keywords in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
# Class name prefixes that describe a state or a topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element, or a text run if ``tag`` is empty. Its subtree extends to index ``end`` (exclusive).

    The counts cover the whole subtree, including inline tags.
    """

    tag: str
    parent: int
    end: int
    style: str = ""
    furniture: bool = False
    text: str = ""
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, body first. Missing and unmatched end tags are tolerated as in browsers."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.end = max(parent.end, node.end)
        parent.chars += node.chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_chars += node.link_chars
        parent.link_tags += node.link_tags
    return nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", parent=-1, end=1)]
        # Stack of open elements: (tag, index of the block that holds its text, whether that text is visible).
        self._open = [("body", 0, True)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._tags = self._link_chars = self._link_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth_of, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close_from(close_depth if close_depth > scope_depth else 0)
        if (
            tag in _BLOCK_TAGS
            and self._open[self._depth_of("p")][2] == self._open[-1][2]
        ):
            self._end_run()
            self._close_from(self._depth_of("p"))
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return

        _, block, is_visible = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_visible = (
            is_visible
            and tag not in _IGNORED_TAGS
            and not (attributes and _is_hidden(attributes))
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or bool(attributes)
            and _is_boilerplate(tag, attributes)
        )
        if tag not in _BLOCK_TAGS:
            self._tags += is_visible
            self._link_tags += is_visible and tag == "a"
            is_visible = is_visible and not is_boilerplate
        elif is_visible:
            is_main = (
                attributes.get("role") == "main"
                or attributes.get("itemprop") == "articleBody"
            )
            parent, block = block, len(self.nodes)
            self.nodes.append(
                Node(
                    "main" if is_main else tag,
                    parent,
                    block + 1,
                    attributes.get("class", ""),
                    is_boilerplate,
                )
            )
        self._depths[tag].append(len(self._open))
        self._open.append((tag, block, is_visible))

    def handle_endtag(self, tag: str) -> None:
        depth = (
            max(map(self._depth_of, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth_of(tag)
        )
        if tag in _BLOCK_TAGS or self._open[depth][1] == self._open[-1][1]:
            self._close_from(depth)
        elif depth:
            # An inline end tag does not close the blocks that were opened inside it.
            self._depths[tag].pop()
            self._open[depth] = ("", *self._open[depth][1:])

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._parts.append(data)
            if self._depths["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_run()

    def _depth_of(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            tag, _, is_visible = self._open[-1]
            if is_visible and tag in _BLOCK_TAGS:
                self._end_run()
            self._open.pop()
            if tag:
                self._depths[tag].pop()

    def _end_run(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            run = Node(
                "",
                self._open[-1][1],
                len(self.nodes) + 1,
                text=text,
                chars=len(text),
                tags=self._tags,
            )
            run.link_chars, run.link_tags = self._link_chars, max(
                self._link_tags, bool(self._link_chars)
            )
            self.nodes.append(run)
        self._parts = []
        self._tags = self._link_chars = self._link_tags = 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style_match)
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    # Ignore heading ids: they are usually generated from the heading text and do not indicate its purpose.
    names = attributes.get("class", "").split() + (
        [] if tag in HEADING_TAGS else attributes.get("id", "").split()
    )
    name_tokens = (
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)] for name in names
    )
    keywords = (
        token
        for tokens in name_tokens
        if tokens and tokens[0] not in _MODIFIER_KEYWORDS
        for token in tokens
    )
    return attributes.get(
        "role"
    ) in _BOILERPLATE_ROLES or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
