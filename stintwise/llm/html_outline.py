"""Parse HTML into an outline: the tree of block elements and their visible text."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
CONTAINER_TAGS = frozenset(
    "address article center details div fieldset header hgroup main section summary "
    "table td th tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Blocks implicitly closed by any block start tag, and those closed only by specific start tags.
LEAF_TAGS = HEADING_TAGS | {"p"}
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# The attributes to inspect, and the keywords in them that mark an element as boilerplate.
NAMING_ATTRIBUTES = ("class", "id", "role")
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
MAX_DEPTH = 64

_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_MARKUP_PATTERN = re.compile("<[a-zA-Z/!?]")


class Element(NamedTuple):
    """A block element in the outline.

    ``name`` is the first CSS class, or else the id, with digits removed. ``is_furniture`` flags
    boilerplate. Text nodes in ``children`` are (text, link character count) pairs.
    """

    tag: str
    name: str
    is_furniture: bool
    children: list

    @classmethod
    def from_lists(cls, fields: list) -> Element:
        """Deserialize an element from its JSON representation as nested lists."""
        *scalar_fields, children = fields
        return cls(
            *scalar_fields,
            [child if len(child) == 2 else cls.from_lists(child) for child in children],
        )


class _OpenTag(NamedTuple):
    """An open tag and the parser state inside it; ``block`` is the innermost block's tag."""

    tag: str
    element: Element
    block: str = ""
    depth: int = 0
    hidden: bool = False
    in_link: bool = False


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Element("body", "", False, [])
        self._stack = [_OpenTag("", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def _end_block(self) -> None:
        if self._parts and not self._stack[-1].hidden:
            if text := " ".join("".join(self._parts).split()):
                self._stack[-1].element.children.append(
                    (text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _is_furniture(self, tag: str, attributes: dict) -> bool:
        names = attributes and " ".join(
            attributes.get(key) or "" for key in NAMING_ATTRIBUTES
        )
        words = {word.lower() for word in _WORD_PATTERN.findall(names)} if names else ()
        if tag in HEADING_TAGS:
            return False
        if tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(words):
            return True
        is_header = tag == "header" or "header" in words
        return is_header and not (self._open_tags["article"] or self._open_tags["main"])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in NON_NESTING_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        if is_block := tag in BLOCK_TAGS:
            while (
                block := self._stack[-1].block
            ) in LEAF_TAGS or block in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
        attributes, (_, element, block, depth, hidden, in_link) = (
            dict(attrs),
            self._stack[-1],
        )
        is_boilerplate = self._is_furniture(tag, attributes)
        if is_block:
            self._end_block()
        if is_block or tag in INVISIBLE_TAGS:
            block = tag
        hidden = (
            hidden
            or tag in INVISIBLE_TAGS
            or (is_boilerplate and not is_block)
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        if is_block and not hidden and depth < MAX_DEPTH:
            names = (attributes.get("class") or attributes.get("id") or "").split()
            child = Element(
                tag, re.sub(r"\d+", "", names[0]) if names else "", is_boilerplate, []
            )
            element.children.append(child)
            element, depth = child, depth + 1
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._stack.append(_OpenTag(tag, element, block, depth, hidden, in_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return
        if tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].in_link else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        # Treat "<![...>" as a comment, as browsers do; the base class may raise on it.
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if not _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        while self._stack[-1].hidden:
            self._stack.pop()
        self._end_block()


def parse_outline(html: str) -> Element:
    """Parse a page's outline, tolerating malformed HTML. Flatten nesting beyond ``MAX_DEPTH``."""
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    return parser.root
