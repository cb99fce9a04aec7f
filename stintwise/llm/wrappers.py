"""Wrapper induction: learn a site's template from its pages to extract their main content.

Each page's tree is aligned with the site's wrapper by simple tree matching (Yang, 1991), and
unmatched nodes are added to the wrapper. Each wrapper node is a *slot* that records the texts seen
at that position. Slots with constant text are template boilerplate. The article is the subtree
with most of the variable text, and semantic markup for articles or boilerplate takes precedence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from stintwise.llm.html_outline import HEADING_TAGS, PROSE_TAGS, Element

# More than MAX_ALIKE siblings with the same label are treated as a list and share a slot.
# Once a node has MAX_KINDS child groups, children that fit none of them are grouped by tag.
MAX_ALIKE, MAX_KINDS = 8, 32
# Once a slot has at least SURE_PAGES pages, text found on 90% of them is treated as template.
SURE_PAGES, CONSTANT_SHARE = 5, 0.9


class TextBlock(NamedTuple):
    place: tuple[int, ...]
    text: str
    link_chars: int


@dataclass(eq=False)
class WrapperNode:
    """A wrapper slot that counts, for each text, the distinct pages that contain it there."""

    label: tuple[str, str]
    children: list[WrapperNode] = field(default_factory=list)
    texts: Counter[str] = field(default_factory=Counter)
    pages: int = 0

    @cached_property
    def variation(self) -> float:
        """Characters per page, with each distinct text weighted by its inverse page count."""
        return sum(len(text) / n_pages for text, n_pages in self.texts.items()) / max(
            self.pages, 1
        )

    @cached_property
    def recurring_share(self) -> float:
        """Fraction of the slot's characters that belong to texts found on multiple pages."""
        total_chars = sum(len(text) * n_pages for text, n_pages in self.texts.items())
        unique_chars = sum(
            len(text) for text, n_pages in self.texts.items() if n_pages == 1
        )
        return 1 - unique_chars / total_chars if total_chars else 0.0

    def is_template(self, text: str) -> bool:
        if self.pages < SURE_PAGES:
            return self.recurring_share == 1 and self.label[0] not in HEADING_TAGS
        return (
            max(self.texts[text] / self.pages, self.recurring_share) >= CONSTANT_SHARE
        )


class PageNode:
    """A page element, or a group of similar siblings (e.g. paragraphs) collapsed into one node."""

    def __init__(
        self, label: tuple[str, str], elements: Sequence[tuple[tuple, Element]]
    ):
        self.label = label
        self.tag = label[0]
        self.is_furniture = elements[0][1].is_furniture
        self.blocks: list[TextBlock] = []
        self.slot = WrapperNode(label)
        groups: dict[tuple, list] = {}
        for path, element in elements:
            label_counts = Counter(
                (child.tag, child.name)
                for child in element.children
                if type(child) is Element
            )
            ordinals: Counter[tuple] = Counter()
            for index, child in enumerate(element.children):
                if type(child) is not Element:
                    self.blocks.append(TextBlock((*path, index), *child))
                    continue
                child_label = (child.tag, child.name)
                ordinals[child_label] += (
                    child.tag not in PROSE_TAGS
                    and label_counts[child_label] <= MAX_ALIKE
                )
                group_key = (child_label, child.is_furniture, ordinals[child_label])
                if len(groups) >= MAX_KINDS and group_key not in groups:
                    group_key = ((child.tag, "*"), child.is_furniture, 0)
                groups.setdefault(group_key, []).append(((*path, index), child))
        self.children = [
            PageNode(group_key[0], members) for group_key, members in groups.items()
        ]
        self._measure()

    @classmethod
    def of_page(cls, root: Element) -> PageNode:
        tree = cls((root.tag, root.name), [((), root)])
        return tree.prune(tree.chars)

    def _measure(self) -> None:
        self.tags = {self.tag}.union(*(child.tags for child in self.children))
        self.chars = sum(len(block.text) for block in self.blocks)
        self.chars += sum(child.chars for child in self.children)
        self.link_chars = sum(
            part.link_chars for part in (*self.blocks, *self.children)
        )

    def prune(self, page_chars: int) -> PageNode:
        """Remove link lists, and nodes marked as boilerplate unless they wrap the main content."""
        pruned = (
            child.prune(page_chars)
            for child in self.children
            if child._counts(page_chars)
        )
        self.children = [
            child for child in pruned if child.chars and not child._is_menu()
        ]
        self._measure()
        return self

    def _counts(self, page_chars: int) -> bool:
        wraps_main_content = (
            bool(self.tags & {"main", "h1"}) and 2 * self.chars > page_chars
        )
        return wraps_main_content or not self.is_furniture

    def _is_menu(self) -> bool:
        is_text = self.tag in ("p", "li", "td") or self.tag in HEADING_TAGS
        return (
            not is_text and "h1" not in self.tags and self.link_chars > 0.7 * self.chars
        )

    def walk(self) -> Iterator[PageNode]:
        yield self
        for child in self.children:
            yield from child.walk()

    @cached_property
    def variation(self) -> float:
        """Amount of text in this subtree that varies across the site, excluding headings."""
        slot_variation = (
            self.slot.variation if self.blocks and self.tag not in HEADING_TAGS else 0.0
        )
        return slot_variation + sum(child.variation for child in self.children)


def match_trees(
    slot: WrapperNode, node: PageNode
) -> tuple[int, dict[PageNode, WrapperNode]]:
    """Find the maximum matching that preserves order and ancestry, using simple tree matching.

    Returns the size of the matching and a mapping from matched descendants of ``node`` to slots.
    """
    if slot.label != node.label:
        return 0, {}
    # best[n] is the best alignment of the slots so far with the first n children, as a linked list.
    best: list[tuple] = [(0, None)] * (len(node.children) + 1)
    for child_slot in slot.children:
        row = [best[0]]
        for i, child in enumerate(node.children):
            candidate = best[i + 1] if best[i + 1][0] >= row[i][0] else row[i]
            size, child_matches = match_trees(child_slot, child)
            if best[i][0] + size > candidate[0]:
                candidate = (
                    best[i][0] + size,
                    (best[i][1], {child: child_slot, **child_matches}),
                )
            row.append(candidate)
        best = row
    (size, backpointer), matches = best[-1], {}
    while backpointer:
        backpointer, subtree_matches = backpointer
        matches.update(subtree_matches)
    return size + 1, matches


def _merge_into_wrapper(
    slot: WrapperNode, node: PageNode, matches: dict[PageNode, WrapperNode]
) -> None:
    """Assign a page's nodes to their matched slots, inserting new slots for unmatched nodes."""
    node.slot, position = slot, 0
    for child in node.children:
        if child in matches:
            position = slot.children.index(matches[child], position)
        else:
            slot.children.insert(position, child.slot)
        _merge_into_wrapper(slot.children[position], child, matches)
        position += 1


def induce_wrapper(pages: Sequence[PageNode]) -> WrapperNode:
    """Build a wrapper by aligning and merging each page in turn. Duplicate pages count once."""
    wrapper, seen = WrapperNode(pages[0].label), set()
    for page in pages:
        _merge_into_wrapper(wrapper, page, match_trees(wrapper, page)[1])
        nodes = list(page.walk())
        content = tuple(block.text for node in nodes for block in node.blocks)
        if content not in seen:
            seen.add(content)
            for node in nodes:
                node.slot.pages += 1
                node.slot.texts.update(
                    dict.fromkeys((block.text for block in node.blocks), 1)
                )
    return wrapper


def _article_branches(node: PageNode) -> tuple[list[PageNode], bool]:
    """Return the children containing the article, if any, and whether their markup confirms it."""
    branches = [child for child in node.children if child.tag not in PROSE_TAGS]
    prose_variation = node.variation - sum(child.variation for child in branches)
    semantic = [
        child
        for child in branches
        if child.tags & {"article", "main"}
        and (10 * child.variation >= node.variation or 10 * child.chars >= node.chars)
        and ("h1" in child.tags or child.variation >= prose_variation)
    ]
    titled = [
        child
        for child in branches
        if "h1" in child.tags and 4 * child.variation > node.variation
    ]
    dominant = [child for child in branches if 2 * child.variation > node.variation]
    best = max(
        semantic or titled or dominant, key=lambda child: child.variation, default=None
    )
    same_label = (
        child for child in semantic or titled or branches if child.label == best.label
    )
    return list(same_label) if best else [], bool(semantic or titled)


def _article_nodes(node: PageNode) -> list[PageNode]:
    """Collect the article's nodes and title, plus sibling prose where markup is inconclusive."""
    branches, is_confirmed = _article_branches(node)
    if node.tag == "article" or not branches:
        return list(node.walk())
    selected = [
        descendant for branch in branches for descendant in _article_nodes(branch)
    ]
    if not is_confirmed:
        prose = (
            child
            for child in node.children
            if child.tag in PROSE_TAGS and child.tag != "h1"
        )
        selected += [
            node,
            *(descendant for child in prose for descendant in child.walk()),
        ]
    if not any(descendant.tag == "h1" for descendant in selected):
        selected += [
            n for n in node.walk() if n.tag == "h1" and n.slot.recurring_share < 1
        ]
    return selected


def _extract_article_text(page: PageNode) -> str:
    nodes = [node for node in _article_nodes(page) if node.blocks]
    # If even the most variable slot is mostly repeated text, the pages are versions of one article.
    is_near_duplicate = (
        nodes
        and max(nodes, key=lambda node: node.slot.variation).slot.recurring_share > 0.7
    )
    blocks = (
        block
        for node in nodes
        for block in node.blocks
        if is_near_duplicate or not node.slot.is_template(block.text)
    )
    return "\n".join(block.text for block in sorted(blocks))


def extract_article_texts(outlines: Sequence[Element]) -> list[str]:
    """Extract the article text of each page. All pages must come from the same site."""
    pages = [PageNode.of_page(root) for root in outlines]
    induce_wrapper(pages)
    return [_extract_article_text(page) for page in pages]
