"""Wrapper induction: learn a site's template from its pages and use it to extract article text.

Pages are aligned with the wrapper one by one, by simple tree matching (Yang, "Identifying syntactic
differences between two programs", 1991); unmatched nodes are added as new slots. Slots whose text
repeats across pages are boilerplate, and slots whose text varies hold the content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from rollcall.llm.html_tree import PROSE_TAGS, Block, Node

# A slot is boilerplate if less than this fraction of its text is unique to a single page.
_MIN_VARYING_SHARE = 0.2
# A block in a varying slot is boilerplate if it occurs on at least this count and fraction of pages.
_MIN_CONSTANT_PAGES = 4
_MIN_CONSTANT_SHARE = 0.9
# Fraction of the varying text a container must exceed to be selected as the article. The lower
# threshold applies if it contains the headline.
_MAIN_SHARE = 0.6
_HEADLINED_SHARE = 0.3
# Down-weight lists of repeated records, such as comments and teasers, relative to body text.
_RECORD_DISCOUNT = 0.25
_MAX_MENU_TEXT_SHARE = 0.25


@dataclass(eq=False)
class TemplateSlot:
    label: tuple[str, str]
    children: list[TemplateSlot] = field(default_factory=list)
    n_pages: int = 0
    holds_records: bool = False
    #: Number of pages on which each text appears in this slot, keyed by ``(text, weight)``.
    values: Counter = field(default_factory=Counter)

    @cached_property
    def own_varying(self) -> int:
        return sum(weight for (_, weight), n in self.values.items() if n == 1)

    @cached_property
    def varying(self) -> int:
        unique_length = sum(len(text) for (text, _), n in self.values.items() if n == 1)
        return unique_length + sum(child.varying for child in self.children)

    @cached_property
    def total(self) -> int:
        own_length = sum(len(text) * n for (text, _), n in self.values.items())
        return own_length + sum(child.total for child in self.children)

    @property
    def is_template(self) -> bool:
        return self.varying < _MIN_VARYING_SHARE * self.total

    def is_constant(self, block: Block) -> bool:
        min_pages = max(_MIN_CONSTANT_PAGES, _MIN_CONSTANT_SHARE * self.n_pages)
        return self.values[block.value] >= min_pages


class TreeMatching(NamedTuple):
    size: int
    #: One ``(child, slot, subtree matching)`` tuple per matched child of the node.
    pairs: tuple[tuple[Node, TemplateSlot, TreeMatching], ...] = ()


def match_trees(slot: TemplateSlot, node: Node) -> TreeMatching:
    """Find the maximum top-down matching that preserves labels and sibling order.

    A node counts double if its first text block has already been seen in the slot.
    """
    prev_row = [TreeMatching(0)] * (len(node.children) + 1)
    for slot_child in slot.children:
        row = [TreeMatching(0)]
        for n, child in enumerate(node.children):
            best = row[n] if row[n].size > prev_row[n + 1].size else prev_row[n + 1]
            if slot_child.label == child.label:
                submatch = match_trees(slot_child, child)
                if (size := prev_row[n].size + submatch.size) > best.size:
                    best = TreeMatching(
                        size, (*prev_row[n].pairs, (child, slot_child, submatch))
                    )
            row.append(best)
        prev_row = row
    is_known = any(block.value in slot.values for block in node.blocks[:1])
    return TreeMatching(prev_row[-1].size + 1 + is_known, prev_row[-1].pairs)


class Wrapper:
    """A site template built by merging the trees of ``pages``.

    Duplicate pages are counted once, so their text is not mistaken for boilerplate.
    """

    def __init__(self, pages: Sequence[Node]):
        self.root = TemplateSlot(("body", ""))
        self.slots = {}
        seen = set()
        for page in pages:
            content = tuple(page.all_blocks())
            self._absorb(
                self.root, page, match_trees(self.root, page), content not in seen
            )
            seen.add(content)

    def article(self, page: Node) -> str:
        """Extract the non-boilerplate text from the article region of one of the input pages."""
        region, blocks = page, []
        while region.tag != "article" and (main_child := self._main_child(region)):
            blocks += self._lead_in(region, main_child)
            region = main_child
        slot = self.slots[region]
        if not self.root.varying or region.tag == "article" and slot.is_template:
            # The pages are versions of the same article, so the template cannot be inferred.
            blocks += region.all_blocks()
        else:
            blocks += self._content(region, region.tag == "article")
        return " ".join(block.text for block in sorted(blocks))

    def _absorb(
        self, slot: TemplateSlot, node: Node, matching: TreeMatching, update_stats: bool
    ) -> None:
        self.slots[node] = slot
        if update_stats:
            slot.n_pages += 1
            slot.values.update({block.value for block in node.blocks})
            slot.holds_records |= (
                node.is_repeated and len(node.children) + bool(node.blocks) > 1
            )
        matches = {
            child: (slot_child, submatch)
            for child, slot_child, submatch in matching.pairs
        }
        position = 0
        for child in node.children:
            slot_child, submatch = matches.get(child) or (
                TemplateSlot(child.label),
                TreeMatching(0),
            )
            if child not in matches:
                slot.children.insert(position, slot_child)
            position = slot.children.index(slot_child, position) + 1
            self._absorb(slot_child, child, submatch, update_stats)

    def _weight(self, node: Node) -> float:
        """Score a subtree by the average amount of varying text per page in its slots."""
        slot = self.slots[node]
        own_weight = slot.own_varying / max(slot.n_pages, 1)
        weight = own_weight + sum(map(self._weight, node.children))
        return weight * _RECORD_DISCOUNT if slot.holds_records else weight

    def _main_child(self, node: Node) -> Node | None:
        total = self._weight(node)
        weights = {
            child: self._weight(child)
            for child in node.children
            if child.tag not in PROSE_TAGS
        }
        with_headline = [
            c
            for c in weights
            if c.holds("h1") and weights[c] > _HEADLINED_SHARE * total
        ]
        candidates = (
            [child for child in weights if child.holds("main")]
            or [child for child in with_headline if len(child.all_blocks()) > 1]
            or [child for child in weights if child.holds("article")]
            or [child for child in weights if weights[child] > _MAIN_SHARE * total]
        )
        return max(candidates, key=weights.get, default=None)

    def _lead_in(self, node: Node, main_child: Node) -> Iterator[Block]:
        """Yield the headline and standalone paragraphs found alongside the article container."""
        if main_child.holds("h1"):
            return
        include_prose = node.tag != "body" and not main_child.holds("article", "main")
        if include_prose:
            yield from self._own_content(node)
        for child in node.children:
            if include_prose and child.tag in PROSE_TAGS:
                candidates = [child]
            else:
                candidates = [
                    descendant for descendant in child.walk() if descendant.tag == "h1"
                ]
            for candidate in candidates:
                if not self._is_frame(candidate):
                    yield from self._content(candidate, False)

    def _content(self, node: Node, in_article: bool) -> Iterator[Block]:
        yield from self._own_content(node)
        best_child = max(node.children, key=self._weight, default=None)
        for child in node.children:
            is_body_text = in_article and child.tag in PROSE_TAGS and not child.name
            is_main = child is best_child and self._weight(child) > 0
            if is_body_text or is_main or not self._is_frame(child):
                yield from self._content(child, in_article)

    def _own_content(self, node: Node) -> Iterator[Block]:
        return (
            block for block in node.blocks if not self.slots[node].is_constant(block)
        )

    def _is_frame(self, node: Node) -> bool:
        """Return whether the node is boilerplate or a menu (mostly links, and not a prose leaf)."""
        blocks = node.all_blocks()
        non_link_share = sum(b.weight for b in blocks) / sum(
            len(b.text) for b in blocks
        )
        is_prose_leaf = node.tag in PROSE_TAGS and not node.children
        return (
            self.slots[node].is_template
            or non_link_share < _MAX_MENU_TEXT_SHARE
            and not is_prose_leaf
        )
