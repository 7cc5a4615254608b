"""A lenient HTML parser that builds the tree of block elements used for page alignment.

Inline markup is flattened into the surrounding text. Repeated siblings with the same role, such as
an article's paragraphs, are merged into one node so that pages of different lengths have the same
structure. Elements marked as non-content by their tag, role or class are dropped: user comments
and ads vary between pages just as articles do, so alignment alone cannot distinguish them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in a page.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html input link meta source track".split()
)
_UNPARSED_TAGS = frozenset(
    "script style title textarea noscript noframes template iframe svg".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select object video audio".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate an ad, other boilerplate, or the article.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup related replies reply search share sidebar social subscribe toolbar "
    "widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MAX_DEPTH = 100
_MAX_UNNAMED_SIBLINGS = 8
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    order: int
    text: str
    #: Number of characters outside links.
    weight: int

    @property
    def value(self) -> tuple[str, int]:
        """Position-independent key for comparing blocks across pages."""
        return self.text, self.weight


@dataclass(eq=False)
class Node:
    tag: str
    name: str = ""
    is_suspect: bool = False
    is_repeated: bool = False
    blocks: list[Block] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, str]:
        return self.tag, self.name

    def walk(self) -> Iterator[Node]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def all_blocks(self) -> list[Block]:
        return [block for node in self.walk() for block in node.blocks]

    def holds(self, *tags: str) -> bool:
        return any(node.tag in tags for node in self.walk())


def parse(html: str) -> Node:
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _UNPARSED_TAGS and not is_end_tag and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, pos
            )
            pos = end_match.start() if end_match else len(html)
        elif tag and tag not in _UNPARSED_TAGS:
            (
                builder.close(tag)
                if is_end_tag
                else builder.open(tag, _parse_attributes(attributes))
            )
    builder.add_text(html[pos:])
    builder.end_block()
    _prune_tree(builder.root, _weight(builder.root))
    return builder.root


def _parse_attributes(source: str) -> dict[str, str]:
    source = _CAMEL_CASE_BOUNDARY.sub("-", source).lower()
    return {name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)}


class _TreeBuilder:
    def __init__(self):
        self.root = Node("body")
        self.stack = [("body", self.root)]
        self.n_open = Counter()
        self.parts, self.n_blocks = [], 0
        self.in_link, self.n_linked = False, 0

    def add_text(self, source: str) -> None:
        if source:
            self.parts.append(
                unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", source))
            )
            self.n_linked += self.in_link * len(self.parts[-1])

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            block = Block(self.n_blocks, text, max(0, len(text) - self.n_linked))
            self.stack[-1][1].blocks.append(block)
            self.n_blocks += 1
        self.parts, self.n_linked = [], 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = set(re.findall("[a-z]+", names))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        is_visible_non_ad = not is_hidden and words.isdisjoint(_ADVERT_WORDS)
        self.in_link |= tag == "a" and "href" in attributes
        if tag in _INLINE_TAGS and (is_visible_non_ad or tag in ("img", "wbr")):
            return
        self.end_block()
        if tag in _EMPTY_TAGS:
            return
        while tag not in _INLINE_TAGS and self.stack[-1][0] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()

        in_article = self.n_open["article"] > 0
        is_content = (
            in_article or self.n_open["main"] or not words.isdisjoint(_ARTICLE_WORDS)
        )
        is_page_header = "header" in (tag, *words) and not is_content
        is_suspect = (
            tag == "form" or is_page_header or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        name = re.sub(r"\d+", "", "".join(names.split()[:1]))
        parent = self.stack[-1][1]
        node = Node(
            "main" if attributes.get("role") == "main" else tag, name, is_suspect
        )
        if not (
            is_hidden or tag in _BOILERPLATE_TAGS or tag == "article" and in_article
        ):
            if len(self.stack) < _MAX_DEPTH:
                parent.children.append(node)
            elif not is_suspect:
                node = parent
        self.stack.append((tag, node))
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.n_open[tag] or tag not in _INLINE_TAGS:
            self.end_block()
        if self.n_open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, _ = self.stack.pop()
        self.n_open[tag] -= 1
        self.in_link = False
        return tag


def _weight(node: Node) -> int:
    return sum(block.weight for block in node.all_blocks())


def _prune_tree(node: Node, page_weight: int) -> None:
    """Merge repeated siblings, and drop boilerplate and elements without text."""
    children = [
        child for child in node.children if not _is_boilerplate(child, page_weight)
    ]
    label_counts, first_by_label, node.children = (
        Counter(child.label for child in children),
        {},
        [],
    )
    for child in children:
        is_mergeable = (
            child.tag in PROSE_TAGS
            or child.name
            or label_counts[child.label] > _MAX_UNNAMED_SIBLINGS
        )
        first = first_by_label.setdefault(child.label, child) if is_mergeable else child
        if first is child:
            node.children.append(child)
        else:
            first.blocks += child.blocks
            first.children += child.children
            first.is_repeated = True
    for child in node.children:
        _prune_tree(child, page_weight)
    node.children = [child for child in node.children if child.blocks or child.children]


def _is_boilerplate(node: Node, page_weight: int) -> bool:
    """Return whether the node is suspected boilerplate and does not contain the main content.

    A form, or an element with a class such as ``has-sidebar``, may wrap the whole page.
    """
    if not node.is_suspect or node.holds("main"):
        return False
    is_main_content = (
        node.tag == "article" or node.holds("p") and 2 * _weight(node) > page_weight
    )
    return not (is_main_content and node.holds("h1"))
