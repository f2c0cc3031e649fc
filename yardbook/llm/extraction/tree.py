"""A lenient HTML parser that retains only what scoring needs: elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
IMPLIED_TAGS = frozenset("html head body".split())
# Each rule lists the tags that a start tag implicitly closes and the ancestors that limit its scope.
_LIST_ITEM_RULE = {"li"}, {"ul", "ol", "menu"}
_DEFINITION_RULE = {"dd", "dt"}, {"dl"}
_CELL_RULE = {"td", "th"}, {"tr", "table"}
AUTO_CLOSE_RULES = {
    "li": _LIST_ITEM_RULE,
    "dd": _DEFINITION_RULE,
    "dt": _DEFINITION_RULE,
    "td": _CELL_RULE,
    "th": _CELL_RULE,
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+) (?:>|\Z)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: Element | None


@dataclass(slots=True)
class TextBlock:
    """Text between block boundaries, stored as (fragment, parent element) pairs."""

    holder: Element
    pieces: list[tuple[str, Element]] = field(default_factory=list)


class Page:
    """A parsed page with ``elements`` (parents first) and text ``blocks`` in document order."""

    def __init__(self, source: str):
        self.root = Element("body", {}, None)
        self.elements, self.blocks = [self.root], []
        self._open, self._open_blocks = [self.root], [self.root]
        self._open_tags: Counter[str] = Counter()
        self._block: TextBlock | None = None
        self._after_break = False

        position = 0
        while markup := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            closing_slash, tag, raw_attributes = markup.groups()
            if not tag or (tag := tag.lower()) in IMPLIED_TAGS:
                continue
            if tag == "br":
                self._break_line()
            elif closing_slash:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
            else:
                self._start(tag, raw_attributes)
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if text.strip():
            self._after_break = False
            if not self._block:
                self._block = TextBlock(self._open_blocks[-1])
                self.blocks.append(self._block)
        if text and self._block:
            decoded = (
                html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self._block.pieces.append((decoded, self._open[-1]))

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        self._add_text(" ")
        if self._after_break:
            self._block = None
        self._after_break = True

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._block = None
            self._end_implied(tag)
        elif tag == "a":
            self._close(tag)
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        element = Element(tag, attributes, self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end_implied(self, tag: str) -> None:
        innermost_tag = self._open_blocks[-1].tag
        if innermost_tag == "p" or (
            innermost_tag in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS)
        ):
            self._close(innermost_tag)
        sibling_tags, scope_tags = AUTO_CLOSE_RULES.get(tag, ((), ()))
        if any(self._open_tags[sibling_tag] for sibling_tag in sibling_tags):
            open_tags = (element.tag for element in reversed(self._open_blocks))
            nearest_tag = next(
                name for name in open_tags if name in sibling_tags or name in scope_tags
            )
            if nearest_tag in sibling_tags:
                self._close(nearest_tag)

    def _close(self, tag: str) -> None:
        """Close the nearest open ``tag`` and its descendants. Inline tags never close a block."""
        if tag in BLOCK_TAGS:
            self._block = None
        while self._open_tags[tag] and (
            tag in BLOCK_TAGS or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS:
                self._open_blocks.pop()
            if closed.tag == tag:
                break
