"""Main-text extraction based on DOM node scoring.

Boilerplate is removed first. Each remaining paragraph is scored by length and comma count, and its
score is propagated to its ancestors, whose totals are penalized by link density. The top-scoring
container is selected, along with any siblings that appear to belong to the same content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from yardbook.llm.batches import BatchColumns, text_to_bytes, with_batch_columns
from yardbook.llm.extraction.tree import HEADING_TAGS, Element, Page

# Tags, ARIA roles, and class/id keywords that identify non-content elements.
NON_TEXT_TAGS = frozenset(
    "template svg canvas object video audio select button datalist".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form alert dialog "
    "alertdialog".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar topbar header "
    "masthead footer copyright sidebar aside widget related recommended share sharing social "
    "notice cookie cookies consent gdpr banner popup modal newsletter subscribe signup login ad "
    "ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo comment "
    "comments reply replies respond discussion".split()
)
# Keywords that identify main content, and keywords that mark a class name as a layout modifier.
CONTENT_KEYWORDS = frozenset("article main content post entry story".split())
LAYOUT_KEYWORDS = frozenset("has with without no and tag category".split())

_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "figcaption",
    "caption",
    "summary",
}
_PROSE_CONTAINER_TAGS = frozenset(
    "ul ol dl blockquote figure table tbody thead tr details".split()
)
_LINK_LIST_TAGS = frozenset("div section ul ol dl table".split())
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_LINK_DENSITY_THRESHOLD = 0.5

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def with_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main text, one line per block, in document order.

    Character references are decoded and whitespace within a block is collapsed. Malformed markup
    is parsed on a best-effort basis. Null, empty, and boilerplate-only pages produce an empty
    string. Ties between containers are broken by document order.
    """
    return with_batch_columns(
        pages, "text string", _extract_batch, text_to_bytes(html_column)
    )


def extract_main_text(source: str) -> str:
    page = Page(source)
    hidden = _collect_subtrees(page, filter(_is_hidden, page.elements))
    boilerplate = _PageScores(page, hidden).furniture()
    scores = _PageScores(page, hidden | _collect_subtrees(page, boilerplate))
    content = _collect_subtrees(page, scores.article())
    link_lists = _collect_subtrees(
        page, (e for e in content if e.parent in content and scores.is_link_list(e))
    )
    return "\n".join(
        p.text
        for p in scores.paragraphs
        if p.holder in content and p.holder not in link_lists
    )


class _Paragraph(NamedTuple):
    holder: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        if self.holder.tag in HEADING_TAGS or len(self.text) < _MIN_PARAGRAPH_CHARS:
            return min(len(self.text), _MIN_PARAGRAPH_CHARS) / 100
        return 1 + sum(map(self.text.count, ",，、،")) + min(len(self.text) / 100, 3)


class _PageScores:
    """A page's paragraphs and per-element text statistics, ignoring the ``excluded`` elements."""

    def __init__(self, page: Page, excluded: set[Element]):
        self._page = page
        links = _collect_subtrees(
            page, (e for e in page.elements if e.tag == "a" and "href" in e.attributes)
        )
        self.paragraphs = []
        for block in page.blocks:
            fragments = [
                (fragment, parent)
                for fragment, parent in block.pieces
                if parent not in excluded
            ]
            if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
                link_chars = sum(
                    len(fragment.strip())
                    for fragment, parent in fragments
                    if parent in links
                )
                self.paragraphs.append(
                    _Paragraph(block.holder, text, min(link_chars, len(text)))
                )
        self._chars = self._totals((p.holder, len(p.text)) for p in self.paragraphs)
        self._link_chars = self._totals(
            (p.holder, p.link_chars) for p in self.paragraphs
        )

    def furniture(self) -> Iterator[Element]:
        """Yield boilerplate, except wrappers of ``<main>`` or of an ``<h1>`` plus most prose."""
        elements = self._page.elements
        prose = [p for p in self.paragraphs if p.points >= 1]
        main_counts = self._totals((e, 1) for e in elements if e.tag == "main")
        h1_counts = self._totals((e, 1) for e in elements if e.tag == "h1")
        prose_scores = self._totals((p.holder, p.points) for p in prose)
        for element in filter(_is_boilerplate, elements):
            has_most_prose = 2 * prose_scores[element] > prose_scores[self._page.root]
            may_wrap_content = (
                element.tag == "form" or element.tag not in BOILERPLATE_TAGS
            )
            if not (
                main_counts[element]
                or (may_wrap_content and h1_counts[element] and has_most_prose)
            ):
                yield element

    def article(self) -> list[Element]:
        """Return the main content container and any siblings that continue it."""
        scores = self._container_scores()
        if not scores:
            return []
        top_candidate = max(
            filter(scores.__contains__, self._page.elements), key=scores.__getitem__
        )
        container = self._widen(top_candidate)
        if self._link_density(container) > _LINK_DENSITY_THRESHOLD and not _is_content(
            container
        ):
            return []
        siblings = (
            e
            for e in self._page.elements
            if e.parent is container.parent and self._chars[e]
        )
        threshold = _SIBLING_SCORE_RATIO * scores[top_candidate]
        return [
            e
            for e in siblings
            if e is container
            or self._continues(container, e, scores.get(e, 0) / threshold)
        ]

    def is_link_list(self, element: Element) -> bool:
        return (
            element.tag in _LINK_LIST_TAGS
            and self._link_density(element) > _LINK_DENSITY_THRESHOLD
        )

    def _container_scores(self) -> dict[Element, float]:
        raw_scores: Counter[Element] = Counter()
        for paragraph in self.paragraphs:
            block_element = paragraph.holder
            paragraph_score = paragraph.points
            container = (
                block_element.parent
                if block_element.tag in _PARAGRAPH_TAGS
                else block_element
            )
            for weight, ancestor in zip(
                _ANCESTOR_WEIGHTS, _iter_self_and_ancestors(container)
            ):
                raw_scores[ancestor] += weight * paragraph_score
        return {
            element: (raw_score + _CONTENT_BONUS * _is_content(element))
            * max(1 - self._link_density(element), 1e-6)
            for element, raw_score in raw_scores.items()
        }

    def _widen(self, candidate: Element) -> Element:
        """Expand a candidate to its enclosing article, including wrappers that add no text."""
        article = next(
            (e for e in _iter_self_and_ancestors(candidate) if e.tag == "article"), None
        )
        while not article and candidate.parent:
            is_fragment = (
                candidate.tag in _PROSE_CONTAINER_TAGS
                or candidate.tag in _PARAGRAPH_TAGS
            )
            if not is_fragment and (
                _is_content(candidate)
                or self._chars[candidate.parent] > self._chars[candidate]
            ):
                break
            candidate = candidate.parent
        return article or candidate

    def _continues(
        self, container: Element, sibling: Element, relative_score: float
    ) -> bool:
        if self._link_density(sibling) > _LINK_DENSITY_THRESHOLD / 2:
            return False
        if container.tag in ("article", "main"):
            return (
                sibling.tag == container.tag
                and self._chars[sibling] >= self._chars[container] / 5
            )
        if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _PROSE_CONTAINER_TAGS:
            return True
        sibling_class = sibling.attributes.get("class")
        return relative_score >= 1 or bool(
            sibling_class and sibling_class == container.attributes.get("class")
        )

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def _totals(
        self, element_values: Iterable[tuple[Element, float]]
    ) -> dict[Element, float]:
        """Sum the values over each element's subtree, including the element itself."""
        totals = dict.fromkeys(self._page.elements, 0)
        for element, value in element_values:
            totals[element] += value
        for element in self._page.elements[:0:-1]:
            totals[element.parent] += totals[element]
        return totals


def _extract_batch(pages: pa.Array) -> BatchColumns:
    return [
        [
            extract_main_text(page.decode("utf-8-sig", "replace"))
            for page in pages.to_pylist()
        ]
    ]


def _collect_subtrees(page: Page, roots: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their descendants."""
    collected = set(roots)
    if collected:
        for element in page.elements:
            if element.parent in collected:
                collected.add(element)
    return collected


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    hidden_by_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
        attributes["style"]
    )
    return element.tag in NON_TEXT_TAGS or hidden_by_attribute or bool(hidden_by_style)


def _is_boilerplate(element: Element) -> bool:
    if (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    return element.tag not in HEADING_TAGS and not BOILERPLATE_KEYWORDS.isdisjoint(
        _tokenize_class_and_id(element)
    )


def _is_content(element: Element) -> bool:
    has_keyword = not CONTENT_KEYWORDS.isdisjoint(_tokenize_class_and_id(element))
    return (
        has_keyword
        or element.tag in ("article", "main")
        or element.attributes.get("role") == "main"
    )


def _tokenize_class_and_id(element: Element) -> Iterator[str]:
    for attribute in ("class", "id") if element.attributes else ():
        for name in element.attributes.get(attribute, "").split():
            tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
            if LAYOUT_KEYWORDS.isdisjoint(tokens):
                yield from tokens
