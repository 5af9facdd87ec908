"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Per-line ratios are smoothed and clustered into dense and sparse lines. The content region is the innermost
element containing most of the dense text; it is extracted in full so that short paragraphs are preserved.
Lines that the markup identifies as boilerplate (menus, ads or comments) are treated as having no text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultpulse.llm.documents import sanitize_text
from vaultpulse.llm.html_lines import HEADING_TAGS, Element, Line, LineParser
from vaultpulse.llm.tasks import Columns, with_text_features

_CONTAINER_TAGS = frozenset(["article", "body", "div", "main", "td"])
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
# Minimum share of the dense text for a container to be the content region. The lower threshold applies to a
# container with the title or, if the page has no title, with the longest run of dense text.
_REGION_SHARE, _FAVOURED_SHARE = 2 / 3, 1 / 3
# Weight of text outside an untitled article, since such an article may be only a teaser.
_OUTSIDE_ARTICLE_WEIGHT = 0.25


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means threshold. The lower cluster includes an extra zero, so a page can be all content."""
    threshold, previous = values.mean() / 2, None
    while threshold != previous:
        dense = values >= threshold
        previous = threshold
        threshold = (
            values[dense].mean() + values[~dense].sum() / (1 + (~dense).sum())
        ) / 2
    return threshold


class _Page:
    """A parsed page's lines and elements, with properties inherited from ancestor elements."""

    def __init__(self, html: str):
        parser = LineParser()
        parser.feed(html)
        parser.close()
        self.lines = parser.lines
        self.elements = parser.elements
        self.n_lines = self._totals(Counter(line.element for line in self.lines))
        wrappers = (
            self._wrappers()
            if any(element.suspect for element in self.elements)
            else set()
        )
        self.article_of: dict[Element | None, Element | None] = {None: None}
        for element in self.elements:
            parent = element.parent or element
            element.furniture |= parent.furniture or (
                element.suspect and element not in wrappers
            )
            element.header |= parent.header
            if element.tag == "main" or element.article:
                element.header = False
            self.article_of[element] = self.article_of[element.parent] or (
                element if element.article else None
            )
        self.titles = self._totals(
            Counter(line.element for line in self.lines if self._is_title(line))
        )

    def _totals(self, counts: Counter[Element]) -> Counter[Element]:
        """Roll up each element's count into all of its ancestors, in place."""
        for element in reversed(self.elements[1:]):
            if element in counts:
                counts[element.parent] += counts[element]
        return counts

    def _chars(self, lines: Iterable[Line]) -> Counter[Element]:
        """Count the non-link characters per element in the given lines."""
        chars: Counter[Element] = Counter()
        for line in lines:
            chars[line.element] += len(line.text) - line.link_chars
        return chars

    def _wrappers(self) -> set[Element]:
        """Return elements containing `main`, all lines (if more than two), or a title and most of the page's text."""
        mains, titles = (
            self._totals(Counter(e for e in self.elements if e.tag == tag))
            for tag in ("main", "h1")
        )
        chars = self._totals(self._chars(self.lines))
        title_wrappers = {
            element
            for element in titles
            if 2 * chars[element] > chars[self.elements[0]]
        }
        page_wrappers = {
            element
            for element, count in self.n_lines.items()
            if count == len(self.lines) > 2
        }
        return {*mains, *title_wrappers, *page_wrappers}

    def _may_be_content(self, line: Line) -> bool:
        element = line.element
        if element.furniture or (
            2 * line.link_chars > len(line.text) and element.tag not in _PROSE_TAGS
        ):
            return False
        return not element.header or (
            element.tag in HEADING_TAGS and self.article_of[element] is not None
        )

    def _is_title(self, line: Line) -> bool:
        return line.element.tag == "h1" and self._may_be_content(line)

    def ratios(self) -> np.ndarray:
        """Return each line's ratio of non-link characters to tags."""
        eligible = np.array([self._may_be_content(line) for line in self.lines], bool)
        ratios = eligible * np.array(
            [(1 + len(line.text) - line.link_chars) / line.tags for line in self.lines]
        )
        articles = [
            self.article_of[line.element] if keep else None
            for line, keep in zip(self.lines, eligible)
        ]
        if any(articles):
            outside_weight = (
                0.0
                if any(self.titles[article] for article in articles)
                else _OUTSIDE_ARTICLE_WEIGHT
            )
            ratios *= [1.0 if article else outside_weight for article in articles]
        return ratios

    def _region(self, dense: np.ndarray) -> Element:
        """Find the content region by repeatedly descending into the first container with enough text.

        Each user comment has its own container, so a titled container is compared only with the longest one.
        """
        region = root = self.elements[0]
        container_of = {root: root}
        for element in self.elements[1:]:
            is_container = element.article or (
                element.tag in _CONTAINER_TAGS and self.n_lines[element] > 1
            )
            container_of[element] = (
                element if is_container else container_of[element.parent]
            )
        dense_chars, run_lengths = self._chars(compress(self.lines, dense)), Counter()
        for element, chars in dense_chars.items():
            run_lengths[container_of[element]] += chars
        dense_chars, longest_run = self._totals(dense_chars), max(run_lengths.values())
        body = (
            line
            for line in self.lines
            if line.element.tag not in HEADING_TAGS and self._may_be_content(line)
        )
        body_chars = self._totals(self._chars(body))

        def has_enough_text(element: Element) -> bool:
            if self.titles[element]:
                return body_chars[element] >= _FAVOURED_SHARE * longest_run
            is_favoured = not self.titles[root] and run_lengths[element] == longest_run
            return (
                dense_chars[element]
                >= (_FAVOURED_SHARE if is_favoured else _REGION_SHARE)
                * dense_chars[root]
            )

        subtree = {root}
        for element in self.elements:
            if element.parent in subtree:
                subtree.add(element)
                if container_of[element] is element and has_enough_text(element):
                    region, subtree = element, {element}
        return self.article_of[region] or region

    def content(self, dense: np.ndarray) -> list[str]:
        """Return the content region's lines, prepending the preceding title if the region has none.

        If the region is the whole page, sparse lines are kept only if they are prose or part of an article.
        """
        region = self._region(dense)
        subtree = {region}
        subtree.update(
            element for element in self.elements if element.parent in subtree
        )
        title, texts = [], []
        for line, is_dense in zip(self.lines, dense):
            if line.element in subtree:
                is_prose = (
                    line.element.tag in _PROSE_TAGS or self.article_of[line.element]
                )
                is_candidate = region.tag != "body" or is_dense or is_prose
                if is_candidate and self._may_be_content(line):
                    texts.append(line.text)
            elif not texts and not self.titles[region] and self._is_title(line):
                title = [line.text]
        return title + texts


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    page = _Page(html)
    ratios = page.ratios()
    if not ratios.any():
        return ""
    density = gaussian_smooth(ratios, sigma) * (ratios > 0)
    return "\n".join(page.content(density >= cluster_threshold(density)))


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a `text` column with the main content of `html`, one block per line in page order.

    `sigma` is the smoothing width, in lines. Character references are decoded and whitespace within a block
    is collapsed. Null, empty and boilerplate-only pages yield an empty string; malformed markup is parsed on
    a best-effort basis. Rows are independent, so ids are ignored and duplicate rows get the same result.
    """

    def extract(htmls: pa.Array) -> Columns:
        return [[extract_page_text(html, sigma) for html in htmls.to_pylist()]]

    return with_text_features(pages, sanitize_text("html"), "text string", extract)
