"""Split a web page into lines of text using the standard library's streaming HTML parser.

A line is the text between two block boundaries. Each line records its tag count, its link text length
and its containing element.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a line.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr li main menu nav ol p pre section summary table td th tr ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes; any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, ARIA roles, and class or id keywords that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as has-comments describe layout state, not the element's purpose.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
# Python's int() rejects strings with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element with flags derived from its markup. A `suspect` one is boilerplate unless it wraps the article."""

    tag: str
    parent: Element | None
    unseen: bool = False
    furniture: bool = False
    suspect: bool = False
    header: bool = False
    article: bool = False


@dataclass(frozen=True)
class Line:
    text: str
    tags: int
    link_chars: int
    element: Element


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(
        tag,
        parent,
        unseen=parent.unseen or tag in _IGNORED_TAGS,
        furniture=tag in _BOILERPLATE_TAGS,
        suspect=tag == "form",
        header=tag == "header",
        article=tag == "article",
    )
    if attributes and tag not in ("html", "body", "main"):
        class_and_id = _STATE_CLASS_PATTERN.sub(
            "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        )
        keywords = {word.lower() for word in _NAME_WORD_PATTERN.findall(class_and_id)}
        element.unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element.furniture |= attributes.get("role") in _BOILERPLATE_ROLES
        element.suspect |= not keywords.isdisjoint(_BOILERPLATE_WORDS)
        element.header |= "header" in keywords and tag not in HEADING_TAGS
        element.article |= (
            attributes.get("role") == "article"
            or attributes.get("itemprop") == "articleBody"
        )
    # Inline boilerplate cannot be separated from the rest of its line later, so drop its text now.
    element.unseen |= tag not in _BLOCK_TAGS and (element.furniture or element.suspect)
    return element


class LineParser(HTMLParser):
    """Collects the `lines` and `elements` of a page in document order. Tags need not be balanced."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("body", None)]
        self._open = self.elements.copy()
        self._open_blocks = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def feed(self, data: str) -> None:
        super().feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", data))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag != "br" and (innermost := self._open_blocks[-1].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(innermost)
        self._tags += 1
        if tag not in _VOID_TAGS:
            element = _build_element(tag, dict(attrs), self._open[-1])
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._open_blocks.pop()

    def _end_line(self) -> None:
        """Flush buffered text as a line. Tags that enclose no text count towards the next non-empty line."""
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    max(self._tags, 1),
                    min(self._link_chars, len(text)),
                    self._open_blocks[-1],
                )
            )
            self._tags = 0
        self._pieces.clear()
        self._link_chars = 0
