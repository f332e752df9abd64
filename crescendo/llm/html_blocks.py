"""Parse HTML into leaf blocks: the text between block-level tags, each with its position in the DOM tree."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Inline elements, void elements (no content), and elements whose content is not part of the page text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(frozen=True)
class Element:
    """A block-level element. ``parent`` is its parent's index, which is lower than its own; the root is at 0."""

    tag: str
    attributes: dict[str, str | None]
    parent: int


@dataclass(frozen=True)
class Block:
    """Decoded, whitespace-normalized text with the index of its enclosing element and its link density."""

    text: str
    element: int
    link_share: float


@dataclass(frozen=True)
class Page:
    """The elements and blocks of a page in document order, and its title."""

    elements: list[Element]
    blocks: list[Block]
    title: str


def parse_page(html: str | None) -> Page:
    """Parse HTML, tolerating malformed markup. A single ``<br>`` becomes a space; two in a row end the block."""
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    return Page(parser.elements, parser.blocks, " ".join("".join(parser.title).split()))


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", {}, 0)]
        self.blocks = []
        self.title = []
        self._open, self._open_tags = [0], Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._skipping, self._skipped_tags = "", Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipping:
            self._skipped_tags[tag] += 1
        elif tag in UNRENDERED_TAGS:
            self._skipping, self._skipped_tags = tag, Counter([tag])
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in INLINE_TAGS and tag not in VOID_TAGS:
            self._end_block()
            for closed_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.elements[self._open[-1]].tag == closed_tag:
                    self._pop()
            self.elements.append(Element(tag, dict(attrs), self._open[-1]))
            self._open.append(len(self.elements) - 1)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._skipping and self._skipped_tags[tag]:
            self._skipped_tags[tag] -= 1
            self._skipping = (
                self._skipping if self._skipped_tags[self._skipping] else ""
            )
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._skipping = ""
            self._end_block()
            while self._pop() != tag:
                pass
            self._in_link = self._in_link and tag not in ("li", "nav", "td")
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._skipping == "title":
            self.title.append(data)
        elif not self._skipping:
            self._parts.append(data)
            self._linked += len(data.strip()) * self._in_link
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Flush the last block, discarding any truncated tag or comment at the end of the input."""
        if self.rawdata.startswith("<") and len(self.rawdata) > 1:
            self.rawdata = ""
        super().close()
        self._end_block()

    def _pop(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, self._open[-1], min(self._linked / len(text), 1))
            )
        self._parts, self._linked, self._after_break = [], 0, False
