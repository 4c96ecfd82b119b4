"""Parse a web page into leaf blocks: the runs of text between block tags and line breaks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# Inline elements, which do not end a text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
    "meter nobr output picture progress q rp rt ruby s samp small source span strike strong sub "
    "sup time tt u var wbr".split()
)
# Elements that always end a text block. Unlisted tags, such as custom ones, are inline mid-sentence.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_SENTENCE_CONTAINER_TAGS = frozenset("h1 h2 h3 h4 h5 h6 li p".split())
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not rendered as prose.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier and taxonomy classes, which describe an element's features or category, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![A-Za-z])(?:has|no|with|without|category|tag)[-_]\S*"
)
# Python rejects integer strings with thousands of digits; these are not valid code points anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. `prose` is the number of non-link characters it contains."""

    tag: str
    names: tuple[str, ...] = ()
    parent: Element | None = None
    unseen: bool = False
    is_inline: bool = False
    prose: int = 0
    n_blocks: int = 0

    def lineage(self) -> Iterator[Element]:
        """Yield this element and then its ancestors, up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(frozen=True)
class Block:
    text: str
    element: Element
    link_share: float


@dataclass(frozen=True)
class Page:
    """Elements and blocks in document order, so an element always comes after its parent."""

    elements: list[Element]
    blocks: list[Block]

    def inside(self, containers: set[Element]) -> set[Element]:
        """Return the containers and all of their descendants."""
        subtree_elements = set(containers)
        for element in self.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements


def parse_page(html: str) -> Page:
    """Parse any string into blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    # Skip close() if the page is truncated inside a tag or comment; it would emit the rest as text.
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    for element in reversed(parser.page.elements[1:]):
        element.parent.prose += element.prose
        element.parent.n_blocks += element.n_blocks
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.current = Element("root")
        self.page = Page([self.current], [])
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.end_block()
            return
        attributes = dict(attrs)
        is_hidden = tag in _NON_CONTENT_TAGS or bool(
            attributes and _is_hidden(attributes)
        )
        is_inline = (
            tag in _INLINE_TAGS
            or tag in _NON_CONTENT_TAGS
            or tag not in _BLOCK_TAGS
            and self._in_sentence()
        )
        # Track an inline tag nested in a hidden element with the same tag, or its end tag would close that element.
        if is_inline and (
            tag in _VOID_TAGS
            or not (is_hidden or self.current.unseen and self._open[tag])
        ):
            self._in_link |= tag == "a" and "href" in attributes
            return
        if not is_inline:
            self.end_block()
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_current()
        if tag not in _VOID_TAGS and tag != "head":
            raw_names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
            names = tuple(
                part.lower()
                for part in _NAME_PART_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", raw_names)
                )
            )
            parent = self.current
            self.current = Element(
                tag, names, parent, is_hidden or parent.unseen, is_inline
            )
            self.page.elements.append(self.current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            if not next(
                element for element in self.current.lineage() if element.tag == tag
            ).is_inline:
                self.end_block()
                self._in_link = False
            while self._close_current() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self._parts.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(Block(text, self.current, link_chars / len(text)))
            self.current.prose += len(text) - link_chars
            self.current.n_blocks += 1
        self._parts, self._link_chars = [], 0

    def _in_sentence(self) -> bool:
        return self.current.tag in _SENTENCE_CONTAINER_TAGS or any(
            map(str.strip, self._parts)
        )

    def _close_current(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self._open[tag] -= 1
        return tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
