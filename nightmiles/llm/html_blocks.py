"""Parse a web page into a flat list of text blocks with features derived from the markup."""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

from nightmiles.llm.page_layout import Element, Layout, extract_attribute_words

BLOCK_SCHEMA = (
    "STRUCT<text: STRING, words: BIGINT, link_density: DOUBLE, is_boxed: BOOLEAN, "
    "in_furniture: BOOLEAN, in_main: BOOLEAN>"
)

# Element categories, based on the HTML standard.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "tr"},
}
# Tags that carry no semantic information about their text.
_GENERIC_CONTAINER_TAGS = {"body", "center", "div", "section"}


def extract_text_blocks(html: str) -> list[dict]:
    """Extract visible text between block-level tags, decoding entities and collapsing whitespace.

    ``link_density`` is the fraction of a block's characters inside links. ``in_furniture`` flags
    blocks in boilerplate elements such as menus and ads, and ``in_main`` flags blocks in the
    element most likely to be the article. ``is_boxed`` flags blocks directly inside a generic
    container tag, unless the article uses that tag for its own paragraphs.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    word_counts: Counter[Element] = Counter()
    for block, element in parser.blocks:
        word_counts[element] += round(block["words"] * (1 - block["link_density"]))
    layout = Layout(parser.elements, word_counts)
    container_tags = _GENERIC_CONTAINER_TAGS - {layout.prose_tag}
    return [
        {
            **block,
            "in_furniture": element in layout.furniture,
            "in_main": element in layout.main,
            "is_boxed": element.block.tag in container_tags,
        }
        for block, element in parser.blocks
    ]


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements and implicitly closes those with optional end tags."""

    def __init__(self) -> None:
        super().__init__()
        self._current = Element("body")
        self._current.block = self._current
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._owner: Element | None = None
        self.elements = [self._current]
        self.blocks: list[tuple[dict, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _SKIPPED_TAGS
            and not self._current.is_unseen
        ):
            self.end_block()
        if tag in _VOID_TAGS:
            return
        enclosing_tag = self._current.block.tag
        if tag == "a":
            self.handle_endtag("a")
        elif tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS:
            if enclosing_tag == "p" or tag in _CLOSED_BY_SIBLING.get(enclosing_tag, ()):
                self.handle_endtag(enclosing_tag)
        self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        if tag not in _INLINE_TAGS and not self._current.is_unseen:
            self.end_block()
        closed_tag = None
        while closed_tag != tag:
            if tag in _INLINE_TAGS and self._current.tag not in _INLINE_TAGS:
                return
            closed_tag, self._current = self._current.tag, self._current.parent
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.is_unseen:
            return
        self._parts.append(data)
        if data and not data.isspace():
            self._after_break = False
            self._owner = element if self._owner in (None, element) else element.block
            self._link_chars += len(" ".join(data.split())) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            block = dict(
                text=text, words=len(words), link_density=self._link_chars / len(text)
            )
            self.blocks.append((block, self._owner))
        self._parts, self._link_chars, self._owner = [], 0, None

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        element = Element(tag, parent)
        element.is_unseen = parent.is_unseen or tag in _SKIPPED_TAGS
        element.in_link = parent.in_link or tag == "a" and "href" in attributes
        element.block = parent.block if tag in _INLINE_TAGS else element
        if attributes.keys() - {"href"} and tag not in ("html", "body"):
            element.names = extract_attribute_words(attributes)
            style = (attributes.get("style") or "").replace(" ", "")
            element.is_unseen |= "hidden" in attributes or "display:none" in style
        self._current = element
        self._n_open[tag] += 1
        self.elements.append(element)
