"""Parse HTML, including malformed markup, into a sequence of visible text blocks."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, void elements, and elements that are not rendered as text.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
}
_TAGS_ALLOWED_IN_PARAGRAPH = _IGNORED_TAGS | {"button", "label", "picture", "select"}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_PREFIXES = ("has-", "is-", "no-", "with-", "category-", "tag-")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_PATH_TOKENS = 64


class Element:
    """A block-level element. `path` holds the tags and `.name` tokens of it and its ancestors."""

    __slots__ = ("depth", "is_hidden", "parent", "path", "tag")

    def __init__(
        self,
        tag: str,
        parent: "Element | None" = None,
        names: Iterable[str] = (),
        is_hidden: bool = False,
    ) -> None:
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.is_hidden = is_hidden or bool(parent and parent.is_hidden)
        # Reset the path at <main>, since its ancestors carry no signal about its content.
        parent_path = parent.path if parent and tag != "main" else ()
        new_tokens = [
            token
            for token in (tag, *(f".{name}" for name in names))
            if token not in parent_path
        ]
        self.path = (*parent_path, *new_tokens)[-_MAX_PATH_TOKENS:]


class Block(NamedTuple):
    """A leaf block: the text between two block-level tags, with `linked` characters of link text."""

    text: str
    element: Element
    linked: int = 0


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed.

    Comments, scripts, styles and hidden elements are skipped. Line breaks count as whitespace.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("body")
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link, self._linked = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = True
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _INLINE_TAGS:
            if self._open[tag] or (attrs and _is_hidden(dict(attrs))):
                self._enter(tag, is_hidden=True)
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            tags_to_close = (
                ()
                if tag in _TAGS_ALLOWED_IN_PARAGRAPH
                else _IMPLIED_END_TAGS.get(tag, {"p"})
            )
            while self._element.tag in tags_to_close:
                self._leave()
            attributes = dict(attrs)
            self._enter(
                tag,
                _extract_attribute_tokens(attributes),
                tag in _IGNORED_TAGS or _is_hidden(attributes),
            )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._element.tag != tag:
                self._leave()
            self._leave()
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._element.is_hidden:
            self._parts.append(data)
            self._linked += len(data) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...]>` sections as browsers do; older Python versions raise on some of them."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _enter(
        self, tag: str, names: Iterable[str] = (), is_hidden: bool = False
    ) -> None:
        if not (is_hidden or self._element.is_hidden):
            self._end_block()
        self._element = Element(tag, self._element, names, is_hidden)
        self._open[tag] += 1

    def _leave(self) -> None:
        if not self._element.is_hidden:
            self._end_block()
            self._in_link = False
        self._open[self._element.tag] -= 1
        self._element = self._element.parent

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(text, self._element, min(self._linked, len(text))))
        self._parts, self._linked = [], 0


def _extract_attribute_tokens(attributes: dict[str, str | None]) -> list[str]:
    """Tokenize an element's class, id and role, skipping names that describe a state."""
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role")))).split()
    semantic_names = (name for name in names if not name.startswith(_STATE_PREFIXES))
    return [
        token.lower()
        for name in semantic_names
        for token in _NAME_TOKEN_PATTERN.findall(name)
    ]


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
