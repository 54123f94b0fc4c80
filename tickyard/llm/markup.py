"""Split an HTML page into blocks of visible text and classify each by its surrounding markup."""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Zones inferred from the markup, from least likely (boilerplate) to most likely to be main content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML elements grouped by role.
_INVISIBLE_ELEMENTS = "script style title textarea noscript template iframe svg".split()
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_ELEMENTS = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark q s samp select "
    "small span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_ELEMENTS = set("dd dt li option td th tr".split())
_BOILERPLATE_ELEMENTS = set("aside button dialog footer form menu nav select".split())
# Keywords in a class, id or role that indicate user comments, related content and other boilerplate.
_SIDE_CONTENT_KEYWORDS = set(
    "comment comments disqus recommended related replies reply".split()
)
_BOILERPLATE_WORDS = _SIDE_CONTENT_KEYWORDS | set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<({'|'.join(_INVISIBLE_ELEMENTS)})(?![^\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as "has-sidebar" or "tag-social" describe a wrapper or a topic, not the element's role.
_ROLE_WORD_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|([a-z]+)")


class Block(NamedTuple):
    """A paragraph, heading, cell or line. ``slot`` is a hash of the tags and classes in its DOM path."""

    text: str
    slot: int
    zone: int


class _Element(NamedTuple):
    name: str
    slot: int
    zone: int
    # Whether nested articles also count as boilerplate. False for wrappers that only have a boilerplate-like name.
    sealed: bool


def extract_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed. Tags may be unclosed."""
    parser, position = _PageParser(), 0
    for tag in _MARKUP_PATTERN.finditer(html):
        if tag.start() > position:
            parser.add_text(html[position : tag.start()])
        position = tag.end()
        if tag[2]:
            parser.close(tag[3].lower())
        elif tag[3]:
            parser.open(tag[3].lower(), tag[4])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._path = [_Element("", 0, UNMARKED, False)]
        self._depths = Counter()
        self._parts: list[tuple[str, _Element, bool]] = []

    def add_text(self, text: str) -> None:
        self._parts.append((unescape(text), self._path[-1], self._depths["a"] > 0))

    def open(self, name: str, attributes: str) -> None:
        if name not in _INLINE_ELEMENTS:
            self.end_block()
            if name != "br" and self._depths["p"]:
                self.close("p")
        if (
            name in _IMPLICITLY_CLOSED_ELEMENTS
            and self._path[-1].name == name
            or name == "a"
        ):
            self.close(name)
        if name not in _VOID_ELEMENTS:
            self._path.append(_child(self._path[-1], name, attributes))
            self._depths[name] += 1

    def close(self, name: str) -> None:
        if name not in _INLINE_ELEMENTS:
            self.end_block()
        closed_tag = None
        while closed_tag != name and self._depths[name]:
            closed_tag = self._path.pop().name
            self._depths[closed_tag] -= 1

    def end_block(self) -> None:
        """Flush buffered text as a block, dropping inline boilerplate such as buttons.

        Outside an article, a link-only block is classified as a menu.
        """
        parts, self._parts = self._parts, []
        non_blank_parts = [
            (element, is_link) for text, element, is_link in parts if text.strip()
        ]
        if non_blank_parts:
            best_element = max(
                (element for element, _ in non_blank_parts),
                key=lambda element: element.zone,
            )
            text = "".join(
                text for text, element, _ in parts if element.zone == best_element.zone
            )
            is_menu = (
                best_element.zone != ARTICLE
                and any(is_link for _, is_link in non_blank_parts)
                and not any(
                    any(map(str.isalnum, text))
                    for text, _, is_link in parts
                    if not is_link
                )
            )
            self.blocks.append(
                Block(
                    " ".join(text.split()),
                    best_element.slot,
                    FURNITURE if is_menu else best_element.zone,
                )
            )


def _child(parent: _Element, name: str, attributes: str) -> _Element:
    attrs = (
        dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
        if attributes and not parent.sealed
        else {}
    )
    role_text = (
        " ".join(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
        if attrs
        else ""
    )
    keywords = (
        set()
        if name in ("html", "body")
        else set(_ROLE_WORD_PATTERN.findall(role_text))
    )
    path_segment = " ".join([name, *_ROLE_WORD_PATTERN.findall(attrs.get("class", ""))])
    path_hash = (
        parent.slot
        if name in _INLINE_ELEMENTS or name in ("html", "body")
        else zlib.crc32(path_segment.encode(), parent.slot)
    )
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if (
        parent.sealed
        or is_hidden
        or keywords & _SIDE_CONTENT_KEYWORDS
        or name in _BOILERPLATE_ELEMENTS
        and name != "form"
    ):
        return _Element(name, path_hash, FURNITURE, True)
    if name == "article" or "articlebody" in keywords:
        return _Element(name, path_hash, ARTICLE, False)
    if name == "main" or "main" in attrs.get("role", ""):
        return _Element(name, path_hash, max(parent.zone, MAIN), False)
    is_site_header = (
        name == "header" or "header" in keywords
    ) and parent.zone == UNMARKED
    is_boilerplate = is_site_header or name == "form" or keywords & _BOILERPLATE_WORDS
    return _Element(
        name, path_hash, FURNITURE if is_boilerplate else parent.zone, False
    )
