"""Parse an HTML page into blocks of visible text, each linked to its position in the element tree."""

from __future__ import annotations

import functools
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their HTML semantics.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp "
    "script small span strike strong style sub sup svg time tt u var wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle adv advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus feedback foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo rail reactions recommended related replies reply respond responses search "
    "share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar trending widget".split()
)
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"[^\W_]*\d[A-Za-z][^\W_]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``box`` is its nearest block-level ancestor or itself; ``parent`` excludes itself."""

    tag: str
    names: str = ""
    parent: Element | None = None
    box: Element | None = None
    is_invisible: bool = False
    is_link: bool = False
    is_inline_furniture: bool = False
    looks_like_furniture: bool = False
    looks_like_content: bool = False


@dataclass(slots=True)
class Block:
    """Text between block-level tags or line breaks, with the fractions inside links and inline boilerplate."""

    text: str
    box: Element
    link_share: float
    furniture_share: float


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements (parents first) and text blocks in document order. Tolerates malformed HTML."""
    parser = _PageParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.boxes, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        root.box = root.parent = root
        self.boxes, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._parts: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block_level = tag not in INLINE_TAGS
        if is_block_level:
            self.end_block()
            while tag not in VOID_TAGS and (open_tag := self._open[-1].box.tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_tag)
        if tag in VOID_TAGS:
            return

        enclosing = self._open[-1]
        attributes = dict(attrs)
        names = (
            " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
            )
            if attrs
            else ""
        )
        is_boilerplate, is_content = _classify_names(names)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element = Element(
            tag,
            names,
            parent=enclosing.box,
            box=enclosing.box,
            is_invisible=enclosing.is_invisible or is_hidden or tag in INVISIBLE_TAGS,
            is_link=enclosing.is_link or (tag == "a" and "href" in attributes),
            is_inline_furniture=not is_block_level
            and (is_boilerplate or enclosing.is_inline_furniture),
            looks_like_furniture=tag in BOILERPLATE_TAGS
            or (is_boilerplate and tag not in ("html", "body", "main")),
            looks_like_content=is_content or tag in ("article", "main"),
        )
        if is_block_level:
            element.box = element
            self.boxes.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close open elements up to ``tag``. A visible inline end tag never closes a block-level element."""
        if tag not in INLINE_TAGS:
            self.end_block()
        if not self._open_tags[tag]:
            return
        while (
            tag in INVISIBLE_TAGS
            or tag not in INLINE_TAGS
            or self._open[-1].tag in INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_invisible:
            self._parts.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._parts:
            return
        parts, self._parts = self._parts, []
        if text := " ".join("".join(data for data, _ in parts).split()):
            link_chars = sum(
                len(data.strip()) for data, element in parts if element.is_link
            )
            boilerplate_chars = sum(
                len(data.strip())
                for data, element in parts
                if element.is_inline_furniture
            )
            ratios = min(link_chars / len(text), 1), min(
                boilerplate_chars / len(text), 1
            )
            self.blocks.append(Block(text, parts[0][1].box, *ratios))


@functools.lru_cache(maxsize=4096)
def _classify_names(names: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_content)`` by keyword match, ignoring generated names such as ``x3ad9``."""
    tokens = {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_GENERATED_NAME_PATTERN.sub("", names))
    }
    return not tokens.isdisjoint(BOILERPLATE_KEYWORDS), not tokens.isdisjoint(
        CONTENT_KEYWORDS
    )
