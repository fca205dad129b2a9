"""Fault-tolerant HTML parsing into a tree of block-level elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import xxhash

PAGE_TOKEN = 0

# Raw text elements, whose content is neither parsed as markup nor treated as visible text.
_RAW_TEXT = "script|style|title|textarea|noscript|iframe"
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>{_RAW_TEXT})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and valid code points need at most seven.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")

# HTML tags grouped by layout behavior.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords after these qualifiers are ignored: "has-comments" or "tag-social" describes a property, not a role.
_QUALIFIERS = frozenset("category has no tag with without".split())


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``token`` hashes the tag and class, id and role names of it and its ancestors.

    ``start`` and ``end`` give the index range of the text blocks it contains.
    """

    token: int
    parent: "Element | None"
    tag: str
    says_chrome: bool
    start: int
    end: int = 0

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.end <= self.end


class Block(NamedTuple):
    """A run of text between block boundaries. ``token`` hashes the text together with its element's token."""

    token: int
    element: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page's elements and text blocks, in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def read_page(html: str) -> Page:
    """Parse a page in a single pass, inferring missing end tags and ignoring unmatched ones."""
    parser = _PageParser()
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        if tag := match["tag"]:
            if match["closing"]:
                parser.close(tag.lower())
            else:
                parser.open(tag.lower(), match["attributes"])
    parser.add_text(html[position:])
    return parser.finish()


class _Inline(NamedTuple):
    tag: str
    linked: bool
    hidden: bool


class _PageParser:
    def __init__(self) -> None:
        self._page = Page([Element(PAGE_TOKEN, None, "body", False, 0)], [])
        # Stack of open block elements, each paired with the inline stack depth when it was opened.
        self._blocks = [(self._page.elements[0], 1)]
        self._inlines = [_Inline("", False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        inline = self._inlines[-1]
        if not inline.hidden:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if inline.linked else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_text()
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, *_parse_attributes(attributes))
        elif tag not in _NO_CONTENT_TAGS and (
            tag == "a" or not attributes.endswith("/")
        ):
            _, is_boilerplate, hidden = _parse_attributes(attributes)
            self._open_inline(tag, hidden or is_boilerplate or tag in _NON_PROSE_TAGS)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            while self._open_tags[tag] and self._close_block() != tag:
                pass
        else:
            while self._open_tags[tag] and self._close_inline() != tag:
                pass

    def finish(self) -> Page:
        self._end_text()
        while self._blocks:
            self._close_block()
        return self._page

    def _open_block(
        self, tag: str, names: str, is_boilerplate: bool, hidden: bool
    ) -> None:
        self._end_text()
        while (
            (current_tag := self._blocks[-1][0].tag) == "p"
            or current_tag in HEADING_TAGS
            or current_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_block()
        parent = self._blocks[-1][0]
        # Hash <article> by tag alone: it is specific enough, and its class and id often vary by topic.
        token = _hash_token(
            f"<{tag}>" if tag == "article" else f"<{tag} {names}>", parent.token
        )
        element = Element(
            token,
            parent,
            tag,
            is_boilerplate or tag in _BOILERPLATE_TAGS,
            len(self._page.blocks),
        )
        self._page.elements.append(element)
        self._blocks.append((element, len(self._inlines)))
        self._open_tags[tag] += 1
        if hidden:
            self._open_inline("", hidden)

    def _close_block(self) -> str:
        element, inline_depth = self._blocks.pop()
        while len(self._inlines) > inline_depth:
            self._close_inline()
        element.end = len(self._page.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _open_inline(self, tag: str, hidden: bool) -> None:
        parent = self._inlines[-1]
        self._inlines.append(
            _Inline(tag, parent.linked or tag == "a", parent.hidden or hidden)
        )
        self._open_tags[tag] += 1

    def _close_inline(self) -> str:
        tag = self._inlines.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._blocks[-1][0]
            token = _hash_token(f" {text}", element.token)
            self._page.blocks.append(
                Block(token, element, text, min(self._link_chars, len(text)))
            )
        self._pieces.clear()
        self._link_chars = 0


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's class, id and role names without digits, plus its boilerplate and hidden flags."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = [word.lower() for word in _NAME_PART.findall(raw_names)]
    hidden = (
        "hidden" in values or _HIDING_STYLE.search(values.get("style", "")) is not None
    )
    unqualified_words = (
        word for previous, word in pairwise(["", *words]) if previous not in _QUALIFIERS
    )
    return " ".join(words), not _BOILERPLATE_WORDS.isdisjoint(unqualified_words), hidden


def _hash_token(text: str, parent_token: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), parent_token) >> 1
