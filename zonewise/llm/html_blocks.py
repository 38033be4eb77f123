"""Split an HTML page into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that begin and end a block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not part of the page's body text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object option script select style svg template textarea title "
    "video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_AUTO_CLOSING_TAGS = frozenset("dd dt li td th tr".split())
# Elements, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comment comments contentinfo footer masthead nav navbar pagination popup replies reply "
    "sidebar widget".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "alert banner complementary consent cookie cookies menu modal navigation newsletter notice related share social "
    "subscribe".split()
)
# Words that only describe position or presentation, so they are no evidence that a class or id names a topic.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content form icons inner item items "
    "left links list main page panel post posts reader right section signup site slot stories text thread tools top "
    "user wrap wrapper".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_PART_TAGS = frozenset("caption td th tr".split())
# Inline elements that can contain an advert in the middle of a block.
_INLINE_ADVERT_TAGS = frozenset("a ins small span".split())
# Class names that describe a layout or a topic, such as "has-sidebar", rather than the element.
_DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|no|(?:\S+-)?(?:has|with))-\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Block:
    """Text between two block boundaries.

    ``depth`` is the number of enclosing block elements, including its own, and ``shared_depth`` is how many of
    those also enclose the previous block. ``story`` identifies the outermost enclosing article element, and
    ``furniture`` the innermost boilerplate element. ``suspect`` identifies the innermost element whose name could
    indicate either boilerplate or a topic, like "social-impact". Each is zero if there is no such element.
    """

    text: str
    link_density: float
    tag: str
    depth: int
    shared_depth: int
    in_article: bool
    in_header: bool
    story: int
    furniture: int
    suspect: int


class _Element(NamedTuple):
    """An open element and the state that its descendants inherit."""

    tag: str = ""
    block: str = ""
    depth: int = 0
    unseen: bool = False
    link: bool = False
    article: bool = False
    header: bool = False
    story: int = 0
    furniture: int = 0
    suspect: int = 0


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible, non-blank blocks in document order. Unclosed and unmatched tags are tolerated."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._elements = 0
        self._parts: list[str] = []
        self._linked = 0
        self._shared_depth = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
            if self._open[-1].block == "p":
                self.handle_endtag("p")
            if self._open[-1].block == tag and tag in _AUTO_CLOSING_TAGS:
                self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._elements += 1
            self._open.append(_opened(self._open[-1], tag, dict(attrs), self._elements))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        if not open_count and tag in _BLOCK_TAGS:
            self._end_block()
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open[-1].link else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        text = b" ".join("".join(self._parts).encode().split()).decode()
        if text.strip():
            element = self._open[-1]
            link_density = self._linked / len(text)
            context = (
                element.article,
                element.header,
                element.story,
                element.furniture,
                element.suspect,
            )
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    element.block,
                    element.depth,
                    self._shared_depth,
                    *context,
                )
            )
            self._shared_depth = element.depth
        self._parts, self._linked, self._after_break = [], 0, False


def _opened(
    parent: _Element, tag: str, attributes: dict[str, str | None], element_id: int
) -> _Element:
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    is_invisible = parent.unseen or is_hidden or tag in _INVISIBLE_TAGS
    in_link = parent.link or (tag == "a" and "href" in attributes)
    if tag not in _BLOCK_TAGS:
        is_advert = tag in _INLINE_ADVERT_TAGS and not _extract_attribute_words(
            attributes, parent.block
        )[1].isdisjoint(_ADVERT_WORDS)
        return parent._replace(tag=tag, unseen=is_invisible or is_advert, link=in_link)
    words, unambiguous_words = _extract_attribute_words(attributes, tag)
    is_main = tag == "main" or attributes.get("role") == "main"
    is_boilerplate = tag in _BOILERPLATE_TAGS or not unambiguous_words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    boilerplate_id = (
        0 if is_main else element_id if is_boilerplate else parent.furniture
    )
    suspect_id = (
        0
        if is_main
        else parent.suspect if words.isdisjoint(_BOILERPLATE_WORDS) else element_id
    )
    in_header = not is_main and (
        parent.header
        or tag == "header"
        or ("header" in words and tag not in _TABLE_PART_TAGS)
    )
    in_article = parent.article or is_main or tag == "article"
    article_id = parent.story or (element_id if tag == "article" else 0)
    return _Element(
        tag,
        tag,
        parent.depth + 1,
        is_invisible,
        in_link,
        in_article,
        in_header,
        article_id,
        boilerplate_id,
        suspect_id,
    )


def _extract_attribute_words(
    attributes: dict[str, str | None], block_tag: str
) -> tuple[set[str], set[str]]:
    """Return the lowercase words in an element's class, role and id, and the subset that cannot refer to a topic.

    The id of a heading or section is usually its title, so heading ids are ignored.
    """
    words, unambiguous_words = set(), set()
    if classes := " ".join(filter(None, map(attributes.get, ("class", "role")))):
        for tokens in map(_words, _DESCRIPTIVE_NAME_PATTERN.sub("", classes).split()):
            words |= tokens
            if (
                tokens & _STRONG_BOILERPLATE_WORDS
                or tokens - _LAYOUT_WORDS <= _BOILERPLATE_WORDS
            ):
                unambiguous_words |= tokens
    if attributes.get("id") and block_tag not in HEADING_TAGS:
        tokens = _words(_DESCRIPTIVE_NAME_PATTERN.sub("", attributes["id"]))
        words |= tokens
        if tokens - _LAYOUT_WORDS <= (
            _STRONG_BOILERPLATE_WORDS
            if block_tag == "section" and len(tokens) == 1
            else _BOILERPLATE_WORDS
        ):
            unambiguous_words |= tokens
    return words, unambiguous_words


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
