"""Split an HTML page into leaf text blocks, each with a fixed-size bitmask encoding its ancestor tags."""

import re
import zlib
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements, grouped by their role in text extraction.
TEXT_TAGS = "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th caption blockquote pre figure figcaption div".split()
CONTAINER_TAGS = frozenset(
    "html body main article section nav aside header footer form fieldset legend address details summary dialog menu "
    "center hgroup thead tbody tfoot".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXTLESS_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object select textarea".split()
)

# Tags and class, id or role keywords that indicate main content or boilerplate.
MAIN_TAGS = frozenset("main article".split())
MAIN_WORDS = frozenset("main article content post story entry".split())
BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu button".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert alert aside banner breadcrumb comment complementary consent contentinfo cookie copyright crumbs "
    "discussion foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share side sidebar signup social sponsor subscribe teaser toolbar "
    "topbar widget".split()
)

# Path bitmask layout: one bit per tag in TEXT_TAGS, then three semantic flags, then hashed name tokens.
TEXT_TAG_BITS = len(TEXT_TAGS)
PATH_BITS = 96
MAIN_FLAG = 1 << TEXT_TAG_BITS
BOILERPLATE_FLAG = 2 << TEXT_TAG_BITS
ARTICLE_FLAG = 4 << TEXT_TAG_BITS
FIRST_NAME_BIT = TEXT_TAG_BITS + 3

_TAG_BITS = {tag: 1 << index for index, tag in enumerate(TEXT_TAGS)}
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_CLOSED_BY |= {"tr": {"tr"}, "p": {*TEXT_TAGS, *CONTAINER_TAGS}}
# Classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
# Longer boilerplate keywords also match as substrings, as in "cookiebar", but not in "commentary".
_BOILERPLATE_STEM = re.compile(
    f"(?:{'|'.join(sorted(word for word in BOILERPLATE_WORDS if len(word) > 5))}|menu)(?!ary)"
)


class Block(NamedTuple):
    text: str
    path: int
    link_share: float


class _Element(NamedTuple):
    """An open element. ``block`` is the stack index of the innermost block element, which may be this one."""

    tag: str
    path: int
    block: int
    is_textless: bool


def split_blocks(html: str) -> list[Block]:
    """Split a page's text at block boundaries, decoding character references and normalising whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("&#xFFFD;", html))
    # If the page is truncated inside a tag or comment, don't flush the incomplete markup as text.
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return _narrow_to_article(parser.blocks)


def _narrow_to_article(blocks: list[Block]) -> list[Block]:
    """Clear ``MAIN_FLAG`` outside ``<article>`` elements if those elements contain most of the main content."""
    chars_by_flags = Counter()
    for block in blocks:
        chars_by_flags[
            block.path & (MAIN_FLAG | BOILERPLATE_FLAG | ARTICLE_FLAG)
        ] += len(block.text)
    if not 0 < chars_by_flags[MAIN_FLAG] < chars_by_flags[MAIN_FLAG | ARTICLE_FLAG]:
        return blocks
    return [
        (
            block
            if block.path & ARTICLE_FLAG
            else block._replace(path=block.path & ~MAIN_FLAG)
        )
        for block in blocks
    ]


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks, tolerating unclosed and unmatched tags as browsers do."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea")

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, 0, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        while tag in _CLOSED_BY.get(self._stack[self._stack[-1].block].tag, ()):
            self._close_from(self._stack[-1].block)

        parent = self._stack[-1]
        stack_index = len(self._stack)
        path = _extend_path(parent.path, tag, dict(attrs))
        is_textless = parent.is_textless or tag in TEXTLESS_TAGS
        if (
            tag in _TAG_BITS
            or tag in CONTAINER_TAGS
            or path & ~parent.path & BOILERPLATE_FLAG
        ):
            self.end_block()
            self._stack.append(_Element(tag, path, stack_index, is_textless))
        else:
            self._stack.append(_Element(tag, parent.path, parent.block, is_textless))
        self._places[tag].append(stack_index)

    def handle_endtag(self, tag: str) -> None:
        """Close the matching open element. Inline formatting tags such as ``</b>`` never end a block."""
        if self._places[tag]:
            stack_index = self._places[tag][-1]
            if (
                self._stack[stack_index].block in (stack_index, self._stack[-1].block)
                or tag in TEXTLESS_TAGS
            ):
                self._close_from(stack_index)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_textless:
            self._pieces.append(data)
            if self._places["a"]:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![`` sections as comments, as HTML specifies; the base class would raise on most of them."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._stack[-1].path, min(self._linked / len(text), 1.0))
            )
        self._pieces, self._linked = [], 0

    def _close_from(self, stack_index: int) -> None:
        if self._stack[-1].block >= stack_index:
            self.end_block()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()


def _extend_path(path: int, tag: str, attributes: dict[str, str | None]) -> int:
    if tag in ("html", "body"):
        return path
    path |= _TAG_BITS.get("div" if tag in CONTAINER_TAGS else tag, 0)
    if not attributes and tag in _TAG_BITS:
        return path

    attr_tokens = _tokenize_names(
        " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    )
    name_tokens = attr_tokens if tag in _TAG_BITS else attr_tokens | {tag}
    if tag == "main" or attributes.get("role") == "main":
        path &= MAIN_FLAG - 1
    # A header inside the main content holds the headline, so it is not boilerplate.
    boilerplate_tokens = (
        attr_tokens & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
    ) - ({"header"} if path & MAIN_FLAG else set())
    if (
        boilerplate_tokens
        or "hidden" in attributes
        or re.search(r"display:\s*none", attributes.get("style") or "")
    ):
        path |= BOILERPLATE_FLAG
    elif tag in MAIN_TAGS or attr_tokens & MAIN_WORDS:
        path |= MAIN_FLAG | ARTICLE_FLAG if tag == "article" else MAIN_FLAG
    for token in name_tokens:
        path |= 1 << FIRST_NAME_BIT + zlib.crc32(token.encode()) % (
            PATH_BITS - FIRST_NAME_BIT
        )
    return path


def _tokenize_names(names: str) -> set[str]:
    if not names:
        return set()
    names = _DESCRIPTIVE_CLASS.sub("", names)
    return {
        *map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", names)),
        *_BOILERPLATE_STEM.findall(names.lower()),
    }
