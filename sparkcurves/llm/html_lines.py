"""Parse a web page into text lines, each with flags derived from its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple, Self

# Line flags, in order: outside the article according to the markup; prose inside an <article>;
# prose that continues from the previous line in the same container; a heading.
OUTSIDE = 1
DECLARED = 2
FOLLOWS_ON = 4
HEADING = 8

# Matches a comment, tag or declaration. An unclosed one extends to the end of the page, which
# keeps the search linear; the standard library's parser takes quadratic time on such pages.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Eight digits already exceed every code point, and Python refuses to parse thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their role in a page.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(f"(?i)</{tag}|\\Z") for tag in ("script", "style", "textarea")
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure header html main ol section "
    "summary table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"br", "hr"}
# Elements with an optional end tag, mapped to the sibling tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= {cell: {"td", "th", "tr"} for cell in ("td", "th")} | {
    "p": _BLOCK_TAGS - {"br"}
}
# Keywords in a class, id or role that identify adverts and other boilerplate.
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts promo sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "related replies share sidebar social sponsor subscribe widget".split()
)
# Keywords that only describe the layout or position of a boilerplate element.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box btn button buttons container content entry "
    "form icons inline inner item left link links list main page panel post posts right section "
    "signup site slot stories story text thread tools top unit wrap wrapper".split()
)
# Keywords that identify the article itself.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Class names that describe a page's state or topic, such as `has-sidebar` and `tag-social`.
_MODIFIER_NAME_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_CHAR_PATTERN = re.compile(r"\w")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_lines(html: str, use_markup: bool = True) -> tuple[list[str], bytes]:
    """Return the visible text of each block in document order, and one byte of flags per line.

    Character references are decoded, whitespace is collapsed, and ``<br>`` ends a line.
    If ``use_markup`` is false, no line is flagged as inside or outside the article.
    """
    parser = _LineParser(html, skips_adverts=use_markup)
    lines = parser.lines
    blocks = [line.block for line in parser.lines]
    locations = _places(parser.elements, lines) if use_markup else [0] * len(lines)
    continuations = map(_continues_prose, [parser.elements[0], *blocks], blocks)
    flags = bytes(
        location | FOLLOWS_ON * is_continuation | HEADING * (block.tag in _HEADING_TAGS)
        for location, is_continuation, block in zip(locations, continuations, blocks)
    )
    return [line.text for line in lines], flags


@dataclass(eq=False)
class _Element:
    """An HTML element, with its nearest enclosing block and outermost article and main elements."""

    tag: str
    parent: Self | None = None
    block: Self | None = None
    article: Self | None = None
    main: Self | None = None
    is_unseen: bool = False
    is_link: bool = False
    is_inline_advert: bool = False
    is_furniture: bool = False
    holds_headline: bool = False
    holds_article: bool = False
    text_length: int = 0


class _Line(NamedTuple):
    text: str
    block: _Element
    is_all_links: bool


class _LineParser:
    def __init__(self, html: str, skips_adverts: bool):
        self._skips_adverts = skips_adverts
        self._current = _Element("")
        self._current.block = self._current
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._has_link = self._has_plain_word = False
        self.elements = [self._current]
        self.lines: list[_Line] = []

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag:
                self._open(tag, markup["rest"])
        self._add_text(html[position:])
        self._end_line()

    def _end_line(self) -> None:
        if line := " ".join("".join(self._text).split()):
            block = self._current.block
            is_all_links = (
                self._has_link and not self._has_plain_word and block.tag != "h1"
            )
            self.lines.append(_Line(line, block, is_all_links))
        self._text.clear()
        self._has_link = self._has_plain_word = False

    def _add_text(self, raw_text: str) -> None:
        is_skipped = self._skips_adverts and self._current.is_inline_advert
        if not raw_text or self._current.is_unseen or is_skipped:
            return
        text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
        self._text.append(text)
        if self._current.is_link:
            self._has_link = True
        elif _WORD_CHAR_PATTERN.search(text):
            self._has_plain_word = True

    def _open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._current.is_unseen:
            self._end_line()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
            self._close(self._current.block.tag)
        if tag in _VOID_TAGS or tag in _HIDDEN_TAGS and raw_attributes.endswith("/"):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        self._current = _create_child(self._current, tag, attributes)
        self._open_tags[tag] += 1
        self.elements.append(self._current)

    def _close(self, tag: str) -> None:
        """Close the element and any unclosed descendants. Unmatched end tags are ignored."""
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            if self._current.tag in _BLOCK_TAGS and not self._current.is_unseen:
                self._end_line()
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent


def _create_child(parent: _Element, tag: str, attributes: dict[str, str]) -> _Element:
    element = _Element(tag, parent, parent.block, parent.article, parent.main)
    words = set()
    if attributes:
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_NAME_PATTERN.sub("", names)
            )
        }
    # An article's own header contains its headline, so it is not boilerplate.
    in_article = parent.article or parent.main or not words.isdisjoint(_ARTICLE_WORDS)
    is_page_header = "header" in words | {tag} and not in_article
    has_boilerplate_name = tag not in ("html", "body") and not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    if has_boilerplate_name and (parent.article or parent.main or tag in _HEADING_TAGS):
        has_boilerplate_name = _has_keyword_name(tag, attributes, _BOILERPLATE_WORDS)
    # Per the HTML standard, a nested article is a comment on the outer one.
    is_comment = tag == "article" and parent.article is not None
    element.is_furniture = (
        tag in _BOILERPLATE_TAGS or is_page_header or has_boilerplate_name or is_comment
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    element.is_unseen = parent.is_unseen or tag in _HIDDEN_TAGS or bool(is_hidden)
    element.is_link = parent.is_link or tag == "a" and "href" in attributes
    if tag in _BLOCK_TAGS:
        element.block = element
    elif parent.is_inline_advert or not words.isdisjoint(_ADVERT_WORDS):
        is_advert = parent.is_inline_advert or _has_keyword_name(
            tag, attributes, _ADVERT_WORDS
        )
        element.is_inline_advert = is_advert
    if tag == "article":
        element.article = parent.article or element
    if tag == "main" or attributes.get("role") == "main":
        element.main = parent.main or element
    return element


def _has_keyword_name(
    tag: str, attributes: dict[str, str], keywords: frozenset[str]
) -> bool:
    """Check whether a class, id or role has one of the ``keywords`` and no possible topic word.

    The id of a heading or paragraph is generated from its text, so it is ignored.
    """
    attr_names = ("class", "role") if tag in _PROSE_TAGS else ("class", "id", "role")
    for name in " ".join(
        attributes.get(attr_name, "") for attr_name in attr_names
    ).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if (
            not words.isdisjoint(keywords)
            and not words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
        ):
            return True
    return False


def _compute_text_lengths(elements: list[_Element], lines: list[_Line]) -> None:
    """Set each element's ``text_length``. Children must come after their parents in the list."""
    for element in elements:
        element.text_length = 0
    for line in lines:
        line.block.text_length += 0 if line.is_all_links else len(line.text)
    for element in reversed(elements[1:]):
        element.parent.text_length += element.text_length


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag from parents to their children.

    Regardless of its name, a wrapper is not boilerplate if it contains the main element, an
    article's headline, or any headline together with most of the page's text.
    """
    for element in reversed(elements[1:]):
        element.holds_headline |= element.tag == "h1"
        element.holds_article |= element is element.main
        if element.holds_headline:
            element.parent.holds_headline = True
            has_most_text = 2 * element.text_length > elements[0].text_length
            element.holds_article |= element.article is not None or has_most_text
        if element.holds_article:
            element.parent.holds_article = True
            element.is_furniture = element.tag in ("aside", "footer", "nav")
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture


def _infer_main_element(elements: list[_Element], content_lines: list[_Line]) -> None:
    """Mark the smallest element containing the last headline and most of the text as main."""
    _compute_text_lengths(elements, content_lines)
    main = next(
        (line.block for line in reversed(content_lines) if line.block.tag == "h1"),
        elements[0],
    )
    main = main.parent or main
    while 2 * main.text_length < elements[0].text_length:
        main = main.parent
    main.main = main
    for element in elements[1:]:
        element.main = element.main or element.parent.main


def _places(elements: list[_Element], lines: list[_Line]) -> list[int]:
    """Classify each line as ``OUTSIDE``, ``DECLARED``, or 0 if the markup is inconclusive."""
    _compute_text_lengths(elements, lines)
    _propagate_boilerplate(elements)
    content_lines = [line for line in lines if not line.block.is_furniture]
    if not any(line.block.article or line.block.main for line in content_lines):
        _infer_main_element(elements, content_lines)
    article_blocks = [line.block for line in content_lines if line.block.article]
    content_blocks = set(
        [block for block in article_blocks if block.article.holds_article]
        or article_blocks
        or [line.block for line in content_lines if line.block.main]
    )
    if not any(block.tag == "h1" for block in content_blocks):
        content_blocks.update(
            line.block for line in content_lines if line.block.tag == "h1"
        )

    def classify_line(line: _Line) -> int:
        if (
            line.block not in content_blocks
            or line.is_all_links
            and not line.block.article
        ):
            return OUTSIDE
        is_prose = line.block.tag in _PROSE_TAGS and not line.is_all_links
        return DECLARED if is_prose and line.block.article else 0

    return [classify_line(line) for line in lines]


def _continues_prose(previous: _Element, block: _Element) -> bool:
    both_prose = previous.tag in _PROSE_TAGS and block.tag in _PROSE_TAGS
    return both_prose and previous.parent.block is block.parent.block
