"""Parse HTML into a flat list of text blocks with shallow features (Kohlschütter et al. 2010)."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

import numpy as np

# Classifier features for each block. ``section_level`` is the level of the last heading at or
# before the block, 0 if there is none, and -1 before the page's headline.
FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_level",
    "region",
    "section_level",
)


class Region(IntEnum):
    """A block's page region, inferred from markup and ordered from least to most article-like.

    ``FURNITURE`` is boilerplate. ``CORE`` is the main content: the element with the most non-link
    text, or the headline before it. The article boundary comes from explicit markup, or from main
    content that includes the headline.
    """

    FURNITURE = 0
    OUTSIDE_ARTICLE = 1
    OUTSIDE_CORE = 2
    UNSTRUCTURED = 3
    CORE = 4


# HTML tags grouped by their role in a page.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_PARAGRAPH_TAGS = frozenset(
    [*_HEADING_LEVELS, *"blockquote dd dl dt li ol p pre ul".split()]
)
_PAGE_LEVEL_TAGS = frozenset(["", "html", "body", "main"])
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = (
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo promotion related replies reply share side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget"
).split()
_BOILERPLATE_PATTERN = re.compile(
    f"(?<![a-z])(?:{'|'.join(_BOILERPLATE_KEYWORDS)})(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
# These are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class _Element:
    """An HTML element that spans the text blocks in ``[first, end)``."""

    tag: str
    first: int
    holder: "_Element | None" = None
    end: int = 0
    unseen: bool = False
    furniture: bool = False
    heading_level: int = 0


class _BlockParser(HTMLParser):
    """Splits visible text into blocks at non-inline tags. Tolerates unclosed elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.measures: list[tuple[int, int, int]] = []
        self.holders: list[_Element] = []
        self.marked: list[_Element] = []
        self._open = [_Element("", 0)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_words = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            if self._open[-1].tag not in _IGNORED_TAGS:
                self.handle_endtag("p")
            if not self._open[-1].unseen:
                self._end_block()
        if tag == "a":
            self.handle_endtag(tag)
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        parent = self._open[-1]
        element = _Element(tag, len(self.texts))
        if tag in _INLINE_TAGS or tag in _PARAGRAPH_TAGS:
            element.holder = parent.holder or parent
        element.heading_level = _HEADING_LEVELS.get(
            tag, parent.heading_level * (tag in _INLINE_TAGS)
        )
        element.unseen = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attrs)
        element.furniture = tag in _BOILERPLATE_TAGS or (
            tag not in _INLINE_TAGS and _has_boilerplate_attrs(attrs)
        )
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            if (
                tag not in _INLINE_TAGS
                and tag not in _IGNORED_TAGS
                and not self._open[-1].unseen
            ):
                self._end_block()
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._link_words += len(data.split())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as an HTML comment; the base class would reject most such sections."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Finish parsing, discarding a truncated trailing comment or tag as a browser would."""
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_block()
        while self._open:
            self._pop()

    def _pop(self) -> _Element:
        element = self._open.pop()
        element.end = len(self.texts)
        self._n_open[element.tag] -= 1
        if element.furniture or element.tag in ("article", "main"):
            self.marked.append(element)
        return element

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            element = self._open[-1]
            self.texts.append(" ".join(words))
            self.holders.append(element.holder or element)
            self.measures.append((len(words), self._link_words, element.heading_level))
        self._pieces, self._link_words = [], 0


def _is_hidden(attrs: list) -> bool:
    return any(
        name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value or ""))
        for name, value in attrs
    )


def _has_boilerplate_attrs(attrs: list) -> bool:
    attr_text = " ".join(
        value for name, value in attrs if value and name in ("class", "id", "role")
    )
    return bool(
        attr_text
        and _BOILERPLATE_PATTERN.search(
            _CAMEL_CASE_BOUNDARY.sub("-", attr_text).lower()
        )
    )


def extract_text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's non-empty text blocks in order, with one row of ``FEATURES`` per block."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html))
    parser.close()
    n_blocks = len(parser.texts)
    if not n_blocks:
        return [], np.zeros((0, len(FEATURES)))
    words, link_words, heading_level = np.array(parser.measures).T
    non_link_words = np.maximum(words - link_words, 0)

    def build_block_mask(elements) -> np.ndarray:
        depth_deltas = np.zeros(n_blocks + 1, np.int64)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return depth_deltas[:-1].cumsum() > 0

    is_boilerplate = build_block_mask(
        _exclude_content_wrappers(
            parser.marked, non_link_words * (heading_level == 0), heading_level
        )
    )
    in_article = (
        build_block_mask(e for e in parser.marked if e.tag == "article")
        & ~is_boilerplate
    )
    in_content_tag = (
        in_article
        if in_article.any()
        else build_block_mask(e for e in parser.marked if e.tag == "main")
    )
    outside_article = ~in_content_tag & in_content_tag.any()
    is_candidate = ~is_boilerplate & ~outside_article
    is_headline = (heading_level == 1) & is_candidate
    is_main_content = _find_main_content(
        parser.holders, non_link_words * is_candidate, is_headline
    )
    outside_article |= (
        ~is_main_content & ~in_article & (is_headline & is_main_content).any()
    )
    is_unstructured = np.full(n_blocks, is_main_content.all() and not parser.marked)
    region = np.select(
        [
            is_boilerplate,
            outside_article,
            ~is_main_content & ~in_article,
            is_unstructured,
            True,
        ],
        list(Region),
    )

    text_features = np.column_stack([words, 1 - non_link_words / words])
    padded = np.vstack([np.zeros(2), text_features, np.zeros(2)])
    section_level = heading_level[
        np.maximum.accumulate(np.arange(n_blocks) * (heading_level > 0))
    ]
    section_level[: is_headline.argmax()] = -1
    markup_features = [heading_level, region, section_level]
    return parser.texts, np.column_stack(
        [text_features, padded[:-2], padded[2:], *markup_features]
    )


def _find_main_content(
    containers: list[_Element], word_counts: np.ndarray, is_headline: np.ndarray
) -> np.ndarray:
    words_by_span: Counter[tuple[int, int]] = Counter()
    for container, n_words in zip(containers, word_counts.tolist()):
        words_by_span[container.first, container.end] += n_words
    start, end = max(words_by_span, key=words_by_span.get)
    is_main_content = np.zeros(len(containers), bool)
    is_main_content[start:end] = True
    for headline_index in np.flatnonzero(is_headline[:start])[-1:]:
        if containers[headline_index].tag not in _PAGE_LEVEL_TAGS:
            is_main_content[headline_index : containers[headline_index].end] = True
    return is_main_content


def _exclude_content_wrappers(
    elements: list[_Element], word_counts: np.ndarray, heading_level: np.ndarray
) -> list:
    """Return the boilerplate elements, excluding wrappers such as ``<div class="with-sidebar">``.

    A wrapper is a page-level element, or one that contains a headline and most of the body text.
    """
    cumulative_words = [0, *word_counts.cumsum().tolist()]
    cumulative_headlines = [0, *(heading_level == 1).cumsum().tolist()]

    def wraps_article(element: _Element) -> bool:
        has_headline = (
            cumulative_headlines[element.end] > cumulative_headlines[element.first]
        )
        has_most_words = (
            2 * (cumulative_words[element.end] - cumulative_words[element.first])
            > cumulative_words[-1]
        )
        return element.tag in _PAGE_LEVEL_TAGS or (has_headline and has_most_words)

    return [
        element
        for element in elements
        if element.furniture and not wraps_article(element)
    ]
