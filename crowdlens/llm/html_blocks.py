"""Parse HTML into text blocks with shallow features (Kohlschütter et al., 2010)."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_rank",
    "is_paragraph",
    "furniture_hint",
    "article_marking",
    "container_share",
    "story_place",
    "story_share",
    "has_top_headline",
)

# HTML tags grouped by their role in text extraction.
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_ELEMENTS = _HEADINGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table "
    "tbody tfoot th thead tr ul".split()
)
_BOILERPLATE_ELEMENTS = set("aside dialog footer form header menu nav".split())
_CONTAINERS = _BOILERPLATE_ELEMENTS | set(
    "article center details div fieldset main section td".split()
)
_NON_TEXT_ELEMENTS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_ELEMENTS = set("area base col embed img input link meta source track wbr".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords commonly used in classes, ids and roles to identify page sections.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = set("article entry post story".split())
_MAIN_NAMES = set("content main".split())
_MAIN, _ARTICLE = 1, 2

# Headings that commonly introduce comment sections and lists of related articles.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ |reader |leave a )?(comments?|reply|replies)( \(\d+\))?"
    r"|related (articles|posts|stories)",
    re.IGNORECASE,
)
# Weights for headline candidates. Outside the article, a heading is usually the site name if it is
# a link, the first of several <h1> elements, or a few words above a menu, so it is down-weighted.
_HEADLINE_WEIGHTS = {"h1": 8, "h2": 1}
_SITE_NAME_CLAIM, _SITE_NAME_WORDS = 0.1, 3
# A container within either limit is assumed to hold only the headline and a byline or subtitle.
_TITLE_BOX_BLOCKS, _TITLE_BOX_WORDS = 2, 20

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(category|has|no|tag|with|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class _Element:
    tag: str
    parent: int
    container: int
    first_block: int
    marking: int = 0
    # Boilerplate score from 0 to 1: the highest fraction of boilerplate keywords in any one name.
    hint: float = 0
    unseen: bool = False
    holds_headline: bool = False
    all_blocks: int = 0
    # Non-link word counts: for the whole subtree, and for blocks that have this as their container.
    all_words: int = 0
    own_words: int = 0
    # For an inline element, the saved text parts and link word count of the block it interrupts.
    interrupted: tuple[list[str], int] | None = None

    @property
    def furniture(self) -> bool:
        return self.hint == 1

    @property
    def places(self) -> range:
        return range(self.first_block, self.first_block + self.all_blocks)


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    linked_words: int
    element: _Element

    @property
    def plain_words(self) -> int:
        """The number of words outside links and boilerplate."""
        return 0 if self.element.furniture else self.words - self.linked_words


class _Story(NamedTuple):
    places: range
    share: float
    has_top_headline: bool


def _tokenize_element_names(tag: str, attributes: dict) -> list[set[str]]:
    """Return a set of lowercase tokens for the tag and for each class, id, role and itemprop."""
    values = (
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    names = (
        [tag, *_MODIFIER_CLASS_PATTERN.sub("", " ".join(values)).split()]
        if attributes
        else [tag]
    )
    return [
        tokens for name in names if (tokens := set(map(str.lower, _NAME.findall(name))))
    ]


def _boilerplate_score(token_sets: list[set[str]]) -> float:
    return max(
        (len(tokens & _BOILERPLATE_NAMES) / len(tokens) for tokens in token_sets),
        default=0,
    )


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    """Collects the runs of text between block-level tags, each with its enclosing element."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("", 0, 0, 0)]
        self.blocks: list[_Block] = []
        self._open, self._open_tags = [0], Counter()
        self._plain_inlines = Counter()
        self._parts, self._linked_words = [], 0
        self._link_depth = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = dict(attrs)
        if tag in ("hr", "body", "html") or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in _TEXT_ELEMENTS or tag in _CONTAINERS:
            self.end_block()
            while (
                open_tag := self._innermost().tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._leave()
            self._enter(tag, attributes)
        elif tag not in _VOID_ELEMENTS:
            self._start_inline(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if self._plain_inlines[self._open[-1], tag]:
            self._plain_inlines[self._open[-1], tag] -= 1
        elif self._open_tags[tag]:
            while self._leave() != tag:
                pass
            if tag in _HEADINGS:
                self._open_thread(tag)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._leave()
        self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._innermost().unseen:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._link_depth is not None:
                self._linked_words += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The inherited method may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            linked_words = min(self._linked_words, len(words))
            self.blocks.append(
                _Block(" ".join(words), len(words), linked_words, self._innermost())
            )
        self._parts, self._linked_words, self._after_break = [], 0, False

    def _innermost(self) -> _Element:
        return self.elements[self._open[-1]]

    def _start_inline(self, tag: str, attributes: dict) -> None:
        """Open an inline element, excluding hidden or boilerplate content from the current block.

        The interrupted block resumes when the element closes.
        """
        has_boilerplate_name = (attributes or "-" in tag) and _boilerplate_score(
            _tokenize_element_names(tag, attributes)
        ) == 1
        is_boilerplate = has_boilerplate_name and not self._open_tags["pre"]
        if is_boilerplate or tag in _NON_TEXT_ELEMENTS or _is_hidden(attributes):
            self._enter(tag, attributes)
            self._innermost().interrupted = self._parts, self._linked_words
            self._parts, self._linked_words = [], 0
        else:
            self._plain_inlines[self._open[-1], tag] += 1
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes else None

    def _open_thread(self, heading_tag: str) -> None:
        """Mark a comments or related-articles heading and the rest of its parent as boilerplate."""
        last_block = self.blocks[-1] if self.blocks else None
        if (
            last_block
            and last_block.element.tag == heading_tag != "h1"
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(last_block.text)
        ):
            self._enter("comments", {})
            last_block.element.hint = 1

    def _enter(self, tag: str, attributes: dict) -> None:
        parent = self._innermost()
        index = len(self.elements)
        token_sets = _tokenize_element_names(tag, attributes)
        tokens = set().union(*token_sets)
        # Unlike the page header, an article header holds the headline and is not boilerplate.
        in_article = parent.marking == _ARTICLE or self._open_tags["main"]
        is_article_header = "header" in tokens and (
            in_article or tokens & _ARTICLE_NAMES
        )
        is_container = tag in _CONTAINERS and not is_article_header
        container = index if is_container else parent.container
        element = _Element(tag, self._open[-1], container, len(self.blocks))
        content_level = (
            _ARTICLE
            if tokens & _ARTICLE_NAMES
            else _MAIN if tokens & _MAIN_NAMES else 0
        )
        element.marking = max(parent.marking, content_level if is_container else 0)
        if not is_article_header and tag not in _HEADINGS:
            element.hint = (
                1 if tag in _BOILERPLATE_ELEMENTS else _boilerplate_score(token_sets)
            )
        element.unseen = (
            parent.unseen or tag in _NON_TEXT_ELEMENTS or _is_hidden(attributes)
        )
        element.holds_headline = tag in ("h1", "main")
        self.elements.append(element)
        self._open.append(index)
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        self.end_block()
        element = self.elements[self._open.pop()]
        tag, (self._parts, self._linked_words) = element.tag, element.interrupted or (
            [],
            0,
        )
        self._open_tags[tag] -= 1
        if self._link_depth is not None and len(self._open) < self._link_depth:
            self._link_depth = None
        return tag


def _is_secondary_article(element: _Element, blocks: list[_Block]) -> bool:
    """Check whether an element is an <article> without the headline, e.g. a comment or teaser."""
    if element.tag != "article" or element.holds_headline or not element.all_blocks:
        return False
    return blocks[element.first_block - 1].element.tag != "h1"


def _annotate_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    """Aggregate block and word counts per element and propagate boilerplate scores to descendants.

    An element containing the headline and most of the words is treated as a page wrapper rather
    than boilerplate, regardless of its class or id.
    """
    for block in blocks:
        block.element.all_blocks += 1
        block.element.all_words += block.words - block.linked_words
    for element in reversed(elements[1:]):
        elements[element.parent].all_blocks += element.all_blocks
        elements[element.parent].all_words += element.all_words
        elements[element.parent].holds_headline |= element.holds_headline
    has_article = any(
        element.tag == "article" and element.holds_headline for element in elements
    )
    for element in elements[1:]:
        wraps_page = (
            element.holds_headline and 2 * element.all_words > elements[0].all_words
        )
        if wraps_page and element.tag != "header":
            element.hint = 0
        is_secondary = has_article and _is_secondary_article(element, blocks)
        element.hint = max(element.hint, elements[element.parent].hint, is_secondary)
    for block in blocks:
        _find_container(elements, block).own_words += block.plain_words


def _find_container(elements: list[_Element], block: _Block) -> _Element:
    """Return the container that a block shares with its siblings.

    A single-block container is treated as a paragraph, so its enclosing container is returned.
    """
    nearest = elements[block.element.container]
    return (
        elements[elements[nearest.parent].container]
        if nearest.all_blocks == 1
        else nearest
    )


def _continues_outside(inner: _Element, outer: _Element, blocks: list[_Block]) -> bool:
    """Check whether a story with its headline in `inner` continues in the `outer` container."""
    if inner.all_blocks in (1, outer.all_blocks) or outer.marking == _ARTICLE:
        return True
    if not outer.tag or inner.first_block > outer.first_block:
        return False
    next_is_section = outer.marking and blocks[inner.places.stop].element.tag == "h2"
    is_title_box = (
        inner.all_blocks <= _TITLE_BOX_BLOCKS or inner.all_words <= _TITLE_BOX_WORDS
    )
    return next_is_section or is_title_box


def _find_main_story(elements: list[_Element], blocks: list[_Block]) -> _Story:
    """Return the story with the highest product of headline weight and share of content words."""
    scopes = elements[:1]
    for element in elements[1:]:
        outer_index = elements[element.parent].container
        extends_to_outer = _continues_outside(element, elements[outer_index], blocks)
        scopes.append(scopes[outer_index] if extends_to_outer else element)
    word_offsets = [0, *accumulate(block.plain_words for block in blocks)]
    h1_indices = [
        index for index, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    site_name_index = h1_indices[0] if len(h1_indices) > 1 else None
    story, best_score = _Story(range(0), 0, False), 0
    for index, block in enumerate(blocks):
        heading = block.element
        scope = scopes[block.element.container]
        weight = _HEADLINE_WEIGHTS.get(heading.tag)
        is_h1 = heading.tag == "h1"
        if not weight or heading.furniture:
            continue
        near_menu = any(not nearby.plain_words for nearby in blocks[index : index + 3])
        is_site_name = index == site_name_index or (
            near_menu and block.words <= _SITE_NAME_WORDS
        )
        if not heading.marking and (is_site_name or not block.plain_words):
            weight = _SITE_NAME_CLAIM
        start = index if is_h1 and scope.marking != _ARTICLE else scope.first_block
        share = (word_offsets[scope.places.stop] - word_offsets[start]) / max(
            word_offsets[-1], 1
        )
        if weight * share > best_score:
            story = _Story(range(start, scope.places.stop), share, is_h1)
            best_score = weight * share
    return story


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's visible text blocks in document order and a row of `FEATURES` for each.

    Character references are decoded, and whitespace and single line breaks collapse to one space.
    In addition to word counts and link densities, the features of a block are:

    - whether it is a top-level heading (2) or another heading (1), and whether it is a paragraph;
    - the boilerplate score of the enclosing markup (menus, footers, etc.): "cookie-banner" scores
      1 and "social-impact" scores 0.5;
    - whether it is inside (1) or outside (-1) the content marked up as the article, if any;
    - its container's word count relative to the largest container on the page;
    - whether it is inside (1) or outside (-1) the story that belongs to the headline, if any;
    - that story's share of the page, and whether its headline is a top-level heading.
    """
    parser = _BlockParser()
    # Python refuses to parse integers with thousands of digits, which are not code points anyway.
    parser.feed(re.sub(r"&#\d{100,};?", "�", html))
    parser.close()
    blocks = parser.blocks
    if not blocks:
        return [], np.zeros((0, len(FEATURES)))
    _annotate_elements(parser.elements, blocks)
    container_words = [
        _find_container(parser.elements, block).own_words for block in blocks
    ]
    max_container_words = max(*container_words, 1)
    content_levels = [
        0 if block.element.furniture else block.element.marking for block in blocks
    ]
    max_level = max(content_levels)
    story = _find_main_story(parser.elements, blocks)
    block_stats = ((block.words, block.linked_words / block.words) for block in blocks)
    padded_stats = [(0, 0), *block_stats, (0, 0)]
    features = [
        (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            (block.element.tag in _HEADINGS) + (block.element.tag == "h1"),
            block.element.tag == "p",
            block.element.hint,
            0 if not max_level else 1 if content_levels[index] == max_level else -1,
            container_words[index] / max_container_words,
            0 if not story.places else 1 if index in story.places else -1,
            story.share,
            story.has_top_headline,
        )
        for index, block in enumerate(blocks)
    ]
    return [block.text for block in blocks], np.array(features, float)
