"""Split an HTML page into blocks of visible text, annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements that delimit a text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Elements with no end tag, elements closed by their next sibling, and elements to skip.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner comment comments complementary consent"
    " contentinfo cookie cookies dialog masthead modal newsletter notice popup promo replies reply"
    " sponsor sponsored subscribe".split()
)
# Ambiguous within a longer name: the first set may describe a layout, the second a section's topic.
_LAYOUT_WORDS = frozenset(
    "alert footer header menu nav navbar navigation sidebar widget".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    "breadcrumb breadcrumbs pagination related share social".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _LAYOUT_WORDS | _WEAK_BOILERPLATE_WORDS
# Class names that describe a wrapper's layout or an article's topic, not the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)-\S*")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<!\S)(article|(article|entry|post|story)[-_]*(body|content))(?!\S)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_COMMENT_PATTERN = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
# Truncate to eight digits: that is already out of Unicode range, and int() rejects thousands.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_TAG_OPEN_PATTERN = re.compile(r"<[A-Za-z/!?]")


class ContentZone(IntEnum):
    """The content region, if any, indicated by the enclosing elements."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class BoilerplateSignal(IntEnum):
    """How strongly an element's tag and attributes indicate boilerplate."""

    NONE = 0
    LOOSE = 1
    LAYOUT = 2
    FIRM = 3


@dataclass(frozen=True, slots=True, eq=False)
class Mark:
    """An element flagged as boilerplate, linked to its nearest flagged ancestor, ``outer``.

    ``depth`` counts this mark and its ancestors; ``is_firm`` is true if any has a ``FIRM`` signal.
    """

    claim: BoilerplateSignal
    outer: "Mark | None"
    depth: int
    is_firm: bool


@dataclass(frozen=True, slots=True)
class Block:
    """A text block with its innermost block-level ``tag``, boilerplate ``mark`` and link density.

    ``shared_depth`` is the number of ancestor elements shared with the previous block.
    """

    text: str
    tag: str
    zone: ContentZone
    mark: Mark | None
    link_density: float
    n_links: int
    shared_depth: int


def extract_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    Malformed markup is handled as in a browser: the text after it is never lost, and an
    unterminated tag or comment at the end of the page produces no text.
    """
    if unterminated_tag := _TAG_OPEN_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: unterminated_tag.start()]
    parser = _BlockParser()
    parser.feed(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    block: str
    zone: ContentZone
    mark: Mark | None
    heading_mark: Mark | None
    in_link: bool
    unread: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", "", ContentZone.UNMARKED, None, None, False, False)]
        self._n_open = Counter()
        self._parts = []
        self._n_linked = 0
        self._n_links = 0
        self._shared_depth, self._after_break = 0, False

    def parse_comment(self, i, report=True):
        return _COMMENT_PATTERN.match(self.rawdata, i).end()

    def parse_html_declaration(self, i):
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "a" or tag in _IMPLICITLY_CLOSED_TAGS and tag == self._open[-1].block:
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._open.append(_create_child_element(self._open[-1], tag, dict(attrs)))
            self._n_open[tag] += 1
            self._n_links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self._close(tag)

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unread:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if element.in_link:
                self._n_linked += len("".join(data.split()))

    def end_block(self):
        if words := "".join(self._parts).split():
            text, element = " ".join(words), self._open[-1]
            mark = (
                element.heading_mark if element.block in HEADING_TAGS else element.mark
            )
            link_stats = self._n_linked / (len(text) - len(words) + 1), self._n_links
            block = Block(
                text, element.block, element.zone, mark, *link_stats, self._shared_depth
            )
            self.blocks.append(block)
            self._shared_depth = len(self._open)
        self._parts, self._n_linked, self._n_links = [], 0, 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._open))


def _create_child_element(
    parent: _Element, tag: str, attrs: dict[str, str | None]
) -> _Element:
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    in_link = parent.in_link or tag == "a" and "href" in attrs
    is_ignored = parent.unread or is_hidden or tag in _IGNORED_TAGS
    block_tag = parent.block
    zone = parent.zone
    mark = parent.mark
    heading_mark = parent.heading_mark
    if tag in _BLOCK_TAGS and tag != "body":
        block_tag = tag
        names = " ".join(filter(None, map(attrs.get, _NAMING_ATTRIBUTES)))
        signal, is_header = _detect_boilerplate_signal(tag, names)
        if tag == "main" or attrs.get("role") == "main":
            zone = max(zone, ContentZone.MAIN)
            mark = None
            heading_mark = None
        elif signal:
            depth, is_firm = (mark.depth, mark.is_firm) if mark else (0, False)
            mark = Mark(
                signal, mark, depth + 1, is_firm or signal is BoilerplateSignal.FIRM
            )
            # A heading in an article's own header is content, not boilerplate.
            heading_mark = heading_mark if is_header and zone else mark
        if tag == "article" or _ARTICLE_NAME_PATTERN.search(names.lower()):
            zone = ContentZone.ARTICLE
    return _Element(tag, block_tag, zone, mark, heading_mark, in_link, is_ignored)


def _detect_boilerplate_signal(tag: str, names: str) -> tuple[BoilerplateSignal, bool]:
    """Return an element's boilerplate signal and whether "header" is the only matched keyword."""
    keywords = {tag} & _BOILERPLATE_TAGS
    signals = [
        (
            BoilerplateSignal.FIRM
            if keywords
            else BoilerplateSignal.LAYOUT if tag == "form" else BoilerplateSignal.NONE
        )
    ]
    for name in (
        () if tag in HEADING_TAGS else _MODIFIER_CLASS_PATTERN.sub("", names).split()
    ):
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        keywords |= words & _BOILERPLATE_WORDS
        if words & _STRONG_BOILERPLATE_WORDS or words and words <= _BOILERPLATE_WORDS:
            signals.append(BoilerplateSignal.FIRM)
        elif words & _BOILERPLATE_WORDS:
            signals.append(
                BoilerplateSignal.LAYOUT
                if words & _LAYOUT_WORDS
                else BoilerplateSignal.LOOSE
            )
    # Cap the signal for articles, whose classes often describe state (e.g. comments are open).
    return min(
        max(signals),
        BoilerplateSignal.LAYOUT if tag == "article" else BoilerplateSignal.FIRM,
    ), keywords == {"header"}
