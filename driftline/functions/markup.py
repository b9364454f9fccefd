"""Expressions that extract an element from an HTML page using the standard library's parser.

Spark's ``xpath`` functions need well-formed XML, which fetched pages rarely are. The parser is
slow, so a regex fast path handles unambiguous markup and falls back to the parser for the rest.
"""

import re
from collections import defaultdict
from contextlib import suppress
from html import unescape
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CELLS_SCHEMA = "array<struct<txt: string, href: string>>"

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that are always parsed as raw text, and those where this depends on the parser version.
_RAW_TEXT_TAGS = frozenset(HTMLParser.CDATA_CONTENT_ELEMENTS)
_TEXT_END_PATTERNS = dict.fromkeys(
    ("title", "textarea", "plaintext"), re.compile("<")
) | {tag: re.compile(rf"</\s*{tag}", re.IGNORECASE) for tag in _RAW_TEXT_TAGS}

_SPACE = r"[ \t\n\r]"
_NAME = r"[a-zA-Z][-a-zA-Z0-9_:.]*+"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[-a-zA-Z0-9_:./?&#%;]++)"""
_ATTRIBUTE = re.compile(rf"({_NAME})(?:=({_ATTRIBUTE_VALUE}))?")

# Matches optional text followed by an end tag, start tag, comment or doctype.
_PLAIN_MARKUP = re.compile(
    rf"([^<]*+)<(?:/({_NAME})"
    rf"|({_NAME})((?:{_SPACE}++{_NAME}(?:={_ATTRIBUTE_VALUE})?)*+){_SPACE}*+(/?)"
    r"|!--(?![->])(?:[^-]++|-(?!-))*+--|!(?:DOCTYPE|doctype)[^>]*+)>"
)


def element_text(html: Column | str, tag: str, index: int) -> Column:
    """Return the full, untrimmed text of the ``index``-th ``tag`` element, or null if not found.

    Elements are indexed from 0 in document order, including nested ones. An unclosed element ends
    with its parent. Comments and scripts are excluded from the text.
    """

    @arrow_udf("string")
    def find_text(pages: pa.Array) -> pa.Array:
        elements = (_find_element(page, tag, index) for page in pages.to_pylist())
        return pa.array(
            [None if e is None else _get_text_content(e) for e in elements], pa.string()
        )

    return find_text(html)


def table_cells(html: Column | str, index: int) -> Column:
    """Return the cells below the first row of the ``index``-th table, or null if not found.

    Each cell is a struct of its full text (``txt``) and the target of its first link (``href``).
    """

    @arrow_udf(CELLS_SCHEMA)
    def find_cells(pages: pa.Array) -> pa.Array:
        tables = (_find_element(page, "table", index) for page in pages.to_pylist())
        cell_type = pa.struct({"txt": pa.string(), "href": pa.string()})
        return pa.array(
            [None if e is None else _extract_cells(e) for e in tables],
            pa.list_(cell_type),
        )

    return find_cells(html)


class _StopParsing(Exception):
    """Raised to stop parsing early once the target element is complete."""


class _ElementFinder(HTMLParser):
    """HTML parser that tracks open tags and builds a tree for the target element only."""

    def __init__(self, tag: str, index: int):
        super().__init__()
        self._tag, self._to_skip = tag, index
        self._open, self._n_open = [], defaultdict(int)
        self._tree = TreeBuilder()
        self._depth = 0
        self.element = None

    def read_plain(self, html: str) -> int:
        """Emit parser events for the leading unambiguous markup and return the offset reached."""
        offset = 0
        while match := _PLAIN_MARKUP.match(html, offset):
            text, end_tag, start_tag, attributes, self_closing = match.groups()
            tag = start_tag and start_tag.lower()
            end = match.end()
            if tag in _TEXT_END_PATTERNS:
                closing = _TEXT_END_PATTERNS[tag].search(html, end)
                if (
                    self_closing
                    or not closing
                    or not html.startswith(f"</{tag}>", closing.start())
                ):
                    break
            if text:
                self.handle_data(unescape(text))
            if tag:
                needs_attrs = attributes and (
                    self.element is not None or "&" in attributes
                )
                self.handle_starttag(
                    tag, _parse_attributes(attributes) if needs_attrs else ()
                )
            if end_tag or self_closing:
                self.handle_endtag(tag or end_tag.lower())
            elif tag in _RAW_TEXT_TAGS:
                self.handle_data(html[end : closing.start()])
                end = closing.start()
            offset = end
        return offset

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            return
        if self.element is not None:
            self._tree.start(tag, dict(reversed(attrs)))
        elif tag == self._tag and self._to_skip:
            self._to_skip -= 1
        elif tag == self._tag:
            self._depth, self.element = len(self._open), self._tree.start(tag, {})
        self._open.append(tag)
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        innermost = None
        while self._n_open[tag] and innermost != tag:
            innermost = self._open.pop()
            self._n_open[innermost] -= 1
            if self.element is not None:
                self._tree.end(innermost)
                if len(self._open) == self._depth:
                    raise _StopParsing

    def handle_data(self, data):
        if self.element is not None and self._open[-1] != "script":
            self._tree.data(data)


def _parse_attributes(text: str) -> list[tuple[str, str | None]]:
    return [
        (
            name.lower(),
            unescape(value[1:-1] if value[0] in "'\"" else value) if value else None,
        )
        for name, value in _ATTRIBUTE.findall(text)
    ]


def _find_element(html: str | None, tag: str, index: int) -> Element | None:
    if not html:
        return None
    finder = _ElementFinder(tag, index)
    with suppress(_StopParsing):
        finder.handle_starttag("", [])
        # The parser raises on some malformed markup; keep whatever was parsed before the error.
        with suppress(AssertionError, ValueError):
            finder.feed(html[finder.read_plain(html) :])
            finder.close()
        finder.handle_endtag("")
    return finder.element


def _get_text_content(element: Element) -> str:
    return "".join(element.itertext())


def _extract_cells(table: Element) -> list[dict]:
    header = table.find(".//tr")
    header_cells = set() if header is None else set(header.iter("td"))
    cells = [
        (cell, cell.find(".//a"))
        for cell in table.iter("td")
        if cell not in header_cells
    ]
    return [
        {
            "txt": _get_text_content(cell),
            "href": None if link is None else link.get("href"),
        }
        for cell, link in cells
    ]
