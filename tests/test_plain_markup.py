"""Tests that the fast path for plain markup matches HTMLParser. All pages are synthetic."""

import random
from html.parser import HTMLParser
from unittest.mock import Mock

from driftline.functions import markup

HTML_FRAGMENTS = [
    *"<div> </div> <DIV> </Div> <div/> <p> </p> <br> <br/> <td> </a> <x-y.z> </>".split(),
    *"<script> </script> <style> </style> </STYLE> <script/> <title> </title> <textarea>".split(),
    *"<!-- --> <!--> <!---> <!--a--b--> <!--<div>--> <![CDATA[ ]]> <![x <?pi?> < > \" '".split(),
    *"text é &amp; &amp &#65; &lt;div&gt; & - --".split(),
    *[
        "<!DOCTYPE html>",
        "<a href=x/>",
        "<a href=x />",
        "<a HREF='a&amp;b' href=c>",
        "<a href>",
    ],
    *[
        '<a href="">',
        '<a b="x>y"\nhref="\'">',
        "<a href = x>",
        "<a href=a=b>",
        '<a b="c"d>',
    ],
    *[
        "</div >",
        "</ script>",
        "<div\xa0id=a>",
        "<div id=",
        "<style>a&amp;<div></style>",
        " ",
    ],
]


def flatten_elements(page: str) -> list | None:
    element = markup._find_element(page, "div", 0)
    if element is None:
        return None
    return [
        (e.tag, e.attrib, e.text or "", e.tail or "", len(e)) for e in element.iter()
    ]


def test_plain_markup_bypasses_html_parser(monkeypatch):
    monkeypatch.setattr(HTMLParser, "parse_starttag", Mock(side_effect=RuntimeError))
    page = """<!DOCTYPE html><title>News</title><script>a = "<table></table>"</script><!-- x -->
        <table id=news><tr><th>H</th></tr><tr><td><a href="./?a&amp;b">Up &amp; down</a></table>"""
    cells = markup._extract_cells(markup._find_element(page, "table", 0))
    assert cells == [{"txt": "Up & down", "href": "./?a&b"}]


def test_fast_path_matches_html_parser_on_random_markup(monkeypatch):
    rng = random.Random(0)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(12))) for _ in range(10_000)
    ]
    pages += ["<div>" + page for page in pages]
    fast_path_results = [flatten_elements(page) for page in pages]
    monkeypatch.setattr(markup._ElementFinder, "read_plain", lambda self, html: 0)
    for page, actual in zip(pages, fast_path_results, strict=True):
        assert actual == flatten_elements(page), page
