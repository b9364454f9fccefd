"""Synthetic test rows covering the edge cases of every rule. The text is intentionally malformed."""

from datetime import date, datetime
from math import inf, nan

from tests.support import FETCHED, make_quote_rows

EARLY = datetime(2023, 6, 1)
LATE = datetime(2024, 6, 3)
DAY = date(2024, 2, 6)

# Strings that often fail to round-trip through delimited files.
EDGE_CASE_TEXTS = [
    'say "hi"',
    '"',
    '""',
    '"unbalanced',
    'ends in a quote"',
    "back\\slash",
    "ends in a backslash\\",
    '\\"',
    "comma, and\ttab",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends",
    "ends in a return\r",
    "\r",
    "\n",
    " ",
    "  padded  ",
    "#not a comment",
    "null",
    "\\N",
    "NaN",
    "nul\x00byte",
    "\x00starts with nul",
    "mark \ufeff inside",
    "para\u2028graph\x85next",
    "🙂 e\u0301",
    "long " * 3000,
]

FX_QUOTES = [
    ("TIES=X", DAY, 1.0, FETCHED),
    ("TIES=X", DAY, 2.0, FETCHED),
    ("TIES=X", DAY, 2.0, FETCHED),
    ("TIES=X", DAY, 9.0, EARLY),
    *[("TIES=X", DAY, invalid_price, LATE) for invalid_price in (None, nan, inf, -inf)],
    ("TIES=X", date(2024, 2, 10), 3.0, FETCHED),
    ("TIES=X", date(2011, 4, 15), 4.0, EARLY),
    ("TIES=X", date(2011, 4, 15), None, EARLY),
    ("TIES=X", date(2009, 12, 31), 5.0, EARLY),
    *make_quote_rows("VOID=X", "2024-01-01", [None, nan, inf]),
    *make_quote_rows("ONE=X", "2024-01-03", [1.5]),
    *make_quote_rows("TWO=X", "2024-01-04", [1.5, 2.5]),
    *make_quote_rows("THREE=X", "2024-01-04", [1.0, -1.0, 1.0]),
    *make_quote_rows("FLAT=X", "2023-12-01", [0.1] * 90),
    *make_quote_rows("FLAT=X", "2023-12-01", [0.1] * 3, LATE),
    *make_quote_rows("ZERO=X", "2024-01-01", [0.0, -0.0] * 15),
    *make_quote_rows(
        "SIGNS=X", "2024-01-01", [-2.0, 0.0, 3.0, 0.0, 0.0, -1.0, 1.0, 2.0, -3.0] * 4
    ),
    *make_quote_rows("BACK=X", "2024-01-01", [1.0, 2.0, 3.0]),
    *make_quote_rows("BACK=X", "2024-01-01", [2.0, 1.0], LATE),
    *make_quote_rows("NEW=X", "2024-05-28", [1.0, 1.5, 1.25], LATE),
    *make_quote_rows("HALT=X", "2015-01-01", [1.0, 1.25, 1.5]),
    *make_quote_rows(
        "HALT=X", "2024-02-01", [2.0, 2.5, 2.25, 2.75, 3.0, 2.5, 2.0, 3.5, 3.25, 3.0]
    ),
    *[
        row
        for ticker in ("", "=X", "eurusd=x", "USD", "URUS=A=B", "A.B*=X", "ÉÜ🙂=X")
        for row in make_quote_rows(
            ticker, "2024-02-05", [1.0, 3.0, 2.0, 5.0, 4.0, 1.0, 7.0, 2.0]
        )
    ],
]

_DATE_TEXTS = [
    None,
    "",
    " ",
    "6-2-2024",
    "\u00a0\u200306-02-2024\u00a010:00",
    "\n06-02-2024\x85later",
    "\u200b06-02-2024",
    "\x1c06-02-2024",
    "06-02-2024T10:00",
    "06-02-24",
    "006-02-2024",
    "+6-02-2024",
    "2024-02-06",
    "06/02/2024",
    "٠٦-٠٢-٢٠٢٤",
    "29-02-2024",
    "29-02-2023",
    "00-01-2024",
    "01-13-2024",
    "31-12-2019",
    "01-01-2020",
    "01-01-0001",
    "31-12-9999",
]

_HEADLINES = [
    None,
    None,
    "",
    "EUR\nUSD joined by cleaning",
    "EURUSD joined by cleaning",
    "EURUSD joined by cleaning",
    "SpotEURUSDJPY overlaps, EURUSD again",
    "eurusd and EUR/USD",
    "A.B* is literal, AxBB is not",
    "ÉÜ🙂 rises",
    *EDGE_CASE_TEXTS,
]

NEWS_RAW = [
    *[
        (-50 + i, "dates.csv", "EURUSD dated oddly", None, d)
        for i, d in enumerate(_DATE_TEXTS)
    ],
    *[
        (2**62 + i, f"odd{i % 2}.csv", t, "", "06-02-2024 09:00")
        for i, t in enumerate(_HEADLINES)
    ],
]

_PHRASES = [
    "",
    " \t",
    "@",
    "@positive",
    "no separator",
    "a@b.c mails@neutral",
    "no label@",
    "odd case@Negative",
    "trailing space@neutral ",
    " @negative",
    "twice@negative",
    "twice@negative",
    "twice@positive",
    *[f"{text}@neutral" for text in EDGE_CASE_TEXTS],
]

PHRASE_LINES = [(2**40 + 3 * i, line) for i, line in enumerate(_PHRASES)]

_POSTS = [
    "",
    "\t\t",
    "\t0\tempty text",
    "no labels\t\tid",
    "two\tfields",
    "four\t1\tfields\there",
    "doubled\t1,,1,007,\tid",
    *[
        f"bad label\t{label}\tid"
        for label in ("12", "-1", "+1", " 1", "1.0", "x", "١", "9" * 25)
    ],
    '"quotes" are "ordinary\t2\t"id',
    "İSTANBUL ΟΔΟΣ Straße ǅ e\u0301 é ٣٤٥٦٧٨ ²³ Ⅳ 𝐀𝐁 漢字漢字漢字 👩\u200d🚀\t3\tid",
    "no\u00a0break\u2003em\x85next\u200bzero\x1cfile\t4\tid",
    "snake_case Market2024 AAAAAAaaaaaa!!!!!!\t4\tid",
    "up down up down up down\t5\tid",
    "plus minus\t5\tid",
    *[
        f"{' '.join(['the', 'pair', 'x'][i % 3] for i in range(n))}\t6\tid"
        for n in (128, 129)
    ],
    *[f"{'the ' * n}\t7\tid" for n in (224, 225, 499, 500)],
]

MOOD_LINES = [
    (2**61 + 1000 * file_no + i, name, line)
    for file_no, name in enumerate(
        ("train.tsv", "test.tsv", "a=b c.tsv", ".tsv", "dev.TSV")
    )
    for i, line in enumerate(_POSTS)
] + [(-7, "007.tsv", "negative id\t1\tid")]

_VECTORS = [
    "plus" + " 0.1" * 16,
    "minus" + " -0.1" * 16,
    "  spaced  " + " +1.e-2  .5" * 8 + " ",
    "again" + " x" * 16,
    "again" + " 1" * 16,
    "again" + " 2" * 16,
    "Again" + " 3" * 16,
    "no\u00a0break" + " 4" * 16,
    *[
        f"bad{' 1' * 15} {n}"
        for n in ("nan", "Infinity", "1e999", "1d", "0x1p3", "1_0", "1\t")
    ],
    "short" + " 1" * 15,
    "long" + " 1" * 17,
    "   ",
]

VECTOR_LINES = [(10**6 + i, line) for i, line in enumerate(_VECTORS)]

CASE_COUNTS = [
    *[
        (900, "XAA", "Europe", date(2024, 1, 23), n)
        for n in (None, nan, inf, -5.0, 7.0, 7.0)
    ],
    (901, "XAB", "europe", date(2024, 1, 23), 1000.0),
    (902, "XAC", "", date(2024, 1, 23), None),
    (903, "SUM_9", None, date(2024, 1, 23), 1000.0),
    (904, "XAD", "North America", date(2024, 1, 27), None),
]

VACCINATIONS = [
    *[(900, "ZZZ", date(2024, 1, 23), rate) for rate in (None, nan, -inf, 10.0, 10.0)],
    (900, "ZZZ", date(2019, 1, 1), nan),
    (901, "zzz", date(2019, 1, 2), 5.0),
]

SITE_URL = "http://odd.example/"
LISTING_URL_PREFIX = f"{SITE_URL}newsarchive.php?start="


def make_listing_page(*cells: str) -> str:
    """Build the HTML for a listing page with one table row per cell."""
    rows = "".join(f"<tr>{cell}</tr>" for cell in cells)
    return f"<table></table><table><tr><td><a href='./header'>Header</a></td></tr>{rows}</table>"


def make_article_page(date_text: str) -> str:
    """Build the HTML for an article page with ``date_text`` in its fourth div."""
    return f"<div><div></div><div></div><div>{date_text}</div><div>Story</div></div>"


_CELLS = [
    "<TD> Tom &amp; <b>Jerry</b>\n<A HREF=./a?x=1&amp;y=2>rise&#33;</A></TD>",
    "<td>no link</td>",
    "<td><a name='top'></a><a href='./ignored'>first link has no target</a></td>",
    "<td><a href='././b/../c'>dots<!-- <td>x</td> --><script>'<td>'</script></a><a href='d'></td>",
    "<td><a href='./newsarchive.php?start=12'>next</a></td>",
    "<td>outer<table><tr><td><p><a href=''>inner</td></tr></table></td>",
    "<td><a href='./lost'>say \"unclosed\", \\<br>then end",
]

_PAGES = [
    (
        f"{LISTING_URL_PREFIX}2100",
        FETCHED,
        make_listing_page("<td><a href='./old'>loses the tie</a></td>"),
    ),
    (f"{LISTING_URL_PREFIX}2100", FETCHED, make_listing_page(*_CELLS)),
    (
        f"{LISTING_URL_PREFIX}2100",
        EARLY,
        make_listing_page("<td><a href='./old'>fetched earlier</a></td>"),
    ),
    (f"{LISTING_URL_PREFIX}2100", LATE, None),
    (
        f"{LISTING_URL_PREFIX}2112",
        EARLY,
        make_listing_page("<td><a href='./old'>page is gone</a></td>"),
    ),
    (f"{LISTING_URL_PREFIX}2112", LATE, ""),
    (f"{LISTING_URL_PREFIX}2124", LATE, "<table></table><![if bad[ &#x; </ <"),
    (
        f"{LISTING_URL_PREFIX}02136",
        LATE,
        "<p>" * 5000 + make_listing_page("<td><a href='./deep'>deep</a></td>"),
    ),
    (
        f"{LISTING_URL_PREFIX}2148x",
        LATE,
        make_listing_page("<td><a href='./old'>not a listing</a></td>"),
    ),
    (f"{SITE_URL}a?x=1&y=2", EARLY, make_article_page("replaced")),
    (f"{SITE_URL}a?x=1&y=2", LATE, make_article_page(" 06-02-2024\r\n<i>10:00</i>")),
    (f"{SITE_URL}b/.c", EARLY, make_article_page("lost with the div")),
    (f"{SITE_URL}b/.c", LATE, "<div></div>"),
    (f"{SITE_URL}deep", LATE, make_article_page("")),
]

CRAWL_PAGES = [(10**6 + i, *page) for i, page in enumerate(_PAGES)]

ROWS_BY_TABLE = {
    "crawl_pages": CRAWL_PAGES,
    "fx_quotes": FX_QUOTES,
    "news_raw": NEWS_RAW,
    "phrase_lines": PHRASE_LINES,
    "mood_lines": MOOD_LINES,
    "vector_lines": VECTOR_LINES,
    "case_counts": CASE_COUNTS,
    "vaccinations": VACCINATIONS,
    "watch_countries": [("ZZZ", "Europe")],
    "macro_series": [(date(2024, 1, 27), nan, inf, 2.0)],
}
