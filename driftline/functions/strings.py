"""String expressions for headlines, labelled lines and ticker symbols."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    replace,
    substring_index,
    when,
)


def clean_text(text: Column | str) -> Column:
    """Remove line feeds and tabs without inserting spaces. Other whitespace is preserved."""
    return replace(replace(text, lit("\n")), lit("\t"))


def first_token(text: Column | str) -> Column:
    """Return the first token delimited by Unicode whitespace, or an empty string if none exists."""
    return regexp_extract(text, r"\P{IsWhite_Space}+", 0)


def split_at_last(text: Column, separator: str) -> tuple[Column, Column]:
    """Return the parts before and after the last separator; both are null if it is not found."""
    after = when(text.contains(separator), substring_index(text, separator, -1))
    return left(text, length(text) - length(after) - len(separator)), after


def ticker_symbol(ticker: Column | str) -> Column:
    """Strip the market suffix from a ticker: ``EURUSD=X`` becomes ``EURUSD``."""
    return substring_index(ticker, "=", 1)


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def series_name(ticker: Column | str) -> Column:
    """Return the name of a ticker's close price series: ``EURUSD=X`` becomes ``eurusd_close``."""
    return concat(lower_case(ticker_symbol(ticker)), lit("_close"))
