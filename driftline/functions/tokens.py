"""Expressions for tokenization and token feature extraction."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    mask,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from driftline.functions.strings import lower_case

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\P{IsWhite_Space}"


def tokenize(text: Column | str) -> Column:
    """Split text into runs of letters, marks and numbers, and single non-whitespace symbols.

    Null text yields an empty array.
    """
    return regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0)


def token_prefix(token: Column) -> Column:
    """Return the first character of the token."""
    return substring(token, 1, 1)


def token_suffix(token: Column) -> Column:
    """Return the last three characters, or the whole token if it is shorter."""
    return right(token, lit(3))


def token_shape(token: Column) -> Column:
    """Map letters to X or x and digits to d, capping runs at 4: ``Market2024`` -> ``Xxxxxdddd``."""
    unicode_shape = regexp_replace(token, r"[\p{L}&&\P{Lu}]", "x")
    unicode_shape = regexp_replace(unicode_shape, r"\p{Lu}", "X")
    unicode_shape = regexp_replace(unicode_shape, r"\p{Nd}", "d")
    # Masking is several times faster, but it matches the Unicode categories only for ASCII.
    ascii_shape = mask(token, lit("X"), lit("x"), lit("d"))
    shape = when(octet_length(token) == length(token), ascii_shape).otherwise(
        unicode_shape
    )
    return regexp_replace(shape, r"(?s)((.)\2{3})\2++", "$1")


def attribute_arrays(tokens: Column) -> dict[str, Column]:
    """Return the normalised form, prefix, suffix and shape of every token, as four arrays.

    Tokens contain no spaces, so case and shape are computed once per document instead of per token.
    """

    def transform_joined(func: Callable[[Column], Column]) -> Column:
        transformed = split(func(array_join(tokens, " ")), " ")
        return when(F.size(tokens) > 0, transformed).otherwise(tokens)

    return {
        "norm": transform_joined(lower_case),
        "prefix": transform(tokens, token_prefix),
        "suffix": transform(tokens, token_suffix),
        "shape": transform_joined(token_shape),
    }


def map_sliding_windows(
    values: Column, size: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``size`` consecutive array elements."""
    starts = F.slice(values, 1, greatest(F.size(values) - size + 1, lit(0)))
    return transform(
        starts,
        lambda first, i: combine(first, *[values[i + k] for k in range(1, size)]),
    )


def ngrams(tokens: Column, size: int) -> Column:
    """Return all n-grams of ``size`` consecutive tokens, joined by spaces."""
    return map_sliding_windows(tokens, size, partial(concat_ws, " "))


def run_lengths(sorted_values: Column) -> Column:
    """Count the occurrences of each distinct value in a sorted array, in array order."""
    end_or_null = transform(
        sorted_values,
        lambda v, i: when(~v.eqNullSafe(get(sorted_values, i + 1)), i + 1),
    )
    ends = array_compact(end_or_null)
    return array_compact(
        zip_with(ends, array_prepend(ends, 0), lambda end, start: end - start)
    )
