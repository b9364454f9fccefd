"""Multi-keyword substring matching that avoids a cross join of texts and keywords."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
)

from driftline.operators.joins import salted_join
from driftline.scratch import materialize

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

# An automaton takes about 40 bytes per keyword character, so this is about 80 MB per worker.
MAX_BROADCAST_CHARACTERS = 2_000_000

# Above this many distinct keyword characters, filtering by character is not selective enough.
_MAX_ALPHABET_SIZE = 256


def match_keywords(
    texts: DataFrame,
    keywords: DataFrame,
    *,
    text_id: str,
    keyword_id: str,
    max_broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Return each row of ``texts`` with ``keyword_id``, once per ``keyword`` found in its ``txt``.

    Matches are literal, case-sensitive substrings and may overlap or occur inside a word. Keywords
    that fit within ``max_broadcast_characters`` are broadcast as an Aho-Corasick automaton, which
    avoids a shuffle. Otherwise, or if ``ahocorasick`` is not installed, candidate substrings of the
    texts are joined to the keywords. Both strategies are exact.
    """
    keywords = materialize(
        keywords.filter(col("keyword") != "").select("keyword", keyword_id)
    )
    total_size = F.sum(F.length("keyword") + F.length(keyword_id))
    size_by_length = dict(
        keywords.groupBy(F.length("keyword")).agg(total_size).collect()
    )
    if not size_by_length:
        return texts.withColumn(keyword_id, lit(None).cast("string")).filter(lit(False))
    if (
        ahocorasick is not None
        and sum(size_by_length.values()) <= max_broadcast_characters
    ):
        return texts.withColumn(keyword_id, explode(_match_with_automaton(keywords)))
    candidates = explode(_candidate_substrings(keywords, size_by_length)).alias(
        "keyword"
    )
    matches = salted_join(
        texts.select(text_id, candidates), keywords, ["keyword"], spread_by=[text_id]
    )
    return texts.join(matches, text_id).select(*texts.columns, keyword_id)


def _match_with_automaton(keywords: DataFrame) -> Column:
    ids_by_keyword: dict[str, list[str]] = {}
    for keyword, keyword_id in keywords.collect():
        ids_by_keyword.setdefault(keyword, []).append(keyword_id)
    automaton = ahocorasick.Automaton()
    for keyword, ids in ids_by_keyword.items():
        automaton.add_word(keyword, ids)
    automaton.make_automaton()
    broadcast_automaton = keywords.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf("array<string>")
    def find_keywords(texts: pa.Array) -> pa.Array:
        matches = (
            broadcast_automaton.value.iter(text or "") for text in texts.to_pylist()
        )
        matched_ids = [
            sorted({id_ for _, ids in hits for id_ in ids}) for hits in matches
        ]
        return pa.array(matched_ids, pa.list_(pa.string()))

    return find_keywords("txt")


def _candidate_substrings(keywords: DataFrame, lengths: Iterable[int]) -> Column:
    """Extract the distinct substrings of ``txt`` that fit the keywords' lengths and alphabet.

    For uppercase symbols this yields one or two per headline. The lookahead allows overlaps.
    """
    characters = explode(regexp_extract_all("keyword", lit("(?s)."), 0)).alias(
        "character"
    )
    alphabet = keywords.select(characters).distinct().take(_MAX_ALPHABET_SIZE + 1)
    escaped_chars = "".join(rf"\x{{{ord(row.character):x}}}" for row in alphabet)
    char_class = f"[{escaped_chars}]" if len(alphabet) <= _MAX_ALPHABET_SIZE else "."
    patterns = [lit(f"(?s)(?=({char_class}{{{length}}})).") for length in lengths]
    return array_distinct(
        concat(*[regexp_extract_all("txt", regex, 1) for regex in patterns])
    )
