"""Score document quality with an ordinal regression trained on hashed text features and ratings."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    nanvl,
    negative,
    xxhash64,
)

from driftline.llm.batches import byte_slices, split_batches_by_bytes
from driftline.llm.documents import select_unique_id_texts, null_to_empty
from driftline.llm.ordinal import fit_cumulative_link
from driftline.llm.ragged import (
    GOLDEN_GAMMA,
    to_list_array,
    sliding_uint64,
    from_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
)
from driftline.llm.words import hash_strings, split_words
from driftline.runtime import create_local_df
from driftline.scratch import temporary_table

HASH_BITS = 20

_MODEL_SCHEMA = "grades array<double>, thresholds array<double>, weights binary"
_EXAMPLE_SCHEMA = "draw long, grade double, slots array<int>, values array<float>"
_MAX_SHAPE_LENGTH = 15
_STEM_BYTES = (4, 5, 6)

# Word shapes map lowercase letters, uppercase letters, digits and non-ASCII bytes to a class each.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"\x80" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True, kw_only=True)
class QualitySpec:
    """Training configuration for the quality model.

    Training uses up to ``max_examples`` untruncated rated documents, sampled by a hash of their
    IDs. A feature is selected if it occurs in at least ``min_examples`` documents and its
    information gain exceeds the Bayesian information criterion (BIC) penalty; there is no limit on
    how many features qualify. The sample is then capped at ``max_features`` total occurrences of
    the selected features. The ``l2`` penalty is reduced for features that are much more frequent on
    one side of a threshold. Feature selection and the reduced penalty both keep noise from
    overwhelming the few informative words.
    """

    max_examples: int = 10_000
    max_features: int = 5_000_000
    min_examples: int = 3
    l2: float = 1e-6
    tolerance: float = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them, and feature weights.

    The scoring methods return column expressions. Each row is scored independently on its full
    text, null text is treated as empty, and other columns are unaffected.
    """

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the latent score used by the other predictions, or 0 for a text with no words."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def latent_score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_batches:
                for row_slice in byte_slices(texts):
                    slots, values, offsets = hashed_features(texts[row_slice])
                    yield pa.array(
                        segment_sums(broadcast_weights.value[slots] * values, offsets)
                    )

        # Mark as nondeterministic so the optimiser does not re-evaluate the UDF in filters.
        return latent_score.asNondeterministic()(null_to_empty(text))

    def tail_probability(self, score: Column | str, grade: float) -> Column:
        """Return the probability of ``grade`` or higher, or 1 if the model has no ratings."""
        n_below = sum(known_grade < grade for known_grade in self.grades)
        if n_below in (0, len(self.grades)):
            return lit(float(n_below == 0))
        return 1 / (1 + exp(negative(score) + self.thresholds[n_below - 1]))

    def expected_grade(self, score: Column | str) -> Column:
        """Return the expected grade, or null if the model has no ratings."""
        expected = lit(self.grades[0] if self.grades else None).cast("double")
        for lower, upper in zip(self.grades, self.grades[1:], strict=False):
            expected += (upper - lower) * self.tail_probability(score, upper)
        return expected

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame for storage."""
        row = (self.grades, self.thresholds, self.weights.astype("<f4").tobytes())
        return create_local_df(spark, [row], _MODEL_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "QualityModel":
        """Load a model serialised by :meth:`as_table`."""
        row = table.first()
        return cls(
            tuple(row.grades), tuple(row.thresholds), np.frombuffer(row.weights, "<f4")
        )


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, spec: QualitySpec = QualitySpec()
) -> QualityModel:
    """Fit a model to ``ratings``, which label each ``doc_id`` with a discrete numeric ``grade``.

    ``docs`` follows the identity rules of :mod:`driftline.llm.documents`. If a document has several
    ratings, the lowest is used. Null ratings and ratings with no matching document are ignored. If
    there is only one distinct grade, the model predicts it for every text.
    """
    texts = select_unique_id_texts(docs)
    sample_key = xxhash64("doc_id").alias("draw")
    grade = nanvl(F.min(col("grade").cast("double")), lit(None)).alias("grade")
    labels = (
        ratings.groupBy("doc_id").agg(grade).dropna().join(texts, "doc_id", "left_semi")
    )
    sampled_labels = broadcast(labels.orderBy(sample_key).limit(spec.max_examples))
    examples = texts.join(sampled_labels, "doc_id").select(sample_key, "grade", "text")
    sample = _collect_features(examples, spec)

    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    thresholds = np.zeros(0)
    if len(grades) > 1:
        slots, values, offsets = _flatten_features(sample)
        used_slots, columns = np.unique(slots, return_inverse=True)
        scale = _log_count_ratios(columns, offsets, levels)
        features = columns, values * scale[columns], offsets
        coefficients, thresholds = fit_cumulative_link(
            features, levels, spec.l2, spec.tolerance
        )
        weights[used_slots] = coefficients * scale
    return QualityModel(tuple(grades.tolist()), tuple(thresholds.tolist()), weights)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features as hash slots, values and per-text offsets.

    Each word contributes three kinds of feature:

    - The normalised word, lowercased and stripped of surrounding punctuation.
    - Its stems (the first four, five and six normalised bytes), which generalise to unseen
      inflections.
    - Its shape: the classes of its first and last characters, its length, and whether it repeats
      the previous word.

    Each value is the square root of the slot's count divided by the text's word count.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    text_ids = offsets_to_segment_ids(offsets)
    codes = encoded.indices.to_numpy()
    is_repeat = np.ones(len(codes), bool)
    is_repeat[find_run_offsets(codes, text_ids)[:-1]] = False

    normalised = pc.ascii_trim(pc.ascii_lower(encoded.dictionary), string.punctuation)
    base_keys = text_ids << HASH_BITS
    keys = [
        base_keys
        | _hashes_to_slots(_hash_word_shapes(encoded.dictionary))[codes] ^ is_repeat
    ]
    keys += [
        base_keys | slots[codes]
        for slots in (
            _hashes_to_slots(hash_strings(normalised)),
            *_iter_stem_slots(normalised),
        )
    ]
    keys = np.sort(np.concatenate([key_array[key_array >= 0] for key_array in keys]))

    runs = find_run_offsets(keys)
    text_ids = keys[runs[:-1]] >> HASH_BITS
    slots = keys[runs[:-1]] & (1 << HASH_BITS) - 1
    values = np.sqrt(np.diff(runs) / np.diff(offsets)[text_ids], dtype=np.float32)
    return (
        slots.astype(np.int32),
        values,
        np.searchsorted(text_ids, np.arange(len(offsets))),
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - HASH_BITS).view(np.int64)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = from_binary_array(words)
    first = _BYTE_CLASSES[data[offsets[:-1]]]
    last = _BYTE_CLASSES[data[offsets[1:] - 1]]
    lengths = np.minimum(np.diff(offsets), _MAX_SHAPE_LENGTH).astype(np.uint64)
    return mix64(first << 16 | last << 8 | lengths)


def _iter_stem_slots(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield the words' hash slots for each stem length, with -1 for words that are too short."""
    data, offsets = from_binary_array(words)
    prefixes = sliding_uint64(np.pad(data, (0, 1)))[offsets[:-1]]
    for n_bytes in _STEM_BYTES:
        slots = _hashes_to_slots(mix64((prefixes >> 64 - 8 * n_bytes) + GOLDEN_GAMMA))
        yield np.where(np.diff(offsets) >= n_bytes, slots, -1)


def _collect_features(examples: DataFrame, spec: QualitySpec) -> pa.Table:
    """Collect the examples' informative features in ``draw`` order, up to ``max_features``."""
    with temporary_table(examples.mapInArrow(_featurise, _EXAMPLE_SCHEMA)) as features:
        selected = features.mapInArrow(
            partial(_filter_slots, _select_informative_slots(features, spec)),
            _EXAMPLE_SCHEMA,
        )
        sizes = (
            selected.select("draw", F.size("slots").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        excess_keys = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"]) > spec.max_features
        ]
        capped = (
            selected.filter(col("draw") < int(excess_keys[0]))
            if len(excess_keys)
            else selected
        )
        return capped.toArrow().sort_by("draw")


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        yield _build_feature_batch(batch, *hashed_features(batch["text"]))


def _filter_slots(
    wanted: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slot_mask = np.zeros(1 << HASH_BITS, bool)
    slot_mask[wanted] = True
    for batch in batches:
        slots, values, offsets = _flatten_features(batch)
        indices = np.flatnonzero(slot_mask[slots])
        yield _build_feature_batch(
            batch, slots[indices], values[indices], np.searchsorted(indices, offsets)
        )


def _build_feature_batch(
    batch: pa.RecordBatch, slots: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    list_columns = {
        "slots": to_list_array(slots, offsets),
        "values": to_list_array(values, offsets),
    }
    return pa.record_batch(
        {"draw": batch["draw"], "grade": batch["grade"]} | list_columns
    )


def _flatten_features(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slots, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("slots", "values")
    )
    return (
        slots,
        values,
        lengths_to_offsets(pc.list_value_length(rows["slots"]).to_numpy()),
    )


def _select_informative_slots(examples: DataFrame, spec: QualitySpec) -> list[int]:
    """Return the slots whose information gain about the grade exceeds the BIC penalty.

    The result collected to the driver is bounded by the size of the hash table.
    """
    grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
    if len(grade_counts) < 2:
        return []

    def entropy(counts: list[Column]) -> Column:
        total = greatest(sum(counts), lit(1))
        return sum(count * log(total / greatest(count, lit(1))) for count in counts)

    present = [count_if(col("grade") == grade) for grade in grade_counts]
    absent = [
        size - count for size, count in zip(grade_counts.values(), present, strict=True)
    ]
    n_examples = sum(grade_counts.values())
    baseline_entropy = sum(
        size * math.log(n_examples / size) for size in grade_counts.values()
    )
    bic_penalty = (len(grade_counts) - 1) / 2 * math.log(n_examples)
    informative_slots = (
        examples.select("grade", explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(
            (entropy(present) + entropy(absent)).alias("doubt"),
            F.count("*").alias("count"),
        )
        .filter(
            (col("count") >= spec.min_examples)
            & (col("doubt") < baseline_entropy - bic_penalty)
        )
    )
    return informative_slots.select("slot").toArrow()["slot"].to_pylist()


def _log_count_ratios(
    columns: np.ndarray, offsets: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return each feature's maximum absolute log-count ratio across all grade thresholds.

    Scaling a feature by this ratio sets the width of its weight's prior (Wang and Manning, 2012).
    """
    entry_levels = np.repeat(levels, np.diff(offsets))
    ratios = []
    for level in range(levels.max()):
        freq_below = np.bincount(columns, entry_levels <= level) / np.sum(
            levels <= level
        )
        freq_above = np.bincount(columns, entry_levels > level) / np.sum(levels > level)
        ratios.append(
            np.log((freq_below + 1 / len(levels)) / (freq_above + 1 / len(levels)))
        )
    return np.abs(ratios).max(axis=0)
