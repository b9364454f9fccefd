"""Build fill-in-the-middle (FIM) examples (Bavarian et al., 2022) from framed texts.

Each example moves the middle of a text after its prefix and suffix, so that a left-to-right model
learns infilling. Split points and forms are derived deterministically from the seed and ``doc_id``.
Texts are framed once; splitting them for another epoch with a new seed then decompresses at most
two frames per text, regardless of its length. No shuffle is required.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    size,
    sort_array,
    substring,
    when,
)

from driftline.llm import frames
from driftline.llm.documents import null_to_empty

PLAIN_FORM = "plain"

# The order of prefix (0), middle (1) and suffix (2) in each form.
PART_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


@dataclass(frozen=True, kw_only=True)
class InfillSpec:
    """Sampling and marker settings for FIM examples.

    Attributes:
        seed: Seed for sampling split points and forms.
        percent: Percentage of texts transformed into FIM examples.
        spm_percent: Percentage of transformed texts that use suffix-prefix-middle (SPM) order.
        by_words: Whether to avoid splitting inside a run of letters.
        frame_bytes: Uncompressed bytes per frame. Bounds the cost of a split; examples are the same.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    prefix_marker: str = "<P>"
    middle_marker: str = "<M>"
    suffix_marker: str = "<S>"
    by_words: bool = True
    frame_bytes: int = frames.FRAME_BYTES

    def __post_init__(self):
        has_overlap = any(
            other.startswith(marker[shift:]) or marker[shift:].startswith(other)
            for (i, marker), (j, other) in product(enumerate(self.markers), repeat=2)
            for shift in range(i == j, max(len(marker), 1))
        )
        if has_overlap:
            raise ValueError(
                "markers must not be empty, and none may overlap itself or another"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The sentinel strings that precede the prefix, middle and suffix."""
        return self.prefix_marker, self.middle_marker, self.suffix_marker


def frame_documents(docs: DataFrame, spec: InfillSpec = InfillSpec()) -> DataFrame:
    """Return each row's ``doc_id``, its compressed text as ``framed``, and a ``has_marker`` flag.

    Null text is treated as empty. No other columns are read, and duplicate rows are kept.
    """
    text = null_to_empty("text")
    return docs.select(
        "doc_id",
        frames.frame_text(text, spec.frame_bytes, by_words=spec.by_words).alias(
            "framed"
        ),
        reduce(or_, map(text.contains, spec.markers)).alias("has_marker"),
    )


def build_infill_examples(
    framed_docs: DataFrame, spec: InfillSpec = InfillSpec()
) -> DataFrame:
    """Build one example per row of :func:`frame_documents`, which must have used the same markers.

    Each example has the unit count ``n``, its ``form``, the prefix and middle lengths in code
    points, and its frames as ``output``. Two split points sampled from 0 to n end the prefix and
    the middle; if they are equal, the middle is empty. A text stays plain, with null lengths, if it
    is not sampled, is empty, has no ``doc_id``, or contains a marker (which would prevent restoring
    it). Empty input gives empty output.
    """
    digest = sha2(concat(lit(f"{spec.seed}:"), col("doc_id").cast("string")), 256)
    random_ints = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    n, parts = col("n"), col("parts")
    is_sampled = (n > 0) & ~col("has_marker") & (random_ints[2] % 100 < spec.percent)
    fim_form = when(random_ints[3] % 100 < spec.spm_percent, "spm").otherwise("psm")
    is_fim = col("form") != PLAIN_FORM
    part_ends = [value % (n + 1) for value in random_ints[:2]]
    split_points = when(is_fim, sort_array(array(*part_ends))).otherwise(array())

    def concat_parts(part_order: tuple[int, ...]) -> Column:
        return concat(
            *[
                array_prepend(parts[i]["frames"], _marker_frame(spec, i))
                for i in part_order
            ]
        )

    output = _select_by_form(
        col("form"), map(concat_parts, PART_ORDERS.values()), parts[0]["frames"]
    )
    return (
        framed_docs.withColumns(
            {"digest": digest, "n": frames.count_units(col("framed"))}
        )
        .withColumn("form", when(is_sampled, fim_form).otherwise(PLAIN_FORM))
        .withColumn("parts", frames.split_frames(col("framed"), split_points))
        .select(
            "doc_id",
            "n",
            "form",
            when(is_fim, parts[0]["chars"]).alias("prefix_chars"),
            when(is_fim, parts[1]["chars"]).alias("middle_chars"),
            output.alias("output"),
        )
    )


def restore_original_frames(
    output: Column, form: Column, spec: InfillSpec = InfillSpec()
) -> Column:
    """Reconstruct the original text's frames using only an example's frames and form."""

    def restore_order(part_order: tuple[int, ...]) -> Column:
        positions = [
            array_position(output, _marker_frame(spec, i)).cast("int")
            for i in part_order
        ]
        spans = zip(
            part_order, positions, [*positions[1:], size(output) + 1], strict=True
        )
        parts = {
            i: F.slice(output, start + 1, stop - start - 1) for i, start, stop in spans
        }
        return concat(*[parts[i] for i in sorted(parts)])

    return _select_by_form(form, map(restore_order, PART_ORDERS.values()), output)


def _marker_frame(spec: InfillSpec, part_index: int) -> Column:
    return frames.constant_frame(spec.markers[part_index])


def _select_by_form(
    form: Column, fim_values: Iterable[Column], plain_value: Column
) -> Column:
    cases = [
        when(form == name, value)
        for name, value in zip(PART_ORDERS, fim_values, strict=True)
    ]
    return coalesce(*cases, plain_value)
