"""Tests for suffix radix sorting and substring deduplication."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm.repeats import (
    RepeatSpec,
    find_anchors,
    remove_repeats,
    without_repeats,
)
from driftline.llm.suffix_sort import find_anchor_runs, find_repeated_windows
from tests.llm import brute_force
from tests.llm.corpus import (
    PASSAGE,
    collect_by_doc_id,
    documents,
    random_text,
    make_dirty_documents,
)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff" * 30, b"a longer passage"])
    ),
    st.sampled_from([8, 9, 21, 40, 100]),
)
def test_identical_windows_share_bucket_and_anchor(parts, width):
    data = b"".join(parts).ljust(width)
    windows = [data[offset : offset + width] for offset in range(len(data) - width + 1)]
    first_offsets = np.array(list(map(windows.index, windows)))
    array = np.frombuffer(data, np.uint8)
    starts = np.arange(len(windows))
    assert np.array_equal(
        find_repeated_windows(array, starts, width)[starts], first_offsets < starts
    )
    anchors, _, sizes, _ = find_anchor_runs(array, starts, width)
    assert np.array_equal(
        np.repeat(anchors, sizes), np.repeat(anchors, sizes)[first_offsets]
    )


def test_anchor_runs_are_independent_of_row_order_and_batching_on_retry():
    batch = pa.record_batch(
        {"doc_id": [0, 1, 2], "text": [random_text(0, 9000), "", "ha " * 30_000]}
    )

    def sorted_runs(batches) -> pa.Table:
        anchors = pa.Table.from_batches(find_anchors(100, batches))
        return anchors.sort_by([("doc_id", "ascending"), ("start", "ascending")])

    assert (
        sorted_runs([batch])
        == sorted_runs([batch.take([2, 1, 0])])
        == sorted_runs([batch[:1], batch[1:2], batch[2:]])
    )


@pytest.mark.parametrize(
    ("width", "group_windows"), [(100, 2000), (20, 50), (100, 1 << 20)]
)
def test_frequent_passages_are_removed_for_any_group_size(spark, width, group_windows):
    rng = random.Random(width)
    parts = [
        PASSAGE,
        PASSAGE[:100],
        PASSAGE[30:200],
        "ha " * 34,
        "x" * 101,
        *map(str, range(9)),
    ]
    texts = ["".join(rng.choices(parts, k=4)) for _ in range(900)] + ["é" * 150_000]
    masks = brute_force.repeated_byte_masks(dict(enumerate(texts)), width)
    spec = RepeatSpec(min_bytes=width, group_windows=group_windows)
    assert collect_by_doc_id(
        remove_repeats(documents(spark, texts), spec), "spans"
    ) == {
        doc_id: [run.span() for run in re.finditer(b"\1+", mask)]
        for doc_id, mask in masks.items()
    }


def test_match_requires_full_window_within_one_document(spark):
    text = random_text(0, 40).encode("ascii", "ignore").decode()[:150]
    texts = [text[:60], text[60:], text, f"!{text[:99]}!", f"?{text[:100]}?"]
    deduplicated = collect_by_doc_id(remove_repeats(documents(spark, texts)), "kept")
    assert [deduplicated[doc_id].decode() for doc_id in range(5)] == [*texts[:4], "??"]


def test_finds_thousands_of_spans_in_long_document(spark):
    text = "".join(
        f"<{seed} {random_text(-seed, 30)} {seed}>{PASSAGE}"
        for seed in range(10, 10_010)
    )
    (spans,) = collect_by_doc_id(
        remove_repeats(documents(spark, [text])), "spans"
    ).values()
    assert len(spans) == 9999


def test_drops_multibyte_character_split_by_span_boundary(spark):
    # The two accented characters share their first UTF-8 byte.
    docs = documents(spark, [f"{PASSAGE}é one", f"{PASSAGE}è two"])
    assert collect_by_doc_id(without_repeats(docs), "text")[1] == " two"


def test_preserves_extra_columns_of_dirty_rows(spark):
    stripped_df = without_repeats(make_dirty_documents(spark))
    assert stripped_df.columns == make_dirty_documents(spark).columns
    assert collect_by_doc_id(stripped_df, "text", "spans") == {
        0: (PASSAGE, "x"),
        1: ("", "x"),
        2: (None, None),
        3: ("the greater text", "x"),
        4: ("", ""),
    }
