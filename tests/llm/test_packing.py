"""Tests for vector best-fit sequence packing under each capacity constraint."""

from fractions import Fraction
from operator import mul

import numpy as np
import pytest

from driftline.llm.packing import (
    PackingSpec,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from driftline.runtime import create_local_df
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [0, 1, 1, 1]),
        ({"rule": "dot"}, [0, 1, 1, 0]),
        ({"max_pieces": 2}, [0, 1, 1, 0]),
        ({"max_attention": 49}, [0, 1, 1, 1]),
        ({"max_pieces": 1}, [0, 1, 2, 3]),
    ],
)
def test_best_fit_matches_hand_computed_assignments(options, expected):
    # Before the last piece, the first sequence has room for three tokens and the second for one.
    sequence_ids, _ = best_fit(
        np.array([7, 5, 4, 1]), PackingSpec(max_tokens=10, **options)
    )
    assert sequence_ids.tolist() == expected


def test_attention_weight_and_limit_affect_assignments():
    def get_last_assignment(**options) -> int:
        return best_fit(np.array([7, 5, 4, 1]), PackingSpec(max_tokens=10, **options))[
            0
        ][-1]

    assert get_last_assignment(attention_weight=100) == 0
    assert best_fit(np.array([5, 5]), PackingSpec(max_attention=49))[0].tolist() == [
        0,
        1,
    ]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_no_capacity_is_exceeded(rule):
    spec = PackingSpec(max_tokens=512, max_pieces=6, max_attention=300**2, rule=rule)
    lengths = np.sort(np.random.default_rng(0).geometric(0.01, 2000).clip(1, 300))[::-1]
    sequence_ids, _ = best_fit(lengths, spec)
    loads = np.array([np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)])
    assert (loads.max(axis=1) <= spec.capacities).all()


def reference_best_fit(lengths: list[int], spec: PackingSpec) -> list[tuple[int, int]]:
    limits = spec.capacities.tolist()
    weights = (1, spec.piece_weight, spec.attention_weight)

    def utilization(pieces: list[int]) -> list[Fraction]:
        loads = sum(pieces), len(pieces), sum(length**2 for length in pieces)
        return list(map(Fraction, loads, limits))

    def cost(pieces: list[int], length: int) -> Fraction:
        if spec.rule == "norm":
            terms = [(1 - used) ** 2 for used in utilization([*pieces, length])]
        else:
            terms = map(
                lambda used, demand: (used - 1) * demand,
                utilization(pieces),
                utilization([length]),
            )
        return sum(map(mul, map(Fraction, weights), terms))

    sequences, placements = [], []
    for length in lengths:
        candidates = [
            i
            for i, sequence in enumerate(sequences)
            if max(utilization([*sequence, length])) <= 1
        ]
        sequence_id = min(
            ((cost(sequences[i], length), i) for i in candidates),
            default=[len(sequences)],
        )[-1]
        sequences += [[]] * (not candidates)
        placements.append((sequence_id, sum(sequences[sequence_id])))
        sequences[sequence_id].append(length)
    return placements


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_matches_reference_when_every_capacity_is_reached(rule):
    limits = {"max_tokens": 128, "max_pieces": 8, "max_attention": 4096}
    spec = PackingSpec(**limits, rule=rule, piece_weight=0.5, attention_weight=0.25)
    lengths = np.random.default_rng(1).geometric(0.06, 300).clip(1, 64)
    sequence_ids, offsets = best_fit(lengths, spec)
    assert list(zip(sequence_ids, offsets, strict=True)) == reference_best_fit(
        lengths.tolist(), spec
    )
    loads = np.array([np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)])
    assert (loads.max(axis=1) == spec.capacities).all()


def test_packing_drops_duplicate_and_null_ids(spark):
    rows = [
        (1, bytes(20)),
        (1, bytes(20)),
        (2, bytes(4)),
        (2, bytes(12)),
        (None, bytes(4)),
    ]
    spec = PackingSpec(max_tokens=4)
    pieces_df = split_into_pieces(
        create_local_df(spark, rows, "doc_id long, ids binary"), spec
    )
    packed_df = pack_pieces(pieces_df, spec).select(
        "doc_id", "piece", "length", "sequence_id", "offset"
    )
    assert collect_sorted_rows(packed_df) == [
        (1, 0, 4, 0, 0),
        (1, 1, 1, 1, 3),
        (2, 0, 3, 1, 0),
    ]


def test_pooled_packing_is_lossless_and_independent_of_partitioning(spark):
    token_ids = {
        doc_id: np.arange(doc_id, 2 * doc_id, dtype="<u4").tobytes()
        for doc_id in range(90)
    }
    tokens_df = create_local_df(
        spark, [*token_ids.items(), (90, None)], "doc_id long, ids binary"
    )
    spec = PackingSpec(max_tokens=32, max_attention=30**2)
    pieces_df = split_into_pieces(
        tokens_df.selectExpr("*", "1 as piece"), spec
    ).selectExpr("*", "1 as offset")
    packed_df = pack_pieces(pieces_df, spec, pool_size=40)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(3), spec, pool_size=40)
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = dict.fromkeys(token_ids, b"")
    for row in packed_df.orderBy("start").collect():
        restored[row.doc_id] += sequences[row.sequence_id].ids[4 * row.offset :][
            : 4 * row.length
        ]
    assert restored == token_ids
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 32 for row in sequences.values()
    )


def test_rejects_invalid_settings_and_oversized_pieces():
    for invalid_options in ({"rule": "first"}, {"max_pieces": 0}):
        with pytest.raises(ValueError):
            PackingSpec(**invalid_options)
    with pytest.raises(ValueError, match="longer than 2048"):
        best_fit(np.array([2049]), PackingSpec())
