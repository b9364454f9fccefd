"""Tests for the corpus pipeline stages, individually and end to end."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from driftline.llm.documents import read_input
from driftline.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    random_text,
    make_dirty_documents,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    packed = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).toPandas()
    paths = [
        f"{sample_dir}/documents.parquet",
        *[tmp_path / name for name in STAGES][:-1],
    ]
    tables = [pd.read_parquet(path).set_index("doc_id").sort_index() for path in paths]
    docs, filtered, exact_deduped, near_deduped, passage_deduped = tables
    assert all(table.dtypes.equals(docs.dtypes) for table in tables)

    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    retention_rates = (
        labels.doc_id.isin(filtered.index)
        .groupby([labels.quality, labels.toxic])
        .mean()
    )
    assert retention_rates[1, 0] >= 0.99 and retention_rates.drop((1, 0)).max() <= 0.05
    assert filtered.equals(docs.loc[filtered.index])
    is_duplicate = filtered.text.str.replace(
        r"[\x20\x09-\x0D]+", " ", regex=True
    ).duplicated()
    assert exact_deduped.equals(filtered[~is_duplicate])
    groups = brute_force.find_near_duplicates(exact_deduped.text.to_dict(), 5)
    assert near_deduped.equals(
        exact_deduped[[groups[doc_id][2] for doc_id in exact_deduped.index]]
    )

    expected_texts = {}
    for doc_id, mask in brute_force.repeated_byte_masks(
        near_deduped.text.to_dict(), 100
    ).items():
        data = np.frombuffer(near_deduped.text[doc_id].encode(), np.uint8)
        expected_texts[doc_id] = (
            np.where(mask, 0xFF, data).tobytes().decode(errors="ignore")
        )
    assert passage_deduped.text.to_dict() == {
        doc_id: text for doc_id, text in expected_texts.items() if text
    }
    assert (
        passage_deduped.n_chars.equals(passage_deduped.text.str.len())
        and passage_deduped.n_chars.sum() < near_deduped.n_chars.sum()
    )

    token_bytes = packed.sort_values("piece").groupby("doc_id").ids.agg(b"".join)
    expected_ids = [
        ids + [0]
        for ids in reference_token_ids("word_bpe_49k.json", passage_deduped.text)
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in token_bytes] == expected_ids


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [0, 1, 2, 3, 4]),
        ("exact_dedup", [0, 2, 3]),
        ("near_dedup", [0, 2, 3, 4]),
        ("passage_dedup", [0, 3]),
        ("packing", [0, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_dirty_and_empty_input(spark, tmp_path, name, kept):
    input_dir = write_corpus(tmp_path, {}).folder
    docs_df = make_dirty_documents(spark)
    result_df = STAGES[name](spark, docs_df, input_dir)
    assert sorted(row.doc_id for row in result_df.collect()) == kept
    assert result_df.dtypes == docs_df.dtypes or name == "packing"
    assert STAGES[name](spark, documents(spark, []), input_dir).collect() == []


def test_stages_process_megabyte_text_without_truncation(spark, tmp_path):
    long_text = random_text(1, 150_000)
    input_dir = write_corpus(tmp_path, {}).folder
    texts = [
        long_text,
        long_text.replace(" ", "\n"),
        f"{long_text} more",
        f"{random_text(2, 100)}|{long_text[-300:]}",
    ]
    docs_df = documents(spark, texts).withColumn("n_chars", lit("not a count"))
    stage_outputs = []
    for stage in STAGES.values():
        docs_df = materialize(stage(spark, docs_df, input_dir))
        stage_outputs.append(docs_df.toPandas().sort_values("doc_id"))
    *filtered, packed = stage_outputs
    assert [list(output.doc_id) for output in filtered] == [
        [0, 1, 2, 3],
        [0, 2, 3],
        [0, 3],
        [0, 3],
    ]
    assert list(filtered[-1].text) == [long_text, f"{random_text(2, 100)}|"]
    assert set(filtered[-1].n_chars) == {"not a count"}
    token_counts = [
        len(ids) + 1
        for ids in reference_token_ids("word_bpe_49k.json", filtered[-1].text)
    ]
    assert list(packed.groupby("doc_id").length.sum()) == token_counts


def test_quality_stage_generalizes_to_held_out_labels(spark, tmp_path):
    source_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = pd.read_parquet(source_dir / "labels.parquet")
    held_out = labels[labels.doc_id % 4 == 0]
    labels.drop(held_out.index).to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    filtered_df = STAGES["quality"](
        spark, read_input(spark, str(tmp_path)), str(tmp_path)
    )
    is_kept = held_out.doc_id.isin(filtered_df.select("doc_id").toPandas().doc_id)
    retention_rates = is_kept.groupby([held_out.quality, held_out.toxic]).mean()
    assert retention_rates[1, 0] >= 0.99 and retention_rates.drop((1, 0)).max() <= 0.05
