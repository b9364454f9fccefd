"""Tests for text framing and fill-in-the-middle examples against a string-based reference."""

import hashlib
import io
import re
from dataclasses import replace

import pytest
import zstandard
from pyspark.sql.functions import array, col, lit

from driftline.llm import frames, jobs
from driftline.llm.infilling import (
    InfillSpec,
    frame_documents,
    build_infill_examples,
    restore_original_frames,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    make_dirty_documents,
)

# Synthetic texts containing sentinel markers or near matches.
SENTINEL_TEXTS = [
    "a<P>b",
    "<S>",
    "x <M> y",
    "<P",
    "<<S",
    "M><",
    "<p> <s>",
    "a<" * 9,
    "S>" * 9,
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_example(
    doc_id: int | None, text: str, spec: InfillSpec = InfillSpec()
) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text) if spec.by_words else list(text)
    digest = sha256(f"{spec.seed}:{doc_id}")
    random_ints = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    is_ineligible = (
        doc_id is None or not text or any(marker in text for marker in spec.markers)
    )
    if is_ineligible or random_ints[2] % 100 >= spec.percent:
        return len(units), "plain", None, None, text
    low, high = sorted(value % (len(units) + 1) for value in random_ints[:2])
    parts = ["".join(span) for span in (units[:low], units[low:high], units[high:])]
    marked_parts = dict(zip("pms", map(str.__add__, spec.markers, parts), strict=True))
    form = "spm" if random_ints[3] % 100 < spec.spm_percent else "psm"
    return (
        len(units),
        form,
        len(parts[0]),
        len(parts[1]),
        "".join(map(marked_parts.get, form)),
    )


def test_job_hashes_each_example_and_its_restored_text(spark, corpus, tmp_path):
    examples = {
        doc_id: reference_example(doc_id, text) for doc_id, text in corpus.texts.items()
    }
    result_df = jobs.draw_infill_examples(
        spark, corpus.folder, str(tmp_path), write_texts=True
    )
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == {
        doc_id: (*metadata, sha256(output), sha256(corpus.texts[doc_id]))
        for doc_id, (*metadata, output) in examples.items()
    }
    assert {example[1] for example in examples.values()} == {"plain", "psm", "spm"}
    written_texts = collect_by_doc_id(
        spark.read.parquet(f"{tmp_path}/documents.parquet"), "text"
    )
    assert written_texts == {
        doc_id: example[-1] for doc_id, example in examples.items()
    }

    spec = InfillSpec(seed=2)
    frames_dir = f"{tmp_path}/framed_texts"
    rerun_df = jobs.draw_infill_examples(
        spark, "not read", frames_dir=frames_dir, spec=spec
    )
    assert collect_by_doc_id(rerun_df, "output_sha256") == {
        doc_id: sha256(reference_example(doc_id, text, spec)[-1])
        for doc_id, text in corpus.texts.items()
    }


@pytest.mark.parametrize(
    "spec",
    [
        InfillSpec(frame_bytes=4, percent=100, spm_percent=50),
        InfillSpec(frame_bytes=7, by_words=False, middle_marker="<|middle|>"),
    ],
    ids=["words", "characters"],
)
def test_frame_boundaries_inside_words_and_characters_do_not_affect_output(spark, spec):
    texts = [*EDGE_CASE_TEXTS[:-1], *SENTINEL_TEXTS, "é" * 9, "ab"] * 8
    examples_df = build_infill_examples(
        frame_documents(documents(spark, texts), spec), spec
    )
    restored = frames.decode_frames(
        restore_original_frames(col("output"), col("form"), spec)
    )
    decoded_df = examples_df.withColumns(
        {"output": frames.decode_frames("output"), "restored": restored}
    )
    assert collect_by_doc_id(decoded_df, *decoded_df.columns[1:]) == {
        doc_id: (*reference_example(doc_id, text or "", spec), text or "")
        for doc_id, text in enumerate(texts)
    }


def test_split_decompresses_only_frames_containing_split_points(spark):
    framed_df = documents(spark, ["a b c d e f "]).select(
        frames.frame_text("text", 4).alias("text")
    )
    # Deliberately corrupt the first and last frames so that decompressing them would fail.
    corrupted_frames = array(lit(b"first"), col("text.frames")[1], lit(b"last"))
    parts = frames.split_frames(
        col("text").withField("frames", corrupted_frames), lit([5, 7])
    )
    prefix, middle, suffix = framed_df.select(parts).first()[0]
    assert (prefix.frames[0], suffix.frames[-1]) == (b"first", b"last")
    assert [zstandard.decompress(frame) for frame in middle.frames] == [b" d"]
    assert (prefix.chars, middle.chars, suffix.chars) == (5, 2, 5)


def test_example_frames_form_a_single_zstandard_stream(spark):
    text = random_text(5, 500)
    spec = InfillSpec(frame_bytes=256, percent=100)
    example = build_infill_examples(
        frame_documents(documents(spark, [text]), spec), spec
    ).first()
    stream = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(b"".join(example.output))
    )
    assert len(example.output) > 10
    assert stream.read().decode() == reference_example(0, text, spec)[-1]


def test_builds_one_example_per_dirty_row_without_shuffle(spark, capsys):
    examples_df = build_infill_examples(frame_documents(make_dirty_documents(spark)))
    decoded_df = examples_df.withColumn("output", frames.decode_frames("output"))
    rows = make_dirty_documents(spark).select("doc_id", "text").collect()
    expected = [
        (doc_id, *reference_example(doc_id, text or "")) for doc_id, text in rows
    ]
    assert list(map(tuple, decoded_df.collect())) == expected
    decoded_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("marker", ["", "<S>", "<S>x", "x<", "aba", "S"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="overlap"):
        replace(InfillSpec(), prefix_marker=marker)
