"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
input tables. Its result is written to Parquet and read back as the next stage's ``docs``, so losing
an executor requires recomputing at most part of one stage.

All stages except the last preserve their input columns, regardless of name. Every stage follows the
ID rules of :mod:`driftline.llm.documents`: rows with a null ``doc_id`` are dropped, and the rest
are deduplicated by ``doc_id``. Null texts are treated as empty, texts are never truncated, ties are
broken by the smallest ID, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from driftline.cli import main
from driftline.llm.documents import deduplicate_by_id, read_input
from driftline.llm.exact_duplicates import exact_duplicates
from driftline.llm.id_filter import drop_ids
from driftline.llm.jobs import CLEAN, tokenize_into_pieces, read_ratings
from driftline.llm.minhash import near_duplicates
from driftline.llm.packing import pack_pieces
from driftline.llm.quality import fit_quality_model
from driftline.llm.repeats import without_repeats
from driftline.scratch import scratch_scope
from driftline.sources.output import Output


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely to be clean than junk or toxic.

    The quality model is trained on the labelled documents in the input directory. If there are no
    labels, all documents are kept.
    """
    model = fit_quality_model(read_input(spark, sf_dir), read_ratings(spark, sf_dir))
    return deduplicate_by_id(docs).filter(
        model.tail_probability(model.score("text"), CLEAN) >= 0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text. At most one empty document is kept."""
    return _without(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles).

    Documents with empty text are kept.
    """
    return _without(docs, near_duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte passage and recompute ``n_chars``.

    Documents left empty are dropped, as they have no training value. ``n_chars`` keeps its data
    type and is only recomputed if it is an ``int`` or ``bigint`` column.
    """
    stripped_df = without_repeats(docs).filter(length("text") > 0)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    is_integer = n_chars_type in ("int", "bigint")
    return (
        stripped_df.withColumn("n_chars", length("text").cast(n_chars_type))
        if is_integer
        else stripped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its ``ids``.

    An empty text is encoded as just the end-of-text token. Use
    :func:`driftline.llm.packing.assemble_sequences` to convert the result to one row per sequence.
    """
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality", keep_clean),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("passage_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each result under its name, and return the last."""
    output = Output(spark, output_dir)
    docs = read_input(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs


def _without(
    docs: DataFrame, flag_duplicates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    with scratch_scope(docs.sparkSession) as materialize:
        duplicate_ids = materialize(
            flag_duplicates(docs).filter(~col("kept")).select("doc_id")
        )
    return drop_ids(deduplicate_by_id(docs), duplicate_ids)


if __name__ == "__main__":
    main(jobs={"run": run}, name="corpus_pipeline.py")
