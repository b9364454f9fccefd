"""Jobs over an input directory's ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, sha2, size, when

from driftline.llm import merkle, sketches, vector_search
from driftline.llm.documents import read_input
from driftline.llm.exact_duplicates import exact_duplicates
from driftline.llm.frames import frames_sha256, decode_frames
from driftline.llm.infilling import (
    InfillSpec,
    frame_documents,
    build_infill_examples,
    restore_original_frames,
)
from driftline.llm.main_text import BlockRules, extract_main_text
from driftline.llm.minhash import MinHashSpec, near_duplicates
from driftline.llm.packing import PackingSpec, split_into_pieces, pack_pieces
from driftline.llm.piece_model import SentencePieceModel
from driftline.llm.ppm import ppm_scores, train_ppm
from driftline.llm.quality import QualityModel, QualitySpec, fit_quality_model
from driftline.llm.repeats import RepeatSpec, remove_repeats
from driftline.llm.token_store import TokenStore, write_token_store
from driftline.llm.tokens import (
    TokenizerFile,
    encode_documents,
    count_token_ids,
    resolve_tokenizer_path,
)
from driftline.llm.unigram import compute_unigram_scores
from driftline.runtime import run_concurrently
from driftline.sources.output import Output
from driftline.sources.tables import table_file_name, table_path

EOS_TOKEN_ID = 0

JUNK, TOXIC, CLEAN = range(3)

_N_FOLDS = 7
_HELD_OUT_FOLD = 2


def score_documents(
    spark: SparkSession, input_dir: str, *, order: int = 4
) -> DataFrame:
    """Score every document with a byte-level PPM model and with a unigram baseline.

    Both models train on six of seven folds; the remaining fold is flagged ``held_out``. Both treat
    a text as its lower-cased words plus an end-of-text marker, so ``score`` and ``base_score`` are
    comparable log10 probabilities.
    """
    docs = read_input(spark, input_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % _N_FOLDS == _HELD_OUT_FOLD
    train_docs = docs.filter(~is_held_out)
    baseline, scores = run_concurrently(
        spark,
        lambda: compute_unigram_scores(docs, train_docs),
        lambda: ppm_scores(docs, train_ppm(train_docs, order=order, fold=True)),
    )
    joined = baseline.join(scores, "doc_id")
    return joined.select("doc_id", is_held_out.alias("held_out"), *joined.columns[1:])


def read_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``labels`` as grades: 0 for junk, 1 for good-quality but toxic text, 2 for clean."""
    is_good_quality = col("quality") == 1
    toxic = col("toxic")
    grade = when(col("quality") == 0, JUNK).when(is_good_quality & (toxic == 1), TOXIC)
    labels = read_input(spark, input_dir, "labels")
    return labels.select(
        "doc_id", grade.when(is_good_quality & (toxic == 0), CLEAN).alias("grade")
    )


def grade_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
    spec: QualitySpec = QualitySpec(),
) -> DataFrame:
    """Predict each document's expected grade and flag those likely to reach ``min_grade``.

    Without ``model_dir``, a model is fitted to the labels and saved as ``quality_model``.
    """
    docs = read_input(spark, input_dir)
    if model_dir:
        model = QualityModel.from_table(spark.read.parquet(model_dir))
    else:
        model = fit_quality_model(docs, read_ratings(spark, input_dir), spec)
        Output(spark, output_dir).table("quality_model", model.as_table(spark))
    tail_probability = model.tail_probability("score", min_grade)
    return docs.select("doc_id", model.score("text").alias("score")).withColumns(
        {
            "expected_grade": model.expected_grade("score"),
            "tail_probability": tail_probability,
            "kept": tail_probability >= min_probability,
        }
    )


def sketch_sources(
    spark: SparkSession, input_dir: str, *, k: int = sketches.SKETCH_SIZE
) -> DataFrame:
    """Merge document sketches by source and estimate each source's distinct shingle count."""
    docs = read_input(spark, input_dir).select(
        "source", sketches.build_sketch("text", k).alias("sketch")
    )
    merged = sketches.merge_sketches(docs, ["source"], k)
    return merged.withColumn(
        "distinct_shingles", sketches.distinct_shingles("sketch", k)
    )


def find_exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicates after normalising whitespace, and mark one per group to keep."""
    return exact_duplicates(read_input(spark, input_dir))


def find_near_copies(
    spark: SparkSession,
    input_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.8,
) -> DataFrame:
    """Group near-duplicates by word shingle similarity, and mark one per group to keep."""
    spec = MinHashSpec(shingle_words=shingle_words, threshold=threshold)
    return near_duplicates(read_input(spark, input_dir), spec)


def store_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the wavelet-matrix store ``tokens`` and read back per-document counts and checksums."""
    tokenizer = TokenizerFile(
        tokenizer_file or resolve_tokenizer_path("byte_bpe_50k.json")
    )
    docs = read_input(spark, input_dir)
    path = Output(spark, output_dir).write(
        "tokens",
        lambda path: write_token_store(docs, tokenizer, path, end_id=EOS_TOKEN_ID),
    )
    summary_cols = count_token_ids("ids").alias("n_tokens"), crc32("ids").alias(
        "ids_crc32"
    )
    return TokenStore(spark, path).documents().select("doc_id", "start", *summary_cols)


def extract_articles(
    spark: SparkSession, input_dir: str, *, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_input(spark, input_dir, "pages")
    articles = pages.select(
        "page_id", "url", extract_main_text("html", rules).alias("text")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def round_trip_pieces(
    spark: SparkSession, input_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash the ids and decoded text."""
    model = SentencePieceModel(
        model_file or resolve_tokenizer_path("piece_bpe_32k.model")
    )
    encoded = model.encode("text", round_trip=True).alias("coded")
    ids = array_join(col("coded.ids").cast("array<string>"), ",")
    return (
        read_input(spark, input_dir)
        .select("doc_id", encoded)
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            sha2(ids, 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    spec: PackingSpec = PackingSpec(),
) -> DataFrame:
    """Tokenize documents, append EOS, and split them into pieces with an ``ids_crc32`` checksum."""
    tokenizer = TokenizerFile(
        tokenizer_file or resolve_tokenizer_path("word_bpe_49k.json")
    )
    pieces = split_into_pieces(encode_documents(docs, tokenizer, EOS_TOKEN_ID), spec)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def plan_sequences(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer_file: str | None = None,
    spec: PackingSpec = PackingSpec(),
) -> DataFrame:
    """Assign every document piece to a training sequence using best-fit bin packing."""
    pieces = tokenize_into_pieces(read_input(spark, input_dir), tokenizer_file, spec)
    return pack_pieces(pieces.drop("ids"), spec)


def measure_repeats(
    spark: SparkSession, input_dir: str, *, spec: RepeatSpec = RepeatSpec()
) -> DataFrame:
    """Report how much of each document duplicates earlier text, and hash the remaining text."""
    n_removed = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return remove_repeats(read_input(spark, input_dir), spec).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def search_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: float = 256,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each id divisible by ``query_every``.

    Components are quantised by multiplying by ``scale`` and rounding down; the search is exact on
    those integers. Self-matches are excluded. Writes the bit-sliced ``vector_index``.
    """
    quantised = vector_search.quantise(
        spark.read.parquet(table_path(input_dir, "embeddings")), scale
    )
    index = Output(spark, output_dir).table(
        "vector_index", vector_search.build_index(quantised)
    )
    return vector_search.search_top_k(
        index, quantised.filter(col("vec_id") % query_every == 0), k
    )


def draw_infill_examples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    frames_dir: str | None = None,
    write_texts: bool = False,
    spec: InfillSpec = InfillSpec(),
) -> DataFrame:
    """Build a fill-in-the-middle example per document, and hash it and the restored original.

    Writes the compressed ``framed_texts``, which a run with another seed can reuse via
    ``frames_dir``. With ``write_texts``, also writes the examples as a ``documents`` table.
    """
    store = Output(spark, output_dir)
    if frames_dir:
        framed = spark.read.parquet(frames_dir)
    else:
        framed = store.table(
            "framed_texts", frame_documents(read_input(spark, input_dir), spec)
        )
    examples = build_infill_examples(framed, spec)
    if write_texts:
        texts = examples.select("doc_id", "form", decode_frames("output").alias("text"))
        store.table(table_file_name("documents"), texts)
    restored = restore_original_frames(col("output"), col("form"), spec)
    digests = {
        "output_sha256": frames_sha256("output"),
        "restored_sha256": frames_sha256(restored),
    }
    return examples.withColumns(digests).drop("output")


def write_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    spec: merkle.ManifestSpec = merkle.ManifestSpec(),
) -> DataFrame:
    """Write the ``manifest``: the corpus's Merkle root and an inclusion proof per document."""
    manifest = merkle.build_manifest(read_input(spark, input_dir), spec)
    return Output(spark, output_dir).table("manifest", manifest)


def verify_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    manifest_dir: str,
    spec: merkle.ManifestSpec = merkle.ManifestSpec(),
) -> DataFrame:
    """Verify a copy of the documents against a stored manifest using their inclusion proofs.

    Writes ``verdicts`` (a result per manifest entry) and ``unlisted`` (rows not in the manifest).
    """
    docs = read_input(spark, input_dir)
    manifest = spark.read.parquet(manifest_dir)
    verdicts, _ = Output(spark, output_dir).tables(
        verdicts=merkle.verify_manifest(docs, manifest, spec).drop("proof"),
        unlisted=merkle.find_unlisted_documents(docs, manifest, spec),
    )
    return verdicts


JOBS = {
    job.__name__: job
    for job in (
        extract_articles,
        grade_documents,
        score_documents,
        sketch_sources,
        find_exact_copies,
        find_near_copies,
        measure_repeats,
        round_trip_pieces,
        store_tokens,
        plan_sequences,
        draw_infill_examples,
        search_vectors,
        write_manifest,
        verify_documents,
    )
}
