"""Jobs that derive the classifier's features from the mood corpus, for inspection and reuse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, posexplode, posexplode_outer, when

from driftline.plans.inputs import read_encoder, read_mood_tokens, read_word_vectors
from driftline.sources.lines import read_lines
from driftline.sources.output import Output
from driftline.sources.tables import read_table
from driftline.text import features
from driftline.text.corpus import within_token_limit
from driftline.text.encoders import SpanEncoder
from driftline.text.spans import MAX_TRAINING_TOKENS, encode_and_pool, split_into_spans
from driftline.text.vectors import DIMENSIONS, parse_vectors, infer_vector_dimensions


def token_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the vocabulary with each token's count, normalised form, prefix, suffix and shape."""
    documents = read_mood_tokens(spark, input_dir)
    return features.build_vocabulary(documents)


def approx_vocabulary_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct token attribute and n-gram counts per split, to size the hash tables."""
    documents = read_mood_tokens(spark, input_dir)
    return features.estimate_vocabulary_sizes(documents, "split_name")


def hashed_token_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the four token attributes per document using fixed-size feature hashing."""
    documents = read_mood_tokens(spark, input_dir)
    return features.count_hashed_features(documents, "line_id")


def context_ngrams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the bigrams and trigrams in every document."""
    documents = read_mood_tokens(spark, input_dir)
    return features.count_ngrams(documents, "line_id")


def import_word_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    text_file: str | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Import pretrained word vectors from text and return one row per vector component.

    Reads the lines from ``text_file`` if given. A valid line has exactly ``dimensions`` numbers,
    regardless of the header; pass 0 to infer the dimensions from the file. Writes ``word_vectors``,
    with one array per token, and the invalid lines to ``quarantine``.
    """
    if text_file:
        lines = read_lines(spark, text_file, "line_no")
    else:
        lines = read_table(spark, input_dir, "vector_lines")
    vectors, rejected = parse_vectors(
        lines, dimensions or infer_vector_dimensions(lines)
    )
    saved_vectors, _ = Output(spark, output_dir).tables(
        word_vectors=vectors, quarantine=rejected
    )
    return saved_vectors.select("token", posexplode("vector").alias("dim", "component"))


def _explode_components(pooled: DataFrame, count_col: str) -> DataFrame:
    # An inner explode makes the optimizer add an empty-array filter, which would recompute pooling.
    components = posexplode_outer("embedding").alias("dim", "component")
    return pooled.select("*", components).select(
        "line_id", "dim", count_col, "component"
    )


def pooled_word_vectors(
    spark: SparkSession, input_dir: str, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Embed every document by mean-pooling the word vectors of its in-vocabulary tokens.

    Set ``dimensions=0`` to infer the dimensions from the vector file.
    """
    documents = read_mood_tokens(spark, input_dir)
    pooled = read_word_vectors(spark, input_dir, dimensions).with_means(
        documents, ["line_id"]
    )
    return _explode_components(pooled, "n_known")


def _read_spans(spark: SparkSession, input_dir: str, max_tokens: int) -> DataFrame:
    documents = read_mood_tokens(spark, input_dir)
    # Null out the tokens instead of filtering on length: predicate pushdown would tokenise twice.
    tokens = when(within_token_limit(max_tokens), col("tokens"))
    return split_into_spans(documents.withColumn("tokens", tokens))


def corpus_spans(
    spark: SparkSession, input_dir: str, *, max_tokens: int = MAX_TRAINING_TOKENS
) -> DataFrame:
    """Split documents into overlapping spans that fit an encoder's input length.

    Train and dev documents with ``max_tokens`` or more tokens are dropped; 0 disables the limit.
    """
    span_text = array_join("tokens", " ").alias("span_text")
    spans = _read_spans(spark, input_dir, max_tokens)
    return spans.select(
        "line_id", "span_no", "split_name", "first_token", "n_tokens", span_text
    )


def span_encoding(
    spark: SparkSession,
    input_dir: str,
    *,
    encoder: SpanEncoder | None = None,
    transformer_dir: str | None = None,
    max_tokens: int = MAX_TRAINING_TOKENS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Run a frozen encoder over every span and mean-pool the embeddings per document.

    Pass any ``encoder``, or an ONNX transformer via ``transformer_dir``. The default encoder
    averages the pretrained word vectors; ``dimensions=0`` infers their size from the vector file.
    """
    encoder = encoder or read_encoder(spark, input_dir, transformer_dir, dimensions)
    pooled = encode_and_pool(
        _read_spans(spark, input_dir, max_tokens), encoder, ["line_id"]
    )
    return _explode_components(pooled, "n_spans")
