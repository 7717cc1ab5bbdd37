"""Predefined corpus jobs over the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``benchmark``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    language_model,
    lexical,
    lines,
    mixing,
    near_duplicates,
    negatives,
    pieces,
    quality,
    search,
    token_counts,
    token_files,
    toxicity,
)
from skyledger.llm.vectors import quantise
from skyledger.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1
DECISION_THRESHOLD = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased as ``label``, from the labels table."""
    return table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the greedily matched word pieces and out-of-vocabulary words in each document."""
    vocabulary = token_counts.read_vocabulary(resolve_tokenizer_path(PIECE_MODEL))
    counts_df = token_counts.with_token_counts(
        table(spark, data_dir, "documents"), vocabulary
    )
    return counts_df.select("doc_id", "n_tokens", "n_unknown")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, with components quantised to steps of 1/64."""
    vectors = table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantise(F.col("embedding"), 64)
    )
    return search.top_k(vectors, is_query=F.col("vec_id") % 20 == 0, k=20)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return tokenise_documents(table(spark, data_dir, "documents"))


def tokenise_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_pieces``, ``piece_ids`` and ``lossless``, which is true if the text round-trips."""
    encoded = pieces.encode_and_decode(
        docs, pieces.PieceModel.read(resolve_tokenizer_path(PIECE_MODEL))
    )
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    n_pieces = F.size("piece_ids").cast("long")
    return encoded.select(
        "doc_id", n_pieces.alias("n_pieces"), "piece_ids", lossless.alias("lossless")
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    return lines.remove_boilerplate(table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a quarter of the labels from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    length_bucket = "floor(log2(n_chars + 1))"
    model = quality.fit_quality(
        docs,
        labels(spark, data_dir, "quality").filter(~held_out),
        metadata=[length_bucket],
    )
    return _select_predictions(model.score(docs), held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    return mixing.solve_mix(
        table(spark, data_dir, "documents"), mixing.cycling_weights(SOURCE_WEIGHTS)
    ).report()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts that share 85% of their three-word shingles."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.near_duplicate_groups(
        table(spark, data_dir, "documents"), similarity
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, resolve_tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with evidence, holding out a third of the labels from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    model = toxicity.fit_toxicity(
        docs, labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, "evidence")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained with a tenth of the corpus held out."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=10, fold=0)
    model = language_model.fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.lexicon.total).cast("long")
    scored = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": train_tokens}
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training triples using every 100th row of ``embeddings`` as an anchor."""
    return build_training_triples(table(spark, data_dir, "embeddings"))


def build_training_triples(vectors: DataFrame) -> DataFrame:
    """For every 100th vector and its top five matches, mine ten negatives with other labels at 30-90% of their score.

    Components are quantised to steps of 1/256.
    """
    quantised = vectors.withColumn("embedding", quantise(F.col("embedding"), 256))
    return negatives.mine_hard_negatives(
        quantised, is_anchor=F.col("vec_id") % 100 == 0
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each ``benchmark`` item."""
    return lexical.build_index(table(spark, data_dir, "documents")).search(
        table(spark, data_dir, "benchmark"), k=50
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
