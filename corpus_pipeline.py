"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenise raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns. Null text is treated as
empty, a null source is treated as a separate source, and empty input produces empty output. Text is never
truncated, and extra columns, regardless of name, are passed through without affecting the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import lines, mixing, near_duplicates, queries, toxicity
from skyledger.llm.batches import temp_column_name
from skyledger.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as likely toxic based on their nearest labelled neighbours.

    The training examples are the rows of ``docs`` covered by the ``labels`` table. Texts with no words are kept.
    Duplicate rows get the same prediction, long texts are not truncated, and other columns are preserved.
    """
    return toxicity.fit_toxicity(
        docs, queries.labels(spark, sf_dir, "toxic")
    ).drop_toxic(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but the first document, and update ``n_chars``.

    A document is dropped only if the removal leaves it blank; already blank documents are kept. Duplicate rows
    are cleaned identically and do not increase the source count. Long texts are not truncated, and other
    columns are preserved.
    """
    removed_count_col = temp_column_name()
    cleaned = lines.remove_boilerplate(
        docs, keep_first=True, count_column=removed_count_col
    )
    is_modified = F.col(removed_count_col) > 0
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    return cleaned.filter(~is_modified | F.col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of texts sharing 80% of their five-word shingles.

    Duplicate rows are collapsed into one. Texts with no words are not clustered and are kept. Long texts are
    not truncated, and other columns are preserved.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of the word count.

    The sampling rate is uniform within a source, which avoids a bias against long documents. Copies retain the
    original id and other columns. Duplicate rows are counted separately, and texts with no words are excluded.
    """
    return mixing.solve_mix(
        docs, mixing.cycling_weights(queries.SOURCE_WEIGHTS), length_power=0
    ).apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, verified by decoding. Copies remain separate rows.

    Null text produces no ids, long texts are not truncated, and other columns are dropped.
    """
    return queries.tokenise_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materialising each stage's output in the shared scratch directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
