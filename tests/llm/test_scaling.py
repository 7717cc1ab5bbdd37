"""Scalability and fault-tolerance tests for the corpus jobs."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import batches, queries
from tests.llm.corpus import make_documents_table
from tests.support import assert_same_rows, executed_plan


@pytest.mark.parametrize(
    "query", [queries.without_boilerplate, queries.source_mix, queries.token_file_index]
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, like_a_cluster, tmp_path, query
):
    input_rows = [(i, f"banner\n{'word ' * i}", f"site {i % 7}") for i in range(40)]
    pq.write_table(make_documents_table(input_rows), tmp_path / "documents.parquet")
    result_df = query(spark, str(tmp_path))
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("query", [queries.word_piece_counts, queries.sentence_pieces])
def test_tokenisation_prunes_columns_and_uses_one_arrow_eval_without_shuffle(
    spark, tmp_path, query
):
    pq.write_table(make_documents_table([(1, "word")]), tmp_path / "documents.parquet")
    plan = executed_plan(query(spark, str(tmp_path)))
    assert re.findall(r"ArrowEvalPython|Exchange|ReadSchema: .*", plan) == [
        "ArrowEvalPython",
        "ReadSchema: struct<doc_id:bigint,text:string>",
    ]


def test_batches_respect_byte_and_row_limits_and_preserve_all_rows():
    texts = pa.array(
        [b""] * 10_000 + [b"x" * 3 * batches.BATCH_BYTES] + [b"x" * 10_000] * 200
    )
    text_batches = [texts[row_slice].to_pylist() for row_slice in batches.slices(texts)]
    assert sum(text_batches, []) == texts.to_pylist()
    assert all(
        len(batch) <= 2_048 and sum(map(len, batch[:-1])) <= batches.BATCH_BYTES
        for batch in text_batches
    )


def test_full_cache_retains_earliest_entries():
    cache = batches.BoundedCache(str.upper, limit=4)
    assert [cache[key] for key in [*"abcdefg", "long" * 20]] == [
        *"ABCDEFG",
        "LONG" * 20,
    ]
    assert list(cache) == ["a", "b", "g"]
