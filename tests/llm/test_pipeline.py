import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_table,
    generate_toxic_text,
    make_edge_case_records,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import records, rows

RNG = random.Random(1)
BANNER = generate_prose(RNG, 55)
CLEAN_DOCS = [(100 + n, generate_prose(RNG, 120), f"site {n % 6}") for n in range(120)]
TOXIC_DOCS = [
    (300 + n, generate_toxic_text(RNG, 120), f"site {n % 6}") for n in range(40)
]
DOCS_WITH_BANNER = [
    (400 + n, f"{BANNER}\n{generate_prose(RNG, 60)}", f"site {n % 6}")
    for n in range(12)
]
DUPLICATE_DOCS = [
    (500, CLEAN_DOCS[0][1], "site 0"),
    (501, CLEAN_DOCS[1][1] + " more", "site 3"),
    (502, BANNER, "site 1"),
]


def write(data_dir, input_rows):
    labels = [
        {"doc_id": i, "toxic": int(i >= 300)}
        for i, _, _ in CLEAN_DOCS[:80] + TOXIC_DOCS[:30]
    ]
    pq.write_table(make_documents_table(input_rows), data_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write(
        tmp_path,
        make_edge_case_records()
        + CLEAN_DOCS
        + TOXIC_DOCS
        + DOCS_WITH_BANNER
        + DUPLICATE_DOCS,
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    outputs = {}
    input_dtypes = docs_df.dtypes
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{stage_name}")
        docs_df = spark.read.parquet(f"{data_dir}/{stage_name}")
        outputs[stage_name] = records(docs_df)

    def get_doc_ids(stage_name):
        return {row["doc_id"] for row in outputs[stage_name]}

    non_toxic_ids = {
        record[0] for record in make_edge_case_records() + CLEAN_DOCS + DOCS_WITH_BANNER
    }
    assert get_doc_ids("toxicity") == non_toxic_ids | {500, 501, 502}
    assert get_doc_ids("line_dedup") == non_toxic_ids | {500, 501}
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if BANNER in (row["text"] or "")
    ] == [400]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in outputs["line_dedup"]
        if row["text"]
    )
    assert (
        get_doc_ids("near_dedup") == non_toxic_ids
        and len(outputs["near_dedup"]) == len(outputs["line_dedup"]) - 3
    )
    assert get_doc_ids("mixing") < non_toxic_ids and len(outputs["mixing"]) > len(
        outputs["near_dedup"]
    )
    assert all(split_words(row["text"]) for row in outputs["mixing"])
    assert len(outputs["sentencepiece"]) == len(outputs["mixing"])
    assert all(row["lossless"] for row in outputs["sentencepiece"])


@pytest.mark.parametrize(
    ("given", "expected"),
    [([], []), ([(1, "Hello", None), (2, None, None)], [(1, True)])],
)
def test_pipeline_handles_empty_and_minimal_input(spark, tmp_path, given, expected):
    assert (
        rows(corpus_pipeline.run(spark, write(tmp_path, given)), "doc_id", "lossless")
        == expected
    )
