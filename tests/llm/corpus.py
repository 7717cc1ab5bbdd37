"""Small test corpora. All texts are synthetic, including the toxic and malformed ones."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows, sql_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
INSULTS = ["grobnik", "zarfwit", "plonkard", "vexmuck"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "  padded\n\nlines \r\n",
    "naïve ÉCOLE Straße İi ΟΔΟΣ é ́",
    "東京 😀 🧑‍🚀 no break\u0085\x1c",
    "nul\x00byte � \U0010ffff",
    "<s> <unk> <0x41> <|endoftext|> ##ing it's 1,024.5% ~ a~ ~~",
    " " * 70 + "indented" + "=" * 70,
    "a" * 50_000,
    "long line of words " * 20_000,
    "row\n" * 30_000,
]

# Names that collide with the operators' internal columns, including variants in spelling and type.
CONFLICTING_COLUMN_NAMES = [
    *(
        "score",
        "evidence",
        "size",
        "key",
        "line",
        "position",
        "content",
        "member",
        "node",
        "component",
        "label",
    ),
    *(
        "fingerprint",
        "N_TOKENS",
        "piece_ids",
        "decoded",
        "draw",
        "row",
        "rank",
        "part",
        "count",
        "document",
        "a.`b`",
    ),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words built from a small set of syllables."""
    syllables = ["ta", "ne", "ri", "so", "mu", "la", "the", "ion", "es", "an"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (index % 11 == 10) for index, word in enumerate(words))


def generate_toxic_text(rng: random.Random, num_words: int) -> str:
    words = generate_prose(rng, num_words).split()
    for _ in range(3 + num_words // 30):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_documents_table(records):
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, source) tuples."""
    records_with_source = [(*record, "web")[:3] for record in records]
    row_dicts = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, source in records_with_source
    ]
    return pa.Table.from_pylist(row_dicts, DOCUMENTS_SCHEMA)


def documents(spark, records):
    return spark.createDataFrame(make_documents_table(records)).repartition(3)


def labels(spark, pairs):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"doc_id": doc_id, "label": label} for doc_id, label in pairs],
            LABELS_SCHEMA,
        )
    )


def make_edge_case_records():
    """Return a record per edge-case text, plus a duplicate row, an ID with two texts, and null IDs and sources."""
    records = [(doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *records,
        records[4],
        (3, "another text", None),
        (None, "no id", None),
        (None, None, None),
    ]


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_records(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def assert_matches_sql(spark, query, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    cursor = connection.execute(sql_path(query).read_text())
    result = query(spark, data_dir)
    assert result.columns == [column[0] for column in cursor.description]
    assert_same_rows(rows(result), cursor.fetchall())


def roc_auc(scores_and_labels):
    """Compute ROC AUC from (score, label) pairs: the probability that a positive outranks a negative."""
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
