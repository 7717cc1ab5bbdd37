"""Additive text fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph (a non-empty line) is hashed to a wide vector, and the fingerprint is the lane-wise sum of these
vectors modulo a power of two (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997).
Fingerprints therefore ignore paragraph order, and a paragraph can be added or removed without rehashing the others.

Each vector has two parts. The identity lanes hold the paragraph's SHAKE-128 digest and distinguish multisets.
The similarity lanes hold a signed count sketch of its word trigrams, so the cosine between two fingerprints
estimates how much wording the texts share. The width protects against accidental collisions, not adversarial ones.
"""

import base64
import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import as_bytes, apply_text_udf, make_struct_array
from skyledger.llm.words import (
    Words,
    sizes_to_offsets,
    offsets_to_run_ids,
    hash_shingles,
)

IDENTITY_LANES = 32
SIMILARITY_LANES = 512
SHINGLE_WORDS = 3

_FINGERPRINT_DTYPE = np.dtype(
    [("identity", "<u4", IDENTITY_LANES), ("likeness", "<i4", SIMILARITY_LANES)]
)
_PARAGRAPH_BATCH_SIZE = 20_000


def with_fingerprint(docs_df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column with the Base64-encoded fingerprint of each document's text.

    Null and empty texts get the all-zero fingerprint. Every occurrence of a repeated paragraph counts. Texts
    may be of any length; each row is hashed independently of its id and of other rows, with no shuffle. Empty
    input produces no rows.
    """
    return docs_df.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text column; see :func:`with_fingerprint`."""
    return apply_text_udf(
        lambda: lambda texts: _encode_fingerprints(_compute_fingerprints(texts)),
        "string",
        as_bytes(text),
    )


def update_fingerprint(current: Column, inserted: Column, deleted: Column) -> Column:
    """Update the ``current`` fingerprint by adding the paragraphs of ``inserted`` and removing those of ``deleted``.

    The unchanged paragraphs are not needed. A null in any argument is treated as having no paragraphs.
    """

    def update_batch(
        inserted_texts: list[bytes],
        deleted_texts: list[bytes],
        encoded: list[str | None],
    ) -> pa.Array:
        vectors = _decode_fingerprints(encoded)
        added = _compute_fingerprints(inserted_texts)
        removed = _compute_fingerprints(deleted_texts)
        for field in _FINGERPRINT_DTYPE.names:
            vectors[field] += added[field] - removed[field]
        return _encode_fingerprints(vectors)

    return apply_text_udf(
        lambda: update_batch, "string", as_bytes(inserted), as_bytes(deleted), current
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute fingerprint similarity: 1 if equal, about 0 for unrelated texts. Null is treated as empty text."""
    return apply_text_udf(
        lambda: lambda a, b: pa.array(
            _compute_similarity(_decode_fingerprints(a), _decode_fingerprints(b))
        ),
        "double",
        as_bytes(left),
        right,
    )


def compare_texts(text: Column, **others: Column) -> Column:
    """Fingerprint several text columns and compare each with ``text``, in a single Python UDF call.

    Returns a struct with ``fingerprint``, plus ``<name>_fingerprint`` and ``near_<name>`` for each of ``others``.
    """
    names = list(others)

    def compare_batch(texts: list[bytes], *other_texts: list[bytes]) -> pa.Array:
        base_vectors = _compute_fingerprints(texts)
        fields = {"fingerprint": _encode_fingerprints(base_vectors)}
        for name, vectors in zip(names, map(_compute_fingerprints, other_texts)):
            fields |= {
                f"{name}_fingerprint": _encode_fingerprints(vectors),
                f"near_{name}": _compute_similarity(base_vectors, vectors),
            }
        return make_struct_array(**fields)

    schema_fields = [
        "fingerprint string",
        *(f"{name}_fingerprint string, near_{name} double" for name in names),
    ]
    return apply_text_udf(
        lambda: compare_batch,
        ", ".join(schema_fields),
        as_bytes(text),
        *map(as_bytes, others.values()),
    )


def _compute_fingerprints(texts: Sequence[bytes]) -> np.ndarray:
    lines_per_text = [[line for line in text.split(b"\n") if line] for text in texts]
    paragraphs = [paragraph for lines in lines_per_text for paragraph in lines]
    row_ids = offsets_to_run_ids(
        sizes_to_offsets([len(lines) for lines in lines_per_text])
    )
    vectors = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = slice(start, start + _PARAGRAPH_BATCH_SIZE)
        _add_paragraphs(vectors, paragraphs[batch], row_ids[batch])
    return vectors


def _add_paragraphs(
    vectors: np.ndarray, paragraphs: list[bytes], row_ids: np.ndarray
) -> None:
    digests = b"".join(
        hashlib.shake_128(paragraph).digest(4 * IDENTITY_LANES)
        for paragraph in paragraphs
    )
    row_starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
    lanes = np.frombuffer(digests, "<u4").reshape(-1, IDENTITY_LANES)
    vectors["identity"][row_ids[row_starts]] += np.add.reduceat(
        lanes, row_starts, dtype=np.uint32
    )

    words = Words.of(paragraphs)
    hashes, offsets = hash_shingles(words.hashes(), words.bounds, SHINGLE_WORDS)
    bucket_ids = np.repeat(row_ids, np.diff(offsets)) * 2 * SIMILARITY_LANES + (
        hashes % (2 * SIMILARITY_LANES)
    ).view(np.int64)
    counts = np.bincount(
        bucket_ids, minlength=len(vectors) * 2 * SIMILARITY_LANES
    ).reshape(-1, 2, SIMILARITY_LANES)
    vectors["likeness"] += (counts[:, 0] - counts[:, 1]).astype(np.int32)


def _compute_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a = left["likeness"].astype(np.float64)
    b = right["likeness"].astype(np.float64)
    norm_product = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = (a * b).sum(axis=1) / np.maximum(norm_product, 1)
    return np.where(left == right, 1.0, np.clip(cosine, 0, 1))


def _encode_fingerprints(vectors: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(vector.tobytes()) for vector in vectors], pa.string()
    )


def _decode_fingerprints(encoded: Sequence[str | bytes | None]) -> np.ndarray:
    raw = [
        base64.b64decode(value) if value else bytes(_FINGERPRINT_DTYPE.itemsize)
        for value in encoded
    ]
    if any(len(value) != _FINGERPRINT_DTYPE.itemsize for value in raw):
        raise ValueError(f"A fingerprint has {_FINGERPRINT_DTYPE.itemsize} bytes.")
    return np.frombuffer(bytearray().join(raw), _FINGERPRINT_DTYPE)
