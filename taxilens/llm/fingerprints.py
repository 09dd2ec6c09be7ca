"""Short digests of texts that stay alike when a text is edited.

A text's bytes are read as overlapping triplets, which are counted in hashed
buckets.  The digest keeps, for each bucket, which quartile of the text's
bucket counts its count lies in, and the text's length on a logarithmic
scale.  Editing part of a text moves few buckets into another quartile, so
digests can be compared without the texts.

Null counts as an empty text.  Equal texts have equal digests; so may texts
of one or two bytes and equal length, which have no triplet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from taxilens.llm.texts import SLICE_BYTES, mix, raw_bytes, release_memory, slices

BUCKETS = 512
#: Steps of the length scale for each doubling, and the most that lengths add to a difference.
LENGTH_STEPS, MOST_LENGTH_DIFFERENCE = 8, 64
#: What a bucket adds to a difference when its quartiles lie 0 to 3 apart; opposite ends count double.
QUARTILE_DIFFERENCE = np.array([0, 1, 2, 6])
MOST_DIFFERENCE = 6 * BUCKETS + MOST_LENGTH_DIFFERENCE


def bucket_counts(texts: pa.Array) -> np.ndarray:
    """How many byte triplets of each text fall in each bucket, one row per text."""
    data, at = raw_bytes(texts)
    data = data.astype(np.uint64)
    triplets = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    bucket = (mix(triplets) % np.uint64(BUCKETS)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(at))[:len(bucket)]
    inside = np.arange(len(bucket)) + 2 < at[text + 1]
    counts = np.bincount((text * BUCKETS + bucket)[inside], minlength=len(texts) * BUCKETS)
    return counts.reshape(len(texts), BUCKETS)


def digests(texts: pa.Array) -> np.ndarray:
    """Each text's digest as bytes: one for its length, then four buckets in each byte."""
    counts = bucket_counts(texts)
    limits = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = sum((counts > limits[:, i:i + 1]).astype(np.uint8) for i in range(3))
    packed = sum(quartile[:, i::4] << np.uint8(2 * i) for i in range(4))
    length = np.minimum(np.round(LENGTH_STEPS * np.log2(1 + np.diff(raw_bytes(texts)[1]))), 255)
    return np.column_stack([length.astype(np.uint8), packed.astype(np.uint8)])


def differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How much digests differ, row by row: 0 to ``MOST_DIFFERENCE``."""
    apart = np.zeros(len(a), np.int64)
    for i in range(4):
        one, other = (x[:, 1:] >> np.uint8(2 * i) & np.uint8(3) for x in (a, b))
        apart += QUARTILE_DIFFERENCE[np.abs(one.astype(np.int8) - other.astype(np.int8))].sum(axis=1)
    length = np.abs(a[:, 0].astype(np.int64) - b[:, 0])
    return apart + np.minimum(length, MOST_LENGTH_DIFFERENCE)


def _bytes(fingerprints: pa.Array) -> np.ndarray:
    data = b"".join(fingerprints.to_pylist()) if pa.types.is_binary(fingerprints.type) else bytes.fromhex(
        "".join(fingerprints.to_pylist()))
    return np.frombuffer(data, np.uint8).reshape(len(fingerprints), 1 + BUCKETS // 4)


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    found = [row.tobytes().hex() for first, end in slices(texts, SLICE_BYTES // 4)
             for row in digests(texts.slice(first, end - first))]
    release_memory()
    return pa.array(found, pa.string())


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    known = np.asarray(a.is_valid()) & np.asarray(b.is_valid())
    out = np.full(len(a), np.nan)
    mask = pa.array(known)
    out[known] = 1 - differences(_bytes(a.filter(mask)), _bytes(b.filter(mask))) / MOST_DIFFERENCE
    return pa.array(out, mask=~known)


def fingerprint(text):
    """The digest of a text column, as hexadecimal digits."""
    return _fingerprint(text)


def likeness(a, b):
    """How alike the texts of two digest columns are: 1 for equal digests, 0 for opposite ones.

    Null if either digest is null.
    """
    return _likeness(a, b)
