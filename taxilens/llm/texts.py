"""Texts as Arrow arrays inside Spark tasks: bounded slices, words and their hashes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that a task works on at once; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def release_memory() -> None:
    """Hand freed memory back to the system; else an idle worker keeps it from its executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept in this worker for the next task that asks for ``key``.

    A worker serves one operator after another.  It keeps the last object
    only, so that their tables do not add up.
    """
    if key not in _kept:
        forget()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Free what ``kept`` holds in this worker, for operators that need the memory themselves."""
    _kept.clear()
    release_memory()


def map_texts(docs: DataFrame, id_col: str, text_col: str, result: str,
              start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
              slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The id column of ``docs`` and columns computed from each whole text.

    ``start`` runs once per task and returns a function from an array of
    texts (null became '') to one array for each column of the DDL string
    ``result``.  Other columns of ``docs`` are not read.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"),
                         F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    fields = StructType([source.schema["id"], *StructType.fromDDL(result).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            part = batch
            for at, end in slices(batch.column(1), slice_bytes):
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *compute(part.column(1))], names=fields.names)
            del batch, part
            release_memory()

    return source.mapInArrow(run, fields).withColumnRenamed("id", id_col)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins (and the last ends)."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text."""
    return runs(raw_bytes(texts)[1], size)


def runs(at: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges with about ``size`` elements, where row i has those from ``at[i]`` to ``at[i + 1]``."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Splits texts into words and hashes each word to 64 bits, without a loop over words.

    A word is a maximal run of bytes of one class above 0; ``classes`` gives
    each byte's class.  The hash of a word is a polynomial over its bytes,
    taken from one running sum over the whole slice and shifted back by the
    word's position, so equal words have equal hashes wherever they stand.
    """

    def __init__(self, classes: np.ndarray, lower: bool = True):
        self.classes = classes
        self.values = _BYTE_VALUES[ASCII_LOWER] if lower else _BYTE_VALUES
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end of every word, and where each text's words begin."""
        data, at = raw_bytes(texts)
        n = len(data)
        if len(self.up) < n + 1:
            self.up, self.down = _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 2**64), n + 1)
        kind = self.classes[data]
        edge = np.ones(n + 1, bool)
        edge[1:n] = kind[1:] != kind[:-1]
        edge[at] = True
        cuts = np.flatnonzero(edge)
        first, end = cuts[:-1], cuts[1:]
        inside = kind[first] > 0 if n else np.zeros(0, bool)
        first, end = first[inside], end[inside]
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:n], out=total[1:])
        hashes = mix((total[end] - total[first]) * self.down[first] + (end - first).astype(np.uint64))
        return hashes, first, end, np.searchsorted(first, at)


def word_bytes(separators: bytes) -> np.ndarray:
    """Byte classes in which everything but ``separators`` belongs to words."""
    classes = np.ones(256, np.uint8)
    classes[list(separators)] = 0
    return classes


def shingles(words: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        rolled = mix(rolled + words[j:j + len(rolled)])
    out = []
    for first, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - first >= size:
            out.append(np.unique(rolled[first:end - size + 1]))
        elif end > first:
            whole = np.array([end - first], np.uint64)
            for j in range(first, end):
                whole = mix(whole + words[j:j + 1])
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
