"""Packing documents into training sequences of fixed length: concatenate and cut."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilens.llm.texts import forget, release_memory, runs
from taxilens.llm.token_files import read_tokens, write_tokens
from taxilens.session import new_run_dir

#: Token ids that a task cuts at once.
IDS_AT_ONCE = 1_000_000

PIECE = ("start long, length long, ids_crc32 long, doc_tokens long, "
         "sequence_id long, offset long, ids array<int>")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048,
         with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lay all token ids end to end and cut them every ``length`` ids.

    Returns one row for each piece of a document within a sequence: the
    document's ids before it (``start``), its ``length``, ``ids_crc32``, the
    document's ``doc_tokens``, ``sequence_id``, the ``offset`` in the sequence
    and, if asked, the ``ids``.  Only the last sequence is not full.

    The first pass encodes every text once and stores the ids with each
    document's place in its partition.  Sums over the partitions' totals then
    give every document its place in the whole corpus, so the second pass cuts
    each document on its own, without moving it.

    Null texts count as empty; such a document is the one id ``end_id``.  Rows
    that repeat an id are packed as separate documents.  Other columns are not
    read.  An empty table gives no pieces.
    """
    path = new_run_dir(docs.sparkSession, "packed_tokens")
    write_tokens(docs, path, tokenizer_path, end_id, False, id_col, text_col, 2 << 20)
    placed = read_tokens(docs.sparkSession, path).select(f"`{id_col}`", "start", "ids")
    schema = StructType([placed.schema[0], *StructType.fromDDL(PIECE).fields])
    if not with_ids:
        schema = StructType(schema.fields[:-1])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for whole in batches:
            for row, last_row in runs(np.asarray(whole.column(2).offsets), IDS_AT_ONCE):
                batch = whole.slice(row, last_row - row)
                lists = batch.column(2)
                sizes = np.asarray(lists.value_lengths()).astype(np.int64)
                first = np.asarray(batch.column(1)).astype(np.int64)
                pieces = (first + sizes - 1) // length - first // length + 1
                of = np.repeat(np.arange(len(sizes)), pieces)
                nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = first[of] // length + nth
                begin = np.maximum(first[of], sequence * length)
                end = np.minimum(first[of] + sizes[of], (sequence + 1) * length)
                ids = np.asarray(lists.flatten()).astype("<u4")
                at = (np.cumsum(sizes) - sizes)[of] + begin - first[of]
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + end - begin).tolist())]
                columns = [batch.column(0).take(pa.array(of)), *map(pa.array, (
                    begin - first[of], end - begin, np.array(crc, np.int64), sizes[of], sequence,
                    begin - sequence * length))]
                if with_ids:
                    offsets = np.concatenate([at, [len(ids)]]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            release_memory()

    return placed.mapInArrow(cut, schema)
