"""Token ids in Parquet files that allow selective reads of tokens and of their metadata."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from taxilens.llm.texts import map_texts
from taxilens.llm.word_encoder import word_encoder

#: Ids have few distinct values, so a column chunk stores them as a dictionary
#: and bit-packed codes.  ``part`` and ``at`` rise steadily and are stored as
#: deltas.  Pages hold few rows and carry indexes, so a read of some documents
#: fetches their pages only.
PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.enable.dictionary": "false",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int,
                     id_col: str = "doc_id", text_col: str = "text",
                     slice_bytes: int = 8 << 20) -> DataFrame:
    """Per document its token ids, ``end_id`` last: ``id_col, n_tokens, at, ids``.

    ``at`` is the number of ids of the documents before it in its partition.
    """
    def start():
        encoder, before = word_encoder(tokenizer_path), 0

        def encode(texts: pa.Array) -> list[pa.Array]:
            nonlocal before
            ids, at = encoder.encode(texts)
            ids = np.insert(ids, at[1:], end_id)
            at = at + np.arange(len(at))
            begins, before = before + at[:-1], before + int(at[-1])
            return [pa.array(np.diff(at)), pa.array(begins),
                    pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))]

        return encode

    return map_texts(docs, id_col, text_col, "n_tokens long, at long, ids array<int>", start, slice_bytes)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, ordered: bool = True,
                 id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = 8 << 20) -> None:
    """Encode every whole text and write ``id_col, n_tokens, part, at, ids`` to Parquet files at ``path``.

    With ``ordered``, ids ascend within each file and from file to file
    (``part``); otherwise documents stay in the order and partitions of the
    input, which needs no shuffle.  Null texts count as empty and have only
    the end id.  Documents with a null id come first; rows that repeat an id
    lie next to each other.  Tasks work on ``slice_bytes`` of text at once: more
    is faster and takes more memory.  Other columns are not read.
    """
    if ordered:
        docs = (docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
                .repartitionByRange(F.col(f"`{id_col}`")).sortWithinPartitions(F.col(f"`{id_col}`")))
    (encode_documents(docs, tokenizer_path, end_id, id_col, text_col, slice_bytes)
     .withColumn("part", F.spark_partition_id())
     .select(f"`{id_col}`", "n_tokens", "part", "at", "ids")
     .write.options(**PARQUET_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_tokens`` with ``start``, the number of ids of all documents before each.

    Totals of the parts, one row each, are summed up first; each document
    then adds its own place in its part.  Columns that are not selected are
    not read from the files.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    return (rows.join(F.broadcast(parts), "part")
            .withColumn("start", F.col("base") + F.col("at")).drop("base", "at", "part"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of each list of ids as little-endian unsigned 32-bit integers."""
    values = np.asarray(ids.flatten()).astype("<u4")
    at = np.concatenate([[0], np.cumsum(np.asarray(ids.value_lengths().fill_null(0)))]).tolist()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])], pa.int64())
