"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and
returns the documents it keeps, the last one the pieces of packed sequences.
``folder`` holds the quality labels that the first stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.exact_dedup import exact_duplicates
from taxilens.llm.near_duplicates import near_duplicates
from taxilens.llm.packing import pack
from taxilens.llm.quality import score_quality, train_quality
from taxilens.llm.queries import read_table, tokenizer_path
from taxilens.llm.source_mixing import mix_sources
from taxilens.llm.stored import stored


#: The column that numbers the rows while a stage decides about them.
ROW = "_row_of_stage"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, which tells apart rows that share a ``doc_id`` or lack one.

    They are stored, so that every step of a stage sees the same numbers.
    """
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered ``docs`` but for the rows whose numbers are in ``dropped``, without the numbers."""
    return docs.join(stored(dropped.select(ROW), "dropped"), ROW, "left_anti").drop(ROW)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    originals, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model, docs = train_quality(originals, labels), numbered(docs)
    return without(docs, score_quality(docs, model, ROW).where("predicted = 0"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text: the longest original, then the smallest id."""
    docs = numbered(docs)
    decided = exact_duplicates(docs.select(F.struct("doc_id", ROW).alias("id"), "text"), "id")
    return without(docs, decided.where("not kept").select(f"id.{ROW}"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group of documents that share 80 of 100 five-word shingles."""
    docs = numbered(docs)
    groups = stored(near_duplicates(docs, id_col=ROW).select(ROW, "component_id"), "near_duplicates")
    first = (groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id")
             .agg(F.min(F.struct("doc_id", ROW)).alias("first")).select(f"first.{ROW}"))
    return without(docs, groups.join(first, ROW, "left_anti"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that small sources weigh more, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 2,048."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"), 1)


STAGES = [
    ("quality", keep_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each to what the one before it wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
