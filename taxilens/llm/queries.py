"""The operators applied to stored tables: one function of (spark, folder) each.

``folder`` holds ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``.  Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.alignment import align_tokens
from taxilens.llm.collocations import collocations
from taxilens.llm.exact_dedup import exact_duplicates
from taxilens.llm.language_id import identify_languages, train_languages
from taxilens.llm.near_duplicates import near_duplicates
from taxilens.llm.notices import NOTICES, find_notices
from taxilens.llm.packing import pack
from taxilens.llm.permutation_index import nearest_neighbours
from taxilens.llm.quality import score_quality, train_quality
from taxilens.llm.source_mixing import mix_sources
from taxilens.llm.token_counts import count_tokens
from taxilens.llm.token_files import ids_crc32, read_tokens, write_tokens
from taxilens.session import new_run_dir

#: The notices that every scan reports by exact place, whatever other notices it looks for.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """The crc32 of the document id, as text, modulo ``divisor``: splits off held-out documents."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices per document: exact base phrases, and all labels found with few errors."""
    found = find_notices(read_table(spark, folder, "documents"))
    base = F.filter("matches", lambda m: m["phrase"].isin(*BASE_PHRASES) & (m["errors"] == 0))
    last = F.array_max(F.transform("base", lambda m: m["first_word"]))
    names = lambda matches: F.array_join(F.array_sort(F.array_distinct(
        F.transform(matches, lambda m: m["label"]))), ",")
    size = F.create_map(*[F.lit(x) for n in NOTICES for x in (n.phrase, float(len(n.phrase)))])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["first_word"])).alias("first_word"),
        last.alias("last_word"), names("base").alias("base_labels"), names("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: 1 - m["errors"] / size[m["phrase"]])),
                   F.lit(0.0)).alias("score"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), 2048)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), 3, (85, 100))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs, held_out = read_table(spark, folder, "documents"), id_remainder(5) == 0
    return (identify_languages(docs, train_languages(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, and list each one's place and checksum as read back."""
    path = new_run_dir(spark, "token_files")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), 2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), 1, 2048, False)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text but for white space."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_remainder(3) == 1
    return (score_quality(docs, train_quality(docs, labels.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Where a byte-level and a SentencePiece tokenizer agree in every document, and how usual their links are."""
    aligned = align_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                           tokenizer_path("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 most closely bound phrases of two or three words."""
    return collocations(read_table(spark, folder, "documents"))
