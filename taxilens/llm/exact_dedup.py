"""Exact duplicates by a tree merge of sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.stored import stored

#: Characters that do not count when texts are compared.
IGNORED = (" ", "\t", "\n", "\x0b", "\f", "\r")

#: Sorted runs at the bottom of the tree, and how many runs a merge takes at once.
RUNS = 256
FAN_IN = 16


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, the document that stands for its text.

    Texts are equal when the same characters remain after deleting white
    space (``IGNORED``).  Of equal texts the longest original stays, then the
    smallest id.  Returns ``id_col, keep_id, group_size, kept, text_sha256``.

    Each input partition first reduces its digests to one sorted run with the
    best document of each digest.  Runs then merge ``FAN_IN`` at a time in
    rounds until one is left, so that a digest never meets more than
    ``FAN_IN`` rows of a round, however many copies it has.  A merge also
    compares the length of the remaining text, which guards the digest.

    Null texts count as empty, and empty texts are equal to each other.  Rows
    that repeat an id are separate copies with the same fate.  A null id
    ranks before all others.  Other columns are not read.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    compared = text
    for character in IGNORED:
        compared = F.replace(compared, F.lit(character), F.lit(""))
    digests = stored(
        docs.select(F.col(f"`{id_col}`").alias("id"), F.length(text).alias("n_chars"),
                    compared.alias("compared"))
        .select("id", "n_chars", F.octet_length("compared").alias("n_compared"),
                F.unhex(F.sha2("compared", 256)).alias("digest")), "digests")

    key = ["digest", "n_compared"]
    runs = digests.select(*key, (F.spark_partition_id() % RUNS).alias("run"),
                          F.struct((-F.col("n_chars")).alias("shorter"), "id").alias("best"),
                          F.lit(1).cast("long").alias("rows"))
    left = RUNS
    while True:
        runs = runs.groupBy(*key, "run").agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))
        if left == 1:
            break
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        left = -(-left // FAN_IN)

    groups = runs.select(*key, F.col("best.id").alias("keep_id"), F.col("rows").alias("group_size"))
    return digests.join(groups, key).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
