"""Marks for sets of ids: a small table that says at once which rows may have one of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table: 4 MB, whatever the number of ids.
BITS = 1 << 25


class IdMarks:
    """One bit for every hash in the column ``hash`` of a table, in a table of fixed size.

    Other hashes may share a marked bit by chance, so whoever uses the marks
    must treat marked rows as perhaps in the set.  Rows without a mark are
    surely not in it.
    """

    def __init__(self, hashes: DataFrame):
        slot = F.pmod("hash", F.lit(BITS))
        words = (hashes.select(slot.alias("slot")).groupBy(F.expr("int(slot div 64)").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toArrow())
        table = np.zeros(BITS // 64, np.int64)
        table[np.asarray(words.column("word"))] = np.asarray(words.column("bits"))
        self.table = hashes.sparkSession.createDataFrame(pa.table({"marked_bits": pa.array([table])}))

    def _marked(self, hash_: Column) -> Column:
        slot = F.pmod(hash_, F.lit(BITS))
        return F.getbit(F.get("marked_bits", F.floor(slot / 64).cast("int")), (slot % 64).cast("int")) == 1

    def having(self, rows: DataFrame, *hashes: Column) -> DataFrame:
        """The rows with a mark for each of ``hashes``; a null hash asks for nothing."""
        every = F.lit(True)
        for hash_ in hashes:
            every = every & (hash_.isNull() | self._marked(hash_))
        return rows.join(F.broadcast(self.table), every, "left_semi")

    def lacking(self, rows: DataFrame, hash_: Column) -> DataFrame:
        """The rows without a mark for ``hash_``."""
        return rows.join(F.broadcast(self.table), ~self._marked(hash_), "left_semi")


def split_repeats(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that share their values in ``columns`` with no other row, and the rest.

    Only hashes are shuffled to tell them apart.  The rest holds all rows that
    share their values, nulls being equal, and by chance a few more.
    """
    hash_ = F.xxhash64(*columns)
    marks = IdMarks(rows.groupBy(hash_.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return marks.lacking(rows, hash_), marks.having(rows, hash_)
