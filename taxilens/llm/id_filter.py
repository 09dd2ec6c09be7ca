"""Skipping most rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.id_marks import IdMarks


def possibly_among(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """``rows`` without most of those whose ``column`` is not among ``ids``.

    Rows are dropped where they are read.  Those that stay by chance must be
    dropped by the join that follows.  With very many ids more rows stay, but
    none is ever lost.
    """
    hash_ = F.xxhash64(column)
    return IdMarks(ids.select(hash_.alias("hash"))).having(rows, hash_)
