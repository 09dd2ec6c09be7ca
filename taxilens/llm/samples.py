"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """All of ``rows`` if they are at most ``most``, else about as many, chosen by a hash of the id.

    The choice depends on ids only, so a rerun trains on the same rows.
    """
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))
