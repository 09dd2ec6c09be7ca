"""Defaults the reports apply to missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def money_or_zero(c: Column | str, precision: int = 12) -> Column:
    """A money column with null as 0.00, keeping its decimal(p, 2) type."""
    return F.coalesce(_col(c), F.lit(0).cast(f"decimal({precision},2)"))


def miles_or_zero(c: Column | str = "trip_miles") -> Column:
    return F.coalesce(_col(c), F.lit(0).cast("decimal(10,2)"))


def area_or_zero(c: Column | str) -> Column:
    """Community area with null as 0, the code the reports use for unknown."""
    return F.coalesce(_col(c), F.lit(0))


def text_or_empty(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))
