"""Folding flat reports into one record per key.

A flat report has one row per (key, period); the nested form has one row
per key holding a sorted list, or a two-level map.  The input is already
aggregated, so each key's list is bounded by its number of periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_as_list(flat: DataFrame, key: str, fields: list[str], name: str,
                 order_by: list[str] | None = None) -> DataFrame:
    """key, name = [struct(fields)] sorted ascending by ``order_by`` (nulls first).

    ``order_by`` defaults to the fields themselves, in order; ordering
    columns that are not among the fields are dropped from the entries.
    """
    order_by = order_by or fields
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                     *[F.col(c) for c in fields])
    sorted_entries = F.sort_array(F.collect_list(entry))
    return (flat.groupBy(key).agg(sorted_entries.alias(name))
            .select(key, F.transform(name, lambda e: F.struct(
                *[e[c].alias(c) for c in fields])).alias(name)))


def _by_key(a: Column, b: Column) -> Column:
    return F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0)


def nest_as_two_level_map(flat: DataFrame, key: str, outer: str, inner: str, value: str,
                          name: str) -> DataFrame:
    """key, name = map(outer -> map(inner -> value)), entries sorted by their keys.

    Rows with a null outer or inner key are not representable as map keys
    and must be filtered out by the caller.
    """
    inner_maps = (flat.groupBy(key, outer)
                  .agg(F.map_from_entries(F.sort_array(F.collect_list(
                      F.struct(F.col(inner), F.col(value))))).alias("inner")))
    by_outer = F.array_sort(
        F.collect_list(F.struct(F.col(outer).alias("k"), F.col("inner").alias("v"))), _by_key)
    return inner_maps.groupBy(key).agg(F.map_from_entries(by_outer).alias(name))
