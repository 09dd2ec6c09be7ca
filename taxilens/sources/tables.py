"""Readers for the stored tables, each with an explicit schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.schema import COMMUNITY_AREAS_SCHEMA, EXPORT_LINES_SCHEMA, TRIPS_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The typed trips table: 24 trip columns plus export_seq and exported_at."""
    return spark.read.schema(TRIPS_SCHEMA).parquet(table_path(folder, "trips"))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw CSV export, one row per text line: file_name, line_no, line."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(
        table_path(folder, "trip_export_lines"))


def read_community_areas(spark: SparkSession, folder: str) -> DataFrame:
    """The city's community areas: area_no, area_name, side and centroid."""
    return spark.read.schema(COMMUNITY_AREAS_SCHEMA).parquet(
        table_path(folder, "community_areas"))


def read_export_csv(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Raw CSV export files as (file_name, line_no, line), one row per text line.

    Files are read as text in parallel splits.  Within a split, rows keep
    their order and get consecutive ``monotonically_increasing_id`` values,
    so a line's number is its offset in the split plus the lines of the
    file's earlier splits.  Those offsets come from a small table with one
    row per split; no line is ever moved to compute them.  Lines end with
    ``line_end``, or else with any of the usual line ends.
    """
    raw = spark.read.text(path, lineSep=line_end).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "split_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return (raw.join(offsets.select("file_name", "split_start", "first_id", "before"),
                     ["file_name", "split_start"])
            .select("file_name",
                    (F.col("row_id") - F.col("first_id") + F.col("before") + 1)
                    .alias("line_no"),
                    "line"))
