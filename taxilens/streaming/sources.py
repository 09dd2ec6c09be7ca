"""Streams of trips and export lines read from Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.schema import EXPORT_LINES_SCHEMA, TRIPS_SCHEMA
from taxilens.session import is_folder
from taxilens.sources.tables import table_path


def _stream(spark: SparkSession, folder: str, schema, name_glob: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def trips_stream(spark: SparkSession, folder: str, name_glob: str | None = "trips*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips arriving as Parquet files in ``folder`` (files in export order)."""
    return _stream(spark, folder, TRIPS_SCHEMA, name_glob, max_files_per_trigger)


def export_lines_stream(spark: SparkSession, folder: str,
                        name_glob: str | None = "trip_export_lines*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export lines arriving as Parquet files in ``folder``."""
    return _stream(spark, folder, EXPORT_LINES_SCHEMA, name_glob, max_files_per_trigger)


def _stored_files(folder: str, name: str) -> tuple[str, str | None]:
    """The folder that holds the files of a stored table, and their name if others lie beside them.

    A stream can only read folders.  A table of several part files is one
    itself; a table of one file is picked by name from the folder around it.
    """
    path = table_path(folder, name)
    return (path, None) if is_folder(path) else (folder, f"{name}.parquet")


def stored_trips_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stored trips table of ``folder`` as a stream."""
    return trips_stream(spark, *_stored_files(folder, "trips"))


def stored_export_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stored table of export lines of ``folder`` as a stream."""
    return export_lines_stream(spark, *_stored_files(folder, "trip_export_lines"))
