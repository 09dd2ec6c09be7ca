"""Writing, publishing and previewing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import uuid

from taxilens.session import is_complete, path_exists, rename_path

# CSV settings that keep text exact: no trimming, and nulls written as \N so
# that they stay apart from empty strings (a company may be '').
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def write_report(df: DataFrame, path: str, fmt: str = "parquet",
                 mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Write a report as part files in ``fmt`` (parquet, json or csv).

    The default mode refuses to touch an existing folder; pass
    ``mode='overwrite'`` to replace it.  Nested reports (lists, maps) need
    parquet or json; json gives one text line per record.
    """
    writer = df.write.mode(mode).format(fmt).partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def _string_keyed(data_type: T.DataType) -> T.DataType:
    """The type with every map key read as text, as JSON stores map keys."""
    if isinstance(data_type, T.MapType):
        return T.MapType(T.StringType(), _string_keyed(data_type.valueType),
                         data_type.valueContainsNull)
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_string_keyed(data_type.elementType), data_type.containsNull)
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, _string_keyed(f.dataType), f.nullable)
                             for f in data_type.fields])
    return data_type


def _nullable(data_type: T.DataType) -> T.DataType:
    """The type with every nested value allowed to be null, as files are read."""
    if isinstance(data_type, T.MapType):
        return T.MapType(data_type.keyType, _nullable(data_type.valueType), True)
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_nullable(data_type.elementType), True)
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable(f.dataType), True)
                             for f in data_type.fields])
    return data_type


def read_report(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """Read a written report back with its own schema (no inference).

    JSON keeps map keys as text, so maps keyed by numbers (year, week) are
    read with text keys and cast back to the report's types.
    """
    if fmt == "json":
        raw = spark.read.schema(_string_keyed(schema)).json(path)
        return raw.select(*[
            F.col(f.name).cast(_nullable(f.dataType)).alias(f.name)
            if _string_keyed(f.dataType) != f.dataType else F.col(f.name)
            for f in schema.fields])
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path)


def publish(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> bool:
    """Write a report folder once, safely across restarts, without deleting anything.

    The report is written to a hidden staging folder beside ``path`` and
    renamed into place when complete, so ``path`` is either absent or whole.
    A rerun finds a complete folder and keeps it (nothing is doubled); an
    attempt that stopped leaves only its staging folder, which readers of
    the parent folder skip.  A ``path`` that exists without a ``_SUCCESS``
    marker was not written here and is refused.  Returns whether it wrote.
    """
    if is_complete(path):
        return False
    if path_exists(path):
        raise FileExistsError(f"{path} exists but is not a complete report folder")
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/.{name}.staging-{uuid.uuid4().hex[:12]}"
    write_report(df, staging, fmt, partition_by=partition_by)
    if not rename_path(staging, path):
        if is_complete(path):
            return False
        raise FileExistsError(f"could not move the finished report into {path}")
    return True


def preview_report(df: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """The first n rows of a report in a fixed order (all rows if fewer).

    Spark plans an ordered limit as a per-partition top-n followed by one
    small merge, so the report is never fully sorted.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def print_preview(df: DataFrame, n: int = 20, *order_by: str) -> None:
    """Print the first n rows in a fixed order, as the reports' previews do."""
    ordered = df.orderBy(*order_by) if order_by else df
    ordered.show(n, truncate=False)


def publish_ingest(lines: DataFrame, trips_path: str, rejects_path: str) -> None:
    """Write the typed trips and the rejected lines of one export.

    Each folder takes its own pass over the lines.  Reading them again costs
    less than keeping a whole parsed export on the executors.
    """
    from taxilens.sources.export import ingest_rejects, ingest_trip_export

    publish(ingest_trip_export(lines), trips_path)
    publish(ingest_rejects(lines), rejects_path)
