"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taxilens.session import new_run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a new folder of the shared workspace and read it from there.

    What follows starts from the files, so a lost executor costs only its
    own tasks and nothing above is computed twice.
    """
    path = new_run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
