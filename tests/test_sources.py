"""Reading raw CSV export files back into numbered lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from taxilens.plans import jobs
from taxilens.sources.export import ingest_trip_export
from taxilens.sources.tables import read_export_csv, read_export_lines
from tests.compare import spark_rows
from tests.conftest import table_folder


def test_csv_files_read_back_with_line_numbers(spark, scratch):
    lines = read_export_lines(spark, table_folder("odd"))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    names = {}
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        local = os.path.join(folder, f"part-{i:03d}.csv")
        names["file:" + local] = name
        with open(local, "w", encoding="utf-8", newline="\n") as out:
            for _, text in sorted(rows):
                out.write(text + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_export_csv(spark, folder)
        rows = [(names[r["file_name"]], r["line_no"], r["line"]) for r in got.collect()]
        assert sorted(rows) == sorted(tuple(r) for r in lines.collect())
        assert got.rdd.getNumPartitions() > len(by_file)
        renamed = spark.createDataFrame(rows, lines.schema)
        assert spark_rows(ingest_trip_export(renamed)) == spark_rows(ingest_trip_export(lines))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_trips_from_csv_files_equal_those_from_the_table(spark, scratch):
    lines = read_export_lines(spark, table_folder("odd"))
    # Made-up file names and a made-up carriage return inside a line.
    lines = lines.withColumn("file_name", F.concat(F.lit("a=b/% é:"), "file_name")).withColumn(
        "line", F.when(F.col("line_no") % 50 == 7, F.regexp_replace("line", " ", "\r")).otherwise(F.col("line")))
    lines.repartition(4).write.parquet(f"{scratch}/trip_export_lines.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        got = jobs.ingest_trip_csv_files_job(spark, scratch, f"{scratch}/run")
        assert spark_rows(got) == spark_rows(ingest_trip_export(read_export_lines(spark, scratch)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = [f for _, _, names in os.walk(f"{scratch}/run/files") for f in names if f.endswith(".txt")]
    assert len(files) == lines.select("file_name").distinct().count()
