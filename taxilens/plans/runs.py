"""Multi-report runs over one ingest, and incremental report maintenance."""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.operators import (
    cancellations, income, mileage, popularity, tolls, trips as trip_ops,
)
from taxilens.plans.reports import publish, read_report, write_report
from taxilens.schema import TRIPS_COLUMNS
from taxilens.session import folder_names, path_exists
from taxilens.sources.export import ingest_trip_export, with_file_order
from taxilens.sources.tables import read_export_csv

RUN_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                           T.StructField("rows", T.LongType())])

# Reports written by a full run, by name.
ALL_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_toll_report": tolls.daily_toll_report,
    "monthly_toll_report": tolls.monthly_toll_report,
    "yearly_toll_report": tolls.yearly_toll_report,
    "weekly_toll_report": tolls.weekly_toll_report,
    "quarterly_income_report": income.quarterly_income_report,
    "company_fare_components": trip_ops.company_fare_components,
    "hotspot_report": popularity.hotspot_report,
    "top_payment_type": popularity.top_payment_type,
    "company_payment_report": popularity.company_payment_report,
    "cancellations_by_day_report": cancellations.cancellations_by_day_report,
    "cancellations_by_area_report": cancellations.cancellations_by_area_report,
    "income_options_report": mileage.income_options_report,
}


def ingest_once(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the export into ``out_dir/trips`` (once) and read the typed table back.

    File order (file_name, then line_no) becomes export_seq.  Reading the
    written table back cuts the lineage, so every report reuses the stored
    trips instead of re-parsing the CSV, and a lost executor only costs a
    re-read.
    """
    path = f"{out_dir}/trips"
    typed = with_file_order(ingest_trip_export(lines), lines)
    typed = typed.withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    publish(typed.select("file_name", "line_no", *TRIPS_COLUMNS), path)
    return spark.read.parquet(path)


def ingest_csv_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write each file of the export as a text file, and ingest the trips from those files.

    A ``file_name`` may hold any characters, so the files in ``out_dir/files``
    go by numbers, and ``out_dir/file_names`` tells which is which.
    """
    publish(lines.select("file_name").distinct().withColumn("file_no", F.monotonically_increasing_id()),
            f"{out_dir}/file_names")
    names = spark.read.parquet(f"{out_dir}/file_names")
    publish(lines.join(names, "file_name").repartition("file_no").sortWithinPartitions("file_no", "line_no")
            .select("line", "file_no"), f"{out_dir}/files", "text", ("file_no",))
    number = F.regexp_extract("file_name", r"/file_no=(\d+)/[^/]*$", 1).cast("long")
    read = (read_export_csv(spark, f"{out_dir}/files", "\n").select(number.alias("file_no"), "line_no", "line")
            .join(names, "file_no").select("file_name", "line_no", "line"))
    publish(ingest_trip_export(read), f"{out_dir}/trips")
    return spark.read.parquet(f"{out_dir}/trips")


def _rows(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, RUN_SCHEMA)


def fleet_report_run(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The application's entry run: ingest once, then write the income options
    per area and the quarterly income to ``out_dir/income_options_report`` and
    ``out_dir/quarterly_income_report``.

    Returns (name, rows) for 'trips', 'income_options' (areas) and
    'quarterly_income' (companies).  A rerun keeps finished folders and
    replaces what a stopped run left unfinished.
    """
    trips = ingest_once(spark, lines, out_dir)

    def write(name: str) -> int:
        path = f"{out_dir}/{name}"
        publish(ALL_REPORTS[name](trips), path)
        return spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=2) as pool:
        quarterly_rows = pool.submit(write, "quarterly_income_report")
        option_areas = pool.submit(write, "income_options_report")
        counts = [("trips", trips.count()), ("income_options", option_areas.result()),
                  ("quarterly_income", quarterly_rows.result())]
    return _rows(spark, counts)


def all_reports_run(spark: SparkSession, lines: DataFrame, out_dir: str,
                    parallel_jobs: int = 4) -> DataFrame:
    """Ingest once, then write every report to ``out_dir/<name>``.

    The reports are independent jobs over the stored trips, so up to
    ``parallel_jobs`` of them are submitted at once and share the cluster.
    If any report fails, the others still finish and the first error is
    raised; a rerun then writes only the missing folders.  Returns
    (name, rows) per report, counted from the written folders.
    """
    trips = ingest_once(spark, lines, out_dir)

    def write(name: str) -> tuple[str, int]:
        path = f"{out_dir}/{name}"
        publish(ALL_REPORTS[name](trips), path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = [pool.submit(write, name) for name in ALL_REPORTS]
        wait(futures)
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return _rows(spark, [f.result() for f in futures])


ROUNDTRIP_SCHEMA = T.StructType([T.StructField("format", T.StringType()),
                                 T.StructField("rows_written", T.LongType()),
                                 T.StructField("same_rows", T.BooleanType())])


def report_write_roundtrip(spark: SparkSession, report: DataFrame, out_dir: str,
                           formats: tuple[str, ...] = ("parquet", "csv", "json"),
                           mode: str = "errorifexists") -> DataFrame:
    """Write ``report`` once per format and check each folder reads back to the
    same rows (as a multiset).  Existing folders are refused unless
    ``mode='overwrite'``."""
    results = []
    for fmt in formats:
        path = f"{out_dir}/{fmt}"
        write_report(report, path, fmt, mode)
        back = read_report(spark, path, report.schema, fmt)
        same = back.exceptAll(report).isEmpty() and report.exceptAll(back).isEmpty()
        results.append((fmt, back.count(), same))
    return spark.createDataFrame(results, ROUNDTRIP_SCHEMA)


#: Name of a batch that holds all trips exported up to a time and not yet in the table.
EXPORTED_TO = "exported-to-%Y%m%dT%H%M%S%f"


class DailyTollTable:
    """A stored daily toll table that takes batches of newly exported trips.

    The table is a base folder plus one folder of toll increments per
    applied batch.  Applying a batch writes only the (company, trip_date)
    keys present in it; applying the same batch id again finds its folder
    complete and changes nothing.  Reading sums base and increments per key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def create(self, trips: DataFrame) -> None:
        publish(tolls.tolls_by_day(trips), f"{self.path}/base")

    def apply_batch(self, batch: DataFrame, batch_id: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError("batch_id may hold letters, digits, '_', '.' and '-' only")
        return publish(tolls.tolls_by_day(batch), f"{self.path}/increments/batch={batch_id}")

    def read_to(self) -> datetime | None:
        """The latest export time that a batch named by :data:`EXPORTED_TO` has covered."""
        names = folder_names(f"{self.path}/increments")
        return max((datetime.strptime(n, f"batch={EXPORTED_TO}") for n in names
                    if n.startswith("batch=exported-to-")), default=None)

    def read(self) -> DataFrame:
        schema = T.StructType([T.StructField("company", T.StringType()),
                               T.StructField("trip_date", T.DateType()),
                               T.StructField("tolls", T.DecimalType(22, 2))])
        base = self.spark.read.schema(schema).parquet(f"{self.path}/base")
        parts = base
        if path_exists(f"{self.path}/increments"):
            parts = base.unionByName(self.spark.read.parquet(f"{self.path}/increments")
                                     .select("company", "trip_date", "tolls"))
        return (parts.groupBy("company", "trip_date")
                .agg(F.sum("tolls").cast("decimal(22,2)").alias("tolls")))


def refresh_daily_toll_report(spark: SparkSession, trips: DataFrame, cutoff: datetime,
                              table_dir: str) -> DataFrame:
    """Bring the daily toll table up to date with ``trips`` and return it.

    Trips exported before ``cutoff`` are applied first, then the later ones.
    The table remembers the latest export time that it holds, so a further
    refresh, with any cutoff, applies only trips exported after that.  Trips
    without an export time count when the table is created.
    """
    table = DailyTollTable(spark, table_dir)
    exported = F.col("exported_at")

    def time(value: datetime):
        return F.lit(value.isoformat(" ")).cast("timestamp_ntz")

    table.create(trips.where(exported.isNull()))
    for end in trips.agg(F.max(F.when(exported < time(cutoff), exported)), F.max(exported)).first():
        done = table.read_to()
        if end is not None and (done is None or end > done):
            new = trips.where(exported <= time(end))
            table.apply_batch(new if done is None else new.where(exported > time(done)),
                              end.strftime(EXPORTED_TO))
    return table.read()
