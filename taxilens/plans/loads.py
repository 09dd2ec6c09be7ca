"""Loading export files as they arrive into one trips table.

A run folder keeps everything across calls:

- ``planned/load=N``: the files that load N takes up, written before anything else
- ``trips/load=N`` and ``rejects/load=N``: their typed trips and rejected lines
- ``income/load=N``: the quarterly income of these trips
- ``files/load=N``: the ledger, one row per file with its counts; written last, it ends the load
- ``reports/load=N``: the quarterly income report over all trips up to load N

Each part appears whole or not at all.  A stopped call is repeated by the next
one with the same plan: it keeps the parts that are there and writes the
others, so no trip is lost or doubled even if more files have come since.
``trips`` is one table with the load as a partition column; ``loaded_trips``
leaves out a load that is still unfinished.

The work of a call depends on the new files.  Trips loaded before aren't read
again: the report adds up the stored income.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.income import quarterly_income
from taxilens.operators.nesting import nest_as_two_level_map
from taxilens.plans.reports import publish
from taxilens.session import folder_names, is_complete
from taxilens.sources.export import accepted_trips, parse_export, rejected_lines

PLANNED_SCHEMA = "file_name string"
LEDGER_SCHEMA = "file_name string, lines bigint, trips bigint, rejected bigint, load int"


def finished_loads(run_dir: str) -> int:
    """The number of loads that are complete; they are numbered from 1 without gaps."""
    loads = [int(name.removeprefix("load=")) for name in folder_names(f"{run_dir}/files") if name.startswith("load=")]
    return max([n for n in loads if is_complete(f"{run_dir}/files/load={n}")], default=0)


def loaded_files(spark: SparkSession, run_dir: str) -> DataFrame:
    """The ledger: file_name, lines, trips, rejected and load of every file that was loaded."""
    if not finished_loads(run_dir):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{run_dir}/files")


def loaded_trips(spark: SparkSession, run_dir: str) -> DataFrame:
    """The typed trips of all finished loads, with their ``load``."""
    return spark.read.parquet(f"{run_dir}/trips").where(F.col("load") <= finished_loads(run_dir))


def loaded_rejects(spark: SparkSession, run_dir: str) -> DataFrame:
    """The rejected lines of all finished loads, with their reason and ``load``."""
    return spark.read.parquet(f"{run_dir}/rejects").where(F.col("load") <= finished_loads(run_dir))


def current_income_report(spark: SparkSession, run_dir: str) -> DataFrame:
    """The quarterly income report over all loaded trips, as written by the last finished load."""
    return spark.read.parquet(f"{run_dir}/reports/load={finished_loads(run_dir)}")


def _file_counts(planned: DataFrame, trips: DataFrame, rejects: DataFrame) -> DataFrame:
    count = lambda rows, name: rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(name))
    joined = (planned.join(count(trips, "trips"), "file_name", "left")
              .join(count(rejects, "rejected"), "file_name", "left").fillna(0, ["trips", "rejected"]))
    return joined.select("file_name", (F.col("trips") + F.col("rejected")).alias("lines"), "trips", "rejected")


def load_new_files(spark: SparkSession, lines: DataFrame, run_dir: str) -> DataFrame:
    """Load the files of ``lines`` that no earlier call finished, and bring the income report up to date.

    ``lines`` has (file_name, line_no, line) for all files that are there.  A
    file counts as complete when it first appears; later lines of the same
    name aren't taken up.  A call without new files makes an empty load.
    Returns the ledger.  One call may run at a time for each ``run_dir``.
    """
    load = finished_loads(run_dir) + 1
    part = lambda name: f"{run_dir}/{name}/load={load}"
    read = lambda name: spark.read.parquet(part(name))

    new = lines.select("file_name").distinct().join(loaded_files(spark, run_dir), "file_name", "left_anti")
    publish(new, part("planned"))
    planned = spark.read.schema(PLANNED_SCHEMA).parquet(part("planned"))
    parsed = parse_export(lines.join(planned, "file_name", "left_semi").select(*lines.columns))
    publish(accepted_trips(parsed), part("trips"))
    publish(rejected_lines(parsed), part("rejects"))

    publish(quarterly_income(read("trips").where(F.col("trip_start_ts").isNotNull())), part("income"))
    income = (spark.read.parquet(f"{run_dir}/income").where(F.col("load") <= load)
              .groupBy("company", "year", "quarter").agg(F.sum("income").cast("decimal(23,2)").alias("income")))
    publish(nest_as_two_level_map(income, "company", "year", "quarter", "income", "income"), part("reports"))
    publish(_file_counts(planned, read("trips"), read("rejects")), part("files"))
    return loaded_files(spark, run_dir)
