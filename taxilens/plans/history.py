"""A stored history of trip versions that updates in part.

Trips are spread over a fixed number of buckets by their ``trip_id``.  An
update reads and rewrites only the buckets that its trips fall in; the others
stay where an earlier update wrote them.  Each update is a folder of its own:

- ``versions/update=N/bucket=B``: the whole history of the trips in bucket B
- ``places/update=N``: for every bucket, the update that holds it; written last

Readers follow the newest ``places``, so they see an update whole or not at
all, and ``as_of`` repeats what an earlier update had.  A stopped update leaves
no ``places`` and is done again by the next call with the same trips.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.dedup import only_versions, trip_version_history
from taxilens.plans.reports import publish, write_report
from taxilens.schema import TRIPS_COLUMNS
from taxilens.session import folder_names, is_complete

#: Buckets of a new history; one should fit a task.  A stored history keeps its number.
BUCKETS = 64

PLACES_SCHEMA = "bucket int, folder string, buckets int"


def finished_updates(run_dir: str) -> int:
    """The number of updates that are complete; they are numbered from 1 without gaps."""
    names = [n for n in folder_names(f"{run_dir}/places") if n.startswith("update=")]
    return max([int(n.removeprefix("update=")) for n in names if is_complete(f"{run_dir}/places/{n}")], default=0)


def _places(spark: SparkSession, run_dir: str, update: int) -> list:
    """Where each bucket lies: at most one row per bucket."""
    return spark.read.schema(PLACES_SCHEMA).parquet(f"{run_dir}/places/update={update}").collect() if update else []


def _read(spark: SparkSession, run_dir: str, places: list, like: DataFrame) -> DataFrame:
    paths = [f"{run_dir}/versions/{p.folder}/bucket={p.bucket}" for p in places]
    return spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)


def read_history(spark: SparkSession, run_dir: str, as_of: int | None = None) -> DataFrame:
    """All versions of all trips, as the newest update left them, or update ``as_of``."""
    places = _places(spark, run_dir, finished_updates(run_dir) if as_of is None else as_of)
    if not places:
        raise FileNotFoundError(f"{run_dir} holds no finished update {as_of or ''}".rstrip())
    first = spark.read.parquet(f"{run_dir}/versions/{places[0].folder}/bucket={places[0].bucket}")
    return _read(spark, run_dir, places, first)


def update_history(spark: SparkSession, trips: DataFrame, run_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``trips`` to the history in ``run_dir`` and return it; versions that it has already change nothing.

    One update may run at a time for each ``run_dir``.
    """
    update = finished_updates(run_dir) + 1
    places = _places(spark, run_dir, update - 1)
    buckets = places[0].buckets if places else buckets
    bucket = F.pmod(F.xxhash64("trip_id"), F.lit(buckets)).cast("int")
    # A new history has no buckets to read or keep, so its trips needn't be read to find theirs.
    touched = {r.bucket for r in trips.select(bucket.alias("bucket")).distinct().collect()} if places else set()
    if not touched and places:
        return read_history(spark, run_dir)
    rows = trips.select(*TRIPS_COLUMNS)
    stored = _read(spark, run_dir, [p for p in places if p.bucket in touched], only_versions(rows))
    history = trip_version_history(stored.select(*TRIPS_COLUMNS).unionByName(rows)).withColumn("bucket", bucket)
    # A folder of its own for each attempt: what a stopped one left is never read.
    folder = f"update={update}-{uuid.uuid4().hex[:12]}"
    write_report(history.repartition("bucket"), f"{run_dir}/versions/{folder}", partition_by=("bucket",))
    written = [int(n.removeprefix("bucket=")) for n in folder_names(f"{run_dir}/versions/{folder}") if n.startswith("bucket=")]
    kept = [(p.bucket, p.folder, buckets) for p in places if p.bucket not in touched]
    publish(spark.createDataFrame([*kept, *[(b, folder, buckets) for b in sorted(written)]], PLACES_SCHEMA),
            f"{run_dir}/places/update={update}")
    return read_history(spark, run_dir)
