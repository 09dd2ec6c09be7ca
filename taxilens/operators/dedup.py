"""Repeated deliveries and corrected versions of trips.

- identical copies: rows equal in every trip column (re-deliveries);
- versions: rows sharing trip_id where a later export corrects an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.id_marks import split_repeats
from taxilens.schema import TRIP_COLUMNS, TRIPS_COLUMNS


def identical_trip_groups(trips: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all 24 trip columns, with their copies.

    export_seq and exported_at are ignored; nulls group together.
    """
    return (trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def duplicate_trip_groups(trips: DataFrame) -> DataFrame:
    """One row per distinct trips row (all 26 columns) with its number of copies.

    Copies share trip_id and export_seq, so only rows that do are shuffled.
    """
    once, others = split_repeats(trips, "trip_id", "export_seq")
    return (once.select(*TRIPS_COLUMNS, F.lit(1).cast("long").alias("copies"))
            .unionByName(others.groupBy(*TRIPS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))))


def surplus_copies(groups: DataFrame, block: int = 100_000) -> DataFrame:
    """The rows to quarantine: copies - 1 rows for each repeated row, numbered from 2.

    A row repeated very often would make one task write all its surplus
    copies, so each row's copy numbers are cut into blocks of at most
    ``block``; the block rows are spread over the cluster and expanded there.
    """
    repeated = groups.where(F.col("copies") > 1)
    n_blocks = F.floor((F.col("copies") - 2) / block).cast("long")
    blocks = (repeated.withColumn("blk", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks)))
              .repartition(F.col("export_seq"), F.col("blk")))
    first = F.lit(2) + F.col("blk") * block
    last = F.least(F.col("copies"), first + block - 1)
    return blocks.select(*TRIPS_COLUMNS,
                         F.explode(F.sequence(first, last)).alias("copy_no"))


def latest_trip_versions(trips: DataFrame) -> DataFrame:
    """One row per trip_id: the row with the largest export_seq, its columns unchanged.

    Most trips have one row, which stays where it is read; only rows that
    share their trip_id are shuffled and compared.  Only the input's columns
    travel, so a caller that needs a few columns selects them (with trip_id
    and export_seq) first.
    """
    once, others = split_repeats(trips, "trip_id")
    row = F.struct(*[F.col(c) for c in trips.columns])
    return once.unionByName(others.groupBy("trip_id")
                            .agg(F.max_by(row, F.col("export_seq")).alias("row"))
                            .select("row.*"))


def merge_trip_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of trip versions into a current-trips table.

    A row replaces the stored one only when its export_seq is larger, so an
    older export never wins and merging the same batch again changes nothing.
    """
    rows = batch.select(*TRIPS_COLUMNS)
    if current is not None:
        rows = current.select(*TRIPS_COLUMNS).unionByName(rows)
    return latest_trip_versions(rows)


def only_versions(trips: DataFrame) -> DataFrame:
    """The history of trips that have one row each."""
    return trips.select(*TRIPS_COLUMNS, F.lit(1).alias("version"),
                        F.lit(None).cast(trips.schema["exported_at"].dataType).alias("valid_to"),
                        F.lit(True).alias("is_current"))


def trip_version_history(trips: DataFrame) -> DataFrame:
    """Every version of each trip with its number and the time until which it was current.

    A version is a (trip_id, export_seq); rows that share both are copies and
    count once.  ``valid_to`` is the export time of the next version, null for
    the last one, which alone ``is_current``.  Trips with a single row are not
    shuffled.
    """
    once, others = split_repeats(trips, "trip_id")
    return only_versions(once).unionByName(_numbered_versions(others))


def _numbered_versions(trips: DataFrame) -> DataFrame:
    rows = trips.select(*TRIPS_COLUMNS).distinct()
    versions = Window.partitionBy("trip_id").orderBy("export_seq")
    following = F.lead("exported_at").over(versions)
    return rows.withColumns({
        "version": F.row_number().over(versions),
        "valid_to": following,
        "is_current": F.lead("export_seq").over(versions).isNull(),
    })


IDENTICAL_TRIP_GROUPS_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)}, count(*) AS copies
FROM trips GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_TRIP_QUARANTINE_SQL = f"""
SELECT {", ".join(TRIPS_COLUMNS)}, count(*) AS copies FROM trips GROUP BY ALL
"""

LATEST_TRIP_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY export_seq DESC) AS rn FROM trips
) WHERE rn = 1
"""

TRIP_VERSION_HISTORY_SQL = """
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(exported_at) OVER w AS valid_to,
       lead(export_seq) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM trips) WINDOW w AS (PARTITION BY trip_id ORDER BY export_seq)
"""
