"""Stored summaries of each area's days, from which any period's visits and cabs are told.

``summaries/load=NAME`` holds what one load of trips adds: a row per area and
day, with the visits and a sketch of the taxis seen.  Sketches merge, so a late
trip only adds a row to its own day, and no period needs the trips again.  A
load that is stored already is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions.values import area_or_zero
from taxilens.plans.reports import publish

#: 2^13 registers: estimates are mostly within 1% and a sketch has at most 8 KB.
SKETCH_BITS = 13


def area_day_summaries(trips: DataFrame) -> DataFrame:
    """area, trip_date, visits and a sketch of the taxis (``cabs``) per area and start day.

    Each trip visits its pickup and its drop-off area, 0 if unknown.  Trips
    without a start or a taxi are left out, repeated rows are not.
    """
    visits = (trips.where("taxi_id != '' and trip_start_ts is not null")
              .select("taxi_id", F.to_date("trip_start_ts").alias("trip_date"),
                      F.explode(F.array(area_or_zero("pickup_area"), area_or_zero("dropoff_area"))).alias("area")))
    return visits.groupBy("area", "trip_date").agg(
        F.count(F.lit(1)).alias("visits"), F.hll_sketch_agg("taxi_id", F.lit(SKETCH_BITS)).alias("cabs"))


def store_area_days(trips: DataFrame, run_dir: str, load: str) -> bool:
    """Add the summaries of ``trips`` under the name ``load``; returns False if that load is there already."""
    return publish(area_day_summaries(trips), f"{run_dir}/summaries/load={load}")


def rolling_area_cabs(spark: SparkSession, run_dir: str, days: int = 28) -> DataFrame:
    """Per area and day with a visit: visits and estimated different cabs over the ``days`` days that end with it."""
    stored = spark.read.parquet(f"{run_dir}/summaries")
    reached = stored.withColumn("until", F.explode(F.sequence("trip_date", F.date_add("trip_date", days - 1))))
    return (reached.groupBy("area", "until")
            .agg(F.sum("visits").alias("visits"), F.hll_sketch_estimate(F.hll_union_agg("cabs")).alias("cabs"),
                 F.max("trip_date").alias("last_visit"))
            .where("last_visit = until").select("area", F.col("until").alias("trip_date"), "visits", "cabs"))
