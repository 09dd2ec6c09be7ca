"""Chains of areas that many cabs drive one after another."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.values import area_or_zero
from taxilens.operators.dedup import latest_trip_versions

SHORTEST, LONGEST = 3, 5


def cab_trips(trips: DataFrame) -> DataFrame:
    """The latest version of each trip that has a taxi and a start: taxi, day, start, seq, pickup, dropoff.

    ``taxi`` is a 16-byte digest, since the long taxi ids would make up most of
    what is shuffled.  Trips follow each other by start, then by ``export_seq``.
    Unknown areas are 0.
    """
    needed = ("trip_id", "taxi_id", "trip_start_ts", "export_seq", "pickup_area", "dropoff_area")
    return (latest_trip_versions(trips.select(*needed)).where("taxi_id != '' and trip_start_ts is not null")
            .select(F.unhex(F.md5("taxi_id")).alias("taxi"), F.to_date("trip_start_ts").alias("day"),
                    F.col("trip_start_ts").alias("start"), F.col("export_seq").alias("seq"),
                    area_or_zero("pickup_area").alias("pickup"), area_or_zero("dropoff_area").alias("dropoff")))


def area_path(trips: DataFrame) -> DataFrame:
    """Each taxi's pickups and drop-offs in order, without those in the same area as the one before.

    Returns taxi, day, start, seq, stop (0 or 1) and area.  One taxi may hold a
    large part of all trips, so each day is handled by itself and only gets the
    last area of the taxi's previous working day.
    """
    days = Window.partitionBy("taxi").orderBy("day")
    carried = (trips.groupBy("taxi", "day").agg(F.max_by("dropoff", F.struct("start", "seq")).alias("carried"))
               .select("taxi", F.lead("day").over(days).alias("day"), "carried").where("day is not null"))
    before = F.lag("dropoff").over(Window.partitionBy("taxi", "day").orderBy("start", "seq"))
    stop = lambda n, area, last: F.struct(F.lit(n).alias("stop"), F.col(area).alias("area"), last.alias("last"))
    stops = F.array(stop(0, "pickup", F.coalesce("before", "carried")), stop(1, "dropoff", F.col("pickup")))
    return (trips.withColumn("before", before).join(carried, ["taxi", "day"], "left")
            .select("taxi", "day", "start", "seq", F.inline(F.filter(stops, lambda s: ~s["area"].eqNullSafe(s["last"]))))
            .drop("last"))


def area_chains(path: DataFrame) -> DataFrame:
    """Every run of 3 to 5 stops of a path, as taxi and chain ('8>32>8'), once for each place where it begins.

    A day's last stops go on with the first ones of the taxi's next days in the
    path.  Each of these has at least one stop, so looking as many days ahead
    as a chain may need stops is enough.
    """
    ahead = LONGEST - 1
    within = Window.partitionBy("taxi", "day").orderBy("start", "seq", "stop")
    heads = (path.withColumn("place", F.row_number().over(within)).where(F.col("place") <= ahead)
             .groupBy("taxi", "day").agg(F.sort_array(F.collect_list(F.struct("place", "area"))).alias("head")))
    following = F.collect_list("head.area").over(Window.partitionBy("taxi").orderBy("day").rowsBetween(1, ahead))
    tails = heads.select("taxi", "day", F.slice(F.flatten(following), 1, ahead).alias("tail"))
    same_day = F.array_compact(F.array("area", *[F.lead("area", n).over(within) for n in range(1, LONGEST)]))
    areas = (path.withColumn("same_day", same_day).join(tails, ["taxi", "day"])
             .select("taxi", F.slice(F.concat("same_day", "tail"), 1, LONGEST).alias("areas")))
    chains = [F.when(F.size("areas") >= n, F.array_join(F.slice("areas", 1, n), ">"))
              for n in range(SHORTEST, LONGEST + 1)]
    return areas.select("taxi", F.explode(F.array(*chains)).alias("chain")).where("chain is not null")


def frequent_area_chains(trips: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Chains driven by at least two taxis and ``min_share`` of all: chain, cabs, times.

    ``times`` counts overlapping occurrences too.  Occurrences are first
    counted per taxi, so neither a busy taxi nor a common chain gathers rows.
    """
    driven = cab_trips(trips)
    taxis = driven.agg(F.count_distinct("taxi")).scalar()
    return (area_chains(area_path(driven)).groupBy("taxi", "chain").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("chain").agg(F.count(F.lit(1)).alias("cabs"), F.sum("times").alias("times"))
            .where((F.col("cabs") >= 2) & (F.col("cabs") >= taxis * F.lit(Decimal(str(min_share))))))


FREQUENT_AREA_CHAINS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY export_seq DESC) AS rn FROM trips)
  WHERE rn = 1 AND taxi_id <> '' AND trip_start_ts IS NOT NULL
), stops AS (
  SELECT taxi_id, trip_start_ts, export_seq, 0 AS stop, coalesce(pickup_area, 0) AS area FROM latest
  UNION ALL SELECT taxi_id, trip_start_ts, export_seq, 1, coalesce(dropoff_area, 0) FROM latest
), path AS (
  SELECT * FROM stops
  QUALIFY lag(area) OVER (PARTITION BY taxi_id ORDER BY trip_start_ts, export_seq, stop) IS DISTINCT FROM area
), ahead AS (
  SELECT taxi_id, list(area) OVER (PARTITION BY taxi_id ORDER BY trip_start_ts, export_seq, stop
                                   ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS areas
  FROM path
), chains AS (
  SELECT taxi_id, array_to_string(areas[1:n], '>') AS chain FROM ahead, range(3, 6) AS lengths(n) WHERE len(areas) >= n
)
SELECT chain, count(DISTINCT taxi_id) AS cabs, count(*) AS times FROM chains GROUP BY chain
HAVING cabs >= 2 AND cabs >= 0.1 * (SELECT count(DISTINCT taxi_id) FROM stops)
"""
