"""What a cab did one trip after another: clashing trips, where the next fare was found, and shifts.

All reports look at one row per ``trip_id`` (its latest version) and leave
out trips without a taxi or without times.  A single taxi may hold a large
part of all trips, so no task handles a whole taxi: its trips are cut by the
day they start or end, and only one summary per taxi and day is ordered
across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.id_marks import IdMarks
from taxilens.functions.values import area_or_zero
from taxilens.operators.dedup import latest_trip_versions
from taxilens.operators.trips import income_column


def timed_cab_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """The latest version of each trip that has a taxi, a start and an end, with ``columns``.

    Only these columns travel when versions are compared.  An unusable latest
    version is not replaced by an older one.
    """
    needed = dict.fromkeys(("trip_id", "taxi_id", "trip_start_ts", "trip_end_ts", "export_seq", *columns))
    return (latest_trip_versions(trips.select(*needed))
            .where("taxi_id != '' and trip_start_ts is not null and trip_end_ts is not null"))


def _micros(column: str):
    return F.unix_micros(F.col(column).cast("timestamp"))


def _without_lone_trips(used: DataFrame, trips: DataFrame) -> DataFrame:
    """``used`` without trips that surely overlap no other trip of their taxi.

    Each trip is compared with its neighbours in the day it starts and in the
    day it ends.  Only trips that go on for whole days can overlap others
    unseen, so where ``trips`` has one, all trips of its taxi in the same
    months are kept.  Trips over midnight are always kept.
    """
    start_day, end_day = F.to_date("trip_start_ts"), F.to_date("trip_end_ts")
    month = lambda column: 12 * F.year(column) + F.month(column)
    whole_days = (trips.where(F.datediff(end_day, start_day) > 1)
                  .groupBy("taxi_id", month("trip_end_ts").alias("last")).agg(F.min(month("trip_start_ts")).alias("first"))
                  .select("taxi_id", F.explode(F.sequence("first", "last")).alias("month")))
    long_trips = IdMarks(whole_days.select(F.xxhash64("taxi_id", "month").alias("hash")))
    order = Window.partitionBy("taxi_id", "day").orderBy("trip_start_ts")
    latest_end = F.max("trip_end_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("trip_start_ts").over(order)
    placed = (used.select("*", F.explode(F.array_distinct(F.array(start_day, end_day))).alias("day"))
              .withColumns({"latest_end": latest_end, "next_start": next_start})
              .where(F.col("day") == start_day))
    overlaps = F.expr("coalesce(latest_end > trip_start_ts, false) or coalesce(next_start < trip_end_ts, false)")
    lone = (start_day == end_day) & ~overlaps
    return long_trips.having(placed, F.when(lone, F.xxhash64("taxi_id", month("trip_start_ts")))).select(used.columns)


def double_booked_cabs(trips: DataFrame) -> DataFrame:
    """Trips that overlap another trip of the same taxi, with the number of such trips.

    A trip clashes with those that start before it ends, but for those that
    have ended when it starts.  Both are counted along the taxi's sorted
    starts and ends, so trips are never paired: the work grows with the trips,
    not with the clashes.  Trips that end when or before they start are left out.
    A trip without a clash lies before both ends of another trip or behind
    them, so most of these are left out first, which changes no count.
    """
    used = timed_cab_trips(trips).where("trip_end_ts > trip_start_ts").drop("export_seq")
    # Dealt out by trip_id, the few trips left are shuffled once for both uses below.
    used = _without_lone_trips(used, trips).repartition("trip_id")
    # Every trip appears at its start, which counts for later ends, and at its end, which counts for later starts.
    event = lambda column, starts: F.struct(_micros(column).alias("at"), F.lit(starts).alias("is_start"))
    events = (used.select("*", F.inline(F.array(event("trip_start_ts", 1), event("trip_end_ts", 0))))
              .withColumn("day", F.floor(F.col("at") / 86_400_000_000)))
    before = Window.partitionBy("taxi_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("taxi_id", "day").agg(F.sum("is_start").alias("starts"), F.count(F.lit(1)).alias("events"))
            .select("taxi_id", "day", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("starts_before"),
                    F.coalesce(F.sum(F.col("events") - F.col("starts")).over(before), F.lit(0)).alias("ends_before")))
    day = Window.partitionBy("taxi_id", "day").orderBy("at")
    earlier_starts = F.coalesce(F.sum("is_start").over(day.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends_so_far = F.sum(1 - F.col("is_start")).over(day.rangeBetween(Window.unboundedPreceding, 0))
    counted = (events.withColumns({"earlier_starts": earlier_starts, "ends_so_far": ends_so_far})
               .join(days, ["taxi_id", "day"])
               .withColumn("part", F.when(F.col("is_start") == 1, -F.col("ends_so_far") - F.col("ends_before"))
                           .otherwise(F.col("earlier_starts") + F.col("starts_before"))))
    # The trip itself is among the starts before its end.
    return (counted.groupBy("trip_id", "taxi_id", "trip_start_ts", "trip_end_ts")
            .agg((F.sum("part") - 1).alias("clashes")).where("clashes > 0"))


def following_trips(trips: DataFrame) -> DataFrame:
    """Each trip's drop-off area with the next trip of its taxi: area, next_area, wait in seconds, next_income.

    Trips follow each other by start, then by ``export_seq``.  A taxi's first
    trip of a day is also put behind the trips of its previous working day, so
    that every trip finds the next one within its own day.
    """
    start = F.struct("trip_start_ts", "export_seq")
    used = (timed_cab_trips(trips, "pickup_area", "dropoff_area", "fare", "tips")
            .select("taxi_id", F.to_date("trip_start_ts").alias("day"), start.alias("start"), "trip_end_ts",
                    area_or_zero("pickup_area").alias("pickup"), area_or_zero("dropoff_area").alias("dropoff"),
                    income_column().alias("income")))
    firsts = (used.groupBy("taxi_id", "day").agg(F.min(F.struct("start", "pickup", "income")).alias("first"))
              .withColumn("day", F.lag("day").over(Window.partitionBy("taxi_id").orderBy("day")))
              .where("day is not null")
              .select("taxi_id", "day", "first.start", F.lit(None).cast("timestamp_ntz").alias("trip_end_ts"),
                      "first.pickup", F.lit(None).cast("int").alias("dropoff"), "first.income"))
    order = Window.partitionBy("taxi_id", "day").orderBy("start")
    ahead = F.lead(F.struct("start", "pickup", "income")).over(order)
    return (used.unionByName(firsts).withColumn("next", ahead)
            .where("trip_end_ts is not null and next is not null")
            .select(F.col("dropoff").alias("area"), F.col("next.pickup").alias("next_area"),
                    ((F.unix_micros(F.col("next.start.trip_start_ts").cast("timestamp")) - _micros("trip_end_ts"))
                     / 1_000_000).alias("wait"),
                    F.col("next.income").alias("next_income")))


def next_fare_by_area(trips: DataFrame) -> DataFrame:
    """Per drop-off area and area of the next pickup: moves, median wait in seconds and income of the next trips.

    The median is exact.  Equal waits are first counted, so a frequent pair of
    areas brings one row per different wait to its running count.
    """
    counts = (following_trips(trips).groupBy("area", "next_area", "wait")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("next_income").alias("income")))
    pair = Window.partitionBy("area", "next_area")
    upto = F.sum("n").over(pair.orderBy("wait"))
    placed = counts.withColumns({"upto": upto, "moves": F.sum("n").over(pair)})
    # The middle values are those at places (moves + 1) div 2 and moves div 2 + 1; they are one for odd counts.
    holds = lambda place: F.when((F.col("upto") >= F.expr(place)) & (F.col("upto") - F.col("n") < F.expr(place)), F.col("wait"))
    return (placed.groupBy("area", "next_area")
            .agg(F.sum("n").alias("moves"),
                 ((F.max(holds("(moves + 1) div 2")) + F.max(holds("moves div 2 + 1"))) / 2).alias("median_wait"),
                 F.sum("income").cast("decimal(23,2)").alias("next_income")))


def cab_shifts(trips: DataFrame, rest_hours: float = 8) -> DataFrame:
    """Each taxi's shifts: start, latest end, trips, seconds with a fare and income (fare + tips).

    A shift begins with a trip that starts at least ``rest_hours`` after every
    earlier trip has ended.  Time that several trips cover counts once.  Trips
    that end before they start are left out.  Trips are first added up within
    their day, to parts that a rest separates; only these parts are then
    ordered across days and put together to shifts.
    """
    rested = lambda start, free_since: free_since.isNull() | (start - free_since >= int(rest_hours * 3_600_000_000))
    start_day, end_day = F.to_date("trip_start_ts"), F.to_date("trip_end_ts")
    # A trip that ends on a later day also appears there, so that the time it covers on that day isn't counted again.
    used = (timed_cab_trips(trips, "fare", "tips").where("trip_end_ts >= trip_start_ts")
            .select("taxi_id", "trip_start_ts", "trip_end_ts", income_column().alias("income"),
                    F.explode(F.array_distinct(F.array(start_day, end_day))).alias("day")))
    so_far = Window.partitionBy("taxi_id", "day").orderBy("trip_start_ts").rowsBetween(Window.unboundedPreceding, 0)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    start, end, free_since = _micros("trip_start_ts"), _micros("trip_end_ts"), _micros("free_since")
    placed = (used.withColumn("free_since", F.max("trip_end_ts").over(earlier))
              .withColumn("begun", F.when((start_day == F.col("day")) & rested(start, free_since), F.col("trip_start_ts")))
              .withColumn("begun", F.max("begun").over(so_far))
              .where(start_day == F.col("day")))
    parts = (placed.groupBy("taxi_id", "day", "begun")
             .agg(F.count(F.lit(1)).alias("trips"), F.max("trip_end_ts").alias("trip_end_ts"), F.sum("income").alias("income"),
                  F.sum(F.greatest(end - F.greatest(start, free_since), F.lit(0))).alias("busy")))
    # A day's first part has no beginning of its own if it goes on with a trip of an earlier day.
    parts_so_far = (Window.partitionBy("taxi_id").orderBy("day", F.col("begun").asc_nulls_first())
                    .rowsBetween(Window.unboundedPreceding, 0))
    earlier_parts = parts_so_far.rowsBetween(Window.unboundedPreceding, -1)
    shifts = (parts.withColumn("free_since", F.max("trip_end_ts").over(earlier_parts))
              .withColumn("shift_start", F.when(rested(_micros("begun"), free_since), F.col("begun")))
              .withColumn("shift_start", F.max("shift_start").over(parts_so_far))
              # An earlier trip may go on beyond this day; least() passes over the null of a taxi's first part.
              .withColumn("busy", F.greatest(F.least("busy", end - free_since), F.lit(0))))
    return (shifts.groupBy("taxi_id", "shift_start")
            .agg(F.max("trip_end_ts").alias("shift_end"), F.sum("trips").alias("trips"),
                 F.expr("sum(busy) div 1000000").alias("busy_seconds"), F.sum("income").cast("decimal(23,2)").alias("income")))


_LATEST_CAB_TRIPS_SQL = """
SELECT * FROM (
  SELECT DISTINCT trip_id, taxi_id, trip_start_ts, trip_end_ts, export_seq, pickup_area, dropoff_area, fare, tips,
         rank() OVER (PARTITION BY trip_id ORDER BY export_seq DESC) AS version_rank
  FROM trips
) WHERE version_rank = 1 AND taxi_id <> '' AND trip_start_ts IS NOT NULL AND trip_end_ts IS NOT NULL
"""

DOUBLE_BOOKED_CABS_SQL = f"""
WITH t AS ({_LATEST_CAB_TRIPS_SQL} AND trip_end_ts > trip_start_ts)
SELECT a.trip_id, a.taxi_id, a.trip_start_ts, a.trip_end_ts, count(*) AS clashes
FROM t a JOIN t b ON a.taxi_id = b.taxi_id AND a.trip_id <> b.trip_id
  AND a.trip_start_ts < b.trip_end_ts AND b.trip_start_ts < a.trip_end_ts
GROUP BY ALL
"""

NEXT_FARE_BY_AREA_SQL = f"""
WITH t AS ({_LATEST_CAB_TRIPS_SQL}), moves AS (
  SELECT coalesce(dropoff_area, 0) AS area, trip_end_ts, lead(coalesce(pickup_area, 0)) OVER w AS next_area,
         lead(trip_start_ts) OVER w AS next_start, lead(coalesce(fare, 0) + coalesce(tips, 0)) OVER w AS income
  FROM t WINDOW w AS (PARTITION BY taxi_id ORDER BY trip_start_ts, export_seq)
)
SELECT area, next_area, count(*) AS moves,
       median(CAST(epoch_us(next_start) - epoch_us(trip_end_ts) AS DOUBLE) / 1000000) AS median_wait,
       CAST(sum(income) AS DECIMAL(23, 2)) AS next_income
FROM moves WHERE next_area IS NOT NULL GROUP BY ALL
"""

CAB_SHIFTS_SQL = f"""
WITH t AS ({_LATEST_CAB_TRIPS_SQL} AND trip_end_ts >= trip_start_ts), ends AS (
  SELECT *, max(trip_end_ts) OVER (PARTITION BY taxi_id ORDER BY trip_start_ts
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS free_since,
         max(trip_end_ts) OVER (PARTITION BY taxi_id ORDER BY trip_start_ts, trip_end_ts, trip_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM t
), shifts AS (
  SELECT *, max(CASE WHEN free_since IS NULL OR trip_start_ts >= free_since + INTERVAL 8 HOUR THEN trip_start_ts END)
            OVER (PARTITION BY taxi_id ORDER BY trip_start_ts) AS shift_start
  FROM ends
)
SELECT taxi_id, shift_start, max(trip_end_ts) AS shift_end, count(*) AS trips,
       CAST(sum(greatest(epoch_us(trip_end_ts) - epoch_us(greatest(trip_start_ts, covered)), 0)) // 1000000 AS BIGINT) AS busy_seconds,
       CAST(sum(coalesce(fare, 0) + coalesce(tips, 0)) AS DECIMAL(23, 2)) AS income
FROM shifts GROUP BY taxi_id, shift_start
"""
