"""Likely cancelled trips: at most 0.70 miles, missing miles counted as 0.

The reports list one element per cancelled trip (an area per trip, or a
date per trip).  Collecting raw rows per group would put a whole hot group
into one task, so the lists are built from pre-aggregated counts: first
count cancelled trips per (group, element) with map-side combine, then
collect those few counted entries per group and expand each entry with
``array_repeat``.  The collected state per group is bounded by the number of
distinct elements (areas or days), not by the number of trips.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import trip_date
from taxilens.functions.values import area_or_zero
from taxilens.operators.nesting import nest_as_list
from taxilens.operators.trips import DEFAULT_CANCEL_MILES, cancelled_trips, trips_with_company


def _counted_lists(rows: DataFrame, keys: list[str], element: str, list_name: str
                   ) -> DataFrame:
    per_element = rows.groupBy(*keys, element).agg(F.count(F.lit(1)).alias("n"))
    entries = F.sort_array(F.collect_list(F.struct(F.col(element).alias("e"),
                                                   F.col("n").alias("n"))))
    expanded: Column = F.flatten(F.transform(
        F.col("entries"), lambda x: F.array_repeat(x["e"], x["n"].cast("int"))))
    return (per_element.groupBy(*keys)
            .agg(F.sum("n").alias("cancelled"), entries.alias("entries"))
            .select(*keys, "cancelled", expanded.alias(list_name)))


def cancelled_trip_counts(trips: DataFrame, max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES
                          ) -> DataFrame:
    """company, area_id, trip_date, cancelled: a flat table of counts, '' and null dates kept.

    Unlike the lists of ``cancellations_by_day`` and ``cancellations_by_area``,
    its rows do not grow with the number of trips.
    """
    return (cancelled_trips(trips, max_miles)
            .groupBy("company", area_or_zero("area_id").alias("area_id"),
                     trip_date("trip_start_ts").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("cancelled")))


def cancellations_by_day(trips: DataFrame, max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES
                         ) -> DataFrame:
    """company, trip_date, cancelled, area_ids for named companies.

    area_ids holds each cancelled trip's area (null as 0), ascending.
    """
    rows = (cancelled_trips(trips_with_company(trips), max_miles)
            .select("company", trip_date("trip_start_ts").alias("trip_date"),
                    area_or_zero("area_id").alias("area_id")))
    return _counted_lists(rows, ["company", "trip_date"], "area_id", "area_ids")


def cancellations_by_area(trips: DataFrame,
                          max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES) -> DataFrame:
    """company, area_id, cancelled, trip_dates; the unnamed company '' is kept.

    trip_dates holds each cancelled trip's start date, ascending, nulls first.
    """
    rows = (cancelled_trips(trips, max_miles)
            .select("company", area_or_zero("area_id").alias("area_id"),
                    trip_date("trip_start_ts").alias("trip_date")))
    return _counted_lists(rows, ["company", "area_id"], "trip_date", "trip_dates")


def cancellations_by_day_report(trips: DataFrame,
                                max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES
                                ) -> DataFrame:
    """One record per named company: days = [(trip_date, cancelled, area_ids)] by date."""
    return nest_as_list(cancellations_by_day(trips, max_miles), "company",
                        ["trip_date", "cancelled", "area_ids"], "days", order_by=["trip_date"])


def cancellations_by_area_report(trips: DataFrame,
                                 max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES
                                 ) -> DataFrame:
    """One record per company ('' kept): areas = [(area_id, cancelled, trip_dates)]."""
    return nest_as_list(cancellations_by_area(trips, max_miles), "company",
                        ["area_id", "cancelled", "trip_dates"], "areas", order_by=["area_id"])


def cancellation_counts(trips: DataFrame,
                        max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES) -> DataFrame:
    """company, by_area, by_day: cancelled trips summed over each report."""
    by_area = (cancellations_by_area(trips, max_miles)
               .groupBy("company").agg(F.sum("cancelled").alias("by_area")))
    by_day = (cancellations_by_day(trips, max_miles)
              .groupBy("company").agg(F.sum("cancelled").alias("by_day")))
    return (by_area.join(by_day, "company", "full")
            .select("company",
                    F.coalesce("by_area", F.lit(0)).cast("bigint").alias("by_area"),
                    F.coalesce("by_day", F.lit(0)).cast("bigint").alias("by_day")))


def cancellation_reconciliation(trips: DataFrame,
                                max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES
                                ) -> DataFrame:
    """Per company: do cancellations by area and by day agree?

    The unnamed company '' appears only by area, so it is consistent when its
    by_day count is 0.
    """
    counts = cancellation_counts(trips, max_miles)
    consistent = F.when(F.col("company") == F.lit(""), F.col("by_day") == 0).otherwise(
        F.col("by_day") == F.col("by_area"))
    return counts.withColumn("consistent", consistent)


CANCELLATIONS_BY_DAY_SQL = """
SELECT company, CAST(trip_start_ts AS DATE) AS trip_date, count(*) AS cancelled,
       list_sort(list(coalesce(area_id, 0))) AS area_ids
FROM trips WHERE company <> '' AND coalesce(trip_miles, 0) <= 0.70
GROUP BY ALL
"""

CANCELLATIONS_BY_AREA_SQL = """
SELECT company, coalesce(area_id, 0) AS area_id, count(*) AS cancelled,
       list_sort(list(CAST(trip_start_ts AS DATE)), 'ASC', 'NULLS FIRST') AS trip_dates
FROM trips WHERE coalesce(trip_miles, 0) <= 0.70
GROUP BY ALL
"""

CANCELLATION_RECONCILIATION_SQL = """
WITH a AS (SELECT company, count(*) AS by_area FROM trips
           WHERE coalesce(trip_miles, 0) <= 0.70 GROUP BY company),
     d AS (SELECT company, count(*) AS by_day FROM trips
           WHERE coalesce(trip_miles, 0) <= 0.70 AND company <> '' GROUP BY company)
SELECT coalesce(a.company, d.company) AS company, coalesce(by_area, 0) AS by_area,
       coalesce(by_day, 0) AS by_day,
       CASE WHEN coalesce(a.company, d.company) = '' THEN coalesce(by_day, 0) = 0
            ELSE coalesce(by_day, 0) = coalesce(by_area, 0) END AS consistent
FROM a FULL JOIN d ON a.company = d.company
"""

CANCELLED_PER_DAY_SQL = """
SELECT company, CAST(trip_start_ts AS DATE) AS trip_date, count(*) AS cancelled
FROM trips WHERE company <> '' AND coalesce(trip_miles, 0) <= 0.70
GROUP BY ALL
"""

CANCELLED_TRIP_COUNTS_SQL = """
SELECT company, coalesce(area_id, 0) AS area_id, CAST(trip_start_ts AS DATE) AS trip_date,
       count(*) AS cancelled
FROM trips WHERE coalesce(trip_miles, 0) <= 0.70
GROUP BY ALL
"""
