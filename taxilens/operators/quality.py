"""Data-quality checks on the trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.calendar import month_label, trip_date
from taxilens.functions.values import money_or_zero


def trip_total_mismatches(trips: DataFrame) -> DataFrame:
    """Per company and month: trips, how many have a trip_total that differs from
    fare + tips + tolls + extras (nulls as 0), and the summed difference.

    A grouped pass with map-side combine; a null start forms the null month.
    """
    components = (money_or_zero("fare") + money_or_zero("tips")
                  + money_or_zero("tolls") + money_or_zero("extras"))
    difference = money_or_zero("trip_total") - components
    return (trips.select("company", month_label(trip_date("trip_start_ts")).alias("month"),
                         difference.alias("difference"))
            .groupBy("company", "month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(F.when(F.col("difference") != 0, 1)).alias("mismatched"),
                 F.sum("difference").alias("difference")))


TRIP_TOTAL_MISMATCHES_SQL = """
SELECT company, strftime(trip_start_ts, '%m/%Y') AS month, count(*) AS trips,
       count(*) FILTER (WHERE d <> 0) AS mismatched, sum(d) AS difference
FROM (SELECT *, coalesce(trip_total, 0) - (coalesce(fare, 0) + coalesce(tips, 0)
              + coalesce(tolls, 0) + coalesce(extras, 0)) AS d FROM trips)
GROUP BY ALL
"""


def late_export_profile(trips: DataFrame) -> DataFrame:
    """Per company: how long after a trip ends its record is exported.

    Cumulative counts of trips exported within 40 days, 120 days and two
    years (730 days) of the trip's end (its start when the end is missing),
    the trips exported later, and the trips with neither time.  One grouped
    pass with map-side combine.
    """
    ended = F.coalesce(F.col("trip_end_ts"), F.col("trip_start_ts"))

    def within(days: int):
        return F.count(F.when(F.col("exported_at") < ended + F.expr(f"INTERVAL {days} DAYS"), 1))

    return trips.groupBy("company").agg(
        F.count(F.lit(1)).alias("trips"),
        within(40).alias("within_40_days"),
        within(120).alias("within_120_days"),
        within(730).alias("within_2_years"),
        F.count(F.when(F.col("exported_at") >= ended + F.expr("INTERVAL 730 DAYS"), 1))
        .alias("later"),
        F.count(F.when(ended.isNull(), 1)).alias("unknown"))


LATE_EXPORT_PROFILE_SQL = """
SELECT company, count(*) AS trips,
       count(*) FILTER (WHERE exported_at < e + INTERVAL 40 DAY) AS within_40_days,
       count(*) FILTER (WHERE exported_at < e + INTERVAL 120 DAY) AS within_120_days,
       count(*) FILTER (WHERE exported_at < e + INTERVAL 730 DAY) AS within_2_years,
       count(*) FILTER (WHERE exported_at >= e + INTERVAL 730 DAY) AS later,
       count(*) FILTER (WHERE e IS NULL) AS unknown
FROM (SELECT *, coalesce(trip_end_ts, trip_start_ts) AS e FROM trips)
GROUP BY company
"""


def company_name_groups(trips: DataFrame) -> DataFrame:
    """company, fleet, trips: every stored spelling of a company and the fleet it belongs to.

    Spellings are of one fleet if they are equal in lower case with single
    spaces and none at the ends.  The fleet is named by its spelling with the
    most trips, then the smaller one.
    """
    names = trips.groupBy("company").agg(F.count(F.lit(1)).alias("trips"))
    key = F.regexp_replace(F.trim(F.lower("company")), " +", " ")
    by_size = Window.partitionBy("key").orderBy(F.desc("trips"), "company")
    return (names.withColumn("key", key).withColumn("fleet", F.first("company").over(by_size))
            .select("company", "fleet", "trips"))


COMPANY_NAME_GROUPS_SQL = """
WITH names AS (SELECT company, count(*) AS trips,
                      regexp_replace(trim(lower(company), ' '), ' +', ' ', 'g') AS key
               FROM trips GROUP BY company)
SELECT company, first_value(company) OVER (PARTITION BY key ORDER BY trips DESC, company) AS fleet, trips
FROM names
"""
