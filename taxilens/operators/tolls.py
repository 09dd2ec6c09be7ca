"""Toll totals per company and calendar period.

Every trips row counts (repeats are not merged), the company is grouped
exactly as stored ('' included) and null tolls count as 0.  A trip with a
null start falls into the null period.  Each total is a single grouped sum,
which Spark runs as a map-side partial aggregation followed by one shuffle
of at most one row per (company, period) per task, so a company holding a
large share of the trips does not overload a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import (
    month_label, swapped_day_month, trip_date, us_week, us_week_year,
)
from taxilens.functions.values import money_or_zero
from taxilens.operators.nesting import nest_as_list, nest_as_two_level_map


def _toll_sum(trips: DataFrame, periods: dict[str, Column]) -> DataFrame:
    return (trips.select("company", *[c.alias(n) for n, c in periods.items()],
                         money_or_zero("tolls").alias("tolls"))
            .groupBy("company", *periods)
            .agg(F.sum("tolls").alias("tolls")))


def tolls_by_day(trips: DataFrame) -> DataFrame:
    """company, trip_date, tolls."""
    return _toll_sum(trips, {"trip_date": trip_date("trip_start_ts")})


def tolls_by_month(trips: DataFrame) -> DataFrame:
    """company, month ('MM/yyyy'), tolls."""
    return _toll_sum(trips, {"month": month_label(trip_date("trip_start_ts"))})


def tolls_by_year(trips: DataFrame) -> DataFrame:
    """company, year, tolls."""
    return _toll_sum(trips, {"year": F.year(trip_date("trip_start_ts"))})


def tolls_by_week(trips: DataFrame) -> DataFrame:
    """company, week_year, week (Sunday-start US weeks), tolls."""
    d = trip_date("trip_start_ts")
    return _toll_sum(trips, {"week_year": us_week_year(d), "week": us_week(d)})


def tolls_by_week_as_coded(trips: DataFrame) -> DataFrame:
    """The legacy weekly sum: day and month swapped when reading the date,
    and the week paired with the swapped date's calendar year."""
    swapped = swapped_day_month(trip_date("trip_start_ts"))
    return _toll_sum(trips, {"year": F.year(swapped), "week": us_week(swapped)})


def daily_toll_report(trips: DataFrame) -> DataFrame:
    """One record per company: days = [(trip_date, tolls)] by date, null first."""
    return nest_as_list(tolls_by_day(trips), "company", ["trip_date", "tolls"], "days")


def monthly_toll_report(trips: DataFrame) -> DataFrame:
    """One record per company: months = [(month, tolls)] in calendar order, null first."""
    d = trip_date("trip_start_ts")
    flat = (_toll_sum(trips, {"month_start": F.trunc(d, "month")})
            .withColumn("month", month_label(F.col("month_start"))))
    return nest_as_list(flat, "company", ["month", "tolls"], "months",
                        order_by=["month_start"])


def yearly_toll_report(trips: DataFrame) -> DataFrame:
    """One record per company: years = [(year, tolls)] ascending, null first."""
    return nest_as_list(tolls_by_year(trips), "company", ["year", "tolls"], "years")


def weekly_toll_report(trips: DataFrame) -> DataFrame:
    """One record per company with dated trips: weeks = map(week_year -> map(week -> tolls))."""
    flat = tolls_by_week(trips.where(F.col("trip_start_ts").isNotNull()))
    return nest_as_two_level_map(flat, "company", "week_year", "week", "tolls", "weeks")


def weekly_toll_report_as_coded(trips: DataFrame) -> DataFrame:
    """The legacy weekly report: map(year -> map(week -> tolls)) of swapped dates."""
    flat = tolls_by_week_as_coded(trips.where(F.col("trip_start_ts").isNotNull()))
    return nest_as_two_level_map(flat, "company", "year", "week", "tolls", "weeks")


def preview_weekly_tolls(trips: DataFrame, n: int = 20) -> DataFrame:
    """The first n weekly toll rows by company, week_year and week (nulls first)."""
    order = [F.col("company").asc(), F.col("week_year").asc_nulls_first(),
             F.col("week").asc_nulls_first()]
    return tolls_by_week(trips).orderBy(*order).limit(n)


# DuckDB text for the same totals, used to check the Spark results.
_WEEK_YEAR_SQL = ("CAST(year(CAST(trip_start_ts AS DATE) + CAST(6 - dayofweek(trip_start_ts) AS INTEGER)) "
                  "AS INTEGER)")
_WEEK_SQL = ("CAST(CASE WHEN year(CAST(trip_start_ts AS DATE) + CAST(6 - dayofweek(trip_start_ts) AS INTEGER)) "
             "> year(trip_start_ts) THEN 1 ELSE (dayofyear(trip_start_ts) + "
             "dayofweek(date_trunc('year', trip_start_ts)) - 1) // 7 + 1 END AS INTEGER)")

TOLLS_BY_DAY_SQL = """
SELECT company, CAST(trip_start_ts AS DATE) AS trip_date, sum(coalesce(tolls, 0)) AS tolls
FROM trips GROUP BY ALL
"""

TOLLS_BY_MONTH_SQL = """
SELECT company, strftime(trip_start_ts, '%m/%Y') AS month, sum(coalesce(tolls, 0)) AS tolls
FROM trips GROUP BY ALL
"""

TOLLS_BY_YEAR_SQL = """
SELECT company, CAST(year(trip_start_ts) AS INTEGER) AS year, sum(coalesce(tolls, 0)) AS tolls
FROM trips GROUP BY ALL
"""

TOLLS_BY_WEEK_SQL = f"""
SELECT company, {_WEEK_YEAR_SQL} AS week_year, {_WEEK_SQL} AS week,
       sum(coalesce(tolls, 0)) AS tolls
FROM trips GROUP BY ALL
"""

TOLLS_BY_WEEK_AS_CODED_SQL = """
WITH s AS (
  SELECT company, tolls,
         CAST(make_date(year(trip_start_ts), 1, 1)
              + to_months(CAST(day(trip_start_ts) - 1 AS INTEGER)) AS DATE)
           + CAST(month(trip_start_ts) - 1 AS INTEGER) AS sd
  FROM trips
)
SELECT company, CAST(year(sd) AS INTEGER) AS year,
       CAST(CASE WHEN year(sd + CAST(6 - dayofweek(sd) AS INTEGER)) > year(sd) THEN 1
            ELSE (dayofyear(sd) + dayofweek(date_trunc('year', sd)) - 1) // 7 + 1 END AS INTEGER)
         AS week,
       sum(coalesce(tolls, 0)) AS tolls
FROM s GROUP BY ALL
"""

PREVIEW_REPORT_SQL = f"""
SELECT * FROM ({TOLLS_BY_WEEK_SQL}) t
ORDER BY company, week_year NULLS FIRST, week NULLS FIRST
LIMIT 20
"""
