"""Income and fare reports per company.

Income of a trip is fare + tips with nulls as 0; tolls and extras are not
income.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.calendar import quarter_label, trip_date
from taxilens.functions.values import money_or_zero
from taxilens.operators.nesting import nest_as_two_level_map
from taxilens.operators.trips import income_column, trips_with_company


def _with_quarter(trips: DataFrame) -> DataFrame:
    d = trip_date("trip_start_ts")
    return trips.withColumns({"year": F.year(d), "quarter": quarter_label(d)})


def quarterly_income(trips: DataFrame) -> DataFrame:
    """company, year, quarter, income; a null start forms the null year/quarter group."""
    return (_with_quarter(trips.select("company", "trip_start_ts",
                                       income_column().alias("income")))
            .groupBy("company", "year", "quarter")
            .agg(F.sum("income").alias("income")))


def quarterly_income_report(trips: DataFrame) -> DataFrame:
    """One record per company with dated trips: income = map(year -> map(quarter -> income))."""
    flat = quarterly_income(trips.where(F.col("trip_start_ts").isNotNull()))
    return nest_as_two_level_map(flat, "company", "year", "quarter", "income", "income")


def quarterly_income_as_coded(trips: DataFrame) -> DataFrame:
    """Per company and year, the income of only the last unbroken run of one quarter.

    In export_seq order, the run is the final stretch of trips that share the
    quarter of the year's last trip.  Rather than ordering every trip of a
    (company, year) in one task, it is computed from two grouped passes:

    1. per (company, year, quarter): the largest export_seq.  The last
       quarter is the one holding the year's largest export_seq, and the run
       starts after ``cut``, the largest export_seq of any other quarter.
    2. the income of the trips with export_seq > cut, which by construction
       all lie in the last quarter.

    Both passes aggregate map-side, so the shuffles carry a few rows per
    (company, year) and task, whatever the skew.
    """
    dated = _with_quarter(
        trips.where(F.col("trip_start_ts").isNotNull())
        .select("company", "trip_start_ts", "export_seq", income_column().alias("income")))
    per_quarter = dated.groupBy("company", "year", "quarter").agg(
        F.max("export_seq").alias("last_seq"))
    # At most four rows per (company, year): the window runs on the aggregate.
    year = Window.partitionBy("company", "year")
    bounds = (per_quarter
              .withColumn("last_quarter", F.max_by("quarter", "last_seq").over(year))
              .withColumn("cut", F.max(F.when(F.col("quarter") != F.col("last_quarter"),
                                              F.col("last_seq"))).over(year))
              .where(F.col("quarter") == F.col("last_quarter"))
              .select("company", "year", "last_quarter", "cut"))
    run = (dated.join(bounds, ["company", "year"])
           .where(F.col("cut").isNull() | (F.col("export_seq") > F.col("cut"))))
    return (run.groupBy("company", "year", F.col("last_quarter").alias("quarter"))
            .agg(F.sum("income").alias("income"))
            .select("company", "year", "quarter", "income"))


def quarterly_income_report_as_coded(trips: DataFrame) -> DataFrame:
    """The legacy report: map(year -> one-entry map(last run's quarter -> income))."""
    flat = quarterly_income_as_coded(trips)
    return nest_as_two_level_map(flat, "company", "year", "quarter", "income", "income")


def quarterly_income_current_trips(trips: DataFrame) -> DataFrame:
    """Quarterly income over the latest version of each trip_id only.

    The versions are reduced on the six columns the income needs, so the
    shuffle by trip_id does not carry whole trip rows.
    """
    from taxilens.operators.dedup import latest_trip_versions
    needed = trips.select("trip_id", "export_seq", "company", "trip_start_ts", "fare", "tips")
    return quarterly_income(latest_trip_versions(needed))


def company_revenue_audit(trips: DataFrame) -> DataFrame:
    """Per named company: sums of fare, extras and tips (nulls as 0)."""
    return (trips_with_company(trips)
            .groupBy("company")
            .agg(F.sum(money_or_zero("fare")).alias("fare"),
                 F.sum(money_or_zero("extras")).alias("extras"),
                 F.sum(money_or_zero("tips")).alias("tips")))


QUARTERLY_INCOME_SQL = """
SELECT company, CAST(year(trip_start_ts) AS INTEGER) AS year,
       'Q' || CAST(quarter(trip_start_ts) AS VARCHAR) AS quarter,
       sum(coalesce(fare, 0) + coalesce(tips, 0)) AS income
FROM trips GROUP BY ALL
"""

QUARTERLY_INCOME_AS_CODED_SQL = """
WITH t AS (
  SELECT company, CAST(year(trip_start_ts) AS INTEGER) AS year,
         'Q' || CAST(quarter(trip_start_ts) AS VARCHAR) AS quarter, export_seq,
         coalesce(fare, 0) + coalesce(tips, 0) AS income
  FROM trips WHERE trip_start_ts IS NOT NULL
), lastq AS (
  SELECT company, year, arg_max(quarter, export_seq) AS last_quarter FROM t GROUP BY ALL
), cut AS (
  SELECT t.company, t.year, max(CASE WHEN t.quarter <> l.last_quarter THEN export_seq END) AS cut
  FROM t JOIN lastq l USING (company, year) GROUP BY ALL
)
SELECT t.company, t.year, l.last_quarter AS quarter, sum(t.income) AS income
FROM t JOIN lastq l USING (company, year) JOIN cut c USING (company, year)
WHERE c.cut IS NULL OR t.export_seq > c.cut
GROUP BY ALL
"""

COMPANY_REVENUE_AUDIT_SQL = """
SELECT company, sum(coalesce(fare, 0)) AS fare, sum(coalesce(extras, 0)) AS extras,
       sum(coalesce(tips, 0)) AS tips
FROM trips WHERE company <> '' GROUP BY company
"""

QUARTERLY_INCOME_CURRENT_TRIPS_SQL = """
SELECT company, CAST(year(trip_start_ts) AS INTEGER) AS year,
       'Q' || CAST(quarter(trip_start_ts) AS VARCHAR) AS quarter,
       sum(coalesce(fare, 0) + coalesce(tips, 0)) AS income
FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY export_seq DESC) AS rn FROM trips
  ) WHERE rn = 1
)
GROUP BY ALL
"""
