"""Per-trip projections and filters that several reports build on."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import (
    month_label, quarter_label, trip_date, us_week, us_week_year,
)
from taxilens.functions.values import area_or_zero, miles_or_zero, money_or_zero

DEFAULT_CANCEL_MILES = Decimal("0.70")


def trips_with_company(trips: DataFrame) -> DataFrame:
    """Trips whose company is not exactly '' (no trimming; spaces-only is kept)."""
    return trips.where(F.col("company") != F.lit(""))


def cancelled_trips(trips: DataFrame, max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES
                    ) -> DataFrame:
    """Trips treated as cancelled: at most ``max_miles`` miles, missing miles included."""
    limit = F.lit(Decimal(str(max_miles))).cast("decimal(10,2)")
    return trips.where(miles_or_zero("trip_miles") <= limit)


def is_cancelled(max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES):
    """The cancellation test as a boolean column."""
    return miles_or_zero("trip_miles") <= F.lit(Decimal(str(max_miles))).cast("decimal(10,2)")


def income_column():
    """Income of a trip: fare + tips, a null counting as 0 (tolls, extras excluded)."""
    return money_or_zero("fare") + money_or_zero("tips")


def trip_income(trips: DataFrame) -> DataFrame:
    """export_seq, company, trip_date and income (fare + tips) for every trip."""
    return trips.select(
        "export_seq", "company",
        trip_date("trip_start_ts").alias("trip_date"),
        income_column().alias("income"),
    )


def with_periods(trips: DataFrame) -> DataFrame:
    """Add trip_date, month, year, quarter, week_year and week from trip_start_ts."""
    d = trip_date("trip_start_ts")
    return trips.withColumns({
        "trip_date": d,
        "month": month_label(d),
        "year": F.year(d),
        "quarter": quarter_label(d),
        "week_year": us_week_year(d),
        "week": us_week(d),
    })


def trip_calendar(trips: DataFrame) -> DataFrame:
    """Every reporting period of each trip, keyed by its export_seq."""
    return with_periods(trips.select("export_seq", "trip_start_ts")).drop("trip_start_ts")


def company_fare_components(trips: DataFrame) -> DataFrame:
    """Per trip of a named company: fare, extras and tips with null as 0.00."""
    return trips_with_company(trips).select(
        "export_seq", "company",
        money_or_zero("fare").alias("fare"),
        money_or_zero("extras").alias("extras"),
        money_or_zero("tips").alias("tips"),
    )


def trip_area_visits(trips: DataFrame) -> DataFrame:
    """Two visits per trip of a named company: one at pickup, one at drop-off."""
    visits = F.array(
        F.struct(F.lit("pickup").alias("kind"), area_or_zero("pickup_area").alias("area")),
        F.struct(F.lit("dropoff").alias("kind"), area_or_zero("dropoff_area").alias("area")),
    )
    return (trips_with_company(trips)
            .select("export_seq", "company", F.inline(visits)))


TRIP_CALENDAR_SQL = """
SELECT export_seq,
       CAST(trip_start_ts AS DATE) AS trip_date,
       strftime(trip_start_ts, '%m/%Y') AS month,
       CAST(year(trip_start_ts) AS INTEGER) AS year,
       'Q' || CAST(quarter(trip_start_ts) AS VARCHAR) AS quarter,
       CAST(year(CAST(trip_start_ts AS DATE) + CAST(6 - dayofweek(trip_start_ts) AS INTEGER)) AS INTEGER) AS week_year,
       CAST(CASE WHEN year(CAST(trip_start_ts AS DATE) + CAST(6 - dayofweek(trip_start_ts) AS INTEGER)) > year(trip_start_ts) THEN 1
            ELSE (dayofyear(trip_start_ts) + dayofweek(date_trunc('year', trip_start_ts)) - 1) // 7 + 1
       END AS INTEGER) AS week
FROM trips
"""

TRIP_INCOME_SQL = """
SELECT export_seq, company, CAST(trip_start_ts AS DATE) AS trip_date,
       coalesce(fare, 0) + coalesce(tips, 0) AS income
FROM trips
"""

TRIPS_WITH_COMPANY_SQL = "SELECT * FROM trips WHERE company <> ''"

CANCELLED_TRIPS_SQL = "SELECT * FROM trips WHERE coalesce(trip_miles, 0) <= 0.70"

COMPANY_FARE_COMPONENTS_SQL = """
SELECT export_seq, company, coalesce(fare, 0) AS fare, coalesce(extras, 0) AS extras,
       coalesce(tips, 0) AS tips
FROM trips WHERE company <> ''
"""

TRIP_AREA_VISITS_SQL = """
SELECT export_seq, company, 'pickup' AS kind, coalesce(pickup_area, 0) AS area
FROM trips WHERE company <> ''
UNION ALL
SELECT export_seq, company, 'dropoff' AS kind, coalesce(dropoff_area, 0) AS area
FROM trips WHERE company <> ''
"""
