"""One-row-per-key summaries and consistency checks across reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import month_label, trip_date, us_week, us_week_year
from taxilens.functions.values import area_or_zero, money_or_zero, text_or_empty
from taxilens.operators.mileage import (
    DEFAULT_CHUNK_ROWS, DEFAULT_MIN_MILES, MILEAGE_WALK_SQL, mileage_blocks,
)
from taxilens.operators.trips import DEFAULT_CANCEL_MILES, income_column, is_cancelled


def company_scorecard(trips: DataFrame,
                      max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES) -> DataFrame:
    """Per company ('' included): trips, income, tolls, cancelled, top_payment_type, top_area.

    One scan and one shuffle: every trip becomes its two area visits, and a
    single grouping-sets aggregation computes the company totals (counting
    each trip at its first visit), the trips per payment type and the visits
    per area, all combined map-side.  A second, small aggregation per
    company picks the winners with ``min_by``.
    """
    visits = trips.select(
        "company", text_or_empty("payment_type").alias("payment_type"),
        income_column().alias("income"), money_or_zero("tolls").alias("tolls"),
        is_cancelled(max_miles).alias("is_cancelled"),
        F.posexplode(F.array(area_or_zero("pickup_area"), area_or_zero("dropoff_area")))
        .alias("visit", "area"))
    once = F.col("visit") == 0
    sets = visits.groupingSets(
        [["company"], ["company", "payment_type"], ["company", "area"]],
        "company", "payment_type", "area")
    agg = sets.agg(F.grouping_id().alias("level"),
                   F.count(F.when(once, 1)).alias("trips"),
                   F.sum(F.when(once, F.col("income"))).alias("income"),
                   F.sum(F.when(once, F.col("tolls"))).alias("tolls"),
                   F.count(F.when(once & F.col("is_cancelled"), 1)).alias("cancelled"),
                   F.count(F.lit(1)).alias("visits"))
    # grouping_id sets one bit per column left out: 3 = company, 1 = + payment, 2 = + area.
    level = F.col("level")

    def at(lvl: int, column: str):
        return F.when(level == lvl, F.col(column))

    def most(lvl: int, item: str, count: str):
        # Most frequent item; on a tie the smaller item wins.
        key = F.struct((-F.col(count)).alias("k"), F.col(item).alias("v"))
        return F.min_by(at(lvl, item), F.when(level == lvl, key))

    return agg.groupBy("company").agg(
        F.max(at(3, "trips")).alias("trips"),
        F.max(at(3, "income")).alias("income"),
        F.max(at(3, "tolls")).alias("tolls"),
        F.max(at(3, "cancelled")).alias("cancelled"),
        most(1, "payment_type", "trips").alias("top_payment_type"),
        most(2, "area", "visits").alias("top_area"))


def area_scorecard(trips: DataFrame,
                   max_miles: Decimal | float | str = DEFAULT_CANCEL_MILES,
                   min_miles: Decimal | float | str = DEFAULT_MIN_MILES,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per area_id (null as 0): trips, cancelled, income, blocks, best_block_fare."""
    totals = (trips.withColumn("area_id", area_or_zero("area_id")).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(is_cancelled(max_miles), 1)).alias("cancelled"),
        F.sum(income_column()).alias("income")))
    blocks = (mileage_blocks(trips, min_miles, chunk_rows).groupBy("area_id")
              .agg(F.count(F.lit(1)).alias("blocks"),
                   F.max("block_fare").alias("best_block_fare")))
    return (totals.join(blocks, "area_id", "left")
            .select("area_id", "trips", "cancelled", "income",
                    F.coalesce("blocks", F.lit(0)).cast("bigint").alias("blocks"),
                    "best_block_fare"))


def toll_period_reconciliation(trips: DataFrame) -> DataFrame:
    """Per company: total tolls against the sums of the daily, weekly, monthly and
    yearly reports; consistent when all five agree.

    The per-period totals are the same group sums the period reports make,
    computed together in one scan with grouping sets; ``grouping()`` tells
    a period left out of a set apart from a null period (a trip without a
    start), which is a group of its own.
    """
    d = trip_date("trip_start_ts")
    periods = trips.select(
        "company", money_or_zero("tolls").alias("tolls"), d.alias("trip_date"),
        us_week_year(d).alias("week_year"), us_week(d).alias("week"),
        month_label(d).alias("month"), F.year(d).alias("year"))
    sets = periods.groupingSets(
        [["company"], ["company", "trip_date"], ["company", "week_year", "week"],
         ["company", "month"], ["company", "year"]],
        "company", "trip_date", "week_year", "week", "month", "year")
    groups = sets.agg(F.sum("tolls").alias("tolls"),
                      *[F.grouping(c).alias(f"out_{c}") for c in ("trip_date", "week", "month",
                                                                     "year")])
    kept = {"by_day": "trip_date", "by_week": "week", "by_month": "month", "by_year": "year"}
    whole = F.lit(True)
    for c in kept.values():
        whole = whole & (F.col(f"out_{c}") == 1)
    sums = {"total": F.sum(F.when(whole, F.col("tolls")))}
    for name, c in kept.items():
        sums[name] = F.sum(F.when(F.col(f"out_{c}") == 0, F.col("tolls")))
    out = groups.groupBy("company").agg(
        *[v.cast("decimal(22,2)").alias(k) for k, v in sums.items()])
    consistent = F.lit(True)
    for name in kept:
        consistent = consistent & F.col(name).eqNullSafe(F.col("total"))
    return out.select("company", *sums, consistent.alias("consistent"))


COMPANY_SCORECARD_SQL = """
WITH t AS (
  SELECT company, count(*) AS trips, sum(coalesce(fare, 0) + coalesce(tips, 0)) AS income,
         sum(coalesce(tolls, 0)) AS tolls,
         count(*) FILTER (WHERE coalesce(trip_miles, 0) <= 0.70) AS cancelled
  FROM trips GROUP BY company
), p AS (
  SELECT company, payment_type AS top_payment_type FROM (
    SELECT company, coalesce(payment_type, '') AS payment_type,
           row_number() OVER (PARTITION BY company ORDER BY count(*) DESC,
                              coalesce(payment_type, '')) AS rn
    FROM trips GROUP BY company, coalesce(payment_type, '')
  ) WHERE rn = 1
), v AS (
  SELECT company, area AS top_area FROM (
    SELECT company, area, row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, area)
      AS rn
    FROM (SELECT company, coalesce(pickup_area, 0) AS area FROM trips
          UNION ALL SELECT company, coalesce(dropoff_area, 0) FROM trips)
    GROUP BY company, area
  ) WHERE rn = 1
)
SELECT t.company, trips, income, tolls, cancelled, top_payment_type, top_area
FROM t JOIN p USING (company) JOIN v USING (company)
"""

TOLL_PERIOD_RECONCILIATION_SQL = """
SELECT company, sum(coalesce(tolls, 0)) AS total, sum(coalesce(tolls, 0)) AS by_day,
       sum(coalesce(tolls, 0)) AS by_week, sum(coalesce(tolls, 0)) AS by_month,
       sum(coalesce(tolls, 0)) AS by_year, true AS consistent
FROM trips GROUP BY company
"""

AREA_SCORECARD_SQL = MILEAGE_WALK_SQL + """
, totals AS (
  SELECT coalesce(area_id, 0) AS area_id, count(*) AS trips,
         count(*) FILTER (WHERE coalesce(trip_miles, 0) <= 0.70) AS cancelled,
         sum(coalesce(fare, 0) + coalesce(tips, 0)) AS income
  FROM trips GROUP BY 1
), blocks AS (
  SELECT area_id, count(*) AS blocks, max(total_f) AS best_block_fare
  FROM walk WHERE closed GROUP BY 1
)
SELECT totals.area_id, trips, cancelled, income, coalesce(blocks, 0) AS blocks, best_block_fare
FROM totals LEFT JOIN blocks USING (area_id)
"""
