"""Monthly income statements per company that stay as issued.

A trip's income is booked in the month in which it was exported.  When a later
export corrects a trip, the difference is booked as an adjustment in that
export's month, so statements issued before remain right as they are.

``statements/month=YYYY-MM`` holds one month's statement, written whole or not
at all, earliest month first.  A month that is there is never written again;
issue it once all of its exports have arrived.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.operators.trips import income_column
from taxilens.plans.reports import publish, write_report
from taxilens.session import folder_names, is_complete


def company_bookings(trips: DataFrame) -> DataFrame:
    """Per company and month of export: first versions of trips, their income, and adjustments.

    Rows with the same ``export_seq`` are copies and count once.  A corrected
    trip takes its earlier amount off the company that it named before.
    """
    versions = (trips.select("trip_id", "export_seq", "exported_at", "company", income_column().alias("amount")).distinct()
                .withColumn("month", F.date_format("exported_at", "yyyy-MM")))
    before = F.lag(F.struct("company", "amount")).over(Window.partitionBy("trip_id").orderBy("exported_at", "export_seq"))
    none = F.lit(0).cast("decimal(13,2)")
    booking = lambda company, first, new, adjustment: F.struct(
        company.alias("company"), F.lit(first).alias("trips"), new.alias("new_income"), adjustment.alias("adjustment"))
    amount = F.col("amount").cast("decimal(13,2)")
    booked = F.when(F.col("before").isNull(), F.array(booking(F.col("company"), 1, amount, none))).otherwise(F.array(
        booking(F.col("company"), 0, none, amount),
        booking(F.col("before.company"), 0, none, (-F.col("before.amount")).cast("decimal(13,2)"))))
    return (versions.withColumn("before", before).select("month", F.inline(booked)).groupBy("company", "month")
            .agg(F.sum("trips").alias("trips"), *[F.sum(c).cast("decimal(23,2)").alias(c) for c in ("new_income", "adjustment")]))


def issue_statements(spark: SparkSession, trips: DataFrame, run_dir: str) -> DataFrame:
    """Write the statements of all months in ``trips`` that aren't issued yet, and return all issued ones."""
    # Bookings are added up once; a folder of its own for each call keeps stopped ones apart.
    bookings = f"{run_dir}/bookings/{uuid.uuid4().hex[:12]}"
    write_report(company_bookings(trips), bookings)
    stored = spark.read.parquet(bookings)
    for (month,) in stored.select("month").distinct().orderBy("month").collect():
        folder = f"{run_dir}/statements/month={month}"
        if not is_complete(folder):
            publish(stored.where(F.col("month") == month).drop("month").coalesce(1), folder)
    return issued_statements(spark, run_dir, stored)


def issued_statements(spark: SparkSession, run_dir: str, like: DataFrame) -> DataFrame:
    """All issued statements with their month as 'MM/yyyy'; none if nothing was issued."""
    found = like.limit(0)
    if folder_names(f"{run_dir}/statements"):
        found = spark.read.schema(like.schema).parquet(f"{run_dir}/statements")
    return found.select("company", F.date_format(F.to_date("month", "yyyy-MM"), "MM/yyyy").alias("month"),
                        "trips", "new_income", "adjustment")


MONTHLY_COMPANY_STATEMENTS_SQL = """
WITH versions AS (
  SELECT *, lag(company) OVER w AS company_before, lag(amount) OVER w AS amount_before FROM (
    SELECT DISTINCT trip_id, export_seq, exported_at, company, coalesce(fare, 0) + coalesce(tips, 0) AS amount FROM trips
  ) WINDOW w AS (PARTITION BY trip_id ORDER BY exported_at, export_seq)
), bookings AS (
  SELECT company, exported_at, 1 AS trips, amount AS new_income, 0 AS adjustment FROM versions WHERE company_before IS NULL
  UNION ALL SELECT company, exported_at, 0, 0, amount FROM versions WHERE company_before IS NOT NULL
  UNION ALL SELECT company_before, exported_at, 0, 0, -amount_before FROM versions WHERE company_before IS NOT NULL
)
SELECT company, strftime(exported_at, '%m/%Y') AS month, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(new_income) AS DECIMAL(23, 2)) AS new_income, CAST(sum(adjustment) AS DECIMAL(23, 2)) AS adjustment
FROM bookings GROUP BY ALL
"""
