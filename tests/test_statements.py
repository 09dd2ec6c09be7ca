"""Monthly statements: bookings, corrections across companies, and months that stay as issued."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taxilens.operators.dedup import latest_trip_versions
from taxilens.plans import statements
from taxilens.session import folder_names
from taxilens.sources.tables import read_trips
from tests.compare import assert_same, spark_rows
from tests.conftest import duck, table_folder

SCHEMA = "trip_id string, export_seq long, exported_at timestamp_ntz, company string, fare decimal(12,2), tips decimal(12,2)"
#: Made up for the test: trip a is corrected twice and changes its company; its first row is there twice.
TRIPS = [("a", 1, datetime(2016, 1, 5), "Blue", Decimal(10), None), ("a", 1, datetime(2016, 1, 5), "Blue", Decimal(10), None),
         ("b", 2, datetime(2016, 1, 31), "", Decimal(4), Decimal(1)), ("a", 3, datetime(2016, 2, 1), "Blue", Decimal(12), None),
         ("a", 4, datetime(2016, 4, 1), "Red", Decimal(12), None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_sql(spark, scratch, scale):
    trips = read_trips(spark, table_folder(scale))
    assert_same(statements.issue_statements(spark, trips, scratch), duck(table_folder(scale)), statements.MONTHLY_COMPANY_STATEMENTS_SQL)


def test_corrections_are_adjustments(spark, scratch):
    trips = spark.createDataFrame(TRIPS, SCHEMA)
    found = {(r.company, r.month): tuple(r)[2:] for r in statements.issue_statements(spark, trips, scratch).collect()}
    assert found == {("Blue", "01/2016"): (1, 10, 0), ("", "01/2016"): (1, 5, 0), ("Blue", "02/2016"): (0, 0, 2),
                     ("Blue", "04/2016"): (0, 0, -12), ("Red", "04/2016"): (0, 0, 12)}


def test_issued_months_stay(spark, scratch, monkeypatch):
    trips = spark.createDataFrame(TRIPS, SCHEMA)
    january = statements.issue_statements(spark, trips.where("exported_at < '2016-02-01'"), scratch).collect()
    real, calls = statements.publish, []

    def stops_at_the_second(*args):
        calls.append(args)
        return real(*args) if len(calls) == 1 else 1 / 0

    monkeypatch.setattr(statements, "publish", stops_at_the_second)
    with pytest.raises(ZeroDivisionError):
        statements.issue_statements(spark, trips, scratch)
    monkeypatch.undo()
    assert sorted(folder_names(f"{scratch}/statements")) == ["month=2016-01", "month=2016-02"]
    again = statements.issue_statements(spark, trips, scratch)
    assert spark_rows(again) == spark_rows(statements.issue_statements(spark, trips, f"{scratch}/other"))
    changed = statements.issue_statements(spark, trips.withColumn("fare", F.col("fare") * 2), scratch)
    assert spark_rows(changed) == spark_rows(again) and set(january) <= set(changed.collect())


def test_sums_equal_the_last_versions(spark):
    trips = read_trips(spark, table_folder("sf0.01"))
    booked = statements.company_bookings(trips).groupBy("company").agg(F.sum(F.col("new_income") + F.col("adjustment")).alias("income"))
    last = (latest_trip_versions(trips.withColumn("export_seq", F.struct("exported_at", "export_seq"))).groupBy("company")
            .agg(F.sum(F.coalesce("fare", F.lit(0)) + F.coalesce("tips", F.lit(0))).alias("income")))
    assert spark_rows(booked.where("income != 0")) == spark_rows(last.where("income != 0"))


def test_no_trips(spark, scratch):
    assert statements.issue_statements(spark, spark.createDataFrame([], SCHEMA), scratch).count() == 0
