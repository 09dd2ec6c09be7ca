"""Fare estimates: accuracy on later trips, missing measures and absurd values."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.operators.fares import SPLIT, fare_cells, least_absolute_fit, trip_fare_estimates
from taxilens.sources.tables import read_trips
from tests.conftest import table_folder

SCHEMA = ("trip_id string, export_seq long, trip_start_ts timestamp_ntz, fare decimal(12,2), "
          "trip_miles decimal(10,2), trip_seconds int")


def invented_trips(n=3000):
    """Invented trips at 3.25 + 2.25 a mile + 0.004 a second, with some absurd fares and lengths and missing values."""
    rng, rows = random.Random(11), []
    for i in range(n):
        miles = round(rng.lognormvariate(1, 0.8), 2)
        seconds = int(miles * rng.uniform(120, 300)) + 60
        fare = round(3.25 + 2.25 * miles + 0.004 * seconds, 2)
        if i % 20 == 0:
            fare = 9999.0
        if i % 500 == 1:
            miles, seconds = 99_999_999.0, 2_000_000_000
        start = SPLIT + timedelta(hours=i - n * 2 // 3) if i % 50 else None
        rows.append((f"t{i}", i, start, None if i % 30 == 2 else Decimal(str(fare)),
                     None if i % 9 == 3 else Decimal(str(miles)), None if i % 11 == 4 else seconds))
    return rows


def test_formula_is_found_in_spite_of_absurd_trips(spark):
    rows = invented_trips()
    found = {r.trip_id: r for r in trip_fare_estimates(spark.createDataFrame(rows, SCHEMA)).collect()}
    later = [r for r in rows if r[2] and r[2] >= SPLIT]
    assert {r[0]: r[3] for r in later} == {k: r.fare for k, r in found.items()}
    assert all(r.estimate is not None and r.estimate >= 0 for r in found.values())
    whole = [r for r in later if r[4] is not None and r[5] is not None and r[4] < 1000]
    right = [abs(found[r[0]].estimate - (3.25 + 2.25 * float(r[4]) + 0.004 * r[5])) for r in whole]
    assert median(right) < 0.1 and max(right) < 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_later_fares_are_met(spark, scale):
    trips = read_trips(spark, table_folder(scale))
    past = trips.where(F.col("trip_start_ts") < F.lit(SPLIT)).agg(F.median("fare")).first()[0]
    rows = [(float(r.fare), r.estimate) for r in trip_fare_estimates(trips).where("fare is not null").collect()]
    assert median(abs(e - f) for f, e in rows) <= median(abs(past - f) for f, _ in rows) / 4


def test_later_amounts_are_not_used(spark):
    trips = spark.createDataFrame(invented_trips(900), SCHEMA)
    changed = trips.withColumn("fare", F.when(F.col("trip_start_ts") >= F.lit(SPLIT), F.lit(1)).otherwise(F.col("fare"))
                               .cast("decimal(12,2)"))
    first, second = ({r.trip_id: r.estimate for r in trip_fare_estimates(t).collect()} for t in (trips, changed))
    assert first == pytest.approx(second)


def test_nothing_to_learn_from(spark):
    rows = [("a", 1, SPLIT, Decimal(5), Decimal(1), 60), ("b", 2, datetime(2015, 1, 1), None, Decimal(1), 60)]
    assert [tuple(r) for r in trip_fare_estimates(spark.createDataFrame(rows, SCHEMA)).collect()] == [("a", Decimal(5), None)]
    assert trip_fare_estimates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_one_measure_known(spark):
    """Past trips without seconds still serve for trips that have both."""
    rows = [(f"p{i}", i, datetime(2015, 1, 1), Decimal(3 + 2 * i), Decimal(i), None) for i in range(1, 30)]
    rows += [("a", 100, SPLIT, None, Decimal(10), 600), ("b", 101, SPLIT, None, None, 600)]
    found = {r.trip_id: r.estimate for r in trip_fare_estimates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["a"] == pytest.approx(23, abs=0.1) and 5 <= found["b"] <= 61


def test_cells_stay_few(spark):
    trips = spark.createDataFrame(invented_trips(), SCHEMA)
    cells = fare_cells(trips)
    assert cells.agg(F.sum("trips")).first()[0] == trips.where("fare is not null").count()
    assert fare_cells(trips.unionAll(trips)).count() == cells.count()


def test_fit_of_a_constant_is_the_median():
    fares = np.array([1.0, 2.0, 4.0, 50.0, 900.0])
    assert least_absolute_fit(np.ones((5, 1)), fares, np.array([1, 1, 5, 1, 1]))[0] == pytest.approx(4, abs=0.01)
