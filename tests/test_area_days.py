"""Rolling visits and cabs per area from stored daily summaries."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from taxilens.plans.area_days import rolling_area_cabs, store_area_days
from taxilens.sources.tables import read_trips
from tests.compare import spark_rows
from tests.conftest import table_folder


def plain_counts(trips, days):
    """Exact visits and different cabs per area and day, by a walk over all trips."""
    visits = defaultdict(lambda: defaultdict(list))
    for r in trips.where("taxi_id != '' and trip_start_ts is not null").collect():
        for area in (r.pickup_area or 0, r.dropoff_area or 0):
            visits[area][r.trip_start_ts.date()].append(r.taxi_id)
    counts = {}
    for area, by_day in visits.items():
        for day in by_day:
            seen = [taxi for back in range(days) for taxi in by_day.get(day - timedelta(days=back), ())]
            counts[area, day] = len(seen), len(set(seen))
    return counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_any_period_from_one_store(spark, scratch, scale):
    trips = read_trips(spark, table_folder(scale))
    assert store_area_days(trips, scratch, "all") and not store_area_days(trips, scratch, "all")
    for days in (1, 28):
        expected = plain_counts(trips, days)
        found = {(r.area, r.trip_date): (r.visits, r.cabs) for r in rolling_area_cabs(spark, scratch, days).collect()}
        assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
        errors = [abs(found[k][1] - n) / max(n, 20) for k, (_, n) in expected.items()]
        assert max(errors) <= 0.05


def test_many_cabs_are_estimated_closely(spark, scratch):
    trips = spark.range(60_000).select(
        F.concat(F.lit("cab"), F.col("id") % 20_000).alias("taxi_id"), F.lit(8).alias("pickup_area"), F.lit(None).cast("int").alias("dropoff_area"),
        F.date_add(F.lit("2016-02-27").cast("date"), (F.col("id") % 7).cast("int")).cast("timestamp_ntz").alias("trip_start_ts"))
    store_area_days(trips, scratch, "all")
    last = rolling_area_cabs(spark, scratch).where("trip_date = '2016-03-04'").collect()
    assert {r.area: r.visits for r in last} == {8: 60_000, 0: 60_000}
    assert all(abs(r.cabs - 20_000) <= 1_000 for r in last)


def test_late_trips_join_their_day(spark, scratch):
    trips = read_trips(spark, table_folder("sf0.001"))
    late = F.col("export_seq") % 5 == 0
    store_area_days(trips.where(~late), f"{scratch}/parts", "first")
    store_area_days(trips.where(late), f"{scratch}/parts", "second")
    store_area_days(trips.limit(0), f"{scratch}/parts", "none")
    store_area_days(trips, f"{scratch}/whole", "all")
    assert spark_rows(rolling_area_cabs(spark, f"{scratch}/parts")) == spark_rows(rolling_area_cabs(spark, f"{scratch}/whole"))
