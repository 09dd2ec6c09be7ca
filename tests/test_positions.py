"""Stated areas against coordinates."""

import pytest

from taxilens.operators.positions import (
    AREA_POSITION_COUNTS_SQL, area_position_counts, misplaced_trips, with_nearest_areas,
)
from taxilens.plans.jobs import area_position_check_job
from taxilens.sources.tables import read_community_areas, read_trips
from tests.compare import assert_same
from tests.conftest import duck, table_folder

TRIPS = ("trip_id string, pickup_area int, dropoff_area int, pickup_lat double, pickup_lon double, "
         "dropoff_lat double, dropoff_lon double")
AREAS = "area_no int, centroid_lat double, centroid_lon double"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_counts_equal_sql(spark, scale, scratch):
    folder = table_folder(scale)
    counts = area_position_check_job(spark, folder, scratch)
    assert_same(counts, duck(folder), AREA_POSITION_COUNTS_SQL)
    trips = read_trips(spark, folder)
    assert counts.groupBy().sum("visits").first()[0] == 2 * trips.count()
    written = spark.read.parquet(f"{scratch}/misplaced_trips")
    located = with_nearest_areas(trips, read_community_areas(spark, folder))
    assert written.columns == located.columns
    differs = "(coalesce({0}_area, 0) != nearest_{0}_area and nearest_{0}_area is not null)"
    assert written.count() == located.where(f"{differs.format('pickup')} or {differs.format('dropoff')}").count()


def test_borders_ties_and_unusable_positions(spark):
    areas = spark.createDataFrame([(5, 0.0, 1.0), (3, 0.0, -1.0), (7, 0.0, 179.5), (9, 91.0, 0.0), (2, 80.0, 0.0)], AREAS)
    nan = float("nan")
    trips = spark.createDataFrame([
        ("tie", 3, 5, 0.0, 0.0, 0.0, 0.6),
        ("date line", 7, 2, 0.0, -179.0, 90.0, 120.0),
        ("missing", None, 4, 0.0, 0.9, None, 1.0),
        ("unusable", 4, None, 90.5, 0.0, nan, 0.0),
        ("wrong", 5, 3, 0.0, -0.5, 0.0, -2.0),
    ], TRIPS)
    located = with_nearest_areas(trips, areas)
    found = {r.trip_id: (r.nearest_pickup_area, r.nearest_dropoff_area) for r in located.collect()}
    assert found == {"tie": (3, 5), "date line": (7, 2), "missing": (5, None), "unusable": (None, None), "wrong": (3, 3)}
    assert {r.trip_id for r in misplaced_trips(located).collect()} == {"missing", "wrong"}
    counts = {(r.stop, r.area, r.nearest_area): r.visits for r in area_position_counts(located).collect()}
    assert counts["pickup", 0, 5] == counts["dropoff", 4, 0] == counts["dropoff", 0, 0] == 1


def test_no_areas_and_no_trips(spark):
    none = spark.createDataFrame([], AREAS)
    trips = spark.createDataFrame([("a", 3, None, 0.0, 0.0, 0.0, 0.0)], TRIPS)
    located = with_nearest_areas(trips, none)
    assert {tuple(r) for r in area_position_counts(located).collect()} == {("pickup", 3, 0, 1), ("dropoff", 0, 0, 1)}
    assert misplaced_trips(located).count() == area_position_counts(located.limit(0)).count() == 0
