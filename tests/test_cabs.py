"""Clashing trips, next fares and shifts against plain walks over each cab's trips."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import median

import pytest

from taxilens.operators.cabs import (
    CAB_SHIFTS_SQL, DOUBLE_BOOKED_CABS_SQL, NEXT_FARE_BY_AREA_SQL, cab_shifts, double_booked_cabs, next_fare_by_area,
)
from taxilens.sources.tables import read_trips
from tests.compare import assert_same, shuffled_rows
from tests.conftest import duck, table_folder

SCHEMA = ("trip_id string, taxi_id string, trip_start_ts timestamp_ntz, trip_end_ts timestamp_ntz, export_seq long, "
          "pickup_area int, dropoff_area int, fare decimal(12,2), tips decimal(12,2)")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("report, sql", [(double_booked_cabs, DOUBLE_BOOKED_CABS_SQL),
                                         (next_fare_by_area, NEXT_FARE_BY_AREA_SQL), (cab_shifts, CAB_SHIFTS_SQL)])
def test_equals_sql(spark, scale, report, sql):
    folder = table_folder(scale)
    assert_same(report(read_trips(spark, folder)), duck(folder), sql)


def made_up_trips():
    """Invented trips: one cab with half of them, ties, trips over midnight, corrected versions and unusable rows."""
    rng, rows = random.Random(3), []
    for i in range(400):
        start = datetime(2016, 2, 27) + timedelta(minutes=15 * rng.randrange(700))
        end = start + timedelta(minutes=rng.choice([-15, 0, 15, 30, 45, 1600]))
        cab = rng.choice(["busy", "busy", "busy", "b", "c", "Busy", "", None])
        row = [f"t{i}", cab, start, rng.choice([end] * 9 + [None]), i, rng.choice([8, 8, 32, None]),
               rng.choice([8, 32, None]), rng.choice([Decimal("5.25"), None]), Decimal(i)]
        rows.append(tuple(row))
        if i % 9 == 0:
            rows.append((*row[:2], start + timedelta(minutes=15), *row[3:4], 1000 + i, *row[5:]))
        if i % 7 == 0:
            rows.append(rows[-1])
    return rows


def latest(rows):
    last = {}
    for r in sorted(rows, key=lambda r: r[4]):
        last[r[0]] = r
    return [r for r in last.values() if r[1] and r[2] and r[3]]


def test_clashes_of_a_busy_cab(spark):
    rows = made_up_trips()
    used = [r for r in latest(rows) if r[3] > r[2]]
    expected = {a[0]: n for a in used if (n := sum(a[1] == b[1] and a[0] != b[0] and a[2] < b[3] and b[2] < a[3] for b in used))}
    found = double_booked_cabs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.trip_id: r.clashes for r in found} == expected
    assert len(found) == len(expected) and sum(expected.values()) % 2 == 0


def test_next_fares_of_a_busy_cab(spark):
    rows, cabs, expected = made_up_trips(), defaultdict(list), defaultdict(list)
    for r in sorted(latest(rows), key=lambda r: (r[2], r[4])):
        cabs[r[1]].append(r)
    for trips in cabs.values():
        for a, b in zip(trips, trips[1:]):
            expected[a[6] or 0, b[5] or 0].append(((b[2] - a[3]).total_seconds(), (b[7] or 0) + b[8]))
    found = next_fare_by_area(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.area, r.next_area): (r.moves, r.median_wait, r.next_income) for r in found} == {
        k: (len(v), median(w for w, _ in v), sum(i for _, i in v)) for k, v in expected.items()}


@pytest.mark.parametrize("rest", [0.5, 8, 30])
def test_shifts_of_a_busy_cab(spark, rest):
    rows, cabs, expected = made_up_trips(), defaultdict(list), {}
    for r in sorted((r for r in latest(rows) if r[3] >= r[2]), key=lambda r: r[2]):
        cabs[r[1]].append(r)
    for cab, trips in cabs.items():
        shifts = []
        for r in trips:
            earlier = [t[3] for t in trips if t[2] < r[2]]
            new = r[2] >= max(earlier) + timedelta(hours=rest) if earlier else not shifts
            if new and not (shifts and shifts[-1][0][2] == r[2]):
                shifts.append([])
            shifts[-1].append(r)
        for s in shifts:
            # All made-up times are multiples of five minutes.
            busy = {r[2] + timedelta(minutes=m) for r in s for m in range(0, int((r[3] - r[2]).total_seconds()) // 60, 5)}
            expected[cab, s[0][2]] = max(r[3] for r in s), len(s), 300 * len(busy), sum((r[7] or 0) + r[8] for r in s)
    found = cab_shifts(spark.createDataFrame(rows, SCHEMA).repartition(3), rest).collect()
    assert {(r.taxi_id, r.shift_start): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_shifts_with_trips_over_several_days(spark):
    """Invented trips; those without an id are versions of one trip, of which the last counts."""
    march = lambda day, hour, minute=0: datetime(2016, 3, day, hour, minute)
    times = [("long", march(1, 22), march(4, 6)), ("within", march(2, 10), march(2, 11)), ("beyond", march(3, 23), march(4, 7)),
             ("early", march(4, 5), march(4, 6, 30)), (None, march(4, 9), march(4, 23)), (None, march(4, 15), march(4, 15, 30)),
             ("same start", march(4, 15), march(4, 15))]
    rows = [(trip, "cab", start, end, i, None, None, None, Decimal(i)) for i, (trip, start, end) in enumerate(times)]
    found = cab_shifts(spark.createDataFrame(rows + rows[:2], SCHEMA)).orderBy("shift_start").collect()
    assert [tuple(r)[1:] for r in found] == [(march(1, 22), march(4, 7), 4, 57 * 3600, 6),
                                             (march(4, 15), march(4, 15, 30), 2, 1800, 11)]


def single_trips(spark, n):
    """Invented trips, each with a cab of its own."""
    at = datetime(2016, 3, 1, 12)
    return spark.createDataFrame([(f"t{i}", f"cab {i}", at, at + timedelta(minutes=15), i, 8, 8, None, None) for i in range(n)], SCHEMA)


def test_shifts_shuffle_each_trip_and_each_part_once(spark):
    assert shuffled_rows(cab_shifts(single_trips(spark, 500))) < 1100


def test_trips_without_a_clash_are_shuffled_once(spark):
    assert shuffled_rows(double_booked_cabs(single_trips(spark, 500))) < 600


def test_clashes_with_trips_over_several_days(spark):
    """Invented trips; those without an id are versions of one trip, of which the last counts."""
    march = lambda day, hour, minute=0: datetime(2016, 3, day, hour, minute)
    times = [("long", "cab", march(1, 22), march(4, 6)), ("within", "cab", march(2, 10), march(2, 11)),
             ("next", "cab", march(2, 11), march(2, 12)), ("night", "cab", march(3, 23), march(4, 7)),
             ("after", "cab", march(4, 7), march(4, 8)), (None, "cab", march(4, 7), march(4, 9)), (None, "cab", march(3, 1), march(3, 2)),
             ("other", "b", march(2, 10), march(2, 11)), ("midnight", "b", march(2, 23), march(3, 0)), ("then", "b", march(3, 0), march(3, 1)),
             ("months", "c", datetime(2016, 1, 30), datetime(2016, 4, 2)), ("in march", "c", march(15, 10), march(15, 11)),
             ("no cab", None, march(2, 10), march(2, 11)), ("no cab either", None, march(2, 10), march(2, 11))]
    rows = [(trip, cab, start, end, i, None, None, None, None) for i, (trip, cab, start, end) in enumerate(times)]
    found = double_booked_cabs(spark.createDataFrame(rows + rows[:2], SCHEMA)).collect()
    assert len(found) == 7
    assert {r.trip_id: r.clashes for r in found} == {"long": 4, "within": 1, "next": 1, "night": 1, None: 1, "months": 1, "in march": 1}


def test_no_trips(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cab_shifts(none).count() == 0
    assert double_booked_cabs(none).count() == next_fare_by_area(none).count() == 0
