"""Mileage blocks: the chunked parallel scan against a trip-by-trip walk."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from taxilens.operators import mileage, mileage_scan, scorecards
from taxilens.sources.tables import read_trips
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck, table_folder
from tests.hand import hand_trips

def test_hand_worked_blocks(spark):
    got = sorted(tuple(r) for r in mileage.mileage_blocks(hand_trips(spark)).collect())
    assert got == [(37, 1, 3, Decimal("25.00"), Decimal("55.00")),
                   (37, 2, 5, Decimal("30.00"), Decimal("64.00"))]


def test_hand_worked_options(spark):
    got = sorted(tuple(r) for r in mileage.area_income_options(hand_trips(spark)).collect())
    assert got == [
        (37, 3, 8, 76, Decimal("25.00"), Decimal("55.00")),
        (37, 4, 8, 0, Decimal("25.00"), Decimal("55.00")),
        (37, 5, 8, 56, Decimal("30.00"), Decimal("64.00")),
        (37, 8, 8, 32, Decimal("30.00"), Decimal("64.00")),
    ]


def _walk(miles, fares, threshold):
    out, m, f = [], 0, 0
    for i, (a, b) in enumerate(zip(miles, fares)):
        m, f = m + a, f + b
        if m >= threshold:
            out.append((i, m, f))
            m, f = 0, 0
    return out, m, f


def _expand(segments, copies):
    """Flatten scan_runs segments into (row, copy, miles, fare) closes."""
    out = []
    for seg in segments:
        if seg[0] == "rows":
            _, _, _, rows, bm, bf = seg
            out += [(int(r), 1, int(m), int(f)) for r, m, f in zip(rows, bm, bf)]
        else:
            _, i, _, first, period, closes, block0, block = seg
            for k in range(closes):
                m, f = block0 if k == 0 else block
                out.append((i, first + k * period, m, f))
    return out


@pytest.mark.parametrize("seed", range(40))
def test_runs_scan_and_summary_match_walk(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 200))
    miles = rng.choice([0, 0, 5, 30, 70, 120, 700, 2500, 4000], size=n).astype(np.int64)
    fares = rng.integers(-50, 5000, size=n).astype(np.int64)
    copies = np.where(rng.random(n) < 0.15, rng.integers(2, 400, size=n), 1).astype(np.int64)
    threshold = int(rng.choice([1, 100, 2500, 9000]))
    flat_m, flat_f = np.repeat(miles, copies), np.repeat(fares, copies)
    row_of = np.repeat(np.arange(n), copies)
    copy_of = np.concatenate([np.arange(1, c + 1) for c in copies])
    summary = mileage_scan.summarize(miles, fares, copies, threshold)
    assert sorted(summary)[0][0] == 0 and max(r[1] for r in summary) == threshold
    for open_m in sorted({0, threshold - 1, int(rng.integers(0, threshold))}):
        want, wm, wf = _walk(np.r_[open_m, flat_m], np.r_[7, flat_f], threshold)
        want = [(int(row_of[i - 1]), int(copy_of[i - 1]), m, f) for i, m, f in want if i >= 1]
        segments, om, of = mileage_scan.scan_runs(miles, fares, copies, open_m, 7, threshold)
        assert _expand(segments, copies) == want
        assert (om, of) == (wm, wf)
        match = [r for r in summary if r[0] <= open_m < r[1]]
        assert len(match) == 1
        _, _, closes, first_m, first_f, exit_m, exit_f, last_m, last_f = match[0]
        assert closes == len(want)
        if closes:
            assert (exit_m, exit_f) == (wm, wf)
            assert (open_m + first_m, 7 + first_f) == (want[0][2], want[0][3])
            if closes >= 2:
                assert (last_m, last_f) == (want[-1][2], want[-1][3])
        else:
            assert (open_m + exit_m, 7 + exit_f) == (wm, wf)


def test_one_trip_repeated_many_times_is_cheap():
    miles = np.array([300, 2600], dtype=np.int64)
    fares = np.array([100, 5], dtype=np.int64)
    copies = np.array([10 ** 12, 1], dtype=np.int64)
    segments, om, of = mileage_scan.scan_runs(miles, fares, copies, 0, 0, 2500)
    run = segments[0]
    assert run[0] == "run" and run[3] == 9 and run[4] == 9
    assert run[5] == 1 + (10 ** 12 - 9) // 9
    assert mileage_scan.summarize(miles, fares, copies, 2500)


def test_negative_miles_scan_is_exact():
    miles = np.array([3000, -500, 2000, 900, -100, 2600], dtype=np.int64)
    fares = np.arange(6, dtype=np.int64)
    rows, bm, bf, om, of = mileage_scan.scan(miles, fares, 0, 0, 2500)
    want, wm, wf = _walk(miles, fares, 2500)
    assert list(zip(rows.tolist(), bm.tolist(), bf.tolist())) == want
    assert (om, of) == (wm, wf)


@pytest.mark.parametrize("seed", range(40))
def test_summary_with_negative_miles_matches_walk(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 120))
    miles = rng.choice([-900, -40, 0, 30, 120, 700, 2600], size=n).astype(np.int64)
    fares = rng.integers(0, 5000, size=n).astype(np.int64)
    copies = np.where(rng.random(n) < 0.15, rng.integers(2, 9, size=n), 1).astype(np.int64)
    summary = mileage_scan.Summary(2500, -4000)
    for part in np.array_split(np.arange(n), 3):
        summary.add(miles[part], fares[part], copies[part])
    for open_m in (-4000, -1, 0, int(rng.integers(-4000, 2500)), 2499):
        want, left_m, left_f = _walk(np.r_[open_m, np.repeat(miles, copies)],
                                     np.r_[7, np.repeat(fares, copies)], 2500)
        (match,) = [r for r in summary.rows() if r[0] <= open_m < r[1]]
        _, _, closes, first_m, first_f, exit_m, exit_f, last_m, last_f = match
        assert closes == len(want)
        if closes:
            assert (exit_m, exit_f) == (left_m, left_f)
            assert (open_m + first_m, 7 + first_f) == want[0][1:]
            if closes >= 2:
                assert (last_m, last_f) == want[-1][1:]
        else:
            assert (open_m + exit_m, 7 + exit_f) == (left_m, left_f)


def test_negative_trips_keep_the_chunks(spark):
    """Made-up trips of one area, some with negative miles, in many chunks."""
    rng = np.random.default_rng(3)
    miles = rng.choice([-1200, -120, 0, 310, 900, 2700], size=3000, p=[.02, .08, .1, .4, .3, .1])
    fares = rng.integers(0, 4000, size=3000)
    rows = pd.DataFrame({"area_id": 8, "export_seq": np.arange(3000), "m": miles, "f": fares})
    trips = spark.createDataFrame(rows).selectExpr(
        "cast(area_id as int) area_id", "export_seq", "cast(m / 100 as decimal(10,2)) trip_miles",
        "cast(f / 100 as decimal(12,2)) fare")
    chunked = mileage._with_chunks(mileage._scan_input(trips, False), 150)[0]
    assert chunked.select("chunk").distinct().count() == 20
    got = [(r["closing_seq"], int(r["block_miles"] * 100), int(r["block_fare"] * 100))
           for r in mileage.mileage_blocks(trips, chunk_rows=150).orderBy("block_no").collect()]
    assert got == _walk(miles.tolist(), fares.tolist(), 2500)[0]


_WALKS: dict = {}


def walk_rows(scale: str, sql: str):
    """The DuckDB walk is slow (one step per trip per area), so it runs once per query."""
    if (scale, sql) not in _WALKS:
        _WALKS[scale, sql] = duck_rows(duck(table_folder(scale)), sql)
    return _WALKS[scale, sql]


def test_far_off_trips_leave_the_chunks_even(spark):
    """A made-up trip with a far higher export_seq than all others, and one with a far lower."""
    trips = read_trips(spark, table_folder("sf0.01"))
    far = trips.limit(1).withColumn("export_seq", F.explode(F.array(F.lit(2**55), F.lit(-(2**55)))))
    trips = trips.unionByName(far)
    sizes = [r["count"] for r in mileage._with_chunks(mileage._scan_input(trips, False), 1000)[0]
             .groupBy("chunk").count().collect()]
    assert len(sizes) == math.ceil(trips.count() / 1000) and max(sizes) <= 2000
    assert spark_rows(mileage.mileage_blocks(trips, chunk_rows=1000)) == spark_rows(mileage.mileage_blocks(trips))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk_rows", [mileage.DEFAULT_CHUNK_ROWS, 1500])
def test_blocks_match_walk(spark, scale, chunk_rows):
    trips = read_trips(spark, table_folder(scale))
    assert spark_rows(mileage.mileage_blocks(trips, chunk_rows=chunk_rows)) == walk_rows(
        scale, mileage.MILEAGE_BLOCKS_SQL)
    assert spark_rows(mileage.area_income_options(trips, chunk_rows=chunk_rows)) == walk_rows(
        scale, mileage.AREA_INCOME_OPTIONS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_best_block_and_area_scorecard(spark, scale):
    folder = table_folder(scale)
    trips = read_trips(spark, folder)
    con = duck(folder)
    assert_same(mileage.max_income_block_per_area(trips, chunk_rows=2500), con,
                mileage.MAX_INCOME_BLOCK_PER_AREA_SQL)
    assert_same(scorecards.area_scorecard(trips), con, scorecards.AREA_SCORECARD_SQL)


def test_income_options_report_matches_python_walk(spark):
    folder = table_folder("odd")
    rows = (pd.read_parquet(f"{folder}/trips.parquet")
            .assign(area=lambda d: d["area_id"].fillna(0).astype(int))
            .sort_values(["area", "export_seq"], kind="stable"))
    expected = {}
    for area, group in rows.groupby("area"):
        m = f = 0
        block = None
        for r in group.itertuples():
            m += int(round((r.trip_miles or 0) * 100)) if pd.notna(r.trip_miles) else 0
            f += int(round(float(r.fare) * 100)) if pd.notna(r.fare) else 0
            if m >= 2500:
                block, m, f = (Decimal(m) / 100, Decimal(f) / 100), 0, 0
            if block is not None:
                pu = 0 if pd.isna(r.pickup_area) else int(r.pickup_area)
                do = 0 if pd.isna(r.dropoff_area) else int(r.dropoff_area)
                expected.setdefault(area, []).append((pu, do, *block))
    report = {r["area_id"]: [tuple(o) for o in r["options"]]
              for r in mileage.income_options_report(read_trips(spark, folder),
                                                     chunk_rows=1800).collect()}
    assert report == expected


def test_results_do_not_depend_on_partitioning(spark):
    trips = read_trips(spark, table_folder("odd"))
    base = spark_rows(mileage.mileage_blocks(trips))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        assert spark_rows(mileage.mileage_blocks(trips.repartition(13), chunk_rows=2000)) == base
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_hot_copy_group_matches_walk(spark):
    """One made-up trip delivered 5,000 times among ordinary trips, in several chunks."""
    from taxilens.schema import TRIPS_SCHEMA
    rng = np.random.default_rng(7)
    rows = []
    for seq in range(600):
        n_copies = 5000 if seq == 300 else 1
        miles = Decimal(int(rng.choice([0, 50, 320, 1200, 3000]))) / 100
        fare = Decimal(int(rng.integers(0, 4000))) / 100
        area = int(rng.choice([8, 8, 8, 32, 77]))
        values = {c: None for c in TRIPS_SCHEMA.names}
        values.update(trip_id=f"t{seq}", export_seq=seq, company="X", area_id=area,
                      trip_miles=miles, fare=fare, pickup_area=area, dropoff_area=1)
        rows += [tuple(values[c] for c in TRIPS_SCHEMA.names)] * n_copies
    trips = spark.createDataFrame(rows, TRIPS_SCHEMA).repartition(5)
    expected_blocks, expected_labels = [], []
    for area in sorted({r[TRIPS_SCHEMA.names.index("area_id")] for r in rows}):
        m = f = 0
        block_no, current = 0, None
        for r in rows:
            values = dict(zip(TRIPS_SCHEMA.names, r))
            if values["area_id"] != area:
                continue
            m += int(values["trip_miles"] * 100)
            f += int(values["fare"] * 100)
            if m >= 2500:
                block_no += 1
                current = (Decimal(m) / 100, Decimal(f) / 100)
                expected_blocks.append((area, block_no, values["export_seq"], *current))
                m = f = 0
            if current is not None:
                expected_labels.append((area, values["export_seq"], area, 1, *current))
    for chunk_rows in (10 ** 6, 150):
        got = sorted(tuple(r) for r in mileage.mileage_blocks(trips, chunk_rows=chunk_rows)
                     .collect())
        assert got == sorted(expected_blocks)
        labels = sorted(tuple(r) for r in mileage.area_income_options(trips, chunk_rows=chunk_rows)
                        .collect())
        assert labels == sorted(expected_labels)
