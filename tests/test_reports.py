"""Reports on the hand-worked trips, and the written-report plans."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from taxilens.operators import cancellations, income, mileage, popularity, scorecards, tolls
from taxilens.plans import runs
from taxilens.plans.reports import publish, write_report
from taxilens.sources.tables import read_export_lines, read_trips
from tests.compare import spark_rows
from tests.conftest import table_folder
from tests.hand import hand_trips


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_yearly_tolls_keep_empty_company(spark):
    assert rows(tolls.tolls_by_year(hand_trips(spark))) == rows(spark.createDataFrame(
        [("A", 2015, D("4.50")), ("B", 2013, D("2.00")), ("B", 2014, D("0.50")),
         ("", 2014, D("4.00"))], "company string, year int, tolls decimal(22,2)"))


def test_weeks_start_on_sunday_and_cross_new_year(spark):
    got = {tuple(r) for r in tolls.tolls_by_week(hand_trips(spark)).collect()}
    assert got == {("A", 2015, 3, D("1.50")), ("A", 2015, 6, D("0.00")),
                   ("A", 2015, 26, D("3.00")), ("B", 2014, 1, D("2.50")),
                   ("", 2014, 21, D("4.00"))}


def test_as_coded_weeks_swap_day_and_month(spark):
    got = {tuple(r) for r in tolls.tolls_by_week_as_coded(hand_trips(spark)).collect()}
    assert got == {("A", 2015, 1, D("0.00")), ("A", 2016, 10, D("1.50")),
                   ("A", 2017, 6, D("3.00")), ("B", 2014, 1, D("0.50")),
                   ("B", 2014, 5, D("0.00")), ("B", 2015, 29, D("2.00")),
                   ("", 2015, 49, D("4.00"))}


def test_quarterly_income_true_and_as_coded(spark):
    trips = hand_trips(spark)
    assert {tuple(r) for r in income.quarterly_income(trips).collect()} == {
        ("A", 2015, "Q1", D("32.00")), ("A", 2015, "Q2", D("35.00")),
        ("B", 2013, "Q4", D("70.00")), ("B", 2014, "Q1", D("46.00")),
        ("", 2014, "Q2", D("3.25"))}
    assert {tuple(r) for r in income.quarterly_income_as_coded(trips).collect()} == {
        ("A", 2015, "Q1", D("5.00")), ("B", 2013, "Q4", D("70.00")),
        ("B", 2014, "Q1", D("46.00")), ("", 2014, "Q2", D("3.25"))}


def test_nested_quarterly_reports(spark):
    trips = hand_trips(spark)
    report = {r["company"]: r["income"] for r in income.quarterly_income_report(trips).collect()}
    assert report["A"] == {2015: {"Q1": D("32.00"), "Q2": D("35.00")}}
    coded = {r["company"]: r["income"]
             for r in income.quarterly_income_report_as_coded(trips).collect()}
    assert coded["A"] == {2015: {"Q1": D("5.00")}}


def test_revenue_audit_sums_tips(spark):
    got = {tuple(r) for r in income.company_revenue_audit(hand_trips(spark)).collect()}
    assert got == {("A", D("59.00"), D("3.00"), D("8.00")),
                   ("B", D("106.00"), D("0.50"), D("10.00"))}


def test_cancellations_boundaries(spark):
    trips = hand_trips(spark)
    by_day = {(a, b, c, tuple(d)) for a, b, c, d in
              cancellations.cancellations_by_day(trips).collect()}
    assert by_day == {("A", dt.date(2015, 1, 15), 1, (37,)), ("A", dt.date(2015, 2, 1), 1, (37,))}
    by_area = {(a, b, c, tuple(d)) for a, b, c, d in
               cancellations.cancellations_by_area(trips).collect()}
    assert by_area == {("A", 37, 2, (dt.date(2015, 1, 15), dt.date(2015, 2, 1))),
                       ("", 38, 1, (dt.date(2014, 5, 24),))}


def test_rankings(spark):
    trips = hand_trips(spark)
    assert [tuple(r) for r in popularity.top_payment_type(trips).collect()] == [("Cash", 5)]
    assert {tuple(r) for r in popularity.top_area_payment_by_company(trips).collect()} == {
        ("A", 37, "Cash", 3), ("B", 37, "Credit Card", 1), ("", 38, "Cash", 1)}
    assert {tuple(r) for r in popularity.top_hotspots(trips, n=2).collect()} == {
        ("A", 1, 8, 5), ("A", 2, 0, 1), ("B", 1, 8, 3), ("B", 2, 32, 2)}


def test_reconciliations_are_consistent(spark):
    trips = read_trips(spark, table_folder("odd"))
    assert scorecards.toll_period_reconciliation(trips).where(~F.col("consistent")).count() == 0
    assert cancellations.cancellation_reconciliation(trips).where(
        ~F.col("consistent")).count() == 0


def test_write_refuses_existing_folder(spark, scratch):
    df = tolls.tolls_by_year(hand_trips(spark))
    path = os.path.join(scratch, "r")
    write_report(df, path)
    with pytest.raises(Exception):
        write_report(df, path)
    write_report(df, path, mode="overwrite")
    assert spark.read.parquet(path).count() == df.count()


def test_publish_writes_once(spark, scratch):
    df = tolls.tolls_by_year(hand_trips(spark))
    path = os.path.join(scratch, "p")
    assert publish(df, path) is True
    assert publish(df, path) is False
    assert spark.read.parquet(path).count() == df.count()


def test_roundtrip_all_formats(spark, scratch):
    report = tolls.tolls_by_year(read_trips(spark, table_folder("odd")))
    got = {r["format"]: r for r in runs.report_write_roundtrip(spark, report, scratch).collect()}
    assert set(got) == {"parquet", "csv", "json"}
    for r in got.values():
        assert r["same_rows"] and r["rows_written"] == report.count()


@pytest.mark.parametrize("cutoff", [dt.datetime(1990, 1, 1), dt.datetime(2015, 6, 1),
                                    dt.datetime(2030, 1, 1)])
def test_refresh_daily_tolls_equals_full_recompute(spark, scratch, cutoff):
    trips = read_trips(spark, table_folder("odd"))
    table_dir = os.path.join(scratch, "daily")
    merged = runs.refresh_daily_toll_report(spark, trips, cutoff, table_dir)
    assert spark_rows(merged) == spark_rows(tolls.tolls_by_day(trips))
    again = runs.refresh_daily_toll_report(spark, trips, cutoff, table_dir)
    assert spark_rows(again) == spark_rows(tolls.tolls_by_day(trips))


def test_refreshes_with_rising_cutoffs_count_each_trip_once(spark, scratch):
    trips = read_trips(spark, table_folder("odd"))
    for year in (2014, 2016, 2030):
        arrived = trips.where(f"exported_at is null or exported_at < '{year}-07-01'")
        merged = runs.refresh_daily_toll_report(spark, arrived, dt.datetime(year, 1, 1), scratch)
        assert spark_rows(merged) == spark_rows(tolls.tolls_by_day(arrived))


def test_all_reports_run_rerun_keeps_folders_whole(spark, scratch):
    lines = read_export_lines(spark, table_folder("sf0.001"))
    first = {r["name"]: r["rows"] for r in runs.all_reports_run(spark, lines, scratch).collect()}
    assert set(first) == set(runs.ALL_REPORTS)
    second = {r["name"]: r["rows"] for r in runs.all_reports_run(spark, lines, scratch).collect()}
    assert first == second
    trips = spark.read.parquet(os.path.join(scratch, "trips"))
    assert first["daily_toll_report"] == trips.select("company").distinct().count()


def test_fleet_report_run(spark, scratch):
    lines = read_export_lines(spark, table_folder("sf0.001"))
    got = {r["name"]: r["rows"] for r in runs.fleet_report_run(spark, lines, scratch).collect()}
    accepted = spark.read.parquet(os.path.join(scratch, "trips")).count()
    assert got["trips"] == accepted > 0
    assert got["quarterly_income"] > 0 and got["income_options"] >= 0
    trips = spark.read.parquet(os.path.join(scratch, "trips"))
    options = spark.read.parquet(os.path.join(scratch, "income_options_report"))
    assert spark_rows(options) == spark_rows(mileage.income_options_report(trips))
    assert got["income_options"] == options.count() > 0


def test_publish_never_touches_a_foreign_folder(spark, scratch):
    df = tolls.tolls_by_year(hand_trips(spark))
    foreign = os.path.join(scratch, "foreign")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as out:
        out.write("made up for the test")
    with pytest.raises(FileExistsError):
        publish(df, foreign)
    assert os.listdir(foreign) == ["keep.txt"]


def test_publish_after_a_stopped_attempt(spark, scratch):
    df = tolls.tolls_by_year(hand_trips(spark))
    stale = os.path.join(scratch, ".report.staging-stopped")
    os.makedirs(os.path.join(stale, "_temporary"))
    path = os.path.join(scratch, "report")
    assert publish(df, path) is True
    assert spark.read.parquet(path).count() == df.count()
    assert os.path.isdir(stale)


@pytest.mark.parametrize("report", [tolls.daily_toll_report, tolls.weekly_toll_report,
                                    income.quarterly_income_report])
def test_nested_reports_round_trip_through_json(spark, scratch, report):
    from taxilens.plans.reports import read_report
    rep = report(read_trips(spark, table_folder("odd")))
    path = os.path.join(scratch, "json")
    write_report(rep, path, "json")
    back = read_report(spark, path, rep.schema, "json")
    assert back.schema.simpleString() == rep.schema.simpleString()
    assert sorted(map(str, back.collect())) == sorted(map(str, rep.collect()))


def test_late_export_profile_adds_up(spark):
    from taxilens.operators.quality import late_export_profile
    trips = read_trips(spark, table_folder("odd"))
    rows = late_export_profile(trips).collect()
    assert sum(r["trips"] for r in rows) == trips.count()
    for r in rows:
        assert r["within_40_days"] <= r["within_120_days"] <= r["within_2_years"]
        assert r["within_2_years"] + r["later"] + r["unknown"] == r["trips"]
