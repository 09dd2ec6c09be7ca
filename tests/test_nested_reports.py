"""Nested reports against their flat counterparts, and the CSV scan against Python's csv."""

from __future__ import annotations

import csv
import datetime as dt

import pandas as pd
import pytest

from taxilens.operators import cancellations, income, popularity, tolls
from taxilens.sources import export
from taxilens.sources.tables import read_export_lines, read_trips
from tests.conftest import table_folder

NULL_FIRST = (0, None)


def _key(value):
    return (0,) if value is None else (1, value)


@pytest.fixture(scope="module")
def trips(spark):
    return read_trips(spark, table_folder("odd"))


def test_daily_and_yearly_lists(trips):
    flat = {}
    for r in tolls.tolls_by_day(trips).collect():
        flat.setdefault(r["company"], []).append((r["trip_date"], r["tolls"]))
    report = {r["company"]: [tuple(x) for x in r["days"]]
              for r in tolls.daily_toll_report(trips).collect()}
    assert report == {c: sorted(v, key=lambda x: _key(x[0])) for c, v in flat.items()}
    flat_y = {}
    for r in tolls.tolls_by_year(trips).collect():
        flat_y.setdefault(r["company"], []).append((r["year"], r["tolls"]))
    report_y = {r["company"]: [tuple(x) for x in r["years"]]
                for r in tolls.yearly_toll_report(trips).collect()}
    assert report_y == {c: sorted(v, key=lambda x: _key(x[0])) for c, v in flat_y.items()}


def test_monthly_list_is_chronological(trips):
    def chrono(month):
        return (0,) if month is None else (1, month[3:], month[:2])
    flat = {}
    for r in tolls.tolls_by_month(trips).collect():
        flat.setdefault(r["company"], []).append((r["month"], r["tolls"]))
    report = {r["company"]: [tuple(x) for x in r["months"]]
              for r in tolls.monthly_toll_report(trips).collect()}
    assert report == {c: sorted(v, key=lambda x: chrono(x[0])) for c, v in flat.items()}


def test_weekly_and_quarterly_maps(trips):
    flat = {}
    for r in tolls.tolls_by_week(trips).collect():
        if r["week_year"] is not None:
            flat.setdefault(r["company"], {}).setdefault(r["week_year"], {})[r["week"]] = r["tolls"]
    assert {r["company"]: r["weeks"] for r in tolls.weekly_toll_report(trips).collect()} == flat
    flat_q = {}
    for r in income.quarterly_income(trips).collect():
        if r["year"] is not None:
            flat_q.setdefault(r["company"], {}).setdefault(r["year"], {})[r["quarter"]] = r["income"]
    assert {r["company"]: r["income"]
            for r in income.quarterly_income_report(trips).collect()} == flat_q


def test_hotspot_and_payment_reports(trips):
    ranked = {}
    for r in popularity.top_hotspots(trips).collect():
        ranked.setdefault(r["company"], []).append((r["rank"], r["area"]))
    report = {r["company"]: list(r["areas"]) for r in popularity.hotspot_report(trips).collect()}
    assert report == {c: [a for _, a in sorted(v)] for c, v in ranked.items()}
    best = {r["company"]: (r["trips"], r["area_id"], r["payment_type"])
            for r in popularity.top_area_payment_by_company(trips).collect()}
    got = {r["company"]: [tuple(x) for x in r["top"]]
           for r in popularity.company_payment_report(trips).collect()}
    assert got == {c: [v] for c, v in best.items()}


def test_cancellation_reports(trips):
    by_day = {}
    for r in cancellations.cancellations_by_day(trips).collect():
        by_day.setdefault(r["company"], []).append(
            (r["trip_date"], r["cancelled"], list(r["area_ids"])))
    got = {r["company"]: [(d["trip_date"], d["cancelled"], list(d["area_ids"])) for d in r["days"]]
           for r in cancellations.cancellations_by_day_report(trips).collect()}
    assert got == {c: sorted(v, key=lambda x: _key(x[0])) for c, v in by_day.items()}
    by_area = {}
    for r in cancellations.cancellations_by_area(trips).collect():
        dates = list(r["trip_dates"])
        assert dates == sorted(dates, key=_key)
        by_area.setdefault(r["company"], []).append((r["area_id"], r["cancelled"], dates))
    got = {r["company"]: [(a["area_id"], a["cancelled"], list(a["trip_dates"])) for a in r["areas"]]
           for r in cancellations.cancellations_by_area_report(trips).collect()}
    assert got == {c: sorted(v) for c, v in by_area.items()}


def test_cancellation_lists_match_trips(trips):
    pdf = trips.toPandas()
    miles = pdf["trip_miles"].map(lambda v: 0 if v is None or pd.isna(v) else float(v))
    cancelled = pdf[(miles <= 0.70) & (pdf["company"] != "")]
    want = {}
    for r in cancelled.itertuples():
        day = None if pd.isna(r.trip_start_ts) else r.trip_start_ts.date()
        area = 0 if pd.isna(r.area_id) else int(r.area_id)
        want.setdefault((r.company, day), []).append(area)
    got = {(r["company"], r["trip_date"]): list(r["area_ids"])
           for r in cancellations.cancellations_by_day(trips).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_matches_python_csv(spark, scale):
    lines = read_export_lines(spark, table_folder(scale))
    want = {}
    for r in lines.collect():
        fields = next(csv.reader([r["line"]])) if r["line"] else [""]
        if len(fields) > 1 and fields[1] == "Taxi ID":
            continue
        want[(r["file_name"], r["line_no"])] = fields
    got = {(r["file_name"], r["line_no"]): list(r["fields"])
           for r in export.scan_trip_lines(lines).collect()}
    assert got == want


def test_week_examples(spark):
    from pyspark.sql import functions as F
    from taxilens.functions.calendar import us_week, us_week_year
    days = [dt.date(2015, 1, 15), dt.date(2015, 6, 26), dt.date(2013, 12, 31),
            dt.date(2014, 5, 24), dt.date(2016, 1, 1), dt.date(2017, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(us_week_year(F.col("d")), us_week(F.col("d"))).collect()]
    assert got == [(2015, 3), (2015, 26), (2014, 1), (2014, 21), (2016, 1), (2018, 1)]
