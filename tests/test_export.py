"""Ingest of the raw CSV export, default and as-coded, on hand-made dirty lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from taxilens.schema import EXPORT_LINES_SCHEMA
from taxilens.sources import export
from taxilens.sources.tables import read_export_lines
from tests.conftest import table_folder

HEADER = ("Trip ID,Taxi ID,Trip Start Timestamp,Trip End Timestamp,Trip Seconds,Trip Miles,"
          "Pickup Census Tract,Dropoff Census Tract,Pickup Community Area,"
          "Dropoff Community Area,Fare,Tips,Tolls,Extras,Trip Total,Payment Type,Company,"
          "Pickup Centroid Latitude,Pickup Centroid Longitude,Pickup Centroid Location,"
          "Dropoff Centroid Latitude,Dropoff Centroid Longitude,Dropoff Centroid Location,"
          "Community Areas")

# A made-up clean export line; each case below changes one field of it.
CLEAN = ["t1", "x1", "05/24/2014 01:15:00 PM", "05/24/2014 01:30:00 PM", "900", "3.2",
         "17031081500", "", "8", "32", "$12.50", "$2.00", "$0.00", "$1.00", "$15.50", "Cash",
         "Acme Cab", "41.89", "-87.63", "POINT (-87.63 41.89)", "41.88", "-87.62",
         "POINT (-87.62 41.88)", "37"]


def line(**changes) -> str:
    fields = list(CLEAN)
    for index, value in changes.items():
        fields[int(index[1:])] = value
    return ",".join(fields)


LINES = [
    ("header", HEADER),
    ("clean", line()),
    ("taxi_id_company", line(f16="Taxi IDeal Livery")),
    ("quoted_company", line(f16='"Acme, Inc"')),
    ("empty", ""),
    ("short", ",".join(CLEAN[:23])),
    ("blank_last", line(f23="")),
    ("extra_field", line() + ",extra"),
    ("blank_company", line(f16="")),
    ("blank_fare", line(f10="")),
    ("bad_miles", line(f5="abc")),
    ("plain_fare", line(f10="12.50")),
    ("negative_fare", line(f10="-$3.00")),
    ("thousands_fare", line(f10='"$1,234.50"')),
    ("seconds_decimal", line(f4="5.0")),
    ("seconds_space", line(f4=" 5")),
    ("time_24h", line(f2="05/24/2014 13:15")),
    ("blank_start", line(f2="")),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f.csv", i + 1, text) for i, (_, text) in enumerate(LINES)]
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)


def by_case(df):
    names = {i + 1: name for i, (name, _) in enumerate(LINES)}
    return {names[r["line_no"]]: r for r in df.collect()}


def test_default_ingest(lines):
    got = by_case(export.ingest_trip_export(lines))
    dropped = {"header", "empty", "short", "blank_last"}
    assert set(got) == {name for name, _ in LINES} - dropped
    assert got["clean"]["fare"] == Decimal("12.50")
    assert got["clean"]["pickup_tract"] == 17031081500
    assert got["clean"]["trip_start_ts"] == dt.datetime(2014, 5, 24, 13, 15)
    assert got["taxi_id_company"]["company"] == "Taxi IDeal Livery"
    assert got["quoted_company"]["company"] == "Acme, Inc"
    assert got["quoted_company"]["area_id"] == 37
    assert got["extra_field"]["area_id"] == 37
    assert got["blank_company"]["company"] == ""
    assert got["blank_fare"]["fare"] == Decimal("0.00")
    assert got["bad_miles"]["trip_miles"] == Decimal("0.00")
    assert got["plain_fare"]["fare"] == Decimal("12.50")
    assert got["negative_fare"]["fare"] == Decimal("-3.00")
    assert got["thousands_fare"]["fare"] == Decimal("1234.50")
    assert got["seconds_decimal"]["trip_seconds"] == 0
    assert got["seconds_space"]["trip_seconds"] == 5
    assert got["time_24h"]["trip_start_ts"] == dt.datetime(2014, 5, 24)
    assert got["blank_start"]["trip_start_ts"] is None
    assert got["clean"]["dropoff_tract"] == 0


def test_as_coded_ingest(lines):
    got = by_case(export.ingest_trip_export_as_coded(lines))
    assert "taxi_id_company" not in got and "header" not in got
    assert {"empty", "short", "blank_last"}.isdisjoint(got)
    assert got["quoted_company"]["company"] == '"Acme'
    assert got["quoted_company"]["area_id"] == 0
    assert got["plain_fare"]["fare"] == Decimal("2.50")
    assert got["negative_fare"]["fare"] == Decimal("0.00")
    assert got["clean"]["pickup_tract"] == 0
    assert got["seconds_space"]["trip_seconds"] == 0
    assert got["seconds_decimal"]["trip_seconds"] == 0
    assert got["time_24h"]["trip_start_ts"] == dt.datetime(2014, 5, 24)


def test_rejects_have_reasons(lines):
    got = {name: r["reason"] for name, r in by_case(export.ingest_rejects(lines)).items()}
    assert got == {"header": "header", "empty": "short", "short": "short",
                   "blank_last": "short"}


def test_scan_keeps_trailing_empty_fields(lines):
    got = by_case(export.scan_trip_lines(lines))
    assert "header" not in got
    assert got["empty"]["fields"] == [""]
    assert len(got["blank_last"]["fields"]) == 24
    assert got["quoted_company"]["fields"][16] == "Acme, Inc"
    kept = by_case(export.drop_short_records(export.scan_trip_lines(lines)))
    assert all(len(r["fields"]) == 24 for r in kept.values())
    assert kept["extra_field"]["fields"][23] == "37"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accepted_and_rejected_lines_add_up(spark, scale):
    lines = read_export_lines(spark, table_folder(scale))
    accepted = export.ingest_trip_export(lines)
    rejected = export.ingest_rejects(lines)
    assert accepted.count() + rejected.count() == lines.count()
    assert accepted.join(rejected, ["file_name", "line_no"]).count() == 0


def test_file_order_sequence_follows_files_and_lines(spark):
    lines = read_export_lines(spark, table_folder("odd"))
    seq = export.with_file_order(export.ingest_trip_export(lines), lines)
    rows = seq.select("file_name", "line_no", "export_seq").collect()
    by_file_order = sorted(rows, key=lambda r: (r["file_name"], r["line_no"]))
    assert [r["export_seq"] for r in by_file_order] == sorted(r["export_seq"] for r in rows)


@pytest.mark.parametrize("text, fields", [
    (",x1,y", ["", "x1", "y"]),
    ("", [""]),
    (",", ["", ""]),
    ('"Acme" Cab,b', ["Acme Cab", "b"]),
    ('"say ""hi"", then",b', ['say "hi", then', "b"]),
    ('"' + "x," * 50_000 + '",b', ["x," * 50_000, "b"]),
    ('a,"open', ["a", '"open']),
])
def test_csv_fields_of_odd_lines(spark, text, fields):
    from pyspark.sql import functions as F
    from taxilens.functions.parsing import csv_fields
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(csv_fields(F.col("line"))).first()[0] == fields


@pytest.mark.parametrize("text, value", [
    ("41.5", 41.5), (" -3 ", -3.0), ("NaN", 0.0), ("Infinity", 0.0), ("41.5d", 0.0), ("", 0.0)])
def test_only_decimal_numbers_are_numbers(spark, text, value):
    from pyspark.sql import functions as F
    from taxilens.functions.parsing import number_or_zero
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(number_or_zero(F.col("t"), "double")).first()[0] == value
