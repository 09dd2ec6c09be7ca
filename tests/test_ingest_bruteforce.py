"""Typed ingest checked line by line against a plain Python reading of the rules."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from taxilens.schema import FLOAT_FIELDS, INT_FIELDS, MONEY_FIELDS, TIME_FIELDS, TRIP_COLUMNS
from taxilens.sources import export
from taxilens.sources.tables import read_export_lines
from tests.conftest import table_folder

INT = re.compile(r"[+-]?[0-9]+")
CENT = Decimal("0.01")


def _decimal(text):
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return Decimal("0.00")
    if not value.is_finite():
        return Decimal("0.00")
    return value.quantize(CENT, rounding=ROUND_HALF_UP)


def _float(text):
    try:
        value = float(text.strip())
    except ValueError:
        return 0.0
    return value


def _int(text, bits, trim):
    t = text.strip() if trim else text
    if not INT.fullmatch(t):
        return 0
    value = int(t)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else 0


def _timestamp(text):
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        pass
    try:
        return dt.datetime.strptime(text.split(" ", 1)[0], "%m/%d/%Y")
    except ValueError:
        return None


def _typed(fields, as_coded):
    out = {}
    for name, text in zip(TRIP_COLUMNS, fields):
        if name in INT_FIELDS:
            bits = 64 if name.endswith("_tract") and not as_coded else 32
            out[name] = _int(text, bits, trim=not as_coded)
        elif name in MONEY_FIELDS:
            out[name] = _decimal(text[1:] if as_coded else re.sub(r"[$,]", "", text))
        elif name == "trip_miles":
            out[name] = _decimal(text)
        elif name in FLOAT_FIELDS:
            out[name] = _float(text)
        elif name in TIME_FIELDS:
            out[name] = _timestamp(text)
        else:
            out[name] = text
    return out


def python_ingest(rows, as_coded=False):
    accepted = {}
    for r in rows:
        line = r["line"]
        if as_coded:
            if "Taxi ID" in line:
                continue
            fields = line.split(",")
        else:
            fields = next(csv.reader([line])) if line else [""]
            if len(fields) > 1 and fields[1] == "Taxi ID":
                continue
        while fields and fields[-1] == "":
            fields.pop()
        if len(fields) < 24:
            continue
        accepted[(r["file_name"], r["line_no"])] = _typed(fields[:24], as_coded)
    return accepted


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("as_coded", [False, True])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_python(spark, scale, as_coded):
    lines = read_export_lines(spark, table_folder(scale))
    want = python_ingest(lines.collect(), as_coded)
    ingest = export.ingest_trip_export_as_coded if as_coded else export.ingest_trip_export
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in ingest(lines).collect()}
    assert set(got) == set(want)
    bad = [(key, c, got[key][c], want[key][c]) for key in want for c in TRIP_COLUMNS
           if not _same(got[key][c], want[key][c])]
    assert not bad, bad[:5]
