"""Loads of arriving files: nothing is lost or doubled, wherever a call stops."""

import pytest
from pyspark.sql import functions as F

from taxilens.operators.income import quarterly_income_report
from taxilens.plans import loads
from taxilens.sources.export import ingest_rejects, ingest_trip_export
from taxilens.sources.tables import read_export_lines
from tests.compare import spark_rows
from tests.conftest import table_folder


def check(spark, run, lines):
    trips = loads.loaded_trips(spark, run).drop("load")
    assert spark_rows(trips) == spark_rows(ingest_trip_export(lines).select(*trips.columns))
    rejects = loads.loaded_rejects(spark, run).drop("load")
    assert spark_rows(rejects) == spark_rows(ingest_rejects(lines).select(*rejects.columns))
    assert spark_rows(loads.current_income_report(spark, run)) == spark_rows(quarterly_income_report(trips))


@pytest.fixture(scope="module")
def lines(spark):
    """The export cut into files of 700 lines."""
    whole = read_export_lines(spark, table_folder("sf0.01"))
    return whole.withColumn("file_name", F.concat_ws("/", "file_name", F.floor(F.col("line_no") / 700)))


def test_each_call_loads_only_new_files(spark, scratch, lines):
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    assert len(names) > 1
    for seen in ([], names[:1], names, names):
        part = lines.where(lines.file_name.isin(seen))
        ledger = loads.load_new_files(spark, part, scratch)
        if seen:
            check(spark, scratch, part)
    assert {r.file_name: r.load for r in ledger.collect()} == {n: 2 if n == names[0] else 3 for n in names}
    assert ledger.where("trips + rejected != lines").count() == 0
    assert sum(r.lines for r in ledger.collect()) == lines.count()


@pytest.mark.parametrize("stops_at", ["planned", "trips", "rejects", "income", "reports", "files"])
def test_a_stopped_call_is_repeated(spark, scratch, lines, monkeypatch, stops_at):
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first, publish = lines.where(lines.file_name == names[0]), loads.publish

    def stopped(df, path):
        if f"/{stops_at}/" in path:
            raise RuntimeError("stopped for the test")
        return publish(df, path)

    monkeypatch.setattr(loads, "publish", stopped)
    with pytest.raises(RuntimeError):
        loads.load_new_files(spark, first, scratch)
    monkeypatch.setattr(loads, "publish", publish)
    assert loads.finished_loads(scratch) == 0 and loads.loaded_files(spark, scratch).count() == 0
    # More files have come in the meantime: the repeated call keeps to its plan, the next one takes them up.
    loads.load_new_files(spark, lines, scratch)
    loads.load_new_files(spark, lines, scratch)
    check(spark, scratch, lines)
