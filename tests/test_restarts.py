"""Jobs stopped part-way and run again end with whole, undoubled results."""

from __future__ import annotations

import os

import pytest

from taxilens.operators import tolls
from taxilens.plans import jobs, runs
from taxilens.sources.tables import read_export_lines, read_trips
from taxilens.streaming import jobs as stream_jobs
from taxilens.streaming import tables
from taxilens.streaming.sources import trips_stream
from tests.compare import spark_rows
from tests.conftest import table_folder
from tests.test_streaming import _feed, _split_by_seq


class Stop(RuntimeError):
    """A simulated failure, made up for the test."""


def test_stream_resumes_after_failed_batch(spark, scratch, monkeypatch):
    trips = read_trips(spark, table_folder("odd"))
    parts = _split_by_seq(trips, "export_seq", 3, os.path.join(scratch, "parts"), "trips")
    stream_dir, out_dir = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _feed(parts, stream_dir, "trips")
    append = tables.MergeOnReadTable.append

    def failing_append(self, batch, batch_id):
        if batch_id == 1:
            raise Stop("stopped while merging batch 1")
        return append(self, batch, batch_id)

    monkeypatch.setattr(tables.MergeOnReadTable, "append", failing_append)
    with pytest.raises(Exception):
        stream_jobs.streaming_daily_tolls(
            spark, trips_stream(spark, stream_dir, max_files_per_trigger=1), out_dir)
    monkeypatch.setattr(tables.MergeOnReadTable, "append", append)
    got = stream_jobs.streaming_daily_tolls(
        spark, trips_stream(spark, stream_dir, max_files_per_trigger=1), out_dir)
    assert spark_rows(got) == spark_rows(tolls.tolls_by_day(trips))


def test_stream_job_resumes_in_its_run_folder(spark, scratch):
    folder = table_folder("odd")
    first = spark_rows(jobs.streaming_daily_tolls_job(spark, folder, scratch))
    batches = os.listdir(os.path.join(scratch, "checkpoint", "commits"))
    assert spark_rows(jobs.streaming_daily_tolls_job(spark, folder, scratch)) == first
    assert os.listdir(os.path.join(scratch, "checkpoint", "commits")) == batches


def test_all_reports_rerun_after_stop(spark, scratch, monkeypatch):
    lines = read_export_lines(spark, table_folder("sf0.001"))
    reports = dict(runs.ALL_REPORTS)

    def broken(trips):
        raise Stop("stopped before the hot spot report")

    monkeypatch.setattr(runs, "ALL_REPORTS", {**reports, "hotspot_report": broken})
    with pytest.raises(Stop):
        runs.all_reports_run(spark, lines, scratch)
    written_before = {name: os.path.getmtime(os.path.join(scratch, name, "_SUCCESS"))
                      for name in reports if os.path.exists(os.path.join(scratch, name, "_SUCCESS"))}
    assert "daily_toll_report" in written_before and "hotspot_report" not in written_before
    monkeypatch.setattr(runs, "ALL_REPORTS", reports)
    got = {r["name"]: r["rows"] for r in runs.all_reports_run(spark, lines, scratch).collect()}
    assert set(got) == set(reports)
    for name, mtime in written_before.items():
        assert os.path.getmtime(os.path.join(scratch, name, "_SUCCESS")) == mtime
    fresh = {r["name"]: r["rows"]
             for r in runs.all_reports_run(spark, lines, os.path.join(scratch, "again")).collect()}
    assert got == fresh
