"""Streaming reports: restarts neither lose nor double-count trips."""

from __future__ import annotations

import functools
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from taxilens.operators import cancellations, dedup, income, mileage, popularity, tolls
from taxilens.plans import jobs
from taxilens.schema import TRIPS_SCHEMA
from taxilens.sources.export import ingest_trip_export
from taxilens.sources.tables import read_export_lines, read_trips
from taxilens.streaming import jobs as stream_jobs
from taxilens.streaming.sources import export_lines_stream, trips_stream
from tests.compare import shuffled_rows, spark_rows
from tests.conftest import table_folder


def _split_by_seq(df, order_col, parts, folder, prefix):
    """Write df as `parts` Parquet files in increasing order_col, one folder each."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(src_paths, stream_dir, prefix):
    os.makedirs(stream_dir, exist_ok=True)
    for i, path in enumerate(src_paths):
        name = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.link(os.path.join(path, name), os.path.join(stream_dir, f"{prefix}-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def odd_parts(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("parts"))
    trips = read_trips(spark, table_folder("odd"))
    return trips, _split_by_seq(trips, "export_seq", 4, base, "trips")


CASES = [
    (stream_jobs.streaming_daily_tolls, tolls.tolls_by_day),
    (stream_jobs.streaming_quarterly_income, income.quarterly_income),
    (stream_jobs.streaming_hotspot_counts, popularity.company_area_visit_counts),
    (stream_jobs.streaming_latest_trip_versions, dedup.latest_trip_versions),
    (stream_jobs.streaming_mileage_blocks, mileage.mileage_blocks),
]


@pytest.mark.parametrize("job,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_survives_restart(spark, odd_parts, scratch, job, batch):
    trips, parts = odd_parts
    stream_dir, out_dir = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _feed(parts[:2], stream_dir, "trips")
    first = job(spark, trips_stream(spark, stream_dir, max_files_per_trigger=1), out_dir)
    assert first.count() > 0
    _feed(parts[2:], stream_dir, "trips-late")
    job(spark, trips_stream(spark, stream_dir, max_files_per_trigger=1), out_dir)
    again = job(spark, trips_stream(spark, stream_dir, max_files_per_trigger=1), out_dir)
    assert spark_rows(again) == spark_rows(batch(trips))


def test_mileage_stream_spreads_an_area_and_keeps_its_totals(spark, odd_parts, scratch, monkeypatch):
    """Several chunks per batch, negative miles, and an area that pauses for some batches."""
    trips, _ = odd_parts
    few = functools.partial(mileage.mileage_blocks, chunk_rows=50)
    monkeypatch.setattr(stream_jobs, "mileage_blocks", few)
    trips = trips.withColumn("trip_miles", F.when(F.col("export_seq") % 17 == 0, F.lit(-1.5).cast("decimal(10,2)"))
                             .otherwise(F.col("trip_miles")))
    middle = trips.approxQuantile("export_seq", [0.3, 0.7], 0.0)
    trips = trips.where(~((F.col("area_id") == trips.where("area_id > 0").agg(F.min("area_id")).first()[0])
                          & F.col("export_seq").between(*middle)) | F.col("area_id").isNull())
    parts = _split_by_seq(trips, "export_seq", 5, os.path.join(scratch, "parts"), "trips")
    stream_dir, out_dir = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _feed(parts, stream_dir, "trips")
    got = stream_jobs.streaming_mileage_blocks(
        spark, trips_stream(spark, stream_dir, max_files_per_trigger=1), out_dir)
    assert spark_rows(got) == spark_rows(mileage.mileage_blocks(trips))


def test_mileage_stream_refuses_trips_out_of_order(spark, odd_parts, scratch):
    _, parts = odd_parts
    stream_dir, out_dir = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _feed(parts[2:3], stream_dir, "trips")
    stream_jobs.streaming_mileage_blocks(spark, trips_stream(spark, stream_dir), out_dir)
    _feed(parts[:1], stream_dir, "trips-late")
    with pytest.raises(StreamingQueryException, match="export_seq order"):
        stream_jobs.streaming_mileage_blocks(spark, trips_stream(spark, stream_dir), out_dir)


def test_streaming_cancellations_match_batch_counts(spark, odd_parts, scratch):
    from taxilens.operators.cancellations import cancellations_by_day
    trips, parts = odd_parts
    stream_dir = os.path.join(scratch, "in")
    _feed(parts, stream_dir, "trips")
    got = stream_jobs.streaming_cancellations_by_day(
        spark, trips_stream(spark, stream_dir, max_files_per_trigger=2),
        os.path.join(scratch, "out"))
    want = cancellations_by_day(trips).select("company", "trip_date", "cancelled")
    assert spark_rows(got) == spark_rows(want)


def test_streaming_ingest_matches_batch(spark, scratch):
    lines = read_export_lines(spark, table_folder("odd"))
    parts = _split_by_seq(lines.withColumn("k", F.hash("file_name", "line_no")),
                          "k", 3, os.path.join(scratch, "parts"), "lines")
    stream_dir, out_dir = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _feed(parts[:1], stream_dir, "trip_export_lines")
    stream_jobs.streaming_ingest_trip_export(
        spark, export_lines_stream(spark, stream_dir, max_files_per_trigger=1), out_dir)
    _feed(parts[1:], stream_dir, "trip_export_lines-more")
    got = stream_jobs.streaming_ingest_trip_export(
        spark, export_lines_stream(spark, stream_dir, max_files_per_trigger=1), out_dir)
    assert spark_rows(got) == spark_rows(ingest_trip_export(lines))
    rejects = spark.read.parquet(os.path.join(out_dir, "rejects"))
    assert got.count() + rejects.count() == lines.count()


def test_late_cutoff_keeps_exactly_the_timely_trips(spark, odd_parts, scratch):
    trips, parts = odd_parts
    stream_dir = os.path.join(scratch, "in")
    # A made-up wrong date, far in the future, must not end the days before it.
    (trips.limit(1).withColumn("trip_start_ts", F.lit("2099-01-01").cast("timestamp_ntz"))
     .coalesce(1).write.parquet(os.path.join(scratch, "wrong")))
    _feed([os.path.join(scratch, "wrong"), *parts], stream_dir, "trips")
    got = stream_jobs.streaming_daily_tolls_late_cutoff(
        spark, trips_stream(spark, stream_dir, max_files_per_trigger=1),
        os.path.join(scratch, "out"), allowed_lateness="30 days")
    day = F.to_timestamp(F.to_date("trip_start_ts"))
    kept = trips.where(F.col("trip_start_ts").isNotNull()
                       & (day <= F.col("exported_at").cast("timestamp"))
                       & (F.col("exported_at").cast("timestamp") < day + F.expr("INTERVAL 30 days")))
    assert spark_rows(got) == spark_rows(tolls.tolls_by_day(kept))
    assert kept.count() < trips.count()


def test_current_trips_compaction_keeps_newest_versions(spark, odd_parts, scratch):
    trips, parts = odd_parts
    stream_dir, out_dir = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _feed(parts, stream_dir, "trips")
    got = stream_jobs.streaming_latest_trip_versions(
        spark, trips_stream(spark, stream_dir, max_files_per_trigger=1), out_dir,
        compact_every=2)
    assert os.path.isdir(os.path.join(out_dir, "table", "snapshot"))
    assert spark_rows(got) == spark_rows(dedup.latest_trip_versions(trips))


def test_current_trips_with_one_row_are_not_shuffled(spark, scratch):
    """Made-up trips with one version each."""
    stream_dir, out_dir = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rows = [tuple({"trip_id": f"t{i}", "export_seq": i}.get(c) for c in TRIPS_SCHEMA.names) for i in range(500)]
    spark.createDataFrame(rows, TRIPS_SCHEMA).write.parquet(stream_dir)
    got = stream_jobs.streaming_latest_trip_versions(spark, trips_stream(spark, stream_dir, None), out_dir)
    assert shuffled_rows(got) < 50
    assert got.count() == len(rows)


@pytest.fixture(scope="module")
def part_file_tables(spark, tmp_path_factory):
    """The tables as Spark writes large ones: folders of several part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, table in (("trips", read_trips), ("trip_export_lines", read_export_lines)):
        table(spark, table_folder("odd")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _timely_tolls(trips):
    day, exported = F.to_timestamp(F.to_date("trip_start_ts")), F.col("exported_at").cast("timestamp")
    return tolls.tolls_by_day(trips.where((day <= exported) & (exported < day + F.expr("INTERVAL 120 days"))))


PART_FILE_CASES = [
    (jobs.streaming_daily_tolls_job, tolls.tolls_by_day),
    (jobs.streaming_quarterly_income_job, income.quarterly_income),
    (jobs.streaming_cancellations_by_day_job,
     lambda trips: cancellations.cancellations_by_day(trips).select("company", "trip_date", "cancelled")),
    (jobs.streaming_hotspot_counts_job, popularity.company_area_visit_counts),
    (jobs.streaming_daily_tolls_late_cutoff_job, _timely_tolls),
    (jobs.streaming_latest_trip_versions_job, dedup.latest_trip_versions),
    (jobs.streaming_mileage_blocks_job, mileage.mileage_blocks),
    (jobs.streaming_ingest_trip_export_job, ingest_trip_export),
]


@pytest.mark.parametrize("job,batch", PART_FILE_CASES, ids=[c[0].__name__ for c in PART_FILE_CASES])
def test_stream_reads_every_part_file_of_a_table(spark, part_file_tables, job, batch):
    read = read_export_lines if batch is ingest_trip_export else read_trips
    want = spark_rows(batch(read(spark, part_file_tables)))
    assert want and spark_rows(job(spark, part_file_tables)) == want
