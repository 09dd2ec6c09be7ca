"""Copies and versions of trips: quarantine sizes and upsert rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilens.operators import dedup
from taxilens.schema import TRIPS_SCHEMA
from taxilens.sources.tables import read_trips
from tests.compare import shuffled_rows, spark_rows
from tests.conftest import table_folder


def test_quarantine_holds_every_surplus_copy(spark):
    trips = read_trips(spark, table_folder("odd"))
    groups = dedup.duplicate_trip_groups(trips)
    assert groups.agg(F.sum("copies")).first()[0] == trips.count()
    surplus = dedup.surplus_copies(groups)
    assert surplus.count() == trips.count() - groups.count()
    assert spark_rows(groups.drop("copies").unionByName(surplus.drop("copy_no"))) == \
        spark_rows(trips)


def test_upsert_keeps_newest_and_is_idempotent(spark):
    trips = read_trips(spark, table_folder("odd"))
    cut = trips.agg(F.percentile_approx("export_seq", 0.5)).first()[0]
    older, newer = trips.where(F.col("export_seq") <= cut), trips.where(F.col("export_seq") > cut)
    want = spark_rows(dedup.latest_trip_versions(trips))
    current = dedup.merge_trip_versions(dedup.latest_trip_versions(older), newer)
    assert spark_rows(current) == want
    assert spark_rows(dedup.merge_trip_versions(current, newer)) == want
    newest_first = dedup.merge_trip_versions(dedup.latest_trip_versions(newer), older)
    assert spark_rows(newest_first) == want


def test_surplus_blocks_cover_every_copy_once(spark):
    from pyspark.sql.types import LongType, StructField, StructType

    from taxilens.schema import TRIPS_SCHEMA
    row = {c: None for c in TRIPS_SCHEMA.names}
    row.update(trip_id="t", company="X", export_seq=1)
    schema = StructType(TRIPS_SCHEMA.fields + [StructField("copies", LongType())])
    groups = spark.createDataFrame([tuple(row[c] for c in TRIPS_SCHEMA.names) + (1234,)],
                                   schema)
    numbers = sorted(r[0] for r in dedup.surplus_copies(groups, block=100)
                     .select("copy_no").collect())
    assert numbers == list(range(2, 1235))


def invented_trips(spark):
    """Made-up trips: 500 with one row, three without an id, one with two versions of which the last came twice."""
    keys = [(f"t{i}", i) for i in range(500)] + [(None, 600), (None, 601), (None, 602), ("t", 700), ("t", 701), ("t", 701)]
    rows = [tuple({"trip_id": trip, "company": "X", "export_seq": seq}.get(c) for c in TRIPS_SCHEMA.names) for trip, seq in keys]
    return spark.createDataFrame(rows, TRIPS_SCHEMA).repartition(4)


@pytest.mark.parametrize("operator, n_rows", [
    (dedup.latest_trip_versions, 502),
    (dedup.duplicate_trip_groups, 505),
    (dedup.trip_version_history, 505),
])
def test_trips_with_one_row_are_not_shuffled(spark, scratch, operator, n_rows):
    invented_trips(spark).write.mode("append").parquet(scratch)
    found = operator(spark.read.schema(TRIPS_SCHEMA).parquet(scratch))
    assert found.count() == n_rows
    assert shuffled_rows(found) < 50
