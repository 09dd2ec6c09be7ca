"""The stored history of trip versions, updated in part."""

import pytest
from pyspark.sql import functions as F

from taxilens.operators.dedup import TRIP_VERSION_HISTORY_SQL, latest_trip_versions, trip_version_history
from taxilens.plans import history
from taxilens.schema import TRIPS_COLUMNS
from taxilens.sources.tables import read_trips
from tests.compare import assert_same, spark_rows
from tests.conftest import duck, table_folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_sql(spark, scale):
    trips = read_trips(spark, table_folder(scale))
    found = trip_version_history(trips)
    assert_same(found, duck(table_folder(scale)), TRIP_VERSION_HISTORY_SQL)
    assert spark_rows(found.where("is_current").select(*TRIPS_COLUMNS)) == spark_rows(
        latest_trip_versions(trips).select(*TRIPS_COLUMNS))


def test_updates_rewrite_only_their_buckets(spark, scratch, monkeypatch):
    trips = read_trips(spark, table_folder("sf0.001"))
    later = F.col("export_seq") % 3 == 0
    history.update_history(spark, trips.where(~later), scratch, buckets=7)
    first = {p.bucket: p.folder for p in history._places(spark, scratch, 1)}
    assert len(first) == 7

    one = trips.where(later).where(F.pmod(F.xxhash64("trip_id"), F.lit(7)) == 3)
    monkeypatch.setattr(history, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        history.update_history(spark, one, scratch)
    monkeypatch.undo()
    assert history.finished_updates(scratch) == 1
    history.update_history(spark, one, scratch)
    second = {p.bucket: p.folder for p in history._places(spark, scratch, 2)}
    assert {b for b in second if second[b] != first[b]} == {3}

    found = history.update_history(spark, trips, scratch)
    assert spark_rows(found.select(*trip_version_history(trips).columns)) == spark_rows(trip_version_history(trips))
    assert history.read_history(spark, scratch, as_of=1).count() == trip_version_history(trips.where(~later)).count()


def test_new_history_reads_its_trips_three_times(spark, scratch):
    """Once to find trips with several rows, once for those and once for the others."""
    trips = read_trips(spark, table_folder("sf0.001"))
    n_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    found = history.update_history(spark, trips.mapInArrow(counted, trips.schema), scratch)
    assert n_read.value == 3 * trips.count()
    assert spark_rows(found.drop("bucket")) == spark_rows(trip_version_history(trips))


def test_new_history_without_trips(spark, scratch):
    none = read_trips(spark, table_folder("sf0.001")).limit(0)
    with pytest.raises(FileNotFoundError):
        history.update_history(spark, none, scratch)
