"""Frequent chains of areas against SQL and a plain walk over each cab's path."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from taxilens.operators.chains import FREQUENT_AREA_CHAINS_SQL, frequent_area_chains
from taxilens.sources.tables import read_trips
from tests.compare import assert_same, shuffled_rows
from tests.conftest import duck, table_folder

SCHEMA = ("trip_id string, taxi_id string, trip_start_ts timestamp_ntz, export_seq long, "
          "pickup_area int, dropoff_area int")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_sql(spark, scale):
    folder = table_folder(scale)
    assert_same(frequent_area_chains(read_trips(spark, folder)), duck(folder), FREQUENT_AREA_CHAINS_SQL)


def made_up_trips():
    """Invented trips: few a day in few areas, so that chains and stays in one area cross days; one cab with a third."""
    rng, rows = random.Random(5), []
    for i in range(600):
        start = datetime(2016, 2, 20) + timedelta(hours=6 * rng.randrange(400))
        cab = rng.choice(["busy"] * 4 + ["b", "c", "d", "e", "f", "g", "", None])
        rows.append((f"t{i}", cab, rng.choice([start] * 20 + [None]), i, rng.choice([8, 8, 8, 32, None]), rng.choice([8, 8, 8, 6])))
        if i % 8 == 0:
            rows.append((f"t{i}", cab, start, 1000 + i, 32, None))
        if i % 7 == 0:
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("share", [0.1, 0.6, 1.0])
def test_equals_a_walk(spark, share):
    rows = made_up_trips()
    latest = {r[0]: r for r in sorted(rows, key=lambda r: r[3])}
    paths = defaultdict(list)
    for r in sorted((r for r in latest.values() if r[1] and r[2]), key=lambda r: (r[2], r[3])):
        for area in (r[4] or 0, r[5] or 0):
            if paths[r[1]][-1:] != [area]:
                paths[r[1]].append(area)
    times = {cab: Counter(">".join(map(str, path[i:i + n])) for n in (3, 4, 5) for i in range(len(path) - n + 1))
             for cab, path in paths.items()}
    cabs = Counter(chain for found in times.values() for chain in found)
    expected = {c: (n, sum(t[c] for t in times.values())) for c, n in cabs.items() if n >= max(2, share * len(paths))}
    found = frequent_area_chains(spark.createDataFrame(rows, SCHEMA).repartition(5), share).collect()
    assert expected and {r.chain: (r.cabs, r.times) for r in found} == expected


def test_no_trips(spark):
    assert frequent_area_chains(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shuffles_one_row_a_trip(spark, scratch):
    """Made-up trips of one cab, a day each with many trips between two areas."""
    rows = [(f"t{i}", "cab", datetime(2016, 3, 1 + i % 3, i // 60 % 24, i % 60), i, 8, 32) for i in range(3000)]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(scratch)
    assert shuffled_rows(frequent_area_chains(spark.read.schema(SCHEMA).parquet(scratch))) < 2 * len(rows) + 500
