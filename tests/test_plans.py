"""Physical plans: Python only where the mileage scan needs it, no single-partition
exchanges, and scans that read only the columns a report uses."""

from __future__ import annotations

import re

import pytest

from taxilens.operators import (
    cancellations, dedup, income, mileage, popularity, quality, scorecards, tolls,
)
from taxilens.operators import trips as trip_ops
from taxilens.sources.tables import read_community_areas, read_trips
from tests.conftest import table_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow")

REPORTS = {
    "tolls_by_day": tolls.tolls_by_day,
    "tolls_by_week": tolls.tolls_by_week,
    "tolls_by_week_as_coded": tolls.tolls_by_week_as_coded,
    "daily_toll_report": tolls.daily_toll_report,
    "monthly_toll_report": tolls.monthly_toll_report,
    "weekly_toll_report": tolls.weekly_toll_report,
    "quarterly_income": income.quarterly_income,
    "quarterly_income_as_coded": income.quarterly_income_as_coded,
    "quarterly_income_report": income.quarterly_income_report,
    "company_revenue_audit": income.company_revenue_audit,
    "trip_total_mismatches": quality.trip_total_mismatches,
    "top_hotspots": popularity.top_hotspots,
    "hotspot_report": popularity.hotspot_report,
    "top_area_payment_by_company": popularity.top_area_payment_by_company,
    "company_payment_report": popularity.company_payment_report,
    "cancellations_by_day": cancellations.cancellations_by_day,
    "cancellations_by_area_report": cancellations.cancellations_by_area_report,
    "cancellation_reconciliation": cancellations.cancellation_reconciliation,
    "company_scorecard": scorecards.company_scorecard,
    "toll_period_reconciliation": scorecards.toll_period_reconciliation,
    "trip_calendar": trip_ops.trip_calendar,
    "trip_area_visits": trip_ops.trip_area_visits,
    "latest_trip_versions": dedup.latest_trip_versions,
    "mileage_blocks": mileage.mileage_blocks,
    "area_income_options": mileage.area_income_options,
    "max_income_block_per_area": mileage.max_income_block_per_area,
    "area_scorecard": scorecards.area_scorecard,
}
USES_PYTHON = {"mileage_blocks", "area_income_options", "max_income_block_per_area",
               "area_scorecard"}
READS_EVERY_COLUMN = {"latest_trip_versions"}


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def trips(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield read_trips(spark, table_folder("sf0.01"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_shape(trips, name):
    plan = executed_plan(REPORTS[name](trips))
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (name in USES_PYTHON)
    assert "SinglePartition" not in plan
    for schema in re.findall(r"ReadSchema: struct<([^>\n]*)>", plan):
        n_columns = schema.count(":")
        if name in READS_EVERY_COLUMN:
            continue
        assert n_columns <= 8, (name, schema)


def test_area_names_are_broadcast(spark, trips):
    areas = read_community_areas(spark, table_folder("sf0.01"))
    plan = executed_plan(popularity.hotspots_with_area_names(trips, areas))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_results_do_not_depend_on_partitioning(spark, name):
    from tests.compare import spark_rows
    trips = read_trips(spark, table_folder("odd"))
    base = spark_rows(REPORTS[name](trips))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert spark_rows(REPORTS[name](trips.repartition(11))) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
