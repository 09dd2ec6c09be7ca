"""Each report checked against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from taxilens.operators import (
    cancellations, dedup, income, popularity, quality, scorecards, tolls,
)
from taxilens.operators import trips as trip_ops
from taxilens.plans import jobs
from tests.compare import assert_same
from tests.conftest import duck, table_folder

CASES = [
    (jobs.trips_with_company_job, trip_ops.TRIPS_WITH_COMPANY_SQL),
    (jobs.cancelled_trips_job, trip_ops.CANCELLED_TRIPS_SQL),
    (jobs.trip_income_job, trip_ops.TRIP_INCOME_SQL),
    (jobs.trip_calendar_job, trip_ops.TRIP_CALENDAR_SQL),
    (jobs.company_fare_components_job, trip_ops.COMPANY_FARE_COMPONENTS_SQL),
    (jobs.trip_area_visits_job, trip_ops.TRIP_AREA_VISITS_SQL),
    (jobs.cancelled_trip_counts_job, cancellations.CANCELLED_TRIP_COUNTS_SQL),
    (jobs.company_name_groups_job, quality.COMPANY_NAME_GROUPS_SQL),
    (jobs.tolls_by_day_job, tolls.TOLLS_BY_DAY_SQL),
    (jobs.tolls_by_month_job, tolls.TOLLS_BY_MONTH_SQL),
    (jobs.tolls_by_year_job, tolls.TOLLS_BY_YEAR_SQL),
    (jobs.tolls_by_week_job, tolls.TOLLS_BY_WEEK_SQL),
    (jobs.tolls_by_week_as_coded_job, tolls.TOLLS_BY_WEEK_AS_CODED_SQL),
    (jobs.preview_report_job, tolls.PREVIEW_REPORT_SQL),
    (jobs.toll_period_reconciliation_job, scorecards.TOLL_PERIOD_RECONCILIATION_SQL),
    (jobs.refresh_daily_toll_report_job, tolls.TOLLS_BY_DAY_SQL),
    (jobs.quarterly_income_job, income.QUARTERLY_INCOME_SQL),
    (jobs.trip_total_mismatches_job, quality.TRIP_TOTAL_MISMATCHES_SQL),
    (jobs.late_export_profile_job, quality.LATE_EXPORT_PROFILE_SQL),
    (jobs.quarterly_income_as_coded_job, income.QUARTERLY_INCOME_AS_CODED_SQL),
    (jobs.quarterly_income_current_trips_job, income.QUARTERLY_INCOME_CURRENT_TRIPS_SQL),
    (jobs.company_revenue_audit_job, income.COMPANY_REVENUE_AUDIT_SQL),
    (jobs.payment_type_counts_job, popularity.PAYMENT_TYPE_COUNTS_SQL),
    (jobs.top_payment_type_job, popularity.TOP_PAYMENT_TYPE_SQL),
    (jobs.company_area_payment_counts_job, popularity.COMPANY_AREA_PAYMENT_COUNTS_SQL),
    (jobs.top_area_payment_by_company_job, popularity.TOP_AREA_PAYMENT_BY_COMPANY_SQL),
    (jobs.company_area_visit_counts_job, popularity.COMPANY_AREA_VISIT_COUNTS_SQL),
    (jobs.top_hotspots_job, popularity.TOP_HOTSPOTS_SQL),
    (jobs.hotspots_with_area_names_job, popularity.HOTSPOTS_WITH_AREA_NAMES_SQL),
    (jobs.approx_company_area_visit_counts_job, popularity.COMPANY_AREA_VISIT_COUNTS_SQL),
    (jobs.approx_top_hotspots_job, popularity.TOP_HOTSPOTS_SQL),
    (jobs.company_scorecard_job, scorecards.COMPANY_SCORECARD_SQL),
    (jobs.cancellations_by_day_job, cancellations.CANCELLATIONS_BY_DAY_SQL),
    (jobs.cancellations_by_area_job, cancellations.CANCELLATIONS_BY_AREA_SQL),
    (jobs.cancellation_reconciliation_job, cancellations.CANCELLATION_RECONCILIATION_SQL),
    (jobs.identical_trip_groups_job, dedup.IDENTICAL_TRIP_GROUPS_SQL),
    (jobs.duplicate_trip_quarantine_job, dedup.DUPLICATE_TRIP_QUARANTINE_SQL),
    (jobs.latest_trip_versions_job, dedup.LATEST_TRIP_VERSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql):
    folder = table_folder(scale)
    assert_same(job(spark, folder), duck(folder), sql)
