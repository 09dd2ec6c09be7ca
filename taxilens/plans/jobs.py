"""Runnable jobs: each reads the tables in a folder and returns its report.

Every function takes (spark, folder), where folder holds trips.parquet,
trip_export_lines.parquet and community_areas.parquet.  Jobs whose report
is written as a folder write it under a fresh run folder in the session's
workspace (``spark.checkpoint.dir``) and return the report read back from
that folder.  Ingests, whole runs and streams also take ``run_dir``: given the
same folder again, they resume there instead of starting anew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators import (
    cabs, cancellations, chains, dedup, fares, income, mileage, popularity, positions, quality, scorecards, tolls,
    trips as trip_ops,
)
from taxilens.plans import area_days, history, runs, statements
from taxilens.plans.reports import print_preview, publish, publish_ingest, write_report
from taxilens.session import new_run_dir
from taxilens.sources import export
from taxilens.sources.tables import read_community_areas, read_export_lines, read_trips


def _written(spark: SparkSession, report: DataFrame, name: str, fmt: str = "parquet"
             ) -> DataFrame:
    path = new_run_dir(spark, name)
    write_report(report, path, fmt)
    return spark.read.format(fmt).load(path)


# Trips: filters and projections.

def trips_with_company_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.trips_with_company(read_trips(spark, folder))


def cancelled_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.cancelled_trips(read_trips(spark, folder))


def trip_income_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.trip_income(read_trips(spark, folder))


def trip_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.trip_calendar(read_trips(spark, folder))


def company_fare_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.company_fare_components(read_trips(spark, folder))


def trip_area_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_ops.trip_area_visits(read_trips(spark, folder))


# Tolls.

def tolls_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return tolls.tolls_by_day(read_trips(spark, folder))


def tolls_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return tolls.tolls_by_month(read_trips(spark, folder))


def tolls_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return tolls.tolls_by_year(read_trips(spark, folder))


def tolls_by_week_job(spark: SparkSession, folder: str) -> DataFrame:
    return tolls.tolls_by_week(read_trips(spark, folder))


def tolls_by_week_as_coded_job(spark: SparkSession, folder: str) -> DataFrame:
    return tolls.tolls_by_week_as_coded(read_trips(spark, folder))


def daily_toll_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, tolls.daily_toll_report(read_trips(spark, folder)),
                    "daily_toll_report")


def monthly_toll_report_job(spark: SparkSession, folder: str) -> DataFrame:
    report = _written(spark, tolls.monthly_toll_report(read_trips(spark, folder)),
                      "monthly_toll_report")
    print_preview(report, 20, "company")
    return report


def yearly_toll_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, tolls.yearly_toll_report(read_trips(spark, folder)),
                    "yearly_toll_report")


def weekly_toll_report_job(spark: SparkSession, folder: str) -> DataFrame:
    report = _written(spark, tolls.weekly_toll_report(read_trips(spark, folder)),
                      "weekly_toll_report")
    print_preview(report, 20, "company")
    return report


def weekly_toll_report_as_coded_job(spark: SparkSession, folder: str) -> DataFrame:
    report = _written(spark, tolls.weekly_toll_report_as_coded(read_trips(spark, folder)),
                      "weekly_toll_report_as_coded")
    print_preview(report, 20, "company")
    return report


def preview_report_job(spark: SparkSession, folder: str) -> DataFrame:
    preview = tolls.preview_weekly_tolls(read_trips(spark, folder), 20)
    preview.show(20, truncate=False)
    return preview


def toll_period_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.toll_period_reconciliation(read_trips(spark, folder))


def refresh_daily_toll_report_job(spark: SparkSession, folder: str,
                                  cutoff: datetime | None = None) -> DataFrame:
    """Merge trips exported since ``cutoff`` into a stored daily toll table.

    Without a cutoff, the median export time splits the trips into the
    stored part and the new batch.
    """
    trips = read_trips(spark, folder)
    if cutoff is None:
        cutoff = trips.agg(F.percentile_approx("exported_at", 0.5)).first()[0]
    if cutoff is None:
        cutoff = datetime(1970, 1, 1)
    return runs.refresh_daily_toll_report(spark, trips, cutoff,
                                          new_run_dir(spark, "daily_toll_table"))


def trip_total_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    from taxilens.operators.quality import trip_total_mismatches
    return trip_total_mismatches(read_trips(spark, folder))


def late_export_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    from taxilens.operators.quality import late_export_profile
    return late_export_profile(read_trips(spark, folder))


# Income.

def quarterly_income_job(spark: SparkSession, folder: str) -> DataFrame:
    return income.quarterly_income(read_trips(spark, folder))


def quarterly_income_as_coded_job(spark: SparkSession, folder: str) -> DataFrame:
    return income.quarterly_income_as_coded(read_trips(spark, folder))


def quarterly_income_report_job(spark: SparkSession, folder: str) -> DataFrame:
    report = _written(spark, income.quarterly_income_report(read_trips(spark, folder)),
                      "quarterly_income_report")
    print_preview(report, 20, "company")
    return report


def quarterly_income_report_as_coded_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark,
                    income.quarterly_income_report_as_coded(read_trips(spark, folder)),
                    "quarterly_income_report_as_coded")


def quarterly_income_current_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return income.quarterly_income_current_trips(read_trips(spark, folder))


def company_revenue_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return income.company_revenue_audit(read_trips(spark, folder))


# Popularity.

def payment_type_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.payment_type_counts(read_trips(spark, folder))


def top_payment_type_job(spark: SparkSession, folder: str) -> DataFrame:
    winner = popularity.top_payment_type(read_trips(spark, folder))
    winner.show(truncate=False)
    return winner


def company_area_payment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.company_area_payment_counts(read_trips(spark, folder))


def top_area_payment_by_company_job(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.top_area_payment_by_company(read_trips(spark, folder))


def company_payment_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, popularity.company_payment_report(read_trips(spark, folder)),
                    "company_payment_report")


def company_area_visit_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.company_area_visit_counts(read_trips(spark, folder))


def top_hotspots_job(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.top_hotspots(read_trips(spark, folder))


def hotspot_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, popularity.hotspot_report(read_trips(spark, folder)),
                    "hotspot_report")


def hotspots_with_area_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.hotspots_with_area_names(read_trips(spark, folder),
                                               read_community_areas(spark, folder))


def approx_company_area_visit_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.approx_company_area_visit_counts(read_trips(spark, folder))


def approx_top_hotspots_job(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.approx_top_hotspots(read_trips(spark, folder))


def company_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.company_scorecard(read_trips(spark, folder))


# Cancellations.

def cancelled_trip_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.cancelled_trip_counts(read_trips(spark, folder))


def company_name_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.company_name_groups(read_trips(spark, folder))


def cancellations_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.cancellations_by_day(read_trips(spark, folder))


def cancellations_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.cancellations_by_area(read_trips(spark, folder))


def cancellations_by_day_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, cancellations.cancellations_by_day_report(read_trips(spark, folder)),
                    "cancellations_by_day_report")


def cancellations_by_area_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark,
                    cancellations.cancellations_by_area_report(read_trips(spark, folder)),
                    "cancellations_by_area_report")


def cancellation_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.cancellation_reconciliation(read_trips(spark, folder))


# Mileage blocks.

def mileage_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    return mileage.mileage_blocks(read_trips(spark, folder))


def area_income_options_job(spark: SparkSession, folder: str) -> DataFrame:
    return mileage.area_income_options(read_trips(spark, folder))


def income_options_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, mileage.income_options_report(read_trips(spark, folder)),
                    "income_options_report")


def max_income_block_per_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return mileage.max_income_block_per_area(read_trips(spark, folder))


def area_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.area_scorecard(read_trips(spark, folder))


# Duplicates and versions.

def identical_trip_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.identical_trip_groups(read_trips(spark, folder))


def duplicate_trip_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows with their copies; the surplus copies go to a quarantine folder."""
    groups = dedup.duplicate_trip_groups(read_trips(spark, folder))
    run = new_run_dir(spark, "duplicate_trip_quarantine")
    write_report(groups, f"{run}/distinct")
    stored = spark.read.parquet(f"{run}/distinct")
    write_report(dedup.surplus_copies(stored), f"{run}/quarantine")
    return stored


def latest_trip_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all trips into an empty current-trips table and return the table."""
    run = new_run_dir(spark, "current_trips")
    publish(dedup.merge_trip_versions(None, read_trips(spark, folder)), f"{run}/v1")
    return spark.read.parquet(f"{run}/v1")


def trip_version_history_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Add all trips to a stored history, and return it."""
    return history.update_history(spark, read_trips(spark, folder), run_dir or new_run_dir(spark, "trip_version_history"))


# One trip after another.

def double_booked_cabs_job(spark: SparkSession, folder: str) -> DataFrame:
    return cabs.double_booked_cabs(read_trips(spark, folder))


def next_fare_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return cabs.next_fare_by_area(read_trips(spark, folder))


def cab_shifts_job(spark: SparkSession, folder: str) -> DataFrame:
    return cabs.cab_shifts(read_trips(spark, folder))


def frequent_area_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    return chains.frequent_area_chains(read_trips(spark, folder))


# Fares, positions and cabs per area.

def trip_fare_estimates_job(spark: SparkSession, folder: str) -> DataFrame:
    return fares.trip_fare_estimates(read_trips(spark, folder))


def area_position_check_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Count stated against nearest areas; trips where they differ go to the folder ``misplaced_trips``."""
    located = positions.with_nearest_areas(read_trips(spark, folder), read_community_areas(spark, folder))
    publish(positions.misplaced_trips(located), f"{run_dir or new_run_dir(spark, 'area_positions')}/misplaced_trips")
    return positions.area_position_counts(located)


def rolling_area_cabs_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Store all trips as one load of daily summaries, and return the past four weeks of every day."""
    run = run_dir or new_run_dir(spark, "area_days")
    area_days.store_area_days(read_trips(spark, folder), run, "all")
    return area_days.rolling_area_cabs(spark, run)


def monthly_company_statements_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Issue every month's statement that isn't issued yet, and return all of them."""
    return statements.issue_statements(spark, read_trips(spark, folder), run_dir or new_run_dir(spark, "statements"))


# Ingest of the raw export.

def scan_trip_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return export.scan_trip_lines(read_export_lines(spark, folder))


def drop_short_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return export.drop_short_records(export.scan_trip_lines(read_export_lines(spark, folder)))


def ingest_trip_export_job(spark: SparkSession, folder: str,
                           run_dir: str | None = None) -> DataFrame:
    """Ingest and write the typed trips table (rejects to a quarantine folder)."""
    run = run_dir or new_run_dir(spark, "ingest_trip_export")
    publish_ingest(read_export_lines(spark, folder), f"{run}/trips", f"{run}/rejects")
    return spark.read.parquet(f"{run}/trips")


def ingest_trip_csv_files_job(spark: SparkSession, folder: str,
                              run_dir: str | None = None) -> DataFrame:
    """Write the export's CSV files and ingest the typed trips from them."""
    return runs.ingest_csv_files(spark, read_export_lines(spark, folder),
                                 run_dir or new_run_dir(spark, "ingest_trip_csv_files"))


def ingest_trip_export_as_coded_job(spark: SparkSession, folder: str,
                                    run_dir: str | None = None) -> DataFrame:
    lines = read_export_lines(spark, folder)
    run = run_dir or new_run_dir(spark, "ingest_trip_export_as_coded")
    publish(export.ingest_trip_export_as_coded(lines), f"{run}/trips")
    return spark.read.parquet(f"{run}/trips")


def ingest_rejects_job(spark: SparkSession, folder: str,
                       run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "ingest_rejects")
    publish(export.ingest_rejects(read_export_lines(spark, folder)), f"{run}/rejects")
    return spark.read.parquet(f"{run}/rejects")


# Whole-application runs.

def fleet_report_run_job(spark: SparkSession, folder: str,
                         run_dir: str | None = None) -> DataFrame:
    return runs.fleet_report_run(spark, read_export_lines(spark, folder),
                                 run_dir or new_run_dir(spark, "fleet_report_run"))


def all_reports_run_job(spark: SparkSession, folder: str,
                        run_dir: str | None = None) -> DataFrame:
    return runs.all_reports_run(spark, read_export_lines(spark, folder),
                                run_dir or new_run_dir(spark, "all_reports_run"))


def report_write_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    return runs.report_write_roundtrip(spark, tolls.tolls_by_year(read_trips(spark, folder)),
                                       new_run_dir(spark, "report_write_roundtrip"))


# Streaming: the folder's trips or export lines read as a stream.

def _trips_stream(spark: SparkSession, folder: str):
    from taxilens.streaming.sources import stored_trips_stream
    return stored_trips_stream(spark, folder)


def streaming_daily_tolls_job(spark: SparkSession, folder: str,
                              run_dir: str | None = None) -> DataFrame:
    from taxilens.streaming import jobs as stream_jobs
    return stream_jobs.streaming_daily_tolls(spark, _trips_stream(spark, folder),
                                             run_dir or new_run_dir(spark, "streaming_daily_tolls"))


def streaming_quarterly_income_job(spark: SparkSession, folder: str,
                                   run_dir: str | None = None) -> DataFrame:
    from taxilens.streaming import jobs as stream_jobs
    return stream_jobs.streaming_quarterly_income(
        spark, _trips_stream(spark, folder), run_dir or new_run_dir(spark, "streaming_quarterly_income"))


def streaming_cancellations_by_day_job(spark: SparkSession, folder: str,
                                       run_dir: str | None = None) -> DataFrame:
    from taxilens.streaming import jobs as stream_jobs
    return stream_jobs.streaming_cancellations_by_day(
        spark, _trips_stream(spark, folder),
        run_dir or new_run_dir(spark, "streaming_cancellations_by_day"))


def streaming_hotspot_counts_job(spark: SparkSession, folder: str,
                                 run_dir: str | None = None) -> DataFrame:
    from taxilens.streaming import jobs as stream_jobs
    return stream_jobs.streaming_hotspot_counts(
        spark, _trips_stream(spark, folder), run_dir or new_run_dir(spark, "streaming_hotspot_counts"))


def streaming_daily_tolls_late_cutoff_job(spark: SparkSession, folder: str,
                                          run_dir: str | None = None) -> DataFrame:
    from taxilens.streaming import jobs as stream_jobs
    return stream_jobs.streaming_daily_tolls_late_cutoff(
        spark, _trips_stream(spark, folder),
        run_dir or new_run_dir(spark, "streaming_daily_tolls_late_cutoff"))


def streaming_latest_trip_versions_job(spark: SparkSession, folder: str,
                                       run_dir: str | None = None) -> DataFrame:
    from taxilens.streaming import jobs as stream_jobs
    return stream_jobs.streaming_latest_trip_versions(
        spark, _trips_stream(spark, folder), run_dir or new_run_dir(spark, "streaming_latest_trip_versions"))


def streaming_mileage_blocks_job(spark: SparkSession, folder: str,
                                 run_dir: str | None = None) -> DataFrame:
    from taxilens.streaming import jobs as stream_jobs
    return stream_jobs.streaming_mileage_blocks(
        spark, _trips_stream(spark, folder), run_dir or new_run_dir(spark, "streaming_mileage_blocks"))


def streaming_ingest_trip_export_job(spark: SparkSession, folder: str,
                                     run_dir: str | None = None) -> DataFrame:
    from taxilens.streaming import jobs as stream_jobs
    from taxilens.streaming.sources import stored_export_lines_stream
    return stream_jobs.streaming_ingest_trip_export(
        spark, stored_export_lines_stream(spark, folder),
        run_dir or new_run_dir(spark, "streaming_ingest_trip_export"))
