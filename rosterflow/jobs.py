"""Runnable jobs: each takes a Spark session and the folder holding the raw report tables.

The folder holds one Parquet file per raw table (``alr_roster.parquet`` and so on).  Jobs that publish
write their tables and return them as read back; all others return a lazy DataFrame, and nothing runs until
the caller acts on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterflow import session
from rosterflow.plans import build, care, core, incremental, quality, reports, risk, steps, timeline
from rosterflow.sources import calendar as cal
from rosterflow.sources.layouts import ROSTER
from rosterflow.sources.publish import INPUT_LAYER, RAW_DATA, namespace, publish_table
from rosterflow.sources.raw import read_report_tables, source_scan as scan_sources

# Performance year of the "before" snapshot compared with the full result by default.
BEFORE_YEAR = 2025


def _root(spark: SparkSession, root: str | None) -> str:
    """Where tables are published: the caller's folder, or one under the cluster's shared folder."""
    return root or f"{session.shared_folder(spark)}/rosterflow/tables"


def _staged(spark: SparkSession, folder: str, co_partition: bool = True) -> core.Staged:
    return core.Staged.read(spark, folder, co_partition=co_partition)


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    session.tune(spark)  # typing must fail on bad text whatever the session was set to
    return read_report_tables(spark, folder)


# Sources -------------------------------------------------------------------------------------

def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_sources(spark, folder)


def period_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return steps.period_calendar_with_counts(_staged(spark, folder, co_partition=False))


# Staging and typing --------------------------------------------------------------------------

def stage_roster(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, co_partition=False).roster


def stage_practice_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, co_partition=False).practice_visits


def stage_clinician_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, co_partition=False).clinician_visits


def stage_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, co_partition=False).turnover


def stage_voluntary(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, co_partition=False).voluntary


def stage_underserved(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, co_partition=False).underserved


def tag_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return steps.tag_deliveries(_raw(spark, folder))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    return steps.normalize_dates(_raw(spark, folder))


def normalize_scores(spark: SparkSession, folder: str) -> DataFrame:
    return steps.normalize_scores(_raw(spark, folder))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return steps.conform_types(_raw(spark, folder))


# Steps of the enrollment job -----------------------------------------------------------------

def unpivot_months(spark: SparkSession, folder: str) -> DataFrame:
    return steps.unpivot_months(_staged(spark, folder, co_partition=False))


def month_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    return steps.month_ordinals(_raw(spark, folder)[ROSTER])


def enrollment_months(spark: SparkSession, folder: str) -> DataFrame:
    return steps.enrollment_months(_staged(spark, folder, co_partition=False))


def join_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return steps.join_calendar(_staged(spark, folder, co_partition=False))


def join_turnover_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return steps.join_turnover_calendar(_staged(spark, folder, co_partition=False))


def top_practice(spark: SparkSession, folder: str) -> DataFrame:
    return steps.top_practice(_staged(spark, folder))


def top_clinician(spark: SparkSession, folder: str) -> DataFrame:
    return steps.top_clinician(_staged(spark, folder))


def latest_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return steps.latest_turnover(_staged(spark, folder))


def join_top_practice(spark: SparkSession, folder: str) -> DataFrame:
    return steps.join_top_practice(_staged(spark, folder))


def join_top_clinician(spark: SparkSession, folder: str) -> DataFrame:
    return steps.join_top_clinician(_staged(spark, folder))


def join_voluntary(spark: SparkSession, folder: str) -> DataFrame:
    return steps.join_voluntary(_staged(spark, folder))


def join_underserved(spark: SparkSession, folder: str) -> DataFrame:
    return steps.join_underserved(_staged(spark, folder))


def join_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return steps.join_turnover(_staged(spark, folder))


def rank_month_versions(spark: SparkSession, folder: str) -> DataFrame:
    return steps.rank_month_versions(_staged(spark, folder))


def best_priority_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return steps.best_priority_per_month(_staged(spark, folder, co_partition=False))


def join_best_priority(spark: SparkSession, folder: str) -> DataFrame:
    return steps.join_best_priority(_staged(spark, folder))


def authoritative_filter(spark: SparkSession, folder: str) -> DataFrame:
    return steps.authoritative_filter(_staged(spark, folder))


def enrolled_filter(spark: SparkSession, folder: str) -> DataFrame:
    return steps.enrolled_filter(_staged(spark, folder))


def coverage_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return steps.coverage_bounds(_staged(spark, folder))


def member_month_keys(spark: SparkSession, folder: str) -> DataFrame:
    return steps.member_month_keys(_staged(spark, folder))


# Main outputs --------------------------------------------------------------------------------

def assignment_history(spark: SparkSession, folder: str, root: str | None = None,
                       prefix: str | None = None) -> DataFrame:
    return publish_table(spark, core.assignment_history(_staged(spark, folder)), _root(spark, root),
                         namespace(INPUT_LAYER, prefix), "assignment_history")


def current_assignment(spark: SparkSession, folder: str, root: str | None = None,
                       prefix: str | None = None) -> DataFrame:
    return publish_table(spark, core.current_assignment(_staged(spark, folder)), _root(spark, root),
                         namespace(INPUT_LAYER, prefix), "current_assignment")


def enrollment(spark: SparkSession, folder: str, root: str | None = None,
               prefix: str | None = None) -> DataFrame:
    return publish_table(spark, core.enrollment(_staged(spark, folder)), _root(spark, root),
                         namespace(RAW_DATA, prefix), "enrollment")


def provider_attribution(spark: SparkSession, folder: str, root: str | None = None,
                         prefix: str | None = None) -> DataFrame:
    return publish_table(spark, core.provider_attribution(_staged(spark, folder)), _root(spark, root),
                         namespace(INPUT_LAYER, prefix), "provider_attribution")


def enrollment_as_of_year(spark: SparkSession, folder: str, year: int = BEFORE_YEAR) -> DataFrame:
    """Enrollment computed only from deliveries of performance year ``year`` or earlier."""
    return core.enrollment(_staged(spark, folder).only_years_up_to(year))


# Reports -------------------------------------------------------------------------------------

def monthly_enrollment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_enrollment_counts(core.enrolled_months(_staged(spark, folder)))


def enrollment_spans(spark: SparkSession, folder: str) -> DataFrame:
    return reports.enrollment_spans(core.enrolled_months(_staged(spark, folder)))


def attribution_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attribution_changes(core.provider_attribution(_staged(spark, folder)))


def practice_panel_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.practice_panel_months(core.provider_attribution(_staged(spark, folder)))


def clinician_panel_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clinician_panel_months(core.provider_attribution(_staged(spark, folder)))


def winning_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.winning_delivery_counts(core.enrolled_months(_staged(spark, folder)))


def turnover_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.turnover_reason_counts(latest_turnover(spark, folder))


def monthly_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_risk_score(core.current_assignment(_staged(spark, folder),
                                                              with_sides=False))


def hcc_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hcc_prevalence(core.enrollment(_staged(spark, folder)))


def county_member_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.county_member_months(core.enrollment(_staged(spark, folder)))


def attribution_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attribution_coverage(core.provider_attribution(_staged(spark, folder)))


def member_months_by_age_sex(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_months_by_age_sex(core.enrollment(_staged(spark, folder)))


def approx_members_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_members_per_month(core.enrolled_months(_staged(spark, folder)))


def approx_risk_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_risk_score_quantiles(
        core.current_assignment(_staged(spark, folder), with_sides=False))


def heavy_practices_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heavy_practices(core.provider_attribution(_staged(spark, folder)))


def attribution_stability(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attribution_stability(core.provider_attribution(_staged(spark, folder)))


def top_practices_by_member_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_practices_by_member_months(core.provider_attribution(_staged(spark, folder)))


def deceased_enrolled_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.deceased_enrolled_months(core.enrollment(_staged(spark, folder)))


def history_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.history_fanout_report(_staged(spark, folder))


def enrollment_change_between_years(spark: SparkSession, folder: str,
                                    year: int = BEFORE_YEAR) -> DataFrame:
    staged = _staged(spark, folder)
    return reports.enrollment_change(core.enrolled_months(staged.only_years_up_to(year)),
                                     core.enrolled_months(staged))


def enrollment_by_delivery_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.enrollment_by_delivery(_staged(spark, folder))


def care_flow_between_practices(spark: SparkSession, folder: str) -> DataFrame:
    return care.care_flow_between_practices(_staged(spark, folder))


def clinician_shared_patients(spark: SparkSession, folder: str) -> DataFrame:
    return care.clinician_shared_patients(_staged(spark, folder, co_partition=False))


def hcc_recapture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    staged = _staged(spark, folder)
    return risk.hcc_recapture_gaps(core.enrollment(staged), core.provider_attribution(staged))


def benchmark_risk_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return risk.benchmark_risk_ratio(_raw(spark, folder)[ROSTER], cal.period_calendar(spark))


# Data quality --------------------------------------------------------------------------------

def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_schema_check(spark, _raw(spark, folder))


def date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_parse_failures(_raw(spark, folder))


def unknown_period_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_period_files(_raw(spark, folder), cal.period_calendar(spark))


def delivery_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_inventory(_raw(spark, folder))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_raw_rows(_raw(spark, folder))


def conflicting_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_file_rows(_raw(spark, folder))


def orphan_side_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_side_rows(_staged(spark, folder))


def superseded_months_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.superseded_months_audit(_staged(spark, folder))


def reissue_differences(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reissue_differences(_staged(spark, folder, co_partition=False))


def beneficiary_identity_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.beneficiary_identity_drift(_raw(spark, folder))


def delivery_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_column_drift(_raw(spark, folder))


def turnover_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.turnover_reconciliation(_staged(spark, folder, co_partition=False))


# Publishing ----------------------------------------------------------------------------------

def full_build(spark: SparkSession, folder: str, root: str | None = None,
               prefix: str | None = None) -> DataFrame:
    return build.full_build(spark, _staged(spark, folder), _root(spark, root), prefix)


def publish_views(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    return build.publish_staged_views(_staged(spark, folder, co_partition=False), prefix)


def publish_tables(spark: SparkSession, folder: str, root: str | None = None,
                   prefix: str | None = None) -> DataFrame:
    return build.publish_tables(spark, _staged(spark, folder), _root(spark, root), prefix)


def publish_partitioned_history(spark: SparkSession, folder: str, root: str | None = None,
                                prefix: str | None = None) -> DataFrame:
    return build.publish_partitioned_history(spark, _staged(spark, folder), _root(spark, root), prefix)


def publish_flat_enrollment(spark: SparkSession, folder: str, root: str | None = None,
                            prefix: str | None = None) -> DataFrame:
    return build.publish_flat_enrollment(spark, _staged(spark, folder), _root(spark, root), prefix)


def cast_failures(spark: SparkSession, folder: str, root: str | None = None,
                  prefix: str | None = None) -> DataFrame:
    return build.quarantine_cast_failures(spark, folder, _root(spark, root), prefix)


def incremental_enrollment_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the deliveries one at a time to a fresh persisted enrollment store."""
    root = f"{session.shared_folder(spark)}/rosterflow/incremental/{uuid.uuid4().hex}"
    return incremental.refresh_all(spark, _raw(spark, folder), incremental.EnrollmentStore(spark, root))
