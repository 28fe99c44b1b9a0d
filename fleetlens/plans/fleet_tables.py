"""Reports over a folder of fleet tables.

Each function takes a session and the folder that holds the fleet's Parquet
tables (``drive_stats``, ``drive_health``, ``snapshot_lines``, ``archive_files``,
``file_listing``, ``manufacturer_rules``, ``report_periods``) and returns a
lazy DataFrame with the parameters at their documented defaults. They are the
entry points a scheduler or notebook calls; the operators they compose take
DataFrames and can be used on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.rules import periods_from_table, rules_from_table
from fleetlens.operators import approx, breakdowns, failures, fleet, profile, quality, reliability, risk
from fleetlens.plans import profile_job
from fleetlens.scratch import work_dir
from fleetlens.sinks import report_files
from fleetlens.sources import archives, listing
from fleetlens.sources import lines as line_ops
from fleetlens.sources.tables import (
    ARCHIVE_FILES, DRIVE_HEALTH, DRIVE_STATS, FILE_LISTING, MANUFACTURER_RULES,
    REPORT_PERIODS, SNAPSHOT_LINES, table,
)


def _drives(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, DRIVE_STATS)


def _rules(spark: SparkSession, data_dir: str):
    return rules_from_table(table(spark, data_dir, MANUFACTURER_RULES))


def _periods(spark: SparkSession, data_dir: str):
    return periods_from_table(table(spark, data_dir, REPORT_PERIODS))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, SNAPSHOT_LINES)


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, FILE_LISTING)


# Reliability report and its parts.

def clean_drive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.clean_drive_days(_drives(spark, data_dir), _rules(spark, data_dir))


def total_drive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.total_drive_days(_drives(spark, data_dir))


def model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.model_stats(_drives(spark, data_dir), _rules(spark, data_dir))


def manufacturer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.manufacturer_stats(_drives(spark, data_dir), _rules(spark, data_dir))


def with_manufacturer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.models_with_baseline(_drives(spark, data_dir), _rules(spark, data_dir))


def rank_by_afr(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = reliability.model_stats(_drives(spark, data_dir), _rules(spark, data_dir))
    return reliability.rank_by_afr(stats).orderBy("afr_rank", "model")


def reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.reliability_report(_drives(spark, data_dir), _rules(spark, data_dir))


def report_top(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reliability.reliability_report(_drives(spark, data_dir), _rules(spark, data_dir))
    return reliability.report_top(report)


def top_afr_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = reliability.clean_drive_days(_drives(spark, data_dir), _rules(spark, data_dir))
    reliability.register_drives(clean, "drives")
    return reliability.top_afr_sql(spark, "drives")


def manufacturer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.manufacturer_ranking(_drives(spark, data_dir), _rules(spark, data_dir))


def rank_within_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.rank_within_manufacturer(_drives(spark, data_dir), _rules(spark, data_dir))


def reliability_report_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.reliability_report_by_quarter(
        _drives(spark, data_dir), _rules(spark, data_dir), _periods(spark, data_dir))


# Dataset profile.

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.row_count(_drives(spark, data_dir))


def unique_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.unique_models(_drives(spark, data_dir))


def model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.model_counts(_drives(spark, data_dir))


def failure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.failure_count(_drives(spark, data_dir))


def average_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.average_capacity(_drives(spark, data_dir))


def failure_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.failure_rate_by_model(_drives(spark, data_dir))


def failure_rate_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.failure_rate_by_quarter(_drives(spark, data_dir), _periods(spark, data_dir))


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_models(_drives(spark, data_dir))


def top_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_capacities(_drives(spark, data_dir))


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.head_sample(_drives(spark, data_dir))


def tail_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.tail_sample(_drives(spark, data_dir))


def leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.leading_columns(_drives(spark, data_dir))


def period_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.period_of_date(_drives(spark, data_dir), _periods(spark, data_dir))


def manufacturer_of_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.manufacturer_of_model(_drives(spark, data_dir), _rules(spark, data_dir))


# Breakdowns of the annualized failure rate.

def afr_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.afr_by_capacity(_drives(spark, data_dir))


def afr_by_datacenter(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.afr_by_datacenter(_drives(spark, data_dir))


def afr_by_manufacturer_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.afr_by_manufacturer_quarter(
        _drives(spark, data_dir), _rules(spark, data_dir), _periods(spark, data_dir))


def afr_by_model_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.afr_by_model_quarter(_drives(spark, data_dir), _periods(spark, data_dir))


def monthly_afr_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.monthly_afr_by_manufacturer(_drives(spark, data_dir), _rules(spark, data_dir))


def model_afr_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.model_afr_change(_drives(spark, data_dir), _periods(spark, data_dir))


def models_added_retired(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.models_added_retired(_drives(spark, data_dir), _periods(spark, data_dir))


def capacity_mix_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.capacity_mix_by_manufacturer(_drives(spark, data_dir), _rules(spark, data_dir))


def rolling_afr_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day rate per model and day."""
    return breakdowns.rolling_afr_by_model(_drives(spark, data_dir))


def afr_by_drive_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per drive age in whole years of power-on hours."""
    return breakdowns.afr_by_drive_age(_drives(spark, data_dir))


# Data quality.

def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_fill_rates(_drives(spark, data_dir))


def duplicate_drive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_drive_days(_drives(spark, data_dir))


def serial_model_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.serial_model_conflicts(_drives(spark, data_dir))


def model_capacity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.model_capacity_conflicts(_drives(spark, data_dir))


def late_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_snapshot_rows(_drives(spark, data_dir))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_row_counts(_drives(spark, data_dir))


# Drive-level history.

def daily_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.daily_fleet_counts(_drives(spark, data_dir))


def drive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.drive_history(_drives(spark, data_dir))


def failed_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.failed_drives(_drives(spark, data_dir), _rules(spark, data_dir))


# Raw text lines of the daily files.

def file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.file_headers(_lines(spark, data_dir))


def schema_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.schema_columns(line_ops.file_headers(_lines(spark, data_dir)))


def header_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.header_groups(_lines(spark, data_dir))


def stray_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.stray_header_lines(_lines(spark, data_dir))


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.malformed_csv_lines(_lines(spark, data_dir))


def text_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.text_row_count(_lines(spark, data_dir))


def failure_count_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.failure_count_regex(_lines(spark, data_dir))


def matching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.matching_lines(_lines(spark, data_dir))


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.align_lines_by_header(_lines(spark, data_dir))


def health_readings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every health counter of every data line, by the names in the headers."""
    return line_ops.health_readings(_lines(spark, data_dir))


# File listings.

def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.dataset_sizes(_listing(spark, data_dir))


def directory_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.directory_sizes(_listing(spark, data_dir))


def file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.file_count(_listing(spark, data_dir))


# Written results.

def validate_drive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule counts; clean and quarantined rows are written under a
    fresh folder of the session's checkpoint root."""
    return quality.validate_drive_days(_drives(spark, data_dir), work_dir(spark, "validated"))


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows, written as a table and read back from it."""
    path = quality.write_distinct_rows(_drives(spark, data_dir), work_dir(spark, "distinct-rows"))
    return spark.read.parquet(path)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report at a 1,000 drive-day threshold written as one CSV file,
    then read back from it."""
    report = reliability.reliability_report(_drives(spark, data_dir), _rules(spark, data_dir), 1000)
    path = report_files.write_report(report, work_dir(spark, "report"), order_by=("afr_rank", "model"))
    return report_files.read_report(spark, path, report.schema)


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile summary row; every profile result is written as CSV
    under a fresh folder of the session's checkpoint root."""
    return profile_job.run_profile(
        _drives(spark, data_dir), work_dir(spark, "profile"), _periods(spark, data_dir),
        lines=_lines(spark, data_dir), files=_listing(spark, data_dir))


# Zipped archives.

def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, ARCHIVE_FILES)


def zip_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.zip_member_listing(_archives(spark, data_dir))


def zip_load_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.zip_load_count(_archives(spark, data_dir))


def zip_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.zip_model_counts(_archives(spark, data_dir))


def read_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.read_zipped_csv(_archives(spark, data_dir))


def zip_union_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.zip_union_load(_archives(spark, data_dir))


def reliability_report_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = archives.read_zipped_csv(_archives(spark, data_dir))
    return reliability.reliability_report(rows, _rules(spark, data_dir))


# Approximate and sampled measures.

def approx_unique_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_models(_drives(spark, data_dir))


def approx_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fleet_size(_drives(spark, data_dir), _rules(spark, data_dir))


def approx_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_models(_drives(spark, data_dir))


def approx_capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_capacity_quantiles(_drives(spark, data_dir), _rules(spark, data_dir))


def sampled_afr_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_afr_by_model(
        _drives(spark, data_dir), [F.col("_metadata.file_name"), F.col("_metadata.row_index")])


# Failure risk.

def failure_risk_from_smart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drive-day scored with its predicted risk of a failure
    within seven days, from a model trained on 70% of the drives."""
    scores, _ = risk.failure_risk_from_smart(_drives(spark, data_dir), measure=False)
    return scores


# What failures tell.

def afr_confidence_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.afr_confidence_by_model(_drives(spark, data_dir))


def vault_failure_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.vault_failure_peaks(_drives(spark, data_dir))


def smart_warning_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.smart_warning_before_failure(table(spark, data_dir, DRIVE_HEALTH))
