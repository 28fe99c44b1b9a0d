"""Loading the fleet's Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DRIVE_STATS = "drive_stats"
DRIVE_HEALTH = "drive_health"
SNAPSHOT_LINES = "snapshot_lines"
ARCHIVE_FILES = "archive_files"
FILE_LISTING = "file_listing"
MANUFACTURER_RULES = "manufacturer_rules"
REPORT_PERIODS = "report_periods"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``. Filters and projections applied
    later are pushed into this scan by the optimizer."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
