"""The dataset profile job.

Profiles raw snapshot rows and writes each result as headered CSV under an
output folder: row count, distinct models, failure count, average capacity,
top 20 models and capacities, failure rate by model and by quarter, head and
tail samples, dataset sizes, file count, headers, the column list and the
failure count taken from the raw text. The rows come from tables
(``run_profile``) or from folders of raw daily CSV files (``profile_files``).

The rows are read in full once, into a small aggregate per (model, capacity,
quarter) that every count, rate and top-k result is derived from. It is written
under the output folder and read back, so later results never go back to the
rows and survive the loss of executors. The two samples read only the first and
the last day. The result files are written by concurrent jobs.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import afr, strip_cr
from fleetlens.functions.rules import DEFAULT_PERIODS
from fleetlens.operators import profile
from fleetlens.sinks.report_files import write_report
from fleetlens.sources import lines as line_ops
from fleetlens.sources import listing
from fleetlens.sources.archives import parse_leading_fields
from fleetlens.sources.csv_files import read_data_lines

# Name, rows and line order of a result file.
Result = tuple[str, DataFrame, Sequence]

AGGREGATE = "profile_aggregate"
# Result files written at the same time.
WRITE_THREADS = 4


def _rate_table(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.sum("rows").cast("long").alias("drive_days"),
        F.sum("failure_sum").cast("long").alias("failures"),
    ).withColumn("annualized_failure_rate_percent", afr("failures", "drive_days"))


def run_profile(drives: DataFrame, output: str,
                periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS,
                lines: DataFrame | None = None, files: DataFrame | None = None,
                min_drive_days: int = profile.PROFILE_MIN_DRIVE_DAYS, k: int = profile.DEFAULT_K) -> DataFrame:
    """Writes every profile result under ``output`` and returns the one-row
    summary (rows, unique_models, failures, average_capacity_tb,
    rated_models, periods). ``lines`` (a lines table) adds headers and the
    column list; ``files`` (a listing) adds dataset sizes and file count."""
    results = _row_results(drives, output, periods, min_drive_days, k, lambda day: drives.where(F.col("date") == day.isoformat()))
    if files is not None:
        results += [("dataset_sizes", listing.dataset_sizes(files), ("root",)), ("file_count", listing.file_count(files), ())]
    if lines is not None:
        headers = line_ops.file_headers(lines)
        results += [
            ("header", headers, ("file_path",)),
            ("schema_columns", line_ops.schema_columns(headers), ("file_path", "position")),
            ("failure_count_regex", line_ops.failure_count_regex(lines), ()),
        ]
    _write_results(results, output)
    return _summary(drives.sparkSession, output, periods, min_drive_days)


def profile_files(spark: SparkSession, roots: str | Sequence[str], output: str,
                  periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS, pattern: str = "*.csv",
                  min_drive_days: int = profile.PROFILE_MIN_DRIVE_DAYS, k: int = profile.DEFAULT_K) -> DataFrame:
    """The profile of all daily CSV files below ``roots``, on any file system.

    Writes every result under ``output``; sizes count empty and hidden files too.
    Returns one row: ``files``, ``bytes``, ``rows``, ``unique_models``,
    ``failures``, ``pattern_failures`` (lines whose text says so, unparsed) and
    ``average_capacity_tb``. Both failure counts come from the same reading."""
    files = listing.list_files(spark, roots)
    names = listing.list_files(spark, roots, pattern)
    lines = read_data_lines(spark, roots, pattern)
    text = Observation("text")
    rows = lines.observe(text, F.count_if(F.col("line").rlike(line_ops.FAILURE_FIELD_PATTERN)).alias("failures")).select(
        *parse_leading_fields(strip_cr("line")))

    def rows_of(day: datetime.date) -> DataFrame:
        # Few lines hold the day's text, so only those are parsed.
        return lines.where(F.col("line").contains(day.isoformat())).select(*parse_leading_fields(strip_cr("line"))).where(F.col("date") == day)

    results = _row_results(rows, output, periods, min_drive_days, k, rows_of)
    pattern_failures = 0 if names.isEmpty() else text.get["failures"]
    sizes = names.agg(F.count("*").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
    header = _first_header(spark, names)
    _write_results([
        *results,
        ("dataset_sizes", files.agg(F.count("*").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")), ()),
        ("directory_sizes", listing.directory_sizes(files), ("bytes", "directory")),
        ("file_count", sizes.select("files"), ()),
        ("header", header.select("header"), ()),
        ("schema_columns", line_ops.schema_columns(header).select("position", "name"), ("position",)),
        ("failure_count_regex", spark.range(1).select(F.lit(pattern_failures).alias("failures")), ()),
    ], output)
    summary = _summary(spark, output, periods, min_drive_days)
    return sizes.crossJoin(summary).select(
        "files", "bytes", "rows", "unique_models", "failures", F.lit(pattern_failures).alias("pattern_failures"), "average_capacity_tb")


def _first_header(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The first line of the first file that is not empty."""
    first = files.where("length > 0").agg(F.min("path")).first()[0]
    if first is None:
        return spark.createDataFrame([], "file_path string, header string")
    line = spark.read.option("lineSep", "\n").text(first).first()[0]
    return spark.createDataFrame([(first, line.removesuffix("\r"))], "file_path string, header string")


def _row_results(drives: DataFrame, output: str, periods: Sequence[tuple[str, str, str]], min_drive_days: int, k: int,
                 rows_of: Callable[[datetime.date], DataFrame]) -> list[Result]:
    """Writes the aggregate of the rows and returns all results made from it, and
    the samples. ``rows_of`` gives the rows of one day."""
    spark = drives.sparkSession
    path = os.path.join(output, AGGREGATE)
    profile.profile_aggregate(drives, periods).write.mode("overwrite").parquet(path)
    agg = spark.read.parquet(path)
    summary = profile.profile_summary(agg, min_drive_days, periods)
    by_model = _rate_table(agg.groupBy("model")).where(F.col("drive_days") >= F.lit(min_drive_days))
    model_rows = agg.groupBy("model").agg(F.sum("rows").cast("long").alias("rows"))
    model_order = (F.col("rows").desc(), F.col("model").desc_nulls_last())
    capacity_rows = agg.groupBy("capacity_bytes").agg(F.sum("rows").cast("long").alias("rows"))
    capacity_order = (F.col("rows").desc(), F.col("capacity_bytes").cast("string").desc_nulls_last())
    results: list[Result] = [
        ("row_count", summary.select("rows"), ()),
        ("unique_models", summary.select("unique_models"), ()),
        ("failure_count", summary.select("failures"), ()),
        ("average_capacity", summary.select("rows", "average_capacity_tb"), ()),
        ("failure_rate_by_model", by_model, (F.col("annualized_failure_rate_percent").desc_nulls_last(), "model")),
        ("failure_rate_by_quarter", _rate_table(agg.groupBy("quarter")), ("quarter",)),
        ("top_models", model_rows.orderBy(*model_order).limit(k).select("rows", "model"), model_order),
        ("top_capacities", capacity_rows.orderBy(*capacity_order).limit(k).select("rows", "capacity_bytes"), capacity_order),
    ]
    days = agg.agg(F.min("first_day").alias("first"), F.max("last_day").alias("last")).first()
    for name, sample, day in (("head_sample", profile.head_sample, days["first"]), ("tail_sample", profile.tail_sample, days["last"])):
        results.append((name, sample(drives.limit(0) if day is None else rows_of(day)), profile.SAMPLE_ORDER))
    return results


def _write_results(results: list[Result], output: str) -> None:
    # The results are small and independent: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        for job in [pool.submit(write_report, df, os.path.join(output, name), order) for name, df, order in results]:
            job.result()


def _summary(spark: SparkSession, output: str, periods: Sequence[tuple[str, str, str]], min_drive_days: int) -> DataFrame:
    return profile.profile_summary(spark.read.parquet(os.path.join(output, AGGREGATE)), min_drive_days, periods)


def main(argv: Sequence[str] | None = None) -> None:
    """``python -m fleetlens.plans.profile_job --tables DIR --output DIR``:
    profiles the tables in DIR and prints the summary row."""
    import argparse

    from fleetlens.functions.rules import periods_from_table
    from fleetlens.sources.tables import table

    parser = argparse.ArgumentParser(description="Profile the fleet's snapshot tables.")
    parser.add_argument("--tables", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="folder for the result files, replaced")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fleetlens-profile").getOrCreate()
    periods = periods_from_table(table(spark, args.tables, "report_periods"))
    summary = run_profile(table(spark, args.tables, "drive_stats"), args.output, periods,
                          lines=table(spark, args.tables, "snapshot_lines"),
                          files=table(spark, args.tables, "file_listing"))
    print(summary.first().asDict())


if __name__ == "__main__":
    main()
