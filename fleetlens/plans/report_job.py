"""The report job: daily CSV files in, one report CSV file out.

Reads the files matched by an input glob with the fixed five-column schema,
cleans the rows, aggregates them once per model, prints the cleaned
drive-day total and the 20 top-ranked models, and overwrites the output
folder with one headered CSV file ordered by rank then model. With ``sql``
it also prints the SQL form of the top 20.

Run as ``python -m fleetlens.plans.report_job --input GLOB --output DIR
[--min-drive-days N] [--sql]``.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.rules import DEFAULT_RULES
from fleetlens.operators import reliability
from fleetlens.sinks.report_files import read_report, write_report
from fleetlens.sources.csv_files import DRIVE_DAY_TEXT_SCHEMA, read_drive_days

TOP_ROWS = 20


def run_report_job(spark: SparkSession, input_paths: str | Sequence[str], output: str,
                   min_drive_days: int = reliability.DEFAULT_MIN_DRIVE_DAYS, sql: bool = False,
                   rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                   emit: Callable[[str], None] = print) -> DataFrame:
    """Runs the job and returns the written report, read back from the
    output folder. The snapshot files are scanned once (twice with ``sql``):
    the per-model aggregate is kept and both the printed total and the
    report are derived from it."""
    raw = read_drive_days(spark, input_paths, schema=DRIVE_DAY_TEXT_SCHEMA, with_file=False)
    agg = reliability.model_aggregate(raw).persist()
    try:
        total = agg.agg(F.sum("drive_days")).first()[0] or 0
        emit(f"TOTAL_DRIVE_DAYS={total}")
        report = reliability.report_from_aggregate(agg, rules, min_drive_days)
        schema = report.schema
        write_report(report, output, order_by=("afr_rank", "model"))
    finally:
        agg.unpersist()
    written = read_report(spark, output, schema)
    emit("Top models by annualized failure rate")
    for row in written.limit(TOP_ROWS).collect():
        emit(",".join("" if v is None else str(v) for v in row))
    if sql:
        clean = reliability.clean_drive_days(raw, rules)
        reliability.register_drives(clean, "drives")
        emit("Top models by annualized failure rate (SQL)")
        for row in reliability.top_afr_sql(spark, "drives", min_drive_days, TOP_ROWS).collect():
            emit(",".join("" if v is None else str(v) for v in row))
    return written


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, nargs="+", help="glob(s) of daily CSV files")
    parser.add_argument("--output", required=True, help="output folder, replaced")
    parser.add_argument("--min-drive-days", type=int, default=reliability.DEFAULT_MIN_DRIVE_DAYS)
    parser.add_argument("--sql", action="store_true", help="also print the SQL top 20")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fleetlens-report").getOrCreate()
    start = time.time()
    run_report_job(spark, args.input, args.output, args.min_drive_days, args.sql)
    print(f"JOB_ELAPSED_SECONDS={time.time() - start:.2f}")


if __name__ == "__main__":
    main()
