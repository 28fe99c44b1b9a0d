"""Incremental loading of daily CSV files as they arrive.

A Structured Streaming file source watches a folder; each micro-batch parses
the new files with the fixed five-column schema and appends their rows, with
the file each came from, to a Parquet table. The file sink and the
checkpoint together make the load exactly-once: after a stop or a lost
executor the query resumes from its checkpoint, loads no file twice and
skips none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources.csv_files import DRIVE_DAY_SCHEMA, LINES_OF_FILES, as_written, leading_values, plain_path, relative_path


def ingest_daily_files(spark: SparkSession, watch_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       pattern: str = "*.csv") -> StreamingQuery:
    """Starts the incremental load of ``watch_dir`` (searched recursively
    for files matching ``pattern``) into the Parquet table ``table_dir``.
    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and picks up files as they land."""
    reader = (
        spark.readStream.schema(as_written(DRIVE_DAY_SCHEMA)).options(**LINES_OF_FILES)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(watch_dir).select(
        relative_path(plain_path("_metadata.file_path"), watch_dir).alias("file_path"), *leading_values(DRIVE_DAY_SCHEMA),
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
