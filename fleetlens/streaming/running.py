"""Running reports over a stream of snapshot rows.

``running_afr_by_model`` keeps per-model totals in Spark's state store (part
of the checkpoint, so it survives restarts and lost executors) and, after
every micro-batch, republishes the whole model table. ``daily_failures``
counts rows and failures per snapshot day with an event-time watermark: a
day is emitted once the watermark passes its end, and rows arriving later
than the lateness allowance are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlens.functions.columns import afr, failures_sum_or_zero, has_model, is_failure, iso_date
from fleetlens.sinks import versions


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _arriving(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def running_afr_by_model(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Starts the running per-model report: drive_days, failures (null as
    0) and the unrounded rate over all cleaned rows seen so far. Every batch
    publishes a new version in ``table_dir``, which ``versions.published``
    reads; readers always find a whole table."""
    rows = _arriving(spark, source_dir, schema, max_files_per_trigger)
    totals = rows.where(has_model("model")).groupBy("model").agg(
        F.count(F.lit(1)).alias("drive_days"), failures_sum_or_zero("failure").alias("failures"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        versions.publish(batch.withColumn("afr_percent", afr("failures", "drive_days")), table_dir)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


def daily_failures(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str,
                   checkpoint_dir: str, lateness: str = "3 days", max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Starts the per-day failure count: rows and failures per valid
    snapshot day, appended to ``table_dir`` once the day closes. Days within
    the lateness allowance of the newest row stay open and are not written."""
    rows = _arriving(spark, source_dir, schema, max_files_per_trigger)
    events = rows.select(
        F.to_timestamp(iso_date("date")).alias("event_time"), is_failure("failure").alias("failed")
    ).where(F.col("event_time").isNotNull())
    per_day = (
        events.withWatermark("event_time", lateness)
        .groupBy("event_time")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("failed").alias("failures"))
        .select(F.to_date("event_time").alias("date"), "rows", "failures")
    )
    writer = (
        per_day.writeStream.outputMode("append").format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()
