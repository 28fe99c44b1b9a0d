"""Drive-level and day-level views of the fleet.

Per-drive results group by serial number, a fine-grained key that spreads
evenly; per-day results group by date with distinct counts that Spark plans
as a partial aggregation keyed by (date, serial), so a day holding the whole
fleet is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import has_model, is_failure
from fleetlens.functions.rules import DEFAULT_RULES, manufacturer
from fleetlens.operators.reliability import date_of
from fleetlens.scratch import work_dir


def daily_fleet_counts(df: DataFrame) -> DataFrame:
    """Per valid snapshot day: rows, distinct drives, failure rows and
    distinct failed drives, ordered by date. Rows are folded per (day,
    drive) first, so both distinct counts become plain counts of that
    narrow aggregate: two grouping stages, no row duplication."""
    per_drive = (
        df.select(date_of(df).alias("date"), "serial_number", is_failure("failure").alias("failed"))
        .where(F.col("date").isNotNull())
        .groupBy("date", "serial_number")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("failed").alias("failures"))
    )
    return (
        per_drive.groupBy("date")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("drives"),
            F.sum("failures").cast("long").alias("failures"),
            F.count_if(F.col("failures") > 0).alias("failed_drives"),
        )
        .orderBy("date")
    )


def drive_history(df: DataFrame) -> DataFrame:
    """One row per serial number: first and last valid day, distinct valid
    days, rows, whether it ever failed, its first failure day and how many
    distinct non-empty model texts it reported. The distinct days and model
    texts are gathered as per-drive sets, bounded by the days a drive is
    observed, which avoids duplicating every row for two distinct counts."""
    d = df.select(
        "serial_number",
        date_of(df).alias("day"),
        is_failure("failure").alias("failed"),
        F.when(has_model("model"), F.col("model")).alias("model"),
    )
    return d.groupBy("serial_number").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.size(F.collect_set("day")).cast("long").alias("days_observed"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.max("failed"), F.lit(False)).alias("failed"),
        F.min(F.when(F.col("failed"), F.col("day"))).alias("first_failure_date"),
        F.size(F.collect_set("model")).cast("long").alias("model_texts"),
    )


def failed_drives(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Every drive with a failure on a valid day: the first such day, the
    model of its failure rows that day (smallest text, nulls last), the
    manufacturer of that model and its rows on later valid days.

    Few drives fail, so they are found first and written to the session's
    shared folder. Spark then knows their size: the fleet's rows are only
    shuffled if there are too many failed drives to send to every task."""
    days = df.select("serial_number", date_of(df).alias("day"), "model", is_failure("failure").alias("failed"))
    first = F.min(F.struct("day", F.col("model").isNull().alias("no_model"), "model"))
    folder = work_dir(df.sparkSession, "failed-drives")
    days.where("failed AND day IS NOT NULL").groupBy("serial_number").agg(first.alias("f")).select(
        "serial_number", F.col("f.day").alias("failure_date"), "f.model").write.parquet(folder)
    failed = df.sparkSession.read.parquet(folder)
    after = days.select("serial_number", "day").join(failed.select("serial_number", "failure_date"), "serial_number").where(
        "day > failure_date").groupBy("serial_number").agg(F.count(F.lit(1)).alias("rows_after"))
    out = failed.join(after, "serial_number", "left").fillna(0, "rows_after")
    return out.select("serial_number", "failure_date", "model",
                      manufacturer("model", rules).alias("manufacturer"), "rows_after")
