"""Annualized failure rate broken down by capacity, site, quarter and month.

All breakdowns read cleaned rows (a model neither null nor empty). Where a
manufacturer is needed, rows are first aggregated per model and the
manufacturer is derived on those few rows before a second, tiny roll-up, so
the per-row work stays a projection inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import afr, failures_sum_or_zero, has_model, valid_capacity
from fleetlens.functions.rules import (
    DEFAULT_PERIODS, DEFAULT_RULES, OTHER_PERIOD, manufacturer,
    may_lie_in_periods, period_label_of_date,
)
from fleetlens.operators.reliability import date_of

FIRST_QUARTER = "2025_Q3"
SECOND_QUARTER = "2026_Q1"


def _clean(df: DataFrame) -> DataFrame:
    return df.where(has_model("model"))


def _rate_columns() -> list:
    return [F.count(F.lit(1)).alias("drive_days"), failures_sum_or_zero("failure").alias("failures")]


def afr_by_capacity(df: DataFrame) -> DataFrame:
    """Per reported capacity (non-positive and null as one null group):
    drive_days, failures, distinct model texts and unrounded rate."""
    return (
        _clean(df).groupBy(valid_capacity("capacity_bytes").alias("capacity_bytes"))
        .agg(*_rate_columns(), F.count_distinct("model").alias("models"))
        .withColumn("afr_percent", afr("failures", "drive_days"))
    )


def afr_by_datacenter(df: DataFrame) -> DataFrame:
    """Per datacenter text (null as one group): drive_days, failures,
    distinct drives and unrounded rate. The distinct count is planned as a
    partial aggregation keyed by (datacenter, serial), so a large site is
    spread over many tasks."""
    return (
        _clean(df).groupBy("datacenter")
        .agg(*_rate_columns(), F.count_distinct("serial_number").alias("drives"))
        .withColumn("afr_percent", afr("failures", "drive_days"))
    )


def _per_model_day(df: DataFrame) -> DataFrame:
    """Cleaned rows counted per (model, date text): dates are then parsed
    and labelled once per group instead of once per row."""
    return _clean(df).groupBy("model", "date").agg(*_rate_columns())


def _model_quarter(df: DataFrame, periods) -> DataFrame:
    per_day = _per_model_day(df)
    return per_day.groupBy("model", period_label_of_date(date_of(per_day), periods).alias("quarter")).agg(
        F.sum("drive_days").cast("long").alias("drive_days"), F.sum("failures").cast("long").alias("failures"))


def afr_by_manufacturer_quarter(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                                periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """Per manufacturer and reporting quarter (``other`` outside the ranges)."""
    per = _model_quarter(df, periods)
    out = (
        per.groupBy(manufacturer("model", rules).alias("manufacturer"), "quarter")
        .agg(F.sum("drive_days").cast("long").alias("drive_days"), F.sum("failures").cast("long").alias("failures"))
        .withColumn("afr_percent", afr("failures", "drive_days"))
    )
    return out.select("manufacturer", "quarter", "drive_days", "failures", "afr_percent")


def afr_by_model_quarter(df: DataFrame, periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """Per exact model text and reporting quarter, no threshold."""
    return _model_quarter(df, periods).withColumn("afr_percent", afr("failures", "drive_days"))


def monthly_afr_by_manufacturer(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Per manufacturer and calendar month (YYYY-MM) of rows with a valid date."""
    per_day = _per_model_day(df)
    dated = per_day.withColumn("month", F.date_format(date_of(per_day), "yyyy-MM")).where(F.col("month").isNotNull())
    out = (
        dated.groupBy(manufacturer("model", rules).alias("manufacturer"), "month")
        .agg(F.sum("drive_days").cast("long").alias("drive_days"), F.sum("failures").cast("long").alias("failures"))
        .withColumn("afr_percent", afr("failures", "drive_days"))
    )
    return out.select("manufacturer", "month", "drive_days", "failures", "afr_percent")


def _two_quarters(df: DataFrame, periods) -> DataFrame:
    """Per model, drive-days and failures in each of the two quarters, by
    conditional aggregation in one grouping (no join of the quarters). Only
    the days of the two quarters are read."""
    wanted = [period for period in periods if period[0] in (FIRST_QUARTER, SECOND_QUARTER)]
    per = _model_quarter(df.where(may_lie_in_periods("date", wanted)), periods).where(F.col("quarter").isin(FIRST_QUARTER, SECOND_QUARTER))

    def pick(col: str, label: str):
        return F.sum(F.when(F.col("quarter") == label, F.col(col))).cast("long")

    return per.groupBy("model").agg(
        pick("drive_days", FIRST_QUARTER).alias("dd1"), pick("failures", FIRST_QUARTER).alias("f1"),
        pick("drive_days", SECOND_QUARTER).alias("dd2"), pick("failures", SECOND_QUARTER).alias("f2"),
    )


def model_afr_change(df: DataFrame, periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS,
                     min_drive_days: int = 0) -> DataFrame:
    """Models seen in both quarters (each reaching ``min_drive_days``), each
    quarter's unrounded rate and the change from the first to the second."""
    both = _two_quarters(df, periods).where(
        (F.col("dd1") >= F.lit(max(min_drive_days, 1))) & (F.col("dd2") >= F.lit(max(min_drive_days, 1))))
    return both.select(
        "model",
        F.col("dd1").alias("drive_days_2025_q3"), afr("f1", "dd1").alias("afr_2025_q3"),
        F.col("dd2").alias("drive_days_2026_q1"), afr("f2", "dd2").alias("afr_2026_q1"),
    ).withColumn("afr_change", F.col("afr_2026_q1") - F.col("afr_2025_q3"))


def models_added_retired(df: DataFrame, periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """Models with rows in only one of the two quarters: ``added`` when only
    in the second, ``retired`` when only in the first."""
    both = _two_quarters(df, periods)
    return both.where(F.col("dd1").isNull() != F.col("dd2").isNull()).select(
        "model",
        F.when(F.col("dd1").isNull(), F.lit("added")).otherwise(F.lit("retired")).alias("status"),
        F.coalesce("dd1", "dd2").alias("drive_days"),
    )


def capacity_mix_by_manufacturer(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Share of each manufacturer's drive-days by reported capacity
    (non-positive and null as one null group); shares add up to 1."""
    per_model = _clean(df).groupBy("model", valid_capacity("capacity_bytes").alias("capacity_bytes")) \
        .agg(F.count(F.lit(1)).alias("drive_days"))
    mix = per_model.groupBy(manufacturer("model", rules).alias("manufacturer"), "capacity_bytes") \
        .agg(F.sum("drive_days").cast("long").alias("drive_days"))
    total = F.sum("drive_days").over(Window.partitionBy("manufacturer"))
    return mix.withColumn("share", F.col("drive_days") / total)


# Hours in an average year (365.25 days), for drive age from power-on hours.
HOURS_PER_YEAR = 8766


def afr_by_drive_age(df: DataFrame) -> DataFrame:
    """Drive-days, failures and unrounded rate per drive age in whole years
    of power-on hours (``smart_9_raw`` / 8,766, rounded down) over cleaned
    rows; rows without a non-negative power-on count form one null group."""
    hours = F.col("smart_9_raw")
    age = F.when(hours >= 0, F.floor(hours / F.lit(HOURS_PER_YEAR))).cast("int")
    return (
        _clean(df).groupBy(age.alias("age_years"))
        .agg(*_rate_columns())
        .withColumn("afr_percent", afr("failures", "drive_days"))
    )


def rolling_afr_by_model(df: DataFrame, window_days: int = 30) -> DataFrame:
    """Trailing ``window_days`` annualized failure rate per model and valid
    snapshot day: drive-days and failures of the model over that day and the
    days before it within the window, and their unrounded rate. Rows are
    folded per (model, day) first, so each model's window runs over at most
    one row per calendar day, however many rows the model holds."""
    per_day = _per_model_day(df)
    # A valid date text names exactly one day, so (model, text) groups are
    # already (model, day) groups.
    dated = per_day.withColumn("day", date_of(per_day)).where(F.col("day").isNotNull()) \
        .select("model", "day", F.col("drive_days").alias("dd"), F.col("failures").alias("f"))
    w = Window.partitionBy("model").orderBy(F.unix_date("day")).rangeBetween(-(window_days - 1), 0)
    return dated.select(
        "model", F.col("day").alias("date"),
        F.sum("dd").over(w).cast("long").alias("drive_days_window"),
        F.sum("f").over(w).cast("long").alias("failures_window"),
    ).withColumn("afr_percent_window", afr("failures_window", "drive_days_window"))


__all__ = [
    "afr_by_capacity", "afr_by_datacenter", "afr_by_manufacturer_quarter", "afr_by_model_quarter",
    "monthly_afr_by_manufacturer", "model_afr_change", "models_added_retired",
    "capacity_mix_by_manufacturer", "rolling_afr_by_model", "afr_by_drive_age",
    "OTHER_PERIOD",
]
