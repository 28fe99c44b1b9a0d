"""Dataset profile over raw snapshot rows.

These operators keep the profile's raw-row semantics: repeated rows count,
null and empty models form one group, a blank failure flag counts as 0 and
capacities are taken as reported. Each is a single scan with map-side partial
aggregation; top-k results use Spark's bounded top-k (TakeOrderedAndProject),
never a full sort of the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    afr, blank_as_null, exact_sum, failures_sum_or_zero, is_failure, to_terabytes,
)
from fleetlens.functions.rules import (
    DEFAULT_PERIODS, DEFAULT_RULES, OTHER_PERIOD, manufacturer, period_label_of_date,
)
from fleetlens.operators.reliability import date_of, order_by_rate

PROFILE_MIN_DRIVE_DAYS = 100_000
DEFAULT_K = 20
SAMPLE_COLUMNS = ("date", "serial_number", "model", "capacity_bytes", "failure")


def row_count(df: DataFrame) -> DataFrame:
    """One row: all raw rows, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def unique_models(df: DataFrame) -> DataFrame:
    """One row: exact number of distinct model texts, null and empty
    counted together as one value when either occurs."""
    return df.select(blank_as_null("model").alias("m")).agg(
        (F.count_distinct("m") + F.coalesce(F.max(F.col("m").isNull().cast("int")), F.lit(0)))
        .cast("long").alias("unique_models"))


def model_counts(df: DataFrame) -> DataFrame:
    """Rows per model text; null and empty form one null group."""
    return df.groupBy(blank_as_null("model").alias("model")).agg(F.count(F.lit(1)).alias("rows"))


def failure_count(df: DataFrame) -> DataFrame:
    """One row: raw rows whose failure flag equals 1; 0 when none."""
    return df.agg(F.count_if(F.col("failure") == 1).alias("failures"))


def average_capacity(df: DataFrame) -> DataFrame:
    """One row: row count and mean reported capacity in decimal terabytes,
    with a blank capacity counted as 0 and non-positive values as they are.
    The total is an exact decimal sum; empty input gives a null mean."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum(F.coalesce(F.col("capacity_bytes"), F.lit(0).cast("long"))).alias("_sum"),
    ).select(
        "rows",
        to_terabytes(F.try_divide(F.col("_sum").cast("double"), F.col("rows").cast("double")))
        .alias("average_capacity_tb"),
    )


def failure_rate_by_model(df: DataFrame, min_drive_days: int = PROFILE_MIN_DRIVE_DAYS) -> DataFrame:
    """Per raw model value (null and empty as one null group) with at least
    ``min_drive_days`` rows: drive_days, failures (blank as 0) and the
    unrounded annualized failure rate, highest rate first."""
    return (
        df.groupBy(blank_as_null("model").alias("model"))
        .agg(F.count(F.lit(1)).alias("drive_days"), failures_sum_or_zero("failure").alias("failures"))
        .where(F.col("drive_days") >= F.lit(min_drive_days))
        .withColumn("annualized_failure_rate_percent", afr("failures", "drive_days"))
        .transform(lambda d: order_by_rate(d, "annualized_failure_rate_percent"))
    )


def failure_rate_by_quarter(df: DataFrame, periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """Per reporting-quarter label (``other`` for every row outside the
    ranges, invalid dates included): drive_days, failures, unrounded rate.
    Rows are counted per date text first and labelled per distinct date."""
    per_day = df.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), failures_sum_or_zero("failure").alias("failure_sum"))
    return (
        per_day.groupBy(period_label_of_date(date_of(per_day), periods).alias("quarter"))
        .agg(F.sum("rows").cast("long").alias("drive_days"), F.sum("failure_sum").cast("long").alias("failures"))
        .withColumn("annualized_failure_rate_percent", afr("failures", "drive_days"))
    )


def top_values(df: DataFrame, value: Column, name: str, tie_text: Column, k: int) -> DataFrame:
    """The ``k`` most frequent values with their row counts; count ties are
    broken by the value's text, descending, nulls last."""
    counted = df.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias("rows"))
    return counted.orderBy(F.col("rows").desc(), tie_text.desc_nulls_last()).limit(k).select("rows", name)


def top_models(df: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most frequent model values (null and empty as one group)."""
    return top_values(df, blank_as_null("model"), "model", F.col("model"), k)


def top_capacities(df: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most frequent raw capacity values, ties broken by the
    value's decimal text descending (so 8... sorts above 16...)."""
    return top_values(df, F.col("capacity_bytes"), "capacity_bytes",
                      F.col("capacity_bytes").cast("string"), k)


def leading_columns(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` columns by position, under their own names."""
    return df.select(*df.columns[:n])


SAMPLE_ORDER = ("serial_number", "model", "capacity_bytes", "failure")


def _sample_keys(descending: bool, keys: Sequence[str] = SAMPLE_ORDER) -> list[Column]:
    if descending:
        return [F.col(k).desc_nulls_last() for k in keys]
    return [F.col(k).asc_nulls_first() for k in keys]


def head_sample(df: DataFrame, n: int = 5, order_by: Sequence[str] = SAMPLE_ORDER) -> DataFrame:
    """The first ``n`` rows of the earliest valid snapshot day, ordered by
    serial_number, model, capacity_bytes, failure (nulls first), with the
    date as text. One bounded top-k pass: the first ``n`` rows by (day, keys)
    are taken and only those on the earliest day kept. ``order_by`` sets
    the order within the day."""
    return _edge_sample(df, n, descending=False, keys=order_by)


def tail_sample(df: DataFrame, n: int = 5, order_by: Sequence[str] = SAMPLE_ORDER) -> DataFrame:
    """The last ``n`` rows of the latest valid snapshot day in that order,
    returned in forward order."""
    return _edge_sample(df, n, descending=True, keys=order_by)


def _edge_sample(df: DataFrame, n: int, descending: bool, keys: Sequence[str] = SAMPLE_ORDER) -> DataFrame:
    day = date_of(df).alias("_day")
    rows = df.select(day, *SAMPLE_COLUMNS).where(F.col("_day").isNotNull())
    day_order = F.col("_day").desc() if descending else F.col("_day").asc()
    top = rows.orderBy(day_order, *_sample_keys(descending, keys)).limit(n)
    edge = F.max("_day") if descending else F.min("_day")
    top = top.withColumn("_edge", edge.over(Window.partitionBy()))
    kept = top.where(F.col("_day") == F.col("_edge"))
    return kept.select(
        F.date_format("_day", "yyyy-MM-dd").alias("date"),
        "serial_number", "model", "capacity_bytes", F.col("failure").cast("int").alias("failure"),
    ).orderBy(*_sample_keys(False, keys))


def period_of_date(df: DataFrame, periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """Each distinct date text (null included) with its reporting label."""
    dates = df.select(F.col("date").cast("string").alias("date")).distinct()
    return dates.select("date", period_label_of_date(date_of(dates), periods).alias("period"))


def manufacturer_of_model(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Each distinct non-null model text (empty included) with the
    manufacturer its prefix maps to; labelling runs on the distinct values."""
    models = df.select("model").where(F.col("model").isNotNull()).distinct()
    return models.select("model", manufacturer("model", rules).alias("manufacturer"))


def profile_aggregate(df: DataFrame, periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """One small aggregate that the whole profile is derived from: rows per
    (model, capacity, period), with failure-flag totals. Rows are first
    grouped by their date text, so dates are labelled per group; the size is
    bounded by models x capacities x periods, not by the rows."""
    per_day = df.groupBy(
        blank_as_null("model").alias("model"), F.col("capacity_bytes"), F.col("date"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_failure("failure")).alias("failure_rows"),
        failures_sum_or_zero("failure").alias("failure_sum"),
    )
    return per_day.groupBy(
        "model", "capacity_bytes", period_label_of_date(date_of(per_day), periods).alias("quarter"),
    ).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("failure_rows").cast("long").alias("failure_rows"),
        F.sum("failure_sum").cast("long").alias("failure_sum"),
        F.min(date_of(per_day)).alias("first_day"),
        F.max(date_of(per_day)).alias("last_day"),
    )


def profile_summary(agg: DataFrame, min_drive_days: int = PROFILE_MIN_DRIVE_DAYS,
                    periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """The one-row profile summary from :func:`profile_aggregate`: a model
    level roll-up and then a global one, with no join. Periods present are
    counted by testing each known label, so no list of all models is built."""
    labels = [label for label, _, _ in periods] + [OTHER_PERIOD]
    per_model = agg.groupBy("model").agg(
        F.sum("rows").cast("long").alias("drive_days"),
        F.sum("failure_rows").cast("long").alias("failures"),
        F.sum(F.coalesce(F.col("capacity_bytes"), F.lit(0).cast("long")).cast("decimal(20,0)")
              * F.col("rows")).alias("_cap"),
        F.collect_set("quarter").alias("_quarters"),
    )
    return per_model.agg(
        F.coalesce(F.sum("drive_days"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("unique_models"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"),
        F.sum("_cap").alias("_cap"),
        F.count_if(F.col("drive_days") >= F.lit(min_drive_days)).alias("rated_models"),
        sum(F.coalesce(F.max(F.array_contains("_quarters", label).cast("int")), F.lit(0))
            for label in labels).cast("long").alias("periods"),
    ).select(
        "rows", "unique_models", "failures",
        F.try_divide(F.try_divide(F.col("_cap").cast("double"), F.col("rows").cast("double")), F.lit(1e12))
        .alias("average_capacity_tb"),
        "rated_models", "periods",
    )


__all__ = [
    "row_count", "unique_models", "model_counts", "failure_count", "average_capacity",
    "failure_rate_by_model", "failure_rate_by_quarter", "top_models", "top_capacities",
    "top_values", "leading_columns", "head_sample", "tail_sample", "period_of_date",
    "manufacturer_of_model", "profile_aggregate", "profile_summary",
]
