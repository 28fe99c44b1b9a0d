"""Approximate and sampled measures for very large fleets.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both keep a small
mergeable state per group, so a hot manufacturer is combined map-side and
never gathered into one task. Heavy hitters come from the exact per-model
count, which already costs only one partial aggregation on Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import afr, failures_sum_or_zero, has_model
from fleetlens.functions.rules import DEFAULT_RULES, manufacturer

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (error about 1 / accuracy of n).
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_unique_models(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: estimated distinct non-empty model texts (exact text)."""
    return df.where(has_model("model")).agg(
        F.approx_count_distinct("model", rsd).cast("double").alias("approx_models"))


def approx_fleet_size(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                      rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct drives (serial numbers) per manufacturer."""
    return (
        df.where(has_model("model"))
        .groupBy(manufacturer("model", rules).alias("manufacturer"))
        .agg(F.approx_count_distinct("serial_number", rsd).cast("double").alias("approx_drives"))
    )


def approx_top_models(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Models holding at least ``share`` of all rows, with their row counts.
    The row total is counted first (for Parquet, mostly from file footers)
    and the per-model counts are filtered against it as a constant, so no
    task ever holds all the model groups."""
    total = df.count()
    return (
        df.where(has_model("model"))
        .groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= F.lit(share * total))
        .select("model", F.col("rows").cast("double").alias("est_rows"))
    )


def approx_capacity_quantiles(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive capacities
    per manufacturer."""
    q = F.percentile_approx("capacity_bytes", list(QUANTILES), accuracy)
    return (
        df.where(has_model("model") & (F.col("capacity_bytes") > 0))
        .groupBy(manufacturer("model", rules).alias("manufacturer"))
        .agg(q.alias("_q"))
        .select(
            "manufacturer",
            F.col("_q")[0].cast("long").alias("capacity_p50"),
            F.col("_q")[1].cast("long").alias("capacity_p90"),
            F.col("_q")[2].cast("long").alias("capacity_p99"),
        )
    )


def sampled_afr_by_model(df: DataFrame, row_key: Sequence[Column | str], fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Annualized failure rate per model from a Bernoulli sample of the
    cleaned rows: each row is kept independently with probability
    ``fraction``, by a hash of the seed and its ``row_key``. The same seed
    and rows give the same sample however the rows are split over tasks."""
    chosen = F.pmod(F.xxhash64(F.lit(seed), *row_key), F.lit(1_000_000)) < int(fraction * 1_000_000)
    sample = df.where(has_model("model") & chosen)
    return (
        sample.groupBy("model")
        .agg(F.count(F.lit(1)).alias("sample_drive_days"), failures_sum_or_zero("failure").alias("sample_failures"))
        .withColumn("est_afr_percent", afr("sample_failures", "sample_drive_days"))
    )


__all__ = ["approx_unique_models", "approx_fleet_size", "approx_top_models",
           "approx_capacity_quantiles", "sampled_afr_by_model"]
