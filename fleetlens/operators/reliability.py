"""The model reliability report and its parts.

Every report here is built from one aggregate of the cleaned snapshot rows
per model (one scan, one shuffle with map-side partial aggregation). The
manufacturer is derived on the aggregated model rows, since it is a function
of the model, and manufacturer totals are window sums over those same model
rows, so the facts are read once and no join is needed. For callers holding
separately computed manufacturer totals, :func:`with_manufacturer_baseline`
joins them; that side has at most one row per rule plus "Other", so it is
broadcast with a proven bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from fleetlens.functions.columns import (
    afr, afr_delta, exact_sum, failures_sum, fleet_share,
    has_model, iso_date, round4, valid_capacity,
)
from fleetlens.functions.rules import (
    DEFAULT_PERIODS, DEFAULT_RULES, OTHER_PERIOD, manufacturer,
    may_lie_in_periods, period_label_of_date,
)

DEFAULT_MIN_DRIVE_DAYS = 50_000
DEFAULT_TOP_K = 20

REPORT_COLUMNS = (
    "manufacturer", "model", "drive_days", "failures", "avg_capacity_bytes",
    "afr_percent", "afr_rank", "mfr_drive_days", "mfr_failures",
    "mfr_afr_percent", "share_of_mfr_fleet", "afr_vs_mfr_avg",
)


def date_of(df: DataFrame, name: str = "date"):
    """The row's date as a ``DateType`` column, whether the input holds
    parsed dates or YYYY-MM-DD text."""
    if isinstance(df.schema[name].dataType, DateType):
        return F.col(name)
    return iso_date(name)


def clean_drive_days(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                     persist: bool = False) -> DataFrame:
    """Rows with a model (neither null nor empty, nothing trimmed), with the
    manufacturer derived from the model, non-positive capacities as null and
    the date parsed. Columns: date, model, manufacturer, capacity_bytes,
    failure. ``persist`` keeps the result for reuse by several actions."""
    out = df.where(has_model("model")).select(
        date_of(df).alias("date"),
        F.col("model"),
        manufacturer("model", rules).alias("manufacturer"),
        valid_capacity("capacity_bytes").alias("capacity_bytes"),
        F.col("failure").cast("int").alias("failure"),
    )
    return out.persist() if persist else out


def register_drives(clean: DataFrame, name: str = "drives") -> DataFrame:
    """Exposes the cleaned rows to SQL under ``name``."""
    clean.createOrReplaceTempView(name)
    return clean


def total_drive_days(df: DataFrame) -> DataFrame:
    """One row: drive-days (rows with a model) left after cleaning."""
    return df.where(has_model("model")).agg(F.count(F.lit(1)).alias("drive_days"))


def model_aggregate(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per model (and ``keys``) over cleaned rows: drive_days, failures
    (null if every flag is null), the exact sum and count of positive
    capacities. This is the one pass over the facts that every report uses."""
    cap = valid_capacity("capacity_bytes")
    return (
        df.where(has_model("model"))
        .groupBy(*keys, "model")
        .agg(
            F.count(F.lit(1)).alias("drive_days"),
            failures_sum("failure").alias("failures"),
            exact_sum(cap).alias("_cap_sum"),
            F.count(cap).alias("_cap_n"),
        )
    )


def _model_rows(agg: DataFrame, rules: Sequence[tuple[str, str]], keys: Sequence[str]) -> DataFrame:
    return agg.select(
        *keys,
        manufacturer("model", rules).alias("manufacturer"),
        "model", "drive_days", "failures",
        F.try_divide(F.col("_cap_sum").cast("double"), F.col("_cap_n").cast("double")).alias("avg_capacity_bytes"),
        round4(afr("failures", "drive_days")).alias("afr_percent"),
    )


def _manufacturer_rows(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        models.groupBy(*keys, "manufacturer")
        .agg(
            F.sum("drive_days").cast("long").alias("mfr_drive_days"),
            F.sum("failures").cast("long").alias("mfr_failures"),
        )
        .withColumn("mfr_afr_percent", round4(afr("mfr_failures", "mfr_drive_days")))
    )


def min_exposure(df: DataFrame, min_drive_days: int, col: str = "drive_days") -> DataFrame:
    """Keeps aggregated rows with at least ``min_drive_days`` drive-days
    (inclusive); applied after aggregation, never to the facts."""
    return df.where(F.col(col) >= F.lit(min_drive_days))


def order_by_rate(df: DataFrame, rate: str = "afr_percent", key: str = "model") -> DataFrame:
    """Full order by rate, highest first (null rates last), then by key."""
    return df.orderBy(F.col(rate).desc_nulls_last(), F.col(key).asc_nulls_first())


def model_stats(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                min_drive_days: int = DEFAULT_MIN_DRIVE_DAYS) -> DataFrame:
    """Per manufacturer and model with at least ``min_drive_days`` drive-days:
    drive_days, failures, avg_capacity_bytes and afr_percent (rounded)."""
    models = _model_rows(model_aggregate(df), rules, ())
    return min_exposure(models, min_drive_days)


def manufacturer_stats(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Pooled drive-days, failures and rounded rate per manufacturer over all
    cleaned rows, small models included."""
    return _manufacturer_rows(_model_rows(model_aggregate(df), rules, ()), ())


def with_manufacturer_baseline(models: DataFrame, manufacturers: DataFrame,
                               keys: Sequence[str] = ()) -> DataFrame:
    """Joins model rows to their manufacturer's totals and adds
    share_of_mfr_fleet and afr_vs_mfr_avg. The totals hold one row per
    manufacturer (bounded by the rule table), so they are broadcast."""
    return (
        models.join(F.broadcast(manufacturers), [*keys, "manufacturer"], "inner")
        .withColumn("share_of_mfr_fleet", fleet_share("drive_days", "mfr_drive_days"))
        .withColumn("afr_vs_mfr_avg", afr_delta("afr_percent", "mfr_afr_percent"))
    )


def rank_by_afr(models: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds afr_rank: rank by afr_percent, highest first, ties share a rank
    and leave gaps, null rates last. Runs after the exposure threshold, so
    its input is bounded by rows / min_drive_days."""
    w = Window.partitionBy(*keys).orderBy(F.col("afr_percent").desc_nulls_last())
    return models.withColumn("afr_rank", F.rank().over(w))


def with_manufacturer_totals(models: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds each manufacturer's totals over all the given model rows (before
    any threshold) as window sums, plus share_of_mfr_fleet and
    afr_vs_mfr_avg. The window reads the per-model aggregate, one row per
    model, so the facts are scanned once and nothing is joined."""
    w = Window.partitionBy(*keys, "manufacturer")
    return (
        models.withColumn("mfr_drive_days", F.sum("drive_days").over(w).cast("long"))
        .withColumn("mfr_failures", F.sum("failures").over(w).cast("long"))
        .withColumn("mfr_afr_percent", round4(afr("mfr_failures", "mfr_drive_days")))
        .withColumn("share_of_mfr_fleet", fleet_share("drive_days", "mfr_drive_days"))
        .withColumn("afr_vs_mfr_avg", afr_delta("afr_percent", "mfr_afr_percent"))
    )


def models_with_baseline(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                         min_drive_days: int = DEFAULT_MIN_DRIVE_DAYS) -> DataFrame:
    """model_stats rows with their manufacturer_stats totals (over all
    cleaned rows, threshold ignored), share and rate difference."""
    models = with_manufacturer_totals(_model_rows(model_aggregate(df), rules, ()))
    kept = min_exposure(models, min_drive_days)
    return kept.select(*[c for c in REPORT_COLUMNS if c != "afr_rank"])


def _report(df: DataFrame, rules, min_drive_days: int, keys: Sequence[str]) -> DataFrame:
    return report_from_aggregate(model_aggregate(df, keys), rules, min_drive_days, keys)


def report_from_aggregate(agg: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                          min_drive_days: int = DEFAULT_MIN_DRIVE_DAYS, keys: Sequence[str] = ()) -> DataFrame:
    """The report columns from a :func:`model_aggregate` result, unordered;
    lets a job aggregate the facts once and derive several outputs."""
    models = with_manufacturer_totals(_model_rows(agg, rules, keys), keys)
    kept = min_exposure(models, min_drive_days)
    return rank_by_afr(kept, keys).select(*keys, *REPORT_COLUMNS)


def reliability_report(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                       min_drive_days: int = DEFAULT_MIN_DRIVE_DAYS,
                       manufacturer_totals: str = "window") -> DataFrame:
    """The flagship report: per model with enough exposure, its rounded
    annualized failure rate, global rank and its manufacturer's pooled
    baseline, ordered by rank then model.

    ``manufacturer_totals="window"`` (the default) reads the facts once and
    sums each manufacturer over its per-model rows; that window holds one
    row per distinct model text of a manufacturer. ``"aggregate"`` instead
    totals manufacturers by a second partial aggregation of the facts and
    broadcasts those totals (one row per rule plus "Other"); it reads the
    facts twice but never gathers a manufacturer's models into one task,
    for fleets with very many distinct model texts."""
    if manufacturer_totals == "window":
        return _report(df, rules, min_drive_days, ()).orderBy("afr_rank", "model")
    if manufacturer_totals != "aggregate":
        raise ValueError(f"unknown manufacturer_totals: {manufacturer_totals!r}")
    ranked = rank_by_afr(model_stats(df, rules, min_drive_days))
    totals = (
        df.where(has_model("model"))
        .groupBy(manufacturer("model", rules).alias("manufacturer"))
        .agg(F.count(F.lit(1)).alias("mfr_drive_days"), failures_sum("failure").alias("mfr_failures"))
        .withColumn("mfr_afr_percent", round4(afr("mfr_failures", "mfr_drive_days")))
    )
    return with_manufacturer_baseline(ranked, totals).select(*REPORT_COLUMNS).orderBy("afr_rank", "model")


def report_top(report: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` worst models of a report, by rank then model."""
    return report.orderBy("afr_rank", "model").limit(k)


def reliability_report_by_quarter(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                                  periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS,
                                  min_drive_days: int = DEFAULT_MIN_DRIVE_DAYS) -> DataFrame:
    """The reliability report computed separately for each reporting quarter;
    rows outside every quarter are left out, mostly without being read. Rows
    are first aggregated per (date text, model), so the date is parsed and
    labelled once per group, not once per row."""
    per_day = model_aggregate(df.where(may_lie_in_periods("date", periods)), ("date",))
    labelled = per_day.withColumn("quarter", period_label_of_date(date_of(per_day), periods)) \
        .where(F.col("quarter") != F.lit(OTHER_PERIOD))
    agg = labelled.groupBy("quarter", "model").agg(
        F.sum("drive_days").cast("long").alias("drive_days"),
        F.sum("failures").cast("long").alias("failures"),
        F.sum("_cap_sum").alias("_cap_sum"),
        F.sum("_cap_n").cast("long").alias("_cap_n"),
    )
    return report_from_aggregate(agg, rules, min_drive_days, ("quarter",)).orderBy("quarter", "afr_rank", "model")


def manufacturer_ranking(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Manufacturers ranked by pooled rate, highest first, ties sharing a
    rank, null rates last. At most one row per rule plus "Other"."""
    w = Window.orderBy(F.col("mfr_afr_percent").desc_nulls_last())
    return manufacturer_stats(df, rules).withColumn("mfr_rank", F.rank().over(w)) \
        .orderBy("mfr_rank", "manufacturer")


def rank_within_manufacturer(df: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                             min_drive_days: int = DEFAULT_MIN_DRIVE_DAYS) -> DataFrame:
    """Rank of each qualifying model among its manufacturer's qualifying
    models, and how many those are."""
    stats = model_stats(df, rules, min_drive_days)
    by_mfr = Window.partitionBy("manufacturer")
    ordered = by_mfr.orderBy(F.col("afr_percent").desc_nulls_last())
    return stats.select(
        "manufacturer", "model", "drive_days", "afr_percent",
        F.rank().over(ordered).alias("rank_in_mfr"),
        F.count(F.lit(1)).over(by_mfr).alias("models_in_mfr"),
    )


# SQL form of the model report, run by Spark over the ``drives`` view.
TOP_AFR_SPARK_SQL = """
SELECT model,
       COUNT(*)                                                   AS drive_days,
       CAST(SUM(failure) AS BIGINT)                               AS failures,
       ROUND(SUM(failure) / COUNT(*) * 365 * 100, 4)              AS afr_percent
FROM {view}
GROUP BY model
HAVING COUNT(*) >= :min_drive_days
ORDER BY afr_percent DESC NULLS LAST, model ASC
LIMIT :k
"""


def top_afr_sql(spark: SparkSession, view: str = "drives",
                min_drive_days: int = DEFAULT_MIN_DRIVE_DAYS, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` models with the highest rounded rate, as Spark SQL over a
    registered view of cleaned rows; the threshold and ``k`` are bound as
    parameters, not formatted into the text."""
    if not view.isidentifier():
        raise ValueError(f"not a view name: {view!r}")
    return spark.sql(TOP_AFR_SPARK_SQL.format(view=view),
                     args={"min_drive_days": int(min_drive_days), "k": int(k)})
