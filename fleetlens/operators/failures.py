"""What failures say about a fleet: how sure a model's failure rate is, when a
storage vault lost most drives at once, and which counters gave a warning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import has_model, is_failure
from fleetlens.functions.poisson import count_limits
from fleetlens.operators.reliability import date_of

ERROR_COUNTERS = ("smart_5_raw", "smart_187_raw", "smart_197_raw")


def afr_confidence_by_model(df: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Drive-days, failures and unrounded annualized failure rate per model
    text, with the limits between which the true rate lies. The limits are
    exact for a Poisson count, so models without failures have them too."""
    models = df.where(has_model("model")).groupBy("model").agg(
        F.count(F.lit(1)).alias("drive_days"), F.count_if(is_failure("failure")).alias("failures"))

    def yearly(failures: str):
        return (F.col(failures) / F.col("drive_days") * 365 * 100).cast("double")

    return models.withColumn("_mean", count_limits("failures", confidence)).select(
        "model", "drive_days", "failures", yearly("failures").alias("afr_percent"),
        yearly("_mean.low").alias("afr_low"), yearly("_mean.high").alias("afr_high"))


def vault_failure_peaks(df: DataFrame, window_days: int = 7) -> DataFrame:
    """Per storage vault with failures: the drives that failed there, the most
    that failed within ``window_days`` consecutive days, and the first day of
    the earliest such span. A drive counts once per vault, on its first failure
    day there. Rows without a full location or a valid date are left out."""
    vault = ["datacenter", "cluster_id", "vault_id"]
    failed = df.where(is_failure("failure")).select(*vault, "serial_number", date_of(df).alias("day")).dropna(subset=[*vault, "day"])
    daily = failed.groupBy(*vault, "serial_number").agg(F.min("day").alias("day")).groupBy(*vault, "day").agg(
        F.count(F.lit(1)).alias("drives"))
    span = Window.partitionBy(*vault).orderBy(F.unix_date("day")).rangeBetween(0, window_days - 1)
    return daily.withColumn("in_span", F.sum("drives").over(span)).groupBy(*vault).agg(
        F.sum("drives").alias("failed_drives"),
        F.max("in_span").alias("peak_failures"),
        F.max_by("day", F.struct("in_span", -F.unix_date("day"))).alias("peak_start"))


def smart_warning_before_failure(df: DataFrame) -> DataFrame:
    """Per error counter: how many failed and healthy drives reported it, how
    many of each it warned about (a value above 0), and how many days before
    the failure the first warning came on average. Of failed drives only days
    before their first failure count. All counters are always listed.

    A drive is folded into its first failure, reading and warning days, which
    is all that the comparison needs, so the rows are shuffled once at most."""
    days = df.select("serial_number", date_of(df).alias("day"), is_failure("failure").alias("failed"), *ERROR_COUNTERS)
    drives = days.dropna(subset=["serial_number", "day"]).groupBy("serial_number").agg(
        F.min(F.when(F.col("failed"), F.col("day"))).alias("end"),
        *[F.min(F.when(F.col(c).isNotNull(), F.col("day"))).alias(f"read_{c}") for c in ERROR_COUNTERS],
        *[F.min(F.when(F.col(c) > 0, F.col("day"))).alias(f"warned_{c}") for c in ERROR_COUNTERS],
    )
    healthy = F.col("end").isNull()

    def summary(c: str):
        read, warned = F.col(f"read_{c}"), F.col(f"warned_{c}")
        return F.struct(
            F.lit(c).alias("counter"),
            F.count_if(read < F.col("end")).alias("failed_drives"),
            F.count_if(warned < F.col("end")).alias("failed_warned"),
            F.count_if(healthy & read.isNotNull()).alias("healthy_drives"),
            F.count_if(healthy & warned.isNotNull()).alias("healthy_warned"),
            F.avg(F.when(warned < F.col("end"), F.datediff("end", warned))).alias("mean_lead_days"),
        )

    return drives.agg(F.array(*[summary(c) for c in ERROR_COUNTERS]).alias("counters")).select(F.inline("counters"))
