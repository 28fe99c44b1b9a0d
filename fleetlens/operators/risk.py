"""Failure risk from health counters.

Each drive-day is labelled 1 when the same drive records a failure within
the next ``horizon_days`` days (that day included). A logistic regression
from Spark ML is trained on the drive-days of a hash-chosen share of the
drives and scores every drive-day; the other drives are held out to measure
the model. Features are the SMART counters, log-scaled, with a missing-value
flag each, so solid-state drives without those counters are still scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import is_failure
from fleetlens.operators.reliability import date_of

HEALTH_COUNTERS = (
    "smart_1_normalized", "smart_5_raw", "smart_9_raw", "smart_187_raw",
    "smart_194_raw", "smart_197_raw", "smart_198_raw",
)


def labelled_drive_days(df: DataFrame, horizon_days: int = 7, holdout_share: float = 0.3) -> DataFrame:
    """All drive-days, their features and ``label``: whether the drive fails
    within ``horizon_days``, null for rows without a valid date. ``split`` is ``train`` or
    ``test`` by a hash of the serial number, so a drive is never on both
    sides. Each drive's failure days are found by a grouping and joined
    back on the serial number."""
    days = df.select("serial_number", "model", date_of(df).alias("date"),
                     is_failure("failure").alias("failed"), *HEALTH_COUNTERS)
    failures = days.where("failed AND date IS NOT NULL").groupBy("serial_number").agg(
        F.sort_array(F.collect_set("date")).alias("_fail_days"))
    joined = days.join(failures, "serial_number", "left")
    ahead = F.exists(
        F.coalesce(F.col("_fail_days"), F.array().cast("array<date>")),
        lambda d: (F.datediff(d, F.col("date")) >= 0) & (F.datediff(d, F.col("date")) <= horizon_days),
    )
    feats = []
    for c in HEALTH_COUNTERS:
        feats.append(F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"f_{c}"))
        feats.append(F.col(c).isNull().cast("double").alias(f"m_{c}"))
    bucket = F.abs(F.xxhash64("serial_number")) % 1000
    return joined.select(
        "serial_number", "model", "date",
        F.when(F.col("date").isNotNull(), ahead.cast("double")).alias("label"),
        F.when(bucket < int(holdout_share * 1000), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        *feats,
    )


def feature_columns() -> list[str]:
    return [p + c for c in HEALTH_COUNTERS for p in ("f_", "m_")]


def failure_risk_from_smart(df: DataFrame, horizon_days: int = 7, holdout_share: float = 0.3,
                            max_iter: int = 50, measure: bool = True) -> tuple[DataFrame, float | None]:
    """Trains on the training drives and returns (scores, held-out area
    under the ROC curve). Scores hold serial_number, date, model, label,
    split and ``risk``, the predicted probability of a failure within the
    horizon, for every drive-day. Rows without a valid date are scored but not
    learnt from. Positives are weighted up by the class ratio, since failures
    are rare. Without ``measure`` the held-out rows are not evaluated, which
    saves a pass, and the area is None."""
    data = labelled_drive_days(df, horizon_days, holdout_share)
    assembled = VectorAssembler(inputCols=feature_columns(), outputCol="features").transform(data)
    train = assembled.where((F.col("split") == "train") & F.col("label").isNotNull())
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = int(stats["n"] or 0), float(stats["pos"] or 0.0)
    if n == 0 or pos == 0.0 or pos == n:
        scored = data.withColumn("risk", F.lit(pos / n if n else None).cast("double"))
        return scored.select("serial_number", "date", "model", "label", "split", "risk"), None
    weight = (n - pos) / pos
    weighted = train.withColumn("w", F.when(F.col("label") == 1.0, F.lit(weight)).otherwise(F.lit(1.0)))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                               maxIter=max_iter, regParam=0.01).fit(weighted)
    scored = model.transform(assembled).withColumn("risk", vector_to_array("probability")[1])
    test = scored.where((F.col("split") == "test") & F.col("label").isNotNull())
    auc = None
    if measure and test.where(F.col("label") == 1.0).limit(1).count() and test.where(F.col("label") == 0.0).limit(1).count():
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
    return scored.select("serial_number", "date", "model", "label", "split", "risk"), auc
