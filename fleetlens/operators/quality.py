"""Data-quality checks on the snapshot rows.

Repeated rows, conflicting duplicates, dirty model texts, late rows and
schema violations. Each check is a grouping with map-side partial
aggregation; results that must persist (deduplicated rows, clean and
quarantined rows) are written as tables in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from fleetlens.functions.columns import has_model, is_failure, iso_date

VALIDATION_RULES = ("bad_date", "no_model", "bad_capacity", "bad_failure")

# Rows that one task groups at a time. Larger tables take more tasks.
ROWS_PER_TASK = 500_000


def column_fill_rates(df: DataFrame) -> DataFrame:
    """Per column of the table, in table order: rows holding a value (an
    empty string counts) and its share of all rows; one scan."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"), F.lit(i).alias("pos"))
        for i, c in enumerate(df.columns)
    ])
    return counts.select("_rows", F.inline(entries)).select(
        "column_name", "non_null",
        F.try_divide(F.col("non_null").cast("double"), F.col("_rows").cast("double")).alias("fill_ratio"),
        "pos",
    ).orderBy("pos").drop("pos")


def _tasks_for(df: DataFrame) -> int:
    """How many tasks group the rows of ``df``, so that the memory of one does
    not grow with the table. Counting the rows of a Parquet table reads no values."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (nulls equal to nulls);
    rows differing in any column are all kept. Few rows repeat, so they are dealt
    out first: a grouping before that would hold nearly all of them and spill."""
    return df.repartition(_tasks_for(df), *[F.col(f"`{c}`") for c in df.columns]).distinct()


def write_distinct_rows(df: DataFrame, path: str) -> str:
    """Writes the distinct rows as a Parquet table at ``path`` (replacing
    it) and returns the path; one shuffle keyed by the whole row."""
    drop_repeated_rows(df).write.mode("overwrite").parquet(path)
    return path


def row_fingerprint(df: DataFrame):
    """A 96-bit fingerprint of the whole row: two independent hashes over
    every column together with its null flag, so rows that differ only in
    which column is null still differ."""
    parts = []
    for c in df.columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"))


def duplicate_drive_days(df: DataFrame) -> DataFrame:
    """(date text, serial) groups holding two or more rows, with the number
    of distinct whole rows and whether the copies disagree on failure. Only
    the key, the failure flag and a whole-row fingerprint are shuffled, once,
    keyed by (date, serial), over tasks in proportion to the rows; the distinct
    count reuses that partitioning, and the fingerprint stands for the row in it."""
    keyed = df.select("date", "serial_number", "failure", row_fingerprint(df).alias("_row")) \
        .repartition(_tasks_for(df), "date", "serial_number")
    return (
        keyed.groupBy("date", "serial_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_row").alias("distinct_rows"),
            F.max((F.col("failure") == 1).cast("int")).alias("_has1"),
            F.max((F.col("failure") == 0).cast("int")).alias("_has0"),
        )
        .where(F.col("rows") >= 2)
        .select("date", "serial_number", "rows", "distinct_rows",
                (F.coalesce(F.col("_has1") == 1, F.lit(False)) & F.coalesce(F.col("_has0") == 1, F.lit(False)))
                .alias("failure_conflict"))
    )


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def serial_model_conflicts(df: DataFrame) -> DataFrame:
    """Drives that reported two or more model texts (exact), with the number
    of those texts and of distinct texts after trimming and upper-casing."""
    pairs = df.where(has_model("model")).select("serial_number", "model").distinct()
    return (
        pairs.groupBy("serial_number")
        .agg(F.count(F.lit(1)).alias("model_texts"),
             F.count_distinct(F.upper(_trim_ws(F.col("model")))).alias("models_ci"))
        .where(F.col("model_texts") >= 2)
    )


def model_capacity_conflicts(df: DataFrame) -> DataFrame:
    """Models (exact text) reporting two or more distinct positive capacities."""
    return (
        df.where(has_model("model") & (F.col("capacity_bytes") > 0))
        .groupBy("model")
        .agg(F.count_distinct("capacity_bytes").alias("capacities"),
             F.min("capacity_bytes").alias("min_capacity"),
             F.max("capacity_bytes").alias("max_capacity"))
        .where(F.col("capacities") >= 2)
    )


def file_date(source_file):
    """The YYYY-MM-DD date in a file's name (its last path segment)."""
    name = F.regexp_extract(source_file, r"([^/]*)$", 1)
    return iso_date(F.regexp_extract(name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))


def late_snapshot_rows(df: DataFrame) -> DataFrame:
    """Per source file, rows whose valid date is earlier than the file's own
    date, and the largest lag in days."""
    lag = F.datediff(file_date(F.col("source_file")), iso_date("date"))
    return (
        df.select("source_file", lag.alias("lag"))
        .where(F.col("lag") > 0)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("lag").cast("int").alias("max_days_late"))
    )


def file_row_counts(df: DataFrame) -> DataFrame:
    """Rows and failures per source file."""
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_failure("failure")).alias("failures"))


def _broken_rules(df: DataFrame):
    checks = {
        "bad_date": iso_date("date").isNull() if not _is_date(df) else F.col("date").isNull(),
        "no_model": ~has_model("model"),
        "bad_capacity": F.coalesce(F.col("capacity_bytes") <= 0, F.lit(True)),
        "bad_failure": ~F.coalesce(F.col("failure").isin(0, 1), F.lit(False)),
    }
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                    lambda x: x.isNotNull())


def _is_date(df: DataFrame) -> bool:
    return isinstance(df.schema["date"].dataType, DateType)


def annotate_rule_breaks(df: DataFrame) -> DataFrame:
    """Adds ``broken_rules``: the validation rules a row breaks (bad_date,
    no_model, bad_capacity, bad_failure); empty for a clean row."""
    return df.withColumn("broken_rules", _broken_rules(df))


def rule_counts(annotated: DataFrame) -> DataFrame:
    """Rows breaking each rule, all four rules present, 0 when none."""
    counts = annotated.agg(*[
        F.count_if(F.array_contains("broken_rules", r)).alias(r) for r in VALIDATION_RULES])
    entries = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows")) for r in VALIDATION_RULES])
    return counts.select(F.inline(entries))


def validate_drive_days(df: DataFrame, output_path: str) -> DataFrame:
    """Checks every row against the declared schema in one pass. The rows
    are written once, partitioned into ``valid=true`` (clean) and
    ``valid=false`` (quarantine, with the list of broken rules); the
    returned per-rule counts are read from that written table, so the input
    is scanned only once."""
    annotated = annotate_rule_breaks(df).withColumn("valid", F.size("broken_rules") == 0)
    annotated.write.mode("overwrite").partitionBy("valid").parquet(output_path)
    written = df.sparkSession.read.schema(annotated.schema).parquet(output_path)
    return rule_counts(written)


def clean_rows(spark, output_path: str) -> DataFrame:
    """The clean table written by :func:`validate_drive_days`."""
    return spark.read.parquet(output_path).where(F.col("valid").cast("string") == "true").drop("valid", "broken_rules")


def quarantined_rows(spark, output_path: str) -> DataFrame:
    """The quarantine table written by :func:`validate_drive_days`."""
    return spark.read.parquet(output_path).where(F.col("valid").cast("string") == "false").drop("valid")
