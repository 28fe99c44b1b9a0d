"""Writing small results as single headered CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.dialect import CSV_DIALECT

# White space around a value is part of it.
_AS_WRITTEN = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, **CSV_DIALECT}


def write_report(df: DataFrame, path: str, order_by: Sequence[str] = (), single_file: bool = True) -> str:
    """Overwrites ``path`` with the result as headered CSV, nulls as empty
    fields, lines in ``order_by`` order. With ``single_file`` the result is
    moved to one task and sorted there, which is meant for small results
    such as reports; otherwise each task writes its own sorted range."""
    if single_file:
        out = df.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    else:
        out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(header=True, **_AS_WRITTEN).csv(path)
    return path


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads a written report back with the given schema."""
    return spark.read.schema(schema).options(header=True, mode="FAILFAST", **_AS_WRITTEN).csv(path)
