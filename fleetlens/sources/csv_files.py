"""Daily snapshot CSV files.

Files are headered, one per day, and may be wide (almost 200 columns) with
CRLF line ends. The fixed reader applies a short schema by position, so only
the leading fields are converted. Files whose headers differ in order or
presence are read per header layout and combined by column name.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType,
)

from fleetlens.functions.columns import glob_to_regex, iso_date, whole_number
from fleetlens.sources.dialect import CSV_DIALECT

# The five leading columns, typed; all nullable.
DRIVE_DAY_SCHEMA = StructType([
    StructField("date", DateType(), True),
    StructField("serial_number", StringType(), True),
    StructField("model", StringType(), True),
    StructField("capacity_bytes", LongType(), True),
    StructField("failure", IntegerType(), True),
])

# The same columns with the date kept as text.
DRIVE_DAY_TEXT_SCHEMA = StructType([
    StructField("date", StringType(), True), *DRIVE_DAY_SCHEMA.fields[1:]])


# Lines end at a line feed alone; a carriage return before it is cut off later.
LINES_OF_FILES = {"header": True, "mode": "PERMISSIVE", "lineSep": "\n", **CSV_DIALECT}


def as_written(schema: StructType) -> StructType:
    """The schema to read leading columns with, before :func:`leading_values`."""
    return StructType([StructField(name, StringType()) for name in schema.fieldNames()])


def leading_values(schema: StructType) -> list[Column]:
    """The leading columns with the types of ``schema``. A line with no more
    fields than these leaves its carriage return in the last one."""
    names, out = schema.fieldNames(), []
    for place, field in enumerate(schema):
        text = F.col(field.name)
        ends = functools.reduce(lambda a, b: a & b, [F.col(name).isNull() for name in names[place + 1:]], text.endswith("\r"))
        value = F.when(ends, F.nullif(F.left(text, F.length(text) - 1), F.lit(""))).otherwise(text)
        if isinstance(field.dataType, DateType):
            value = iso_date(value)
        elif not isinstance(field.dataType, StringType):
            value = whole_number(value, field.dataType.simpleString())
        out.append(value.alias(field.name))
    return out


def plain_path(path: Column | str) -> Column:
    """A file's path as its owner wrote it; Spark's metadata escapes some
    characters."""
    return F.url_decode(F.replace(path if isinstance(path, Column) else F.col(path), F.lit("+"), F.lit("%2B")))


def relative_path(path: Column | str, root: str) -> Column:
    """The part of a file URI or path after ``root``."""
    marker = "\\Q" + root.rstrip("/") + "/\\E"
    return F.element_at(F.split(path, marker, -1), -1)


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_drive_days(spark: SparkSession, paths: str | Sequence[str],
                    schema: StructType = DRIVE_DAY_SCHEMA, with_file: bool = True) -> DataFrame:
    """Rows of headered CSV files as the five leading columns by position.
    Each file's first line is skipped, quotes are honoured, blank lines are
    skipped and a trailing carriage return is dropped. A value that does not
    parse becomes null and the row is kept (``PERMISSIVE``). With
    ``with_file``, ``file_path`` names each row's file."""
    df = spark.read.schema(as_written(schema)).options(**LINES_OF_FILES).csv(_paths(paths))
    return _data_rows(df, schema, with_file)


def _data_rows(df: DataFrame, schema: StructType, with_file: bool = True) -> DataFrame:
    path = [plain_path("_metadata.file_path").alias("file_path")] if with_file else []
    return df.select(*path, *leading_values(schema))


def read_data_lines(spark: SparkSession, roots: str | Sequence[str], pattern: str = "*.csv") -> DataFrame:
    """The unparsed lines (column ``line``) of all matching files below
    ``roots``, without each file's first line and blank ones."""
    whole_line = {**LINES_OF_FILES, "sep": "\x01", "quote": "\x00", "escape": "\x00"}
    return (
        spark.read.schema("line string").options(**whole_line)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .csv(_outermost(_paths(roots)))
    )


def read_csv_tree(spark: SparkSession, roots: str | Sequence[str], pattern: str = "*.csv",
                  schema: StructType = DRIVE_DAY_SCHEMA) -> DataFrame:
    """One table from every file under ``roots`` (at any depth) whose name
    matches the case-sensitive glob ``pattern``, parsed like
    :func:`read_drive_days`. A file reached from two overlapping roots is
    read once: roots inside another root are dropped before listing."""
    kept = _outermost(_paths(roots))
    df = (
        spark.read.schema(as_written(schema)).options(**LINES_OF_FILES)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .csv(kept)
    )
    return _data_rows(df, schema)


def _outermost(roots: list[str]) -> list[str]:
    norm = sorted({r.rstrip("/") for r in roots})
    out: list[str] = []
    for r in norm:
        if not any(r == o or r.startswith(o + "/") for o in out):
            out.append(r)
    return out


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], headers: DataFrame | None = None) -> DataFrame:
    """Every column with types inferred from header and values. Files are
    grouped by header layout (``headers`` has ``file_path, header``; when
    omitted, one layout is assumed), each group is read with inference and
    the groups are combined by column name, missing columns as null and
    differing types widened to text."""
    if headers is None:
        return spark.read.options(header=True, inferSchema=True, **CSV_DIALECT).csv(_paths(paths))
    groups = headers.groupBy("header").agg(F.collect_list("file_path").alias("files"))
    frames = [
        spark.read.options(header=True, inferSchema=True, **CSV_DIALECT).csv(row["files"])
        for row in groups.collect()
    ]
    return union_snapshots(frames)


def union_snapshots(frames: Sequence[DataFrame]) -> DataFrame:
    """Appends tables by column name, keeping duplicates and filling missing
    columns with null; a column typed differently in two tables becomes
    text."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to combine")
    types: dict[str, set] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    mixed = {name for name, kinds in types.items() if len(kinds) > 1}
    out = None
    for f in frames:
        cast = f.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in mixed else F.col(f"`{c}`")
                          for c in f.columns])
        out = cast if out is None else out.unionByName(cast, allowMissingColumns=True)
    return out


def name_matches(path_col, pattern: str):
    """True when the last path segment matches the glob ``pattern``."""
    return F.element_at(F.split(path_col, "/", -1), -1).rlike(glob_to_regex(pattern))
