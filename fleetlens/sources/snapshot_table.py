"""A typed table of snapshot rows, converted once from the zipped archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import iso_date, whole_number
from fleetlens.scratch import work_dir
from fleetlens.sinks.parts import PartsTable
from fleetlens.sources.archives import member_lines, packed_members, read_archives, without_headers
from fleetlens.sources.csv_files import relative_path
from fleetlens.sources.dialect import CSV_DIALECT

LEADING = {"date": iso_date, "serial_number": F.col, "model": F.col,
           "capacity_bytes": lambda c: whole_number(c, "bigint"), "failure": lambda c: whole_number(c, "int")}


def column_names(header: str) -> list[str]:
    """Names for a header's fields: the five leading ones by position, the others
    as written. A name that occurs again gets a number."""
    names: list[str] = []
    taken = {"archive", "member", "load"}
    for place, written in enumerate(header.split(",")):
        name = list(LEADING)[place] if place < len(LEADING) else written or "unnamed"
        number = 2
        while name.lower() in taken:
            name, number = f"{written or 'unnamed'}_{number}", number + 1
        taken.add(name.lower())
        names.append(name)
    return names


def _typed(lines: DataFrame, header: str) -> DataFrame:
    """The data lines of members with the same header, one column per field.
    Health counters are numbers, other columns after the fifth are text."""
    names = column_names(header)
    names += list(LEADING)[len(names):]
    fields = F.from_csv("text", ", ".join(f"c{i} STRING" for i in range(len(names))), {"mode": "PERMISSIVE", **CSV_DIALECT})
    parsed = lines.select("archive", "member", fields.alias("f")).select("archive", "member", "f.*")

    def value(place: int, name: str) -> Column:
        field = f"c{place}"
        if name in LEADING:
            return LEADING[name](field)
        return F.col(field).try_cast("bigint") if name.startswith("smart_") else F.col(field)

    return parsed.select("archive", "member", *[value(i, name).alias(name) for i, name in enumerate(names)])


def snapshot_table(spark: SparkSession, folder: str) -> PartsTable:
    """The table in ``folder``: its ``rows()`` are stored by ``date``, so a report
    on some days reads only those."""
    return PartsTable(spark, folder, "archive", ["date"])


def load_archives(spark: SparkSession, paths: str | list[str], folder: str, root: str) -> DataFrame:
    """Takes the zip files at ``paths``, on any file system, into the table in
    ``folder`` and returns its rows: ``archive`` (the path below ``root``), ``member``,
    the five leading columns and every further column of the headers by name. An
    archive loaded before is replaced."""
    archives = read_archives(spark, paths).withColumn("path", relative_path("path", root))
    scratch = work_dir(spark, "archive-members")
    packed_members(archives).write.parquet(scratch)
    members = spark.read.parquet(scratch)
    rows = None
    for found in members.select("header").distinct().collect():
        lines = without_headers(member_lines(members.where(F.col("header") == found["header"])))
        part = _typed(lines, found["header"])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    if rows is None:
        rows = _typed(without_headers(member_lines(members)), "")
    snapshots = snapshot_table(spark, folder)
    snapshots.replace(rows, parts=archives.select(F.col("path").alias("archive")))
    return snapshots.rows()
