"""WARC records of web pages, and a Merkle audit of archive replicas.

The digests of an archive's records are combined by ranges of their offsets,
and ranges by larger ranges, up to one root per archive. Two replicas are
compared from the roots down: only below ranges that differ are smaller ranges
looked at, until the damaged records are found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORDS_PER_ARCHIVE = 5_000
# Bytes of the smallest ranges, and how many ranges make a larger one.
RANGE_BYTES = 1 << 18
FANOUT = 16


def warc_records(pages: DataFrame, archives: int | None = None) -> DataFrame:
    """One WARC resource record per page, placed in archives: ``archive``,
    ``offset``, ``page_id`` and ``record`` (the record as in a WARC file).

    Null addresses and pages count as empty. ``archives`` defaults to one per
    ``RECORDS_PER_ARCHIVE`` pages.
    """
    archives = archives or pages.count() // RECORDS_PER_ARCHIVE + 1
    html = F.coalesce("html", F.lit(""))
    digest = F.sha2(html.cast("binary"), 256)
    urn = F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:uuid:"), urn, F.lit(">\r\nWARC-Block-Digest: sha256:"), digest,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n"),
    )
    # Pages without a number are spread by their content.
    place = F.when(F.col("page_id").isNotNull(), F.xxhash64("page_id")).otherwise(F.xxhash64("record"))
    row = F.sha2(F.concat_ws(" ", F.col("page_id").cast("string"), "record").cast("binary"), 256)
    rows = pages.select("page_id", record.alias("record")).select(
        F.pmod(place, F.lit(archives)).cast("int").alias("archive"), "page_id", "record", row.alias("_row")
    )
    # Only lengths are shuffled to find the offsets. Equal rows share a list of
    # offsets, and each takes its own from it.
    before = Window.partitionBy("archive").orderBy("page_id", "_row").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.select("archive", "page_id", "_row", F.octet_length("record").alias("_size")).select(
        "_row", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    ).groupBy("_row").agg(F.collect_list("_offset").alias("_offsets"))
    numbered = rows.withColumn("_number", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))
    return numbered.join(offsets, "_row").select(
        "archive", F.sort_array("_offsets")[F.col("_number") - 1].alias("offset"), "page_id", "record"
    )


def record_digests(records: DataFrame) -> DataFrame:
    """The leaves of the trees: ``archive``, ``offset`` and ``digest``."""
    return records.select("archive", "offset", F.sha2(F.col("record").cast("binary"), 256).alias("digest"))


def _ranges(nodes: DataFrame, place: str, width: int) -> DataFrame:
    """Combines digests by ranges of ``width`` places, in order."""
    parts = F.array_sort(F.collect_list(F.struct(place, "digest")))
    joined = F.array_join(F.transform(parts, lambda part: F.concat_ws(":", part[place], part["digest"])), ",")
    return nodes.groupBy("archive", F.floor(F.col(place) / width).alias("range")).agg(
        F.sha2(joined.cast("binary"), 256).alias("digest")
    )


def _differing(left: DataFrame, right: DataFrame, place: str) -> DataFrame:
    both = left.join(right.withColumnRenamed("digest", "other"), ["archive", place], "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("other")))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which a replica differs from the original: ``archive``,
    ``offset``, both digests (null if missing) and ``status``: altered,
    missing or extra. Both inputs are those of ``record_digests``."""
    sides = [[rows.checkpoint()] for rows in (original, replica)]
    last = max(rows.agg(F.max("offset")).first()[0] or 0 for (rows,) in sides)
    levels, ranges = 1, last // RANGE_BYTES
    while ranges:
        levels, ranges = levels + 1, ranges // FANOUT
    for side in sides:
        side.append(_ranges(side[0], "offset", RANGE_BYTES).checkpoint())
        for _ in range(levels - 1):
            side.append(_ranges(side[-1], "range", FANOUT).checkpoint())
    suspects = _differing(sides[0][-1], sides[1][-1], "range").select("archive", "range")
    for level in range(levels - 1, -1, -1):
        place, width = ("range", FANOUT) if level else ("offset", RANGE_BYTES)
        above = suspects.withColumnRenamed("range", "_above")
        below = [
            side[level].withColumn("_above", F.floor(F.col(place) / width)).join(above, ["archive", "_above"], "left_semi").drop("_above")
            for side in sides
        ]
        found = _differing(*below, place)
        suspects = found.select("archive", place)
    status = F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("altered")
    return found.select("archive", "offset", F.col("digest").alias("original"), F.col("other").alias("replica"), status.alias("status"))
