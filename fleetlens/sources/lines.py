"""Operators on raw text lines of the daily CSV files.

A lines table has ``file_path``, ``line_no`` (1-based) and ``line`` (the
text without its line feed; a carriage return may remain). Line 1 of each
file is its header. Each line meets its file's header through a narrow
per-file key (the header's fingerprint and field count, or its layout id),
broadcast while the number of files is under a counted bound and
shuffle-joined beyond it; the header texts themselves are never joined to the
lines. Splitting and CSV parsing use Spark's own functions (``split``,
``from_csv``) on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import iso_date, strip_cr, whole_number
from fleetlens.sources.dialect import CSV_DIALECT, csv_field_count

# Fifth comma-separated field equal to 1: the failure flag of a data line.
FAILURE_LINE_PATTERN = "^[^,]*,[^,]*,[^,]*,[^,]*,1,"
# The same test, also accepting the flag at the end of the line.
FAILURE_FIELD_PATTERN = "^[^,]*,[^,]*,[^,]*,[^,]*,1(,|\r|$)"

# Columns aligned by header name in :func:`align_lines_by_header`, with types.
ALIGNED_COLUMNS = (
    ("date", "date"), ("serial_number", "string"), ("model", "string"),
    ("capacity_bytes", "bigint"), ("failure", "int"), ("datacenter", "string"),
    ("cluster_id", "int"), ("vault_id", "int"), ("pod_id", "int"),
    ("pod_slot_num", "int"), ("is_legacy_format", "int"),
)


def read_text_lines(spark, paths, root: str | None = None) -> DataFrame:
    """Reads text files into a lines table (``file_path``, 1-based
    ``line_no``, ``line`` without its line feed; a carriage return stays).
    Each file is read whole by one task and split on the JVM, so line
    numbers are exact; daily files are far below the 2 GiB row limit. With
    ``root``, ``file_path`` is made relative to it."""
    files = spark.read.text(paths if isinstance(paths, list) else [paths], wholetext=True)
    path = F.col("_metadata.file_path")
    if root:
        path = F.element_at(F.split(path, "\\Q" + root.rstrip("/") + "/\\E", -1), -1)
    parts = F.split(F.col("value"), "\n", -1)
    body = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(path.alias("file_path"), F.posexplode(body).alias("pos", "line")).select(
        "file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _first_lines(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for path in pdf["path"]:
            local = path[len("file:"):] if path.startswith("file:") else path
            with open(local, "rb") as fh:
                first = fh.readline()
            text = first.decode("utf-8", errors="replace").rstrip("\n")
            out.append((path, text[:-1] if text.endswith("\r") else text))
        yield pd.DataFrame(out, columns=["file_path", "header"])


def read_file_headers(files: DataFrame) -> DataFrame:
    """The header line (carriage return removed) of every file in a
    listing (``path`` column) on a file system every executor mounts. Each
    task opens its share of the files and reads one line of each, so the
    file bodies are never read."""
    from fleetlens.session import ship_package

    ship_package(files.sparkSession)
    spread = files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(_first_lines, "file_path string, header string")


def file_headers(lines: DataFrame) -> DataFrame:
    """The header (line 1, one trailing carriage return removed) of every
    file; a file holding only its header still has a row."""
    return lines.where(F.col("line_no") == 1).select("file_path", strip_cr("line").alias("header"))


def schema_columns(headers: DataFrame) -> DataFrame:
    """One row per file and header field: 1-based position and the name as
    written (split at every comma, nothing trimmed)."""
    return headers.select(
        "file_path", F.posexplode(F.split("header", ",", -1)).alias("pos", "name")
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("position"), "name")


def header_groups(lines: DataFrame) -> DataFrame:
    """Distinct header texts with their number of fields and of files."""
    return (
        file_headers(lines).groupBy("header")
        .agg(F.count(F.lit(1)).alias("files"))
        .select("header", F.size(F.split("header", ",", -1)).cast("int").alias("columns"), "files")
    )


def _fingerprint(text):
    """Length and two independent hashes of a text: equal fingerprints mean
    equal texts except with probability around 2**-96 per comparison."""
    return F.struct(F.length(text).alias("n"), F.xxhash64(text).alias("h1"), F.hash(text).alias("h2"))


def header_keys(lines: DataFrame) -> DataFrame:
    """One narrow row per file: its header's fingerprint and field count
    (no header text), small enough to broadcast for very many files."""
    return file_headers(lines).select(
        "file_path",
        _fingerprint(F.col("header")).alias("header_fp"),
        F.size(F.split("header", ",", -1)).cast("int").alias("expected"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's first, carriage return removed, with the
    file's header fingerprint and field count attached. The per-file keys
    are narrow; adaptive execution broadcasts them while their measured size
    allows it."""
    body = lines.where(F.col("line_no") > 1).select("file_path", "line_no", strip_cr("line").alias("text"))
    return body.join(header_keys(lines), "file_path", "left")


def stray_header_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 equal to their file's header (exact text, trailing
    carriage returns removed), found by fingerprint: same length and both
    hashes equal."""
    joined = data_lines(lines)
    return joined.where(_fingerprint(F.col("text")) == F.col("header_fp")).select("file_path", "line_no")


def malformed_csv_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines whose CSV field count differs from the number of
    fields in their file's header."""
    joined = data_lines(lines).where(F.col("text") != "")
    return joined.select(
        "file_path", "line_no",
        csv_field_count(F.col("text")).cast("int").alias("fields"),
        "expected",
    ).where(F.col("fields") != F.col("expected"))


def text_row_count(lines: DataFrame) -> DataFrame:
    """One row: lines after each file's first, the blank ones, and the ones
    repeating their file's header."""
    joined = data_lines(lines)
    return joined.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("text") == "").alias("blank_lines"),
        F.count_if(_fingerprint(F.col("text")) == F.col("header_fp")).alias("header_repeats"),
    )


def failure_count_regex(lines: DataFrame) -> DataFrame:
    """One row: data lines whose fifth comma-separated field (quotes
    ignored) is exactly 1. Counted per task and summed, like a per-file
    count; header lines never count."""
    hits = lines.where((F.col("line_no") > 1) & F.col("line").rlike(FAILURE_FIELD_PATTERN))
    return hits.agg(F.count(F.lit(1)).alias("failures"))


def matching_lines(lines: DataFrame, pattern: str = FAILURE_LINE_PATTERN) -> DataFrame:
    """Lines, header lines included, whose text contains a match of the
    regular expression ``pattern`` (case-sensitive, quoting ignored)."""
    return lines.where(F.col("line").rlike(pattern)).select("file_path", "line_no", "line")


def _all_fields(text: str, width: int) -> Column:
    """The first ``width`` CSV fields of a line as an array. The line is parsed
    once, however often later steps mention a field."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.array(F.from_csv(text, schema, {"mode": "PERMISSIVE", **CSV_DIALECT}))
    return F.transform(parsed, lambda row: F.array(*[row[f"c{i}"] for i in range(width)]))[0]


def header_layouts(lines: DataFrame) -> DataFrame:
    """Distinct header layouts: ``layout`` (a 64-bit id of the header text)
    and the field names. Layouts are few, whatever the number of files."""
    return file_headers(lines).select("header").distinct().select(
        F.xxhash64("header").alias("layout"), F.split("header", ",", -1).alias("_names"))


def align_lines_by_header(lines: DataFrame, columns=ALIGNED_COLUMNS) -> DataFrame:
    """Parses every non-empty data line as CSV and takes each output column
    from the field under the same name in that file's header; a name absent
    from the header gives null. Files whose columns differ in order or
    presence line up by name, in one pass over the lines: each line meets a
    narrow per-file layout id, then the few layouts' field names."""
    spark = lines.sparkSession
    found = file_headers(lines).select(F.xxhash64("header").alias("layout"), "header").distinct().collect()
    # The few layouts become a small local table, so the query itself reads
    # the lines only for the bodies and the per-file layout ids.
    layouts = spark.createDataFrame([(r["layout"], r["header"].split(",")) for r in found],
                                    "layout long, _names array<string>")
    width = max([len(r["header"].split(",")) for r in found] or [1])
    file_layout = file_headers(lines).select("file_path", F.xxhash64("header").alias("layout"))
    body = lines.where(F.col("line_no") > 1).select("file_path", "line_no", strip_cr("line").alias("text")) \
        .where(F.col("text") != "")
    joined = body.join(file_layout, "file_path", "left") \
        .join(layouts, "layout", "left")
    parsed = joined.select("file_path", "line_no", _all_fields("text", width).alias("_fields"), "_names")
    out = [F.col("file_path"), F.col("line_no")]
    for name, kind in columns:
        pos = F.array_position("_names", F.lit(name))
        raw = F.when(pos > 0, F.try_element_at("_fields", pos.cast("int")))
        if kind == "date":
            value = F.when(raw.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), raw.try_cast("date"))
        elif kind == "string":
            value = raw
        else:
            value = whole_number(raw, kind)
        out.append(value.alias(name))
    return parsed.select(*out)


def _counter_places(lines: DataFrame) -> DataFrame:
    """Where each header layout has its health counters: ``layout``, ``names``
    and ``counters``, an array of (counter, normalized, raw) with the 0-based
    places of the two columns. One row per layout."""
    layouts = header_layouts(lines)
    fields = layouts.select("layout", F.posexplode("_names").alias("place", "name"))
    found = fields.select(
        "layout", "place",
        F.regexp_extract("name", "^smart_([0-9]{1,9})_(normalized|raw)$", 1).try_cast("int").alias("counter"),
        F.regexp_extract("name", "^smart_([0-9]{1,9})_(normalized|raw)$", 2).alias("kind"),
    ).where("counter IS NOT NULL")
    each = found.groupBy("layout", "counter").agg(*[
        F.min(F.when(F.col("kind") == kind, F.col("place"))).alias(kind) for kind in ("normalized", "raw")])
    return each.groupBy("layout").agg(F.collect_list(F.struct("counter", "normalized", "raw")).alias("counters")).join(
        layouts.withColumnRenamed("_names", "names"), "layout")


def health_readings(lines: DataFrame) -> DataFrame:
    """One row per data line and health counter with a value: ``file_path``,
    ``line_no``, ``date``, ``serial_number``, ``counter``, ``normalized`` and
    ``raw``. Counters are taken from each file's header, so a new one needs no
    change here. Values that are no 64-bit integers are null, and so are an
    invalid date and an empty serial number.

    Each line meets its file's layout, and through it the places of the counters.
    Layouts are few, whatever the number of files."""
    places = _counter_places(lines)
    width = lines.where(F.col("line_no") == 1).agg(F.max(F.size(F.split("line", ",", -1)))).first()[0] or 1
    layout_of = file_headers(lines).select("file_path", F.xxhash64("header").alias("layout"))
    body = lines.where(F.col("line_no") > 1).select("file_path", "line_no", strip_cr("line").alias("text")).where(F.col("text") != "")
    parsed = body.join(layout_of, "file_path").join(places, "layout").select(
        "file_path", "line_no", "names", "counters", _all_fields("text", width).alias("fields"))

    def named(name: str):
        return F.try_element_at("fields", F.nullif(F.array_position("names", F.lit(name)), F.lit(0)).cast("int"))

    readings = F.transform("counters", lambda c: F.struct(
        c["counter"].alias("counter"),
        *[F.get("fields", c[kind]).try_cast("bigint").alias(kind) for kind in ("normalized", "raw")]))
    return parsed.select(
        "file_path", "line_no", iso_date(named("date")).alias("date"), named("serial_number").alias("serial_number"),
        F.inline(F.filter(readings, lambda r: r["normalized"].isNotNull() | r["raw"].isNotNull())),
    )
