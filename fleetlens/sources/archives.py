"""Zipped quarterly archives of daily CSV files.

An archives DataFrame has ``path`` and ``content`` (the zip bytes), as read
by ``spark.read.format("binaryFile")`` from any file system or stored in a
table. An archive is first cut by its central directory into members that are
still compressed; these are dealt out over all tasks and unpacked there, so one
archive keeps the whole cluster busy. Members are unpacked piece by piece, and
Spark's CSV functions parse their lines.
"""

from __future__ import annotations

import fnmatch
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import has_model, strip_cr, whole_number
from fleetlens.scratch import work_dir
from fleetlens.session import ship_package
from fleetlens.sources.csv_files import union_snapshots
from fleetlens.sources.dialect import CSV_DIALECT, csv_field_count

# Bytes of text unpacked at a time.
PIECE_BYTES = 4 << 20

MEMBER_SCHEMA = "archive string, member string, bytes long, is_folder boolean, is_csv boolean"
PACKED_SCHEMA = "archive string, member string, header string, method int, crc long, packed binary"
LINE_SCHEMA = "archive string, member string, line_no long, line string"
# Members read by default: CSV files at any folder depth.
DEFAULT_MEMBER_GLOB = "*.csv"
FIVE_COLUMNS = "date STRING, serial_number STRING, model STRING, capacity_bytes STRING, failure STRING"


def read_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Zip files as ``path, content`` rows (one row per archive; Spark's
    binary reader caps a single file at 2 GiB)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths) \
        .select("path", "content")


def _directories(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer, zipfile.ZipFile]]:
    """Path, bytes and central directory of every archive."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as directory:
                yield path.as_py(), content.as_buffer(), directory


def zip_member_listing(archives: DataFrame) -> DataFrame:
    """One row per central-directory entry of every archive, folders
    included: member name as stored, uncompressed size, folder and CSV
    flags (``.csv`` suffix, case-sensitive)."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, _, directory in _directories(batches):
            yield pa.RecordBatch.from_pylist([{
                "archive": path, "member": info.filename, "bytes": info.file_size,
                "is_folder": info.is_dir(), "is_csv": info.filename.endswith(".csv"),
            } for info in directory.infolist()], schema=pa.schema([
                ("archive", pa.string()), ("member", pa.string()), ("bytes", pa.int64()), ("is_folder", pa.bool_()), ("is_csv", pa.bool_())]))

    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(entries, MEMBER_SCHEMA)


def packed_members(archives: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """The members whose full name matches ``member_glob``, still compressed
    and dealt out over all tasks: ``archive``, ``member``, ``header`` (the
    first line), ``method``, ``crc`` and ``packed``. Only the first lines are
    unpacked here."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content, directory in _directories(batches):
            for info in directory.infolist():
                if info.is_dir() or not fnmatch.fnmatchcase(info.filename, member_glob):
                    continue
                method = info.compress_type
                if method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED) and not info.flag_bits & 1:
                    names = struct.unpack_from("<HH", content, info.header_offset + 26)
                    packed = content.slice(info.header_offset + 30 + sum(names), info.compress_size)
                else:
                    method, packed = zipfile.ZIP_STORED, directory.read(info)
                header = b""
                for piece in _pieces(method, packed, 16 << 10):
                    header += piece
                    if b"\n" in piece:
                        break
                yield pa.RecordBatch.from_arrays([
                    pa.array([path]), pa.array([info.filename]),
                    pa.array([header.split(b"\n")[0].removesuffix(b"\r").decode("utf-8", "replace")]),
                    pa.array([method], type=pa.int32()), pa.array([info.CRC], type=pa.int64()), pa.array([bytes(packed)], type=pa.binary()),
                ], names=["archive", "member", "header", "method", "crc", "packed"])

    spark = archives.sparkSession
    ship_package(spark)
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.select("path", "content").mapInArrow(cut, PACKED_SCHEMA).repartition(tasks, "archive", "member")


def _pieces(method: int, packed: pa.Buffer | bytes, size: int) -> Iterator[bytes]:
    """The unpacked bytes of a member, at most ``size`` at a time."""
    view = memoryview(packed)
    if method == zipfile.ZIP_STORED:
        for start in range(0, len(view), size):
            yield bytes(view[start:start + size])
        return
    unpacker = zlib.decompressobj(-zlib.MAX_WBITS)
    while not unpacker.eof:
        piece = unpacker.decompress(view, size)
        view = unpacker.unconsumed_tail
        if not piece and not view:
            break
        yield piece


def _split_lines(text: bytes) -> pa.Array:
    """The lines of a text, without their line feeds. Bytes that are not UTF-8
    are replaced."""
    try:
        whole = pa.array([text], type=pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        whole = pa.array([text.decode("utf-8", "replace")])
    return pc.split_pattern(whole, "\n").flatten()


def member_lines(members: DataFrame) -> DataFrame:
    """Every line of :func:`packed_members` as ``archive, member, line_no,
    line``; the line feed is removed, a carriage return is kept. A member
    whose checksum is wrong fails the job."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                archive, member, method, crc = (batch[name][row].as_py() for name in ("archive", "member", "method", "crc"))

                def numbered(lines: pa.Array, first: int) -> pa.RecordBatch:
                    return pa.RecordBatch.from_arrays([
                        pa.repeat(archive, len(lines)), pa.repeat(member, len(lines)),
                        pa.array(range(first, first + len(lines)), type=pa.int64()), lines,
                    ], names=["archive", "member", "line_no", "line"])

                rest, line_no, found = b"", 1, 0
                for piece in _pieces(method, batch["packed"][row].as_buffer(), PIECE_BYTES):
                    found = zlib.crc32(piece, found)
                    whole, feed, tail = piece.rpartition(b"\n")
                    if not feed:
                        rest += tail
                        continue
                    lines = _split_lines(rest + whole)
                    yield numbered(lines, line_no)
                    line_no, rest = line_no + len(lines), tail
                if rest:
                    yield numbered(_split_lines(rest), line_no)
                if found != crc:
                    raise zipfile.BadZipFile(f"wrong checksum: {member} in {archive}")

    return members.select("archive", "member", "method", "crc", "packed").mapInArrow(unpack, LINE_SCHEMA)


def zip_lines(archives: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """Every line of every member whose full name matches ``member_glob``
    (case-sensitive; ``*`` also crosses folders, so ``*.csv`` takes CSV
    members at any depth). Folder entries and other members are skipped."""
    return member_lines(packed_members(archives, member_glob))


def without_headers(lines: DataFrame) -> DataFrame:
    """Data lines: each member's first line dropped, a trailing carriage
    return removed, blank lines skipped."""
    return lines.where(F.col("line_no") > 1).select("archive", "member", strip_cr("line").alias("text")).where(F.col("text") != "")


def zip_data_lines(archives: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """The data lines of the matching members: ``archive, member, text``."""
    return without_headers(zip_lines(archives, member_glob))


def parse_leading_fields(text: Column | str = "text") -> list[Column]:
    """The five leading CSV fields of a line, typed, quotes honoured; a
    value that does not parse is null."""
    r = F.from_csv(text, FIVE_COLUMNS, {"mode": "PERMISSIVE", **CSV_DIALECT})
    date_text = r.getField("date")
    return [
        F.when(date_text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date_text.try_cast("date")).alias("date"),
        r.getField("serial_number").alias("serial_number"),
        r.getField("model").alias("model"),
        whole_number(r.getField("capacity_bytes"), "bigint").alias("capacity_bytes"),
        whole_number(r.getField("failure"), "int").alias("failure"),
    ]


def read_zipped_csv(archives: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """Typed rows of every CSV member: ``archive, member`` and the five
    leading columns by position, one header per member dropped."""
    return zip_data_lines(archives, member_glob).select("archive", "member", *parse_leading_fields("text"))


def read_zipped_csv_files(spark: SparkSession, paths: str | list[str],
                          member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """:func:`read_zipped_csv` over the zip files at ``paths``."""
    return read_zipped_csv(read_archives(spark, paths), member_glob)


def zip_load_count(archives: DataFrame) -> DataFrame:
    """One row: data lines over all CSV members (header and blank lines
    not counted)."""
    return zip_data_lines(archives).agg(F.count(F.lit(1)).alias("rows"))


def zip_model_counts(archives: DataFrame) -> DataFrame:
    """Rows per model (third field by position; null and empty as one null
    group) over the data lines of every CSV member."""
    rows = read_zipped_csv(archives)
    model = F.when(has_model("model"), F.col("model"))
    return rows.groupBy(model.alias("model")).agg(F.count(F.lit(1)).alias("rows"))


def zip_union_load(archives: DataFrame, work_path: str | None = None) -> DataFrame:
    """Every CSV member loaded into one wide table aligned by column name,
    with column types inferred from the header and all values. Header
    layouts are few. Members are written once, still compressed, under
    ``work_path`` (default: a fresh folder of the session's checkpoint
    root). Each layout's members are then unpacked once into text, of which
    Spark's CSV reader infers the types. The layouts are combined by name,
    missing columns as null."""
    spark = archives.sparkSession
    root = work_path or work_dir(spark, "zip-layouts")
    packed_members(archives).write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")
    frames = []
    for number, row in enumerate(members.select("header").distinct().collect()):
        names = row["header"].split(",")
        # Short lines are filled up to the header's width, which the reader
        # takes from the first line it sees.
        missing = F.greatest(F.lit(len(names)) - csv_field_count("text"), F.lit(0))
        lines = without_headers(member_lines(members.where(F.col("header") == row["header"])))
        lines.select(F.concat("text", F.repeat(F.lit(","), missing))).write.text(f"{root}/layout-{number}")
        read = spark.read.options(inferSchema=True, mode="PERMISSIVE", **CSV_DIALECT).csv(f"{root}/layout-{number}")
        if read.columns:
            frames.append(read.toDF(*names))
    if not frames:
        return spark.createDataFrame([], "model string")
    return union_snapshots(frames)
