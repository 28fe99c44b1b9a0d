"""One CSV dialect for files, archives, text lines and written reports."""

import io
import zipfile

from fleetlens.operators import quality
from fleetlens.sinks.report_files import read_report, write_report
from fleetlens.sources.archives import read_zipped_csv, zip_union_load
from fleetlens.sources.csv_files import read_drive_days
from fleetlens.sources.lines import align_lines_by_header
from fleetlens.streaming.running import daily_failures

HEADER = "date,serial_number,model,capacity_bytes,failure,note"
# Invented rows: a doubled quote with a comma, and two carriage returns.
ROWS = ['2025-07-01,S1,"ST ""A"", X",10,1,n', "2025-07-01,S2,ST B,20,0,n\r\r"]
EXPECTED = [("S1", 'ST "A", X', 10, 1), ("S2", "ST B", 20, 0)]


def _rows(df):
    return sorted(tuple(r) for r in df.select("serial_number", "model", "capacity_bytes", "failure").collect())


def _archive(spark, text):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as zf:
        zf.writestr("data/2025-07-01.csv", text)
    return spark.createDataFrame([("a.zip", bytearray(content.getvalue()))], "path string, content binary")


def test_doubled_quotes_in_files_archives_and_lines(spark, tmp_path):
    text = "\n".join([HEADER, *ROWS]) + "\n"
    (tmp_path / "2025-07-01.csv").write_text(text.replace("\r\r", "\r"), newline="")
    assert _rows(read_drive_days(spark, str(tmp_path))) == EXPECTED
    assert _rows(read_zipped_csv(_archive(spark, text))) == EXPECTED
    lines = spark.createDataFrame(
        [("f", no, line) for no, line in enumerate([HEADER, *ROWS], 1)], "file_path string, line_no long, line string")
    assert _rows(align_lines_by_header(lines)) == EXPECTED


def test_report_keeps_padding_and_quotes(spark, tmp_path):
    rows = [("ST1 ", 1), (' "x", y', 2)]
    path = write_report(spark.createDataFrame(rows, "model string, n int"), str(tmp_path / "out"), ["n"])
    assert [tuple(r) for r in read_report(spark, path, "model string, n int").collect()] == rows


def test_layout_with_short_first_line_loads(spark, tmp_path):
    loaded = zip_union_load(_archive(spark, "a,b,c\n1,2\n3,4,5\n"), str(tmp_path / "work"))
    assert sorted(((r.a, r.b, r.c) for r in loaded.collect()), key=str) == [(1, 2, None), (3, 4, 5)]


def test_clean_and_quarantined_rows_make_the_input(spark, tmp_path):
    df = spark.createDataFrame([(1, "true"), (2, "false")], "id int, valid string")
    df.withColumn("broken_rules", df.valid).write.partitionBy("valid").parquet(str(tmp_path / "v"))
    assert [r.id for r in quality.clean_rows(spark, str(tmp_path / "v")).collect()] == [1]
    assert [r.id for r in quality.quarantined_rows(spark, str(tmp_path / "v")).collect()] == [2]


def test_days_are_right_west_of_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2025-07-01", 1), ("2025-07-20", 0)], "date string, failure int")
        df.write.parquet(str(tmp_path / "in"))
        daily_failures(spark, str(tmp_path / "in"), df.schema, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
        assert [str(r.date) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == ["2025-07-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
