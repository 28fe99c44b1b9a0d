"""CSV files, zip archives, listings and written reports."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from fleetlens.sinks.report_files import read_report, write_report
from fleetlens.sources import archives, csv_files, listing
from fleetlens.sources import lines as line_ops

SMART = [f"smart_{n}_{k}" for n in range(1, 94) for k in ("normalized", "raw")]
WIDE_HEADER = ",".join(["date", "serial_number", "model", "capacity_bytes", "failure", "datacenter",
                        "cluster_id", "vault_id", "pod_id", "pod_slot_num", "is_legacy_format", *SMART])


def wide(*fields):
    """A made-up 197-field data line with the given leading fields."""
    return ",".join(list(fields) + [""] * (197 - len(fields)))


def write_file(path, lines, end="\r\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("".join(line + end for line in lines))


def test_wide_crlf_file(spark, scratch):
    # Made-up file: a quoted comma, a non-numeric capacity, a blank line, a
    # slash-written date and a repeated header.
    path = os.path.join(scratch, "q3_2025", "data_Q3_2025", "2025-07-01.csv")
    write_file(path, [
        WIDE_HEADER,
        wide("2025-07-01", "S1", '"ST, 8"', "8000", "1"),
        "",
        wide("2025-07-01", "S2", "WDC W", "lots", "0"),
        wide("2025/07/01", "S3", "", "-1", ""),
        WIDE_HEADER,
    ])
    rows = csv_files.read_drive_days(spark, path, with_file=False).collect()
    assert len(rows) == 4
    r = [tuple(x) for x in rows]
    assert r[0][1:] == ("S1", "ST, 8", 8000, 1) and str(r[0][0]) == "2025-07-01"
    assert r[1][1:] == ("S2", "WDC W", None, 0)
    assert r[2] == (None, "S3", None, -1, None)
    assert r[3][2] == "model" and r[3][0] is None


def test_csv_tree_reads_overlapping_roots_once(spark, scratch):
    write_file(os.path.join(scratch, "a", "q1_2026", "d", "2026-01-01.csv"),
               ["date,serial_number,model,capacity_bytes,failure", "2026-01-01,S1,ST1,1,0"])
    write_file(os.path.join(scratch, "a", "q1_2026", "d", "notes.txt"), ["hello"])
    roots = [os.path.join(scratch, "a"), os.path.join(scratch, "a", "q1_2026")]
    rows = csv_files.read_csv_tree(spark, roots, "*.csv").collect()
    assert len(rows) == 1 and rows[0]["file_path"].endswith("2026-01-01.csv")


def test_lines_align_by_header_name(spark):
    # Made-up files whose headers differ in order and presence.
    rows = [
        ("f1.csv", 1, "date,serial_number,model,capacity_bytes,failure,datacenter\r"),
        ("f1.csv", 2, '2025-07-01,S1,"A,B",10,1,dc1\r'),
        ("f2.csv", 1, "serial_number,date,model,capacity_bytes,failure"),
        ("f2.csv", 2, "S2,2025-07-02,M2,x,0"),
        ("f2.csv", 3, ""),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = {r["serial_number"]: r for r in line_ops.align_lines_by_header(lines).collect()}
    assert set(got) == {"S1", "S2"}
    assert got["S1"]["model"] == "A,B" and got["S1"]["datacenter"] == "dc1" and got["S1"]["capacity_bytes"] == 10
    assert str(got["S2"]["date"]) == "2025-07-02" and got["S2"]["capacity_bytes"] is None
    assert got["S2"]["datacenter"] is None and got["S2"]["cluster_id"] is None
    malformed = line_ops.malformed_csv_lines(lines).collect()
    assert malformed == []


def test_union_by_name_widens_mixed_types(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("2", 5)], "id string, extra int")
    rows = {tuple(r) for r in csv_files.union_snapshots([a, b]).collect()}
    assert rows == {("1", "x", None), ("2", None, 5)}


def make_zip(path):
    """Writes a made-up archive: two daily members (one nested deeper), a
    header-only member, a folder entry and a non-CSV note."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("data_Q1_2026/", "")
        zf.writestr("data_Q1_2026/2026-01-01.csv",
                    "date,serial_number,model,capacity_bytes,failure\r\n"
                    "2026-01-01,S1,ST1,10,1\r\n\r\n2026-01-01,S2,\"W,X\",20,0\r\n")
        zf.writestr("data_Q1_2026/deeper/2026-01-02.csv",
                    "date,serial_number,model,capacity_bytes,failure\r\n2026-01-02,S3,ST1,10,0\r\n")
        zf.writestr("data_Q1_2026/2026-01-03.csv", "date,serial_number,model,capacity_bytes,failure\r\n")
        zf.writestr("README.txt", "not csv\n")
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_zip_archives(spark, scratch):
    make_zip(os.path.join(scratch, "q1.zip"))
    arch = archives.read_archives(spark, scratch)
    members = {r["member"]: r for r in archives.zip_member_listing(arch).collect()}
    assert len(members) == 5 and members["data_Q1_2026/"]["is_folder"] and not members["README.txt"]["is_csv"]
    rows = archives.read_zipped_csv(arch).collect()
    assert sorted(r["serial_number"] for r in rows) == ["S1", "S2", "S3"]
    assert archives.zip_load_count(arch).first()["rows"] == 3
    counts = {r["model"]: r["rows"] for r in archives.zip_model_counts(arch).collect()}
    assert counts == {"ST1": 2, "W,X": 1}


def test_listing_sizes(spark):
    # Made-up listing: markers, a hidden checksum, an empty file, a file
    # outside every root and one in a folder too deep for the default.
    files = [
        ("/m/r/q3_2025/data/a.csv", 100), ("/m/r/q3_2025/data/b.csv", 50),
        ("/m/r/q3_2025/data/_SUCCESS", 0), ("/m/r/q3_2025/data/.a.csv.crc", 8),
        ("/m/r/q3_2025/data/deep/x/c.csv", 1), ("/m/r/q3_2025/empty.csv", 0),
        ("/m/r/q1_2026/d.CSV", 7), ("/m/r/other.txt", 1000),
    ]
    df = spark.createDataFrame(files, "path string, length long")
    sizes = {r["root"]: r["bytes"] for r in listing.dataset_sizes(df).collect()}
    assert sizes == {"/m/r/q3_2025": 159, "/m/r/q1_2026": 7}
    dirs = [tuple(r) for r in listing.directory_sizes(df, 2).collect()]
    assert dirs == [("/m/r/q3_2025/data/deep", 1), ("/m/r/q1_2026", 7),
                    ("/m/r/q3_2025", 159), ("/m/r/q3_2025/data", 159)]
    assert listing.file_count(df).first()["files"] == 4
    assert listing.file_count(df, "*.CSV").first()["files"] == 1


def test_write_report_overwrites_one_file(spark, scratch):
    out = os.path.join(scratch, "report")
    first = spark.createDataFrame([(2, "b", None), (1, "a", 0.1)], "afr_rank int, model string, v double")
    write_report(first, out, order_by=("afr_rank", "model"))
    second = spark.createDataFrame([(3, "c", 1.5), (1, "z", None), (1, "y", 2.0)], "afr_rank int, model string, v double")
    write_report(second, out, order_by=("afr_rank", "model"))
    data = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(data) == 1
    with open(os.path.join(out, data[0])) as fh:
        text = fh.read().splitlines()
    assert text[0] == "afr_rank,model,v"
    assert text[1:] == ["1,y,2.0", "1,z,", "3,c,1.5"]
    back = [tuple(r) for r in read_report(spark, out, second.schema).collect()]
    assert back == [(1, "y", 2.0), (1, "z", None), (3, "c", 1.5)]


def test_stray_headers_and_counts(spark):
    # Made-up lines with a repeated header and a blank line.
    rows = [("f", 1, "h1,h2\r"), ("f", 2, "1,2\r"), ("f", 3, "h1,h2\r"), ("f", 4, "\r"), ("g", 1, "h1,h2")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    assert [tuple(r) for r in line_ops.stray_header_lines(lines).collect()] == [("f", 3)]
    assert tuple(line_ops.text_row_count(lines).first()) == (3, 1, 1)
    groups = {r["header"]: (r["columns"], r["files"]) for r in line_ops.header_groups(lines).collect()}
    assert groups == {"h1,h2": (2, 2)}
    cols = line_ops.schema_columns(line_ops.file_headers(lines)).where(F.col("file_path") == "g").collect()
    assert [(r["position"], r["name"]) for r in cols] == [(1, "h1"), (2, "h2")]


def test_members_are_cut_and_unpacked_apart(spark, scratch, monkeypatch):
    # Made-up members in every way of packing, read a few bytes at a time.
    monkeypatch.setattr(archives, "PIECE_BYTES", 7)
    texts = {"a.csv": "h1,h2\r\n1,é\r\n\n2,x\ry", "b.csv": "", "c.csv": "h\n", "d.csv": "\n" * 5, "e.csv": "long " * 9000}
    with zipfile.ZipFile(os.path.join(scratch, "all.zip"), "w") as zf:
        for method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2):
            for name, text in texts.items():
                zf.writestr(f"{method}/{name}", text, compress_type=method)
        zf.writestr("bad.csv", b"h\n\xff\n")
    packed = archives.packed_members(archives.read_archives(spark, scratch))
    assert packed.rdd.getNumPartitions() >= 4
    assert packed.select(F.spark_partition_id()).distinct().count() > 1
    headers = {r["member"]: r["header"] for r in packed.select("member", "header").collect()}
    found = {name: {} for name in headers}
    for r in archives.member_lines(packed).collect():
        found[r["member"]][r["line_no"]] = r["line"]
    for name, lines in found.items():
        text = texts.get(name.split("/")[-1], "h\n\ufffd\n")
        want = text.removesuffix("\n").split("\n") if text else []
        assert lines == dict(enumerate(want, 1))
        assert headers[name] == text.split("\n")[0].removesuffix("\r")


def test_zipped_equals_unzipped(spark, scratch):
    # Made-up daily files, written both as plain files and inside one archive.
    days = {
        "data_Q3_2025/2025-07-01.csv": [WIDE_HEADER, wide("2025-07-01", "S1", '"ST, 8"', "8000", "1"),
                                        "", wide("2025-07-01", "S2", "WDC W", "x", "0")],
        "data_Q3_2025/more/2025-07-02.csv": [WIDE_HEADER, wide("2025-07-02", "S3", "", "-1", ""), WIDE_HEADER],
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, lines in days.items():
            write_file(os.path.join(scratch, "plain", name), lines)
            zf.writestr(name, "".join(line + "\r\n" for line in lines))
    os.makedirs(os.path.join(scratch, "zips"))
    with open(os.path.join(scratch, "zips", "q3.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    plain = csv_files.read_csv_tree(spark, os.path.join(scratch, "plain")).drop("file_path")
    zipped = archives.read_zipped_csv(archives.read_archives(spark, os.path.join(scratch, "zips")))
    a = sorted((tuple(r) for r in plain.collect()), key=repr)
    b = sorted((tuple(r) for r in zipped.drop("archive", "member").collect()), key=repr)
    assert a == b and len(a) == 4


def test_headers_read_from_files(spark, scratch):
    write_file(os.path.join(scratch, "q1_2026", "a.csv"), ["h1,h2", "1,2"])
    write_file(os.path.join(scratch, "q1_2026", "b.csv"), ["h2,h1"], end="\n")
    listed = listing.list_files(spark, scratch)
    got = {os.path.basename(r["file_path"]): r["header"] for r in line_ops.read_file_headers(listed).collect()}
    assert got == {"a.csv": "h1,h2", "b.csv": "h2,h1"}
    lines = line_ops.read_text_lines(spark, os.path.join(scratch, "q1_2026", "*.csv"), root=scratch)
    assert {tuple(r) for r in lines.collect()} == {("q1_2026/a.csv", 1, "h1,h2\r"), ("q1_2026/a.csv", 2, "1,2\r"),
                                                   ("q1_2026/b.csv", 1, "h2,h1")}


def test_zip_member_glob(spark, scratch):
    make_zip(os.path.join(scratch, "q1.zip"))
    rows = archives.read_zipped_csv_files(spark, scratch, member_glob="data_Q1_2026/deeper/*.csv").collect()
    assert [r["serial_number"] for r in rows] == ["S3"]
