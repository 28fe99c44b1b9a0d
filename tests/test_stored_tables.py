"""Tables that are replaced in parts or as a whole, and what is stored in them."""

import io
import os
import zipfile

import pytest
from fleetlens.sources import csv_files, listing
from fleetlens.sources.archives import read_zipped_csv
from fleetlens.sources.snapshot_table import column_names, load_archives


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def write_zip(path, members):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    with open(path, "wb") as file:
        file.write(content.getvalue())


def test_archives_load_once_however_often(spark, scratch):
    # Made-up snapshots of two layouts; the second version of q1 lacks a day.
    head = "date,serial_number,model,capacity_bytes,failure"
    first = {"a.csv": f"{head},smart_5_raw,site\r\n2026-01-01,S1,ST,5,1,7,x\r\n2026-01-02,S1,ST,5,0,,\r\n",
             "b.csv": f"{head},smart_900_raw\n2026-01-03,S2,\"W,X\",6,0,12\nno date,S3,,x,\n"}
    write_zip(f"{scratch}/q1.zip", first)
    write_zip(f"{scratch}/q2.zip", {"c.csv": f"{head}\n2026-01-01,S9,ST,5,0\n", "empty.csv": f"{head}\n"})
    table = f"{scratch}/table"
    load_archives(spark, scratch, table, scratch)
    rows = load_archives(spark, f"{scratch}/q1.zip", table, scratch)
    assert rows_of(rows.select("archive", "serial_number", "model", "smart_5_raw", "site", "smart_900_raw")) == sorted([
        ("q1.zip", "S1", "ST", 7, "x", None), ("q1.zip", "S1", "ST", None, None, None), ("q1.zip", "S2", "W,X", None, None, 12),
        ("q1.zip", "S3", None, None, None, None), ("q2.zip", "S9", "ST", None, None, None)], key=repr)
    day = rows.where("date = DATE'2026-01-01'")
    assert day.count() == 2
    assert "PartitionFilters: [isnotnull(date" in day._jdf.queryExecution().toString()
    write_zip(f"{scratch}/q1.zip", {"a.csv": first["a.csv"].rsplit("2026-01-02")[0]})
    rows = load_archives(spark, f"{scratch}/q1.zip", table, scratch)
    assert rows_of(rows.select("archive", "serial_number")) == [("q1.zip", "S1"), ("q2.zip", "S9")]


def test_columns_that_occur_twice_get_numbers():
    assert column_names("serial_number,date,model,capacity_bytes,failure,x,X,,,model")[5:] == ["x", "X_2", "unnamed", "unnamed_2", "model_2"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_line_means_the_same_in_files_and_archives(spark, scratch, end):
    # Made-up lines: a lone carriage return, padding, a stray quote, short lines.
    lines = ["date,serial_number,model,capacity_bytes,failure", "2026-01-01,S\r1,ST, 12,1", '2026-01-01,S2,3.5" disk,+7,0', "",
             "2026-01-02,S3", "2026-01-02", '2026-01-02,"S,""4""",ST,8,', "2026-01-02,S5,ST,8,1,more\r,fields"]
    os.makedirs(f"{scratch}/in put+%41")
    text = "".join(line + end for line in lines)
    with open(f"{scratch}/in put+%41/day 1.csv", "w", newline="") as file:
        file.write(text)
    write_zip(f"{scratch}/all.zip", {"day 1.csv": text})
    files = csv_files.read_csv_tree(spark, scratch)
    assert {row.file_path.removeprefix("file:") for row in files.collect()} == {f"{scratch}/in put+%41/day 1.csv"}
    zipped = read_zipped_csv(spark.read.format("binaryFile").load(f"{scratch}/all.zip")).drop("archive", "member")
    found = rows_of(files.drop("file_path"))
    assert found == rows_of(zipped) and len(found) == 6
    assert {row[3] for row in found} == {None, 7, 8} and "S\r1" in {row[1] for row in found}


def test_listing_has_empty_and_hidden_files(spark, scratch):
    for name, size in {"a/x.csv": 3, "a/b/_SUCCESS": 0, "a/b/.x.crc": 8, "c d.csv": 0}.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as file:
            file.write("x" * size)
    found = {row.path.split(scratch)[1]: row.length for row in listing.list_files(spark, [scratch, f"{scratch}/a"]).collect()}
    assert found == {"/a/x.csv": 3, "/a/b/_SUCCESS": 0, "/a/b/.x.crc": 8, "/c d.csv": 0}
    assert listing.list_files(spark, scratch, "*.csv").count() == 2
