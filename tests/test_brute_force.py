"""Queries without a SQL statement, checked against plain Python over the
collected rows of the small tables."""

import csv
import datetime as dt
import re

import pytest

from compare import same_rows
from conftest import data_dir
from fleetlens.sources import lines as line_ops
from fleetlens.sources.tables import table

def _as_int(text, bits):
    if text is None or not re.fullmatch("[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _as_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def brute_union(rows):
    """Name-aligned rows of a lines table, parsed with Python's csv module."""
    by_file = {}
    for fp, no, line in rows:
        by_file.setdefault(fp, []).append((no, line))
    out = []
    for fp, items in by_file.items():
        items.sort()
        header = items[0][1].removesuffix("\r").split(",")
        for no, line in items[1:]:
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = next(csv.reader([text]))
            pick = {}
            for name, _ in line_ops.ALIGNED_COLUMNS:
                pos = header.index(name) if name in header else -1
                pick[name] = (fields[pos] if 0 <= pos < len(fields) and fields[pos] != "" else None)
            out.append((
                fp, no, _as_date(pick["date"]), pick["serial_number"], pick["model"],
                _as_int(pick["capacity_bytes"], 64), _as_int(pick["failure"], 32), pick["datacenter"],
                *[_as_int(pick[c], 32) for c in ("cluster_id", "vault_id", "pod_id", "pod_slot_num", "is_legacy_format")],
            ))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_union_snapshots_matches_python(spark, scale):
    lines = table(spark, data_dir(scale), "snapshot_lines")
    got = line_ops.align_lines_by_header(lines).collect()
    want = brute_union([tuple(r) for r in lines.collect()])
    ok, msg = same_rows(got, want)
    assert ok, msg


def brute_archives(rows):
    """Member listing and typed data rows of archives, with Python's zipfile
    and csv modules."""
    import io
    import zipfile

    members, data = [], []
    for path, content in rows:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                name = info.filename
                members.append((path, name, info.file_size, name.endswith("/"), name.endswith(".csv")))
                if name.endswith("/") or not name.endswith(".csv"):
                    continue
                text = zf.read(info).decode("utf-8")
                for line in text.split("\n")[1:]:
                    line = line.removesuffix("\r")
                    if line == "":
                        continue
                    f = next(csv.reader([line])) + [""] * 5
                    f = [x if x != "" else None for x in f[:5]]
                    data.append((path, name, _as_date(f[0]), f[1], f[2], _as_int(f[3], 64), _as_int(f[4], 32)))
    return members, data


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_readers_match_python(spark, scale):
    from fleetlens.sources import archives

    arch = table(spark, data_dir(scale), "archive_files")
    members, data = brute_archives([(r["path"], bytes(r["content"])) for r in arch.select("path", "content").collect()])
    ok, msg = same_rows(archives.zip_member_listing(arch).collect(), members)
    assert ok, msg
    ok, msg = same_rows(archives.read_zipped_csv(arch).collect(), data)
    assert ok, msg
    assert archives.zip_load_count(arch).first()["rows"] == len(data)
    counts = {}
    for row in data:
        counts[row[4] or None] = counts.get(row[4] or None, 0) + 1
    ok, msg = same_rows(archives.zip_model_counts(arch).collect(), list(counts.items()))
    assert ok, msg


def test_health_readings_line_by_line(spark):
    lines = table(spark, data_dir("odd"), "snapshot_lines")
    # A made-up file with a new counter, swapped columns and values of all kinds.
    made_up = [(1, "serial_number,smart_9999_raw,date,smart_1_raw,smart_1_normalized\r"), (2, 'S1,5,2026-01-01,,"7"\r'),
               (3, ",x,2026-13-01,-3,9223372036854775808"), (4, ""), (5, "S2"), (6, "S3,,2026-01-02,,")]
    lines = lines.unionByName(spark.createDataFrame([("new.csv", n, text) for n, text in made_up], "file_path string, line_no long, line string"))
    rows = lines.collect()
    headers = {r.file_path: r.line.removesuffix("\r").split(",") for r in rows if r.line_no == 1}

    def number(text):
        return int(text) if text and re.fullmatch("[+-]?[0-9]+", text) and -2**63 <= int(text) < 2**63 else None

    want = []
    for r in rows:
        text = r.line.removesuffix("\r")
        if r.line_no == 1 or not text:
            continue
        values = dict(zip(reversed(headers[r.file_path]), reversed((next(csv.reader([text])) + [""] * 200)[:len(headers[r.file_path])])))
        try:
            day = dt.date.fromisoformat(values.get("date", ""))
        except ValueError:
            day = None
        for n in {int(m[1]) for name in values if (m := re.fullmatch("smart_([0-9]+)_(raw|normalized)", name))}:
            pair = [number(values.get(f"smart_{n}_{kind}")) for kind in ("normalized", "raw")]
            if pair != [None, None]:
                want.append((r.file_path, r.line_no, day, values.get("serial_number") or None, n, *pair))
    found = [tuple(r) for r in line_ops.health_readings(lines).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert ("new.csv", 2, dt.date(2026, 1, 1), "S1", 9999, None, 5) in found
