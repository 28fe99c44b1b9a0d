"""Hand-built rows covering every cleaning branch, prefix rule and period."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import profile, reliability
from fleetlens.sources import lines as line_ops

# Made-up snapshot rows: boundary dates of both quarters, a lower-case model,
# non-positive and missing capacities and a blank model.
EDGE_CSV = """date,serial_number,model,capacity_bytes,failure,datacenter
2025-07-01,A1,ST8,8000,0,d1
2025-09-30,A1,ST8,8000,1,d1
2025-10-01,A2,st8x,-1,0,d1
2025-12-31,B1,WDC W,0,0,d1
2026-01-01,B2,WDC W,16000,1,d1
2026-03-31,C1,Seagate SSD,250,0,d1
2026-04-01,C2,WUH7,,0,d1
2026-01-02,D1,,4000,1,d1"""


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    for line in EDGE_CSV.splitlines()[1:]:
        d, s, m, c, f, dc = line.split(",")
        rows.append((d, s, m, int(c) if c else None, int(f), dc))
    return spark.createDataFrame(rows, "date string, serial_number string, model string, "
                                       "capacity_bytes long, failure int, datacenter string")


@pytest.fixture(scope="module")
def edge_lines(spark):
    rows = [("edge.csv", i + 1, line + "\r") for i, line in enumerate(EDGE_CSV.splitlines())]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_counts(edge, edge_lines):
    assert one(profile.row_count(edge))["rows"] == 8
    assert one(reliability.total_drive_days(edge))["drive_days"] == 7
    assert one(profile.unique_models(edge))["unique_models"] == 6
    assert one(profile.failure_count(edge))["failures"] == 3
    assert one(line_ops.failure_count_regex(edge_lines))["failures"] == 3


def test_average_capacity(edge):
    row = one(profile.average_capacity(edge))
    assert row["rows"] == 8
    assert row["average_capacity_tb"] == pytest.approx(4.531125e-9, rel=1e-12)


def test_quarters(edge):
    got = {r["quarter"]: (r["drive_days"], r["failures"]) for r in profile.failure_rate_by_quarter(edge).collect()}
    assert got == {"2025_Q3": (2, 1), "2026_Q1": (3, 2), "other": (3, 0)}


def test_report_threshold_two(edge):
    rows = [tuple(r) for r in reliability.reliability_report(edge, min_drive_days=2).collect()]
    assert rows == [
        ("Seagate", "ST8", 2, 1, 8000.0, 18250.0, 1, 3, 1, 12166.6667, 0.6667, 6083.3333),
        ("WDC", "WDC W", 2, 1, 16000.0, 18250.0, 1, 2, 1, 18250.0, 1.0, 0.0),
    ]


def test_report_threshold_one(edge):
    rows = reliability.reliability_report(edge, min_drive_days=1).collect()
    extra = {r["model"]: (r["manufacturer"], r["afr_rank"]) for r in rows if r["model"] not in ("ST8", "WDC W")}
    assert extra == {"st8x": ("Seagate", 3), "Seagate SSD": ("Other", 3), "WUH7": ("Other", 3)}


def test_cleaning(edge):
    clean = reliability.clean_drive_days(edge).collect()
    assert len(clean) == 7
    caps = {r["model"]: r["capacity_bytes"] for r in clean if r["model"] in ("st8x", "WUH7")}
    assert caps == {"st8x": None, "WUH7": None}
    assert all(r["date"] is not None for r in clean)


def test_leading_blank_and_case_rules(spark):
    df = spark.createDataFrame([(" ST1",), ("st2",), ("DellBoss x",), ("CTX",), ("",)], "model string")
    got = {r["model"]: r["manufacturer"] for r in profile.manufacturer_of_model(df).collect()}
    assert got == {" ST1": "Other", "st2": "Seagate", "DellBoss x": "Dell", "CTX": "Crucial", "": "Other"}


def test_all_blank_flags(spark):
    # Made-up rows: one model whose failure flags are all missing.
    df = spark.createDataFrame(
        [("2025-07-01", "S1", "ST1", 1, None), ("2025-07-02", "S1", "ST1", 1, None),
         ("2025-07-01", "S2", "ST2", 1, 1), ("2025-07-02", "S2", "ST2", 1, 0)],
        "date string, serial_number string, model string, capacity_bytes long, failure int")
    report = {r["model"]: r for r in reliability.reliability_report(df, min_drive_days=1).collect()}
    assert report["ST1"]["failures"] is None and report["ST1"]["afr_percent"] is None
    assert report["ST1"]["afr_rank"] == 2 and report["ST2"]["afr_rank"] == 1
    rates = {r["model"]: r["failures"] for r in profile.failure_rate_by_model(df, 1).collect()}
    assert rates["ST1"] == 0


def test_top_k_tie_break(spark):
    df = spark.createDataFrame([("A",), ("B",), ("C",), ("C",), (None,), ("",)], "model string")
    assert [tuple(r) for r in profile.top_models(df, 2).collect()] == [(2, "C"), (2, None)]
    assert [tuple(r) for r in profile.top_models(df, 3).collect()] == [(2, "C"), (2, None), (1, "B")]
    caps = spark.createDataFrame([(16,), (8,), (8,), (16,), (None,)], "capacity_bytes long")
    assert [tuple(r) for r in profile.top_capacities(caps, 2).collect()] == [(2, 8), (2, 16)]


def test_samples_use_edge_days(edge):
    head = [tuple(r) for r in profile.head_sample(edge, 5).collect()]
    tail = [tuple(r) for r in profile.tail_sample(edge, 5).collect()]
    assert head == [("2025-07-01", "A1", "ST8", 8000, 0)]
    assert tail == [("2026-04-01", "C2", "WUH7", None, 0)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], "date string, serial_number string, model string, "
                                      "capacity_bytes long, failure int")
    row = one(profile.average_capacity(empty))
    assert row["rows"] == 0 and row["average_capacity_tb"] is None
    assert one(profile.failure_count(empty))["failures"] == 0
    assert reliability.reliability_report(empty, min_drive_days=0).count() == 0
    assert one(profile.unique_models(empty.select(F.col("model"))))["unique_models"] == 0
