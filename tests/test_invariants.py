"""Cross-checks between operators, plan shape, streaming restarts and
approximate bounds."""

import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from fleetlens.functions.rules import rules_from_table
from fleetlens.operators import approx, breakdowns, profile, reliability, risk
from fleetlens.sources import lines as line_ops
from fleetlens.sources.tables import table
from fleetlens.streaming.ingest import ingest_daily_files

# Columns that tell most rows apart, for sampling.
KEY = ["date", "serial_number", "source_file"]


@pytest.fixture(scope="module")
def drives(spark):
    return table(spark, data_dir("sf0.01"), "drive_stats")


@pytest.fixture(scope="module")
def rules(spark):
    return rules_from_table(table(spark, data_dir("sf0.01"), "manufacturer_rules"))


def test_quarters_add_up_to_rows(drives):
    total = profile.row_count(drives).first()["rows"]
    assert profile.failure_rate_by_quarter(drives).agg(F.sum("drive_days")).first()[0] == total
    assert profile.model_counts(drives).agg(F.sum("rows")).first()[0] == total


def test_regex_count_equals_parsed_count(spark):
    lines = table(spark, data_dir("sf0.01"), "snapshot_lines")
    fifth_is_failure = line_ops.file_headers(lines) \
        .where(F.col("header").startswith("date,serial_number,model,capacity_bytes,failure,")).select("file_path")
    plain = lines.join(fifth_is_failure, "file_path").where(~F.col("line").contains('"'))
    regex = line_ops.failure_count_regex(plain).first()["failures"]
    parsed = line_ops.align_lines_by_header(plain).where(F.col("failure") == 1).count()
    assert regex == parsed and regex > 0


def test_report_equals_its_parts(drives, rules):
    report = reliability.reliability_report(drives, rules, 1000).drop("afr_rank")
    parts = reliability.models_with_baseline(drives, rules, 1000)
    ok, msg = same_rows(report.collect(), parts.select(*report.columns).collect())
    assert ok, msg
    joined = reliability.with_manufacturer_baseline(
        reliability.model_stats(drives, rules, 1000), reliability.manufacturer_stats(drives, rules))
    ok, msg = same_rows(report.collect(), joined.select(*report.columns).collect())
    assert ok, msg


def test_repartitioning_changes_nothing(drives, rules):
    a = reliability.reliability_report(drives, rules, 500).collect()
    b = reliability.reliability_report(drives.repartition(13), rules, 500).collect()
    ok, msg = same_rows(a, b, ordered=True)
    assert ok, msg


def test_report_plan_scans_once_without_python(drives, rules):
    plan = reliability.reliability_report(drives, rules, 1000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = reliability.reliability_report(drives, rules, 1000)._jdf.queryExecution().sparkPlan().toString()
    assert "smart_9_raw" not in scan


@pytest.mark.parametrize("report", [
    reliability.reliability_report_by_quarter, breakdowns.model_afr_change, breakdowns.models_added_retired,
])
def test_quarter_reports_read_only_their_days(drives, report):
    plan = report(drives)._jdf.queryExecution().executedPlan().toString()
    days = "And(GreaterThanOrEqual(date,2025-07-01),LessThanOrEqual(date,2025-09-30))"
    assert days in plan.split("PushedFilters: ")[1].split("ReadSchema")[0]


def test_sql_form_agrees_with_model_stats(spark, drives, rules):
    reliability.register_drives(reliability.clean_drive_days(drives, rules), "drives")
    sql = {r["model"]: (r["drive_days"], r["afr_percent"]) for r in reliability.top_afr_sql(spark, "drives", 1000, 100).collect()}
    stats = {r["model"]: (r["drive_days"], r["afr_percent"]) for r in reliability.model_stats(drives, rules, 1000).collect()}
    assert sql == stats


def test_ingest_survives_restarts(spark, scratch):
    watch, target, ckpt = (os.path.join(scratch, p) for p in ("in", "table", "ckpt"))
    header = "date,serial_number,model,capacity_bytes,failure"

    def drop(name, body):
        path = os.path.join(watch, "q1_2026", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("\r\n".join([header, *body]) + "\r\n")

    drop("2026-01-01.csv", ["2026-01-01,S1,ST1,1,0", "2026-01-01,S1,ST1,1,0"])
    ingest_daily_files(spark, watch, target, ckpt).awaitTermination()
    ingest_daily_files(spark, watch, target, ckpt).awaitTermination()
    drop("2026-01-02.csv", ["2026-01-02,S2,\"W,1\",x,1", ""])
    ingest_daily_files(spark, watch, target, ckpt).awaitTermination()
    rows = sorted((r["file_path"], r["serial_number"], r["model"], r["capacity_bytes"])
                  for r in spark.read.parquet(target).collect())
    assert rows == [("q1_2026/2026-01-01.csv", "S1", "ST1", 1), ("q1_2026/2026-01-01.csv", "S1", "ST1", 1),
                    ("q1_2026/2026-01-02.csv", "S2", "W,1", None)]


def test_approximate_bounds(drives, rules):
    exact_models = drives.where((F.col("model") != "")).select("model").distinct().count()
    est = approx.approx_unique_models(drives).first()["approx_models"]
    assert abs(est - exact_models) <= 0.05 * exact_models
    clean = drives.where(F.col("model") != "")
    from fleetlens.functions.rules import manufacturer
    exact = {r[0]: r[1] for r in clean.groupBy(manufacturer("model", rules)).agg(F.count_distinct("serial_number")).collect()}
    for r in approx.approx_fleet_size(drives, rules).collect():
        assert abs(r["approx_drives"] - exact[r["manufacturer"]]) <= 0.05 * exact[r["manufacturer"]]
    n = drives.count()
    heavy = {r["model"]: r["est_rows"] for r in approx.approx_top_models(drives).collect()}
    counts = {r["model"]: r["rows"] for r in profile.model_counts(drives).collect() if r["model"]}
    assert {m for m, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[m] >= 0.005 * n and abs(heavy[m] - counts[m]) <= 0.001 * n for m in heavy)


def test_quantiles_within_rank_error(drives, rules):
    from fleetlens.functions.rules import manufacturer
    got = {r["manufacturer"]: r for r in approx.approx_capacity_quantiles(drives, rules).collect()}
    values = drives.where((F.col("model") != "") & (F.col("capacity_bytes") > 0)) \
        .select(manufacturer("model", rules).alias("m"), "capacity_bytes").collect()
    by = {}
    for m, c in values:
        by.setdefault(m, []).append(c)
    for m, caps in by.items():
        caps.sort()
        n = len(caps)
        for p, col in ((0.5, "capacity_p50"), (0.9, "capacity_p90"), (0.99, "capacity_p99")):
            target = -(-int(p * n * 1000) // 1000)
            lo, hi = max(1, int(target - 0.01 * n)), min(n, int(target + 0.01 * n) + 1)
            assert got[m][col] in caps[lo - 1:hi]


def test_sample_is_repeatable_and_bounded(drives):
    a = {r["model"]: tuple(r) for r in approx.sampled_afr_by_model(drives, KEY, 0.1, 7).collect()}
    b = {r["model"]: tuple(r) for r in approx.sampled_afr_by_model(drives.repartition(9), KEY, 0.1, 7).collect()}
    assert a == b
    full = {r["model"]: (r["drive_days"], r["failures"])
            for r in profile.failure_rate_by_model(drives, 0).collect() if r["model"]}
    for m, row in a.items():
        assert row[1] <= full[m][0] and row[2] <= full[m][1]


def test_risk_model_beats_chance_on_held_out_drives(drives):
    scores, auc = risk.failure_risk_from_smart(drives)
    assert auc is not None and auc > 0.5
    splits = scores.groupBy("serial_number").agg(F.count_distinct("split").alias("s"))
    assert splits.where(F.col("s") > 1).count() == 0


def test_aggregate_totals_mode_matches_window(drives, rules):
    a = reliability.reliability_report(drives, rules, 300).collect()
    b = reliability.reliability_report(drives, rules, 300, manufacturer_totals="aggregate").collect()
    ok, msg = same_rows(a, b, ordered=True)
    assert ok, msg
