"""Failure reports on a few hand-worked rows, made up for the tests."""

import datetime
import math

import pytest

from fleetlens.functions.poisson import mean_where
from fleetlens.operators import failures, fleet, risk

DAY = datetime.date(2025, 7, 1)


def day(n):
    return str(DAY + datetime.timedelta(n))


def test_limits_of_a_rate(spark):
    rows = [("A", 0)] * 10 + [("B", 1)] + [("B", 0)] * 9 + [("", 1), (None, 1)]
    found = {r.model: r for r in failures.afr_confidence_by_model(spark.createDataFrame(rows, "model string, failure int")).collect()}
    assert set(found) == {"A", "B"}
    assert (found["A"].afr_low, found["A"].afr_percent) == (0, 0)
    assert found["A"].afr_high == pytest.approx(-math.log(0.025) * 3650)
    assert found["B"].afr_percent == pytest.approx(3650)
    assert found["B"].afr_low == pytest.approx(-math.log(0.975) * 3650)
    high = found["B"].afr_high / 3650
    assert math.exp(-high) * (1 + high) == pytest.approx(0.025)


def test_limits_of_large_counts_are_near_the_normal_ones():
    assert mean_where(10_000, 0.025) == pytest.approx(10_000 + 1.96 * 100, rel=1e-3)


def test_most_failures_of_a_vault_in_one_week(spark):
    rows = [("d", 1, 1, serial, day(n), 1) for serial, n in [("a", 0), ("a", 7), ("b", 6), ("c", 7), ("d", 20), ("d", 20), ("e", 21)]]
    rows += [("d", 1, 2, "f", day(0), 0), ("d", None, 1, "g", day(0), 1), ("d", 1, 3, "h", "2025-13-01", 1)]
    df = spark.createDataFrame(rows, "datacenter string, cluster_id int, vault_id int, serial_number string, date string, failure int")
    assert [tuple(r) for r in failures.vault_failure_peaks(df).collect()] == [("d", 1, 1, 5, 2, DAY)]


def test_counters_that_warn(spark):
    rows = [
        ("a", day(0), 0, 0, None, 1), ("a", day(2), 0, 3, None, 0), ("a", day(6), 1, 9, 9, 9),
        ("b", day(0), 1, 5, 5, 5), ("c", day(0), 0, 0, 2, None), ("c", day(0), 0, 0, 2, None),
    ]
    df = spark.createDataFrame(rows, "serial_number string, date string, failure int, smart_5_raw long, smart_187_raw long, smart_197_raw long")
    assert {tuple(r) for r in failures.smart_warning_before_failure(df).collect()} == {
        ("smart_5_raw", 1, 1, 1, 0, 4.0), ("smart_187_raw", 0, 0, 1, 1, None), ("smart_197_raw", 1, 1, 0, 0, 6.0),
    }
    assert len(failures.smart_warning_before_failure(df.limit(0)).collect()) == 3


def test_failed_drives_and_their_later_rows(spark):
    rows = [("a", day(1), "ST2", 1), ("a", day(1), "ST1", 1), ("a", day(1), None, 1), ("a", day(2), "ST1", 0),
            ("a", None, "ST1", 0), ("b", day(0), "X", 0), ("c", day(3), None, 1), ("d", "x", "X", 1)]
    df = spark.createDataFrame(rows, "serial_number string, date string, model string, failure int")
    found = {r.serial_number: (str(r.failure_date), r.model, r.rows_after) for r in fleet.failed_drives(df).collect()}
    assert found == {"a": (day(1), "ST1", 1), "c": (day(3), None, 0)}


def test_rows_without_a_date_are_scored(spark):
    rows = [(f"s{i}", day(0) if i % 5 else None, "X", int(i % 3 == 0), *[i % 3] * 7) for i in range(60)]
    counters = ", ".join(f"{c} long" for c in risk.HEALTH_COUNTERS)
    df = spark.createDataFrame(rows, f"serial_number string, date string, model string, failure int, {counters}")
    scores = risk.failure_risk_from_smart(df, measure=False)[0].collect()
    assert len(scores) == 60 and all(0 <= r.risk <= 1 for r in scores)
    assert sum(r.label is None for r in scores) == 12
