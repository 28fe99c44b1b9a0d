"""Groupings whose tasks must not grow with the table."""

from fleetlens.operators import quality


def _rows(spark):
    # Made-up drive-days, every fifth one reported twice.
    days = [("2025-07-01", f"S{n}", 0) for n in range(100)]
    return spark.createDataFrame(days + days[::5], "date string, serial_number string, failure int")


def test_duplicate_drive_days_take_tasks_by_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    found = quality.duplicate_drive_days(_rows(spark))
    assert found.rdd.getNumPartitions() == 12
    assert {tuple(row)[1:] for row in found.collect()} == {(f"S{n}", 2, 1, False) for n in range(0, 100, 5)}


def test_repeated_rows_take_tasks_by_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    kept = quality.drop_repeated_rows(_rows(spark))
    assert kept.rdd.getNumPartitions() == 12
    assert sorted(row.serial_number for row in kept.collect()) == sorted(f"S{n}" for n in range(100))
