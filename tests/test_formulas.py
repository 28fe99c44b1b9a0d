"""The rate formulas against figures recorded from a full-size fleet."""

import pytest

from fleetlens.functions.columns import afr, afr_delta, fleet_share, round4

# Recorded per-model figures: drive_days, failures, manufacturer drive_days
# and failures, then the expected rate, manufacturer rate, share and delta.
RECORDED = [
    ("TOSHIBA MG08ACA16TEY", 898006, 241, 19904344, 755, 9.7956, 1.3845, 0.0451, 8.4111),
    ("WUH721816ALE6L4", 50331, 9, 428482, 9, 6.5268, 0.7667, 0.1175, 5.7601),
    ("HGST HUH721212ALE604", 2410780, 151, 4908983, 378, 2.2862, 2.8106, 0.4911, -0.5244),
    ("DELLBOSS VD", 78271, 0, 78271, 0, 0.0, 0.0, 1.0, 0.0),
]


def test_report_formulas(spark):
    df = spark.createDataFrame(
        [r[:5] for r in RECORDED],
        "model string, drive_days long, failures long, mfr_drive_days long, mfr_failures long")
    out = df.select(
        "model",
        round4(afr("failures", "drive_days")).alias("afr_percent"),
        round4(afr("mfr_failures", "mfr_drive_days")).alias("mfr_afr_percent"),
        fleet_share("drive_days", "mfr_drive_days").alias("share"),
    ).withColumn("delta", afr_delta("afr_percent", "mfr_afr_percent"))
    got = {r["model"]: tuple(r)[1:] for r in out.collect()}
    for model, *_, rate, mfr_rate, share, delta in RECORDED:
        assert got[model] == (rate, mfr_rate, share, delta)


@pytest.mark.parametrize("failures,drive_days,expected", [(1254, 29844451, 1.53365), (1030, 30597484, 1.2287)])
def test_quarter_rates(spark, failures, drive_days, expected):
    rate = spark.createDataFrame([(failures, drive_days)], "f long, d long").select(afr("f", "d")).first()[0]
    assert float(f"{rate:.6g}") == expected
