"""Session helpers: shipping this package to executors and the settings the
jobs are tuned for."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_KEY = "fleetlens.shipped"

# Settings the reports are planned for: adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast of small sides) and a
# UTC session clock for dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def ship_package(spark: SparkSession) -> None:
    """Makes ``fleetlens`` importable by Python workers on every executor,
    as ``--py-files`` would, for sessions started without it. Operators that
    open files on executors (archives) need it; it is done once per
    session."""
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED_KEY) == "1" or spark.conf.get(_SHIPPED_KEY, "0") == "1":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="fleetlens-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "1")
