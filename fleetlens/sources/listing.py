"""Sizes and counts from a listing of files.

A listing has one row per file with ``path`` and ``length``; it can come
from a catalog table or from :func:`list_files`. Dataset roots are the path
prefixes that end at a quarter folder named ``q<digit>_<four digits>``. Each
file is expanded into the roots (and, for directory sizes, the directories)
above it with array functions, then summed with partial aggregation; no
file content is read.
"""

from __future__ import annotations

import fnmatch
import itertools
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import glob_to_regex
from fleetlens.scratch import file_system

ROOT_FOLDER_PATTERN = r"^q[0-9]_[0-9]{4}$"


def list_files(spark: SparkSession, roots: list[str] | str, pattern: str | None = None) -> DataFrame:
    """All files below ``roots``, on any file system, as ``path, length,
    modification_time``: empty and hidden ones too, and only names that match
    ``pattern`` if it is given. No file is opened. Folders are listed side by
    side, level by level; the listing passes through Spark's driver, as that of
    any file source does."""
    matches = re.compile(fnmatch.translate(pattern or "*"))
    rows, folders = [], [roots] if isinstance(roots, str) else list(roots)

    def entries(folder: str) -> list[tuple[bool, str, int, int]]:
        system, path = file_system(spark, folder)
        if system.getScheme() == "file":
            system = system.getRawFileSystem()  # The usual one hides checksum files.
        return [
            (status.isDirectory(), status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in system.listStatus(path)
        ]

    with ThreadPoolExecutor(max_workers=16) as pool:
        while folders:
            level, folders = pool.map(entries, folders), []
            for is_folder, path, length, modified in itertools.chain.from_iterable(level):
                if is_folder:
                    folders.append(path)
                elif matches.match(path.rsplit("/", 1)[-1]):
                    rows.append((path, length, modified))
    rows = sorted(set(rows))
    return spark.createDataFrame(rows, "path string, length long, modified long").select(
        "path", "length", F.timestamp_millis("modified").alias("modification_time"))


def _segments(listing: DataFrame) -> DataFrame:
    return listing.select("path", "length", F.split("path", "/", -1).alias("_seg"))


def _root_depths():
    """1-based indexes of the path segments that are quarter folders (never
    the file name itself)."""
    return F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("_seg") - 1, F.lit(1))),
        lambda i: (i < F.size("_seg")) & F.element_at("_seg", i).rlike(ROOT_FOLDER_PATTERN),
    )


def _prefix(depth) -> F.Column:
    return F.array_join(F.slice("_seg", F.lit(1), depth), "/")


def files_under_roots(listing: DataFrame) -> DataFrame:
    """One row per (root, file) for every root above a file."""
    return _segments(listing).select(
        "path", "length", "_seg", F.explode(_root_depths()).alias("_depth")
    ).select("path", "length", "_seg", "_depth", _prefix(F.col("_depth")).alias("root"))


def dataset_sizes(listing: DataFrame) -> DataFrame:
    """Exact logical bytes under each dataset root, every file counted."""
    return files_under_roots(listing).groupBy("root").agg(F.sum("length").cast("long").alias("bytes"))


def directory_sizes(listing: DataFrame, max_depth: int = 2) -> DataFrame:
    """Cumulative bytes per directory that is a root or lies 1 to
    ``max_depth`` levels below one, smallest first. A file below two nested
    roots is counted once per directory."""
    under = files_under_roots(listing)
    dirs = under.select(
        "path", "length",
        F.explode(F.sequence(F.col("_depth"), F.least(F.col("_depth") + F.lit(max_depth), F.size("_seg") - 1)))
        .alias("_d"),
        "_seg",
    ).select("path", "length", _prefix(F.col("_d")).alias("directory"))
    return (
        dirs.distinct()
        .groupBy("directory").agg(F.sum("length").cast("long").alias("bytes"))
        .orderBy("bytes", "directory")
    )


def file_count(listing: DataFrame, pattern: str = "*.csv") -> DataFrame:
    """One row: files under any root whose name (last path segment) matches
    the case-sensitive glob ``pattern``; empty files count."""
    regex = glob_to_regex(pattern)
    name = F.element_at(F.split("path", "/", -1), -1)
    under = _segments(listing).where(F.size(_root_depths()) > 0)
    return under.where(name.rlike(regex)).agg(F.count(F.lit(1)).alias("files"))
