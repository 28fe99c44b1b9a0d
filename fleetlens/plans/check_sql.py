"""Independent SQL statements of what each table-backed report returns.

The ``sql/`` folder beside this module holds one SELECT per report, written
for DuckDB over views named like the Parquet tables. They restate each
report's rules in plain SQL so the Spark plans can be checked against a
second engine. Parameters appear as ``$name`` and are bound as literals.
"""

from __future__ import annotations

import os
import re

from fleetlens.functions.columns import glob_to_regex
from fleetlens.sources.lines import FAILURE_LINE_PATTERN

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Parameter defaults shared by the statements.
DEFAULTS = {
    "min_drive_days": 50_000,
    "k": 20,
    "n": 5,
    "max_depth": 2,
    "pattern": FAILURE_LINE_PATTERN,
    "name_regex": glob_to_regex("*.csv"),
}

# Reports whose defaults differ from the shared ones.
OVERRIDES = {
    "failure_rate_by_model": {"min_drive_days": 100_000},
    "model_afr_change": {"min_drive_days": 0},
    "write_report": {"min_drive_days": 1000},
}


def statement_names() -> list[str]:
    """Names of the reports that have a statement."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _literal(value) -> str:
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def statement(name: str, **params) -> str:
    """The statement for report ``name`` with its parameters bound."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    values = {**DEFAULTS, **OVERRIDES.get(name, {}), **params}

    def bind(m: re.Match) -> str:
        key = m.group(1)
        if key not in values:
            raise KeyError(f"statement {name} needs parameter {key}")
        return _literal(values[key])

    return re.sub(r"\$([a-z_]+)", bind, text)
