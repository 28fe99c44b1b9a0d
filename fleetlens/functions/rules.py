"""Manufacturer prefix rules and reporting periods.

Both are small configuration tables. They are read once, checked against a
hard size bound, and compiled into a native ``CASE WHEN`` chain, so the fact
rows are labelled in place: no join, no shuffle and no Python per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import _col, iso_date

# Model prefix (of the upper-cased model) to manufacturer, first match wins;
# a model matching none is "Other".
DEFAULT_RULES: tuple[tuple[str, str], ...] = (
    ("ST", "Seagate"),
    ("WDC", "WDC"),
    ("HGST", "HGST"),
    ("TOSHIBA", "Toshiba"),
    ("SAMSUNG", "Samsung"),
    ("HITACHI", "Hitachi"),
    ("MICRON", "Micron"),
    ("CT", "Crucial"),
    ("DELLBOSS", "Dell"),
)
OTHER_MANUFACTURER = "Other"

# Reporting quarters as inclusive date ranges; any other date is "other".
DEFAULT_PERIODS: tuple[tuple[str, str, str], ...] = (
    ("2025_Q3", "2025-07-01", "2025-09-30"),
    ("2026_Q1", "2026-01-01", "2026-03-31"),
)
OTHER_PERIOD = "other"


def rules_from_table(rules: DataFrame) -> tuple[tuple[str, str], ...]:
    """Reads a ``(rule_order, prefix, manufacturer)`` table in rule order."""
    rows = rules.select("rule_order", "prefix", "manufacturer").collect()
    rows = sorted(rows, key=lambda r: r["rule_order"])
    return tuple((r["prefix"], r["manufacturer"]) for r in rows)


def periods_from_table(periods: DataFrame) -> tuple[tuple[str, str, str], ...]:
    """Reads a ``(label, start_date, end_date)`` table, ordered by start."""
    rows = periods.select("label", "start_date", "end_date").collect()
    out = []
    for r in sorted(rows, key=lambda r: (r["start_date"], r["label"])):
        out.append((r["label"], _iso(r["start_date"]), _iso(r["end_date"])))
    return tuple(out)


def _iso(d) -> str:
    return d.isoformat() if isinstance(d, (_dt.date, _dt.datetime)) else str(d)


def manufacturer(model: Column | str = "model", rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> Column:
    """Manufacturer of a model: the first rule whose prefix starts the
    upper-cased model; case does not matter, leading blanks do."""
    upper = F.upper(_col(model))
    expr = None
    for prefix, name in rules:
        cond = upper.startswith(F.lit(prefix))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return F.lit(OTHER_MANUFACTURER)
    return expr.otherwise(F.lit(OTHER_MANUFACTURER))


def period_label(date_text: Column | str = "date",
                 periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> Column:
    """Reporting label of a YYYY-MM-DD date text by inclusive ranges; null,
    other spellings and dates outside every range are "other"."""
    d = iso_date(date_text)
    return period_label_of_date(d, periods)


def period_label_of_date(d: Column, periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> Column:
    """As :func:`period_label`, for an already parsed date column."""
    expr = None
    for label, start, end in periods:
        cond = d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(OTHER_PERIOD)
    return expr.otherwise(F.lit(OTHER_PERIOD))


def may_lie_in_periods(date: Column | str = "date",
                       periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> Column:
    """False for rows whose date, as a date or YYYY-MM-DD text, is outside every
    period. Dates in that spelling sort as text, so a scan skips the data of other
    days before anything is parsed. Text that is no date may pass."""
    expr = F.lit(False)
    for _, start, end in periods:
        expr = expr | _col(date).between(F.lit(start), F.lit(end))
    return expr
