"""Column helpers shared by every report.

All helpers return native ``Column`` expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per year and percent scale of the annualized failure rate.
DAYS_PER_YEAR = 365
PERCENT = 100

# A date counts only when written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_model(model: Column | str = "model") -> Column:
    """True when the model is neither null nor empty; blanks are not trimmed."""
    m = _col(model)
    return m.isNotNull() & (m != F.lit(""))


def blank_as_null(model: Column | str = "model") -> Column:
    """Folds the empty string into null so both form one group."""
    m = _col(model)
    return F.when(m != F.lit(""), m)


def valid_capacity(capacity: Column | str = "capacity_bytes") -> Column:
    """Capacity when positive, else null (the row itself is kept)."""
    c = _col(capacity)
    return F.when(c > 0, c)


def is_failure(failure: Column | str = "failure") -> Column:
    """True when the failure flag equals 1; null flags are not failures."""
    return F.coalesce(_col(failure) == 1, F.lit(False))


def iso_date(text: Column | str = "date") -> Column:
    """Parses YYYY-MM-DD text into a date; any other spelling or an
    impossible calendar day gives null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def afr(failures: Column | str, drive_days: Column | str) -> Column:
    """Annualized failure rate in percent: failures / drive_days * 365 * 100,
    evaluated in doubles in that order; null on zero exposure."""
    rate = F.try_divide(_col(failures).cast("double"), _col(drive_days).cast("double"))
    return rate * F.lit(DAYS_PER_YEAR) * F.lit(PERCENT)


def round4(value: Column | str) -> Column:
    """Half-up rounding to four decimal places."""
    return F.round(_col(value), 4)


def fleet_share(drive_days: Column | str, mfr_drive_days: Column | str) -> Column:
    """Share of the manufacturer's drive-days (not of its drives), rounded."""
    return round4(F.try_divide(_col(drive_days).cast("double"), _col(mfr_drive_days).cast("double")))


def afr_delta(afr_percent: Column | str, mfr_afr_percent: Column | str) -> Column:
    """Difference of two already rounded rates, rounded again."""
    return round4(_col(afr_percent) - _col(mfr_afr_percent))


def to_terabytes(bytes_col: Column | str) -> Column:
    """Bytes to decimal terabytes."""
    return _col(bytes_col) / F.lit(1e12)


def exact_sum(value: Column | str) -> Column:
    """Sum of a long column as DECIMAL(38,0): totals of capacities exceed
    the range of a 64-bit integer long before the row count does."""
    return F.sum(_col(value).cast("decimal(20,0)"))


def exact_mean(value: Column | str) -> Column:
    """Mean of a long column from its exact decimal sum, so the result does
    not depend on the order rows are added in; null when no value."""
    v = _col(value)
    return F.try_divide(exact_sum(v).cast("double"), F.count(v).cast("double"))


def failures_sum(failure: Column | str = "failure") -> Column:
    """Sum of the failure flags; nulls skipped, null when all are null."""
    return F.sum(_col(failure)).cast("long")


def failures_sum_or_zero(failure: Column | str = "failure") -> Column:
    """Sum of the failure flags with null counted as 0."""
    return F.coalesce(F.sum(_col(failure)).cast("long"), F.lit(0).cast("long"))


def whole_number(text: Column | str, kind: str) -> Column:
    """Text as an integer of the given SQL type. Text with anything but digits
    and a sign (white space too), or out of range, gives null."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(kind))


def strip_cr(line: Column | str = "line") -> Column:
    """Removes one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def glob_to_regex(pattern: str) -> str:
    """Translates a file-name glob (``*``, ``?``, ``[...]``) into an anchored
    Java regular expression; ``*`` also matches a leading dot."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1:end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
        i += 1
    return "^" + "".join(out) + "$"
