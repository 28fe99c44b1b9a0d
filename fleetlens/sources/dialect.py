"""The one CSV dialect of this library: a double quote inside a quoted field
is written twice. Readers, ``from_csv`` and the report writer share it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_DIALECT = {"quote": '"', "escape": '"'}

# A comma and the field after it. Quotes only count where they open a field.
_FIELD = r',(?:"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def csv_field_count(line: Column | str) -> Column:
    """Number of CSV fields of a line. A comma inside a quoted field does not
    part fields; a quote in the middle of a field is an ordinary character."""
    return F.regexp_count(F.concat(F.lit(","), line), F.lit(_FIELD))
