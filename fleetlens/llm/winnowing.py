"""Document fingerprints by winnowing, in Spark SQL functions alone.

A text is cut into units of a few characters. Every run of ``GRAM`` units is
hashed, and of every ``WINDOW`` successive hashes the smallest is kept, the
rightmost one among equals, with its position. Two texts that share a passage
of ``GRAM + WINDOW - 1`` units therefore share a fingerprint entry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.llm.binding import let

GRAM = 4
WINDOW = 16
# A unit is up to four characters of a word, with the white space before them.
# Where 16 or more characters follow without a space, as in Chinese or Thai, it
# is a single one, so that an insertion does not shift all units after it.
_UNIT = r"\s*+(?:\S(?=\S{16})|\S{1,4})|\s++$"
# An entry packs a hash of 32 bits above a position counted down from here, so
# that the smallest entry is the rightmost of the smallest hashes.
_LAST = (1 << 31) - 1

# Documents per block when each text is paired with the next one, and the most
# blocks there are. Blocks beyond that only get larger.
BLOCK_ROWS = 1_000
MOST_BLOCKS = 20_000


def _pairwise(values: Column, distance: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of every value and the one ``distance`` further, which is null
    at the end."""
    return let(values, lambda v: F.zip_with(
        v, F.slice(v, F.lit(distance + 1), F.greatest(F.size(v) - distance, F.lit(0))), join
    ))


def _without_last(values: Column, count: int) -> Column:
    """All but the last ``count`` values, and at least one."""
    return let(values, lambda v: F.slice(v, F.lit(1), F.greatest(F.size(v) - count, F.lit(1))))


def fingerprint(text: Column | str) -> Column:
    """The entries of a text (array<bigint>), in text order; see
    ``entry_hash`` and ``entry_position``. A text shorter than a gram is one
    gram. Null and empty texts have no entries."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # Hashes of runs of 1, 2 and then 4 units.
    values = F.transform(F.regexp_extract_all(text, F.lit(_UNIT), F.lit(0)), lambda unit: F.xxhash64(unit))
    for distance in (1, 2):
        values = _pairwise(values, distance, lambda a, b: F.xxhash64(a, b))
    values = F.transform(
        _without_last(values, GRAM - 1),
        lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 32), 31).bitwiseOR((F.lit(_LAST) - i).cast("long")),
    )
    # Smallest of 2, 4, 8 and then 16 successive entries.
    for distance in (1, 2, 4, 8):
        values = _pairwise(values, distance, lambda a, b: F.least(a, b))
    return F.array_distinct(_without_last(values, WINDOW - 1))


def entry_hash(entry: Column) -> Column:
    """The 32-bit hash of a fingerprint entry."""
    return F.shiftrightunsigned(entry, 31)


def entry_position(entry: Column) -> Column:
    """The unit of the text, from 0, at which an entry's gram starts."""
    return F.lit(_LAST) - entry.bitwiseAND(F.lit(_LAST))


def likeness(a: Column, b: Column) -> Column:
    """The distinct hashes that two fingerprints share, out of all that they
    have (0 to 1). Two empty fingerprints are alike."""
    def hashes(entries: Column) -> Column:
        return F.array_distinct(F.transform(entries, entry_hash))

    def share(x: Column, y: Column) -> Column:
        return let(F.size(F.array_intersect(x, y)), lambda both: F.when(
            F.size(x) + F.size(y) > 0, both / (F.size(x) + F.size(y) - both)
        ).otherwise(F.lit(1.0)))

    return let(hashes(a), lambda x: let(hashes(b), lambda y: share(x, y)))


def in_blocks(rows: DataFrame, key: str) -> tuple[DataFrame, WindowSpec]:
    """Cuts rows into blocks of neighbouring keys and returns them with a
    window over each block in key order.

    The first row of every block is repeated at the end of the block before
    it, and the first row of all at the end of the last block, with ``_copy``
    1; so each row finds its successor within its block, and no task holds
    more than a block. Keys are integers; null keys come first.
    """
    count = rows.count()
    blocks = min(MOST_BLOCKS, count // BLOCK_ROWS + 1)
    cuts = [i / blocks for i in range(blocks)]
    found = rows.agg(F.percentile_approx(key, cuts, max(10_000, 2 * blocks)), F.min(key)).first()
    starts = sorted({found[1], *(found[0] or [])} - {None}) or [0]
    # The block of a key is found in two steps: among every width-th start, and
    # then among the starts that follow it.
    width = int(len(starts) ** 0.5) + 1

    def literal(values: list[int]) -> Column:
        return F.lit(values).cast("array<bigint>")

    def up_to_key(values: Column) -> Column:
        return F.size(F.filter(values, lambda start: start <= F.col(key)))

    coarse = F.greatest(up_to_key(literal(starts[::width])) - 1, F.lit(0))
    rows = rows.withColumn("_coarse", coarse)
    fine = up_to_key(F.slice(literal(starts), F.col("_coarse") * width + 1, F.lit(width)))
    rows = rows.withColumn("_own", F.greatest(F.col("_coarse") * width + fine - 1, F.lit(0)))
    is_start = F.coalesce(F.get(literal(starts), F.col("_own")) == F.col(key), F.lit(False))
    before = F.pmod(F.col("_own") - 1, F.lit(len(starts)))
    places = F.when(is_start, F.array("_own", before)).otherwise(F.array("_own"))
    rows = rows.select("*", F.posexplode(places).alias("_copy", "_block")).drop("_coarse", "_own")
    return rows, Window.partitionBy("_block").orderBy("_copy", key)


def compare_with_next(documents: DataFrame, edit: Callable[[Column, Column], Column], key: str = "doc_id") -> DataFrame:
    """Fingerprints every text, the next document's text by ascending key
    (after the last comes the first), and ``edit(text, next text)``.

    Returns ``key``, ``text``, ``edited``, ``fingerprint``,
    ``next_fingerprint`` and ``edited_fingerprint``. Texts are shuffled once.
    """
    rows = documents.select(key, F.coalesce("text", F.lit("")).alias("text"))
    blocks, order = in_blocks(rows, key)
    return (
        blocks.withColumn("_next", F.lead("text").over(order))
        .withColumn("fingerprint", fingerprint("text"))
        .withColumn("next_fingerprint", F.lead("fingerprint").over(order))
        .where("_copy = 0")
        .withColumn("edited", edit(F.col("text"), F.col("_next")))
        .withColumn("edited_fingerprint", fingerprint("edited"))
        .select(key, "text", "edited", "fingerprint", "next_fingerprint", "edited_fingerprint")
    )
