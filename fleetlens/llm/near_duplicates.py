"""Near-duplicate documents by MinHash signatures and a multi-index search.

A text is the set of its distinct word shingles. Its signature has one b-bit
value per hash function; two texts of similarity s agree in each value with
probability s. Signatures are cut into chunks so that any two signatures that
differ in few enough values agree, in some chunk, in all but an
allowed number of values (the pigeonhole principle). Every chunk is indexed once
for each choice of values to leave out, so all such pairs meet in an index
entry. Links are then confirmed on the full shingle sets.

Texts with equal sets are one class from the start, so exact copies are never
compared. Within an index entry, texts are first compared with one member each.
What is still in different groups after that is compared pair by pair, but a
large group of related texts must not produce a row per pair. So two texts that
have a rare shingle in common meet over that shingle, and any other two only if
what is left of them without their rare shingles allows the similarity. A longer
sketch of one bit per hash function must allow it too before texts are read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.scratch import release_unused

HASHES = 32
VALUE_BITS = 16
CHUNKS = 6
SKETCH_BITS = 256
# A shingle is rare if at most this many of the texts still compared have it. Any
# number gives the same links: it only decides where two texts meet.
RARE = 64
# The share of pairs at exactly the wanted similarity whose signatures may
# differ in too many values.
MISSED = 1e-4

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20240501)
_FACTORS = _RANDOM.integers(1, 1 << 62, HASHES + SKETCH_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(1, 1 << 62, HASHES + SKETCH_BITS, dtype=np.uint64)
_SKETCH = [f"sketch_{part}" for part in range(SKETCH_BITS // 64)]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words, A-Z
    lower-cased; of the whole text if it has fewer."""
    parts = text.encode("utf-8").lower().split() if text else []
    if not parts:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), dtype=np.uint64, count=len(parts))
    run = min(words, len(parts))
    total = np.full(len(parts) - run + 1, run, dtype=np.uint64)
    for place in range(run):
        total = _mix(total + hashes[place:len(hashes) - run + 1 + place])
    return np.unique(total)


def _signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signature, and the sketch as 64-bit words."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        hashed = shingles[None, start:start + 1024] * _FACTORS[:, None]
        hashed += _SHIFTS[:, None]
        least = np.minimum(least, hashed.min(axis=1))
    least = _mix(least)
    sketch = np.packbits((least[HASHES:] & np.uint64(1)).astype(np.uint8)).view(np.int64)
    return (least[:HASHES] & np.uint64((1 << VALUE_BITS) - 1)).astype(np.int32), sketch


def shingle_profile(text: Column | str, words: int) -> Column:
    """The set of a text in short: its size, an id that equal sets share, its
    signature and its sketch. Texts without words have size 0."""
    kind = pa.struct([
        ("n", pa.int64()), ("set_id", pa.int64()), ("signature", pa.list_(pa.int32())), *[(name, pa.int64()) for name in _SKETCH]
    ])

    @F.arrow_udf("n long, set_id long, signature array<int>, " + ", ".join(f"{name} long" for name in _SKETCH))
    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                shingles = shingle_hashes(text.as_py(), words)
                set_id = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
                signature, sketch = _signature(shingles)
                rows.append({"n": len(shingles), "set_id": set_id, "signature": signature, **dict(zip(_SKETCH, sketch))})
            yield pa.array(rows, type=kind)

    return profile(text)


def most_different(values: int, agree: float) -> int:
    """The number of differing values, out of ``values`` that each agree with
    probability ``agree``, that is exceeded in at most ``MISSED`` of cases."""
    tail, distance = 0.0, values
    while distance > 0:
        tail += math.comb(values, distance) * (1 - agree) ** distance * agree ** (values - distance)
        if tail > MISSED:
            break
        distance -= 1
    return distance


def chunks_for(distance: int) -> list[tuple[int, int]]:
    """The size of every chunk and how many of its values may differ. One more
    than each allowance, added up, exceeds ``distance``, so signatures within it
    stay within the allowance of some chunk."""
    wide, more = HASHES % CHUNKS, distance + 1 - CHUNKS
    return [
        (HASHES // CHUNKS + (chunk < wide), max(0, more // CHUNKS + (chunk < more % CHUNKS))) for chunk in range(CHUNKS)
    ]


def _index_keys(signature: str, distance: int) -> Column:
    """A key for each chunk and choice of its values to leave out."""
    keys, start = [], 0
    for size, errors in chunks_for(distance):
        for kept in combinations(range(start, start + size), size - errors):
            keys.append(F.xxhash64(F.lit(len(keys)), *[F.col(signature)[i] for i in kept]))
        start += size
    return F.array(*keys)


def _different(a: str, b: str) -> Column:
    """The number of sketch bits in which rows ``a`` and ``b`` differ."""
    words = [F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))) for name in _SKETCH]
    return sum(words[1:], words[0])


def _plausible(a: str, b: str, similarity: float) -> Column:
    """Whether the set sizes and sketches of rows ``a`` and ``b`` allow the
    similarity."""
    sizes = F.least(f"{a}.n", f"{b}.n") >= similarity * F.greatest(f"{a}.n", f"{b}.n")
    return sizes & (_different(a, b) <= most_different(SKETCH_BITS, (1 + similarity) / 2))


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            found = []
            for a, b in zip(left, right):
                x, y = shingle_hashes(a.as_py(), words), shingle_hashes(b.as_py(), words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.array(found, type=pa.bool_())

    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(needed, "id", "left_semi").checkpoint()
    for side in "ba":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.where(similar("text_a", "text_b")).select("a", "b")


def _rare_shingles(texts: DataFrame, words: int) -> DataFrame:
    """The shingles that few of ``texts`` have, with each text that has them:
    ``shingle`` and ``id``."""
    @F.arrow_udf("array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingle_hashes(text.as_py(), words).view(np.int64) for text in batch], type=pa.list_(pa.int64()))

    places = texts.select("id", F.explode(shingles("text")).alias("shingle"))
    rare = places.groupBy("shingle").agg(F.count("*").alias("places")).where(F.col("places") <= RARE)
    return places.join(rare.select("shingle"), "shingle")


def _can_share(a: str, b: str, similarity: float) -> Column:
    """Whether rows ``a`` and ``b`` can reach the similarity if they have none
    of their rare shingles in common."""
    common_a, common_b = F.col(f"{a}.n") - F.col(f"{a}.rare"), F.col(f"{b}.n") - F.col(f"{b}.rare")
    least_union = F.col(f"{a}.rare") + F.col(f"{b}.rare") + F.greatest(common_a, common_b)
    return F.least(common_a, common_b) >= similarity * least_union


def _nearest(entries: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """For every text ``b``, the most similar by sketch of the members ``a``
    that its entries name."""
    stars = entries.where("a <> id").select("a", F.col("id").alias("b")).distinct()
    stars = stars.join(sketches.alias("y"), F.col("b") == F.col("y.id")).select("a", "b", F.struct("y.*").alias("y"))
    stars = stars.join(sketches.alias("x"), (F.col("a") == F.col("x.id")) & _plausible("x", "y", similarity))
    return stars.groupBy("b").agg(F.min_by("a", F.struct(_different("x", "y"), "a")).alias("a"))


def _in_different_groups(rows: DataFrame, by: str, groups: DataFrame) -> DataFrame:
    """The rows whose ``by`` occurs in more than one group, with ``component``."""
    grouped = rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy(by).agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b")
    return grouped.join(mixed.select(by), by)


def _meet(rows: DataFrame, by: str, possible: Column) -> DataFrame:
    """The pairs of rows ``x`` and ``y`` from different groups that agree in
    ``by`` and are ``possible``."""
    pairs = rows.alias("x").join(rows.alias("y"), (F.col(f"x.{by}") == F.col(f"y.{by}")) & (
        F.col("x.id") < F.col("y.id")
    ) & (F.col("x.component") != F.col("y.component")) & possible)
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, words: int, percent: int, key: str = "doc_id") -> DataFrame:
    """Groups documents linked by a similarity of at least ``percent`` in a
    hundred of their ``words``-word shingle sets.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that
    can be reached over links. Null, empty and blank texts link with nothing.
    Keys must not be null; rows that repeat a key are one document.
    """
    similarity, spark = percent / 100, documents.sparkSession
    texts = documents.select(F.col(key).alias("id"), "text")
    sets = texts.select("id", shingle_profile("text", words).alias("p")).select("id", "p.*").checkpoint()
    with_words = sets.where("n > 0")
    classes = with_words.groupBy("set_id", "n").agg(F.min("id").alias("class_id")).checkpoint()
    several = with_words.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi").checkpoint()

    entries = several.select("id", F.explode(_index_keys("signature", most_different(HASHES, similarity))).alias("entry"))
    first = entries.groupBy("entry").agg(F.min("id").alias("a"), F.max("id").alias("_last")).where("a < _last").drop("_last").checkpoint()
    entries = entries.join(first, "entry").select("entry", "id", "a").checkpoint()
    del first
    release_unused(spark)
    sketches = several.select("id", "n", *_SKETCH)
    # Most texts share no entry. The others are picked once, so that later steps
    # do not shuffle the whole corpus again.
    texts = texts.join(entries.select("id").distinct(), "id", "left_semi").checkpoint()
    release_unused(spark)
    nearest = _nearest(entries, sketches, similarity).checkpoint()
    links = _confirm(nearest, texts, words, percent).checkpoint()
    release_unused(spark)
    groups = connected_components(links)

    # Entries whose members are still in different groups: one more comparison
    # with the member that has the fewest rare shingles, being most like the rest.
    entries = _in_different_groups(entries.select("entry", "id"), "entry", groups).select("entry", "id").checkpoint()
    rare = _rare_shingles(texts.join(entries.select("id").distinct(), "id", "left_semi"), words).checkpoint()
    counts = rare.groupBy("id").agg(F.count("*").alias("rare"))
    sketches = sketches.join(entries.select("id").distinct(), "id", "left_semi").join(counts, "id", "left").fillna(0, "rare").checkpoint()
    typical = entries.join(sketches.select("id", "rare"), "id").groupBy("entry").agg(F.min_by("id", F.struct("rare", "id")).alias("a"))
    nearest = _nearest(entries.join(typical, "entry"), sketches, similarity).checkpoint()
    links = links.union(_confirm(nearest, texts, words, percent)).checkpoint()
    release_unused(spark)
    groups = connected_components(links)

    # Then every pair that is still in different groups and can be similar.
    plausible = _plausible("x", "y", similarity)
    over_rare = _in_different_groups(rare, "shingle", groups).join(sketches, "id")
    alike = sketches.where(F.col("n") - F.col("rare") >= similarity * F.col("n"))
    over_entries = _in_different_groups(entries.join(alike.select("id"), "id"), "entry", groups).join(alike, "id")
    pairs = _meet(over_rare, "shingle", plausible).union(
        _meet(over_entries, "entry", plausible & _can_share("x", "y", similarity))
    ).distinct().checkpoint()
    release_unused(spark)
    groups = connected_components(links.union(_confirm(pairs, texts, words, percent)))
    release_unused(spark)

    members = sets.join(classes, ["set_id", "n"], "left").withColumn("class_id", F.coalesce("class_id", "id"))
    return members.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "class_id").alias("component_id")
    )
