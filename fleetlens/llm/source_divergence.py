"""How far the sources of a corpus differ in the words they use.

Within a language, every source gives each term a smoothed share of its words. Two
sources are compared over all terms, and each source with its whole language term by
term, by the squared difference of the shares over the expected share.

A share depends only on the source and on the term's count there, its level. So it is
enough to know how many terms have level a in one source and level b in another. A
matrix with a column for each (source, level), holding 1 where a term has it, gives all
these joint tables at once when multiplied by its transpose. The product is taken in
blocks of terms, which Spark adds up. Terms that a source lacks have level 0; they are
priced from the tables' totals and take no columns.

All shares are whole billionths and all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.scratch import work_dir

# Terms with a smaller number of documents in their language are left out.
LEAST_DOCUMENTS = 3
# Terms in one matrix, and columns multiplied at once.
BLOCK_TERMS = 2_048
BLOCK_COLUMNS = 2_048
# Entries that a task counts before it hands them to Spark.
_COUNTED = 400_000

# Letters A-Z in lower case; other characters up to 127 than letters part the terms.
_TERMS = bytes(
    byte | 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte > 127 else 32 for byte in range(256)
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term of each task."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in groups.items():
            if times:
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(times)), pa.array([source] * len(times)),
                    pa.array(times.keys(), type=pa.binary()).cast(pa.string()), pa.array(times.values(), type=pa.int64()),
                    pa.array([documents[term] for term in times], type=pa.int64()),
                ], names=["lang", "source", "term", "n", "documents"])
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
            terms = text.encode("utf-8").translate(_TERMS).split()
            times, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            times.update(terms)
            documents.update(set(terms))
        if sum(len(times) for times, _ in groups.values()) > _COUNTED:
            yield from counted()
    yield from counted()


def shared_terms(documents: DataFrame) -> DataFrame:
    """The terms that enough documents of their language have: ``lang``, ``term`` and
    ``uses``, the sources that have it with its count in each."""
    texts = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    # Each task has counted already, so a common term has few rows here.
    per_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return per_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("documents").alias("documents")
    ).where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")


def _level_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The joint tables of each block of terms: how many terms have level ``a`` in
    ``source`` and level ``b`` in ``other``, each pair of sources in one order."""
    for batch in batches:
        langs = batch["lang"].to_numpy(zero_copy_only=False)
        for lang in np.unique(langs):
            uses = batch["uses"].filter(pa.array(langs == lang))
            for start in range(0, len(uses), BLOCK_TERMS):
                yield from _multiply(lang, uses.slice(start, BLOCK_TERMS))


def _multiply(lang: str, uses: pa.ListArray) -> Iterator[pa.RecordBatch]:
    sizes = np.diff(uses.offsets.to_numpy())
    sources, source = np.unique(uses.flatten().field("source").to_numpy(zero_copy_only=False), return_inverse=True)
    levels, level = np.unique(uses.flatten().field("n").to_numpy(), return_inverse=True)
    columns, column = np.unique(source * len(levels) + level, return_inverse=True)
    term = np.repeat(np.arange(len(uses)), sizes)

    def indicators(first: int) -> np.ndarray:
        here = (column >= first) & (column < first + BLOCK_COLUMNS)
        block = np.zeros((len(uses), min(BLOCK_COLUMNS, len(columns) - first)), dtype=np.float32)
        block[term[here], column[here] - first] = 1
        return block

    for left in range(0, len(columns), BLOCK_COLUMNS):
        ones = indicators(left)
        for right in range(left, len(columns), BLOCK_COLUMNS):
            # Counts up to the block's number of terms are exact in these floats.
            product = ones.T @ (ones if right == left else indicators(right))
            a, b = np.nonzero(product)
            once = a + left <= b + right
            a, b = a[once], b[once]
            x, y = columns[a + left], columns[b + right]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(a), type=pa.string()),
                pa.array(sources[x // len(levels)], type=pa.string()), pa.array(levels[x % len(levels)]),
                pa.array(sources[y // len(levels)], type=pa.string()), pa.array(levels[y % len(levels)]),
                pa.array(product[a, b].astype(np.int64)),
            ], names=["lang", "source", "a", "other", "b", "terms"])


def joint_levels(terms: DataFrame) -> DataFrame:
    """The joint level tables of all pairs of sources, from :func:`shared_terms`. A
    source paired with itself gives how many terms have each level."""
    schema = "lang string, source string, a long, other string, b long, terms long"
    return terms.select("lang", "uses").mapInArrow(_level_products, schema).groupBy(
        "lang", "source", "a", "other", "b").agg(F.sum("terms").alias("terms"))


def share(count: Column | int, words: Column, terms: Column) -> Column:
    """A term's smoothed share of a source's words, in whole billionths plus one.
    Null where there are neither words nor terms."""
    count = (F.lit(count) if isinstance(count, int) else count).cast("decimal(20,0)")
    return F.call_function("div", (count + 1) * 1_000_000_000, F.nullif(words + terms, F.lit(0)).cast("decimal(20,0)")) + 1


def price(p: Column, q: Column) -> Column:
    """The squared difference of two shares over the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _pairs(sizes: DataFrame, tables: DataFrame) -> DataFrame:
    """Each source's distance from every other source of its language."""
    def side(name: str, words: str) -> DataFrame:
        return sizes.select("lang", F.col("source").alias(name), F.col("words").alias(words), "all_terms")

    pairs = side("source", "words").join(side("item", "other_words").drop("all_terms"), "lang").where("source <> item")
    p, q = (lambda n: share(n, F.col("words"), F.col("all_terms"))), (lambda n: share(n, F.col("other_words"), F.col("all_terms")))
    absent = price(p(0), q(0))

    def weighted(terms: str, value: Column) -> Column:
        return (F.col(terms).cast("decimal(18,0)") * value.cast("decimal(20,0)")).cast("decimal(38,0)").alias("value")

    key = ["lang", "source", "item"]
    levels = tables.where("source = other").select("lang", "source", "a", "terms")
    both = tables.where("source <> other")
    both = both.select("lang", "source", "a", F.col("other").alias("item"), "b", "terms").union(
        both.select("lang", "other", "b", F.col("source").alias("item"), "a", "terms"))
    a, b = F.col("a"), F.col("b")
    parts = [
        # As if no source had any term, then what each source's own terms change,
        # then what the terms of both change besides.
        pairs.select(*key, weighted("all_terms", absent)),
        pairs.join(levels, ["lang", "source"]).select(*key, weighted("terms", price(p(a), q(0)) - absent)),
        pairs.join(levels.select("lang", F.col("source").alias("item"), F.col("a").alias("b"), "terms"), ["lang", "item"])
        .select(*key, weighted("terms", price(p(0), q(b)) - absent)),
        pairs.join(both, key).select(*key, weighted("terms", price(p(a), q(b)) - price(p(a), q(0)) - price(p(0), q(b)) + absent)),
    ]
    every = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    return every.groupBy(*key).agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value"))


def source_divergence(documents: DataFrame, top_terms: int = 200) -> DataFrame:
    """Compares the sources of each language in ``documents`` (``lang``, ``source``,
    ``text``; nulls are empty texts).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has every other source of the language with its distance; part ``term``
    has the ``top_terms`` terms that the source uses most above the language's own
    share. Sources without terms have pairs too. Greater values rank first, then
    smaller items.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "source-divergence")
    shared_terms(documents).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    joint_levels(terms).write.parquet(f"{folder}/tables")
    tables = spark.read.parquet(f"{folder}/tables")

    groups = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    words = tables.where("source = other").groupBy("lang", "source").agg(F.sum(F.col("a") * F.col("terms")).alias("words"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("all_terms"))
    groups.join(words, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0, ["words", "all_terms"]).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = _pairs(sizes, tables).withColumn("rank", F.row_number().over(ranked))

    in_lang = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["n"])
    uses = terms.select("lang", F.col("term").alias("item"), in_lang.alias("in_lang"), F.inline("uses"))
    lang_words = sizes.groupBy("lang").agg(F.sum("words").alias("lang_words"))
    shares = uses.join(sizes, ["lang", "source"]).join(lang_words, "lang").select(
        "lang", "source", "item",
        share(F.col("n"), F.col("words"), F.col("all_terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_words"), F.col("all_terms")).alias("q"),
    ).where("p > q")
    telling = shares.select("lang", "source", "item", price(F.col("p"), F.col("q")).alias("value")).withColumn(
        "rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)

    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(telling.withColumn("part", F.lit("term")).select(columns))
