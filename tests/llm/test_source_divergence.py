"""Source divergence against sums over every single term."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import source_divergence as module
from fleetlens.llm.source_divergence import source_divergence


def term_by_term(rows, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        lang, source, text = (value or "" for value in row)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    found = []
    for lang, names in sources.items():
        kept = [term for term, n in documents[lang].items() if n >= 3]

        def shares(group):
            words = sum(counts[group][term] for term in kept)
            return {term: 1 + 10**9 * (counts[group][term] + 1) // (words + len(kept)) for term in kept}

        whole, own = shares(lang), {name: shares((lang, name)) for name in names}
        for name in names:
            p = own[name]
            pairs = {other: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for other, q in own.items() if other != name}
            telling = {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept if counts[lang, name][t] and p[t] > whole[t]}
            for part, values, last in (("pair", pairs, None), ("term", telling, top)):
                ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[:last]
                found += [(lang, name, part, item, values[item], rank + 1) for rank, item in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize("columns", [1, 3, 50])
def test_blocks_of_columns_give_the_same_tables(monkeypatch, columns):
    rng = random.Random(2)
    uses = [[{"source": s, "n": rng.randint(1, 5)} for s in "abcd" if rng.random() < 0.6] for _ in range(300)]
    batch = pa.RecordBatch.from_pylist([{"lang": rng.choice(["en", "de"]), "uses": sources} for sources in uses])

    def tables():
        return sorted(tuple(row.values()) for part in module._level_products([batch]) for row in part.to_pylist())

    whole = tables()
    monkeypatch.setattr(module, "BLOCK_COLUMNS", columns)
    assert tables() == whole


def test_equals_sums_over_terms(spark):
    rng = random.Random(1)
    words = ["the", "The", "état", "naïve", "x1y", "中文", "a", "b", "c", "dd", "ee"]
    rows = [
        (rng.choice(["en", "fr", None]), rng.choice(["web", "Book", "", "news", None]), " ".join(rng.choices(words, k=rng.randint(0, 60))))
        for _ in range(80)
    ] + [("de", "one", "kurz"), ("de", "two", None), ("es", "alone", "uno uno"), ("en", "silent", "")] + [("en", "web", "a " * 30_000)] * 3
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, n long, item string")
    assert sorted(tuple(row) for row in source_divergence(documents, top_terms=4).collect()) == term_by_term(rows, 4)


def test_shares_stay_exact_with_many_words(spark):
    row = spark.createDataFrame([(2_999_999_999, 10**13 - 7, 7)], "n long, words long, terms long").select(
        module.share(F.col("n"), F.col("words"), F.col("terms"))).first()
    assert row[0] == 1 + 10**9 * 3_000_000_000 // 10**13


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).isEmpty()
