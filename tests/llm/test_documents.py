"""The document operators against plain Python on small invented texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetlens.llm import benchmark_overlap, personal_data, quality, repeated_passages, toxicity, warc_fixity, winnowing
from fleetlens.llm.byte_bpe import ByteBpe, load_ranks
from fleetlens.llm.components import connected_components
from fleetlens.llm.near_duplicates import chunks_for, near_duplicate_groups
from fleetlens.llm.shard_assignment import jump_hash, number_slots, shard_of

ODD = [None, "", " ", "\n\n", "a", "a" * 3000, "a  b   c\n \n d", "é中文😀 1²", "x", "x"]
SCHEMA = "doc_id long, text string, score string, n long, id string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "s", i, "i") for i, text in enumerate(texts)], SCHEMA)


def sentence(rng, size):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(size)) + ". "


def test_encoding_equals_tiktoken_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=load_ranks(path), special_tokens={})
    rng = random.Random(1)
    parts = ["the", "ing", " ", "  ", "\n", "\t", "'s", "1", "²", "é", "中", "࢏", "!!", "<|endoftext|>", "😀"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
    bpe = ByteBpe(spark, path)
    rows = documents(spark, texts).select("doc_id", bpe.encode("text").alias("ids")).withColumn("back", bpe.decode("ids"))
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == expected.encode_ordinary(text)
        assert bytes(row.back).decode() == text


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(12):
        base = sentence(rng, 80).split()
        for edits in (0, 0, 1, 2, 4, 6, 9):
            copy = list(base)
            for place in rng.sample(range(80), edits):
                copy[place] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicate_groups(documents(spark, texts), words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts))
    }


def test_chunk_allowances_exceed_the_distance():
    for distance in range(6, 25):
        assert sum(errors + 1 for _, errors in chunks_for(distance)) == distance + 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_fingerprints_find_shared_passages(spark):
    rng = random.Random(3)
    shared = sentence(rng, 40)
    texts = [sentence(rng, 50) + shared, shared + sentence(rng, 50), sentence(rng, 60), *ODD]
    rows = winnowing.compare_with_next(documents(spark, texts), lambda text, following: following).orderBy("doc_id").collect()
    for i, row in enumerate(rows):
        assert row.edited == (texts[(i + 1) % len(texts)] or "")
        assert row.next_fingerprint == row.edited_fingerprint
    like = [set(e >> 31 for e in row.fingerprint) for row in rows]
    assert like[0] & like[1] and not like[0] & like[2]
    assert rows[-1].fingerprint == rows[-2].fingerprint


def test_fingerprints_outlast_an_insertion_in_text_without_spaces(spark):
    rng = random.Random(10)
    text = "".join(chr(rng.randint(ord("一"), ord("龥"))) for _ in range(400))
    rows = spark.createDataFrame([(text, "新" + text)], "a string, b string")
    like = rows.select(winnowing.fingerprint("a").alias("a"), winnowing.fingerprint("b").alias("b"))
    assert like.select(winnowing.likeness(F.col("a"), F.col("b"))).first()[0] > 0.8


def test_repeated_passages_keep_the_first_place(spark):
    rng = random.Random(4)
    passage = "".join(sentence(rng, 12) for _ in range(5))
    own = [sentence(rng, 30) for _ in range(3)]
    texts = [own[0] + passage, own[1] + passage + own[2], passage, *ODD]
    found = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found[0] == texts[0] and found[1] == own[1] + own[2] and found[2] == ""
    assert [found[i + 3] for i in range(len(ODD))] == ODD


def test_repeated_passages_go_up_to_their_last_sentence(spark):
    rng = random.Random(8)
    passage = "".join(sentence(rng, size) for size in (9, 10, 11, 10, 9))
    own = [sentence(rng, 30) for _ in range(4)]
    texts = [own[0] + passage + own[1], own[2] + passage + own[3]]
    found = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: own[2] + own[3]}


@pytest.mark.parametrize("turn", [1, 2, 3, 5, 8, 13, 20])
def test_words_repeated_over_and_over_are_cut_alike(turn):
    for start in range(20):
        words = [f"w{start}x{i}" for i in range(turn)]
        lengths = [len(part.split()) for part in repeated_passages.sentences(" ".join(words * 100))]
        assert max(lengths) < repeated_passages.LONG_SENTENCE + turn
        runs = Counter(run["hash"] for run in repeated_passages._runs(" ".join(words * 100)))
        assert len(runs) <= 2 * turn + 4


def test_repeated_passages_in_scripts_without_spaces(spark):
    rng = random.Random(9)

    def written(first, last, size, end=""):
        return "".join(chr(rng.randint(ord(first), ord(last))) for _ in range(size)) + end

    chinese = "".join(written("一", "龥", 30, "。") for _ in range(4))
    thai = written("ก", "ฮ", 400)
    own = [written("一", "龥", 50, "！") for _ in range(2)] + [written("ก", "ฮ", 90) for _ in range(2)]
    texts = [own[0] + chinese, own[1] + chinese, own[2] + thai, own[3] + thai]
    rows = repeated_passages.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows[:3]] == [texts[0], own[1], texts[2]]
    assert rows[1].removed_words == len(chinese) // 2
    assert rows[3].text.startswith(own[3]) and len(rows[3].text) < len(own[3]) + 80
    assert "".join(repeated_passages.sentences("ที่นี่ " * 30 + "你好。Hello there! ")) == "ที่นี่ " * 30 + "你好。Hello there! "


def test_benchmark_passages_by_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    items = [(str(i), " ".join(rng.choices(words, k=k))) for i, k in enumerate((3, 13, 20, 40))] + [("4", None), ("5", "")]
    texts = ODD + [
        " ".join(rng.choices(words, k=20)) + ", " + rng.choice(items[:4])[1].upper() + "! " + " ".join(rng.choices(words, k=9))
        for _ in range(30)
    ]
    found = benchmark_overlap.find_benchmark_passages(
        documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), into="score"
    ).select("doc_id", "score.n_words", benchmark_overlap.words_hit("score").alias("n_hit"), "score.items")
    for row in found.collect():
        text = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (texts[row.doc_id] or "").lower())
        hit, which = set(), set()
        for item, passage in items:
            own = (passage or "").split()
            for start in range(max(1, len(own) - 12) if own else 0):
                window = own[start:start + 13]
                for at in range(len(text) - len(window) + 1):
                    if text[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        which.add(item)
        assert (row.n_words, row.n_hit, row["items"]) == (len(text), len(hit), sorted(which))


@pytest.mark.parametrize("window", [1, 2, 5, 6, 13])
def test_every_benchmark_passage_is_found(window):
    rng = random.Random(window)
    items = [(str(i), " ".join(rng.choices("abc", k=rng.randint(0, 18)))) for i in range(12)]
    automaton = benchmark_overlap.PassageAutomaton([*items, (None, "b a")], window)
    for _ in range(200):
        text = rng.choices("abcd", k=rng.randint(0, 30))
        hit, which = set(), set()
        for item, passage in [*items, (None, "b a")]:
            own = passage.split()
            for start in range(max(1, len(own) - window + 1) if own else 0):
                part = own[start:start + window]
                for at in range(len(text) - len(part) + 1):
                    if text[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        which.add(item)
        found = automaton.scan(" ".join(text))
        assert {i for h in found["hits"] for i in range(h["first"], h["last"] + 1)} == hit
        assert found["items"] == sorted(which - {None})


def test_a_large_benchmark_takes_one_scan(spark):
    rng = random.Random(12)
    items = [(str(i), sentence(rng, 4500)) for i in range(100)]
    docs = documents(spark, [*(text[7000:7700] for _, text in items), *ODD])
    found = benchmark_overlap.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    listed = {r.doc_id: r["items"] for r in found.select("doc_id", "overlap.items").collect()}
    assert listed == {i: [str(i)] if i < 100 else [] for i in range(100 + len(ODD))}


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses and numbers.
    texts = ["mail a.b@x.example.org now", "ip 10.0.0.256 or 10.0.0.1", "4111 1111 1111 1111 and 4111111111111112", "call +1 (555) 010-1234.", *ODD]
    spans = personal_data.strict_spans("text")
    rows = documents(spark, texts).select(
        "doc_id", personal_data.describe_spans(spans).alias("s"), personal_data.mask_spans("text", spans).alias("m")
    ).orderBy("doc_id").collect()
    assert [r.s for r in rows[:4]] == ["email:5:22", "ip:17:25", "card:0:19", "phone:5:22"]
    assert [r.m for r in rows] == [
        "mail [EMAIL] now", "ip 10.0.0.256 or [IP]", "[CARD] and 4111111111111112", "call [PHONE].", *ODD]


def test_context_makes_a_candidate_likelier():
    scores = personal_data.fit_reliability({"phone|1|1|1|001": 50, "phone|1|0|0|001": 20, "phone|0|0|0|010": 500})
    assert scores["phone|1|1|1|001"] > 0.9 > 0.5 > scores["phone|0|0|0|010"]


@pytest.mark.parametrize("shards", [1, 2, 40])
def test_an_added_shard_only_takes_rows(shards):
    keys = np.random.default_rng(6).integers(-(2**63), 2**63 - 1, 20_000)
    before, after = jump_hash(keys, shards), jump_hash(keys, shards + 1)
    assert set(after[before != after]) == {shards}
    assert max(Counter(before.tolist()).values()) < 1.3 * len(keys) / shards


def test_slots_have_no_gaps(spark):
    rows = spark.range(3000).select("id", shard_of("id", 7).alias("shard"))
    for row in number_slots(rows, "shard", ["id"]).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect():
        assert row.s == list(range(len(row.s)))


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(7)
    rude = ["blockhead", "nitwit", "dimwitted"]
    texts, labels = [], []
    for i in range(600):
        bad = i % 3 == 0
        words = sentence(rng, 40).split()
        if bad:
            words[5], words[20] = rng.choice(rude), rng.choice(rude)
        texts.append(" ".join(words) if i % 2 else " ".join(words).upper() + "!!!")
        labels.append((i, int(bad), i % 2))
    docs = documents(spark, [*texts, *ODD])
    known = spark.createDataFrame(labels, "doc_id long, toxic int, quality int").where("doc_id < 400")
    scored = docs.select(
        "doc_id",
        toxicity.toxicity_score("text", toxicity.fit_toxicity(docs, known)).alias("t"),
        quality.quality_score("text", quality.fit_quality(docs, known)).alias("q"),
    ).collect()
    right = [((r.t >= 0.5) == labels[r.doc_id][1], (r.q >= 0.5) == labels[r.doc_id][2]) for r in scored if 400 <= r.doc_id < 600]
    assert np.mean(right, axis=0).min() > 0.95
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in scored)


def test_audit_locates_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", "p" * i) for i in range(300)] + [(300, None, None)], "page_id long, url string, html string")
    records = warc_fixity.warc_records(pages, archives=3).checkpoint()
    damaged = records.where("page_id <> 5").withColumn("record", F.when(F.col("page_id") == 9, "lost").otherwise(F.col("record")))
    found = warc_fixity.audit_replicas(warc_fixity.record_digests(records), warc_fixity.record_digests(damaged))
    assert {(r.page_id, r.status) for r in found.join(records, ["archive", "offset"]).collect()} == {(5, "missing"), (9, "altered")}
    assert warc_fixity.audit_replicas(warc_fixity.record_digests(records), warc_fixity.record_digests(records)).isEmpty()


def test_every_page_has_one_record(spark):
    rows = [(None, "u", "a"), (None, "u", "b"), (None, "u", "b"), (1, "u", "c"), (1, "u", "c"), (1, "u", "dd"), (2, "u", "e")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc_fixity.warc_records(pages, archives=2).collect()
    assert Counter((r.page_id, r.record.split("\r\n\r\n")[1]) for r in records) == Counter((i, html) for i, _, html in rows)
    ends = {0: 0, 1: 0}
    for r in sorted(records, key=lambda r: (r.archive, r.offset)):
        assert r.offset == ends[r.archive]
        ends[r.archive] += len(r.record)


def test_empty_tables(spark):
    none = documents(spark, []).select("doc_id", "text")
    assert near_duplicate_groups(none, 3, 85).isEmpty()
    assert repeated_passages.remove_repeated_passages(none).isEmpty()
    assert winnowing.compare_with_next(none, lambda text, following: text).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    toxicity.fit_toxicity(none, labels)
    quality.fit_quality(none, labels)
    assert personal_data.learn_candidates(none) == {}


def test_secrets_are_told_from_other_long_words(spark):
    # Access keys, article numbers and texts invented for this test.
    rng = random.Random(11)
    texts, planted = [], {}
    for i in range(300):
        words = sentence(rng, 30).split()
        code = "".join(rng.choices("0123456789abcdef", k=40))
        if i % 3 == 0:
            words[12] = f'{rng.choice(["token", "api_key", "PASSWORD"])} = "{code}"'
            planted[i] = code
        elif i % 3 == 1:
            words[12] = f"article-{code[:9]}-{i}-red"
        texts.append(" ".join(words))
    docs = documents(spark, [*texts, *ODD])
    spans = personal_data.personal_spans("text", personal_data.learn_candidates(docs))
    found = {r.doc_id: r for r in docs.select("doc_id", spans.alias("spans"), personal_data.mask_spans("text", spans).alias("masked")).collect()}
    caught = {i: [texts[i][s.start:s.end] for s in r.spans] for i, r in found.items() if r.spans}
    right = sum(values == [planted.get(i)] for i, values in caught.items())
    assert right / len(planted) >= 0.95 and right / len(caught) >= 0.95
    assert all(planted[i] not in found[i].masked and "[SECRET]" in found[i].masked for i in caught if i in planted)
