"""The document operators over a folder of tables, with their production
settings. Each function takes (spark, tables folder) and returns one row per
document unless it says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import benchmark_overlap, personal_data, quality, shard_assignment, toxicity, winnowing
from fleetlens.llm.byte_bpe import ByteBpe
from fleetlens.llm.labelled_sample import hash_fold
from fleetlens.llm.near_duplicates import near_duplicate_groups
from fleetlens.llm.repeated_passages import remove_repeated_passages
from fleetlens.llm.source_divergence import source_divergence
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.scratch import work_dir
from fleetlens.session import ship_package
from fleetlens.sources.tables import table

SHARDS = 40
GOOD_QUALITY = 0.3
TOXIC = 0.7


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    ship_package(spark)
    return table(spark, sf_dir, "documents")


def _sha256(column: Column) -> Column:
    return F.sha2(column, 256)


def vocabulary(spark: SparkSession, **settings: int) -> ByteBpe:
    """The multilingual 50k vocabulary in the folder TOKENIZER_DIR."""
    return ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), **settings)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every text, with digests of its ids and of the bytes
    they decode to."""
    bpe = vocabulary(spark)
    encoded = _documents(spark, sf_dir).select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.select("doc_id", "ids", bpe.decode("ids").alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every text lies inside passages of benchmark items."""
    found = benchmark_overlap.find_benchmark_passages(
        _documents(spark, sf_dir).select("doc_id", "text"), table(spark, sf_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        benchmark_overlap.words_hit().alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", "overlap.items").cast("binary")).alias("items_sha256"),
        benchmark_overlap.is_contaminated().alias("contaminated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every text; one document in five is held out of the
    fit."""
    documents, held_out = _documents(spark, sf_dir), hash_fold("doc_id", 5) == 0
    model = quality.fit_quality(documents, table(spark, sf_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every text; one document in three is held out of the
    fit."""
    documents, held_out = _documents(spark, sf_dir), hash_fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(documents, table(spark, sf_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place within the shard of every document, and its shard once
    one more is appended."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _documents(spark, sf_dir).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_assignment.shard_of("doc_id", SHARDS).alias("shard"),
        shard_assignment.shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )
    numbered = shard_assignment.number_slots(rows, "shard", ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited form whose last quarter is
    taken from the next document, and how alike they are."""
    def edit(text: Column, following: Column) -> Column:
        size = F.char_length(text)
        replaced = F.floor(size / 4).cast("int")
        return F.concat(F.substring(text, F.lit(1), size - replaced), F.substring(following, F.lit(1), replaced))

    compared = winnowing.compare_with_next(_documents(spark, sf_dir), edit).withColumns({
        "near_edited": winnowing.likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
        "near_next": winnowing.likeness(F.col("fingerprint"), F.col("next_fingerprint")),
    })
    return compared.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        _sha256(F.col("edited").cast("binary")).alias("edited_sha256"),
        F.concat_ws(",", F.col("fingerprint").cast("array<string>")).alias("fingerprint"),
        F.concat_ws(",", F.col("edited_fingerprint").cast("array<string>")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every text holds personal data: counts and a digest of the strict
    formats, and all spans found."""
    documents = _documents(spark, sf_dir)
    scores = personal_data.learn_candidates(documents)
    found = documents.select(
        "doc_id",
        personal_data.strict_spans("text").alias("strict"),
        personal_data.personal_spans("text", scores).alias("found"),
    )

    def count_of(kind: str) -> Column:
        return F.size(F.filter("strict", lambda span: span["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        _sha256(personal_data.describe_spans(F.col("strict")).cast("binary")).alias("base_sha256"),
        personal_data.describe_spans(F.col("found")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to; the first of
    each is kept."""
    groups = near_duplicate_groups(_documents(spark, sf_dir), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text without the passages that an earlier document already has."""
    return remove_repeated_passages(_documents(spark, sf_dir))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every text lies in a token file, with a checksum of its ids: the file
    is written to the session's shared folder and read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = work_dir(spark, "token-files")
    write_token_files(_documents(spark, sf_dir), folder, tokenizer, end_id=0)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which terms
    mark each source."""
    return source_divergence(_documents(spark, sf_dir))
