"""Prepares a document corpus for language-model training.

``run`` applies the stages in turn. Each works on all that the one before it
kept, and is written as Parquet before the next one starts, so a lost executor
costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import benchmark_overlap, personal_data, toxicity
from fleetlens.llm.document_queries import TOXIC, vocabulary
from fleetlens.llm.near_duplicates import near_duplicate_groups
from fleetlens.scratch import work_dir
from fleetlens.session import ship_package
from fleetlens.sources.tables import table

# Encoded pieces that a Python worker remembers. The executors still hold memory
# from the stages before, so this is less than where texts are only encoded.
REMEMBERED_BYTES = 50 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score("text", model) < TOXIC)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    groups = near_duplicate_groups(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a notable part."""
    found = benchmark_overlap.find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), into="_overlap")
    return found.where(~benchmark_overlap.is_contaminated("_overlap")).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    scores = personal_data.learn_candidates(docs)
    masked = docs.withColumn("text", personal_data.mask_spans("text", personal_data.personal_spans("text", scores)))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    bpe = vocabulary(spark, remembered=REMEMBERED_BYTES)
    encoded = docs.select("doc_id", "lang", "source", bpe.encode("text").alias("token_ids"))
    return encoded.withColumns({
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded": bpe.decode("token_ids").cast("string"),
    })


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    ship_package(spark)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
