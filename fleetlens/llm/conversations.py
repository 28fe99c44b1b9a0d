"""Finding and repairing broken turns of chat transcripts.

Turns have ``conv_id``, ``turn`` (their place), ``role`` and ``text``. Turns with the
same place are taken in an order that depends on what they say. A null role or text is
read as one space; a null place comes first.

No step needs a whole conversation's texts in one task: turns are put in order over all
tasks, repeated ones are found by hashes of what they say, and runs of at most
``1 << RUN_BITS`` turns are aligned on their own. Only the lists of edits, a few bytes for
each turn, are joined per conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.turn_alignment import align_run, chain_runs
from fleetlens.scratch import work_dir

RUN_BITS = 6
FAULTS = ("blank", "duplicate", "truncated")
_SPACE = r"\x20\x09-\x0D"
_WAY = "struct<before:int,behind:int,cost:bigint,edits:string>"


def _ways(turns: Column) -> Column:
    """The best edits of a run of turns for each state before and after it."""
    @F.arrow_udf(f"array<{_WAY}>")
    def ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("before", pa.int32()), ("behind", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        for batch in batches:
            yield pa.array([[
                {"before": before, "behind": behind, "cost": cost, "edits": edits}
                for (before, behind), (cost, edits) in align_run(run).items()
            ] for run in batch.to_pylist()], type=kind)

    return ways(turns)


def _chained(runs: Column) -> Column:
    """The cost and edits of a conversation from the ways of its runs in order."""
    @F.arrow_udf("cost long, audit string")
    def chained(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("cost", pa.int64()), ("audit", pa.string())])
        for batch in batches:
            found = []
            for runs in batch:
                cost, audit = chain_runs([
                    {(way["before"], way["behind"]): (way["cost"], way["edits"]) for way in run} for run in runs.as_py()
                ])
                found.append({"cost": cost, "audit": audit})
            yield pa.array(found, type=kind)

    return chained(runs)


def _placed(audit: Column, runs: Column) -> Column:
    """The turns of a repaired conversation: ``place`` (of the original turn, null if
    it is new), ``position`` and ``role`` (null if the turn keeps its own). ``runs``
    has the first place and the number of turns of each run."""
    @F.arrow_udf("array<struct<place:bigint,position:bigint,role:string>>")
    def placed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("place", pa.int64()), ("position", pa.int64()), ("role", pa.string())]))
        for audits, runs in batches:
            found = []
            for audit, runs_of in zip(audits.to_pylist(), runs.to_pylist()):
                places = (place for run in runs_of for place in range(run["place"], run["place"] + run["size"]))
                # An odd number of turns means that a system turn comes first.
                shift = (len(audit) - audit.count("D")) % 2
                turns = []
                for edit in audit:
                    place = None if edit == "I" else next(places)
                    if edit != "D":
                        role = "assistant" if (len(turns) - shift) % 2 else "user"
                        turns.append({"place": place, "position": len(turns), "role": None if edit == "K" else role})
                found.append(turns)
            yield pa.array(found, type=kind)

    return placed(audit, runs)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finds the faults of every conversation and the cheapest edits that mend it.

    The first result has one row per conversation: ``gaps`` (places without a turn),
    ``blank``, ``duplicate`` and ``truncated`` turns (each turn's first fault counts),
    ``illegal`` (neighbours whose roles do not follow each other), and the ``cost`` and
    ``audit`` of the repair, with one letter per edit: K (keep), R (give another role),
    D (delete), I (insert an empty turn). The second has the repaired turns:
    ``conv_id``, ``position``, ``role``, ``text``. Turns without ``conv_id`` are left out.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "conversations")
    said = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    said = said.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", F.lit(1), "role")})

    # Narrow rows in order, numbered by place. Numbers of neighbours follow each other.
    order = ["conv_id", "turn", "h1", "h2"]
    initial = F.substring("role", 1, 1)
    said.select(
        *order,
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank")
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated").alias("fault"),
    ).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")
    first = ordered.groupBy("conv_id", "h1", "h2").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("first").isNull(), "duplicate").otherwise(F.col("fault"))
    judged = ordered.join(first, ["conv_id", "place"], "left").withColumn("fault", fault)

    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(
        F.col("fault") == "truncated", F.translate("initial", "sua-", "SUA_")).otherwise(F.col("initial"))
    runs = judged.groupBy("conv_id", F.shiftright("place", RUN_BITS).alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("place", "initial", code.alias("code")))).alias("turns"),
        F.count("*").alias("size"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS],
    )
    whole = runs.select(
        "conv_id", "size", *FAULTS, F.col("turns.place")[0].alias("place"),
        F.array_join("turns.initial", "").alias("initials"), _ways(F.array_join("turns.code", "")).alias("ways"),
    ).groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in FAULTS],
        F.array_sort(F.collect_list(F.struct("place", "size", "initials", "ways"))).alias("runs"),
    )
    initials = F.array_join("runs.initials", "")
    followed = F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    whole.select(
        "conv_id", *FAULTS, (F.length(initials) - 1 - followed).cast("long").alias("illegal"),
        _chained(F.col("runs.ways")).alias("repair"), F.transform("runs", lambda run: F.struct(run["place"], run["size"])).alias("runs"),
    ).select("*", "repair.*").drop("repair").write.parquet(f"{folder}/audits")
    audits = spark.read.parquet(f"{folder}/audits")
    gaps = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))

    # A kept turn is the first to say what it says, so its text is known by its hashes.
    texts = said.dropDuplicates(["conv_id", "h1", "h2"]).select("conv_id", "h1", "h2", F.col("role").alias("own"), "text")
    repaired = audits.select("conv_id", F.inline(_placed(F.col("audit"), F.col("runs")))).join(
        ordered.select("conv_id", "place", "h1", "h2"), ["conv_id", "place"], "left"
    ).join(texts, ["conv_id", "h1", "h2"], "left").select(
        "conv_id", "position", F.coalesce("role", "own").alias("role"), F.when(F.col("place").isNull(), "").otherwise(F.col("text")).alias("text"))
    return audits.join(gaps, "conv_id").select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 digest of each conversation, written as ``role:text`` lines in the
    order of ``position``. Turns stream through, so a conversation may have any length."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], type=kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for conversation, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                line = f"{role}:{text}".encode()
                if digest is None or conversation != current:
                    if digest is not None:
                        yield finished()
                    current, digest = conversation, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
        if digest is not None:
            yield finished()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return ordered.mapInArrow(digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
