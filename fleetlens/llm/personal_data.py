"""Finding and masking personal data, in Spark SQL functions alone.

Strict formats (with range and checksum tests) always count. Looser candidates,
such as phone numbers without a country code, e-mail addresses written with
"at" and "dot", or access keys and other secrets, are judged by weak supervision: a format labeler, a gazetteer
labeler and a context labeler vote on every candidate of the corpus,
expectation-maximisation estimates how reliable each labeler is, and the
resulting labels train a small classifier over a candidate's votes and shape.
Only the counts of each combination of votes and shape leave the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.binding import let

KINDS = ("email", "ip", "card", "phone")
# Kinds in the order of spans with the same start. Secrets have no strict format.
ALL_KINDS = (*KINDS, "secret")

# The strict format of each kind. Possessive quantifiers and the tests of what
# stands before keep the search linear on any text; they match the same spans
# as plain greedy patterns.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Looser candidates. A secret is a long run of letters and digits.
_LOOSE = {
    "email": r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,63}+){1,4}+",
    "phone": r"(?<![\d+.()-])(?<![\d+.()-] )\(?\d{2,5}\)?[ /-]\d{3,4}(?:[ -]\d{2,5}){1,3}+(?![ .-]?\d)",
    "secret": r"(?<![\w+/=-])(?=[\w+/=-]{16})(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[\w+/=-]{16,}+",
}
# Well-known values: the start of a phone number, the end of a mail domain, and the
# forms of common access keys and digests.
_KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|nl|eu)$",
    "phone": r"^\(?(?:0|800|833|844|855|866|877|888|900)",
    "secret": r"^(?:AKIA|gh[pousr]_|sk-|xox[abp]-|eyJ)|^(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$",
}
# Words that announce a value shortly before it.
_CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|kontakt|courriel|correo)\b[^.!?\n]{0,25}$",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono)\b[^!?\n]{0,25}$",
    "secret": r"""(?i)(?:token|secret|passw(?:or)?d|passwort|api.?key|access.?key|credential|auth|bearer)\w{0,10}["']? {0,2}[:= ] {0,2}["']?$""",
}
_CONTEXT_CHARS = 40
# Digits of a phone number, characters of the others.
_USUAL_SIZE = {"email": (10, 60), "phone": (9, 12), "secret": (20, 200)}
_STEP = 256


def _matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern, from left to right without overlaps: start and
    end in code points (end excluded), the match, and what stands before it."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def located(found: Column) -> Column:
        # The text between matches gives their places. Lengths are added up in
        # steps, so that long lists are not copied once per match.
        gaps = F.split(text, F.lit(pattern), -1)
        parts = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(
            F.char_length(gap).alias("gap"),
            F.char_length(value).alias("size"),
            value.alias("value"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
        ))

        def add(state: Column, part: Column) -> Column:
            start = state["at"] + part["gap"]
            span = F.struct(
                start.alias("start"), (start + part["size"]).alias("end"),
                part["value"].alias("value"), part["before"].alias("before"),
            )
            return F.struct((start + part["size"]).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        def add_step(state: Column, step: Column, all_parts: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), none.alias("spans"))
            return let(F.aggregate(F.slice(all_parts, step, F.lit(_STEP)), begin, add), lambda done: F.struct(
                done["at"].alias("at"), F.concat(state["steps"], F.array(done["spans"])).alias("steps")
            ))

        steps = F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<array<struct<start:int,end:int,value:string,before:string>>>"
        ).alias("steps"))
        return let(parts, lambda all_parts: F.flatten(F.aggregate(
            F.sequence(F.lit(1), F.size(found), F.lit(_STEP)), steps, lambda state, step: add_step(state, step, all_parts)
        )["steps"]))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    """The tests that a match of the strict format must pass."""
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda part: (F.char_length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255))
    if kind == "card":
        return let(_digits(value), lambda digits: F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits))
    if kind == "phone":
        return F.char_length(_digits(value)).between(10, 15)
    return F.lit(True)


def _strict_spans_of(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, _STRICT[kind]), lambda m: _is_valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("nth"), m["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def strict_spans(text: Column | str) -> Column:
    """The spans of strict formats: array of (start, order of the kind, end,
    kind), by start and then kind. Null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_sort(F.concat(*[_strict_spans_of(text, kind) for kind in KINDS]))


def _flag(value: Column) -> Column:
    return value.cast("int").cast("string")


def _candidates_of(text: Column, kind: str) -> Column:
    def judged(m: Column) -> Column:
        value = m["value"]
        size = F.char_length(_digits(value)) if kind == "phone" else F.char_length(value)
        key = F.concat_ws(
            "|",
            F.lit(kind),
            _flag(size.between(*_USUAL_SIZE[kind])),
            _flag(value.rlike(_KNOWN[kind])),
            _flag(m["before"].rlike(_CONTEXT[kind])),
            F.concat(_flag(value.rlike(r"[()\[\]]")), _flag(value.rlike(" ")), _flag(value.rlike("-"))),
        )
        return F.struct(
            m["start"].alias("start"), F.lit(ALL_KINDS.index(kind)).alias("nth"), m["end"].alias("end"),
            F.lit(kind).alias("kind"), key.alias("key"),
        )

    return F.transform(_matches(text, _LOOSE[kind]), judged)


def candidates(text: Column | str) -> Column:
    """Looser candidates with the key of their votes and shape: array of
    (start, nth, end, kind, key)."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(*[_candidates_of(text, kind) for kind in _LOOSE])


def fit_reliability(counts: dict[str, int]) -> dict[str, float]:
    """The probability that a candidate is personal data, for every key of
    votes and shape, from how often each key occurs in the corpus.

    Expectation-maximisation estimates, per kind, the share of true candidates
    and each labeler's rates of voting for true and for false ones; a naive
    Bayes classifier over votes and shape is then trained on those estimates.
    """
    scores: dict[str, float] = {}
    for kind in _LOOSE:
        rows = [(key, key.split("|")[1:4], key.split("|")[4], n) for key, n in counts.items() if key.startswith(kind + "|")]
        if not rows:
            continue
        share, yes, no = 0.3, [0.8, 0.6, 0.6], [0.4, 0.2, 0.02]
        belief: dict[str, float] = {}
        for _ in range(50):
            for key, votes, _, _ in rows:
                true, false = share, 1 - share
                for vote, a, b in zip(votes, yes, no):
                    true *= a if vote == "1" else 1 - a
                    false *= b if vote == "1" else 1 - b
                belief[key] = true / (true + false)
            # The added counts keep the labelers better than chance.
            real = sum(belief[key] * n for key, _, _, n in rows)
            fake = sum((1 - belief[key]) * n for key, _, _, n in rows)
            share = (real + 3) / (real + fake + 10)
            for i in range(3):
                yes[i] = (sum(belief[k] * n for k, v, _, n in rows if v[i] == "1") + 7) / (real + 10)
                no[i] = (sum((1 - belief[k]) * n for k, v, _, n in rows if v[i] == "1") + 1) / (fake + 10)
        weight: dict[tuple[int, str], list[float]] = defaultdict(lambda: [1.0, 1.0])
        for key, votes, shape, n in rows:
            for feature in enumerate([*votes, *shape]):
                weight[feature][0] += belief[key] * n
                weight[feature][1] += (1 - belief[key]) * n
        for key, votes, shape, _ in rows:
            odds = math.log(share / (1 - share)) + sum(
                math.log(weight[f][0] / (real + 2)) - math.log(weight[f][1] / (fake + 2)) for f in enumerate([*votes, *shape])
            )
            scores[key] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return scores


def learn_candidates(documents: DataFrame) -> dict[str, float]:
    """Scores by votes and shape, learned from all texts. There are at most 64
    keys per kind, so only a short table reaches the driver."""
    keys = documents.select(F.explode(candidates("text")).alias("c")).groupBy("c.key").count()
    return fit_reliability({row["key"]: row["count"] for row in keys.collect()})


def personal_spans(text: Column | str, scores: dict[str, float], threshold: float = 0.9) -> Column:
    """All spans of a text: those of strict formats, and the candidates that
    score at least ``threshold`` and overlap none of them. Fields and order are
    those of ``strict_spans``."""
    accepted = sorted(key for key, score in scores.items() if score >= threshold)
    strict = strict_spans(text)
    if not accepted:
        return strict

    def merge(known: Column) -> Column:
        good = F.filter(candidates(text), lambda c: c["key"].isin(accepted) & ~F.exists(
            known, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])
        ))
        return F.array_sort(F.concat(known, F.transform(good, lambda c: F.struct(
            c["start"].alias("start"), c["nth"].alias("nth"), c["end"].alias("end"), c["kind"].alias("kind")
        ))))

    return let(strict, merge)


def describe_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column | str, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets. Overlapping
    spans are replaced together. Null stays null."""
    text = F.col(text) if isinstance(text, str) else text

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.greatest(span["start"] - state["at"], F.lit(0))
        skipped = F.greatest(span["end"] - state["at"], F.lit(0))
        mark = F.when(fresh, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(F.lit(""))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.substring(state["rest"], skipped + 1, F.lit(2**31 - 1)).alias("rest"),
            F.concat(state["done"], F.substring(state["rest"], F.lit(1), kept), mark).alias("done"),
        )

    begin = F.struct(F.lit(0).alias("at"), text.alias("rest"), F.lit("").alias("done"))
    masked = F.aggregate(spans, begin, cut, lambda state: F.concat(state["done"], state["rest"]))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
