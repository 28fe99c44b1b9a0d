"""Conversation repair against a shortest-path search over all edits."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from fleetlens.llm.conversations import conversation_digests, repair_conversations
from fleetlens.llm.turn_alignment import align_run, chain_runs

AFTER = {"nothing": "user waits", "system": "user waits", "user waits": "complete", "complete": "user waits"}


def cheapest_edits(turns):
    """Cost and first edits in the alphabet, over turns written as codes."""
    queue, done = [(0, "", 0, "nothing")], set()
    while True:
        cost, edits, i, state = heapq.heappop(queue)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("nothing", "complete"):
            return cost, edits
        steps = [(5, "I", i, AFTER[state])]
        if i < len(turns):
            steps.append((2, "D", i + 1, state))
            turn, wanted = turns[i], "a" if state == "user waits" else "u"
            unfinished = 5 * (turn in "SUA_")
            if turn != "x":
                keeps = turn.lower() == wanted
                steps.append((unfinished + (not keeps), "K" if keeps else "R", i + 1, AFTER[state]))
            if turn in "sS" and state == "nothing":
                steps.append((unfinished, "K", i + 1, "system"))
        for more, edit, j, then in steps:
            heapq.heappush(queue, (cost + more, edits + edit, j, then))


@pytest.mark.parametrize("seed", range(5))
def test_runs_of_any_length_give_the_cheapest_repair(seed):
    rng = random.Random(seed)
    for _ in range(400):
        turns = "".join(rng.choices("suaUASx-_", [2, 10, 10, 2, 2, 1, 4, 1, 1], k=rng.randint(0, 9)))
        cuts = sorted(rng.choices(range(len(turns) + 1), k=rng.randint(0, 3)))
        runs = [turns[a:b] for a, b in zip([0, *cuts], [*cuts, len(turns)])]
        assert chain_runs([align_run(run) for run in runs]) == cheapest_edits(turns)


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long, first boolean")
    audits, mended = repair_conversations(turns)
    texts = defaultdict(list)
    for row in mended.orderBy("conv_id", "position").collect():
        texts[row.conv_id].append((row.role, row.text))
    digests = {row.conv_id: row.sha256 for row in conversation_digests(mended).collect()}
    assert digests == {
        i: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in lines).encode()).hexdigest() for i, lines in texts.items()
    }
    return {row.conv_id: row for row in audits.collect()}, texts


def test_faults_of_small_conversations(spark):
    # Chat turns invented for this test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "user", "Two."),
        (3, None, None, None), (3, None, "user", ""),
        (4, 5, "user", "Cut off in the"), (4, 6, "assistant", "Yes. \n"),
        (None, 1, "user", "Lost."),
    ]
    audits, texts = repaired(spark, [(*row, 7, True) for row in rows])
    assert {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in audits.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 2, 3, "KDR"), 3: (0, 2, 0, 0, 1, 4, "DD"), 4: (0, 0, 0, 1, 0, 4, "DD"),
    }
    assert texts == {
        1: [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")], 2: [("user", "One?"), ("assistant", "Two.")],
    }


def test_a_long_conversation_is_repaired_as_a_whole(spark):
    rng = random.Random(3)
    rows = [(9, i, rng.choice(["user", "assistant"]), f"Turn {i if rng.random() < 0.9 else 0}.") for i in range(700)]
    seen, codes = set(), ""
    for _, _, role, text in rows:
        codes += "x" if (role, text) in seen else role[0]
        seen.add((role, text))
    audits, texts = repaired(spark, [(*row, 0, None) for row in rows])
    assert (audits[9].cost, audits[9].audit) == cheapest_edits(codes)
    assert [role for role, _ in texts[9]] == ["user", "assistant"] * (len(texts[9]) // 2)


def test_no_conversations(spark):
    audits, texts = repaired(spark, [])
    assert not audits and not texts
