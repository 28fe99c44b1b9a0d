"""Repairing conversations whose turns do not alternate as they should.

A sound conversation is an optional system turn and then user and assistant turns by
turns, or nothing at all. The cheapest edits that make one sound are found by aligning
its turns with strings of that form, one of each length that can still be cheap enough,
by the Wagner-Fischer recurrence. The best cost so far bounds how far an alignment can
stray from the diagonal (Ukkonen's band). Of equally cheap repairs, the one whose list
of edits comes first in the alphabet is taken, so the result never depends on chance.

A conversation can be aligned in short runs of turns, each for every role that can come
before it. The runs are then chained, which gives the same repair as one alignment of
the whole.
"""

from __future__ import annotations

from functools import lru_cache

DELETE, INSERT, RELABEL, UNFINISHED = 2, 5, 1, 5

# A turn is written as one character: the initial of its role, as a capital if the turn
# is truncated (``-`` and ``_`` for any other role), or ``x`` if it must go.
_MUST_GO = "x"
# What a repaired conversation looks like so far: nothing, a system turn alone, a user
# turn that waits for its answer, or complete.
NOTHING, SYSTEM, WAITING, COMPLETE = range(4)

Repair = tuple[int, str]


def _align(turns: list[str], target: str, most: int) -> Repair | None:
    """The cheapest edits, and of these the first in the alphabet, that turn ``turns``
    into ``target``; None if they cost more than ``most``."""
    rows, columns = len(turns), len(target)
    end = columns - rows
    never = most + 1

    def least(shift: int) -> int:
        return INSERT * shift if shift > 0 else -DELETE * shift

    # Only cells whose way to them and on to the end can be paid for.
    band = [shift for shift in range(-rows, columns + 1) if least(shift) + least(end - shift) <= most]
    if not band:
        return None
    low, high = band[0], band[-1]
    costs = [[never] * (high - low + 3) for _ in range(rows + 1)]
    for i in range(rows, -1, -1):
        here, below = costs[i], costs[i + 1] if i < rows else None
        for j in range(min(columns, i + high), max(0, i + low) - 1, -1):
            at = j - i - low + 1
            best = 0 if i == rows and j == columns else never
            if j < columns:
                best = min(best, INSERT + here[at + 1])
                if below:
                    best = min(best, _cost(turns[i], target[j]) + below[at])
            if below:
                best = min(best, DELETE + below[at - 1])
            here[at] = best
    if low > 0 or high < 0 or costs[0][1 - low] > most:
        return None
    i = j = 0
    edits = []
    while i < rows or j < columns:
        at = j - i - low + 1
        left = costs[i][at]
        if i < rows and left == DELETE + costs[i + 1][at - 1]:
            edits.append("D")
            i += 1
        elif j < columns and left == INSERT + costs[i][at + 1]:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return costs[0][1 - low], "".join(edits)


def _cost(turn: str, role: str) -> int:
    """The cost of using a turn in a role."""
    if turn.lower() == role:
        change = 0
    elif role == "s":
        change = 1 << 20  # Only a system turn can be one.
    else:
        change = RELABEL
    return change + (UNFINISHED if turn.isupper() or turn == "_" else 0)


def _best(turns: list[str], first: str, lengths: range, after: str) -> Repair | None:
    """The best alignment with ``first`` followed by roles that alternate from the one
    after it, over all of ``lengths`` that can beat the best so far."""
    best: Repair | None = None
    for length in sorted(lengths, key=lambda n: abs(n - len(turns))):
        target = (first + after * length)[:length]
        most = best[0] if best else DELETE * len(turns) + INSERT * length
        found = _align(turns, target, most)
        if found and (best is None or found < best):
            best = found
    return best


@lru_cache(maxsize=50_000)
def align_run(turns: str) -> dict[tuple[int, int], Repair]:
    """The best edits of a run of turns for each state before and after it."""
    kept = [turn for turn in turns if turn != _MUST_GO]
    gone = [0]
    for turn in turns:
        if turn == _MUST_GO:
            gone[-1] += 1
        else:
            gone.append(0)

    def whole(repair: Repair) -> Repair:
        """Adds the turns that must go. Deletions come before insertions."""
        edits, place = ["D" * gone[0]], 0
        for edit in repair[1]:
            edits.append(edit)
            if edit != "I":
                place += 1
                edits.append("D" * gone[place])
        return repair[0] + DELETE * sum(gone), "".join(edits)

    none = whole((DELETE * len(kept), "D" * len(kept)))
    # Longer targets only add insertions in pairs, so one pair above is enough.
    odd, even = range(1, len(kept) + 4, 2), range(2, len(kept) + 4, 2)
    ways = {(state, state): none for state in range(4)}

    def way(before: int, behind: int, first: str, lengths: range, after: str) -> None:
        found = _best(kept, first, lengths, after)
        if found:
            found = whole(found)
            ways[before, behind] = min(found, ways.get((before, behind), found))

    for state in (NOTHING, SYSTEM, COMPLETE):
        way(state, WAITING, "u", odd, "au")
        way(state, COMPLETE, "u", even, "au")
    way(WAITING, COMPLETE, "a", odd, "ua")
    way(WAITING, WAITING, "a", even, "ua")
    if any(turn in "sS" for turn in kept):
        way(NOTHING, SYSTEM, "s", range(1, 2), "")
        way(NOTHING, WAITING, "s", even, "ua")
        way(NOTHING, COMPLETE, "s", range(3, len(kept) + 4, 2), "ua")
    return ways


def chain_runs(runs: list[dict[tuple[int, int], Repair]]) -> Repair:
    """The best edits of a conversation, from those of its runs in order."""
    best: dict[int, Repair] = {NOTHING: (0, "")}
    for run in runs:
        reached: dict[int, Repair] = {}
        for (before, behind), (cost, edits) in run.items():
            if before in best:
                found = (best[before][0] + cost, best[before][1] + edits)
                reached[behind] = min(found, reached.get(behind, found))
        best = reached
    return min(best[state] for state in (NOTHING, COMPLETE) if state in best)
