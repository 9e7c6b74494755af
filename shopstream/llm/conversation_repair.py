"""Chat conversations with the cheapest edits that make their turns alternate.

A repaired conversation is empty, or turns of user and assistant in pairs, with one
system turn before them at most.  A Viterbi search over the turns finds the edits.  It
keeps one survivor for each role that can have spoken last.  Survivors are leaves of a
tree that counts the branches at each fork, and an edit leaves the tree as soon as all
survivors share it, so a task holds only what is still open, however long a
conversation is.  Texts stay out of the search and are joined to its edits.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# Who spoke last, and the role that a new turn can take then.
NOBODY, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {NOBODY: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
# Whatever follows a survivor can follow another one at this extra cost at most:
# LEAD[survivor][other].  A survivor that costs more than that above the other is beaten.
LEAD = {
    NOBODY: {SYSTEM: 4, USER: 5, ASSISTANT: 3},
    SYSTEM: {NOBODY: 0, USER: 2, ASSISTANT: 0},
    USER: {NOBODY: 2, SYSTEM: 2, ASSISTANT: 2},
    ASSISTANT: {NOBODY: 0, SYSTEM: 4, USER: 2},
}

EDITS = ("conv_id long, place long, edit string, cost long, turn long, fault string, out_of_turn boolean, "
         "role string, digest string")


def _moves(initial: str, fault: str | None) -> dict[str, list[tuple[str, int, str]]]:
    """For each survivor the survivors that it can turn into at one turn, with cost and edits."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    moves = {}
    for before in NEXT:
        best, last = {}, before
        for inserted in range(3):
            ways = [(last, DELETE, 0)]
            if fault not in ("blank", "duplicate"):
                ways.append((NEXT[last], REROLE, extra))
                if initial == NEXT[last] or (initial, last) == (SYSTEM, NOBODY):
                    ways.append((initial, KEEP, extra))
            for after, edit, more in ways:
                found = (inserted * COST[INSERT] + COST[edit] + more, INSERT * inserted + edit)
                best[after] = min(found, best.get(after, found))
            last = NEXT[last]
        moves[before] = [(after, *found) for after, found in best.items()]
    return moves


MOVES = {(i, f): _moves(i, f) for i in (SYSTEM, USER, ASSISTANT, "?") for f in (None, "blank", "duplicate", "truncated")}


class _Branch:
    """Edits of one stretch of turns, and how many branches go on from its end."""

    __slots__ = ("parent", "edits", "forks")

    def __init__(self, parent: _Branch | None):
        self.parent, self.edits, self.forks = parent, [], 0


class EditSearch:
    """The cheapest edits of one conversation, of equal ones those whose letters sort first.

    Survivors are kept in the order of all their edits so far.  So the whole open
    stretches of two equally cheap ones are compared by their places in that order.
    """

    def __init__(self):
        self.survivors = [(NOBODY, 0, _Branch(None))]

    def add(self, initial: str, fault: str | None) -> list[str]:
        """Take in the next turn; return the edits that all survivors now share, one text for each turn."""
        moves, best = MOVES[initial, fault], {}
        for rank, (last, cost, _) in enumerate(self.survivors):
            for after, more, edits in moves[last]:
                found = (cost + more, rank, edits)
                best[after] = min(found, best.get(after, found))
        kept = [(after, *found) for after, found in best.items()
                if all(found[0] <= best[other][0] + lead for other, lead in LEAD[after].items() if other in best)]
        kept.sort(key=lambda x: x[2:])
        uses, grown = Counter(rank for _, _, rank, _ in kept), []
        for after, cost, rank, edits in kept:
            branch = self.survivors[rank][2]
            if uses[rank] > 1:
                branch.forks += 1
                branch = _Branch(branch)
            branch.edits.append(edits)
            grown.append((after, cost, branch))
        for rank, (_, _, branch) in enumerate(self.survivors):
            while rank not in uses and branch.forks == 0 and branch.parent:
                branch = branch.parent
                branch.forks -= 1
        self.survivors = grown
        return self._shared(grown[0][2])

    def end(self) -> tuple[list[str], str]:
        """The edits still open, and the turns to insert at the end."""
        def total(rank: int) -> tuple[int, int]:
            last, cost, _ = self.survivors[rank]
            return cost + COST[INSERT] * len(CLOSING[last]), rank

        last, _, branch = self.survivors[min(range(len(self.survivors)), key=total)]
        stretches = [branch.edits]
        while branch.parent:
            branch = branch.parent
            stretches.append(branch.edits)
        return [x for edits in reversed(stretches) for x in edits], CLOSING[last]

    @staticmethod
    def _shared(branch: _Branch) -> list[str]:
        path, shared = [branch], []
        while path[-1].parent:
            path.append(path[-1].parent)
        while path:
            root = path.pop()
            shared += root.edits
            root.edits = []
            if root.forks != 1:
                break
            path[-1].parent = None
        return shared


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits of conversations whose turns follow one another in order."""
    search, waiting, current, said, last, place = None, deque(), None, None, NOBODY, 0

    def apply(edits: str) -> Iterator[tuple]:
        nonlocal last, place
        for edit in edits:
            place += 1
            if edit == INSERT:
                last = NEXT[last]
                yield current, place, edit, COST[edit], None, None, None, ROLE[last], None
                continue
            turn, role, digest, fault, misplaced = waiting.popleft()
            cost = COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if edit == DELETE:
                role = digest = None
            else:
                last = role[0] if edit == KEEP else NEXT[last]
                role = role if edit == KEEP else ROLE[last]
            yield current, place, edit, cost, turn, fault, misplaced, role, digest

    def finish() -> Iterator[tuple]:
        edits, closing = search.end()
        for x in [*edits, closing]:
            yield from apply(x)

    for batch in batches:
        for conv_id, turn, role, digest, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if search is None or conv_id != current:
                if search:
                    yield from finish()
                search, current, said, last, place = EditSearch(), conv_id, None, NOBODY, 0
            initial = (role or "")[:1]
            waiting.append((turn, role, digest, fault, said is not None and said + initial not in ("su", "ua", "au")))
            said = initial
            for x in search.add(initial if initial in (SYSTEM, USER, ASSISTANT) and initial else "?", fault):
                yield from apply(x)
    if search:
        yield from finish()


def repair_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, without texts; see :func:`repair_conversations`."""
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.sha2("text", 256).alias("digest"),
                        (end == "").alias("blank"), F.right(end, F.lit(1)).isin(".", "!", "?").alias("ended"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(~F.col("ended"), "truncated")
    ordered = (rows.select("conv_id", "turn", "role", "digest", fault.alias("fault"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest"))
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("turn", pa.int64()),
                        ("fault", pa.string()), ("out_of_turn", pa.bool_()), ("role", pa.string()), ("digest", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(_edits(batches), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    return ordered.mapInArrow(run, EDITS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation with its edit, and the turns inserted between them.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    The turns of a conversation are taken by ``turn`` (nulls first), then role and text hash.
    Each has at most one ``fault``: ``blank`` (null or nothing but white space), else
    ``duplicate`` (role and text were there earlier), else ``truncated`` (its last character
    is none of ``.!?``).  Edits are K (keep, cost 0), R (make it a user's or an assistant's
    turn, 2), D (delete, 3) and I (insert an empty turn, 2).  Blank and duplicate turns have
    to go, and a truncated turn that stays costs 1 more.  A role is known by its first
    letter, s, u or a; a turn with another role, or null, can't be kept as it is.

    Returns ``conv_id``, ``place`` (from 1, by which edits follow one another), ``edit``,
    ``cost``, ``turn``, ``fault``, ``out_of_turn`` (its original role can't follow the one before)
    and the repaired ``role`` and ``text``, null for deleted turns.  Repeated rows are
    duplicates.  A null ``conv_id`` is a conversation of its own; an empty table gives no rows.
    """
    texts = turns.select(F.col("conv_id").cast("long").alias("_conv"), F.sha2("text", 256).alias("_digest"), "text").where(
        F.col("_digest").isNotNull()).dropDuplicates(["_conv", "_digest"])
    edits = repair_edits(turns)
    found = edits.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")), "left")
    text = F.when(F.col("edit") == INSERT, "").otherwise(F.col("text"))
    return found.select("conv_id", "place", "edit", "cost", "turn", "fault", "out_of_turn", "role", text.alias("text"))
