"""Repaired conversations against all edit sequences there are, and on odd turns."""

import itertools
import random
import re

from shopstream.llm.conversation_repair import EditSearch, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
FAULTS = (None, None, None, "blank", "duplicate", "truncated")


def every_repair(turns, said="", cost=0, edits=""):
    """(cost, edits) of every way to repair ``turns`` with up to two inserted turns at each place."""
    for inserted in itertools.chain.from_iterable(itertools.product("ua", repeat=n) for n in range(3)):
        now, paid, done = said + "".join(inserted), cost + 2 * len(inserted), edits + "I" * len(inserted)
        if not re.fullmatch(r"s?(ua)*u?", now):
            continue
        if not turns:
            if re.fullmatch(r"(s?(ua)+)?", now):
                yield paid, done
            continue
        (initial, fault), *rest = turns
        yield from every_repair(rest, now, paid + 3, done + "D")
        if fault not in ("blank", "duplicate"):
            for role, price, edit in ((initial, 0, "K"), ("u", 2, "R"), ("a", 2, "R")):
                if re.fullmatch(r"s?(ua)*u?", now + role):
                    yield from every_repair(rest, now + role, paid + price + (fault == "truncated"), done + edit)


def test_edits_are_the_cheapest_and_sort_first():
    rng = random.Random(11)
    for _ in range(300):
        turns = [(rng.choice("ssuuuaaa?"), rng.choice(FAULTS)) for _ in range(rng.randint(0, 4))]
        search = EditSearch()
        edits = [x for turn in turns for x in search.add(*turn)]
        rest, closing = search.end()
        assert "".join(edits + rest) + closing == min(every_repair(turns))[1], turns


def test_search_holds_only_open_turns():
    search, given = EditSearch(), 0
    for i in range(20_000):
        given += len(search.add("ua"[i % 2], None))
        assert i + 1 - given <= 2


# Made-up chats: a null role, null and blank texts, repeated rows and turns, a null turn, a clashing column.
TURNS = [
    (1, 0, "system", "Be kind.", "?"), (1, 1, "user", "Hello?", "?"), (1, 2, "assistant", "Hi.", "?"),
    (2, 0, "user", "One.", "?"), (2, 0, "user", "One.", "?"), (2, 1, "user", "Two.", "?"),
    (3, None, None, "Who am I?", "?"), (3, 1, "assistant", "cut off", "?"),
    (4, 0, "user", None, "?"), (4, 1, "assistant", " \n", "?"),
    (5, 0, "user", "Long. " * 200_000, "?"), (5, 1, "assistant", "Yes!", "?"),
    (None, 0, "user", "Lost?", "?"),
]


def test_repaired_turns(spark):
    found = {}
    for r in repair_conversations(spark.createDataFrame(TURNS, SCHEMA)).orderBy("conv_id", "place").collect():
        found.setdefault(r["conv_id"], []).append(r)
    shape = {k: [(r["edit"], r["fault"], r["role"], r["text"] and r["text"][:9]) for r in v] for k, v in found.items()}
    assert shape == {
        1: [("K", None, "system", "Be kind."), ("K", None, "user", "Hello?"), ("K", None, "assistant", "Hi.")],
        2: [("K", None, "user", "One."), ("D", "duplicate", None, None), ("R", None, "assistant", "Two.")],
        3: [("R", None, "user", "Who am I?"), ("K", "truncated", "assistant", "cut off")],
        4: [("D", "blank", None, None), ("D", "blank", None, None)],
        5: [("K", None, "user", "Long. Lon"), ("K", None, "assistant", "Yes!")],
        None: [("K", None, "user", "Lost?"), ("I", None, "assistant", "")],
    }
    assert [r["cost"] for r in found[3]] == [2, 1] and [r["out_of_turn"] for r in found[2]] == [False, True, True]
    assert len(found[5][0]["text"]) == 1_200_000


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
