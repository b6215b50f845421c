"""Conversation repair against trying all edits. All turns are made up for the tests."""

import random
import re
from functools import lru_cache

from tidemark.llm.turn_repair import LETTERS, Grammar, conversation_digests, flat, plan_repairs, repair_turns, repairs

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest_of_all(word):
    """Cost and initials of the best of all edits with at most two insertions."""

    @lru_cache(maxsize=None)
    def rest(at, roles, inserts):
        found = [(0, "")] if at == len(word) and re.fullmatch("(s?(ua)+)?", roles) else []

        def then(cost, initial, later):
            if later:
                found.append((cost + later[0], initial + later[1]))

        if inserts:
            for role in "ua":
                then(5, "I", rest(at, roles + role, inserts - 1))
        if at < len(word):
            kind, late = word[at].lower(), 5 * word[at].isupper() + 5 * (word[at] == "!")
            then(2, "D", rest(at + 1, roles, inserts))
            if kind in "sua":
                then(late, "K", rest(at + 1, roles + kind, inserts))
            if kind != "-":
                for role in "ua":
                    then(1 + late, "R", rest(at + 1, roles + role, inserts))
        return min(found, default=None)

    return rest(0, "", 2)


def test_repairs_are_the_cheapest():
    draw = random.Random(2)
    words = {"".join(draw.choices("uuaa" + LETTERS, k=draw.randrange(7))) for _ in range(150)}
    assert repairs(words, Grammar()) == {w: cheapest_of_all(w) for w in words}


def test_long_conversations_share_rules():
    grammar = Grammar()
    word = "uaUuas" * 20_000
    cost, audit = repairs([word, word[6:]], grammar)[word]
    assert len(audit) == len(word) and len(grammar.rules) < 500
    part, edits = repairs(["uaUuas" * 5], Grammar())["uaUuas" * 5]
    assert (cost, audit[:24]) == (part * 4000, edits[:24])
    assert flat((("a", "b"), "c")) == "abc"


def test_turns_are_repaired_in_order(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "user", "Yes."), (1, 6, "assistant", "cut"),
        (2, 1, "assistant", "B."), (2, None, "user", "A."), (3, 0, "tool", "x."), (4, None, None, None), (None, 5, "user", "Hm."), (None, 6, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    plans = plan_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (3, 0, 1, 1, 2, 5, "KKDRD"), 2: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = repair_turns(turns, plans)
    assert sorted(map(tuple, repaired.where("conv_id is not null").collect())) == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."), (2, 0, "user", "A."), (2, 1, "assistant", "B."),
    ]
    assert repaired.where("conv_id is null").count() == 2
    assert {r.conv_id for r in conversation_digests(repaired).collect()} == {None, 1, 2}
    assert plan_repairs(turns.limit(0)).count() == 0
