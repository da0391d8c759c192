"""Repairs against a search through all edits; all turns are made up for the test and damaged on purpose."""

import random
from functools import lru_cache

from tickstats.llm.conversation_repair import apply_edits, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, id string, repaired string"


def search(turns):
    """Least (cost, audit) over all edits, by the state of the grammar: start, after s, after u, after a."""
    moves = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "end"}, "end": {"u": "user"}}

    @lru_cache(None)
    def best(i, state, inserted):
        options = [(0, "")] if i == len(turns) and state in ("start", "end") else []
        step = lambda cost, letter, rest: (cost + rest[0], letter + rest[1])
        for letter, to in moves[state].items():
            if letter != "s" and inserted < 3:
                options.append(step(5, "I", best(i, to, inserted + 1)))
            if i < len(turns) and turns[i][1] in ("", "truncated"):
                cut = 5 if turns[i][1] else 0
                if turns[i][0] == letter:
                    options.append(step(cut, "K", best(i + 1, to, 0)))
                elif letter != "s":
                    options.append(step(cut + 1, "R", best(i + 1, to, 0)))
        if i < len(turns):
            options.append(step(2, "D", best(i + 1, state, 0)))
        return min(options, default=(10**6, ""))
    return best(0, "start", 0)


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(11)
    for _ in range(4000):
        turns = tuple((rng.choice("sua t"), rng.choice(["", "", "", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(12)))
        assert cheapest_edits(turns) == search(turns), turns


def test_long_conversation_with_few_faults():
    turns = [("u" if i % 2 == 0 else "a", "") for i in range(4000)]
    turns[1001], turns[3000] = ("a", "truncated"), ("a", "")
    cost, audit = cheapest_edits(tuple(turns))
    assert cost == 5 and len(apply_edits([("user", "x")] * 4000, audit)) % 2 == 0


def test_faults_edits_and_odd_rows(spark):
    rows = [(1, 3, "user", "Hi."), (1, 1, "system", "Be kind."), (1, 4, "user", "Hi."), (1, 7, "assistant", "Hello!"),  # a repeated question
            (2, None, "tool", "Look?"), (2, 5, "assistant", "Yes. "), (3, 1, None, None), (4, 1, "assistant", "So"), (None, 1, "user", "Oh!"), (None, 2, "assistant", "Ah.")]
    found = {r.conv_id: tuple(r)[1:-1] + ([tuple(t) for t in r.repaired],)
             for r in repair_conversations(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()}
    assert found == {1: (3, 0, 1, 0, 1, 2, "KKDK", [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]),
                     2: (0, 0, 0, 0, 1, 1, "RK", [("user", "Look?"), ("assistant", "Yes. ")]), 3: (0, 1, 0, 0, 0, 2, "D", []), 4: (0, 0, 0, 1, 0, 2, "D", []),
                     None: (0, 0, 0, 0, 0, 0, "KK", [("user", "Oh!"), ("assistant", "Ah.")])}
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
