"""Conversation repair on made-up turns, against a search through all edits."""
import hashlib
import random
from functools import lru_cache

import pytest

from kestrel.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, segment int, digest string"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """Smallest (cost, audit, repaired turns), from the last row backwards."""
    @lru_cache(None)
    def best(at, last, inserted):
        new = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        ways = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        if inserted < 3:
            cost, audit, rest = best(at, new[0], inserted + 1)
            ways.append((cost + 2, "I" + audit, ((new, ""), *rest)))
        if at < len(rows):
            role, text = rows[at]
            cost, audit, rest = best(at + 1, last, 0)
            ways.append((cost + 3, "D" + audit, rest))
            if found[at] not in ("blank", "duplicate"):
                extra = int(found[at] == "truncated")
                if role and last + role[:1] in ("s", "u", "su", "ua", "au"):
                    cost, audit, rest = best(at + 1, role[0], 0)
                    ways.append((cost + extra, "K" + audit, ((role, text), *rest)))
                cost, audit, rest = best(at + 1, new[0], 0)
                ways.append((cost + extra + 2, "R" + audit, ((new, text), *rest)))
        return min(ways) if ways else (10 ** 9, "", ())

    return best(0, "", 0)


def expected(conversation):
    conversation = sorted(((t, *(" " if value is None else value for value in rest)) for t, *rest in conversation), key=lambda row: (
        row[0] is not None, row[0] or 0, row[1], hashlib.sha256(row[2].encode()).digest()))
    rows = [row[1:] for row in conversation]
    found, turns = faults(rows), {row[0] for row in conversation} - {None}
    cost, audit, repaired = cheapest(tuple(rows), tuple(found))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    text = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(found.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("segment, modulus", [(4096, conversations.MODULUS), (3, 2)])
def test_repairs_match_a_search_of_all_edits(spark, monkeypatch, segment, modulus):
    # Short segments have to be chained; with two hash values nearly all audits collide.
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    monkeypatch.setattr(conversations, "MODULUS", modulus)
    random.seed(4)
    texts = ["Yes.", "No!", "Cut off", "", " \n", None, "Is it?", "So. ", "É."]
    table = {1: [], 2: [(None, None, None)], 3: [(5, "system", "Be kind.")], 4: [(1, "user", "Yes.")] * 9,
             5: [(k, random.choice(["user", "assistant"]), f"{k}.") for k in range(150)]}
    for conv_id in range(6, 150):
        roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
        table[conv_id] = [(random.choice([None, *range(9)]), random.choice(roles[:random.choice([2, 5, 8])]), random.choice(texts))
                          for _ in range(random.randint(0, 12))]
    rows = [(c, *row, 1, "x") for c, turns in table.items() for row in turns]
    random.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in table], "conv_id long")
    found = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()
    assert {row.conv_id: tuple(row)[1:] for row in found} == {c: expected(turns) for c, turns in table.items()}


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_conversations(turns).count() == 0
    assert conversations.repair_report(turns, turns).count() == 0
    ids = spark.createDataFrame([(None,), (1,)], "conv_id long")
    assert {tuple(row)[1:7] for row in conversations.repair_report(turns, ids).collect()} == {(0,) * 6}
