"""Repair and prefix trie of conversations against plain versions that try everything.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricecast.llm import prefix_trie
from pricecast.llm.conversation_repair import BLOCK, derivations, repair_conversations
from pricecast.llm.digests import joined_runs, joined_sha256
from pricecast.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, pos string, place int, total string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def _row(conversation, turn, role, text):
    # Other columns have the names of inner ones.
    return conversation, turn, role, text, "x", 7, "y"


def _conversations() -> list[tuple]:
    rng = random.Random(5)
    texts = ["Hello there.", "What is it?", "It is", "Fine!", "", " \n ", "Ends with a stop. \t", "Übung", "one two three."]
    rows = []
    for conversation in range(120):
        size = rng.choice([1, 2, 3, 4, 5, 6, 9]) if conversation else 3 * BLOCK + 7
        for turn in range(size):
            role = "system" if not turn and rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            if rng.random() < 0.25:
                role = rng.choice(["user", "assistant", "tool", "system", None])
            text = f"Turn {turn}." if rng.random() < 0.5 else rng.choice([*texts, None])
            if rng.random() > 0.1:
                rows.append(_row(conversation, turn, role, text))
            if rng.random() < 0.1:
                rows.append(_row(conversation, turn, role, text))
    return [*rows, _row(7, None, "user", "Without a turn."), _row(500, None, None, None), _row(None, 1, "user", "Of no conversation."), _row(501, 3, "user", "word. " * 5_000)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return _conversations()


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _ordered(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Roles and texts by conversation; no turn here has two texts under one role."""
    found = defaultdict(list)
    for conversation, turn, role, text, *_ in rows:
        if conversation is not None:
            found[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    return {conversation: sorted(turns) for conversation, turns in found.items()}


def _plain_repair(turns: list[tuple[str, str]]) -> tuple:
    """Cost, audit and turns of the cheapest repair, keeping the best of every state from turn to turn."""

    def inserted(best: dict) -> dict:
        for _ in range(4):
            for state, (cost, audit, result) in list(best.items()):
                for role in ("user", "assistant"):
                    after = NEXT.get((state, role[0]))
                    new = cost + 3, audit + "I", [*result, (role, "")]
                    if after is not None and new < best.get(after, (10**9,)):
                        best[after] = new
        return best

    seen, best = set(), inserted({0: (0, "", [])})
    for role, text in turns:
        gone = not text.strip() or (role, text) in seen
        seen.add((role, text))
        more = 0 if text.strip()[-1:] in (".", "!", "?") else 3
        following: dict = {}
        for state, (cost, audit, result) in best.items():
            options = [(state, (cost + 4, audit + "D", result))]
            if not gone:
                options.append((NEXT.get((state, role[:1])), (cost + more, audit + "K", [*result, (role, text)])))
                options += [(NEXT.get((state, new[0])), (cost + more + 3, audit + "R", [*result, (new, text)])) for new in ("user", "assistant")]
            for after, new in options:
                if after is not None and new[:2] < following.get(after, (10**9,))[:2]:
                    following[after] = new
        best = inserted(following)
    return min(best[state] for state in (0, 3) if state in best)


def test_repairs_are_the_cheapest(rows, table):
    found = repair_conversations(table)
    costs = {row["conv_id"]: row for row in found.conversations.collect()}
    turns = defaultdict(list)
    for row in sorted(found.turns.collect(), key=lambda row: row["place"]):
        assert row["place"] == len(turns[row["conv_id"]]) + 1
        turns[row["conv_id"]].append((row["role"], row["text"]))
    expected = _ordered(rows)
    assert set(costs) == set(expected)
    for conversation, given in expected.items():
        cost, audit, result = _plain_repair([turn[2:] for turn in given])
        assert (costs[conversation]["cost"], costs[conversation]["audit"]) == (cost, audit)
        assert turns[conversation] == result
        numbers = [turn for known, turn, *_ in given if known]
        assert costs[conversation]["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        roles = [role[:1] or "-" for *_, role, _ in given]
        assert costs[conversation]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        blank = sum(not text.strip() for *_, text in given)
        said = [turn[2:] for turn in given if turn[3].strip()]
        assert (costs[conversation]["blank"], costs[conversation]["duplicate"]) == (blank, len(said) - len(set(said)))
        assert costs[conversation]["truncated"] == sum(text.strip()[-1] not in ".!?" for _, text in set(said))


def test_nothing_to_repair(spark):
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.conversations.collect() == [] and empty.turns.collect() == []


def test_equally_cheap_repairs_take_the_least_audit():
    # Two user turns: either can go, or an answer comes between and one after them.
    assert min(derivations("uu", "--")[0, state] for state in (0, 3)) == (3, "KR")
    assert derivations("", "")[0, 3] == (6, "II")


def _plain_trie(rows: list[tuple], heads: dict[int, tuple[int, int]]) -> set[tuple]:
    given = {conversation: [turn[2:] for turn in turns] for conversation, turns in _ordered(rows).items()}
    rebuilt = {}
    for conversation in {*given, *heads}:
        base, n = heads.get(conversation, (conversation, 0))
        rebuilt[conversation] = tuple(given.get(base, [])[:n] + given.get(conversation, [])[n:])
    members, children = defaultdict(list), defaultdict(set)
    for conversation, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conversation)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    sums, found = {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"\S+", node[-1][1])) if node else 0
        leaves = sum(sums[child][0] for child in children[node]) or 1
        sums[node] = leaves, (len(members[node]) - 1) * words + sum(sums[child][1] for child in children[node])
        ends = tuple(sorted(x for x in members[node] if rebuilt[x] == node))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *sums[node], ends))
    return found


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_trie_of_borrowed_heads(spark, rows, table, partitions):
    # With 40 partitions the longest conversation lies in several tasks.
    rng = random.Random(9)
    heads = {conversation: (rng.choice([0, 0, 1, 7, 999]), rng.choice([0, 1, 2, 5, 100])) for conversation in range(0, 90)}
    lent = spark.createDataFrame([(conversation, *head) for conversation, head in heads.items()], "conv_id long, base_id long, n_head int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        nodes, ends = conversation_trie(table, lent)
        at = defaultdict(list)
        for row in ends.collect():
            at[row["node_high"], row["node_low"]].append(row["conv_id"])
        names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
        found = [(*[row[name] for name in names], tuple(sorted(at[row["node_high"], row["node_low"]]))) for row in nodes.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(set(found))
    assert set(found) == _plain_trie(rows, heads)


def test_clashing_fingerprints_are_noticed(spark, table, monkeypatch):
    # With a base of 0 a prefix is told by its last turn alone.
    monkeypatch.setattr(prefix_trie, "BASES", (0, prefix_trie.BASES[0]))
    monkeypatch.setattr(prefix_trie, "pow", lambda *given: pow(*given) if given[0] else int(given[1] == 0), raising=False)
    none = spark.createDataFrame([], "conv_id long, base_id long, n_head long")
    assert conversation_trie(table, none).nodes.where("depth = 0").first()["n_convs"] == table.select("conv_id").na.drop().distinct().count()


def test_empty_trie(spark):
    trie = conversation_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "conv_id long, base_id long, n_head long"))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []


def test_hashes_of_joined_texts(spark):
    texts = {key: [f"é{key}-{i}" * (i % 5) for i in range(size)] for key, size in ((1, 1), (2, 3_000), (3, 12))}
    rows = spark.createDataFrame([(key, i, text) for key, all_texts in texts.items() for i, text in enumerate(all_texts)], "key long, place long, text string")
    expected = {key: hashlib.sha256(", ".join(all_texts).encode()).hexdigest() for key, all_texts in texts.items()}
    for given in (rows, joined_runs(rows, ["key"], "place", "text", ", ")):
        assert {row["key"]: row["sha256"] for row in joined_sha256(given.orderBy(F.rand(1)), ["key"], "place", "text", ", ").collect()} == expected
