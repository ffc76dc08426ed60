"""The trie of conversations against plain Python, on small made-up chats."""

import hashlib
import random

import pytest

from tablewright.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, rank string"


def _expected(chats):
    """{(conv_id, depth): rest of the row} from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    want, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        kids = children.get(node, [])
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(below[k][1] for k in kids)
        below[node] = (sum(below[k][0] for k in kids) or 1, saved)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        want.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(kids),
                     *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(want, key=str)


def _chats(draw, n, longest):
    """Chats made up of few different turns, so that many begin alike; some are copies."""
    chats = {}
    for conv in range(n):
        if chats and draw.random() < 0.6:
            start = draw.choice(list(chats.values()))
            start = start[:draw.randrange(len(start) + 1)] if draw.random() < 0.8 else start
        else:
            start = []
        more = [(draw.choice(["user", "tool", ""]), draw.choice(["", "a", "é", "long text"])) for _ in range(draw.randrange(longest))]
        chats[conv * 7 - 20] = start + more if len(start) < 3 * longest else start
    return chats


@pytest.mark.parametrize("longest, stretch_bits", [(4, 12), (4, 2), (40, 3)])
def test_trie_matches_plain_python(spark, longest, stretch_bits):
    chats = _chats(random.Random(longest), 150, longest)
    rows = [(conv, None if i == 0 else i * 2, role or None, text or None, 1, "x") for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "lost", 1, "x"))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    everyone = spark.createDataFrame([(conv,) for conv in [*chats, None]], "conv_id long")
    got = prefix_trie(turns, everyone, stretch_bits).collect()
    assert sorted(map(tuple, got), key=str) == _expected(chats)


def test_growing_snapshots_and_copies(spark):
    # Each chat continues the one before, which leaves the most work across borders.
    chats = {conv: [("user", f"turn {i}") for i in range(min(conv, 70))] for conv in range(90)}
    rows = [(conv, i, *turn, 1, "x") for conv, turns in chats.items() for i, turn in enumerate(turns)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), stretch_bits=2).collect()
    assert sorted(map(tuple, got), key=str) == _expected({c: t for c, t in chats.items() if t})


def test_repeated_turns_and_no_rows(spark):
    rows = [(1, 0, "user", "again", 1, "x"), (1, 0, "user", "again", 1, "x"), (2, 0, "user", "again", 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    again = ("user", "again")
    assert sorted(map(tuple, prefix_trie(table).collect()), key=str) == _expected({1: [again, again], 2: [again]})
    assert prefix_trie(table.limit(0)).count() == 0
