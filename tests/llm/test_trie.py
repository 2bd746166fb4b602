"""Shared conversation beginnings against a plain version with dictionaries. All chat turns are made up."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from riskframe.llm import trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, Node string"


def expected(rows, members):
    turns = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in members:
        turns[conv] += []
    sequences = {c: tuple((r, t) for *_, r, t in sorted(x)) for c, x in turns.items()}
    nodes = collections.defaultdict(set)
    for conv, seq in sequences.items():
        for depth in range(len(seq) + 1):
            nodes[seq[:depth]].add(conv)
    children = collections.defaultdict(list)
    for seq in nodes:
        if seq:
            children[seq[:-1]].append(seq)

    def below(seq):
        found, left = [], [seq]
        while left:
            found.append(left.pop())
            left += children[found[-1]]
        return found

    out = set()
    for seq, convs in nodes.items():
        tree = below(seq)
        words = lambda s: len(re.findall(r"[^\x20\x09-\x0D]+", s[-1][1])) if s else 0
        ends = ",".join(map(str, sorted(c for c in convs if sequences[c] == seq)))
        out.add((
            min(convs), len(seq), min(nodes[seq[:-1]]) if seq else None, len(convs), len(children[seq]),
            sum(not children[s] for s in tree), sum((len(nodes[s]) - 1) * words(s) for s in tree),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def made_up_turns(seed):
    """Conversations of few different turns, so that many begin alike; a third are one and the same."""
    pick, rows = random.Random(seed), []
    for conv in range(-3, 240):
        turns = 5 if conv % 3 == 0 else pick.choice([1, 2, 3, 4, 5, 40])
        for turn in range(turns):
            text = "the very same" if conv % 3 == 0 else pick.choice(["yes", "no it  isn't\n", None, ""])
            rows.append((conv, turn if turn else None, "user" if turn % 2 else None, text))
    return rows + [(7, 2, "user", "again"), (7, 2, "user", "again"), (None, 1, "user", "no number")]


@pytest.mark.parametrize("per_task", [50, 1_000_000])
def test_against_plain_version(spark, per_task):
    rows, members = made_up_turns(per_task), [1000, 1001, -2, 1000]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    named = spark.createDataFrame([(m,) for m in members], "conv_id bigint")
    found = [tuple(r) for r in trie.prefix_trie(df, named, per_task).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, members)


def test_no_conversations_and_only_turnless_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(none).count() == 0
    named = spark.createDataFrame([(4,), (11,)], "conv_id bigint")
    assert [tuple(r) for r in trie.prefix_trie(none, named).collect()] == [
        (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,11").hexdigest())
    ]


def test_order_of_sequences():
    pick = np.random.default_rng(5)
    sequences = [tuple(pick.integers(0, 3, pick.choice([0, 1, 5, 17, 40, 200]))) for _ in range(400)]
    sequences += [s + (1,) * 30 for s in sequences[:50]]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
    order, shared = trie.in_order(np.concatenate(sequences).astype(np.int64), bounds, np.arange(len(sequences)))
    assert list(order) == sorted(range(len(sequences)), key=lambda k: (sequences[k], k))
    for k in range(1, len(order)):
        one, two = sequences[order[k - 1]], sequences[order[k]]
        same = next((j for j, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))
        assert shared[k] == same
