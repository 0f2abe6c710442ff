"""The prefix tree of conversations against a plain dictionary of beginnings."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import pytest

from cambista.llm import prefix_trie as T

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURNS = "conv_id long, turn int, role string, text string"


def _expected(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        h = zlib.crc32(str(conv).encode()) % 6
        turns = tuple(own.get(conv - conv % 100, [])[:h] + own[conv][h:])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    totals = {p: [0, 0, 0] for p in members}  # children, leaves, saved
    for p in members:
        if p:
            totals[p[:-1]][0] += 1
    for p in members:
        for d in range(len(p) + 1):
            totals[p[:d]][1] += totals[p][0] == 0
            totals[p[:d]][2] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
    return sorted((m[0], len(p), members[p[:-1]][0] if p else None, len(m), *totals[p],
                   hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()) for p, m in members.items())


def _trie(spark, rows):
    return _rows(T.prefix_trie(*T.shared_beginnings(spark.createDataFrame(rows, TURNS).repartition(5))))


def _rows(df):
    assert df.columns == COLUMNS
    return sorted(tuple(r) for r in df.collect())


# Made-up chat turns: few different texts, so that many conversations begin alike.
def _chats(draw, convs, longest, texts):
    return [(c, t, "user" if t % 2 == 0 else "assistant", draw.choice(texts)) for c in convs for t in range(draw.randrange(1, longest))]


def test_equals_a_dictionary_of_beginnings(spark):
    draw = random.Random(3)
    rows = _chats(draw, range(90, 230), 7, ["a", "bc", "ñandú", ""]) + [(4, None, None, None), (4, 0, "user", None), (None, 1, "user", "lost")]
    assert _trie(spark, rows) == _expected(rows)


@pytest.mark.parametrize("piece", [3, 30])
def test_large_trees_are_split_into_pieces(spark, monkeypatch, piece):
    draw = random.Random(piece)
    rows = _chats(draw, range(60), 6, ["a", "b"]) + [(7, t, "user", "long") for t in range(10, 25)]
    whole = T.subtree_totals
    monkeypatch.setattr(T, "subtree_totals", lambda nodes, paths: whole(nodes, paths, piece))
    assert _trie(spark, rows) == _expected(rows)


def test_one_long_conversation_and_many_equal_ones(spark):
    rows = [(1, t, "user", f"turn {t % 3}") for t in range(3000)] + [(c, 0, "user", "hi") for c in range(200, 900)]
    got = _trie(spark, rows)
    want = _expected(rows[:300] + rows[3000:])
    assert len(got) == len(want) + 2700 and [r for r in got if r[0] >= 200] == [r for r in want if r[0] >= 200]


def test_no_conversations_give_no_nodes(spark):
    assert _trie(spark, []) == []


def test_given_tables(spark, data_root):
    for scale in ("sf0.01", "odd"):
        table = spark.read.parquet(os.path.join(data_root, scale, "conversations.parquet"))
        rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
        assert _rows(T.prefix_trie(*T.shared_beginnings(table))) == _expected(rows)


def test_centroid_rollup_of_a_chain_and_a_star():
    for parent in ([-1, *range(999)], [-1] + [0] * 999, [-1, -1, 0, 0, 1, 4, 4]):
        want = [1] * len(parent)
        for node in reversed(range(len(parent))):
            if parent[node] >= 0:
                want[parent[node]] += want[node]
        sums = [1] * len(parent)
        T.centroid_rollup(parent, [sums])
        assert sums == want
