"""Ranked search against scoring every document of every item."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np

from cambista.llm import ranked_search as S

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def _terms(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in words]


def _expected(docs, items, k):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c, c.total()) for doc_id, c in counted if c]
    total, df = sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, tf, n in counted:
            m = 100 - 50 + (50 * n * len(counted)) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) * (10 ** 9 * tf[t] // (1000 * tf[t] + 20 * m))
                        for t in set(_terms(text)) if t in tf)
            scored += [(-score, doc_id is None, doc_id or 0, doc_id)] if score > 0 else []
        out += [(item_id, i, row[3], -row[0]) for i, row in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def _found(spark, docs, items, k=50):
    df = S.search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), k)
    assert df.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(tuple(r) for r in df.collect())


def test_odd_texts_and_ties(spark):
    docs = [(1, "Apple pie"), (2, "apple PIE"), (3, "pie"), (3, "pie"), (4, None), (5, ""), (6, "..."), (None, "apple pie"), (7, "ÀÉ it’s 5"),
            (8, "apple " * 5000 + "pie"), (9, "x_y-z")]
    items = [(1, "Apple, pie!"), (2, "ÀÉ"), (2, "àé"), (3, None), (4, "nothing here"), (5, "X y it’s")]
    for k in (1, 3, 50):
        assert _found(spark, docs, items, k) == _expected(docs, items, k)


def test_shards_and_blocks_lose_nothing(spark, monkeypatch):
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(20000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 60)))) for i in range(900)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(9)]
    monkeypatch.setattr(S, "BLOCK_TERMS", 30)
    monkeypatch.setattr(S, "FIRST_READ", 2)
    assert _found(spark, docs, items, 10) == _expected(docs, items, 10)


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a")]) == [] and _found(spark, [(1, "a")], []) == []


def test_given_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs, items = (spark.read.parquet(os.path.join(base, f"{name}.parquet")) for name in ("documents", "benchmark"))
    got = sorted(tuple(r) for r in S.search(docs, items).collect())
    want = _expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    assert got == want


def test_the_search_stops_early():
    # Ten documents lead both lists; the other 100,000 need not be read.
    docs = np.arange(100_010)
    scores = np.where(docs < 10, 1000 - docs, 1)
    lists = [S.ImpactList(docs, scores), S.ImpactList(docs, scores[::-1].copy()[::-1])]
    looked = []
    for x in lists:
        x.look_up = lambda d, f=x.look_up: looked.append(len(d)) or f(d)
    found, totals = S.best_documents(lists, 5, len(docs))
    assert found.tolist() == [0, 1, 2, 3, 4] and totals.tolist() == [2000, 1998, 1996, 1994, 1992] and sum(looked) < 100
