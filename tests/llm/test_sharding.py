"""Linked documents share a shard wherever they fit into one, whatever links them."""

from __future__ import annotations

from collections import defaultdict

from cambista.llm.sharding import shard_documents


def _shards(spark, texts, shards, links=None, rounds=12):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    if links is not None:
        links = spark.createDataFrame(links, "doc_id long, key string")
    rows = shard_documents(docs, shards, links, rounds).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += r.size
    assert len(rows) == len(texts) and sum(sizes.values()) == sum(len((t or "").encode()) + 1 for _, t in texts)
    assert max(sizes.values()) - min(sizes.get(i, 0) for i in range(shards)) <= 2 * max(r.size for r in rows)
    homes = defaultdict(set)
    for r in rows:
        homes[r.doc_id].add(r.shard)
    return homes


def test_no_group_of_equal_texts_is_split(spark):
    texts = [(i, f"text {i % 150} " + "x" * (i % 150)) for i in range(600)] + [(i, f"single {i}" * 9) for i in range(600, 1200)]
    homes = _shards(spark, texts, 4)
    for group in range(150):
        assert len(set().union(*(homes[i] for i in range(group, 600, 150)))) == 1


def test_a_document_keeps_all_its_links(spark):
    # Documents 0 and 1 share one key, 1 and 2 another, and so on: chains of five.
    texts = [(i, f"{i:04} some words") for i in range(1000)]
    links = [(i + side, f"k{i}") for i in range(200) if i % 5 != 4 for side in (0, 1)] + [(None, "k1"), (3, None)]
    homes = _shards(spark, texts, 4, links, 6)
    together = [len(homes[i] | homes[i + 1]) == 1 for i in range(200) if i % 5 != 4]
    assert sum(together) > 0.5 * len(together)  # by chance, a quarter
    hubs = [(i + member, f"{name}{i}") for i in range(0, 200, 4) for name, members in (("a", (0, 1, 2)), ("b", (0, 3))) for member in members]
    homes = _shards(spark, texts, 4, hubs, 6)
    whole = [len(set().union(*(homes[i + m] for m in range(4)))) == 1 for i in range(0, 200, 4)]
    assert sum(whole) > 0.7 * len(whole)  # by chance, one in 64; with one key per document, one in 4


def test_a_group_larger_than_a_shard_fills_several(spark):
    homes = _shards(spark, [(i, "the same text") for i in range(500)] + [(i, f"other {i}") for i in range(500, 1000)], 5)
    assert len(set().union(*homes.values())) == 5
