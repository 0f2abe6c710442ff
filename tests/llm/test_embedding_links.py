"""Links and components of vectors against all pairs, also where one vector fills half the table."""

from __future__ import annotations

import numpy as np

from cambista.llm.embedding_links import embedding_links


def test_equals_all_pairs_with_a_very_common_vector(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((120, 16))
    near = base[:40] + 0.12 * draw.standard_normal((40, 16))
    common = np.concatenate([np.repeat(base[:1], 150, axis=0), np.repeat(near[1:2], 3, axis=0), np.zeros((1, 16)), base[:1] * 2.0])
    vectors = np.concatenate([base, near, common])
    ids = [i // 2 if i % 40 == 1 else i for i in range(len(vectors))]  # some ids repeat
    rows = embedding_links(spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>").repartition(5)).collect()
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        new = np.array([min(root[j] for j in [i, *np.nonzero(linked[i])[0]]) for i in range(len(root))])
        if (new == root).all():
            break
        root = new
    smallest = {r: min(ids[i] for i in np.nonzero(root == r)[0]) for r in set(root)}
    want = sorted((ids[i], int(linked[i].sum()), smallest[root[i]], ids[i] == smallest[root[i]]) for i in range(len(ids)))
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in rows) == want
