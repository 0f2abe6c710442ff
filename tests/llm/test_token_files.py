"""Token files give back exactly what the tokenizer gives, in order of the documents' ids."""

from __future__ import annotations

import glob
import os
from collections import Counter

import numpy as np
import pytest

from cambista.llm import token_files as T

ODD = [(None, "no id"), (5, "twice"), (5, "twice"), (5, "other"), (7, None), (8, ""), (9, "  a   b \n\n c\t d  "), (-3, "x" * 100_000),
       (10, "日本語 text <|endoftext|> it's ’re 12½ \u0085x\x1cy  z"), (12, "é" * 5000 + " " * 3000)]


def _ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(T.byte_tokenizer())
    tokenizer.encode_special_tokens = True
    return Counter((doc_id, np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for doc_id, text in docs)


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_files_hold_every_document_in_order(spark, data_root, tmp_path, monkeypatch, block):
    monkeypatch.setattr(T, "BLOCK_IDS", block)
    table = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("doc_id", "text")
    docs = table.union(spark.createDataFrame(ODD, table.schema)).withColumn("ids", table["doc_id"])
    T.write_token_files(docs, str(tmp_path), T.byte_tokenizer())
    rows = sorted(T.read_token_files(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == _ids((r.doc_id, r.text) for r in docs.collect())
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
    doc_ids = [r.doc_id for r in rows]
    assert doc_ids == sorted(doc_ids, key=lambda d: (d is not None, d or 0))


def test_files_are_read_without_spark(spark, tmp_path):
    import pyarrow.parquet as pq

    T.write_token_files(spark.createDataFrame([(2, "b c"), (1, "a")], "doc_id long, text string"), str(tmp_path), T.byte_tokenizer())
    id_of = pq.read_table(tmp_path / "ranks").sort_by("rank")["id"].to_numpy()
    found = {}
    for file in glob.glob(f"{tmp_path}/blocks/part-*"):
        for _, _, doc_ids, n, _, control, data in T.blocks_of(open(file, "rb").read()):
            ids, at = id_of[T.unpack_ranks(control, data)], 0
            for doc_id, count in zip(doc_ids.tolist(), n.tolist()):
                found[doc_id, ids[at:at + count].astype("<u4").tobytes()] = 1
                at += -count % 4 + count
    assert found == dict(_ids([(1, "a"), (2, "b c")]))


def test_an_empty_table_gives_no_documents(spark, tmp_path):
    T.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), T.byte_tokenizer())
    assert T.read_token_files(spark, str(tmp_path)).collect() == []


def test_ranks_of_all_sizes_survive_packing():
    ranks = np.array([0, 255, 256, 65_535, 65_536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1], "<u4")
    control, data = T.pack_ranks(ranks)
    assert len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 and T.unpack_ranks(control, data).tolist() == ranks.tolist()
    assert T.unpack_ranks(*T.pack_ranks(np.zeros(0, "<u4"))).tolist() == []
