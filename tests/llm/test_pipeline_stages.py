"""Each stage of the corpus pipeline on odd rows: what must go goes, the rest stays as it was."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("har", "sto", "win", "gar", "sil", "can", "mea", "bri") for b in ("bo", "ne", "do", "de", "ve", "di", "lo", "ka")
         for c in ("ur", "st", "w", "n", "r", "le", "ck", "th")]


def _prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=n)) + "."


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    # Made-up tables: two benchmark items, and labels that call prose good and junk bad.
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, _prose(900, 25)), (2, _prose(901, 25))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _kept(df):
    assert df.dtypes == [("doc_id", "bigint"), ("text", "string"), ("lang", "string"), ("source", "string"), ("n_chars", "bigint")]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_quality_drops_junk_and_keeps_prose(spark, base):
    draw = random.Random(1)
    junk = ["".join(draw.choices("$#@!%&*<>|~ 0123456789", k=300)) for _ in range(200)]
    kept = {i for i, _ in _kept(P.keep_good(spark, _docs(spark, [(i, _prose(i)) for i in range(200)] + list(enumerate(junk, 200))), base))}
    assert sum(i < 200 for i in kept) >= 190 and sum(i >= 200 for i in kept) <= 10


def test_one_document_of_each_group_stays(spark, base):
    texts = [(5, _prose(1)), (3, _prose(1)), (9, _prose(2)), (9, _prose(2)), (4, _prose(3)), (7, None), (8, "")]
    assert _kept(P.keep_one_of_each(spark, _docs(spark, texts), base)) == sorted(
        [(3, _prose(1)), (9, _prose(2)), (4, _prose(3)), (7, None)], key=repr)


def test_benchmark_items_are_removed_and_nothing_else(spark, base):
    clean = [(i, _prose(i)) for i in range(40)] + [(40, None), (41, ""), (None, _prose(41))]
    leaked = [(50, f"{_prose(60, 30)} {_prose(900, 25)} {_prose(61, 30)}"), (51, _prose(901, 25))]
    assert _kept(P.remove_benchmarks(spark, _docs(spark, clean + leaked), base)) == sorted(clean, key=repr)


def test_personal_data_is_hidden(spark, base):
    texts = [(1, "write to ana.lopez@example.org today"), (2, "nothing here"), (3, None), (4, "")]  # made-up address
    kept = dict(_kept(P.hide_personal_data(spark, _docs(spark, texts), base)))
    assert "ana.lopez" not in kept[1] and kept[1].startswith("write to ") and kept[1].endswith(" today")
    assert {i: kept[i] or "" for i in (2, 3, 4)} == {2: "nothing here", 3: "", 4: ""}


def test_every_document_is_packed(spark, base):
    rows = P.pack(spark, _docs(spark, [(i, _prose(i)) for i in range(30)] + [(30, None)]), base).collect()
    assert {r.doc_id for r in rows} == set(range(31)) and all(len(r.ids) == 4 * r.length for r in rows)
