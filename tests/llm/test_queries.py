"""The columns that the corpus jobs sum up their operators' results in, against plain Python over the odd tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from cambista.llm import queries as Q


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, base):
    return {r.doc_id: r.text or "" for r in Q.table(spark, base, "documents").select("doc_id", "text").collect()}


def test_shards(spark, base):
    docs = sorted((r.doc_id is not None, r.doc_id or 0, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
                  for r in Q.table(spark, base, "documents").collect())
    rows = Q.balanced_shards(spark, base).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r["size"], r.text_crc32) for r in rows) == docs
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packed_pieces(spark, base):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    docs = [(r.doc_id, np.array(encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")) for r in Q.table(spark, base, "documents").collect()]
    want, rows = defaultdict(set), Q.packed_pieces(spark, base).collect()
    for doc_id, ids in docs:
        want[doc_id].add(ids.tobytes())
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        assert any(len(ids) == 4 * r.doc_tokens and zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32 for ids in want[r.doc_id])
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(pieces.values()) == sum(len(ids) for _, ids in docs)
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048


def _checked(rows, base_spans, texts, kinds):
    for r in rows:
        want = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in want).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in kinds] == [sum(w[0] == k for w in want) for k in kinds]
        assert {f"{k}:{s}:{e}" for k, s, e in want} <= set(r.spans.split(",")) or not want


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _personal(text):
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, m.start(), m.end()) for k, pattern, holds in kinds for m in re.finditer(pattern, text) if holds(m)]


def test_personal_spans(spark, base, texts):
    _checked(Q.personal_spans(spark, base).collect(), _personal, texts, ("email", "ip", "card", "phone"))


def _secrets(text):
    assign = r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", assign, lambda m: len(m[1]) >= 6), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    found = [(m.start(), i, k, m.end()) for i, (k, pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m)]
    return [(k, s, e) for s, _, k, e in sorted(found)]


def test_secrets_found(spark, base, texts):
    _checked(Q.secrets_found(spark, base).collect(), _secrets, texts, ("assign", "access", "hex"))


def test_fingerprints(spark, base, texts):
    for r in Q.document_groups(spark, base).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), texts[r.doc_id]))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert r.fingerprint == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_page_texts_and_token_files_count_what_they_hold(spark, base):
    assert all(r.n_chars == len(r.text) and r.text == " ".join(r.text.split()) for r in Q.page_texts(spark, base).collect())
    rows = sorted(Q.token_file_documents(spark, base).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
