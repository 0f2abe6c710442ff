"""Pack tokenised documents into training sequences over several context sizes.

Each task packs the documents of its own partition, so nothing is shuffled and memory
holds one window of documents at a time. Within a window

1. a document longer than the longest context fills whole sequences by itself, and its
   rest is routed with the other documents to the smallest context tier that holds it;
2. every tier packs its own pieces, longest first, into sequences of its size;
3. the gaps of the longer sequences are filled with pieces of shorter tiers, the last
   of which is cut where the gap ends;
4. sequences are dealt over steps of equal token counts.

A partition's last, unfilled sequence is cut into contexts of power-of-two sizes, so
only full sequences leave and no padding is needed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (256, 512, 1024, 2048)
WINDOW_TOKENS = 1 << 21
STEP_TOKENS = 1 << 17
CACHED_WORDS = 500_000
LONGEST_CACHED = 64
PLAIN_WORD = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]*")
RUNS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_tokens long, tier long, step_id long")


class WordTokens:
    """Token ids of texts as little-endian 32-bit integers, with bounded caches of words.

    It needs a lower-casing byte-level BPE with word ends that drops white space and
    splits words into runs of letters, single digits and runs of other signs. Encoding
    each run once gives the ids of encoding the whole text. Words with an apostrophe,
    with ``<`` or with characters beyond Latin-1 may split otherwise and are encoded whole.
    """

    def __init__(self, path: str, end_id: int) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        self.whole, self.run = tokenizer.encode, tokenizer.model.tokenize
        in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(c): in_bytes(c)[0][0] for c in map(chr, range(0xC0, 0x100))}
        self.end = np.array([end_id], "<u4").tobytes()
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if not PLAIN_WORD.fullmatch(word):
            return np.array(self.whole(word, add_special_tokens=False).ids, "<u4").tobytes()
        out = []
        for run in RUNS.findall(word.lower()):
            if (ids := self.runs.get(run)) is None:
                found = self.run(run if run.isascii() else run.translate(self.letters))
                ids = np.array([t.id for t in found], "<u4").tobytes()
                if len(run) <= LONGEST_CACHED:
                    self.runs[run] = ids
            out.append(ids)
        return b"".join(out)

    def of(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` and the end id."""
        words, known = (text or "").replace("\n", " ").split(" "), self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        if len(self.runs) > CACHED_WORDS:
            self.runs.clear()
        new = {w: self._word(w) for w in set(words).difference(known)}
        known.update((w, ids) for w, ids in new.items() if len(w) <= LONGEST_CACHED)
        ids = map(known.__getitem__, words) if all(w in known for w in new) else (known.get(w) or new.get(w, b"") for w in words)
        return np.frombuffer(b"".join(ids) + self.end, "<u4")


@cache
def _tokens(path: str, end_id: int) -> WordTokens:
    return WordTokens(path, end_id)


Piece = tuple[int, int, int]  # position of the document in its window, first id, number of ids


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack documents of the given lengths; return full sequences ``(tier, pieces)`` and the pieces left over.

    Every sequence holds exactly its tier's number of ids: the longest piece waiting opens
    one of its own tier, and shorter tiers fill what its tier leaves free. Each id lies in
    one piece. What is left over fills less than one sequence.
    """
    size = tiers[-1]
    full: list[tuple[int, list[Piece]]] = []
    waiting: dict[int, list[Piece]] = {tier: [] for tier in tiers}
    for doc, length in enumerate(lengths):
        whole = length // size * size
        full += [(size, [(doc, at, size)]) for at in range(0, whole, size)]
        if rest := length - whole:
            waiting[next(t for t in tiers if rest <= t)].append((doc, whole, rest))
    for pieces in waiting.values():
        pieces.sort(key=lambda p: p[2])
    part: list[Piece] = []
    while any(waiting.values()):
        opened = next(t for t in reversed(tiers) if waiting[t])
        part, room = [], opened
        while room:
            # The longest tier that still fits a whole piece; else cut one from the shortest tier left.
            tier = next((t for t in reversed(tiers) if waiting[t] and waiting[t][0][2] <= room), None)
            if tier is not None:
                pieces = waiting[tier]
                at = len(pieces) - 1 if pieces[-1][2] <= room else _last_fitting(pieces, room)
                part.append(pieces.pop(at))
                room -= part[-1][2]
                continue
            tier = next((t for t in tiers if waiting[t]), None)
            if tier is None:
                return full, part
            doc, at, length = waiting[tier].pop()
            part.append((doc, at, room))
            rest = (doc, at + room, length - room)
            home = waiting[next(t for t in tiers if rest[2] <= t)]
            home.insert(_last_fitting(home, rest[2]) + 1, rest)
            room = 0
        full.append((opened, part))
    return full, []


def _last_fitting(pieces: list[Piece], room: int) -> int:
    """Index of the longest piece of at most ``room`` ids in a list sorted by length; -1 if none."""
    low, high = 0, len(pieces)
    while low < high:
        mid = (low + high) // 2
        low, high = (mid + 1, high) if pieces[mid][2] <= room else (low, mid)
    return low - 1


def powers(pieces: list[Piece]) -> list[list[Piece]]:
    """Cut pieces into sequences whose lengths are the powers of two in their total."""
    total, out, queue = sum(p[2] for p in pieces), [], list(reversed(pieces))
    for bit in reversed(range(total.bit_length())):
        if not total >> bit & 1:
            continue
        room, part = 1 << bit, []
        while room:
            doc, at, length = queue.pop()
            take = min(room, length)
            part.append((doc, at, take))
            if take < length:
                queue.append((doc, at + take, length - take))
            room -= take
        out.append(part)
    return out


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1,
                   tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Return one row per piece of a packed document, with its ids.

    Input: ``doc_id`` and ``text``; other columns are ignored whatever their names.
    ``tokenizer`` is a word-end BPE file of the tokenizers library, by default
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``. Each document's ids
    are followed by ``end_id``. ``ids`` holds little-endian unsigned 32-bit integers,
    ``start`` counts the document's ids before the piece and ``offset`` the sequence's.
    ``sequence_id`` is unique over the table, ``step_id`` groups sequences of
    ``STEP_TOKENS`` ids together.

    A null or empty text is the end id alone. Repeated rows are packed as often as they
    occur, rows without ``doc_id`` too. An empty table gives an empty table.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = tiers[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first = _tokens(path, end_id), TaskContext.get().partitionId() << 32
        made = [0, 0]  # sequences and ids so far
        window: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, ids before, all its ids, ids

        def rows(sequences: list[tuple[int, list[Piece]]]) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(sequences), 2000):
                out: list[tuple] = []
                for tier, pieces in sequences[at:at + 2000]:
                    total, offset = sum(p[2] for p in pieces), 0
                    for doc, start, length in pieces:
                        doc_id, before, every, ids = window[doc]
                        out.append((doc_id, before + start, length, ids[start:start + length].tobytes(), every,
                                    first + made[0], offset, total, tier, first + made[1] // STEP_TOKENS))
                        offset += length
                    made[0] += 1
                    made[1] += total
                kinds = [pa.binary() if i == 3 else pa.int64() for i in range(10)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [x.split()[0] for x in SCHEMA.split(", ")])

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            full, left = pack([len(w[3]) for w in window], tiers)
            full.sort(key=lambda s: (s[0], len(s[1])))  # deal every tier, and sequences of many and of few pieces, over all steps alike
            steps = max(1, sum(s[0] for s in full) // STEP_TOKENS)
            yield from rows([s for k in range(steps) for s in full[k::steps]])
            if last:
                yield from rows([(next((t for t in tiers if n <= t), size), part) for part in powers(left) if (n := sum(p[2] for p in part))])
            window[:] = [(d, before + at, every, ids[at:at + n]) for p, at, n in left for d, before, every, ids in [window[p]]]

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.of(text.as_py())
                window.append((doc_id, 0, len(ids), ids))
                held += len(ids)
                if held >= WINDOW_TOKENS:
                    yield from packed(False)
                    held = sum(len(w[3]) for w in window)
        yield from packed(True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
