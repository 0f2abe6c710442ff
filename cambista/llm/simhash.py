"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys.

A fingerprint holds, for each bit, the majority over the hashes of the text's word
shingles. Two fingerprints link if at most three bits differ. Comparing all pairs is
out of the question, so each fingerprint is cut into three segments and every segment
is decoded with the binary Golay code [23, 12], whose codewords lie so that each
23-bit word is within three bits of exactly one of them. Words that differ in one bit
mostly decode to the same codeword; the few codewords that the one-bit neighbours of
a word decode to are all of its keys.

Three wrong bits over three segments leave one of these cases, and each has its join key:

* some pair of segments holds at most one error: one side of the pair decodes equally,
  the other does so up to one flipped bit;
* every segment holds exactly one error: the first two both match up to one flipped bit.

So joining on pairs of codeword indices finds every link, and a bit count checks it.
A fingerprint has at most 43,745 others within three bits, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.llm.graph import components
from cambista.llm.storage import staged

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
SEGMENTS = (22, 21, 21)
GOLAY = 0b101011100011  # generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_CHUNK = 51_000  # shingles hashed at once, a multiple of 255


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of ``text``; a text without words has fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    width = min(shingle_words, len(words)) - 1
    starts, stops = starts[:len(words) - width].tolist(), stops[width:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        parts = map(line.__getitem__, map(slice, starts[at:at + _CHUNK], stops[at:at + _CHUNK]))
        hashes = np.array(list(map(xxhash.xxh64_intdigest, parts, repeat(SEED))), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = len(bits) // 255 * 255  # 255 ones still fit a byte
        ones += bits[:full].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        ones += bits[full:].sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row ``(doc_id, fingerprint)`` per document; the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


@cache
def _nearest() -> np.ndarray:
    """Error pattern for each syndrome: the only word of up to three bits that has it."""
    patterns = np.zeros(2048, np.int64)
    ones = [1 << i for i in range(23)]
    words = {0} | {a | b | c for a in ones for b in ones for c in ones}
    found = np.array(sorted(words), np.int64)
    patterns[_syndrome(found)] = found
    return patterns


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word after division by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


def decode(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    return (words ^ _nearest()[_syndrome(words)]) >> 11


def _near_indices(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct indices of every word and its one-bit neighbours: ``(row, index)``, sorted by row."""
    flips = np.array([0] + [1 << i for i in range(bits)], np.int64)
    near = np.sort(decode((words[:, None] ^ flips).ravel()).reshape(len(words), -1), axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return np.nonzero(new)[0], near[new]


def _keys(prints: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints as ``(row, key)``: three each to be found by, or all to search with."""
    words, shift = [], 0
    for bits in SEGMENTS:
        words.append((prints >> np.uint64(shift)).astype(np.int64) & (1 << bits) - 1)
        shift += bits
    own = [decode(w) for w in words]
    every = np.arange(len(prints))
    rows, keys = [], []

    def put(row: np.ndarray, pair: int, left: np.ndarray, right: np.ndarray) -> None:
        rows.append(row)
        keys.append(pair << 24 | left << 12 | right)

    if not probe:
        for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
            put(every, pair, own[i], own[j])
        return np.concatenate(rows), np.concatenate(keys)
    near = [_near_indices(w, bits) for w, bits in zip(words, SEGMENTS)]
    (row, left), (other, right) = near[0], near[1]
    count = np.bincount(other, minlength=len(prints))
    times = count[row]
    first = np.cumsum(count) - count
    at = np.repeat(first[row] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    put(np.repeat(row, times), 0, np.repeat(left, times), right[at])
    for pair, i in ((1, 0), (2, 1)):
        (row, left), (other, right) = near[i], near[2]
        put(row, pair, left, own[2][row])
        changed = right != own[2][other]
        put(other[changed], pair, own[i][other[changed]], right[changed])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(classes: DataFrame, probe: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(i).to_numpy() for i in (0, 1))
            for at in range(0, len(ids), 2000):
                row, key = _keys(prints[at:at + 2000].view(np.uint64), probe)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, ids[at:at + 2000][row], prints[at:at + 2000][row])],
                                                 ["key", "id", "print"])

    return classes.select("id", "fingerprint").mapInArrow(run, "key long, id long, print long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, one row per input row.

    Input: ``doc_id`` and ``text``; other columns are ignored whatever their names.
    ``fingerprint`` is a signed long; ``component_id`` is the smallest ``doc_id``
    reachable over links of at most three differing bits, the row itself included.

    * Null, empty or blank texts have fingerprint zero and link like any other.
    * Equal fingerprints are one class: copies never multiply into pairs.
    * A row without ``doc_id`` keeps its fingerprint and takes the component of its
      class, which is null only if no member of the component's classes has an id.
    * An empty table gives an empty table.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"), "classes")
    found, probes = _keyed(classes, False), _keyed(classes, True)
    links = (probes.alias("p").join(found.alias("f"), "key")
             .where((F.col("p.id") != F.col("f.id")) & (F.bit_count(F.col("p.print").bitwiseXOR(F.col("f.print"))) <= MAX_BITS))
             .select(F.col("p.id").alias("a"), F.col("f.id").alias("b")))
    roots = components(links)
    classes = (classes.join(roots, classes["id"] == roots["node"], "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
