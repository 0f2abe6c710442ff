"""Benchmark items inside documents, also paraphrased ones, by latent semantic retrieval.

1. The share of distinct texts with a word gives the word its weight, so copies of a
   document don't make its words common.
2. A randomised singular value decomposition of the weighted passages, summed over all
   partitions, finds the directions in which passages near the benchmark vary most.
3. Every passage of every document is projected there and compared with the passages of
   the items by cosine.
4. Places with as many of an item's words as a match needs are candidates too, whatever
   their cosine: short or much edited items are diluted by the text around them.
5. Around each candidate, the longest common subsequence of content words with the whole
   item decides. A weaker match counts if the item's answer is there as well.

A passage can be no more similar to an item than the share of its weight that lies on
words of the benchmark, so passages below that bound are passed over at once. Words are
counted in a fixed number of hash buckets, so no table grows with the vocabulary, and
items are searched for in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
WINDOW, STRIDE = 24, 12
RANK = 48
COSINE = 0.6
COMMON = 0.6  # share of an item's content words that must occur in order
PARAPHRASED = 0.4  # enough if the answer is there
ANSWERED = 0.5  # share of the answer's content words that must occur
FREQUENT, FEW = 0.2, 20  # words in more than this share of the distinct texts and some more are common; the others are content words
LEAST = 0.1  # weight of common words, so that passages made only of them can be compared
BLOCK_WORDS = 200_000
PART_WORDS = 1 << 14  # words of documents that are looked up together
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SIGNS = b".,;:!?\"'()[]{}<>*_`|"


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A to Z) without punctuation."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER, _SIGNS).split()


def buckets_of(words: Iterator[bytes] | list[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint32, count).astype(np.int64) % BUCKETS


@dataclass
class Item:
    """A benchmark item: its words' buckets, and which of them are the answer's."""

    item_id: int
    buckets: np.ndarray
    answer: np.ndarray


@dataclass
class Search:
    """What a task needs to look for one block of items."""

    items: list[Item]
    weights: np.ndarray  # by bucket
    content: np.ndarray  # buckets of content words
    known: np.ndarray = field(init=False)  # buckets of the block's items
    basis: np.ndarray | None = None
    queries: np.ndarray | None = None
    owner: np.ndarray | None = None
    first: np.ndarray = field(init=False)  # where each bucket's items start in ``holders``
    holders: np.ndarray = field(init=False)
    needed: np.ndarray = field(init=False)  # fewest words of each item in a match
    reach: np.ndarray = field(init=False)  # words over which they may be spread
    step: np.ndarray = field(init=False)  # starts within so many words are tried together

    def __post_init__(self) -> None:
        self.known = np.zeros(BUCKETS, bool)
        for item in self.items:
            self.known[item.buckets] = True
        wanted = [self.wanted(item) for item in self.items]
        words = [np.unique(w) for w in wanted]
        buckets = np.concatenate(words)
        self.first = np.searchsorted(np.sort(buckets), np.arange(BUCKETS + 1))
        holders = np.repeat(np.arange(len(words)), [len(w) for w in words])[np.argsort(buckets, kind="stable")]
        self.holders = holders.astype(np.min_scalar_type(len(words)))
        self.needed = np.array([int(np.ceil(PARAPHRASED * len(w) - 1e-9)) for w in wanted])
        self.step = np.array([max(1, len(item.buckets) // 4) for item in self.items])
        self.reach = np.array([len(item.buckets) for item in self.items]) + self.step

    def wanted(self, item: Item) -> np.ndarray:
        """The item's words that a match is measured by: content words, or all if those are few."""
        content = item.buckets[self.content[item.buckets]]
        return content if len(content) >= 4 else item.buckets

    def sharing(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places ``(start, item)`` from which a document has as many of the item's words as a match needs."""
        for low in range(0, len(ids), PART_WORDS):
            part = ids[low:low + PART_WORDS + int(self.reach.max())]
            n = self.first[part + 1] - self.first[part]
            before = np.cumsum(n) - n
            places = np.repeat(np.arange(len(part)), n)
            items = self.holders[np.arange(len(places)) + np.repeat(self.first[part] - before, n)]
            order = np.argsort(items, kind="stable")
            places, items = places[order] + low, items[order]
            last = np.arange(len(items)) + self.needed[items] - 1
            at = np.nonzero(last < len(items))[0]
            at = at[(items[last[at]] == items[at]) & (places[last[at]] - places[at] < self.reach[items[at]])]
            at = at[np.searchsorted(ends, places[at], "right") == np.searchsorted(ends, places[last[at]], "right")]
            cells = places[at] // self.step[items[at]]
            new = np.append(True, (np.diff(cells) != 0) | (items[at][1:] != items[at][:-1]))[:len(at)]
            yield from zip(places[at[new]].tolist(), items[at[new]].tolist())

    def cosine(self, ids: np.ndarray, item: int) -> float:
        """Highest latent similarity of one passage to the item's passages."""
        return float((_unit(self.project(ids[None, :], self.basis)) @ self.queries[self.owner == item].T).max())

    def passages(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and bucket rows of the passages that can be similar to an item; short ones end in -1."""
        starts = np.arange(0, max(1, len(ids) - WINDOW + STRIDE), STRIDE)
        padded = np.concatenate([ids, np.full(WINDOW + STRIDE, -1)])
        square = np.where(padded < 0, 0.0, self.weights[padded] ** 2)
        total = np.concatenate([[0.0], np.cumsum(square)])
        inside = np.concatenate([[0.0], np.cumsum(np.where(self.known[padded], square, 0.0))])
        near = inside[starts + WINDOW] - inside[starts] >= COSINE ** 2 * (total[starts + WINDOW] - total[starts]) + 1e-9
        starts = starts[near]
        return starts, padded[starts[:, None] + np.arange(WINDOW)]

    def project(self, rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
        weights = np.where((rows >= 0) & self.known[rows], self.weights[rows], 0.0).astype(np.float32)
        return np.einsum("ij,ijk->ik", weights, basis[rows])

    def prepare(self, basis: np.ndarray) -> None:
        """Project the items' passages, one for every third position."""
        self.basis, rows, owner = basis, [], []
        for at, item in enumerate(self.items):
            padded = np.concatenate([item.buckets, np.full(WINDOW, -1)])
            starts = np.arange(0, max(1, len(item.buckets) - WINDOW + 3), 3)
            rows.append(padded[starts[:, None] + np.arange(WINDOW)])
            owner.append(np.full(len(starts), at))
        self.owner = np.concatenate(owner)
        self.queries = _unit(self.project(np.concatenate(rows), basis))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per element of ``left``."""
    places: dict[int, int] = {}
    for i, value in enumerate(left.tolist()):
        places[value] = places.get(value, 0) | 1 << i
    full = (1 << len(left)) - 1
    free = full
    for value in right.tolist():
        if match := places.get(value, 0) & free:
            free = (free + match | free - match) & full
    return len(left) - free.bit_count()


def _verified(search: Search, item: Item, ids: np.ndarray) -> tuple[float, bool] | None:
    """Share of the item's content words that ``ids`` has in order, and whether it has the answer; none if too few."""
    wanted = search.wanted(item)
    there = ids if len(wanted) == len(item.buckets) else ids[search.content[ids]]
    share = common_subsequence(wanted, there) / len(wanted)
    if share < PARAPHRASED:
        return None
    answer = np.unique(item.answer[search.content[item.answer]])
    answered = bool(len(answer)) and float(np.isin(answer, there).mean()) >= ANSWERED
    return (share, answered) if share >= COMMON or answered else None


def _streams(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with the buckets of all its words in a row, and where each document's words end."""
    for batch in batches:
        words = [words_of(t.as_py()) for t in batch.column(column)]
        ends = np.cumsum([len(w) for w in words])
        yield batch, buckets_of(chain.from_iterable(words), int(ends[-1]) if len(ends) else 0), ends


def word_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each bucket's words by the number of distinct texts that have them; below zero for common words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)  # the last cell counts the texts
        for batch in batches:
            words = [set(words_of(t.as_py())) for t in batch.column(0)]
            counts[:-1] += np.bincount(buckets_of(chain.from_iterable(words), sum(map(len, words))), minlength=BUCKETS)
            counts[-1] += len(words)
        seen = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    counts = np.zeros(BUCKETS + 1, np.int64)
    found = docs.select("text").distinct().mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return np.log((FREQUENT * counts[-1] + FEW) / np.maximum(counts[:-1], 1))


def latent_basis(docs: DataFrame, search: Search, rank: int = RANK) -> np.ndarray:
    """Orthonormal directions, by bucket, that span the strongest ones of the weighted passages.

    The passages' matrix times its transpose is applied once to random directions. Each
    task sums its own passages' part; the sums by bucket are bounded by the number of buckets.
    """
    start = np.random.default_rng(11).standard_normal((BUCKETS, rank)).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, rank), np.float32)
        for _, ids, _ in _streams(batches, 0):
            _, rows = search.passages(ids)
            for part in (rows[k:k + 5000] for k in range(0, len(rows), 5000)):
                _add_passages(total, search, part, start)
        seen = np.nonzero(total.any(1))[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(total[seen, k].astype(float)) for k in range(rank))],
                                         ["bucket", *(f"d{k}" for k in range(rank))])

    schema = ", ".join(["bucket long", *(f"d{k} double" for k in range(rank))])
    sums = docs.select("text").mapInArrow(run, schema).groupBy("bucket").agg(*(F.sum(f"d{k}").alias(f"d{k}") for k in range(rank))).toArrow()
    total = np.zeros((BUCKETS, rank), np.float32)
    if sums.num_rows:
        total[sums.column(0).to_numpy()] = np.stack([sums.column(f"d{k}").to_numpy() for k in range(rank)], axis=1)
    for item in search.items:  # items that no document resembles need their directions too
        _add_passages(total, search, item.buckets[None, :], start)
    return np.linalg.qr(total)[0].astype(np.float32)


def _add_passages(total: np.ndarray, search: Search, rows: np.ndarray, start: np.ndarray) -> None:
    at, column = np.nonzero((rows >= 0) & search.known[rows])
    ids = rows[at, column]
    np.add.at(total, ids, search.project(rows, start)[at] * search.weights[ids, None].astype(np.float32))


def _similar(search: Search, ids: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Passages ``(start, item, cosine)`` that are similar to an item in the latent space."""
    starts, rows = search.passages(ids)
    for k in range(0, len(rows), 2000):
        near = _unit(search.project(rows[k:k + 2000], search.basis)) @ search.queries.T
        for i, j in zip(*np.nonzero(near >= COSINE)):
            yield int(starts[k + i]), int(search.owner[j]), float(near[i, j])


def _found(docs: DataFrame, search: Search) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, ends in _streams(batches, 1):
            best: dict[tuple[int, int], tuple[float, bool, float]] = {}
            tried: set[tuple[int, int, int]] = set()
            for at, owner, cosine in _similar(search, ids):
                item = search.items[owner]
                reach = len(item.buckets)
                first, last = np.searchsorted(ends, [at, min(at + WINDOW, len(ids)) - 1], "right")
                for doc in range(first, last + 1):  # a passage may span the end of a text
                    if (place := (doc, owner, at // max(STRIDE, reach // 2))) in tried:
                        continue
                    tried.add(place)
                    begin = ends[doc - 1] if doc else 0
                    part = ids[max(begin, at - reach - STRIDE):min(ends[doc], at + WINDOW + reach + max(STRIDE, reach // 2))]
                    if match := _verified(search, item, part):
                        best[doc, item.item_id] = max(best.get((doc, item.item_id), (0.0, False, 0.0)), (*match, cosine))
            for at, owner in search.sharing(ids, ends):
                item, doc = search.items[owner], int(np.searchsorted(ends, at, "right"))
                known = best.get((doc, item.item_id), (0.0, False, 0.0))
                part = ids[at:min(ends[doc], at + search.reach[owner] + search.step[owner])]
                if known[0] < 1 and (match := _verified(search, item, part)) and match > known[:2]:
                    best[doc, item.item_id] = (*match, max(known[2], search.cosine(part[:WINDOW], owner)))
            docs_found = [d for d, _ in best]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs_found, pa.int64())), pa.array([i for _, i in best], pa.int64()),
                 *(pa.array([b[c] for b in best.values()], kind) for c, kind in enumerate((pa.float64(), pa.bool_(), pa.float64())))],
                ["doc_id", "item_id", "common", "answered", "cosine"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, item_id long, common double, answered boolean, cosine double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``(doc_id, item_id, common, answered, cosine)`` for each document that holds a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text`` and
    may have ``answer``, by default the text's last sentence; other columns are ignored
    whatever their names. ``common`` is the share of the item's content words found in
    order, ``answered`` whether its answer is there, ``cosine`` the latent similarity.

    Null and empty texts match nothing, on either side. Repeated rows are reported as
    often as they occur; rows without ``doc_id`` are reported with a null id. Without
    items or documents the result is empty.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.regexp_extract(F.rtrim("text"), r"([^.!?\n]*[.!?]*)$", 1)
    weights, out, block, size = None, None, [], 0
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text", answer.alias("answer")).where("text is not null").distinct()

    def searched(items: list[Item]) -> DataFrame:
        search = Search(items, np.maximum(weights, LEAST), weights > 0)
        search.prepare(latent_basis(docs, search))
        return _found(docs, search)

    for row in chain(rows.toLocalIterator(), [None]):
        if block and (row is None or size > BLOCK_WORDS):
            weights = word_weights(docs) if weights is None else weights
            part = searched(block)
            out, block, size = part if out is None else out.union(part), [], 0
        if row is not None and (words := words_of(row["text"])):
            last = words_of(row["answer"])
            block.append(Item(row["item_id"], buckets_of(words, len(words)), buckets_of(last, len(last))))
            size += len(words)
    return out if out is not None else docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, common double, answered boolean, cosine double")
