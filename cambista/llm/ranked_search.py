"""Ranked search of whole corpora by the Best Position Algorithm.

The best documents of a query are found without scoring all that share a word with it. Each
term has a list of its documents, the highest scores first. A list's next entries are read,
their documents are looked up in the query's other lists, and every place found there
counts as seen too. The best position of a list is the last one before its first unseen
place: no unseen document can score more than the sum of the scores at the best positions.
As looked-up places push the best positions on, that bound falls faster than one taken from
the places read, and the search ends as soon as it lies strictly below the k-th best score.

Documents are searched in shards of bounded size, each with lists of its own but with
weights and lengths of the whole corpus. The best of each shard then meet.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambista.llm.storage import staged

#: A term in lower-cased UTF-8: ASCII letters and digits and all characters beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
SHARD_POSTINGS = 4_000_000
BLOCK_TERMS = 1_000_000
FIRST_READ = 16


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text, with repeats; only A-Z are lower-cased."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


class ImpactList:
    """One term's documents in a shard, the highest score first, and each document's place."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray) -> None:
        order = np.argsort(-scores, kind="stable")
        self.docs, self.scores = docs[order], scores[order]
        self.sorted_docs, self.place = docs, np.empty(len(docs), "i8")
        self.place[order] = np.arange(len(docs))

    def look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` the list holds, and the places of those."""
        at = np.minimum(np.searchsorted(self.sorted_docs, docs), len(self.sorted_docs) - 1)
        held = self.sorted_docs[at] == docs
        return held, self.place[at[held]]


def best_documents(lists: list[ImpactList], k: int, n_docs: int, ids: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest total score, equal ones by ``ids``, and their scores."""
    ids = np.arange(n_docs) if ids is None else ids
    seen = [np.zeros(len(x.docs) + 1, bool) for x in lists]  # the place after the end stays unseen
    best, known, read = [0] * len(lists), np.zeros(n_docs, bool), FIRST_READ
    found, totals = np.zeros(0, "i8"), np.zeros(0, "i8")
    while True:
        new = np.unique(np.concatenate([x.docs[at:at + read] for x, at in zip(lists, best)]))
        new = new[~known[new]]
        known[new] = True
        scores = np.zeros(len(new), "i8")
        for i, x in enumerate(lists):
            held, places = x.look_up(new)
            scores[held] += x.scores[places]
            seen[i][places] = True
            best[i] += int(np.argmin(seen[i][best[i]:]))
        found, totals = np.concatenate([found, new]), np.concatenate([totals, scores])
        order = np.lexsort((ids[found], -totals))[:k]
        found, totals = found[order], totals[order]
        # Unseen documents lie behind every best position; behind a list's end they score nothing.
        bound = sum(int(x.scores[at - 1]) for x, at in zip(lists, best) if at < len(x.docs))
        if all(at == len(x.docs) for x, at in zip(lists, best)) or (len(found) == k and totals[-1] > bound):
            return found, totals
        read *= 2


def _postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Every document with a term: ``doc_id``, its number of terms ``n``, and which of ``terms`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if words := terms_of(text.as_py()):
                    held = Counter(filter(None, map(terms.get, words)))
                    rows.append((doc_id, len(words), np.fromiter(held, "<i4").tobytes(), np.fromiter(held.values(), "<i4").tobytes()))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms binary, tf binary")


def _document_counts(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term; every task sends one row per term of the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 1, "i8")
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=n_terms + 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["term", "df"])

    rows = postings.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    counts = np.zeros(n_terms + 1, "i8")
    counts[rows["term"]] = rows["df"]
    return counts


def _searched(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """The best ``k`` documents of every shard for each of a block of queries."""
    terms = {t: i for i, t in enumerate(sorted({t for _, words in queries for t in words}), 1)}
    asked = [(item, np.array([terms[t] for t in words])) for item, words in queries]
    postings = staged(_postings(docs, terms), "postings")
    n_docs, length = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([0] + [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in _document_counts(postings, len(terms))[1:].tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def best(rows: list[tuple]) -> pa.RecordBatch:
            ids, n, held, tf = zip(*rows)
            sizes = np.array([len(x) // 4 for x in held])
            held, tf = np.frombuffer(b"".join(held), "<i4"), np.frombuffer(b"".join(tf), "<i4").astype("i8")
            size = np.repeat(50 + 50 * np.array(n) * n_docs // length, sizes)
            scores = weights[held] * (1_000_000_000 * tf // (1000 * tf + 20 * size))
            order = np.argsort(held, kind="stable")
            at = np.searchsorted(held[order], np.arange(len(terms) + 2))
            where, scores = np.repeat(np.arange(len(ids)), sizes)[order], scores[order]
            # Rows without an id come last among equals.
            order_ids = np.array([np.iinfo("i8").max if i is None else i for i in ids])
            lists = {t: ImpactList(where[at[t]:at[t + 1]], scores[at[t]:at[t + 1]])
                     for t in np.flatnonzero(np.diff(at)).tolist() if weights[t]}
            out = []
            for item, words in asked:
                if mine := [lists[t] for t in words.tolist() if t in lists]:
                    docs, totals = best_documents(mine, k, len(ids), order_ids)
                    out += [(item, ids[d], s) for d, s in zip(docs.tolist(), totals.tolist()) if s > 0]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 3,
                                              ["query", "doc_id", "score"])

        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                held += len(row[2]) // 4
                if held >= SHARD_POSTINGS:
                    yield best(rows)
                    rows, held = [], 0
        if rows:
            yield best(rows)

    return postings.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``:
    ``item_id, rank, doc_id, score``, the highest score first, equal scores by ``doc_id``.

    Every term of an item counts once. Its weight is 1000 ln((2N+2) / (2df+1)), rounded down,
    for N documents with any term, df of them with this one; a document that holds it tf
    times adds the weight times 10^9 tf / (1000 tf + 20 m), where m is 50 plus 50 times its
    length over the mean length. Documents that score 0 aren't returned.

    Null and empty texts have no terms and match nothing. Repeated rows of either table each
    count; rows without ``doc_id`` come last among equals. Other columns are ignored, and an
    empty table gives no rows. Items are taken in blocks of ``BLOCK_TERMS`` terms, each
    searched over all documents, so their number isn't bounded by the driver's memory.
    """
    spark, block, size, results, names = docs.sparkSession, [], 0, [], []
    numbered = staged(items.select("item_id", "text"), "items")

    def finish() -> None:
        asked = spark.createDataFrame(list(enumerate(names)), f"query long, item_id {numbered.schema['item_id'].dataType.simpleString()}")
        best = staged(_searched(docs, block, k), "found")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        results.append(best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(asked), "query")
                       .select("item_id", "rank", "doc_id", "score"))

    for item in numbered.toLocalIterator():
        block.append((len(names), sorted(set(terms_of(item.text)))))
        names.append(item.item_id)
        size += len(block[-1][1])
        if size >= BLOCK_TERMS:
            finish()
            block, size, names = [], 0, []
    if block or not results:
        finish()
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
