"""Token ids of whole corpora in compact binary files that numpy reads without Spark.

Ids are ranked by how often the corpus uses them and the ranks are written in as few
whole bytes as they need (one for the 256 most frequent ids, two for the next 65,280).
How many bytes each rank takes stands apart, in control bytes of four 2-bit lengths, so
a reader looks the lengths up in a table and never branches.

``<path>/blocks`` holds the files. A file is a sequence of blocks of about a million ids,
each followed by a line feed. All numbers are little-endian:

    8 bytes            b"TOKENIDS"
    6 x int64          part, ids of the part before the block, documents, ids, control bytes, data bytes
    int64 a document   doc_id (0 if it has none)
    int64 a document   its number of ids; every document begins with a new control byte
    1 byte a document  1 if it has a doc_id
    control bytes, data bytes

``<path>/ranks`` (Parquet) names the id of each rank, ``<path>/parts`` the ids before each
part. Parts follow each other in ascending order of ``doc_id``.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambista.llm.storage import staged

MAGIC = b"TOKENIDS"
BLOCK_IDS = 1 << 20
BLOCKS_IN_FILE = 32
CACHED_WORDS = 800_000
LONGEST_CACHED = 32
TEXT_AT_ONCE = 1 << 22

# How the tokenizer cuts texts into words, in general and, faster, for texts of Latin-1 characters.
_WORDS = r"'(?:[stmd]|re|ve|ll)| ?{L}+| ?{N}+| ?{O}+|\s+(?!\S)|\s+"
_LETTERS, _DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"
LATIN = re.compile(_WORDS.format(L=f"[{_LETTERS}]", N=f"[{_DIGITS}]", O=rf"[^\s{_LETTERS}{_DIGITS}]"))
IS_LATIN = re.compile("[\x00-\x1b\x20-\xff]*")

#: Which of its four bytes each of a control byte's four ranks uses.
USED = np.arange(4) <= (np.arange(256)[:, None, None] >> np.arange(0, 8, 2)[:, None] & 3)
#: How many data bytes they take together.
BYTES = USED.sum(axis=(1, 2))


class _Words(dict):
    """Ids of words as bytes, filled as they are asked for. The empty word ends a document.

    Words that a full cache gives up are kept until it is full again, so frequent ones stay.
    """

    def __init__(self, path: str, end_id: int) -> None:
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        tokenizer.model._resize_cache(0)  # words are kept here, and a second cache only costs time
        self.encode, self.word = tokenizer.encode, tokenizer.model.tokenize
        self.kind = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.end, self.before = array(self.kind, [end_id]).tobytes(), {}
        self.any = regex.compile(_WORDS.format(L=r"\p{L}", N=r"\p{N}", O=r"[^\s\p{L}\p{N}]"))
        in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {i: in_bytes(chr(i))[0][0] for i in range(256)}

    def __missing__(self, word: str) -> bytes:
        if not word:
            return self.end
        if (out := self.before.get(word)) is None:
            if IS_LATIN.fullmatch(word):
                ids = [t.id for t in self.word(word.translate(self.letters))]
            else:
                ids = self.encode(word, add_special_tokens=False).ids
            out = array(self.kind, ids).tobytes()
        if len(word) <= LONGEST_CACHED:
            self[word] = out
        return out

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text with its end, and the ids of all of them.

        Each distinct word is looked up once; numpy then lays out its ids wherever it stands.
        """
        if 2 * len(self) > CACHED_WORDS:
            self.before = self.copy()
            self.clear()
        words, ends = [], []
        for text in texts:
            if text:
                words += LATIN.findall(text) if IS_LATIN.fullmatch(text) else self.any.findall(text)
            words.append("")
            ends.append(len(words))
        coded = pa.array(words, pa.string()).dictionary_encode()
        found = [self[w] for w in coded.dictionary.to_pylist()]
        ids, at = np.frombuffer(b"".join(found), self.kind), coded.indices.to_numpy()
        sizes = np.array([len(x) for x in found]) // len(self.end)
        starts, n = (np.cumsum(sizes) - sizes)[at], sizes[at]
        after = np.cumsum(n)
        return np.diff(after[np.array(ends) - 1], prepend=0), ids[np.repeat(starts - after + n, n) + np.arange(after[-1])]


@cache
def _words(path: str, end_id: int) -> _Words:
    return _Words(path, end_id)


def pack_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control and data bytes of 32-bit ranks, whose number is a multiple of four."""
    lengths = ((ranks > 0xFF).astype("u1") + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = (lengths << np.arange(0, 8, 2, dtype="u1")).sum(axis=1, dtype="u1")
    return control, ranks.astype("<u4").view("u1").reshape(-1, 4, 4)[USED[control]]


def unpack_ranks(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The ranks that :func:`pack_ranks` coded."""
    out = np.zeros((len(control), 4, 4), "u1")
    out[USED[control]] = data
    return out.reshape(-1).view("<u4")


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A column of byte strings of the given sizes, lying one after the other in ``data``."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype("<i8")), pa.py_buffer(data)]).cast(pa.binary())


def _slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of about ``most`` by the sizes of its rows, so that working on one takes little memory."""
    piece = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // most
    starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist()] if len(piece) else []
    return (batch.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(piece)]))


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, the number of ids with the end id, and all ids as 16-bit integers (32-bit for large vocabularies)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer, end_id)
        for batch in batches:
            for part in _slices(batch, pc.fill_null(pc.utf8_length(batch.column(1)), 0), TEXT_AT_ONCE):
                n, ids = words.of(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), _binary(ids.view("u1"), n * len(words.end))], ["doc_id", "n", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, ids binary")


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of ids, and all ids, of a batch of :func:`token_ids`."""
    n = batch.column("n").to_numpy()
    data = b"".join(x.as_py() for x in batch.column("ids"))
    return n, np.frombuffer(data, "<u2" if len(data) == 2 * n.sum() else "<u4")


def rank_ids(tokens: DataFrame) -> DataFrame:
    """``rank, id, n`` of every id in use, the most frequent first, equal ones by id.

    Every task sends one row per id, and there are no more ids than the tokenizer has.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "i8")
        for batch in batches:
            more = np.bincount(_ids_of(batch)[1])
            total, more = (more, total) if len(more) > len(total) else (total, more)
            total[:len(more)] += more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    seen = tokens.select("n", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return seen.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id", "n")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenise ``docs`` and write their ids under ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library. Every document's ids
    are followed by ``end_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    A null or empty text is the end id alone; rows without ``doc_id`` come first; repeated
    rows are all written, ordered by their content; an empty table gives no blocks.

    A document is shuffled once, as coded bytes. Every task writes its range of documents
    block by block, so neither a long document nor a long range has to fit beside others.
    """
    spark = docs.sparkSession
    tokens = staged(token_ids(docs, tokenizer, end_id), "token-ids")
    rank_ids(tokens).coalesce(1).write.mode("overwrite").parquet(f"{path}/ranks")
    ranked = spark.read.parquet(f"{path}/ranks").select("rank", "id").toPandas()
    rank_of = np.zeros(int(ranked["id"].max()) + 1 if len(ranked) else 1, "<u4")
    rank_of[ranked["id"]] = ranked["rank"]

    # Ranges of documents, one a task. Equal ids on a border are spread over the ranges there by their content.
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n_parts for i in range(1, n_parts)] or [1.0]
    borders = np.array(tokens.agg(F.percentile_approx("doc_id", shares, 10 * n_parts)).first()[0] or [0] * len(shares), "i8")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(coded_slice, _slices(batch, batch.column("n"), BLOCK_IDS))

    def coded_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, ids = _ids_of(batch)
        room = -n % 4 + n  # every document begins with a control byte of its own
        at = np.repeat(np.cumsum(room) - room - np.cumsum(n) + n, n) + np.arange(len(ids))
        ranks = np.zeros(room.sum(), "<u4")
        ranks[at] = rank_of[ids]
        control, data = pack_ranks(ranks)
        first = np.cumsum(room // 4) - room // 4
        sizes = np.add.reduceat(BYTES[control], first)
        doc_ids = batch.column("doc_id").fill_null(np.iinfo("i8").min).to_numpy()
        low, high = np.searchsorted(borders, doc_ids), np.searchsorted(borders, doc_ids, "right")
        contents = [zlib.crc32(x.as_buffer()) for x in batch.column("ids")]
        parts = np.minimum(low + ((high - low + 1) * np.array(contents) >> 32), n_parts - 1)
        columns = [pa.array(parts.astype("i4")), batch.column("doc_id"), batch.column("n"), pa.array(contents, pa.int64()),
                   _binary(control, room // 4), _binary(data, sizes)]
        return pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "n", "content", "control", "data"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held, rows = 0, 0, []

        def block() -> pa.RecordBatch:
            (part, *_), ids, n, control, data = zip(*rows)
            control, data = b"".join(control), b"".join(data)
            numbers = [part, before, len(ids), held, len(control), len(data), *(i or 0 for i in ids), *n]
            out = MAGIC + np.array(numbers, "<i8").tobytes() + bytes(i is not None for i in ids) + control + data
            return pa.RecordBatch.from_arrays([pa.array([out], pa.binary())], ["block"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                held += row[2]
                if held >= BLOCK_IDS:
                    yield block()
                    before, held, rows = before + held, 0, []
        if rows:
            yield block()

    coded = tokens.mapInArrow(code, "part int, doc_id long, n long, content long, control binary, data binary")
    ordered = coded.repartitionById(n_parts, F.col("part")).sortWithinPartitions("doc_id", "content", "data").drop("content")
    # The text writer copies bytes as they are, to any file system, and only whole tasks count.
    (ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string")).write.mode("overwrite")
     .option("maxRecordsPerFile", BLOCKS_IN_FILE).option("compression", "none").text(f"{path}/blocks"))
    parts = _files(spark, path).mapInArrow(_ends, "part long, n long").groupBy("part").agg(F.max("n").alias("n"))
    # One row per part, so per task of the write.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).write.mode("overwrite").parquet(f"{path}/parts")


def blocks_of(content: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The blocks of a file: part, ids of the part before, doc_ids, numbers of ids, which have a doc_id, control, data."""
    at = 0
    while at < len(content):
        if content[at:at + 8] != MAGIC:
            raise ValueError(f"no block at byte {at}")
        part, before, docs, _, controls, size = np.frombuffer(content, "<i8", 6, at + 8).tolist()
        at += 56
        ids, n = np.frombuffer(content, "<i8", 2 * docs, at).reshape(2, docs)
        known = np.frombuffer(content, "?", docs, at := at + 16 * docs)
        control = np.frombuffer(content, "u1", controls, at := at + docs)
        data = np.frombuffer(content, "u1", size, at := at + controls)
        at += size + 1
        yield part, before, ids, n, known, control, data


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            found = [(part, before + int(n.sum())) for part, before, _, n, *_ in blocks_of(content.as_buffer())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["part", "n"])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/blocks").select("content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    ranked = spark.read.parquet(f"{path}/ranks").orderBy("rank").select("id").toPandas()
    id_of = ranked["id"].to_numpy("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for part, before, doc_ids, n, known, control, data in blocks_of(content.as_buffer()):
                    room = -n % 4 + n
                    inside = np.arange(4 * len(control)) < np.repeat(np.cumsum(room) - room + n, room)
                    ids = id_of[unpack_ranks(control, data)[inside]]
                    columns = [pa.array(doc_ids, mask=~known), pa.array(np.full(len(n), part)), pa.array(before + np.cumsum(n) - n),
                               pa.array(n), _binary(ids.view("u1"), 4 * n)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "at", "n_tokens", "ids"])

    rows = _files(spark, path).mapInArrow(run, "doc_id long, part long, at long, n_tokens long, ids binary")
    return rows.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
