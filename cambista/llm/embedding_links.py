"""Near-duplicate vectors by binary codes of random rotations.

A rotated unit vector is stored as the signs of its components. With the stored factor
``a``, the inner product of a vector with its own code, the product of another vector
with that code divided by ``a`` estimates the cosine of the two without bias. If the
cosine is at least ``c``, the estimate is never below ``c - sqrt((1 - a²)(1 - c²)) / a``:
pairs under that bound need no exact computation, and no link is lost to it.

Which vectors are compared at all also comes from the codes. Vectors that agree in a band
of sign bits meet in one cell. There are enough bands, over several rotations, for a pair
at the threshold to meet with the documented chance; closer pairs meet far more surely.
Cells hold a bounded number of vectors on average; larger ones are split into blocks that
are compared two by two. A pair counts only in the first band in which it agrees.

Equal vectors are one row with a count from the start, so a vector that fills half the
table is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.llm.graph import components
from cambista.llm.storage import staged

THRESHOLD = 0.95
MISSED = 1e-4
CELL = 400
BLOCK = 2000
SEED = 7


def bands_for(rows: int, threshold: float = THRESHOLD, missed: float = MISSED) -> tuple[int, int]:
    """Bits of a band and number of bands, so that cells stay small and at most ``missed`` of pairs never meet."""
    bits = max(4, ceil(log2(max(2, rows) / CELL)))
    agree = (1 - acos(threshold) / pi) ** bits
    return bits, ceil(log(missed) / log(1 - agree))


def rotations(size: int, count: int) -> np.ndarray:
    """``count`` random orthogonal matrices, the same for every task."""
    draw = np.random.default_rng(SEED).standard_normal((count, size, size))
    return np.stack([np.linalg.qr(m)[0] for m in draw]) if size else draw


def bands_of(vectors: np.ndarray, turns: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """The sign bits of each band as a whole number: one row per vector, one column per band."""
    per_turn = max(1, vectors.shape[1] // bits)
    worth = 1 << np.arange(bits, dtype=np.int64)
    out = [((vectors @ turns[band // per_turn])[:, band % per_turn * bits:][:, :bits] > 0) @ worth[:min(bits, vectors.shape[1])] for band in range(bands)]
    return np.stack(out, axis=1) if out else np.zeros((len(vectors), 0), np.int64)


def links_between(left: np.ndarray, right: np.ndarray, turn: np.ndarray, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit rows whose cosine reaches ``threshold``, found by codes and checked in double precision."""
    turned = right @ turn
    codes = np.where(turned > 0, 1.0, -1.0).astype(np.float32) / np.float32(np.sqrt(right.shape[1]))
    own = np.einsum("ij,ij->i", codes.astype(float), turned)
    bound = threshold - np.sqrt(np.maximum(0, 1 - own ** 2) * (1 - threshold ** 2)) / own
    estimate = (left @ turn).astype(np.float32) @ codes.T
    i, j = np.nonzero(estimate >= (own * bound - 1e-4).astype(np.float32))
    near = np.concatenate([np.einsum("ij,ij->i", left[i[k:k + 100_000]], right[j[k:k + 100_000]]) for k in range(0, len(i), 100_000)] or [np.zeros(0)])
    return i[near >= threshold], j[near >= threshold]


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each position the smallest one that links connect it with."""
    root = np.arange(size)
    while len(i):
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for at in (root[i], root[j], i, j):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def embedding_links(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)``, one row per input row.

    Input: ``vec_id`` and ``embedding``; other columns are ignored whatever their names.
    ``n_links`` counts the other vectors whose cosine reaches ``threshold``,
    ``component_id`` is the smallest ``vec_id`` reachable by links, the vector itself
    included, and ``kept`` marks the vectors that are their own component's smallest.

    Vectors that are null, empty or zero, or hold a null or non-finite component, link
    with nothing, and vectors of different lengths don't link. Rows that repeat a
    ``vec_id`` are vectors of their own that link like others, and rows without one keep
    a null component unless they link to a row that has one. An empty table gives an empty table.
    """
    rows = staged(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.monotonically_increasing_id().alias("row")), "vectors")
    top = F.array_max(F.transform("embedding", F.abs))
    whole = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (top > 0))
    # Classes of equal vectors, told apart by 128 bits; -0.0 is 0.0. The first row stands for its class.
    same = F.transform("embedding", lambda x: x + F.lit(0.0))
    members = staged(whole.select("row", F.xxhash64(F.lit(1), same).alias("ha"), F.xxhash64(F.lit(2), same).alias("hb")), "members")
    classes = staged(members.groupBy("ha", "hb").agg(F.min("row").alias("first"), F.count("*").alias("n")), "classes")
    units = staged(whole.join(classes.select(F.col("first").alias("row"), "n"), "row").select("row", "n", F.size("embedding").alias("size"), "embedding"), "units")
    sizes = units.groupBy("size").count().collect()
    found = None
    for size, count in sizes:
        part = _linked(units.where(F.col("size") == size).select("row", "embedding", "n"), size, count, threshold)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    found = staged(found, "embedding-links")
    repeated = members.join(classes.where("n > 1"), ["ha", "hb"])
    own = classes.select(F.col("first").alias("row"), (F.col("n") - 1).alias("links")).where("links > 0")
    first = found.select("row", "links").union(own).groupBy("row").agg(F.sum("links").alias("links"))
    # A class's links are those of all its rows.
    copies = repeated.where("row != first").select("row", "first")
    counts = staged(first.union(copies.join(first.withColumnRenamed("row", "first"), "first").select("row", "links")), "counts")
    joined = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")).union(copies))
    rows = (rows.select("vec_id", "row").join(counts, "row", "left")
            .join(joined.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row")))
    rows = staged(rows, "linked-vectors")
    smallest = rows.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return rows.join(smallest, "component").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id",
                                                   F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _linked(vectors: DataFrame, size: int, count: int, threshold: float) -> DataFrame:
    """``(row, links, root)``: links counted in one pair of blocks, and a linked row that joins the component.

    ``vectors`` are different from each other, and each stands for ``n`` rows.
    """
    bits, bands = bands_for(count, threshold)
    bits = min(bits, size)
    turns = rotations(size, 1 + (bands - 1) // max(1, size // bits))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(1).flatten().to_numpy().reshape(-1, size)
            units = units / np.abs(units).max(1, keepdims=True)  # squares of very large or small numbers stay finite
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            found = bands_of(units, turns, bits, bands)
            cells = pa.ListArray.from_arrays(np.arange(0, found.size + 1, max(1, bands), dtype=np.int32), pa.array((found + (np.arange(bands) << bits)).ravel()))
            spelled = pa.ListArray.from_arrays(np.arange(0, units.size + 1, size, dtype=np.int32), pa.array(units.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), spelled, cells], ["row", "n", "unit", "cells"])

    placed = staged(vectors.mapInArrow(place, "row long, n long, unit array<double>, cells array<long>"), "cells")
    spread = placed.select("row", "n", "unit", "cells", F.explode("cells").alias("cell"))
    blocks = staged(spread.groupBy("cell").agg(F.count("*").alias("all")).where(F.col("all") > 1)
                    .select("cell", F.ceil(F.col("all") / BLOCK).alias("blocks")), "blocks")
    spread = spread.join(blocks, "cell").withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        cell, low, high = (k.as_py() for k in key)
        group = group.combine_chunks()
        ids, own, n, unit, cells = (group.column(c).chunk(0) for c in ("row", "own", "n", "unit", "cells"))
        ids, own, n = ids.to_numpy(), own.to_numpy(), n.to_numpy()
        unit, cells = (x.flatten().to_numpy().reshape(len(ids), -1) for x in (unit, cells))
        order = np.argsort(ids, kind="stable")
        ids, own, n, unit, cells = ids[order], own[order], n[order], unit[order], cells[order]
        a = np.nonzero(own == low)[0]
        b = np.nonzero(own == high)[0]
        i, j = links_between(unit[a], unit[b], turns[0], threshold)
        i, j = a[i], b[j]
        first = (i < j) if low == high else np.ones(len(i), bool)
        i, j = i[first], j[first]
        for earlier in range(cell >> bits):
            new = cells[i, earlier] != cells[j, earlier]
            i, j = i[new], j[new]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, i, n[j])
        np.add.at(links, j, n[i])
        some = links > 0
        return pa.table({"row": ids[some], "links": links[some], "root": ids[_roots(len(ids), i, j)][some]})

    return (spread.groupBy("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .applyInArrow(compare, "row long, links long, root long"))
