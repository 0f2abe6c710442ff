"""Split documents into shards of near-equal size, with linked documents together.

Balanced label propagation: every document starts in a shard given by a hash. In each
round, the shards of a document's neighbours vote, and documents move to where most of
their neighbours are, as far as the quota of that shard leaves room. Linked documents are
given by keys that they share, so a group of any size is counted per shard instead of
expanded into pairs; a document may have many keys and follows the strongest. Quotas count
linked documents only, as all others can make room: after the last round, shards above the
mean pass on documents, those without neighbours first, to shards below it. Only sums per
shard reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambista.llm.storage import staged

ROUNDS = 12  # at most; it ends when nothing moves any more
RUN_ROWS = 20_000  # rows that are put in order together


def document_rows(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, text_crc32, key)``: UTF-8 bytes plus one, the text's checksum, and its hash as link key."""
    raw = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), (F.length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
                       F.xxhash64(raw, F.length(raw)).alias("key"))


def _running(rows: DataFrame, within: list[str], order: list[str], value: Column, name: str, runs: int) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of each group, without one task per group.

    Rows are put in order in runs of bounded size; a run starts where the sums of the
    runs before it end. ``order`` begins with a column that puts whole runs in order.
    """
    run = F.pmod(F.xxhash64("row"), F.lit(runs)).alias("_run")
    rows = rows.withColumn("_run", run)
    lead = within + order[:1] + ["_run"]
    sums = rows.groupBy(*lead).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*within).orderBy(order[0], "_run").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*lead, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inner = Window.partitionBy(*lead).orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inner", F.coalesce(F.sum(value).over(inner), F.lit(0))).join(sums, lead)
            .withColumn(name, F.col("_before") + F.col("_inner")).drop("_run", "_inner", "_before"))


def _loads(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["size"] for r in rows.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    return [found.get(i, 0) for i in range(shards)]


def _lookup(values: list[float], at: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), at + 1)


def _propagate(edges: DataFrame, placed: DataFrame, shards: int, mean: float, step: int) -> DataFrame | None:
    """One round of moves of linked documents towards the shard that most documents of a key are in.

    ``edges(row, key)`` links documents, ``placed(row, size, shard)`` says where they are.
    Returns where they are afterwards, or None if nothing moved.
    """
    # Votes are stored, so that both sides of the next join are plain shuffles, which can be split.
    votes = staged(edges.join(placed, "row").groupBy("key", "shard").agg(F.count("*").alias("n"))
                   .groupBy("key").agg(F.max(F.struct("n", F.xxhash64("key", "shard", F.lit(step)).alias("tie"), "shard")).alias("most"))
                   .select("key", "most.n", F.col("most.shard").alias("target")), "votes")
    wishes = edges.join(votes, "key").groupBy("row").agg(F.max(F.struct("n", "key", "target")).alias("w")).select("row", "w.key", "w.target")
    moves = staged(placed.join(wishes, "row").where("shard != target"), "moves")
    coming, going = [0] * shards, [0] * shards
    for r in moves.groupBy("shard", "target").agg(F.sum("size").alias("size")).collect():
        coming[r["target"]] += r["size"]
        going[r["shard"]] += r["size"]
    if not any(coming):
        return None
    # Half of what leaves a shard may be counted on, since its own moves can be refused.
    shares = [max(0.0, min(1.0, (mean - load + out / 2) / max(1, new))) for load, out, new in zip(_loads(placed, shards), going, coming)]
    # Documents of a key are accepted or refused together.
    draw = F.pmod(F.xxhash64("key", F.lit(step)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    accepted = moves.where(draw < _lookup(shares, F.col("target"))).select("row", "target")
    return staged(placed.join(accepted, "row", "left").withColumn("shard", F.coalesce("target", "shard")).drop("target"), "shards")


def _even_out(rows: DataFrame, shards: int, runs: int) -> DataFrame:
    """Move documents from shards above the mean size to shards below it, unlinked ones first."""
    loads = _loads(rows, shards)
    total = sum(loads)
    quotas = [total * (i + 1) // shards - total * i // shards for i in range(shards)]
    placed = _running(rows, ["shard"], ["last", "row"], F.col("size"), "before", runs)
    placed = staged(placed.withColumn("spare", F.col("before") + F.col("size") / 2 > _lookup(quotas, F.col("shard"))), "placed")
    kept = _loads(placed.where("not spare"), shards)
    gaps = [max(0, quota - load) for quota, load in zip(quotas, kept)]
    spare = _running(placed.where("spare").drop("before").withColumn("all", F.lit(0)), ["all"], ["last", "row"], F.col("size"), "before", runs)
    target, reach = F.lit(shards - 1), sum(gaps)
    for shard in reversed(range(shards)):
        target = F.when(F.col("before") + F.col("size") / 2 < reach, shard).otherwise(target)
        reach -= gaps[shard]
    moved = spare.withColumn("shard", target)
    columns = ["row", "doc_id", "size", "text_crc32", "shard"]
    return placed.where("not spare").select(*columns).union(moved.select(*columns))


def shard_documents(docs: DataFrame, shards: int = 16, links: DataFrame | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)``, one row per input row.

    Input: ``doc_id`` and ``text``; other columns are ignored whatever their names.
    Documents of equal text are linked, and so are those that share a key in
    ``links(doc_id, key)``, which may name any number of keys per document. ``size`` is the
    text's UTF-8 bytes plus one. Shard sizes differ by about one document. ``slot`` numbers
    the documents of a shard from zero. Keys whose documents don't fit into one shard link
    nothing, as they have to be split anyway.

    A null text has size one and counts as empty. Repeated rows are documents of their
    own, linked to each other; a row without ``doc_id`` is placed like any other. An
    empty table gives an empty table.
    """
    rows = staged(document_rows(docs).withColumn("row", F.monotonically_increasing_id()), "documents")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    runs, mean = max(1, count // (RUN_ROWS * shards)), total / shards
    keys = rows.select("row", "size", "key")
    if links is not None:
        named = links.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.lit("link"), "key").alias("key")).where("key is not null")
        keys = keys.union(rows.drop("key").join(named, "doc_id").select("row", "size", "key")).distinct()
    groups = staged(keys.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("all")).where((F.col("n") > 1) & (F.col("all") <= mean))
                    .select("key"), "groups")
    edges = staged(keys.join(groups, "key"), "edges")
    at_first = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    placed = staged(edges.select("row", "size", at_first).distinct(), "shards")
    edges = edges.select("row", "key")
    # Equal votes are drawn anew each round; where documents have several keys, that can end a quiet round or two.
    quiet, patience = 0, 1 if links is None else 4
    for step in range(rounds):
        moved = _propagate(edges, placed, shards, mean, step)
        quiet, placed = (quiet + 1, placed) if moved is None else (0, moved)
        if quiet == patience:
            break
    linked = placed.select("row", F.col("shard").alias("chosen"))
    rows = staged(rows.drop("key").join(linked, "row", "left").withColumn("last", F.col("chosen").isNull().cast("int"))
                  .select("row", "doc_id", "size", "text_crc32", "last", F.coalesce("chosen", at_first).alias("shard")), "shards")
    rows = staged(_even_out(rows, shards, runs), "even").withColumn("part", F.lit(0))
    slots = _running(rows, ["shard"], ["part", "row"], F.lit(1), "slot", runs)
    return slots.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"))
