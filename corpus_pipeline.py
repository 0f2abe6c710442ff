"""From raw documents to packed training sequences.

The stages run in order, each on all that the one before it kept. ``run`` writes every
stage's result as Parquet under the folder named by ``spark.checkpoint.dir`` and reads it
back for the next, so a lost executor costs at most a part of one stage.

Documents are told apart by ``doc_id``; a row without one can't be named by a decision
and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.llm.decontamination import benchmark_leaks
from cambista.llm.packing import pack_documents
from cambista.llm.pii import redact
from cambista.llm.quality import quality_scores
from cambista.llm.queries import table
from cambista.llm.simhash import near_duplicates
from cambista.llm.storage import staged


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` less the documents whose ids are in ``gone``."""
    ids = gone.select(F.col("doc_id").alias("_gone")).distinct().hint("shuffle_hash")
    return docs.join(ids, docs["doc_id"] == ids["_gone"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of low quality."""
    return _without(docs, quality_scores(docs, table(spark, base, "labels")).where("predicted = 0"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row repeats."""
    groups = staged(near_duplicates(docs), "groups")
    kept = _without(docs, groups.where("doc_id != component_id"))
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
    if repeated.isEmpty():
        return kept
    return _without(kept, repeated).union(kept.join(repeated.select("doc_id"), "doc_id", "left_semi").select(*kept.columns).dropDuplicates(["doc_id"]))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return _without(docs, benchmark_leaks(docs, table(spark, base, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmarks", remove_benchmarks),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
