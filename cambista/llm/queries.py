"""The corpus operators applied to whole tables: ``(spark, base) -> DataFrame``.

Each job runs its operator with production settings over every row of its table under
``base`` and sums up the result in plain columns (counts, checksums, spans as text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.llm.decontamination import benchmark_leaks
from cambista.llm.embedding_links import embedding_links
from cambista.llm.html_text import extract_text
from cambista.llm.packing import pack_documents
from cambista.llm.pii import KINDS as PII_KINDS
from cambista.llm.pii import personal_data
from cambista.llm.prefix_trie import prefix_trie, shared_beginnings
from cambista.llm.quality import quality_scores
from cambista.llm.ranked_search import search
from cambista.llm.secret_scan import KINDS as SECRET_KINDS
from cambista.llm.secret_scan import secret_spans
from cambista.llm.sharding import shard_documents
from cambista.llm.simhash import near_duplicates
from cambista.llm.token_files import byte_tokenizer, read_token_files, write_token_files
from cambista.llm.url_filter import Rule, judge_urls
from cambista.session import run_dir

#: Hosts and paths that are accepted or refused whatever the character models say.
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, copies together where the sizes allow."""
    rows = shard_documents(table(spark, base, "documents"), 16)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def leaked_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark items, also paraphrased."""
    return benchmark_leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return pack_documents(table(spark, base, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "tier", "step_id")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's URL accepted or refused by rules, else by character models."""
    return judge_urls(table(spark, base, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def linked_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate embeddings: links per vector and the component it belongs to."""
    return embedding_links(table(spark, base, "embeddings"))


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _summed_up(rows: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per fixed format, a hash of those spans, and all spans as text."""
    fixed = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, kinds), F.sha2(_spelled(fixed), 256).alias("base_sha256"), _spelled(F.col("spans")).alias("spans"))


def personal_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    return _summed_up(personal_data(table(spark, base, "documents")), PII_KINDS[:4])


def secrets_found(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document."""
    return _summed_up(secret_spans(table(spark, base, "documents")), SECRET_KINDS[:3])


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, base, "documents")).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(table(spark, base, "documents"), table(spark, base, "labels"))


def token_file_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents written to token files and read back: place, number and checksum of their ids."""
    path = run_dir(spark, "token-files")
    write_token_files(table(spark, base, "documents"), path, byte_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """The prefix tree of all conversations, each begun like the first of its hundred."""
    return prefix_trie(*shared_beginnings(table(spark, base, "conversations")))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(table(spark, base, "documents"), table(spark, base, "benchmark"), 50)
