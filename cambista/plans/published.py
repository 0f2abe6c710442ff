"""Jobs over the landed files of published rate archives: each is ``(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.operators import published_archive as A
from cambista.session import cut_lineage, run_dir, use_utc
from cambista.sources import published as P
from cambista.sources.archive import write_partitioned
from cambista.sources.tables import read_table


def _files(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "published_files")


def accounting_scan_csv(spark: SparkSession, base: str) -> DataFrame:
    """The dated CSV files of accounting rates as one table."""
    return P.accounting_scan_csv(_files(spark, base))


def accounting_scan_json(spark: SparkSession, base: str) -> DataFrame:
    """The dated documents of accounting rates as rate rows with their provenance."""
    return P.accounting_scan_json(_files(spark, base))


def average_scan_csv(spark: SparkSession, base: str) -> DataFrame:
    """The dated CSV files of average rates as one table of typed columns."""
    return P.average_scan_csv(_files(spark, base))


def average_scan_json(spark: SparkSession, base: str) -> DataFrame:
    """The dated nested documents of average rates, one row each."""
    return P.average_scan_json(_files(spark, base))


def published_archive_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every problem of every file: broken documents, wrong hashes and counts, differing twins, stale copies."""
    return A.published_archive_audit(_files(spark, base))


def published_archive_restore(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The trusted copy of every published date; its rows are stored by date under ``out``, one dataset per kind."""
    out = out or run_dir(spark, "published_archive_restore")
    files, columns = _files(spark, base), ["site", "kind", "fecha_iso", "source", "verified", "hash", "content"]
    restored = [cut_lineage(job(files)) for job in (A.restored_accounting, A.restored_average)]
    for kind, dates in zip((P.ACCOUNTING, P.AVERAGE), restored):
        rows = dates.select("site", "fecha_iso", F.posexplode("rows").alias("_at", "_row"))
        rows = rows.select("site", "fecha_iso", (F.col("_at") + 1).alias("pos"), "_row.*")
        write_partitioned(rows, f"{out}/{kind}", ["fecha_iso"], skip_empty=False)
    return restored[0].select(*columns).unionByName(restored[1].select(*columns))
