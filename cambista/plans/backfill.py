"""Backfill jobs over the landed tables under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.operators import backfill as B
from cambista.operators import rates as R
from cambista.session import cut_lineage, run_dir, use_utc
from cambista.sources.archive import write_partitioned
from cambista.sources.tables import read_table


def _inputs(spark: SparkSession, base: str):
    use_utc(spark)
    requests = read_table(spark, base, "backfill_requests")
    responses = read_table(spark, base, "backfill_responses")
    archived = R.average_archive(read_table(spark, base, "average_raw")).select("feed", "fecha_iso")
    return requests, responses, archived


def backfill_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Every requested date of every backfill request."""
    use_utc(spark)
    return B.backfill_calendar(read_table(spark, base, "backfill_requests")).select("request_id", "date", "requested")


def backfill_classify(spark: SparkSession, base: str) -> DataFrame:
    """The outcome of every requested date, without writing anything."""
    return B.backfill_classify(*_inputs(spark, base))


def backfill_report(spark: SparkSession, base: str) -> DataFrame:
    """Per request, its parameters and five outcome counters."""
    requests, responses, archived = _inputs(spark, base)
    return B.backfill_report(requests, B.backfill_classify(requests, responses, archived))


def backfill_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Classify every requested date, store the accepted dates in the schema of the
    average-rate archive, write the report, return the dates."""
    out = out or run_dir(spark, "backfill_run")
    requests, responses, archived = _inputs(spark, base)
    # Stored once in the shared folder: the accepted dates, the report and the
    # returned rows all read the same classification.
    classified = cut_lineage(B.backfill_classify(requests, responses, archived))
    write_partitioned(B.accepted_rows(classified), f"{out}/accepted", ["feed", "fecha_iso"])
    B.backfill_report(requests, classified).write.mode("overwrite").json(f"{out}/report")
    return classified


def backfill_plan(spark: SparkSession, base: str) -> DataFrame:
    """The date ranges that each average-rate feed still has to request."""
    _, responses, archived = _inputs(spark, base)
    return B.backfill_plan(R.rates_missing_dates(archived), responses)
