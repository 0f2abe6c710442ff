"""Streaming fold of arriving rate loads into the archives, latest views and per-feed
run status.

The stream carries load records (one per attempt); each load's rows come from the
landed raw tables by ``load_id``, a stream-static join. Each micro-batch:

1. gathers the batch's raw rows and the stored archive rows of the same
   dates and recomputes the standing load per feed for those dates only, with the
   batch rules (latest ``generated_utc``, ties to the greatest ``load_id``); stored
   rows re-type to themselves, so a stored date competes as its own load;
2. overwrites exactly those dates in the archive (a failed or empty load touches no
   date, so earlier data stays);
3. rebuilds the latest view from the archive's newest date per feed, so a late
   date never moves it back;
4. keeps, per feed, the last load by ``started_utc`` and rebuilds its status.

There is no watermark: late publications are kept. Replaying a batch recomputes
the same dates and the same status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cambista.operators import rates as R
from cambista.plans.rates import ACCOUNTING_ARCHIVE, AVERAGE_ARCHIVE, fold_archive, stored_archive
from cambista.session import shared_dir

LOAD_STATE = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("started_utc", T.TimestampType()),
    T.StructField("load_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("source_used", T.StringType()), T.StructField("error", T.StringType()),
])


class RatesRefresh:
    """The ``foreachBatch`` body of the rates refresh, writing under ``out``."""

    def __init__(self, accounting_raw: DataFrame, average_raw: DataFrame, out: str):
        self.accounting_raw = accounting_raw
        self.average_raw = average_raw
        self.out = out.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def __call__(self, loads: DataFrame, batch_id: int) -> None:
        spark = loads.sparkSession
        shared_dir(spark)
        # The batch is a replayable slice of input files; keep it for the steps below.
        loads = loads.persist()
        acc, avg = self._rows_of(loads, self.accounting_raw), self._rows_of(loads, self.average_raw)
        fold_archive(spark, self.path("accounting_archive"), acc, R.ACCOUNTING)
        fold_archive(spark, self.path("average_archive"), avg, R.AVERAGE)
        last = self._fold_loads(spark, batch_id, loads, acc, avg)
        self._publish_views(spark, last)
        for kept in (acc, avg, loads):
            kept.unpersist()

    @staticmethod
    def _rows_of(loads: DataFrame, raw: DataFrame) -> DataFrame:
        """The raw rows of a batch's loads, kept for its steps.

        The range of load numbers is known by now and goes to the scan as a filter, which
        skips most of a table that is stored by load.
        """
        ends = loads.agg(F.min("load_id").alias("lo"), F.max("load_id").alias("hi")).first()
        near = raw.filter(F.col("load_id").between(F.lit(ends.lo), F.lit(ends.hi)))
        return near.join(loads.select("load_id"), "load_id", "left_semi").persist()

    def _fold_loads(self, spark: SparkSession, batch_id: int, loads: DataFrame, acc: DataFrame, avg: DataFrame) -> DataFrame:
        """Last load per feed by (started_utc, load_id), over the batch before and this one.

        Each batch writes its own folder and reads the one before, so a crash in mid-write
        loses nothing and a repeated batch starts from the same rows.
        """
        outcomes = R.load_outcomes(acc, avg).select("load_id", "fecha_iso")
        seen = loads.select(*LOAD_STATE.fieldNames()).join(outcomes, "load_id", "left")
        if batch_id > 0:
            seen = seen.unionByName(spark.read.parquet(self.path(f"last_load/{batch_id - 1}")))
        last = (seen.groupBy("feed")
                .agg(F.max(F.struct("started_utc", "load_id", "kind", "source_used", "error", "fecha_iso")).alias("l"))
                .select("feed", "l.*"))
        last.write.mode("overwrite").parquet(self.path(f"last_load/{batch_id}"))
        return spark.read.schema(last.schema).parquet(self.path(f"last_load/{batch_id}"))

    def _publish_views(self, spark: SparkSession, last: DataFrame) -> None:
        acc = stored_archive(spark, self.path("accounting_archive"), ACCOUNTING_ARCHIVE)
        avg = stored_archive(spark, self.path("average_archive"), AVERAGE_ARCHIVE)
        empty_acc = spark.createDataFrame([], ACCOUNTING_ARCHIVE)
        empty_avg = spark.createDataFrame([], AVERAGE_ARCHIVE)
        acc = acc if acc is not None else empty_acc
        avg = avg if avg is not None else empty_avg
        R.rates_latest(acc, acc.columns).write.mode("overwrite").parquet(self.path("accounting_latest"))
        R.rates_latest(avg, avg.columns).write.mode("overwrite").parquet(self.path("average_latest"))
        outcomes = last.filter(F.col("fecha_iso").isNotNull()).select("load_id", "feed", "fecha_iso")
        status = R.rates_run_status(last.drop("fecha_iso"), outcomes, acc, avg)
        status.write.mode("overwrite").parquet(self.path("status"))


def start_rates_refresh(loads: DataFrame, accounting_raw: DataFrame, average_raw: DataFrame, out: str,
                        available_now: bool = True, interval: str = "15 minutes") -> StreamingQuery:
    """Start the fold over a stream of load records; the checkpoint lives under ``out``."""
    refresh = RatesRefresh(accounting_raw, average_raw, out)
    writer = (loads.writeStream.foreachBatch(refresh)
              .option("checkpointLocation", f"{out.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
