"""Streaming resample of ticks to 15-minute bars under a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista.operators.bars import INTERVAL_LENGTH, INTRADAY, valid_ticks


def bars_resample_stream(ticks: DataFrame, watermark: str = "1 day") -> DataFrame:
    """15-minute bars of a tick stream, emitted once the watermark on trade time
    passes the bucket's end; ticks arriving later than the watermark are dropped.

    Replays are dropped by arrival number within the watermark, and the bar keeps
    the close of the greatest ``(ts, seq)`` with its count of distinct ticks. The last
    bars of a feed that ends need a :func:`closing_tick`.
    """
    marked = ticks.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["seq"])
    valid = valid_ticks(marked)
    bars = (valid.groupBy("symbol", F.window("ts", INTERVAL_LENGTH[INTRADAY]).alias("w"))
            .agg(F.max(F.struct("ts", "seq", "close")).alias("last"), F.count("*").alias("n_ticks")))
    return bars.select("symbol", F.lit(INTRADAY).alias("interval"), F.col("w.start").alias("ts"),
                       F.col("last.seq").alias("seq"), F.col("last.close").alias("close"), "n_ticks")


def closing_tick(ticks: DataFrame, watermark: str = "1 day") -> DataFrame:
    """A tick without a price, to land when a feed ends.

    Bars wait for the watermark, which only later ticks move. This one lies far enough
    after the newest of ``ticks`` to release all their bars, and makes none itself.
    """
    after = F.max("ts") + F.expr(f"INTERVAL {watermark}") + F.expr(f"INTERVAL {INTERVAL_LENGTH[INTRADAY]}")
    newest = ticks.agg(after.alias("ts")).where("ts is not null")
    return newest.select(*(F.col("ts") if f.name == "ts" else F.lit(None).cast(f.dataType).alias(f.name) for f in ticks.schema))


def start_bars_resample(ticks: DataFrame, sink: str, checkpoint: str, watermark: str = "1 day",
                        available_now: bool = True) -> StreamingQuery:
    """Run the resample into a Parquet sink in append mode (each bar written once)."""
    writer = (bars_resample_stream(ticks, watermark).writeStream.outputMode("append")
              .format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
