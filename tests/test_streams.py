"""Streams over landing folders the tests write: late and replayed ticks, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cambista import schemas
from cambista.operators import bars as B
from cambista.operators import snapshot as S
from cambista.sources.tables import read_table
from cambista.streaming import rates_refresh as RR
from cambista.streaming import resample as RS

T0 = dt.datetime(2024, 3, 4, 14, 0, tzinfo=dt.timezone.utc)


def _ticks(spark, rows):
    data = [(sym, T0 + dt.timedelta(minutes=m), seq, close, None, T0 + dt.timedelta(minutes=m + late))
            for sym, m, seq, close, late in rows]
    return spark.createDataFrame(data, schemas.PRICE_TICKS)


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _catalog(spark):
    return spark.createDataFrame([("A", "Alfa", None, 0), ("B", "Beta", "x", 1)],
                                 "symbol string, name string, category string, ordinal int")


def _run(spark, stream_fn, landing):
    stream = spark.readStream.schema(schemas.PRICE_TICKS).option("maxFilesPerTrigger", 1).parquet(landing)
    query = stream_fn(stream)
    query.awaitTermination()
    query.stop()


def test_resample_stream_drops_ticks_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="resample-")
    landing = os.path.join(root, "landing")
    def start(stream):
        return RS.start_bars_resample(stream, os.path.join(root, "bars"), os.path.join(root, "cp"),
                                      watermark="1 hour")

    _land(_ticks(spark, [("A", 0, 1, "10.0", 0), ("A", 300, 2, "11.0", 0)]), landing)
    _run(spark, start, landing)
    # Made-up tick for the first bucket, arriving after the watermark passed it.
    _land(_ticks(spark, [("A", 1, 3, "99.0", 400), ("A", 600, 4, "12.0", 0)]), landing)
    _run(spark, start, landing)
    bars = {r.ts.replace(tzinfo=dt.timezone.utc): r.close for r in spark.read.parquet(os.path.join(root, "bars")).collect()}
    assert bars[T0] == 10.0


def test_closing_tick_releases_the_last_bars(spark):
    root = tempfile.mkdtemp(prefix="resample-")
    landing = os.path.join(root, "landing")
    ticks = _ticks(spark, [("A", 0, 1, "10.0", 0), ("A", 16, 2, "11.0", 0), ("A", 17, 3, "12.0", 0)])

    def start(stream):
        return RS.start_bars_resample(stream, os.path.join(root, "bars"), os.path.join(root, "cp"))

    _land(ticks, landing)
    _run(spark, start, landing)
    assert spark.read.parquet(os.path.join(root, "bars")).count() == 0
    _land(RS.closing_tick(ticks), landing)
    _run(spark, start, landing)
    bars = spark.read.parquet(os.path.join(root, "bars")).orderBy("ts").collect()
    assert [(b.symbol, b.close, b.n_ticks) for b in bars] == [("A", 10.0, 1), ("A", 12.0, 2)]


def test_a_repeated_batch_of_loads_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="rates-")
    loads = read_table(spark, sf001, "rate_loads")
    refresh = RR.RatesRefresh(read_table(spark, sf001, "accounting_raw"), read_table(spark, sf001, "average_raw"), out)
    middle = loads.agg(F.median("load_id")).first()[0]
    seen = []
    for batch_id, part in [(0, loads.where(F.col("load_id") <= middle)), (1, loads.where(F.col("load_id") > middle)),
                           (1, loads.where(F.col("load_id") > middle)), (2, loads.limit(0))]:
        refresh(part, batch_id)
        seen.append([sorted(map(tuple, spark.read.parquet(f"{out}/{name}").collect()), key=repr) for name in ("status", "accounting_latest", "average_archive")])
    assert seen[0] != seen[1] and seen[1] == seen[2] == seen[3]
