"""Properties over the landed tables: inverses, totals and partitioning invariance."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cambista.operators import bars as B
from cambista.operators import documents as D
from cambista.operators import snapshot as S
from cambista.plans import market, rates
from cambista.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_nesting_then_flattening_gives_back_the_archive(spark, sf001):
    archive = rates.average_archive(spark, sf001)
    docs = D.average_documents(archive).withColumn(
        "load_id", F.dense_rank().over(Window.orderBy("feed", "fecha_iso")).cast("long"))
    flat = D.average_flatten(docs).join(docs.select("load_id", "feed", "fecha_iso"), "load_id")
    cols = ["tipo", "moneda", "operacion", "compra", "venta", "promedio_ponderado", "minimo", "maximo"]
    ranked = archive.withColumn("pos", F.row_number().over(Window.partitionBy("feed", "fecha_iso").orderBy("pos")))
    assert _rows(flat.select("feed", "fecha_iso", "pos", *cols)) == _rows(ranked.select("feed", "fecha_iso", "pos", *cols))


def test_ok_plus_error_is_the_catalog(spark, sf001):
    counts = market.snapshot_counts(spark, sf001).first()
    assert counts["count"] == counts.ok_count + counts.error_count == market.instrument_catalog(spark, sf001).count()


def test_repartitioning_the_input_changes_nothing(spark, sf001):
    ticks = read_table(spark, sf001, "price_ticks")
    one = B.bars_resample(ticks.coalesce(1))
    many = B.bars_resample(ticks.repartition(13, "seq"))
    assert _rows(one) == _rows(many)
    bars = read_table(spark, sf001, "price_bars")
    catalog = market.instrument_catalog(spark, sf001)
    as_of = "2026-03-29T23:59:59Z"
    a = S.market_snapshot(catalog, B.bars_lookback(bars.coalesce(1), catalog, as_of))
    b = S.market_snapshot(catalog, B.bars_lookback(bars.repartition(7, "ts"), catalog, as_of))
    assert _rows(a) == _rows(b)
