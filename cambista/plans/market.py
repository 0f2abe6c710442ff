"""Market jobs over the landed tables under ``base``: each is ``(spark, base) -> DataFrame``.

A snapshot run has a run instant ``as_of``. When a job is not given one, it runs as
of the end (23:59:59 UTC) of the newest trade date in its input, which is what a
run after the close of the last trading day sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.operators import bars as B
from cambista.operators import market_analysis as MA
from cambista.operators import replay as RP
from cambista.operators import snapshot as S
from cambista.session import cut_lineage, run_dir, use_utc
from cambista.sources.tables import instrument_catalog as read_catalog
from cambista.sources.tables import read_table


def end_of_newest_date(df: DataFrame, ts: str = "ts") -> dt.datetime:
    """23:59:59 UTC on the newest UTC date of ``ts`` (one scalar aggregate)."""
    newest = df.agg(F.max(ts).alias("m")).first()["m"]
    if newest is None:
        raise ValueError("no rows to take a run time from")
    newest = B.as_utc(newest)
    return dt.datetime.combine(newest.date(), dt.time(23, 59, 59), tzinfo=dt.timezone.utc)


def _run_time(spark: SparkSession, base: str, as_of, table: str = "price_bars") -> dt.datetime:
    if as_of is not None:
        return B.as_utc(as_of)
    return end_of_newest_date(read_table(spark, base, table).select("ts"))


def instrument_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The instrument catalog, typed and unchanged."""
    use_utc(spark)
    return read_catalog(spark, base)


def kept_bars(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    use_utc(spark)
    run = _run_time(spark, base, as_of)
    return B.bars_lookback(read_table(spark, base, "price_bars"), read_catalog(spark, base), run)


def bars_lookback(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Recent valid bars of catalog symbols: 15-minute bars over 5 dates, daily over 10."""
    return kept_bars(spark, base, as_of)


def close_clean(spark: SparkSession, base: str) -> DataFrame:
    """Valid tick prices as numbers, one row per arrival number."""
    use_utc(spark)
    return B.close_clean(read_table(spark, base, "price_ticks"))


def tick_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The tick table with replays removed."""
    use_utc(spark)
    return B.tick_dedup(read_table(spark, base, "price_ticks"))


def bars_resample(spark: SparkSession, base: str) -> DataFrame:
    """15-minute and daily closing bars built from valid ticks."""
    use_utc(spark)
    return B.bars_resample(read_table(spark, base, "price_ticks"))


def bar_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Bars delivered again with a different close."""
    use_utc(spark)
    return B.bar_revisions(read_table(spark, base, "price_bars"))


def unknown_symbol_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Tick symbols outside the catalog, with counts and time span."""
    use_utc(spark)
    return B.unknown_symbol_ticks(read_table(spark, base, "price_ticks"), read_catalog(spark, base))


def late_tick_bars(spark: SparkSession, base: str) -> DataFrame:
    """15-minute bars whose close moves once late ticks are counted."""
    use_utc(spark)
    return B.late_tick_bars(read_table(spark, base, "price_ticks"))


def price_series_select(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The chosen series (intraday if any, else daily) per symbol."""
    return S.price_series_select(kept_bars(spark, base, as_of))


def latest_price(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Last close of each symbol's chosen series."""
    return S.latest_price(S.price_series_select(kept_bars(spark, base, as_of)))


def previous_close(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Positional previous close per symbol with a series."""
    return S.previous_close(S.series_summary(kept_bars(spark, base, as_of), points=2))


def sparkline(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Last 32 closes of each symbol's chosen series."""
    return S.sparkline(S.series_summary(kept_bars(spark, base, as_of)))


def quote_errors(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Catalog symbols without any recent valid bar."""
    catalog = instrument_catalog(spark, base)
    return S.quote_errors(catalog, kept_bars(spark, base, as_of))


def market_snapshot(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """One quote per catalog instrument from provider bars (the flagship job)."""
    catalog = instrument_catalog(spark, base)
    return S.market_snapshot(catalog, kept_bars(spark, base, as_of))


def ticks_as_bars(spark: SparkSession, base: str, as_of=None) -> tuple[DataFrame, dt.datetime]:
    """Bars resampled from the ticks of the run's lookback window (filter pushed to the scan)."""
    use_utc(spark)
    ticks = read_table(spark, base, "price_ticks")
    run = B.as_utc(as_of) if as_of is not None else end_of_newest_date(ticks.select("ts"))
    window = ticks.filter(B.lookback_filter(run, interval=None))
    return B.bars_resample(window), run


def market_snapshot_from_ticks(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The market snapshot from the raw tick stream resampled to 15-minute and daily bars."""
    bars, run = ticks_as_bars(spark, base, as_of)
    catalog = instrument_catalog(spark, base)
    window = bars.filter(B.lookback_filter(run))
    kept = window.join(catalog.select("symbol"), "symbol", "left_semi")
    return S.market_snapshot(catalog, kept)


def price_change(spark: SparkSession, base: str) -> DataFrame:
    """Change, percent and direction recomputed for every landed history row."""
    use_utc(spark)
    rows = read_table(spark, base, "snapshot_history").select("file_row", "price", "previous_close")
    return S.price_change(rows).select("file_row", "change", "change_pct", "direction")


def quote_format(spark: SparkSession, base: str) -> DataFrame:
    """Publication rounding of every landed history row."""
    use_utc(spark)
    rows = read_table(spark, base, "snapshot_history").select(
        "file_row", "price", "previous_close", "change", "change_pct")
    return S.quote_format(rows)


def snapshot_counts(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Total, ok and error counts of the snapshot run."""
    return S.snapshot_counts(market_snapshot(spark, base, as_of))


def snapshot_document(spark: SparkSession, base: str, as_of=None, out: str | None = None) -> DataFrame:
    """The run envelope of the snapshot run. The whole document replaces the JSON text under ``out/latest``."""
    use_utc(spark)
    run = _run_time(spark, base, as_of)
    out = out or run_dir(spark, "snapshot_document")
    quotes = cut_lineage(market_snapshot(spark, base, run))
    S.snapshot_json(quotes, run).write.mode("overwrite").text(f"{out}/latest")
    return S.snapshot_document(quotes, run)


def currency_comovement(spark: SparkSession, base: str) -> DataFrame:
    """How closely each instrument's daily moves follow the local exchange rate."""
    use_utc(spark)
    return MA.currency_comovement(read_table(spark, base, "price_bars"), read_catalog(spark, base))


def market_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """Risers, fallers, mean move, best and worst instrument per day and category."""
    use_utc(spark)
    return MA.market_daily_report(read_table(spark, base, "price_bars"), read_catalog(spark, base))


def snapshot_replay(spark: SparkSession, base: str, dates: tuple[str, str] | None = None) -> DataFrame:
    """The snapshot as of every scheduled 15-minute run, each run seeing only the fetches made by then.

    ``dates`` are the first and last UTC date of the runs as ISO text, by default the span of the bars.
    """
    use_utc(spark)
    bars = read_table(spark, base, "price_bars").select("symbol", "interval", "ts", "seq", "close", "fetched_at")
    first, last = map(dt.date.fromisoformat, dates) if dates else RP.replay_dates(bars)
    return RP.snapshot_replay(bars, read_catalog(spark, base), first, last)
