"""Price ticks and provider bars: cleaning, replay removal, resampling, revisions, lookback.

Grouping jobs here aggregate with partial (map-side) aggregation, so a hot symbol is
pre-reduced in every map task before the shuffle; no job collects a symbol's ticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambista.functions import is_valid_price, parse_price
from cambista.functions.ordering import key_seq, key_ts, order_key

INTRADAY = "15m"
DAILY = "1d"
INTERVAL_LENGTH = {INTRADAY: "15 minutes", DAILY: "1 day"}

# Lookbacks of a snapshot run: 15-minute bars over 5 UTC dates, daily bars over 10,
# both ending on the run's date.
INTRADAY_DAYS = 5
DAILY_DAYS = 10


def tick_dedup(ticks: DataFrame) -> DataFrame:
    """One row per arrival number ``seq``: replays are identical copies, so any copy stands."""
    return ticks.distinct()


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose ``close`` text parses as a finite number, as ``close double``.

    Replayed copies are kept: every aggregation downstream (latest by ``(ts, seq)``,
    least and greatest time, distinct ``seq`` counts) gives the same answer with or
    without them, which spares a shuffle of the whole tick table by ``seq``.
    """
    parsed = ticks.withColumn("close", parse_price(F.col("close")))
    return parsed.filter(is_valid_price(F.col("close")))


def close_clean(ticks: DataFrame) -> DataFrame:
    """Valid ticks, one row per distinct ``seq``, with ``close`` as a double.

    Null, empty, non-numeric, NaN and infinite prices are dropped; zero and
    negative prices stay.
    """
    return tick_dedup(valid_ticks(ticks).select("symbol", "ts", "seq", "close"))


def emit_buckets() -> Column:
    """Emit a 15-minute bar (``ts`` is its start) once for its own bucket and once for its day,
    as columns ``interval`` and ``ts``."""
    day = F.window("ts", INTERVAL_LENGTH[DAILY]).start
    return F.inline(F.array(F.struct(F.lit(INTRADAY).alias("interval"), F.col("ts").alias("ts")),
                            F.struct(F.lit(DAILY).alias("interval"), day.alias("ts"))))


def bars_resample(ticks: DataFrame) -> DataFrame:
    """Close per symbol and tumbling UTC bucket, at 15 minutes and at 1 day.

    ``close``/``seq`` come from the valid tick with the greatest ``(ts, seq)`` in the
    bucket; ``n_ticks`` counts distinct valid ticks. Late ticks count by trade time.
    The ticks are scanned and aggregated once, to 15-minute bars; each of those is
    then emitted for its own bucket and for its day, and one small aggregate over
    those rows gives both outputs (the day's last tick lies in its last non-empty
    quarter hour). Two branches over the ticks would scan and shuffle them twice.
    All aggregates are hash aggregates on an exact ``(ts, seq)`` key.
    """
    valid = valid_ticks(ticks).select("symbol", "ts", "seq", "close")
    key = order_key(F.col("ts"), F.col("seq"))
    quarter = (valid.groupBy("symbol", F.window("ts", INTERVAL_LENGTH[INTRADAY]).start.alias("ts"))
               .agg(F.max(key).alias("k"), F.max_by("close", key).alias("close"),
                    F.count_distinct("seq").alias("n_ticks")))
    both = quarter.select("symbol", "k", "close", "n_ticks", emit_buckets())
    bars = (both.groupBy("symbol", "interval", "ts")
            .agg(F.max("k").alias("k"), F.max_by("close", "k").alias("close"), F.sum("n_ticks").alias("n_ticks")))
    return bars.select("symbol", "interval", "ts", key_seq(F.col("k")).alias("seq"), "close",
                       F.col("n_ticks").cast(T.LongType()).alias("n_ticks"))


def latest_bar_versions(bars: DataFrame) -> DataFrame:
    """One row per bar ``(symbol, interval, ts)``: the fetch with the latest
    ``fetched_at`` (ties: highest ``seq``). Validity is judged afterwards, so a
    revision to NaN removes the bar rather than reviving an older close."""
    key = order_key(F.col("fetched_at"), F.col("seq"))
    return (bars.groupBy("symbol", "interval", "ts")
            .agg(F.max(key).alias("k"), F.max_by("close", key).alias("close"))
            .select("symbol", "interval", "ts", key_seq(F.col("k")).alias("seq"), "close",
                    key_ts(F.col("k")).alias("fetched_at")))


def daily_closes(bars: DataFrame) -> DataFrame:
    """Valid daily closes of every symbol: the latest fetch per day, dropped if its close is unusable."""
    latest = latest_bar_versions(bars.filter(F.col("interval") == DAILY).select(
        "symbol", "interval", "ts", "seq", "close", "fetched_at"))
    return latest.filter(is_valid_price(F.col("close"))).select("symbol", "ts", "close")


def lookback_bounds(as_of: dt.datetime, days: int) -> dt.datetime:
    """Start (UTC midnight) of the ``days`` UTC dates ending on ``as_of``'s date."""
    as_of = as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=days - 1), dt.time(),
                                tzinfo=dt.timezone.utc)
    return start


def as_utc(as_of: dt.datetime | str) -> dt.datetime:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    return as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)


def lookback_filter(as_of: dt.datetime | str, ts: str = "ts", interval: str | None = "interval",
                    intraday_days: int = INTRADAY_DAYS, daily_days: int = DAILY_DAYS) -> Column:
    """Predicate on bar time for one run: literal bounds, so it reaches the Parquet scan.

    With ``interval=None`` it is the wider (daily) window, for inputs without an
    interval column such as raw ticks.
    """
    as_of = as_utc(as_of)
    upper = F.col(ts) <= F.lit(as_of)
    lo_intraday = lookback_bounds(as_of, intraday_days)
    lo_daily = lookback_bounds(as_of, daily_days)
    if interval is None:
        return upper & (F.col(ts) >= F.lit(min(lo_intraday, lo_daily)))
    return upper & (((F.col(interval) == INTRADAY) & (F.col(ts) >= F.lit(lo_intraday)))
                    | ((F.col(interval) == DAILY) & (F.col(ts) >= F.lit(lo_daily))))


def bars_lookback(bars: DataFrame, catalog: DataFrame, as_of: dt.datetime | str,
                  intraday_days: int = INTRADAY_DAYS, daily_days: int = DAILY_DAYS) -> DataFrame:
    """Recent valid bars of catalog symbols for a run at ``as_of``.

    The time window is applied first (a key filter, so it commutes with picking the
    latest fetch) and pushed to the scan; then the latest fetch per bar wins; then
    invalid closes (null, NaN, infinite) are dropped; then symbols outside the
    catalog. Output: ``symbol, interval, ts, seq, close``.
    """
    window = bars.filter(lookback_filter(as_of, intraday_days=intraday_days, daily_days=daily_days))
    latest = latest_bar_versions(window.select("symbol", "interval", "ts", "seq", "close", "fetched_at"))
    kept = latest.filter(is_valid_price(F.col("close")))
    return (kept.join(catalog.select("symbol"), "symbol", "left_semi")
            .select("symbol", "interval", "ts", "seq", "close"))


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Bars fetched again with a different close, for audit.

    One row per ``(symbol, interval, ts)`` with at least two distinct closes (null
    and NaN count as values; exact repeats count once): ``n_fetches`` distinct
    fetches, ``first_close`` of the earliest fetch and ``last_close`` of the latest
    (ties: highest ``seq``).
    """
    close = F.col("close")
    key = order_key(F.col("fetched_at"), F.col("seq"))
    agg = (bars.groupBy("symbol", "interval", "ts")
           .agg(F.count_distinct("seq").alias("n_fetches"),
                # Least and greatest close tell whether they differ, without a second distinct count.
                (~F.min(close).eqNullSafe(F.max(close)) | (F.bool_or(close.isNull()) & F.bool_or(close.isNotNull())))
                .alias("revised"),
                F.min_by(close, key).alias("first_close"),
                F.max_by(close, key).alias("last_close")))
    return (agg.filter("revised")
            .select("symbol", "interval", "ts", "n_fetches", "first_close", "last_close"))


def unknown_symbol_ticks(ticks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tick symbols absent from the catalog (exact text): distinct ticks, first and last time."""
    unknown = ticks.join(catalog.select("symbol"), "symbol", "left_anti")
    return unknown.groupBy("symbol").agg(
        F.count_distinct("seq").alias("n_ticks"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def late_tick_bars(ticks: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """15-minute bars whose close changes once late ticks are counted.

    A tick is late when it arrived more than ``late_after`` after its trade time.
    Both closes come from one aggregation: the latest tick overall and the latest
    on-time tick (null when the bar has none).
    """
    valid = valid_ticks(ticks)
    late = (F.col("received_at") - F.col("ts")) > F.expr(f"INTERVAL {late_after}")
    key = order_key(F.col("ts"), F.col("seq"))
    bars = (valid.groupBy("symbol", F.window("ts", INTERVAL_LENGTH[INTRADAY]).start.alias("ts"))
            .agg(F.max_by("close", key).alias("full_close"),
                 F.max_by("close", F.when(~late, key)).alias("on_time_close")))
    return (bars.filter(~F.col("full_close").eqNullSafe(F.col("on_time_close")))
            .select("symbol", "ts", "on_time_close", "full_close"))


def bars_unpivot(wide: DataFrame, field: str = "Close", symbol: str | None = None,
                 keys: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Long close series ``symbol, *keys, close`` from a wide provider frame.

    Three layouts are read from the schema: ticker-first (symbols hold the fields),
    field-first (each field holds the symbols) and flat (plain field columns, with the
    symbol in a column ``symbol`` or given by name). Symbols are the keys of a map
    column, or a struct column each where a frame names them in its schema; maps keep
    the schema the same however many symbols there are. A missing field gives no rows.
    Rows whose close is not a valid price are dropped.
    """
    def column(name: str) -> Column:
        # Ticker names hold dots and other marks: quote them as identifiers.
        return F.col("`" + name.replace("`", "``") + "`")

    def pair(name: Column, close: Column) -> Column:
        return F.struct(name.alias("symbol"), close.cast(T.DoubleType()).alias("close"))

    def has_field(kind: T.DataType) -> bool:
        return isinstance(kind, T.StructType) and field in kind.fieldNames()

    fields = {f.name: f.dataType for f in wide.schema.fields if f.name not in keys}
    found = fields.get(field)
    nested = [n for n, t in fields.items() if has_field(t)]
    maps = [n for n, t in fields.items() if isinstance(t, T.MapType) and has_field(t.valueType)]
    if isinstance(found, T.MapType):
        pairs = F.transform(F.map_entries(column(field)), lambda e: pair(e["key"], e["value"]))
    elif isinstance(found, T.StructType):
        pairs = F.array(*[pair(F.lit(s), column(field)[s]) for s in found.fieldNames()])
    elif maps:
        pairs = F.transform(F.map_entries(column(maps[0])), lambda e: pair(e["key"], e["value"][field]))
    elif nested:
        pairs = F.array(*[pair(F.lit(n), column(n)[field]) for n in nested])
    elif found is not None:
        if symbol is None and "symbol" not in fields:
            raise ValueError("a flat frame without a symbol column holds one symbol; name it")
        pairs = F.array(pair(F.lit(symbol) if symbol is not None else F.col("symbol"), column(field)))
    else:
        pairs = F.array().cast("array<struct<symbol:string,close:double>>")
    long = wide.select(*keys, F.explode(pairs).alias("p"))
    return long.select("p.symbol", *keys, "p.close").filter(is_valid_price(F.col("close")))
