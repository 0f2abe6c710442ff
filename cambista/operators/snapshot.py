"""Market snapshot: per catalog instrument, latest price, previous close, change,
direction and sparkline, or an error row; plus counts and the run document.

Plan shape: bars of the lookback window (filter pushed to the scan) -> latest
fetch per bar -> valid closes -> one exchange on ``symbol`` -> top ``points`` per
``(symbol, interval)`` by a window -> two short sorted arrays per symbol -> left
join from the catalog. Memory per symbol is bounded by ``points``, whatever the
symbol's share of the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambista.functions import iso_instant, round_exact
from cambista.operators.bars import DAILY, INTRADAY, as_utc

SPARKLINE_POINTS = 32
PRICE_DIGITS = 6
PCT_DIGITS = 4
NO_DATA = "No price data returned."
# Name of the price provider, as the run document states it.
PROVIDER = "yfinance"
# Zone of the local run time stamped on history rows and documents.
LOCAL_ZONE = "America/Lima"

QUOTE_COLUMNS = ["symbol", "name", "category", "ordinal", "price", "previous_close", "change",
                 "change_pct", "direction", "price_time", "sparkline", "status", "error"]


def series_summary(kept: DataFrame, points: int = SPARKLINE_POINTS) -> DataFrame:
    """Per symbol with kept bars: its last ``points`` intraday and daily bars as
    ``array<struct<ts, close>>``, oldest first.

    The data is hash-partitioned on ``symbol`` once; that partitioning satisfies both
    the window on ``(symbol, interval)`` and the grouping on ``symbol``.
    """
    w = Window.partitionBy("symbol", "interval").orderBy(F.desc("ts"))
    ranked = (kept.select("symbol", "interval", "ts", "close").repartition("symbol")
              .withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= points))
    bar = F.struct("ts", "close")
    return ranked.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.when(F.col("interval") == INTRADAY, bar))).alias("intraday"),
        F.array_sort(F.collect_list(F.when(F.col("interval") == DAILY, bar))).alias("daily"))


def _series(intraday: Column, daily: Column) -> Column:
    # Intraday wins whenever it has a bar, even if older than the daily series.
    return F.when(F.size(intraday) > 0, intraday).otherwise(daily)


def chosen_series(summary: DataFrame) -> Column:
    return _series(F.col("intraday"), F.col("daily"))


def previous_close_of(intraday: Column, daily: Column) -> Column:
    """Second-last daily close; else second-last close of the chosen series; else null.
    Positional, not as of the price time: a lone daily bar is never used."""
    series = _series(intraday, daily)
    return F.when(F.size(daily) >= 2, F.element_at(daily, -2)["close"]).otherwise(
        F.try_element_at(series, F.lit(-2))["close"])


def change_columns(price: Column, previous: Column) -> dict[str, Column]:
    """Unrounded change, percent and direction. A null or zero previous close gives
    null change and percent and direction ``flat``; direction follows the change,
    so a negative previous close flips the sign of the percent."""
    usable = previous.isNotNull() & (previous != F.lit(0.0))
    change = F.when(usable, price - previous)
    pct = F.when(usable, F.try_divide(price - previous, previous) * F.lit(100.0))
    direction = (F.when(change > 0, F.lit("up")).when(change < 0, F.lit("down"))
                 .otherwise(F.lit("flat")))
    return {"change": change, "change_pct": pct, "direction": direction}


def quotes_from_summary(catalog: DataFrame, summary: DataFrame, on: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """One quote per catalog row from the per-symbol series summary, joined on ``on``
    (the symbol, plus the run for a replay of many runs).

    The catalog is joined without a forced broadcast: it grows with the instrument
    list, and adaptive execution broadcasts it only when its measured size is under
    the threshold.
    """
    return series_quotes(catalog.join(summary, list(on), "left"), on)


def series_quotes(joined: DataFrame, on: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """One quote per row of catalog columns with its ``intraday`` and ``daily`` series."""
    empty = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("ts", T.TimestampType()), T.StructField("close", T.DoubleType())])))
    intraday = F.coalesce(F.col("intraday"), empty)
    daily = F.coalesce(F.col("daily"), empty)
    keys = [*[c for c in on if c != "symbol"], "symbol", "name", "category", "ordinal"]
    # One projection per step: what several columns read is computed once per row.
    chosen = joined.select(*keys, _series(intraday, daily).alias("series"),
                           previous_close_of(intraday, daily).alias("previous"))
    last = F.try_element_at("series", F.lit(-1))
    priced = chosen.select(*keys, "series", "previous", last["close"].alias("last_close"), last["ts"].alias("last_ts"))
    moved = priced.select("*", *[c.alias(f"{name}_") for name, c in
                                 change_columns(F.col("last_close"), F.col("previous")).items()])
    ok = F.size("series") > 0

    def rounded(value: str, digits: int) -> Column:
        return F.when(ok, round_exact(F.col(value), digits))

    return moved.select(
        *keys,
        rounded("last_close", PRICE_DIGITS).alias("price"),
        rounded("previous", PRICE_DIGITS).alias("previous_close"),
        rounded("change_", PRICE_DIGITS).alias("change"),
        rounded("change_pct_", PCT_DIGITS).alias("change_pct"),
        F.when(ok, F.col("direction_")).alias("direction"),
        F.when(ok, F.col("last_ts")).alias("price_time"),
        F.when(ok, F.transform("series", lambda b: round_exact(b["close"], PRICE_DIGITS))).alias("sparkline"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, F.lit(None).cast(T.StringType())).otherwise(F.lit(NO_DATA)).alias("error"),
    )


def market_snapshot(catalog: DataFrame, kept: DataFrame, points: int = SPARKLINE_POINTS) -> DataFrame:
    """Exactly one quote per catalog symbol from the lookback bars ``kept``
    (see ``bars.bars_lookback``): ``ok`` with prices, or ``error`` with
    ``No price data returned.``"""
    return quotes_from_summary(catalog, series_summary(kept, points))


def price_series_select(kept: DataFrame) -> DataFrame:
    """Per symbol the whole intraday series if it has a bar, else the whole daily series."""
    has_intraday = F.max((F.col("interval") == INTRADAY).cast(T.IntegerType())).over(
        Window.partitionBy("symbol"))
    chosen = kept.withColumn("has_intraday", has_intraday).filter(
        F.when(F.col("has_intraday") == 1, F.col("interval") == INTRADAY)
        .otherwise(F.col("interval") == DAILY))
    return chosen.select("symbol", F.when(F.col("interval") == INTRADAY, F.lit("intraday"))
                         .otherwise(F.lit("daily")).alias("source"), "ts", "close")


def latest_price(series: DataFrame) -> DataFrame:
    """Last close per symbol of its chosen series, its bar time and the series length."""
    return (series.groupBy("symbol")
            .agg(F.max(F.struct("ts", "close")).alias("last"), F.count("*").alias("n_points"))
            .select("symbol", F.col("last.close").alias("price"), F.col("last.ts").alias("price_time"),
                    "n_points"))


def previous_close(summary: DataFrame) -> DataFrame:
    """Previous close per symbol with a series (see :func:`previous_close_of`)."""
    return summary.select("symbol", previous_close_of(F.col("intraday"), F.col("daily")).alias("previous_close"))


def sparkline(summary: DataFrame) -> DataFrame:
    """Last closes of the chosen series (up to the summary's ``points``), oldest first,
    each rounded to 6 decimals by its exact value; shorter series are not padded."""
    series = chosen_series(summary)
    return summary.select("symbol", F.transform(series, lambda b: round_exact(b["close"], PRICE_DIGITS))
                          .alias("sparkline"))


def quote_errors(catalog: DataFrame, kept: DataFrame) -> DataFrame:
    """One error row per catalog symbol without any kept bar."""
    missing = catalog.join(kept.select("symbol"), "symbol", "left_anti")
    return missing.select("symbol", "name", "category", F.lit("error").alias("status"),
                          F.lit(NO_DATA).alias("error"))


def price_change(rows: DataFrame, price: str = "price", previous: str = "previous_close") -> DataFrame:
    """Add unrounded ``change``, ``change_pct`` and ``direction`` to rows with a price
    and a previous close."""
    ch = change_columns(F.col(price), F.col(previous))
    return rows.withColumns(ch)


def quote_format(rows: DataFrame) -> DataFrame:
    """Publication form: price, previous close and change at 6 decimals, percent at 4,
    each by its exact binary value; nulls stay null; negative zero becomes 0.0."""
    return rows.withColumns({
        "price": round_exact(F.col("price"), PRICE_DIGITS),
        "previous_close": round_exact(F.col("previous_close"), PRICE_DIGITS),
        "change": round_exact(F.col("change"), PRICE_DIGITS),
        "change_pct": round_exact(F.col("change_pct"), PCT_DIGITS),
    })


def snapshot_counts(quotes: DataFrame) -> DataFrame:
    """Total, ok and error counts of one run; the total includes errors."""
    return quotes.agg(F.count("*").alias("count"),
                      F.count_if(F.col("status") == "ok").alias("ok_count"),
                      F.count_if(F.col("status") == "error").alias("error_count"))


def run_time_columns(run_time: dt.datetime | str | Column, zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """The run instant as ISO text in UTC and in the local zone. Rows of many runs name a column for it."""
    ts = run_time if isinstance(run_time, Column) else F.lit(as_utc(run_time)).cast(T.TimestampType())
    return {"utc": iso_instant(ts), "local": iso_instant(ts, zone)}


def snapshot_document(quotes: DataFrame, run_time: dt.datetime | str, source: str = PROVIDER,
                      interval: str = "15m", period: str = "5d") -> DataFrame:
    """The run envelope as one row: run metadata, counts, the quote list in catalog
    order and the error list.

    The document stays one row per run; the catalog is the size bound of its lists.
    ``interval``/``period`` state what was requested, even after a daily fallback.
    """
    times = run_time_columns(run_time)
    item = F.struct("ordinal", "symbol", "status")
    err = F.when(F.col("status") == "error", F.struct("ordinal", "symbol", "error"))
    agg = quotes.agg(
        F.count("*").alias("count"),
        F.count_if(F.col("status") == "ok").alias("ok_count"),
        F.count_if(F.col("status") == "error").alias("error_count"),
        F.array_sort(F.collect_list(item)).alias("data"),
        F.array_sort(F.collect_list(err)).alias("errs"))
    return agg.select(
        F.lit(source).alias("source"), times["utc"].alias("fetched_at_utc"),
        times["local"].alias("fetched_at_lima"), F.lit(interval).alias("interval"),
        F.lit(period).alias("period"), "count", "ok_count", "error_count", "data",
        F.transform("errs", lambda e: F.struct(e["symbol"].alias("symbol"), e["error"].alias("error")))
        .alias("errors"))


# Closing note of the published snapshot document.
DISCLAIMER = "Precios indicativos, sin valor oficial para operar, contabilizar ni informar a un supervisor."


def snapshot_json(quotes: DataFrame, run_time: dt.datetime | str, source: str = PROVIDER,
                  interval: str = "15m", period: str = "5d", disclaimer: str = DISCLAIMER) -> DataFrame:
    """The run document as one line of JSON text (non-ASCII unescaped).

    Ok records carry every measure with explicit nulls and no ``error`` key; error
    records carry only symbol, name, category, status and error. Each shape is
    serialized from its own struct, since one struct type cannot give both.
    """
    from cambista.functions import json_string

    times = run_time_columns(run_time)
    ok_record = F.to_json(F.struct(
        "symbol", "name", "category", "price", "previous_close", "change", "change_pct", "direction",
        iso_instant(F.col("price_time")).alias("price_time"), "sparkline", "status"),
        {"ignoreNullFields": "false"})
    error_record = F.to_json(F.struct("symbol", "name", "category", "status", "error"),
                             {"ignoreNullFields": "false"})
    is_ok = F.col("status") == "ok"
    record = F.when(is_ok, ok_record).otherwise(error_record)
    agg = quotes.agg(
        F.count("*").alias("n"), F.count_if(is_ok).alias("n_ok"), F.count_if(~is_ok).alias("n_err"),
        F.array_sort(F.collect_list(F.struct("ordinal", record.alias("r")))).alias("data"),
        F.array_sort(F.collect_list(F.when(~is_ok, F.struct("ordinal", error_record.alias("r"))))).alias("errs"))

    def joined(items: str):
        return F.concat(F.lit("["), F.array_join(F.transform(items, lambda x: x["r"]), ","), F.lit("]"))

    text = F.concat(
        F.lit('{"source":'), json_string(F.lit(source)),
        F.lit(',"fetched_at_utc":'), json_string(times["utc"]),
        F.lit(',"fetched_at_lima":'), json_string(times["local"]),
        F.lit(',"interval":'), json_string(F.lit(interval)),
        F.lit(',"period":'), json_string(F.lit(period)),
        F.lit(',"count":'), F.col("n").cast("string"),
        F.lit(',"ok_count":'), F.col("n_ok").cast("string"),
        F.lit(',"error_count":'), F.col("n_err").cast("string"),
        F.lit(',"data":'), joined("data"), F.lit(',"errors":'), joined("errs"),
        F.lit(',"disclaimer":'), json_string(F.lit(disclaimer)), F.lit("}"))
    return agg.select(text.alias("value"))


def snapshot_document_pages(quotes: DataFrame, run_time: dt.datetime | str, page_size: int = 10_000,
                            source: str = PROVIDER, interval: str = "15m", period: str = "5d") -> DataFrame:
    """The run document split into pages of ``page_size`` catalog positions, one row
    per page, for catalogs too large for one document row.

    Each page carries the run metadata and the whole run's counts (one scalar
    aggregate), then its own slice of the quote and error lists in catalog order, so
    no group holds more than ``page_size`` quotes.
    """
    totals = quotes.agg(F.count("*").alias("n"), F.count_if(F.col("status") == "ok").alias("ok"),
                        F.count_if(F.col("status") == "error").alias("err")).first()
    times = run_time_columns(run_time)
    page = F.floor(F.col("ordinal") / F.lit(page_size)).cast(T.LongType())
    err = F.when(F.col("status") == "error", F.struct("ordinal", "symbol", "error"))
    pages = quotes.groupBy(page.alias("page")).agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "symbol", "status"))).alias("data"),
        F.array_sort(F.collect_list(err)).alias("errs"))
    return pages.select(
        "page", F.lit(source).alias("source"), times["utc"].alias("fetched_at_utc"),
        times["local"].alias("fetched_at_lima"), F.lit(interval).alias("interval"), F.lit(period).alias("period"),
        F.lit(totals["n"]).cast(T.LongType()).alias("count"), F.lit(totals["ok"]).cast(T.LongType()).alias("ok_count"),
        F.lit(totals["err"]).cast(T.LongType()).alias("error_count"), "data",
        F.transform("errs", lambda e: F.struct(e["symbol"].alias("symbol"), e["error"].alias("error"))).alias("errors"))
