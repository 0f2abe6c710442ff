"""Analyses over the whole bar history: comovement with the exchange rate, daily reports, fixings against the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambista.operators.bars import daily_closes
from cambista.operators.snapshot import change_columns

#: The provider's symbol of the local exchange rate.
EXCHANGE_RATE = "QRSPEN=X"


def currency_comovement(bars: DataFrame, catalog: DataFrame, reference: str = EXCHANGE_RATE) -> DataFrame:
    """Per catalog instrument, how closely its daily returns follow those of ``reference``.

    Returns are taken between neighbouring days on which both have a close; ``n`` counts
    them. ``correlation`` is null below two returns or if a series never moves, ``beta``
    (the instrument's move per move of the reference) if the reference never moves.
    The reference is one symbol, so its closes, one row per day, are broadcast: no day
    and no series becomes a hot key.
    """
    closes = daily_closes(bars)
    base = closes.filter(F.col("symbol") == reference).select("ts", F.col("close").alias("base"))
    others = catalog.filter(F.col("symbol") != reference).select("symbol")
    series = Window.partitionBy("symbol").orderBy("ts")
    paired = (closes.join(others, "symbol", "left_semi").join(F.broadcast(base), "ts")
              .withColumns({"before": F.lag("close").over(series), "base_before": F.lag("base").over(series)})
              .filter("before != 0 and base_before != 0")
              .select("symbol", (F.col("close") / F.col("before") - 1).alias("x"), (F.col("base") / F.col("base_before") - 1).alias("y")))
    moves = lambda c: F.min(c) != F.max(c)
    together = F.covar_pop("x", "y")
    stats = paired.groupBy("symbol").agg(
        F.count("*").alias("n"),
        F.when(moves("x") & moves("y"), F.try_divide(together, F.stddev_pop("x") * F.stddev_pop("y"))).alias("correlation"),
        F.when(moves("y"), F.try_divide(together, F.var_pop("y"))).alias("beta"))
    return others.join(stats, "symbol", "left").select(
        "symbol", F.coalesce("n", F.lit(0)).alias("n"), "correlation", "beta")


def market_daily_report(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per day and category: how many instruments rose or fell, their mean move, and the best and worst.

    A move is taken from the instrument's close before, however long ago. Categories are
    exact text, null is one of its own, and ties go to the first in the catalog.
    """
    series = Window.partitionBy("symbol").orderBy("ts")
    closes = daily_closes(bars).join(catalog.select("symbol", "category", "ordinal"), "symbol")
    moved = closes.withColumn("previous_close", F.lag("close").over(series)).withColumns(
        change_columns(F.col("close"), F.col("previous_close")))
    known = F.col("change_pct").isNotNull()
    best = F.max(F.when(known, F.struct("change_pct", -F.col("ordinal"), "symbol")))
    worst = F.min(F.when(known, F.struct("change_pct", "ordinal", "symbol")))
    side = lambda name: F.count_if(F.col("direction") == name).alias(f"n_{name}")
    return moved.groupBy("ts", "category").agg(
        F.count("*").alias("n"), side("up"), side("down"), side("flat"), F.avg("change_pct").alias("mean_change_pct"),
        best["symbol"].alias("best_symbol"), worst["symbol"].alias("worst_symbol"))


def fixing_market_gap(fixings: DataFrame, bars: DataFrame, reference: str = EXCHANGE_RATE) -> DataFrame:
    """Each official fixing rate against the market's close of that day or the last before it.

    ``gap_move`` is the change of the gap since the feed's fixing before: a lasting
    difference in level shows in ``gap_pct``, a sudden one in ``gap_move``. The market's
    closes and the fixings' dates make one calendar, one row per day of a single symbol,
    along which each close is carried forward; the fixings then meet it by date.
    """
    fixings = fixings.filter(F.col("tc_fix").isNotNull())
    closes = daily_closes(bars.filter(F.col("symbol") == reference)).select(
        "symbol", F.to_date("ts").alias("fecha_iso"), F.struct("ts", "close").alias("bar"))
    asked = fixings.select(F.lit(reference).alias("symbol"), "fecha_iso").distinct()
    calendar = closes.unionByName(asked, allowMissingColumns=True).groupBy("symbol", "fecha_iso").agg(F.max("bar").alias("bar"))
    last = F.last("bar", ignorenulls=True).over(Window.partitionBy("symbol").orderBy("fecha_iso"))
    market = calendar.select("fecha_iso", last.alias("bar")).select(
        "fecha_iso", F.col("bar.ts").alias("market_ts"), F.col("bar.close").alias("market_close"))
    gap = F.when(F.col("market_close") != 0, (F.col("tc_fix").cast("double") - F.col("market_close")) / F.col("market_close") * 100)
    feed = Window.partitionBy("feed").orderBy("fecha_iso")
    rows = fixings.join(F.broadcast(market), "fecha_iso", "left").withColumn("gap_pct", gap)
    return rows.select("feed", "fecha_iso", "tc_fix", "market_ts", "market_close", "gap_pct",
                       (F.col("gap_pct") - F.lag("gap_pct").over(feed)).alias("gap_move"))
