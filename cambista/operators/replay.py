"""Replay of the snapshot at every scheduled run time, as a repeated run would have
produced it: for run ``t`` only bars fetched by ``t`` count, and the latest fetch
among those wins.

A cross product of runs and bars would be runs x bars rows. Instead each bar fetch
is turned into the interval of runs during which it is both *in effect* and still
*able to matter*, and is expanded over those runs only:

- in effect: from ``max(fetched_at, ts)`` until the bar's next fetch, and only while
  the bar lies in the run's lookback (5 dates for 15-minute bars, 10 for daily);
- able to matter: a snapshot reads only the newest two valid bars of each series
  (price, previous close, and whether a series is empty or has two bars). Once two
  newer bars that are valid in every fetch have appeared, an older bar can never
  be among the newest two again, so its interval ends there.

Each fetch therefore expands to a handful of runs (bars arrive every 15 minutes or
every day), the per-run groups hold a few bars, and the work grows with the bars
and the runs, not with their product. The cut is exact: a bar is dropped only
when two newer bars certainly outrank it for the rest of its lookback.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambista.functions import is_valid_price
from cambista.functions.ordering import key_seq, order_key
from cambista.operators.bars import (DAILY, DAILY_DAYS, INTERVAL_LENGTH, INTRADAY, INTRADAY_DAYS, as_utc, emit_buckets,
                                     lookback_bounds, valid_ticks)
from cambista.operators.snapshot import quotes_from_summary, series_quotes

RUN_STEP_MINUTES = 15
# Scheduled runs start at minute 7 of the hour and repeat every 15 minutes.
RUN_OFFSET_MINUTES = 7
RUNS_PER_DAY = 24 * 60 // RUN_STEP_MINUTES
_MICROS_PER_MINUTE = 60_000_000


def run_grid(first_date: dt.date, last_date: dt.date, step_minutes: int = RUN_STEP_MINUTES,
             offset_minutes: int = RUN_OFFSET_MINUTES) -> tuple[dt.datetime, int]:
    """First run instant and number of runs from ``first_date`` to ``last_date`` (UTC)."""
    first = dt.datetime.combine(first_date, dt.time(0, offset_minutes), tzinfo=dt.timezone.utc)
    per_day = 24 * 60 // step_minutes
    return first, ((last_date - first_date).days + 1) * per_day


def _run_index(ts: Column, first: dt.datetime, step_micros: int, ceil: bool) -> Column:
    offset = (F.unix_micros(ts) - F.lit(int(first.timestamp() * 1_000_000))) / F.lit(step_micros)
    return (F.ceil(offset) if ceil else F.floor(offset)).cast(T.LongType())


def effective_intervals(bars: DataFrame) -> DataFrame:
    """Each fetch's span of effect ``[start, end)`` within its lookback, plus the
    cut after which two newer always-valid bars outrank it.

    The fetches are clustered once on ``(symbol, interval, day)``. That one exchange
    serves the per-bar windows (the day is a function of ``ts``), the scan within
    each day and the day summary; only one row per series and day moves again.
    """
    key = Window.partitionBy("symbol", "interval", "day", "ts")
    by_fetch = key.orderBy("fetched_at", "seq")
    days = F.when(F.col("interval") == INTRADAY, F.lit(INTRADAY_DAYS)).otherwise(F.lit(DAILY_DAYS))
    lookback_end = F.to_timestamp(F.date_add(F.to_date("ts"), days))
    fetches = (bars.withColumn("day", F.to_date("ts")).repartition("symbol", "interval", "day")
               .withColumn("valid", is_valid_price(F.col("close")))
               .withColumn("start", F.greatest("fetched_at", "ts"))
               .withColumn("next_fetch", F.lead("fetched_at").over(by_fetch))
               .withColumn("end", F.least(F.coalesce("next_fetch", lookback_end), lookback_end))
               .withColumn("always_valid", F.min(F.col("valid").cast(T.IntegerType())).over(key) == 1)
               .withColumn("first_start", F.min("start").over(key)))
    spans = newer_pair_cut(fetches).filter("valid")
    return spans.withColumn("end", F.least("end", F.coalesce("cut", "end")))


def newer_pair_cut(rows: DataFrame) -> DataFrame:
    """Add ``cut`` to rows of bars ``(symbol, interval, ts)`` carrying the bar's
    ``always_valid`` and ``first_start`` (a bar may have several rows, one per
    fetch): with Y and Z the next two always-valid bars after the row's bar in its
    series, ``cut`` is the later of their ``first_start``, the instant from which
    both outrank it; null if there are fewer.

    A window over a whole series would hold a busy symbol's entire history in one
    task. The scan runs in two levels instead: within each UTC day of a series
    (bars lie on their interval's grid, so a day holds at most 96 bars), and for the
    hand-off between days over one row per series and day, which grows with the
    calendar and not with the rows.
    """
    series = ["symbol", "interval"]
    block = [*series, "day"]
    if "day" not in rows.columns:
        rows = rows.withColumn("day", F.to_date("ts"))
    av_start = F.when(F.col("always_valid"), F.col("first_start"))
    # Within the day, newest first, over strictly newer bars (a range on the bar
    # time, so other fetches of the same bar are outside it): the nearest newer
    # always-valid bar (Y) and the one after it (Z), when the day still holds them.
    newer_in_day = (Window.partitionBy(*block).orderBy(F.unix_micros("ts").desc())
                    .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("next_in_day", F.last(av_start, ignorenulls=True).over(newer_in_day))
    rows = rows.withColumn("yz", F.last(F.when(F.col("always_valid"), F.struct(
        F.col("first_start").alias("y"), F.col("next_in_day").alias("z"))), ignorenulls=True).over(newer_in_day))
    # Per day: its first two always-valid bars (f1, f2). Then, over the days of the
    # series newest first: the first always-valid bar after the day (after1), and the
    # first two after it (a1, a2) from the nearest later day that has one.
    bars_of_day = F.array_distinct(F.collect_list(F.when(F.col("always_valid"), F.struct("ts", "first_start"))))
    days = rows.groupBy(*block).agg(F.array_sort(bars_of_day).alias("f")).select(
        *block, F.try_element_at("f", F.lit(1))["first_start"].alias("f1"),
        F.try_element_at("f", F.lit(2))["first_start"].alias("f2"))
    later_days = Window.partitionBy(*series).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("after1", F.last("f1", ignorenulls=True).over(later_days))
    handoff = F.last(F.when(F.col("f1").isNotNull(), F.struct(
        F.col("f1").alias("a1"), F.coalesce(F.col("f2"), F.col("after1")).alias("a2"))),
        ignorenulls=True).over(later_days)
    days = days.withColumn("h", handoff).select(*block, F.col("h.a1").alias("a1"), F.col("h.a2").alias("a2"))
    rows = rows.join(days, block, "left")
    y = F.coalesce(F.col("yz.y"), F.col("a1"))
    z = F.when(F.col("yz").isNotNull(), F.coalesce(F.col("yz.z"), F.col("a1"))).otherwise(F.col("a2"))
    cut = F.when(y.isNotNull() & z.isNotNull(), F.greatest(y, z))
    return rows.withColumn("cut", cut).drop("next_in_day", "yz", "a1", "a2")


def replay_summary(bars: DataFrame, first: dt.datetime, n_runs: int, wanted: DataFrame | None = None) -> DataFrame:
    """Per symbol and run index ``k``: the bars able to matter at that run, as
    ``intraday`` and ``daily`` arrays ordered by time. ``wanted`` holds the ``k`` to
    compute, by default all.

    Spans move to the tasks of their symbol and day of runs before they expand to runs,
    so the shuffle carries spans, and the groups need no other one.
    """
    step = RUN_STEP_MINUTES * _MICROS_PER_MINUTE
    spans = effective_intervals(bars)
    lo = F.greatest(_run_index(F.col("start"), first, step, ceil=True), F.lit(0))
    hi = F.least(_run_index(F.col("end"), first, step, ceil=True) - 1, F.lit(n_runs - 1))
    known = spans.select("symbol", "interval", "ts", "close", lo.alias("lo"), hi.alias("hi")).filter("lo <= hi")
    days = F.sequence(F.floor(F.col("lo") / RUNS_PER_DAY), F.floor(F.col("hi") / RUNS_PER_DAY))
    spread = known.select("*", F.explode(days).alias("run_day")).repartition("symbol", "run_day")
    day_start = F.col("run_day") * RUNS_PER_DAY
    runs = spread.select("symbol", "run_day", "interval", "ts", "close", F.explode(F.sequence(
        F.greatest("lo", day_start), F.least(F.col("hi"), day_start + RUNS_PER_DAY - 1))).alias("k"))
    if wanted is not None:
        runs = runs.join(F.broadcast(wanted), "k", "left_semi")
    bar = F.struct("ts", "close")
    return runs.groupBy("symbol", "run_day", "k").agg(
        F.sort_array(F.collect_list(F.when(F.col("interval") == INTRADAY, bar))).alias("intraday"),
        F.sort_array(F.collect_list(F.when(F.col("interval") == DAILY, bar))).alias("daily")).drop("run_day")


def snapshot_replay(bars: DataFrame, catalog: DataFrame, first_date: dt.date, last_date: dt.date) -> DataFrame:
    """The snapshot of every catalog symbol at every scheduled run between the two
    dates, ok and error rows alike.

    ``bars`` are raw provider fetches (``symbol, interval, ts, seq, close,
    fetched_at``); exact repeats of a fetch give empty spans and drop out.
    """
    first, n_runs = run_grid(first_date, last_date)
    step = RUN_STEP_MINUTES * _MICROS_PER_MINUTE
    in_catalog = bars.join(catalog.select("symbol"), "symbol", "left_semi")
    summary = replay_summary(in_catalog, first, n_runs)
    runs = catalog.select("symbol", "name", "category", "ordinal",
                          F.explode(F.sequence(F.lit(0).cast(T.LongType()), F.lit(n_runs - 1).cast(T.LongType())))
                          .alias("k"))
    quotes = quotes_from_summary(runs, summary, on=("symbol", "k"))
    run_time = F.timestamp_micros(F.lit(int(first.timestamp() * 1_000_000)) + F.col("k") * F.lit(step))
    return quotes.select(run_time.alias("run_time"), "symbol", "price", "previous_close", "change", "change_pct",
                         "direction", "price_time", "status")


def tick_bar_versions(ticks: DataFrame, first: dt.datetime, n_runs: int) -> DataFrame:
    """The bars that ticks formed, one row per bar and run at which more of its ticks had arrived.

    A run sees the ticks that were both traded and received by then, so a late tick
    changes its bar only from the next run on. Each version holds the close of the
    bar's latest tick so far. The ticks are reduced to one row per quarter hour and
    run of arrival before anything else.
    """
    step = RUN_STEP_MINUTES * _MICROS_PER_MINUTE
    arrived = F.greatest(_run_index(F.greatest("ts", "received_at"), first, step, ceil=True), F.lit(0))
    key = order_key(F.col("ts"), F.col("seq"))
    seen = valid_ticks(ticks).withColumn("run", arrived).where(F.col("run") < n_runs)
    quarters = (seen.groupBy("symbol", "run", F.window("ts", INTERVAL_LENGTH[INTRADAY]).start.alias("ts"))
                .agg(F.max(key).alias("k"), F.max_by("close", key).alias("close")))
    bars = (quarters.select("symbol", "run", "k", "close", emit_buckets()).groupBy("symbol", "interval", "ts", "run")
            .agg(F.max("k").alias("k"), F.max_by("close", "k").alias("close")))
    so_far = Window.partitionBy("symbol", "interval", "ts").orderBy("run")
    latest = bars.select("symbol", "interval", "ts", "run", F.max(F.struct("k", "close")).over(so_far).alias("last"))
    run_time = F.timestamp_micros(F.lit(int(first.timestamp() * 1_000_000)) + F.col("run") * F.lit(step))
    return latest.select("symbol", "interval", "ts", key_seq(F.col("last.k")).alias("seq"), F.col("last.close").alias("close"),
                         run_time.alias("fetched_at"))


def quotes_from_ticks(ticks: DataFrame, catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """The ok quotes that each run in ``runs(run_time)`` would have made from the ticks received by then.

    Run times lie on the schedule. Only ticks that a lookback of these runs can reach
    are read, and only these runs are computed.
    """
    ends = runs.agg(F.unix_micros(F.min("run_time")), F.unix_micros(F.max("run_time"))).first()
    # Without runs there is nothing to compute; any span then gives an empty table.
    low, high = (dt.datetime.fromtimestamp((end or 0) // 1_000_000, dt.timezone.utc) for end in ends)
    step = RUN_STEP_MINUTES * _MICROS_PER_MINUTE
    reachable = ticks.where((F.col("ts") >= F.lit(lookback_bounds(low, DAILY_DAYS))) & (F.col("ts") <= F.lit(high)))
    n_runs = int((high - low).total_seconds()) // (RUN_STEP_MINUTES * 60) + 1
    known = reachable.join(catalog.select("symbol"), "symbol", "left_semi")
    wanted = runs.select(_run_index(F.col("run_time"), low, step, ceil=False).alias("k"))
    summary = replay_summary(tick_bar_versions(known, low, n_runs), low, n_runs, wanted)
    run_time = F.timestamp_micros(F.lit(int(low.timestamp() * 1_000_000)) + F.col("k") * F.lit(step))
    return series_quotes(summary.withColumn("run_time", run_time).join(catalog, "symbol"), ("symbol", "run_time"))


def replay_dates(bars: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC bar dates (one scalar aggregate)."""
    row = bars.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    return as_utc(row.lo).date(), as_utc(row.hi).date()
