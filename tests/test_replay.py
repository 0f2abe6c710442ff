"""The run-by-run replay against a brute-force snapshot recomputed at each run."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cambista.operators import bars as B
from cambista.operators import replay as RP
from cambista.operators import snapshot as S
from cambista.plans import market as M

COLS = ["symbol", "price", "previous_close", "change", "change_pct", "direction", "price_time", "status"]


def brute_force(bars, catalog, run_time):
    seen = bars.filter(F.col("fetched_at") <= F.lit(run_time))
    kept = B.bars_lookback(seen, catalog, run_time)
    return S.market_snapshot(catalog, kept).select(*COLS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replay_equals_brute_force_on_landed_bars(spark, sf001):
    replay = M.snapshot_replay(spark, sf001).persist()
    bars = M.read_table(spark, sf001, "price_bars")
    catalog = M.instrument_catalog(spark, sf001)
    first, n_runs = RP.run_grid(*RP.replay_dates(bars))
    assert replay.count() == catalog.count() * n_runs
    rng = random.Random(7)
    picks = [n_runs - 1, n_runs - 200, 0, 5] + rng.sample(range(n_runs), 4)
    for k in picks:
        t = first + dt.timedelta(minutes=15 * k)
        got = replay.filter(F.col("run_time") == F.lit(t)).select(*COLS)
        assert _rows(got) == _rows(brute_force(bars, catalog, t)), t


def test_replay_equals_brute_force_with_revisions_and_gaps(spark):
    # Made-up series: revisions (one to NaN), repeated fetches and a gap in the bars.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows, seq = [], 0
    for day in range(6):
        for q in range(0, 96, 8):
            ts = base + dt.timedelta(days=day, minutes=15 * q)
            if day == 3 and q < 40:
                continue
            seq += 1
            fetched = ts + dt.timedelta(minutes=16)
            rows.append(("A", "15m", ts, seq, 10.0 + day + q / 100, fetched))
            if q % 24 == 0:
                seq += 1
                close = float("nan") if q == 24 else 20.0 + q
                rows.append(("A", "15m", ts, seq, close, fetched + dt.timedelta(hours=5)))
            if q == 48:
                rows.append(rows[-1])
        ts = base + dt.timedelta(days=day)
        seq += 1
        rows.append(("A", "1d", ts, seq, 100.0 + day, ts + dt.timedelta(days=1, minutes=5)))
    bars = spark.createDataFrame(rows, "symbol string, interval string, ts timestamp, seq long, close double, "
                                       "fetched_at timestamp")
    catalog = spark.createDataFrame([("A", "a", None, 0), ("Z", "z", None, 1)],
                                    "symbol string, name string, category string, ordinal int")
    first_date, last_date = dt.date(2024, 1, 1), dt.date(2024, 1, 6)
    replay = RP.snapshot_replay(bars, catalog, first_date, last_date).persist()
    first, n_runs = RP.run_grid(first_date, last_date)
    for k in range(0, n_runs, 7):
        t = first + dt.timedelta(minutes=15 * k)
        got = replay.filter(F.col("run_time") == F.lit(t)).select(*COLS)
        assert _rows(got) == _rows(brute_force(bars, catalog, t)), t


def test_newer_pair_cut_equals_next_two_always_valid_bars(spark):
    # Made-up bars: three series over ten days, with days that have no or one
    # always-valid bar, so the next two often lie days later.
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for symbol, interval in [("A", "15m"), ("A", "1d"), ("B", "15m")]:
        for day in range(10):
            quarters = [0] if interval == "1d" else sorted(rng.sample(range(96), rng.choice([0, 1, 2, 5])))
            for q in quarters:
                ts = base + dt.timedelta(days=day, minutes=15 * q)
                start = ts + dt.timedelta(minutes=rng.randint(0, 3000))
                rows.append((symbol, interval, ts, rng.random() < 0.6, start))
    # Every third bar comes as two rows, as a bar fetched twice does.
    fetched = rows + rows[::3]
    keys = spark.createDataFrame(fetched, "symbol string, interval string, ts timestamp, always_valid boolean, "
                                          "first_start timestamp")
    out = RP.newer_pair_cut(keys).collect()
    assert len(out) == len(fetched)
    got = {}
    for r in out:
        assert got.setdefault((r.symbol, r.interval, r.ts), r.cut) == r.cut
    assert len(got) == len(rows)
    for symbol, interval, ts, _, _ in rows:
        newer = sorted((t, s) for sym, iv, t, av, s in rows if (sym, iv) == (symbol, interval) and t > ts and av)
        want = max(newer[0][1], newer[1][1]) if len(newer) >= 2 else None
        assert got[(symbol, interval, ts.replace(tzinfo=None))] == (want and want.replace(tzinfo=None)), (symbol, ts)
