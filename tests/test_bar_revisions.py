"""Bars fetched again: which count as revised."""

from __future__ import annotations

import datetime as dt

from cambista.operators import bars as B

T = dt.datetime(2024, 3, 4)
NAN = float("nan")


def test_a_bar_is_revised_if_its_closes_differ(spark):
    closes = {"same": [1.0, 1.0], "changed": [1.0, 2.0], "lost": [1.0, None], "back": [1.0, 2.0, 1.0],
              "nulls": [None, None], "nans": [NAN, NAN], "to_nan": [1.0, NAN]}
    rows = [(symbol, "1d", T, seq, close, T + dt.timedelta(hours=seq)) for symbol, made in closes.items() for seq, close in enumerate(made)]
    bars = spark.createDataFrame(rows, "symbol string, interval string, ts timestamp, seq long, close double, fetched_at timestamp")
    got = {r.symbol: (r.n_fetches, r.first_close, repr(r.last_close)) for r in B.bar_revisions(bars.union(bars)).collect()}
    assert got == {"changed": (2, 1.0, "2.0"), "lost": (2, 1.0, "None"), "back": (3, 1.0, "1.0"), "to_nan": (2, 1.0, "nan")}
