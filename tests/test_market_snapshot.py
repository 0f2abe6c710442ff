"""The flagship snapshot against its reference SQL, and its documented cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cambista.operators import snapshot as S
from cambista.plans import market as M


def _bars(spark, rows):
    return spark.createDataFrame(rows, "symbol string, interval string, ts timestamp, close double")


def _catalog(spark, symbols):
    return spark.createDataFrame([(s, s.lower(), None, i) for i, s in enumerate(symbols)],
                                 "symbol string, name string, category string, ordinal int")


def test_series_rules(spark):
    def t(d, h=0):
        return dt.datetime(2024, 1, d, h)

    rows = [
        # normal: intraday 101, 102; daily 90, 100, 105 -> price 102, previous 100
        ("N", "15m", t(5, 1), 101.0), ("N", "15m", t(5, 2), 102.0),
        ("N", "1d", t(3), 90.0), ("N", "1d", t(4), 100.0), ("N", "1d", t(5), 105.0),
        # daily fallback: 50, 40 -> price 40, previous 50
        ("D", "1d", t(4), 50.0), ("D", "1d", t(5), 40.0),
        # lone daily row: intraday 10, 11; daily 7 -> previous 10
        ("L", "15m", t(5, 1), 10.0), ("L", "15m", t(5, 2), 11.0), ("L", "1d", t(5), 7.0),
        # one row each -> previous null, flat
        ("O", "15m", t(5, 1), 5.0), ("O", "1d", t(5), 4.0),
        # zero previous: change and percent null, flat
        ("Z", "15m", t(5, 1), 3.0), ("Z", "1d", t(4), 0.0), ("Z", "1d", t(5), 3.0),
        # negative previous: -5 against -10 -> change 5, percent -50, up
        ("G", "15m", t(5, 1), -5.0), ("G", "1d", t(4), -10.0), ("G", "1d", t(5), -5.0),
        # tiny move: rounds to 0.0 but direction follows the unrounded change
        ("T", "15m", t(5, 1), 1.0000001), ("T", "1d", t(4), 1.0), ("T", "1d", t(5), 1.0),
        # rounding tie by exact binary value
        ("R", "15m", t(5, 1), 516.2674595),
    ]
    catalog = _catalog(spark, ["N", "D", "L", "O", "Z", "G", "T", "R", "E"])
    got = {r.symbol: r for r in S.market_snapshot(catalog, _bars(spark, rows)).collect()}
    assert (got["N"].price, got["N"].previous_close, got["N"].change, got["N"].direction) == (102.0, 100.0, 2.0, "up")
    assert (got["D"].price, got["D"].previous_close, got["D"].change_pct) == (40.0, 50.0, -20.0)
    assert (got["L"].price, got["L"].previous_close, got["L"].change_pct) == (11.0, 10.0, 10.0)
    assert (got["O"].previous_close, got["O"].change, got["O"].direction) == (None, None, "flat")
    assert (got["Z"].previous_close, got["Z"].change, got["Z"].change_pct, got["Z"].direction) == (0.0, None, None, "flat")
    assert (got["G"].change, got["G"].change_pct, got["G"].direction) == (5.0, -50.0, "up")
    assert (got["T"].price, got["T"].change, got["T"].direction) == (1.0, 0.0, "up")
    assert got["R"].price == 516.267459
    assert (got["E"].status, got["E"].error, got["E"].price) == ("error", "No price data returned.", None)
    assert got["N"].sparkline == [101.0, 102.0]


def test_sparkline_keeps_last_points(spark):
    rows = [("S", "15m", dt.datetime(2024, 1, 5) + dt.timedelta(minutes=15 * i), float(i + 1)) for i in range(40)]
    summary = S.series_summary(_bars(spark, rows))
    assert S.sparkline(summary).first().sparkline == [float(v) for v in range(9, 41)]
    short = S.series_summary(_bars(spark, rows[:3]))
    assert S.sparkline(short).first().sparkline == [1.0, 2.0, 3.0]


def test_flagship_plan_has_no_python_and_pushes_time_filter(spark, sf001):
    plan = M.market_snapshot(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "PushedFilters: [" in plan and "ts" in plan


def test_document_pages_cover_the_catalog_in_order(spark, sf001):
    quotes = M.market_snapshot(spark, sf001)
    whole = S.snapshot_document(quotes, "2026-03-29T23:59:59Z").first()
    pages = S.snapshot_document_pages(quotes, "2026-03-29T23:59:59Z", page_size=4).orderBy("page").collect()
    assert len(pages) > 1 and all(len(p.data) <= 4 for p in pages)
    assert [d for p in pages for d in p.data] == list(whole.data)
    assert {(p["count"], p.ok_count, p.error_count) for p in pages} == {(whole["count"], whole.ok_count, whole.error_count)}
