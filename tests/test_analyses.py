"""Rate calendars, restatements, outages, daily history and comovement, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cambista import schemas
from cambista.operators import backfill as B
from cambista.operators import market_analysis as MA
from cambista.operators import rates as R

D = [dt.date(2024, 1, day) for day in range(1, 32)]
ARCHIVE = "feed string, fecha_iso date, pais string, moneda string, tc decimal(18,6), pos int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_rate_is_in_force_until_the_next_one(spark):
    # One name is respelled: decomposed, and with a non-breaking blank. Beta is published once.
    archive = spark.createDataFrame([
        ("f", D[4], "Ñandú", "peso", Decimal("1.5"), 1), ("f", D[4], "Beta", "peso", Decimal("7"), 2),
        ("f", D[7], "Ñandú ", " peso", Decimal("2.5"), 1), ("f", D[7], "Ñandú", "peso", Decimal("2.25"), 2)], ARCHIVE)
    calendar = R.accounting_rate_calendar(archive)
    assert _rows(calendar) == sorted([
        *[("f", D[4 + i], "Ñandú", "peso", Decimal("1.500000"), D[4], i) for i in range(3)],
        ("f", D[7], "Ñandú", "peso", Decimal("2.250000"), D[7], 0),
        *[("f", D[4 + i], "Beta", "peso", Decimal("7.000000"), D[4], i) for i in range(4)]], key=repr)
    close = {r.pais: r for r in R.accounting_month_close(calendar).collect()}["Ñandú"]
    assert (close.n_days, close.close_tc, close.rate_date, close.prev_close_tc, close.final) == (4, Decimal("2.25"), D[7], None, False)
    assert abs(close.avg_tc - (3 * 1.5 + 2.25) / 4) < 1e-12


def test_a_republication_adds_removes_and_changes(spark):
    def load(load_id, hour, **rates):
        return [(load_id, "f", "05/01/2024", pais, "x", tc, dt.datetime(2024, 1, 5, hour), "primary") for pais, tc in rates.items()]

    raw = spark.createDataFrame(load(9, 1, A="1.0", B="2.0", C="3.0") + load(3, 2, A="N.D.") + load(4, 3, A="1.00", B="2.5", D="4.0")
                                + load(5, 4, A="1.0", B="2.5", D="4.0"), schemas.ACCOUNTING_RAW)
    assert _rows(R.accounting_restatements(raw)) == [
        ("f", D[4], 4, "B", "x", 9, "changed", Decimal("2.000000"), Decimal("2.500000")),
        ("f", D[4], 4, "C", "x", 9, "removed", Decimal("3.000000"), None),
        ("f", D[4], 4, "D", "x", 9, "added", None, Decimal("4.000000"))]


def test_outages_lie_between_good_loads(spark):
    hours = [dt.datetime(2024, 1, 5, h) for h in range(7)]
    loads = spark.createDataFrame([("f", 10 + i, hours[i], e) for i, e in enumerate(["e0", None, "e2", "e3", None, None, "e6"])],
                                  "feed string, load_id long, started_utc timestamp, error string")
    good = spark.createDataFrame([(11,), (14,), (15,)], "load_id long")
    assert _rows(R.rates_outages(loads, good)) == [
        ("f", 10, hours[0], 1, "e0", None, hours[1]), ("f", 12, hours[2], 2, "e3", hours[1], hours[4]), ("f", 16, hours[6], 1, "e6", hours[5], None)]


def test_comovement_uses_common_days_only(spark):
    def bars(symbol, closes):
        return [(symbol, "1d", dt.datetime(2024, 1, day), i, close, dt.datetime(2024, 2, 1)) for i, (day, close) in enumerate(closes.items())]

    table = spark.createDataFrame(bars("REF", {1: 100.0, 2: 110.0, 3: 99.0, 5: 198.0}) + bars("TWICE", {1: 10.0, 2: 12.0, 3: 9.6, 4: 1.0, 5: 28.8})
                                  + bars("FLAT", {1: 5.0, 2: 5.0, 3: 5.0}) + bars("ONCE", {2: 5.0}),
                                  "symbol string, interval string, ts timestamp, seq long, close double, fetched_at timestamp")
    catalog = spark.createDataFrame([(s,) for s in ("REF", "TWICE", "FLAT", "ONCE", "NONE")], "symbol string")
    got = {r.symbol: (r.n, r.correlation and round(r.correlation, 9), r.beta and round(r.beta, 9))
           for r in MA.currency_comovement(table, catalog, "REF").collect()}
    assert got == {"TWICE": (3, 1.0, 2.0), "FLAT": (2, None, 0.0), "ONCE": (0, None, None), "NONE": (0, None, None)}


def test_open_dates_join_over_weekends_only(spark):
    # Friday 5 and Monday 8 are open, Wednesday 10 too; Thursday 11 was answered with another date.
    missing = spark.createDataFrame([("f", D[day - 1]) for day in (5, 8, 10, 11, 12)], "feed string, fecha_iso date")
    responses = spark.createDataFrame([(1, 1, "f", D[10], D[8], 9, None, None), (2, 1, "f", D[9], None, 0, None, None),
                                       (3, 1, "f", D[4], D[4], 9, None, "timeout")], schemas.BACKFILL_RESPONSES)
    assert _rows(B.backfill_plan(missing, responses)) == [("f", D[9], D[9], 1), ("f", D[11], D[11], 1), ("f", D[4], D[7], 2)]
