"""Small inputs, made up for these tests, with the rows each job must return worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cambista import schemas
from cambista.operators import bars as B
from cambista.operators import rates as R

T0 = dt.datetime(2024, 3, 4, 14)
MON, TUE, THU, FRI, NEXT_MON = (dt.date(2024, 3, d) for d in (4, 5, 7, 8, 11))
ACCOUNTING = "feed string, fecha_iso date, pais string, moneda string, tc decimal(18,6)"
AVERAGE = "feed string, fecha_iso date, pos int, tipo string, moneda string, compra decimal(18,6), venta decimal(18,6), promedio_ponderado decimal(18,6)"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _ticks(spark, rows):
    data = [(symbol, T0 + dt.timedelta(minutes=m), seq, close, None, T0 + dt.timedelta(minutes=m + late)) for symbol, m, seq, close, late in rows]
    return spark.createDataFrame(data, schemas.PRICE_TICKS)


def test_late_ticks_that_move_a_close(spark):
    ticks = _ticks(spark, [
        ("A", 1, 1, "10", 0), ("A", 9, 2, "11", 61),  # moved by a late tick
        ("A", 16, 3, "12", 0), ("A", 17, 4, "13", 60),  # an hour exactly isn't late
        ("A", 31, 5, "14", 90),  # nothing came in time
        ("A", 46, 6, "15", 90), ("A", 47, 7, "16", 0),  # the late tick isn't the last trade
        ("A", 61, 8, "17", 0), ("A", 62, 9, "n/d", 90)])
    assert _rows(B.late_tick_bars(ticks.union(ticks))) == [
        ("A", T0, 10.0, 11.0), ("A", T0 + dt.timedelta(minutes=30), None, 14.0)]


def test_ticks_of_unknown_symbols(spark):
    ticks = _ticks(spark, [("A", 0, 1, "1", 0), ("X", 5, 2, "n/d", 0), ("X", 1, 3, "2", 0), ("a", 2, 4, "2", 0)])
    catalog = spark.createDataFrame([("A",)], "symbol string")
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    assert _rows(B.unknown_symbol_ticks(ticks.union(ticks), catalog)) == [("X", 2, minute(1), minute(5)), ("a", 1, minute(2), minute(2))]


def test_day_change_needs_the_previous_archived_date(spark):
    archive = spark.createDataFrame([
        ("f", MON, "P", "M", Decimal("2")), ("f", THU, "P", "M", Decimal("3")), ("f", FRI, "P", "M", Decimal("1.5")),
        ("f", MON, "Q", "M", Decimal("5")), ("f", FRI, "Q", "M", Decimal("6")),  # absent on Thursday
        ("f", THU, "R", "M", Decimal("0")), ("f", FRI, "R", "M", Decimal("1")),
        ("g", TUE, "P", "M", Decimal("9"))], ACCOUNTING)
    got = {(r.feed, r.fecha_iso, r.pais): (r.prev_date, r.prev_tc, r.change, r.change_pct) for r in R.rates_day_change(archive).collect()}
    assert got == {("f", THU, "P"): (MON, 2, 1, 50.0), ("f", FRI, "P"): (THU, 3, Decimal("-1.5"), -50.0), ("f", FRI, "R"): (THU, 0, 1, None)}


def test_missing_dates_are_weekdays_inside_the_span(spark):
    dates = spark.createDataFrame([("f", MON), ("f", MON), ("f", THU), ("f", NEXT_MON), ("g", TUE)], "feed string, fecha_iso date")
    assert _rows(R.rates_missing_dates(dates)) == [("f", TUE), ("f", dt.date(2024, 3, 6)), ("f", FRI)]


def test_the_newest_good_load_stands(spark):
    loads = spark.createDataFrame([(1, T0), (2, T0 + dt.timedelta(hours=1)), (3, T0 + dt.timedelta(hours=1)), (4, T0 + dt.timedelta(hours=9))],
                                  "load_id long, started_utc timestamp")
    good = spark.createDataFrame([(1, "f", MON, 40), (2, "f", MON, 39), (3, "f", MON, 38), (1, "f", TUE, 2)],
                                 "load_id long, feed string, fecha_iso date, n_rows long")
    assert _rows(R.rates_keep_last_good(loads, good)) == [("f", MON, 3, 38, 3), ("f", TUE, 1, 2, 1)]


def test_crossed_quotes_and_moves_of_the_fixing(spark):
    quote, desk = "oferta_demanda", "mercado_profesional"
    d = Decimal
    archive = spark.createDataFrame([
        ("f", MON, 1, quote, "E", d("4"), d("3"), None), ("f", MON, 2, quote, "F", d("3"), d("3"), None),
        ("f", MON, 3, quote, "G", None, d("3"), None), ("f", MON, 4, "mesa_bcr", "H", d("4"), d("3"), None),
        ("f", MON, 9, desk, "E", None, None, d("7")), ("f", MON, 8, desk, "E", None, None, d("4")),
        ("f", THU, 1, desk, "E", None, None, d("5")), ("f", FRI, 1, quote, "E", d("1"), d("2"), None)], AVERAGE)
    assert _rows(R.average_crossed_quotes(archive)) == [("f", MON, "E", d("4"), d("3"))]
    moves = {r.fecha_iso: (r.prev_date, r.tc_fix, r.prev_tc_fix, r.change, r.change_pct)
             for r in R.fixing_day_change(R.rates_fixing_series(archive)).collect()}
    assert moves == {THU: (MON, 5, 4, 1, 25.0), FRI: (THU, None, 5, None, None)}
