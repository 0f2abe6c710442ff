"""Rate typing, the standing load, documents and content hashes."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from cambista import schemas
from cambista.functions import shortest_number_text
from cambista.operators import documents as D
from cambista.operators import rates as R
from cambista.plans import rates as plans

ACC = "load_id long, feed string, fecha_publicada string, pais string, moneda string, tc string, " \
      "generated_utc timestamp, source_used string"


def _acc(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCOUNTING_RAW)


def test_accounting_hash_vector(spark):
    archive = spark.createDataFrame(
        [("f", dt.date(2024, 1, 5), "05/01/2024", "Alfa, República de", "Dólar Alfa", Decimal("3.5"), 1,
          1, dt.datetime(2024, 1, 5, 22), "primary"),
         ("f", dt.date(2024, 1, 5), "05/01/2024", "Beta", "Peso Beta", Decimal("0.000125"), 2,
          1, dt.datetime(2024, 1, 5, 22), "primary")],
        "feed string, fecha_iso date, fecha_publicada string, pais string, moneda string, tc decimal(18,6), "
        "pos int, load_id long, generated_utc timestamp, source_used string")
    doc = D.accounting_documents(archive).first()
    assert doc.hash == "55049ff98a0f6d575f7c0de2951ee4c2256ebe71568c245f06aef61614c53fa9"
    assert doc.rows == 2 and [r.pais for r in doc.data] == ["Alfa, República de", "Beta"]


def test_average_hash_vector_flatten_and_fixing(spark):
    usd = "Dólar de N.A."
    rows = [
        (1, "oferta_demanda", usd, None, "3.702", "3.707", None, None, None),
        (2, "oferta_demanda", "Euro", None, None, "4.1", None, None, None),
        (3, "mesa_bcr", usd, "VENTA", None, None, None, None, None),
        (4, "mesa_bcr", usd, "COMPRA", None, None, "3.703", "3.7", "3.704"),
        (5, "mercado_profesional", usd, None, None, None, "3.7041", None, None),
    ]
    archive = spark.createDataFrame(
        [("f", dt.date(2024, 1, 5), pos, "05/01/2024", tipo, mon, op,
          *[Decimal(v) if v is not None else None for v in vals], 7, dt.datetime(2024, 1, 5, 22))
         for pos, tipo, mon, op, *vals in rows],
        "feed string, fecha_iso date, pos int, fecha_publicada string, tipo string, moneda string, "
        "operacion string, compra decimal(18,6), venta decimal(18,6), promedio_ponderado decimal(18,6), "
        "minimo decimal(18,6), maximo decimal(18,6), load_id long, generated_utc timestamp")
    doc = D.average_documents(archive).first()
    assert doc.hash == "505a15cf898ee53322d569236bf84fe15d1748a2a5bcd82193acc6dee2cf4008"
    assert doc.tc_fix == Decimal("3.704100")
    nested = D.average_documents(archive).withColumn("load_id", F.lit(7).cast("long"))
    flat = D.average_flatten(nested, desk_currency=usd).orderBy("pos").collect()
    assert [r.tipo for r in flat] == ["oferta_demanda"] * 2 + ["mesa_bcr"] * 2 + ["mercado_profesional"]
    assert flat[2].moneda == usd and flat[2].promedio_ponderado is None


def test_shortest_number_text(spark):
    values = ["3.348", "0.000127", "1", "0.00008", "0.000099", "0.000001", "-2.5", "0", "12.345678"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "x decimal(18,6)")
    got = [r.t for r in df.select(shortest_number_text(F.col("x")).alias("t")).collect()]
    assert got == [repr(float(v)) for v in values]


def test_number_text_of_many_digits(spark):
    draw = random.Random(5)
    values = ["999999999999.999999", "123456789012.345678", "-100000000000.000001", "1000000000.1", "200000000000"]
    values += [f"{draw.randrange(10 ** 8, 10 ** draw.randrange(9, 13))}.{draw.randrange(10 ** 6):06d}" for _ in range(2000)]
    df = spark.createDataFrame([(v, Decimal(v)) for v in values], "v string, x decimal(18,6)")
    got = {r.v: r.t for r in df.select("v", shortest_number_text(F.col("x")).alias("t")).collect()}
    assert got == {v: repr(float(v)) for v in values}


def test_accounting_typing_and_reasons(spark):
    t = dt.datetime(2024, 1, 5, 22)
    raw = _acc(spark, [
        (1, "f", "05/01/2024", "A", "a", " 3.5 ", t, "primary"),
        (1, "f", "05/01/2024", "B", "b", "abc", t, "primary"),
        (1, "f", "05/01/2024", "C", "c", "3,5", t, "primary"),
        (1, "f", "05/01/2024", "D", "d", "", t, "primary"),
        (1, "f", "05/01/2024", "E", "e", "N.D.", t, "primary"),
        (1, "f", "05/01/2024", "F", "f", "8.1e-05", t, "primary"),
        (1, "f", "05/01/2024", "G", "g", "1.23e-05", t, "primary"),
        (1, "f", "05/01/2024", "H", "h", "100E-08", t, "primary"),
        (1, "f", "05/01/2024", "I", "i", "1.5e3", t, "primary"),
        (1, "f", "05/01/2024", "J", "j", "1e-30", t, "primary"),
        (2, "f", "31/02/2024", "A", "a", "3.5", t, "primary"),
        (3, "f", "2024-01-05", "A", "a", "3.5", t, "primary"),
    ])
    got = {(r.load_id, r.pais): (r.fecha_iso, r.tc, r.valid, r.reason)
           for r in R.accounting_normalize(raw).collect()}
    assert got[(1, "A")] == (dt.date(2024, 1, 5), Decimal("3.500000"), True, None)
    for key in [(1, "B"), (1, "C"), (1, "D"), (1, "E"), (1, "G"), (1, "J")]:
        assert got[key][2:] == (False, "bad_rate")
    assert [got[1, c][1] for c in "FHI"] == [Decimal("0.000081"), Decimal("0.000001"), Decimal("1500.000000")]
    assert {r.pais for r in R.accounting_archive(raw).collect()} == {"A"}  # the archive takes plain decimals only
    assert got[(2, "A")][2:] == (False, "bad_date") and got[(3, "A")][2:] == (False, "bad_date")


def test_republication_replaces_the_date_and_empty_load_changes_nothing(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 5, 22), dt.datetime(2024, 1, 6, 9), dt.datetime(2024, 1, 7, 9)
    raw = _acc(spark, [
        (1, "f", "05/01/2024", "A", "a", "3.5", t1, "primary"),
        (1, "f", "05/01/2024", "B", "b", "1.0", t1, "primary"),
        (2, "f", "05/01/2024", "A", "a", "3.6", t2, "fallback"),
        (3, "f", "05/01/2024", "A", "a", "N.D.", t3, "primary"),
    ])
    rows = R.accounting_archive(raw).collect()
    assert [(r.pais, r.tc, r.load_id, r.pos) for r in rows] == [("A", Decimal("3.600000"), 2, 1)]


def test_feeds_share_the_archive_folder_of_a_date(spark):
    t1, t2 = dt.datetime(2024, 1, 5, 22), dt.datetime(2024, 1, 6, 9)
    path = os.path.join(tempfile.mkdtemp(prefix="archive-"), "archive")
    first = _acc(spark, [(n, f"f{n}", day, "A", "a", "3.5", t1, "p")
                         for n in range(5) for day in ("04/01/2024", "05/01/2024")])
    plans.fold_archive(spark, path, first, R.ACCOUNTING)
    dates = ["fecha_iso=2024-01-04", "fecha_iso=2024-01-05"]
    assert sorted(x for x in os.listdir(path) if "=" in x) == dates
    untouched = os.listdir(os.path.join(path, dates[0]))
    # One feed publishes a date again; its load number also stands for another feed's rows there.
    plans.fold_archive(spark, path, _acc(spark, [(3, "f1", "05/01/2024", "B", "b", "3.6", t2, "p")]), R.ACCOUNTING)
    rows = plans.stored_archive(spark, path, plans.ACCOUNTING_ARCHIVE).where("fecha_iso = '2024-01-05'").collect()
    assert sorted((r.feed, r.pais, r.load_id) for r in rows) == [
        ("f0", "A", 0), ("f1", "B", 3), ("f2", "A", 2), ("f3", "A", 3), ("f4", "A", 4)]
    assert os.listdir(os.path.join(path, dates[0])) == untouched


def test_latest_keeps_only_the_newest_date(spark):
    t = dt.datetime(2024, 1, 5, 22)
    raw = _acc(spark, [
        (1, "f", "01/01/2024", "A", "a", "1.0", t, "p"),
        (1, "f", "01/01/2024", "B", "b", "2.0", t, "p"),
        (2, "f", "02/01/2024", "A", "a", "1.1", t, "p"),
    ])
    latest = R.rates_latest(R.accounting_archive(raw), ["feed", "fecha_iso", "pais"]).collect()
    assert [(r.fecha_iso, r.pais) for r in latest] == [(dt.date(2024, 1, 2), "A")]


def test_currency_coverage_lists_only_gaps_inside_each_span(spark):
    # Made-up archive: feed f has five dates; A is missing on two of them in a row,
    # B starts on the third date (nothing before its first date is reported), C is
    # present on every date, and feed g has a gap of one date for the same currency.
    d = [dt.date(2024, 1, day) for day in (2, 3, 4, 5, 8)]
    rows = [("f", x, "A", "a") for x in (d[0], d[3], d[4])]
    rows += [("f", x, "B", "b") for x in (d[2], d[4])]
    rows += [("f", x, "C", "c") for x in d]
    rows += [("g", x, "A", "a") for x in (d[0], d[2])] + [("g", d[1], "Z", "z")]
    archive = spark.createDataFrame(rows, "feed string, fecha_iso date, pais string, moneda string")
    got = sorted(tuple(r) for r in R.rates_currency_coverage(archive).collect())
    assert got == [
        ("f", "A", "a", d[1], d[0], d[3]),
        ("f", "A", "a", d[2], d[0], d[3]),
        ("f", "B", "b", d[3], d[2], d[4]),
        ("g", "A", "a", d[1], d[0], d[2]),
    ]
