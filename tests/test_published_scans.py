"""Scans of the published archive layout over files the test writes."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from cambista.operators import documents as D
from cambista.sources import published as P

BOM = "\ufeff"


def _folder():
    # Made-up publications in the published file layout, with the clutter a folder holds.
    root = tempfile.mkdtemp(prefix="published-")
    csv_rows = 'pais,moneda,tc\n"Alfa, República de",Dólar Alfa,3.5\nBeta,Peso Beta ,0.000125\n'
    with open(os.path.join(root, "acc_2024-01-05.csv"), "w", encoding="utf-8") as f:
        f.write(BOM + csv_rows)
    with open(os.path.join(root, "acc_latest.csv"), "w", encoding="utf-8") as f:
        f.write(BOM + csv_rows)
    doc = {"fuente": "x", "source_used": "primary", "fecha_publicada": "05/01/2024", "fecha_iso": "2024-01-05",
           "generado_utc": "2024-01-05T22:00:00+00:00", "rows": 2, "hash": "h",
           "data": [{"pais": "Alfa, República de", "moneda": "Dólar Alfa", "tc": 3.5},
                    {"pais": "Beta", "moneda": "Peso Beta ", "tc": 0.000125}]}
    with open(os.path.join(root, "acc_2024-01-05.json"), "w", encoding="utf-8") as f:
        json.dump(doc, f, ensure_ascii=False, indent=2)
    with open(os.path.join(root, "acc_meta.json"), "w", encoding="utf-8") as f:
        json.dump({"fuente": "x"}, f)
    avg = ("fecha_iso,fecha_publicada,tipo,moneda,operacion,compra,venta,promedio_ponderado,minimo,maximo\n"
           "2024-01-05,05/01/2024,oferta_demanda,Euro,,,4.1,,,\n"
           "2024-01-05,05/01/2024,mesa_bcr,Dólar,VENTA,,,,,\n")
    with open(os.path.join(root, "avg_2024-01-05.csv"), "w", encoding="utf-8") as f:
        f.write(BOM + avg)
    with open(os.path.join(root, "avg_status.json"), "w", encoding="utf-8") as f:
        json.dump({"ok": True}, f)
    return root


def test_accounting_twins_agree_and_skip_latest(spark):
    files = P.files_in(spark, _folder())
    rows = P.accounting_scan_csv(files, "acc").orderBy("pais").collect()
    assert [(r.fecha_iso, r.pais, r.moneda, r.tc) for r in rows] == [
        (dt.date(2024, 1, 5), "Alfa, República de", "Dólar Alfa", Decimal("3.500000")),
        (dt.date(2024, 1, 5), "Beta", "Peso Beta ", Decimal("0.000125"))]
    docs = P.accounting_scan_json(files, "acc").orderBy("pais").collect()
    assert [(r.pais, r.moneda, r.tc) for r in docs] == [(r.pais, r.moneda, r.tc) for r in rows]


def test_average_csv_blanks_are_null(spark):
    rows = P.average_scan_csv(P.files_in(spark, _folder()), "avg").orderBy("tipo").collect()
    assert rows[0].tipo == "mesa_bcr" and rows[0].operacion == "VENTA" and rows[0].compra is None
    assert rows[1].venta == Decimal("4.100000") and rows[1].compra is None


def test_scanned_rows_hash_like_the_published_vector(spark):
    rows = P.accounting_scan_csv(P.files_in(spark, _folder()), "acc")
    archive = rows.selectExpr("'f' as feed", "fecha_iso", "'05/01/2024' as fecha_publicada",
                              "pais", "replace(moneda, 'Beta ', 'Beta') as moneda", "tc",
                              "row_number() over (order by pais, moneda) as pos", "1L as load_id",
                              "timestamp'2024-01-05 22:00:00' as generated_utc", "'p' as source_used")
    doc = D.accounting_documents(archive).first()
    assert doc.hash == "55049ff98a0f6d575f7c0de2951ee4c2256ebe71568c245f06aef61614c53fa9"


def test_hash_audit_flags_a_wrong_stored_hash(spark):
    from pyspark.sql import functions as F

    files = P.dated_files(P.files_in(spark, _folder()), "acc", "json")
    docs = files.select(P.json_document(F.col("content"), P.ACCOUNTING_DOCUMENT).alias("doc")).select("doc.*")
    audit = D.verify_hashes(docs, "accounting").first()
    assert audit.stored_hash == "h" and not audit.agree
    fixed = docs.withColumn("hash", F.lit("55049ff98a0f6d575f7c0de2951ee4c2256ebe71568c245f06aef61614c53fa9"))
    trimmed = fixed.withColumn("data", F.transform("data", lambda r: r.withField("moneda", F.rtrim(r["moneda"]))))
    assert D.verify_hashes(trimmed, "accounting").first().agree
