"""Scans, audit and restoration of published archives, against plain Python over the same files."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cambista.operators import published_archive as A
from cambista.plans import published
from cambista.sources import published as P

MEASURES = ["compra", "venta", "promedio_ponderado", "minimo", "maximo"]
FLAT = ["tipo", "moneda", "operacion", *MEASURES]
NAME = re.compile(r"(?:(.*)/)?(contable|promedio)_(\d{4}-\d\d-\d\d|latest)\.(csv|json)", re.S)
FILES = "path string, content string"
BOM = "\ufeff"


def _number(text):
    return None if text in ("", None) else Decimal(text)


def _document(text):
    try:
        doc = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _csv(text):
    return list(csv.DictReader(io.StringIO(text.removeprefix(BOM))))


def _flat(doc):
    rows = [dict(r, tipo="oferta_demanda") for r in doc["oferta_demanda"]]
    rows += [dict(r, tipo="mesa_bcr", moneda="Dólar Federado") for r in doc["mesa_bcr"]]
    return [[r.get(c) for c in FLAT] for r in rows + [dict(r, tipo="mercado_profesional") for r in doc["mercado_profesional"]]]


def _plain(value):
    return float(value) if isinstance(value, Decimal) else value


def _text(date, kind, rows):
    """The canonical text of an accounting date's or an average date's flat rows."""
    if kind == "contable":
        body = {"rows": [dict(zip(("pais", "moneda", "tc"), map(_plain, r))) for r in rows]}
    else:
        fields = {"oferta_demanda": ["moneda", "compra", "venta"], "mesa_bcr": ["operacion", *MEASURES[2:]],
                  "mercado_profesional": ["moneda", "promedio_ponderado"]}
        flat = [dict(zip(FLAT, map(_plain, r))) for r in rows]
        body = {s: [{c: r[c] for c in cs} for r in flat if r["tipo"] == s] for s, cs in fields.items()}
    return json.dumps({"fecha_publicada": date} | body, ensure_ascii=False, separators=(",", ":"))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _rows_of(kind, ext, text):
    """A file's rows, or None for a document that is no complete object."""
    if ext == "csv":
        columns = (["pais", "moneda"], ["tc"]) if kind == "contable" else (FLAT[:3], MEASURES)
        return [[r[c] or None for c in columns[0]] + [_number(r[c]) for c in columns[1]] for r in _csv(text)]
    doc = _document(text)
    if doc is None:
        return None
    return [[r["pais"], r["moneda"], r["tc"]] for r in doc["data"]] if kind == "contable" else _flat(doc)


def _named(files):
    return {path: NAME.fullmatch(path).groups() for path in files if NAME.fullmatch(path)}


def audit(files):
    found, named = set(), _named(files)
    for path, (site, kind, date, ext) in named.items():
        if date == "latest":
            dated = [(d, p) for p, (s, k, d, e) in named.items() if (s, k, e) == (site, kind, ext) and d != "latest"]
            if not dated or files[max(dated)[1]] != files[path]:
                found.add((path, "stale"))
        if ext == "csv":
            continue
        doc, rows = _document(files[path]), _rows_of(kind, ext, files[path])
        if doc is None:
            found.add((path, "unreadable"))
            continue
        if doc["hash"] != _sha(_text(doc["fecha_publicada"], kind, rows)):
            found.add((path, "hash"))
        if kind == "contable" and doc["rows"] != len(rows):
            found.add((path, "rows"))
        if date != "latest":
            twin = files.get(path.removesuffix("json") + "csv")
            blank = lambda table: [[x or None if isinstance(x, str) else x for x in r] for r in table]
            if twin is None or blank(_rows_of(kind, "csv", twin)) != blank(rows):
                found.add((path, "twin"))
    return found


def restore(files):
    out = {}
    for site, kind, date in {(s, k, d) for s, k, d, _ in _named(files).values() if d != "latest"}:
        folder = f"{site}/" if site is not None else ""
        texts, shown = {}, dt.date.fromisoformat(date).strftime("%d/%m/%Y")
        for ext in ("json", "csv"):
            text = files.get(f"{folder}{kind}_{date}.{ext}")
            if text is not None and (rows := _rows_of(kind, ext, text)) is not None:
                texts[ext] = _text(shown, kind, rows)
        if not texts:
            continue
        holder = files[f"{folder}{kind}_{date}.json"] if "json" in texts else None
        if holder is None and kind == "contable":
            manifest = _document(files.get(f"{folder}contable_meta.json", "")) or {}
            stored = manifest.get("hash") if manifest.get("fecha_iso") == date else None
        else:
            stored = _document(holder)["hash"] if holder else None
        source = next((e for e in ("json", "csv") if e in texts and stored == _sha(texts[e])), None)
        chosen = source or ("csv" if "csv" in texts else "json")
        out[site or "", kind, dt.date.fromisoformat(date)] = (chosen, source is not None, _sha(texts[chosen]), texts[chosen])
    return out


def _landed(base):
    table = pq.read_table(os.path.join(base, "published_files.parquet")).to_pydict()
    return dict(zip(table["path"], table["content"]))


@pytest.fixture(params=["sf0.01", "odd"])
def landed(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, _landed(base)


def test_scans_give_every_row_of_the_dated_files(spark, landed):
    base, files = landed
    want = {"csv": {}, "json": {}}
    for path, (site, kind, date, ext) in _named(files).items():
        if date != "latest" and (rows := _rows_of(kind, ext, files[path])) is not None:
            want[ext][site, kind, dt.date.fromisoformat(date)] = rows
    for kind, ext, scan in [("contable", "csv", published.accounting_scan_csv), ("contable", "json", published.accounting_scan_json),
                            ("promedio", "csv", published.average_scan_csv)]:
        columns = ["pais", "moneda", "tc"] if kind == "contable" else FLAT
        got = {(r.site, r.fecha_iso, r.pos): [r[c] for c in columns] for r in scan(spark, base).collect()}
        assert got == {(s, d, i): row for (s, k, d), rows in want[ext].items() if k == kind for i, row in enumerate(rows, 1)}
    docs = {(r.site, "promedio", r.fecha_iso): _flat(r.asDict(recursive=True)) for r in published.average_scan_json(spark, base).collect()}
    assert docs == {key: rows for key, rows in want["json"].items() if key[1] == "promedio"}


def test_audit_finds_what_plain_python_finds(spark, landed):
    base, files = landed
    got = [tuple(r) for r in published.published_archive_audit(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == audit(files)


def test_restored_dates_equal_plain_python_and_their_rows_are_stored(spark, landed, tmp_path):
    base, files = landed
    got = {(r.site, r.kind, r.fecha_iso): tuple(r)[3:] for r in published.published_archive_restore(spark, base, str(tmp_path / "out")).collect()}
    assert got == restore(files)
    for kind in ("contable", "promedio"):
        stored = spark.read.parquet(str(tmp_path / "out" / kind))
        assert {r.fecha_iso for r in stored.select("fecha_iso").distinct().collect()} == {d for _, k, d in got if k == kind}


# A made-up archive: two rates of one date, published in both forms.
ROWS = [["Alfa, República de", "Dólar Alfa", Decimal("3.5")], ["Beta\u00a0", "Peso \"B\"", Decimal("0.000081")]]
CSV = BOM + 'pais,moneda,tc\n"Alfa, República de",Dólar Alfa,3.5\nBeta\u00a0,"Peso ""B""",8.1e-05\n'


def _doc(data=ROWS, **changes):
    fields = {"fuente": "x", "source_used": "primary", "fecha_publicada": "05/01/2024", "fecha_iso": "2024-01-05",
              "generado_utc": "2024-01-05T22:00:00+00:00", "rows": len(data), "hash": _sha(_text("05/01/2024", "contable", data)),
              "data": [dict(zip(("pais", "moneda", "tc"), map(_plain, r))) for r in data]}
    return json.dumps(fields | changes, ensure_ascii=False, indent=2)


def _problems(spark, files):
    return {tuple(r) for r in A.published_archive_audit(spark.createDataFrame(list(files.items()), FILES)).collect()}


def test_a_sound_archive_has_no_problem_and_each_fault_is_named(spark):
    sound = {"s/contable_2024-01-05.csv": CSV, "s/contable_2024-01-05.json": _doc(), "s/contable_latest.csv": CSV,
             "s/contable_latest.json": _doc(), "s/contable_meta.json": "{}", "s/last_error.txt": "WARNING"}
    assert _problems(spark, sound) == set()
    document = "s/contable_2024-01-05.json"
    assert _problems(spark, sound | {document: _doc()[:-40]}) == {(document, "unreadable"), ("s/contable_latest.json", "stale")}
    assert _problems(spark, sound | {document: _doc() + " x"}) >= {(document, "unreadable")}
    assert _problems(spark, sound | {document: _doc(hash="0")}) == {(document, "hash"), ("s/contable_latest.json", "stale")}
    assert _problems(spark, sound | {document: _doc(rows=3)}) == {(document, "rows"), ("s/contable_latest.json", "stale")}
    assert _problems(spark, sound | {document: _doc(ROWS[::-1])}) == {(document, "twin"), ("s/contable_latest.json", "stale")}
    assert _problems(spark, {document: _doc()}) == {(document, "twin")}
    assert _problems(spark, sound | {"s/contable_2024-01-08.csv": CSV.replace("3.5", "3.6")}) == {("s/contable_latest.csv", "stale")}
    assert _problems(spark, {"s/contable_latest.csv": CSV}) == {("s/contable_latest.csv", "stale")}
    assert _problems(spark, {}) == set()


def test_the_copy_with_the_published_hash_is_restored(spark):
    edited = CSV.replace("3.5", "3.9")
    cases = [
        ({"csv": CSV, "json": _doc()}, ("json", True)),
        ({"csv": CSV, "json": _doc([[*ROWS[0][:2], Decimal("9")], ROWS[1]], hash=json.loads(_doc())["hash"])}, ("csv", True)),
        ({"csv": edited, "json": _doc(hash="0")}, ("csv", False)),
        ({"json": _doc(hash="0")}, ("json", False)),
        ({"csv": edited, "json": "{"}, ("csv", False)),
    ]
    files = [(f"{i}/contable_2024-01-05.{ext}", text) for i, (copies, _) in enumerate(cases) for ext, text in copies.items()]
    manifest = json.dumps({"fecha_iso": "2024-01-05", "hash": _sha(_text("05/01/2024", "contable", ROWS))})
    files += [("m/contable_2024-01-05.csv", CSV), ("m/contable_meta.json", manifest), ("n/contable_2024-01-05.json", "{")]
    got = {r.site: (r.source, r.verified) for r in A.restored_accounting(spark.createDataFrame(files, FILES)).collect()}
    assert got == {str(i): want for i, (_, want) in enumerate(cases)} | {"m": ("csv", True)}


def test_files_of_a_folder_scan_like_a_table(spark, tmp_path):
    for name, text in {"contable_2024-01-05.csv": CSV, "contable_2024-01-05.json": _doc(), "contable_latest.csv": CSV}.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    files = P.files_in(spark, str(tmp_path))
    for scan in (P.accounting_scan_csv, P.accounting_scan_json):
        assert [[r.pais, r.moneda, r.tc] for r in scan(files).orderBy("pos").collect()] == ROWS
