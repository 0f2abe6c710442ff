"""Published rate documents: one nested document per feed and date, its content hash,
the manifest of the newest document, and the flattening of nested documents.

The content hash is the lowercase hex SHA-256 of a canonical UTF-8 JSON text: no
spaces between tokens, non-ASCII unescaped, explicit nulls, keys in a fixed order
and rows in published order; numbers in the shortest form that reads back as the
same double. The text is built from Spark string functions inside each document,
so hashing runs where the data is. A document groups one date's rows, a few dozen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambista.functions import json_string, shortest_number_text
from cambista.schemas import AVERAGE_MEASURES, MERCADO_PROFESIONAL, MESA_BCR, OFERTA_DEMANDA, RATE

# Currency stamped on central-bank desk rows when a nested document is flattened.
DESK_CURRENCY = "Dólar Federado"
SECTIONS = ["oferta_demanda", "mesa_bcr", "mercado_profesional"]
SECTION_FIELDS = {
    "oferta_demanda": ["moneda", "compra", "venta"],
    "mesa_bcr": ["operacion", "promedio_ponderado", "minimo", "maximo"],
    "mercado_profesional": ["moneda", "promedio_ponderado"],
}
TEXT_FIELDS = {"pais", "moneda", "operacion"}


def _encode(name: str, value: Column) -> Column:
    if name in TEXT_FIELDS:
        return json_string(value)
    return F.coalesce(shortest_number_text(value), F.lit("null"))


def _obj(pairs: list[tuple[str, Column]]) -> Column:
    """A JSON object text from (key, encoded value) pairs, in order."""
    parts = []
    for i, (key, value) in enumerate(pairs):
        parts += [F.lit(("{" if i == 0 else ",") + f'"{key}":'), value]
    return F.concat(*parts, F.lit("}"))


def _records(items: Column, fields: list[str]) -> Column:
    """JSON array text of structs, keeping ``fields`` in order."""
    def encode(r: Column) -> Column:
        return _obj([(f, _encode(f, r[f])) for f in fields])
    return F.concat(F.lit("["), F.array_join(F.transform(items, encode), ","), F.lit("]"))


def accounting_text(fecha_publicada: Column, data: Column) -> Column:
    """Canonical text of an accounting publication: its rows go under the key ``rows``."""
    return _obj([("fecha_publicada", json_string(fecha_publicada)),
                 ("rows", _records(data, ["pais", "moneda", "tc"]))])


def accounting_hash(fecha_publicada: Column, data: Column) -> Column:
    """Hash of an accounting publication."""
    return F.sha2(accounting_text(fecha_publicada, data), 256)


def average_text(fecha_publicada: Column, sections: dict[str, Column]) -> Column:
    """Canonical text of an average-rate publication: its three sections in order."""
    pairs = [("fecha_publicada", json_string(fecha_publicada))]
    pairs += [(s, _records(sections[s], SECTION_FIELDS[s])) for s in SECTIONS]
    return _obj(pairs)


def average_hash(fecha_publicada: Column, sections: dict[str, Column]) -> Column:
    """Hash of an average-rate publication."""
    return F.sha2(average_text(fecha_publicada, sections), 256)


def accounting_documents(archive: DataFrame) -> DataFrame:
    """One document per ``(feed, fecha_iso)`` of the accounting archive: rows in
    ``pos`` order, their count, provenance of the standing load and the hash."""
    rows = F.array_sort(F.collect_list(F.struct("pos", "pais", "moneda", "tc")))
    docs = archive.groupBy("feed", "fecha_iso").agg(
        F.first("fecha_publicada").alias("fecha_publicada"),
        F.count("*").alias("rows"),
        F.max("generated_utc").alias("generado_utc"),
        F.first("source_used").alias("source_used"),
        rows.alias("ordered"))
    data = F.transform("ordered", lambda r: F.struct(r["pais"].alias("pais"), r["moneda"].alias("moneda"),
                                                      r["tc"].alias("tc")))
    return (docs.withColumn("data", data)
            .select("feed", "fecha_iso", "fecha_publicada", "rows",
                    accounting_hash(F.col("fecha_publicada"), F.col("data")).alias("hash"),
                    "generado_utc", "source_used", "data"))


def accounting_manifest(documents: DataFrame) -> DataFrame:
    """Per feed, the header of its newest document, without the rows."""
    header = ["fecha_iso", "fecha_publicada", "rows", "hash", "generado_utc", "source_used"]
    newest = documents.groupBy("feed").agg(F.max(F.struct(*header)).alias("h"))
    return newest.select("feed", *[F.col(f"h.{c}").alias(c) for c in header])


def _section(rows: Column, tipo: str, struct_type: T.StructType) -> Column:
    picked = F.filter(rows, lambda r: r["tipo"] == tipo)
    return F.transform(picked, lambda r: F.struct(
        *[r[f.name].cast(f.dataType).alias(f.name) for f in struct_type.fields]))


def average_documents(archive: DataFrame) -> DataFrame:
    """One versioned document per ``(feed, fecha_iso)`` of the average archive: the
    three sections in ``pos`` order, the fixing rate (first professional-market
    weighted average) and the hash."""
    row = F.struct("pos", "tipo", "moneda", "operacion", *AVERAGE_MEASURES)
    docs = archive.groupBy("feed", "fecha_iso").agg(
        F.first("fecha_publicada").alias("fecha_publicada"),
        F.max("generated_utc").alias("generated_utc"),
        F.array_sort(F.collect_list(row)).alias("ordered"))
    sections = {
        "oferta_demanda": _section(F.col("ordered"), "oferta_demanda", OFERTA_DEMANDA),
        "mesa_bcr": _section(F.col("ordered"), "mesa_bcr", MESA_BCR),
        "mercado_profesional": _section(F.col("ordered"), "mercado_profesional", MERCADO_PROFESIONAL),
    }
    docs = docs.withColumns(sections)
    cols = {s: F.col(s) for s in SECTIONS}
    return docs.select(
        "feed", "fecha_iso", "fecha_publicada",
        average_hash(F.col("fecha_publicada"), cols).alias("hash"),
        fixing_of(F.col("mercado_profesional")).alias("tc_fix"),
        "generated_utc", *SECTIONS)


def fixing_of(mercado_profesional: Column) -> Column:
    """The fixing rate: weighted average of the first professional-market element."""
    return F.try_element_at(mercado_profesional, F.lit(1))["promedio_ponderado"].cast(RATE)


def rates_fixing(docs: DataFrame) -> DataFrame:
    """Fixing rate of every nested document."""
    return docs.select("load_id", "feed", "fecha_iso", fixing_of(F.col("mercado_profesional")).alias("tc_fix"))


FLAT_ROW = T.StructType([
    T.StructField("tipo", T.StringType()), T.StructField("moneda", T.StringType()),
    T.StructField("operacion", T.StringType()),
] + [T.StructField(m, RATE) for m in AVERAGE_MEASURES])


def _flat(tipo: str, fields: dict[str, Column]) -> Column:
    cols = [F.lit(tipo).alias("tipo")]
    for f in FLAT_ROW.fields[1:]:
        cols.append((fields.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name))
    return F.struct(*cols)


def stacked_sections(sections: dict[str, Column], desk_currency: str = DESK_CURRENCY) -> Column:
    """A document's three sections as one array of sparse rows tagged by ``tipo``.

    Desk rows get ``desk_currency``; fields a section lacks are null; all-null rows stay.
    """
    od = F.transform(sections["oferta_demanda"], lambda r: _flat("oferta_demanda", {
        "moneda": r["moneda"], "compra": r["compra"], "venta": r["venta"]}))
    mb = F.transform(sections["mesa_bcr"], lambda r: _flat("mesa_bcr", {
        "moneda": F.lit(desk_currency), "operacion": r["operacion"],
        "promedio_ponderado": r["promedio_ponderado"], "minimo": r["minimo"], "maximo": r["maximo"]}))
    mp = F.transform(sections["mercado_profesional"], lambda r: _flat("mercado_profesional", {
        "moneda": r["moneda"], "promedio_ponderado": r["promedio_ponderado"]}))
    return F.concat(od, mb, mp)


def average_flatten(docs: DataFrame, desk_currency: str = DESK_CURRENCY) -> DataFrame:
    """Stack a nested document's sections into one sparse table; ``pos`` runs from 1
    across the sections in order."""
    rows = stacked_sections({s: F.col(s) for s in SECTIONS}, desk_currency)
    stacked = docs.select("load_id", F.posexplode(rows).alias("p", "r"))
    return stacked.select("load_id", (F.col("p") + 1).cast(T.IntegerType()).alias("pos"), "r.*")


def twins_agree(docs: DataFrame, typed_raw: DataFrame, desk_currency: str = DESK_CURRENCY) -> DataFrame:
    """Per nested document, whether it agrees with the text rows of the same load.

    ``typed_raw`` holds the typed raw rows (``load_id, line_no, tipo, moneda,
    operacion`` and the five measures). Rows meet on ``(load_id, pos = line_no)``; a
    position present on one side only, or differing in any field (null equals
    null), counts in ``n_diff``.
    """
    flat = average_flatten(docs, desk_currency)
    doc_ids = docs.select("load_id")
    raw = typed_raw.join(doc_ids, "load_id", "left_semi").withColumnRenamed("line_no", "pos")
    fields = ["tipo", "moneda", "operacion"] + AVERAGE_MEASURES
    d = flat.select("load_id", "pos", *[F.col(c).alias(f"d_{c}") for c in fields], F.lit(1).alias("in_doc"))
    r = raw.select("load_id", "pos", *[F.col(c).alias(f"r_{c}") for c in fields], F.lit(1).alias("in_raw"))
    both = d.join(r, ["load_id", "pos"], "full")
    same = F.lit(True)
    for c in fields:
        same = same & F.col(f"d_{c}").eqNullSafe(F.col(f"r_{c}"))
    differs = F.col("in_doc").isNull() | F.col("in_raw").isNull() | ~same
    agg = both.groupBy("load_id").agg(F.count("in_doc").alias("n_doc"), F.count("in_raw").alias("n_raw"),
                                      F.count_if(differs).alias("n_diff"))
    counts = doc_ids.join(agg, "load_id", "left").fillna(0, ["n_doc", "n_raw", "n_diff"])
    return counts.select("load_id", "n_doc", "n_raw", "n_diff", (F.col("n_diff") == 0).alias("agree"))


def verify_hashes(docs: DataFrame, kind: str) -> DataFrame:
    """Audit stored hashes of scanned documents: one row per document with the stored
    and recomputed hash and whether they agree. ``kind`` is ``accounting`` (rows in
    ``data``) or ``average`` (the three sections)."""
    if kind == "accounting":
        mine = accounting_hash(F.col("fecha_publicada"), F.col("data"))
    else:
        mine = average_hash(F.col("fecha_publicada"), {s: F.col(s) for s in SECTIONS})
    return docs.select("fecha_iso", "fecha_publicada", F.col("hash").alias("stored_hash"),
                       mine.alias("content_hash"), (F.col("hash") == mine).alias("agree"))
