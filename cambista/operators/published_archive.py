"""Checks and repairs of a published rate archive, given as a table of its files.

A date can be published twice, as a CSV file and as a JSON document with a content hash.
The audit lists what is wrong with a file; the restoration keeps, per date, the copy
that its published hash vouches for. Both read every file once and shuffle only digests
or, for the restoration, the rows that it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambista.functions import day_first
from cambista.operators import documents as D
from cambista.schemas import AVERAGE_MEASURES
from cambista.sources import published as P

MANIFEST = r"(?s)\A(?:(.*)/)?contable_meta\.json\z"
TEXTS = ["tipo", "moneda", "operacion"]


def _sections(rows: Column) -> dict[str, Column]:
    """The three sections of flat average-rate rows."""
    section = lambda tipo: F.filter(rows, lambda r: r["tipo"] == tipo)
    return {tipo: section(tipo) for tipo in D.SECTIONS}


def _flat_fields(rows: Column) -> Column:
    """Flat average-rate rows without the dates that their CSV form repeats on each line."""
    return F.transform(rows, lambda r: F.struct(*[r[c].alias(c) for c in (*TEXTS, *AVERAGE_MEASURES)]))


def _nested(doc: Column) -> dict[str, Column]:
    """A document's sections; a missing one is empty."""
    return {s: F.coalesce(doc[s], F.array()) for s in D.SECTIONS}


def _rows_digest(rows: Column, texts: list[str], numbers: list[str]) -> Column:
    """Equal for equal rows in equal order; an empty text equals a missing one."""
    fields = lambda r: [F.nullif(r[c], F.lit("")).alias(c) for c in texts] + [r[c] for c in numbers]
    return F.sha2(F.to_json(F.transform(rows, lambda r: F.struct(*fields(r))), {"ignoreNullFields": "false"}), 256)


def _accounting_findings(files: DataFrame) -> DataFrame:
    named = P.named_files(files, (P.ACCOUNTING,))
    read = named.withColumns({
        "doc": F.when(F.col("ext") == "json", P.json_document(F.col("content"), P.ACCOUNTING_DOCUMENT)),
        "lines": F.when(F.col("ext") == "csv", P.csv_rows(F.col("content"), P.ACCOUNTING_ROW))})
    data = F.coalesce(F.col("doc.data"), F.array())
    return read.select(
        "path", "site", "kind", "ext", "fecha_iso", F.sha2("content", 256).alias("text"),
        F.col("doc").isNotNull().alias("readable"),
        (~F.col("doc.hash").eqNullSafe(D.accounting_hash(F.col("doc.fecha_publicada"), data))).alias("bad_hash"),
        (~F.col("doc.rows").eqNullSafe(F.size(data))).alias("bad_count"),
        _rows_digest(F.coalesce("lines", data), ["pais", "moneda"], ["tc"]).alias("rows"))


def _average_findings(files: DataFrame) -> DataFrame:
    named = P.named_files(files, (P.AVERAGE,))
    read = named.withColumns({
        "doc": F.when(F.col("ext") == "json", P.json_document(F.col("content"), P.AVERAGE_DOCUMENT)),
        "lines": F.when(F.col("ext") == "csv", P.csv_rows(F.col("content"), P.AVERAGE_ROW))})
    sections = _nested(F.col("doc"))
    rows = F.when(F.col("ext") == "csv", _flat_fields(F.col("lines"))).otherwise(D.stacked_sections(sections))
    return read.select(
        "path", "site", "kind", "ext", "fecha_iso", F.sha2("content", 256).alias("text"),
        F.col("doc").isNotNull().alias("readable"),
        (~F.col("doc.hash").eqNullSafe(D.average_hash(F.col("doc.fecha_publicada"), sections))).alias("bad_hash"),
        F.lit(False).alias("bad_count"),
        _rows_digest(rows, TEXTS, AVERAGE_MEASURES).alias("rows"))


def published_archive_audit(files: DataFrame) -> DataFrame:
    """One row per file and problem of a published archive; a sound archive gives none.

    ``unreadable``: a document that isn't one complete JSON object (its hash, count and
    twin aren't checked). ``hash``: the stored hash isn't that of the content. ``rows``:
    the stored count isn't that of the rows. ``twin``: a dated document whose rows differ
    from the CSV file of its date, or that has none. ``stale``: a latest copy whose text
    isn't that of the newest dated file of its kind and extension.

    Rows and texts meet as digests. A site has at most four files per date, so its rows
    fit into one partition however many sites there are.
    """
    seen = _accounting_findings(files).unionByName(_average_findings(files)).repartition("site", "kind")
    date = Window.partitionBy("site", "kind", "fecha_iso")
    series = Window.partitionBy("site", "kind", "ext")
    seen = seen.withColumns({
        "csv": F.max(F.when(F.col("ext") == "csv", F.col("rows"))).over(date),
        "newest": F.max(F.when(F.col("fecha_iso").isNotNull(), F.struct("fecha_iso", "text"))).over(series)})
    document, dated = F.col("ext") == "json", F.col("fecha_iso").isNotNull()
    found = F.array(
        F.when(document & ~F.col("readable"), "unreadable"),
        F.when(document & F.col("readable") & F.col("bad_hash"), "hash"),
        F.when(document & F.col("readable") & F.col("bad_count"), "rows"),
        F.when(document & F.col("readable") & dated & ~F.col("rows").eqNullSafe(F.col("csv")), "twin"),
        F.when(~dated & ~F.col("text").eqNullSafe(F.col("newest.text")), "stale"))
    return seen.select("path", F.explode(F.array_compact(found)).alias("problem"))


def _chosen(copies: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Per date the copy that the published hash vouches for, else the CSV file.

    ``copies`` has one row per readable file: ``site, kind, fecha_iso, ext, stored`` (a
    document's hash), ``content`` and ``rows``.
    """
    copies = copies.withColumn("hash", F.sha2("content", 256))
    copy = F.struct("stored", "hash", "content", "rows")
    of = lambda ext: F.first(F.when(F.col("ext") == ext, copy), ignorenulls=True)
    dates = copies.groupBy("site", "kind", "fecha_iso").agg(of("json").alias("json"), of("csv").alias("csv"))
    published = F.col("json.stored")
    if manifest is not None:
        dates = dates.join(manifest, ["site", "fecha_iso"], "left")
        published = F.when(F.col("json").isNull(), F.col("manifest_hash")).otherwise(published)
    by_doc, by_csv = (F.coalesce(published == F.col(f"{c}.hash"), F.lit(False)) for c in ("json", "csv"))
    source = F.when(by_doc, "json").when(by_csv | F.col("csv").isNotNull(), "csv").otherwise("json")
    dates = dates.select("site", "kind", "fecha_iso", source.alias("source"), (by_doc | by_csv).alias("verified"), "json", "csv")
    trusted = F.when(F.col("source") == "json", F.col("json")).otherwise(F.col("csv"))
    return dates.withColumn("copy", trusted).select(
        "site", "kind", "fecha_iso", "source", "verified", "copy.hash", "copy.content", "copy.rows")


def restored_accounting(files: DataFrame) -> DataFrame:
    """The accounting dates of a published archive, each from its trusted copy, with its ``rows``.

    A date without a complete document is held against the manifest's hash if that names the date.
    """
    named = P.named_files(files, (P.ACCOUNTING,)).where("fecha_iso is not null")
    doc = F.when(F.col("ext") == "json", P.json_document(F.col("content"), P.ACCOUNTING_DOCUMENT))
    read = named.withColumn("doc", doc).where("ext = 'csv' or doc is not null").select(
        "site", "kind", "fecha_iso", "ext", F.col("doc.hash").alias("stored"),
        F.when(F.col("ext") == "csv", P.csv_rows(F.col("content"), P.ACCOUNTING_ROW))
        .otherwise(F.coalesce(F.col("doc.data"), F.array())).alias("rows"))
    manifest = files.where(F.col("path").rlike(MANIFEST)).select(
        F.regexp_extract("path", MANIFEST, 1).alias("site"),
        P.json_document(F.col("content"), P.ACCOUNTING_DOCUMENT).alias("doc"))
    manifest = manifest.select("site", "doc.fecha_iso", F.col("doc.hash").alias("manifest_hash"))
    text = D.accounting_text(day_first(F.col("fecha_iso")), F.col("rows"))
    return _chosen(read.withColumn("content", text), manifest)


def restored_average(files: DataFrame) -> DataFrame:
    """The average-rate dates of a published archive, each from its trusted copy, with its ``rows``."""
    named = P.named_files(files, (P.AVERAGE,)).where("fecha_iso is not null")
    doc = F.when(F.col("ext") == "json", P.json_document(F.col("content"), P.AVERAGE_DOCUMENT))
    read = named.withColumn("doc", doc).where("ext = 'csv' or doc is not null").select(
        "site", "kind", "fecha_iso", "ext", F.col("doc.hash").alias("stored"),
        F.when(F.col("ext") == "csv", _flat_fields(P.csv_rows(F.col("content"), P.AVERAGE_ROW)))
        .otherwise(D.stacked_sections(_nested(F.col("doc")))).alias("rows"))
    text = D.average_text(day_first(F.col("fecha_iso")), _sections(F.col("rows")))
    return _chosen(read.withColumn("content", text), None)
