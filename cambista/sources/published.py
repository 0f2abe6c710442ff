"""Published rate archives: folders with one file per date, next to ``latest`` copies,
manifests and status files.

The files come as a table ``(path, content)``, either landed as one or read from a
folder by :func:`files_in`. The content is parsed with column expressions, so a broken
file costs its own rows and nothing else. A date of a CSV file lives only in its name.
Text is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambista import schemas

ACCOUNTING, AVERAGE = "contable", "promedio"

ACCOUNTING_ROW = T.StructType([
    T.StructField("pais", T.StringType()), T.StructField("moneda", T.StringType()), T.StructField("tc", schemas.RATE)])
AVERAGE_ROW = T.StructType([
    T.StructField("fecha_iso", T.DateType()), T.StructField("fecha_publicada", T.StringType()),
    T.StructField("tipo", T.StringType()), T.StructField("moneda", T.StringType()),
    T.StructField("operacion", T.StringType()),
] + [T.StructField(m, schemas.RATE) for m in schemas.AVERAGE_MEASURES])
ACCOUNTING_DOCUMENT = T.StructType([
    T.StructField("fuente", T.StringType()), T.StructField("source_used", T.StringType()),
    T.StructField("fecha_publicada", T.StringType()), T.StructField("fecha_iso", T.DateType()),
    T.StructField("generado_utc", T.TimestampType()), T.StructField("rows", T.LongType()),
    T.StructField("hash", T.StringType()), T.StructField("data", T.ArrayType(ACCOUNTING_ROW)),
])
AVERAGE_DOCUMENT = T.StructType([
    T.StructField("schema", T.StringType()), T.StructField("source_url", T.StringType()),
    T.StructField("fecha_publicada", T.StringType()), T.StructField("fecha_iso", T.DateType()),
    T.StructField("generated_utc", T.TimestampType()), T.StructField("source_used", T.StringType()),
    T.StructField("hash", T.StringType()), T.StructField("tc_fix", schemas.RATE),
    T.StructField("oferta_demanda", T.ArrayType(schemas.OFERTA_DEMANDA)),
    T.StructField("mesa_bcr", T.ArrayType(schemas.MESA_BCR)),
    T.StructField("mercado_profesional", T.ArrayType(schemas.MERCADO_PROFESIONAL)),
])

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CSV_LINE = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """The text files of ``folder`` as a table ``(path, content)``."""
    return (spark.read.text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))


def named_files(files: DataFrame, kinds: tuple[str, ...] = (ACCOUNTING, AVERAGE)) -> DataFrame:
    """The data files of the given kinds: ``path, site, kind, ext, fecha_iso, content``.

    Their names are ``<kind>_<yyyy-MM-dd>`` or ``<kind>_latest`` with the extension csv or
    json; ``fecha_iso`` is null for latest copies. All other files are left out. ``site``
    is the path before the last ``/``.
    """
    name = r"(?s)\A(?:(.*)/)?(%s)_([0-9]{4}-[0-9]{2}-[0-9]{2}|latest)\.(csv|json)\z" % "|".join(kinds)
    part = lambda i: F.regexp_extract("path", name, i)
    return (files.where(F.col("path").rlike(name))
            .select("path", part(1).alias("site"), part(2).alias("kind"), part(4).alias("ext"),
                    F.try_to_date(part(3), "yyyy-MM-dd").alias("fecha_iso"), part(3).alias("_label"), "content")
            .where("fecha_iso is not null or _label = 'latest'").drop("_label"))


def dated_files(files: DataFrame, kind: str, ext: str) -> DataFrame:
    """The dated files of one kind and extension."""
    return named_files(files, (kind,)).where((F.col("ext") == ext) & F.col("fecha_iso").isNotNull())


def csv_rows(content: Column, row: T.StructType) -> Column:
    """The data lines of a CSV text as an array of ``row`` structs.

    The first line is the header, with or without a byte-order mark. Quotes around a field
    aren't part of it, a doubled quote inside one is a quote, and an empty field is null.
    A number that can't be read is null. Blank lines don't count.
    """
    as_text = ", ".join(f"`{f.name}` string" for f in row.fields)
    lines = F.filter(F.split(content, "\r?\n"), lambda line: line != "")
    data = F.slice(lines, F.lit(2), F.greatest(F.size(lines), F.lit(0)))
    fields = F.transform(data, lambda line: F.from_csv(line, as_text, _CSV_LINE))
    return F.transform(fields, lambda r: F.struct(
        *[F.nullif(r[f.name], F.lit("")).try_cast(f.dataType).alias(f.name) for f in row.fields]))


def json_document(content: Column, document: T.StructType) -> Column:
    """A JSON text as one struct, or null if it isn't exactly one complete JSON object."""
    alone = F.from_json(F.concat(F.lit("["), content, F.lit("]")), T.ArrayType(document), _STRICT_JSON)
    return F.when((F.size(alone) == 1) & content.rlike(r"(?s)\A\s*\{"), alone[0])


def _numbered(rows: DataFrame, array: Column, *keep: str) -> DataFrame:
    """One row per element of ``array``, numbered from 1 by ``pos``."""
    exploded = rows.select(*keep, F.posexplode(array).alias("_at", "_row"))
    return exploded.select(*keep, (F.col("_at") + 1).alias("pos"), "_row.*")


def accounting_scan_csv(files: DataFrame, kind: str = ACCOUNTING) -> DataFrame:
    """The dated accounting CSV files as one table of rates."""
    dated = dated_files(files, kind, "csv")
    return _numbered(dated, csv_rows(F.col("content"), ACCOUNTING_ROW), "site", "fecha_iso")


def accounting_scan_json(files: DataFrame, kind: str = ACCOUNTING) -> DataFrame:
    """The dated accounting documents as rate rows with their header's provenance.

    A document that is cut off gives no rows.
    """
    header = ["fecha_publicada", "source_used", "generado_utc", "hash"]
    docs = dated_files(files, kind, "json").select(
        "site", "fecha_iso", json_document(F.col("content"), ACCOUNTING_DOCUMENT).alias("doc"))
    docs = docs.select("site", "fecha_iso", *[F.col(f"doc.{c}") for c in header], F.col("doc.data"))
    return _numbered(docs, F.col("data"), "site", "fecha_iso", *header)


def average_scan_csv(files: DataFrame, kind: str = AVERAGE) -> DataFrame:
    """The dated average-rate CSV files as one table; rows without any measure stay."""
    dated = dated_files(files, kind, "csv").select("site", "content")
    rows = _numbered(dated, csv_rows(F.col("content"), AVERAGE_ROW), "site")
    return rows.select("site", "fecha_iso", "pos", *AVERAGE_ROW.fieldNames()[1:])


def average_scan_json(files: DataFrame, kind: str = AVERAGE) -> DataFrame:
    """The dated average-rate documents, nested as published; one that is cut off gives no row."""
    docs = dated_files(files, kind, "json").select(
        "site", "fecha_iso", json_document(F.col("content"), AVERAGE_DOCUMENT).alias("doc"))
    fields = [c for c in AVERAGE_DOCUMENT.fieldNames() if c != "fecha_iso"]
    return docs.where("doc is not null").select("site", "fecha_iso", *[F.col(f"doc.{c}") for c in fields])
