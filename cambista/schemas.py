"""Explicit schemas of the landed tables and of the published datasets.

Every read names its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATE = T.DecimalType(18, 6)

INSTRUMENT_LIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
])

PRICE_TICKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

PRICE_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

HISTORY_FIELDS = [
    T.StructField("snapshot_time_lima", T.StringType()),
    T.StructField("snapshot_time_utc", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("previous_close", T.DoubleType()),
    T.StructField("change", T.DoubleType()),
    T.StructField("change_pct", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("price_time", T.StringType()),
]

# The history file as stored: the published columns, no row number.
HISTORY = T.StructType(HISTORY_FIELDS)

# The landed history table: the file's rows with their position in the file.
SNAPSHOT_HISTORY = T.StructType([T.StructField("file_row", T.LongType())] + HISTORY_FIELDS)

RATE_LOADS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("requested_date", T.StringType()),
    T.StructField("started_utc", T.TimestampType()),
    T.StructField("rows_parsed", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("source_used", T.StringType()),
])

ACCOUNTING_RAW = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fecha_publicada", T.StringType()),
    T.StructField("pais", T.StringType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("tc", T.StringType()),
    T.StructField("generated_utc", T.TimestampType()),
    T.StructField("source_used", T.StringType()),
])

AVERAGE_MEASURES = ["compra", "venta", "promedio_ponderado", "minimo", "maximo"]

AVERAGE_RAW = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("feed", T.StringType()),
    T.StructField("generated_utc", T.TimestampType()),
    T.StructField("fecha_publicada", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("operacion", T.StringType()),
] + [T.StructField(m, T.StringType()) for m in AVERAGE_MEASURES])

OFERTA_DEMANDA = T.StructType([
    T.StructField("moneda", T.StringType()),
    T.StructField("compra", RATE),
    T.StructField("venta", RATE),
])
MESA_BCR = T.StructType([
    T.StructField("operacion", T.StringType()),
    T.StructField("promedio_ponderado", RATE),
    T.StructField("minimo", RATE),
    T.StructField("maximo", RATE),
])
MERCADO_PROFESIONAL = T.StructType([
    T.StructField("moneda", T.StringType()),
    T.StructField("promedio_ponderado", RATE),
])

AVERAGE_DOCS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("fecha_publicada", T.StringType()),
    T.StructField("fecha_iso", T.DateType()),
    T.StructField("generated_utc", T.TimestampType()),
    T.StructField("source_used", T.StringType()),
    T.StructField("oferta_demanda", T.ArrayType(OFERTA_DEMANDA)),
    T.StructField("mesa_bcr", T.ArrayType(MESA_BCR)),
    T.StructField("mercado_profesional", T.ArrayType(MERCADO_PROFESIONAL)),
])

BACKFILL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("overwrite", T.BooleanType()),
    T.StructField("requested_utc", T.TimestampType()),
])

BACKFILL_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("requested", T.DateType()),
    T.StructField("fecha_iso", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("tc_fix", RATE),
    T.StructField("error", T.StringType()),
])

PUBLISHED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

TABLES = {
    "instrument_list": INSTRUMENT_LIST,
    "price_ticks": PRICE_TICKS,
    "price_bars": PRICE_BARS,
    "snapshot_history": SNAPSHOT_HISTORY,
    "rate_loads": RATE_LOADS,
    "accounting_raw": ACCOUNTING_RAW,
    "average_raw": AVERAGE_RAW,
    "average_docs": AVERAGE_DOCS,
    "backfill_requests": BACKFILL_REQUESTS,
    "backfill_responses": BACKFILL_RESPONSES,
    "published_files": PUBLISHED_FILES,
}

# Published accounting rows (CSV twin) and the archive columns written per date.
ACCOUNTING_CSV = T.StructType([
    T.StructField("pais", T.StringType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("tc", RATE),
    T.StructField("pos", T.IntegerType()),
])

AVERAGE_CSV = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("fecha_publicada", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("operacion", T.StringType()),
] + [T.StructField(m, RATE) for m in AVERAGE_MEASURES])
