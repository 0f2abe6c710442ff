"""Exchange-rate jobs over the landed tables under ``base``: each is ``(spark, base) -> DataFrame``.

Jobs that publish write under a fresh run folder inside the shared folder named by
``spark.checkpoint.dir`` and return what they read back, so the result proves the
write. ``out`` overrides that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambista import schemas
from cambista.functions import parse_rate
from cambista.operators import documents as D
from cambista.operators import market_analysis as MA
from cambista.operators import rates as R
from cambista.session import cut_lineage, run_dir, use_utc
from cambista.sources.archive import CSV_WRITE, read_partitioned, write_partitioned
from cambista.sources.tables import path_exists, read_table

ACCOUNTING_ARCHIVE = T.StructType([
    T.StructField("fecha_publicada", T.StringType()), T.StructField("pais", T.StringType()),
    T.StructField("moneda", T.StringType()), T.StructField("tc", schemas.RATE),
    T.StructField("pos", T.IntegerType()), T.StructField("load_id", T.LongType()),
    T.StructField("generated_utc", T.TimestampType()), T.StructField("source_used", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("fecha_iso", T.DateType()),
])
ACCOUNTING_COLUMNS = ["feed", "fecha_iso", "fecha_publicada", "pais", "moneda", "tc", "pos", "load_id",
                      "generated_utc", "source_used"]

AVERAGE_ARCHIVE = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("fecha_publicada", T.StringType()),
    T.StructField("tipo", T.StringType()), T.StructField("moneda", T.StringType()),
    T.StructField("operacion", T.StringType()),
] + [T.StructField(m, schemas.RATE) for m in schemas.AVERAGE_MEASURES] + [
    T.StructField("load_id", T.LongType()), T.StructField("generated_utc", T.TimestampType()),
    T.StructField("feed", T.StringType()), T.StructField("fecha_iso", T.DateType()),
])
AVERAGE_COLUMNS = ["feed", "fecha_iso", "pos", "fecha_publicada", "tipo", "moneda", "operacion",
                   *schemas.AVERAGE_MEASURES, "load_id", "generated_utc"]

PUBLISHED_ACCOUNTING = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("pais", T.StringType()),
    T.StructField("moneda", T.StringType()), T.StructField("tc", schemas.RATE),
    T.StructField("feed", T.StringType()), T.StructField("fecha_iso", T.DateType()),
])

DATE_PARTITIONS = ["feed", "fecha_iso"]


def _raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def accounting_archive(spark: SparkSession, base: str) -> DataFrame:
    return R.accounting_archive(_raw(spark, base, "accounting_raw"))


def average_archive(spark: SparkSession, base: str) -> DataFrame:
    return R.average_archive(_raw(spark, base, "average_raw"))


# ---------------------------------------------------------------- typing and archive

def accounting_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every accounting row typed, with a validity flag and reason."""
    return R.accounting_normalize(_raw(spark, base, "accounting_raw"))


def average_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every average-rate row typed, with a validity flag and reason."""
    return R.average_normalize(_raw(spark, base, "average_raw"))


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    return R.rates_quarantine(_raw(spark, base, "accounting_raw"), _raw(spark, base, "average_raw"))


def rates_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Raw rows of both feeds that fail typing, stored in their own table and read back."""
    out = out or run_dir(spark, "rates_quarantine")
    quarantine(spark, base).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def stored_archive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    return read_partitioned(spark, path, schema) if path_exists(spark, path) else None


def _accounting_as_raw(archive: DataFrame) -> DataFrame:
    return archive.select("load_id", "feed", "fecha_publicada", "pais", "moneda",
                          F.col("tc").cast(T.StringType()).alias("tc"), "generated_utc", "source_used")


def _average_as_raw(archive: DataFrame) -> DataFrame:
    return archive.select("load_id", F.col("pos").alias("line_no"), "feed", "generated_utc", "fecha_publicada",
                          "tipo", "moneda", "operacion",
                          *[F.col(m).cast(T.StringType()).alias(m) for m in schemas.AVERAGE_MEASURES])


def fold_archive(spark: SparkSession, path: str, batch_raw: DataFrame, kind: str) -> None:
    """Fold one batch of raw rows of a feed kind into its stored archive.

    The archive has one folder per date, which all feeds share, so the number of files
    follows the calendar and not the number of feeds. A date that the batch brings is
    rewritten with the stored rows of its other feeds; other dates stay untouched.
    """
    build = R.accounting_archive if kind == R.ACCOUNTING else R.average_archive
    schema = ACCOUNTING_ARCHIVE if kind == R.ACCOUNTING else AVERAGE_ARCHIVE
    as_raw = _accounting_as_raw if kind == R.ACCOUNTING else _average_as_raw
    fresh = build(batch_raw)
    stored = stored_archive(spark, path, schema)
    if stored is not None:
        touched = [r.fecha_iso for r in fresh.select("fecha_iso").distinct().collect()]
        # A repeated batch brings its loads again, whole: their stored rows give way.
        again = batch_raw.select(F.col("feed").alias("_feed"), F.col("load_id").alias("_load_id")).distinct()
        competing = as_raw(stored.filter(F.col("fecha_iso").isin(touched)).join(
            again, F.col("feed").eqNullSafe(F.col("_feed")) & (F.col("load_id") == F.col("_load_id")), "left_anti"))
        # The result replaces files it was read from: cut the lineage before writing.
        fresh = cut_lineage(build(batch_raw.unionByName(competing)))
    # Only a stored result is cheap to test for rows; in a fresh folder an empty one does no harm.
    write_partitioned(fresh.select(*schema.fieldNames()), path, ["fecha_iso"], skip_empty=stored is not None)


def _ingest(spark: SparkSession, raw: DataFrame, kind: str, quarantined: DataFrame, schema: T.StructType,
            columns: list[str], out: str) -> DataFrame:
    # A stored date gives way to newer loads only; quarantined rows go to their own table.
    fold_archive(spark, f"{out}/archive", raw, kind)
    # A repeated run replaces the quarantined rows of the feeds it read.
    (quarantined.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed")
     .parquet(f"{out}/quarantine"))
    return read_partitioned(spark, f"{out}/archive", schema).select(*columns)


def accounting_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Type, quarantine and archive the accounting rows: one current publication per
    feed and date, written partitioned by date and read back."""
    out = out or run_dir(spark, "accounting_ingest")
    raw = _raw(spark, base, "accounting_raw")
    bad = R.accounting_quarantine(raw)
    return _ingest(spark, raw, R.ACCOUNTING, bad, ACCOUNTING_ARCHIVE, ACCOUNTING_COLUMNS, out)


def average_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Type, quarantine and archive the average-rate rows, as for the accounting feed."""
    out = out or run_dir(spark, "average_ingest")
    raw = _raw(spark, base, "average_raw")
    bad = R.average_quarantine(raw)
    return _ingest(spark, raw, R.AVERAGE, bad, AVERAGE_ARCHIVE, AVERAGE_COLUMNS, out)


def _good_loads(spark: SparkSession, base: str) -> DataFrame:
    return R.load_outcomes(_raw(spark, base, "accounting_raw"), _raw(spark, base, "average_raw"), parse_rate)


def rates_keep_last_good(spark: SparkSession, base: str) -> DataFrame:
    """The standing load per feed and date, and how many good loads it had."""
    return R.rates_keep_last_good(_raw(spark, base, "rate_loads"), _good_loads(spark, base))


def accounting_order(spark: SparkSession, base: str) -> DataFrame:
    """Position of each archived accounting row within its date."""
    return R.accounting_order(accounting_archive(spark, base))


def rates_latest(spark: SparkSession, base: str) -> DataFrame:
    """All rows of each accounting feed's newest archived date."""
    return R.rates_latest(accounting_archive(spark, base),
                          ["feed", "fecha_iso", "pais", "moneda", "tc", "pos"])


def rates_day_change(spark: SparkSession, base: str) -> DataFrame:
    """Day-over-day change of each accounting rate between archived dates."""
    return R.rates_day_change(accounting_archive(spark, base))


def rates_missing_dates(spark: SparkSession, base: str) -> DataFrame:
    """Weekdays without a publication per feed, between its first and last dates."""
    dates = (accounting_archive(spark, base).select("feed", "fecha_iso")
             .unionByName(average_archive(spark, base).select("feed", "fecha_iso")))
    return R.rates_missing_dates(dates)


def rates_currency_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Archived accounting dates on which a currency is absent within its listed span."""
    return R.rates_currency_coverage(accounting_archive(spark, base))


def accounting_rate_calendar(spark: SparkSession, base: str) -> DataFrame:
    """The accounting rate in force on every calendar day, for days without a publication too."""
    return R.accounting_rate_calendar(accounting_archive(spark, base))


def accounting_month_close(spark: SparkSession, base: str) -> DataFrame:
    """Month-end and average accounting rate of every currency."""
    return R.accounting_month_close(accounting_rate_calendar(spark, base))


def accounting_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Rates that a republication of their date added, removed or changed."""
    return R.accounting_restatements(_raw(spark, base, "accounting_raw"))


def rates_outages(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken spells of failed loads per feed, with their start and recovery."""
    return R.rates_outages(_raw(spark, base, "rate_loads"), _good_loads(spark, base))


def average_crossed_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Archived quotes whose buy rate exceeds the sell rate."""
    return R.average_crossed_quotes(average_archive(spark, base))


def rates_fixing_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily fixing rate per average feed over the archive."""
    return R.rates_fixing_series(average_archive(spark, base))


def fixing_market_gap(spark: SparkSession, base: str) -> DataFrame:
    """Each official fixing rate against the market's exchange rate of its day."""
    return MA.fixing_market_gap(rates_fixing_series(spark, base), _raw(spark, base, "price_bars"))


def _run_status(spark: SparkSession, base: str, kind: str, archive: DataFrame) -> DataFrame:
    """Outcome of the last load of each feed of one kind, from the archive that is being published."""
    loads = _raw(spark, base, "rate_loads").where(F.col("kind") == kind)
    none = archive.select("feed", "fecha_iso", F.lit(None).cast("string").alias("tipo")).where(F.lit(False))
    outcomes = R.load_outcomes(_raw(spark, base, "accounting_raw"), _raw(spark, base, "average_raw"))
    return R.rates_run_status(loads, outcomes, *((archive, none) if kind == R.ACCOUNTING else (none, archive)))


def rates_run_status(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of each feed's last load."""
    acc_raw, avg_raw = _raw(spark, base, "accounting_raw"), _raw(spark, base, "average_raw")
    return R.rates_run_status(_raw(spark, base, "rate_loads"), R.load_outcomes(acc_raw, avg_raw),
                              R.accounting_archive(acc_raw), R.average_archive(avg_raw))


# ---------------------------------------------------------------- documents

def accounting_documents(spark: SparkSession, base: str) -> DataFrame:
    return D.accounting_documents(accounting_archive(spark, base))


def average_documents(spark: SparkSession, base: str) -> DataFrame:
    return D.average_documents(average_archive(spark, base))


def _publish_files(docs: DataFrame, rows: DataFrame, out: str) -> None:
    """One CSV dataset (rows) and one JSON dataset (the document) per feed and date."""
    write_partitioned(rows, f"{out}/csv", DATE_PARTITIONS, fmt="csv")
    write_partitioned(docs, f"{out}/json", DATE_PARTITIONS, fmt="json")


def _latest_view(rows: DataFrame, out: str) -> None:
    # The latest view is a copy of each feed's newest date; it only ever moves forward
    # because it is recomputed from the whole archive.
    newest = R.rates_latest(rows, rows.columns)
    newest.write.mode("overwrite").partitionBy("feed").options(**CSV_WRITE).csv(f"{out}/latest")


def accounting_publish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish one accounting document per feed and date, with CSV and JSON datasets,
    the latest view, the manifest and the run status; return the documents."""
    out = out or run_dir(spark, "accounting_publish")
    # The archive feeds the documents and the row files; the documents are stored
    # once in the shared folder and every output reads them from there.
    archive = accounting_archive(spark, base).persist()
    try:
        docs = cut_lineage(D.accounting_documents(archive))
        rows = archive.select("feed", "fecha_iso", "pos", "pais", "moneda", "tc")
        _publish_files(docs, rows, out)
        _latest_view(rows, out)
        _run_status(spark, base, R.ACCOUNTING, archive).write.mode("overwrite").json(f"{out}/status")
    finally:
        archive.unpersist()
    D.accounting_manifest(docs).write.mode("overwrite").json(f"{out}/manifest")
    return docs


def accounting_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Header of each accounting feed's newest document."""
    return D.accounting_manifest(accounting_documents(spark, base))


def average_publish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish one versioned average-rate document per feed and date, with CSV and JSON
    datasets, the latest view and the run status; return the documents."""
    out = out or run_dir(spark, "average_publish")
    archive = average_archive(spark, base).persist()
    try:
        docs = cut_lineage(D.average_documents(archive))
        rows = archive.select("feed", "fecha_iso", "pos", "fecha_publicada", "tipo", "moneda", "operacion",
                              *schemas.AVERAGE_MEASURES)
        _publish_files(docs, rows, out)
        _latest_view(rows, out)
        _run_status(spark, base, R.AVERAGE, archive).write.mode("overwrite").json(f"{out}/status")
    finally:
        archive.unpersist()
    return docs


def rates_content_hash(spark: SparkSession, base: str) -> DataFrame:
    """Content hash of every archived publication of both feeds."""
    acc = accounting_documents(spark, base).select(F.lit(R.ACCOUNTING).alias("kind"), "feed", "fecha_iso", "hash")
    avg = average_documents(spark, base).select(F.lit(R.AVERAGE).alias("kind"), "feed", "fecha_iso", "hash")
    return acc.unionByName(avg)


def rates_publish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the accounting archive as CSV and JSON datasets per feed and date and
    return the rows read back from the CSV datasets."""
    out = out or run_dir(spark, "rates_publish")
    rows = accounting_archive(spark, base).select("feed", "fecha_iso", "pos", "pais", "moneda", "tc").persist()
    try:
        write_partitioned(rows, f"{out}/csv", DATE_PARTITIONS, fmt="csv", skip_empty=False)
        write_partitioned(rows, f"{out}/json", DATE_PARTITIONS, fmt="json", skip_empty=False)
    finally:
        rows.unpersist()
    back = read_partitioned(spark, f"{out}/csv", PUBLISHED_ACCOUNTING, fmt="csv")
    return back.select("feed", "fecha_iso", "pais", "moneda", "tc", "pos")


# ---------------------------------------------------------------- nested documents

def average_flatten(spark: SparkSession, base: str) -> DataFrame:
    """The nested average documents stacked into sparse rows."""
    return D.average_flatten(_raw(spark, base, "average_docs"))


def rates_fixing(spark: SparkSession, base: str) -> DataFrame:
    """Fixing rate of every nested average document."""
    return D.rates_fixing(_raw(spark, base, "average_docs"))


def twins_agree(spark: SparkSession, base: str) -> DataFrame:
    """Whether each nested document agrees with the text rows of its load."""
    docs = _raw(spark, base, "average_docs")
    raw = R.average_typed_rows(_raw(spark, base, "average_raw"))
    return D.twins_agree(docs, raw)


def fixing_day_change(spark: SparkSession, base: str) -> DataFrame:
    """Day-over-day move of the fixing rate per average feed over the archive."""
    return R.fixing_day_change(R.rates_fixing_series(average_archive(spark, base)))
