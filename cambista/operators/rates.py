"""Official exchange-rate publications: typing, quarantine, the current load per date,
the archive, and analyses over it.

Two feeds share the shape: *accounting* rates (one rate per country and currency)
and *average* rates (buy/sell quotes, central-bank desk rows and one
professional-market row). Text columns are carried byte for byte, because the
published content hash covers them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambista.functions import clean_name, day_first, parse_day_first, parse_plain_decimal, parse_rate
from cambista.schemas import AVERAGE_MEASURES

ACCOUNTING = "accounting"
AVERAGE = "average"
SECTIONS = ["oferta_demanda", "mesa_bcr", "mercado_profesional"]

# Run-status message formats of the publication feeds (values as published).
STATUS_OK_PREFIX = "OK | source="
STATUS_WARNING = "WARNING: No se pudo actualizar hoy. Se conserva data previa. Detalle: "
STATUS_NO_ROWS = "No se parsearon filas de TC"


# ---------------------------------------------------------------- typing

def _typed_accounting(raw: DataFrame, rate: Callable[[Column], Column] = parse_plain_decimal) -> DataFrame:
    # Raw columns plus fecha_iso, tc_value and reason (null when the row is valid). The archive
    # holds plain decimals only; reports on the rows as scraped also read exponent form.
    fecha = parse_day_first(F.col("fecha_publicada"))
    tc = rate(F.col("tc"))
    reason = F.when(fecha.isNull(), F.lit("bad_date")).when(tc.isNull(), F.lit("bad_rate"))
    return raw.withColumns({"fecha_iso": fecha, "tc_value": tc, "reason": reason})


def _average_inline(raw: DataFrame) -> DataFrame:
    # Raw columns plus fecha_iso, <measure>_value and reason (null when valid).
    fecha = parse_day_first(F.col("fecha_publicada"))
    cols, bad = {"fecha_iso": fecha}, []
    for m in AVERAGE_MEASURES:
        blank = F.col(m).isNull() | (F.trim(F.col(m)) == "")
        value = F.when(~blank, parse_plain_decimal(F.col(m)))
        cols[f"{m}_value"] = value
        bad.append(~blank & value.isNull())
    bad_number = bad[0]
    for b in bad[1:]:
        bad_number = bad_number | b
    cols["reason"] = F.when(fecha.isNull(), F.lit("bad_date")).when(bad_number, F.lit("bad_number"))
    return raw.withColumns(cols)


def accounting_normalize(raw: DataFrame) -> DataFrame:
    """Type every accounting row: ``fecha_iso`` from strict ``dd/MM/yyyy`` text, ``tc``
    from a plain decimal or a number in exponent form; ``valid`` and ``reason``
    (``bad_date`` first, else ``bad_rate``). Country and currency stay byte for byte."""
    return _typed_accounting(raw, parse_rate).select(
        "load_id", "pais", "moneda", "fecha_iso", F.col("tc_value").alias("tc"),
        F.col("reason").isNull().alias("valid"), "reason")


def average_normalize(raw: DataFrame) -> DataFrame:
    """Type every average-rate row: date as above; each measure trimmed, empty or null
    is a valid null, otherwise a plain decimal. ``reason`` is ``bad_date`` (checked
    first) or ``bad_number``."""
    return _average_inline(raw).select(
        "load_id", "line_no", "fecha_iso", *[F.col(f"{m}_value").alias(m) for m in AVERAGE_MEASURES],
        F.col("reason").isNull().alias("valid"), "reason")


def accounting_quarantine(raw: DataFrame, rate: Callable[[Column], Column] = parse_plain_decimal) -> DataFrame:
    """Accounting rows that ``rate`` or the date can't type, with their reason."""
    return _typed_accounting(raw, rate).filter(F.col("reason").isNotNull()).select(
        F.lit(ACCOUNTING).alias("kind"), "load_id", F.lit(None).cast(T.IntegerType()).alias("line_no"),
        "pais", "moneda", "feed", "fecha_publicada", "reason")


def average_quarantine(raw: DataFrame) -> DataFrame:
    """Average-rate rows that fail typing, with their reason."""
    return _average_inline(raw).filter(F.col("reason").isNotNull()).select(
        F.lit(AVERAGE).alias("kind"), "load_id", "line_no",
        F.lit(None).cast(T.StringType()).alias("pais"), "moneda", "feed", "fecha_publicada", "reason")


def rates_quarantine(accounting_raw: DataFrame, average_raw: DataFrame) -> DataFrame:
    """Raw rows of both feeds that fail typing, with their reason."""
    return accounting_quarantine(accounting_raw, parse_rate).unionByName(average_quarantine(average_raw))


def average_typed_rows(raw: DataFrame) -> DataFrame:
    """Every average-rate row with its text columns and typed measures (null when blank
    or unreadable), keyed by ``(load_id, line_no)``."""
    return _average_inline(raw).select(
        "load_id", "line_no", "tipo", "moneda", "operacion",
        *[F.col(f"{m}_value").alias(m) for m in AVERAGE_MEASURES])


# ---------------------------------------------------------------- archive

def _current_load(valid: DataFrame) -> DataFrame:
    """Rows of the standing load per ``(feed, fecha_iso)``: latest ``generated_utc``,
    ties to the greatest ``load_id``. ``rank`` keeps every row of that load.

    A date's group holds the rows of its few loads (republications), so the window
    partition is small and bounded by the publication size.
    """
    w = Window.partitionBy("feed", "fecha_iso").orderBy(F.desc("generated_utc"), F.desc("load_id"))
    return valid.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def accounting_archive(raw: DataFrame) -> DataFrame:
    """The accounting archive: per feed and date the valid rows of the standing load,
    numbered by ``pos`` in code-point order of ``(pais, moneda)``. Dates without a
    good load (one with a valid row) are absent; a republication replaces the whole
    date."""
    typed = _typed_accounting(raw).filter(F.col("reason").isNull())
    current = _current_load(typed)
    pos = F.row_number().over(Window.partitionBy("feed", "fecha_iso").orderBy("pais", "moneda"))
    return current.select("feed", "fecha_iso", "fecha_publicada", "pais", "moneda",
                          F.col("tc_value").alias("tc"), pos.cast(T.IntegerType()).alias("pos"),
                          "load_id", "generated_utc", "source_used")


def average_archive(raw: DataFrame) -> DataFrame:
    """The average-rate archive: per feed and date the valid rows of the standing load,
    ``pos`` = published line number. All-null desk rows and buy-above-sell quotes
    stay as published."""
    typed = _average_inline(raw).filter(F.col("reason").isNull())
    current = _current_load(typed)
    return current.select("feed", "fecha_iso", F.col("line_no").alias("pos"), "fecha_publicada", "tipo",
                          "moneda", "operacion", *[F.col(f"{m}_value").alias(m) for m in AVERAGE_MEASURES],
                          "load_id", "generated_utc")


def accounting_order(archive: DataFrame) -> DataFrame:
    """Position of each archived accounting row within its date."""
    return archive.select("feed", "fecha_iso", "pais", "moneda", "pos")


def load_outcomes(accounting_raw: DataFrame, average_raw: DataFrame,
                  rate: Callable[[Column], Column] = parse_plain_decimal) -> DataFrame:
    """Per load: its publication date (from valid rows) and valid-row count; loads
    with no valid row are absent. ``rate`` reads the accounting rates."""
    acc = _typed_accounting(accounting_raw, rate).filter(F.col("reason").isNull()).select("load_id", "feed", "fecha_iso")
    avg = _average_inline(average_raw).filter(F.col("reason").isNull()).select("load_id", "feed", "fecha_iso")
    return acc.unionByName(avg).groupBy("load_id", "feed", "fecha_iso").agg(F.count("*").alias("n_rows"))


def rates_keep_last_good(loads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per feed and date, the load that stands: the newest good load by ``started_utc``
    (ties: greatest ``load_id``); failed and empty loads change nothing."""
    good = outcomes.join(loads.select("load_id", "started_utc"), "load_id")
    return (good.groupBy("feed", "fecha_iso")
            .agg(F.max(F.struct("started_utc", "load_id", "n_rows")).alias("w"),
                 F.count("*").alias("n_loads"))
            .select("feed", "fecha_iso", F.col("w.load_id").alias("load_id"),
                    F.col("w.n_rows").alias("n_rows"), "n_loads"))


def rates_latest(archive: DataFrame, columns: list[str]) -> DataFrame:
    """All rows of each feed's newest archived date (not the newest row per currency)."""
    newest = archive.groupBy("feed").agg(F.max("fecha_iso").alias("fecha_iso"))
    return archive.join(newest, ["feed", "fecha_iso"], "left_semi").select(*columns)


def rates_day_change(archive: DataFrame) -> DataFrame:
    """Change of each accounting rate from the feed's previous archived date.

    The archived dates of a feed are numbered; a rate has a change where the same
    currency's row before it carries the number before. One shuffle per currency,
    and a join with the small table of dates.
    """
    dates = archive.select("feed", "fecha_iso").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy("feed").orderBy("fecha_iso")))
    series = Window.partitionBy("feed", "pais", "moneda").orderBy("fecha_iso")
    rows = (archive.select("feed", "fecha_iso", "pais", "moneda", "tc").join(dates, ["feed", "fecha_iso"])
            .withColumns({"prev_n": F.lag("n").over(series), "prev_date": F.lag("fecha_iso").over(series),
                          "prev_tc": F.lag("tc").over(series)})
            .filter(F.col("prev_n") == F.col("n") - 1))
    change = (F.col("tc") - F.col("prev_tc")).cast(T.DecimalType(18, 6))
    pct = F.when(F.col("prev_tc") != 0,
                 change.cast(T.DoubleType()) / F.col("prev_tc").cast(T.DoubleType()) * F.lit(100.0))
    return rows.select("feed", "fecha_iso", "pais", "moneda", "prev_date", "prev_tc",
                       change.alias("change"), pct.alias("change_pct"))


def rates_missing_dates(archived_dates: DataFrame) -> DataFrame:
    """Weekdays without a publication, per feed, between its first and last archived
    dates (no holiday calendar). The calendar per feed is bounded by its span."""
    span = archived_dates.groupBy("feed").agg(F.min("fecha_iso").alias("lo"), F.max("fecha_iso").alias("hi"))
    days = span.select("feed", F.explode(F.sequence("lo", "hi")).alias("fecha_iso"))
    weekdays = days.filter(~F.dayofweek("fecha_iso").isin(1, 7))
    return weekdays.join(archived_dates.select("feed", "fecha_iso").distinct(), ["feed", "fecha_iso"], "left_anti")


def rates_currency_coverage(archive: DataFrame) -> DataFrame:
    """Per accounting feed and ``(pais, moneda)``, the feed's archived dates inside the
    currency's span (its first to its last archived date) on which it is absent: rows
    a publication dropped.

    No dates-by-currencies product: the feed's archived dates are numbered once (a
    window over the small table of distinct dates per feed), each currency's present
    dates carry that number, and only the gaps between consecutive present dates are
    expanded and turned back into dates by an equi-join. The work grows with the rows
    and the missing dates, not with dates times currencies.
    """
    dates = archive.select("feed", "fecha_iso").distinct()
    numbered = dates.withColumn("idx", F.row_number().over(Window.partitionBy("feed").orderBy("fecha_iso")))
    present = (archive.select("feed", "pais", "moneda", "fecha_iso").distinct()
               .join(numbered, ["feed", "fecha_iso"]))
    by_currency = Window.partitionBy("feed", "pais", "moneda").orderBy("idx")
    gaps = (present.withColumn("prev_idx", F.lag("idx").over(by_currency))
            .withColumn("last_seen", F.lag("fecha_iso").over(by_currency))
            .filter(F.col("idx") - F.col("prev_idx") > 1))
    missing = gaps.select("feed", "pais", "moneda", "last_seen", F.col("fecha_iso").alias("next_seen"),
                          F.explode(F.sequence(F.col("prev_idx") + 1, F.col("idx") - 1)).alias("idx"))
    return (missing.join(numbered, ["feed", "idx"])
            .select("feed", "pais", "moneda", "fecha_iso", "last_seen", "next_seen"))


def average_crossed_quotes(archive: DataFrame) -> DataFrame:
    """Buy/sell quotes whose buy rate exceeds the sell rate (kept, but reported)."""
    return (archive.filter((F.col("tipo") == "oferta_demanda") & F.col("compra").isNotNull()
                           & F.col("venta").isNotNull() & (F.col("compra") > F.col("venta")))
            .select("feed", "fecha_iso", "moneda", "compra", "venta"))


def rates_fixing_series(archive: DataFrame) -> DataFrame:
    """Per archived feed and date, the fixing rate: weighted average of the date's first
    professional-market row by position; null if none."""
    first_pm = F.min(F.when(F.col("tipo") == "mercado_profesional",
                            F.struct("pos", "promedio_ponderado")))
    return (archive.groupBy("feed", "fecha_iso").agg(first_pm.alias("pm"))
            .select("feed", "fecha_iso", F.col("pm.promedio_ponderado").alias("tc_fix")))


def accounting_rate_calendar(archive: DataFrame) -> DataFrame:
    """The accounting rate in force on every calendar day of each feed.

    Names are trimmed and composed first, so that one currency is one series; if a date
    then holds a pair twice, its later row counts. A pair keeps its last rate until a newer
    publication carries it, up to the feed's last archived date. Each publication is spread
    over the days until the pair's next one: no join of rates with days.
    """
    named = (archive.groupBy("feed", F.col("fecha_iso").alias("rate_date"), clean_name(F.col("pais")).alias("pais"),
                             clean_name(F.col("moneda")).alias("moneda"))
             .agg(F.max_by("tc", "pos").alias("tc")))
    last = archive.groupBy("feed").agg(F.max("fecha_iso").alias("last_date"))
    series = Window.partitionBy("feed", "pais", "moneda").orderBy("rate_date")
    spans = named.withColumn("next_date", F.lead("rate_date").over(series)).join(last, "feed")
    until = F.coalesce(F.date_sub("next_date", 1), F.col("last_date"))
    days = spans.withColumn("date", F.explode(F.sequence("rate_date", until)))
    return days.select("feed", "date", "pais", "moneda", "tc", "rate_date",
                       F.date_diff("date", "rate_date").alias("age_days"))


def accounting_month_close(calendar: DataFrame) -> DataFrame:
    """Month-end and average accounting rate of every currency over the rates in force.

    ``final`` says that the feed's days reach the month's end, so that later publications
    can't change the row.
    """
    month = F.trunc("date", "month").cast("date")
    feed_end = calendar.groupBy("feed").agg(F.max("date").alias("feed_end"))
    closed = (calendar.groupBy("feed", month.alias("month"), "pais", "moneda")
              .agg(F.count("*").alias("n_days"), F.max_by(F.struct("tc", "rate_date"), "date").alias("close"),
                   (F.sum("tc").cast("double") / F.count("*")).alias("avg_tc")))
    series = Window.partitionBy("feed", "pais", "moneda").orderBy("month")
    return closed.join(feed_end, "feed").select(
        "feed", "month", "pais", "moneda", "n_days", F.col("close.tc").alias("close_tc"), "close.rate_date", "avg_tc",
        F.lag("close.tc").over(series).alias("prev_close_tc"), (F.col("feed_end") >= F.last_day("month")).alias("final"))


def accounting_restatements(raw: DataFrame) -> DataFrame:
    """Rates that a republication of a date added, removed or changed.

    Each good load is compared with the good load of its date before it, over typed rows as
    the archive takes them. A load's rows meet those of the load before under the later
    load's number: one shuffle, no join between loads. Dates with one load drop out first.
    """
    valid = _typed_accounting(raw).filter(F.col("reason").isNull())
    order = Window.partitionBy("feed", "fecha_iso").orderBy("generated_utc", "load_id")
    loads = (valid.groupBy("feed", "fecha_iso", "load_id").agg(F.max("generated_utc").alias("generated_utc"))
             .select("feed", "fecha_iso", "load_id", F.lag("load_id").over(order).alias("before"),
                     F.lead("load_id").over(order).alias("after"))
             .filter("before is not null or after is not null"))
    rows = valid.select("feed", "fecha_iso", "load_id", "pais", "moneda", "tc_value").join(loads, ["feed", "fecha_iso", "load_id"])
    none = F.lit(None).cast(T.DecimalType(18, 6))
    sides = F.array(
        F.when(F.col("before").isNotNull(), F.struct(
            F.col("load_id").alias("later"), F.col("before").alias("earlier"), none.alias("old_tc"), F.col("tc_value").alias("new_tc"))),
        F.when(F.col("after").isNotNull(), F.struct(
            F.col("after").alias("later"), F.col("load_id").alias("earlier"), F.col("tc_value").alias("old_tc"), none.alias("new_tc"))))
    pairs = (rows.select("feed", "fecha_iso", "pais", "moneda", F.explode(F.array_compact(sides)).alias("s"))
             .groupBy("feed", "fecha_iso", F.col("s.later").alias("load_id"), "pais", "moneda",
                      F.col("s.earlier").alias("prev_load_id"))
             .agg(F.max("s.old_tc").alias("old_tc"), F.max("s.new_tc").alias("new_tc")))
    change = (F.when(F.col("old_tc").isNull(), "added").when(F.col("new_tc").isNull(), "removed")
              .when(F.col("old_tc") != F.col("new_tc"), "changed"))
    return (pairs.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("feed", "fecha_iso", "load_id", "pais", "moneda", "prev_load_id", "change", "old_tc", "new_tc"))


def rates_outages(loads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Unbroken spells of failed loads per feed, with the good loads around them.

    A load without a valid row has failed. An outage is known by the number of good loads
    before it, so its loads meet in one group.
    """
    order = Window.partitionBy("feed").orderBy("started_utc", "load_id")
    good = outcomes.select("load_id").distinct().withColumn("good", F.lit(True))
    seen = (loads.select("feed", "load_id", "started_utc", "error").join(good, "load_id", "left")
            .withColumn("good_before", F.count("good").over(order)))
    spell = seen.groupBy("feed", "good_before").agg(
        F.min(F.when(F.col("good").isNull(), F.struct("started_utc", "load_id"))).alias("first"),
        F.count_if(F.col("good").isNull()).alias("n_loads"),
        F.max(F.when(F.col("good").isNull(), F.struct("started_utc", "load_id", "error"))).alias("last"),
        F.max(F.when(F.col("good"), F.col("started_utc"))).alias("last_good_utc"))
    spells = Window.partitionBy("feed").orderBy("good_before")
    return (spell.withColumn("recovered_utc", F.lead("last_good_utc").over(spells)).filter("n_loads > 0")
            .select("feed", F.col("first.load_id").alias("first_load_id"), F.col("first.started_utc").alias("failed_utc"),
                    "n_loads", "last.error", "last_good_utc", "recovered_utc"))


# ---------------------------------------------------------------- status

def rates_run_status(loads: DataFrame, outcomes: DataFrame, accounting_archive_df: DataFrame,
                     average_archive_df: DataFrame) -> DataFrame:
    """Per feed, the outcome of its last load by ``started_utc`` (ties: greatest
    ``load_id``): ``ok`` and a message with source, date and archived row counts
    (per section for average feeds), or the warning that earlier data is kept."""
    last = (loads.groupBy("feed")
            .agg(F.max(F.struct("started_utc", "load_id", "kind", "source_used", "error")).alias("l"))
            .select("feed", "l.*"))
    status = last.join(outcomes.select("load_id", "fecha_iso"), "load_id", "left")
    # Count rows only for the one date per feed that a status names: the semi-join on
    # the archive's partition columns lets the scan skip every other date.
    named = status.select("feed", "fecha_iso").filter(F.col("fecha_iso").isNotNull())
    acc_counts = (accounting_archive_df.join(named, ["feed", "fecha_iso"], "left_semi")
                  .groupBy("feed", "fecha_iso").agg(F.count("*").alias("filas")))
    avg_counts = (average_archive_df.join(named, ["feed", "fecha_iso"], "left_semi")
                  .groupBy("feed", "fecha_iso").agg(*[F.count_if(F.col("tipo") == s).alias(s) for s in SECTIONS]))
    counts = acc_counts.join(avg_counts, ["feed", "fecha_iso"], "full")
    status = status.join(counts, ["feed", "fecha_iso"], "left")
    good = F.col("fecha_iso").isNotNull()
    head = F.concat(F.lit(STATUS_OK_PREFIX), F.col("source_used"), F.lit(" | fecha="), day_first(F.col("fecha_iso")))

    def n(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast(T.StringType())

    acc_msg = F.concat(head, F.lit(" | filas="), n("filas"))
    avg_msg = F.concat(head, *[F.concat(F.lit(f" | {s}="), n(s)) for s in SECTIONS])
    ok_msg = F.when(F.col("kind") == AVERAGE, avg_msg).otherwise(acc_msg)
    warn = F.concat(F.lit(STATUS_WARNING), F.coalesce(F.col("error"), F.lit(STATUS_NO_ROWS)))
    return status.select("feed", good.alias("ok"), F.when(good, ok_msg).otherwise(warn).alias("message"),
                         F.col("source_used").alias("source"), F.col("started_utc").alias("generated_utc"))


def fixing_day_change(fixings: DataFrame) -> DataFrame:
    """Day-over-day move of each feed's fixing rate between consecutive archived dates
    (by date, not calendar day); the first date of a feed has no previous fixing."""
    w = Window.partitionBy("feed").orderBy("fecha_iso")
    prev = fixings.withColumn("prev_date", F.lag("fecha_iso").over(w)) \
        .withColumn("prev_tc_fix", F.lag("tc_fix").over(w))
    change = (F.col("tc_fix") - F.col("prev_tc_fix")).cast(T.DecimalType(18, 6))
    pct = F.when(F.col("prev_tc_fix") != 0,
                 change.cast(T.DoubleType()) / F.col("prev_tc_fix").cast(T.DoubleType()) * F.lit(100.0))
    return prev.filter(F.col("prev_date").isNotNull()).select(
        "feed", "fecha_iso", "prev_date", "tc_fix", "prev_tc_fix", change.alias("change"), pct.alias("change_pct"))
