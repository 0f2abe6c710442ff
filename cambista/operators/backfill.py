"""Date-range backfills of the average-rate feed: expand requests to dates, classify
each date against the archive and the source's responses, and report counters.

A request expands to at most its own range of calendar days, so expansion is
bounded by what the user asked for; everything else is equi-joins on
``(request_id, date)`` and ``(feed, date)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambista.functions import day_first
from cambista.operators.documents import DESK_CURRENCY
from cambista.schemas import AVERAGE_MEASURES, RATE

STATUSES = ["written", "exists", "no_data", "mismatch", "error"]


def backfill_calendar(requests: DataFrame) -> DataFrame:
    """One row per request and calendar date from ``start_date`` to ``end_date``
    inclusive, weekends included; a range with start after end has no dates."""
    ranged = requests.filter(F.col("start_date") <= F.col("end_date"))
    return ranged.select("request_id", "feed", "overwrite",
                         F.explode(F.sequence("start_date", "end_date")).alias("date")) \
        .withColumn("requested", day_first(F.col("date")))


def backfill_classify(requests: DataFrame, responses: DataFrame, archived: DataFrame) -> DataFrame:
    """Label each requested date, first match wins: ``exists`` (archived, no
    overwrite), ``error`` (the response carries one), ``no_data`` (no response, or no
    rows), ``mismatch`` (another date came back), else ``written``.

    ``archived`` holds ``feed, fecha_iso`` of the archive. The response of a date is
    the request's row for it with the greatest ``response_id`` (retries).
    """
    calendar = backfill_calendar(requests)
    latest = (responses.groupBy("request_id", F.col("requested").alias("date"))
              .agg(F.max(F.struct("response_id", "fecha_iso", "n_rows", "tc_fix", "error")).alias("r")))
    have = archived.select("feed", F.col("fecha_iso").alias("date")).distinct() \
        .withColumn("archived", F.lit(True))
    joined = (calendar.join(latest, ["request_id", "date"], "left")
              .join(have, ["feed", "date"], "left"))
    r = F.col("r")
    status = (F.when(F.col("archived").isNotNull() & ~F.col("overwrite"), F.lit("exists"))
              .when(r["error"].isNotNull(), F.lit("error"))
              .when(r.isNull() | r["n_rows"].isNull() | (r["n_rows"] == 0), F.lit("no_data"))
              .when(~r["fecha_iso"].eqNullSafe(F.col("date")), F.lit("mismatch"))
              .otherwise(F.lit("written")))
    carried = status.isin("written", "mismatch")
    return joined.select("request_id", "feed", "date", "requested", status.alias("status"),
                         F.when(carried, r["fecha_iso"]).alias("fecha_iso"),
                         F.when(carried, r["tc_fix"]).alias("tc_fix"))


def backfill_report(requests: DataFrame, classified: DataFrame) -> DataFrame:
    """Per request, its parameters and the five outcome counters, zeros included; a
    request without dates reports zeros."""
    counts = classified.groupBy("request_id").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    report = requests.join(counts, "request_id", "left").fillna(0, STATUSES)
    return report.select("request_id", "feed", "start_date", "end_date", "overwrite",
                         F.lit(True).alias("ok"), *[F.col(s).cast("long").alias(s) for s in STATUSES])


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The written dates as rows of the average-rate archive: one professional-market row
    per feed and date with the fixing as its weighted average. If several requests wrote
    a date, the last one stands."""
    last = (classified.where("status = 'written'").groupBy("feed", "fecha_iso")
            .agg(F.max(F.struct("request_id", "requested", "tc_fix")).alias("r")))
    none = {m: F.lit(None).cast(RATE).alias(m) for m in AVERAGE_MEASURES}
    return last.select(F.lit(1).alias("pos"), F.col("r.requested").alias("fecha_publicada"), F.lit("mercado_profesional").alias("tipo"),
                       F.lit(DESK_CURRENCY).alias("moneda"), F.lit(None).cast("string").alias("operacion"),
                       *(none | {"promedio_ponderado": F.col("r.tc_fix").alias("promedio_ponderado")}).values(),
                       F.lit(None).cast("long").alias("load_id"), F.lit(None).cast("timestamp").alias("generated_utc"), "feed", "fecha_iso")


def backfill_plan(missing: DataFrame, responses: DataFrame) -> DataFrame:
    """The date ranges that each feed still has to request.

    ``missing`` has the weekdays without a publication (``feed, fecha_iso``). A date is settled
    if a response brought rows for it, also those of another date: the source then published
    nothing that day. Weekdays are numbered without weekends, so neighbours in a range keep
    the same distance to their place among the feed's open dates.
    """
    settled = responses.where("error is null and n_rows > 0 and fecha_iso is not null").select("feed", F.col("requested").alias("fecha_iso"))
    still_open = missing.join(settled.distinct(), ["feed", "fecha_iso"], "left_anti")
    days = F.date_diff("fecha_iso", F.lit("1970-01-05").cast("date"))  # a Monday
    weekday = F.floor(days / 7) * 5 + F.pmod(days, F.lit(7))
    place = F.row_number().over(Window.partitionBy("feed").orderBy("fecha_iso"))
    return (still_open.withColumn("range", weekday - place).groupBy("feed", "range")
            .agg(F.min("fecha_iso").alias("start_date"), F.max("fecha_iso").alias("end_date"), F.count("*").alias("n_dates")).drop("range"))
