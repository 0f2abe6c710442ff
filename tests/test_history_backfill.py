"""History merge rules, stored-history round trips and backfill outcomes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cambista.functions import round_exact
from cambista.operators import backfill as B

COLS = "snapshot_time_lima string, snapshot_time_utc string, symbol string, name string, category string, " \
       "price double, previous_close double, change double, change_pct double, direction string, price_time string"


def _rows(spark, items, with_row=True):
    schema = ("file_row long, " if with_row else "") + COLS
    data = []
    for i, (t, sym, price) in enumerate(items):
        row = (t, t, sym, f"{sym} name  ", None, price, None, None, None, "flat", t)
        data.append(((i,) + row) if with_row else row)
    return spark.createDataFrame(data, schema)


def test_run_time_text_in_utc_and_lima(spark):
    from cambista.operators.snapshot import run_time_columns
    times = run_time_columns("2024-01-02T03:00:00+00:00")
    row = spark.range(1).select(times["utc"].alias("u"), times["local"].alias("l")).first()
    assert (row.u, row.l) == ("2024-01-02T03:00:00+00:00", "2024-01-01T22:00:00-05:00")
    frac = run_time_columns(dt.datetime(2024, 1, 2, 3, 0, 0, 120000, tzinfo=dt.timezone.utc))
    assert spark.range(1).select(frac["utc"]).first()[0] == "2024-01-02T03:00:00.120000+00:00"


def test_backfill_outcomes_with_and_without_overwrite(spark):
    d = dt.date
    responses = spark.createDataFrame([
        (1, 1, "f", d(2024, 1, 2), d(2024, 1, 2), 5, None, None),
        (2, 1, "f", d(2024, 1, 3), d(2024, 1, 3), 5, None, None),
        (3, 1, "f", d(2024, 1, 4), None, None, None, "timeout"),
        (4, 1, "f", d(2024, 1, 5), d(2024, 1, 5), 0, None, None),
        (5, 1, "f", d(2024, 1, 6), d(2024, 1, 3), 5, None, None),
    ], "response_id long, request_id long, feed string, requested date, fecha_iso date, n_rows long, "
       "tc_fix decimal(18,6), error string")
    archived = spark.createDataFrame([("f", d(2024, 1, 2))], "feed string, fecha_iso date")
    for overwrite, first in [(False, "exists"), (True, "written")]:
        requests = spark.createDataFrame(
            [(1, "f", d(2024, 1, 2), d(2024, 1, 6), overwrite, dt.datetime(2024, 2, 1)),
             (2, "f", d(2024, 1, 9), d(2024, 1, 8), overwrite, dt.datetime(2024, 2, 1))],
            "request_id long, feed string, start_date date, end_date date, overwrite boolean, requested_utc timestamp")
        got = {r.date: r.status for r in B.backfill_classify(requests, responses, archived).collect()}
        assert [got[d(2024, 1, i)] for i in range(2, 7)] == [first, "written", "error", "no_data", "mismatch"]
        report = {r.request_id: r for r in B.backfill_report(requests, B.backfill_classify(
            requests, responses, archived)).collect()}
        assert sum(report[1][s] for s in B.STATUSES) == 5
        assert [report[2][s] for s in B.STATUSES] == [0, 0, 0, 0, 0]


def test_rounding_follows_the_exact_binary_value(spark):
    values = [2.675, 1.005, 0.5, 1.5, -0.4, 1e15 + 0.3, 516.2674595, 1234567.8901235, -2.5, 0.0000005, 1e-300, 7e11 + 0.126]
    values += [n / 8 + 1 / 16 for n in range(-40, 40)] + [n * 1.0000005 for n in range(1, 400)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for digits in (0, 2, 4, 6):
        got = df.select("v", round_exact(F.col("v"), digits).alias("r")).collect()
        assert [r.r for r in got] == [float(round(r.v, digits)) for r in got]
