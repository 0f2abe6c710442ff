"""What the jobs leave on disk, read back and compared with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from cambista import schemas
from cambista.operators import backfill as B
from cambista.plans import market, rates
from cambista.sources.archive import read_partitioned, write_partitioned


def test_snapshot_document_is_written(spark, sf001, tmp_path):
    row = market.snapshot_document(spark, sf001, out=str(tmp_path)).first()
    lines = [r.value for r in spark.read.text(f"{tmp_path}/latest").collect()]
    document = json.loads("\n".join(lines))
    assert document["count"] == row["count"] == row["ok_count"] + row["error_count"]
    for record in document["data"]:
        assert ("error" in record) == (record.get("status") == "error")


def test_status_covers_feeds_of_any_name(spark, sf001, tmp_path):
    base = tmp_path / "landed"
    for name in ("rate_loads", "accounting_raw", "average_raw"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        renamed = F.when(F.col("feed").startswith("acct"), F.concat(F.lit("x"), F.col("feed"))).otherwise(F.col("feed"))
        table.withColumn("feed", renamed).write.parquet(f"{base}/{name}.parquet")
    rates.accounting_publish(spark, str(base), str(tmp_path / "out"))
    status = {r["feed"]: (r["ok"], r["message"]) for r in spark.read.json(f"{tmp_path}/out/status").collect()}
    expected = {r["feed"]: (r["ok"], r["message"]) for r in rates.rates_run_status(spark, str(base)).collect() if r["feed"].startswith("xacct")}
    assert status == expected and status


def test_repeated_ingest_changes_nothing(spark, sf001, tmp_path):
    counts = []
    for _ in range(2):
        rows = rates.accounting_ingest(spark, sf001, str(tmp_path)).count()
        counts.append((rows, spark.read.parquet(f"{tmp_path}/quarantine").count()))
    assert counts[0] == counts[1]


def test_accepted_backfill_dates_are_archive_rows(spark):
    day = dt.date(2026, 2, 3)
    rows = [(1, "avg-x", day, "03/02/2026", "written", day, Decimal("3.5")), (2, "avg-x", day, "03/02/2026", "written", day, Decimal("3.6")),
            (2, "avg-x", day, "04/02/2026", "mismatch", day, Decimal("3.7"))]
    classified = spark.createDataFrame(rows, "request_id long, feed string, date date, requested string, status string, fecha_iso date, tc_fix decimal(18,6)")
    found = B.accepted_rows(classified)
    assert found.drop("load_id", "generated_utc").collect() == [
        (1, "03/02/2026", "mercado_profesional", "Dólar Federado", None, None, None, Decimal("3.600000"), None, None, "avg-x", day)]
    assert {f.name: f.dataType for f in found.schema} == {f.name: f.dataType for f in rates.AVERAGE_ARCHIVE}


def test_small_dates_get_one_file_each(spark, tmp_path):
    rows = spark.range(3000).withColumn("day", (F.col("id") % 3).cast("string"))
    write_partitioned(rows, str(tmp_path / "days"), ["day"])
    assert len(list((tmp_path / "days").glob("day=*/*.parquet"))) == 3


def test_an_older_load_does_not_replace_a_newer_one(spark, tmp_path):
    def load(number, hour, rate):
        base = str(tmp_path / f"load-{number}")
        row = (number, "f", "05/01/2024", "P", "M", rate, dt.datetime(2024, 1, 5, hour), "primary")
        spark.createDataFrame([row], schemas.ACCOUNTING_RAW).write.parquet(f"{base}/accounting_raw.parquet")
        return [(r.pais, str(r.tc)) for r in rates.accounting_ingest(spark, base, out=str(tmp_path / "out")).collect()]

    assert load(1, 20, "2.5") == [("P", "2.500000")]
    assert load(2, 19, "9") == [("P", "2.500000")]
    assert load(3, 21, "3") == [("P", "3.000000")]


def test_any_text_survives_csv_files(spark, tmp_path):
    texts = ["", None, " ", " a ", 'q"q', '"', '""', "\\", 'a\\"b', "a\nb", "a\r\nb", "\n", ",", "#c", "null", "ñ\u00a0", "\r", '"x",y']
    rows = spark.createDataFrame([(i, t, 1.5 if i % 2 else None, "d") for i, t in enumerate(texts)], "i int, t string, x double, p string")
    write_partitioned(rows, str(tmp_path / "csv"), ["p"], fmt="csv")
    back = read_partitioned(spark, str(tmp_path / "csv"), rows.schema, fmt="csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
