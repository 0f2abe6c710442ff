"""Partitioned archive sinks and their typed read-back.

Archives are written partitioned by their date columns with dynamic partition
overwrite: a write replaces exactly the partitions present in its input and leaves
every other date untouched, so republishing a date rewrites only that date, and
writing the same rows again changes nothing. Rows are clustered by the partition
columns first, so a small date lands in one file instead of one per task, and adaptive
execution splits a large date over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text is carried byte for byte: blanks are kept, quotes double, and an empty string is
# written as "" while a null leaves its field empty. A reader tells them apart if nothing
# that can be written stands for null.
_CSV_TEXT = {"header": "true", "encoding": "UTF-8", "escape": '"',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE = _CSV_TEXT | {"nullValue": "", "emptyValue": '""'}
CSV_READ = _CSV_TEXT | {"nullValue": "\ufdd0", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                      options: dict | None = None, skip_empty: bool = True) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df``.

    With ``skip_empty`` an empty ``df`` writes nothing at all. That check runs
    ``df``'s plan once more, so it suits materialized input; callers that know the
    answer from a cheaper source, or write into a fresh folder, turn it off (an
    empty ``df`` then replaces no partition and leaves an empty dataset).
    """
    if skip_empty and df.isEmpty():
        return
    writer = (df.hint("rebalance", *map(F.col, partition_by)).sortWithinPartitions(*partition_by).write
              .mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_by).format(fmt))
    opts = dict(CSV_WRITE) if fmt == "csv" else {}
    if fmt == "json":
        opts["ignoreNullFields"] = "false"
        opts["encoding"] = "UTF-8"
    opts.update(options or {})
    writer.options(**opts).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned archive with its full schema (partition columns included)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    return reader.load(path).select(*schema.fieldNames())
