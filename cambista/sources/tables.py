"""Typed scans of the landed tables.

Each table is one Parquet dataset ``<base>/<name>.parquet`` read with its explicit
schema, so filters and column pruning reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cambista import schemas
from cambista.sources.archive import CSV_READ


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def instrument_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The user-edited instrument catalog, values unchanged; ``ordinal`` is catalog order."""
    return read_table(spark, base, "instrument_list")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    return _exists(spark, path)


def history_scan(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Earlier snapshot history, typed by the declared schema; none yet is an empty table.

    ``fmt='csv'`` reads the published history (UTF-8 text with a header, possibly
    partitioned by ``snapshot_date``); ``fmt='parquet'`` reads the landed table with
    its ``file_row`` numbers.
    """
    schema = schemas.HISTORY if fmt == "csv" else schemas.SNAPSHOT_HISTORY
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ).csv(path).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(path)
