"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(text: Column) -> Column:
    """A string as a JSON token: quoted, with quotes, backslashes and control characters
    escaped and non-ASCII left as is; ``null`` for a null string.

    Spark's JSON writer does the escaping; the one-element array is unwrapped.
    """
    encoded = F.to_json(F.array(text))
    return F.when(text.isNull(), F.lit("null")).otherwise(
        F.regexp_extract(encoded, r"(?s)^\[(.*)\]$", 1))


def clean_name(text: Column) -> Column:
    """A name without white space at its ends (also non-breaking) and in composed Unicode form.

    Plain ASCII needs no composing. The composing is done by the ICU library that ships with
    Spark, so names stay out of Python.
    """
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    composed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), trimmed, F.lit(False))
    return F.when(trimmed.rlike(r"[^\x00-\x7F]"), composed).otherwise(trimmed)
