"""An exact, order-preserving number for a (time, sequence) pair.

Spark aggregates ``max(struct(...))`` with a sort-based aggregate, because a struct
buffer cannot be updated in place. Packing ``(ts, seq)`` into one ``decimal(38,0)``
keeps the comparison exact and lets ``max`` and ``max_by`` run as hash aggregates
with map-side combining, which matters on the largest tables.

key = unix_micros(ts) * 10^20 + (seq + 2^63): every long ``seq`` fits below 10^20,
and micros of any date this side of year 10000 keep the key under 10^38.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEY = T.DecimalType(38, 0)
_SCALE = Decimal(10 ** 20)
_OFFSET = Decimal(2 ** 63)


def order_key(ts: Column, seq: Column) -> Column:
    """Decimal key ordering rows by ``ts`` then ``seq``; null if either is null."""
    micros = F.unix_micros(ts).cast(_KEY)
    return (micros * F.lit(_SCALE).cast(_KEY) + (seq.cast(_KEY) + F.lit(_OFFSET).cast(_KEY))).cast(_KEY)


def key_seq(key: Column) -> Column:
    """The ``seq`` packed in a key."""
    return ((key % F.lit(_SCALE).cast(_KEY)) - F.lit(_OFFSET).cast(_KEY)).cast(T.LongType())


def key_ts(key: Column) -> Column:
    """The timestamp packed in a key."""
    micros = ((key - key % F.lit(_SCALE).cast(_KEY)) / F.lit(_SCALE).cast(_KEY)).cast(T.LongType())
    return F.timestamp_micros(micros)
