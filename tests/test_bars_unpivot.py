"""Wide provider frames in each layout, with symbols in maps or in the schema."""

from __future__ import annotations

import datetime as dt

import pytest

from cambista.operators import bars as B

T = dt.datetime(2024, 3, 4)
LONG = [("A.B", T, 1.5), ("C", T, -2.0)]


@pytest.mark.parametrize("row, schema", [
    ((T, {"A.B": (9.0, 1.5), "C": (9.0, -2.0), "D": (1.0, None)}), "ts timestamp, t map<string,struct<Open:double,Close:double>>"),
    ((T, {"A.B": 1.5, "C": -2.0, "D": float("nan")}), "ts timestamp, Close map<string,double>"),
    ((T, (1.5,), (-2.0,)), "ts timestamp, `A.B` struct<Close:double>, C struct<Close:double>"),
    ((T, (1.5, -2.0)), "ts timestamp, Close struct<`A.B`:double,C:double>"),
])
def test_layouts(spark, row, schema):
    wide = spark.createDataFrame([row], schema)
    assert sorted(tuple(r) for r in B.bars_unpivot(wide).collect()) == LONG
    assert B.bars_unpivot(wide, field="Volume").count() == 0


def test_flat_frames(spark):
    wide = spark.createDataFrame([(s, t, c) for s, t, c in LONG], "symbol string, ts timestamp, Close double")
    assert sorted(tuple(r) for r in B.bars_unpivot(wide).collect()) == LONG
    one = wide.where("symbol = 'C'").drop("symbol")
    assert [tuple(r) for r in B.bars_unpivot(one, symbol="C").collect()] == LONG[1:]
    with pytest.raises(ValueError):
        B.bars_unpivot(one)
