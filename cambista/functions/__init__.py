"""Column expressions shared by the jobs. All are built from Spark's SQL functions,
so they run inside whole-stage generated code with no Python in the data path."""

from cambista.functions.numbers import (
    NUMBER_TEXT,
    PLAIN_DECIMAL,
    is_valid_price,
    parse_plain_decimal,
    parse_price,
    parse_rate,
    round_exact,
    shortest_number_text,
)
from cambista.functions.text import clean_name, json_string
from cambista.functions.times import day_first, iso_instant, parse_day_first

__all__ = [
    "NUMBER_TEXT",
    "PLAIN_DECIMAL",
    "clean_name",
    "day_first",
    "is_valid_price",
    "iso_instant",
    "json_string",
    "parse_day_first",
    "parse_plain_decimal",
    "parse_price",
    "parse_rate",
    "round_exact",
    "shortest_number_text",
]
