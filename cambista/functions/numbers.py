"""Numeric column expressions: price parsing, strict rate decimals, rounding, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as NaN, inf or n/d do not match.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A plain published rate: digits, then at most six decimals after a '.'.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,6})?$"

# The same number with an exponent, as short number text writes rates below 0.0001.
EXPONENT_NUMBER = r"^(-?[0-9]+(?:\.[0-9]+)?)[eE]([+-]?[0-9]+)$"

_INF = float("inf")


def parse_price(text: Column) -> Column:
    """Price text to double: trimmed of blanks, a decimal number, else null.

    The result can still be infinite (1e999) or NaN-free but huge; pair it with
    :func:`is_valid_price`.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_TEXT), trimmed.try_cast(T.DoubleType()))


def is_valid_price(price: Column) -> Column:
    """A usable price: present, not NaN, not infinite. Zero and negatives are usable."""
    return price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(_INF))


def parse_plain_decimal(text: Column, precision: int = 18, scale: int = 6) -> Column:
    """Rate text to decimal: trimmed of blanks, a plain decimal with at most ``scale``
    decimals (no grouping, no exponent, no decimal comma), else null."""
    trimmed = F.trim(text)
    pattern = PLAIN_DECIMAL.replace("{1,6}", "{1,%d}" % scale)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(T.DecimalType(precision, scale)))


def parse_rate(text: Column, precision: int = 18, scale: int = 6) -> Column:
    """Rate text to decimal: a plain decimal as in :func:`parse_plain_decimal`, or a number in
    exponent form (``8.1e-05``) whose value has at most ``scale`` decimals, else null."""
    trimmed = F.trim(text)
    mantissa = F.regexp_extract(trimmed, EXPONENT_NUMBER, 1)
    exponent = F.regexp_extract(trimmed, EXPONENT_NUMBER, 2).try_cast(T.IntegerType())
    digits = F.regexp_replace(mantissa, "[-.]", "")
    written = F.length(F.regexp_extract(mantissa, r"\.([0-9]+)$", 1))
    trailing = F.length(F.regexp_extract(digits, "(0*)$", 1))
    fits = (written - trailing - exponent <= scale) | digits.rlike("^0+$")
    return (F.when(trimmed.rlike(EXPONENT_NUMBER), F.when(fits, trimmed.try_cast(T.DecimalType(precision, scale))))
            .otherwise(parse_plain_decimal(text, precision, scale)))


def round_exact(value: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, half to even,
    as Python's ``round`` does (2.675 to two decimals is 2.67).

    Spark's ``round`` and ``bround`` work on the decimal text and give 2.68, so the
    value is formatted with a fixed pattern (exact half-even) and read back.
    Adding 0.0 turns a negative zero into 0.0. Nulls stay null.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    # format_number with a pattern string is reachable through its SQL name only.
    formatted = F.call_function("format_number", value, F.lit(pattern)).try_cast(T.DoubleType())
    # Text is slow and only needed near a tie or for huge values. Elsewhere the error of the
    # product is too small to change its nearest whole number, and the quotient of two exact
    # numbers is the same double as the text read back.
    scaled = value * F.lit(float(10 ** digits))
    whole = F.rint(scaled)
    clear = (F.abs(scaled) < F.lit(1e12)) & (F.abs(scaled - whole) < F.lit(0.499))
    return F.when(clear, whole / F.lit(float(10 ** digits))).otherwise(formatted) + F.lit(0.0)


def shortest_number_text(value: Column, scale: int = 6) -> Column:
    """Text of a decimal as Python writes the equal float: the shortest form that
    reads back as the same double.

    No trailing zeros, at least one digit after the point (``1.0``), and exponent
    form below 0.0001 (``8e-05``, ``9.9e-05``). Null stays null (callers write
    ``null``). Up to 15 significant digits the decimal's own digits are that form;
    with more, the fewest decimals that read back as the same double are taken.
    """
    unscaled = (value * F.lit(10 ** scale)).cast(T.LongType())
    magnitude = F.abs(unscaled)
    sign = F.when(unscaled < 0, F.lit("-")).otherwise(F.lit(""))
    whole = F.floor(F.abs(value.cast(T.DecimalType(38, scale)))).cast(T.LongType()).cast(T.StringType())
    frac = F.lpad((magnitude % F.lit(10 ** scale)).cast(T.StringType()), scale, "0")
    frac_trimmed = F.regexp_replace(frac, "0+$", "")
    plain = F.concat(sign, whole, F.lit("."),
                     F.when(frac_trimmed == "", F.lit("0")).otherwise(frac_trimmed))
    # Below 1e-4: leading zeros of the fraction set the exponent, the rest is the mantissa.
    lead = F.length(frac) - F.length(F.regexp_replace(frac, "^0+", ""))
    digits = F.regexp_replace(F.regexp_replace(frac, "^0+", ""), "0+$", "")
    mantissa = F.concat(F.substring(digits, 1, 1),
                        F.when(F.length(digits) > 1, F.concat(F.lit("."), F.substring(digits, 2, 64)))
                        .otherwise(F.lit("")))
    exponent = F.concat(F.lit("e-"), F.lpad((lead + F.lit(1)).cast(T.StringType()), 2, "0"))
    small = (magnitude > 0) & (magnitude < F.lit(10 ** (scale - 4)))
    double = value.cast(T.DoubleType())
    rounded = [F.call_function("format_number", double, F.lit("0." + "0" * digits)) for digits in range(1, scale + 1)]
    shortest = F.coalesce(*[F.when(text.cast(T.DoubleType()) == double, text) for text in rounded])
    return (F.when(value.isNull(), F.lit(None).cast(T.StringType()))
            .when(small, F.concat(sign, mantissa, exponent))
            .when(magnitude >= F.lit(10 ** 15), shortest).otherwise(plain))
