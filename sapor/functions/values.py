"""Column expressions over JSON literals and names, all JVM-side built-ins.

Feed flags and densities arrive as JSON literals (``true``, ``1``, ``"0"``,
``1.0310``, ``"1.02"``). These helpers give them the loader's meaning without
leaving whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number grammar (RFC 8259).
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A decimal number as a numeric column accepts it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent, spaces around.
DECIMAL_TEXT = r"^[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$"
# Wide enough to hold any in-range density exactly before rounding.
_WIDE = "decimal(38,18)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_string_value(literal) -> Column:
    """Decoded text of a JSON string literal, else null."""
    lit = _c(literal)
    return F.when(lit.startswith('"'), F.from_json(F.concat(F.lit("["), lit, F.lit("]")), "array<string>")[0])


def is_json_number(literal) -> Column:
    return _c(literal).rlike(JSON_NUMBER)


def truthy(literal) -> Column:
    """Loose truthiness: JSON true, a non-zero number or a non-empty string.

    Missing, null, false, zero and ``""`` are false; ``"0"`` and ``"false"`` are
    true; objects and arrays are true.
    """
    lit = _c(literal)
    return (
        F.when(lit.isNull() | (lit == "null") | (lit == "false"), F.lit(False))
        .when(lit == "true", F.lit(True))
        .when(lit.startswith('"'), lit != '""')
        .when(lit.startswith("{") | lit.startswith("["), F.lit(True))
        .otherwise(F.coalesce(lit.try_cast("double") != 0, F.lit(False)))
    )


def try_cast(col, type_name: str) -> Column:
    """``try_cast`` as a Column (null instead of an error on bad input)."""
    return _c(col).try_cast(type_name)


def numeric_text(literal) -> Column:
    """The decimal text of a density literal: a JSON number, or a JSON string holding a decimal number.

    Null for anything else (booleans, objects, non-numeric strings, null).
    """
    lit = _c(literal)
    inner = json_string_value(lit)
    return (
        F.when(lit.rlike(JSON_NUMBER), lit)
        .when(lit.startswith('"') & inner.rlike(DECIMAL_TEXT), F.regexp_replace(inner, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", ""))
    )


def is_numeric_literal(literal) -> Column:
    return numeric_text(literal).isNotNull()


def rounded_decimal(literal, scale: int = 4) -> Column:
    """The value rounded half away from zero to ``scale`` decimals, as ``decimal(38,18)``; null if not numeric or too large."""
    # Digits after the one that decides the rounding are cut off, so that nothing rounds before.
    text = F.regexp_replace(numeric_text(literal), rf"^([+-]?[0-9]*\.[0-9]{{{scale + 1}}})[0-9]+$", "$1")
    return F.round(try_cast(text, _WIDE), scale)


def density_overflow(literal, limit: int = 10) -> Column:
    """Numeric but, once rounded to 4 decimals, not below ``limit`` in absolute value (so it overflows ``numeric(5,4)``)."""
    text = numeric_text(literal)
    value = rounded_decimal(literal)
    return text.isNotNull() & (value.isNull() | (F.abs(value) >= F.lit(limit)))


def staged_density(literal) -> Column:
    """Density as stored: ``decimal(5,4)``, rounded half away from zero; null when absent or unusable."""
    value = rounded_decimal(literal)
    return F.when(F.abs(value) < 10, value.cast("decimal(5,4)"))


def density_double(literal) -> Column:
    """Density at full precision as a double, for statistics; null when not numeric."""
    return try_cast(numeric_text(literal), "double")


def integer_literal(literal) -> Column:
    """A JSON number with an integral value, as ``bigint``; null otherwise."""
    lit = _c(literal)
    return F.when(lit.rlike(r"^-?[0-9]+(\.0+)?$"), try_cast(F.regexp_extract(lit, r"^(-?[0-9]+)", 1), "bigint"))


def spaced_key(col) -> Column:
    """Lower-cased, every white-space run (no-break spaces included) made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_c(col)), r"[\s\h\p{Z}]+", " "))
