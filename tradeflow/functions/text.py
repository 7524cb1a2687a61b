"""Trimming and integer reading of fixed-width text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed by trimming: every code point up to and including U+0020
#: (control characters and the space), as the original field reader trims.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

#: A lenient integer, read from an untrimmed field: after any leading
#: characters up to U+0020, an optional minus, a digit, then digits or commas.
_LENIENT_FIELD = r"^[\x00-\x20]*(-?[0-9][0-9,]*)"
#: A strict integer in an untrimmed field: an optional minus and digits only,
#: between characters up to U+0020.
_STRICT_FIELD = r"^[\x00-\x20]*-?[0-9]+[\x00-\x20]*\z"


def trimmed(col: Column | str) -> Column:
    """Trim characters up to U+0020 from both ends (``trim`` alone keeps tabs)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(TRIM_CHARACTERS))


def wrap_int32(value: Column) -> Column:
    """Reduce a 64-bit integer to signed 32 bits, as Java int arithmetic overflows."""
    return (F.pmod(value + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def lenient_int_ok(col: Column | str) -> Column:
    """True when :func:`lenient_int` can read the field (a cheap test, for filters)."""
    field = F.col(col) if isinstance(col, str) else col
    return F.coalesce(field.rlike(r"^[\x00-\x20]*-?[0-9]"), F.lit(False))


def lenient_int(col: Column | str) -> Column:
    """Read a field the way the original parser reads integers.

    After trimming, the longest prefix of an optional minus, a digit, then
    digits or commas is taken, commas dropped, and the number wrapped to signed
    32 bits: ``12AB`` gives 12, ``0042`` gives 42, ``3000000000`` gives
    -1294967296.  A field without such a prefix (blank, ``ABCD``) gives null.
    The field must hold at most 18 digits, as fixed-width fields do.
    """
    field = F.col(col) if isinstance(col, str) else col
    digits = F.replace(F.regexp_extract(field, _LENIENT_FIELD, 1), F.lit(","), F.lit(""))
    return wrap_int32(digits.try_cast("bigint"))


def strict_int_ok(col: Column | str) -> Column:
    """True when a field is an optional minus and digits only, after trimming."""
    field = F.col(col) if isinstance(col, str) else col
    return F.coalesce(field.rlike(_STRICT_FIELD), F.lit(False))


def strict_long(col: Column | str) -> Column:
    """Read a trimmed field that is an optional minus and digits only, as bigint; else null."""
    return F.when(strict_int_ok(col), trimmed(col).try_cast("bigint"))


def strict_int(col: Column | str) -> Column:
    """As :func:`strict_long`, but null unless the value fits in signed 32 bits."""
    value = strict_long(col)
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def utf8_text(col: Column | str) -> Column:
    """Decode a binary message value as UTF-8 text; null stays null."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")
