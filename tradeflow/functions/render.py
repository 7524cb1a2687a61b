"""Report text: doubles printed as Java prints them, CSV quoting, JSON members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double_text(value: Column) -> Column:
    """A double as Java's ``Double.toString`` prints it: ``18.0``, ``-27.0``, ``1.0E7``.

    Spark's cast of a double to string follows the same rules.
    """
    return value.cast("string")


def csv_field(text: Column) -> Column:
    """Quote a CSV field holding a comma, double quote, CR or LF, doubling inner quotes."""
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def report_line(key: Column, total: Column) -> Column:
    """One report line without its terminator: ``<key>,<total>``."""
    return F.concat(csv_field(key), F.lit(","), java_double_text(total))


def json_member(key: Column, value: Column) -> Column:
    """``"<key>":<value>`` — one member of a JSON object, with the key escaped."""
    as_object = F.to_json(F.create_map(key, value))
    return F.substring(as_object, F.lit(2), F.length(as_object) - 2)
