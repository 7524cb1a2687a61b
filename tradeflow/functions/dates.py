"""Expiry dates and UTC days, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.functions.text import trimmed

#: An expiry as the original parser accepts it with the pattern ``yyyymmdd``,
#: where ``mm`` means minutes: a four-digit year other than 0000, minutes 00-59
#: and a day of January 01-31.
LEGACY_EXPIRY = r"^(?!0000)[0-9]{4}[0-5][0-9](0[1-9]|[12][0-9]|3[01])$"
#: English weekday abbreviations, Sunday first, as ``dayofweek`` numbers them (1 = Sunday).
WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
#: Eight digits, to be read as a calendar date ``yyyyMMdd``; year 0000 is
#: refused, as the original parser refuses it.
EIGHT_DIGITS = r"^(?!0000)[0-9]{8}$"


def legacy_expiry_valid(col: Column | str) -> Column:
    """True when the trimmed expiry field is readable by the original parser."""
    return F.coalesce(trimmed(col).rlike(LEGACY_EXPIRY), F.lit(False))


def legacy_expiry_field_valid(col: Column | str) -> Column:
    """As :func:`legacy_expiry_valid` for an eight-character field: a valid value fills it, so no trim is needed."""
    field = F.col(col) if isinstance(col, str) else col
    return F.coalesce(field.rlike(LEGACY_EXPIRY), F.lit(False))


def legacy_expiry_text(col: Column | str) -> Column:
    """Render the expiry as the original parser does; null when unreadable.

    The field's middle digits are read as minutes and the month is always
    January, so ``20100910`` is 1 January 2010 plus 9 days plus 9 minutes,
    rendered as Java renders a date in UTC: ``Sun Jan 10 00:09:00 UTC 2010``.
    """
    text = trimmed(col)
    year = F.substring(text, 1, 4).cast("int")
    minutes = F.substring(text, 5, 2)
    day = F.substring(text, 7, 2)
    weekday = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(F.make_date(year, F.lit(1), day.cast("int"))))
    rendered = F.concat(
        weekday,
        F.lit(" Jan "),
        day,
        F.lit(" 00:"),
        minutes,
        F.lit(":00 UTC "),
        year.cast("string"),
    )
    return F.when(legacy_expiry_valid(col), rendered)


def calendar_expiry(col: Column | str) -> Column:
    """Read the trimmed expiry as a real calendar date ``yyyyMMdd``; null when impossible."""
    text = trimmed(col)
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMdd"))
    return F.when(text.rlike(EIGHT_DIGITS), F.to_date(parsed))


def utc_day_start(ts: Column | str) -> Column:
    """Midnight UTC of the day holding ``ts``, as a timestamp."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(seconds / 86_400) * 86_400)


def utc_day_end(ts: Column | str) -> Column:
    """Midnight UTC after the day holding ``ts``."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds((F.floor(seconds / 86_400) + 1) * 86_400)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
