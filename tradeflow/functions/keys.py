"""The keys of the running totals and the daily counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def client_product_key(client_number: Column, product_group_code: Column) -> Column:
    """``<client number without padding>_<product group>``, such as ``4321_FU`` or ``812_``."""
    return F.concat(client_number.cast("string"), F.lit("_"), product_group_code)


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal, quoted and escaped.

    Text without quotes, backslashes or control characters is only quoted;
    the JSON writer handles the rest.
    """
    as_array = F.to_json(F.array(text))
    escaped = F.substring(as_array, F.lit(2), F.length(as_array) - 2)
    plain = F.concat(F.lit('"'), text, F.lit('"'))
    return F.when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(plain)


def client_key(client_information: Column) -> Column:
    """The whole client struct as JSON text, the key of the daily counts.

    Fields keep the order clientType, clientNumber, accountNumber,
    subAccountNumber, with a space after every colon and comma, as the record's
    own text form prints them:
    ``{"clientType": "CL", "clientNumber": 4321, "accountNumber": 2, "subAccountNumber": 1}``.
    """
    ci = client_information
    return F.concat(
        F.lit('{"clientType": '),
        json_string(ci["clientType"]),
        F.lit(', "clientNumber": '),
        ci["clientNumber"].cast("string"),
        F.lit(', "accountNumber": '),
        ci["accountNumber"].cast("string"),
        F.lit(', "subAccountNumber": '),
        ci["subAccountNumber"].cast("string"),
        F.lit("}"),
    )
