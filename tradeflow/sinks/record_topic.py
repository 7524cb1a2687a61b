"""Records as messages of a topic: Avro bytes, keyed by external number.

A value is a zero byte, the number under which a registry holds the schema (four
bytes, most significant first) and the record's fields in Avro's binary encoding.
Spark's own Avro functions come in a separate package, so the few rules that a
record needs are applied here, to Arrow batches.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.layout import RECORD

#: A record's fields in the order they are written, inner structs laid out in place.
FIELDS = tuple(
    (f"{field.name}.{inner.name}" if inner is not field else field.name, inner.dataType.simpleString())
    for field in RECORD.fields
    for inner in (field.dataType.fields if field.dataType.typeName() == "struct" else [field])
)


def _integer(value: int) -> bytes:
    """Seven bits a byte, least significant first, after folding the sign into the lowest bit."""
    rest, out = 2 * value if value >= 0 else -2 * value - 1, bytearray()
    while rest > 0x7F:
        out.append(rest & 0x7F | 0x80)
        rest >>= 7
    return bytes([*out, rest])


@functools.lru_cache(maxsize=100_000)
def _text(value: str) -> bytes:
    data = value.encode()
    return _integer(len(data)) + data


_WRITE = {"string": _text, "int": _integer, "double": functools.partial(struct.pack, "<d")}


def _read_integer(data: bytes, at: int) -> tuple[int, int]:
    value, shift = 0, 0
    while True:
        value |= (data[at] & 0x7F) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 0x80:
            return (value >> 1) ^ -(value & 1), at


def _read(kind: str, data: bytes, at: int) -> tuple[str | int | float, int]:
    if kind == "double":
        return struct.unpack_from("<d", data, at)[0], at + 8
    number, at = _read_integer(data, at)
    return (number, at) if kind == "int" else (data[at : at + number].decode(), at + number)


def record_messages(records: DataFrame, schema_number: int = 1) -> DataFrame:
    """The message of each parsed record: ``partition, offset, timestamp, key, value``.

    Works on batches and streams.  Records with equal fields have equal bytes, and
    a record that came twice is published twice.
    """
    head = b"\0" + schema_number.to_bytes(4, "big")
    writers = [_WRITE[kind] for _, kind in FIELDS]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(*(batch.pop(str(i)).tolist() for i in range(len(FIELDS))))
            values = [head + b"".join(write(value) for write, value in zip(writers, row)) for row in rows]
            yield batch.assign(value=pd.Series(values, dtype=object, index=batch.index))

    position = ["partition", "offset", "timestamp"]
    key = F.encode("externalNumber", "UTF-8").alias("key")
    flat = records.select(*position, key, *[F.col(name).alias(str(i)) for i, (name, _) in enumerate(FIELDS)])
    kinds = {field.name: field.dataType.simpleString() for field in flat.schema.fields}
    return flat.mapInPandas(encode, ", ".join(f"{name} {kinds[name]}" for name in (*position, "key")) + ", value binary")


def read_record_messages(messages: DataFrame) -> DataFrame:
    """The typed records of messages: ``partition, offset, timestamp`` and the record's fields."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data in batch.pop("value"):
                row, at = [], 5
                for _, kind in FIELDS:
                    value, at = _read(kind, data, at)
                    row.append(value)
                rows.append(row)
            yield batch.assign(**{str(i): pd.Series([row[i] for row in rows], index=batch.index, dtype=object) for i in range(len(FIELDS))})

    position = messages.select("partition", "offset", "timestamp").schema.fields
    columns = [f"{field.name} {field.dataType.simpleString()}" for field in position]
    flat = messages.select("partition", "offset", "timestamp", "value").mapInPandas(
        decode, ", ".join(columns + [f"`{i}` {kind}" for i, (_, kind) in enumerate(FIELDS)])
    )
    places = {name: F.col(str(i)) for i, (name, _) in enumerate(FIELDS)}
    fields = [
        F.struct(*[places[f"{field.name}.{inner}"].alias(inner) for inner in field.dataType.fieldNames()]).alias(field.name)
        if field.dataType.typeName() == "struct"
        else places[field.name].alias(field.name)
        for field in RECORD.fields
    ]
    return flat.select("partition", "offset", "timestamp", *fields)
