"""Pack documents into training sequences of a fixed length: concatenate and cut.

All documents form one stream of token ids.  The first pass tokenizes each
partition once and stores the ids with their place in the partition; prefix
sums over the partitions' totals, one row per partition, turn that into places
in the whole stream.  The second pass cuts the stream at multiples of the
sequence length.  No document is shuffled, only the last sequence has room
left, and a document across a boundary gives one piece per sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflow.llm.tokens import default_tokenizer, encoder
from tradeflow.llm.workspace import Workspace, in_turn


def _tokenized(path: str, end_id: int):
    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end, part, place = encoder(path), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        for batch in in_turn(batches):
            ids = [(encode(text).tobytes() if text else b"") + end for text in batch.pop("text")]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            ends = place + np.cumsum(counts)
            yield batch.assign(part=part, place=ends - counts, doc_tokens=counts, ids=ids)
            place = int(ends[-1]) if len(ends) else place

    return tokenize


def pack(
    docs: DataFrame, length: int = 2048, tokenizer: str | None = None, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut the concatenated documents into sequences of ``length`` ids.

    Each document is its text's ids and then ``end_id``; a null or empty text
    is ``end_id`` alone.  Returns a row per piece: ``doc_id, start`` (ids of
    the document before the piece), ``length, doc_tokens, sequence_id, offset``
    (the piece's place in its sequence) and ``ids`` (little-endian unsigned
    32-bit).  Sequences are full but for the last.  Repeated rows are packed
    as often as they occur; no rows give no sequences.
    """
    work = Workspace(docs.sparkSession, "pack")
    stream = work.write(
        "tokens",
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
            _tokenized(tokenizer or default_tokenizer(), end_id),
            "doc_id long, part int, place long, doc_tokens long, ids binary",
        ),
    )
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stream.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).select("part", before.alias("before"))
    parts = work.write("parts", parts)
    first = F.col("before") + F.col("place")
    last = first + F.col("doc_tokens") - 1

    def piece(sequence):
        start = F.greatest(first, sequence * length) - first
        size = F.least(last + 1, (sequence + 1) * length) - first - start
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            sequence.alias("sequence_id"),
            (first + start - sequence * length).alias("offset"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int")).alias("ids"),
        )

    sequences = F.sequence(F.floor(first / length), F.floor(last / length))
    return (
        stream.join(parts, "part")
        .select("doc_id", "doc_tokens", F.explode(F.transform(sequences, piece)).alias("piece"))
        .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids")
    )


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Every piece of every document packed into sequences of 2048 ids, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
