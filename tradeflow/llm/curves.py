"""Nearest neighbours by inner product, along several Hilbert curves.

Each curve orders the vectors by the Hilbert key of a random projection on a
shifted grid.  Spark sorts the keys by range, so every vector gets its rank on
every curve.  A query meets the vectors that stand near it on any curve, and
the exact inner products of all of them decide.  What one curve tears apart,
another keeps together.

``reach`` is the part of all vectors a query meets to each side on one curve.
The default suits vectors without any low-dimensional structure; vectors from
a trained encoder need less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

from tradeflow.llm.workspace import Workspace

AXES, BITS = 12, 5
#: A curve is cut into this many blocks, or fewer or more to keep their rows between the two bounds.
#: Queries meet whole blocks, so their copies grow with the number of blocks.
BLOCKS = 20
BLOCK_ROWS, MOST_ROWS = 2048, 32768


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each grid cell (a row of integers below ``2**bits``) on the Hilbert curve.

    From the highest bit down, each axis reflects or swaps the first one's lower
    bits; a Gray code of the result, read across the axes, is the key.
    """
    axes = np.array(cells.T, np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in axes:
            set_, low = (axis & bit) > 0, bit - 1
            swap = np.where(set_, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(set_, low, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where((axes[-1] & bit) > 0, bit - 1, 0)
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> b) & 1)
    return keys


def _keys(curves: int, size: int, spread: float, seed: int):
    random, axes = np.random.default_rng(seed), min(AXES, size)
    planes = [np.linalg.qr(random.normal(size=(size, axes)))[0] for _ in range(curves)]
    half = 1 << (BITS - 1)
    shifts = random.random((curves, axes)) * half

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            vectors, found = np.stack(batch["vector"].to_numpy()).astype(np.float64), []
            for curve in range(curves):
                grid = (vectors @ planes[curve] / (6 * spread) + 0.5) * half + shifts[curve]
                found.append(hilbert_keys(np.clip(grid, 0, 2 * half - 1).astype(np.int64)))
            yield batch.assign(keys=list(np.stack(found, axis=1)))

    return keys


def enough(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row of scores, one that at least ``k`` of them reach and few more do."""
    best = np.maximum.reduceat(scores, np.arange(0, scores.shape[1], max(1, scores.shape[1] // (4 * k))), axis=1)
    return np.partition(best, -k, axis=1)[:, -k] if best.shape[1] > k else np.full(len(scores), -np.inf, scores.dtype)


def cut(total: int, reach: float) -> tuple[int, int]:
    """The number of blocks of a curve with ``total`` rows, and how many a query meets to each side of its own."""
    blocks = -(-total // min(max(BLOCK_ROWS, -(-total // BLOCKS)), MOST_ROWS))
    return blocks, -(-int(reach * total) // -(-total // blocks)) if blocks > 1 else 0


def _nearest(k: int):
    def nearest(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
            # Single precision finds all that may be near; exact sums of those decide.
            scaled = (vectors / np.sqrt((vectors * vectors).sum(axis=1).max())).astype(np.float32)
            doubt = vectors.shape[1] * 2.0**-21
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                asking, wanted = part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy()).astype(np.float64)
                scores = (wanted / np.sqrt((wanted * wanted).sum(axis=1, keepdims=True))).astype(np.float32) @ scaled.T
                for row, first, last in zip(scores, np.searchsorted(ids, asking), np.searchsorted(ids, asking, "right"), strict=True):
                    row[first:last] = -np.inf
                for query, vector, row, bound in zip(asking, wanted, scores, enough(scores, k) - doubt, strict=True):
                    near = np.flatnonzero(row >= bound)
                    near = near[row[near] > -np.inf]
                    exact = (vectors[near] * vector).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    found.append((np.full(len(best), query), ids[near[best]], exact[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return nearest


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 10, reach: float = 0.1, seed: int = 1,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``.  A query's own id is no
    candidate.  Ties go to the smaller id.  Rows take no part if the id or the
    vector is null, if the vector holds a null or non-finite number or only
    zeros, or if its length is not the usual one.  Of equal vectors only the
    ``k`` + 1 smallest ids can be among the nearest, so only these are searched.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "nearest")
    single = all(rows.schema["embedding"].dataType in (ArrayType(FloatType()), ArrayType(FloatType(), False)) for rows in (vectors, queries))
    kind = "array<float>" if single else "array<double>"

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is greater than infinity
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))

    known = usable(vectors)
    usual = known.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.avg(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x)).alias("square")
    ).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = usual["size"]
    same = Window.partitionBy("vector").orderBy("vec_id")
    searched = known.where(F.size("vector") == size).withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n")
    asked = usable(queries).where(F.size("vector") == size).withColumn("asks", F.lit(True))
    rows = searched.withColumn("asks", F.lit(False)).union(asked)
    keys = _keys(curves, size, float((usual["square"] / size) ** 0.5), seed)
    placed = (
        rows.mapInPandas(keys, f"vec_id long, vector {kind}, asks boolean, keys array<long>")
        .select("vec_id", "vector", "asks", F.posexplode("keys").alias("curve", "key"))
        .repartitionByRange("curve", "key", "vec_id")
        .sortWithinPartitions("curve", "key", "vec_id")
        .select("curve", "vec_id", "vector", "asks", F.monotonically_increasing_id().alias("place"))
    )
    # Places go up by one within a partition, whose number is in the bits above.
    placed = work.write("placed", placed).withColumn("part", F.shiftright("place", 33))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = placed.groupBy("curve", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    parts = parts.select("curve", "part", (before - F.col("first")).alias("before"))
    total = placed.where("curve = 0").count()
    blocks, near = cut(total, reach)
    placed = placed.join(parts, ["curve", "part"]).select(
        "curve", "vec_id", "vector", "asks", F.floor((F.col("before") + F.col("place")) * blocks / total).alias("block")
    )
    reached = F.sequence(F.greatest(F.col("block") - near, F.lit(0)), F.least(F.col("block") + near, F.lit(blocks - 1)))
    asking = placed.where("asks").select("curve", "vec_id", "vector", F.explode(reached)).toDF("curve", "vec_id", "vector", "block")
    searched = placed.where("not asks").select("curve", "vec_id", "vector", "block").toDF("curve", "vec_id", "vector", "block")
    found = (
        asking.groupBy("curve", "block")
        .cogroup(searched.groupBy("curve", "block"))
        .applyInPandas(_nearest(k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = found.repartition("query_id").distinct().withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
