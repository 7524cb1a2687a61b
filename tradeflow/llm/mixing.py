"""Mix sources to target weights, shard by shard.

Every source is dealt into blocks of about two thousand documents by a hash,
which is its permutation.  A target becomes an exact number of blocks: whole
passes over the source, then the first blocks of one more pass, the last of
them filled document by document.  A tree splits the pool of all sources'
blocks among the output shards, halving the shards at each step and drawing
the sources' counts from the multivariate hypergeometric distribution, as if
blocks were dealt without replacement.  A shard therefore holds an exact count
of blocks of each source, disjoint from the others', and is shuffled locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflow.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_DOCS = 2048


def target_sizes(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = 3.0) -> np.ndarray:
    """Share ``total`` by weight; no share exceeds ``most`` times its source's size, the excess goes to the others."""
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = min(float(total), most * float(sizes.sum()))
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0.0)
        full = open_ & (share >= most * sizes)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = most * sizes[full]
        left -= targets[full].sum()
        open_ &= ~full
    return targets


def split_blocks(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal each source's blocks among the shards; a row per shard, a column per source, exact column sums."""
    random = np.random.default_rng(seed)

    def deal(pool: np.ndarray, count: int) -> list[np.ndarray]:
        if count == 1:
            return [pool]
        left = random.multivariate_hypergeometric(pool, int(pool.sum()) * (count // 2) // count, method="marginals")
        return deal(left, count // 2) + deal(pool - left, count - count // 2)

    return np.array(deal(blocks.astype(np.int64), shards))


def _fill(batches: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
    """Take documents of one source's last block, in permuted order, while they bring the sum nearer the rest."""
    rows = batches.sort_values(["draw", "doc_id", "text_key"], kind="stable")
    left, taken = float(rows["rest"].iloc[0]), []
    for size in rows["size"]:
        take = size <= left
        taken.append(take)
        left -= size if take else 0
    missed = [(abs(left - size), i) for i, (size, take) in enumerate(zip(rows["size"], taken, strict=True)) if not take]
    if missed and min(missed)[0] < left:
        taken[min(missed)[1]] = True
    return rows.assign(extra=taken)[["doc_id", "text_key", "source_rank", "size", "block", "extra"]]


def plan_mix(
    docs: DataFrame, total_share: float = 1.0, most: float = 3.0, shards: int | None = None, seed: int = 1,
    weights: dict[str | None, float] | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Decide how often the mix takes each document, and in which shards.

    The mix holds ``total_share`` of all words.  ``weights`` maps sources to
    weights; without it, sources in code-point order, null last, weigh 1, 2, 3,
    1, 2, 3 and so on.  ``shards`` is by default the session's number of shuffle
    partitions, so that shards stay of a size that one task can sort; it changes
    where copies lie, not which are taken.  Returns a row per document: ``doc_id, text_key, source,
    size`` (words; 0 for null), ``source_size, target`` (its source's words)
    and ``shards``, one entry per copy taken.  Equal input gives equal output.
    Only one row per source reaches the driver.  A document without words is
    dealt like the others.  An empty table gives an empty plan.
    """
    spark = docs.sparkSession
    work, shards = Workspace(spark, "mix"), shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = work.write(
        "sizes",
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.xxhash64(text_col).alias("text_key"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).orderBy(F.asc_nulls_last("source")).toPandas()
    sizes, names = sources["size"].to_numpy(np.float64), [x if isinstance(x, str) else None for x in sources["source"]]
    given = np.array([i % 3 + 1 if weights is None else weights.get(name, 0) for i, name in enumerate(names)], np.float64)
    targets = np.zeros(len(names))
    if (given > 0).any():
        targets[given > 0] = target_sizes(sizes[given > 0], given[given > 0], total_share * sizes.sum(), most)
    passes = np.floor(targets / np.maximum(sizes, 1) + 1e-12)
    blocks = np.ceil(sources["docs"].to_numpy(np.float64) / BLOCK_DOCS)
    plan = spark.createDataFrame(
        [
            (i, name, int(size), float(target), int(n), int(k), float(max(target - n * size, 0)))
            for i, (name, size, target, n, k) in enumerate(zip(names, sizes, targets, passes, blocks, strict=True))
        ],
        "source_rank int, source string, source_size long, target double, passes int, blocks long, rest double",
    )
    dealt = rows.join(plan.select("source_rank", F.col("source").alias("s"), "blocks"), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "text_key", "source_rank", "size", F.xxhash64(F.lit(seed), "doc_id", "text_key").alias("draw"), "blocks"
    )
    dealt = dealt.withColumn("block", F.pmod("draw", "blocks")).drop("blocks")
    ordered = Window.partitionBy("source_rank").orderBy("block")
    pool = (
        dealt.groupBy("source_rank", "block")
        .agg(F.sum("size").alias("words"))
        .withColumn("place", F.row_number().over(ordered) - 1)
        .withColumn("rest", -F.sum("words").over(ordered) + F.col("words"))
        .join(plan.select("source_rank", "passes", F.col("rest").alias("room")), "source_rank")
        .withColumn("rest", F.col("rest") + F.col("room"))
        .withColumn("more", F.when(F.col("rest") <= 0, 0).when(F.col("rest") >= F.col("words"), 1).otherwise(2))
    )
    pool = work.write("blocks", pool)
    counts = {r["source_rank"]: r for r in pool.groupBy("source_rank").agg(F.count("*").alias("n"), F.sum((F.col("more") > 0).cast("int")).alias("more")).collect()}
    drawn = np.array([passes[i] * counts[i]["n"] + counts[i]["more"] for i in range(len(names))])
    bounds = np.cumsum(split_blocks(drawn, shards, seed), axis=0).T if len(names) else []
    quotas = spark.createDataFrame(
        [(i, counts[i]["n"], [int(x) for x in row]) for i, row in enumerate(bounds)], "source_rank int, n long, bounds array<long>"
    )
    #: The k-th block drawn from a source lies in the shard whose range of the source's quota holds k.
    shard = lambda k: F.size(F.filter("bounds", lambda bound: bound <= k * F.col("n") + F.col("place")))
    placed = pool.join(quotas, "source_rank").select(
        "source_rank", "block", "rest", "more",
        F.when(F.col("passes") > 0, F.transform(F.sequence(F.lit(0), F.col("passes") - 1), shard)).otherwise(F.array().cast("array<int>")).alias("whole"),
        F.array(shard(F.col("passes"))).alias("last"),
    )
    placed = work.write("placed", placed)
    edge = dealt.join(placed.where("more = 2").select("source_rank", "block", "rest"), ["source_rank", "block"])
    edge = edge.groupBy("source_rank").applyInPandas(_fill, "doc_id long, text_key long, source_rank int, size long, block long, extra boolean")
    plain = dealt.join(placed.where("more < 2").select("source_rank", "block", "more"), ["source_rank", "block"])
    plain = plain.select("doc_id", "text_key", "source_rank", "size", "block", (F.col("more") == 1).alias("extra"))
    return (
        plain.union(edge)
        .join(placed.select("source_rank", "block", "whole", "last"), ["source_rank", "block"])
        .join(plan.select("source_rank", "source", "source_size", "target"), "source_rank")
        .select(
            "doc_id", "text_key", "source", "size", "source_size", "target",
            F.when(F.col("extra"), F.concat("whole", "last")).otherwise(F.col("whole")).alias("shards"),
        )
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, **options) -> DataFrame:
    """The documents the mix takes, one row per copy, laid out in shuffled shards.

    All columns of ``docs`` stay as they are.  ``options`` are those of
    ``plan_mix``.  Rows that repeat both id and text share one decision.
    """
    plan = plan_mix(docs, id_col=id_col, text_col=text_col, seed=seed, **options)
    plan = plan.where(F.size("shards") > 0).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), F.col("shards").alias("_shards"))
    plan = plan.dropDuplicates(["_id", "_text"])
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_text"))
    copies = docs.join(plan, same).select(*docs.columns, F.posexplode("_shards").alias("_copy", "_shard"))
    return (
        copies.repartition("_shard")
        .sortWithinPartitions("_shard", F.xxhash64(F.lit(seed), F.col("_copy"), F.col(id_col)))
        .select(*docs.columns)
    )


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by weights 1, 2, 3 takes, repeats counted."""
    plan = plan_mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), F.size("shards").alias("copies"))
