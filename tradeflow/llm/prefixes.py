"""A trie of conversation prefixes, built by van Emde Boas recursion.

Sequences of turns are cut at half depth.  Each distinct upper half is named and
goes on as one sequence, carrying the totals of all that continue below it; the
lower halves form one trie under each name.  Upper and lower parts are cut again
in the same way, all of them in the same Spark job, until one turn is left of
each: after log2(depth) levels every node is known, with what was grafted onto
it.  Common beginnings shrink to one row at the first cut that they reach, so a
prefix that very many conversations share is no large group anywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflow.llm.workspace import Workspace

#: Conversation ids that share all but this many low bits are listed in one row.
ID_BITS = 16


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _block_codes(turns: DataFrame, levels: int, work: Workspace) -> list[DataFrame]:
    """Per level, a code for each full block of 2^level turns of a conversation."""
    code = _digest(F.length("role").cast("string"), F.lit(":"), "role", "text")
    blocks = turns.select("conv_id", (F.col("place") - 1).alias("block"), code.alias("code"), F.length("text").cast("long").alias("size"))
    codes = [work.write("codes_0", blocks)]
    for level in range(1, levels):
        below, even = codes[-1], F.col("block") % 2 == 0
        halves = below.groupBy("conv_id", F.expr("block div 2").alias("block")).agg(
            F.max(F.when(even, F.col("code"))).alias("left"), F.max(F.when(~even, F.col("code"))).alias("right")
        )
        halves = halves.where("left IS NOT NULL AND right IS NOT NULL")
        codes.append(work.write(f"codes_{level}", halves.select("conv_id", "block", _digest(F.col("left"), F.col("right")).alias("code"))))
    return codes


def _sum_on_paths(
    sequences: DataFrame, values: list[str], codes: list[DataFrame], work: Workspace, label: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add up the values of sequences on every trie node that they pass or end at.

    ``sequences`` has ``conv_id``, ``length`` (its first so many turns, at least
    one and fewer than 2^levels) and the values.  Returns the nodes (``conv_id``
    of the smallest sequence through it, ``depth``, ``root``: its parent's name,
    ``size`` of its turn, sums), the names (``name, depth, conv_id``) and the name
    that each sequence ends at (``conv_id, name``).
    """
    columns = ["conv_id", "length", "block", "root", *values]
    state = sequences.select("conv_id", "length", F.lit(0).cast("long").alias("block"), F.lit(b"").alias("root"), *values)
    names, ends = [], []
    for level in range(len(codes), 0, -1):
        cut = (2 * F.col("block") + 1) * 2 ** (level - 1)
        code = codes[level - 1].select("conv_id", F.expr("block div 2").alias("block"), "code").where(codes[level - 1]["block"] % 2 == 0)
        deep = state.withColumn("cut", cut).where("length >= cut").join(code, ["conv_id", "block"])
        deep = work.write(f"{label}_deep_{level}", deep.withColumn("name", _digest(F.col("root"), F.col("code"))))
        tops = deep.groupBy("block", "root", "name", "cut").agg(F.min("conv_id").alias("conv_id"), *(F.sum(v).alias(v) for v in values))
        tops = work.write(f"{label}_tops_{level}", tops)
        names.append(tops.select("name", F.col("cut").alias("depth"), "conv_id"))
        ends.append(deep.where("length = cut").select("conv_id", "name"))
        upper = state.where(F.col("length") < cut).unionByName(tops.withColumnRenamed("cut", "length").select(*columns))
        lower = deep.where("length > cut").withColumn("root", F.col("name")).withColumn("block", 2 * F.col("block") + 1)
        state = work.write(f"{label}_{level}", upper.withColumn("block", 2 * F.col("block")).unionByName(lower.select(*columns)))
    nodes = state.join(codes[0], ["conv_id", "block"]).groupBy("block", "root", "code", "size")
    nodes = nodes.agg(F.min("conv_id").alias("conv_id"), *(F.sum(v).alias(v) for v in values))
    nodes = nodes.select("conv_id", (F.col("block") + 1).alias("depth"), "root", "size", *values)
    return work.write(f"{label}_nodes", nodes), _union(names), _union(ends)


def _union(tables: list[DataFrame]) -> DataFrame:
    union = tables[0]
    for table in tables[1:]:
        union = union.unionByName(table)
    return union


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per name over its lists, which follow each other in order; no list is ever put together whole."""
    name, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for at, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
            if at != name:
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield _hashes(done)
    if name is not None:
        yield _hashes([(name, digest.hexdigest())])


def _hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    names, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["name", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    ``turns`` has ``conv_id`` (an integer), ``turn`` (the order, null first; ties go
    by role, then text), ``role`` and ``text``; null roles and texts are empty, other
    columns are ignored, and rows without ``conv_id`` belong to no conversation.
    ``conversations`` may list ids that have no turns at all.  Without any
    conversation there is no row.

    A node is named by its smallest member and its depth.  Columns: ``conv_id``,
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members: the
    conversations that start so), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included), ``saved_tokens`` (characters that
    sharing the subtree's turns saves: each node's last text once for every member
    but one) and ``ends_sha256`` (of the ids of members that end here, ascending and
    separated by commas).  One task numbers the turns of one conversation.
    """
    spark = turns.sparkSession
    work = Workspace(spark, "prefixes")
    filled = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    filled = work.write("turns", filled.withColumn("place", F.row_number().over(order).cast("long")))
    lengths = filled.groupBy("conv_id").agg(F.max("place").alias("length"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        lengths = ids.withColumn("length", F.lit(0).cast("long")).union(lengths).groupBy("conv_id").agg(F.max("length").alias("length"))
    lengths = work.write("lengths", lengths.withColumn("n_convs", F.lit(1).cast("long")))
    longest, n_convs, smallest = lengths.agg(F.max("length"), F.count("*"), F.min("conv_id")).first()
    levels = max(1, (longest or 0).bit_length())  # 2^levels exceeds every length
    codes = _block_codes(filled, levels, work)

    nodes, names, ends = _sum_on_paths(lengths.where("length > 0"), ["n_convs"], codes, work, "members")
    top = spark.range(1 if n_convs else 0)
    names = names.unionByName(top.select(F.lit(b"").alias("name"), F.lit(0).cast("long").alias("depth"), F.lit(smallest).cast("long").alias("conv_id")))
    parents = names.select(F.col("name").alias("root"), F.col("conv_id").alias("parent_conv_id"))
    nodes = work.write("nodes", nodes.join(parents, "root"))
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.drop("root").unionByName(
        names.where("depth = 0").select("conv_id", "depth", F.lit(n_convs).cast("long").alias("n_convs")), allowMissingColumns=True
    )
    nodes = nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    nodes = work.write("own", nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))))

    sums = ["n_leaves", "saved_tokens"]
    below = nodes.where("depth > 0").select("conv_id", F.col("depth").alias("length"), *sums)
    totals, _, _ = _sum_on_paths(below, sums, codes, work, "totals")
    whole = nodes.groupBy().agg(*(F.sum(value).alias(value) for value in sums)).where("n_leaves IS NOT NULL")
    totals = totals.select("conv_id", "depth", *sums).unionByName(
        whole.select(F.lit(smallest).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), *sums)
    )
    listed = ends.unionByName(lengths.where("length = 0").select("conv_id", F.lit(b"").alias("name")))
    listed = listed.groupBy("name", F.shiftright("conv_id", ID_BITS).alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    listed = listed.select("name", "part", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    hashes = listed.repartition("name").sortWithinPartitions("name", "part").select("name", "ids")
    hashes = hashes.mapInArrow(_hash_lists, "name binary, ends_sha256 string").join(names, "name").drop("name")

    result = nodes.drop(*sums, "size").join(totals, ["conv_id", "depth"]).join(hashes, ["conv_id", "depth"], "left")
    # the root's leaves: itself, if no conversation has turns
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
