"""Collocations of two to four words, found by dynamic itemset counting.

Documents are dealt into shards that are scanned in turn, round after round.
All lengths are counted together: a longer phrase joins as soon as both phrases
inside it that are one word shorter have reached the threshold, in the middle of
a round if need be, and is then counted for exactly one full round, so that every
shard adds to its count once.  Rare phrases never get longer ones counted.

Tasks learn which phrases have reached the threshold from a table of fixed size
with one byte a slot: the scan after which a phrase of that slot did so.  Phrases
that share a slot can only make more phrases be counted, never fewer, and never
change a count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradeflow.llm.words import mix, windows
from tradeflow.llm.wordscan import Words, byte_set, passed, scan
from tradeflow.llm.workspace import Workspace, in_turn

LONGEST = 4
#: Bytes that end a piece of text, and those that separate words.
BREAKS = byte_set(b".,;:!?\x0a\x0b\x0c\x0d")
GAPS = BREAKS | byte_set(b"\x20\x09")
#: Parts that the documents are scanned in.
SHARDS = 2
#: Slots of the table that tasks get, one byte each, and how many of them travel to the driver in a row.
SLOTS, CHUNK = 1 << 25, 1 << 15
NEVER = 255
#: Distinct phrases a task adds up before it hands them on.
TALLY_ROWS = 2_000_000
#: Parts of a shard; phrases are spelled from one part first.
NAME_PARTS = 8
#: Parts that the phrases of a language are ranked in first.
RANK_PARTS = 64

Grams = list[tuple[np.ndarray, np.ndarray]]


def _grams(batch: pa.RecordBatch) -> tuple[Words, Grams]:
    """The words of a batch and, per length from 0 to LONGEST, each place's phrase and whether it lies in one piece.

    A phrase is a hash of its words and its language; the phrase without words stands for the language.
    """
    words = scan(batch.column("text"), GAPS, fold=True)
    tongues = np.array([xxhash.xxh3_64_intdigest(lang) for lang in batch.column("lang").to_pylist()], np.uint64)
    tongue = tongues[words.rows] if len(words.rows) else np.empty(0, np.uint64)
    pieces = passed(np.flatnonzero(BREAKS[words.data]), words.starts)
    grams = [(tongue, np.ones(len(tongue), bool))]
    for length in range(1, LONGEST + 1):
        count = max(len(tongue) - length + 1, 0)
        whole = pieces[:count] == pieces[length - 1 :][:count]
        grams.append((mix(windows(words.hashes, length) ^ tongue[:count]), whole))
    return words, grams


def _slots(grams: np.ndarray, table: np.ndarray) -> np.ndarray:
    """What a table of slots holds for each phrase."""
    return table[(grams & np.uint64(len(table) - 1)).view(np.int64)]


def _since(shorter: np.ndarray, reached: np.ndarray) -> np.ndarray:
    """The scan from which phrases are counted, given those inside them that are one word shorter."""
    scans = _slots(shorter, reached).astype(np.int16)
    return np.maximum(scans[:-1], scans[1:]) + 1


class _Tally:
    """Counts of one length, added up as batches come in."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.rows = 0

    def add(self, grams: np.ndarray, since: np.ndarray | None) -> None:
        distinct, first, counts = np.unique(grams, return_index=True, return_counts=True)
        self.parts.append((distinct, np.zeros(len(distinct), np.int16) if since is None else since[first], counts))
        self.rows += len(distinct)

    def take(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams, since, counts = (np.concatenate(columns) for columns in zip(*self.parts))
        order = np.argsort(grams, kind="stable")
        grams, since, counts = grams[order], since[order], counts[order]
        edges = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        self.parts, self.rows = [], 0
        return grams[edges], since[edges], np.add.reduceat(counts, edges)


def _scan_shard(reached, step: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases that take part in scan ``step``."""

    def rows(length: int, tally: _Tally) -> Iterator[pa.RecordBatch]:
        if tally.rows:
            grams, since, counts = tally.take()
            lengths = np.full(len(grams), length, np.int8)
            columns = [lengths, grams.view(np.int64), since.astype(np.int32), counts]
            table = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "gram", "since", "n"])
            for at in range(0, table.num_rows, 100_000):
                yield table.slice(at, 100_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = [_Tally() for _ in range(LONGEST + 1)]
        for batch in in_turn(batches):
            _, grams = _grams(batch)
            for length, (found, whole) in enumerate(grams):
                since = None
                if length >= 2 and len(found):
                    since = _since(grams[length - 1][0], reached.value)
                    whole = whole & (since <= step) & (step < since + shards)
                    since = since[whole]
                elif step >= shards:
                    continue
                if whole.any():
                    tallies[length].add(found[whole], since)
                if tallies[length].rows > TALLY_ROWS:
                    yield from rows(length, tallies[length])
        for length, tally in enumerate(tallies):
            yield from rows(length, tally)

    return count


def _name(wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spell out the phrases of wanted slots, each about once a task."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.empty(0, np.uint64) for _ in range(LONGEST + 1)]
        for batch in in_turn(batches):
            words, grams = _grams(batch)
            langs = batch.column("lang").to_pylist()
            found: list[tuple[int, str, bytes]] = []
            for length, (phrases, whole) in enumerate(grams):
                places = np.flatnonzero(whole & (_slots(phrases, wanted.value) != NEVER))
                distinct, first = np.unique(phrases[places], return_index=True)
                fresh = ~np.isin(distinct, known[length])
                known[length] = np.union1d(known[length] if len(known[length]) < TALLY_ROWS else distinct[:0], distinct)
                for gram, at in zip(distinct[fresh].view(np.int64).tolist(), places[first[fresh]].tolist()):
                    text = words.text(at, at + length - 1).lower() if length else b""
                    found.append((gram, langs[words.rows[at]], text))
            columns = list(zip(*found)) or [(), (), ()]
            kinds = [pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["gram", "lang", "phrase"])

    return spell


def _spelled(texts: DataFrame, counts: DataFrame, work: Workspace) -> DataFrame:
    """Add ``lang`` and ``phrase`` to counted phrases.

    A frequent phrase is nearly everywhere, so a small part of the documents has
    most of them; the others are looked for only to spell what is missing there.
    """
    spark, missing, named = texts.sparkSession, counts, []
    first = F.col("part") % NAME_PARTS == 0
    for turn, some in enumerate((first, ~first)):
        wanted = np.full(SLOTS, NEVER, np.uint8)
        _mark(wanted, missing, turn)
        names = texts.where(some).select("lang", "text").mapInArrow(
            _name(spark.sparkContext.broadcast(wanted)), "gram long, lang string, phrase binary"
        )
        names = names.groupBy("gram").agg(F.min("lang").alias("lang"), F.min("phrase").cast("string").alias("phrase"))
        named.append(work.write(f"named_{turn}", missing.join(names, "gram").select("lang", "phrase", "length", "n", "gram")))
        missing = missing.join(named[turn], "gram", "left_anti")
    return named[0].unionByName(named[1]).drop("gram")


def _pack(slots: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(CHUNK, bool)
    bits[slots["slot"].to_numpy() % CHUNK] = True
    return pd.DataFrame({"chunk": [int(slots["slot"].iloc[0]) // CHUNK], "bits": [zlib.compress(np.packbits(bits).tobytes())]})


def _mark(reached: np.ndarray, frequent: DataFrame, step: int) -> bool:
    """Note in ``reached`` the slots of phrases that got there by this scan; tells whether any is new."""
    slots = frequent.select((F.col("gram").bitwiseAND(SLOTS - 1)).alias("slot")).distinct()
    news = False
    for row in slots.groupBy((F.col("slot") / CHUNK).cast("long")).applyInPandas(_pack, "chunk long, bits binary").collect():
        part = reached[row.chunk * CHUNK : (row.chunk + 1) * CHUNK]
        fresh = np.unpackbits(np.frombuffer(zlib.decompress(row.bits), np.uint8)).view(bool) & (part == NEVER)
        part[fresh] = step
        news |= bool(fresh.any())
    return news


def frequent_phrases(docs: DataFrame, least: int = 30, shards: int = SHARDS) -> DataFrame:
    """Count every phrase of up to four words that occurs ``least`` times in a language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    A-Z are lower-cased.  Phrases lie within pieces between ``.,;:!?`` and line
    ends; words are separated by spaces and tabs.  A null ``lang`` counts as
    ``und``; null and empty texts have no words; rows are counted as often as
    they occur.

    Returns ``lang, phrase, length, n``: the words joined by one space, how many
    they are, and all occurrences, overlapping ones included.  The phrase of
    length 0 has the number of all words of its language, however few.  Phrases
    are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "collocations")
    texts = docs.where("text IS NOT NULL").select(
        F.coalesce("lang", F.lit("und")).alias("lang"),
        F.concat("text", F.lit("\n")).alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards * NAME_PARTS)).alias("part"),
    )
    reached = np.full(SLOTS, NEVER, np.uint8)
    totals, step, last = None, 0, -1
    while step <= last + shards:  # what joined after the last change has had its full round
        sent = spark.sparkContext.broadcast(reached)
        counted = texts.where(F.col("part").between(step % shards * NAME_PARTS, (step % shards + 1) * NAME_PARTS - 1)).select("lang", "text").mapInArrow(
            _scan_shard(sent, step, shards), "length byte, gram long, since int, n long"
        )
        merged = (counted if totals is None else totals.union(counted)).groupBy("length", "gram")
        merged = merged.agg(F.min("since").alias("since"), F.sum("n").alias("n"))
        open_round = F.col("since") + shards - 1 > step
        totals = work.write(f"scan_{step}", merged.where((F.col("length") == 0) | (F.col("n") >= least) | open_round))
        work.drop(f"scan_{step - 1}")
        if _mark(reached, totals.where(F.col("length").between(1, LONGEST - 1) & (F.col("n") >= least)), step):
            last = step
        sent.destroy()
        step += 1
    return _spelled(texts, totals, work)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, shards: int = SHARDS) -> DataFrame:
    """The phrases of each language whose words belong together most.

    A phrase of two to four words that occurs ``a >= least`` times is cut in two
    at each place; ``l`` and ``r`` are the occurrences of its parts, and the score
    is 2,000,000 times ``a / (l + r)``, rounded down: 1,000,000 if neither part
    occurs elsewhere.  The cut with the lowest score counts, and of equal ones the
    first.  A phrase goes if a longer one that holds it occurs ``covered`` percent
    as often.  See ``frequent_phrases`` for what counts as a phrase.

    Returns the ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    counts = frequent_phrases(docs, least, shards)
    phrases = counts.where("length > 0")
    words = F.split("phrase", " ")
    longer = phrases.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))

    cuts = longer.withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
    cuts = cuts.withColumn("left", F.expr("array_join(slice(words, 1, k), ' ')"))
    cuts = cuts.withColumn("right", F.expr("array_join(slice(words, k + 1, length), ' ')"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = longer.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)")))
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, length - size + 1)")))
    inner = inner.groupBy("lang", F.expr("array_join(slice(words, at, size), ' ')").alias("phrase")).agg(F.max("a").alias("around"))
    hidden = F.expr(f"100 * cast(around as decimal(20, 0)) >= {covered} * cast(a as decimal(20, 0))")
    open_phrases = scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(hidden, F.lit(False)))

    ranked = open_phrases.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))  # a large language is ranked in parts first
    ranked = ranked.withColumn("part", part)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    sizes = counts.where("length = 0").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents of a data folder."""
    found = collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("rank", F.col("rank").cast("long"))
