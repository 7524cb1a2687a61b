"""Passages that earlier documents hold already, located by Aho-Corasick automata.

1. *Confirm* which passages recur.  Of each run of 13 words the seven-word
   gram with the least hash is its anchor; a run can only recur where its anchor
   does.  Runs at recurring anchors are counted, which gives every recurring
   run and the first document that holds it.
2. *Compile* automata.  Documents are dealt into blocks.  A block gets the
   passages of first documents that its own documents repeat, each once, and
   builds one automaton from them.
3. *Stream* all documents of a block through its automaton, which locates every
   occurrence in their words.

A passage that very many documents share reaches each block once, so neither
its documents nor its links ever meet in one task.  The automaton compares
words, not hashes: nothing is removed because two hashes happen to be equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.suffixes import sliding_minimum
from tradeflow.llm.words import windows
from tradeflow.llm.wordscan import Words, scan
from tradeflow.llm.workspace import Workspace

#: Words in a run, and in the grams that anchor it.
RUN, GRAM = 13, 7
#: Runs that one row of a phrase table covers; longer passages take several rows.
PHRASE_RUNS = 100
#: Words of the documents that share an automaton, on average.
BLOCK_WORDS = 250_000
PHRASE, COPY, DOCUMENT = 0, 1, 2
#: Second letters of coded words, and the code of words that no phrase has.
LETTERS, UNKNOWN = 128, "\0\0"


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the run that starts at each word, and whether the run lies in one text."""
    if len(words.hashes) < RUN:
        return np.empty(0, np.uint64), np.empty(0, bool)
    anchors = sliding_minimum(windows(words.hashes, GRAM), RUN - GRAM + 1)
    return anchors, words.rows[: 1 - RUN] == words.rows[RUN - 1 :]


def _anchor_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = scan(batch.column("text"))
        anchors, whole = _anchors(words)
        anchors, rows = anchors[whole], words.rows[: len(whole)][whole]
        order = np.lexsort((anchors, rows))
        anchors, rows = anchors[order], rows[order]
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
        anchors, rows = anchors[fresh], rows[fresh]
        ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        counts = np.bincount(words.rows, minlength=batch.num_rows)
        lists = pa.ListArray.from_arrays(ends, pa.array(anchors.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("digest"), pa.array(counts, pa.int64()), lists],
            ["doc_id", "digest", "n_words", "anchors"],
        )


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out the passages whose anchors recur, with the hashes of their runs."""
    for batch in batches:
        words = scan(batch.column("text"))
        anchors, whole = _anchors(words)
        recurring = batch.column("anchors").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        places = np.flatnonzero(whole & np.isin(anchors, recurring))
        runs = windows(words.hashes, RUN).view(np.int64)
        breaks = (np.diff(places) != 1) | (np.diff(words.rows[places]) != 0)
        edges = [0, *(np.flatnonzero(breaks) + 1).tolist(), len(places)] if len(places) else []
        pieces = [
            (int(places[at]), int(places[min(at + PHRASE_RUNS, stop) - 1]))
            for start, stop in zip(edges, edges[1:])
            for at in range(start, stop, PHRASE_RUNS)
        ]
        firsts = np.array([first for first, _ in pieces], np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(words.rows[firsts])),
                pa.array(firsts),
                pa.array([words.text(first, last + RUN - 1) for first, last in pieces], pa.binary()),
                pa.array([runs[first : last + 1] for first, last in pieces], pa.list_(pa.int64())),
            ],
            ["doc_id", "place", "words", "runs"],
        )


def _two_letters(number: int) -> str:
    """A word as a letter of one range and a letter of another.

    An automaton looks through the letters that may follow one by one, so each
    step must have few.  With ranges apart, a match starts where a word does.
    """
    return chr(LETTERS + 1 + number // LETTERS) + chr(1 + number % LETTERS)


class _Automaton:
    """All runs of the phrases a block was given, each with the least document that is known to hold it."""

    def __init__(self) -> None:
        self.codes: dict[bytes, str] = {}
        self.holders: dict[str, int] = {}
        self.copies: set[tuple[int, str]] = set()
        self.compiled: ahocorasick.Automaton | None = None

    def add(self, phrase: bytes, doc_id: int) -> None:
        words = phrase.split()
        for word in words:
            if word not in self.codes:
                self.codes[word] = _two_letters(len(self.codes))
        coded = "".join(map(self.codes.__getitem__, words))
        for at in range(0, len(coded) - 2 * RUN + 1, 2):
            run = coded[at : at + 2 * RUN]
            if self.holders.get(run, doc_id) >= doc_id:
                self.holders[run] = doc_id

    def repeated(self, words: list[bytes], doc_id: int) -> np.ndarray:
        """Tell of each word whether a run that covers it also starts in a smaller document."""
        if self.holders:
            self.compiled = ahocorasick.Automaton()
            for run, holder in self.holders.items():
                self.compiled.add_word(run, holder)
            self.compiled.make_automaton()
            self.holders = {}
        covered = np.zeros(len(words) + 1, np.int64)
        if self.compiled is not None and len(words) >= RUN:
            coded = "".join(map(self.codes.get, words, repeat(UNKNOWN)))
            ends = np.array([end // 2 for end, holder in self.compiled.iter(coded) if holder < doc_id], np.int64)
            covered[ends + 1] -= 1
            np.add.at(covered, ends - RUN + 1, 1)
        return np.cumsum(covered[:-1]) > 0


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by block: first its phrases, then the copies among its documents, then the documents."""
    block, automaton = None, _Automaton()
    for batch in batches:
        found = []
        for at, kind, doc_id, digest, text in zip(*(column.to_pylist() for column in batch.columns)):
            if at != block:
                block, automaton = at, _Automaton()
            if kind == PHRASE:
                automaton.add(text, doc_id)
            elif kind == COPY:
                automaton.copies.add((doc_id, digest))
            else:
                words = text.split()
                if len(words) < RUN or doc_id is None:
                    gone = np.zeros(len(words), bool)
                elif (doc_id, digest) in automaton.copies:
                    gone = np.ones(len(words), bool)
                else:
                    gone = automaton.repeated(words, doc_id)
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                spans = [{"start": a, "words": b - a} for a, b in zip(edges[::2], edges[1::2])]
                if spans:
                    kept = [word for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)]) for word in words[a:b]]
                else:
                    kept = words
                found.append((doc_id, len(words), spans, b" ".join(kept)))
        columns = list(zip(*found)) or [(), (), (), ()]
        span = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))
        kinds = [pa.int64(), pa.int64(), span, pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)], ["doc_id", "n_words", "removed", "kept"]
        )


def remove_known_passages(docs: DataFrame) -> DataFrame:
    """Remove from each document what a document with a smaller id has said already.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Words are runs of characters other than ASCII white space.  A
    word goes if one of the runs of 13 words that cover it also occurs in a
    document with a smaller ``doc_id``; texts are judged as they came in.

    Returns one row per input row: ``doc_id``, ``n_words``, ``removed`` (spans
    of words: ``start``, ``words``) and ``kept`` (the other words, joined by one
    space).  Null and empty texts have no words.  Texts under 13 words stay
    whole.  Of equal texts the one with the smallest id stays; rows that share an
    id take nothing from each other.  A null id is neither smaller nor greater
    than any other: such a row stays whole and removes nothing elsewhere.
    """
    work = Workspace(docs.sparkSession, "passages")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.md5("text"))
    known = texts.where("doc_id IS NOT NULL").withColumn("text", F.concat("text", F.lit("\n")))

    sets = work.write(
        "anchors",
        known.select("doc_id", "digest", "text").mapInArrow(
            _anchor_sets, "doc_id long, digest string, n_words long, anchors array<long>"
        ),
    )
    blocks = (sets.agg(F.sum("n_words")).first()[0] or 0) // BLOCK_WORDS + 1
    first = sets.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = sets.select("doc_id", "digest").join(first, "digest").where("doc_id > first").select("doc_id", "digest")
    copies = work.write("copies", copies.distinct())

    anchors = sets.select("doc_id", "digest", F.explode("anchors").alias("anchor"))
    recurring = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = anchors.join(recurring, "anchor").groupBy("doc_id", "digest").agg(F.collect_list("anchor").alias("anchors"))
    wanted = work.write("wanted", wanted.join(copies, ["doc_id", "digest"], "left_anti"))
    work.drop("anchors")
    phrases = work.write(
        "phrases",
        known.join(wanted.hint("shuffle_hash"), ["doc_id", "digest"])
        .select("doc_id", "text", "anchors")
        .mapInArrow(_phrases, "doc_id long, place long, words binary, runs array<long>"),
    )
    work.drop("wanted")

    runs = phrases.select("doc_id", "place", F.explode("runs").alias("run"))
    holders = runs.groupBy("run").agg(
        F.min("doc_id").alias("holder"), F.min_by("place", "doc_id").alias("at"), F.count("*").alias("n")
    )
    repeats = runs.select("doc_id", "run").join(holders.where("n > 1"), "run").where("doc_id > holder")
    needed = repeats.select(_block(F.col("doc_id"), blocks).alias("block"), "holder", "at").distinct()
    given = needed.join(phrases, (F.col("holder") == F.col("doc_id")) & (F.col("at") == F.col("place")))

    rows = given.select("block", F.lit(PHRASE).alias("kind"), "doc_id", F.lit("").alias("digest"), F.col("words").alias("text"))
    rows = rows.union(
        copies.select(_block(F.col("doc_id"), blocks), F.lit(COPY), "doc_id", "digest", F.lit(b"")),
    ).union(
        texts.select(
            _block(F.coalesce("doc_id", F.xxhash64("text")), blocks), F.lit(DOCUMENT), "doc_id", "digest", F.col("text").cast("binary")
        )
    )
    streamed = rows.repartition("block").sortWithinPartitions("block", "kind")
    located = streamed.mapInArrow(
        _locate, "doc_id long, n_words long, removed array<struct<start: long, words: long>>, kept binary"
    )
    return located.withColumn("kept", F.col("kept").cast("string"))


def _block(doc_id: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(blocks))


def documents_without_known_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of a data folder: its words, how many of them earlier documents hold, and a digest of the rest."""
    cleaned = remove_known_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return cleaned.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
