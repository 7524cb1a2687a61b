"""Repeated passages across documents, by a sparse suffix array.

Instead of every suffix of every text, only those at minimisers are kept: the
places whose eight words have the least hash among twenty places.  The choice
depends on content alone, so a passage of fifty words has a kept suffix at the
same place wherever it occurs, with at least thirty of its words to the right.
Suffixes that agree in thirty words are neighbours in suffix order; each is
matched with the first of its neighbours, and the match is extended word by
word to the left and right over the texts themselves.  Where such a match ends
less than a passage away, suffixes may share a passage with each other that the
first lacks; they are grouped again by the words up to the one that it lacks.

Of all texts with a passage the shortest one keeps it.  So what a very common
passage sends to its many partners is always the smallest text that has it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.words import mix, windows, word_hashes
from tradeflow.llm.workspace import Workspace, in_turn

PASSAGE, CONTEXT, GRAM = 50, 30, 8
#: A passage has PASSAGE - GRAM + 1 places; the first window of them holds a minimiser with CONTEXT words to its right.
WINDOW = PASSAGE - CONTEXT
_PLACES = np.random.default_rng(65_537).integers(1, 2**63, size=CONTEXT, dtype=np.uint64) | np.uint64(1)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NO_ID = 2**63 - 1
#: Passages have the first five columns, suffixes with a longer context the others too.
_FOUND = ["text_key", "start", "length", "other_key", "other_start", "key", "n_words", "before", "after"]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def sparse_suffixes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the kept suffixes of a text, and a hash of the thirty words that each begins with."""
    if len(hashes) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = windows(hashes, GRAM)
    mask = np.uint64((1 << len(grams).bit_length()) - 1)
    ranked = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
    places = np.unique(sliding_minimum(ranked, WINDOW) & mask).astype(np.int64)
    places = places[places <= len(hashes) - CONTEXT]
    keys = mix((hashes[places[:, None] + np.arange(CONTEXT)] * _PLACES).sum(axis=1))
    return places, keys.view(np.int64)


def extend(text: np.ndarray, other: np.ndarray, place: int, shift: int) -> tuple[int, int]:
    """Start and end of the longest match around a place of the text that stands ``shift`` words earlier in the other."""
    low, high = max(0, shift), min(len(text), len(other) + shift)
    breaks = np.flatnonzero(text[low:high] != other[low - shift : high - shift]) + low
    after = int(np.searchsorted(breaks, place))
    return int(breaks[after - 1]) + 1 if after else low, int(breaks[after]) if after < len(breaks) else high


def own_repeats(hashes: np.ndarray, places: np.ndarray, keys: np.ndarray) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Passages that stand further left in the same text, as start, length and earlier start; and which suffixes other texts need.

    A place is matched with the last one before it that begins alike, so words
    repeated over and over are one passage.  Suffixes inside a passage are not
    needed, nor are those in the middle of a shorter run of repeated words.
    """
    spans, last, reached = [], {}, {}
    run_before, run_after = np.zeros(len(places), bool), np.zeros(len(places), bool)
    for i, (place, key) in enumerate(zip(places.tolist(), keys.tolist(), strict=True)):
        before = last.get(key, i)
        shift = place - int(places[before])
        last[key] = i
        run_before[i] = run_after[before] = 0 < shift < CONTEXT
        if shift and reached.get(shift, -1) <= place:
            start, end = extend(hashes, hashes, place, shift)
            reached[shift] = end
            if end - start >= PASSAGE:
                spans.append((start, end - start, start - shift))
    free = ~(run_before & run_after)
    for start, length, _ in spans:
        free &= (places < start) | (places + CONTEXT > start + length)
    return spans, free


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in in_turn(batches):
        rows = []
        for text in batch.pop("text"):
            hashes = word_hashes(text)
            places, keys = sparse_suffixes(hashes)
            own, free = own_repeats(hashes, places, keys)
            rows.append((len(hashes), places[free], keys[free], own))
        yield batch.assign(**dict(zip(("n_words", "places", "keys", "own"), map(list, zip(*rows, strict=True)), strict=True))) if rows else batch.assign(
            n_words=0, places=None, keys=None, own=None
        )


def _extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passages, and the longer contexts by which suffixes may still match others of their neighbours.

    Take fifty words that two suffixes share, and that hold their context.  If the
    first of their neighbours lacks some of them, both matches with it end before
    the same word, to the left or to the right.  So both get the context up to
    that word as a key.  Contexts longer than fifty words are never needed, which
    bounds the keys of a suffix and the number of rounds.
    """
    for batch in in_turn(batches):
        rows = []
        for row in batch.itertuples(index=False):
            text, other, matches = word_hashes(row.text), word_hashes(row.other_text), {}
            for hit in sorted(row.hits, key=lambda hit: hit["place"]):
                place, shift = hit["place"], hit["place"] - hit["other_place"]
                start, end = matches.get(shift, (0, 0))
                if end <= place:
                    start, end = matches[shift] = extend(text, other, place, shift)
                    if end - start >= PASSAGE:
                        rows.append((row.text_key, start, end - start, row.other_key, start - shift, None, None, None, None))
                low, high = place - hit["before"], place + hit["after"]
                for first, last in ((start - 1, high), (low, end + 1)):
                    if 0 <= first and last <= len(text) and last - first <= PASSAGE:
                        key = xxhash.xxh3_64_intdigest(text[first:last].tobytes(), seed=place - first) - 2**63
                        rows.append((row.text_key, place, 0, row.other_key, 0, key, len(text), place - first, last - place))
        yield pd.DataFrame(rows, columns=_FOUND).astype(dict.fromkeys(_FOUND[5:], "Int64"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of fifty words or more that an earlier text has too, or the same text further left.

    Returns a row per passage: ``doc_id, text_key, start, length`` (in words)
    and ``first_doc_id, first_start``, where it also stands and is kept.
    Texts are ordered by their number of words.  Among equal texts the smallest
    id keeps the text, and every other row is one passage from its first word
    to its last.  Rows that repeat both id and text count as one document; null
    and short texts have no passages; a null id is greater than any other.
    """
    work = Workspace(docs.sparkSession, "passages")
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    rows = work.write("rows", texts.mapInPandas(_suffixes, "id long, text_key long, n_words int, places array<int>, keys array<long>, own array<array<int>>"))
    rows = rows.where(F.col("n_words") >= PASSAGE)
    firsts = work.write("firsts", rows.groupBy("text_key").agg(F.min("id").alias("id")))
    distinct = rows.join(firsts, ["text_key", "id"]).dropDuplicates(["text_key", "id"])
    suffixes = work.write(
        "suffixes",
        distinct.select("text_key", "n_words", F.explode(F.arrays_zip("places", "keys")).alias("s")).select(
            F.col("s.keys").alias("key"), "n_words", "text_key", F.col("s.places").alias("place"), F.lit(0).alias("before"), F.lit(CONTEXT).alias("after")
        ),
    )
    place, passages, texts_found, turn = F.struct("n_words", "text_key", "place"), None, None, 0
    while True:
        neighbours = suffixes.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        hits = (
            suffixes.join(neighbours, "key")
            .where(place != F.col("first"))
            .groupBy("text_key", F.col("first.text_key").alias("other_key"))
            .agg(F.collect_list(F.struct("place", "before", "after", F.col("first.place").alias("other_place"))).alias("hits"))
        )
        hits = work.write(f"hits_{turn}", hits)
        if turn and hits.isEmpty():
            break
        if texts_found is None:
            wanted = hits.select("text_key").union(hits.select("other_key")).distinct().join(firsts, "text_key")
            texts_found = work.write(
                "texts", texts.join(wanted, ["text_key", "id"]).dropDuplicates(["text_key", "id"]).select("text_key", "text")
            )
        needed = texts_found
        if turn:  # later rounds concern few texts, and only these are moved
            keys = work.write(f"keys_{turn}", hits.select("text_key").union(hits.select("other_key")).distinct())
            needed = texts_found.join(keys, "text_key", "left_semi")
        found = work.write(
            f"found_{turn}",
            hits.join(needed, "text_key")
            .join(needed.select(F.col("text_key").alias("other_key"), F.col("text").alias("other_text")), "other_key")
            .mapInPandas(_extended, "text_key long, start int, length int, other_key long, other_start int, key long, n_words int, before int, after int"),
        )
        work.drop(f"hits_{turn}", "suffixes")
        new = found.where("key is null").drop(*_FOUND[5:])
        passages = new if passages is None else passages.union(new)
        suffixes = found.where("key is not null").select("key", "n_words", "text_key", F.col("start").alias("place"), "before", "after").distinct()
        turn += 1
    work.drop("texts")
    names = firsts.select(F.col("text_key").alias("other_key"), F.col("id").alias("first_id"))
    parts = passages.join(firsts, "text_key").join(names, "other_key").select("id", "text_key", "start", "length", "first_id", F.col("other_start").alias("first_start"))
    own = distinct.select("id", "text_key", F.explode("own").alias("s")).select(
        "id", "text_key", F.col("s")[0], F.col("s")[1], F.col("id").alias("first_id"), F.col("s")[2]
    )
    copies = (
        rows.select("id", "text_key", "n_words")
        .join(firsts.withColumnRenamed("id", "first_id"), "text_key")
        .where("id <> first_id")
        .select("id", "text_key", F.lit(0).alias("start"), F.col("n_words").alias("length"), "first_id", F.lit(0).alias("first_start"))
        .distinct()
    )
    return parts.union(own).union(copies).select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "text_key", "start", "length", F.nullif("first_id", F.lit(_NO_ID)).alias("first_doc_id"), "first_start"
    )


def cut_spans(text: str, starts, lengths) -> str:
    """The text without the given spans of words; white space after a removed word goes with it."""
    words = [match.start() for match in _WORD.finditer(text)]
    keep = np.ones(len(words), bool)
    for start, length in zip(starts, lengths, strict=True):
        keep[start : start + length] = False
    edges = [*words, len(text)]
    return text[: edges[0]] + "".join(text[edges[i] : edges[i + 1]] for i in np.flatnonzero(keep))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without repeated passages, each passage kept once.

    Other columns stay as they are.  Documents of which no word is left go;
    those that had no words before stay.
    """
    spans = repeated_passages(docs, id_col, text_col).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("length").alias("_lengths")
    )
    spans = Workspace(docs.sparkSession, "passages").write("spans", spans)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([text if s is None else cut_spans(text, s, n) for text, s, n in zip(texts, starts, lengths, strict=True)], dtype=object)

    same = F.col(id_col).cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_key"))
    joined = docs.join(spans, same, "left")
    columns = [cut(text_col, "_starts", "_lengths").alias(text_col) if name == text_col else F.col(name) for name in docs.columns]
    return joined.select(*columns, F.col("_key").isNotNull().alias("_cut")).where(~F.col("_cut") | F.col(text_col).rlike(_WORD.pattern)).drop("_cut")


def document_passages(spark, sf_dir: str) -> DataFrame:
    """Every passage of fifty words or more that documents repeat, with the document that keeps it."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
