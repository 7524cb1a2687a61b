"""A text-quality classifier: a factorisation machine over hashed words and structure.

Features of a text are the shares of its words in hashed buckets, a set of
structure statistics cut into bins, and any categorical metadata columns the
caller names.  The model adds a weight per feature and a weight per pair of
features, the product of two short vectors, so it learns for instance that
many repeated words matter more in long texts.  All pairs are scored in linear
time: their sum is half of (sum of vectors) squared minus the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.words import hash_words, split_words

WORD_BUCKETS, METADATA_BUCKETS, BINS, RANK = 1024, 64, 12, 8
#: Kinds of bytes: 1 upper-case, 2 digit, 3 sentence mark, 4 other ASCII mark, 5 white space, 0 anything else.
_KINDS = np.zeros(256, np.uint8)
for _kind, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~", b" \t\n\r\x0b\x0c"), 1):
    _KINDS[list(_members)] = _kind
#: Upper ends of the bins of each statistic, from rare to common values.
_SHARES = np.array([0, 0.005, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.5, 0.7, 0.9])
_EDGES = {
    "log2_words": np.array([0, 2, 4, 5, 6, 7, 8, 9, 10, 12, 14]),
    "word_length": np.array([2, 3, 4, 4.5, 5, 5.5, 6, 7, 8, 10, 15]),
    "distinct_words": np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]),
    "distinct_lines": np.array([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99]),
    "repeated_neighbours": _SHARES,
    "upper": _SHARES,
    "digits": _SHARES,
    "sentence_marks": _SHARES,
    "other_marks": _SHARES,
}
WIDTH = WORD_BUCKETS + METADATA_BUCKETS + BINS * len(_EDGES)


def statistics(text: str, words: list[bytes]) -> list[float]:
    """The structure statistics of a text, in the order of their bins."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.bincount(_KINDS[raw], minlength=6)
    shares = kinds[1:5] / max(1, len(raw) - kinds[5])
    lines, count = text.split("\n"), max(1, len(words))
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        float(np.log2(count)), (len(raw) - kinds[5]) / count, len(set(words)) / count, len(set(lines)) / len(lines), again / count, *shares
    ]


def features(texts, metadata=()) -> np.ndarray:
    """A row of feature values per text; null and empty texts have only their structure."""
    rows = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(rows, texts, strict=True):
        words = split_words(text)
        if words:
            ids = (hash_words(words) % np.uint64(WORD_BUCKETS)).astype(np.int64)
            row[:WORD_BUCKETS] = np.sqrt(np.bincount(ids, minlength=WORD_BUCKETS) / len(words))
        for i, (value, edges) in enumerate(zip(statistics(text or "", words), _EDGES.values(), strict=True)):
            row[WORD_BUCKETS + METADATA_BUCKETS + BINS * i + np.searchsorted(edges, value)] = 1
    for name, values in metadata:
        for row, value in zip(rows, values, strict=True):
            row[WORD_BUCKETS + xxhash.xxh3_64_intdigest(f"{name}={value}") % METADATA_BUCKETS] = 1
    return rows


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors**2)
        return self.bias + x @ self.weights + pairs.sum(axis=1) / 2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def train(x: np.ndarray, y: np.ndarray, rounds: int = 30, rate: float = 0.05, decay: float = 1e-5, seed: int = 1) -> FactorisationMachine:
    """Fit by mini-batches with per-parameter step sizes; without both labels every score is the labels' mean, or 0.5."""
    random = np.random.default_rng(seed)
    mean = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    model = FactorisationMachine(
        float(np.log(mean / (1 - mean))), np.zeros(WIDTH, np.float32), random.normal(0, 0.02, (WIDTH, RANK)).astype(np.float32)
    )
    if len(np.unique(y)) < 2:
        model.factors[:] = 0
        return model
    past = [1e-6, np.full_like(model.weights, 1e-6), np.full_like(model.factors, 1e-6)]
    for _ in range(rounds):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 128)):
            batch = x[rows].astype(np.float32)
            error = ((model.scores(batch) - y[rows]) / len(rows)).astype(np.float32)
            steps = [
                float(error.sum()),
                error @ batch + decay * model.weights,
                batch.T @ (error[:, None] * (batch @ model.factors)) - (error @ (batch * batch))[:, None] * model.factors + decay * model.factors,
            ]
            for i, step in enumerate(steps):
                past[i] = past[i] + step * step
            model.bias -= rate * steps[0] / past[0] ** 0.5
            model.weights -= rate * steps[1] / np.sqrt(past[1])
            model.factors -= rate * steps[2] / np.sqrt(past[2])
    return model


def fit(
    docs: DataFrame, labels: DataFrame, most_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", metadata: tuple[str, ...] = (),
) -> FactorisationMachine:
    """Learn from a sample of at most ``most_rows`` labelled documents, the same in every run.

    ``labels`` has the id and a label of 0 or 1; rows with a null in either are
    left out.  The sample's ids are bounded and small, so they are sent to the
    documents instead of moving texts; features are computed where the
    documents lie.
    """
    names = list(metadata)
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .where("_id is not null and _label in (0, 1)")
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(most_rows)
    )
    found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(
        F.col("_label").alias("label"), F.xxhash64("_id").alias("place"), F.col(text_col).alias("text"), *[F.col(n).cast("string").alias(f"m{i}") for i, n in enumerate(names)]
    )

    def prepare(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                x = features(part["text"], [(n, part[f"m{i}"]) for i, n in enumerate(names)])
                yield pd.DataFrame({"label": part["label"], "place": part["place"], "x": [row.tobytes() for row in x.astype(np.float16)]})

    rows = found.mapInPandas(prepare, "label int, place long, x binary").toPandas().sort_values(["place", "label", "x"]).head(most_rows)
    y, x = rows["label"].to_numpy(np.float32), np.frombuffer(b"".join(rows.pop("x")), np.float16)
    return train(x.reshape(len(y), WIDTH), y)


def quality_score(model: FactorisationMachine, text: Column, metadata: tuple[str, ...] = ()) -> Column:
    """The probability, from 0 to 1, that a text has label 1."""
    names = list(metadata)

    @F.pandas_udf("double")
    def score(texts: pd.Series, *values: pd.Series) -> pd.Series:
        parts = [np.empty(0)]
        for start in range(0, len(texts), 256):
            part = slice(start, start + 256)
            parts.append(model.scores(features(texts.iloc[part], [(n, v.iloc[part]) for n, v in zip(names, values, strict=True)])))
        return pd.Series(np.concatenate(parts).astype(float))

    return score(text, *[F.col(name).cast("string") for name in names])


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training: its id's CRC-32 is a multiple of five."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark, sf_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = fit(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
