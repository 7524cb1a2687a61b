"""Document operators against brute force, on small tables with odd rows; all texts are made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.llm import mixing, packing, parsing, quality, suffixes
from tradeflow.llm.tokens import default_tokenizer, encoder
from tradeflow.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string"


def sentence(rng, count, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ".join(sentence(rng, rng.choice([3, 40, 120, 300]))) for _ in range(30)]
    base = sentence(rng, 150)
    for edits in (0, 0, 1, 1, 2, 3, 5, 9):  # copies with more and more changed words
        copy = list(base)
        for place in rng.sample(range(150), edits):
            copy[place] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    passage = sentence(rng, 60)
    texts += [" ".join(sentence(rng, 40) + passage + sentence(rng, n)) for n in (20, 30, 50)]
    texts += ["", None, " \n ", "one two", "One  TWO", "same " * 200, "x" * 50_000, "é ü " * 30]
    data = [(i, text, "en", ("a", "b", None)[i % 3], None, "clash") for i, text in enumerate(texts)]
    return data + [data[0], (None, texts[1], None, None, 1, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


#: The first word and the number of words of a hub's text and of three others, by falling rank; links among them; the pairs that share a bucket's hub.
SEARCHES = {
    "shortened copies": ([(0, 100), (0, 88), (0, 76), (0, 67)], {(0, 1), (1, 2), (2, 3)}, [(0, 1), (0, 2), (0, 3)]),
    "next hub compared before": ([(0, 100), (40, 100), (60, 100), (70, 100)], {(2, 3)}, [(0, 1), (0, 2), (0, 3), (1, 2)]),
    "linked before": ([(0, 100), (40, 100), (50, 100), (60, 100)], {(1, 2), (2, 3)}, [(0, 1), (0, 2), (0, 3), (1, 2)]),
    "unlinked hubs": ([(0, 100), (40, 100), (60, 100), (70, 100)], {(2, 3)}, [(0, 1), (0, 2), (0, 3)]),
}


def test_repeated_passages_are_cut_once(docs, rows):
    passages = suffixes.repeated_passages(docs).collect()
    words = {row[0]: split_words(row[1]) for row in rows if row[0] is not None}
    for p in passages:
        if p.doc_id is not None and p.first_doc_id is not None:
            assert words[p.doc_id][p.start : p.start + p.length] == words[p.first_doc_id][p.first_start : p.first_start + p.length]
            assert p.length >= 50
    left = suffixes.remove_repeats(docs)
    assert left.columns == docs.columns
    runs = Counter()
    for text in {(r.doc_id, r.text) for r in left.collect()}:
        found = split_words(text[1])
        runs.update({tuple(found[i : i + 50]) for i in range(len(found) - 49)})
    assert runs and max(runs.values()) == 1


def test_packing_keeps_every_id_once(docs, rows):
    pieces = packing.pack(docs, length=128).collect()
    encode = Tokenizer.from_file(default_tokenizer())
    want = Counter((row[0], tuple(encode.encode(row[1] or "", add_special_tokens=False).ids + [1])) for row in rows)
    stream = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    place = 0
    for p in stream:
        assert p.sequence_id * 128 + p.offset == place and len(p.ids) == 4 * p.length
        place += p.length
    found, current = Counter(), []
    for p in stream:
        current = current if p.start else []
        current += np.frombuffer(p.ids, "<u4").tolist()
        if p.start + p.length == p.doc_tokens:
            found[p.doc_id, tuple(current)] += 1
    assert found == want


def test_mix_meets_targets(docs, rows):
    plan = mixing.plan_mix(docs, shards=4).collect()
    assert len(plan) == len(rows)
    by_source = defaultdict(lambda: [0, 0.0])
    for r in plan:
        assert len(r.shards) <= 3 and all(0 <= shard < 4 for shard in r.shards)
        by_source[r.source][0] += r.size * len(r.shards)
        by_source[r.source][1] = r.target
    total = sum(len(split_words(row[1])) for row in rows)
    assert sum(target for _, target in by_source.values()) == pytest.approx(total)
    for taken, target in by_source.values():
        assert taken == pytest.approx(target, rel=0.1)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs, shards=4).collect()))
    assert mixing.mix(docs).columns == docs.columns


def test_split_blocks_deals_exactly():
    blocks = np.array([1000, 0, 7, 250])
    shards = mixing.split_blocks(blocks, 6, seed=5)
    assert (shards.sum(axis=0) == blocks).all() and np.ptp(shards.sum(axis=1)) <= 3


def test_fingerprints_are_local(rows):
    texts = [row[1] for row in rows]
    together = parsing.fingerprints(texts)
    assert together == [parsing.fingerprints([text])[0] for text in texts]
    text = " ".join(sentence(random.Random(1), 400))
    plain, shifted, other = parsing.fingerprints([text, "a few words before " + text, " ".join(sentence(random.Random(2), 400, 10**6))])
    assert parsing.similarity(plain, shifted) > 0.8 and parsing.similarity(plain, other) < 0.2
    assert parsing.similarity("", "") == 1 and parsing.similarity(plain, "") == 0


def test_pair_weights_equal_the_double_sum():
    random_ = np.random.default_rng(1)
    x = random_.random((3, quality.WIDTH)) * (random_.random((3, quality.WIDTH)) < 0.02)
    model = quality.FactorisationMachine(0.5, random_.normal(size=quality.WIDTH), random_.normal(size=(quality.WIDTH, 2)))
    for row, value in zip(x, model.logits(x), strict=True):
        used = np.flatnonzero(row)
        pairs = sum(model.factors[i] @ model.factors[j] * row[i] * row[j] for i in used for j in used if i < j)
        assert value == pytest.approx(0.5 + row @ model.weights + pairs)


def test_quality_on_held_out_documents(spark):
    rng = random.Random(9)
    good = [" ".join(sentence(rng, 80)) for _ in range(150)]
    bad = [" ".join(word.upper() + "!!" for word in sentence(rng, 80)) for _ in range(75)] + [" ".join([w] * 60) for w in sentence(rng, 75)]
    data = [(i, text, int(i < 150)) for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame([*data, (None, None, None)], "doc_id long, text string, label int")
    labels = docs.select("doc_id", F.col("label").alias("quality"))
    model = quality.fit(docs, labels.where(~quality.held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", "label", quality.quality_score(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.label is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert held and np.mean([(r.score >= 0.5) == r.label for r in held]) > 0.95


def test_every_repeated_run_is_listed_in_all_texts_but_one(spark):
    """Groups of three texts whose passages overlap in part, so that no one text has all that the others share."""
    rng, rows = random.Random(21), []
    for group in range(120):
        first, second, third = (sentence(rng, n, 100_000) for n in (45, 10, 20))
        before, after = (first, second + sentence(rng, 30, 100_000)) if group % 2 else (second[::-1] + first, sentence(rng, 30, 100_000))
        shared = before + after[: 10 if group % 2 else 0]
        x = sentence(rng, 60 + rng.randrange(9), 100_000) + shared + sentence(rng, 50, 100_000)
        near = third + shared if group % 2 else shared + third
        y = sentence(rng, 70 + rng.randrange(9), 100_000) + near + sentence(rng, 60, 100_000)
        z = sentence(rng, 5, 100_000) + (third + first if group % 2 else first + third) + sentence(rng, 6, 100_000)
        rows += [(3 * group + i, " ".join(text)) for i, text in enumerate((x, y, z))]
    listed = defaultdict(set)
    for r in suffixes.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        listed[r.doc_id].update(range(r.start, r.start + r.length))
    holders = defaultdict(list)
    for doc_id, text in rows:
        words = text.split()
        for at in range(len(words) - 49):
            holders[tuple(words[at : at + 50])].append((doc_id, at))
    repeated = [places for places in holders.values() if len(places) > 1]
    assert len(repeated) > 120
    for places in repeated:
        uncovered = [doc_id for doc_id, at in places if not listed[doc_id].issuperset(range(at, at + 50))]
        assert len(uncovered) <= 1


@pytest.mark.parametrize("text", ["<|endoftext|>", "end <|endoftext|> <|endoftext|>next", "<|endoftext", "", "a\u0085b  é\n\n", "<|ENDOFTEXT|> x"])
def test_ids_are_those_of_the_tokenizers_library(text):
    library = Tokenizer.from_file(default_tokenizer())
    assert encoder(default_tokenizer())(text).tolist() == library.encode(text, add_special_tokens=False).ids
