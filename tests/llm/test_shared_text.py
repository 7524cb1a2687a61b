"""Known passages, collocations and conversation prefixes against brute force; all texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tradeflow.llm import automata, collocations, prefixes
from tradeflow.llm.wordscan import scan

DOCS = "doc_id long, text string, lang string, run string, n long, gram string, words string"
TURNS = "conv_id long, turn int, role string, text string, place string, depth string"


def words(rng, count, vocabulary=300):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


def docs(spark, texts):
    """Documents with the given (id, text, language), and columns named like some that the operators use."""
    return spark.createDataFrame([(*row, "clash", 1, "clash", "clash") for row in texts], DOCS).repartition(3)


def test_words_are_those_that_split_gives():
    texts = ["", "  ", "one", " Two  two\t", "\x0b" + "x" * 200_000, "é ü a\x1fb \U0001f600", "end"]
    found = scan(pa.array([text + "\n" for text in ["skipped", *texts]]).slice(1))
    assert [found.text(i, i) for i in range(len(found.hashes))] == [word for text in texts for word in text.encode().split()]
    assert found.rows.tolist() == [row for row, text in enumerate(texts) for _ in text.encode().split()]
    folded = scan(pa.array(["Ab aB É é ab\n"]), fold=True).hashes
    assert [len(np.unique(folded)), folded[0] == folded[4], folded[2] == folded[3]] == [3, True, False]


def repeated_words(rows):
    """The words that each text keeps, run by run."""
    split = [(doc_id, (text or "").encode().split()) for doc_id, text, _ in rows]
    holders = {}
    for doc_id, text in split:
        for at in range(len(text) - 12):
            if doc_id is not None:
                run = tuple(text[at : at + 13])
                holders[run] = min(doc_id, holders.get(run, doc_id))
    for doc_id, text in split:
        gone = set()
        for at in range(len(text) - 12):
            if doc_id is not None and holders[tuple(text[at : at + 13])] < doc_id:
                gone.update(range(at, at + 13))
        yield doc_id, len(text), sorted(gone), b" ".join(w for i, w in enumerate(text) if i not in gone).decode()


def test_known_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(automata, "BLOCK_WORDS", 900)  # several automata
    monkeypatch.setattr(automata, "PHRASE_RUNS", 10)  # several rows a passage
    rng = random.Random(11)
    passages = [words(rng, size) for size in (12, 13, 14, 40, 90)]
    rows = [(doc_id, words(rng, rng.choice([5, 12, 13, 60, 200])), "en") for doc_id in range(60)]
    rows += [(100 + i, f"{words(rng, 9)} {passages[i % 5]} {words(rng, i)}  {passages[(i + 1) % 5]}", "en") for i in range(25)]
    rows += [(200 + i, rows[3 + i % 4][1], None) for i in range(9)]  # copies
    rows += [(-7, passages[3], "en"), (300, passages[3].upper(), "en"), (301, "again " * 40, "en"), (302, "again " * 20, "en")]
    rows += [(303, None, None), (304, "", ""), (None, passages[4], "en"), (None, None, None), rows[70], (71, passages[2], "en")]
    found = [
        (r.doc_id, r.n_words, sorted(i for s in r.removed for i in range(s.start, s.start + s.words)), r.kept)
        for r in automata.remove_known_passages(docs(spark, rows)).collect()
    ]
    assert sorted(found, key=str) == sorted(repeated_words(rows), key=str)
    assert sum(bool(gone) for _, _, gone, _ in found) > 20
    assert automata.remove_known_passages(docs(spark, [])).count() == 0


def counted(rows, least, top, covered):
    """Collocations by counting every phrase."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            split = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(split)
            for length in range(1, 5):
                counts[lang].update(tuple(split[at : at + length]) for at in range(len(split) - length + 1))
    for lang, f in counts.items():
        found = {p for p, a in f.items() if a >= least and len(p) > 1}
        hidden = {
            q[i:j] for q in found for i in range(len(q)) for j in range(i + 2, len(q) + 1)
            if j - i < len(q) and 100 * f[q] >= covered * f[q[i:j]]
        }
        ranked = []
        for p in found - hidden:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_collocations_match_brute_force(spark, monkeypatch, shards):
    monkeypatch.setattr(collocations, "TALLY_ROWS", 500)  # tasks hand on several tallies
    rng = random.Random(12)
    fixed = ["New York city", "as well as", "a b c d e", "a b a b", "É é", "in the end"]
    texts = []
    for i in range(150):
        parts = [rng.choice([*fixed, words(rng, rng.randrange(1, 6), 12)]) for _ in range(rng.randrange(1, 12))]
        texts.append((i, rng.choice([". ", " ", "\t", ",", "\n", "  "]).join(parts), ("en", None, "und", "")[i % 7 % 4]))
    texts += [(200, None, "en"), (201, "", "fr"), (202, "rare", "fr"), (None, "as well as", "en"), texts[4], texts[4]]
    found = collocations.collocations(docs(spark, texts), least=8, top=12, covered=80, shards=shards).collect()
    assert sorted(map(tuple, found)) == sorted(counted(texts, 8, 12, 80))
    if shards == 1:
        assert collocations.collocations(docs(spark, [])).count() == 0


def trie(rows, others=()):
    turns = defaultdict(list, {conv: [] for conv in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [(role, text) for _, _, role, text in sorted(items)] for conv, items in turns.items()}
    members, totals = defaultdict(list), defaultdict(lambda: [0, 0])
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            totals[node[:depth]][0] += children[node] == 0
            totals[node[:depth]][1] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    for node, convs in members.items():
        ends = ",".join(str(conv) for conv in convs if len(paths[conv]) == len(node))
        parent = members[node[:-1]][0] if node else None
        yield convs[0], len(node), parent, len(convs), children[node], *totals[node], hashlib.sha256(ends.encode()).hexdigest()


def test_prefix_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "ID_BITS", 3)  # several lists of ids a node
    rng = random.Random(13)
    rows = []
    for conv in range(-5, 60):
        path = [rng.choice("aab") for _ in range(rng.choice([1, 2, 3, 4, 7, 8, 9, 17]))]
        rows += [(conv, turn, ("user", "assistant", None)[turn % 3], letter * 3) for turn, letter in enumerate(path)]
    rows += [(70, None, "user", "aaa"), (70, 1, "assistant", None), (70, 1, "assistant", ""), (None, 1, "user", "lost"), rows[0]]
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], TURNS).repartition(3)
    assert sorted(map(tuple, prefixes.prefix_trie(table).collect()), key=str) == sorted(trie(rows), key=str)
    ids = spark.createDataFrame([(conv,) for conv in (-9, 3, 99, None)], "conv_id long")
    found = prefixes.prefix_trie(table, ids).collect()
    assert sorted(map(tuple, found), key=str) == sorted(trie(rows, (-9, 3, 99)), key=str)
    nothing = table.limit(0)
    assert prefixes.prefix_trie(nothing).count() == 0
    assert [tuple(r) for r in prefixes.prefix_trie(nothing, ids).collect()] == list(trie([], (-9, 3, 99)))
