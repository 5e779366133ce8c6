"""Phrases, text scores and ranked search against SQL or plain counting, on given tables and odd rows."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from plankset.llm import language_model, phrases, ranked_search
from plankset.llm.monotone import Monotone, pack, unpack
from plankset.llm.transducers import Transducer

ODD = [None, "", " \n\t", ".,;", "one", "One  ONE\none", "ÀÉ ß 漢字", "a\x00b", "x" * 30_000, "a " * 5000]
LOWER = {i: i + 32 for i in range(65, 91)}


def sql(sql_text, **tables):
    con = duckdb.connect()
    for name, table in tables.items():
        if isinstance(table, str):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table}')")
        else:
            con.register(name, table)
    return sorted(con.execute(sql_text).fetchall())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_given_tables_equal_sql(spark, data_dir, size):
    paths = {t: os.path.join(data_dir, size, f"{t}.parquet") for t in ("documents", "benchmark")}
    root = os.path.join(data_dir, size)
    assert sorted(map(tuple, ranked_search.documents_for_items(spark, root).collect())) == sql(ranked_search.RANKED_SQL, **paths)
    assert sorted(map(tuple, phrases.document_phrases(spark, root).collect())) == sql(phrases.PHRASES_SQL, **paths)


def test_ranked_search_on_odd_rows(spark):
    rng = random.Random(1)
    words = ["w%d" % i for i in range(60)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(80)] + ["w1 w2 w3 Å"] * 30
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    items = spark.createDataFrame([(1, "w1 W2 w2, w3"), (2, None), (3, "nowhere"), (4, "å Å"), (5, "a x" + "x" * 29_999), (6, "")], "item_id long, text string")
    got = sorted(map(tuple, ranked_search.best_documents(documents, items).collect()))
    assert got == sql(ranked_search.RANKED_SQL, documents=documents.toArrow(), benchmark=items.toArrow())
    assert ranked_search.best_documents(documents.limit(0), items).count() == 0
    assert ranked_search.best_documents(documents, items.limit(0)).count() == 0


def test_phrases_on_odd_rows(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices("the of and to in Big red house".split(), [9, 8, 7, 6, 5, 1, 1, 1], k=rng.randint(1, 60))) + rng.choice([".", " big red house"])
                   for _ in range(400)]
    documents = spark.createDataFrame([(i, t, rng.choice(["en", None]), i) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n long")
    assert sorted(map(tuple, phrases.phrases(documents).collect())) == sql(phrases.PHRASES_SQL, documents=documents.toArrow())
    assert phrases.phrases(documents.limit(0)).count() == 0


def test_transducers_count_and_unite():
    rng = np.random.default_rng(3)
    parts, counts = [], Counter()
    for _ in range(4):
        paths = np.zeros((300, 4), np.uint64)
        for row, n in zip(paths, rng.integers(1, 5, 300)):
            row[:n] = rng.integers(1, 6, n)
            counts[tuple(row[:n].tolist())] += 1
        parts.append(Transducer.build(paths[np.lexsort(paths.T[::-1])], np.ones(300, np.int64)))
    whole = Transducer.load(Transducer.union(parts).dump())
    paths, found = whole.sequences(whole.weights)
    assert {tuple(x for x in p if x): n for p, n in zip(paths.tolist(), found.tolist())} == counts
    asked = rng.integers(0, 7, (500, 4)).astype(np.uint64)
    asked[:, 0] += asked[:, 0] == 0
    asked *= np.cumprod(asked != 0, axis=1).astype(np.uint64)
    expected = [sum(n for path, n in counts.items() if path[:len(p)] == p) for p in (tuple(x for x in row if x) for row in asked.tolist())]
    assert whole.look_up(asked, whole.totals()).tolist() == expected


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (1, 10**12), (1000, 1000), (1000, 3000), (20000, 10**10), (3000, 2**50)])
def test_monotone_numbers_are_found_as_they_lie(size, top):
    rng = np.random.default_rng(size)
    values = np.unique(rng.integers(0, top, size))
    held = Monotone.load(*Monotone.encode(values))
    assert (held.get(np.arange(len(values))) == values).all() and (unpack(pack(values)) == values).all()
    places = {v: i for i, v in enumerate(values.tolist())}
    asked = np.concatenate((values, rng.integers(0, top + 5, 500)))
    assert held.find(asked).tolist() == [places.get(v, -1) for v in asked.tolist()]


def test_text_scores_equal_plain_counting(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices(["w%d" % i for i in range(40)], k=rng.randint(1, 30))) for _ in range(200)]
    learn = [rng.choice([True, True, False, None]) for _ in texts]
    documents = spark.createDataFrame([(i, t, b, "x") for i, (t, b) in enumerate(zip(texts, learn))] * 2, "doc_id long, text string, learn boolean, score string")
    rows = language_model.text_scores(documents).collect()
    assert len(rows) == 2 * len(texts)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for t in texts]
    single, pairs = Counter(), Counter()
    for own, b in zip(tokens, learn):
        if b:
            for before, word in zip([None] + own[:-1], own):
                single[word] += 2
                pairs[before, word] += 2
    total = sum(single.values())
    alone = lambda w: (single[w] + 0.5) / (total + 0.5 * (len(single) + 1))
    kind = lambda w: math.frexp(single[w])[1]
    ones, every = Counter(), Counter()
    for (before, _), n in pairs.items():
        ones[kind(before)] += n == 1
        every[kind(before)] += n
    weight = lambda w: (ones[kind(w)] + 0.5) / (every[kind(w)] + 1) if every[kind(w)] else 1.0
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.learnt, r.n_tokens, r.n_known, r.train_tokens) == (bool(learn[r.doc_id]), len(own), sum(w in single for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(alone(w)) for w in own))
        both = [weight(b) * alone(w) + (1 - weight(b)) * (pairs[b, w] / single[b] if single[b] else 0) for b, w in zip([None] + own[:-1], own)]
        assert r.score == pytest.approx(sum(map(math.log10, both)), abs=len(own) / language_model.STEPS)
    assert language_model.text_scores(documents.limit(0)).count() == 0
    unknown = language_model.text_scores(documents.where("not learn")).collect()
    assert unknown and all(r.n_known == 0 and r.train_tokens == 0 and r.score == r.base_score == 0 for r in unknown)


def test_held_out_texts_are_more_likely_than_by_single_words(spark, data_dir):
    rows = [r for r in language_model.document_scores(spark, os.path.join(data_dir, "sf0.01")).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 0.3 * sum(r.n_tokens for r in rows)
