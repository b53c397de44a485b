"""Ranked search against a plain scoring of every document; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from tenantflow.llm import ranked_search
from tenantflow.llm.ranked_search import build_index, search
from tenantflow.llm.storage import stored


def terms_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, queries, top):
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    merged = {}
    for item, text in queries:
        merged.setdefault(item, []).extend(terms_of(text))
    found = []
    for item, terms in merged.items():
        scores = []
        for i, held in counts:
            score = 0
            for term in terms:
                if held[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    norm = 25 + 75 * held.total() * n_docs // total
                    score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * norm))
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        found += [(item, rank, i if known else None, -score) for rank, (score, known, i) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize(("segment", "first", "block"), [(3_000_000, 256, 1_000_000), (900, 4, 1_000_000), (200, 16, 40)])
def test_ranks_equal_a_plain_scoring(spark, monkeypatch, segment, first, block):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    draw = random.Random(segment)
    words = [f"w{n}" for n in range(300)] + ["É", "Straße", "x-y", "Don't", "12"]
    weights = [1 / (n + 1) for n in range(len(words))]
    prose = lambda size: " ".join(draw.choices(words, weights, k=size))
    docs = [(n, prose(draw.choice([3, 20, 90, 400]))) for n in range(400)]
    docs += [docs[5], docs[5], (7, "W1 w2 w3"), (1000, "w250 w250"), (999, "w250 w250"), (None, "w250 W250"), (None, None), (401, ""), (402, "--")]
    queries = [(f"q{n}", prose(draw.choice([1, 5, 30]))) for n in range(25)]
    queries += [("tie", "w250"), ("none", "unheard of"), ("empty", ""), ("null", None), (None, "w17 w18"), ("q1", "w7 w7"), ("q2", "w290")]

    def small(batches):
        ranked_search.SEGMENT_TERMS, ranked_search.FIRST_RANGE = segment, first
        return build(batches)

    build = ranked_search._segments
    monkeypatch.setattr(ranked_search, "_segments", small)
    corpus = spark.createDataFrame([(i, text, "x", "y") for i, text in docs], "doc_id long, text string, term string, ids string")
    index = stored(build_index(corpus.repartition(3)), "index")
    found = search(index, spark.createDataFrame(queries, "item_id string, text string"), top=10).collect()
    key = lambda row: (row[0] or "", row[1])
    assert sorted(map(tuple, found), key=key) == sorted(plain_search(docs, queries, 10), key=key)
    assert len(found) > 200


def test_nothing_is_found_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id string")
    some = spark.createDataFrame([(1, "word", "q")], "doc_id long, text string, item_id string")
    for docs, queries in ((none, some), (some, none)):
        assert search(stored(build_index(docs), "index"), queries).collect() == []
