"""Removal of repeated strings against brute force; all texts are made up for the tests."""

import random
from collections import Counter

import pytest

from tenantflow.llm import suffix_ranks
from tenantflow.llm.suffix_ranks import without_repeated_strings


def brute_force(rows, window):
    """Each document's length, removed bytes, runs and rest, from a table of all windows."""
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(text[at : at + window] for text in texts for at in range(len(text) - window + 1))
    found = Counter()
    for (i, _), text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for at in range(len(text) - window + 1):
            if seen[text[at : at + window]] > 1:
                gone[at : at + window] = b"\1" * window
        runs = sum(here and not before for before, here in zip(b"\0" + gone, gone, strict=False))
        found[(i, len(text), sum(gone), runs, bytes(b for b, mark in zip(text, gone, strict=True) if not mark))] += 1
    return found


def rows_of(seed):
    draw = random.Random(seed)
    prose = lambda size: "".join(draw.choices("abcdeé \n", k=size))
    shared = [prose(draw.randint(20, 300)) for _ in range(12)]
    texts = []
    for _ in range(60):
        text = "".join(draw.choice([prose(draw.randint(0, 80)), draw.choice(shared)]) for _ in range(draw.randint(1, 6)))
        texts.append(text)
        if draw.random() < 0.4:
            at = draw.randrange(len(text) + 1)
            texts.append(text[:at] + draw.choice(["", "x", "yz"]) + text[at + draw.randint(0, 2) :])
    texts += ["a" * 500, "a" * 90, "ab" * 120, shared[0] + "ab" * 60, None, "", "short"]
    rows = [(n, text) for n, text in enumerate(texts)]
    return [*rows, rows[0], (None, texts[1]), (None, None), (3, "another text with id 3 " + shared[1])]


@pytest.mark.parametrize(("seed", "window"), [(1, 20), (2, 41), (3, 64), (4, 100)])
def test_removal_equals_brute_force(spark, seed, window):
    rows = rows_of(seed)
    docs = spark.createDataFrame([(i, text, "k", "r") for i, text in rows], "doc_id long, text string, key string, rank string")
    found = without_repeated_strings(docs, window=window).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == brute_force(rows, window)


def test_a_long_text_that_repeats_itself(spark):
    part = "".join(random.Random(7).choices("abcdefgh ", k=40_000))
    rows = [(1, part * 3 + "end"), (2, part[100:900]), (3, part[:399])]
    found = {r.doc_id: r for r in without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert bytes(found[1].kept) == b"end" and found[1].n_spans == 1
    assert bytes(found[2].kept) == b"" and found[3].n_removed == 0


def test_nothing_repeats_in_an_empty_table(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_window_needs_room_for_its_anchor():
    with pytest.raises(ValueError):
        suffix_ranks.reach_of(19)
