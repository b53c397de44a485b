"""Ranked lexical search: the documents that fit each query best.

The index is a table of segments. A segment holds the inverted lists of some
thousand documents: for each term the documents that have it and how often.

A query meets the lists of its terms in a segment in two ways. Short lists are
read a term at a time: their shares of the score are summed per document, and
the sums stand as one more list. This list and the long ones are then read a
document at a time, in ranges of documents: lists that even together can't lift
a document to the k-th best score so far don't propose any, and are only looked
up for documents that still can get there. Each list's highest share is its bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.llm.storage import stored
from tenantflow.llm.words import ALPHANUMERIC, FOLD_CASE, word_chunks

#: Terms of text in a segment before it is closed.
SEGMENT_TERMS = 3_000_000

#: A list is short if it holds at most one in so many documents of its segment.
SHORT_SHARE = 16

#: Documents in the first range that a segment is read in; each further range is four times as long.
FIRST_RANGE = 256

#: Pairs of a query and its term that go to every task at once; more are searched in turn.
BLOCK_TERMS = 1_000_000

#: ``terms`` are sorted hashes; the list of term ``t`` is ``starts[t]:starts[t + 1]`` of ``docs`` and ``times``.
SEGMENTS = ("n_docs long, n_terms long, ids binary, sizes binary, terms binary, starts binary, docs binary, times binary")
_TYPES = {"ids": np.int64, "sizes": np.int64, "terms": np.uint64, "starts": np.int64, "docs": np.int32, "times": np.int32}

_NO_ID = -(2**63)


def _segment(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row of the index from the ids, numbers of terms and terms of documents."""
    ids, sizes, words = (np.concatenate(column) for column in zip(*parts, strict=True))
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    order = np.argsort(words, kind="stable")
    words, owner = words[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])])[: len(words)])
    times = np.diff(np.append(first, len(words))).astype(np.int32)
    words, owner = words[first], owner[first]
    starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])[: len(words)])
    arrays = [ids, sizes, words[starts], np.append(starts, len(words)), owner, times]
    return pa.record_batch([pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]),
                            *(pa.array([array.astype(kind).tobytes()], pa.binary()) for array, kind in zip(arrays, _TYPES.values(), strict=True))],
                           names=["n_docs", "n_terms", *_TYPES])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for part in word_chunks(batch.column(1), ALPHANUMERIC, FOLD_CASE):
            parts.append((ids[part.first : part.first + part.texts], np.diff(part.bounds), part.hashes))
            held += len(part.hashes)
            if held >= SEGMENT_TERMS:
                yield _segment(parts)
                parts, held = [], 0
    if parts:
        yield _segment(parts)


def build_index(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted lists of every whole text, as a plan to be stored.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased, and are known by 64-bit hashes. A NULL text has none. Repeated
    rows are documents of their own.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)), F.col(text_col).cast("string"))
    return rows.mapInArrow(_segments, SEGMENTS)


def _arrays(batch: pa.RecordBatch, row: int) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(batch.column(name)[row].as_buffer(), dtype=kind)
            for name, kind in _TYPES.items() if name in batch.schema.names}


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in word_chunks(batch.column(1), ALPHANUMERIC, FOLD_CASE):
            yield pa.record_batch([batch.column(0).take(pa.array(part.first + part.owner())), pa.array(part.hashes.view(np.int64))],
                                  names=["item", "term"])


def _list_lengths(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many documents each of the terms occurs."""
    lengths = np.zeros(len(terms), dtype=np.int64)
    for batch in batches:
        for row in range(len(batch)):
            segment = _arrays(batch, row)
            which, at = _found(terms, segment["terms"])
            lengths[which] += segment["starts"][at + 1] - segment["starts"][at]
    yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(lengths)], names=["term", "docs"])


def _found(terms: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` a segment holds, and where; both are sorted."""
    if not len(held):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
    which = np.flatnonzero(held[at] == terms)
    return which, at[which]


@dataclass
class Queries:
    """All terms of a block of queries with their weights, and for each query its terms and how often it has them."""

    terms: np.ndarray
    weights: np.ndarray
    items: list[tuple[np.ndarray, np.ndarray]]
    mean_size: tuple[int, int]
    top: int


class Best:
    """The best documents of a query so far; ``least`` is the score that the next one needs."""

    def __init__(self, top: int) -> None:
        self.top, self.least = top, 1
        self.scores = self.ids = np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.top:
            self.least = max(1, int(self.scores[-1]))


def _summed(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """One list of the documents of several short ones, with their shares added up."""
    sums = np.zeros(n_docs, dtype=np.int64)
    for docs, shares in lists:
        sums[docs] += shares
    docs = np.flatnonzero(sums)
    return docs, sums[docs]


def _search_segment(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Rank a segment's documents by the sum of their shares in all lists."""
    short = [pair for pair in lists if len(pair[0]) * SHORT_SHARE <= len(ids)]
    merged = [pair for pair in lists if len(pair[0]) * SHORT_SHARE > len(ids)] + [_summed(short, len(ids))] * bool(short)
    merged = sorted((int(shares.max()), n, docs, shares) for n, (docs, shares) in enumerate(merged) if len(docs))
    # What a document can gain from a list and all with lower bounds.
    reach = np.cumsum([bound for bound, *_ in merged])
    start, size = 0, FIRST_RANGE
    while start < len(ids):
        end = min(start + size, len(ids))
        passive = int(np.searchsorted(reach, best.least))
        if passive == len(merged):
            return
        scores = np.zeros(end - start, dtype=np.int64)
        for _, _, docs, shares in merged[passive:]:
            a, b = np.searchsorted(docs, (start, end))
            scores[docs[a:b] - start] += shares[a:b]
        open_docs = np.flatnonzero(scores)
        scores = scores[open_docs]
        for n in range(passive - 1, -1, -1):
            hopeful = scores + reach[n] >= best.least
            open_docs, scores = open_docs[hopeful], scores[hopeful]
            if not len(open_docs):
                break
            _, _, docs, shares = merged[n]
            at = np.minimum(np.searchsorted(docs, open_docs + start), len(docs) - 1)
            scores = scores + np.where(docs[at] == open_docs + start, shares[at], 0)
        enough = scores >= best.least
        if enough.any():
            best.add(scores[enough], ids[open_docs[enough] + start])
        start, size = end, size * 4


def _search(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    queries: Queries = shared.value
    best = [Best(queries.top) for _ in queries.items]
    n_docs, n_terms = queries.mean_size
    for batch in batches:
        for row in range(len(batch)):
            segment = _arrays(batch, row)
            which, at = _found(queries.terms, segment["terms"])
            norms = 8 * (25 + 75 * segment["sizes"] * n_docs // max(n_terms, 1))
            lists: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(queries.terms)
            for term, a, b in zip(which.tolist(), segment["starts"][at].tolist(), segment["starts"][at + 1].tolist(), strict=True):
                docs, times = segment["docs"][a:b], segment["times"][a:b].astype(np.int64)
                lists[term] = docs, queries.weights[term] * (1_000_000_000 * times // (1000 * times + norms[docs]))
            for found, (terms, repeats) in zip(best, queries.items, strict=True):
                own = [(lists[term][0], lists[term][1] * times) for term, times in zip(terms, repeats, strict=True) if lists[term]]
                if own:
                    _search_segment(own, segment["ids"], found)
    items = np.repeat(np.arange(len(best)), [len(found.ids) for found in best])
    yield pa.record_batch([pa.array(items), *(pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *column])) for column in (
        [found.ids for found in best], [found.scores for found in best]))], names=["number", "id", "score"])


def search(index: DataFrame, queries: DataFrame, *, top: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each query: the query's id, ``rank`` from 1, ``doc_id`` and ``score``.

    A document's score adds up a share for every term of the query, repeated
    ones included: the rarer the term and the more often it occurs, the larger,
    with less growth for each repeat and less in long documents. All is integer
    arithmetic but the logarithm in a term's weight. Equal scores rank by id,
    and a score of 0 doesn't count. Rows of ``queries`` with the same id, NULL
    too, are one query of all their terms. An item or a corpus without terms has no result.
    """
    spark = index.sparkSession
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = size.docs or 0, size.terms or 0
    words = queries.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    words = stored(words.mapInArrow(_query_terms, "item string, term long").groupBy("item", "term").agg(
        F.count("*").alias("times")), "queries")
    parts = max(1, -(-words.count() // BLOCK_TERMS))
    results = []
    for part in range(parts):
        rows = words.where(F.pmod(F.hash("item"), F.lit(parts)) == part).toArrow()
        terms, place = np.unique(rows.column("term").to_numpy().view(np.uint64), return_inverse=True)
        counted = index.select("terms", "starts").mapInArrow(
            lambda batches, terms=terms: _list_lengths(batches, terms), "term long, docs long")
        lengths = {row.term: row.docs for row in counted.groupBy("term").agg(F.sum("docs").alias("docs")).collect()}
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * lengths.get(term, 0) + 1))) for term in terms.view(np.int64).tolist()]
        items: dict[str | None, tuple[list, list]] = {}
        for item, term, times in zip(rows.column("item").to_pylist(), place.tolist(), rows.column("times").to_pylist(), strict=True):
            items.setdefault(item, ([], []))[0].append(term)
            items[item][1].append(times)
        shared = spark.sparkContext.broadcast(Queries(terms, np.array(weights, dtype=np.int64), list(items.values()), (n_docs, n_terms), top))
        found = index.mapInArrow(lambda batches, shared=shared: _search(batches, shared), "number long, id long, score long")
        names = spark.createDataFrame(list(enumerate(items)), "number long, item string")
        results.append(stored(found.join(names, "number"), "found"))
        shared.destroy()
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("item").alias(item_col), "rank", F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "score")
