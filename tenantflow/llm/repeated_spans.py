"""Removes long passages that occur earlier in the corpus.

Words are the alphabet and runs of ``EDGE`` words the edges of a de Bruijn
graph. Within a document each window of ``window`` words has a smallest edge,
by hash; consecutive windows with the same one are a path, compacted into one
record: the edge as its anchor, a hash of the whole path and the coordinates in
the source. Other documents may branch off within a path. Two occurrences of a
window always share their anchor, so Spark joins find:

* paths that occur again as a whole: all but the first occurrence is repeated;
* anchors where different paths meet, the branches of the graph: only there are
  the single windows of the paths' first occurrences laid out and compared.

The coordinates of the repeated windows then say which words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.storage import stored
from tenantflow.llm.words import covered, mix, window_hashes, window_starts, word_chunks

#: Words in an edge.
EDGE = 6

#: A document is known by its id and a hash of its text, since ids may repeat.
PATHS = "id long, key long, anchor long, path long, place int, windows int"
WINDOWS = "id long, key long, place int, hash long, edge long"


def smallest_edges(edges: np.ndarray, reach: int) -> np.ndarray:
    """The place of the smallest of the ``reach`` edges from each place on; of equals, the first."""
    places = np.arange(len(edges))
    best, width = places, 1
    while width < reach:
        step = min(width, reach - width)
        left, right = best[:-step], best[step:]
        best = np.where(edges[right] < edges[left], right, left)
        width += step
    return best


def _paths(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for part in word_chunks(batch.column(2)):
            starts = window_starts(part.bounds, window)
            if not len(starts):
                continue
            text = np.searchsorted(part.bounds, starts, side="right") - 1
            edges = window_hashes(part.hashes, EDGE)
            anchors = smallest_edges(edges, window - EDGE + 1)[starts]
            windows = window_hashes(part.hashes, window)[starts]
            first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]))
            sizes = np.diff(np.append(first, len(starts)))
            # The windows of a path and where they lie around the anchor make its hash.
            offset = (anchors - starts + 1).astype(np.uint64)
            path = mix(np.add.reduceat(mix(windows + offset * np.uint64(0x9E3779B97F4A7C15)), first))
            owner = part.first + text[first]
            yield pa.record_batch([
                pa.array(ids[owner]), pa.array(keys[owner]),
                pa.array(edges[anchors[first]].view(np.int64)), pa.array(path.view(np.int64)),
                pa.array((starts[first] - part.bounds[text[first]]).astype(np.int32)), pa.array(sizes.astype(np.int32)),
            ], names=["id", "key", "anchor", "path", "place", "windows"])


def _chosen_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Lays out the windows of each document's chosen paths."""
    for batch in batches:
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        paths = batch.column(3)
        for part in word_chunks(batch.column(2)):
            own = paths.slice(part.first, part.texts)
            counts = own.value_lengths().to_numpy(zero_copy_only=False)
            place, size = (own.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            text = np.repeat(np.repeat(np.arange(part.texts), counts), size)
            at = np.repeat(place - (np.cumsum(size) - size), size) + np.arange(size.sum())
            word = at + part.bounds[text]
            yield pa.record_batch([
                pa.array(ids[part.first + text]), pa.array(keys[part.first + text]), pa.array(at.astype(np.int32)),
                pa.array(window_hashes(part.hashes, window)[word].view(np.int64)),
                pa.array(window_hashes(part.hashes, EDGE)[word].view(np.int64)),
            ], names=["id", "key", "place", "hash", "edge"])


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if spans.is_valid:
                place, size = (spans.values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                words = list(compress(words, (~covered(place, size + window - 1, len(words))).tolist()))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                               pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept_text"])


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Where documents repeat earlier ones: runs of ``windows`` windows from word ``place`` on.

    ``texts`` has ``id``, ``key`` and ``text``; earlier means a smaller id,
    then a smaller key, then a smaller place.
    """
    paths = texts.mapInArrow(lambda batches: _paths(batches, window), PATHS)
    shared = paths.groupBy("anchor").agg(F.count("*").alias("met"), (F.min("path") != F.max("path")).alias("branches"))
    # Written first, so that the join shuffles by itself and Spark can split an anchor that very many paths share.
    shared = stored(shared.where("met > 1").drop("met"), "paths")
    met = stored(paths.join(shared, "anchor"), "paths")

    where = F.struct("id", "key", "place")
    firsts = stored(met.groupBy("anchor", "path").agg(
        F.min(where).alias("first"), F.first("windows").alias("size"), F.first("branches").alias("branches"),
        F.count("*").alias("met")), "paths")
    again = firsts.where("met > 1").select("anchor", "path", "first")
    whole = met.join(again, ["anchor", "path"]).where(where != F.col("first")).select("id", "key", "place", "windows")

    branching = firsts.where("branches").select("first.*", "size").groupBy("id", "key").agg(
        F.collect_list(F.struct("place", "size")).alias("paths"))
    windows = stored(texts.join(branching, ["id", "key"]).select("id", "key", "text", "paths").mapInArrow(
        lambda batches: _chosen_windows(batches, window), WINDOWS), "paths")
    earliest = windows.groupBy("hash", "edge").agg(F.min(where).alias("first"), F.count("*").alias("met")).where("met > 1")
    single = windows.join(earliest, ["hash", "edge"]).where(where != F.col("first")).select(
        "id", "key", "place", F.lit(1).alias("windows"))
    return whole.union(single)


def without_repeats(docs: DataFrame, *, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words that lie in a passage seen before.

    A passage is ``window`` consecutive words; it was seen before if the same
    words start earlier, in a document with a smaller id or further up in the
    same one. Passages are judged on the texts as given, not on what is left of
    them. Returns the id, ``n_words``, ``n_removed`` and ``kept_text``, the
    words left with one space between them. A NULL text has no words and a
    NULL id comes first. Rows that share an id are ordered by a hash of their
    text; wholly equal rows count as one and come out alike.
    """
    first_id = F.lit(-(2**63)).cast("long")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), first_id).alias("id"), F.xxhash64(text_col).alias("key"),
                        F.col(text_col).cast("string").alias("text"))
    spans = repeated_spans(texts, window).groupBy("id", "key").agg(F.collect_list(F.struct("place", "windows")).alias("spans"))
    kept = texts.join(spans, ["id", "key"], "left").select("id", "text", "spans").mapInArrow(
        lambda batches: _kept(batches, window), "id long, n_words long, n_removed long, kept_text string")
    return kept.withColumn("id", F.nullif("id", first_id)).withColumnRenamed("id", id_col)
