"""Finds long strings that occur more than once in a corpus, by ranking suffixes.

A suffix array sorts the positions of a text by what follows them. Here only
anchors are sorted: in every stretch of ``reach`` bytes, the place whose next
``GRAM`` bytes hash lowest. Equal strings have equal anchors, so nothing is
missed, and there is about one for each ``reach / 2`` bytes.

Anchors part a text into phrases. Prefix doubling ranks them by the phrases that
follow: Spark sorts pairs of ranks, that of an anchor and that of the one 1, 2,
... phrases on, and equal pairs get one new rank. An anchor whose pair occurs
once drops out. This ends once a rank stands for ``PHRASES`` phrases, which
any two equal strings of full length share.

Full-length windows that start before an anchor left over are then compared:
first all of an anchor together, then, only where strings begin or end to
differ, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from tenantflow.llm.storage import stored
from tenantflow.llm.words import CHUNK_BYTES, covered, mix

#: Bytes that decide where an anchor lies.
GRAM = 16

#: Phrases that follow an anchor in every full-length string that belongs to it; see ``reach_of``.
PHRASES = 4

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_LOW = np.uint64(0xFFFFFFFF)


def reach_of(window: int) -> int:
    """The stretch of grams that holds an anchor.

    A window has ``window - GRAM + 1`` grams. Its first anchor lies in the first
    stretch, its last in the last one, and all between are the same in every
    copy. With a stretch of a fifth, more than three stretches lie between the
    two. No phrase is longer than a stretch, so there are at least four.
    """
    if window < GRAM + 4:
        raise ValueError(f"a window has at least {GRAM + 4} bytes")
    return (window - GRAM + 1) // 5


class Hashes:
    """Hashes of any piece of a byte string, from sums over its start."""

    def __init__(self, data: np.ndarray) -> None:
        powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
        inverses = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        powers[0] = inverses[0] = 1
        self.inverses = np.cumprod(inverses, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * np.cumprod(powers, dtype=np.uint64)[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64) * _SPREAD)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _SPREAD)


@dataclass
class Anchors:
    """The anchors of a text and, for each, the windows it belongs to: ``sizes`` of them from ``starts`` on."""

    places: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def anchors_of(data: np.ndarray, window: int) -> Anchors:
    """Anchors of one text; one shorter than a window has none."""
    reach, total = reach_of(window), len(data)
    if total < window:
        return Anchors(*[np.zeros(0, dtype=np.int64)] * 3)
    words = np.ndarray(total - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    grams = mix(words[:-8] * _SPREAD + mix(words[8:]))
    best = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    places = (best & _LOW).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    ends = np.minimum(np.append(starts[1:], len(places)), total - window + 1)
    return Anchors(places[starts], starts, np.maximum(ends - starts, 0))


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The bytes of each text that isn't NULL, with its row."""
    column = column.cast(pa.large_binary())
    for row, text in enumerate(column):
        if text.is_valid:
            yield row, np.frombuffer(text.as_buffer(), dtype=np.uint8)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts: they are moved several times, and Spark's own compression does little for prose."""
    pack = ZstdCompressor().compress
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        packed = pa.array([pack(text.as_buffer()) if text.is_valid else None for text in texts], pa.binary())
        yield pa.record_batch([*batch.columns[:2], packed], names=["id", "key", "text"])


def _unpacked(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The bytes of each packed text that isn't NULL, with its row."""
    unpack = ZstdDecompressor().decompress
    for row, text in enumerate(column):
        if text.is_valid:
            yield row, np.frombuffer(unpack(text.as_buffer()), dtype=np.uint8)


def _batch(columns: list, names: str) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.concatenate(column)) for column in zip(*columns, strict=True)], names=names.split())


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _rank(hashes: np.ndarray) -> np.ndarray:
    """Ranks have 32 bits, pairs of them 64; two strings that share one by chance are told apart later."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


PAIRS = "id long, key long, anchor int, rank int, next int"


def _phrases(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each anchor with the first ranks: hashes of its phrase and of the next one."""
    for batch in batches:
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        found, held = [], 0
        for row, data in _texts(batch.column(2)):
            places = anchors_of(data, window).places
            if len(places) > 2:
                ranks = _rank(Hashes(data).of(places[:-1], places[1:]))
                count = len(ranks) - 1
                found.append((np.full(count, ids[row]), np.full(count, keys[row]), np.arange(count, dtype=np.int32), ranks[:-1], ranks[1:]))
                held += len(data)
            if held > CHUNK_BYTES:
                yield _batch(found, "id key anchor rank next")
                found, held = [], 0
        if found:
            yield _batch(found, "id key anchor rank next")


def _rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New ranks for sorted pairs; those that occur once drop out.

    The first and the last pair of a batch may go on in another one and stay.
    """
    for batch in batches:
        rank, following = (batch.column(i).to_numpy().view(np.uint32).astype(np.uint64) for i in (3, 4))
        new = np.ones(len(rank) + 1, dtype=bool)
        new[1:-1] = (rank[1:] != rank[:-1]) | (following[1:] != following[:-1])
        keep = ~(new[:-1] & new[1:])
        keep[:1] = keep[-1:] = True
        ranks = _rank(mix(mix(rank) * _SPREAD + following))
        yield pa.record_batch([*batch.columns[:3], pa.array(ranks)], names=["id", "key", "anchor", "rank"]).filter(pa.array(keep))


def repeated_anchors(texts: DataFrame, window: int) -> DataFrame:
    """The anchors whose next ``PHRASES`` phrases occur again: ``id``, ``key`` and ``anchor``, its number.

    ``texts`` has ``id``, ``key`` and ``text``. Equal pairs are spread by
    document when they are sorted, so a string that fills a third of the corpus
    doesn't meet in one task.
    """
    pairs, phrases = texts.mapInArrow(lambda batches: _phrases(batches, window), PAIRS), 2
    while True:
        ordered = pairs.repartitionByRange("rank", "next", "key").sortWithinPartitions("rank", "next")
        ranked = ordered.mapInArrow(_rerank, "id long, key long, anchor int, rank int")
        if phrases >= PHRASES:
            return ranked.drop("rank")
        ahead = Window.partitionBy("id", "key").orderBy("anchor").rangeBetween(phrases, phrases)
        pairs = ranked.withColumn("next", F.first("rank").over(ahead)).where("next is not null").select("id", "key", "anchor", "rank", "next")
        phrases *= 2


MEASURED = "id long, key long, start int, windows int, core long, whole long"


def _measure(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of what all windows of an anchor share and of all they cover."""
    for batch in batches:
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        found = []
        for row, data in _unpacked(batch.column(2)):
            which = batch.column(3)[row].values.to_numpy()
            anchors, hashes = anchors_of(data, window), Hashes(data)
            which = which[anchors.sizes[which] > 0]
            places, starts, sizes = anchors.places[which], anchors.starts[which], anchors.sizes[which]
            core = hashes.of(places, places + window - reach_of(window) + 1)
            whole = hashes.of(starts, starts + sizes - 1 + window)
            found.append((np.full(len(which), ids[row]), np.full(len(which), keys[row]), starts.astype(np.int32),
                          sizes.astype(np.int32), _signed(core), _signed(whole)))
        if found:
            yield _batch(found, "id key start windows core whole")


WINDOWS = "id long, key long, start int, core long, hash long, open boolean"


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each window of the chosen anchors by itself."""
    for batch in batches:
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        found, held = [], 0
        for row, data in _unpacked(batch.column(2)):
            chosen = batch.column(3)[row].values
            first, sizes, cores, still_open = (chosen.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            total = int(sizes.sum())
            starts = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(total)
            found.append((np.full(total, ids[row]), np.full(total, keys[row]), starts.astype(np.int32), np.repeat(cores, sizes),
                          _signed(Hashes(data).of(starts, starts + window)), np.repeat(still_open, sizes)))
            held += total
            if held > CHUNK_BYTES:
                yield _batch(found, "id key start core hash open")
                found, held = [], 0
        if found:
            yield _batch(found, "id key start core hash open")


def repeated_windows(texts: DataFrame, packed: DataFrame, window: int) -> DataFrame:
    """Where strings of ``window`` bytes lie that also start elsewhere: ``windows`` of them from ``start`` on.

    ``packed`` has the same texts compressed.
    """
    chosen = repeated_anchors(texts, window).groupBy("id", "key").agg(F.collect_list("anchor").alias("chosen"))
    held = stored(packed.join(chosen, ["id", "key"]), "texts")
    met = stored(held.mapInArrow(lambda batches: _measure(batches, window), MEASURED), "windows")
    wholes = stored(met.groupBy("core", "whole").agg(
        F.count("*").alias("met"), F.min(F.struct("id", "key", "start", "windows")).alias("first")), "windows")
    again = wholes.where("met > 1").select("core", "whole")
    whole = met.join(again, ["core", "whole"]).select("id", "key", "start", "windows")

    # Where an anchor's surroundings differ, some of its windows may still be the same.
    differ = wholes.groupBy("core").agg(F.count("*").alias("kinds"), F.min("met").alias("least"))
    parted = wholes.join(differ.where("kinds > 1 and least = 1"), "core").select(
        "first.id", "first.key", F.struct("first.start", "first.windows", "core", (F.col("met") == 1).alias("open")).alias("part"))
    parted = parted.groupBy("id", "key").agg(F.collect_list("part").alias("parts"))
    windows = stored(held.drop("chosen").join(parted, ["id", "key"]).mapInArrow(
        lambda batches: _windows(batches, window), WINDOWS), "windows")
    twice = windows.groupBy("core", "hash").agg(F.count("*").alias("met")).where("met > 1")
    single = windows.where("open").join(twice, ["core", "hash"]).select("id", "key", "start", F.lit(1).alias("windows"))
    return whole.union(single)


LEFT = "id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    unpack = ZstdDecompressor().decompress
    for batch in batches:
        found, held = [], 0
        for doc_id, text, spans in zip(*batch.columns, strict=True):
            data = np.frombuffer(unpack(text.as_buffer()) if text.is_valid else b"", dtype=np.uint8)
            gone = np.zeros(len(data), dtype=bool)
            if spans.is_valid:
                start, windows = (spans.values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                gone = covered(start, windows + window - 1, len(data))
            runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            found.append((doc_id.as_py(), len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            held += len(data)
            if held > CHUNK_BYTES:
                yield _left(found)
                found, held = [], 0
        yield _left(found)


def _left(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    types = [pa.int64()] * 4 + [pa.binary()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                           names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_strings(docs: DataFrame, *, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes of strings that also stand elsewhere.

    A byte goes if it lies in ``window`` bytes of its text that start at another
    place too, in the same or another document; all copies go, the first as
    well. Strings are judged on the texts as given, in UTF-8, so a cut may part
    a character. Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the bytes left. A NULL text has no bytes and a
    NULL id is one of its own. Repeated rows are copies of each other.
    """
    no_id = F.lit(-(2**63)).cast("long")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("id"), F.xxhash64(text_col).alias("key"),
                        F.col(text_col).cast("string").alias("text"))
    packed = texts.mapInArrow(_pack, "id long, key long, text binary")
    found = repeated_windows(texts, packed, window)
    spans = found.groupBy("id", "key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    left = packed.join(spans, ["id", "key"], "left").select("id", "text", "spans").mapInArrow(
        lambda batches: _cut(batches, window), LEFT)
    return left.withColumn("id", F.nullif("id", no_id)).withColumnRenamed("id", id_col)
