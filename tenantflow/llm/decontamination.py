"""Finds and removes passages of benchmark items in training documents.

A window is ``size`` consecutive words of an item, lower-cased; an item with
fewer words is one window. The hashes of all windows go to every task, which
slides the same windows over its documents, looks them up and compares the
words of each hit, so a hash collision never counts.

Each broadcast holds at most ``BLOCK_WINDOWS`` windows. A benchmark with more
is dealt into blocks that one pass over the documents meets in turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tenantflow.llm.words import ALPHANUMERIC, FOLD_CASE, Words, covered, window_hashes, window_starts, word_chunks

#: Windows in one broadcast: about 100 bytes each with their words.
BLOCK_WINDOWS = 1_000_000

WINDOWS = "length int, hash long, words binary, item string"
#: What a pass over the documents hands to the next one, beside the columns to keep.
STATE = StructType().add("text", "string").add("hits", "binary").add("items", ArrayType(StringType())).add(
    "n_words", "long").add("n_hit", "long")


@dataclass
class Block:
    """Windows of one length: sorted hashes, their words, and the items that hold them."""

    length: int
    hashes: np.ndarray
    words: list[bytes]
    items: list[list[str]]


def _item_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column(0).to_pylist()
        for part in word_chunks(batch.column(1), ALPHANUMERIC, FOLD_CASE):
            counts = np.diff(part.bounds)
            for length in np.unique(np.minimum(counts[counts > 0], size)).tolist():
                hashes, starts = window_hashes(part.hashes, length), window_starts(part.bounds, length)
                text = np.searchsorted(part.bounds, starts, side="right") - 1
                chosen = (counts[text] >= size) if length == size else (counts[text] == length)
                starts, text = starts[chosen], text[chosen]
                yield pa.record_batch([
                    pa.array(np.full(len(starts), length, dtype=np.int32)),
                    pa.array(hashes[starts].view(np.int64)),
                    pa.array([_joined(part, start, length) for start in starts.tolist()], pa.binary()),
                    pa.array([items[part.first + i] for i in text.tolist()], pa.string()),
                ], names=["length", "hash", "words", "item"])


def _joined(part: Words, start: int, length: int) -> bytes:
    return b" ".join(part.data[part.starts[w] : part.ends[w]].tobytes() for w in range(start, start + length))


def _blocks(rows: list) -> list[Block]:
    found: dict[tuple[int, int, bytes], list[str]] = {}
    for row in rows:
        found.setdefault((row.length, row.hash & (2**64 - 1), bytes(row.words)), []).extend(row.items)
    blocks = []
    for length in sorted({key[0] for key in found}):
        keys = sorted(key for key in found if key[0] == length)
        blocks.append(Block(length, np.array([key[1] for key in keys], dtype=np.uint64), [key[2] for key in keys],
                            [found[key] for key in keys]))
    return blocks


def _scan(batches: Iterator[pa.RecordBatch], blocks: list[Block], keep_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_hit = [], []
        texts, hits = batch.column(1), [x or b"" for x in batch.column(2).to_pylist()]
        items = [set(x or ()) for x in batch.column(3).to_pylist()]
        for part in word_chunks(texts, ALPHANUMERIC, FOLD_CASE):
            starts, lengths = [], []
            for block in blocks:
                hashes, at = window_hashes(part.hashes, block.length), window_starts(part.bounds, block.length)
                hashes = hashes[at]
                place = np.minimum(np.searchsorted(block.hashes, hashes), len(block.hashes) - 1)
                for i in np.flatnonzero(block.hashes[place] == hashes).tolist():
                    words, start = _joined(part, at[i], block.length), int(at[i])
                    same = place[i]
                    while same < len(block.hashes) and block.hashes[same] == hashes[i]:
                        if block.words[same] == words:
                            starts.append(start)
                            lengths.append(block.length)
                            text = int(np.searchsorted(part.bounds, start, side="right")) - 1
                            items[part.first + text].update(block.items[same])
                        same += 1
            marked = covered(np.array(starts, dtype=np.int64), np.array(lengths, dtype=np.int64), len(part.hashes))
            for text in range(part.texts):
                own = marked[part.bounds[text] : part.bounds[text + 1]]
                if earlier := hits[part.first + text]:
                    own = own | np.unpackbits(np.frombuffer(earlier, dtype=np.uint8), count=len(own)).astype(bool)
                hits[part.first + text] = np.packbits(own).tobytes() if own.any() else b""
                n_words.append(len(own))
                n_hit.append(int(own.sum()))
        yield pa.record_batch([batch.column(0), texts if keep_text else pa.nulls(len(texts), pa.string()),
                               pa.array(hits, pa.binary()), pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                               pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64())],
                              names=["row", "text", "hits", "items", "n_words", "n_hit"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the hit words out of the texts that have some."""
    for batch in batches:
        texts, hits = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        touched = [row for row, marks in enumerate(hits) if marks]
        for part in word_chunks(batch.column(1).take(pa.array(touched, pa.int64())), ALPHANUMERIC, FOLD_CASE):
            for text in range(part.texts):
                row = touched[part.first + text]
                texts[row] = _without(texts[row], part, text, hits[row])
        columns = [*batch.columns[:1], pa.array(texts, pa.string()), *batch.columns[2:]]
        yield pa.record_batch(columns, names=batch.schema.names)


def _without(raw: str, part: Words, text: int, hits: bytes) -> str:
    """The text without each run of hit words, from its first word to its last."""
    first, last, base = int(part.bounds[text]), int(part.bounds[text + 1]), int(part.offsets[text])
    marks = np.unpackbits(np.frombuffer(hits, dtype=np.uint8), count=last - first)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    data, pieces, at = raw.encode(), [], 0
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        pieces.append(data[at : part.starts[first + start] - base])
        at = part.ends[first + end - 1] - base
    return b"".join([*pieces, data[at:]]).decode()


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, *, size: int = 10, clean: bool = False, short_items: bool = True,
                         keep: Sequence[str] = ("doc_id",), text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text", block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """How much of each document is benchmark text.

    Returns, for every row of ``docs``, the columns in ``keep``, ``n_words``,
    ``n_hit`` (words inside an occurrence of a window), ``items`` (the items
    these come from, sorted as strings) and, with ``clean``, ``clean_text``
    without the hit spans; kept columns that bear these names are replaced.
    NULL and empty texts have no words;
    repeated rows are judged one by one; an item without an id still marks
    words but isn't listed. With an empty benchmark nothing is hit. Without
    ``short_items``, items of fewer than ``size`` words are passed over: an
    answer of one common word stands in many texts that have nothing to do
    with it.
    """
    windows = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
               .mapInArrow(lambda batches: _item_windows(batches, size), WINDOWS)
               .where(F.lit(short_items) | (F.col("length") == size))
               .groupBy("length", "hash", "words").agg(F.collect_set("item").alias("items")))
    spark = docs.sparkSession
    added = ["n_words", "n_hit", "items", *["clean_text"] * clean]
    state = docs.select(F.struct(*[name for name in keep if name not in added]).alias("row"),
                        F.col(text_col).cast("string").alias("text"), F.lit(None).cast("binary").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    schema = StructType([state.schema["row"], *STATE.fields])
    parts = max(1, -(-windows.count() // block_windows))
    for part in range(parts):
        chosen = windows if parts == 1 else windows.where(F.pmod(F.xxhash64("hash", "words"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast(_blocks(chosen.collect()))
        keep_text = clean or part < parts - 1
        state = state.mapInArrow(
            lambda batches, shared=shared, keep_text=keep_text: _scan(batches, shared.value, keep_text), schema)
    if clean:
        state = state.mapInArrow(_cleaned, schema)
    return state.withColumnRenamed("text", "clean_text").select("row.*", *added)
