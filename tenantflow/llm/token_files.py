"""Tokenised documents as compact binary files that are read back in order.

A table of token files is a Parquet folder whose rows are segments: runs of
consecutive documents with their ids coded by ``token_codec``. Documents lie in
ascending order of id across shards, and each shard knows how many ids its
segments hold, so every document has a definite place in the whole stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.llm import token_codec

#: A segment is closed once it holds so many ids; a longer document stays whole.
SEGMENT_IDS = 1 << 18

#: Words whose ids a Python worker remembers.
MEMO_WORDS = 600_000

#: Letters before this one are Latin; each is lower-cased and spelled by itself.
AFTER_LATIN = "\u0250"

#: Stands between words that are encoded together.
BAR = "|"

SEGMENTS = "shard int, segment int, first_id long, n_ids long, doc_ids array<long>, doc_sizes array<long>, payload binary"
DOCUMENTS = "shard int, doc_id long, place long, n_tokens long, ids binary"


class _Letters(dict):
    """How a tokenizer spells a letter for its model, asked once for each letter."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normal = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        return self[code]


@cache
def word_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """A function from a whole text to its ids as little-endian uint32.

    For tokenizers that lower-case, drop blanks and part letters from
    punctuation. Words recur, so their ids are remembered and each text is put
    together from them; a word of Latin letters goes straight to the
    tokenizer's model. The memory outlives a task: later ones on the same
    Python worker start with it.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    bar = tokenizer.encode(BAR, add_special_tokens=False).ids
    model, letters = tokenizer.model, _Letters(tokenizer)
    memo: dict[str, bytes] = {"": b""}

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def look_up(words: list[str]) -> None:
        """Encode new words: most in one call, with bars between them."""
        plain = []
        for word in words:
            if word.isalpha() and max(word) < AFTER_LATIN:
                memo[word] = np.array([token.id for token in model.tokenize(word.translate(letters))], dtype="<u4").tobytes()
            elif BAR not in word:
                plain.append(word)
        ids = ids_of(f" {BAR} ".join(plain))
        ends = np.append(np.flatnonzero(ids == bar[0]), len(ids))
        if len(bar) != 1 or len(ends) != max(len(plain), 1):
            plain = []
        start = 0
        for word, end in zip(plain, ends.tolist(), strict=False):
            memo[word] = ids[start:end].tobytes()
            start = end + 1
        for word in words:
            if word not in memo:
                memo[word] = ids_of(word).tobytes()

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(memo) > MEMO_WORDS:
            memo.clear()
            memo[""] = b""
        new = {word for word in words if word not in memo}
        if new:
            # "Word," is "word" and ","; the parts recur more often than the whole.
            parts = {}
            for word in new:
                core = word.rstrip(".,")
                if core[-1:].isalnum() and (core != word or core != core.lower()) and max(core) < AFTER_LATIN:
                    parts[word] = core.lower(), word[len(core):]
            unseen = {part for pair in parts.values() for part in pair} | {word for word in new if word not in parts}
            look_up([word for word in unseen if word not in memo])
            for word, (core, end) in parts.items():
                memo[word] = memo[core] + memo[end]
        return b"".join(map(memo.__getitem__, words))

    return encode


def _segments(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = word_encoder(tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()
    shard, segment, first = TaskContext.get().partitionId(), 0, 0
    doc_ids: list[int | None] = []
    coded: list[bytes] = []
    held = 0

    def close() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(coded), dtype="<u4")
        row = [shard, segment, first, len(ids), doc_ids, [len(c) // 4 for c in coded], token_codec.encode(ids)]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        names = ["shard", "segment", "first_id", "n_ids", "doc_ids", "doc_sizes", "payload"]
        return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            doc_ids.append(doc_id)
            coded.append(encode(text.as_py() or "") + end)
            held += len(coded[-1]) // 4
            if held >= SEGMENT_IDS:
                yield close()
                segment, first, held, doc_ids, coded = segment + 1, first + held, 0, [], []
    if coded:
        yield close()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Tokenise every whole text and write the ids in ascending order of ``id_col``.

    ``end_id`` closes each document. A NULL text is an empty one; NULL ids come
    first; rows that share an id are ordered by their text and all are kept.
    An empty table writes a table without segments. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = (rows.repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(lambda batches: _segments(batches, tokenizer_file, end_id), SEGMENTS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = token_codec.decode(row["payload"]).astype("<u4", copy=False)
            sizes = np.array(row["doc_sizes"], dtype=np.int64)
            ends = np.cumsum(sizes)
            places = ends - sizes
            yield pa.record_batch([
                pa.array(np.full(len(sizes), row["shard"], dtype=np.int32)),
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(places + row["first_id"]),
                pa.array(sizes),
                pa.array([ids[a:b].tobytes() for a, b in zip(places, ends, strict=True)], pa.binary()),
            ], names=["shard", "doc_id", "place", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian uint32 values. The only global step adds up one
    number per shard, and so small a table is what goes to every task.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("shard_start"))
    docs = segments.mapInArrow(_documents, DOCUMENTS)
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids")
