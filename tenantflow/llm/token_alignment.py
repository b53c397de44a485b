"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into runs of bytes. Where a token of each ends at the
same byte, a group ends; the two tokens that end there are linked. Counting
links over a corpus shows which token of one vocabulary stands for which of the
other, for instance to carry embeddings over.

Most groups are one token on each side with the same bytes. Tokens of equal
bytes are matched once per vocabulary, so these links are counted in a vector as
long as the vocabulary, and only the others are shuffled as pairs of ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantflow.llm.storage import stored

#: How byte-level tokenizers part a text before they merge: contractions, letters, digits, other signs, blanks.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text aligned in one go.
PORTION_BYTES = 1 << 20

#: Links between other than same-bytes tokens that a task holds before it passes on their counts.
HELD_LINKS = 1 << 21

#: Most pairs of ids whose counts go to every task.
FREQUENT_PAIRS = 1 << 18

#: Ids fit 16 bits; a cut marks, with a byte for each token, those that end a group.
ALIGNED = "a_ids binary, b_ids binary, a_cuts binary, b_cuts binary"
ID = np.dtype("<u2")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer: the ids of texts, each with a space before it, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as they are and shift the other bytes past 255."""
    seen = {b for first, last in ("!~", "¡¬", "®ÿ") for b in range(ord(first), ord(last) + 1)}
    shifted = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(shifted)}


@cache
def byte_level_vocabulary(path: str) -> Vocabulary:
    """The byte-level BPE vocabulary in a ``tokenizer.json`` whose ids follow the order of its merges.

    Its special tokens are left out, so their names are plain text.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    byte_of, special = _byte_of_letter(), {token["content"] for token in described["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in described["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], pieces)


@cache
def sentence_piece_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pieces)


def vocabulary(path: str) -> Vocabulary:
    return byte_level_vocabulary(path) if path.endswith(".json") else sentence_piece_vocabulary(path)


@cache
def same_bytes(a_path: str, b_path: str) -> np.ndarray:
    """For each id of A the id of B with the same bytes, else -1; whole pieces go before single-byte ones."""
    ids = {piece: i for i, piece in enumerate(vocabulary(b_path).pieces)}
    return np.array([ids.get(piece, -1) for piece in vocabulary(a_path).pieces])


def _portions(texts: list[str]) -> Iterator[slice]:
    start, held = 0, 0
    for at, text in enumerate(texts):
        held += len(text)
        if held >= PORTION_BYTES:
            yield slice(start, at + 1)
            start, held = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _align(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[pa.RecordBatch]:
    sides = [vocabulary(a_path), vocabulary(b_path)]
    widths = [np.array([len(piece) for piece in side.pieces]) for side in sides]
    for batch in batches:
        every = [text or "" for text in batch.column(1).to_pylist()]
        for portion in _portions(every):
            texts = every[portion]
            coded = [side.encode(texts) for side in sides]
            for n, text in enumerate(texts):
                wanted = b" " + text.encode()
                if not text or any(b"".join(map(side.pieces.__getitem__, ids[n])) != wanted
                                   for side, ids in zip(sides, coded, strict=True)):
                    coded[0][n] = coded[1][n] = []
            ids = [np.fromiter(chain.from_iterable(lists), ID) for lists in coded]
            ends = [np.cumsum(width[side]) for width, side in zip(widths, ids, strict=True)]
            # Texts follow each other and both sides cover the same bytes, so every text ends with a cut.
            marks = np.zeros((ends[0][-1] if len(ends[0]) else 0) + 1, dtype=np.uint8)
            marks[ends[0]] = 1
            marks[ends[1]] += 1 << 1
            cuts = [(marks[side] == 3).view(np.uint8) for side in ends]
            bounds = [np.cumsum([0, *map(len, lists)]) for lists in coded]
            columns = [_binary(values, bound) for values, bound in zip([*ids, *cuts], bounds * 2, strict=True)]
            yield pa.record_batch([batch.column(0)[portion], *columns],
                                  names=["row", "a_ids", "b_ids", "a_cuts", "b_cuts"])


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values between each two bounds as one binary."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _values(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all binaries of a column in a row, and the bounds between them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    found = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return found.view(dtype), (bounds - bounds[0]) // dtype.itemsize


def align(docs: DataFrame, a_path: str, b_path: str, *, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Tokenise every whole text twice and mark where tokens of both sides end together.

    ``a_path`` and ``b_path`` name a byte-level ``tokenizer.json`` or a
    SentencePiece model. Returns, for every row of ``docs``, ``row`` (a struct
    of the columns in ``keep``) and the columns of ``ALIGNED``. A text that is
    NULL or empty, or that the tokens of a side don't spell back, has no tokens.
    Repeated rows are aligned one by one.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(ALIGNED).fields])
    return rows.mapInArrow(lambda batches: _align(batches, a_path, b_path), schema)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked ids of both sides and whether each group has one token on either side."""
    ids, alone = [], np.True_
    for side in ("a", "b"):
        cuts = _values(batch.column(f"{side}_cuts"), np.dtype(bool))[0]
        ids.append(_values(batch.column(f"{side}_ids"), ID)[0][cuts].astype(np.int64))
        alone = alone & np.concatenate([[True], cuts[:-1]])[: len(cuts)][cuts]
    return ids[0], ids[1], alone


def _tally(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[pa.RecordBatch]:
    same, size = same_bytes(a_path, b_path), len(vocabulary(b_path).pieces)
    alike, others, held = np.zeros(len(same), dtype=np.int64), [], 0

    def counted(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(pairs), pa.array(counts)], names=["pair", "links"])

    for batch in batches:
        a, b, alone = _links(batch)
        regular = alone & (same[a] == b)
        alike += np.bincount(a[regular], minlength=len(alike))
        others.append(a[~regular] * size + b[~regular])
        held += len(others[-1])
        if held >= HELD_LINKS:
            yield counted(*np.unique(np.concatenate(others), return_counts=True))
            others, held = [], 0
    if held:
        yield counted(*np.unique(np.concatenate(others), return_counts=True))
    met = np.flatnonzero(alike)
    yield counted(met * size + same[met], alike[met])


def link_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How often each pair of ids is linked: ``pair``, ``a_id``, ``b_id``, ``links`` and ``best``.

    ``best`` marks the pairs whose count is the highest of their id of B.
    """
    size = len(vocabulary(b_path).pieces)
    tallied = aligned.select("a_ids", "b_ids", "a_cuts", "b_cuts").mapInArrow(
        lambda batches: _tally(batches, a_path, b_path), "pair long, links long")
    pairs = stored(tallied.groupBy("pair").agg(F.sum("links").alias("links")), "links")
    pairs = pairs.select("pair", F.expr(f"cast(pair div {size} as int)").alias("a_id"),
                         (F.col("pair") % size).cast("int").alias("b_id"), "links")
    most = pairs.groupBy("b_id").agg(F.max("links").alias("most"))
    found = pairs.join(most, "b_id").select("pair", "a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))
    return stored(found, "links")


SUMMARY = ("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, "
           "number long, rare array<long>")


def _summarise(batches: Iterator[pa.RecordBatch], frequent, sizes: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    pairs, links, best = frequent.value
    # An id reads "7," within its side's part of a group, "7|" at the end of A's and "7;" at the end of B's.
    written = [f"{i}{end}" for size, last in zip(sizes, "|;", strict=True) for end in (",", last) for i in range(size)]
    shift = np.array([0, sizes[0], 2 * sizes[0], 2 * sizes[0] + sizes[1]])
    number = TaskContext.get().partitionId() << 40
    for whole in batches:
        for start in range(0, len(whole), 256):
            batch = whole.slice(start, 256)
            (a, a_bounds), (b, b_bounds) = (_values(batch.column(f"{side}_ids"), ID) for side in "ab")
            a_cuts, b_cuts = (_values(batch.column(f"{side}_cuts"), np.dtype(bool))[0] for side in "ab")
            before = [np.cumsum(cuts) - cuts for cuts in (a_cuts, b_cuts)]
            upto = [np.append(0, np.flatnonzero(cuts) + 1) for cuts in (a_cuts, b_cuts)]
            order = np.empty(len(a) + len(b), dtype=np.int64)
            order[np.arange(len(a)) + upto[1][before[0]]] = a + shift[a_cuts.astype(np.int64)]
            order[np.arange(len(b)) + upto[0][before[1] + 1]] = b + shift[2 + b_cuts.astype(np.int64)]
            words = list(map(written.__getitem__, order.tolist()))
            both = (a_bounds + b_bounds).tolist()
            digests = [sha256("".join(words[x:y])[:-1].encode()).hexdigest() if y > x else "" for x, y in zip(both, both[1:], strict=False)]

            linked = a[a_cuts].astype(np.int64) * sizes[1] + b[b_cuts]
            groups = np.append(0, np.cumsum(a_cuts))[a_bounds]
            place = np.minimum(np.searchsorted(pairs, linked), len(pairs) - 1)
            known = pairs[place] == linked if len(pairs) else np.zeros(0, dtype=bool)
            total = lambda values: np.diff(np.append(0, np.cumsum(values))[groups])
            rare = np.append(0, np.cumsum(~known))[groups].astype(np.int32)
            yield pa.record_batch([
                batch.column("row"), *map(pa.array, (np.diff(a_bounds), np.diff(b_bounds), np.diff(groups), np.diff(groups))),
                pa.array(total(np.where(known, best[place], 0) if len(pairs) else linked)),
                pa.array(total(np.where(known, links[place], 0) if len(pairs) else linked)), pa.array(digests, pa.string()),
                pa.array(np.arange(number, number + len(batch))), pa.ListArray.from_arrays(pa.array(rare), pa.array(linked[~known])),
            ], names=["row", *(field.split()[0] for field in SUMMARY.split(", "))])
            number += len(batch)


def summarise(aligned: DataFrame, counts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """What each aligned text holds: its tokens, groups and links, and how common the links are.

    ``n_best`` are links whose count is the highest of their id of B, and
    ``count_sum`` adds up the counts of all links. ``groups_sha256`` is the
    SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``, or empty without tokens.

    Counts of frequent pairs go to every task. A pair is frequent if it has at
    least one in FREQUENT_PAIRS of all links, so there are never more of them than that;
    the counts of the others are joined, and no such pair fills a task.
    """
    spark = aligned.sparkSession
    total = counts.agg(F.sum("links")).first()[0] or 0
    known = counts.where(F.col("links") >= total / FREQUENT_PAIRS).select("pair", "links", F.col("best").cast("long").alias("best"))
    frequent = spark.sparkContext.broadcast([column.to_numpy() for column in known.sort("pair").toArrow().columns])
    sizes = len(vocabulary(a_path).pieces), len(vocabulary(b_path).pieces)
    schema = StructType([aligned.schema["row"], *StructType.fromDDL(SUMMARY).fields])
    found = stored(aligned.mapInArrow(lambda batches: _summarise(batches, frequent, sizes), schema), "summaries")
    rare = (found.select("number", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("number")
            .agg(F.sum("links").alias("rare_sum"), F.count_if("best").alias("rare_best")))
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return found.join(rare, "number", "left").select(
        "row.*", "n_a", "n_b", "n_groups", "n_links", add("n_best", "rare_best"), add("count_sum", "rare_sum"), "groups_sha256")
