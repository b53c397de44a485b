"""Language identification with string kernels.

Two texts are alike as far as they share character n-grams of one to three
bytes; only whether an n-gram is present counts, not how often (the blended
spectrum presence kernel, scaled to 1 for equal sets). N-grams are hashed into
``BUCKETS`` places. A bounded set of landmark texts turns the kernel into
ordinary features (the Nyström method), on which one ridge regression per
language is fitted. Scoring is a product of matrices for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantflow.llm.words import CHUNK_BYTES

#: Places for hashed n-grams.
BUCKETS = 1 << 15

#: Returned for texts without a letter.
UNDETERMINED = "und"

#: Lower-cases A-Z and turns every other ASCII character into a blank.
_FOLD = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256)],
                 dtype=np.uint32)


@dataclass
class LanguageModel:
    """``active`` are the buckets that landmarks use; ``weights`` maps kernel values to a score per language."""

    languages: list[str]
    active: np.ndarray
    landmarks: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray

    def kernel(self, present: np.ndarray) -> np.ndarray:
        shared = present[:, self.active].astype(np.float32) @ self.landmarks
        own = np.maximum(present.sum(axis=1, dtype=np.int64), 1).astype(np.float32)
        return shared / np.sqrt(own[:, None] * self.sizes[None, :])

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """A share for each language; the regressions aim at 0 and 1, so their gaps are stretched."""
        scores = 10 * (self.kernel(present) @ self.weights)
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def has_letter(text: str) -> bool:
    """Whether the text has a letter of any script; numbers like "½" or "²" are none."""
    return any(map(str.isalpha, text))


def ngram_presence(texts: list[str]) -> np.ndarray:
    """Which hashed n-grams each whole text has."""
    present = np.zeros((len(texts), BUCKETS), dtype=bool)
    for row, text in enumerate(texts):
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        for at in range(0, len(raw), CHUNK_BYTES):
            letters = _FOLD[raw[max(at - 2, 0) : at + CHUNK_BYTES]]
            grams = letters
            for _ in range(3):
                present[row, (grams * np.uint32(2654435761)) >> np.uint32(17)] = True
                grams = grams[:-1] * np.uint32(263) + letters[len(letters) - len(grams) + 1 :]
    return present


def _sample(labelled: DataFrame, rows: int) -> list[tuple[str, str]]:
    """About ``rows`` different texts of each language, chosen by their hash; copies count once."""
    sizes = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct().groupBy("lang").count().collect()
    share = F.lit(0.0)
    for size in sizes:
        share = F.when(F.col("lang") == size["lang"], min(1.0, rows / size["count"])).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    return [(row.lang, row.text) for row in labelled.where(draw < share).select("lang", "text").distinct().toLocalIterator()]


def fit(labelled: DataFrame, *, sample: int = 600, landmarks: int = 192, ridge: float = 1e-3, text_col: str = "text",
        lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``sample`` texts per language, of which ``landmarks`` in all become landmarks.

    Rows without a language, or without a letter in the text, teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    taught = sorted(row for row in _sample(rows.where("lang is not null and text is not null"), sample)
                    if has_letter(row[1]))
    languages = sorted({lang for lang, _ in taught})
    if not languages:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    lang_of = np.array([languages.index(lang) for lang, _ in taught])
    present = ngram_presence([text for _, text in taught])

    draw = np.random.default_rng(0)
    each = max(1, landmarks // len(languages))
    chosen = np.concatenate([draw.permutation(np.flatnonzero(lang_of == i))[:each] for i in range(len(languages))])
    active = np.flatnonzero(present[chosen].any(axis=0))
    model = LanguageModel(languages, active, present[chosen][:, active].T.astype(np.float32),
                          np.maximum(present[chosen].sum(axis=1), 1).astype(np.float32), np.zeros((0, 0)))
    values, vectors = np.linalg.eigh(model.kernel(present[chosen]).astype(np.float64))
    useful = values > 1e-6 * values.max()
    whiten = vectors[:, useful] / np.sqrt(values[useful])
    features = model.kernel(present) @ whiten
    # Every language weighs the same, however many texts it has.
    weight = (1 / np.bincount(lang_of))[lang_of][:, None]
    targets = np.eye(len(languages))[lang_of]
    solved = np.linalg.solve(features.T @ (weight * features) + ridge * np.eye(features.shape[1]),
                             features.T @ (weight * targets))
    model.weights = (whiten @ solved).astype(np.float32)
    return model


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, text_at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(text_at)
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for first in range(0, len(texts), 64):
            part = {first + i: text for i, text in enumerate(texts[first : first + 64].to_pylist())
                    if text and model.languages and has_letter(text)}
            if part:
                shares = model.probabilities(ngram_presence(list(part.values())))
                for row, share in zip(part, shares, strict=True):
                    langs[row], scores[row] = model.languages[int(share.argmax())], float(share.max())
        yield pa.record_batch([*batch.columns[: len(names)], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                              names=[*names, "lang_pred", "lang_score"])


def identify(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` (0 to 1) to the columns in ``keep`` (all by default).

    Every whole text is judged by itself. A text that is NULL or has no letter
    gets ``und`` and 0, as does every text if the model knows no language.
    Columns of ``docs`` that bear the two new names are replaced.
    """
    names = [name for name in (keep or docs.columns) if name not in ("lang_pred", "lang_score")]
    # Texts are most of the data: each goes to Python once, and back only if it is kept.
    text_at = names.index(text_col) if text_col in names else len(names)
    rows = docs.select(*names) if text_col in names else docs.select(*names, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType(rows.schema.fields[: len(names)]).add("lang_pred", "string").add("lang_score", "double")
    return rows.mapInArrow(lambda batches: _predict(batches, shared.value, text_at, names), schema)
