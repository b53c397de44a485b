"""Scores texts for toxicity with a string-kernel support vector machine.

Two words are alike as far as they share subsequences of three letters; letters
may lie apart, at a discount, so "id-iot" and "i d i o t" stay close to
"idiot". Letters in a row by themselves are taken as one word. A bounded set of
landmark words turns the kernel into features (the Nyström method), on which a
linear machine with squared hinge loss is fitted. Since it is linear in the
kernel, landmarks and weights fold into one table of letter triples, and
scoring a word means adding up its triples.

Labels are given for texts, not words. Fitting starts from words that occur in
toxic texts far more often than chance allows; in toxic texts that none of
them explains, the worst word that recurs joins them. Clean texts supply the
other side, above all the words that an earlier fit took for toxic. A text is
as toxic as its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantflow.llm.words import BLANK_SEPARATED, FOLD_CASE, Words, word_chunks

#: Letters of a word that are looked at together; longer words are taken in overlapping pieces.
REACH = 24

#: A gap within a subsequence spans this many letters at most, each at a discount of DECAY.
GAP, DECAY = 3, 0.5

#: Symbols: 0 starts a word, 1 to 26 are letters, 27 to 30 bytes of other letters, 31 anything else.
OTHER = 31

#: Digits and signs that pass for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def _symbols() -> np.ndarray:
    table = np.full(256, OTHER, dtype=np.int32)
    for letter in range(26):
        table[ord("a") + letter] = letter + 1
    for sign, letter in LOOKALIKES.items():
        table[ord(sign)] = table[ord(letter)]
    table[128:] = 27 + np.arange(128) % 4
    return table


_SYMBOLS = _symbols()
_STEPS = [(one, two, DECAY ** (one + two - 2)) for one in range(1, GAP + 1) for two in range(1, GAP + 1)]


def word_places(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where to look: each word and each run of single letters, long ones in pieces. Starts, ends and texts."""
    owner, size = part.owner(), part.ends - part.starts
    alone = np.concatenate([[False], size == 1, [False]])
    breaks = np.concatenate([[True], owner[1:] != owner[:-1], [True]])  # a run ends with its text
    first = np.flatnonzero(alone[1:-1] & (~alone[:-2] | breaks[:-1]))
    last = np.flatnonzero(alone[1:-1] & (~alone[2:] | breaks[1:]))
    runs = last - first >= 3
    starts, ends = np.concatenate([part.starts, part.starts[first[runs]]]), np.concatenate([part.ends, part.ends[last[runs]]])
    texts = np.concatenate([owner, owner[first[runs]]])
    step = np.repeat([REACH // 2, 2], [len(owner), runs.sum()])  # blanks take up half of a run: a piece from each letter on
    pieces = np.maximum(1, -(-(ends - starts - REACH + step) // step))
    whole = np.repeat(np.arange(len(starts)), pieces)
    starts = starts[whole] + (np.arange(len(whole)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * step[whole]
    return starts, np.minimum(ends[whole], starts + REACH), texts[whole]


def spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words as rows of symbols, with a start mark in front and OTHER behind."""
    at = starts[:, None] + np.arange(REACH)
    letters = _SYMBOLS[data[np.minimum(at, len(data) - 1)]]
    letters[at >= ends[:, None]] = OTHER
    return np.concatenate([np.zeros((len(starts), 1), dtype=np.int32), letters], axis=1)


def _triples(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: the triple at every place, whether it is of letters only, and its worth."""
    words = words.astype(np.int32, copy=False)
    for one, two, worth in _STEPS:
        width = words.shape[1] - one - two
        a, b, c = words[:, :width], words[:, one : one + width], words[:, one + two :]
        yield (a << 10) | (b << 5) | c, (a != OTHER) & (b != OTHER) & (c != OTHER), worth


def _lengths(words: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(valid.sum(axis=1) * worth**2 for _, valid, worth in _triples(words)) + 1e-9).astype(np.float32)


def triple_table(words: np.ndarray) -> np.ndarray:
    """Each word's weight on every triple, scaled to length one."""
    table, row = np.zeros((len(words), 1 << 15), dtype=np.float32), np.arange(len(words))[:, None]
    for triple, valid, worth in _triples(words):
        np.add.at(table, (np.broadcast_to(row, triple.shape)[valid], triple[valid]), worth)
    return table / _lengths(words)[:, None]


@dataclass
class ToxicityModel:
    """``weights`` of letter triples; a text scores 0.7 where its worst word has the margin ``cut``."""

    weights: np.ndarray
    bias: float = 0.0
    cut: float = 0.0
    slope: float = 4.0

    def margins(self, words: np.ndarray) -> np.ndarray:
        total = np.zeros(len(words), dtype=np.float32)
        for triple, _, worth in _triples(words):
            total += worth * self.weights[triple].sum(axis=1)
        return total / _lengths(words) + self.bias

    def worst(self, part: Words) -> np.ndarray:
        """The highest margin among each text's words; minus infinity without words."""
        worst = np.full(part.texts, -np.inf)
        if len(part.starts):
            starts, ends, texts = word_places(part)
            words, same = np.unique(spell(part.data, starts, ends).astype(np.uint8).view(f"V{REACH + 1}").ravel(), return_inverse=True)
            margins = np.concatenate([self.margins(rows.view(np.uint8).reshape(-1, REACH + 1).astype(np.int32))
                                      for rows in np.array_split(words, len(words) // 4096 + 1)])
            np.maximum.at(worst, texts, margins[same])
        return worst

    def scores(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (worst - self.cut) + np.log(0.7 / 0.3), -30, 30)))


def _fit_machine(positive: np.ndarray, seen: np.ndarray, negative: np.ndarray, met: np.ndarray,
                 landmarks: int) -> ToxicityModel:
    """``seen`` and ``met``: in how many texts of its side each word occurs, which is what a mistake on it costs."""
    draw = np.random.default_rng(0)
    frequent = positive[np.argsort(-seen, kind="stable")]
    chosen = np.concatenate([frequent[: landmarks // 2], draw.permutation(frequent[landmarks // 2 :])[: landmarks // 4],
                             draw.permutation(negative)[: landmarks // 2]])
    table = triple_table(chosen)
    values, vectors = np.linalg.eigh((table @ table.T).astype(np.float64))
    useful = values > 1e-4 * values.max()
    fold = table.T @ (vectors[:, useful] / np.sqrt(values[useful]))
    words = np.concatenate([positive, negative])
    features = np.concatenate([triple_table(rows) @ fold for rows in np.array_split(words, len(words) // 200 + 1)])
    features = np.concatenate([features, np.ones((len(features), 1))], axis=1)
    label = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    cost = 10_000 * np.concatenate([seen / seen.sum(), (met + met.mean()) / met.sum()])
    solved = np.zeros(features.shape[1])
    for _ in range(20):  # Newton steps on the squared hinge loss
        inside = label * (features @ solved) < 1
        own, weight = features[inside], cost[inside][:, None]
        solved = np.linalg.solve(own.T @ (weight * own) + np.eye(len(solved)), own.T @ (weight[:, 0] * label[inside]))
    weights = (fold @ solved[:-1]).astype(np.float32)
    triple = np.arange(1 << 15)
    weights[((triple >> 10) == OTHER) | ((triple >> 5 & 31) == OTHER) | ((triple & 31) == OTHER)] = 0
    return ToxicityModel(weights, float(solved[-1]))


def fit_texts(toxic: list[str], clean: list[str], *, landmarks: int = 200, negatives: int = 3000) -> ToxicityModel:
    """Fit on labelled texts held in memory. Without toxic or without clean ones every text scores 0."""
    silent = ToxicityModel(np.zeros(1 << 15, dtype=np.float32), cut=10.0)
    if not toxic or not clean:
        return silent
    labelled = [(1, pa.array(toxic, pa.large_string())), (0, pa.array(clean, pa.large_string()))]

    def parts() -> Iterator[tuple[int, Words]]:  # cut anew each time: their words take more memory than the texts
        return ((label, part) for label, texts in labelled for part in word_chunks(texts, BLANK_SEPARATED, FOLD_CASE) if len(part.starts))

    spelled, places, texts, before = [], [], [], 0
    for label, part in parts():  # each text is in one part, so repeats can go part by part
        starts, ends, owner = word_places(part)
        own, same = np.unique(spell(part.data, starts, ends).astype(np.uint8).view(f"V{REACH + 1}").ravel(), return_inverse=True)
        pair = np.unique(same * part.texts + owner)
        spelled.append(own)
        places.append(pair // part.texts + before)
        texts.append(pair % part.texts + part.first + label * len(clean))
        before += len(own)
    if not spelled:
        return silent
    words, same = np.unique(np.concatenate(spelled), return_inverse=True)
    words = words.view(np.uint8).reshape(-1, REACH + 1)
    pairs = np.stack([same[np.concatenate(places)], np.concatenate(texts)], axis=1)
    is_toxic = pairs[:, 1] >= len(clean)
    in_toxic, in_clean = (np.bincount(pairs[own, 0], minlength=len(words)) for own in (is_toxic, ~is_toxic))
    chance = len(toxic) / (len(toxic) + len(clean))
    needed = max(3, np.log(len(words)) / -np.log(chance))
    witness = (in_toxic >= needed) & (in_clean <= 0.02 * in_toxic)
    if not witness.any():
        return silent

    innocent = np.flatnonzero(in_clean > 0)
    chosen = np.random.default_rng(1).permutation(innocent)[:negatives]
    for _ in range(2):
        model = _fit_machine(words[witness], in_toxic[witness], words[chosen], in_clean[chosen], landmarks)
        margins = np.concatenate([model.margins(rows) for rows in np.array_split(words, len(words) // 4096 + 1)])
        hard = innocent[np.argsort(-margins[innocent])[: negatives // 2]]
        chosen = np.union1d(chosen, hard)
        explained = np.unique(pairs[witness[pairs[:, 0]], 1])
        rest = pairs[is_toxic & ~np.isin(pairs[:, 1], explained) & (in_clean[pairs[:, 0]] == 0) & (in_toxic[pairs[:, 0]] > 1)]
        if len(rest):
            rest = rest[np.lexsort((-margins[rest[:, 0]], rest[:, 1]))]
            first = rest[np.concatenate([[True], rest[1:, 1] != rest[:-1, 1]])]
            witness[first[margins[first[:, 0]] > 0, 0]] = True
    model = _fit_machine(words[witness], in_toxic[witness], words[chosen], in_clean[chosen], landmarks)

    judged = [(np.full(part.texts, own), model.worst(part)) for own, part in parts()]
    label, worst = (np.concatenate(side) for side in zip(*judged, strict=True))
    order = np.sort(worst[np.isfinite(worst)])
    missed = np.searchsorted(np.sort(worst[label == 1]), order) / max(1, (label == 1).sum())
    false = 1 - np.searchsorted(np.sort(worst[label == 0]), order) / max(1, (label == 0).sum())
    best = np.flatnonzero(missed + 5 * false <= (missed + 5 * false).min() + 1e-12)[0]
    model.cut = float(order[best] + order[max(best - 1, 0)]) / 2
    return model


def fit(labelled: DataFrame, *, toxic_sample: int = 2000, clean_sample: int = 4000, text_col: str = "text",
        label_col: str = "toxic", hash_col: str | None = None) -> ToxicityModel:
    """Fit on about so many different texts of each label (0 or 1), chosen by their hash.

    Copies of a text count once, so texts that are copied often neither crowd
    out others nor thin out the sample. Where labels are joined to texts,
    ``hash_col`` should name the texts' ``xxhash64`` taken before the join: then
    only sampled texts go through it.
    """
    text_hash = F.col(hash_col) if hash_col else F.xxhash64(text_col)
    rows = labelled.where(F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), text_hash.alias("hash"))
    different = labelled.select(F.col(label_col).cast("int").alias("label"), text_hash.alias("hash")).where("label in (0, 1)").distinct()
    counts = {row["label"]: row["count"] for row in different.groupBy("label").count().collect()}
    draw = F.pmod("hash", F.lit(1 << 20)) / float(1 << 20)
    texts = {}
    for label, wanted in ((1, toxic_sample), (0, clean_sample)):
        chosen = rows.where((F.col("label") == label) & (draw < min(1.0, wanted / max(1, counts.get(label, 0)))))
        texts[label] = sorted(row.text for row in chosen.select("text").distinct().toLocalIterator())
    return fit_texts(texts[1], texts[0])


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        worst = [model.worst(part) for part in word_chunks(batch.column(1), BLANK_SEPARATED, FOLD_CASE)]
        scores = model.scores(np.concatenate(worst)) if worst else np.zeros(0)
        yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["row", "toxicity"])


def score(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``toxicity``, 0 to 1, to the columns in ``keep`` (all by default); texts without words score about 0.

    A kept column of that name is replaced. Every whole text is judged alone.
    """
    rows = docs.select(F.struct(*[name for name in keep or docs.columns if name != "toxicity"]).alias("row"),
                       F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([rows.schema["row"]]).add("toxicity", "double")
    return rows.mapInArrow(lambda batches: _scored(batches, shared.value), schema).select("row.*", "toxicity")
