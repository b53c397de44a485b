"""Finds secrets in texts: by their known forms, and by how random they look.

Known forms are assignments to words like "password", access keys and long hex
strings. They also serve as labelled samples: their values show what random
strings look like, the other long tokens of the corpus what ordinary
identifiers do. Each class gets a first-order Markov model of its characters,
and a long token that the random model explains better, by a wide margin per
character, is reported too. Everything runs on built-in functions; only the
table of character pairs is collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.storage import stored

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

#: Kinds in the order that breaks ties, with pattern, the group that is tested, and its least length.
KINDS = (("assign", ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]{16,}", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24))

#: Tokens that the models judge.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

SPAN = "struct<start:int,end:int,value:string>"

#: Elements folded at once: adding to an array copies it, so arrays that grow are kept short.
STRIDE = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each element, what ``step`` makes of all elements before it, beginning with ``start``.

    ``step`` is a sum, maximum or the like, and ``start`` adds nothing to it:
    elements are taken in groups of ``STRIDE`` and these together afterwards.
    """
    def folded(some: Column) -> Column:
        return F.aggregate(some, F.array(start), lambda done, value: F.array_append(done, step(F.element_at(done, -1), value)))

    def joined(groups: Column) -> Column:
        firsts = F.slice(folded(F.transform(groups, lambda group: F.element_at(group, -1))), F.lit(1), F.size(groups))
        return F.flatten(F.zip_with(groups, firsts, lambda group, first: F.transform(
            F.slice(group, F.lit(1), F.size(group) - 1), lambda own: step(first, own))))

    return bound(values, lambda whole: bound(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(STRIDE)),
                    lambda first: folded(F.slice(whole, first, F.lit(STRIDE)))), joined))


def found(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """All matches of ``pattern`` from left to right, as spans of code points.

    Spark returns matches without their places, but the pieces between them
    add up to these. ``value`` is the tested group; shorter ones are dropped
    after matching, so they still use up their characters.
    """
    whole, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), values.alias("value"))

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0)))
        before = running(sizes, F.lit(0), lambda so_far, size: so_far + size)
        spans = F.zip_with(parts, before, lambda part, at: F.struct(
            (at + F.length(part["gap"])).alias("start"), (at + F.length(part["gap"]) + F.length(part["match"])).alias("end"),
            part["value"].alias("value")))
        return F.filter(spans, lambda span: F.length(span["value"]) >= least).cast(f"array<{SPAN}>")

    return F.when(text.rlike(pattern), bound(parts, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def apart_from(tokens: Column, known: Column) -> Column:
    """The tokens that overlap none of the known spans, found in one pass over both in order."""
    last = F.lit(2**31 - 1)
    marked = lambda spans, own: F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), F.lit(own).alias("own"), span["end"].alias("end"), span["value"].alias("value")))

    def free(marks: Column) -> Column:
        ends = F.transform(marks, lambda mark: F.when(mark["own"], F.lit(0)).otherwise(mark["end"]))
        starts = F.reverse(F.transform(marks, lambda mark: F.when(mark["own"], last).otherwise(mark["start"])))
        rows = F.arrays_zip(marks.alias("mark"), running(ends, F.lit(0), F.greatest).alias("reached"),
                            F.reverse(running(starts, last, F.least)).alias("next"))
        kept = F.filter(rows, lambda row: row["mark"]["own"] & (row["reached"] <= row["mark"]["start"]) & (row["next"] >= row["mark"]["end"]))
        return F.transform(kept, lambda row: F.struct(row["mark"]["start"].alias("start"), row["mark"]["end"].alias("end"),
                                                      row["mark"]["value"].alias("value")))

    both = F.array_sort(F.concat(marked(known, False), marked(tokens, True)))
    return F.when((F.size(known) == 0) | (F.size(tokens) == 0), tokens).otherwise(bound(both, free).cast(f"array<{SPAN}>"))


def character_pairs(token: Column) -> Column:
    """The numbers of all pairs of neighbouring characters."""
    codes = F.transform(F.split(token, ""), lambda letter: F.greatest(F.instr(F.lit(ALPHABET), letter), F.lit(1)) - 1)
    return bound(codes, lambda codes: F.zip_with(
        F.slice(codes, F.lit(1), F.length(token) - 1), F.slice(codes, F.lit(2), F.length(token) - 1),
        lambda first, second: first * len(ALPHABET) + second))


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters, how much likelier the second is after the first in random strings.

    ``samples`` has ``token`` and ``random``. Rare pairs lean on how common the
    second character is; a class without samples finds all equally likely. A
    pair counts once for each different token that has it, less one: so a token
    never vouches for itself, however many copies of it there are.
    """
    size = len(ALPHABET)
    pairs = samples.where(F.length("token") > 1).select("random", "token").distinct().select(
        "random", F.explode(F.array_distinct(character_pairs(F.col("token")))).alias("pair"))
    counts = {True: [0] * size**2, False: [0] * size**2}
    for row in pairs.groupBy("random", "pair").count().collect():  # one row for each pair and class at most
        counts[row["random"]][row["pair"]] += row["count"] - 1

    def logs(own: list[int]) -> list[float]:
        after, total = [sum(own[second::size]) + 1 for second in range(size)], sum(own) + size
        first = [sum(own[i * size : (i + 1) * size]) for i in range(size)]
        return [math.log((own[pair] + size * after[pair % size] / total) / (first[pair // size] + size)) for pair in range(size**2)]

    return [random - ordinary for random, ordinary in zip(logs(counts[True]), logs(counts[False]), strict=True)]


def scan(docs: DataFrame, *, margin: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every document.

    Returns the id, ``base`` (spans of known forms) and ``spans`` (these and
    the ones the models add), arrays of ``start``, ``rank`` (order of the kind),
    ``kind`` and ``end``, sorted. ``margin`` is the least mean log-likelihood
    ratio per character pair. A token that overlaps a known form isn't
    reported again. NULL and empty texts have no spans; repeated rows are
    scanned one by one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    forms = [found(text, pattern, group, least).alias(kind) for kind, pattern, group, least in KINDS]
    rows = stored(docs.select(F.col(id_col).alias("id"), *forms, found(text, TOKEN).alias("tokens")), "secrets")

    known = F.concat(*[F.col(kind) for kind, *_ in KINDS])
    free = apart_from(F.col("tokens"), known)
    samples = rows.select(F.explode(F.concat(
        F.transform(known, lambda span: F.struct(span["value"].alias("token"), F.lit(True).alias("random"))),
        F.transform(free, lambda span: F.struct(span["value"].alias("token"), F.lit(False).alias("random"))))).alias("sample"))
    ratios = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in log_ratios(samples.select("sample.*")))), ",").cast("array<double>")

    def looks_random(span: Column) -> Column:
        total = F.aggregate(character_pairs(span["value"]), F.lit(0.0), lambda so_far, pair: so_far + F.get(ratios, pair))
        return total / (F.length(span["value"]) - 1) >= margin

    def named(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda span: F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), span["end"].alias("end")))

    base = F.concat(*[named(F.col(kind), rank, kind) for rank, (kind, *_) in enumerate(KINDS)])
    added = named(F.filter(free, looks_random), len(KINDS), "random")
    return rows.select(F.col("id").alias(id_col), F.array_sort(base).alias("base"), F.array_sort(F.concat(base, added)).alias("spans"))
