"""Near-duplicate documents by Order MinHash.

A text's k-mers are its runs of ``SHINGLE`` words, each labelled with how often
it occurred before. For every seed the two k-mers with the smallest hashes are
taken *in their order in the text*; two texts agree on that sketch with a
probability that falls with their edit distance, not just with their shared
vocabulary. Sketches in bands of two name the buckets in which candidates meet.

Exact copies are folded into one representative first. Within a bucket every
two members are verified, block by block, by the k-mers they share in order; a
pair that meets in several buckets is verified in the first. A block returns
how many links each member has and just enough of them to join its groups, so
what leaves it grows with its members and not with their pairs. Links join into
groups by alternating star contractions on the cluster.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.storage import stored
from tenantflow.llm.words import mix, window_hashes, word_chunks

#: Words per k-mer.
SHINGLE = 5

#: Bands of two sketches each. Texts that share 8 of 10 k-mers meet in one of them with a probability over 0.99.
BANDS = 12

#: Members of a bucket that are verified in one block.
BLOCK_MEMBERS = 2048

FEATURES = "id long, digest string, sketch binary, grams binary"


def labelled_grams(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell repeated k-mers of one text apart by counting their earlier occurrences."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    if not same.any():
        return hashes
    places = np.arange(len(hashes))
    run_start = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), places, 0))
    occurrence = np.empty(len(hashes), dtype=np.uint64)
    occurrence[order] = places - run_start
    return np.where(occurrence > 0, mix(hashes + occurrence * np.uint64(0x9E3779B97F4A7C15)), hashes)


def order_sketches(grams: np.ndarray, edges: np.ndarray, count: int) -> np.ndarray:
    """For each text ``grams[edges[i]:edges[i + 1]]`` and seed, a hash of its two smallest k-mers in text order."""
    sketches = np.zeros((len(edges) - 1, count), dtype=np.uint32)
    starts, sizes = edges[:-1], np.diff(edges)
    most = np.uint64(2**64 - 1)
    for seed in range(count):
        # An odd factor permutes the 64-bit values; the k-mers are already well mixed.
        ranks = (grams ^ np.uint64(seed * 0xA24BAED4963EE407 & 2**64 - 1)) * np.uint64(2 * seed * 0x9FB21C651E98DF25 + 1 & 2**64 - 1)
        chosen = []
        for _ in range(2):
            smallest = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero(ranks == np.repeat(smallest, sizes))
            first = at[np.searchsorted(at, starts)]
            chosen.append(first)
            ranks[first] = most
        early, late = np.minimum(*chosen), np.maximum(*chosen)
        sketches[:, seed] = mix(grams[early] * np.uint64(3) + grams[late]) >> np.uint64(32)
    return sketches


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches: list[bytes | None] = []
        kept: list[bytes | None] = []
        for part in word_chunks(batch.column(2)):
            counts = np.diff(part.bounds)
            lengths = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
            edges = np.concatenate([[0], np.cumsum(lengths)])
            grams = np.zeros(edges[-1], dtype=np.uint64)
            places = np.arange(edges[-1]) + np.repeat(part.bounds[:-1] - edges[:-1], lengths)
            whole = np.repeat(counts >= SHINGLE, lengths)
            grams[whole] = window_hashes(part.hashes, SHINGLE)[places[whole]]
            for text in np.flatnonzero((counts > 0) & (counts < SHINGLE)).tolist():  # all words are one k-mer
                words = part.hashes[part.bounds[text] : part.bounds[text + 1]]
                grams[edges[text]] = window_hashes(words, len(words))[0]
            grams = labelled_grams(grams, np.repeat(np.arange(part.texts), lengths))
            some = np.flatnonzero(lengths)
            rows = order_sketches(grams, np.append(edges[some], edges[-1]), 2 * BANDS) if len(some) else []
            found = dict(zip(some.tolist(), rows, strict=True))
            short = (grams >> np.uint64(32)).astype("<u4")
            for text in range(part.texts):
                sketches.append(found[text].astype("<u4").tobytes() if text in found else None)
                kept.append(short[edges[text] : edges[text + 1]].tobytes() if text in found else None)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sketches, pa.binary()), pa.array(kept, pa.binary())],
                              names=["id", "digest", "sketch", "grams"])


def block_links(grams: list[np.ndarray], bands: np.ndarray, parts: np.ndarray | None, least: float) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The links within one block: edges that join its groups, without a cycle, and each member's number of links.

    Two texts are linked if the k-mers they share in the same order are
    ``least`` of all their k-mers. Left out are pairs that agree on one of
    ``bands``, a row of earlier bands per member, and those within one of
    ``parts``: other blocks have them. Labelled k-mers are unique within a
    text, so the best alignment is the longest rising run of matched places.
    """
    sizes = np.array([len(own) for own in grams])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    values, codes = np.unique(np.concatenate(grams), return_inverse=True)
    owner, place = np.repeat(np.arange(len(grams)), sizes), np.full(len(values), -1)
    edges, group, counts = [], np.arange(len(grams)), np.zeros(len(grams), dtype=np.int64)
    for one in range(len(grams) - 1):
        later = one + 1
        due = ~(bands[later:] == bands[one]).any(axis=1)
        if parts is not None:
            due &= parts[later:] != parts[one]
        if not due.any():
            continue
        own = codes[bounds[one] : bounds[later]]
        place[own] = np.arange(len(own))
        at = place[codes[bounds[later] :]]
        place[own] = -1
        met = np.flatnonzero(at >= 0)
        at, other = at[met], owner[met + bounds[later]] - later
        shared, total = np.bincount(other, minlength=len(due)), sizes[later:] + sizes[one]
        alike = due & (shared / (total - shared) >= least)
        turned = other[1:][(other[1:] == other[:-1]) & (at[1:] <= at[:-1])]
        for two in np.unique(turned[alike[turned]]).tolist():
            rising = _longest_rise(at[slice(*np.searchsorted(other, [two, two + 1]))].tolist())
            alike[two] = rising / (total[two] - rising) >= least
        linked = np.flatnonzero(alike) + later
        counts[one] += len(linked)
        counts[linked] += 1
        joined, first = np.unique(group[linked], return_index=True)
        fresh = joined != group[one]
        edges += [(one, two) for two in linked[first[fresh]].tolist()]
        group[np.isin(group, joined[fresh])] = group[one]
    return edges, counts


def _longest_rise(places: list[int]) -> int:
    tails: list[int] = []
    for place in places:
        at = bisect_left(tails, place)
        tails[at : at + 1] = [place]
    return len(tails)


def _linked(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second, links = [], [], []
        for band, apart, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            members = members.values
            bands = np.frombuffer(b"".join(members.field("sketch").to_pylist()), dtype="<u8").reshape(len(members), -1)[:, :band]
            if len(members) == 2 and (bands[0] == bands[1]).any():
                continue
            digests = members.field("digest").to_pylist()
            grams = [np.frombuffer(own, dtype="<u4") for own in members.field("grams").to_pylist()]
            edges, counts = block_links(grams, bands, members.field("part").to_numpy() if apart else None, least)
            some = np.flatnonzero(counts).tolist()
            first += [digests[one] for one, _ in edges] + [digests[member] for member in some]
            second += [digests[two] for _, two in edges] + [None] * len(some)
            links += [0] * len(edges) + counts[some].tolist()
        yield pa.record_batch([pa.array(first, pa.string()), pa.array(second, pa.string()), pa.array(links, pa.int64())],
                              names=["a", "b", "n_links"])


def bucket_places(texts: DataFrame, block_members: int) -> DataFrame:
    """The blocks (``band``, ``value``, ``i``, ``j``) in which each text, by its ``digest``, meets others.

    A bucket with more than ``block_members`` members is dealt into parts, and
    each pair of parts is a block, so no pair of members is left out and no
    task holds a whole bucket.
    """
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(
        i.alias("band"), F.substring("sketch", i * 8 + 1, F.lit(8)).alias("value"))))
    keyed = texts.select("digest", band.alias("key")).select("digest", "key.*")
    half = block_members // 2
    shared = keyed.groupBy("band", "value").count().where("count > 1").select(
        "band", "value", F.ceil(F.col("count") / half).cast("int").alias("parts"))
    parts, own = F.col("parts"), F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    others = F.when(parts <= 2, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), parts - 1))
    placed = keyed.join(shared, ["band", "value"]).select(
        "band", "value", "digest", F.when(parts <= 2, 0).otherwise(own).alias("part"), F.explode(others).alias("other"))
    return placed.select("band", "value", "digest", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))


def verified_links(places: DataFrame, grams: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` that join all groups, and rows without ``b`` that count links of ``a``: add them up."""
    blocks = places.join(grams, "digest").groupBy("band", "value", "i", "j").agg(
        F.collect_list(F.struct("digest", "part", "sketch", "grams")).alias("members")).where(F.size("members") > 1)
    return blocks.select("band", (F.col("i") != F.col("j")).alias("apart"), "members").mapInArrow(
        lambda batches: _linked(batches, least), "a string, b string, n_links long")


def groups(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of the group that each linked ``node`` belongs to.

    Each round points every node's larger neighbours to the smallest one around
    it, then its smaller neighbours likewise, which halves distances. A node
    with very many links is aggregated before it is shuffled.
    """
    edges = stored(links.select("a", "b"), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, F.col("b") > F.col("a"))
        edges = stored(_star(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), F.lit(True)), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        before = after


def _star(edges: DataFrame, moved: Column) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` for which ``moved`` holds, and ``a``, to the smallest of them all."""
    centre = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    neighbours = edges.where(moved).join(centre, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.union(centre.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def near_duplicate_groups(docs: DataFrame, *, least: float = 0.8, block_members: int = BLOCK_MEMBERS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The group of each document.

    One row per row of ``docs``: the id, ``digest`` of its text, ``group_id``
    (the smallest id in the group), ``n_links`` (verified links of its text to
    different texts; copies share them) and ``first`` (true for one row of each
    group). Texts are linked if they share ``least`` of their k-mers in order.
    Equal texts always share a group, empty ones included. A NULL text belongs
    with nothing and is its own group. Texts of fewer than five words are one
    k-mer. Ids may repeat or be NULL.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    features = stored(rows.select("id", F.md5(F.col("text").cast("binary")).alias("digest"), "text")
                      .mapInArrow(_features, FEATURES), "near")
    known = features.where("digest is not null")
    texts = known.groupBy("digest").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    places = stored(bucket_places(texts.where("sketch is not null"), block_members), "near")

    # The k-mers of one copy will do; asking for its id too spreads many copies over the partitions.
    wanted = texts.join(places.select("digest").distinct(), "digest").select(F.col("digest").alias("wanted"), F.col("id").alias("wanted_id"))
    one = (F.col("digest") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("wanted_id"))
    grams = stored(known.join(wanted, one).select("digest", "sketch", "grams").dropDuplicates(["digest"]), "near")
    found = stored(verified_links(places, grams, least), "near")
    links = found.where("b is not null")
    counts = found.where("b is null").groupBy(F.col("a").alias("digest")).agg(F.sum("n_links").alias("n_links"))
    roots = groups(links).toDF("digest", "root")
    classes = (texts.select("digest", "id").join(roots, "digest", "left").join(counts, "digest", "left")
               .select("digest", "id", F.coalesce("root", "digest").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    heads = classes.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("head"))
    classes = classes.join(heads, "root").select("digest", F.col("head.id").alias("group_id"), "n_links",
                                                 F.col("head.digest").alias("head_digest"))
    joined = known.select("id", "digest").join(classes, "digest")
    lone = features.where("digest is null").select("id", "digest", F.col("id").alias("group_id"),
                                                   F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("first"))
    is_first = (F.col("digest") == F.col("head_digest")) & F.col("id").eqNullSafe(F.col("group_id"))
    return joined.select("id", "digest", "group_id", "n_links", is_first.alias("first")).union(lone).withColumnRenamed("id", id_col)


def without_near_duplicates(docs: DataFrame, *, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group: the one with the smallest id, and of its repeated rows just one."""
    chosen = near_duplicate_groups(docs, least=least, id_col=id_col, text_col=text_col).where("first")
    known = chosen.where("digest is not null").select(F.col(id_col).alias("chosen id"), F.col("digest").alias("chosen digest")).distinct()
    digest = F.md5(F.col(text_col).cast("binary"))
    same = docs[id_col].cast("long").eqNullSafe(F.col("chosen id")) & (digest == F.col("chosen digest"))
    kept = docs.where(F.col(text_col).isNotNull()).join(known, same, "left_semi")
    return kept.dropDuplicates([id_col, text_col]).union(docs.where(F.col(text_col).isNull()))
