"""Mixes sources of documents to target weights, exactly to the word.

Every document gets a random but fixed place within its source: the order of a
hash. Places are dealt into bins of about equal size, word counts are summed
per bin, and a running total over bins and then within each bin tells how many
words lie before each document. The mix takes documents from the front until
the source's budget is met, all of them several times over if the source is
smaller than its budget. Only sums per source and bin meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.llm.storage import stored

#: Characters that part words, for regular expressions: space and the control characters 9 to 13.
BLANKS = r"\x20\x09-\x0D"

#: About so many documents share a bin.
BIN_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks; NULL has none."""
    marks = F.regexp_replace(F.regexp_replace(text, f"[^{BLANKS}]+", "w"), f"[{BLANKS}]+", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, *, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """The words to take from each source, given ``source`` and ``source_size``.

    Sources in order of their name, NULL last, weigh ``weights`` in turn and
    share the words of all. A source that would be read more than
    ``most_epochs`` times stops there, and the others share what it leaves by
    their weight. So each takes the smaller of its cap and its weight times one
    common rate; sources in order of cap per weight show where that rate lies.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    shares = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
              .withColumn("cap", most_epochs * F.col("source_size"))
              .withColumn("fill", F.col("cap") / F.col("weight")))
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    rates = shares.withColumn("rate", left / F.sum("weight").over(onward))
    # Rates rise while sources stop at their cap; the first that doesn't sets the common one.
    common = F.first(F.when(F.col("rate") <= F.col("fill"), F.col("rate")), ignorenulls=True).over(everyone)
    target = F.least(F.col("cap").cast("double"), F.coalesce(common, F.lit(0.0)) * F.col("weight"))
    return rates.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, *, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3, seed: int = 17,
        bin_rows: int = BIN_ROWS, text_col: str = "text", source_col: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Decides for every document how many of its words the mix takes.

    Adds ``size``, ``source_size``, ``target`` and ``taken`` to the columns in
    ``keep`` (all by default; columns that bear these names are replaced). The
    words taken of a source add up to its target, rounded down; one document
    at the cut may be taken in part. A NULL source is a source of its own, a
    NULL text has no words, and repeated rows count each. The result depends
    on the rows alone, not on their order or partitions.
    """
    added = ["size", "source_size", "target", "taken"]
    kept = [name for name in (keep or docs.columns) if name not in added]
    sized = stored(docs.select(
        F.struct(*kept).alias("row"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), *[F.col(name) for name in kept], text_col).alias("key")), "mix")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources.select("source", "source_size"), weights=weights, most_epochs=most_epochs)
    bins = sources.select(F.col("source").alias("binned"), F.ceil(F.col("rows") / bin_rows).alias("bins"))
    plan = targets.withColumnRenamed("source", "planned").join(bins, F.col("planned").eqNullSafe(F.col("binned")))

    place = F.shiftrightunsigned("key", 33) / float(1 << 31)
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("planned"))).withColumn("bin", F.floor(place * F.col("bins")))
    totals = dealt.groupBy("source", "bin").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("summed"), F.col("bin").alias("summed_bin"),
                            F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))

    same = F.col("source").eqNullSafe(F.col("summed")) & (F.col("bin") == F.col("summed_bin"))
    within = Window.partitionBy("source", "bin").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    running = dealt.join(offsets, same).withColumn(
        "before", F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0)))

    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    partial = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return running.select("row.*", "size", "source_size", "target",
                          (epochs * F.col("size") + partial).cast("long").alias("taken"))


def row_key(columns: list[str]) -> Column:
    """128 bits that tell rows apart. Hashes pass over NULLs, so these are marked: a value counts in its own column only."""
    marked = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    return F.struct(F.xxhash64(F.lit(1), *marked).alias("high"), F.xxhash64(F.lit(2), *marked).alias("low"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that ``mix`` takes, as often as it takes them, with the columns of ``docs``.

    Only a hash of each row goes through the mixing; the texts are shuffled
    once, to meet the decisions on them. Equal rows share a hash and are told
    apart by having one decision each.
    """
    keyed = docs.withColumn("row key", row_key(docs.columns))
    decided = mix(keyed, keep=["row key"], **options).select("row key", F.struct("size", "taken").alias("decision"))
    return taken_documents(keyed.dropDuplicates(["row key"]).join(decided, "row key")).select(docs.columns)


def taken_documents(mixed: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The documents of a mix, repeated as often as taken; the last copy ends where the budget does.

    Documents without words take nothing from a budget and are kept once.
    ``decision`` holds the ``size`` and ``taken`` of ``mix``.
    """
    words, taken = F.col("decision.size"), F.col("decision.taken")
    copies = F.when(words == 0, 1).otherwise(F.ceil(taken / words)).cast("int")
    rows = mixed.where(copies > 0).withColumn("copy of row", F.explode(F.sequence(F.lit(1), copies)))
    length = F.least(words, taken - (F.col("copy of row") - 1) * words)
    pieces = F.split(text_col, f"(?<=[^{BLANKS}])(?=[{BLANKS}])")
    cut = F.when(length < words, F.array_join(F.slice(pieces, 1, F.greatest(length, F.lit(1)).cast("int")), ""))
    return rows.withColumn(text_col, F.coalesce(cut, F.col(text_col)))
