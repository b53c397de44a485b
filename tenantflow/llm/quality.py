"""Quality rules for documents, judged together with the host they come from.

Per-document rules count words, symbols, repeated lines and repeated passages
with built-in functions, within the row. A host's rate of failing documents is
then shrunk towards what is usual: the rates of all hosts give a beta prior, so
a host with few documents needs more than bad luck to be rejected. The host's
verdict is joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.mixing import BLANKS
from tenantflow.llm.storage import stored

#: Symbols that are rare in prose.
SYMBOLS = "#*$%&|<>"

#: Words in a passage that counts as repeated when it occurs again.
PASSAGE = 8

ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate", "kept"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is worked out once, though used many times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words_in_repeats(hashes: Column) -> Column:
    """Words covered by passages whose hash occurs more than once, given the hash at each start."""
    placed = F.array_sort(F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    repeated = _with(placed, lambda items: F.filter(items, lambda item, i: (
        (F.get(items, i - 1)["value"] == item["value"]) | (F.get(items, i + 1)["value"] == item["value"]))))
    starts = F.array_sort(F.transform(repeated, lambda item: item["at"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("words"), F.lit(-PASSAGE).alias("last")), lambda state, at: F.struct(
        (state["words"] + F.least(F.lit(PASSAGE), at - state["last"])).alias("words"), at.alias("last")))
    return covered["words"]


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules use; a NULL text counts as an empty one."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    rows = docs.withColumn("words of text", words).withColumn("lines of text", lines)
    n_words = F.size("words of text")
    starts = F.when(n_words >= PASSAGE, F.sequence(F.lit(1), n_words - PASSAGE + 1)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("passages of text", F.transform(
        starts, lambda at: F.xxhash64(F.slice("words of text", at, PASSAGE))))
    passages = F.col("passages of text")
    repeats = F.when(F.size(F.array_distinct(passages)) < F.size(passages), _words_in_repeats(passages)).otherwise(0)
    return rows.select(
        *[name for name in docs.columns if name not in ADDED],
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words of text", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines of text") - F.size(F.array_distinct("lines of text"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"))


def host_rates(hosts: DataFrame) -> DataFrame:
    """The shrunken failure rate of each host, given its ``docs`` and ``failed``.

    The beta prior has the mean and the variance of the hosts' own rates, less
    the variance that chance alone gives them. Where hosts differ no more than
    by chance, or there is only one, the prior counts as many documents as all
    hosts have on average.
    """
    rates = hosts.withColumn("rate", F.col("failed") / F.col("docs"))
    prior = rates.agg((F.sum("failed") / F.sum("docs")).alias("mean"), F.var_pop("rate").alias("spread"),
                      F.avg(1 / F.col("docs")).alias("chance"), F.avg("docs").alias("usual"))
    mean = F.col("mean")
    real = F.col("spread") - mean * (1 - mean) * F.col("chance")
    strength = F.when(real > 0, F.greatest(mean * (1 - mean) / real - 1, F.lit(1.0))).otherwise(F.col("usual"))
    prior = prior.select(mean.alias("prior_mean"), strength.alias("prior_docs"))
    return rates.join(F.broadcast(prior)).withColumn(
        "host_rate", (F.col("failed") + F.col("prior_mean") * F.col("prior_docs")) / (F.col("docs") + F.col("prior_docs")))


def judge(docs: DataFrame, *, least_words: int = 20, most_repeated: int = 30, most_failing: float = 0.5,
          host_col: str = "source", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Judge each document by its own text and by its host.

    Adds the columns in ``ADDED`` to those in ``keep`` (all by default; columns
    that bear these names are replaced). ``base_failed``: fewer than
    ``least_words`` words, or more than ``most_repeated`` per cent of them in
    repeated passages. ``kept``: the document passes and its host's shrunken
    failure rate is at most ``most_failing``. Documents without a host form
    one host. Repeated rows count each.
    """
    names = [name for name in (keep or docs.columns) if name not in ADDED]
    rows = docs.select(F.struct(*names).alias("row"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = stored(measured(rows).drop("text").withColumn("base_failed", failed), "quality")
    hosts = host_rates(counted.groupBy("host").agg(F.count("*").alias("docs"), F.count_if("base_failed").alias("failed")))
    verdicts = hosts.select(F.col("host").alias("judged"), "host_rate")
    return counted.join(verdicts, F.col("host").eqNullSafe(F.col("judged"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("host_rate") <= most_failing)).select("row.*", *ADDED)
