"""Quality rules for documents, backed by a verdict on the host they come from.

Each document is measured on its own.  The share of a host's documents that fail is then shrunk
towards the share usual among hosts, by a beta prior fitted to all hosts, so a host with few
documents isn't judged by chance.  A host that fails almost throughout loses all its
documents.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanyard.session import materialize

LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of words in five-word windows that recur in the text
WINDOW = 5
MOST_HOST_FAILURES = 0.8  # shrunk share of failing documents beyond which a host is rejected
BROADCAST_HOSTS = 100_000
_SPACE = r"[\x20\x09-\x0D]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _recurring_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Equal windows stand side by side once sorted.  Back in text order, each adds the words that
    the next one doesn't cover.
    """
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW)))))

    def twice(ordered: Column) -> Column:
        return F.array_sort(F.transform(F.filter(ordered, lambda w, i: (
            w["h"] == F.coalesce(F.get(ordered, i - 1)["h"], F.bitwise_not(w["h"])))
            | (w["h"] == F.coalesce(F.get(ordered, i + 1)["h"], F.bitwise_not(w["h"])))), lambda w: w["i"]))

    def covered(at: Column) -> Column:
        added = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(added, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _let(ordered, lambda o: _let(twice(o), covered)))

    return F.coalesce(_let(windows, count), F.lit(0).cast("bigint"))


def measure(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``base_failed``.

    Whole texts are measured; a null text has no words.  Columns with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _recurring_words(w).alias("twice")))
    return (docs.withColumn("_words", counted)
            .withColumn("n_words", F.col("_words.n"))
            .withColumn("word_chars", F.length(F.regexp_replace(text, _SPACE + "+", "")).cast("bigint"))
            .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"))
            .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))
            .withColumn("n_repeat_words", F.col("_words.twice"))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
            .drop("_words"))


def host_verdicts(measured: DataFrame, host: Column) -> DataFrame:
    """One row per host: documents, failures, ``failure_rate`` after shrinking, ``host_rejected``.

    The prior has the mean and spread of the hosts' rates.  With one host, or none that differ,
    it weighs as much as a single document.
    """
    hosts = materialize(measured.where(host.isNotNull()).groupBy(host.alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("int")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("documents")
    mean, variance = hosts.agg(F.coalesce(F.avg(rate), F.lit(0.0)), F.var_samp(rate)).first()
    weight = max(1.0, mean * (1 - mean) / variance - 1) if variance else 1.0
    shrunk = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_rejected", shrunk > MOST_HOST_FAILURES)


def judge(measured: DataFrame, verdicts: DataFrame, host: str = "source") -> DataFrame:
    """Add ``host_failure_rate`` and ``kept``: false if the document or its host fails.

    Documents without a host are judged alone.  The verdicts are broadcast only if they are
    few; else they are joined by host, where adaptive execution splits large hosts.
    """
    rates = verdicts.select(F.col("host").alias("_host"), F.col("failure_rate").alias("host_failure_rate"),
                            F.col("host_rejected").alias("_rejected"))
    if rates.count() <= BROADCAST_HOSTS:
        rates = F.broadcast(rates)
    # One expression over both sides: a filter on it stays above the join and is worked out once.
    failed = F.greatest("base_failed", F.coalesce("_rejected", F.lit(False)))
    return measured.drop("host_failure_rate", "kept") \
        .join(rates, F.col(f"`{host}`") == F.col("_host"), "left") \
        .withColumn("kept", ~failed).drop("_host", "_rejected")
