"""Quality rules per document, and verdicts on whole hosts.

Each document is measured (words, symbols, repeated lines, repeated word windows). It fails the
base rules when it is too short or repeats its words, and fails as a whole also when it holds too
many symbols or repeated lines. Failures as a whole are then counted by host. A host's failure
rate is shrunk towards the rate of all hosts with a beta prior fitted to the hosts themselves,
so a host with three documents is not judged by three documents alone. Every document of a
host whose shrunk rate is too high is rejected.

Defined results for odd rows: a null or empty text has no words and fails; a document without
a host is judged on its own; repeated rows are each judged and count each. An empty table
gives an empty result. Input columns of any name pass through ``keep_good_documents``
unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm.texts import filled, read_table, rows_where, words_of
from fleetwear.operators.joins import join_small
from fleetwear.session import stage_table

WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are percentages of a document's words, or of its lines."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_symbol_percent: int = 10
    # Of the lines that have words.
    max_repeated_line_percent: int = 30
    # A host is rejected when its shrunk failure rate is above this share.
    max_host_failure_rate: float = 0.8
    # Bounds of the prior's weight, in documents.
    min_prior_weight: float = 1.0
    max_prior_weight: float = 1000.0


def _window_hashes(hashes: str) -> Column:
    """A hash of each window of five words, from the array of word hashes."""
    count = F.size(hashes)
    starts = F.sequence(F.lit(0), count - WINDOW_WORDS)
    window = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]))
    return F.when(count >= WINDOW_WORDS, window).otherwise(F.array().cast("array<bigint>"))


def measure(docs: DataFrame, text: Column, rules: QualityRules = QualityRules()) -> DataFrame:
    """Input rows as struct ``row`` beside their measurements, ``base_failed`` and ``failed``.

    Repeated windows are found by sorting the window hashes of a text, and only in texts that
    have any, so the work stays in proportion to the text's length.
    """
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    measured = (
        docs.select(F.struct("*").alias("row"), filled(text).alias("_text"))
        .withColumn("_words", words_of(F.col("_text")))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_lines", F.transform(F.filter(F.split("_text", "\n", -1), has_word), lambda x: F.xxhash64(x)))
        .select(
            "row",
            "_hashes",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.size("_lines").alias("_n_lines"),
        )
        .withColumn("_windows", _window_hashes("_hashes"))
        .withColumn(
            "_sorted",
            F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ),
        )
        .withColumn(
            "_starts",
            F.sort_array(
                F.transform(
                    F.filter(
                        "_sorted",
                        lambda x, j: (x["h"] == F.get("_sorted", j - 1)["h"]) | (x["h"] == F.get("_sorted", j + 1)["h"]),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
    )
    covered = F.transform(
        "_starts", lambda p, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_starts", j + 1) - p, F.lit(WINDOW_WORDS)))
    )
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")
    )
    junk = (100 * F.col("n_symbols") > rules.max_symbol_percent * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > rules.max_repeated_line_percent * F.col("_n_lines")
    )
    return (
        measured.withColumn("n_repeat_words", repeated)
        .withColumn("base_failed", failed)
        .select("row", *MEASUREMENTS, (F.col("base_failed") | junk).alias("failed"))
    )


def host_verdicts(failures: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``host, host_failure_rate, host_rejected`` from rows of ``host, failed``.

    The beta prior is fitted by moments: its mean is the mean failure rate of hosts, its
    weight follows from how much the rates differ between hosts beyond what chance brings to hosts
    of their size.
    """
    hosts = (
        failures.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("failed").alias("_failed"))
        .withColumn("_rate", F.col("_failed") / F.col("_n"))
    )
    moments = hosts.agg(F.avg("_rate"), F.var_samp("_rate"), F.avg(1 / F.col("_n"))).first()
    mean = min(max(moments[0] or 0.0, 1e-6), 1 - 1e-6)
    spread = (moments[1] or 0.0) - mean * (1 - mean) * (moments[2] or 0.0)
    weight = mean * (1 - mean) / spread - 1 if spread > 0 else rules.max_prior_weight
    weight = min(max(weight, rules.min_prior_weight), rules.max_prior_weight)
    rate = (F.col("_failed") + mean * weight) / (F.col("_n") + weight)
    return hosts.select(
        "host", rate.alias("host_failure_rate"), (rate > rules.max_host_failure_rate).alias("host_rejected")
    )


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measurements and verdict of every document.

    Takes ``doc_id, text, source`` (the host). Returns ``doc_id``, the measurements,
    ``base_failed``, ``host``, ``host_failure_rate`` and ``kept``.
    """
    docs = docs.select("doc_id", "text", F.col("source").alias("host"))
    measured = measure(docs, F.col("text"), rules).select("row.doc_id", "row.host", *MEASUREMENTS, "failed")
    measured = stage_table(measured, "quality")
    verdicts = host_verdicts(measured, rules)
    kept = ~F.col("failed") & ~F.coalesce("host_rejected", F.lit(False))
    return join_small(measured, verdicts, "host", "left").select(
        "doc_id", *MEASUREMENTS, "host", "host_failure_rate", kept.alias("kept")
    )


MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass, all columns unchanged.

    The rules run twice, once to judge the hosts and once to filter: that costs less than
    moving or storing the texts between the two passes.
    """
    failures = measure(docs.select("text", "source"), F.col("text"), rules)
    verdicts = host_verdicts(failures.select(F.col("row.source").alias("host"), "failed"), rules)
    bad = verdicts.filter("host_rejected").select("host")
    passed = rows_where(measure(docs, F.col("text"), rules), ~F.col("failed"), "row")
    return join_small(passed.withColumn("host", F.col("row.source")), bad, "host", "left_anti").select("row.*")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every row of the ``documents`` table by its text and its host."""
    return judge_documents(read_table(spark, folder, "documents"))
