"""Quality rules judged per document and per host.

Every text is measured and held against base rules. A host's failure rate is shrunk toward that of all
hosts with a beta prior fitted to their rates, so a host with few documents is not condemned by one of
them, and the host's verdict is joined back to its documents. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notarium.llm.columns import bound
from notarium.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def _repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW_WORDS``-word windows that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        added = lambda acc, at: F.struct(
            (acc["total"] + at + WINDOW_WORDS - F.greatest(at, acc["end"])).alias("total"),
            (at + WINDOW_WORDS).alias("end"),
        )
        return F.aggregate(starts, zero, added, lambda acc: acc["total"])

    def among(ordered: Column) -> Column:
        same = lambda one, i: (one["hash"] == F.get(ordered, i - 1)["hash"]) | (one["hash"] == F.get(ordered, i + 1)["hash"])
        return covered(F.sort_array(F.transform(F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"])))

    def of(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bound(placed, among)).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    windows = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW_WORDS)))
    return F.when(F.size(words) >= WINDOW_WORDS, bound(windows, of)).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """The measures of every text and whether it fails a base rule; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
    )
    measures = docs.select(
        "doc_id",
        F.col("source").alias("host"),
        bound(F.array_remove(F.split(text, SPACE), ""), of_words).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "host", "words.*", "n_symbols", "n_dup_lines")
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    return measures.withColumn("base_failed", too_short | repetitive)


def host_verdicts(judged: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, host_kept) from a table of (host, base_failed).

    ``failure_rate`` is the posterior mean under a beta prior whose mean is the rate of all documents and whose
    spread is that of the hosts' true rates: what their observed rates vary beyond the chance in drawing so few
    documents. Hosts above ``max_rate`` are rejected. Documents without a host form a host of their own.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.count(F.when(F.col("base_failed"), 1)).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    n = F.col("n_docs")
    n_hosts, docs, failed, squares, sizes = hosts.agg(F.count("*"), F.sum(n), F.sum("n_failed"), F.sum(rate * rate * n), F.sum(n * n)).first()
    docs = docs or 0
    mean = failed / docs if docs else 0.0
    chance = mean * (1 - mean)
    # Weighed by documents, observed rates differ by chance once per host but one; the rest is the true spread.
    weight = docs - sizes / docs - (n_hosts - 1) if docs else 0
    spread = (squares - docs * mean * mean - (n_hosts - 1) * chance) / weight if weight > 0 else 0.0
    # Prior documents: few where hosts differ much, many where they are alike.
    strength = min(max(chance / spread - 1, 1.0), 1e6) if spread > chance * 1e-6 else 1e6
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", F.col("failure_rate") <= max_rate)


def judge_documents(docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Measures, base verdict and final verdict (``kept``) of every document, a row per input row."""
    judged = cut_lineage(measured(docs), "text-measures")
    hosts = cut_lineage(host_verdicts(judged, max_rate), "host-verdicts")
    verdicts = hosts.select(F.col("host").alias("of"), "failure_rate", "host_kept")
    return judged.join(verdicts, judged["host"].eqNullSafe(verdicts["of"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "host", "failure_rate",
    )


def document_rules(spark, data_dir: str) -> DataFrame:
    """Verdicts for the documents table, whose ``source`` column names the host."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
