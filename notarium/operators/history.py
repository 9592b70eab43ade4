"""Load history: outcome reports, current status per document and an idempotent status merge.

``load_history`` has one row per load attempt and may hold exact repeats. Per-document work is done
after one hash repartition on ``doc_id``; the de-duplication and the aggregation both reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notarium.functions.strings import error_class, micros

HISTORY_COLUMNS = ["doc_id", "batch_id", "text_ok", "table_ok", "outcome", "n_rows", "error", "finished_at"]

STATUS_COLUMNS = [
    "doc_id", "attempts", "last_outcome", "last_batch_id", "last_finished_at", "last_error", "ever_succeeded",
]


def distinct_attempts(history: DataFrame) -> DataFrame:
    """Exact repeated rows counted once."""
    return history.select(*HISTORY_COLUMNS).dropDuplicates()


def outcome_rank(outcome: Column) -> Column:
    return F.when(outcome == "success", 3).when(outcome == "partial", 2).when(outcome == "failed", 1).otherwise(0)


def last_attempt_key(with_error: bool = True) -> Column:
    """Ordering key whose minimum is the last attempt.

    Greatest finished_at, then greatest batch_id, then success over partial over failed, then the
    smallest error with null first.
    """
    parts = [-micros(F.col("finished_at")), -F.col("batch_id"), -outcome_rank(F.col("outcome"))]
    if with_error:
        parts += [F.col("error").isNotNull(), F.col("error")]
    return F.struct(*parts)


def attempt_id(cols: list[str] = HISTORY_COLUMNS) -> Column:
    """A fingerprint of one attempt row, so a merge can recognize attempts it has already counted."""
    return F.xxhash64(*[F.col(c) for c in cols])


def document_status(history: DataFrame) -> DataFrame:
    """Current status per document, with the attempt fingerprints kept for later merges."""
    attempts = distinct_attempts(history.repartition("doc_id"))
    last = F.min_by(F.struct("outcome", "batch_id", "finished_at", "error"), last_attempt_key())
    return (
        attempts.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            last.alias("last"),
            F.max(F.col("outcome") == "success").alias("ever_succeeded"),
            F.collect_set(attempt_id()).alias("attempt_ids"),
        )
        .select(
            "doc_id",
            "attempts",
            F.col("last.outcome").alias("last_outcome"),
            F.col("last.batch_id").alias("last_batch_id"),
            F.col("last.finished_at").alias("last_finished_at"),
            F.col("last.error").alias("last_error"),
            "ever_succeeded",
            "attempt_ids",
        )
    )


def latest_document_status(history: DataFrame) -> DataFrame:
    """doc_id, attempts, last_outcome, last_batch_id, last_finished_at, last_error, ever_succeeded."""
    return document_status(history).select(*STATUS_COLUMNS)


def merge_status(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new attempts into a status table built by ``document_status``.

    Existing documents are updated, new ones inserted. The stored last attempt is replaced only by a
    later one, and attempts already merged (recognized by fingerprint) are not counted twice, so
    merging the same updates again changes nothing.
    """
    new = document_status(updates).select(
        "doc_id",
        F.struct("last_outcome", "last_batch_id", "last_finished_at", "last_error").alias("n_last"),
        F.col("ever_succeeded").alias("n_ever"),
        F.col("attempt_ids").alias("n_ids"),
    )
    old = current.select(
        "doc_id",
        F.struct("last_outcome", "last_batch_id", "last_finished_at", "last_error").alias("o_last"),
        F.col("ever_succeeded").alias("o_ever"),
        F.col("attempt_ids").alias("o_ids"),
    )

    def key(s: str) -> Column:
        c = F.col(s)
        return F.struct(
            -micros(c.last_finished_at), -c.last_batch_id, -outcome_rank(c.last_outcome),
            c.last_error.isNotNull(), c.last_error,
        )

    merged = old.join(new, "doc_id", "full_outer")
    take_new = F.col("o_last").isNull() | (F.col("n_last").isNotNull() & (key("n_last") < key("o_last")))
    last = F.when(take_new, F.col("n_last")).otherwise(F.col("o_last"))
    ids = F.array_union(F.coalesce("o_ids", F.array().cast("array<bigint>")), F.coalesce("n_ids", F.array().cast("array<bigint>")))
    return merged.select(
        "doc_id",
        F.size(ids).cast("bigint").alias("attempts"),
        last.last_outcome.alias("last_outcome"),
        last.last_batch_id.alias("last_batch_id"),
        last.last_finished_at.alias("last_finished_at"),
        last.last_error.alias("last_error"),
        (F.coalesce("o_ever", F.lit(False)) | F.coalesce("n_ever", F.lit(False))).alias("ever_succeeded"),
        ids.alias("attempt_ids"),
    )


def load_outcome_summary(history: DataFrame) -> DataFrame:
    """day, outcome, n_attempts, n_docs, n_rows."""
    return (
        distinct_attempts(history)
        .groupBy(F.to_date("finished_at").alias("day"), "outcome")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_distinct("doc_id").alias("n_docs"),
            F.coalesce(F.sum(F.coalesce("n_rows", F.lit(0))), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def error_breakdown(history: DataFrame) -> DataFrame:
    """error_class, n_attempts, n_docs, first_at, last_at over attempts with an error."""
    return (
        distinct_attempts(history.where(F.col("error").isNotNull()))
        .groupBy(error_class(F.col("error")).alias("error_class"))
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_distinct("doc_id").alias("n_docs"),
            F.min("finished_at").alias("first_at"),
            F.max("finished_at").alias("last_at"),
        )
    )


def retry_candidates(status: DataFrame, file_paths: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Documents to retry: last attempt failed or partial, never succeeded, under the attempt limit."""
    paths = file_paths.select(F.col("path").alias("doc_id")).distinct().withColumn("in_files", F.lit(True))
    return (
        status.where(
            F.col("last_outcome").isin("failed", "partial")
            & ~F.col("ever_succeeded")
            & (F.col("attempts") < max_attempts)
        )
        .join(paths, "doc_id", "left")
        .select("doc_id", "attempts", "last_outcome", "last_error", F.coalesce("in_files", F.lit(False)).alias("in_files"))
    )


def load_latency_quantiles(catalog: DataFrame, history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """source, n_docs, p50, p90, p99 of seconds from first upload to first successful load."""
    uploads = catalog.groupBy("doc_id").agg(
        F.min("uploaded_at").alias("uploaded_at"),
        F.min_by("source", F.struct("uploaded_at", "source")).alias("source"),
    )
    loads = history.where(F.col("outcome") == "success").groupBy("doc_id").agg(F.min("finished_at").alias("loaded_at"))
    latency = uploads.join(loads, "doc_id").select(
        "source", ((micros(F.col("loaded_at")) - micros(F.col("uploaded_at"))) / 1e6).alias("latency")
    )
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return latency.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q")).select(
        "source", "n_docs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def retire_selection(files: DataFrame, history: DataFrame) -> DataFrame:
    """Inbox files whose last load attempt succeeded: doc_id, length, finished_at of that attempt.

    Paths without history, or whose last attempt is partial or failed, are never selected, even after
    an earlier success.
    """
    last = history.groupBy("doc_id").agg(
        F.min_by(F.struct("outcome", "finished_at"), last_attempt_key(with_error=False)).alias("last")
    )
    return (
        files.select(F.col("path").alias("doc_id"), "length")
        .join(last.where(F.col("last.outcome") == "success"), "doc_id")
        .select("doc_id", "length", F.col("last.finished_at").alias("finished_at"))
    )
