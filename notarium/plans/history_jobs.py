"""Reports and maintenance jobs over the load history (``load_history``).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notarium.operators import history as hist
from notarium.session import fresh_dir
from notarium.sources.sinks import save_documents
from notarium.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_history").select(*hist.HISTORY_COLUMNS)


def load_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily attempts, documents and rows per outcome."""
    return hist.load_outcome_summary(load_history(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and partial attempts grouped by error class."""
    return hist.error_breakdown(load_history(spark, data_dir))


def latest_document_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last attempt, its outcome and whether the document ever succeeded, per document."""
    return hist.latest_document_status(load_history(spark, data_dir))


def retry_failed_documents(spark: SparkSession, data_dir: str, max_attempts: int = 3) -> DataFrame:
    """Documents worth another attempt, and whether their inbox file still exists."""
    status = hist.latest_document_status(load_history(spark, data_dir))
    files = read_table(spark, data_dir, "note_files").select("path")
    return hist.retry_candidates(status, files, max_attempts)


def upsert_status_table(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, table_dir: str | None = None
) -> DataFrame:
    """Build the status table from attempts before ``cutoff``, then merge the later attempts into it.

    A merge reads and replaces only the status rows of documents with new attempts. It runs twice to show
    that a repeated merge is a no-op.
    """
    table_dir = table_dir or fresh_dir(spark, "status-table")
    history = load_history(spark, data_dir)
    before = history.where(F.col("finished_at") < F.lit(cutoff))
    after = history.where(F.col("finished_at") >= F.lit(cutoff))
    table = save_documents(hist.document_status(before), table_dir)
    for _ in range(2):
        current = table.join(after.select("doc_id"), "doc_id", "left_semi")
        table = save_documents(hist.merge_status(current, after), table_dir)
    return table.select(*hist.STATUS_COLUMNS)


def load_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of upload-to-first-success seconds per source corpus."""
    catalog = read_table(spark, data_dir, "note_catalog").select("doc_id", "source", "uploaded_at")
    return hist.load_latency_quantiles(catalog, load_history(spark, data_dir))


def retire_sources(spark: SparkSession, data_dir: str, manifest_dir: str | None = None) -> DataFrame:
    """Inbox files safe to retire: their last load attempt succeeded.

    The selection is written as a retire manifest (``<manifest_dir>/retire_manifest``) for the storage
    lifecycle tooling that owns the inbox; this job never deletes objects itself.
    """
    manifest_dir = manifest_dir or fresh_dir(spark, "retire")
    files = read_table(spark, data_dir, "note_files").select("path", "length")
    selection = hist.retire_selection(files, load_history(spark, data_dir))
    selection.write.mode("overwrite").parquet(f"{manifest_dir}/retire_manifest")
    return spark.read.parquet(f"{manifest_dir}/retire_manifest")


# -- the same results as DuckDB statements, for checking ------------------------------------------

_DISTINCT_HISTORY = "(SELECT DISTINCT * FROM load_history)"

LOAD_OUTCOME_SUMMARY_SQL = f"""
SELECT CAST(finished_at AS DATE) AS day, outcome, count(*) AS n_attempts, count(DISTINCT doc_id) AS n_docs,
       CAST(sum(coalesce(n_rows, 0)) AS BIGINT) AS n_rows
FROM {_DISTINCT_HISTORY} h GROUP BY 1, 2
"""

ERROR_BREAKDOWN_SQL = f"""
SELECT trim(split_part(split_part(error, chr(10), 1), ':', 1)) AS error_class, count(*) AS n_attempts,
       count(DISTINCT doc_id) AS n_docs, min(finished_at) AS first_at, max(finished_at) AS last_at
FROM {_DISTINCT_HISTORY} h WHERE error IS NOT NULL GROUP BY 1
"""

_RANKED_HISTORY = f"""
SELECT *, row_number() OVER (
         PARTITION BY doc_id
         ORDER BY finished_at DESC, batch_id DESC,
                  CASE outcome WHEN 'success' THEN 3 WHEN 'partial' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END DESC,
                  error ASC NULLS FIRST) AS rn,
       count(*) OVER (PARTITION BY doc_id) AS attempts,
       bool_or(outcome = 'success') OVER (PARTITION BY doc_id) AS ever_succeeded
FROM {_DISTINCT_HISTORY} h
"""

LATEST_DOCUMENT_STATUS_SQL = f"""
SELECT doc_id, attempts, outcome AS last_outcome, batch_id AS last_batch_id, finished_at AS last_finished_at,
       error AS last_error, ever_succeeded
FROM ({_RANKED_HISTORY}) r WHERE rn = 1
"""

RETRY_FAILED_DOCUMENTS_SQL = f"""
SELECT s.doc_id, s.attempts, s.last_outcome, s.last_error,
       EXISTS (SELECT 1 FROM note_files f WHERE f.path = s.doc_id) AS in_files
FROM ({LATEST_DOCUMENT_STATUS_SQL}) s
WHERE s.last_outcome IN ('failed', 'partial') AND NOT s.ever_succeeded AND s.attempts < 3
"""

RETIRE_SOURCES_SQL = """
WITH last AS (
  SELECT doc_id, outcome, finished_at, row_number() OVER (
           PARTITION BY doc_id ORDER BY finished_at DESC, batch_id DESC,
           CASE outcome WHEN 'success' THEN 3 WHEN 'partial' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END DESC) AS rn
  FROM load_history)
SELECT f.path AS doc_id, f.length, l.finished_at
FROM note_files f JOIN last l ON l.doc_id = f.path AND l.rn = 1 AND l.outcome = 'success'
"""
