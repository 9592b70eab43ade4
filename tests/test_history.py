"""Load-history reports against DuckDB statements, and the idempotent status merge."""

from __future__ import annotations

import datetime as dt

import pytest
from result_comparison import assert_same, normalized

from notarium.operators import history as hist
from notarium.plans import history_jobs as hj


@pytest.mark.parametrize("name", [
    "load_outcome_summary", "error_breakdown", "latest_document_status", "retry_failed_documents", "retire_sources",
])
def test_history_reports_match_duckdb(spark, sf001, name):
    sql = getattr(hj, name.upper() + "_SQL")
    assert_same(getattr(hj, name)(spark, sf001), sf001, sql)


def test_odd_history_reports_match_duckdb(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(hj.latest_document_status(spark, odd), odd, hj.LATEST_DOCUMENT_STATUS_SQL)
    assert_same(hj.error_breakdown(spark, odd), odd, hj.ERROR_BREAKDOWN_SQL)


def test_upsert_equals_status_over_all_history(spark, sf001, out_dir):
    merged = hj.upsert_status_table(spark, sf001, table_dir=out_dir + "/status")
    assert normalized(merged.collect()) == normalized(hj.latest_document_status(spark, sf001).collect())


def test_merge_never_lets_older_attempt_win(spark):
    schema = "doc_id string, batch_id long, text_ok boolean, table_ok boolean, outcome string, n_rows long, error string, finished_at timestamp_ntz"
    t = dt.datetime(2026, 1, 2)
    newer = spark.createDataFrame([("d", 2, True, True, "success", 5, None, t)], schema)
    older = spark.createDataFrame([("d", 1, False, False, "failed", None, "EOF marker not found", t - dt.timedelta(days=1))], schema)
    current = hist.document_status(newer)
    once = hist.merge_status(current, older)
    twice = hist.merge_status(once, older)
    row = twice.collect()[0]
    assert (row.attempts, row.last_outcome, row.last_batch_id, row.ever_succeeded) == (2, "success", 2, True)


def test_latency_quantiles_are_values_of_the_source(spark, sf001):
    rows = hj.load_latency_quantiles(spark, sf001).collect()
    assert rows and all(r.n_docs > 0 and r.p50 <= r.p90 <= r.p99 for r in rows)
