"""Rule classification: held-out accuracy and one prediction per document."""

from __future__ import annotations

from notarium.plans import classify_jobs
from notarium.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    assert classify_jobs.held_out_accuracy(spark, sf001) >= 0.95


def test_every_document_gets_a_known_rule(spark, sf001):
    preds = classify_jobs.classify_note_rule(spark, sf001)
    docs = read_table(spark, sf001, "note_words").select("doc_id").distinct()
    rules = {r.rule for r in read_table(spark, sf001, "layout_rules").select("rule").distinct().collect()}
    assert preds.count() == docs.count() == preds.select("doc_id").distinct().count()
    assert {r.predicted_rule for r in preds.select("predicted_rule").distinct().collect()} <= rules
