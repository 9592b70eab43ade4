"""Reports over the archive that bring trades and charges of all notes into one shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notarium.operators import ledger
from notarium.plans import layout_jobs, text_jobs


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade line of the archive, with how often the text and the layout extractor found it."""
    layout_rows = layout_jobs.plan(spark, data_dir).dropped.where(F.col("region") == "main")
    return ledger.trade_ledger(text_jobs.text_rows(spark, data_dir), layout_rows)


def note_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees and totals of every archive note, one row per item, with the note's layout rule."""
    plan = layout_jobs.plan(spark, data_dir)
    charges = ledger.note_charges(plan.stacked.where(F.col("region") == "small"))
    return charges.join(plan.doc_rules, "doc_id").select("doc_id", "rule", "item", "amount")
