"""Learning each note's layout rule from its word positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notarium.operators import classify
from notarium.session import cut_lineage
from notarium.sources.tables import read_table


def rule_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return classify.classify_documents(
        read_table(spark, data_dir, "note_words"),
        read_table(spark, data_dir, "note_rulings"),
        read_table(spark, data_dir, "note_catalog"),
        read_table(spark, data_dir, "layout_rules"),
    )


def classify_note_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted layout rule for every document with words, trained on catalog-labelled documents."""
    return cut_lineage(rule_predictions(spark, data_dir)[0])


def held_out_accuracy(spark: SparkSession, data_dir: str) -> float:
    """Share of held-out labelled documents whose predicted rule equals their catalog label."""
    _, evaluation = rule_predictions(spark, data_dir)
    row = evaluation.agg(F.avg((F.col("label") == F.col("predicted_rule")).cast("double")).alias("a"), F.count(F.lit(1)).alias("n")).first()
    return float(row.a) if row.n else float("nan")
