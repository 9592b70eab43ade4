"""A pipeline that turns raw documents into tokens for training.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. Between
stages the documents are written to the cluster's checkpoint folder and read again, so a lost executor
costs only work of the stage at hand. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notarium.llm.mixing import mix, plan_mix
from notarium.llm.piece_tokens import encode_texts, read_model
from notarium.llm.quality import fit_quality, with_quality
from notarium.llm.simhash import near_duplicates
from notarium.llm.suffix_dedup import repeated_passages
from notarium.session import cut_lineage


def _numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): every row as a struct with a number of its own, written so that the numbers stay."""
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the labels table, rejects.

    Each row is judged by its own text, whatever its doc_id.
    """
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = "score" + "_" * max(map(len, docs.columns))  # longer than any column's name
    return with_quality(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of every group of near duplicates.

    Rows that share or lack a doc_id are grouped by their texts like any others; missing ids come last.
    """
    numbered = _numbered(docs)
    groups = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    # Only the ids take part in choosing, and the texts are looked up in a table of row numbers instead of sorted.
    first = numbered.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return numbered.join(first.hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller doc_id has; a document of which nothing is left goes.

    Rows that share a doc_id are each cut on their own, and rows without one stay as they are.
    """
    others = F.struct(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), F.col("text").isNull().alias("no_text")).alias("others")
    passages = repeated_passages(docs.select("doc_id", "text", others), with_text=True, carried="others")
    kept = passages.where("n_removed = 0 or text <> ''")
    columns = {c: F.col("others.doc").getField(c) for c in docs.columns if c != "text"} | {"text": F.when(~F.col("others.no_text"), F.col("text"))}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(columns["n_chars"])
    return kept.select(*[columns[c].alias(c) for c in docs.columns]).unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to meet the target weights."""
    return mix(docs, plan_mix(docs)[1])


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, repeated ones included."""
    return encode_texts(docs, read_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one returns."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), "pipeline-stage")
    return docs
