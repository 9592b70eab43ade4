"""Sinks: append-only tables, partition replacement and document-level replacement.

Parquet folders are the default offline sink. Writes are idempotent where the jobs need it: a rerun
replaces the rows it wrote before (by partition or by document) instead of appending them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from notarium.session import cut_lineage


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it on the first append.

    Every column is nullable and no index column is added. A later batch may omit columns (they are
    filled with nulls) but may not bring a column the table lacks: that is an error, not a silent drop.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = spark.read.parquet(path).schema
        unknown = [c for c in df.columns if c not in existing.fieldNames()]
        if unknown:
            raise ValueError(f"columns {unknown} do not exist in table {path}")
        df = df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in existing.fields
            ]
        )
    df.write.mode("append").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


# Buckets of a document table: a reload reads and rewrites only those of its documents.
BUCKETS = 64


def save_documents(rows: DataFrame, path: str, touched: DataFrame | None = None) -> DataFrame:
    """Make ``rows`` the only rows of their documents in the Parquet table at ``path``; return the table.

    ``touched`` (doc_id) names the documents to replace, by default those in ``rows``; one without rows
    has none left. The table is partitioned by a hash of doc_id, and only the partitions of touched
    documents are replaced, so saving the same rows again changes nothing.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.hash("doc_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    new = rows.select("*", bucket)
    reader = spark.read.schema(new.schema)
    emptied: set[int] = set()
    if table_exists(spark, path):
        new = cut_lineage(new, "saved-documents")
        names = new if touched is None else cut_lineage(touched.select("doc_id", bucket), "touched-documents")
        names = names.select("doc_id", "bucket").distinct()
        held = _buckets(names)
        old = reader.parquet(path).where(F.col("bucket").isin(sorted(held)))
        kept = old.join(names.select(F.col("doc_id").alias("_named")), F.col("doc_id").eqNullSafe(F.col("_named")), "left_anti")
        emptied = held - _buckets(new)
        if emptied:
            emptied -= _buckets(kept.where(F.col("bucket").isin(sorted(emptied))))
        new = new.unionByName(kept)
    replace_partitions(new.hint("rebalance", "bucket"), path, ["bucket"])
    for number in sorted(emptied):  # a dynamic overwrite leaves partitions alone that get no rows
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{path}/bucket={number}")
    return reader.parquet(path).drop("bucket")


def _buckets(rows: DataFrame) -> set[int]:
    return {row.bucket for row in rows.select("bucket").distinct().collect()}
