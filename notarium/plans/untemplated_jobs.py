"""Jobs over archive pages whose notes have no layout rule yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notarium.operators import untemplated
from notarium.session import fresh_dir
from notarium.sources.tables import read_table


def ruled_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table that ruling lines form on the archive's pages, with its area and cells."""
    return untemplated.ruled_tables(read_table(spark, data_dir, "note_words"), read_table(spark, data_dir, "note_rulings"))


def load_untemplated_notes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract and write every table of every archive page, ruled or not, without reading any rule."""
    path = f"{out_dir or fresh_dir(spark, 'untemplated-notes')}/tables"
    found = untemplated.all_tables(read_table(spark, data_dir, "note_words"), read_table(spark, data_dir, "note_rulings"))
    found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
