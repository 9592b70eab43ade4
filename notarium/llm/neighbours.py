"""Documents together with the one that follows them in order, without sorting all in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 16 << 20
MOST_RANGES = 4096


def _ranged(rows: DataFrame) -> DataFrame:
    """Add ``range``: quantiles of doc_id with about ``RANGE_BYTES`` of text each, and -1 for missing ids."""
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = min(max(-(-n_bytes // RANGE_BYTES), 1), MOST_RANGES)
    inner = sorted(set(rows.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    if not inner:
        return rows.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(0))
    dealt = Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol="doc_id", outputCol="range", handleInvalid="keep").transform(rows)
    return dealt.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range").cast("int")))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): every document with the text after it, in descending order of doc_id.

    After the last document comes the first. Rows that share a doc_id are ordered by text, rows without one come
    last, and a null text counts as empty. A single document follows itself.
    """
    rows = _ranged(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    tops = sorted(tuple(r) for r in rows.groupBy("range").agg(F.max("doc_id")).collect())
    if not tops:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))
    # The largest document of a range follows the smallest of the range above: it visits that range too.
    to = F.lit(None).cast("int")
    visits = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    if known := [F.lit(x) for top, range_ in visits.items() if top is not None for x in (top, range_)]:
        to = F.try_element_at(F.create_map(*known), F.col("doc_id"))
    if None in visits:
        to = F.when(F.col("doc_id").isNull(), visits[None]).otherwise(to)
    places = F.array_compact(F.array(
        F.struct("range", F.lit(False).alias("visits")), F.when(to.isNotNull(), F.struct(to.alias("range"), F.lit(True).alias("visits")))
    ))
    dealt = rows.select("doc_id", "text", F.explode(places).alias("p")).select("doc_id", "text", "p.*").repartition("range")
    order = Window.partitionBy("range").orderBy("visits", F.desc_nulls_last("doc_id"), "text")
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("not visits").select("doc_id", "text", "next_text")
