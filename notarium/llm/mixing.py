"""Mix the sources of a corpus to target weights by repeating or thinning their documents.

Words are counted per source, each source gets a target, and a document is emitted ``floor(rate)``
times plus once more with a probability equal to the rate's fraction, decided by a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notarium.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words, runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_sizes(sized: DataFrame) -> DataFrame:
    """Words per source (source, source_size); a null source is a source of its own."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def source_targets(weighted: DataFrame, total_share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    The targets add up to ``total_share`` of all words and are proportional to the weights, but none
    exceeds ``most_repeats`` times its source; what is above that is shared out again among the rest.
    Each round is one aggregation that returns three numbers, however many sources there are.
    """
    cap = F.col("source_size") * most_repeats
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        capped = (cap <= F.col("weight") * per_weight) | (F.col("source_size") == 0)
        taken, weights, n_full = weighted.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight"))), F.count(F.when(capped, 1))
        ).first()
        if not weights or n_full == full:
            break
        per_weight, full = (total * total_share - (taken or 0)) / weights, n_full
    return weighted.withColumn("target", F.least(cap, F.col("weight") * F.lit(per_weight)).cast("double"))


def _copies(rate: Column, seed: Column) -> Column:
    """``floor(rate)`` and one more copy where the hash of seed and doc_id falls below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id")), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def with_seeds(sized: DataFrame, targets: DataFrame, tried: int = 32) -> DataFrame:
    """Add ``rate`` and ``seed`` to the targets, given (doc_id, source, size) of the documents.

    Draws with one seed can miss the target of a source with few or uneven documents by far. One
    aggregation tries several seeds, and each source keeps the one whose draws come closest.
    Sources without words have rate 1.
    """
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
    of = rates.select(F.col("source").alias("of"), "rate", "target")
    misses = [F.abs(F.sum(F.col("size") * _copies(F.col("rate"), F.lit(seed))) - F.first("target")) for seed in range(tried)]
    best = F.array_min(F.array(*[F.struct(miss.alias("miss"), F.lit(seed).alias("seed")) for seed, miss in enumerate(misses)]))
    seeds = sized.join(of, sized["source"].eqNullSafe(of["of"])).groupBy("of").agg(best["seed"].alias("seed"))
    return rates.join(seeds, rates["source"].eqNullSafe(seeds["of"])).drop("of")


def with_copies(docs: DataFrame, targets: DataFrame, column: str = "copies") -> DataFrame:
    """Add to ``docs`` a ``column`` that says how often the mix takes each document.

    The draw depends on the source's seed and the doc_id alone, so reruns agree and rows that share a
    doc_id are taken alike.
    """
    rates = targets.select(F.col("source").alias("_mix_source"), F.col("rate").alias("_mix_rate"), F.col("seed").alias("_mix_seed"))
    joined = docs.join(rates, docs["source"].eqNullSafe(rates["_mix_source"]))
    return joined.withColumn(column, _copies(F.col("_mix_rate"), F.col("_mix_seed"))).drop(*rates.columns)


def mix(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document repeated as often as the mix takes it."""
    mixed = with_copies(docs, targets, "_mix_copies")
    repeats = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_mix_copies"))).alias("_mix_copy")
    return mixed.where("_mix_copies > 0").select(*[F.col(f"`{c}`") for c in docs.columns], repeats).drop("_mix_copy")


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weigh the sources with ``weights`` in turn, in code-point order of their names, null last."""
    ordered = sizes.select("source", "source_size").sort(F.col("source").asc_nulls_last())
    cycle = ordered.rdd.zipWithIndex().map(lambda row: (row[0][0], row[0][1], float(weights[row[1] % len(weights)])))
    return sizes.sparkSession.createDataFrame(cycle, "source string, source_size long, weight double")


def plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Measure ``docs`` and plan their mix: the weights 5, 2, 1 in turn and 150% of all words.

    Returns (doc_id, source, size) of every row and (source, source_size, weight, target, rate, seed).
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count().alias("size")), "text-sizes")
    weighted = cut_lineage(cyclic_weights(cut_lineage(source_sizes(sized), "source-sizes")), "source-weights")
    return sized, cut_lineage(with_seeds(sized, source_targets(weighted)), "source-targets")


def source_mix(spark, data_dir: str) -> DataFrame:
    """How much of every document the mix takes.

    Returns (doc_id, size, source_size, target, taken): words in the document, its source's words and
    target, and the words taken with repeats.
    """
    sized, targets = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    per_source = targets.select(F.col("source").alias("of"), "source_size", "target")
    taken = with_copies(sized, targets).withColumn("taken", F.col("size") * F.col("copies"))
    return taken.join(per_source, taken["source"].eqNullSafe(per_source["of"])).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
