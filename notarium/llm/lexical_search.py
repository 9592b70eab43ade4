"""Ranked lexical search that scans the documents for the terms of all queries at once.

The terms of a block of queries form one Aho-Corasick automaton. Each term is guarded by a blank on both
sides and the text has a blank for everything between its terms, so only whole terms match. What the
automaton finds in a document are its term counts; each term knows the queries that ask for it. No index of
the documents is built. Blocks hold a bounded number of terms, however many queries there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notarium.session import cut_lineage

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS = 500_000
_SCORES_AT_ONCE = 1 << 21
# Letters, digits and all bytes above ASCII stay, with A-Z in lower case; the rest parts terms.
_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term, repeats) of the queries; equal rows count once, other rows of one item_id together."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = queries.select("item_id", "text").distinct()
    terms = rows.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, n_terms, found, counts) per document: which of ``terms`` it has, by position, and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, term in enumerate(terms):
            automaton.add_word(f" {term.encode().decode('latin-1')} ", i)
        if terms:
            automaton.make_automaton()
        for batch in batches:
            sizes, found, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                plain = b" " + (text.as_py() or b"").translate(_KEPT) + b" "
                blank = np.frombuffer(plain, np.uint8) == 32
                sizes.append(int((blank[:-1] & ~blank[1:]).sum()))
                seen = Counter(map(itemgetter(1), automaton.iter(plain.decode("latin-1")))) if terms else {}
                found.extend(seen)
                counts.extend(seen.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "found", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, n_terms long, found array<int>, counts array<int>")


def _best(rows: np.ndarray, most: int) -> np.ndarray:
    """Of rows (item, score, doc_id, ...) the first ``most`` per item: highest scores, then smallest doc_ids."""
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    starts = np.flatnonzero(np.concatenate(([True], np.diff(rows[0]) != 0))) if rows.size else np.zeros(0, int)
    place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
    return rows[:, place < most]


def _scored(counted: DataFrame, asked: pa.Table, weights: np.ndarray, n_items: int, n_docs: int, length: int, most: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every task for each item, given by number."""
    term, item, repeats = (asked[name].to_numpy() for name in ("term", "item", "repeats"))
    order = np.argsort(term, kind="stable")
    item, repeats = item[order], repeats[order].astype(float)
    edges = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.zeros((3, 0), np.int64), np.ones(n_items, np.int64)
        for batch in batches:
            # A missing id ranks after all others.
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            m = 25 + 75 * batch.column("n_terms").to_numpy() * n_docs // max(length, 1)
            found, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("found", "counts"))
            ends = np.concatenate(([0], np.cumsum(batch.column("found").value_lengths().to_numpy())))
            of = np.repeat(np.arange(len(ids)), np.diff(ends))
            gain = weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * m[of]))
            spread = np.concatenate(([0], np.cumsum(edges[found + 1] - edges[found])))[ends]
            start = 0
            while start < len(ids):
                # Whole documents, as many as keep the work arrays small.
                stop = max(start + 1, min(start + max(_SCORES_AT_ONCE // n_items, 1), int(np.searchsorted(spread, spread[start] + _SCORES_AT_ONCE))))
                stop = min(stop, len(ids))
                own = slice(ends[start], ends[stop])
                n = edges[found[own] + 1] - edges[found[own]]
                at = np.repeat(edges[found[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                # Sums stay far below 2**53, so they are exact.
                scores = np.bincount(np.repeat(of[own] - start, n) * n_items + item[at], np.repeat(gain[own], n) * repeats[at], (stop - start) * n_items)
                scores = scores.astype(np.int64).reshape(-1, n_items)
                doc, which = np.nonzero(scores >= least)
                best = _best(np.concatenate((best, np.stack((which, scores[doc, which], ids[start:stop][doc]))), axis=1), most)
                full = np.bincount(best[0], minlength=n_items) >= most
                lowest = np.full(n_items, np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[1])
                least = np.where(full, lowest, 1)
                start = stop
        ids = pa.array(best[2], mask=best[2] == np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), ids, pa.array(best[1])], ["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The documents that match each query (item_id, text) best: (item_id, rank, doc_id, score).

    Terms are runs of letters, digits and characters above ASCII, with A-Z in lower case. A term weighs more
    the fewer documents have it, further occurrences count less and less, and long documents need more of
    them. At most ``most`` documents with a score above 0 are returned per query, equal scores by ascending
    doc_id with missing ids last. Null and empty texts have no terms; they match nothing and do not count as
    documents. Rows that share a doc_id are ranked each on its own.
    """
    asked = cut_lineage(query_terms(queries), "query-terms")
    n_blocks = -(-asked.count() // BLOCK_TERMS)
    results = []
    for block in range(n_blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toArrow()
        terms, items = (own[name].combine_chunks().dictionary_encode() for name in ("term", "item_id"))
        missing = items.indices.fill_null(len(items.dictionary))
        numbered = pa.table({"term": terms.indices, "item": missing, "repeats": own["repeats"]})
        names = [*items.dictionary.to_pylist(), None]
        counted = cut_lineage(count_terms(docs, terms.dictionary.to_pylist()), "term-counts").where("n_terms > 0")
        n_docs, length = counted.agg(F.count("*"), F.sum("n_terms")).first()
        having = np.zeros(len(terms.dictionary), np.int64)
        for term, n in counted.select(F.explode("found").alias("term")).groupBy("term").count().collect():
            having[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
        best = _scored(counted, numbered, weights, len(names), n_docs, length or 0, most)
        of = docs.sparkSession.createDataFrame(list(enumerate(names)), f"item long, item_id {dict(queries.dtypes)['item_id']}")
        results.append(best.join(of, "item").select("item", "item_id", "doc_id", "score", F.lit(block).alias("block")))
    if not results:
        return docs.sparkSession.createDataFrame([], f"item_id {dict(queries.dtypes)['item_id']}, rank int, doc_id long, score long")
    every = results[0]
    for more in results[1:]:
        every = every.union(more)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where its wording is known."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return search(read("documents"), read("benchmark"))
