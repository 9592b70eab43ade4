"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, one per bit position of its shingles' hashes. Two fingerprints
that differ in at most ``max_bits`` bits agree in at least ``8 - max_bits`` of their 8 bytes. The
inverted index therefore lists a fingerprint under every choice of that many positional bytes: exactly
the pairs that reach the guaranteed number of matches meet in a posting list, where their distance is
verified. A posting list holds at most ``256 ** max_bits`` distinct fingerprints, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notarium.llm.components import connected_components
from notarium.session import cut_lineage

SHINGLE_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text: a bit is set if it is set in over half the shingle hashes.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words than a
    shingle has one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    spans = zip((ends - lengths)[:n].tolist(), ends[width - 1 :].tolist())
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    while chunk := list(islice(spans, _SHINGLES_AT_ONCE)):
        hashes = b"".join([digest(joined[a:b], SHINGLE_SEED) for a, b in chunk])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [simhash(text.as_py() or b"", shingle_words) for text in batch.column("text")]
            signed = np.array(hashes, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed)], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect what is within ``max_bits`` of each other, directly or over others.

    Every fingerprint is reached once, so the number of links stays below the number of fingerprints.
    """
    found, rest = [], prints
    while rest.size > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and rest.size:
            seed = frontier.pop()
            near = np.bitwise_count(rest ^ seed) <= max_bits
            if near.any():
                reached = rest[near]
                found.append((seed, reached))
                frontier.extend(reached)
                rest = rest[~near]
    return found


def _linked(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that are within ``max_bits``."""
    kept_bytes = list(combinations(range(8), 8 - max_bits))
    masks = [sum(0xFF << (8 * i) for i in positions) for positions in kept_bytes]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select(
        "fingerprint",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bytes"))
            for i, m in enumerate(signed)
        ])).alias("key"),
    ).select("key.positions", "key.bytes", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the last posting list so far, which the next batch may continue

        def links_of(postings: np.ndarray) -> pa.RecordBatch | None:
            cuts = np.flatnonzero((postings[:2, 1:] != postings[:2, :-1]).any(axis=0)) + 1
            edges = np.concatenate(([0], cuts, [postings.shape[1]]))
            several = np.flatnonzero(np.diff(edges) > 1)
            prints = postings[2].view(np.uint64)
            pairs = [p for i in several for p in spanning_links(prints[edges[i] : edges[i + 1]], max_bits)]
            if pairs:
                a = np.concatenate([np.full(len(reached), seed, np.uint64) for seed, reached in pairs])
                b = np.concatenate([reached for _, reached in pairs])
                return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            last = (rows[:2] != rows[:2, -1:]).any(axis=0)
            start = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            if start:
                if (out := links_of(np.concatenate([*held, rows[:, :start]], axis=1))) is not None:
                    yield out
                held = []
            elif held and (held[0][:2, 0] != rows[:2, 0]).any():
                if (out := links_of(np.concatenate(held, axis=1))) is not None:
                    yield out
                held = []
            held.append(rows[:, start:])
        if held and (out := links_of(np.concatenate(held, axis=1))) is not None:
            yield out

    dealt = postings.repartition("positions", "bytes").sortWithinPartitions("positions", "bytes")
    return dealt.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by ``max_bits`` or fewer bits.

    Returns (doc_id, fingerprint, component_id), a row per input row: the fingerprint as 16 hex digits
    and the smallest doc_id of the group. Null and empty texts have fingerprint 0 and are linked like
    any other. Rows that share a doc_id keep their own fingerprints; a null doc_id never names a group
    unless all of the group's ids are null. Equal fingerprints are indexed once, so groups of exact
    copies cost one entry, and no step emits all pairs of a group.
    """
    if not 1 <= max_bits <= 7:
        raise ValueError("max_bits must be between 1 and 7")
    printed = cut_lineage(fingerprints(docs, shingle_words), "simhash")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    joined = connected_components(_linked(distinct.select("fingerprint"), max_bits))
    members = joined.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    linked = joined.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_doc").alias("component_id")
    )
    return printed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, at most three differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
