"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's set holds its distinct shingles, and its sketch the ``SKETCH`` smallest of their hashes. Of the
smallest hashes of two sets' union, the share that both have estimates their similarity, so two similar
documents retain many hashes in common. Inverted lists of retained hashes bring such documents together. A
document is listed under its rarest hashes only, as many as it takes for two documents with enough common
hashes to meet in a list: hashes that very many documents retain are then hardly used.

Two documents of a list are likely to be similar if their union's sketch is shared enough. Documents that
are likely to be similar, directly or over others, form a cluster, and only within clusters are the full
sets compared. Neither step lists pairs: each emits just the links that hold its groups together. Documents
with equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notarium.llm.components import connected_components
from notarium.session import cut_lineage

SKETCH = 48
FREQUENT = 50  # a retained hash counts as frequent from this number of sets on
LISTED = 1024  # members of a list that are compared with all others at once
HELD_SHINGLES = 1 << 20  # shingles of a cluster's sets that are compared with all others at once
_NO_MARK = np.uint64(1 << 32)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a UTF-8 text's shingles.

    Words are runs without ASCII white space, with A-Z in lower case. Fewer words than a shingle are one
    shingle together; without words the set is empty.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + n]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def sure_matches(percent: int, lost: float = 1e-6) -> int:
    """How many hashes of their union's sketch two sets of that similarity share, but for a chance of ``lost``."""
    p, below = percent / 100, 0.0
    for matches in range(SKETCH + 1):
        below += comb(SKETCH, matches) * p**matches * (1 - p) ** (SKETCH - matches)
        if below > lost:
            return matches
    return SKETCH


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, set_id, n_shingles, sketch, marks) of every document.

    ``set_id`` is a digest of the whole set, ``sketch`` holds the smallest hashes, and ``marks`` their upper
    halves, packed, which is enough to compare the sketches of two documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, lowest = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py() or b"", shingle_words)
                ids.append(xxhash.xxh128_digest(found.tobytes()))
                sizes.append(len(found))
                lowest.append(found[:SKETCH])
            marks = [(low >> np.uint64(32)).astype(np.uint32).tobytes() for low in lowest]
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(low) for low in lowest]))), pa.int32())
            sketch = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(lowest or [np.zeros(0, np.uint64)]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), sketch, pa.array(marks, pa.binary())],
                ["doc_id", "text_hash", "set_id", "n_shingles", "sketch", "marks"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, text_hash long, set_id binary, n_shingles long, sketch array<long>, marks binary")


def _needed(percent: int) -> Column:
    """Hashes that a set's sketch has in common with that of any similar set."""
    whole = F.ceil(F.col("n_shingles") * percent / 100)  # the sketches of small sets are the sets
    return F.when(F.col("n_shingles") * 100 < percent * SKETCH, whole).otherwise(sure_matches(percent)).cast("int")


def inverted_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(hash, number, size): the sets listed under each hash, for lists of two and more.

    A set is listed under its rarest hashes. ``size`` is the length of the list.
    """
    every = sets.select("number", F.explode("sketch").alias("hash"))
    frequent = every.groupBy("hash").count().where(F.col("count") >= FREQUENT)
    seen = every.join(frequent, "hash").groupBy("number").agg(F.map_from_entries(F.collect_list(F.struct("hash", "count"))).alias("counts"))
    count = lambda h: F.coalesce(F.try_element_at("counts", h), F.lit(0))
    rarest = F.sort_array(F.transform("sketch", lambda h: F.struct(F.when(F.col("counts").isNull(), 0).otherwise(count(h)).alias("count"), h.alias("hash"))))
    n_listed = F.size("sketch") - _needed(percent) + 1
    listed = sets.select("number", "n_shingles", "sketch").join(seen, "number", "left").select("number", F.explode(F.slice(rarest, F.lit(1), n_listed)).alias("one"))
    listed = cut_lineage(listed.select("number", "one.hash"), "listed-hashes")
    return listed.join(listed.groupBy("hash").agg(F.count("*").alias("size")).where("size > 1"), "hash")


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whichever of ``n`` members are near each other, directly or over others.

    ``near(i, others)`` tells which of the others are near to ``i``. Every member is reached once, so there are
    fewer links than members.
    """
    links, rest = [], np.arange(n)
    while len(rest) > 1:
        frontier, rest = [int(rest[0])], rest[1:]
        while frontier and len(rest):
            i = frontier.pop()
            found = near(i, rest)
            reached = rest[found].tolist()
            links += [(i, j) for j in reached]
            frontier += reached
            rest = rest[~found]
    return links


def _overlaps(marks: list[np.ndarray]) -> np.ndarray:
    """How many hashes every two sketches have in common."""
    owner = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
    _, code, count = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    several = count > 1
    code, n_codes = np.where(several, np.cumsum(several) - 1, -1)[code], int(several.sum())
    total = np.zeros((len(marks), len(marks)), np.float32)
    for start in range(0, n_codes, 4096):
        own = (code >= start) & (code < start + 4096)
        has = np.zeros((len(marks), min(4096, n_codes - start)), np.float32)
        has[owner[own], code[own] - start] = 1
        total += has @ has.T
    return total


def _likely_links(rows: list[list], percent: int) -> list[tuple[int, int]]:
    """Links between the members (number, visits, n_shingles, marks) of a list whose union's sketch is shared enough."""
    sizes, visits = np.array([row[2] for row in rows]), np.array([row[1] for row in rows])
    marks, sure = [np.frombuffer(row[3], np.uint32) for row in rows], sure_matches(percent)
    shared = _overlaps(marks)
    least = np.where(sizes * 100 < percent * SKETCH, -(-sizes * percent // 100), sure)
    padded = np.full((len(marks), SKETCH), _NO_MARK)
    for row, own in zip(padded, marks, strict=True):
        row[: len(own)] = own

    def near(i: int, others: np.ndarray) -> np.ndarray:
        found = (shared[i, others] >= np.maximum(least[i], least[others])) & ~(visits[i] & visits[others])
        found &= (100 * sizes[i] >= percent * sizes[others]) & (100 * sizes[others] >= percent * sizes[i])
        at = np.flatnonzero(found)
        if at.size:
            union = np.sort(np.concatenate((np.broadcast_to(padded[i], (len(at), SKETCH)), padded[others[at]]), axis=1), axis=1)
            new = np.ones(union.shape, bool)
            new[:, 1:] = union[:, 1:] != union[:, :-1]
            real, rank = union < _NO_MARK, np.cumsum(new, axis=1)
            size = np.minimum((new & real).sum(axis=1), SKETCH)
            matches = (~new & real & (rank <= SKETCH)).sum(axis=1)
            found[at] = 100 * matches >= np.where(size < SKETCH, percent * size, 100 * sure)
        return found

    return spanning_links(len(rows), near)


def _similar_links(rows: list[list], percent: int) -> list[tuple[int, int]]:
    """Links between the members (number, visits, set) whose full sets are similar."""
    sizes, visits = np.array([len(row[2]) for row in rows]), np.array([row[1] for row in rows])
    _, codes = np.unique(np.concatenate([row[2] for row in rows]), return_inverse=True)
    ends = np.cumsum(sizes)
    held = {"codes": codes, "owner": np.repeat(np.arange(len(rows)), sizes), "rest": len(rows)}
    own = np.zeros(codes.max() + 1, bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < held["rest"]:  # forget the sets that are linked already
            wanted = np.zeros(len(rows), bool)
            wanted[others] = True
            keep = wanted[held["owner"]]
            held.update(codes=held["codes"][keep], owner=held["owner"][keep], rest=len(others))
        mine = codes[ends[i] - sizes[i] : ends[i]]
        own[mine] = True
        common = np.bincount(held["owner"][own[held["codes"]]], minlength=len(rows))[others]
        own[mine] = False
        return (100 * common >= percent * (sizes[i] + sizes[others] - common)) & ~(visits[i] & visits[others])

    return spanning_links(len(rows), near)


def _linked(members: DataFrame, most: int, size: Callable[[list], int], parse: Callable[[list], list], link: Callable[[list[list]], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) found by ``link`` among the members (key, part, visits, number, ...) of each part of a key.

    A part's own members are held at once. Members that only visit it come after them, in portions of up to
    ``most`` by ``size``, and are compared with those at home, not with each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, filled, a, b = None, [], 0, [], []

        def finish() -> None:
            if len(held) > 1:
                for i, j in link(held):
                    a.append(held[i][0])
                    b.append(held[j][0])

        for batch in batches:
            for i in range(batch.num_rows):
                one, part, visits, number, *rest = (column[i].as_py() for column in batch.columns)
                if key != (one, part) or (visits and filled > most):
                    finish()
                    held = [row for row in held if not row[1]] if key == (one, part) else []
                    key, filled = (one, part), 0
                held.append([number, visits, *parse(rest)])
                filled += size(held[-1]) * visits
            if len(a) > 1 << 16:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                a, b = [], []
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    key = members.columns[0]
    return members.repartition(key, "part").sortWithinPartitions(key, "part", "visits").mapInArrow(run, "a long, b long")


def _all_met(members: DataFrame, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(number, component) of the members (key, number, n_parts) that are linked, directly or over others.

    A key with many members is parted by hash, and ``link`` finds the links within each part. Where several
    groups remain, the members outside the largest visit every other part, so that any two members of
    different groups meet.
    """
    key = members.columns[0]
    home = F.pmod(F.xxhash64("number", key), "n_parts").cast("int")
    links = cut_lineage(link(members.select(key, home.alias("part"), F.lit(False).alias("visits"), "number")), "links")
    found = connected_components(links)
    long = members.where("n_parts > 1")
    if long.isEmpty():
        return found
    grouped = long.join(found.withColumnRenamed("node", "number"), "number", "left").withColumn("component", F.coalesce("component", "number"))
    grouped = cut_lineage(grouped, "parted-members")
    per_group = grouped.groupBy(key, "component").agg(F.count("*").alias("n"))
    largest = per_group.groupBy(key).agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("n_groups"))
    apart = grouped.join(largest.where("n_groups > 1"), key)
    parts = F.when(F.col("component") == F.col("largest"), F.array(home)).otherwise(F.sequence(F.lit(0), F.col("n_parts").cast("int") - 1))
    visiting = apart.select(key, F.explode(parts).alias("part"), home.alias("home"), "number")
    more = cut_lineage(link(visiting.select(key, "part", (F.col("part") != F.col("home")).alias("visits"), "number")), "links")
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents linked, directly or over others, by sets of shingles that are similar enough.

    Two sets are similar if their intersection has at least ``min_percent`` percent of their union's size.
    Returns (doc_id, n_shingles, component_id, kept), a row per input row: the size of the set, the smallest
    doc_id of the group, and whether that is the document's own. Documents without words, null ones included,
    are linked with nothing. Rows that share a doc_id are compared by their own texts; a null doc_id names a
    group only if all its ids are null, and such a row counts as kept if it is alone.
    """
    if not 1 <= min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")
    sketched = cut_lineage(sketches(docs, shingle_words), "sketches")
    distinct = sketched.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one"), F.min("doc_id").alias("first_doc"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("marks").alias("marks"),
    )
    sets = cut_lineage(distinct.withColumn("number", F.monotonically_increasing_id()), "shingle-sets")

    def likely(members: DataFrame) -> DataFrame:
        rows = members.join(sets.select("number", "n_shingles", "marks"), "number").select(*members.columns, "n_shingles", "marks")
        return _linked(rows, LISTED, lambda row: 1, lambda rest: rest, lambda rows: _likely_links(rows, min_percent))

    def similar(members: DataFrame) -> DataFrame:
        named = members.join(sets.select("number", F.col("one.doc_id").alias("of"), F.col("one.text_hash").alias("hash_of")), "number")
        raw = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))
        rows = raw.join(named, (raw["text_hash"] == named["hash_of"]) & raw["doc_id"].eqNullSafe(named["of"])).select(*members.columns, "text")
        parse = lambda rest: [shingle_set(rest[0], shingle_words)]
        return _linked(rows, HELD_SHINGLES, lambda row: len(row[2]), parse, lambda rows: _similar_links(rows, min_percent))

    listed = cut_lineage(inverted_lists(sets, min_percent), "inverted-lists")
    near = _all_met(listed.select("hash", "number", F.ceil(F.col("size") / LISTED).alias("n_parts")), likely)
    near = cut_lineage(near.select(F.col("component").alias("cluster"), F.col("node").alias("number")).join(sets.select("number", "n_shingles"), "number"), "clusters")
    sizes = near.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / HELD_SHINGLES).alias("n_parts"))
    found = _all_met(near.join(sizes, "cluster").select("cluster", "number", "n_parts"), similar).withColumnRenamed("node", "number")

    members = sets.select("set_id", "number", "first_doc").join(found, "number", "left").withColumn("component", F.coalesce("component", "number"))
    smallest = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    groups = members.join(smallest, "component").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return sketched.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Groups of the documents table: three-word shingles, 85 percent of them in common."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, min_percent=85)
