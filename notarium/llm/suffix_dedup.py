"""Remove passages that an earlier document has, however long, by sorting suffixes.

A passage counts from ``width`` bytes on: every such string of a document that also starts in a document
with a smaller id is removed. Sorting the suffixes of a whole corpus at once would move each byte many
times, so the work is dealt out first. The smallest hash of the short strings inside a window of ``width``
bytes is its key: equal windows have equal keys. Windows whose key occurs in one document only cannot
repeat elsewhere and are left out; the others, in stretches that share a key, go to the task of that key,
which sorts their suffixes by a difference cover and compares neighbours (``suffixes``). A short phrase
that very many documents have amid different text would give its key to all of them: the windows of such
crowded keys are dealt out one by one instead, by a hash of the whole window.

Documents are packed into blocks, and keys into buckets, so that the shuffles move arrays instead of
rows. Results come back to the blocks, which need no other document from then on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notarium.llm.suffixes import MAX_TEXT, smallest_owners
from notarium.session import cut_lineage

KEY_BYTES = 20
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20  # of the corpus, for each bucket of keys
SENT_BYTES = 32 << 20  # of the stretches sent, at most about, for each bucket that sorts suffixes
CROWDED_KEY = 1 << 16  # stretches of one key, from which on its windows are dealt out one by one
_WINDOWS_AT_ONCE = 1 << 19
_STRETCHES_AT_ONCE = 1 << 15


# What a block is told about a key: several documents have it, and so many that its windows part.
SHARED, CROWDED = 1, 2


@dataclass
class Stretches:
    """Runs of windows with one key, in the order of their places in a block."""

    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray  # in windows


def _blocks(docs: DataFrame, carried: str | None = None) -> DataFrame:
    """Pack documents into rows (block, ids, sizes, data, carried) of about ``BLOCK_BYTES`` each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, ids, texts, others, size = 0, [], [], [], 0

        def block() -> pa.RecordBatch:
            number = (TaskContext.get().partitionId() << 32) + made
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            columns = [np.array(ids, np.int64).tobytes(), sizes.tobytes(), zstandard.compress(b"".join(texts), 1), _written(others)]
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), *(pa.array([c], pa.binary()) for c in columns), pa.array([size])], ["block", "ids", "sizes", "data", "carried", "n_bytes"]
            )

        for batch in batches:
            start = 0
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True), 1):
                ids.append(doc_id)
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    others.append(batch.select(batch.schema.names[2:]).slice(start, i - start))
                    yield block()
                    made, ids, texts, others, size, start = made + 1, [], [], [], 0, i
            if start < batch.num_rows:
                others.append(batch.select(batch.schema.names[2:]).slice(start))
        if ids:
            yield block()

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *[carried] * (carried is not None))
    return texts.mapInArrow(pack, "block long, ids binary, sizes binary, data binary, carried binary, n_bytes long")


def _written(batches: list[pa.RecordBatch]) -> bytes | None:
    """The batches as compressed bytes, none if they have no columns."""
    if not batches[0].num_columns:
        return None
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _rolled(data: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of the ``length`` bytes from every place on, by doubling."""
    base, done, hashes = 0x9E3779B97F4A7C15, 1, data.astype(np.uint64) + np.uint64(1)
    whole, power = hashes, base
    while done < length:
        more = min(done, length - done)
        if more < done:  # the hash of the last ``more`` bytes follows from overlapping powers of two
            tail = _rolled(data, more)
            return hashes[: len(data) - length + 1] * np.uint64(pow(base, more, 1 << 64)) + tail[done:]
        hashes = hashes[: len(hashes) - done] * np.uint64(power) + hashes[done:]
        done, power = done * 2, power * power % (1 << 64)
    return hashes


def _stretches(data: np.ndarray, sizes: np.ndarray, width: int) -> Stretches:
    """The stretches of all windows that lie within one document."""
    ends = np.cumsum(sizes)
    found: list[tuple[np.ndarray, ...]] = []
    inner = width - KEY_BYTES + 1
    for start in range(0, len(data) - width + 1, _WINDOWS_AT_ONCE):
        part = data[start : start + _WINDOWS_AT_ONCE + width - 1]
        hashes = _rolled(part, KEY_BYTES)
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        done, lowest = 1, hashes
        while done < inner:
            step = min(done, inner - done)
            lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
            done += step
        valid = np.ones(len(lowest), bool)
        near = ends[(ends > start) & (ends < start + len(part))] - start
        crossing = (near[:, None] - np.arange(1, width)).ravel()
        valid[crossing[(crossing >= 0) & (crossing < len(valid))]] = False
        new = np.concatenate(([True], (lowest[1:] != lowest[:-1]) | (valid[1:] != valid[:-1])))
        at = np.flatnonzero(new)
        lengths = np.diff(np.append(at, len(lowest)))
        at, lengths = at[valid[at]], lengths[valid[at]]
        # Text that repeats itself keeps a key for longer than a key can span otherwise: cut it.
        n = -(-lengths // inner)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        keys = np.repeat(lowest[at] * np.uint64(0xD6E8FEB86659FD93), n)  # smallest hashes are small: spread them
        keys ^= keys >> np.uint64(32)
        found.append((keys, np.repeat(at, n) + nth * inner + start, np.minimum(np.repeat(lengths, n) - nth * inner, inner)))
    if not found:
        return Stretches(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Stretches(*(np.concatenate(column) for column in zip(*found, strict=True)))


def _bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Buckets are ranges of keys, so they are in order where keys are."""
    return ((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)


class _Block:
    """A block's documents with their stretches, found anew in each step instead of being kept."""

    def __init__(self, row: dict, width: int):
        self.ids, self.sizes = (np.frombuffer(row[name], np.int64) for name in ("ids", "sizes"))
        self.carried = row["carried"]
        self.data = np.frombuffer(zstandard.decompress(row["data"]) if row["n_bytes"] else b"", np.uint8)
        self.stretches = _stretches(self.data, self.sizes, width)
        self.keys, self.key_of = np.unique(self.stretches.keys, return_inverse=True)
        self.doc_of = np.searchsorted(np.cumsum(self.sizes), self.stretches.starts, side="right")

    def pieces(self, values: np.ndarray, n_buckets: int) -> Iterator[tuple[int, slice]]:
        """(bucket, slice) of ``values``, which are sorted keys."""
        edges = np.searchsorted(_bucket(values, n_buckets), np.arange(n_buckets + 1))
        yield from ((b, slice(edges[b], edges[b + 1])) for b in np.flatnonzero(np.diff(edges)).tolist())

    def keep_shared(self, answers: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Keep the stretches whose keys are shared, those of crowded keys as single windows.

        ``answers`` has ``SHARED``, ``CROWDED`` or 0 for each key. Returns the stretches without repetitions,
        and which of these each stretch is; see ``_distinct``.
        """
        s, answer = self.stretches, answers[self.key_of]
        whole, parted = np.flatnonzero(answer == SHARED), np.flatnonzero(answer == CROWDED)
        lengths = s.lengths[parted]
        windows = _spread(s.starts[parted], lengths)
        self.stretches = s = Stretches(
            np.concatenate((s.keys[whole], _window_keys(self.data, windows, width))), np.concatenate((s.starts[whole], windows)),
            np.concatenate((s.lengths[whole], np.ones(len(windows), np.int64))),
        )
        self.doc_of = np.concatenate((self.doc_of[whole], np.repeat(self.doc_of[parted], lengths)))
        return _distinct(s.keys, self.data, s.starts, s.lengths, self.ids[self.doc_of], width)


def _window_keys(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A hash of each whole window."""
    keys = np.zeros(len(starts), np.uint64)
    for i in range(width):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + data[starts + i]
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _distinct(
    keys: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The stretches with different texts, in the order of their keys, and which of these each one is.

    Of equal texts the one with the smallest owner is taken. A stretch is shorter than two windows, so its
    length and the hashes of its first and last window tell its text.
    """
    signs = lengths.astype(np.uint64)
    for at in (starts, starts + lengths - 1):
        for i in range(width):
            signs = signs * np.uint64(0x9E3779B97F4A7C15) + data[at + i]
    order = np.lexsort((owners, signs, keys))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(signs[order]) != 0) | (np.diff(keys[order]) != 0)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(rows: list[dict], name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(zstandard.decompress(row[name]), kind) for row in rows])


def _binary_rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.binary() if isinstance(value, bytes) else pa.int64() for value in rows[0]]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each bucket, from batches that are sorted by bucket."""
    held: list[dict] = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            if held and held[0]["bucket"] != row["bucket"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _to_buckets(df: DataFrame, n_buckets: int) -> DataFrame:
    """A task for each bucket: a task's rows go to Python in large batches, so two buckets would be held at once."""
    return df.repartitionById(n_buckets, F.col("bucket").cast("int")).sortWithinPartitions("bucket")


def _answered(blocks: DataFrame, answers: DataFrame, name: str, n_blocks: int) -> DataFrame:
    """Each block with a column of what the buckets answered it, in the order of the buckets.

    ``blocks`` and the answers are dealt out to as many tasks as there are blocks, so that few meet in one.
    """
    gathered = answers.repartition(n_blocks, "block").groupBy(F.col("block").alias("of")).agg(F.sort_array(F.collect_list(F.struct("bucket", "answer"))).alias(name))
    return blocks.join(gathered, blocks["block"] == gathered["of"], "left").drop("of")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries, the answers to each as one string of bytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            yield row | {name: b"".join(a["answer"] for a in row[name] or []) for name in ("shared", "owners") if name in row}


def repeated_passages(docs: DataFrame, width: int = 50, with_text: bool = False, carried: str | None = None) -> DataFrame:
    """Remove the passages of every text that start in a document with a smaller doc_id.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256) and, ``with_text``, the text that is left:
    bytes of the UTF-8 text, those removed, the maximal removed runs, and the digest of the bytes kept. A
    character of which only a part was removed is left out of the text. Null and short texts lose
    nothing. Rows without a doc_id are left out; rows that share one are held against other documents,
    not each other. All strings are judged on the input, not on what is left of other documents. The column
    ``carried`` (a struct, say) goes along with its text and comes back as it was, so no join is needed for it.
    """
    if not KEY_BYTES < width < 256:
        raise ValueError(f"passages need more than {KEY_BYTES} and fewer than 256 bytes")
    blocks = cut_lineage(_blocks(docs, carried), "text-blocks")
    n_bytes, n_blocks = blocks.agg(F.sum("n_bytes"), F.greatest(F.count(F.lit(1)), F.lit(1))).first()
    n_buckets = int(-(-(n_bytes or 1) // BUCKET_BYTES))
    most = CROWDED_KEY

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct keys of each block, how many stretches have each, and a mark on those of several documents."""
        for row in _rows(batches):
            block = _Block(row, width)
            if not len(block.keys):
                continue
            lowest, highest = np.full(len(block.keys), np.iinfo(np.int64).max), np.full(len(block.keys), np.iinfo(np.int64).min)
            ids = block.ids[block.doc_of]
            np.minimum.at(lowest, block.key_of, ids)
            np.maximum.at(highest, block.key_of, ids)
            prints, several, counts = block.keys.astype(np.uint32), lowest != highest, np.bincount(block.key_of).astype(np.uint32)
            yield _binary_rows(
                [
                    (b, row["block"], prints[at].tobytes(), np.packbits(several[at]).tobytes(), _packed(counts[at]))
                    for b, at in block.pieces(block.keys, n_buckets)
                ],
                ["bucket", "block", "prints", "several", "counts"],
            )

    def find_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answer every block which of its keys occur in more than one document, and which are crowded.

        ``n_sent`` estimates the bytes that the block will send for them.
        """
        for rows in _by_bucket(batches):
            prints = [np.frombuffer(row["prints"], np.uint32) for row in rows]
            marks = [np.unpackbits(np.frombuffer(row["several"], np.uint8), count=len(p)) > 0 for row, p in zip(rows, prints, strict=True)]
            every = np.concatenate(prints)
            order = np.argsort(every)
            same = np.diff(every[order]) == 0
            shared = np.concatenate(marks)
            shared[order[1:][same]] = True
            shared[order[:-1][same]] = True
            key = np.cumsum(np.append(False, ~same))
            counts = _unpacked(rows, "counts", np.uint32)
            total = np.bincount(key, weights=counts[order])
            crowded = np.empty(len(every), bool)
            crowded[order] = total[key] >= most
            answers = np.where(shared, np.where(crowded, CROWDED, SHARED), 0).astype(np.uint8)
            # A shared stretch is sent with the rest of its last window, a crowded one window by window.
            sent = counts * np.array([0, width + KEY_BYTES, width * KEY_BYTES])[answers]
            ends = np.cumsum([len(p) for p in prints])[:-1]
            for row, part, size in zip(rows, np.split(answers, ends), np.split(sent, ends), strict=True):
                yield _binary_rows([(row["bucket"], row["block"], part.tobytes(), int(size.sum()))], ["bucket", "block", "answer", "n_sent"])

    def send_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of stretches with shared keys, and the smallest doc_id of the block that has each."""
        for row in _rows(batches):
            block = _Block(row, width)
            chosen, _ = block.keep_shared(np.frombuffer(row["shared"], np.uint8), width)
            s = block.stretches
            sent = []
            for b, at in block.pieces(s.keys[chosen], n_sorted):
                own = chosen[at]
                texts = block.data[_spread(s.starts[own], s.lengths[own] + width - 1)]
                columns = s.keys[own].astype(np.uint32), s.lengths[own].astype(np.uint8), block.ids[block.doc_of[own]], texts
                sent.append((b, row["block"], *map(_packed, columns)))
            if sent:
                yield _binary_rows(sent, ["bucket", "block", "keys", "lengths", "owners", "data"])

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answer for every string of the stretches the smallest doc_id that has it, as runs."""
        for rows in _by_bucket(batches):
            kinds = {"keys": np.uint32, "lengths": np.uint8, "owners": np.int64, "data": np.uint8}
            keys, lengths, owners, data = (_unpacked(rows, name, kind) for name, kind in kinds.items())
            lengths = lengths.astype(np.int64)
            sizes = lengths + width - 1
            starts = np.cumsum(sizes) - sizes
            first, number = _distinct(keys, data, starts, lengths, owners, width)
            # Sort as many keys at once as fit; a single key with more is parted by the sorting itself.
            last = np.flatnonzero(np.append(np.diff(keys[first]) != 0, True)) + 1
            filled = np.cumsum(sizes[first] + 1)[last - 1]
            begins = np.cumsum(lengths[first]) - lengths[first]
            found, start, before = np.empty(lengths[first].sum(), np.int64), 0, 0
            while start < len(first):
                i = max(np.searchsorted(filled, before + MAX_TEXT - 1), np.searchsorted(last, start, side="right") + 1) - 1
                own = first[start : last[i]]
                part = smallest_owners(data[_spread(starts[own], sizes[own])], sizes[own], owners[own], width)
                found[begins[start] : begins[start] + len(part)] = part
                start, before = last[i], filled[i]
            at = 0
            for row in rows:
                own = slice(at, at := at + len(_unpacked([row], "lengths", np.uint8)))
                part = found[_spread(begins[number[own]], lengths[own])]
                edges = np.flatnonzero(np.concatenate(([True], np.diff(part) != 0)))
                runs = np.stack((np.diff(np.append(edges, len(part))), part[edges]), axis=1)
                yield _binary_rows([(row["bucket"], row["block"], runs.astype(np.int64).tobytes())], ["bucket", "block", "answer"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row, width)
            chosen, number = block.keep_shared(np.frombuffer(row["shared"], np.uint8), width)
            s = block.stretches
            runs = np.frombuffer(row["owners"], np.int64).reshape(-1, 2)
            first = np.repeat(runs[:, 1], runs[:, 0])
            begins = np.cumsum(s.lengths[chosen]) - s.lengths[chosen]
            change = np.zeros(len(block.data) + 1, np.int8)
            for at in range(0, len(s.starts), _STRETCHES_AT_ONCE):
                own = slice(at, at + _STRETCHES_AT_ONCE)
                lengths = s.lengths[own]
                earlier = first[_spread(begins[number[own]], lengths)] < np.repeat(block.ids[block.doc_of[own]], lengths)
                starts = _spread(s.starts[own], lengths)[earlier]
                change[starts] += 1
                change[starts + width] -= 1
            yield _kept(block, np.cumsum(change[:-1], dtype=np.int32) > 0, with_text)

    keys = _to_buckets(blocks.mapInArrow(list_keys, "bucket long, block long, prints binary, several binary, counts binary"), n_buckets)
    shared = cut_lineage(keys.mapInArrow(find_shared, "bucket long, block long, answer binary, n_sent long"), "shared-keys")
    n_sorted = int(-(-(shared.agg(F.sum("n_sent")).first()[0] or 1) // SENT_BYTES))
    marked = _answered(blocks.repartition(n_blocks, "block"), shared, "shared", n_blocks)
    stretches = _to_buckets(marked.mapInArrow(
        send_stretches, "bucket long, block long, keys binary, lengths binary, owners binary, data binary"
    ), n_sorted)
    owners = cut_lineage(stretches.mapInArrow(sort_suffixes, "bucket long, block long, answer binary"), "first-owners")
    schema = StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    if with_text:
        schema = schema.add("text", "binary")
    if carried is not None:
        schema = schema.add(carried, docs.schema[carried].dataType)
    rest = _answered(marked, owners, "owners", n_blocks).mapInArrow(remove, schema)
    return rest.withColumn("text", F.col("text").cast("string")) if with_text else rest


def _kept(block: _Block, removed: np.ndarray, with_text: bool) -> pa.RecordBatch:
    """The result rows of one block, given which of its bytes are removed."""
    rows, start = [], 0
    for doc_id, size in zip(block.ids.tolist(), block.sizes.tolist(), strict=True):
        gone = removed[start : start + size]
        n_spans = int((gone[1:] & ~gone[:-1]).sum()) + int(size > 0 and gone[0])
        data = block.data[start : start + size]
        kept = (data[~gone] if n_spans else data).tobytes()
        text = (kept.decode("utf-8", "ignore").encode() if n_spans else kept,) if with_text else ()
        rows.append((doc_id, size, int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), *text))
        start += size
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["text"] * with_text]
    columns = [pa.array(column) for column in zip(*rows, strict=True)]
    if block.carried is not None:
        carried = pa.ipc.open_stream(block.carried).read_all().combine_chunks()
        names, columns = names + carried.column_names, columns + [column.chunk(0) for column in carried.columns]
    return pa.RecordBatch.from_arrays(columns, names=names)


def document_passages(spark, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that earlier ones have."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
