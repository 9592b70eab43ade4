"""A supervised quality classifier over subword embeddings.

A text's features are its words, its character n-grams and its pairs of neighbouring words, each hashed
to a row of an embedding table. The rows are averaged per text and a softmax over two classes follows.
The table and the output layer are learned together by stochastic gradient descent in numpy. The output
is linear in the average, so scoring needs one learned number per row of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

NGRAMS = (3, 4)
BUCKET_BITS = 17
_CHARS_AT_ONCE = 1 << 19
_WORD_WEIGHTS = np.random.default_rng(1).integers(1, 1 << 32, 64, np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class QualityModel:
    """``contrast``: how much each feature speaks for class 1; ``bias``: the same for every text."""

    contrast: np.ndarray
    bias: float


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(2246822519)
    return ((mixed ^ (mixed >> np.uint32(13))) * np.uint32(3266489917)) >> np.uint32(32 - BUCKET_BITS)


def features(codes: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays (bucket, owner), one pair per kind of feature.

    ``codes`` holds the code points of one or more texts, each with a space before and after it, and
    ``owner`` the text that each belongs to. A character n-gram may begin or end with the space around
    a word. A pair of words is hashed by their difference: repetitions of any word share one feature.
    """
    letter = (codes != 32) & ((codes < 9) | (codes > 13))
    chars = np.where(letter, codes, 32).astype(np.uint32)
    rolled, inner = chars[:-1] * np.uint32(16777619) + chars[1:], np.ones(max(len(chars) - 1, 0), bool)
    for n in range(3, max(NGRAMS) + 1):
        rolled = rolled[:-1] * np.uint32(16777619) + chars[n - 1 :]
        inner = inner[:-1] & letter[n - 2 : -1]
        if n in NGRAMS:
            at = np.flatnonzero(inner)
            yield _bucket(rolled[at] + np.uint32(n)), owner[at]
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    if starts.size:
        within = np.arange(len(chars)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(chars)]))))
        words = np.add.reduceat(np.where(letter, chars * _WORD_WEIGHTS[within % 64], 0).astype(np.uint32), starts, dtype=np.uint32)
        of = owner[starts]
        yield _bucket(words), of
        together = of[1:] == of[:-1]
        yield _bucket((words[1:] - words[:-1])[together] + np.uint32(99)), of[1:][together]


def _pieces(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, owner) for ``features``, of bounded size: short texts together, long ones in parts.

    A part ends after a space where there is one in its second half.
    """
    held, size = [], 0

    def joined():
        text = " " + " ".join(part for _, part in held) + " "
        owner = np.repeat([i for i, _ in held], [len(part) + 1 for _, part in held])
        return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), np.append(owner, held[-1][0])

    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = start + _CHARS_AT_ONCE
            if end < len(text):
                end = max(text.rfind(" ", start + _CHARS_AT_ONCE // 2, end) + 1, 0) or end
            held.append((i, text[start:end]))
            size += min(end, len(text)) - start
            start = end
            if size >= _CHARS_AT_ONCE:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, epochs: int = 6, rate: float = 0.3) -> QualityModel:
    """Learn from ``rows``, per text its distinct buckets and their shares, and the 0 or 1 of each.

    Texts are visited in a fixed shuffled order, so equal input gives an equal model. Without both
    classes the model says how often class 1 occurs.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < len(labels):
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), prior)
    rng = np.random.default_rng(0)
    table = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.array([0, prior], np.float32)
    target = np.eye(2, dtype=np.float32)[labels.astype(int)]
    steps = 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, shares = rows[i]
            step = rate * (1 - steps / (epochs * len(rows)))
            steps += 1
            average = shares @ table[buckets]
            scores = np.exp(average @ output + bias - (average @ output + bias).max())
            error = target[i] - scores / scores.sum()
            toward = output @ error
            output += step * np.outer(average, error)
            bias += 0.1 * step * error
            if buckets.size:
                table[buckets] += np.outer(shares * (step / (shares @ shares)), toward)
    return QualityModel((table @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, value in zip(batch.column("label").to_pylist(), batch.column("text"), strict=True):
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for codes, owner in _pieces([value.as_py() or ""]):
                for buckets, _ in features(codes, owner):
                    counts += np.bincount(buckets, minlength=counts.size)
            found = np.flatnonzero(counts)
            shares = (counts[found] / max(counts.sum(), 1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label], pa.int32()), pa.array([found.astype(np.int32)]), pa.array([shares])], ["label", "buckets", "shares"]
            )


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> QualityModel:
    """Fit the classifier on (doc_id, quality) of ``labels`` and the texts of ``docs``.

    At most ``max_rows`` labelled documents are used, those whose hashed ids are smallest. Several
    labels of one document count as their mean; null labels and ties are left out.
    """
    agreed = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.avg("quality").alias("q"))
    chosen = agreed.where("q <> 0.5").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(chosen.select("doc_id", (F.col("q") > 0.5).cast("int").alias("label")), "doc_id")
    rows = texts.select("label", "text").mapInArrow(_counted, "label int, buckets array<int>, shares array<float>").toArrow()
    found = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(rows["buckets"], rows["shares"], strict=True)]
    order = sorted(range(len(found)), key=lambda i: (found[i][0].tobytes(), found[i][1].tobytes()))
    return train([found[i] for i in order], rows["label"].to_numpy()[order])


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with a ``column`` for the probability that the text is of good quality.

    Only the text counts. Null and empty texts have no features and get the score of the bias alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            total, count = np.zeros(len(texts)), np.zeros(len(texts))
            for codes, owner in _pieces(texts):
                for buckets, of in features(codes, owner):
                    total += np.bincount(of, model.contrast[buckets], len(texts))
                    count += np.bincount(of, minlength=len(texts))
            score = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``."""
    return with_quality(docs.select(F.col("doc_id").cast("long"), "text"), model).select("doc_id", "score")


def held_out() -> Column:
    """True for the third of the documents that training never sees, chosen by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted), learned from the labels table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
