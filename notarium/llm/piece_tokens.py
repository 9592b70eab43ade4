"""Encode and decode texts with a SentencePiece model on the multithreaded tokenizers library.

The model file's protobuf is parsed once on the driver: its normaliser, the metaspace marker for spaces,
the pieces' scores (as unigram scores, or as merge ranks for a BPE model) and byte fallback are rebuilt
as a tokenizers pipeline, which tasks apply to batches of texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARK = "▁"
WORDS = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")
UNIGRAM, BPE = 1, 2
_CHARS_AT_ONCE = 1 << 19


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every split of a piece into two pieces, the best-scored pieces first."""
    pairs = []
    for piece, score in scores.items():
        splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
        pairs += [(-score, left, right) for left, right in splits if left in scores and right in scores]
    return [(left, right) for _, left, right in sorted(pairs, key=lambda pair: pair[0])]


def rebuild(model: bytes) -> Tokenizer:
    """A tokenizers pipeline that encodes like the SentencePiece model in ``model``."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    trainer, normalizer = proto.trainer_spec, proto.normalizer_spec
    if trainer.treat_whitespace_as_suffix:
        raise ValueError("models that mark spaces at the end of a word are not supported")
    pieces = [(piece.piece, piece.score) for piece in proto.pieces]
    unknown = next(i for i, piece in enumerate(proto.pieces) if piece.type == piece.UNKNOWN)
    if trainer.model_type == UNIGRAM:
        built = Tokenizer(models.Unigram(pieces, unk_id=unknown, byte_fallback=trainer.byte_fallback))
    elif trainer.model_type == BPE:
        ordinary = {p.piece: p.score for p in proto.pieces if p.type in (p.NORMAL, p.USER_DEFINED)}
        built = Tokenizer(models.BPE(
            {piece: i for i, (piece, _) in enumerate(pieces)}, _merges(ordinary),
            unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=trainer.byte_fallback,
        ))
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = []
    if normalizer.precompiled_charsmap:
        steps.append(normalizers.Precompiled(normalizer.precompiled_charsmap))
    if normalizer.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if normalizer.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARK)])
    if not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece, _ in pieces):
        # No piece spans the start of a word, so words can be encoded one by one.
        built.pre_tokenizer = pre_tokenizers.Split(Regex(WORDS.pattern), "isolated")
    built.decoder = decoders.Sequence([decoders.Replace(SPACE_MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return built


class Encoder:
    """Encodes texts with the rebuilt pipeline and checks its ids against the SentencePiece library.

    Where no piece of the model spans the start of a word, the distinct words of a batch are encoded once
    and the texts put together from them; otherwise texts are encoded whole.
    """

    def __init__(self, model: bytes, remembered: int = 100_000):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        self.only_marks = proto.add_dummy_prefix and not (proto.precompiled_charsmap or proto.remove_extra_whitespaces)
        self.normalizer = (built := rebuild(model)).normalizer
        self.by_word = built.pre_tokenizer is not None
        built.normalizer = normalizers.Sequence([])
        self.fast, self.plain = built, SentencePieceProcessor(model_proto=model)
        self.remembered, self.known, self.wrong = remembered, {}, set()

    def _marked(self, text: str) -> str:
        if self.only_marks:
            return (" " + text).replace(" ", SPACE_MARK)
        return self.normalizer.normalize_str(text)

    def _expected(self, units: list[str]) -> list[list[int]]:
        return self.plain.encode([unit.replace(SPACE_MARK, " ").removeprefix(" ") for unit in units], num_threads=1)

    def _learn(self, units: list[str]) -> None:
        """Encode new units, many words to a text, as a text costs more than a word."""
        words = [unit for unit in units if unit.strip(SPACE_MARK)] if self.by_word else []
        groups = [words[i : i + 200] for i in range(0, len(words), 200)]
        groups += [[unit] for unit in units if not (self.by_word and unit.strip(SPACE_MARK))]
        texts = ["".join(group) for group in groups]
        expected = self._expected(texts)
        for group, one, other in zip(groups, self.fast.encode_batch(texts, add_special_tokens=False), expected, strict=True):
            ids = np.array(one.ids, np.int32)
            cuts = np.searchsorted(np.array(one.word_ids), np.arange(1, len(group))) if len(group) > 1 else []
            self.known.update(zip(group, [part.tobytes() for part in np.split(ids, cuts)], strict=True))
            if one.ids != other and group != [SPACE_MARK]:
                alone = self._expected(group)
                self.wrong.update(u for u, e in zip(group, alone, strict=True) if self.known[u] != np.array(e, np.int32).tobytes())

    def __call__(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Per text its ids as packed 32-bit numbers, and whether the SentencePiece library agrees."""
        marked = [self._marked(text) if text else "" for text in texts]
        units = [WORDS.findall(text) if self.by_word else [text] * bool(text) for text in marked]
        if len(self.known) > self.remembered:
            self.known, self.wrong = {}, set()
        if new := list(set(chain.from_iterable(units)).difference(self.known)):
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, own)) for own in units], [self.wrong.isdisjoint(own) for own in units]


class Decoder:
    """Puts texts together from the bytes that each id of a SentencePiece model stands for."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        says = lambda piece: bytes([int(piece.piece[3:-1], 16)]) if piece.type == piece.BYTE else piece.piece.replace(SPACE_MARK, " ").encode()
        self.pieces = pa.array([says(piece) for piece in proto.pieces], pa.binary())
        self.prefix = b" " if proto.normalizer_spec.add_dummy_prefix else b""

    def __call__(self, tokens: pa.ListArray) -> list[str | None]:
        """The text of each list of ids, null for null; bytes that are no UTF-8 become replacement characters."""
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0))), pa.int32()), self.pieces.take(tokens.flatten()))
        texts = pc.binary_join(ids, b"").to_pylist()
        return [text.removeprefix(self.prefix).decode("utf-8", "replace") if valid else None for text, valid in zip(texts, tokens.is_valid().to_pylist(), strict=True)]


def encode_texts(docs: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """Encode every text and decode it again, a row per row of ``docs``.

    Returns (doc_id, tokens, n_tokens, verified, decoded_sha256, restored). ``verified`` says whether the
    SentencePiece library gives the same ids, ``decoded_sha256`` is the digest of the text that the ids stand
    for, and ``restored`` says whether that is the text given. Null and empty texts have no tokens. Each task
    encodes with ``threads`` threads; every thread keeps memory of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        encode, decode = Encoder(model), Decoder(model)
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, size = [], 0
                while start + len(texts) < batch.num_rows and size < _CHARS_AT_ONCE:
                    texts.append(batch.column("text")[start + len(texts)].as_py() or "")
                    size += len(texts[-1])
                ids, verified = encode(texts)
                lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                flat = np.frombuffer(b"".join(ids), np.int32)
                offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
                tokens = pa.ListArray.from_arrays(offsets, pa.array(flat))
                decoded = decode(tokens)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), tokens, pa.array(lengths), pa.array(verified),
                     pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded]),
                     pa.array([text == given for text, given in zip(decoded, texts, strict=True)])],
                    ["doc_id", "tokens", "n_tokens", "verified", "decoded_sha256", "restored"],
                )
                start += len(texts)

    schema = "doc_id long, tokens array<int>, n_tokens long, verified boolean, decoded_sha256 string, restored boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from (doc_id, tokens): the texts that the ids stand for, null tokens as null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = Decoder(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(decode(batch.column("tokens")), pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "tokens").mapInArrow(run, "doc_id long, text string")


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they give its text back."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model())
