"""Byte-level BPE encoding and decoding of whole texts.

A vocabulary of byte strings and ranks is turned straight into a sentencepiece BPE model: every
byte becomes one character, every entry one piece whose score is its negative rank, and the
normaliser leaves text alone. Merging by highest score is then merging by lowest rank. Texts are cut
by a split pattern first, and each cut is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.tables import read_table

#: How texts are cut before merging, as published with the byte-level BPE vocabularies of this format.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern sees it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No match of the split pattern crosses the end of one of these stretches, and each is cut alike in
#: every context: a word with the space before it, or white space.
STRETCHES = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: A task remembers the ids of so many different stretches before it starts afresh; this bounds its memory.
REMEMBERED_STRETCHES = 300_000
#: Texts are encoded in blocks of about so many characters.
BLOCK_CHARACTERS = 2_000_000
#: Documents whose ids a task holds at once.
BATCH = 1_000
#: Byte b is written as the character with this code point plus b: none of them is white space.
FIRST_CHARACTER = 0x100

TO_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}


def read_vocabulary(path: str) -> list[bytes]:
    """Byte strings by rank from a file of lines ``base64 rank``; ranks must run from 0 without a gap."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} do not run from 0 to {len(ranks) - 1}")
    return [ranks[rank] for rank in range(len(ranks))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _piece(text: str, score: float, kind: int) -> bytes:
    return _message(1, _message(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """The serialised sentencepiece BPE model of a vocabulary; piece ids equal ranks.

    The format asks for one unknown piece, which takes the id after the last rank. It is never
    produced, since every single byte is in a byte-level vocabulary.
    """
    if missing := [b for b in range(256) if bytes([b]) not in set(vocabulary)]:
        raise ValueError(f"not a byte-level vocabulary: it lacks the bytes {missing[:5]}")
    normal, unknown, bpe = 1, 2, 2
    pieces = [_piece(entry.decode("latin-1").translate(TO_CHARACTERS), -rank, normal)
              for rank, entry in enumerate(vocabulary)]
    pieces.append(_piece("<unk>", 0, unknown))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(vocabulary))
    trainer += b"".join(_varint(field << 3) + b"\xff" * 9 + b"\x01" for field in (41, 42, 43))  # no other special ids: -1
    normalizer = _message(1, b"identity") + b"".join(_number(field, 0) for field in (3, 4, 5))
    return b"".join(pieces) + _message(2, trainer) + _message(3, normalizer)


class Encoder:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cuts = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def learn(self, stretches: list[str]) -> None:
        """Encode each match of the split pattern by itself and remember the ids of the stretches."""
        cuts = [self.cuts.findall(stretch) for stretch in stretches]
        different = list({cut for own in cuts for cut in own})
        characters = [cut.encode().decode("latin-1").translate(TO_CHARACTERS) for cut in different]
        ids = dict(zip(different, self.pieces.encode(characters, num_threads=1)))
        for stretch, own in zip(stretches, cuts):
            packed = [i for cut in own for i in ids[cut]]
            self.known[stretch] = struct.pack(f"<{len(packed)}I", *packed)

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        block: list[list[str]] = []
        size = 0
        for text in texts:
            block.append(STRETCHES.findall(text))
            size += len(text)
            if size > BLOCK_CHARACTERS:
                out += self._encode_block(block)
                block, size = [], 0
        return out + self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> list[bytes]:
        different = set().union(*block)
        if len(self.known) + len(different) > REMEMBERED_STRETCHES:
            self.known = {}
        if new := [stretch for stretch in different if stretch not in self.known]:
            self.learn(new)
        known = self.known.__getitem__
        return [b"".join(map(known, stretches)) for stretches in block]


def _packed_lengths(packed: list[bytes]) -> pa.Array:
    return pa.array([len(ids) // 4 for ids in packed], pa.int64())


def _decode(packed: bytes, vocabulary: list[bytes]) -> bytes:
    return b"".join(map(vocabulary.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_texts(docs: DataFrame, vocabulary: list[bytes], *, key: str = "doc_id", text: str = "text",
                 decoded: bool = False) -> DataFrame:
    """One row per input row: the key, ``n_tokens`` and ``token_ids`` (packed little-endian uint32).

    With ``decoded``, also the bytes that the ids give again, worked out by the same task. A null text counts as
    empty and has no ids; special tokens are ordinary text. Repeated rows stay. Columns other than the key and
    the text are ignored, so their names can't clash. The work is one narrow pass; the model goes along with
    the tasks and is bounded by the vocabulary.
    """
    model = sentencepiece_model(vocabulary)
    names = ["key", "n_tokens", "token_ids", "decoded"][:3 + decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for whole in batches:
            for start in range(0, len(whole), BATCH):
                batch = whole.slice(start, BATCH)
                ids = encoder.encode([value or "" for value in batch.column(1).to_pylist()])
                columns = [batch.column(0), _packed_lengths(ids), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array([_decode(own, vocabulary) for own in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"key {kind}, n_tokens long, token_ids binary" + ", decoded binary" * decoded)
            .withColumnRenamed("key", key))


def decode_ids(encoded: DataFrame, vocabulary: list[bytes], *, key: str = "doc_id",
               ids: str = "token_ids") -> DataFrame:
    """The inverse of :func:`encode_texts` for stored ids: ``decoded`` holds each row's bytes; null ids give none.

    Returns the key, ``n_tokens``, ``token_ids`` and ``decoded``.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [own or b"" for own in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _packed_lengths(packed), batch.column(1),
                 pa.array([_decode(own, vocabulary) for own in packed], pa.binary())],
                ["key", "n_tokens", "token_ids", "decoded"])

    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("token_ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(decode, f"key {kind}, n_tokens long, token_ids binary, decoded binary")
            .withColumnRenamed("key", key))


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token ids: ``doc_id``, ``n_tokens``, ``token_ids`` and ``text``, decoded from the ids."""
    vocabulary = read_vocabulary(vocabulary_path())
    return encode_texts(docs, vocabulary, decoded=True).select(
        "doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text"))


def encoded_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and the digests of ids and bytes."""
    vocabulary = read_vocabulary(vocabulary_path())
    return encode_texts(read_table(spark, folder, "documents"), vocabulary, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
