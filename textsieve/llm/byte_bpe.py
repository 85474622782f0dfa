"""Byte-level BPE through SentencePiece, from a file of token ranks.

The model is written directly from the vocabulary. Each token's bytes are
mapped to printable characters, its score is its negative rank, and text is not
normalised. SentencePiece then joins the neighbours that give the
highest-scoring piece first, which is the order in which byte-level BPE merges.
Texts are split by the vocabulary's pattern and each part is encoded by itself.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.word_tokens import WordTokens

# How texts are split before merging, as published with this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[int, int]:
    """A printable character for each byte: its own where Latin-1 has one, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(others)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + np.float32(value).tobytes()
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialised BPE model whose piece ids are the positions in ``tokens``, the lowest rank first.

    One more piece at the end stands for unknown characters, which do not occur.
    """
    characters = byte_characters()
    pieces = [
        _field(1, _field(1, token.decode("latin-1").translate(characters).encode()) + _field(2, float(-rank)))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2))  # model type: BPE
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normalizer


def read_ranks(content: bytes) -> dict[int, bytes]:
    """Tokens by rank, the lowest first, from a rank file: a base-64 token and its rank on each line."""
    lines = [line.split() for line in content.splitlines() if line]
    return dict(sorted((int(rank), base64.b64decode(token)) for token, rank in lines))


class ByteBpe:
    """Encodes texts and decodes ids by the vocabulary of a rank file's content."""

    def __init__(self, ranks: bytes):
        self.tokens = read_ranks(ranks)
        self._ranks = list(self.tokens)
        model = sentencepiece_model(list(self.tokens.values()))
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(PATTERN).findall
        self._characters = byte_characters()
        self._words = WordTokens(self._encode_parts)

    def _encode_parts(self, texts: list[str]) -> Iterator[list[int]]:
        parts = [self._split(text) for text in texts]
        mapped = [p.encode("utf-8", "replace").decode("latin-1").translate(self._characters) for of in parts for p in of]
        found = iter(self._processor.encode(mapped, num_threads=1) if mapped else [])
        return ([self._ranks[i] for ids in islice(found, len(of)) for i in ids] for of in parts)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each whole text; none for an empty or null text."""
        return (np.frombuffer(ids, np.int32) for ids in self._words.text_ids(texts))

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the text that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(texts: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each text, and ``decoded``, the bytes they decode to.

    Null texts count as empty. Existing columns of those names are replaced;
    every row stays.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks)
    carried = [c for c in texts.columns if c not in ("ids", "decoded")]
    rows = texts.select(*carried, texts[text].alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for batch in batches:
            ids = list(bpe.encode(batch.column("_text").to_pylist()))
            columns = [pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in carried], *columns], names=[*carried, "ids", "decoded"])

    schema = rows.drop("_text").withColumns({"ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("binary")}).schema
    return rows.mapInArrow(encode, schema)
