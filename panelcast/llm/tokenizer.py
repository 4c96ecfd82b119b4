"""Tokenizers for Spark tasks: byte-level BPE from a `tokenizers` file, and SentencePiece models."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
DEFAULT_PIECE_FILE = "piece_bpe_32k.model"

# The split regex of the ByteLevel pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_LONG_WHITESPACE_LENGTH = 100_000
# SentencePiece's whitespace marker.
_PIECE_SPACE = "\u2581"


class ByteTokenizer:
    """Byte-level BPE tokenizer whose ids match `tokenizers` with `add_special_tokens=False`.

    Merges are applied by tiktoken, which is about six times faster on the same vocabulary. The
    file is read on the driver and broadcast to executors; the broadcast scales with the vocabulary.
    `path` defaults to `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory.
    """

    def __init__(self, spark: SparkSession, path: str | Path | None = None) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        config_json = path.read_text(encoding="utf-8")
        config = json.loads(config_json)
        is_byte_level = (
            _BYTE_LEVEL_PRE_TOKENIZER.items() <= (config["pre_tokenizer"] or {}).items()
        )
        if (
            config["model"]["type"] != "BPE"
            or config["normalizer"]
            or not is_byte_level
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _build_byte_alphabet()
        ranks = {
            token.translate(alphabet).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        vocab = {
            **ranks,
            **{token.encode(): token_id for token, token_id in special_tokens.items()},
        }
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.uint16)
        self.token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        encoding = tiktoken.Encoding(
            path.name,
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._engine = spark.sparkContext.broadcast(encoding)
        self._source = spark.sparkContext.broadcast(config_json)
        self._special = frozenset(special_tokens)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts without truncation. Return flattened token ids and per-text token counts."""
        return _flatten_token_ids(
            [self._encode_one(text, self._special) for text in texts]
        )

    def encode_spaced(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but add a prefix space and treat special tokens as plain text."""
        return _flatten_token_ids(
            [self._encode_one(f" {text}", frozenset()) for text in texts]
        )

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        return pa.array(
            self._engine.value.decode_tokens_bytes(range(len(self.token_bytes)))
        )

    def _encode_one(self, text: str, allowed_special: frozenset[str]) -> np.ndarray:
        if len(text) >= _LONG_WHITESPACE_LENGTH and re.search(
            rf"(?<!\s)\s{{{_LONG_WHITESPACE_LENGTH}}}", text
        ):
            fallback_tokenizer = Tokenizer.from_str(self._source.value)
            fallback_tokenizer.encode_special_tokens = not allowed_special
            return np.array(
                fallback_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        encoding = self._engine.value
        return encoding.encode_to_numpy(
            text, allowed_special=allowed_special, disallowed_special=()
        )


class PieceTokenizer:
    """Tokenizer for a SentencePiece model that adds its own prefix space to each text.

    `path` defaults to `piece_bpe_32k.model` in the `TOKENIZER_DIR` directory.
    """

    def __init__(self, spark: SparkSession, path: str | Path | None = None) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_FILE))
        self._model = spark.sparkContext.broadcast(path.read_bytes())

    @functools.cached_property
    def _engine(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.value)

    def encode_spaced(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts with a prefix space. Return flattened ids and per-text token counts."""
        return _flatten_token_ids(
            [self._engine.encode_as_numpy(text).astype(np.uint32) for text in texts]
        )

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        return pa.array(
            map(self._spelling, range(self._engine.vocab_size())), pa.binary()
        )

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._engine.id_to_piece(piece_id)
        if self._engine.is_byte(piece_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_PIECE_SPACE, " ").encode()


def _flatten_token_ids(encoded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(ids) for ids in encoded], np.int64)
    return np.concatenate([np.empty(0, np.uint32), *encoded]), lengths


def _build_byte_alphabet() -> dict[int, int]:
    """Build a translation table from byte-level vocabulary characters back to bytes.

    Printable bytes represent themselves; the others are stored as code points from 256 upward.
    """
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable)}
