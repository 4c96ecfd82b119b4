"""Vectorized word tokenization of text batches, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelcast.llm.arrays import (
    from_binary_array,
    segment_ids,
    segment_sums,
    to_binary_array,
)

# Byte translation table: bytes allowed in a term map to themselves, all others to a space.
_TERM_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NON_ASCII_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts, flattened and dictionary-encoded as vocabulary indices."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        words, lengths = split_words(texts)
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @property
    def owners(self) -> np.ndarray:
        return segment_ids(self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches and processes."""
        return hash_strings(self.vocabulary)[self.ids]

    def of_texts(self, mask: np.ndarray) -> EncodedWords:
        """Return the words of the texts selected by a boolean mask."""
        ids = self.ids[np.repeat(mask, self.lengths)]
        return EncodedWords(self.vocabulary, ids, self.lengths[mask])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), segment_sums(
        is_nonempty, word_lists.value_lengths().to_numpy(), np.int64
    )


def fold(texts: pa.Array) -> pa.Array:
    """Normalize texts into search terms by lowercasing and replacing punctuation with spaces.

    In scripts written without spaces, each character becomes a separate term.
    """
    texts = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    data, lengths = from_binary_array(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    )
    return to_binary_array(_TERM_BYTES[data], lengths).view(pa.string())


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
