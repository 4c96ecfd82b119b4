"""Alignment of two tokenizations of a batch of texts by byte offset."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    segment_sums,
    to_binary_array,
)
from panelcast.llm.tokenizer import ByteTokenizer, PieceTokenizer

AnyTokenizer = ByteTokenizer | PieceTokenizer

# Bit flags for which side has a token ending at a byte offset.
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
# Separator after an id: between ids, between groups, between the A and B sides, or end of text.
_SEPARATORS = (",", ";", "|", "")


class TokenBatch(NamedTuple):
    """Flattened token ids for a batch, with each token's byte width and each text's token count."""

    ids: np.ndarray
    widths: np.ndarray
    lengths: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> TokenBatch:
        """Keep only the tokens of texts selected by `text_mask`; the others get length 0."""
        token_mask = np.repeat(text_mask, self.lengths)
        return TokenBatch(
            self.ids[token_mask], self.widths[token_mask], self.lengths * text_mask
        )


@dataclass(frozen=True)
class TokenAlignment:
    """An alignment between two tokenizations of the same bytes.

    The token boundaries of both sides split the bytes into segments. Each segment is the overlap of
    one A token and one B token, called a *link*. `endings` flags which of a link's tokens end with
    it. A *group* ends where both do.
    """

    a: TokenBatch
    b: TokenBatch
    endings: np.ndarray
    a_closes: np.ndarray
    b_closes: np.ndarray

    @classmethod
    def of(cls, a: TokenBatch, b: TokenBatch) -> TokenAlignment:
        a_ends = np.cumsum(a.widths)
        b_ends = np.cumsum(b.widths)
        flags = np.zeros(a.widths.sum() + 1, np.uint8)
        flags[a_ends] = _A_ENDS
        flags[b_ends] |= _B_ENDS
        return cls(
            a,
            b,
            flags[flags > 0],
            flags[a_ends] == _BOTH_END,
            flags[b_ends] == _BOTH_END,
        )

    @property
    def n_groups(self) -> np.ndarray:
        return segment_sums(self.a_closes, self.a.lengths, np.int64)

    @property
    def n_links(self) -> np.ndarray:
        return self.a.lengths + self.b.lengths - self.n_groups

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token ids of every link, in text order."""
        a_ends = (self.endings & _A_ENDS) > 0
        b_ends = (self.endings & _B_ENDS) > 0
        return (
            self.a.ids[np.cumsum(a_ends) - a_ends],
            self.b.ids[np.cumsum(b_ends) - b_ends],
        )

    def written(self, id_labels: pa.Array) -> pa.Array:
        """Serialize each text's groups as `a1,a2|b1;a3|b2,b3`, using `TokenAligner.id_labels`."""
        group_end_masks = self.a_closes, self.b_closes
        group_sizes = [
            np.diff(np.flatnonzero(mask), prepend=-1) for mask in group_end_masks
        ]
        is_b = np.repeat(
            np.tile([False, True], len(group_sizes[0])),
            np.stack(group_sizes, axis=1).ravel(),
        )
        a_separators = self.a_closes * _SEPARATORS.index("|")
        b_separators = self.b_closes * _SEPARATORS.index(";")
        b_separators[lengths_to_offsets(self.b.lengths)[1:][self.b.lengths > 0] - 1] = (
            _SEPARATORS.index("")
        )
        label_indices = np.empty(len(is_b), np.int32)
        label_indices[~is_b] = self.a.ids * len(_SEPARATORS) + a_separators
        label_indices[is_b] = self.b.ids * len(_SEPARATORS) + b_separators
        data, widths = from_binary_array(id_labels.take(label_indices))
        return to_binary_array(
            data, segment_sums(widths, self.a.lengths + self.b.lengths)
        ).view(pa.string())


class TokenAligner:
    """Aligns the output of two tokenizers. Create one per task, as it holds both vocabularies."""

    def __init__(self, a: AnyTokenizer, b: AnyTokenizer) -> None:
        self._sides = [(tokenizer, tokenizer.spellings()) for tokenizer in (a, b)]
        self.n_ids = max(len(vocab) for _, vocab in self._sides)
        self.id_labels = pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(self.n_ids)
                for sep in _SEPARATORS
            ]
        )

    def align(self, texts: pa.Array) -> TokenAlignment:
        """Align texts. Those that are empty or fail to round-trip on either side get no tokens."""
        prefixed = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, " ")
        is_valid = pc.binary_length(texts).to_numpy() > 0
        strings, token_batches = texts.to_pylist(), []
        for tokenizer, vocab in self._sides:
            ids, lengths = tokenizer.encode_spaced(strings)
            data, widths = from_binary_array(vocab.take(ids))
            decoded = to_binary_array(data, segment_sums(widths, lengths))
            is_valid &= pc.equal(decoded, prefixed).to_numpy(zero_copy_only=False)
            token_batches.append(TokenBatch(ids, widths, lengths))
        return TokenAlignment.of(*(batch.of_texts(is_valid) for batch in token_batches))
