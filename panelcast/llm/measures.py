"""Count-based text metrics, computed lazily and cached."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import (
    from_binary_array,
    group_pairs,
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_lengths,
    segment_sums,
)
from panelcast.llm.words import EncodedWords, split_words

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 3


class TextMetrics:
    """Metrics for a batch of texts. `batch[name]` returns `METRICS[name]` for each text."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self._known: dict[str, np.ndarray] = {}
        self._words: EncodedWords | None = None

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = METRICS[name](self).astype(np.int64)
        return self._known[name]

    @property
    def words(self) -> EncodedWords:
        if self._words is None:
            self._words = EncodedWords.of(self.texts)
        return self._words

    def where(self, mask: np.ndarray) -> TextMetrics:
        """Filter the texts with a boolean mask, preserving their cached metrics and words."""
        subset = TextMetrics(self.texts.filter(mask))
        subset._known = {name: values[mask] for name, values in self._known.items()}
        subset._words = self._words and self._words.of_texts(mask)
        return subset


class TimedTextMetrics(TextMetrics):
    """Text metrics that record each step's CPU time in `seconds`, excluding nested steps."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        self.seconds: dict[str, float] = defaultdict(float)

    def __getitem__(self, name: str) -> np.ndarray:
        with self.timing(name):
            return super().__getitem__(name)

    @property
    def words(self) -> EncodedWords:
        with self.timing("words"):
            return super().words

    @contextmanager
    def timing(self, step: str) -> Iterator[None]:
        start = self._unbooked_seconds()
        yield
        self.seconds[step] += max(self._unbooked_seconds() - start, 0.0)

    def _unbooked_seconds(self) -> float:
        return time.process_time() - sum(self.seconds.values())


def _count_bytes(batch: TextMetrics, target_bytes: bytes) -> np.ndarray:
    data, lengths = from_binary_array(batch.texts)
    return segment_sums(
        np.isin(np.arange(256), list(target_bytes))[data], lengths, np.int64
    )


def _count_characters(
    batch: TextMetrics, predicate: Callable[[str], bool]
) -> np.ndarray:
    joined = from_binary_array(batch.texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    is_match = np.bincount(code_points) > 0
    is_match[is_match] = [
        predicate(chr(code_point)) for code_point in np.flatnonzero(is_match)
    ]
    return segment_sums(is_match[code_points], batch["n_chars"], np.int64)


def _non_blank_lines(batch: TextMetrics) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines and the index of the text each one belongs to."""
    lines = pc.split_pattern(batch.texts, "\n")
    trimmed = pc.ascii_ltrim_whitespace(lines.flatten())
    non_blank = pc.binary_length(trimmed).to_numpy() > 0
    return (
        lines.flatten().filter(non_blank),
        segment_ids(lines.value_lengths().to_numpy())[non_blank],
    )


def _count_duplicate_lines(batch: TextMetrics) -> np.ndarray:
    lines, text_ids = _non_blank_lines(batch)
    first_indices, _ = group_pairs(
        text_ids, pc.dictionary_encode(lines).indices.to_numpy()
    )
    return np.bincount(np.delete(text_ids, first_indices), minlength=len(batch))


def _count_repeated_words(batch: TextMetrics) -> np.ndarray:
    words = batch.words
    text_ids = words.owners
    starts = np.flatnonzero(concat_ranges(0, words.lengths) >= REPEAT_WINDOW - 1) - (
        REPEAT_WINDOW - 1
    )
    ngram_ids = text_ids[starts]
    for offset in range(REPEAT_WINDOW):
        _, ngram_ids = group_pairs(ngram_ids, words.ids[starts + offset])
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.lengths, np.int64)


def _word_frequencies(batch: TextMetrics) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, word) pair."""
    pairs = np.sort((batch.words.owners << 32) | batch.words.ids)
    is_run_start = run_start_mask(pairs)
    return pairs[is_run_start] >> 32, run_lengths(is_run_start)


def _top_word_count(batch: TextMetrics) -> np.ndarray:
    max_counts = np.zeros(len(batch), np.int64)
    np.maximum.at(max_counts, *_word_frequencies(batch))
    return max_counts


def _count_short_words(batch: TextMetrics) -> np.ndarray:
    is_short = pc.utf8_length(batch.words.vocabulary).to_numpy() <= 3
    return segment_sums(is_short[batch.words.ids], batch.words.lengths, np.int64)


METRICS: dict[str, Callable[[TextMetrics], np.ndarray]] = {
    "n_chars": lambda batch: pc.utf8_length(batch.texts).to_numpy(),
    # Words are delimited by ASCII whitespace.
    "n_words": lambda batch: split_words(batch.texts)[1],
    "word_chars": lambda batch: batch["n_chars"] - _count_bytes(batch, WHITE_SPACE),
    "n_symbols": lambda batch: _count_bytes(batch, SYMBOLS),
    "n_stops": lambda batch: _count_bytes(batch, b".,;:"),
    "n_exclamations": lambda batch: _count_bytes(batch, b"!?"),
    "n_digits": lambda batch: _count_bytes(batch, b"0123456789"),
    "n_letters": lambda batch: _count_characters(batch, str.isalpha),
    "n_capitals": lambda batch: _count_characters(batch, str.isupper),
    # Lines are split on \n, ignoring blank ones. Duplicate counts exclude the first occurrence.
    "n_lines": lambda batch: np.bincount(
        _non_blank_lines(batch)[1], minlength=len(batch)
    ),
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a trigram that repeats within the text, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
    "n_word_kinds": lambda batch: np.bincount(
        _word_frequencies(batch)[0], minlength=len(batch)
    ),
    "n_top_word": _top_word_count,
    "n_short_words": _count_short_words,
}
