"""Executor-side tasks for `language_model`, each run on one document block or model shard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from panelcast.llm.arrays import (
    group,
    group_pairs,
    group_rows,
    hash_rows,
    mix64,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from panelcast.llm.frames import coalesce_batches, iter_text_slices
from panelcast.llm.messages import (
    align_replies,
    pack,
    build_replies,
    build_requests,
    unpack,
)
from panelcast.llm.trie import (
    PROBABILITY_CODEBOOK,
    ZERO_CODE,
    find_leaves,
    load_parts,
    quantise,
    encode_trie_levels,
    write_parts,
)
from panelcast.llm.words import EncodedWords, hash_strings

BLOCK_BYTES = 6 << 20
UNIGRAM_SMOOTHING = 0.1


@dataclass(frozen=True)
class NgramModel:
    """Storage location and global parameters of a sharded n-gram model."""

    folder: str
    order: int
    shards: int
    n_tokens: int = 0
    n_words: int = 0
    lane_size: int = 20_000
    mass_scale: float = 6.0
    mass_power: float = 0.8

    def file(self, length: int, shard: int) -> str:
        return f"{self.folder}/{length}-grams/shard-{shard:07d}.arrow"

    def unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        total = self.n_tokens + UNIGRAM_SMOOTHING * (self.n_words + 1)
        return (counts + UNIGRAM_SMOOTHING) / total

    def denominators(self, context_counts: np.ndarray) -> np.ndarray:
        return (
            context_counts
            + self.mass_scale * np.maximum(context_counts, 1) ** self.mass_power
        )

    def backoffs(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight for the next lower order, which is 1 for an unseen context."""
        return 1 - context_counts / self.denominators(context_counts)

    def lane_bits(self, context_counts: np.ndarray) -> np.ndarray:
        """Return log2 of the number of salt buckets that each context's n-grams are spread over."""
        return np.frexp(context_counts // self.lane_size)[1].astype(np.uint8)


def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition into blocks, each with a local vocabulary and its training counts."""
    chunks = (
        batch[span]
        for batch in batches
        for span in iter_text_slices(batch["text"], 1 << 20)
    )
    for block_index, rows in enumerate(
        coalesce_batches(chunks, BLOCK_BYTES, lambda chunk: chunk.nbytes)
    ):
        words = EncodedWords.of(pc.ascii_lower(rows["text"]).combine_chunks())
        # The end-of-document token has id 0 and hash 0.
        tokens = np.insert(words.ids + 1, np.cumsum(words.lengths), 0)
        lengths = words.lengths + 1
        hashes = np.append(
            0, (hash_strings(words.vocabulary) >> np.uint64(1)).astype(np.int64)
        )
        is_training = rows["learns"].to_numpy()
        counts = np.bincount(
            tokens[np.repeat(is_training, lengths)], minlength=len(hashes)
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "keys": to_list_array(rows["key"].combine_chunks(), [len(rows)]),
                "lengths": _pack_single_message(lengths, is_training),
                "tokens": _pack_single_message(tokens),
                "words": _pack_single_message(hashes, counts),
                "n_tokens": [len(tokens)],
            }
        )


def send_words(
    block: pa.Table, inboxes: Sequence[pa.Table], model: NgramModel
) -> pa.Table:
    (hashes, counts), _ = unpack(block["words"], 2)
    return build_requests(
        block["block"][0].as_py(), hashes % model.shards, [hashes, counts]
    )


def build_vocabulary(inbox: pa.Table, model: NgramModel) -> pa.Table:
    """Write a shard's vocabulary. Frequent words get small ids; 0 is reserved for unknown words."""
    (hashes, counts), _ = unpack(inbox["records"], 2)
    words, inverse = np.unique(hashes[counts > 0], return_inverse=True)
    totals = np.bincount(inverse, counts[counts > 0]).astype("<i8")
    ids = np.empty(len(words), "<i8")
    shard = _get_shard_id(inbox)
    ids[np.argsort(-totals, kind="stable")] = (
        np.arange(len(words)) * model.shards + shard + 1
    )
    columns = {"hashes": words.astype("<i8"), "ids": ids, "counts": totals}
    write_parts(
        model.file(1, shard),
        {name: column.tobytes() for name, column in columns.items()},
    )
    return look_up_words(inbox, model)


def look_up_words(inbox: pa.Table, model: NgramModel) -> pa.Table:
    """Reply with each word's id, its count and whether the sender is the first block to use it."""
    inbox = inbox.sort_by("sender")
    (hashes, _), lengths = unpack(inbox["records"], 2)
    parts = load_parts(model.file(1, _get_shard_id(inbox)))
    words, ids, counts = (
        np.frombuffer(parts[name], "<i8") for name in ("hashes", "ids", "counts")
    )
    indices = np.searchsorted(words, hashes)
    indices[np.append(words, -1)[indices] != hashes] = len(words)
    is_first = np.zeros(len(hashes), bool)
    is_first[group(indices)[0]] = True
    ids_and_counts = [np.append(column, 0)[indices] for column in (ids, counts)]
    return build_replies(
        inbox, lengths, [*ids_and_counts, is_first & (indices < len(words))]
    )


def renumber(
    block: pa.Table, inboxes: Sequence[pa.Table], model: NgramModel
) -> pa.Table:
    """Re-encode a block with global vocabulary ids, storing word counts in ascending id order."""
    (hashes, training_counts), _ = unpack(block["words"], 2)
    (tokens,), _ = unpack(block["tokens"], 1)
    ids, counts, is_new = align_replies(inboxes[0], hashes % model.shards, 3)
    return pa.table(
        {
            **{name: block[name] for name in ("block", "keys", "lengths")},
            "tokens": _pack_single_message(ids[tokens]),
            "counts": _pack_single_message(counts[group(ids)[0]]),
            "n_learnt": [training_counts.sum()],
            "n_new_words": [is_new.sum()],
        }
    )


class _BlockNgrams:
    """A block's distinct n-grams and their shard assignments, extended one order at a time.

    `ends` holds the end position of each occurrence, `kinds` maps each occurrence to its distinct
    n-gram, and `columns` holds the word ids of the distinct n-grams. Each document is preceded by
    an end token, and no n-gram extends back past it.
    """

    def __init__(self, block: pa.Table, model: NgramModel) -> None:
        self.sender = block["block"][0].as_py()
        self._model = model
        (self.lengths, self.learns), _ = unpack(block["lengths"], 2)
        (self._tokens,), _ = unpack(block["tokens"], 1)
        (self.word_counts,), _ = unpack(block["counts"], 1)
        first_indices, self._words = group(self._tokens)
        self.ends, self.kinds = np.arange(len(self._tokens)), self._words
        self.columns = [self._tokens[first_indices]]

    def lengthen(self, salt_bits: np.ndarray) -> np.ndarray:
        """Advance one order and return each new n-gram's context index in the previous order."""
        ngram_id_at = np.zeros(len(self._tokens), np.int64)
        ngram_id_at[self.ends] = self.kinds
        # The block ends with an end token, so index -1 wraps to the first document's context.
        self.ends = np.flatnonzero(
            concat_ranges(0, self.lengths) >= len(self.columns) - 1
        )
        prefix_ids = ngram_id_at[self.ends - 1]
        first_indices, self.kinds = group_pairs(prefix_ids, self._words[self.ends])
        contexts = prefix_ids[first_indices]
        last_words = self._tokens[self.ends[first_indices]]

        salts = (
            mix64(last_words)
            & ((np.uint64(1) << salt_bits.astype(np.uint64)) - 1)[contexts]
        )
        shard_hashes = mix64(hash_rows(*self.columns)[contexts] + salts)
        self.shards = (shard_hashes % np.uint64(self._model.shards)).astype(np.int64)
        self.columns = [*(column[contexts] for column in self.columns), last_words]
        return contexts


def send_counts(
    block: pa.Table, inboxes: Sequence[pa.Table], model: NgramModel, length: int
) -> pa.Table:
    """Send each training n-gram with its block-local count and its context's global count."""
    ngrams = _BlockNgrams(block, model)
    is_training, totals = (
        np.repeat(ngrams.learns > 0, ngrams.lengths),
        ngrams.word_counts,
    )
    for step in range(length - 1):
        context_totals = totals[ngrams.lengthen(model.lane_bits(totals))]
        totals = np.bincount(
            ngrams.kinds[is_training[ngrams.ends]], minlength=len(context_totals)
        )
        seen = np.flatnonzero(totals)
        if step < len(inboxes):
            (totals[seen],) = align_replies(inboxes[step], ngrams.shards[seen], 1)
    records = [column[seen] for column in (*ngrams.columns, totals, context_totals)]
    return build_requests(ngrams.sender, ngrams.shards[seen], records)


def build_trie(inbox: pa.Table, model: NgramModel, length: int) -> pa.Table:
    """Write a shard's n-gram trie. Below the highest order, reply with the global counts."""
    (*columns, counts, context_totals), lengths = unpack(inbox["records"], length + 2)
    first_indices, inverse = group_rows(*columns)
    totals = np.bincount(inverse, counts).astype(np.int64)
    values = {
        "probability": quantise(
            totals / model.denominators(context_totals[first_indices])
        )
    }
    if length < model.order:
        values |= {
            "backoff": quantise(model.backoffs(totals)),
            "lanes": model.lane_bits(totals),
        }
    levels = encode_trie_levels([column[first_indices] for column in columns])
    parts = levels | {name: codes.tobytes() for name, codes in values.items()}
    write_parts(model.file(length, _get_shard_id(inbox)), parts)
    return (
        build_replies(inbox, lengths, [totals[inverse]])
        if length < model.order
        else inbox[:0]
    )


def look_up_ngrams(inbox: pa.Table, model: NgramModel, length: int) -> pa.Table:
    """Reply with the codes stored at each n-gram's trie leaf, or with defaults if it is unseen."""
    columns, lengths = unpack(inbox["records"], length)
    first_indices, inverse = group_rows(*columns)
    parts = load_parts(model.file(length, _get_shard_id(inbox)))
    leaves = find_leaves(parts, [column[first_indices] for column in columns])
    codes = []
    for name, default in (("probability", ZERO_CODE), ("backoff", 0), ("lanes", 0)):
        if name in parts:
            values = np.full(len(leaves), default, np.uint8)
            values[leaves >= 0] = np.frombuffer(parts[name], np.uint8)[
                leaves[leaves >= 0]
            ]
            codes.append(values[inverse])
    return build_replies(inbox, lengths, codes)


def send_queries(
    block: pa.Table, inboxes: Sequence[pa.Table], model: NgramModel, length: int
) -> pa.Table:
    ngrams = _BlockNgrams(block, model)
    ngrams.lengthen(model.lane_bits(ngrams.word_counts))
    for inbox in inboxes[: length - 2]:
        ngrams.lengthen(align_replies(inbox, ngrams.shards, 3)[2])
    return build_requests(ngrams.sender, ngrams.shards, ngrams.columns)


def score_block(
    block: pa.Table, inboxes: Sequence[pa.Table], model: NgramModel
) -> pa.Table:
    """Interpolate probabilities across all orders and sum the log probabilities per document."""
    ngrams = _BlockNgrams(block, model)
    counts = ngrams.word_counts
    lengths = ngrams.lengths
    probabilities = model.unigram_probabilities(counts)[ngrams.kinds]
    scores = {
        "key": pc.list_flatten(block["keys"]),
        "n_tokens": lengths,
        "n_known": segment_sums((counts > 0)[ngrams.kinds], lengths, np.int64),
        "unigram_score": segment_sums(np.log10(probabilities), lengths),
    }
    backoffs = model.backoffs(counts)
    salt_bits = model.lane_bits(counts)
    for length, inbox in enumerate(inboxes, start=2):
        weights = backoffs[ngrams.lengthen(salt_bits)]
        prob_codes, *context_codes = align_replies(
            inbox, ngrams.shards, 3 if length < model.order else 1
        )
        probabilities[ngrams.ends] *= weights[ngrams.kinds]
        probabilities[ngrams.ends] += PROBABILITY_CODEBOOK[prob_codes][ngrams.kinds]
        if context_codes:
            backoffs = PROBABILITY_CODEBOOK[context_codes[0]]
            salt_bits = context_codes[1]
    return pa.table({**scores, "score": segment_sums(np.log10(probabilities), lengths)})


def _pack_single_message(*columns: np.ndarray) -> pa.Array:
    return pack(columns, [len(columns[0])])


def _get_shard_id(inbox: pa.Table) -> int:
    return inbox["recipient"][0].as_py()
