"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and every passage of every document is a query. Passages
overlap by half, and items are indexed in segments no longer than that half, so a copied segment is
always fully contained in some passage. Each retrieved item is then verified in the task that reads
the document, by comparing its question and its answer separately with the document's word n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from panelcast.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_list_array,
    window_hashes,
)
from panelcast.llm.bm25 import Bm25Index, CollectionStats
from panelcast.llm.frames import (
    store,
    text_or_empty,
    compute_text_struct,
    with_struct_fields,
)
from panelcast.llm.trie import load_parts, write_parts
from panelcast.llm.words import EncodedWords, fold
from panelcast.sources.files import HadoopFolder
from panelcast.sources.scratch import new_scratch_path

MAX_INDEX_BYTES = 8 << 20


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a document leaks a benchmark item.

    A passage retrieves a segment if it reaches `min_score` of the segment's BM25 self-score. A field
    matches if at least `min_overlap` of its words are covered by n-grams shared with the document.
    An item leaks if both fields match, or if one matches and is long enough to rule out coincidence
    (`telling_question_words` or `telling_answer_words`).
    """

    segment_words: int = 32
    min_score: float = 0.55
    ngram: int = 4
    min_overlap: float = 0.6
    telling_question_words: int = 8
    telling_answer_words: int = 13


def parse_benchmark_items(
    benchmark_df: DataFrame, *, key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Parse single-text benchmark items into (item_id, question, answer) rows.

    The answer follows the "Answer:" marker or, failing that, the last question mark. A text with
    neither is treated as a completion task, whose answer is the last quarter of its words.
    """
    full_text = trim(text_or_empty(text))
    marker_split = split(full_text, r"(?i)\banswer\s*:", 2)
    question_split = split(full_text, r"\?(?=[^?]*$)", 2)
    words = split(full_text, r"\s+")
    split_at = ceil(F.size(words) * 0.75).cast("int")
    completion_parts = F.slice(words, lit(1), split_at), F.slice(
        words, split_at + 1, F.size(words)
    )
    fields = coalesce(
        when(F.size(marker_split) == 2, marker_split),
        when(F.size(question_split) == 2, question_split),
        array(*(array_join(part, " ") for part in completion_parts)),
    )
    return benchmark_df.select(
        col(key).alias("item_id"),
        fields[0].alias("question"),
        fields[1].alias("answer"),
    )


def find_leaks(
    documents_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    max_index_bytes: int = MAX_INDEX_BYTES,
    text: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of (item_id, score, question_overlap, answer_overlap).

    `items_df` has the columns item_id, question and answer. Tasks index it in shards of about
    `max_index_bytes` using global statistics, so scores do not depend on the number of shards.
    The shards are written to the shared scratch folder. The corpus is read once, without a shuffle.

    Case and punctuation are ignored. Null fields are treated as empty, and the overlap of an empty
    field is null. Items shorter than one n-gram could match by chance and are never reported.

    Null or empty texts are never flagged, and nothing is flagged if there are no items. Long texts
    are not truncated. Items are deduplicated, duplicate documents are preserved, and empty input
    gives empty output. Other columns pass through unless an output column overwrites them.
    """
    fields = [text_or_empty(name).alias(name) for name in ("question", "answer")]
    items_df = items_df.select("item_id", *fields).distinct()
    shards = _write_shards(items_df, rule, max_index_bytes)
    id_type = items_df.schema["item_id"].dataType.simpleString()
    leak_schema = f"item_id {id_type}, score double, question_overlap double, answer_overlap double"
    leaks = compute_text_struct(
        text, shards.find, f"leaks array<struct<{leak_schema}>>"
    )["leaks"]
    with_leaks_df = with_struct_fields(
        documents_df, struct(sort_array(leaks).alias("leaks"))
    )
    return with_struct_fields(
        with_leaks_df, struct((F.size("leaks") > 0).alias("contaminated"))
    )


def _write_shards(
    items_df: DataFrame, rule: LeakRule, shard_bytes: int
) -> _IndexShards:
    spark = items_df.sparkSession
    index_dir = HadoopFolder(spark, new_scratch_path(spark, "benchmark-index")).uri
    total_bytes = items_df.agg(
        F.sum(octet_length(concat("question", "answer")) + 16)
    ).first()[0]
    shard_id = pmod(
        xxhash64(*items_df.columns), math.ceil((total_bytes or 1) / shard_bytes)
    )
    by_shard = items_df.withColumn("shard", shard_id).groupBy("shard")

    def compute_shard_stats(shard_items):
        finder = _LeakFinder(shard_items, rule)
        doc_freqs, *sizes = CollectionStats.of(*finder.entries)
        terms = pa.StructArray.from_arrays(
            [finder.vocabulary, doc_freqs], ["term", "holders"]
        )
        columns = [
            shard_items["shard"][:1],
            to_list_array(terms, [len(terms)]),
            *([size] for size in sizes),
        ]
        return pa.table(columns, ["part", "terms", "n_entries", "n_words"])

    terms_type = "array<struct<term string, holders long>>"
    schema = f"part long, terms {terms_type}, n_entries long, n_words long"
    stats_df = store(
        by_shard.applyInArrow(compute_shard_stats, schema), "benchmark-terms"
    )
    totals = tuple(stats_df.agg(F.sum("n_entries"), F.sum("n_words")).first())
    global_doc_freq = F.sum("holders").over(Window.partitionBy("term"))
    doc_freqs_df = stats_df.select("part", inline("terms")).withColumn(
        "holders", global_doc_freq
    )

    def write_index(shard_items, term_stats):
        finder = _LeakFinder(shard_items, rule)
        uri = f"{index_dir}/{shard_items['shard'][0]}.arrow"
        doc_freqs = term_stats["holders"].take(
            pc.index_in(finder.vocabulary, term_stats["term"])
        )
        finder.build_index(CollectionStats(doc_freqs.to_numpy(), *totals))
        # Pickle the arrays out-of-band so that tasks can memory-map them instead of copying.
        buffers = []
        pickled = cloudpickle.dumps(finder, protocol=5, buffer_callback=buffers.append)
        write_parts(
            uri, {str(i): bytes(part) for i, part in enumerate([pickled, *buffers])}
        )
        return pa.table({"uri": [uri]})

    uris_df = by_shard.cogroup(doc_freqs_df.groupBy("part")).applyInArrow(
        write_index, "uri string"
    )
    return _IndexShards([row.uri for row in uris_df.collect()])


@dataclass
class _IndexShards:
    """Persisted index shards, loaded lazily once per task."""

    uris: list[str]

    @cached_property
    def _finders(self) -> list[_LeakFinder]:
        shard_parts = (load_parts(uri).values() for uri in self.uris)
        return [
            cloudpickle.loads(pickled, buffers=buffers)
            for pickled, *buffers in shard_parts
        ]

    def find(self, texts: pa.Array) -> dict[str, list]:
        words = EncodedWords.of(fold(texts))
        leaks = [[] for _ in range(len(texts))]
        for finder in self._finders:
            for doc_idx, leak in finder.find(words):
                leaks[doc_idx].append(leak)
        return {"leaks": leaks}


class _DocumentNgrams:
    """A document's sorted n-gram hashes, cached for reuse across candidate items."""

    def __init__(self, terms: np.ndarray) -> None:
        self._terms = terms
        self._ngrams: dict[int, np.ndarray] = {}

    def overlap(self, field: np.ndarray, ngram_size: int) -> float | None:
        """Return the fraction of a field's words covered by n-grams shared with the document."""
        if not len(field):
            return None
        width = min(ngram_size, len(field))
        if width not in self._ngrams:
            self._ngrams[width] = np.sort(window_hashes(self._terms, width))
        doc_hashes = self._ngrams[width]
        field_hashes = window_hashes(field, width)
        is_shared = np.searchsorted(
            doc_hashes, field_hashes, "right"
        ) > np.searchsorted(doc_hashes, field_hashes)
        return float(np.mean(np.convolve(is_shared, np.ones(width)) > 0))


class _LeakFinder:
    """Retrieves and verifies leaks for one shard of benchmark items within a task."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        fields = pa.chunked_array(
            items["question"].chunks + items["answer"].chunks, pa.string()
        )
        self._fields = EncodedWords.of(fold(fields.combine_chunks()))
        self._field_starts = lengths_to_offsets(self._fields.lengths)

        # Short segments have the highest impacts, so putting them first tightens the bounds early.
        segments = [
            (item_idx, terms)
            for item_idx in range(len(items))
            for terms in self._segments(item_idx)
        ]
        segments.sort(key=lambda segment: len(segment[1]))
        self._segment_items = np.array([item_idx for item_idx, _ in segments], np.int64)
        self.vocabulary = self._fields.vocabulary
        self.entries = (
            np.concatenate([np.empty(0, np.int64), *(terms for _, terms in segments)]),
            np.array([len(terms) for _, terms in segments], np.int64),
            len(self.vocabulary),
        )

    def build_index(self, global_stats: CollectionStats) -> None:
        self._index = Bm25Index(*self.entries, global_stats)

    def find(self, words: EncodedWords) -> Iterator[tuple[int, tuple]]:
        """Yield (document index, leak) for each leak of this shard's items."""
        terms = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        lengths = words.lengths
        offsets = lengths_to_offsets(words.lengths)
        candidates = sorted(
            (*pair, score) for pair, score in self._retrieve(terms, lengths).items()
        )
        for doc_idx, hits in groupby(candidates, key=lambda hit: hit[0]):
            doc_ngrams = _DocumentNgrams(terms[offsets[doc_idx] : offsets[doc_idx + 1]])
            for _, item_idx, score in hits:
                if overlaps := self._verify(item_idx, doc_ngrams):
                    yield doc_idx, (self._item_ids[item_idx], score, *overlaps)

    def _retrieve(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> dict[tuple[int, int], float]:
        """Return the best score per (document, item) pair where any passage reaches the threshold."""
        stride = self._rule.segment_words
        n_passages = np.maximum(-(-lengths // stride) - 1, 1)
        in_vocab = terms >= 0
        term_docs = segment_ids(lengths)[in_vocab]
        stride_idx = concat_ranges(0, lengths)[in_vocab] // stride
        offsets = lengths_to_offsets(n_passages)[term_docs]
        last_idx = n_passages[term_docs] - 1
        passage_ids = [
            offsets + np.minimum(stride_idx, last_idx),
            offsets + np.maximum(stride_idx - 1, 0),
        ]
        hit_passages, hit_segments, scores = self._index.search(
            np.concatenate(passage_ids),
            np.tile(terms[in_vocab], 2),
            self._rule.min_score,
        )
        order = np.argsort(scores)
        hit_docs = segment_ids(n_passages)[hit_passages[order]]
        hit_items = self._segment_items[hit_segments[order]]
        # Round away floating-point noise from the summation order so that equal scores tie.
        return dict(
            zip(
                zip(hit_docs.tolist(), hit_items.tolist()),
                scores[order].round(9).tolist(),
            )
        )

    def _verify(
        self, item_idx: int, doc_ngrams: _DocumentNgrams
    ) -> list[float | None] | None:
        """Return the question and answer overlaps if the document leaks the item, otherwise None."""
        fields = self._question_and_answer(item_idx)
        overlaps = [doc_ngrams.overlap(field, self._rule.ngram) for field in fields]
        matches = [
            overlap is None or overlap >= self._rule.min_overlap for overlap in overlaps
        ]
        long_matches = [
            is_match and is_long
            for is_match, is_long in zip(matches, self._are_telling(fields))
        ]
        return overlaps if all(matches) or any(long_matches) else None

    def _segments(self, item_idx: int) -> list[np.ndarray]:
        """Segment each field long enough to match on its own, or both concatenated if neither is."""
        fields = self._question_and_answer(item_idx)
        long_fields = [
            field
            for field, is_long in zip(fields, self._are_telling(fields))
            if is_long
        ]
        return [
            segment
            for field in long_fields or [np.concatenate(fields)]
            if len(field) >= self._rule.ngram
            for segment in np.array_split(
                field, math.ceil(len(field) / self._rule.segment_words)
            )
        ]

    def _question_and_answer(self, item_idx: int) -> list[np.ndarray]:
        offsets = self._field_starts
        field_indices = (item_idx, len(self._item_ids) + item_idx)
        return [self._fields.ids[offsets[i] : offsets[i + 1]] for i in field_indices]

    def _are_telling(self, fields: list[np.ndarray]) -> list[bool]:
        min_lengths = self._rule.telling_question_words, self._rule.telling_answer_words
        return [
            len(field) >= min_length for field, min_length in zip(fields, min_lengths)
        ]
