from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from panelcast.llm.elias_fano import EliasFano, encode
from panelcast.llm.inputs import read_table
from panelcast.llm.jobs import language_model_scores
from panelcast.llm.language_model import (
    encode_corpus,
    load_language_model,
    score_corpus,
    train_language_model,
)
from panelcast.llm.messages import pack, unpack
from panelcast.llm.trie import (
    PROBABILITY_CODEBOOK,
    find_leaves,
    load_parts,
    quantise,
    encode_trie_levels,
    write_parts,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, lower_ascii, prose, split_words

NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**45), max_size=200)
END_TOKEN = " "


@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trip_and_successor_lookup(values, extra_queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        values + extra_queries, np.int64
    )
    encoded = EliasFano(encode(values))
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    indices, is_match = encoded.successor(queries)
    assert indices.tolist() == np.searchsorted(values, queries).tolist()
    assert is_match.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_uses_about_two_bits_plus_log_gap_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 10_000))
    assert 8 * len(encode(values)) / len(values) < 2.1 + math.log2(256)


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300)), max_size=9)
    )
)
def test_pack_unpack_round_trip(messages):
    columns = (
        np.array([record for msg in messages for record in msg], np.int64)
        .reshape(-1, 2)
        .T
    )
    lengths = [len(msg) for msg in messages]
    actual_columns, actual_lengths = unpack(pack(columns, lengths), 2)
    assert (
        np.array_equal(actual_columns, columns) and actual_lengths.tolist() == lengths
    )


@pytest.mark.parametrize("count", [0, 1, 400])
def test_memory_mapped_trie_finds_exactly_the_stored_ngrams(tmp_path, count):
    ngrams = np.unique(np.random.default_rng(1).integers(1, 10, (count, 3)), axis=0)
    uri = (tmp_path / "a folder" / "trie").as_uri()
    write_parts(uri, encode_trie_levels(list(ngrams.T)))
    queries = np.indices((12, 12, 12)).reshape(3, -1)
    index_by_ngram = {tuple(ngram): index for index, ngram in enumerate(ngrams)}
    expected = [index_by_ngram.get(tuple(ngram), -1) for ngram in queries.T]
    assert find_leaves(load_parts(uri), list(queries)).tolist() == expected


def test_quantisation_error_is_within_tolerance():
    probabilities = np.logspace(-9, 0, 1000)
    np.testing.assert_allclose(
        PROBABILITY_CODEBOOK[quantise(probabilities)], probabilities, rtol=0.12
    )


def reference_scores(model, train_texts, texts) -> list[float]:
    """Score texts with a reference implementation of the model using in-memory n-gram counts."""

    def iter_ngram_groups(text):
        tokens = [END_TOKEN, *split_words(lower_ascii(text)), END_TOKEN]
        for end in range(2, len(tokens) + 1):
            yield [
                tuple(tokens[end - n : end])
                for n in range(1, min(model.order, end) + 1)
            ]

    def round_to_codebook(prob):
        return PROBABILITY_CODEBOOK[quantise(prob)] if prob else 0.0

    def interpolate(unigram, *higher_order_ngrams):
        prob = model.unigram_probabilities(counts[unigram])
        for ngram in higher_order_ngrams:
            context_count = counts[ngram[:-1]]
            backoff = (
                model.backoffs(context_count)
                if len(ngram) == 2
                else round_to_codebook(model.backoffs(context_count))
            )
            prob = (
                round_to_codebook(counts[ngram] / model.denominators(context_count))
                + backoff * prob
            )
        return prob

    counts = Counter(
        ngram
        for text in train_texts
        for group in iter_ngram_groups(text)
        for ngram in group
    )
    counts_per_doc = [Counter(map(tuple, iter_ngram_groups(text))) for text in texts]
    return [
        sum(n * math.log10(interpolate(*group)) for group, n in doc_counts.items())
        for doc_counts in counts_per_doc
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_implementation(documents, order):
    rng = Random(4)
    # One bigram is a hot key, frequent enough for its continuations to be split across buckets.
    skewed_text = " ".join(f"of the {rng.randrange(50)}" for _ in range(45_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, 60) for _ in range(25)),
        skewed_text,
        "Of THE 7 of the 99",
    ] * 2
    train_filter = col("doc_id") % 3 > 0
    corpus = train_language_model(
        documents(texts).repartition(3), train_filter, order=order
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    actual = [row.score for row in score_corpus(corpus).orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        reference_scores(corpus.model, train_texts, texts), rel=1e-9
    )


def test_saved_model_scores_new_documents(spark, documents, tmp_path):
    train_texts = ["a b c", "a b d", "b c"] * 20
    test_texts = ["a b c", "c b a", "a z", None]
    model_dir = str(tmp_path / "model")
    trained_model = train_language_model(
        documents(train_texts), order=3, folder=model_dir
    ).model
    model = load_language_model(spark, model_dir)
    assert model == replace(trained_model, n_tokens=220, n_words=5)
    rows = (
        score_corpus(encode_corpus(documents(test_texts), model))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_tokens, row.n_known) for row in rows] == [
        (4, 4),
        (4, 4),
        (3, 2),
        (1, 1),
    ]
    assert [row.score for row in rows] == pytest.approx(
        reference_scores(model, train_texts, test_texts)
    )
    assert rows[0].score > rows[0].unigram_score > rows[1].score
    with pytest.raises(FileExistsError):
        train_language_model(documents(train_texts), folder=model_dir)


def test_job_matches_unigram_sql_and_beats_baseline_on_held_out_text(
    spark, regular_dir, stated
):
    scores_df = language_model_scores(spark, regular_dir)
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    documents_df = read_table(spark, regular_dir, "documents")
    flagged_df = documents_df.join(scores_df.select("doc_id", "held_out"), "doc_id")
    assert_same_rows(
        scores_df.drop("score", "perplexity"), stated("unigram_scores", flagged_df)
    )


def test_dirty_rows_are_scored_individually(rough, rough_rows):
    corpus = train_language_model(rough)
    rows = score_corpus(corpus).collect()
    expected = Counter(
        (doc_id, len(split_words(text)) + 1) for doc_id, text in rough_rows
    )
    assert Counter((row.doc_id, row.n_known) for row in rows) == expected
    assert corpus.model.n_tokens == sum(row.n_tokens for row in rows)
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("texts", [[], ["never learnt"]])
def test_empty_training_set_gives_zero_scores(documents, texts):
    rows = score_corpus(train_language_model(documents(texts), lit(False))).collect()
    assert [tuple(row) for row in rows] == [(0, 3, 0, 0.0, 0.0)] * len(texts)
