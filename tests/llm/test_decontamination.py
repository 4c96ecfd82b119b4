from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelcast.llm.arrays import segment_ids
from panelcast.llm.bm25 import K1, B, Bm25Index
from panelcast.llm.decontamination import parse_benchmark_items, find_leaks
from panelcast.llm.inputs import read_table
from panelcast.llm.jobs import benchmark_leaks
from tests.llm.samples import apply_random_edits, prose
from tests.rows import plan_of

BENCHMARK_SCHEMA = "item_id string, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7, 0.999])
def test_bm25_search_matches_brute_force(threshold):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 30, 700)
    query_lengths = rng.integers(0, 90, 200)
    terms, query_terms = (
        rng.zipf(1.3, sizes.sum()) % 400 for sizes in (lengths, query_lengths)
    )
    term_freqs = np.zeros((700, 400))
    queries = np.zeros((200, 400))
    np.add.at(term_freqs, (segment_ids(lengths), terms), 1)
    queries[segment_ids(query_lengths), query_terms] = 1
    doc_freqs = (term_freqs > 0).sum(axis=0)
    length_norm = K1 * (1 - B + B * lengths / lengths.mean())[:, None]
    idf = np.log(1 + (700 - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
    expected = queries @ weights.T / weights.sum(axis=1)

    index = Bm25Index(terms, lengths, 400)
    *hit_indices, scores = index.search(
        segment_ids(query_lengths), query_terms, threshold
    )
    assert len(scores) and sorted(zip(*hit_indices)) == sorted(
        zip(*np.nonzero(expected >= threshold))
    )
    np.testing.assert_allclose(scores, expected[tuple(hit_indices)])


def test_items_are_split_into_question_and_answer(frame):
    texts = [
        "Is it? Say so. Answer: yes",
        "Who? Where? Here.",
        "a b c d e f g h",
        "",
        None,
    ]
    items = parse_benchmark_items(
        frame("item_id long, text string", list(enumerate(texts)))
    ).collect()
    assert [(item.question.strip(), item.answer.strip()) for item in items] == [
        ("Is it? Say so.", "yes"),
        ("Who? Where", "Here."),
        ("a b c d e f", "g h"),
        ("", ""),
        ("", ""),
    ]


@pytest.mark.parametrize(
    "max_index_bytes", [1 << 20, 8_000], ids=["one_shard", "several_shards"]
)
def test_detects_leaks_without_false_positives(frame, documents, max_index_bytes):
    rng = Random(7)
    question = prose(rng, 30)
    answer = prose(rng, 6)
    essay = prose(rng, 400)
    items = [(f"filler{n}", prose(rng, 30), prose(rng, 5)) for n in range(60)]
    items += [("quiz", question, answer)] * 2 + [
        ("essay", "Discuss.", essay),
        ("tiny", "the", "a"),
    ]
    items += [("open", prose(rng, 20), None), (None, None, None)]
    expected_leaks = {
        f"{question} {answer}": [("quiz", 1.0, 1.0)],
        f"{question}\n{answer}".upper().replace(" ", " — "): [("quiz", 1.0, 1.0)],
        question: [("quiz", 1.0, 0.0)],
        f"{essay} {items[-2][1]}": [("essay", 0.0, 1.0), ("open", 1.0, None)],
        " ".join(["changed", *question.split()[3:], answer]): [("quiz", 0.9, 1.0)],
        answer: [],
        " ".join(question.split()[:10]): [],
        " ".join(sorted(f"{question} {answer}".split())): [],
        apply_random_edits(rng, question, 20): [],
    }
    texts = [
        f"{prose(rng, rng.randrange(200))} {snippet} {prose(rng, 50)}"
        for snippet in expected_leaks
    ]
    result_df = find_leaks(
        documents(texts),
        frame(BENCHMARK_SCHEMA, items),
        max_index_bytes=max_index_bytes,
    )
    rows = sorted(result_df.collect())
    actual_leaks = [[(leak.item_id, *leak[2:]) for leak in row.leaks] for row in rows]
    assert actual_leaks == list(expected_leaks.values())
    assert [row.contaminated for row in rows] == [
        bool(leaks) for leaks in expected_leaks.values()
    ]


def test_detects_item_at_every_offset(frame, documents):
    rng = Random(8)
    items = [(str(n), prose(rng, 32), None) for n in range(20)]
    texts = [f"{prose(rng, n)} {items[0][1]} {prose(rng, n % 3)}" for n in range(100)]
    rows = find_leaks(documents(texts), frame(BENCHMARK_SCHEMA, items)).collect()
    assert [row.leaks[0].score for row in rows] == pytest.approx([1.0] * 100)


def test_sharded_index_handles_benchmark_dumps_duplicates_and_null_texts(
    frame, documents
):
    rng = Random(15)
    items = [(f"{n:03d}", prose(rng, 20), prose(rng, 3)) for n in range(300)]
    dump = "\n".join(f"{question} {answer}" for _, question, answer in items)
    docs_df = documents([dump, dump, None, "", items[7][1]]).withColumn(
        "further", lit("mine")
    )
    result_df = find_leaks(
        docs_df, frame(BENCHMARK_SCHEMA, items), max_index_bytes=len(dump) * 2 // 3
    )
    rows = result_df.orderBy("doc_id").collect()
    all_ids = [item_id for item_id, *_ in items]
    leaked_ids = [[leak.item_id for leak in row.leaks] for row in rows]
    assert leaked_ids == [all_ids, all_ids, [], [], ["007"]]
    assert result_df.columns == [*docs_df.columns, "leaks", "contaminated"]
    assert {row.further for row in rows} == {"mine"}


def reference_overlap(question, text):
    question_words, text_words = (
        re.findall(r"\w+", value) for value in (question, text)
    )
    ngrams = {tuple(text_words[start : start + 4]) for start in range(len(text_words))}
    starts = [
        start
        for start in range(len(question_words) - 3)
        if tuple(question_words[start : start + 4]) in ngrams
    ]
    return len({start + offset for start in starts for offset in range(4)}) / len(
        question_words
    )


def test_detects_edited_and_partial_quotes_regardless_of_shard_count(frame, documents):
    rng = Random(21)
    items = [(str(n), prose(rng, rng.randint(15, 70)), None) for n in range(300)]
    quotes = [
        apply_random_edits(rng, text, n % 4).split()
        for n, (_, text, _) in enumerate(items)
    ]
    quotes = [
        " ".join(words[int(len(words) * rng.uniform(0, 0.45)) :]) for words in quotes
    ]
    texts = [f"{prose(rng, 40)} {quote} {prose(rng, 40)}" for quote in quotes]
    overlaps = {
        item[0]: reference_overlap(item[1], text) for item, text in zip(items, texts)
    }
    expected = {pair for pair in overlaps.items() if pair[1] >= 0.6}

    docs_df = documents(texts)
    benchmark_df = frame(BENCHMARK_SCHEMA, items)
    unsharded_df, sharded_df = (
        find_leaks(docs_df, benchmark_df, max_index_bytes=n) for n in (1 << 20, 12_000)
    )
    rows = sorted(sharded_df.collect())
    actual = {
        (leak.item_id, leak.question_overlap) for row in rows for leak in row.leaks
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert rows == sorted(unsharded_df.collect()) and "Exchange" not in plan_of(
        sharded_df
    )


def test_leak_job_counts_match_substring_search(spark, regular_dir):
    items = [
        row.text.casefold()
        for row in read_table(spark, regular_dir, "benchmark").collect()
    ]
    rows = read_table(spark, regular_dir, "documents").collect()
    expected = {
        row.doc_id: sum(item in row.text.casefold() for item in items) for row in rows
    }
    actual = benchmark_leaks(spark, regular_dir).select("doc_id", "n_items").collect()
    assert dict(actual) == expected and any(expected.values())


def test_handles_edge_cases_and_empty_tables(frame, documents, rough, rough_rows):
    last_words = " ".join(rough_rows[8][1].split()[-20:])
    benchmark_df = frame(
        BENCHMARK_SCHEMA, [("end", last_words, ""), ("repeated", rough_rows[9][1], "")]
    )
    rows = find_leaks(rough, benchmark_df).collect()
    assert [(row.doc_id, row.text, row.Score) for row in rows] == [
        (*r, "mine") for r in rough_rows
    ]
    assert [row.doc_id for row in rows if row.contaminated is not False] == [8, 20, 20]
    assert {
        row.contaminated
        for row in find_leaks(rough, frame(BENCHMARK_SCHEMA, [])).collect()
    } == {False}
    assert find_leaks(documents([]), benchmark_df).collect() == []
