"""Test two-tokenizer alignment against the underlying libraries. All texts are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm import jobs
from panelcast.llm.alignment import align_corpus
from panelcast.llm.inputs import read_table
from panelcast.llm.tokenizer import DEFAULT_PIECE_FILE, PieceTokenizer
from tests.llm.samples import prose
from tests.rows import rows_to_dict

NO_TOKENS = (0, 0, 0, 0, 0, 0, "")


@pytest.fixture(scope="module")
def pieces(spark, tokenizer_file):
    return PieceTokenizer(spark, tokenizer_file.with_name(DEFAULT_PIECE_FILE))


@pytest.fixture(scope="module")
def brute_force(tokenizer_file):
    """Reference aligner without deduplication that returns the aligned rows and pair counts."""
    tokenizer_a = Tokenizer.from_file(str(tokenizer_file))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(tokenizer_file.with_name(DEFAULT_PIECE_FILE))
    )

    def piece_to_bytes(piece_id):
        piece = tokenizer_b.id_to_piece(piece_id)
        is_byte = tokenizer_b.is_byte(piece_id)
        return (
            bytes([int(piece[3:5], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return 0, 0, [], []
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        widths = [len(tokenizer_a.id_to_token(n)) for n in a_ids], [
            len(piece_to_bytes(n)) for n in b_ids
        ]
        byte_to_a, byte_to_b = (
            [n for n, width in enumerate(side) for _ in range(width)] for side in widths
        )
        links = [(a_ids[i], b_ids[j]) for i, j in set(zip(byte_to_a, byte_to_b))]
        boundaries = sorted(
            {0} | set(accumulate(widths[0])) & set(accumulate(widths[1]))
        )
        groups = [
            "|".join(
                ",".join(
                    map(str, ids[byte_to_token[start] : byte_to_token[stop - 1] + 1])
                )
                for ids, byte_to_token in ((a_ids, byte_to_a), (b_ids, byte_to_b))
            )
            for start, stop in pairwise(boundaries)
        ]
        return len(a_ids), len(b_ids), groups, links

    def align_rows(rows):
        aligned = [(key, *align_text(text)) for key, text in rows]
        counts = Counter(link for *_, links in aligned for link in links)
        max_counts = Counter()
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        doc_stats = [
            (key, n_a, n_b, len(groups), len(links))
            + (sum(counts[link] == max_counts[link[1]] for link in links),)
            + (sum(counts[link] for link in links), ";".join(groups))
            for key, n_a, n_b, groups, links in aligned
        ]
        return Counter(doc_stats), {
            pair: (n, n == max_counts[pair[1]]) for pair, n in counts.items()
        }

    return align_rows


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 20])
def test_edge_cases_and_duplicates_match_brute_force(
    frame, rough_rows, tokenizer, pieces, brute_force, block_bytes
):
    rng = Random(3)
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(60)]
    texts += [
        "<s>a</s> <unk> <0x41>",
        "two  spaces   ",
        " " * 100_001 + "<|endoftext|>",
        "ﬁ Ａ 𠮷",
    ]
    rows = [*rough_rows, *enumerate([*texts, *rng.choices(texts[:3], k=200)], 100)]
    docs_df = frame("doc_id long, text string", rows).repartition(5)
    aligned = align_corpus(docs_df, tokenizer, pieces, block_bytes=block_bytes)
    expected_rows, expected_pairs = brute_force(rows)
    assert Counter(map(tuple, aligned.documents.collect())) == expected_rows
    assert rows_to_dict(aligned.pairs, "a_id b_id", "count is_best") == expected_pairs


def test_documents_table_matches_brute_force(
    spark, regular_dir, tokenizer, pieces, brute_force
):
    docs_df = read_table(spark, regular_dir, "documents").select("doc_id", "text")
    actual = align_corpus(docs_df, tokenizer, pieces).documents.collect()
    assert Counter(map(tuple, actual)) == brute_force(docs_df.collect())[0]


def test_texts_that_do_not_round_trip_have_no_tokens(frame, tokenizer, pieces):
    texts = [None, b"", "low▁line".encode(), b"broken \xff"]
    docs_df = frame("doc_id long, text binary", list(enumerate(texts)))
    aligned = align_corpus(docs_df, tokenizer, pieces)
    assert [row[1:] for row in aligned.documents.collect()] == [NO_TOKENS] * len(texts)
    assert aligned.pairs.isEmpty()


def test_identical_tokenizers_align_one_to_one(documents, pieces):
    row = align_corpus(
        documents([prose(Random(1), 50)]), pieces, pieces
    ).documents.first()
    assert row.n_a == row.n_b == row.n_groups == row.n_links == row.n_best > 50


def test_each_distinct_text_is_tokenized_once(
    spark, documents, tokenizer, tokenizer_file
):
    encoded_count = spark.sparkContext.accumulator(0)

    class CountingTokenizer(PieceTokenizer):
        def encode_spaced(self, texts):
            encoded_count.add(len(texts))
            return super().encode_spaced(texts)

    counting_tokenizer = CountingTokenizer(
        spark, tokenizer_file.with_name(DEFAULT_PIECE_FILE)
    )
    docs_df = documents(["a copy"] * 900 + ["another"] * 99 + ["alone"]).repartition(7)
    assert (
        len(align_corpus(docs_df, tokenizer, counting_tokenizer).documents.collect())
        == 1_000
    )
    assert encoded_count.value == 3


def test_handles_custom_column_names_collisions_and_empty_input(
    frame, tokenizer, pieces
):
    docs_df = frame(
        "digest string, block string, text int, Groups int", [("k", "a word", 1, 2)]
    )
    aligned = align_corpus(docs_df, tokenizer, pieces, key="digest", text="block")
    assert rows_to_dict(aligned.documents, "digest", "n_groups") == {"k": 2}
    empty_result = align_corpus(
        docs_df.limit(0), tokenizer, pieces, key="digest", text="block"
    )
    assert empty_result.documents.isEmpty() and empty_result.pairs.isEmpty()


def test_agreement_job_hashes_only_non_empty_groups(
    spark, documents, brute_force, tmp_path
):
    texts = ["Unbelievable tokenizers, 2024!", None]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    groups = next(iter(brute_force(enumerate(texts))[0]))[-1]
    assert rows_to_dict(
        jobs.tokenizer_agreement(spark, tmp_path), "doc_id", "groups_sha256"
    ) == {
        0: hashlib.sha256(groups.encode()).hexdigest(),
        1: "",
    }
