"""Main-text extraction from web pages with a recurrent block labeller (Leonhardt et al., 2020).

A page is a sequence of leaf blocks. Each block is represented by a tag-path embedding, a
hashed-word embedding and a few shape features. A bidirectional LSTM classifies every block in the
context of the whole sequence, so a short line inside the article is kept while a long comment
below it is dropped.
"""

from __future__ import annotations

from collections.abc import Container, Mapping, Sequence
from itertools import chain
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from panelcast.llm.arrays import distinct, concat_ranges, segment_sums, to_list_array
from panelcast.llm.frames import bounded_sample, compute_text_struct, with_text_fields
from panelcast.llm.html_blocks import Element, Page
from panelcast.llm.html_labels import (
    SECTION_NAMES,
    generate_synthetic_page,
    labels_from_markup,
    infer_element_roles,
    page_title,
    parse_and_unmark_wrappers,
    shuffle_block_texts,
)
from panelcast.llm.linear import Adam, SparseBinaryMatrix
from panelcast.llm.lstm import BiLstm
from panelcast.llm.words import EncodedWords

PATH_BUCKETS = 4096
WORD_BUCKETS = 4096
PATH_SIZE = 16
WORD_SIZE = 4
SHAPE_SIZE = 14
HIDDEN_SIZE = 24

_PAGES_PER_TASK = 150
_PAGES_PER_STEP = 24
_COMPOSED_PER_PAGE = 4
_WORD_DROPOUT = 0.5
# Mask the markup-derived roles on about one in every N training pages.
_ROLE_MASK_INTERVAL = 3
_BLOCK_SCHEMA = "paths array<int>, words array<int>, shape array<float>"


class BlockLabeller:
    """Path and word embeddings plus a BiLSTM, applied to the output of `extract_block_features`."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.path_vectors = np.zeros((PATH_BUCKETS, PATH_SIZE), np.float32)
        self.word_vectors = np.zeros((WORD_BUCKETS, WORD_SIZE), np.float32)
        self.lstm = BiLstm(PATH_SIZE + WORD_SIZE + SHAPE_SIZE, HIDDEN_SIZE, rng)

    def predict(self, blocks: pa.StructArray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability that each block in a batch of pages is main text."""
        return self.lstm.predict(self._inputs(blocks, 1.0), lengths)

    def fit(self, pages: pa.ListArray, steps: int, rng: np.random.Generator) -> None:
        """Train on pages whose blocks also have a `label` field.

        Word dropout keeps the model from memorising the paragraphs in the sample.
        """
        optimiser = Adam(self.path_vectors, self.word_vectors, *self.lstm.parameters)
        for step in range(steps):
            batch = pages.take(rng.integers(len(pages), size=_PAGES_PER_STEP))
            blocks = batch.flatten()
            lengths = batch.value_lengths().to_numpy()
            keep_mask = rng.random(len(blocks)) >= _WORD_DROPOUT
            labels = blocks.field("label").to_numpy(zero_copy_only=False)
            input_grads, lstm_grads = self.lstm.gradients(
                self._inputs(blocks, keep_mask), lengths, labels
            )

            paths, words = _build_indicator_matrices(blocks)
            word_grads = input_grads[:, PATH_SIZE:-SHAPE_SIZE] * _word_weights(
                words, keep_mask
            )
            optimiser.step(
                0.01 * (1 - step / steps),
                np.column_stack(
                    [paths.column_sums(grad) for grad in input_grads.T[:PATH_SIZE]]
                ),
                np.column_stack([words.column_sums(grad) for grad in word_grads.T]),
                *lstm_grads,
            )

    def _inputs(
        self, blocks: pa.StructArray, keep_mask: np.ndarray | float
    ) -> np.ndarray:
        paths, words = _build_indicator_matrices(blocks)
        word_sums = np.column_stack(
            [words.dot(column) for column in self.word_vectors.T]
        )
        shape = blocks.field("shape").flatten().to_numpy().reshape(-1, SHAPE_SIZE)
        features = [
            paths.dot(self.path_vectors),
            word_sums * _word_weights(words, keep_mask),
            shape,
        ]
        return np.concatenate(features, axis=1, dtype=np.float32)


def train_block_labeller(
    pages: DataFrame,
    *,
    sample_size: int = 1_000,
    sample_bytes: int = 32 << 20,
    steps: int = 800,
    html: str = "html",
) -> BlockLabeller:
    """Train a labeller on at most `sample_size` pages; see `html_labels` for how they are labelled.

    Pages are never truncated, but sampling stops once their total size exceeds `sample_bytes`.

    Each sampled page contributes synthetic pages built from its paragraphs, and is itself used if
    its markup identifies the article. If the sample has no text, placeholder text is used instead.
    """

    def build_examples(texts: pa.Array) -> dict[str, pa.Array]:
        examples_by_page = [_build_labelled_pages(text) for text in texts.to_pylist()]
        lengths = np.array(
            [len(page_examples) for page_examples in examples_by_page], np.int64
        )
        return {
            "examples": to_list_array(
                _to_training_examples(list(chain.from_iterable(examples_by_page))),
                lengths,
            )
        }

    examples_col = compute_text_struct(
        html,
        build_examples,
        f"examples array<array<struct<{_BLOCK_SCHEMA}, label boolean>>>",
    )
    sample_df = bounded_sample(pages.select(html), sample_size, html, sample_bytes)
    repartitioned_df = sample_df.repartition(sample_size // _PAGES_PER_TASK + 1)
    examples_table = repartitioned_df.select(
        xxhash64(html).alias("draw"), examples_col["examples"]
    ).toArrow()
    examples = examples_table.sort_by("draw").column(1).combine_chunks().flatten()
    if not len(examples):
        placeholders = [" ".join(["text"] * count) for count in range(1, 120)]
        examples = _to_training_examples(
            [generate_synthetic_page(placeholders, Random(seed)) for seed in range(200)]
        )
    rng = np.random.default_rng(0)
    labeller = BlockLabeller(rng)
    labeller.fit(examples, steps, rng)
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, *, html: str = "html"
) -> DataFrame:
    """Add `text` (the main blocks in page order, joined by newlines), `n_blocks` and `n_kept`.

    Character references are decoded, and whitespace within a block is collapsed. A null or empty
    page, or one without main text, yields an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. Rows are processed independently, so
    duplicates are preserved and empty input yields empty output. Other columns pass through,
    unless an output column of the same name replaces them.
    """

    def extract(texts: pa.Array) -> dict[str, object]:
        parsed_pages = [parse_and_unmark_wrappers(text) for text in texts.to_pylist()]
        blocks, lengths = extract_block_features(parsed_pages)
        is_main_text = labeller.predict(blocks, lengths) >= 0.5
        n_kept = segment_sums(is_main_text, lengths, np.int64)
        main_texts = pc.binary_join(
            to_list_array(_block_texts(parsed_pages).filter(is_main_text), n_kept), "\n"
        )
        return {"text": main_texts, "n_blocks": lengths, "n_kept": n_kept}

    return with_text_fields(
        pages, html, extract, "text string, n_blocks long, n_kept long"
    )


def extract_block_features(
    pages: Sequence[Page], masked_indices: Container[int] = ()
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the (paths, words, shape) features of all blocks, and the block count per page.

    Markup-derived roles are masked in the path features of the pages at `masked_indices`.
    """
    roles = [infer_element_roles(page) for page in pages]
    lengths = np.array([len(page.blocks) for page in pages], np.int64)
    texts = _block_texts(pages)
    words = EncodedWords.of(pc.utf8_lower(texts))
    buckets = (words.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
    block_indices, buckets = np.divmod(
        distinct(words.owners * WORD_BUCKETS + buckets), WORD_BUCKETS
    )
    word_sets = to_list_array(
        buckets.astype(np.int32), np.bincount(block_indices, minlength=len(texts))
    )

    titles = map(page_title, pages, roles)
    layout_features = np.array(
        list(chain.from_iterable(map(_layout_features, pages, titles))), np.float32
    )
    shape_matrix = np.column_stack(
        [
            np.log1p(words.lengths) / 2 - 1,
            concat_ranges(0, lengths) / np.repeat(lengths, lengths),
            layout_features.reshape(len(texts), SHAPE_SIZE - 2),
        ]
    )
    shapes = to_list_array(
        shape_matrix.astype(np.float32).ravel(), np.full(len(texts), SHAPE_SIZE)
    )
    role_hints = (
        {} if index in masked_indices else page_roles
        for index, page_roles in enumerate(roles)
    )
    path_to_id: dict[int, int] = {}
    paths = chain.from_iterable(map(_hash_tag_paths, pages, role_hints))
    path_ids = np.array(
        [path_to_id.setdefault(path, len(path_to_id)) for path in paths], np.int64
    )
    fields = [
        pa.array(map(_bitset_to_buckets, path_to_id), pa.list_(pa.int32())).take(
            path_ids
        ),
        word_sets,
        shapes,
    ]
    return pa.StructArray.from_arrays(fields, ["paths", "words", "shape"]), lengths


def _hash_tag_paths(page: Page, roles: Mapping[Element, str | None]) -> list[int]:
    """Hash the tags and class names on the path from the root to each block.

    A path is a bitset with one bit per bucket, so its size is bounded at any depth. Site-specific
    class names use a separate half of the buckets, so they never collide with tags or section names.
    """
    paths = {None: 0}
    for element in page.elements:
        section_tokens = [f".{name}" for name in element.names if name in SECTION_NAMES]
        custom_bits = _hash_to_bitset(
            *(name for name in element.names if name not in SECTION_NAMES)
        )
        element_bits = (
            _hash_to_bitset(element.tag, *section_tokens)
            | custom_bits << PATH_BUCKETS // 2
        )
        paths[element] = paths[element.parent] | element_bits

    def hash_leaf(leaf: Element) -> int:
        parent_tag = leaf.parent and leaf.parent.tag
        return _hash_to_bitset(
            f">{leaf.tag}",
            f"{parent_tag}>{leaf.tag}",
            f"@{roles.get(leaf, 'withheld')}",
        )

    return [paths[block.element] | hash_leaf(block.element) for block in page.blocks]


def _hash_to_bitset(*tokens: str) -> int:
    return sum({1 << crc32(token.encode()) % (PATH_BUCKETS // 2) for token in tokens})


def _bitset_to_buckets(bits: int) -> np.ndarray:
    data = np.frombuffer(bits.to_bytes(PATH_BUCKETS // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).astype(np.int32)


def _layout_features(page: Page, title: Element | None) -> list[tuple[float, ...]]:
    """Compute each block's layout features, relative to the page and to the previous block.

    Elements that only wrap another element are skipped. A block's *container* is the nearest
    enclosing element that also contains other blocks.
    """
    root = page.elements[0]
    enclosing = {root: root}
    for element in page.elements[1:]:
        parent = element.parent
        enclosing[element] = (
            parent if parent.n_blocks > element.n_blocks else enclosing[parent]
        )

    def get_container(element: Element) -> Element:
        return element if element.n_blocks > 1 else enclosing[element]

    total_prose = max(root.prose, 1)
    title_subtree = page.inside({get_container(title)} if title else set())
    features, prev_container = [], root
    for block in page.blocks:
        container = get_container(block.element)
        features.append(
            (
                2 * block.link_share,
                block.text[-1] in ".!?。",
                len(block.text) * (1 - block.link_share) / total_prose,
                container.prose / total_prose,
                enclosing[container].prose / total_prose,
                container.n_blocks == root.n_blocks,
                block.element is title,
                block.element in title_subtree,
                container is prev_container,
                enclosing[container] is prev_container,
                container is enclosing[prev_container],
                enclosing[container] is enclosing[prev_container],
            )
        )
        prev_container = container
    return features


def _build_labelled_pages(html: str) -> list[tuple[Page, list[bool]]]:
    page = parse_and_unmark_wrappers(html)
    labels = labels_from_markup(page)
    prose_mask = labels or [not block.link_share for block in page.blocks]
    paragraphs = [
        block.text for block, is_prose in zip(page.blocks, prose_mask) if is_prose
    ]
    rng = Random(crc32(html.encode()))
    synthetic_examples = [
        generate_synthetic_page(paragraphs, rng)
        for _ in range(_COMPOSED_PER_PAGE)
        if paragraphs
    ]
    page_variants = [page, shuffle_block_texts(page, rng)] if labels else []
    return synthetic_examples + [(variant, labels) for variant in page_variants]


def _to_training_examples(
    labelled_pages: Sequence[tuple[Page, list[bool]]],
) -> pa.ListArray:
    pages = [page for page, _ in labelled_pages]
    masked_indices = {
        index
        for index, page in enumerate(pages)
        if not page.elements[0].prose % _ROLE_MASK_INTERVAL
    }
    blocks, lengths = extract_block_features(pages, masked_indices)
    labels = pa.array(
        [label for _, page_labels in labelled_pages for label in page_labels],
        pa.bool_(),
    )
    field_names = [*(field.name for field in blocks.type), "label"]
    return to_list_array(
        pa.StructArray.from_arrays([*blocks.flatten(), labels], field_names), lengths
    )


def _block_texts(pages: Sequence[Page]) -> pa.Array:
    return pa.array(
        [block.text for page in pages for block in page.blocks], pa.string()
    )


def _build_indicator_matrices(
    blocks: pa.StructArray,
) -> tuple[SparseBinaryMatrix, SparseBinaryMatrix]:
    return (
        SparseBinaryMatrix.from_lists(blocks.field("paths"), PATH_BUCKETS),
        SparseBinaryMatrix.from_lists(blocks.field("words"), WORD_BUCKETS),
    )


def _word_weights(
    words: SparseBinaryMatrix, keep_mask: np.ndarray | float
) -> np.ndarray:
    return (keep_mask / np.maximum(words.lengths, 1))[:, None]
