"""Measure vocabulary divergence between the sources of a language and find their distinctive terms.

Each language has a sparse count matrix with a row per source and a column per term. Each count is
converted to a smoothed `rate` in parts per billion, and the distance between rates p and q is the
triangular discrimination, floor((p - q)^2 / (p + q)). All arithmetic is on integers, so results do
not depend on summation order.

Smoothing gives absent terms a nonzero rate, so a distance is a sum over the whole vocabulary. To
avoid evaluating every term, the matrix is partitioned into bands of sources and strips of terms,
and each tile is stored as a k^2-tree. Two tiles of a strip are traversed together, visiting only
the terms that both sources use. The contribution of all-zero quadrants is computed in closed form.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelcast.llm import quadtree
from panelcast.llm.arrays import (
    from_binary_array,
    group_pairs,
    run_start_mask,
    run_lengths,
    segment_sums,
    to_binary_array,
)
from panelcast.llm.frames import store, iter_text_blocks, text_or_empty
from panelcast.llm.quadtree import SIDE, Quadtree
from panelcast.llm.words import EncodedWords
from panelcast.operators.joins import join_on

MIN_DOCUMENTS = 10
STRIP_TERMS = 2_048
GROUP_COLUMNS = ["lang", "source"]

_RATE_SCALE = 1_000_000_000
_SMOOTHING = 2
_BLOCK_BYTES = 8 << 20
_TILE_KEYS = ["lang", "strip", "band"]
# Byte lookup table: lowercase ASCII letters, keep non-ASCII bytes, and map the rest to a space.
_TERM_BYTE_TABLE = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    "u1",
)


class TermMatrix(NamedTuple):
    """A sparse source-by-term count matrix for each language.

    `cells`: lang, source, term, the source's `count` and `rate`, `lang_count` and `lang_rate`.

    `groups`: lang, source, its `row` in the matrix, the smoothed `zero_rate` of an absent term, and
    the language's `n_terms` and `n_sources`.
    """

    cells: DataFrame
    groups: DataFrame


def count_terms(
    documents_df: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    *,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> TermMatrix:
    """Count terms by language and source, keeping those in at least `min_documents` rows of the language.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Long texts are
    not truncated. A null text, language or source is treated as an empty string, and groups without
    terms are kept. Duplicate rows are counted separately. Other columns are ignored, and empty
    input gives empty DataFrames.
    """
    columns = {"lang": lang, "source": source, "text": text}
    texts_df = documents_df.select(
        *(text_or_empty(name).alias(alias) for alias, name in columns.items())
    )
    schema = "lang string, source string, term string, count long, documents long"
    term_window = Window.partitionBy("lang", "term")
    cells_df = store(
        texts_df.mapInArrow(_count_terms_per_block, schema)
        .groupBy(*GROUP_COLUMNS, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "documents": F.sum("documents").over(term_window),
                "lang_count": F.sum("count").over(term_window),
                "is_first": col("source") == F.min("source").over(term_window),
            }
        )
        .where(col("documents") >= min_documents)
        .drop("documents"),
        "term-counts",
    )

    lang_window = Window.partitionBy("lang")
    counts_df = cells_df.select(*GROUP_COLUMNS, "count", "is_first")
    groups_df = store(
        counts_df.union(texts_df.select(*GROUP_COLUMNS, lit(0), lit(False)))
        .groupBy(GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"), count_if("is_first").alias("n_first"))
        .select(
            *GROUP_COLUMNS,
            "total",
            # Put large sources first so that sparse rows are adjacent and share empty quadrants.
            (row_number().over(lang_window.orderBy(desc("total"), "source")) - 1).alias(
                "row"
            ),
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("n_first").over(lang_window).alias("n_terms"),
            F.count("*").over(lang_window).alias("n_sources"),
        ),
        "term-groups",
    )
    rates = {
        "rate": _smoothed_rate("count", "total"),
        "lang_rate": _smoothed_rate("lang_count", "lang_total"),
    }
    zero_rate = when(col("n_terms") > 0, _smoothed_rate("0", "total")).otherwise(1)
    return TermMatrix(
        join_on(cells_df.drop("is_first"), groups_df, GROUP_COLUMNS).withColumns(rates),
        groups_df.withColumn("zero_rate", zero_rate),
    )


def find_distinctive_terms(matrix: TermMatrix, top: int = 10) -> DataFrame:
    """Return each source's most overrepresented terms relative to its language.

    Rows are (lang, source, term, value, rank). Ties are broken by the byte order of `term`.
    """
    overrepresented_df = matrix.cells.where(col("rate") > col("lang_rate"))
    scored_df = overrepresented_df.select(
        *GROUP_COLUMNS, "term", _chi_square_term("rate", "lang_rate").alias("value")
    )
    return _add_rank(scored_df, "term").where(col("rank") <= top)


def compute_source_distances(
    matrix: TermMatrix, strip_terms: int = STRIP_TERMS
) -> DataFrame:
    """Return pairwise distances between the sources of each language, ranked farthest first.

    Rows are (lang, source, other, value, rank). Ties are broken by the byte order of `other`. In a
    language without terms, all values are 0. A task holds two tiles at a time, each covering 64
    sources and about `strip_terms` terms.
    """
    band, other_band = col("band"), col("partner")
    excess_df = (
        _build_tiles(matrix, strip_terms)
        .withColumn("partner", explode(sequence(lit(0), col("n_bands") - 1)))
        .withColumns(
            {"upper": least(band, other_band), "lower": greatest(band, other_band)}
        )
        .groupBy("lang", "strip", "upper", "lower")
        .applyInArrow(
            _compare_tiles, "lang string, row int, other_row int, excess long"
        )
        .groupBy("lang", "row", "other_row")
        .agg(F.sum("excess").alias("excess"))
    )
    other_groups_df = matrix.groups.select("lang", "row", "source", "zero_rate")
    other_groups_df = other_groups_df.toDF(
        "lang", "other_row", "other", "other_zero_rate"
    )
    zero_baseline = col("n_terms") * _chi_square_term("zero_rate", "other_zero_rate")
    swapped_pair = struct(col("other").alias("source"), col("source").alias("other"))
    symmetric_pairs = inline(array(struct("source", "other"), swapped_pair))
    distances_df = (
        excess_df.join(matrix.groups, ["lang", "row"])
        .join(other_groups_df, ["lang", "other_row"])
        .select("lang", symmetric_pairs, (zero_baseline + col("excess")).alias("value"))
    )
    return _add_rank(distances_df, "other")


def _smoothed_rate(count: str, total: str) -> Column:
    """Return the smoothed rate, using decimals to avoid overflow beyond nine billion occurrences."""
    numerator = f"CAST({count} + {_SMOOTHING} AS DECIMAL(20, 0)) * {_RATE_SCALE}"
    return expr(f"1 + {numerator} DIV ({total} + {_SMOOTHING} * n_terms)")


def _chi_square_term(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) DIV ({p} + {q})")


def _chi_square_terms_np(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _add_rank(df: DataFrame, tiebreak_col: str) -> DataFrame:
    rank_window = Window.partitionBy(GROUP_COLUMNS).orderBy(desc("value"), tiebreak_col)
    return df.withColumn("rank", row_number().over(rank_window))


def _count_terms_per_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate occurrence and document counts by group and term in each block before the shuffle."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        data, sizes = from_binary_array(block["text"])
        words = EncodedWords.of(
            to_binary_array(_TERM_BYTE_TABLE[data], sizes).view(pa.string())
        )
        key_columns = {name: block[name].combine_chunks() for name in GROUP_COLUMNS}
        key_codes = (
            pc.dictionary_encode(column).indices.to_numpy()
            for column in key_columns.values()
        )
        first_indices, group_ids = group_pairs(*key_codes)

        doc_indices = words.owners
        cell_ids = (
            words.ids.astype(np.int64) * len(first_indices) + group_ids[doc_indices]
        )
        occurrences = np.sort(cell_ids * len(block) + doc_indices)
        is_cell_start = run_start_mask(occurrences // len(block))
        term_ids, cell_groups = np.divmod(
            occurrences[is_cell_start] // len(block), len(first_indices)
        )
        counts = run_lengths(is_cell_start)
        partial_counts = pa.table(
            {
                **{
                    name: column.take(first_indices[cell_groups])
                    for name, column in key_columns.items()
                },
                "term": words.vocabulary.take(term_ids),
                "count": counts,
                "documents": segment_sums(
                    run_start_mask(occurrences), counts, np.int64
                ),
            }
        )
        yield from partial_counts.to_batches(1 << 16)


def _build_tiles(matrix: TermMatrix, strip_terms: int) -> DataFrame:
    """Return every tile with the `zero_rates` of its sources. All-zero tiles have null tree columns."""
    n_strips = greatest(ceil(col("n_terms") / strip_terms), lit(1))
    band = floor(col("row") / SIDE).alias("band")
    # Put frequent terms first so that sparse columns are adjacent.
    strip_window = Window.partitionBy("lang", "strip").orderBy(
        desc("lang_count"), "term"
    )
    schema = (
        "lang string, strip long, band long, n_squares long, shape binary, rates binary"
    )
    trees_df = (
        matrix.cells.withColumn("strip", pmod(xxhash64("term"), n_strips))
        .select(
            "lang",
            "strip",
            band,
            "row",
            dense_rank().over(strip_window).alias("place"),
            "rate",
        )
        .groupBy(_TILE_KEYS)
        .applyInArrow(_build_tile, schema)
    )
    zero_rates = array_sort(collect_list(struct("row", "zero_rate")))["zero_rate"]
    bands_df = matrix.groups.groupBy("lang", band, "n_terms", "n_sources").agg(
        zero_rates.alias("zero_rates"), ceil(col("n_sources") / SIDE).alias("n_bands")
    )
    grid_df = bands_df.withColumn("strip", explode(sequence(lit(0), n_strips - 1)))
    return grid_df.join(store(trees_df, "quadtrees"), _TILE_KEYS, "left")


def _build_tile(cells: pa.Table) -> pa.Table:
    rows = cells["row"].to_numpy() % SIDE
    columns = cells["place"].to_numpy() - 1
    n_squares, shape, order = quadtree.encode(rows, columns)
    rates = cells["rate"].to_numpy()[order].astype("<i4").tobytes()
    tile_key = {name: cells[name][:1] for name in _TILE_KEYS}
    return pa.table(
        {**tile_key, "n_squares": [n_squares], "shape": [shape], "rates": [rates]}
    )


class _Tile(NamedTuple):
    first_row: int
    tree: Quadtree
    rates: np.ndarray
    zero_rates: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Tile:
        tree = Quadtree.decode(row["n_squares"] or 0, row["shape"] or b"")
        rates = np.frombuffer(row["rates"] or b"", "<i4").astype(np.int64)
        return cls(row["band"] * SIDE, tree, rates, np.array(row["zero_rates"]))

    def against_zeros(self, zero_rates: np.ndarray) -> np.ndarray:
        """Return how much each row's leaves add to its distance from all-zero rows with `zero_rates`.

        Leaves with the same row and rate, such as a source's singleton terms, are evaluated once.
        """
        first_indices, group_ids = group_pairs(self.tree.rows, self.rates)
        rows = self.tree.rows[first_indices]
        rates = self.rates[first_indices]
        leaf_excess = _chi_square_terms_np(
            rates[:, None], zero_rates
        ) - _chi_square_terms_np(self.zero_rates[rows, None], zero_rates)
        lengths = np.bincount(rows, minlength=len(self.zero_rates))
        return segment_sums(leaf_excess * np.bincount(group_ids)[:, None], lengths)


def _compare_tiles(tiles: pa.Table) -> pa.Table:
    """Return the excess distance over the all-zero baseline for row pairs of one or two tiles."""
    decoded_tiles = [_Tile.of(row) for row in tiles.sort_by("band").to_pylist()]
    upper, lower = decoded_tiles[0], decoded_tiles[-1]
    excess = (
        upper.against_zeros(lower.zero_rates) + lower.against_zeros(upper.zero_rates).T
    )
    zero_baseline = _chi_square_terms_np(upper.zero_rates[:, None], lower.zero_rates)
    for upper_leaves, lower_leaves in upper.tree.common_leaves(lower.tree):
        rows = upper.tree.rows[upper_leaves]
        other_rows = lower.tree.rows[lower_leaves]
        p = upper.rates[upper_leaves]
        q = lower.rates[lower_leaves]
        # Both leaves were already scored against a zero count, so subtract those contributions.
        correction = _chi_square_terms_np(
            p, lower.zero_rates[other_rows]
        ) + _chi_square_terms_np(q, upper.zero_rates[rows])
        np.add.at(
            excess,
            (rows, other_rows),
            _chi_square_terms_np(p, q) - correction + zero_baseline[rows, other_rows],
        )

    rows, other_rows = np.indices(excess.shape, np.int32)
    rows = rows + upper.first_row
    other_rows = other_rows + lower.first_row
    above_diagonal = rows < other_rows
    pairs = {
        "row": rows[above_diagonal],
        "other_row": other_rows[above_diagonal],
        "excess": excess[above_diagonal],
    }
    return pa.table(
        {"lang": pa.repeat(tiles["lang"][0], int(above_diagonal.sum())), **pairs}
    )
