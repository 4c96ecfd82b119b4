"""Group near-duplicate documents using candidate pairs from an LSH forest.

1. Exact duplicates are linked by a fingerprint of their shingle set, and only one representative
   moves on to the next step.
2. The forest generates a bounded number of candidate neighbours for each representative.
3. Where a bucket is too large for the forest to list all neighbours, an exact prefix filter (Xiao
   et al., 2008) takes over. It first compares each document with the centres of its buckets, and
   then searches only for edges between documents that are still in different groups.
4. Pages assembled from boilerplate paragraphs have no rare shingle, so the prefix filter would
   pair most of them. They are rehashed into progressively more and deeper trees until they
   separate. Edited copies of one document rarely separate at any depth, so a document is rehashed
   only while its candidate pair count exceeds the number of labels the trees would assign to it.

Apart from exact duplicates, every edge is verified against the full shingle sets. No step
enumerates all pairs within a group.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    min_by,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zip_with,
)

from panelcast.llm.forest import LshForest
from panelcast.llm.frames import (
    get_shuffle_partitions,
    store,
    compute_text_struct,
    unique_column_name,
)
from panelcast.llm.shingles import ShingleSets
from panelcast.operators.components import connected_components
from panelcast.operators.joins import join_on
from panelcast.session import session_settings

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, upper array<long>, lower array<long>"
)
_SHINGLE_SET_SCHEMA = "shingles array<long>, n_shingles long, parities array<long>"
_FIRST_DEEP_LEVEL, _LEVEL_STEP = 12, 4
# Every table here grows with the corpus, so disable broadcast joins even for small inputs.
_DISABLE_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Let Spark prefilter one side of a join with a fixed-size (2 MB) Bloom filter of the other side.
_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 24),
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Minimum Jaccard similarity (`percent`) between two sets of `width`-word shingles."""

    width: int = 5
    percent: int = 75

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        # Reference `overlap` only once, or Spark would recompute the intersection for each use.
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def find_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row (key, n_shingles, component_id, kept) for each row of `documents`.

    `component_id` is the smallest key in the connected component, and the document with that key
    is kept. A null, empty or blank text has no shingles and matches nothing. A text shorter than
    the shingle width forms a single shingle, and long texts are not truncated. Rows that share a
    key count as one document, which can match through any of its texts. A row with a null key
    cannot be referenced, so it is kept and has no component. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = documents.select(col(key).alias("doc_id"), col(text).alias("text"))
    sketches = store(_compute_sketches(texts, similarity, forest), "sketches")
    with session_settings(documents.sparkSession, _DISABLE_BROADCAST_CONF):
        mappings = _build_component_mappings(texts, sketches, similarity, forest)
    return _add_group_ids(sketches, mappings).select(
        col("doc_id").alias(key),
        "n_shingles",
        col("group").alias("component_id"),
        col("doc_id").eqNullSafe(col("group")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all their columns.

    Rows that share a key are deduplicated to the first in text order, and rows with a null key
    are deduplicated by text. Only those rows are sorted. The rest are anti-joined against the
    dropped and repeated keys, which needs no shuffle while that table is small enough to broadcast.
    """
    groups = find_duplicate_groups(documents, similarity, forest, key=key, text=text)
    temp_col = unique_column_name(documents, "place")
    key_counts = groups.groupBy(col(key).alias(temp_col), "kept").count()
    affected_keys = store(
        key_counts.where(~col("kept") | (col("count") > 1)), "affected-keys"
    )
    join_condition = col(key) == col(temp_col)

    def deduplicate(rows: DataFrame, partition_col: str) -> DataFrame:
        window = Window.partitionBy(partition_col).orderBy(text)
        numbered = rows.withColumn(temp_col, row_number().over(window))
        return numbered.where(col(temp_col) == 1).drop(temp_col)

    keyed = documents.where(col(key).isNotNull())
    keyless = documents.where(col(key).isNull())
    unique_rows = keyed.join(
        affected_keys.select(temp_col), join_condition, "left_anti"
    )
    # Materialize separately so Spark sees how few keys repeat, even when many keys are dropped.
    repeated_keys = store(
        affected_keys.where("kept").select(temp_col), "repeating-keys"
    )
    repeated_rows = keyed.join(repeated_keys, join_condition, "left_semi")
    return unique_rows.union(deduplicate(repeated_rows, key)).union(
        deduplicate(keyless, text)
    )


def _build_component_mappings(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    forest: LshForest,
) -> list[DataFrame]:
    """Return (node, root) tables that, applied in order, map each document to its component."""
    spark = texts.sparkSession
    max_files = max(len(sketches.inputFiles()), spark.sparkContext.defaultParallelism)

    def materialize(rows: DataFrame, label: str) -> DataFrame:
        """Coalesce and store a table. It is smaller than the corpus, so it needs no more files."""
        return store(rows.coalesce(max_files), label)

    eligible = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    representatives = eligible.groupBy("fingerprint", "upper", "lower").agg(
        _min_doc_id("doc_id")
    )
    min_ids = eligible.groupBy("fingerprint").agg(_min_doc_id("other"))
    copies = join_on(eligible, min_ids, ["fingerprint"]).where(
        col("doc_id") != col("other")
    )

    neighbours = materialize(forest.neighbours(representatives), "neighbours")
    candidate_docs = materialize(_count_candidate_mentions(neighbours), "wanted")
    with session_settings(spark, _BLOOM_FILTER_CONF):
        sets = materialize(
            _compute_shingle_sets(texts, candidate_docs, similarity), "shingle-sets"
        )
    prefixes = materialize(
        _build_prefix_index(sets.where("crowded"), similarity), "prefixes"
    )
    # Do not coalesce this table or the edges: that would undo the splitting of a skewed group.
    prefixes = store(_filter_and_add_centres(prefixes, similarity), "prefixes")

    centre_pairs = prefixes.select("doc_id", col("centre").alias("other"))
    candidates = (
        neighbours.union(centre_pairs).where(col("doc_id") != col("other")).distinct()
    )
    candidates = _filter_by_parity(candidates, sets, similarity)
    edges = _confirmed(candidates, sets, similarity).union(
        copies.select("doc_id", "other")
    )
    mappings = [connected_components(store(edges, "links"))]

    def add_current_groups(entries: DataFrame) -> DataFrame:
        members = _add_group_ids(
            candidate_docs.where("crowded").select("doc_id"), mappings
        )
        return materialize(entries.drop("centre").join(members, "doc_id"), "entries")

    def merge_groups(pairs: DataFrame) -> None:
        pairs = _filter_by_parity(pairs, sets, similarity)
        group_edges = materialize(
            _confirmed(pairs, sets, similarity).select("group", "other_group"), "links"
        )
        if not group_edges.isEmpty():
            mappings.append(connected_components(group_edges))

    def resolve_or_defer(entries: DataFrame, n_trees: int) -> DataFrame | None:
        """Resolve documents that are cheaper to pair than to rehash; return any deferred ones."""
        entries = store(
            _add_candidate_counts(add_current_groups(entries), similarity), "entries"
        )
        pair_counts = entries.groupBy("doc_id").agg(
            F.sum("rivals").alias("load"), F.max("is_outsider").alias("seeks")
        )
        deferred = materialize(pair_counts.where(col("load") > n_trees), "jammed")
        # Every pair includes an outsider, so with this few, pairing is cheaper than rehashing.
        is_last = deferred.where("seeks").count() <= n_trees
        merge_groups(
            _find_cross_group_pairs(
                entries, deferred.limit(0) if is_last else deferred, similarity
            )
        )
        return None if is_last else deferred

    def get_tree_count(depth: int) -> int:
        return forest.trees_at(depth, similarity.percent / 100)

    for depth in count(_FIRST_DEEP_LEVEL, _LEVEL_STEP):
        if (deferred := resolve_or_defer(prefixes, get_tree_count(depth))) is None:
            return mappings
        deep_index = _deep_entries(
            sets.join(deferred, "doc_id"), forest, depth, get_tree_count(depth)
        )
        deep_index = store(deep_index, "entries")
        merge_groups(_pair_with_first_document(add_current_groups(deep_index)))
        if (
            deferred := resolve_or_defer(
                deep_index, get_tree_count(depth + _LEVEL_STEP)
            )
        ) is None:
            return mappings
        prefixes = prefixes.join(deferred, "doc_id", "left_semi")


def _min_doc_id(name: str) -> Column:
    return F.min("doc_id").alias(name)


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, forest: LshForest
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict[str, object]:
        sets = ShingleSets.of(batch, similarity.width)
        return {
            "n_shingles": sets.sizes,
            "fingerprint": sets.fingerprints(),
            **forest.labels(sets),
        }

    sketched = texts.select(
        "doc_id",
        compute_text_struct("text", sketch_batch, _SKETCH_SCHEMA).alias("sketch"),
    )
    return sketched.select("doc_id", "sketch.*")


def _count_candidate_mentions(neighbours: DataFrame) -> DataFrame:
    """Return (doc_id, crowded, mentions) for each document that appears in `neighbours`."""
    mentions = neighbours.select(
        explode(array_compact(array("doc_id", "other"))).alias("doc_id"),
        col("other").isNull().alias("crowded"),
    )
    aggregations = F.max("crowded").alias("crowded"), F.count("*").alias("mentions")
    return mentions.groupBy("doc_id").agg(*aggregations)


def _compute_shingle_sets(
    texts: DataFrame, candidate_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (doc_id, crowded, shingles, n_shingles, parities) for `candidate_docs`.

    The Bloom filter drops nearly all other texts at scan time, before the join's shuffle.
    """

    def shingle_batch(batch: pa.Array) -> dict[str, object]:
        sets = ShingleSets.of(batch, similarity.width)
        return {
            "shingles": sets.as_lists(),
            "n_shingles": sets.sizes,
            "parities": sets.parities(),
        }

    shingle_set = compute_text_struct("text", shingle_batch, _SHINGLE_SET_SCHEMA).alias(
        "set"
    )
    # Spark only builds a runtime Bloom filter from a join side that has a filter predicate.
    selected = texts.join(candidate_docs.where("mentions > 0"), "doc_id").distinct()
    return selected.select("doc_id", "crowded", shingle_set).select(
        "doc_id", "crowded", "set.*"
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the shingles that could be the rarest one a document shares with a near duplicate.

    Each document's shingles are ordered from rare to common. `remaining` counts them from the
    current one onward, so it bounds the overlap with any document that shares no rarer shingle.
    """
    # `version` distinguishes the texts of rows that share a key.
    sized = sets.withColumns(
        {"version": xxhash64("shingles"), "size": F.size("shingles").cast("long")}
    )
    postings = sized.select(
        "doc_id", "version", "size", explode("shingles").alias("shingle")
    )
    shared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    by_frequency = Window.partitionBy("doc_id", "version").orderBy(
        desc("holders"), "shingle"
    )
    remaining = row_number().over(by_frequency).cast("long").alias("remaining")
    ranked = join_on(postings, shared, ["shingle"]).select(
        "shingle", "doc_id", "size", remaining
    )
    return ranked.where(
        similarity.holds(col("remaining"), col("size"), col("remaining"))
    )


def _filter_and_add_centres(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep entries that could match their bucket's smallest document, and add its `centre`.

    The centre is the bucket's most typical document: the one with the lowest fraction of rarer
    shingles.
    """
    remaining = col("remaining")
    size = col("size")
    buckets = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        min_by("doc_id", struct(size / remaining, "doc_id")).alias("centre"),
    )
    can_match = similarity.holds(remaining, size, col("least_size"))
    return join_on(prefixes, buckets, ["shingle"]).where(can_match).drop("least_size")


def _deep_entries(
    sets: DataFrame, forest: LshForest, depth: int, n_trees: int
) -> DataFrame:
    """Build entries in the prefix index's format, with deep-tree labels in place of shingles."""

    def compute_labels(shingles):
        hashes = shingles.flatten().to_numpy()
        sizes = shingles.value_lengths().to_numpy()
        return forest.deep_labels(ShingleSets(hashes.view("u8"), sizes), depth, n_trees)

    labels = arrow_udf(compute_labels, "array<long>")("shingles")
    size = F.size("shingles").cast("long")
    labelled = sets.repartition(get_shuffle_partitions(sets), "doc_id").select(
        "doc_id", size.alias("size"), size.alias("remaining"), labels.alias("shingle")
    )
    return labelled.withColumn("shingle", explode("shingle"))


def _pair_with_first_document(entries: DataFrame) -> DataFrame:
    """Pair each document with the first in its bucket, to connect clusters of true duplicates."""
    first_docs = entries.groupBy("shingle").agg(
        _min_doc_id("other"), min_by("group", "doc_id").alias("other_group")
    )
    pairs = join_on(entries, first_docs, ["shingle"]).where(
        col("group") != col("other_group")
    )
    return pairs.select("doc_id", "other", "group", "other_group").distinct()


def _add_candidate_counts(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add the `is_strong` and `is_outsider` flags and each entry's candidate count (`rivals`).

    Every cross-group pair includes an *outsider*: a document outside the largest group in the
    shingle's bucket. The pair's smaller document is also *strong*: it has enough remaining
    shingles to match a document of its own size.
    """
    is_strong = col("is_strong")
    is_outsider = col("group") != col("largest")
    entries = entries.withColumn(
        "is_strong", similarity.holds(col("remaining"), col("size"), col("size"))
    )
    sort_key = struct("n_all", "group")
    bucket_stats = (
        entries.groupBy("shingle", "group")
        .agg(F.count("*").alias("n_all"), count_if(is_strong).alias("n_strong"))
        .groupBy("shingle")
        .agg(
            F.max(sort_key).alias("top"),
            *(F.sum(name).alias(name) for name in ("n_all", "n_strong")),
        )
        .withColumn("largest", col("top.group"))
    )
    n_eligible = when(is_strong, col("n_all")).otherwise(col("n_strong"))
    n_candidates = least(
        n_eligible, when(~is_outsider, col("n_all") - col("top.n_all"))
    )
    return join_on(entries, bucket_stats, ["shingle"]).select(
        *entries.columns, is_outsider.alias("is_outsider"), n_candidates.alias("rivals")
    )


def _find_cross_group_pairs(
    entries: DataFrame, deferred: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-group pairs that pass the index filter, unless both sides are `deferred`.

    Only outsiders probe the index, so members of a large group are never paired with each other.
    Two entries that are not strong, such as pages that share only a template, get different join
    keys and never match. The same applies to two deferred documents.
    """
    entries = entries.where("rivals > 0").join(deferred, "doc_id", "left")
    entries = entries.withColumn("is_free", col("load").isNull())
    outsiders = entries.where("is_outsider")
    for flag in ("is_strong", "is_free"):
        allowed_values = when(col(flag), lit([True, False])).otherwise(lit([True]))
        outsiders = outsiders.withColumn(f"other_{flag}", explode(allowed_values))
    entry_cols = ("size", "remaining", "group", "is_strong", "is_free")
    others = entries.select("shingle", "doc_id", *entry_cols).toDF(
        "shingle", "other", *(f"other_{name}" for name in entry_cols)
    )
    max_overlap = least("remaining", "other_remaining")
    pairs = join_on(
        outsiders, others, ["shingle", "other_is_strong", "other_is_free"]
    ).where(
        (col("group") != col("other_group"))
        & similarity.holds(max_overlap, col("size"), col("other_size"))
    )
    return pairs.select("doc_id", "other", "group", "other_group").distinct()


def _filter_by_parity(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune pairs by their parity bitmaps, so full sets are shuffled only for plausible matches.

    Each bit that differs between two bitmaps implies a shingle that is in only one of the sets.
    """
    left = sets.select("doc_id", "n_shingles", "parities").toDF(
        "doc_id", "size", "ours"
    )
    right = left.toDF("other", "other_size", "theirs")
    bit_diffs = zip_with("ours", "theirs", lambda x, y: bit_count(x.bitwiseXOR(y)))
    hamming_distance = aggregate(bit_diffs, lit(0), lambda acc, x: acc + x)
    size = col("size")
    other_size = col("other_size")
    can_match = similarity.holds(
        shiftright(size + other_size - hamming_distance, 1), size, other_size
    )
    joined = pairs.join(left, "doc_id").join(right, "other")
    return joined.where(can_match).select(pairs.columns)


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (doc_id, other, ...) whose full sets meet the similarity threshold."""
    left = sets.select("doc_id", col("shingles").alias("ours"))
    right = left.toDF("other", "theirs")
    intersection = array_intersect("ours", "theirs")
    sizes = [F.size(column).cast("long") for column in (intersection, "ours", "theirs")]
    joined = pairs.join(left, "doc_id").join(right, "other")
    return joined.where(similarity.holds(*sizes)).select(pairs.columns)


def _add_group_ids(rows: DataFrame, mappings: list[DataFrame]) -> DataFrame:
    """Add `group` by applying the mappings in order, defaulting to the document's own id."""
    rows = rows.withColumn("group", col("doc_id"))
    for mapping in mappings:
        joined = rows.join(mapping.toDF("group", "root"), "group", "left")
        rows = joined.withColumn("group", coalesce("root", "group")).drop("root")
    return rows
