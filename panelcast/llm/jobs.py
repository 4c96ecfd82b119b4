"""Jobs that run each operator with its production settings on a directory of Parquet tables.

The input tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html),
`benchmark` (item_id, text) and `labels` (doc_id, quality, toxic). Only some documents have labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from panelcast.llm import quality_rules
from panelcast.llm.alignment import align_corpus
from panelcast.llm.decontamination import parse_benchmark_items, find_leaks
from panelcast.llm.divergence import (
    count_terms,
    find_distinctive_terms,
    compute_source_distances,
)
from panelcast.llm.extraction import extract_main_text, train_block_labeller
from panelcast.llm.frames import bounded_sample, store
from panelcast.llm.inputs import get_pseudonym_secret, read_table
from panelcast.llm.language_model import score_corpus, train_language_model
from panelcast.llm.near_duplicates import find_duplicate_groups
from panelcast.llm.packing import split_into_pieces, pack_pieces
from panelcast.llm.pseudonyms import pseudonymize
from panelcast.llm.quality_classifier import (
    score_quality,
    extract_text_features,
    train_quality_model,
)
from panelcast.llm.simhash import group_by_fingerprint
from panelcast.llm.token_counts import count_tokens
from panelcast.llm.tokenizer import ByteTokenizer, PieceTokenizer
from panelcast.llm.toxicity import (
    SEVERITY_THRESHOLDS,
    score_toxicity,
    train_classifier_chain,
    with_severity_labels,
)

LABELLED_SAMPLE_SIZE = 20_000
_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a block labeller trained on a sample of the same pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and report the counts and types found."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(documents, get_pseudonym_secret(spark))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, best benchmark match and full list of matches.

    Ties for the best score are broken by the smallest item_id.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = find_leaks(
        documents, parse_benchmark_items(read_table(spark, data_dir, "benchmark"))
    )
    best_matches = F.filter(
        "leaks", lambda leak: leak["score"] == array_max("leaks.score")
    )
    return matches.withColumn("best", get(best_matches, 0)).select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), "best.*", "leaks"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category and overall toxicity probabilities.

    Categories are the `toxic_*` columns of `labels`, such as `toxic_insult`, or severity levels if
    there are none. Overall toxicity is predicted last in the classifier chain. A document with
    conflicting labels contributes one training example per label.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    categories = [name for name in labels.columns if name.startswith("toxic_")]
    labels = labels.select("doc_id", *categories, "toxic").dropna(
        subset=["doc_id", "toxic"]
    )
    labelled = store(_sample_labelled_documents(documents, labels), "labelled")
    if not categories:
        labelled = with_severity_labels(labelled)
        categories = list(SEVERITY_THRESHOLDS)
    chain = train_classifier_chain(
        labelled, [*categories, "toxic"], sample_size=LABELLED_SAMPLE_SIZE
    )
    score_columns = [f"{category}_score" for category in reversed(chain.categories)]
    is_toxic = (col("toxic_score") >= 0.5).alias("toxic")
    return score_toxicity(documents, chain).select("doc_id", is_toxic, *score_columns)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, broken down by line."""
    return count_tokens(read_table(spark, data_dir, "documents"), ByteTokenizer(spark))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return each document's base metrics and `kept` flag.

    `base_failed` marks documents that are too short or too repetitive.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cascade = quality_rules.plan_cascade(documents, report=_BASE_METRICS)
    evaluated = quality_rules.apply_cascade(documents, cascade, report=_BASE_METRICS)
    base_failed = (col("n_words") < quality_rules.MIN_WORDS) | (
        100 * col("n_repeat_words") > quality_rules.MAX_REPEAT_PERCENT * col("n_words")
    )
    return evaluated.select(
        "doc_id", *_BASE_METRICS, base_failed.alias("base_failed"), "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding a third of them out of training."""
    documents = read_table(spark, data_dir, "documents")
    featurized = store(
        documents.select("doc_id", extract_text_features().alias("features")),
        "features",
    )
    held_out = _assign_fold(3) == 1
    positive_labels = read_table(spark, data_dir, "labels").where(
        ~held_out & (col("quality") == 1)
    )
    positives = _sample_labelled_documents(featurized, positive_labels.select("doc_id"))
    model = train_quality_model(
        positives, featurized.where(~held_out), features="features"
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(featurized, model, features="features").select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"), ByteTokenizer(spark)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    held_out = _assign_fold(10) == 0
    corpus = train_language_model(read_table(spark, data_dir, "documents"), ~held_out)
    return score_corpus(corpus).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(corpus.model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and include a digest of the alignment."""

    def hash_groups(groups: Column) -> Column:
        return when(groups != "", sha2(groups, 256)).otherwise("")

    documents = read_table(spark, data_dir, "documents")
    aligned = align_corpus(
        documents, ByteTokenizer(spark), PieceTokenizer(spark), keep=hash_groups
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash, its near-duplicate group and whether it is kept."""
    groups = group_by_fingerprint(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances and each source's top 10 distinctive terms, per language."""
    term_counts = count_terms(read_table(spark, data_dir, "documents"))

    def to_output_schema(df: DataFrame, part: str, item_col: str) -> DataFrame:
        label_columns = lit(part).alias("part"), col(item_col).alias("item")
        return df.select("lang", "source", *label_columns, "value", "rank")

    distances = to_output_schema(compute_source_distances(term_counts), "pair", "other")
    return distances.union(
        to_output_schema(find_distinctive_terms(term_counts), "term", "term")
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _sample_labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to at most `LABELLED_SAMPLE_SIZE` labels, which bounds the broadcast size."""
    return documents.join(
        broadcast(bounded_sample(labels, LABELLED_SAMPLE_SIZE, "doc_id")), "doc_id"
    )
