"""A distributed n-gram language model, stored as sharded Elias-Fano tries.

Neither the corpus nor the model has to fit on one machine. Documents are stored in *blocks*, and
words and n-grams are hash-partitioned into *shards*. A block sends each shard its distinct n-grams
once, with counts during training and as queries during scoring, and the shard replies from its own
file. N-grams that share a context are colocated, but frequent contexts are split across shards.

The model uses Jelinek-Mercer interpolation between each order and the next lower one:

    P(w | h) = (c(h, w) + m(h) P(w | h without its first word)) / (c(h) + m(h))

The smoothing mass m grows with c(h) at the rate typical of the number of distinct successors. It
needs no other context statistic, so a context can safely be split. Unigrams use add-0.1 smoothing.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from panelcast.llm import ngram_tasks as tasks
from panelcast.llm.frames import (
    get_shuffle_partitions,
    store,
    materialize_at,
    text_or_empty,
)
from panelcast.llm.messages import MESSAGE_SCHEMA
from panelcast.llm.ngram_tasks import NgramModel
from panelcast.sources.files import HadoopFolder
from panelcast.sources.scratch import new_scratch_path, temporary_folder

TOKENS_PER_SHARD = 1_000_000
_SETTINGS_FILE = "model.json"


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized blocks of documents, encoded with the vocabulary IDs of `model`."""

    model: NgramModel
    blocks: DataFrame
    key: str


def train_language_model(
    documents: DataFrame,
    train_filter: Column | None = None,
    *,
    order: int = 2,
    folder: str | None = None,
    key: str = "doc_id",
    text_col: str = "text",
) -> EncodedCorpus:
    """Count all n-grams in the rows matching `train_filter` (default: all rows) and write a model.

    Return the model and all of `documents`, encoded for `score_corpus`. `folder` must be new or
    empty, and accessible to Arrow on every executor; it defaults to a scratch folder.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
    empty text yields only the end token. Long texts are not truncated and rows are not
    deduplicated. With no training rows, every token maps to the unknown word with probability 1.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    spark = documents.sparkSession
    model_dir = HadoopFolder(spark, folder or new_scratch_path(spark, "language-model"))
    if model_dir.entries():
        raise FileExistsError(f"{model_dir.path} is not empty")

    with temporary_folder(spark, "tokenized") as temp_dir:
        is_train = lit(True) if train_filter is None else train_filter
        tokenized = materialize_at(
            temp_dir, _tokenize_documents(documents, is_train, key, text_col)
        )
        n_tokens = tokenized.agg(F.sum("n_tokens")).first()[0] or 0
        n_shards = max(
            math.ceil(n_tokens / TOKENS_PER_SHARD), get_shuffle_partitions(documents)
        )
        model = NgramModel(model_dir.uri, order, n_shards)
        blocks = _map_to_vocabulary_ids(tokenized, model, tasks.build_vocabulary)
    totals = blocks.agg(F.sum("n_learnt"), F.sum("n_new_words")).first()
    model = replace(model, n_tokens=totals[0] or 0, n_words=totals[1] or 0)

    counts = []
    for length in range(2, order + 1):
        requests = _run_block_task(
            blocks, counts, MESSAGE_SCHEMA, tasks.send_counts, model, length
        )
        counts.append(
            store(_run_shard_task(requests, tasks.build_trie, model, length), "counts")
        )
    model_dir.create_text(_SETTINGS_FILE, json.dumps(asdict(model)))
    return EncodedCorpus(model, blocks, key)


def load_language_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model written to `folder` by a completed `train_language_model` run."""
    model_dir = HadoopFolder(spark, folder)
    return NgramModel(
        **{**json.loads(model_dir.read_text(_SETTINGS_FILE)), "folder": model_dir.uri}
    )


def encode_corpus(
    documents: DataFrame,
    model: NgramModel,
    *,
    key: str = "doc_id",
    text_col: str = "text",
) -> EncodedCorpus:
    """Encode new documents for `score_corpus` using a trained model's vocabulary."""
    with temporary_folder(documents.sparkSession, "tokenized") as temp_dir:
        tokenized = materialize_at(
            temp_dir, _tokenize_documents(documents, lit(False), key, text_col)
        )
        return EncodedCorpus(
            model, _map_to_vocabulary_ids(tokenized, model, tasks.look_up_words), key
        )


def score_corpus(corpus: EncodedCorpus) -> DataFrame:
    """Return one row (key, n_tokens, n_known, unigram_score, score) per input row.

    Scores are log10 probabilities of the whole text. Duplicate rows and null keys are scored like
    any other row, extra columns are ignored, and empty input gives empty output.
    """
    model = corpus.model
    blocks = corpus.blocks
    probabilities = []
    for length in range(2, model.order + 1):
        requests = _run_block_task(
            blocks, probabilities, MESSAGE_SCHEMA, tasks.send_queries, model, length
        )
        probabilities.append(
            store(
                _run_shard_task(requests, tasks.look_up_ngrams, model, length),
                "probabilities",
            )
        )
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()
    schema = f"key {key_type}, n_tokens long, n_known long, unigram_score double, score double"
    scores = _run_block_task(blocks, probabilities, schema, tasks.score_block, model)
    return scores.withColumnRenamed("key", corpus.key)


def _tokenize_documents(
    documents: DataFrame, is_train: Column, key: str, text_col: str
) -> DataFrame:
    df = documents.select(
        col(key).alias("key"),
        text_or_empty(text_col).alias("text"),
        coalesce(is_train, lit(False)).alias("learns"),
    )
    keys_field = f"keys array<{df.schema['key'].dataType.simpleString()}>"
    schema = f"block long, {keys_field}, lengths binary, tokens binary, words binary, n_tokens long"
    return df.mapInArrow(tasks.tokenize, schema)


def _map_to_vocabulary_ids(
    tokenized: DataFrame, model: NgramModel, shard_task: Callable
) -> DataFrame:
    """Map block-local word IDs to global vocabulary IDs and materialize the blocks."""
    requests = _run_block_task(
        tokenized.select("block", "words"), [], MESSAGE_SCHEMA, tasks.send_words, model
    )
    schema = (
        f"block long, keys {tokenized.schema['keys'].dataType.simpleString()}, lengths binary,"
        " tokens binary, counts binary, n_learnt long, n_new_words long"
    )
    replies = [_run_shard_task(requests, shard_task, model)]
    return store(
        _run_block_task(tokenized, replies, schema, tasks.renumber, model), "corpus"
    )


def _run_block_task(
    blocks: DataFrame,
    replies: list[DataFrame],
    schema: str,
    task: Callable,
    *task_args: object,
) -> DataFrame:
    """Run `task(block, inboxes, *task_args)` on each block, with one inbox per `replies` entry."""
    if not replies:

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from task(batch.slice(row, 1), [], *task_args).to_batches()

        return blocks.mapInArrow(process_batches, schema)

    steps = range(len(replies))

    def process_block(block, inbox):
        return task(
            block,
            [inbox.filter(pc.field("step") == step) for step in steps],
            *task_args,
        )

    inboxes = reduce(
        DataFrame.union, (replies[n].withColumn("step", lit(n)) for n in steps)
    )
    cogrouped = blocks.groupBy("block").cogroup(inboxes.groupBy("recipient"))
    return cogrouped.applyInArrow(process_block, schema)


def _run_shard_task(
    requests: DataFrame, task: Callable, model: NgramModel, *task_args: object
) -> DataFrame:
    """Run `task(inbox, model, *task_args)` on each shard and return the replies.

    An empty sentinel message forces every shard to run, so a missing shard file is always an error.
    """
    sentinel_id = lit(-1).cast("long")
    sentinel_messages = requests.sparkSession.range(model.shards).select(
        "id", sentinel_id, lit(b"")
    )

    def process_shard(inbox):
        return task(inbox, model, *task_args)

    replies = (
        requests.union(sentinel_messages)
        .groupBy("recipient")
        .applyInArrow(process_shard, MESSAGE_SCHEMA)
    )
    return replies.where(col("recipient") != sentinel_id)
