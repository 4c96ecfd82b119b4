"""Turn raw documents into packed training sequences in five materialized stages.

Each stage takes a session, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns, including any extra ones. Every stage
processes texts of any length without truncation, and returns no rows for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from panelcast.llm.decontamination import parse_benchmark_items, find_leaks
from panelcast.llm.frames import SHUFFLE_CLEANUP_CONF
from panelcast.llm.inputs import SECRET_CONF_KEY, get_pseudonym_secret, read_table
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.packing import split_into_pieces, pack_pieces
from panelcast.llm.pseudonyms import pseudonymize
from panelcast.llm.quality_rules import apply_cascade, plan_cascade
from panelcast.llm.tokenizer import ByteTokenizer
from panelcast.plans.stages import StagedPipeline
from panelcast.session import session_settings
from panelcast.sources.inputs import InputTables
from panelcast.sources.tables import OutputTables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all with null or empty text."""
    return (
        apply_cascade(_wrap_row_in_struct(docs), plan_cascade(docs))
        .where("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest doc_id per near-duplicate group.

    Texts without words are not considered duplicates of each other and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    benchmark_items = parse_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    return (
        find_leaks(_wrap_row_in_struct(docs), benchmark_items)
        .where(~col("contaminated"))
        .select("document.*")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize `text` and recompute `n_chars`. All rows are kept, and null text stays null."""
    pseudonymized_df = pseudonymize(
        _wrap_row_in_struct(docs), get_pseudonym_secret(spark)
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("text").cast("long"))
    return pseudonymized_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a sequence and offset. Null text becomes a single end token.

    The pieces include their token `ids`, so `assemble_sequences` needs no other input.
    """
    pieces_df = split_into_pieces(docs, ByteTokenizer(spark))
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]
# Input tables that each stage reads in addition to the previous stage's output.
_EXTRA_INPUT_TABLES = {"quality_rules": ["documents"], "decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet and reading it back.

    Output goes to `out_dir`, or to the shared directory by default. A rerun with the same `out_dir`
    recomputes only incomplete stages and those whose inputs changed, or all if the secret changed.
    """
    outputs = OutputTables(spark, out_dir)
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    pipeline = StagedPipeline(InputTables(spark, sf_dir), outputs, settings=secret)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with session_settings(spark, SHUFFLE_CLEANUP_CONF):
            docs = pipeline.run(
                name,
                _EXTRA_INPUT_TABLES.get(name, []),
                partial(stage, spark, docs, sf_dir),
            )
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
