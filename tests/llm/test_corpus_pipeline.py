from __future__ import annotations

from functools import partial
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from panelcast.llm.frames import store
from panelcast.llm.inputs import SECRET_CONF_KEY
from panelcast.session import session_settings
from tests.llm.samples import apply_random_edits, junk, prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(Random(13), 40)


@pytest.fixture
def tables(spark, frame, tokenizer_file, tmp_path):
    benchmark_df = frame("item_id long, text string", [(1, BENCHMARK_ITEM), (2, None)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    with session_settings(spark, {SECRET_CONF_KEY: "made-up secret"}):
        yield str(tmp_path)


def collect_stage_outputs(spark, docs_df, data_dir) -> dict[str, list]:
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes or name == "packing"
        outputs[name] = docs_df.orderBy("doc_id").collect()
    return outputs


def test_each_stage_produces_expected_output(spark, frame, tables, plain_encoding):
    rng = Random(14)
    clean_text = prose(rng, 200)
    texts = [
        clean_text.upper(),
        clean_text,
        apply_random_edits(rng, clean_text, 2),
        junk(rng, 90),
        f"{prose(rng, 60)} {BENCHMARK_ITEM}",
        # Synthetic PII: an email address and a date of birth.
        f"{prose(rng, 900)} jo@example.com, born 1.2.1980",
    ]
    docs_df = frame(
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)],
    )
    outputs = collect_stage_outputs(spark, docs_df, tables)
    assert {
        name: sorted({row.doc_id for row in rows}) for name, rows in outputs.items()
    } == {
        "quality_rules": [1, 2, 4, 5],
        "near_duplicates": [1, 4, 5],
        "decontamination": [1, 5],
        "pseudonyms": [1, 5],
        "packing": [1, 5],
    }
    unchanged, pseudonymised = outputs["pseudonyms"]
    assert unchanged.text == clean_text and "jo@example" not in pseudonymised.text
    assert pseudonymised.n_chars == len(pseudonymised.text) == len(texts[5]) + 2
    n_tokens = sum(row.length for row in outputs["packing"] if row.doc_id == 5)
    assert n_tokens == len(plain_encoding(pseudonymised.text)) + 1
    chunks = sorted(
        (row.piece, row.ids) for row in outputs["packing"] if row.doc_id == 5
    )
    token_ids = np.frombuffer(b"".join(id_bytes for _, id_bytes in chunks), "<u4")
    assert token_ids.tolist() == [*plain_encoding(pseudonymised.text).ids, 2]


def test_preserves_input_columns_with_colliding_names(spark, rough, tables):
    rows = collect_stage_outputs(spark, rough, tables)["pseudonyms"]
    assert [row.doc_id for row in rows] == [None, 8, 20, 21]
    assert {value for row in rows for value in row[2:]} == {"mine"}


def test_empty_input_produces_empty_output(spark, frame, tables):
    frame(DOCUMENT_SCHEMA, []).write.parquet(f"{tables}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, tables)
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, documents, tables, monkeypatch
):
    documents(["text"]).write.parquet(f"{tables}/documents.parquet")
    started_stages = []
    pending_errors = [ConnectionError]

    def fake_stage(name, _, docs_df, __):
        started_stages.append(name)
        if name == "pseudonyms" and pending_errors:
            raise pending_errors.pop()
        return docs_df

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(fake_stage, name)) for name in stage_names],
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, tables, f"{tables}/out")
    assert corpus_pipeline.run(spark, tables, f"{tables}/out").collect() == [
        (0, "text")
    ]
    assert started_stages == stage_names[:4] + stage_names[3:]
    with session_settings(spark, {SECRET_CONF_KEY: "another made-up secret"}):
        corpus_pipeline.run(spark, tables, f"{tables}/out")
    assert started_stages[-5:] == stage_names
