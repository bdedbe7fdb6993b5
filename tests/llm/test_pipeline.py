"""Tests for the corpus pipeline. All documents and credentials are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_key,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN = generate_text(1, 200)
LEAKY = generate_text(2, 50, "de")
LONG = generate_text(3, 30_000)
ROWS = [
    (0, CLEAN, "en"),
    (1, CLEAN.upper(), "en"),
    (2, f"{CLEAN} thing", None),
    (3, f"{LEAKY} password=made-up-1", "de"),
    (4, generate_text(4, 80, "de"), None),
    (4, generate_text(4, 80, "de"), None),
    (5, LONG, "en"),
    (6, None, "en"),
    (7, "", "en"),
    (8, "12 34", "en"),
    (9, generate_text(5, 40, "ru"), None),
    (None, generate_text(6, 40), "en"),
]


@pytest.fixture
def raw(spark):
    ids, texts, langs = zip(*ROWS, strict=True)
    return documents(spark, texts, langs, ids)


def test_each_stage_processes_previous_stage_output(spark, raw, tmp_path):
    ids_per_stage, docs = [], raw
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = with_conflicting_columns(
            docs, "lang_pred", "lang_score", "kept", "n_secrets"
        )
        stage(spark, input_df, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == raw.dtypes
        ids_per_stage.append(sorted(str(row.doc_id) for row in docs.collect()))
    assert ids_per_stage == [[*"0123445", "None"], [*"0345"], [*"0345"]]
    rows = collect_by_key(docs)
    assert (rows[0]["text"], rows[5]["text"], rows[4]["lang"]) == (CLEAN, LONG, "de")
    assert (rows[3]["text"], rows[3]["n_chars"]) == (
        f"{LEAKY} [REDACTED]",
        len(LEAKY) + 11,
    )


def test_run_packs_exactly_the_cleaned_texts(spark, raw, tmp_path, plain_ids):
    raw.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    texts = {0: CLEAN, 3: f"{LEAKY} [REDACTED]", 4: ROWS[4][1], 5: LONG}
    token_counts = dict(pieces.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(("stage", "rows"), [(1, 8), (2, 12)])
def test_downstream_stages_accept_unfiltered_input(spark, raw, stage, rows):
    assert corpus_pipeline.STAGES[stage][1](spark, raw, "").count() == rows


def test_empty_input_produces_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
