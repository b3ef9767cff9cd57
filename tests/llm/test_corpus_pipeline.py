"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import create_df
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text, split_words

FOOTER = generate_text("footer", 10)
QUESTION = generate_text("question", 20)
CLEAN_DOCS = [
    Doc(n, generate_text(n, 120) + f"\n{FOOTER}" * (n < 8), source="ab"[n % 2])
    for n in range(60)
]
LOW_QUALITY_DOCS = [
    Doc(100 + n, generate_text(-n - 0.5, 80).replace(" ", " ### ")) for n in range(6)
]
DUPLICATE_DOCS = [
    Doc(200, CLEAN_DOCS[20].text),
    Doc(201, CLEAN_DOCS[21].text.replace(" ", "  ")),
    CLEAN_DOCS[22],
]
CONTAMINATED_DOC = Doc(300, f"{generate_text('host', 100)} {QUESTION}")


def write_tables(spark, data_dir, docs):
    docs_df = documents(spark, docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc.doc_id, 1) for doc in docs[:30] + docs[:1]] + [
        (-7, 1),
        (None, 1),
        (100, None),
        (101, 0),
    ]
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    inputs_by_stage = {}

    def wrap_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            inputs_by_stage[name] = docs
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs_by_stage


@pytest.mark.parametrize("executors", ["kept", "lost"])
def test_each_stage_removes_only_expected_content(
    request, spark, tmp_path, stage_inputs, executors
):
    if executors == "lost":
        request.getfixturevalue("losses")
    write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            *EDGE_CASE_DOCS,
        ],
    )
    blocks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert len({tuple(docs.dtypes) for docs in stage_inputs.values()}) == 1
    stage_rows = [docs.collect() for docs in stage_inputs.values()]
    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_rows]
    assert [set(before - after) for before, after in zip(id_counts, id_counts[1:])] == [
        {*range(100, 106), *range(-6, 0), None, 2**63 - 1},
        set(),
        {200, 201, 22, -8},
        {300},
    ]
    assert [row.doc_id for row in stage_rows[-1] if FOOTER in row.text] == [7]
    assert all(
        row.n_chars == len(row.text) and row["a.b"] == "own a.b"
        for row in stage_rows[-1]
    )
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= set(
        id_counts[-1]
    )
    expected_word_count = sum(len(split_words(row.text)) for row in stage_rows[-1])
    assert sum(
        len(split_words(text)) for block in blocks for text in block.texts
    ) == pytest.approx(expected_word_count, abs=2)


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
