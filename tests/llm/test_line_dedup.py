import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.helpers import to_multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    lower,
    generate_text,
    uses_python_worker,
    to_document_rows,
)
from tradeloom.llm.line_dedup import (
    LineIndex,
    dedup_lines,
    drop_indexed_lines,
    hash_lines,
)

FOOTER = "All rights reserved by the publisher of this page"
LINES = [
    FOOTER,
    f" \t{FOOTER.upper()}\r",
    "é" * 40,
    "É" * 40,
    "😀" * 39,
    "",
    *(generate_text(n, 12) for n in range(30)),
]
DOCS = [
    Doc(n, "\n".join(random.Random(n).choices(LINES, k=4))) for n in range(40)
] + EDGE_CASE_DOCS
DOCS += [Doc(n, FOOTER) for n in range(40, 70)] + [
    Doc(None, FOOTER),
    Doc(40, FOOTER),
    Doc(40, f"other\n{FOOTER}"),
]
DOCS += [Doc(70, f"{FOOTER}\nshort\n" * 20_000), Doc(99, f"{FOOTER}\n{FOOTER}")]


def reference_dedup(docs):
    """Yield each document after line deduplication, with its original and dropped line counts."""
    doc_ids_by_line = defaultdict(set)

    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    def should_keep(doc, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc.doc_id == max(doc_ids - {None})
        )

    for doc in docs:
        for line in (doc.text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc.doc_id)
    for doc in docs:
        lines = (doc.text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc, line)]
        yield doc._replace(text=doc.text and "\n".join(retained_lines)), len(
            lines
        ), len(lines) - len(retained_lines)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("batches", "docs"),
    [(1, DOCS), (4, [doc for doc in DOCS if doc.doc_id != 2**63 - 1])],
)
def test_dedup_matches_reference_for_any_batch_count(spark, batches, docs):
    result = dedup_lines(documents(spark, docs), batches=batches)
    assert collect_multiset(result) == to_multiset(
        (*to_document_rows([doc]), *counts) for doc, *counts in reference_dedup(docs)
    )
    assert not uses_python_worker(result)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, []), batches=3).isEmpty()


def test_index_compacts_reopens_and_ignores_replays_and_incomplete_runs(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], LineIndex._write

    def record_plan_and_write(index, entries, *run):
        plans.append(entries._jdf.queryExecution().executedPlan().toString())
        original_write(index, entries, *run)

    monkeypatch.setattr(LineIndex, "_write", record_plan_and_write)
    (tmp_path / "level-0-batches-2-to-2-buckets-2-write-1").mkdir()
    for batch in (0, 1, 1, 2, 0):
        docs = documents(
            spark,
            [
                Doc(10 * batch + n, f"{FOOTER}\n{generate_text(10 * batch + n, 12)}")
                for n in (1, 2, 3)
            ],
        )
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2)
        index.add(batch, hash_lines(docs))

    assert [(run.level, run.first, run.last) for run in index.runs()] == [
        (1, 0, 1),
        (0, 2, 2),
    ]
    assert collect_multiset(index.entries().filter("documents > 1").drop("hash")) == {
        (9, 3): 1
    }
    deduplicated = drop_indexed_lines(docs, hash_lines(docs), index)
    assert sorted(deduplicated.select("doc.doc_id", "n_dropped").collect()) == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    assert (
        "SortMergeJoin" in plans[-1]
        and "LeftAnti" in plans[-1]
        and "Bucketed: true" in plans[-1]
    )
    for part_file in tmp_path.glob("*/part-*"):
        hashes = pq.read_table(part_file)["hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert not spark.catalog.listTables()
