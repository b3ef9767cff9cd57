"""Tests for streaming jobs under failures that a clean restart does not cover."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import spark_work
from tradeloom.sources.saved_table import SavedTable
from tradeloom.sources.tables import read_table
from tradeloom.streaming import history
from tradeloom.streaming.corrections import CurrentTradesJob, RouteTotalsJob
from tradeloom.streaming.job import StreamJob
from tradeloom.streaming.monitors import RoundTripAlertsJob


def create_job(job_class, spark, base_dir, **options):
    return job_class(
        spark,
        f"{base_dir}/input",
        f"{base_dir}/output",
        f"{base_dir}/progress",
        **options,
    )


@pytest.fixture
def crashes(monkeypatch):
    """Make the second batch fail once after each of its writes, and restart the job every time."""
    crashed_folders = set()
    original_write = SavedTable._write
    original_run = StreamJob.run

    def write_then_crash(table, df, kind, label):
        original_write(table, df, kind, label)
        if label and label.endswith("batch-1") and table.folder not in crashed_folders:
            crashed_folders.add(table.folder)
            raise RuntimeError("staged crash")

    def run_with_restarts(job):
        try:
            original_run(job)
        except StreamingQueryException as exc:
            assert "staged crash" in str(exc)
            run_with_restarts(job)

    monkeypatch.setattr(SavedTable, "_write", write_then_crash)
    monkeypatch.setattr(StreamJob, "run", run_with_restarts)
    return crashed_folders


def messages(spark, first, last):
    """Generate one trade message per minute, alternating direction between two countries."""
    return spark.range(first, last).selectExpr(
        "id AS message_id",
        "concat('t', id % 20000) AS tid",
        "if(id % 2 = 0, 'B', 'C') AS origin",
        "if(id % 2 = 0, 'C', 'B') AS destination",
        "1 + id div 20000 AS price",
        "1L AS quantity",
        "timestamp_seconds(id * 60) AS sent_at",
    )


def generate_triangle_edges(spark, first, last):
    """Generate edges for 10,000 triangles: the first two edges of each, followed by the closing edges."""
    side_expr = "id div 10000"
    triangle_expr = "id % 10000"
    return spark.range(first, last).selectExpr(
        "id AS edge_id",
        f"concat({triangle_expr}, '.', {side_expr}) AS origin",
        f"concat({triangle_expr}, '.', ({side_expr} + 1) % 3) AS destination",
        f"CAST(1 + {side_expr} AS decimal(18,2)) AS price",
        "1L AS quantity",
        "1 AS load_no",
    )


@pytest.mark.parametrize(
    ("kind", "rows", "summary", "expected"),
    [
        (RoundTripAlertsJob, messages, "count(*)", 5),
        (RouteTotalsJob, messages, "sum(total_price)", 20_001),
    ],
)
def test_small_batch_does_not_rescan_history(
    spark, tmp_path, monkeypatch, kind, rows, summary, expected
):
    monkeypatch.setattr(history, "ROW_GROUP_BYTES", 4096)
    job = create_job(kind, spark, tmp_path)
    rows(spark, 0, 20_000).write.parquet(job.input_dir)
    job.run()
    rows(spark, 20_000, 20_001).write.parquet(job.input_dir, "append")
    with spark_work(spark) as metrics:
        job.run()
    assert metrics["rows_read"] < 4000
    assert job.result().selectExpr(summary).first()[0] == expected
