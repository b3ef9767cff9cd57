"""Helpers for building small test inputs and comparing results."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.schemas import LOADED_EDGE_SCHEMA
from tradeloom.session import HOT_KEY_ROWS_CONF

# Force small inputs through the large-table code paths: hot keys are split and automatic broadcast joins are disabled.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_CONF: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}


class Edge(NamedTuple):
    edge_id: int
    origin: str
    destination: str
    price: Decimal
    quantity: int = 1
    load_no: int = 1


def parse_edges(text):
    """Parse an edge list: 'B>C:1 C>B:2.5' gives an edge from B to C priced at 1 and a reverse edge priced at 2.5."""
    edge_fields = (token.replace(">", ":").split(":") for token in text.split())
    return [
        Edge(edge_id, origin, destination, Decimal(price))
        for edge_id, (origin, destination, price) in enumerate(edge_fields, 1)
    ]


def random_edges(seed, vertices, count, prices=30):
    """Generate a multigraph with ties, self-loops and non-positive prices. Every third edge originates at V0."""
    rng = random.Random(seed)
    vertex_ids = [f"V{index}" for index in range(vertices)]
    return [
        Edge(
            edge_id,
            rng.choice(vertex_ids) if edge_id % 3 else vertex_ids[0],
            rng.choice(vertex_ids),
            Decimal(rng.randint(-1, prices)) / 4,
            rng.randint(-2, 40),
            rng.randint(1, 4),
        )
        for edge_id in range(1, count + 1)
    ]


def create_df(spark, rows, schema):
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_edge_df(spark, edges):
    return create_df(spark, edges, LOADED_EDGE_SCHEMA)


def to_multiset(rows):
    """Return rows as a multiset, with doubles rounded to ten significant digits and timestamps as epoch seconds."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        if isinstance(value, datetime):
            return value.timestamp()
        if isinstance(value, dict):
            return normalize(list(value.values()))
        return (
            tuple(map(normalize, value)) if isinstance(value, (list, tuple)) else value
        )

    return Counter(map(normalize, rows))


def collect_multiset(df):
    return to_multiset(df.toArrow().to_pylist())


@contextmanager
def spark_work(spark):
    """Collect `jobs`, `rows_read`, `rows_shuffled` and `bytes_moved` metrics for all jobs run in a `with` block.

    `task_bytes` is the highest peak execution memory (sorts, aggregations and joins) of any single task.
    """
    scala_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = scala_context.dagScheduler().numTotalJobs()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in range(first_job_id, scala_context.dagScheduler().numTotalJobs())
    ]
    metrics["jobs"] = len(jobs)
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )
            metrics.update(
                bytes_moved=stage.shuffleWriteBytes()
                + stage.diskBytesSpilled()
                + stage.outputBytes()
            )
            task_summary = scala_context.statusStore().taskSummary(
                stage_id, stage.attemptId(), quantiles
            )
            if task_summary.isDefined():
                metrics["task_bytes"] = max(
                    metrics["task_bytes"],
                    task_summary.get().peakExecutionMemory().head(),
                )


def run_sql(data_dir, statement):
    """Run a DuckDB SQL statement with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(statement).fetchall()


def load_edges(data_dir, condition):
    return [
        Edge(*row) for row in run_sql(data_dir, f"FROM priced_edges WHERE {condition}")
    ]


def read_lines_by_file(output_dir):
    """Return the lines of each part file in `output_dir`, ordered by file name."""
    return [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(Path(output_dir).glob("part-*"))
    ]


def read_all_lines(output_dir):
    return [line for lines in read_lines_by_file(output_dir) for line in lines]
