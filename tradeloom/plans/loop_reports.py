"""Jobs that search for loops and write one text line per loop.

Each job returns its report as a DataFrame. A rerun overwrites only that job's output subdirectories.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.loops import format_loop
from tradeloom.operators.edges import prepare_edges
from tradeloom.operators.lineage import checkpoint, written
from tradeloom.operators.loop_analysis import format_loops
from tradeloom.operators.loop_evidence import find_shortest_loops
from tradeloom.operators.loop_search import find_loops
from tradeloom.operators.sampling import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    sample_edges,
    sample_to_size,
)
from tradeloom.operators.validation import (
    accepted,
    check_transaction_lines,
    rejected_lines,
)
from tradeloom.schemas import EDGE_SCHEMA, WIDE_PRICE_TYPE
from tradeloom.sources.csv_files import (
    Layout,
    read_edge_list,
    read_lines,
    write_loop_report,
)
from tradeloom.sources.folders import fingerprint_files
from tradeloom.sources.saved_table import SavedTable
from tradeloom.sources.trade_source import Source, materialize_if_jdbc, read_trades


def sampled_loop_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    max_paths: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Sample a headerless edge list, find all loops in the sample and write them to `report`."""
    sampled_edges = checkpoint(
        sample_edges(
            read_edge_list(spark, input_path, multiline=multiline), fraction, seed
        )
    )
    report = format_loops(
        find_loops(sampled_edges, carry=["quantity"], max_paths=max_paths)
    )
    write_loop_report(report, f"{output_dir}/report", "overwrite")
    return report


def category_loop_report(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    *,
    max_paths: int | None = None,
) -> DataFrame:
    """Find loops in each product category's country graph, without sampling, and write them to `report`."""
    group_cols = ["product_category"]
    edges = materialize_if_jdbc(
        prepare_edges(read_trades(spark, source), keep=group_cols), source
    )
    report = format_loops(
        find_loops(edges, by=group_cols, carry=["quantity"], max_paths=max_paths),
        group_cols,
    )
    write_loop_report(report, f"{output_dir}/report", "overwrite", by=group_cols)
    return report


def loop_evidence_report(
    spark: SparkSession, source: Source, output_dir: str
) -> DataFrame:
    """Write one shortest loop per starting route to `report`, treating all trades as one unsampled graph."""
    edges = prepare_edges(
        read_trades(spark, source), keep=["id"], price_type=WIDE_PRICE_TYPE
    )
    loops = find_shortest_loops(edges, carry=["id", "quantity"])
    report = checkpoint(
        loops.select(
            "root",
            "partner",
            "hops",
            loops["steps.id"].alias("trade_ids"),
            format_loop(),
        )
    )
    write_loop_report(report, f"{output_dir}/report", "overwrite")
    return report


def csv_to_loop_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    layout: Layout = "csv",
    sample_size: int = 300,
    seed: int = DEFAULT_SEED,
    max_paths: int | None = None,
) -> DataFrame:
    """Process raw transaction files into `quarantine`, `edges`, `loops` (from an edge sample) and `report`.

    The sample size is fixed because the number of loops in a dense graph grows exponentially with the edge count.
    A restart, or a run with a different sample, reuses completed stages as long as the input files are unchanged.
    """
    input_fingerprint = fingerprint_files(spark, input_path)
    edge_table = SavedTable(spark, f"{output_dir}/edges", f"{EDGE_SCHEMA}, tid string")
    if not any(
        label.startswith(input_fingerprint) for label in edge_table.labels()[-1:]
    ):
        validated_df = written(
            check_transaction_lines(
                read_lines(spark, input_path, layout), check_dates=False
            )
        )
        SavedTable(spark, f"{output_dir}/quarantine").replace(
            rejected_lines(validated_df)
        )
        edge_table.replace(
            prepare_edges(accepted(validated_df), keep=["tid"]),
            f"{input_fingerprint}-after-{edge_table.version()}",
        )

    loop_table = SavedTable(
        spark, f"{output_dir}/loops", "root string, hops int, line string"
    )
    sample_label = f"edges-{edge_table.version()}-size-{sample_size}-seed-{seed}"
    if not loop_table.has(sample_label):
        sampled_edges = checkpoint(
            sample_to_size(edge_table.read(), "tid", sample_size, seed)
        )
        loop_table.replace(
            format_loops(
                find_loops(sampled_edges, carry=["quantity"], max_paths=max_paths)
            ),
            sample_label,
        )

    report = loop_table.read_labelled(sample_label)
    write_loop_report(report, f"{output_dir}/report", "overwrite")
    return report
