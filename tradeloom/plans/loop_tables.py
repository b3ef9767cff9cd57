"""Jobs that materialize and incrementally refresh a table of the loops found in loaded edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.loops import edge_ids, format_loop
from tradeloom.operators.edges import filter_complete_edges, filter_by_load_range
from tradeloom.operators.loop_search import find_loops, find_loops_through
from tradeloom.sources.saved_table import SavedTable

CARRIED_COLUMNS = ("edge_id", "quantity", "load_no")


def get_loop_table(spark: SparkSession, output_dir: str) -> SavedTable:
    """Return the loop table in `output_dir`."""
    schema = "edge_ids string, root string, hops int, line string, first_load int, last_load int"
    return SavedTable(spark, f"{output_dir}/loops", schema)


def to_loop_table_rows(loops: DataFrame) -> DataFrame:
    """Convert loops whose steps include `CARRIED_COLUMNS` to the loop table schema."""
    load_bounds = F.array_min("steps.load_no").alias("first_load"), F.array_max(
        "steps.load_no"
    ).alias("last_load")
    return loops.select(edge_ids(), "root", "hops", format_loop(), *load_bounds)


def write_loop_table(
    spark: SparkSession,
    edges_path: str,
    output_dir: str,
    *,
    last_load: int | None = None,
    max_hops: int | None = None,
    max_paths: int | None = None,
) -> None:
    """Find loops in all edges, or those up to `last_load`, and overwrite the `loops` table.

    Stages are checkpointed to `progress`, so a run that was interrupted or exceeded `max_paths` can resume.
    """
    edges = filter_by_load_range(
        filter_complete_edges(spark.read.parquet(edges_path)), last=last_load
    )
    progress_dir = f"{output_dir}/progress"
    loops = find_loops(
        edges,
        carry=CARRIED_COLUMNS,
        max_hops=max_hops,
        max_paths=max_paths,
        progress_dir=progress_dir,
    )
    get_loop_table(spark, output_dir).replace(to_loop_table_rows(loops))


def refresh_loop_table(
    spark: SparkSession, edges_path: str, output_dir: str, *, arrived: int, expired: int
) -> None:
    """Add loops completed by load `arrived` and delete those with an edge from load `expired` or earlier.

    Each loop stores its earliest load, so deletion needs no graph search. The refresh is idempotent.
    """
    loop_table = get_loop_table(spark, output_dir)
    edges = filter_by_load_range(
        filter_complete_edges(spark.read.parquet(edges_path)), expired + 1, arrived
    )
    new_loops = to_loop_table_rows(
        find_loops_through(edges, f"load_no = {arrived}", carry=CARRIED_COLUMNS)
    )
    loop_table.replace(
        loop_table.read()
        .filter(f"first_load > {expired} AND last_load != {arrived}")
        .unionByName(new_loops)
    )
