"""Reports and aggregations over the loop table returned by `find_loops`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.loops import (
    canonical_circuit,
    edge_ids,
    format_loop,
    price_spread,
)
from tradeloom.functions.prices import to_amount
from tradeloom.operators.components import find_component_roots
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.windows import collect_sorted_arrays, collect_sorted_pages
from tradeloom.schemas import PRICE_TYPE


def format_loops(loops: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Return report rows with `group_columns`, `root`, `hops` and the formatted `line`, keeping duplicates."""
    return loops.select(*group_columns, "root", "hops", format_loop())


def explode_loop_steps(loops: DataFrame) -> DataFrame:
    """Explode loops to one row per edge, with the loop's columns, 1-based `step`, edge fields and price `rise`."""
    loop_columns = [name for name in loops.columns if name != "steps"]
    return loops.selectExpr("*", "posexplode(steps) AS (_place, _edge)").selectExpr(
        *loop_columns,
        "_place + 1 AS step",
        "_edge.*",
        "coalesce(get(steps, _place + 1).origin, root) AS destination",
        f"CAST(_edge.price - get(steps, _place - 1).price AS {PRICE_TYPE}) AS rise",
    )


def collect_loops_by_vertex(loops: DataFrame, vertices: DataFrame) -> DataFrame:
    """Collect the formatted loops rooted at each vertex into a sorted array, which is empty if there are none.

    All loops of a root must fit in a single row; `paginate_loops` has no such limit.
    """
    loops_by_root = collect_sorted_arrays(
        loops.select(F.col("root").alias("code"), format_loop().alias("loops")),
        ["code"],
        "loops",
    )
    lines = F.coalesce("loops", F.array().cast("array<string>"))
    loop_count = F.size(lines).cast("bigint")
    return vertices.join(loops_by_root, "code", "left").select(
        "code", loop_count.alias("loop_count"), lines.alias("loops")
    )


def paginate_loops(loops: DataFrame, page_size: int) -> DataFrame:
    """Split each root's sorted, formatted loops into arrays of at most `page_size`, with a 1-based `page` number."""
    return collect_sorted_pages(
        loops.select("root", format_loop().alias("loops")), ["root"], "loops", page_size
    )


def diff_loops(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of a loop table, setting each loop's `change` to 'added', 'removed' or 'kept'."""
    loop_keys = ["edge_ids", "root", "hops"]
    combined = before.selectExpr(*loop_keys, "-1 AS side").union(
        after.selectExpr(*loop_keys, "1 AS side")
    )
    return combined.groupBy(*loop_keys).agg(
        F.expr(
            "CASE sum(side) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'kept' END AS change"
        )
    )


def get_top_loops_by_gain(loops: DataFrame, count: int) -> DataFrame:
    """Return the top `count` loops by `gain`: the minimum edge quantity (`lot`) times the price spread."""
    lots = loops.select(
        edge_ids(),
        "root",
        "hops",
        F.array_min("steps.quantity").alias("lot"),
        price_spread(),
    )
    gains = lots.withColumn("gain", to_amount(F.expr("lot * spread"))).drop("spread")
    top_loops = gains.orderBy(F.desc("gain"), "edge_ids").limit(count)
    ranking = top_loops.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("gain"), *gains.columns))).alias(
            "ranking"
        )
    )
    return ranking.selectExpr("posexplode(ranking) AS (place, loop)").selectExpr(
        "place + 1 AS place", *(f"loop.{name}" for name in gains.columns)
    )


def count_loops_per_edge(loops: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the loops that each edge in `edges` belongs to, opens and closes, and find their minimum hop count."""
    counts = (
        explode_loop_steps(loops)
        .groupBy("edge_id")
        .agg(
            F.expr("count(*) AS loop_count"),
            F.expr("count_if(step = 1) AS opens"),
            F.expr("count_if(step = hops) AS closes"),
            F.expr("min(hops) AS min_hops"),
        )
    )
    return (
        edges.select("edge_id")
        .join(counts, "edge_id", "left")
        .fillna(0, ["loop_count", "opens", "closes"])
    )


def compute_loop_exposure(loops: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each exporting `country`'s edge and loop counts, plus the count and total value of its loop edges."""
    loop_edges = (
        explode_loop_steps(loops)
        .groupBy("origin", "id", "total_price")
        .agg(F.count("*").alias("loops"))
    )
    # A loop has one outgoing edge per country, so summing the per-edge counts does not double-count loops.
    exposure = loop_edges.groupBy("origin").agg(
        F.count("*").alias("loop_edges"),
        F.sum("total_price").alias("loop_value"),
        F.sum("loops").alias("loop_count"),
    )
    exporters = edges.groupBy("origin").agg(F.count("*").alias("export_edges"))
    return exporters.join(exposure, "origin", "left").select(
        F.col("origin").alias("country"),
        "export_edges",
        F.zeroifnull("loop_edges").alias("loop_edges"),
        to_amount(F.zeroifnull("loop_value")).alias("loop_value"),
        F.zeroifnull("loop_count").alias("loop_count"),
    )


def count_flagged_loops(
    loops: DataFrame, group_columns: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Count loops per group: in total, with each of `flags` set on any step, and with none set (`sound_loops`)."""
    has_flag = {flag: F.array_contains(f"steps.{flag}", True) for flag in flags}
    return loops.groupBy(*group_columns).agg(
        F.count("*").alias("loop_count"),
        *(F.count_if(has_flag[flag]).alias(f"{flag}_loops") for flag in flags),
        F.count_if(~F.array_contains(F.array(*has_flag.values()), True)).alias(
            "sound_loops"
        ),
    )


def find_recurring_circuits(loops: DataFrame, min_categories: int) -> DataFrame:
    """Return circuits with loops in at least `min_categories` product categories, as 'A>B>C', smallest code first."""
    category_counts = loops.groupBy(
        canonical_circuit().alias("countries"), "product_category"
    ).count()
    return (
        category_counts.groupBy("countries")
        .agg(F.sum("count").alias("loop_count"), F.count("*").alias("category_count"))
        .filter(F.col("category_count") >= min_categories)
        .selectExpr(
            "array_join(countries, '>') AS circuit",
            "size(countries) AS hops",
            "loop_count",
            "category_count",
        )
    )


def find_loop_rings(loops: DataFrame) -> DataFrame:
    """Return one row per ring: a group of loops connected by shared edges, directly or transitively.

    Each loop links its edges to its minimum `edge_id`, and a ring is a connected component of those
    links. This avoids a self-join on loops, regardless of how many share an edge.
    """
    steps = checkpoint(
        explode_loop_steps(loops.withColumn("anchor", F.array_min("steps.edge_id")))
    )
    rings = find_component_roots(steps.select("edge_id", "anchor")).withColumnRenamed(
        "member", "edge_id"
    )
    edges = steps.groupBy("edge_id", "origin", "price", "quantity").agg(
        F.expr("count_if(step = 1) AS opened")
    )
    return (
        edges.join(rings, "edge_id", "left")
        .groupBy(F.coalesce("smallest", "edge_id").alias("ring_id"))
        .agg(
            F.sum("opened").alias("loop_count"),
            F.count("*").alias("edge_count"),
            F.count_distinct("origin").alias("vertex_count"),
            to_amount(F.expr("sum(price * quantity)")).alias("total_value"),
        )
    )
