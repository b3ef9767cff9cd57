"""Queries on rising-price loops in the site graph, which is sparse enough to enumerate them all."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.loops import edge_ids, first_edge_field, last_edge_field
from tradeloom.operators import loop_analysis, loop_decisions, loop_search, paths
from tradeloom.operators.edges import filter_complete_edges
from tradeloom.operators.graph import distinct_vertices
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.skew import lookup_join
from tradeloom.plans import loop_tables
from tradeloom.queries.sql_parts import SITE_LOOPS_CTE
from tradeloom.schemas import EDGE_COLUMNS, ROUTE_COLUMNS
from tradeloom.sources.folders import new_scratch_folder
from tradeloom.sources.tables import read_table, table_path

_STEPS = "(SELECT *, unnest(steps) AS edge, generate_subscripts(steps, 1)::INT AS step FROM loops)"


def find_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all loops of any length, using a resumable search that writes its results to a table."""
    folder = new_scratch_folder(spark, "loop-table")
    loop_tables.write_loop_table(spark, table_path(data_dir, "priced_edges"), folder)
    return (
        loop_tables.get_loop_table(spark, folder)
        .read()
        .select("edge_ids", "root", "hops", "line")
    )


FIND_LOOPS_SQL = f"{SITE_LOOPS_CTE} SELECT edge_ids, root, hops, line FROM loops"


def find_short_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loops of at most three hops, with their first and last prices."""
    loops = loop_search.find_loops(
        _read_edges(spark, data_dir), carry=["edge_id"], max_hops=3
    )
    price_columns = first_edge_field("price").alias("first_price"), last_edge_field(
        "price"
    ).alias("last_price")
    return loops.select(edge_ids(), "root", "hops", *price_columns)


FIND_SHORT_LOOPS_SQL = f"""{SITE_LOOPS_CTE}
SELECT edge_ids, root, hops, steps[1].price AS first_price, last_price FROM loops WHERE hops <= 3"""


def rising_price_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rising-price chains of up to three hops and classify each as open, closed or revisiting a vertex."""
    chains = paths.find_rising_chains(
        _read_edges(spark, data_dir), max_hops=3, carry=["edge_id"]
    )
    return chains.select(edge_ids(), "root", "tip", "hops", "last_price", "state")


RISING_PRICE_CHAINS_SQL = f"""{SITE_LOOPS_CTE}
SELECT array_to_string([s.id FOR s IN steps], ',') AS edge_ids, root, tip, len(steps)::INT AS hops, last_price,
       CASE WHEN hops > 1 AND tip = root THEN 'closed' WHEN tip IN origins THEN 'revisit' ELSE 'open' END AS state
FROM paths WHERE hops <= 3"""


def loop_search_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open paths and loops by length, to help size a search and choose its hop limit."""
    return paths.profile_search(_read_edges(spark, data_dir))


LOOP_SEARCH_PROFILE_SQL = f"""{SITE_LOOPS_CTE}
SELECT len(steps)::INT AS hops, count(*) FILTER (tip <> root) AS open_paths, count(*) FILTER (tip = root) AS loops
FROM paths WHERE tip NOT IN origins OR (tip = root AND hops > 1) GROUP BY hops"""


def loops_by_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site with the list of loops that start there."""
    vertices = distinct_vertices(read_table(spark, data_dir, "priced_edges"))
    return loop_analysis.collect_loops_by_vertex(
        _loops(spark, data_dir, "quantity"), vertices
    )


LOOPS_BY_VERTEX_SQL = f"""{SITE_LOOPS_CTE}
SELECT code, count(line) AS loop_count, coalesce(list(line ORDER BY line) FILTER (line IS NOT NULL), []) AS loops
FROM (SELECT DISTINCT unnest([origin, destination]) AS code FROM priced_edges) LEFT JOIN loops ON root = code
WHERE code IS NOT NULL GROUP BY code"""


def loop_pages_by_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each root vertex's loops into pages of 20 lines to bound row size."""
    return loop_analysis.paginate_loops(
        _loops(spark, data_dir, "quantity"), page_size=20
    )


LOOP_PAGES_BY_VERTEX_SQL = f"""{SITE_LOOPS_CTE}
SELECT root, page, list(line ORDER BY line) AS loops
FROM (SELECT *, (row_number() OVER (PARTITION BY root ORDER BY line) - 1) // 20 + 1 AS page FROM loops) GROUP BY ALL"""


def loop_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode loops into one row per numbered step, for joining back to edges and sites."""
    steps = loop_analysis.explode_loop_steps(
        _loops(spark, data_dir, "edge_id", "quantity").select("*", edge_ids())
    )
    return steps.select("edge_ids", "step", "edge_id", *EDGE_COLUMNS, "rise")


LOOP_STEPS_SQL = f"""{SITE_LOOPS_CTE}
SELECT edge_ids, step, edge.edge_id, edge.origin, edge.destination, edge.price, edge.quantity,
       (edge.price - lag(edge.price) OVER (PARTITION BY edge_ids ORDER BY step))::DECIMAL(18,2) AS rise
FROM {_STEPS}"""


def refresh_loop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loops added, removed or kept by a refresh that ingests the latest load and expires the oldest."""
    edges_path = table_path(data_dir, "priced_edges")
    folder = new_scratch_folder(spark, "loop-table")
    oldest_load, latest_load = (
        spark.read.parquet(edges_path)
        .agg(F.min("load_no"), F.max("load_no"))
        .fillna(0)
        .first()
    )
    table = loop_tables.get_loop_table(spark, folder)
    loop_tables.write_loop_table(spark, edges_path, folder, last_load=latest_load - 1)
    previous_loops = table.read()
    loop_tables.refresh_loop_table(
        spark, edges_path, folder, arrived=latest_load, expired=oldest_load
    )
    return loop_analysis.diff_loops(previous_loops, table.read())


REFRESH_LOOP_TABLE_SQL = f"""{SITE_LOOPS_CTE},
marked AS (
    SELECT *, [s.load_no FOR s IN steps] AS loads,
           (SELECT min(load_no) FROM priced_edges) AS oldest, (SELECT max(load_no) FROM priced_edges) AS newest
    FROM loops)
SELECT edge_ids, root, hops,
       CASE WHEN newest IN loads THEN 'added' WHEN oldest IN loads THEN 'removed' ELSE 'kept' END AS change
FROM marked WHERE NOT (oldest IN loads AND newest IN loads)"""


def loops_through_unknown_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loops through sites absent from the sites table, which may indicate missing trader fraud."""
    known_sites = read_table(spark, data_dir, "sites").selectExpr(
        "code AS origin", "true AS on_record"
    )
    edges = lookup_join(_read_edges(spark, data_dir), known_sites, ["origin"], "left")
    loops = loop_search.find_loops_through(
        checkpoint(edges), "on_record IS NULL", carry=["edge_id"]
    )
    unknown_sites = F.expr("filter(steps, step -> step.marked).origin AS unknown_sites")
    return loops.select(edge_ids(), "root", "hops", unknown_sites)


LOOPS_THROUGH_UNKNOWN_SITES_SQL = f"""{SITE_LOOPS_CTE}
SELECT edge_ids, root, hops, list(edge.origin ORDER BY step) AS unknown_sites
FROM {_STEPS} ANTI JOIN sites ON code = edge.origin GROUP BY ALL"""


def top_loops_by_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 loops by gain, defined as the price spread times the minimum edge quantity."""
    return loop_analysis.get_top_loops_by_gain(
        _loops(spark, data_dir, "edge_id", "quantity"), count=100
    )


TOP_LOOPS_BY_GAIN_SQL = f"""{SITE_LOOPS_CTE}
SELECT (row_number() OVER (ORDER BY gain DESC, edge_ids))::INT AS place, *
FROM (SELECT edge_ids, root, hops, list_min([s.quantity FOR s IN steps]) AS lot,
             (last_price - steps[1].price)::DECIMAL(38,2) * lot AS gain
      FROM loops)
QUALIFY place <= 100"""


def edge_loop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loops that pass through each edge."""
    all_edges = read_table(spark, data_dir, "priced_edges")
    return loop_analysis.count_loops_per_edge(
        _loops(spark, data_dir, "edge_id"), all_edges
    )


EDGE_LOOP_COUNTS_SQL = f"""{SITE_LOOPS_CTE}
SELECT edge_id, count(step) AS loop_count, count(*) FILTER (step = 1) AS opens,
       count(*) FILTER (step = hops) AS closes, min(hops) AS min_hops
FROM priced_edges LEFT JOIN {_STEPS} ON edge.id = edge_id GROUP BY edge_id"""


def loop_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loops that share edges into rings, so overlapping loops can be reviewed as a single case."""
    return loop_analysis.find_loop_rings(_loops(spark, data_dir, "edge_id", "quantity"))


LOOP_RINGS_SQL = f"""{SITE_LOOPS_CTE},
links AS MATERIALIZED (SELECT DISTINCT a.edge.id AS a, b.edge.id AS b FROM {_STEPS} a JOIN {_STEPS} b USING (edge_ids)),
reach AS (FROM links WHERE a <= b UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b AND r.a < l.b),
members AS (SELECT edge, count(*) FILTER (step = 1) AS opened FROM {_STEPS} GROUP BY edge)
SELECT ring_id, sum(opened)::BIGINT AS loop_count, count(*) AS edge_count, count(DISTINCT edge.origin) AS vertex_count,
       sum(edge.price::DECIMAL(38,2) * edge.quantity) AS total_value
FROM members JOIN (SELECT b, min(a) AS ring_id FROM reach GROUP BY b) ON b = edge.id GROUP BY ring_id"""


def allocate_loop_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each edge's quantity across its loops, widest spread first, to avoid double-counting gains."""
    return loop_decisions.allocate_quantities(
        _loops(spark, data_dir, "edge_id", "quantity")
    )


def loop_breaking_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small hitting set of edges to audit, such that every loop contains at least one."""
    selected_edges = loop_decisions.find_loop_breaking_edges(
        _loops(spark, data_dir, "edge_id")
    )
    return (
        _read_edges(spark, data_dir)
        .join(selected_edges, "edge_id", "left_semi")
        .select("edge_id", *ROUTE_COLUMNS, "price")
    )


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_edges(read_table(spark, data_dir, "priced_edges"))


def _loops(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    return loop_search.find_loops(_read_edges(spark, data_dir), carry=carry)
