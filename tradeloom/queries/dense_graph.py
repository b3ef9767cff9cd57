"""Queries that sample, count or estimate loops in the dense edge list, where full enumeration is infeasible."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import dense_loops, sampling
from tradeloom.operators.edges import filter_complete_edges
from tradeloom.operators.loop_estimates import estimate_short_loops
from tradeloom.plans import loop_reports
from tradeloom.queries.sql_parts import IS_COMPLETE, build_loops_cte
from tradeloom.sources.csv_files import write_edges_csv
from tradeloom.sources.folders import new_scratch_folder
from tradeloom.sources.tables import read_table

_LEVELS = f"""
levels AS MATERIALIZED (
    SELECT origin, destination, price, count(*) AS n
    FROM edge_list WHERE {IS_COMPLETE} AND price > 0 AND origin <> destination GROUP BY ALL)"""

_ARRIVALS = f"""
WITH RECURSIVE {_LEVELS},
arrivals(root, opening, tip, cheapest, hops, min_hops) USING KEY (root, opening, tip) AS (
    SELECT origin, min(price), destination, min(price), 1, 1 FROM levels GROUP BY origin, destination
    UNION ALL
    SELECT offer.*, coalesce(known.min_hops, offer.hops)
    FROM (SELECT root, opening, destination AS tip, min(price) AS cheapest, max(hops) + 1 AS hops
          FROM arrivals a JOIN levels ON origin = a.tip AND price > a.cheapest AND destination <> root
          GROUP BY root, opening, destination) offer
    LEFT JOIN recurring.arrivals known USING (root, opening, tip)
    WHERE known.cheapest IS NULL OR offer.cheapest < known.cheapest)"""


def sample_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 0.1% edge sample used by the sampled loop report."""
    return sampling.sample_edges(read_table(spark, data_dir, "edge_list"))


SAMPLE_EDGES_SQL = f"""
SELECT origin, destination, price, quantity
FROM (SELECT *, row_number() OVER (PARTITION BY origin, destination, price, quantity) AS n
      FROM edge_list WHERE {IS_COMPLETE} AND origin <> '' AND destination <> '')
WHERE ('0x' || md5('9:' || concat_ws(',', origin, destination, price, quantity) || ':' || n)[:8])::BIGINT
      % 1000000 < 1000"""


def sampled_loop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the edge list as headerless CSV and return the loop report for a 0.1% sample."""
    scratch_dir = new_scratch_folder(spark, "report")
    write_edges_csv(
        read_table(spark, data_dir, "edge_list"),
        f"{scratch_dir}/edge_list",
        header=False,
    )
    return loop_reports.sampled_loop_report(
        spark, f"{scratch_dir}/edge_list", scratch_dir, multiline=True
    )


SAMPLED_LOOP_REPORT_SQL = f"""{build_loops_cte(f"SELECT 0 AS graph, 0 AS id, * FROM ({SAMPLE_EDGES_SQL})")}
SELECT root, hops, line FROM loops"""


def count_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact two-hop loop count and maximum price spread for each pair of sites."""
    return dense_loops.count_round_trips(_read_edges(spark, data_dir))


COUNT_ROUND_TRIPS_SQL = f"""
WITH {_LEVELS}
SELECT a.origin AS root, a.destination AS partner, sum(a.n * b.n)::BIGINT AS loop_count,
       max(b.price - a.price)::DECIMAL(18,2) AS widest_spread
FROM levels a JOIN levels b ON b.origin = a.destination AND b.destination = a.origin AND b.price > a.price
GROUP BY ALL"""


def count_triangle_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact three-hop loop count for each directed triangle of sites."""
    return dense_loops.count_triangle_loops(_read_edges(spark, data_dir))


COUNT_TRIANGLE_LOOPS_SQL = f"""
WITH {_LEVELS},
tallied AS (
    SELECT *, sum(n) OVER (route ORDER BY price) AS upto, sum(n) OVER (route ORDER BY price DESC) AS onward
    FROM levels WINDOW route AS (PARTITION BY origin, destination)),
middles AS (
    FROM (SELECT DISTINCT origin AS root, destination AS origin FROM levels) JOIN levels USING (origin))
SELECT root, m.origin AS via_1, m.destination AS via_2, sum(a.upto * m.n * c.onward)::DECIMAL(38,0) AS loop_count
FROM middles m
ASOF JOIN tallied a ON a.origin = root AND a.destination = m.origin AND a.price < m.price
ASOF JOIN tallied c ON c.origin = m.destination AND c.destination = root AND c.price > m.price
GROUP BY ALL"""


def count_short_loops_per_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the two- and three-hop loops that contain each distinct edge."""
    return dense_loops.compute_short_loop_counts(_read_edges(spark, data_dir))


def rising_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site pairs connected by a rising-price path, with the lowest final price and minimum hop count."""
    return dense_loops.compute_rising_reachability(_read_edges(spark, data_dir))


RISING_REACH_SQL = f"""{_ARRIVALS}
SELECT root, tip, min(cheapest) AS lowest_price, min(min_hops) AS min_hops FROM arrivals GROUP BY ALL"""


def loop_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site with the minimum hop count and maximum price spread of any loops that start there."""
    return dense_loops.summarize_loop_roots(_read_edges(spark, data_dir))


LOOP_ROOTS_SQL = f"""{_ARRIVALS}
SELECT code, min(min_hops) + 1 AS min_hops, max(price - opening)::DECIMAL(18,2) AS widest_spread
FROM (SELECT DISTINCT unnest([origin, destination]) AS code FROM edge_list WHERE {IS_COMPLETE})
LEFT JOIN (arrivals JOIN levels ON origin = tip AND destination = root AND price > cheapest) ON root = code
GROUP BY code"""


def estimate_loop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of two- to five-hop loops, to show how many the sampled report misses."""
    return estimate_short_loops(
        _read_edges(spark, data_dir), max_hops=5, seed=sampling.DEFAULT_SEED
    )


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_edges(read_table(spark, data_dir, "edge_list"))
