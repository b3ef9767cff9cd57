"""Unbiased loop count estimates for dense graphs, using weighted random walks stored as DataFrame rows.

A *walker* is an increasing-price path that represents exp(`weight`) paths of its length. At each hop, the
higher-priced edges leaving its tip are split into strata of size 1, 2, 4 and so on, and one edge is sampled
from each. Priority sampling (Duffield, Lund and Thorup, 2007) then keeps a fixed number of walkers per root
and trial and reweights them to account for those dropped. It favours walkers with a high heuristic score
(`outlook`): a large remaining price range and few high-degree vertices visited. A poor heuristic increases
variance but adds no bias. Edges that would close a walker's loop are counted exactly rather than sampled.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.digests import hash_to_fraction
from tradeloom.functions.prices import to_cents
from tradeloom.functions.trades import explode_endpoints
from tradeloom.operators.graph import distinct_vertices
from tradeloom.operators.lineage import (
    bucketed,
    checkpoint,
    save_with_metrics,
    union_all,
)
from tradeloom.operators.price_index import cumulative_edge_count_sql, build_price_pages
from tradeloom.operators.skew import (
    JoinTable,
    find_hot_keys,
    is_hot_key,
    lookup_join,
    save_and_check_broadcast,
)
from tradeloom.operators.windows import (
    number_rows,
    group_aggregate,
    running_aggregate,
    with_window_aggregates,
)
from tradeloom.schemas import ROUTE_COLUMNS
from tradeloom.session import (
    get_hot_key_threshold,
    session_settings,
    get_shuffle_partitions,
    compute_task_count,
)

SHELF_SIZE = 65_536

_MIN_WALKERS_PER_TASK = 2000
_MAX_DOUBLINGS = 64
_HOP_SETTINGS = {
    # Avoid extra shuffles: the inputs of both joins in a hop are already partitioned by one of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Walkers with the same root and trial share most of their history, which zstd compresses well.
    "spark.sql.parquet.compression.codec": "zstd",
}


def estimate_all_loops(
    edges: DataFrame, seed: int, walkers: int = 40, trials: int = 4
) -> DataFrame:
    """Estimate the number of loops of any length per `root`, as `loop_estimate`, `standard_error` and `log10_loops`.

    `walkers` is the sample size per root and trial and controls accuracy. Every edge can be sampled, and the
    method is the same for any graph size. The standard error comes from the variance across independent `trials`.
    When loops reach dozens of hops, the estimator is heavy-tailed: most trials underestimate and a rare one
    compensates. A standard error close to the estimate indicates this, and then only `log10_loops` is
    meaningful. `log10_loops` is null if no loop was found.
    """
    valid_edges = checkpoint(
        edges.filter("price > 0 AND origin != destination").select(
            *ROUTE_COLUMNS, "price"
        )
    )
    entry_sql = "struct(* EXCEPT (origin, destination)) AS entry"
    closing_pages = build_price_pages(valid_edges).selectExpr(
        "origin AS tip", "destination AS root", entry_sql
    )
    walks = union_all(_run_random_walks(valid_edges, seed, walkers, trials)).coalesce(
        get_shuffle_partitions(edges.sparkSession)
    )
    closed = JoinTable(closing_pages, ["tip", "root"]).join_skewed(
        walks,
        F.expr("entry.low <= cents AND cents < least(entry.high, entry.route_top)"),
    )
    log_counts = closed.selectExpr(
        "root",
        "trial",
        f"weight + ln(entry.route_edges - {cumulative_edge_count_sql('cents', 'entry')}) AS log",
    )

    # Counts can overflow a double, so use log-sum-exp. Sort the terms to make the sum deterministic.
    terms = log_counts.groupBy("root").agg(
        F.expr("sort_array(collect_list(struct(log, trial))) AS terms"),
        F.max("log").alias("top"),
    )
    trial_total_sql = "aggregate(terms, 0D, (sum, term) -> sum + if(term.trial = trial, exp(term.log - top), 0))"
    totals = terms.selectExpr(
        "root",
        "top",
        f"transform(sequence(1, {trials}), trial -> {trial_total_sql}) AS totals",
    )
    means = totals.withColumn(
        "mean", F.expr(f"aggregate(totals, 0D, (sum, total) -> sum + total) / {trials}")
    )
    variance_sql = f"try_divide(aggregate(totals, 0D, (sum, total) -> sum + pow(total - mean, 2)), {trials * (trials - 1)})"
    roots = distinct_vertices(valid_edges).toDF("root")
    return roots.join(means, "root", "left").selectExpr(
        "root",
        "coalesce(exp(top) * mean, 0) AS loop_estimate",
        f"if(top IS NULL, 0, exp(top) * sqrt({variance_sql})) AS standard_error",
        "(top + ln(mean)) / ln(10) AS log10_loops",
    )


def _run_random_walks(
    edges: DataFrame, seed: int, sample_size: int, trials: int
) -> Iterator[DataFrame]:
    """Yield the walkers after each hop, with their `root`, `trial`, `tip`, last price in `cents` and `weight`.

    `team` identifies the group of walkers with the same root and trial, and `seat` is the index within it.
    """
    edge_count = max(edges.count(), 1)
    steps, can_broadcast = save_and_check_broadcast(_steps(edges, edge_count))
    vertices = steps.groupBy(F.col("destination").alias("root")).agg(
        F.max("sales").alias("onward"),
        F.max("busy").alias("busy"),
        F.min("ahead").alias("last_chance"),
    )
    vertices = number_rows(vertices, ["root"], "vertex")
    roots = vertices.filter("onward > 0")
    heuristic_sql = _log_continuations_sql(roots)
    state = roots.selectExpr(
        "*", f"explode(sequence(1, {trials})) AS trial"
    ).selectExpr(
        "root",
        "trial",
        f"vertex * {trials} + trial AS team",
        "0 AS seat",
        "last_chance",
        "root AS tip",
        "onward",
        "array(xxhash64(root)) AS visited",
        "ln(1 + busy) AS used",
        "0D AS weight",
    )
    graph = (
        _BroadcastSteps(steps, seed)
        if can_broadcast
        else _BlockedSteps(steps, seed, vertices, edge_count, sample_size, trials)
    )
    walker_count = 1
    while walker_count:
        active = state.filter("onward > 0").drop("cents")
        active = active.selectExpr(
            "*", "xxhash64(root, trial, visited, onward, weight) AS walker"
        )
        with session_settings(edges.sparkSession, _HOP_SETTINGS):
            candidates = _score_candidates(
                graph.draw(active, walker_count), heuristic_sql, seed
            )
            state, metrics = save_with_metrics(
                _resample_walkers(candidates, sample_size), graph.save, alive="count(*)"
            )
        walker_count = metrics["alive"]
        yield state.select("root", "trial", "tip", "cents", "weight")


class _BroadcastSteps:
    """Step lookup table that is small enough for a broadcast join."""

    def __init__(self, steps: DataFrame, seed: int):
        self._steps, self._seed = F.broadcast(steps), seed

    def draw(self, walkers: DataFrame, alive: int) -> DataFrame:
        """Sample one step per walker and stratum (`doubling`). `alive` is the approximate walker count."""
        partitioned = walkers.repartition(
            _walker_partition_count(walkers, alive), "team"
        )
        return _with_sampled_positions(partitioned, self._seed).join(
            self._steps, ["tip", "place"]
        )

    def save(self, walkers: DataFrame) -> DataFrame:
        """Checkpoint the walkers for the next hop."""
        return checkpoint(walkers)


class _BlockedSteps:
    """Step lookup table that is too large to broadcast, bucketed by block (`shelf`).

    A block holds up to `SHELF_SIZE` consecutive positions of one tip. A walker's list of visited vertices grows
    with every hop, so walkers stay in their `team` bucket to avoid shuffling it. Each sends one small request
    to every block it samples from and receives four integers per step.
    """

    def __init__(
        self,
        steps: DataFrame,
        seed: int,
        vertices: DataFrame,
        total: int,
        sample_size: int,
        trials: int,
    ):
        spark = steps.sparkSession
        self._seed = seed
        self._total = total
        self._seats = sample_size
        self._vertices = JoinTable(
            vertices.selectExpr("vertex", "root AS destination", "busy"), ["vertex"]
        )
        self._radix = self._vertices.rows.count() + 1
        max_walkers = self._radix * trials * sample_size
        buckets_for_samples = compute_task_count(
            spark, max_walkers * total.bit_length()
        )
        buckets_for_cores = min(
            _walker_partition_count(steps, max_walkers),
            spark.sparkContext.defaultParallelism,
        )
        self._team_buckets = max(buckets_for_cores, buckets_for_samples)
        self._shelf_buckets = max(self._team_buckets, compute_task_count(spark, total))
        blocks = lookup_join(
            steps, self._vertices.rows.drop("busy"), ["destination"]
        ).select(
            _block_key(F.col("place")).alias("shelf"),
            "tip",
            "place",
            F.expr(f"number * {self._radix} + vertex AS step"),
            "dearer",
            "cents",
        )
        self._shelves = bucketed(blocks, ["shelf"], self._shelf_buckets)

    def draw(self, walkers: DataFrame, alive: int) -> DataFrame:
        """Sample one step per walker and stratum (`doubling`). `alive` is the approximate walker count."""
        block_keys = F.array_distinct(
            F.transform(
                _stratum_indices(),
                lambda stratum: _block_key(_place(stratum, self._seed)),
            )
        )
        sender_id = F.expr(f"team * {self._seats} + seat AS sender")
        requests = walkers.select(
            sender_id, "tip", "onward", "walker", F.explode(block_keys).alias("shelf")
        )
        group_id = F.expr(f"ticket div {self._seats * _MAX_DOUBLINGS}L")
        responses = self._answers(requests, alive).repartition(
            self._team_buckets, group_id
        )
        steps = responses.withColumn("team", group_id).selectExpr(
            "team",
            f"int(ticket div {_MAX_DOUBLINGS} % {self._seats}) AS seat",
            f"int(ticket % {_MAX_DOUBLINGS}) AS doubling",
            f"step % {self._radix} AS vertex",
            f"(step div {self._radix}) / {self._total} AS ahead",
            "dearer",
            "cents",
        )
        enriched_steps = self._vertices.join_skewed(steps)
        if not self._vertices.is_broadcast:
            enriched_steps = enriched_steps.repartition(self._team_buckets, "team")
        return enriched_steps.join(walkers.hint("shuffle_hash"), ["team", "seat"])

    def save(self, walkers: DataFrame) -> DataFrame:
        """Save the walkers for the next hop, bucketed by `team`."""
        return bucketed(walkers, ["team"], self._team_buckets)

    def _answers(self, requests: DataFrame, alive: int) -> DataFrame:
        """Look up the sampled steps, broadcasting hot blocks to avoid skew. `ticket` encodes the sender and stratum."""
        join_keys = ["shelf", "tip", "place"]
        response_exprs = (
            f"sender * {_MAX_DOUBLINGS} + doubling AS ticket",
            "step",
            "dearer",
            "cents",
        )

        def sample_block_positions(rows: DataFrame) -> DataFrame:
            return _with_sampled_positions(rows, self._seed).filter(
                F.col("shelf") == _block_key(F.col("place"))
            )

        hot_keys = (
            find_hot_keys(requests, ["shelf"])
            if alive > get_hot_key_threshold(requests.sparkSession)
            else []
        )
        is_hot = is_hot_key(["shelf"], hot_keys)
        shuffled_requests = sample_block_positions(
            requests.filter(~is_hot).repartition(self._shelf_buckets, "shelf")
        )
        responses = (
            shuffled_requests.hint("shuffle_hash")
            .join(self._shelves, join_keys)
            .selectExpr(*response_exprs)
        )
        if not hot_keys:
            return responses
        hot_responses = sample_block_positions(requests.filter(is_hot)).join(
            F.broadcast(self._shelves.filter(is_hot)), join_keys
        )
        return responses.union(hot_responses.selectExpr(*response_exprs))


def _walker_partition_count(rows: DataFrame, walker_count: int) -> int:
    return min(
        get_shuffle_partitions(rows.sparkSession),
        2 + walker_count // _MIN_WALKERS_PER_TASK,
    )


def _block_key(place: Column) -> Column:
    return F.xxhash64("tip", place - place % SHELF_SIZE)


def _stratum_indices() -> Column:
    return F.expr("sequence(0, length(bin(onward)) - 1)")


def _stratum_range(stratum: Column) -> tuple[Column, Column]:
    """Return a stratum's 1-based start and its size within a walker's higher-priced edges, in ascending price order."""
    start = F.call_function("shiftleft", F.expr("1L"), stratum)
    return start, F.least(start, F.col("onward") + 1 - start)


def _place(stratum: Column, seed: int) -> Column:
    """Return the position (`place`) of the edge that a walker samples from `stratum`."""
    start, width = _stratum_range(stratum)
    return (
        F.col("onward")
        + 2
        - start
        - F.ceil(width * hash_to_fraction(seed, "walker", stratum))
    )


def _with_sampled_positions(walkers: DataFrame, seed: int) -> DataFrame:
    return walkers.withColumn("doubling", F.explode(_stratum_indices())).withColumn(
        "place", _place(F.col("doubling"), seed)
    )


def _score_candidates(
    candidates: DataFrame, heuristic_sql: str, seed: int
) -> DataFrame:
    """Keep the candidates that can still close a loop, adding a heuristic score (`outlook`) and a random `priority`."""
    _, width = _stratum_range(F.col("doubling"))
    viable = candidates.filter(
        "ahead > last_chance AND NOT array_contains(visited, xxhash64(destination))"
    ).withColumns(
        {
            "used": F.expr("used + ln(1 + busy)"),
            "weight": F.col("weight") + F.log(width),
            "luck": -F.log(hash_to_fraction(seed, "doubling", "walker", "trial")),
        }
    )
    return viable.selectExpr(
        "*", f"{heuristic_sql} AS outlook", "weight + outlook + luck AS priority"
    )


def _resample_walkers(candidates: DataFrame, sample_size: int) -> DataFrame:
    """Keep the top `sample_size` candidates by priority per root and trial. The next priority sets their minimum weight."""
    rank_window = "PARTITION BY team ORDER BY priority DESC"
    top_ranked = candidates.selectExpr(
        "*", f"row_number() OVER ({rank_window}) AS rank"
    ).filter(f"rank <= {sample_size + 1}")
    unbounded_window = (
        f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    with_threshold = top_ranked.selectExpr(
        "*",
        f"nth_value(priority, {sample_size + 1}) OVER ({unbounded_window}) AS threshold",
    )
    return with_threshold.filter(f"rank <= {sample_size}").selectExpr(
        "root",
        "trial",
        "team",
        "rank - 1 AS seat",
        "last_chance",
        "destination AS tip",
        "dearer AS onward",
        "concat(visited, array(xxhash64(destination))) AS visited",
        "used",
        "greatest(weight, threshold - outlook) AS weight",
        "cents",
    )


def _steps(edges: DataFrame, total: int) -> DataFrame:
    """Index each edge by its origin (`tip`) and its 1-based position there in descending price order (`place`).

    `ahead` is the fraction of all edges with a higher price. The other statistics describe the destination:
    `sales` is its out-degree, `dearer` counts its outgoing edges priced above this edge, and `busy` is its
    out-degree times its in-degree divided by the `total` edge count.
    """
    edges_in_cents = edges.select(
        *ROUTE_COLUMNS, to_cents(F.col("price")).alias("cents")
    )
    numbered = number_rows(edges_in_cents, [F.desc("cents"), *ROUTE_COLUMNS], "number")
    endpoint_stats = with_window_aggregates(
        numbered.select("*", explode_endpoints("vertex")),
        ["vertex"],
        [F.desc("cents"), "sells", "number"],
        so_far=running_aggregate("sum", "int(sells)"),
        sales=group_aggregate("sum", "int(sells)"),
        purchases=group_aggregate("sum", "int(NOT sells)"),
    )
    return endpoint_stats.groupBy(
        "number", F.col("origin").alias("tip"), "destination", "cents"
    ).agg(
        F.expr(f"number / {total} AS ahead"),
        F.expr("min(so_far) FILTER (WHERE sells) AS place"),
        F.expr("min(so_far) FILTER (WHERE NOT sells) AS dearer"),
        F.expr("min(sales) FILTER (WHERE NOT sells) AS sales"),
        F.expr(f"min(sales / {total} * purchases) FILTER (WHERE NOT sells) AS busy"),
    )


def _log_continuations_sql(vertices: DataFrame) -> str:
    """Return SQL for the log of the approximate number of continuations after a walker's next edge.

    With random routes, a fraction x of the edges would give x * busy paths through an unvisited vertex, so the
    number of continuations is the product of 1 + x * busy over those vertices. Vertices are binned by the
    base-4 logarithm of `busy`, which limits the expression to a few dozen terms.
    """
    bins = (
        vertices.groupBy(F.expr("round(log(4, busy))"))
        .agg(F.count("*"), F.expr("float(avg(busy))"))
        .collect()
    )
    edge_fraction = "(ahead - last_chance)"
    visited_count = "(size(visited) + 1)"
    vertex_terms = "".join(
        f" + {count} * ln(1 + {edge_fraction} * {connectivity:.3e}D)"
        for _, count, connectivity in sorted(bins)
    )
    return f"ln(1 + dearer){vertex_terms} - {visited_count} * ln(1 + {edge_fraction} * expm1(used / {visited_count}))"
