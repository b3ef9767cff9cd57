"""Data quality checks and cleanup for duplicate, partial or malformed loads.

Row comparisons are null-safe and match strings exactly.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.digests import content_digest
from tradeloom.functions.text import ascii_lower
from tradeloom.operators.graph import join_endpoints
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.skew import find_hot_keys
from tradeloom.operators.windows import with_group_totals
from tradeloom.schemas import EDGE_COLUMNS, ROUTE_COLUMNS, TRADE_PROPERTIES


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate stored edges, adding a `copies` count and a `conflicting` flag.

    Duplicates match on id and all trade properties. For the remaining load metadata columns, the minimum is kept.
    An id is conflicting if distinct rows share it; all of them are kept. Counts from a previous call are summed.
    Edges with a null id are indistinguishable from real parallel edges, so they are not deduplicated.
    """
    prior_copies = (
        F.coalesce("copies", F.lit(1))
        if "copies" in edges.columns
        else F.lit(1).cast("bigint")
    )
    data_columns = [
        name for name in edges.columns if name not in ("copies", "conflicting")
    ]
    dedup_keys = [
        name
        for name in data_columns
        if name in ("id", "total_price", *TRADE_PROPERTIES)
    ]
    metadata_aggs = (
        F.min(name).alias(name) for name in data_columns if name not in dedup_keys
    )
    with_copies = edges.select(*data_columns, prior_copies.alias("copies"))
    with_id = with_copies.filter("id IS NOT NULL")
    deduplicated = with_id.groupBy(*dedup_keys).agg(
        *metadata_aggs, F.sum("copies").alias("copies")
    )
    versions = with_group_totals(
        deduplicated, ["id"], find_hot_keys(with_id, ["id"]), versions=F.count("*")
    )
    without_id = with_copies.filter("id IS NULL").withColumn(
        "conflicting", F.lit(False)
    )
    return (
        versions.withColumn("conflicting", F.col("versions") > 1)
        .drop("versions")
        .unionByName(without_id)
    )


def reconcile(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the trade ids where `loaded` differs from `source`, as 'missing', 'extra', 'changed' or 'count_differs'.

    Both sides are compared in a single aggregation over content digests. The source has one version per id,
    so two different digests mean that a loaded row differs from it.
    """

    def compute_digests(trades: DataFrame, in_source: bool) -> DataFrame:
        digest = content_digest(*TRADE_PROPERTIES)
        return trades.select(
            "id", digest.alias("digest"), F.lit(in_source).alias("in_source")
        )

    id_stats = (
        compute_digests(source, True)
        .unionByName(compute_digests(loaded, False))
        .groupBy("id")
        .agg(
            F.expr("count_if(in_source) AS source_rows"),
            F.expr("count_if(NOT in_source) AS graph_rows"),
            F.expr("min(digest) != max(digest) AS differs"),
        )
    )
    status = (
        F.when(F.col("graph_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .when(F.col("differs"), "changed")
        .when(F.col("source_rows") != F.col("graph_rows"), "count_differs")
    )
    return id_stats.select(
        "id", status.alias("status"), "source_rows", "graph_rows"
    ).filter("status IS NOT NULL")


def audit_loads(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Count incomplete edges, dangling edges, self-edges, invalid prices and quantities, and duplicates per `load_no`."""
    joined = join_endpoints(
        edges, vertices.select("code", F.lit(True).alias("known")), "left"
    )
    is_dangling = " OR ".join(
        f"({end} IS NOT NULL AND {end}_known IS NULL)" for end in ROUTE_COLUMNS
    )
    issue_counts = joined.groupBy("load_no").agg(
        F.expr("count(*) AS edge_count"),
        F.expr("count_if(origin IS NULL OR destination IS NULL) AS null_endpoint"),
        F.expr(f"count_if({is_dangling}) AS dangling"),
        F.expr("count_if(origin = destination) AS self_edges"),
        F.expr("count_if(price IS NULL OR price <= 0) AS unpriced"),
        F.expr("count_if(quantity IS NULL OR quantity <= 0) AS bad_quantity"),
    )
    # Count duplicates as all edges minus first occurrences (lowest `edge_id`) to avoid a join back to the edges.
    first_occurrences = edges.groupBy(*EDGE_COLUMNS).agg(
        F.min_by("load_no", "edge_id").alias("load_no")
    )
    original_counts = first_occurrences.groupBy("load_no").agg(
        F.count("*").alias("originals")
    )
    duplicate_count = F.expr("edge_count - coalesce(originals, 0)")
    return (
        issue_counts.join(original_counts, "load_no", "left")
        .withColumn("repeated", duplicate_count)
        .drop("originals")
    )


def find_duplicate_trades(trades: DataFrame) -> DataFrame:
    """Return the ids of trades that match another on every column but `id`, with the group's `first_id` and size."""
    digest = content_digest(*(name for name in trades.columns if name != "id"))
    id_digests = checkpoint(trades.select("id", digest.alias("content")).distinct())
    groups = with_group_totals(
        id_digests, ["content"], first_id=F.min("id"), group_size=F.count("*")
    )
    return groups.filter("group_size > 1").drop("content")


def flag_trades(trades: DataFrame, findings: Mapping[str, DataFrame]) -> DataFrame:
    """Add one boolean column per finding to distinct `trades`, true if that finding's table contains the trade's id."""
    for name, flagged in findings.items():
        trades = trades.join(
            flagged.select("id", F.lit(True).alias(name)), "id", "left"
        )
    return trades.fillna(False, list(findings))


def resolve_countries(trades: DataFrame, countries: DataFrame) -> DataFrame:
    """Replace each endpoint with its matching country code, and add an `<endpoint>_resolved` flag.

    Matching ignores leading and trailing spaces and ASCII case. Codes take precedence over names.
    Unmatched or ambiguous values are left unchanged.
    """

    def normalize(column: str) -> Column:
        return ascii_lower(F.trim(column))

    country_lookup = (
        countries.selectExpr(
            "code AS country", "stack(2, code, true, name, false) AS (text, is_code)"
        )
        .groupBy(normalize("text").alias("code"))
        .agg(
            F.expr(
                "CASE WHEN count_if(is_code) = 1 THEN min(country) FILTER (WHERE is_code) "
                "WHEN count(*) = 1 THEN min(country) END AS country"
            )
        )
    )
    normalized = trades.withColumns(
        {f"{end}_text": F.col(end) for end in ROUTE_COLUMNS}
        | {end: normalize(end) for end in ROUTE_COLUMNS}
    )
    joined = join_endpoints(normalized, country_lookup, "left")
    resolved = joined.withColumns(
        {end: F.coalesce(f"{end}_country", f"{end}_text") for end in ROUTE_COLUMNS}
    )
    return resolved.selectExpr(
        *trades.columns,
        *(f"{end}_country IS NOT NULL AS {end}_resolved" for end in ROUTE_COLUMNS),
    )


def count_unresolved_spellings(resolved: DataFrame) -> DataFrame:
    """Count the `mentions` of each `spelling` that `resolve_countries` could not resolve."""
    endpoints = resolved.selectExpr(
        "stack(2, origin, origin_resolved, destination, destination_resolved) AS (spelling, resolved)"
    )
    return (
        endpoints.filter("NOT resolved")
        .groupBy("spelling")
        .agg(F.count("*").alias("mentions"))
    )
