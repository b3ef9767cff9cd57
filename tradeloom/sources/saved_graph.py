"""A property graph persisted as Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.graph import (
    distinct_vertices,
    join_endpoints,
    find_new_vertices,
)
from tradeloom.operators.lineage import save_with_metrics
from tradeloom.sources.saved_table import SavedTable


class SavedGraph:
    """A graph stored in one folder as `vertices` and `edges` tables, plus quarantine tables for rejected input.

    Vertices are immutable and unique by `code`. Edges are never merged, and have a `total_price`
    or a `unit_price` depending on their source. Vertices are always written before the edges
    that reference them, so an interrupted job leaves no new dangling edges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.vertices = SavedTable(spark, f"{folder}/vertices")
        self.edges = SavedTable(spark, f"{folder}/edges")
        self._codes = SavedTable(spark, self.vertices.folder, "code string")

    def quarantine(self, record_type: str) -> SavedTable:
        """Return the quarantine table for a record type, such as 'trades', 'lines' or 'messages'."""
        return SavedTable(self.spark, f"{self.folder}/quarantine/{record_type}")

    def version(self) -> tuple[int, int]:
        """Return the current vertex and edge table versions, for use with `changes_since`."""
        return self.vertices.version(), self.edges.version()

    def changes_since(self, version: tuple[int, int]) -> DataFrame:
        """Return all edges, with `appended`, `origin_new` and `destination_new` flagging additions after `version`."""
        vertex_version, edge_version = version
        new_vertices = self._codes.read_flagged("new", vertex_version).filter("new")
        edges = join_endpoints(
            self.edges.read_flagged("appended", edge_version), new_vertices, "left"
        )
        return edges.fillna(False, ["origin_new", "destination_new"])

    def merge_vertices(self, vertices: DataFrame) -> None:
        """Insert the vertices that are not stored yet, deduplicated by `code`."""
        new_vertices, metrics = save_with_metrics(
            find_new_vertices(self._codes.read(), vertices), rows="count(*)"
        )
        if metrics["rows"]:
            self.vertices.append(new_vertices)

    def add_edges(self, edges: DataFrame, label: str | None = None) -> None:
        """Insert any missing endpoint vertices, then append `edges`. Idempotent per `label`."""
        if not (label and self.edges.has(label)):
            self.merge_vertices(distinct_vertices(edges))
            self.edges.append(edges, label)
