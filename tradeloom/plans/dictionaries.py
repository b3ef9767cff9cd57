"""Jobs that dictionary-encode vertices so that edges can be stored with 64-bit keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.edges import filter_by_load_range
from tradeloom.operators.graph import (
    distinct_vertices,
    encode_vertices,
    decode_vertices,
    build_vertex_dictionary,
    find_new_vertices,
)
from tradeloom.sources.saved_table import SavedTable


def get_dictionary_table(spark: SparkSession, index_dir: str) -> SavedTable:
    """Return the table in `index_dir` that maps `code` to `vertex_id`."""
    return SavedTable(spark, f"{index_dir}/dictionary", "code string, vertex_id bigint")


def extend_dictionary(
    spark: SparkSession,
    edges_path: str,
    index_dir: str,
    *,
    first_load: int | None = None,
    last_load: int | None = None,
) -> None:
    """Assign the next available IDs to new vertex codes in a load range. Existing IDs never change."""
    edges = filter_by_load_range(spark.read.parquet(edges_path), first_load, last_load)
    dictionary = get_dictionary_table(spark, index_dir)
    existing_vertices = dictionary.read()
    max_vertex_id = existing_vertices.agg(F.max("vertex_id")).first()[0] or 0
    dictionary.append(
        build_vertex_dictionary(
            find_new_vertices(existing_vertices, distinct_vertices(edges)),
            max_vertex_id + 1,
        )
    )


def index_edges(spark: SparkSession, edges_path: str, index_dir: str) -> None:
    """Assign IDs to all vertices of an edge table and save the edges with IDs in place of codes."""
    extend_dictionary(spark, edges_path, index_dir)
    dictionary = get_dictionary_table(spark, index_dir).read()
    collision = dictionary.groupBy("vertex_id").count().filter("count > 1").first()
    if collision:
        raise ValueError(
            f"{collision['count']} codes in {index_dir} share the number {collision['vertex_id']}."
        )
    SavedTable(spark, f"{index_dir}/edges").replace(
        encode_vertices(spark.read.parquet(edges_path), dictionary)
    )


def read_indexed_edges(spark: SparkSession, index_dir: str) -> DataFrame:
    """Read the edges saved by `index_edges` and decode their vertex IDs back to codes."""
    return decode_vertices(
        SavedTable(spark, f"{index_dir}/edges").read(),
        get_dictionary_table(spark, index_dir).read(),
    )
