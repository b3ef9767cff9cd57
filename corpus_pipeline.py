"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains the Parquet tables `documents`, `labels` and `benchmark`. Every stage processes the full text,
treats each row as a document even if its ID is null or duplicated, and returns empty output for empty input.
All stages except the last preserve their input columns, regardless of column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.decontamination import drop_contaminated
from tradeloom.llm.line_dedup import dedup_lines
from tradeloom.llm.mixing import plan_mix
from tradeloom.llm.quality import filter_by_quality
from tradeloom.llm.queries import rotating_weights, fit_quality_model
from tradeloom.llm.simhash import drop_near_duplicates
from tradeloom.operators.lineage import written
from tradeloom.session import build_session
from tradeloom.sources.folders import scratch_scope
from tradeloom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or rejected by the quality model."""
    return filter_by_quality(docs, fit_quality_model(spark, docs, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently duplicated line in one document. Preserve all rows and update `n_chars` if text changes."""
    doc = F.col("doc")
    if "n_chars" in docs.columns:
        text_length = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, text_length).otherwise(doc["n_chars"]),
        )
    return dedup_lines(docs).select(doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and assign them to shards by source weight. Texts without words produce no output."""
    return plan_mix(docs, rotating_weights).blocks(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each stage's output is written to the shared directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training mix to a new Parquet directory, repartitioned by shard and sorted by shard and slot."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        mix_df = run(spark, args.data_dir)
        mix_df.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
            args.output_dir
        )


if __name__ == "__main__":
    main()
