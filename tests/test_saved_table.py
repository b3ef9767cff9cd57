from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tradeloom.sources.bucketed import merge_bucketed, read_bucketed, write_bucketed
from tradeloom.sources.folders import (
    exists,
    new_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tradeloom.sources.saved_table import SavedTable, UpsertTable


def collect_sorted_ids(df):
    return sorted(row["id"] for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return SavedTable(spark, str(tmp_path / "table"))


def test_appends_accumulate_until_replace(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_ids(table.read()) == [10, 10, 11]
    assert collect_sorted_ids(snapshot_df) == [0, 0, 1]


def test_labeled_writes_are_idempotent(spark, table):
    table.append(spark.range(1), "first")
    table.replace(spark.range(5, 6), "second")
    table.append(spark.range(9), "first")
    assert collect_sorted_ids(table.read()) == [5]
    assert table.labels() == ["first", "second"]


def test_failed_write_preserves_table_and_can_be_retried(spark, table):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).filter("id < 99 OR raise_error('stopped') IS NULL"),
            "reload",
        )
    assert collect_sorted_ids(table.read()) == [0, 1]
    table.replace(spark.range(1), "reload")
    assert collect_sorted_ids(table.read()) == [0]


def test_read_flagged_marks_new_rows_and_merges_schemas(spark, table):
    table.append(spark.range(1))
    previous_version = table.version()
    table.append(spark.range(1, 2).withColumn("note", F.lit("x")))
    flagged_df = table.read_flagged("new", previous_version).select("id", "note", "new")
    assert sorted(flagged_df.collect()) == [(0, None, False), (1, "x", True)]


def test_unwritten_table_reads_as_empty_only_with_schema(spark, table):
    assert SavedTable(spark, table.folder, "id bigint").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_upserts_are_consistent_across_compaction(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    table = UpsertTable(
        spark, str(tmp_path), "id bigint, total bigint", sum_by_id, max_parts=2
    )
    for batch in (1, 2, 2, 3, 3, 4):
        table.upsert(
            spark.range(batch).selectExpr("id", "1L AS total"), f"batch-{batch}"
        )
        assert dict(table.read().collect()) == {
            key: batch - key for key in range(batch)
        }


def test_scratch_folders_are_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_folder = new_scratch_folder(spark, "test")
    with scratch_scope(spark):
        scoped_folder = new_scratch_folder(spark, "test")
        for folder in (outer_folder, scoped_folder):
            spark.range(1).write.parquet(folder)
    assert exists(spark, outer_folder) and not exists(spark, scoped_folder)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_bucketed_tables_merge_to_one_row_per_key_and_join_without_shuffle(
    spark, tmp_path, capsys
):
    first_df = write_bucketed(spark.range(100), f"{tmp_path}/it's first", ["id"], 4)
    second_df = read_bucketed(spark, f"{tmp_path}/it's first", "id bigint", ["id"], 4)
    empty_df = write_bucketed(spark.range(0), f"{tmp_path}/empty", ["id"], 4)
    counts_df = merge_bucketed([first_df, empty_df, second_df], ["id"], F.count("*"))
    assert sorted(counts_df.collect()) == [(key, 2) for key in range(100)]
    counts_df.explain()
    first_df.join(second_df.hint("merge"), "id").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_many_appends_are_compacted_and_keep_their_labels(spark, table):
    for batch in range(100):
        table.append(spark.range(batch, batch + 1, numPartitions=1), f"batch-{batch}")
    table.append(spark.range(5), "batch-3")
    assert collect_sorted_ids(table.read()) == list(range(100))
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_folders) == 9 and not active_folders & {
        Path(folder).name for folder in table.superseded()
    }
    assert collect_sorted_ids(
        table.read_flagged("new", table.version() - 1).filter("new")
    ) == [99]
    with pytest.raises(ValueError, match="merged"):
        table.read_flagged("new", 3)
