"""Cross-document line deduplication using an LSM-style index of sorted runs. Data stays in the JVM.

The index stores one entry per line hash and batch: the number of documents containing the line and, if the
line is new in that batch, the id of the document that retains it (`keeper`). Runs are Parquet tables bucketed
and sorted by hash, so a batch finds its new lines with a sort-merge anti-join that never shuffles existing runs.
"""

import re
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.documents import (
    WHITESPACE,
    ascii_lower,
    document_key,
    evaluate_once,
    text_or_empty,
    join_document_results,
)
from tradeloom.operators.lineage import save_with_metrics, written
from tradeloom.operators.skew import lookup_join
from tradeloom.session import get_shuffle_partitions
from tradeloom.sources.bucketed import merge_bucketed, read_bucketed, write_bucketed
from tradeloom.sources.folders import (
    has_success_marker,
    write_success_marker,
    iter_names_descending,
    new_scratch_folder,
)

_INDEX_ENTRY_SCHEMA = "hash binary, documents bigint, keeper bigint"
_RUN_NAME_TEMPLATE = "level-{}-batches-{}-to-{}-buckets-{}-write-{}"


class IndexRun(NamedTuple):
    """A sorted run covering batches `first` to `last` after `level` compactions. Each `write` has its own folder."""

    level: int
    first: int
    last: int
    buckets: int
    write: int


class LineIndex:
    """An index of the line hashes of all ingested batches, stored in `folder`. Supports one writer at a time.

    Each batch adds a run at level 0, and every `fanout` runs at one level are compacted into one at the next.
    Each level therefore holds fewer than `fanout` runs, and an entry is rewritten once per level. The only state
    is the set of committed run folders, so the index can be reopened, even after a crash. Superseded runs are
    left in the folder for your retention policy to clean up. `buckets` applies only to a new index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("At least two runs must be merged at a time.")
        self._spark = spark
        self._folder = folder
        self._fanout = fanout
        self._buckets = next(
            (run.buckets for run in self.runs()),
            buckets or get_shuffle_partitions(spark),
        )

    def runs(self) -> list[IndexRun]:
        """Return the committed runs not superseded by compaction, oldest first."""
        active_runs: list[IndexRun] = []
        for run in sorted(self._stored(), key=lambda run: (run.first, -run.level)):
            if (
                not active_runs or run.first > active_runs[-1].last
            ) and has_success_marker(self._spark, self._path(run)):
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines_df: DataFrame) -> None:
        """Index the `hash_lines` output for a batch of new documents.

        Batch ids increase from 0, and replayed batches are ignored. The `keeper` of a line that is not yet
        indexed is the largest `doc_id` containing it in this batch.
        """
        runs = self.runs()
        if batch_id > (runs[-1].last if runs else -1):
            line_docs_df = lines_df.select(
                "hash", F.col("key.doc_id").cast("bigint").alias("doc_id")
            ).distinct()
            counts_df = line_docs_df.groupBy("hash").agg(
                F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
            )
            counts_df = written(counts_df).repartition(self._buckets, "hash")
            unseen_df = counts_df.drop("documents")
            for run in runs:
                unseen_df = unseen_df.join(
                    self._read(run).hint("merge"), "hash", "left_anti"
                )
            entries_df = counts_df.drop("keeper").join(
                unseen_df.hint("merge"), "hash", "left"
            )
            self._write(entries_df, 0, batch_id, batch_id)
        self._compact()

    def entries(self) -> DataFrame:
        """Return one row per line `hash`, with its `documents` count and its `keeper`."""
        runs = self.runs()
        return (
            self._merged(runs)
            if runs
            else self._spark.createDataFrame([], _INDEX_ENTRY_SCHEMA)
        )

    def _compact(self) -> None:
        while (
            len(latest := self.runs()[-self._fanout :]) == self._fanout
            and latest[0].level == latest[-1].level
        ):
            self._write(
                self._merged(latest),
                latest[0].level + 1,
                latest[0].first,
                latest[-1].last,
            )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        """Merge `runs` by hash. Only the oldest entry for a hash sets `keeper`, so `max` preserves it."""
        aggregations = F.sum("documents").alias("documents"), F.max("keeper").alias(
            "keeper"
        )
        return merge_bucketed(
            [self._read(run) for run in runs], ["hash"], *aggregations
        )

    def _path(self, run: IndexRun) -> str:
        return f"{self._folder}/{_RUN_NAME_TEMPLATE.format(*run)}"

    def _stored(self) -> list[IndexRun]:
        names = iter_names_descending(
            self._spark, self._folder, _RUN_NAME_TEMPLATE.replace("{}", "*")
        )
        return [IndexRun(*map(int, re.findall(r"\d+", name))) for name in names]

    def _write(
        self, entries_df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        write_id = max((run.write for run in self._stored()), default=0) + 1
        folder = self._path(
            IndexRun(level, first_batch, last_batch, self._buckets, write_id)
        )
        write_bucketed(entries_df, folder, ["hash"], self._buckets)
        write_success_marker(self._spark, folder)

    def _read(self, run: IndexRun) -> DataFrame:
        return read_bucketed(
            self._spark, self._path(run), _INDEX_ENTRY_SCHEMA, ["hash"], run.buckets
        )


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return the document `key`, `line_no` and 128-bit `hash` of each line that meets the minimum length.

    Texts are split on line feeds. Lines are trimmed and ASCII-lowercased before hashing, and must have at
    least `min_chars` code points after trimming.
    """
    lines_df = docs.select(
        document_key(), F.split(text_or_empty(), "\n").alias("lines")
    )
    trimmed_df = lines_df.select(
        "key", F.posexplode_outer("lines").alias("line_no", "line")
    ).withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
    line_hash = F.unhex(F.md5(ascii_lower(F.col("line"))))
    return trimmed_df.filter(F.length("line") >= min_chars).select(
        "key", "line_no", line_hash.alias("hash")
    )


def drop_indexed_lines(
    docs: DataFrame, lines_df: DataFrame, index: LineIndex, min_documents: int = 5
) -> DataFrame:
    """Drop lines that `index` counts in at least `min_documents` documents, except from their `keeper` document.

    `lines_df` holds the hashed lines of `docs`. Returns `doc` (a struct of the document's columns with the
    remaining lines as `text`), `n_lines` (before dropping) and `n_dropped`.
    """
    frequent_df = (
        index.entries()
        .filter(F.col("documents") >= min_documents)
        .select("hash", "keeper")
    )
    duplicates_df = lookup_join(lines_df, frequent_df, ["hash"]).filter(
        "NOT key.doc_id <=> keeper"
    )
    joined_df = join_document_results(
        docs,
        duplicates_df.groupBy("key").agg(F.collect_set("line_no").alias("dropped")),
    )

    def join_remaining_lines(all_lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped")
        return F.array_join(F.transform(indices, lambda i: all_lines[i]), "\n")

    text = F.col("doc.text")
    cleaned_text = F.when(F.isnull("dropped"), text).otherwise(
        evaluate_once(F.split(text, "\n"), join_remaining_lines)
    )
    return joined_df.select(
        F.col("doc").withField("text", cleaned_text).alias("doc"),
        F.size(F.split(F.coalesce(text, F.lit("")), "\n"))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents, keeping each only in the largest `doc_id`.

    The corpus is loaded into a new index in `batches` descending id ranges, so the result does not depend on
    the batch count. The output schema matches `drop_indexed_lines`; use `select("doc.*")` for the cleaned table.

    A null or empty text counts as one empty line and is unchanged; a text with all lines dropped becomes empty.
    The `keeper` document retains all its copies of a line. Rows with the same id count as one document and are
    all returned. This also applies to null ids, which rank below all others. Texts may have any number of lines,
    other columns pass through inside `doc`, and empty input returns no rows.
    """
    spark = docs.sparkSession
    id_metrics = {
        "lowest": "coalesce(min(key.doc_id), 0)",
        "highest": "coalesce(max(key.doc_id), 0)",
    }
    lines_df, id_bounds = save_with_metrics(
        hash_lines(docs, min_chars), written, **id_metrics
    )
    index = LineIndex(spark, new_scratch_folder(spark, "line-index"))
    doc_id = F.col("key.doc_id")
    id_span = id_bounds["highest"] - id_bounds["lowest"]
    upper_bounds = [
        id_bounds["highest"] - id_span * batch_id // batches
        for batch_id in range(batches)
    ]
    for batch_id, (upper, lower) in enumerate(pairwise(upper_bounds)):
        index.add(batch_id, lines_df.filter((doc_id <= upper) & (doc_id > lower)))
    index.add(
        batches - 1, lines_df.filter((doc_id <= upper_bounds[-1]) | doc_id.isNull())
    )
    return drop_indexed_lines(docs, lines_df, index, min_documents)
