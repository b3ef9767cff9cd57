"""Queries that run the text operators with production settings on a directory of Parquet tables.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `labels` | `doc_id`, `quality` (1 for trusted text) |
| `benchmark` | `item_id`, `text` |
"""

import os
from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import chat
from tradeloom.llm.decontamination import find_contamination
from tradeloom.llm.documents import in_fold
from tradeloom.llm.interpolation import score_documents
from tradeloom.llm.language_id import fit_language_model, identify_languages
from tradeloom.llm.line_dedup import dedup_lines
from tradeloom.llm.mixing import Source, plan_mix
from tradeloom.llm.personal_data import find_personal_data
from tradeloom.llm.personal_data_rules import CERTAIN_KINDS, DETECTORS
from tradeloom.llm.quality import fit_log_ratios, evaluate_quality
from tradeloom.llm.simhash import group_near_duplicates
from tradeloom.llm.token_counts import count_tokens
from tradeloom.operators.skew import lookup_join
from tradeloom.sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out one of seven folds."""
    scores, _ = score_documents(
        read_table(spark, data_dir, "documents"), learn_from=~in_fold(7, 2)
    )
    return scores


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag context window overflows. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), path).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as `kind:start:end`, with counts and a digest of rule-confirmed spans."""
    annotated_docs = find_personal_data(
        read_table(spark, data_dir, "documents")
    ).documents

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return annotated_docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        F.sha2(format_spans(CERTAIN_KINDS), 256).alias("base_sha256"),
        format_spans(list(DETECTORS)).alias("spans"),
    )


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines cross-document deduplication drops per document, with a digest of the remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(doc.text, ''), 256) AS kept_sha256",
    )


SHARED_LINE_REPORT_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format and re-parse each conversation, then compute digests of its turns and the text used for the loss."""
    parsed = chat.assemble_conversations(chat.format_segments(turns, template)).select(
        "conv_id",
        chat.parse_turns(F.col("formatted"), template).alias("turns"),
        chat.extract_loss_text(F.col("segments"), template).alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "fault",
    )
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(transcript, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "fault",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and cluster by Hamming distance of at most 3."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def rotating_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return list(islice(cycle([1, 2, 3]), len(sources)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words used per document in a corpus-sized data mix with rotating source weights."""
    return plan_mix(read_table(spark, data_dir, "documents"), rotating_weights).usage()


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> np.ndarray:
    """Fit the quality model on `docs`, using those labeled `quality = 1` as the target distribution."""
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    return fit_log_ratios(
        lookup_join(
            docs.select("doc_id", "text"), trusted_ids, ["doc_id"], "left_semi"
        ),
        docs,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_quality_model(spark, docs, data_dir))
