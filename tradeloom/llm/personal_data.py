"""Detect and redact personal data (PII) using weak supervision. Text never leaves the JVM.

Patterns generate candidate spans. Regex, gazetteer and context labelers vote on each span, their accuracies are
estimated from all candidates in the corpus, and a classifier trained on the resulting labels makes the decision.
Well-formed email addresses, IP addresses, card numbers and international phone numbers are always reported.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.documents import (
    document_key,
    evaluate_once,
    text_or_empty,
    join_document_results,
)
from tradeloom.llm.personal_data_rules import (
    CERTAIN_KINDS,
    DETECTORS,
    build_labelers,
    build_shape_features,
)
from tradeloom.llm.weak_supervision import WeakClassifier, fit_weak_classifier
from tradeloom.operators.lineage import written

CONTEXT_CHARS = 40

_PAGE_CHARS = 256
# No pattern matches either control character, so replacing one with the other does not affect matches.
_FENCE, _FENCE_STAND_IN = "\x01", "\x02"


class PiiDetectionResult(NamedTuple):
    """One row per document with `doc_id`, `key` and `spans`, plus the `classifier` that selected the spans."""

    documents: DataFrame
    classifier: WeakClassifier


def find_personal_data(
    docs: DataFrame, *, min_probability: float = 0.5
) -> PiiDetectionResult:
    """Detect each document's PII `spans`, an array of (start, end, kind, certain, probability) sorted by offset.

    Offsets are zero-based code point positions with an exclusive end. Within a kind, matches are leftmost and
    non-overlapping. `certain` spans of different kinds may overlap. Any other span needs a probability above
    `min_probability`, and is dropped if it overlaps a certain span or an earlier or longer one. Null and empty
    texts have no spans, and long texts are not truncated. Rows with null or duplicate ids are all returned,
    other columns are ignored, and empty input returns no rows.
    """
    labelers = build_labelers()
    features = build_shape_features()
    candidates_df = written(_find_candidate_spans(docs))
    is_match = F.col("value").isNotNull()
    matches_df = _locate_and_validate_matches(candidates_df.filter(is_match))
    features_df = written(
        matches_df.withColumns(labelers | features).drop("before", "after", "value")
    )
    classifier = fit_weak_classifier(
        features_df, "kind", list(labelers), list(features)
    )

    score_cols = {
        "certain": F.col("kind").isin(CERTAIN_KINDS),
        "probability": classifier.probability(),
    }
    accepted_df = features_df.withColumns(score_cols).filter(
        F.col("certain") | (F.col("probability") > min_probability)
    )
    span = F.struct("start", "end", "kind", "certain", "probability")
    spans_df = (
        _drop_overlapping_spans(accepted_df)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    joined_df = (
        candidates_df.filter(~is_match)
        .select("row", "key")
        .join(spans_df, "row", "left")
    )
    return PiiDetectionResult(
        joined_df.select(
            "key.doc_id", "key", F.coalesce("spans", F.array()).alias("spans")
        ),
        classifier,
    )


def redact(docs: DataFrame, detections: PiiDetectionResult) -> DataFrame:
    """Replace each detected span in `text` with its kind in brackets, such as `[EMAIL]`. Null texts stay null."""
    joined_df = join_document_results(
        docs,
        detections.documents.filter("size(spans) > 0")
        .select("key", "spans")
        .distinct(),
    )
    text, spans = F.col("doc.text"), F.col("spans")

    def slice_text(pages: Column, start: Column, end: Column) -> Column:
        """Extract a substring from just the pages that contain it, since seeking to an offset is a linear scan."""
        first_page, last_page = (
            (offset / _PAGE_CHARS).cast("int") for offset in (start, end)
        )
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return F.when(
            start < end, F.substr(page_text, start % _PAGE_CHARS + 1, end - start)
        )

    def mask_spans(pages: Column) -> Column:
        def concat_gap_and_label(gap_start: Column, span: Column) -> Column:
            label = F.format_string("[%s]", F.upper(span["kind"]))
            return F.concat_ws("", slice_text(pages, gap_start, span["start"]), label)

        # Even when spans overlap, unmasked text lies only between the n-th smallest end and the next start.
        gap_starts = F.slice(
            F.array_prepend(F.sort_array(spans["end"]), 0), 1, F.size(spans)
        )
        suffix = slice_text(pages, F.array_max(spans["end"]), F.length(text))
        return F.concat_ws(
            "", F.zip_with(gap_starts, spans, concat_gap_and_label), suffix
        )

    text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    redacted_text = F.when(spans.isNull(), text).otherwise(
        evaluate_once(text_pages, mask_spans)
    )
    return joined_df.select(
        F.col("doc").withField("text", redacted_text).alias("doc")
    ).select("doc.*")


def _find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return every match with its context and the code points `skipped` since the previous match of its kind.

    Matches are wrapped in delimiters and the text is split on them, so gaps and matches alternate. Each document
    also gets a placeholder row with a null `value`, which avoids rereading documents without matches.
    """
    text = F.replace(text_or_empty(), F.lit(_FENCE), F.lit(_FENCE_STAND_IN))
    hint_cols = {
        hint: f"hint_{i}"
        for i, hint in enumerate(
            {detector.hint: None for detector in DETECTORS.values()}
        )
    }
    texts_df = docs.select(document_key(), text.alias("text")).select(
        "*",
        F.monotonically_increasing_id().alias("row"),
        *(F.col("text").rlike(hint).alias(name) for hint, name in hint_cols.items()),
    )

    def find_matches(kind: str) -> Column:
        def parse_matches(parts: Column) -> Column:
            def build_match(match_no: Column) -> Column:
                gap = parts[2 * match_no - 2]
                return F.struct(
                    F.lit(kind).alias("kind"),
                    match_no.alias("number"),
                    F.length(gap).alias("skipped"),
                    parts[2 * match_no - 1].alias("value"),
                    F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                    F.substring(parts[2 * match_no], 1, CONTEXT_CHARS).alias("after"),
                )

            match_numbers = F.sequence(F.lit(1), F.shiftright(F.size(parts), 1))
            return F.when(F.size(parts) > 1, F.transform(match_numbers, build_match))

        delimited = F.regexp_replace(
            "text", DETECTORS[kind].pattern, f"{_FENCE}$0{_FENCE}"
        )
        return F.when(
            F.col(hint_cols[DETECTORS[kind].hint]),
            evaluate_once(F.split(delimited, _FENCE), parse_matches),
        )

    all_matches = F.flatten(F.array_compact(F.array(*map(find_matches, DETECTORS))))
    exploded_df = texts_df.select(
        "row",
        "key",
        F.explode(F.concat(all_matches, F.array(F.lit(None)))).alias("match"),
    )
    return exploded_df.select("row", "key", "match.*")


def _locate_and_validate_matches(matches_df: DataFrame) -> DataFrame:
    """Add `start` and `end` offsets, then drop matches that fail validation for their kind."""
    running_window = (
        Window.partitionBy("row", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.col("skipped") + F.length("value")).over(running_window).cast("int")
    is_valid = F.lit(True)
    for kind in CERTAIN_KINDS:
        is_valid = F.when(
            F.col("kind") == kind, DETECTORS[kind].check(F.col("value"))
        ).otherwise(is_valid)
    offsets_df = matches_df.select(
        "row", "kind", "value", "before", "after", end.alias("end")
    )
    return offsets_df.withColumn("start", F.col("end") - F.length("value")).filter(
        is_valid
    )


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("row")
    preceding_window = doc_window.orderBy(
        "start", F.desc("end"), F.desc("probability"), "kind"
    )
    following_window = doc_window.orderBy(F.desc("start")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    boundary_cols = {
        "reached": F.max("end").over(
            preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "next_certain": F.min(F.when(F.col("certain"), F.col("start"))).over(
            following_window
        ),
    }
    return spans_df.withColumns(boundary_cols).filter(
        "certain OR (coalesce(reached, 0) <= start AND coalesce(next_certain, end) >= end)"
    )
