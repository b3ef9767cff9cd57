"""Predict the product heading of uncategorized trades from their descriptions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.text import ascii_lower
from tradeloom.operators.lineage import checkpoint, save_with_metrics
from tradeloom.operators.skew import JoinTable, lookup_join

_SMOOTHING = 0.05
# Store log values as fixed-point integers so that their sums do not depend on task order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class HeadingModel:
    """Naive Bayes classifier over all words in a description, ignoring ASCII case.

    Weights are stored as a table with one row per observed (word, heading) pair, so rare words are never
    pruned. The candidates for a description are the headings that share a word with it. Descriptions with
    only out-of-vocabulary words fall back to the most frequent heading.
    """

    weights: JoinTable | None
    commonest: str | None

    @classmethod
    def fit(cls, trades: DataFrame) -> "HeadingModel":
        """Fit the model on trades with a `description` and a `heading`."""
        examples, metrics = save_with_metrics(
            trades.groupBy(_tokenize(), "heading").count(), rows="count(*)"
        )
        if not metrics["rows"]:
            return cls(None, None)
        heading_stats = examples.groupBy("heading").agg(
            F.sum("count").alias("trades"),
            F.expr("sum(count * size(words)) AS all_words"),
        )
        heading_stats, metrics = save_with_metrics(
            heading_stats, commonest="min(struct(-trades, heading)).heading"
        )
        occurrences = examples.selectExpr("explode(words) AS word", "heading", "count")
        # The rollup adds a null-heading row per word, used only to count the word as in-vocabulary.
        word_counts = (
            occurrences.rollup("word", "heading")
            .agg(F.sum("count").alias("count"))
            .filter("word IS NOT NULL")
        )
        word_counts, vocab_metrics = save_with_metrics(
            word_counts, words="count_if(heading IS NULL)"
        )
        weights = lookup_join(
            word_counts, heading_stats, ["heading"], "left"
        ).selectExpr(
            "word",
            "heading AS candidate",
            f"bigint({_FIXED_POINT_SCALE} * ln(trades)) AS prior",
            f"bigint({_FIXED_POINT_SCALE} * ln(all_words / {_SMOOTHING}D + {vocab_metrics['words']})) AS cost_per_word",
            f"bigint({_FIXED_POINT_SCALE} * ln(1 + count / {_SMOOTHING}D)) AS gain",
        )
        return cls(JoinTable(weights, ["word"]), metrics["commonest"])

    def predict(self, trades: DataFrame) -> DataFrame:
        """Add `predicted`, always a heading seen in training. If the training set was empty, any row raises an error."""
        if self.weights is None:
            error_expr = F.raise_error(
                "There were no described trades with a heading to learn from."
            )
            return trades.withColumn("predicted", error_expr.cast("string"))
        keyed_trades = checkpoint(
            trades.withColumn("_text", F.unhex(F.md5("description")))
        )
        descriptions = checkpoint(
            keyed_trades.select("_text", "description").distinct()
        )
        word_weights = self.weights.join_skewed(
            descriptions.select("_text", F.explode(_tokenize()).alias("word"))
        )
        candidates = word_weights.groupBy(
            "_text", "candidate", "prior", "cost_per_word"
        ).agg(F.sum("gain").alias("gain"), F.count("*").alias("words"))
        candidate_lists = candidates.groupBy("_text").agg(
            F.max("words").alias("known_words"),
            F.expr(
                "collect_list(struct(* EXCEPT (_text))) FILTER (WHERE candidate IS NOT NULL) AS options"
            ),
        )
        loss_sql = "known_words * option.cost_per_word - option.prior - option.gain"
        argmin_sql = f"array_min(transform(options, option -> struct({loss_sql}, option.candidate AS heading))).heading"
        predictions = lookup_join(
            keyed_trades,
            candidate_lists.selectExpr("_text", f"{argmin_sql} AS predicted"),
            ["_text"],
            "left",
        )
        return predictions.fillna(self.commonest, ["predicted"]).select(
            *trades.columns, "predicted"
        )


def _tokenize() -> Column:
    words = F.split(ascii_lower(F.col("description")), r"[^\p{L}\p{N}]+")
    return F.array_remove(F.array_distinct(words), "").alias("words")
