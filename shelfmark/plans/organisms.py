"""Predict a dataset's organism from its title and description.

The model is naive Bayes over the words significantly associated with an organism. It is stored as
a DataFrame and trained and applied with joins, so it scales to large vocabularies and label sets.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import normalize_value, extract_words
from shelfmark.operators.associations import significant_associations
from shelfmark.operators.draws import DEFAULT_SEED, random_fraction
from shelfmark.operators.joins import join_foreign_key, lookup
from shelfmark.operators.selection import union_by_name
from shelfmark.plans.natural_keys import with_term_names
from shelfmark.runtime import materialize, materialize_and_measure
from shelfmark.schemas import PLACEHOLDERS
from shelfmark.storage.catalog import Catalog

# Decimal sums are order-independent, so identical texts get identical predictions.
_WEIGHT_TYPE = "decimal(8, 6)"
# Cap scores to avoid overflow in exp(); confidence has already saturated at this value.
_MAX_LOG_ODDS = 500.0


class Predictions(NamedTuple):
    """Per-dataset predictions and a one-row summary of model and baseline holdout accuracy."""

    predicted: DataFrame
    evaluation: DataFrame


def get_majority_labels(catalog: Catalog, term: str) -> DataFrame:
    """Return the most frequent value of `term` in each dataset's analyses, as `id` and `label`."""
    metadata_df = with_term_names(
        catalog.read("canned_analysis_metadata"), catalog.read("term")
    )
    labels_df = (
        metadata_df.where(F.col("term_name") == term)
        .select("canned_analysis_fk", normalize_value("value").alias("label"))
        .where(F.col("label") != "")
    )
    votes_df = join_foreign_key(
        labels_df, "canned_analysis_fk", catalog.read("canned_analysis"), "dataset_fk"
    )
    return (
        votes_df.groupBy(F.col("dataset_fk").alias("id"), "label")
        .count()
        .groupBy("id")
        .agg(F.min_by("label", F.struct(-F.col("count"), "label")).alias("label"))
    )


def predict_organism(
    catalog: Catalog,
    term: str = "organism",
    held_out_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    min_deviations: float = 4.0,
    min_excess: float = 0.15,
) -> Predictions:
    """Train on labelled datasets and predict the value of `term` for every dataset with text.

    A word is a feature for a label if it passes both thresholds of `significant_associations`.
    """
    title = F.col("dataset_title")
    description = F.col("dataset_description")
    is_held_out = F.col("label").isNotNull() & (
        random_fraction(seed, "id") < held_out_share
    )
    documents_df = materialize(
        catalog.read("dataset")
        .where(~title.isin(*PLACEHOLDERS) | ~description.isin(*PLACEHOLDERS))
        .join(get_majority_labels(catalog, term), "id", "left")
        .select(
            "id",
            "label",
            is_held_out.alias("held_out"),
            F.array_distinct(extract_words(title, description)).alias("words"),
        )
    )
    train_df = documents_df.where(F.col("label").isNotNull() & ~F.col("held_out"))
    label_counts_df = materialize(
        train_df.groupBy(F.col("label").alias("outcome")).count()
    )
    majority_label, majority_count, total_count = label_counts_df.agg(
        F.min_by("outcome", F.struct(-F.col("count"), "outcome")),
        F.max("count"),
        F.sum("count"),
    ).first()
    priors_df = label_counts_df.select(
        "outcome", (F.col("count") / (total_count or 1)).alias("share")
    )

    # The majority label is a candidate for every dataset; other labels need a supporting word.
    fallback_df = documents_df.select(
        "id",
        F.lit(majority_label).cast("string").alias("outcome"),
        F.lit(total_count and majority_count / total_count)
        .cast("double")
        .alias("share"),
    )
    words_df = documents_df.select("id", F.explode("words").alias("cue"))
    weights = materialize_and_measure(
        _compute_word_weights(train_df, priors_df, min_deviations, min_excess)
    )
    evidence_df = lookup(words_df, weights.join_side, "cue", "inner")
    best_labels_df = _select_most_likely_label(
        union_by_name([evidence_df, fallback_df])
    )
    predictions_df = materialize(documents_df.drop("words").join(best_labels_df, "id"))
    evaluation_df = predictions_df.where("held_out").agg(
        F.count("*").alias("held_out_rows"),
        F.avg((F.col("label") == F.col("predicted")).cast("int")).alias("accuracy"),
        F.avg((F.col("label") == majority_label).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return Predictions(predictions_df, evaluation_df)


def _compute_word_weights(
    train_df: DataFrame, priors_df: DataFrame, min_deviations: float, min_excess: float
) -> DataFrame:
    """Compute the increase in log odds for each significant word-label pair."""
    word_labels_df = train_df.select(
        F.explode("words").alias("cue"), F.col("label").alias("outcome")
    )
    cooccurrences_df = word_labels_df.groupBy("cue", "outcome").agg(
        F.count("*").alias("together")
    )
    prior = F.col("share")
    posterior = prior + F.col("excess")
    weight = F.log(posterior) - F.log1p(-posterior) - F.log(prior) + F.log1p(-prior)
    significant_df = significant_associations(
        cooccurrences_df, priors_df, min_deviations, min_excess
    )
    return significant_df.select(
        "cue", "outcome", "share", weight.cast(_WEIGHT_TYPE).alias("weight")
    )


def _select_most_likely_label(evidence_df: DataFrame) -> DataFrame:
    """Return the top label and its probability per `id`. Labels without evidence keep their prior."""
    score = F.log("share") + F.coalesce(F.sum("weight").cast("double"), F.lit(0.0))
    scored_df = evidence_df.groupBy("id", "outcome", "share").agg(score.alias("score"))
    unnormalized_prob = F.exp(F.least("score", F.lit(_MAX_LOG_ODDS)))
    confidence = F.max(unnormalized_prob) / (
        F.sum(unnormalized_prob) + 1 - F.sum("share")
    )
    return scored_df.groupBy("id").agg(
        F.min_by("outcome", F.struct(-F.col("score"), "outcome")).alias("predicted"),
        F.round(confidence, 6).alias("confidence"),
    )
