"""Cluster datasets into topics by their titles and descriptions.

Runs label propagation on the bipartite graph of datasets and words. Each dataset takes the label
with the highest weighted vote from its words. Each word votes for the label in which it is most
overrepresented, so common words carry almost no weight. Word updates are leave-one-out: they use
the label each dataset would have without that word's own vote, which prevents a coincidental
phrase from sustaining a cluster. The labels that remain at convergence are the topics.

The vocabulary and labels are held in DataFrames, so their size is not limited. Vote weights are
integers and initial labels are hashes of the ids, so results do not depend on input partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import extract_words
from shelfmark.operators.draws import DEFAULT_SEED
from shelfmark.operators.graphs import connected_components_from_edges
from shelfmark.operators.joins import lookup, semi_join
from shelfmark.operators.numbering import assign_sequential_ids
from shelfmark.operators.selection import filter_not_null, top_n_per_group
from shelfmark.runtime import (
    MeasuredFrame,
    materialize,
    materialize_as_table,
    materialize_and_measure,
    materialize_and_measure_as_table,
)

_VOTE_SCALE = 1_000_000
# An excess of this many standard deviations gets half weight; larger ones approach full weight.
_UNCERTAINTY_STDDEVS = 2.0
# Additive smoothing: down-weight rare words as if they were in this many more neutral datasets.
_SMOOTHING_DATASETS = 20
_CONVERGENCE_RATIO = 0.99


def group_by_topic(
    datasets: DataFrame,
    merge_threshold: float = 0.2,
    num_top_words: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each dataset's `topic`, numbered by descending size, with its size and top words.

    A cluster is merged with another whose words contribute more than `merge_threshold` of its
    total vote weight. Datasets that share no word with any other form one additional group, whose
    `topic` and `topic_words` are null.
    """
    word = F.explode(
        F.array_distinct(extract_words("dataset_title", "dataset_description"))
    ).alias("word")
    dataset_words = materialize(datasets.select("id", word))
    votes = materialize_and_measure(
        _initialize_votes(dataset_words, datasets.count(), seed)
    )
    postings = materialize_as_table(semi_join(dataset_words, votes.join_side, "word"))
    votes = _propagate_labels(postings, votes)
    scored_postings = materialize(
        _score_labels(postings, votes).select("id", "best", "label", "weight")
    )
    label_mapping = connected_components_from_edges(
        _find_merge_edges(scored_postings, merge_threshold)
    ).toDF("label", "merged")

    def merge_labels(df: DataFrame) -> DataFrame:
        return lookup(df, label_mapping, "label").withColumn(
            "label", F.coalesce("merged", "label")
        )

    assignments = materialize(
        merge_labels(
            filter_not_null(scored_postings, "best")
            .select("id", "best.label")
            .distinct()
        )
    )
    topic_sizes = assignments.groupBy("label").agg(F.count("*").alias("topic_size"))
    topics = assign_sequential_ids(
        topic_sizes, [F.desc("topic_size"), "label"], "topic"
    )
    top_words = top_n_per_group(
        merge_labels(votes.rows), ["label"], [F.desc("weight"), "word"], num_top_words
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    descriptions = top_words.groupBy("label").agg(
        F.array_join(ranked_words, ", ").alias("topic_words")
    )
    topic_lookup = materialize_and_measure(topics.join(descriptions, "label")).join_side
    return lookup(
        datasets.join(assignments, "id", "left"), topic_lookup, "label"
    ).select(
        "id",
        F.col("topic").cast("int"),
        F.coalesce("topic_size", F.lit(datasets.count() - assignments.count())).alias(
            "topic_size"
        ),
        "topic_words",
    )


def _initialize_votes(
    dataset_words: DataFrame, num_datasets: int, seed: int
) -> DataFrame:
    """Label each shared `word` with the MinHash of its dataset ids, weighted by the word's IDF."""
    word_stats = dataset_words.groupBy("word").agg(
        F.min(F.xxhash64(F.lit(seed), "id")).alias("label"), F.count("*").alias("uses")
    )
    weight = F.floor(_VOTE_SCALE * F.log(num_datasets / F.col("uses"))) + 1
    return word_stats.where(F.col("uses") > 1).select(
        "word", "label", weight.alias("weight")
    )


def _propagate_labels(postings: DataFrame, votes: MeasuredFrame) -> MeasuredFrame:
    """Update the votes until the number of distinct labels converges."""
    previous_count = float("inf")
    while (
        label_count := votes.rows.select("label").distinct().count()
    ) < _CONVERGENCE_RATIO * previous_count:
        votes = materialize_and_measure_as_table(
            _update_votes(_score_labels(postings, votes))
        )
        previous_count = label_count
    return votes


def _score_labels(postings: DataFrame, votes: MeasuredFrame) -> DataFrame:
    """Return each (dataset, word) pair with its vote and the `best` and `second` dataset labels."""
    dataset_window = Window.partitionBy("id")
    scored_label = F.when(F.col("label").isNotNull(), F.struct("score", "label"))
    non_best_label = F.when(F.col("label") != F.col("best.label"), scored_label)
    return (
        lookup(postings, votes.join_side, "word")
        .repartition("id")
        .withColumn("score", F.sum("weight").over(Window.partitionBy("id", "label")))
        .withColumn("best", F.max(scored_label).over(dataset_window))
        .withColumn("second", F.max(non_best_label).over(dataset_window))
    )


def _update_votes(scored_postings: DataFrame) -> DataFrame:
    margin = F.col("best.score") - F.coalesce("second.score", F.lit(0))
    is_decisive = (F.col("label") == F.col("best.label")) & (F.col("weight") >= margin)
    leave_one_out_label = F.when(is_decisive, F.col("second.label")).otherwise(
        F.col("best.label")
    )
    word_labels = scored_postings.select(
        "word", leave_one_out_label.alias("label")
    ).dropna()
    pair_counts = materialize_as_table(word_labels.groupBy("word", "label").count())
    total = pair_counts.agg(F.sum("count")).first()[0] or 1
    word_counts = pair_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    label_shares = pair_counts.groupBy("label").agg(
        (F.sum("count") / total).alias("share")
    )

    expected = F.col("uses") * F.col("share")
    excess = F.col("count") - expected
    scaled_variance = _UNCERTAINTY_STDDEVS**2 * expected * (1 - F.col("share"))
    damped_excess = F.when(
        excess > 0, excess**3 / (excess**2 + scaled_variance)
    ).otherwise(0.0)
    weight = (
        F.floor(_VOTE_SCALE * damped_excess / (F.col("uses") + _SMOOTHING_DATASETS)) + 1
    )
    vote = F.max(F.struct(weight.alias("weight"), "label")).alias("vote")
    pair_stats = lookup(lookup(pair_counts, label_shares, "label"), word_counts, "word")
    return pair_stats.groupBy("word").agg(vote).select("word", "vote.*")


def _find_merge_edges(scored_postings: DataFrame, merge_threshold: float) -> DataFrame:
    """Link each label to its top competing label if that one's vote share exceeds the threshold."""
    assigned_label = F.col("own")
    label = F.col("label")
    grouped_votes = filter_not_null(scored_postings, "label").groupBy(
        F.col("best.label").alias("own"), label
    )
    cluster_votes = (
        grouped_votes.agg(F.sum("weight").alias("votes"))
        .groupBy(assigned_label)
        .agg(
            F.sum("votes").alias("total"),
            F.max(F.when(label != assigned_label, F.struct("votes", "label"))).alias(
                "rival"
            ),
        )
    )
    clusters_to_merge = cluster_votes.where(
        F.col("rival.votes") > merge_threshold * F.col("total")
    )
    return clusters_to_merge.select(
        F.greatest(assigned_label, "rival.label"),
        F.least(assigned_label, "rival.label"),
    )
