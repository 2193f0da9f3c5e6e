"""Suggesting the next tools for each dataset.

A tool's score is its overall popularity, plus a boost from each of the dataset's tools that is
significantly often applied to the same datasets. The model is a table, learnt from every known
pair, and the best tools under it are found exactly without scoring every tool.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.associations import significant_associations
from shelfmark.operators.joins import lookup, semi_join
from shelfmark.operators.numbering import assign_sequential_ids
from shelfmark.operators.selection import (
    filter_not_null,
    union_by_name,
    top_n_per_group,
)
from shelfmark.operators.similarity import count_overlaps
from shelfmark.runtime import materialize, materialize_and_measure

_PAIR_COLUMNS = ["dataset_fk", "tool_fk"]
_MIN_TOOLS_FOR_HOLDOUT = 3
# Decimals add up to the same sum in any order, which makes a run repeatable.
_WEIGHT_TYPE = "decimal(8, 7)"


class Recommendations(NamedTuple):
    """Ranked tools per dataset, and one row that says how many withheld pairs they include."""

    ranked: DataFrame
    evaluation: DataFrame


def recommend_tools(
    analyses: DataFrame, per_dataset: int = 5, min_deviations: float = 2.0
) -> Recommendations:
    """Rank unused tools for each dataset, and test that on each dataset's withheld newest tool.

    Two tools boost each other if they meet `min_deviations` standard deviations above chance.
    """
    pairs = materialize(
        filter_not_null(analyses, *_PAIR_COLUMNS)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.min("id").alias("first_id"))
    )
    withheld = materialize(
        pairs.groupBy("dataset_fk")
        .agg(
            F.max_by("tool_fk", "first_id").alias("tool_fk"),
            F.count("*").alias("tools"),
        )
        .where(F.col("tools") >= _MIN_TOOLS_FOR_HOLDOUT)
        .drop("tools")
    )
    known = materialize(
        pairs.join(withheld, _PAIR_COLUMNS, "left_anti").select(_PAIR_COLUMNS)
    )

    uses = known.groupBy("tool_fk").agg(
        (F.count("*") / max(known.count(), 1)).alias("share")
    )
    popularity = materialize_and_measure(
        assign_sequential_ids(uses, [F.desc("share"), "tool_fk"], "standing")
    ).join_side
    boosts = materialize_and_measure(
        _compute_tool_lift(known, popularity, min_deviations)
    ).join_side
    candidates = materialize(
        _generate_candidates(known, popularity, boosts, per_dataset)
    )

    def best_by(rows: DataFrame, score: str) -> DataFrame:
        best = top_n_per_group(
            rows, ["dataset_fk"], [F.desc(score), "tool_fk"], per_dataset
        )
        return best.select("dataset_fk", "rank", "tool_fk", score)

    ranked = materialize(best_by(candidates, "score"))
    baseline = best_by(semi_join(candidates, withheld, "dataset_fk"), "share")
    evaluation = (
        withheld.join(ranked, _PAIR_COLUMNS, "left")
        .join(baseline, _PAIR_COLUMNS, "left")
        .agg(
            F.count("*").alias("withheld_pairs"),
            F.avg(F.col("score").isNotNull().cast("int")).alias("share_found"),
            F.avg(F.col("share").isNotNull().cast("int")).alias("baseline_share_found"),
        )
    )
    return Recommendations(ranked, evaluation)


def _compute_tool_lift(
    known: DataFrame, popularity: DataFrame, min_deviations: float
) -> DataFrame:
    """How much likelier than usual each `outcome` tool is beside each `cue` tool."""
    counts = count_overlaps(known.toDF("group", "item")).toDF(
        "cue", "outcome", "together"
    )
    shares = popularity.select(F.col("tool_fk").alias("outcome"), "share")
    found = significant_associations(counts, shares, min_deviations, min_excess=0)
    return found.select(
        "cue", "outcome", F.col("excess").cast(_WEIGHT_TYPE).alias("boost")
    )


def _generate_candidates(
    known: DataFrame, popularity: DataFrame, boosts: DataFrame, wanted: int
) -> DataFrame:
    """Each dataset's unused tools that have a boost or are among its `wanted` most popular.

    Any other tool scores only its popularity, so it cannot outrank these.
    """
    cues = known.select("dataset_fk", F.col("tool_fk").alias("cue"))
    boosted = lookup(cues, boosts, "cue", "inner").withColumnRenamed(
        "outcome", "tool_fk"
    )
    standings = F.explode(F.sequence(F.lit(1), F.col("count") + wanted)).alias(
        "standing"
    )
    leading = known.groupBy("dataset_fk").count().select("dataset_fk", standings)
    popular = lookup(leading, popularity, "standing", "inner")
    unused = (
        union_by_name([boosted, popular, known.withColumn("used", F.lit(True))])
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum("boost").cast("double").alias("boost"), F.count("used").alias("uses")
        )
        .where(F.col("uses") == 0)
    )
    score = F.col("share") + F.coalesce("boost", F.lit(0.0))
    return lookup(unused, popularity, "tool_fk").select(
        *_PAIR_COLUMNS, "share", score.alias("score")
    )
