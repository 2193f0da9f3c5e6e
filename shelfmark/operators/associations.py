"""Detection of statistically significant associations between cues and outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup
from shelfmark.runtime import materialize

# Shrinks the excess of rare cues toward zero, as if each had this many extra baseline observations.
_SMOOTHING_PSEUDOCOUNT = 20


def significant_associations(
    pair_counts: DataFrame, base_rates: DataFrame, min_z_score: float, min_excess: float
) -> DataFrame:
    """Return the (`cue`, `outcome`) pairs that co-occur significantly more often than expected.

    `pair_counts` holds each pair's co-occurrence count in `together`, and `base_rates` holds each
    outcome's overall rate in `share`. A pair's `excess` is the smoothed difference between the
    outcome's rate given the cue and its base rate. Pairs must have an excess of at least
    `min_excess` and a z-score above `min_z_score`.
    """
    pair_counts = materialize(pair_counts)
    cue_totals = pair_counts.groupBy("cue").agg(F.sum("together").alias("total"))
    base_rate, total = F.col("share"), F.col("total")
    residual = F.col("together") - total * base_rate
    return (
        lookup(lookup(pair_counts, cue_totals, "cue"), base_rates, "outcome", "inner")
        .where(residual > min_z_score * F.sqrt(total * base_rate * (1 - base_rate)))
        .select(
            "cue",
            "outcome",
            base_rate,
            (residual / (total + _SMOOTHING_PSEUDOCOUNT)).alias("excess"),
        )
        .where(F.col("excess") >= min_excess)
    )
