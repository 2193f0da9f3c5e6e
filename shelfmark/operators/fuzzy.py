"""Fuzzy join on edit distance that avoids a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import lookup


def edit_distance_join(
    queries: DataFrame,
    query_col: str,
    reference: DataFrame,
    reference_col: str,
    max_edits: int,
) -> DataFrame:
    """Return all row pairs within a Levenshtein distance of `max_edits`, with their `distance`.

    Each reference string is split into `max_edits + 1` segments. In any match, at least one segment
    is unchanged and shifted by at most `max_edits` positions (Li et al., "Pass-Join", VLDB 2011).
    Each query therefore probes a fixed number of substrings regardless of its length, with no
    false negatives.
    """
    segments = F.sequence(F.lit(0), F.lit(max_edits))
    offsets = F.sequence(F.lit(-max_edits), F.lit(max_edits))

    def extract_segment(text_col: str, shift: Column) -> Column:
        start, end = (
            F.floor(
                F.col("_length") * (F.col("_segment") + step) / (max_edits + 1)
            ).cast("int")
            for step in (0, 1)
        )
        return F.when(
            start + shift >= 0, F.substr(text_col, start + shift + 1, end - start)
        )

    index = (
        reference.withColumn("_length", F.length(reference_col))
        .withColumn("_segment", F.explode(segments))
        .withColumn("_piece", extract_segment(reference_col, F.lit(0)))
    )
    probes = (
        queries.withColumn("_growth", F.explode(offsets))
        .withColumn("_length", F.length(query_col) + F.col("_growth"))
        .withColumn("_segment", F.explode(segments))
        .withColumn(
            "_piece",
            F.explode(
                F.transform(offsets, lambda shift: extract_segment(query_col, shift))
            ),
        )
    )
    return (
        lookup(probes, index, ["_length", "_segment", "_piece"], "inner")
        .select(
            *queries.columns,
            *reference.columns,
            F.levenshtein(query_col, reference_col).alias("distance")
        )
        .where(F.col("distance") <= max_edits)
        .distinct()
    )
