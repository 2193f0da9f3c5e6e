"""Deterministic shuffling and sampling that depend only on seed and keys, not on partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.numbering import assign_sequential_ids

DEFAULT_SEED = 42

# Samples of up to this many rows are ranked in a single task; larger ones require a full shuffle.
SMALL_DRAW = 100_000


def random_order(seed: int, *keys: str) -> list[Column]:
    """Return sort keys for a uniformly random order, using `keys` to break hash collisions."""
    return [F.xxhash64(F.lit(seed).cast("long"), *keys), *map(F.col, keys)]


def random_fraction(seed: int, *keys: str) -> Column:
    """Return a uniformly distributed value between 0 and 1 for each key."""
    return random_order(seed, *keys)[0] / 2.0**64 + 0.5


def shuffle(rows: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each row a 1-based `position` in random order. `key` must be unique."""
    return assign_sequential_ids(rows, random_order(seed, key), "position")


def draw(rows: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample the first `size` rows of `shuffle`.

    For small samples, each task emits only its local top `size` rows.
    """
    if size <= SMALL_DRAW:
        rows = rows.orderBy(*random_order(seed, key)).limit(size)
    return shuffle(rows, key, seed).where(F.col("position") <= size)


def shuffle_per_round(
    rows: DataFrame, key: str, num_rounds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Concatenate one independent shuffle per 0-based `round`; `position` spans all rounds."""
    repeated = rows.withColumn(
        "round", F.explode(F.sequence(F.lit(0), F.lit(num_rounds - 1)))
    )
    return assign_sequential_ids(
        repeated, ["round", *random_order(seed, "round", key)], "position"
    )
