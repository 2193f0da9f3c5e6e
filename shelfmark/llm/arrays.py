"""Array expressions that Spark lacks. All run in subquadratic time in the array length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import bind_once


def one_based_indices(count: Column) -> Column:
    """Return the array [1, 2, ..., `count`], or an empty array if `count` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )


def rolling_hashes(items: Column, width: int) -> Column:
    """Hash each sliding window of `width` items from the hashes of its two overlapping halves."""
    if width == 1:
        return F.transform(items, lambda item: F.xxhash64(item))
    shift = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        num_windows = F.greatest(F.size(half_hashes) - shift, F.lit(0))
        left = F.slice(half_hashes, 1, num_windows)
        right = F.slice(half_hashes, shift + 1, num_windows)
        return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))

    return bind_once(rolling_hashes(items, width - shift), combine_halves)


def cumulative_sums(numbers: Column) -> Column:
    """Compute prefix sums in log(length) passes, doubling the offset each time (Hillis-Steele)."""

    def scan_step(sums: Column, pass_number: Column) -> Column:
        offset = F.pow(2, pass_number - 1).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.ifnull(F.get(sums, i - offset), F.lit(0))
        )

    def prefix_scan(values: Column) -> Column:
        passes = one_based_indices(F.length(F.bin(F.size(values))))
        return F.aggregate(passes, values.cast("array<int>"), scan_step)

    return bind_once(numbers, prefix_scan)


def covered_length(starts: Column, width: int) -> Column:
    """Count the positions covered by the union of the windows of `width` beginning at `starts`."""

    def sum_coverage(sorted_starts: Column) -> Column:
        gaps = F.transform(
            sorted_starts, lambda start, i: start - F.get(sorted_starts, i - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(width))
        )

    return bind_once(F.sort_array(starts), sum_coverage)
