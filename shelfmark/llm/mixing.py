"""Mix sources to target weights using Poisson resampling.

Underrepresented sources are upsampled and overrepresented ones are downsampled. The number of
copies of each document is drawn from a Poisson distribution whose mean is its source's sampling
rate. Sampling is hash-based, so task retries produce identical copies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.documents import document_key, text_or_empty
from shelfmark.runtime import materialize, materialize_and_measure

_FRACTION_BITS = 53


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source` with its `size` in characters, target `share` and sampling `rate`.

    `weights` need not sum to 1. Unlisted sources get weight 0, and the weight of a source with no
    text is redistributed to the others. If `weights` is None, each source is weighted by
    size ** (1 / temperature), which flattens the distribution. The expected output size is `epochs`
    times the input size.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive; weights and epochs can't be negative."
        )
    size = F.col("size")
    weight = (
        F.pow(size, 1 / temperature) if weights is None else _source_weight(weights)
    )
    source_sizes = docs.groupBy("source").agg(
        F.sum(F.length(text_or_empty())).alias("size")
    )
    sources = materialize(
        source_sizes.withColumn("weight", F.when(size > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.when(size > 0, share * epochs * (total_size or 0) / size).otherwise(0.0)
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at the `rate` of its `source` and shuffle the resulting copies.

    Returns the columns of `docs` plus a zero-based `copy` index and a `shuffle_key`, sorted by
    `shuffle_key`. Existing columns with those names are overwritten. Neither value depends on
    partitioning.

    A null source is treated as a separate source, and sources missing from `rates` are dropped.
    Rows with a null ID or text are sampled normally. Duplicate rows get the same number of copies.
    Empty input produces empty output.
    """
    rate_lookup = materialize_and_measure(
        rates.select(F.col("source").alias("rated"), "rate")
    ).join_side
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "source", document_key().alias("key")
    )
    with_rate = keyed_docs.join(rate_lookup, F.col("source").eqNullSafe(F.col("rated")))
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "key"), 64 - _FRACTION_BITS
    )
    with_uniform = with_rate.withColumn("uniform", hash_bits / float(2**_FRACTION_BITS))
    num_copies = poisson_quantile(F.col("uniform"), F.col("rate"))
    copies = with_uniform.select(
        "row", "key", F.posexplode(F.array_repeat(F.lit(True), num_copies))
    )
    shuffle_key = F.xxhash64(F.lit(seed), "key", "pos")
    shuffled = copies.select("row", "pos", shuffle_key.alias("place")).orderBy("place")
    output_row = (
        F.col("row")
        .withField("copy", F.col("pos"))
        .withField("shuffle_key", F.col("place"))
    )
    return shuffled.select(output_row.alias("row")).select("row.*")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    The PMF is computed in log space to avoid underflow for large means. The sum extends twelve
    standard deviations past the mean, where the remaining tail probability is below 2 ** -53.
    """

    def make_state(count: Column, log_pmf: Column, previous_cdf: Column) -> Column:
        cdf = previous_cdf + F.exp(log_pmf)
        return F.struct(
            count.alias("count"), log_pmf.alias("log_mass"), cdf.alias("total")
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["log_mass"] + F.log(mean / count), acc["total"]
        )
        return F.when(acc["total"] <= probability, next_state).otherwise(acc)

    counts = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
    return F.aggregate(counts, make_state(F.lit(0), -mean, F.lit(0.0)), update_state)[
        "count"
    ]


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.create_map(
        *[F.lit(item) for entry in named_weights.items() for item in entry]
    )
    mapped_weight = F.try_element_at(
        weight_map.cast("map<string,double>"), F.col("source")
    )
    null_source_weight = float(weights.get(None, 0))
    return F.when(F.col("source").isNull(), null_source_weight).otherwise(
        F.coalesce(mapped_weight, F.lit(0.0))
    )
