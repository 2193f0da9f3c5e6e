"""Generate randomized calendars of featured analyses, datasets and tools."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.errors import RejectedInput
from shelfmark.functions.dates import date_literal, add_days, date_range
from shelfmark.operators.draws import DEFAULT_SEED, draw, shuffle, shuffle_per_round
from shelfmark.operators.joins import distinct_keys, semi_join, anti_join
from shelfmark.operators.selection import filter_not_null, union_by_name
from shelfmark.runtime import run_concurrently, materialize, materialize_and_measure
from shelfmark.storage.catalog import Catalog
from shelfmark.storage.exports import read_export, write_tsv
from shelfmark.storage.folders import make_unique_path

# Calendar start dates and lengths. The analysis calendar starts one day after the others.
DEFAULT_START_DATE = date(2017, 5, 1)
ANALYSIS_START_DATE = date(2017, 5, 2)
FEATURED_DAYS = 1_500
TOOL_ROUNDS = 50
DAYS_PER_TOOL = 7


def get_featurable_datasets(analyses: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the `dataset_fk` of each dataset with an analysis and a non-null (even blank) title."""
    titled_datasets = filter_not_null(datasets, "dataset_title").select(
        F.col("id").alias("dataset_fk")
    )
    return semi_join(
        distinct_keys(analyses, "dataset_fk"), titled_datasets, "dataset_fk"
    )


def build_daily_calendar(
    candidates: DataFrame,
    key: str,
    start: date,
    days: int,
    seed: int,
    strict: bool = False,
) -> DataFrame:
    """Sample one candidate per `day` without replacement, beginning at `start`.

    With too few candidates, returns a shorter calendar or, if `strict` is set, raises
    `RejectedInput`.
    """
    sampled = draw(candidates, key, days, seed)
    calendar = sampled.select(add_days(start, F.col("position") - 1).alias("day"), key)
    if not strict:
        return calendar
    materialized = materialize_and_measure(calendar)
    if materialized.row_count < days:
        raise RejectedInput(
            f"Only {materialized.row_count} candidates for {days} days of {key}."
        )
    return materialized.rows


def featured_analyses(
    analyses: DataFrame,
    start: date = ANALYSIS_START_DATE,
    days: int = FEATURED_DAYS,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Sample one analysis per day."""
    candidates = analyses.select(F.col("id").alias("canned_analysis_fk"))
    return build_daily_calendar(
        candidates, "canned_analysis_fk", start, days, seed, strict
    )


def featured_datasets(
    analyses: DataFrame,
    datasets: DataFrame,
    start: date = DEFAULT_START_DATE,
    days: int = FEATURED_DAYS,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Sample one titled, analysed dataset per day, uniformly regardless of its analysis count."""
    candidates = get_featurable_datasets(analyses, datasets)
    return build_daily_calendar(candidates, "dataset_fk", start, days, seed, strict)


def featured_tools(
    analyses: DataFrame,
    start: date = DEFAULT_START_DATE,
    rounds: int = TOOL_ROUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Schedule each used tool for one week per `round`; each `end_day` is the next `start_day`."""
    rotation = shuffle_per_round(
        distinct_keys(analyses, "tool_fk"), "tool_fk", rounds, seed
    )
    return rotation.select(
        add_days(start, (F.col("position") - 1) * DAYS_PER_TOOL).alias("start_day"),
        add_days(start, F.col("position") * DAYS_PER_TOOL).alias("end_day"),
        "round",
        "tool_fk",
    )


def build_dataset_rotation(analyses: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return all analysed datasets with their `position` in a random permutation."""
    return shuffle(distinct_keys(analyses, "dataset_fk"), "dataset_fk", seed)


def extend_featured_datasets(
    catalog: Catalog, days: int = FEATURED_DAYS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Extend `featured_dataset` with datasets not featured before, and return the new rows."""
    history = catalog.read("featured_dataset").dropna()
    last_day = history.agg(F.max("day")).first()[0]
    start = last_day + timedelta(days=1) if last_day else DEFAULT_START_DATE
    candidates = get_featurable_datasets(
        catalog.read("canned_analysis"), catalog.read("dataset")
    )
    unfeatured = anti_join(
        candidates, distinct_keys(history, "dataset_fk"), "dataset_fk"
    )
    new_rows = materialize(
        build_daily_calendar(unfeatured, "dataset_fk", start, days, seed)
    )
    catalog.append("featured_dataset", new_rows)
    return new_rows


def refresh_featured(
    catalog: Catalog,
    output_dir: str,
    start: date = DEFAULT_START_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the three calendars, export them under `output_dir`, load them and return the schedule.

    Progress is checkpointed per calendar, start date and seed. A restart reuses calendars that
    were already exported, even if the catalog has changed since, and never loads one twice.
    """
    analyses = catalog.read("canned_analysis")
    datasets = catalog.read("dataset")
    analysis_offset = ANALYSIS_START_DATE - DEFAULT_START_DATE
    builders = {
        "featured_analysis": partial(
            featured_analyses, analyses, start + analysis_offset, seed=seed
        ),
        "featured_dataset": partial(
            featured_datasets, analyses, datasets, start, seed=seed
        ),
        "featured_tool": partial(featured_tools, analyses, start, seed=seed),
    }

    def write_and_load(table: str, build_calendar: Callable[[], DataFrame]) -> None:
        schema = catalog.schema(table)
        written_key, loaded_key = (
            f"{step}/{table}/{start}/{seed}" for step in ("written", "loaded")
        )
        if catalog.mark(written_key) is None:
            export_path = (
                f"{make_unique_path(output_dir, 'draw')}/{table.replace('_', '-')}"
            )
            write_tsv(build_calendar().select(*schema.names), export_path)
            catalog.commit(marks={written_key: export_path})
        if catalog.mark(loaded_key) is None:
            calendar = read_export(catalog.spark, catalog.mark(written_key), schema)
            catalog.commit(catalog.appending(table, calendar), marks={loaded_key: True})

    run_concurrently(
        catalog.spark, [partial(write_and_load, *item) for item in builders.items()]
    )
    return get_featured_schedule(catalog, start, FEATURED_DAYS + analysis_offset.days)


def get_featured_schedule(catalog: Catalog, start: date, days: int) -> DataFrame:
    """Return each day's featured analysis, dataset and tool; overlaps resolve to the lowest key."""
    range_start = date_literal(start)
    range_end = date_literal(start + timedelta(days=days))
    tool_days = date_range(
        F.greatest("start_day", range_start), F.least("end_day", range_end)
    )
    entries = union_by_name(
        [
            catalog.spark.range(days).select(add_days(start, F.col("id")).alias("day")),
            catalog.read("featured_analysis"),
            catalog.read("featured_dataset"),
            catalog.read("featured_tool")
            .dropna()
            .select("tool_fk", F.explode(tool_days).alias("day")),
        ]
    )
    min_keys = [
        F.min(key).alias(key) for key in ("canned_analysis_fk", "dataset_fk", "tool_fk")
    ]
    return (
        entries.where((F.col("day") >= range_start) & (F.col("day") < range_end))
        .groupBy("day")
        .agg(*min_keys)
    )
