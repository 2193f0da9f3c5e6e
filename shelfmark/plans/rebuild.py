"""Build the catalog incrementally from an input folder, skipping loads that are up to date."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from shelfmark.errors import RejectedInput
from shelfmark.plans.dataset_updates import add_listed_datasets
from shelfmark.plans.datasets import load_datasets
from shelfmark.plans.featured import refresh_featured
from shelfmark.plans.fetching import ReplySource
from shelfmark.plans.ingest import ingest_files
from shelfmark.plans.loading import load_processed_datasets, load_scripts
from shelfmark.plans.publishing import resume_interrupted_publish
from shelfmark.plans.repositories import load_repositories
from shelfmark.plans.statistics import build_inventory
from shelfmark.plans.tools import load_tools
from shelfmark.runtime import run_concurrently
from shelfmark.sources import files
from shelfmark.sources.tsv import listed_tsv, read_tsv
from shelfmark.sources.workbooks import listed_workbooks
from shelfmark.storage.catalog import Catalog

Loader = Callable[[Catalog, DataFrame], object]

# Input file set and reader for each loader.
_LOADER_INPUTS = {
    "load_tools": (files.TOOL_WORKBOOKS, listed_workbooks),
    "load_repositories": (files.REPOSITORY_WORKBOOKS, listed_workbooks),
    "load_datasets": (files.APPROVED_DATASET_FILES, listed_tsv),
    "load_scripts": (files.SCRIPT_WORKBOOKS, listed_workbooks),
}
# Order matters: each target includes all loaders listed before it.
_DIMENSION_LOADERS: dict[str, Loader] = {
    "load_tools": load_tools,
    "load_repositories": load_repositories,
    "load_datasets": load_datasets,
}
TARGETS = tuple(_DIMENSION_LOADERS)


def rebuild_catalog(catalog: Catalog, target: str, input_root: str) -> list[str]:
    """Run the loaders up to `target`, skipping completed ones whose input files are unchanged.

    Returns the names of the loaders that ran. Completion is checkpointed in the catalog only after
    the loader's table is committed, so a restart needs no other state.
    """
    if target not in TARGETS:
        raise RejectedInput(
            f"Unknown target {target}; choose from {', '.join(TARGETS)}."
        )
    catalog.initialize()
    loader_names = TARGETS[: TARGETS.index(target) + 1]
    return [
        name
        for name in loader_names
        if _load_if_changed(catalog, input_root, name, _DIMENSION_LOADERS[name])
    ]


def build_full_catalog(
    catalog: Catalog, input_root: str, replies: ReplySource, export_root: str
) -> DataFrame:
    """Populate every table from an input folder and return the result of `build_inventory`.

    Loads the dimensions, then the analyses that reference them, then the calendars, which are also
    exported under `export_root`. Skipped files are recorded in `file_outcome` and the `skipped_`
    tables. Reruns never load data twice. Once analyses reference datasets, changed dataset lists
    only append new datasets.
    """

    def load_processed() -> None:
        load_processed_datasets(
            catalog, read_tsv(catalog.spark, input_root, files.PROCESSED_FILES)
        )

    resume_interrupted_publish(catalog)
    loaders = {**_DIMENSION_LOADERS, "load_scripts": load_scripts}
    if catalog.folders("canned_analysis"):
        loaders["load_datasets"] = add_listed_datasets
    tasks = [
        partial(_load_if_changed, catalog, input_root, *entry)
        for entry in loaders.items()
    ]
    run_concurrently(catalog.spark, [*tasks, load_processed])
    ingest_files(
        catalog, read_tsv(catalog.spark, input_root, files.ANALYSIS_FILES), replies
    )
    refresh_featured(catalog, export_root)
    return build_inventory(catalog)


def _load_if_changed(
    catalog: Catalog, input_root: str, name: str, load: Loader
) -> bool:
    file_set, read = _LOADER_INPUTS[name]
    listing = files.list_files(catalog.spark, input_root, file_set)
    fingerprint = listing.fingerprint()
    if catalog.mark(f"finished/{name}") == fingerprint:
        return False
    load(catalog, read(listing))
    catalog.commit(marks={f"finished/{name}": fingerprint})
    return True
