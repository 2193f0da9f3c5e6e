"""Command-line interface with one subcommand per routine catalog job."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfmark.errors import CatalogError, RejectedInput
from shelfmark.operators.draws import DEFAULT_SEED
from shelfmark.operators.validation import raise_if_any
from shelfmark.plans import (
    calendar_files,
    dataset_updates,
    datasets,
    featured,
    fetching,
    inference,
    ingest,
    loading,
    repairs,
    repositories,
    statistics,
    upload,
)
from shelfmark.plans.publishing import Batch, summarize_audit
from shelfmark.plans.rebuild import TARGETS, build_full_catalog, rebuild_catalog
from shelfmark.plans.screening import sheets_to_submissions
from shelfmark.runtime import build_session
from shelfmark.sources import files
from shelfmark.sources.listings import read_pages, find_unreadable_pages
from shelfmark.sources.portal import find_unreadable_replies
from shelfmark.sources.remote import Service, http_call
from shelfmark.sources.tsv import read_tsv
from shelfmark.sources.workbooks import read_workbooks
from shelfmark.storage.catalog import Catalog
from shelfmark.storage.database import Database
from shelfmark.storage.exports import write_tsv
from shelfmark.storage.folders import Folder
from shelfmark.streaming.analyses import receive_files, watch_into_catalog

_HTTP_ATTEMPTS = 3
# Maximum number of concurrent archive requests. With 0, only cached responses are used.
_DEFAULT_MAX_CONCURRENCY = 3
_ARGUMENT_TYPES = {str: str, int: int, date: date.fromisoformat}


def _build(
    catalog: Catalog,
    inputs: str,
    exports: str,
    in_flight: int = _DEFAULT_MAX_CONCURRENCY,
) -> DataFrame:
    """Build all tables from an input directory, skipping loaded data, and list what is stored."""
    return build_full_catalog(
        catalog, inputs, _create_archive_client(catalog, in_flight), exports
    )


def _rebuild(catalog: Catalog, inputs: str, target: str = TARGETS[-1]) -> None:
    """Reload tools, repositories and datasets whose input files have changed, up to a target."""
    print("ran:", ", ".join(rebuild_catalog(catalog, target, inputs)) or "nothing")


def _scrape_repositories(catalog: Catalog, inputs: str) -> DataFrame:
    """List repositories from the saved index pages, recording unreadable pages in skipped_page."""
    pages_df = read_pages(catalog.spark, inputs, files.INDEX_PAGES)
    catalog.replace("skipped_page", find_unreadable_pages(pages_df))
    return repositories.build_repositories(pages_df)


def _list_datasets(
    catalog: Catalog, inputs: str, in_flight: int = _DEFAULT_MAX_CONCURRENCY
) -> DataFrame:
    """List every accession in the analysis files, new or existing, as an annotated dataset."""
    submissions_df = sheets_to_submissions(_read_analysis_files(catalog, inputs))
    responses_df = fetching.resolve_reply_log(
        catalog, submissions_df, _create_archive_client(catalog, in_flight)
    )
    return datasets.datasets_from_analyses(submissions_df, responses_df)


def _list_portal_datasets(catalog: Catalog, url: str) -> DataFrame:
    """List the datasets returned by a data portal search URL."""
    urls_df = catalog.spark.createDataFrame([(url,)], "url string")
    responses_df = fetching.fetch_portal_replies(
        urls_df, Service(http_call, 1, _HTTP_ATTEMPTS)
    )
    raise_if_any(find_unreadable_replies(responses_df), "url", "No readable reply from")
    return datasets.datasets_from_portal(responses_df)


def _merge_datasets(catalog: Catalog, inputs: str) -> DataFrame:
    """Merge the per-source dataset lists into a single list for approval."""
    return datasets.merge_datasets(
        read_tsv(catalog.spark, inputs, files.SOURCE_DATASET_FILES)
    )


def _load_scripts(catalog: Catalog, inputs: str) -> DataFrame:
    """Overwrite the script table and list the skipped workbooks."""
    sheets_df = read_workbooks(catalog.spark, inputs, files.SCRIPT_WORKBOOKS)
    loading.load_scripts(catalog, sheets_df, schema=None)
    return catalog.read("skipped_script_file")


def _load_processed(catalog: Catalog, inputs: str) -> None:
    """Append the processed-dataset files that have not been loaded yet."""
    loading.load_processed_datasets(
        catalog, read_tsv(catalog.spark, inputs, files.PROCESSED_FILES)
    )


def _load_featured(catalog: Catalog, inputs: str) -> None:
    """Append the calendar files that have not been loaded yet."""
    calendar_files.load_featured(
        catalog, read_tsv(catalog.spark, inputs, files.CALENDAR_FILES)
    )


def _load_with_inferred_schema(
    catalog: Catalog, inputs: str, folder: str, prefix: str
) -> DataFrame:
    """Load a directory of TSV files into tables with inferred schemas and list their columns."""
    sheets_df = read_tsv(catalog.spark, inputs, files.FileSet(folder))
    tables = inference.load_with_inferred_types(catalog, prefix, sheets_df)
    return statistics.compute_column_counts(catalog, [*tables, f"{prefix}_misfit"])


def _fetch(
    catalog: Catalog, inputs: str, in_flight: int = _DEFAULT_MAX_CONCURRENCY
) -> DataFrame:
    """Query the archive for new accessions in the analysis files and cache the responses."""
    service = Service(http_call, in_flight, _HTTP_ATTEMPTS)
    submissions_df = sheets_to_submissions(_read_analysis_files(catalog, inputs))
    fetched_df = fetching.fetch_missing_accessions(
        catalog, submissions_df, service, retry_failed=True
    )
    return fetched_df.groupBy("status").count()


def _resync(
    catalog: Catalog,
    inputs: str,
    exports: str,
    run: str,
    in_flight: int = _DEFAULT_MAX_CONCURRENCY,
) -> DataFrame:
    """Refetch all archive accessions and update their text fields. Runs can be resumed by name."""
    service = Service(http_call, in_flight, _HTTP_ATTEMPTS)
    submissions_df = sheets_to_submissions(_read_analysis_files(catalog, inputs))
    return dataset_updates.resync_archive_datasets(
        catalog, run, submissions_df, service, exports
    )


def _ingest(
    catalog: Catalog, inputs: str, in_flight: int = _DEFAULT_MAX_CONCURRENCY
) -> DataFrame:
    """Ingest the analysis files that have not been loaded yet and list each file's status."""
    response_source = _create_archive_client(catalog, in_flight)
    return ingest.ingest_files(
        catalog, _read_analysis_files(catalog, inputs), response_source
    )


def _stage(
    catalog: Catalog, inputs: str, batch: str, in_flight: int = _DEFAULT_MAX_CONCURRENCY
) -> DataFrame:
    """Stage an ingest batch and export it for auditing, without publishing it."""
    return summarize_audit(
        catalog.spark, _stage_batch(catalog, inputs, batch, in_flight).audit_folder
    )


def _review(
    catalog: Catalog, inputs: str, batch: str, in_flight: int = _DEFAULT_MAX_CONCURRENCY
) -> None:
    """Stage an ingest batch, then prompt to publish it or discard it along with its files."""
    staged_batch = _stage_batch(catalog, inputs, batch, in_flight)
    summarize_audit(catalog.spark, staged_batch.audit_folder).show()
    if input("Publish? [y/N] ").strip().lower() in ("y", "yes"):
        staged_batch.publish()
    else:
        _discard_batch(staged_batch)


def _publish(catalog: Catalog, batch: str) -> None:
    """Publish a staged batch, or resume an interrupted publish."""
    Batch(catalog, batch).publish()


def _discard(catalog: Catalog, batch: str) -> None:
    """Discard a staged batch and print the directory that is no longer used."""
    _discard_batch(Batch(catalog, batch))


def _upload(catalog: Catalog, inputs: str, url: str, in_flight: int = 8) -> DataFrame:
    """Post the analysis files to an upload service and list batches that still have no response."""
    service = Service(partial(http_call, url=url), in_flight, _HTTP_ATTEMPTS)
    submissions_df = sheets_to_submissions(_read_analysis_files(catalog, inputs))
    return (
        upload.upload_analyses(catalog, submissions_df, service)
        .where("reply IS NULL")
        .drop("payload")
    )


def _watch(
    catalog: Catalog,
    inputs: str,
    every: str = "",
    in_flight: int = _DEFAULT_MAX_CONCURRENCY,
) -> None:
    """Ingest new analysis files, either once or on a trigger interval such as '5 minutes'."""
    watch_into_catalog(
        catalog, inputs, _create_archive_client(catalog, in_flight), every or None
    )


def _receive(catalog: Catalog, inputs: str, every: str = "") -> None:
    """Like watch, but only write the files' complete rows to received_analysis."""
    receive_files(catalog, inputs, every or None)


def _refresh_featured(
    catalog: Catalog,
    exports: str,
    start: date = featured.DEFAULT_START_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate, export and load the three calendars, and list the featured items per day."""
    return featured.refresh_featured(catalog, exports, start, seed).orderBy("day")


def _mirror(catalog: Catalog, settings: str, table: str) -> None:
    """Reload a table in an external database, using JDBC options from a JSON settings file."""
    database = Database(
        catalog.spark, json.loads(Path(settings).read_text(encoding="utf-8"))
    )
    database.reload(table, catalog.read(table))


def _find_orphans(catalog: Catalog) -> DataFrame:
    """List foreign keys that have no matching parent row."""
    return repairs.find_orphan_keys(catalog)


def _quarantine(catalog: Catalog) -> DataFrame:
    """Move rows with orphaned foreign keys to quarantine tables and list them."""
    return repairs.quarantine_orphans(catalog)


def _compact(catalog: Catalog, table: str) -> None:
    """Compact a table that has been fragmented by repeated appends."""
    catalog.compact(table)


def _sql(catalog: Catalog, query: str) -> DataFrame:
    """Run a read-only query on the catalog's tables."""
    return catalog.sql(query)


def _read_analysis_files(catalog: Catalog, inputs: str) -> DataFrame:
    return read_tsv(catalog.spark, inputs, files.ANALYSIS_FILES)


def _create_archive_client(catalog: Catalog, in_flight: int) -> fetching.ReplySource:
    if not in_flight:
        return catalog.read("fetched_reply")
    return Service(http_call, in_flight, _HTTP_ATTEMPTS)


def _stage_batch(catalog: Catalog, inputs: str, batch: str, in_flight: int) -> Batch:
    sheets_df = _read_analysis_files(catalog, inputs)
    staged_batch = ingest.stage_files(
        catalog, batch, sheets_df, _create_archive_client(catalog, in_flight)
    )
    print("exports:", staged_batch.audit_folder)
    return staged_batch


def _discard_batch(batch: Batch) -> None:
    if unused_dir := batch.discard():
        print("no longer used:", unused_dir)


_COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "build": _build,
    "rebuild": _rebuild,
    "scrape-repositories": _scrape_repositories,
    "list-datasets": _list_datasets,
    "list-portal-datasets": _list_portal_datasets,
    "merge-datasets": _merge_datasets,
    "load-scripts": _load_scripts,
    "load-processed": _load_processed,
    "load-featured": _load_featured,
    "load-unknown": _load_with_inferred_schema,
    "fetch": _fetch,
    "resync": _resync,
    "ingest": _ingest,
    "stage": _stage,
    "review": _review,
    "publish": _publish,
    "discard": _discard,
    "upload": _upload,
    "watch": _watch,
    "receive": _receive,
    "refresh-featured": _refresh_featured,
    "mirror": _mirror,
    "orphans": _find_orphans,
    "quarantine": _quarantine,
    "compact": _compact,
    "sql": _sql,
}
# These require an existing catalog, so a mistyped path isn't treated as a new, empty one.
_COMMANDS_REQUIRING_CATALOG = {
    *("resync", "ingest", "stage", "review", "watch", "refresh-featured"),
    *("mirror", "orphans", "quarantine", "compact", "sql"),
}


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from the handler signatures. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        signature = inspect.signature(handler)
        for parameter in signature.parameters.values():
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_ARGUMENT_TYPES[parameter.annotation],
                    default=parameter.default,
                    help="default: '%(default)s'",
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder for the whole result, as text"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    output_dir = args.pop("output", None)
    catalog = Catalog(
        spark or build_session(f"shelfmark {command}"), args.pop("catalog")
    )
    try:
        if command in _COMMANDS_REQUIRING_CATALOG and not catalog.exists():
            raise CatalogError(f"There is no catalog at {catalog.root}.")
        if output_dir and Folder(catalog.spark, output_dir).exists():
            raise RejectedInput(f"{output_dir} exists already.")
        result_df = _COMMANDS[command](catalog, **args)
    except (AnalysisException, CatalogError, FileNotFoundError, RejectedInput) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if output_dir:
        write_tsv(result_df, output_dir)
    elif result_df is not None:
        result_df.show(truncate=80)
    return 0
