"""Scrape repository listings, and reload or append to the `repository` table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import date_literal
from shelfmark.functions.text import normalize_name, rebase_url
from shelfmark.operators.numbering import assign_sequential_ids
from shelfmark.operators.selection import keep_first, keep_last
from shelfmark.operators.surrogate_keys import get_or_create_ids
from shelfmark.plans.loading import LOAD_DATE, reload_from_sheets
from shelfmark.runtime import run_concurrently, materialize
from shelfmark.schemas import REPOSITORY, drop_fields
from shelfmark.sources.listings import extract_listing_rows, find_unreadable_pages
from shelfmark.sources.sheets import FILE_ORDER, get_typed_rows, find_invalid_files
from shelfmark.storage.catalog import Catalog

# Base URL of the site whose index pages are scraped.
INDEX_SITE_URL = "https://datamed.org/"


def split_listing_rows(pages_df: DataFrame, folder: str) -> DataFrame:
    """Write valid listing rows to `kept` and invalid ones to `rejected`, and return all rows.

    Pages that could not be parsed are listed under `unreadable`.
    """
    listings_df = materialize(extract_listing_rows(pages_df))
    is_valid = F.col("reject_reason").isNull()
    outputs = {
        "kept": listings_df.where(is_valid),
        "rejected": listings_df.where(~is_valid),
    }
    outputs["unreadable"] = find_unreadable_pages(pages_df)
    writes = [
        partial(df.write.parquet, f"{folder}/{name}") for name, df in outputs.items()
    ]
    run_concurrently(pages_df.sparkSession, writes)
    return listings_df


def build_repositories(
    pages_df: DataFrame, base_url: str = INDEX_SITE_URL
) -> DataFrame:
    """Build one repository per name from its last valid listing row, assigning ids by name."""
    valid_df = extract_listing_rows(pages_df).where(F.col("reject_reason").isNull())
    return assign_sequential_ids(
        keep_last(valid_df, ["name"], ["page_id", "position"]), ["name"]
    ).select(
        "id",
        F.col("name").alias("repository_name"),
        F.col("description").alias("repository_description"),
        F.lit("").alias("repository_homepage_url"),
        rebase_url("icon_src", base_url).alias("repository_icon_url"),
    )


def load_repositories(
    catalog: Catalog, sheets: DataFrame, load_date: date = LOAD_DATE
) -> None:
    """Reload `repository` from workbooks, and list unreadable ones in `skipped_repository_file`."""
    sheets_df = materialize(sheets)
    repositories_df = get_typed_rows(sheets_df, drop_fields(REPOSITORY, "date"))
    reload_from_sheets(
        catalog, "repository", repositories_df, find_invalid_files(sheets_df), load_date
    )


def register_repositories(
    catalog: Catalog, sheets: DataFrame, load_date: date = LOAD_DATE
) -> DataFrame:
    """Insert the repositories missing from the catalog, and return the id of every input name."""
    join_key = normalize_name("repository_name")
    incoming_df = get_typed_rows(sheets, drop_fields(REPOSITORY, "id", "date")).dropna(
        subset="repository_name"
    )
    deduplicated_df = keep_first(
        incoming_df.withColumn("match_name", join_key), ["match_name"], FILE_ORDER
    )
    ids_df, new_df = get_or_create_ids(
        deduplicated_df, "match_name", catalog.read("repository"), join_key
    )
    dated_df = new_df.drop("match_name", *FILE_ORDER).withColumn(
        "date", date_literal(load_date)
    )
    catalog.append("repository", dated_df)
    registered_df = catalog.read("repository").join(
        ids_df.select("id", "match_name", "created"), "id"
    )
    return registered_df.select("match_name", "id", "repository_name", "created")
