"""Parse dataset records from the data portal's JSON responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import evaluate_once
from shelfmark.functions.strict_json import extract_records

# Maps portal field names to dataset column names.
PORTAL_FIELDS = {
    "datasetid": "dataset_accession",
    "datasetname": "dataset_title",
    "description": "dataset_description",
    "ldplink": "dataset_landing_url",
}
RECORDS_PATH = ("results", "documents")
MISSING_VALUE_PLACEHOLDER = "-"

RECORD_ORDER = ("fetched_at", "reply_id", "position")


def portal_records(replies: DataFrame) -> DataFrame:
    """Explode each parseable response into one row per record, with a 1-based `position`.

    Missing fields default to `-`, while explicit nulls stay null. `identified` is true only if the
    source record has a non-empty accession. Supports streaming DataFrames.
    """
    exploded_records = F.posexplode(
        extract_records("body", RECORDS_PATH, list(PORTAL_FIELDS))
    )
    fields = {name: F.col("record")[field] for field, name in PORTAL_FIELDS.items()}
    return replies.select(
        "reply_id", "fetched_at", exploded_records.alias("index", "record")
    ).select(
        "reply_id",
        "fetched_at",
        (F.col("index") + 1).alias("position"),
        *[
            F.when(field.isNull(), MISSING_VALUE_PLACEHOLDER)
            .otherwise(field["value"])
            .alias(name)
            for name, field in fields.items()
        ],
        F.coalesce(fields["dataset_accession"]["value"] != "", F.lit(False)).alias(
            "identified"
        ),
    )


def get_records_with_accession(replies: DataFrame) -> DataFrame:
    """Return the records whose accession is present, non-null and non-empty."""
    return portal_records(replies).where("identified").drop("identified")


def find_unreadable_replies(replies: DataFrame) -> DataFrame:
    """Return the responses whose body is null, is invalid JSON, or has no records array."""
    flagged_df = replies.withColumn(
        "unreadable", evaluate_once(extract_records("body", RECORDS_PATH, []).isNull())
    )
    return flagged_df.where("unreadable").drop("unreadable")
