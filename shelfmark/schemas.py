"""Schemas for the catalog tables and their inputs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_columns(*names: str) -> dict[str, DataType]:
    """Map each name to the string type, for use as keyword arguments to `schema_of`."""
    return dict.fromkeys(names, TEXT)


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


TOOL_TEXT_COLUMNS = (
    "tool_name",
    "tool_icon_url",
    "tool_homepage_url",
    "tool_description",
    "tool_screenshot_url",
)
DATASET_TEXT_COLUMNS = ("dataset_title", "dataset_description", "dataset_landing_url")
ANALYSIS_TEXT_COLUMNS = (
    "canned_analysis_url",
    "canned_analysis_title",
    "canned_analysis_description",
    "canned_analysis_preview_url",
)
# Required columns for every submitted analysis.
ANALYSIS_COLUMNS = (
    "dataset_accession",
    "tool_name",
    *ANALYSIS_TEXT_COLUMNS,
    "metadata",
)

TOOL = schema_of(id=LONG, **text_columns(*TOOL_TEXT_COLUMNS), date=DATE)
REPOSITORY = schema_of(
    id=LONG,
    repository_name=TEXT,
    repository_description=TEXT,
    repository_homepage_url=TEXT,
    repository_icon_url=TEXT,
    date=DATE,
)
DATASET = schema_of(
    id=LONG,
    dataset_accession=TEXT,
    **text_columns(*DATASET_TEXT_COLUMNS),
    repository_fk=LONG,
    date=DATE
)
TERM = schema_of(id=LONG, term_name=TEXT, term_description=TEXT)
ANALYSIS = schema_of(
    id=LONG, dataset_fk=LONG, tool_fk=LONG, **text_columns(*ANALYSIS_TEXT_COLUMNS)
)
METADATA = schema_of(canned_analysis_fk=LONG, term_fk=LONG, value=TEXT)
PROCESSED_DATASET = schema_of(
    dataset_accession=TEXT, script_name=TEXT, processed_url=TEXT, sample_count=LONG
)
SCRIPT = schema_of(
    id=LONG,
    script_name=TEXT,
    script_language=TEXT,
    script_url=TEXT,
    script_description=TEXT,
)
CALENDAR_TABLES = {
    "featured_analysis": schema_of(canned_analysis_fk=LONG, day=DATE),
    "featured_dataset": schema_of(dataset_fk=LONG, day=DATE),
    "featured_tool": schema_of(tool_fk=LONG, start_day=DATE, end_day=DATE),
}

CONTENT_TABLES = {
    "tool": TOOL,
    "repository": REPOSITORY,
    "dataset": DATASET,
    "term": TERM,
    "canned_analysis": ANALYSIS,
    "canned_analysis_metadata": METADATA,
    "processed_dataset": PROCESSED_DATASET,
    "script": SCRIPT,
    **CALENDAR_TABLES,
}
CATALOG_TABLES = {
    **CONTENT_TABLES,
    # Audit and state tables written by the load jobs.
    "loaded_file": schema_of(path=TEXT),
    "skipped_file": schema_of(path=TEXT, problem=TEXT),
    "fetched_reply": schema_of(
        reply_id=LONG,
        endpoint=TEXT,
        request_key=TEXT,
        fetched_at=TIME,
        body=TEXT,
        error=TEXT,
    ),
    "upload_reply": schema_of(request_key=TEXT, body=TEXT, error=TEXT),
    "dataset_alias": schema_of(dataset_accession=TEXT, merged_into=TEXT),
    "analysis_origin": schema_of(
        id=LONG, source_file=TEXT, row_id=LONG, metadata_keys=LONG
    ),
    "rejected_file": schema_of(
        source_file=TEXT, reason=TEXT, first_row_id=LONG, bad_rows=LONG
    ),
    "file_outcome": schema_of(
        path=TEXT,
        status=TEXT,
        data_rows=LONG,
        analyses_added=LONG,
        metadata_added=LONG,
        batch_id=TEXT,
    ),
}

# (child table, foreign key column, parent table); each key references the parent's `id`.
FOREIGN_KEYS = (
    ("dataset", "repository_fk", "repository"),
    ("canned_analysis", "dataset_fk", "dataset"),
    ("canned_analysis", "tool_fk", "tool"),
    ("canned_analysis_metadata", "canned_analysis_fk", "canned_analysis"),
    ("canned_analysis_metadata", "term_fk", "term"),
)
# Placeholder values written to dataset text columns for failed lookups and missing portal fields.
PLACEHOLDERS = ("", "-")

ANALYSIS_FILE = schema_of(**text_columns(*ANALYSIS_COLUMNS))
DATASET_FILE = drop_fields(DATASET, "id", "date")

SUBMISSION = schema_of(
    row_id=LONG, source_file=TEXT, written_at=TIME, **text_columns(*ANALYSIS_COLUMNS)
)
LOOKUP_REPLY = schema_of(
    reply_id=LONG, endpoint=TEXT, request_key=TEXT, fetched_at=TIME, body=TEXT
)
PORTAL_REPLY = schema_of(reply_id=LONG, fetched_at=TIME, body=TEXT)

INPUT_TABLES = {
    "submission": SUBMISSION,
    "lookup_reply": LOOKUP_REPLY,
    "portal_reply": PORTAL_REPLY,
    "repository_page": schema_of(page_id=LONG, html=TEXT),
    "workbook": schema_of(path=TEXT, modified_at=TIME, content=BINARY),
    "tsv_file": schema_of(path=TEXT, modified_at=TIME, content=TEXT),
}
