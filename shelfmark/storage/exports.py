"""Read and write TSV exports for users and downstream programs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.functions.tab_separated import NULL_TOKENS
from shelfmark.functions.text import null_if_in
from shelfmark.runtime import materialize
from shelfmark.schemas import TEXT

# Escape quotes by doubling them; preserve backslashes and leading/trailing whitespace.
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_tsv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 TSV files with headers to a new folder. Nulls are written as empty cells."""
    rows.write.options(**_TSV_OPTIONS, emptyValue="").csv(folder)


def export(rows: DataFrame, folder: str) -> DataFrame:
    """Materialize the rows, write them as TSV and return them with empty strings preserved."""
    materialized_df = materialize(rows)
    write_tsv(materialized_df, folder)
    return materialized_df


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_tsv`, failing if a header or value does not match the schema."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    df = spark.read.schema(schema).options(**_TSV_OPTIONS, **strict_options).csv(folder)
    string_columns = [field.name for field in schema if field.dataType == TEXT]
    return df.withColumns(
        {name: null_if_in(F.col(name), NULL_TOKENS) for name in string_columns}
    )
