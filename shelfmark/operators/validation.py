"""Input validation checks that fail a job before it writes any output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row

from shelfmark.errors import RejectedInput
from shelfmark.functions.text import any_of
from shelfmark.operators.selection import quoted_col

MAX_NAMES_IN_ERROR = 20


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return `df` unchanged, or raise if any required column is missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise RejectedInput(
            f"Missing columns: {', '.join(missing)}. "
            f"Required: {', '.join(required)}. Found: {', '.join(df.columns)}."
        )
    return df


def has_null(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with a null in any column."""
    return any_of(quoted_col(name).isNull() for name in df.columns)


def raise_if_any(invalid_df: DataFrame, label_col: Column | str, message: str) -> None:
    """Raise if `invalid_df` has any rows, listing up to `MAX_NAMES_IN_ERROR` distinct labels."""
    labels = invalid_df.select(label_col).toDF("name").distinct().orderBy("name")
    examples = [str(row.name) for row in labels.take(MAX_NAMES_IN_ERROR + 1)]
    if examples:
        suffix = " and more" if len(examples) > MAX_NAMES_IN_ERROR else ""
        raise RejectedInput(
            f"{message}: {', '.join(examples[:MAX_NAMES_IN_ERROR])}{suffix}"
        )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as column names; raise rather than truncate above `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise RejectedInput(f"The input has more than {limit} {description}.")
    return rows
