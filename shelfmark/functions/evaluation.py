"""Helpers for running an expensive parser exactly once per document."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters cannot inline it.

    Predicate pushdown copies a projected expression into the filter, which would reparse the
    document for every reference. Spark does not do this for a generator's output.
    Use only as a top-level expression in `select` or `withColumn`, at most once per call.
    """
    return F.explode(F.array(expression))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def apply_parser_udf(
    parser: Callable[[Any], Any], return_type: DataType, documents: Column | str
) -> Column:
    """Apply a Python parser to each non-null document, in Arrow batches."""
    arrow_type = to_arrow_type(return_type)

    def parse_batch(batch: pa.Array) -> pa.Array:
        parsed = [
            None if document is None else parser(document)
            for document in batch.to_pylist()
        ]
        return pa.array(parsed, arrow_type)

    parse_batch.__name__ = parser.__name__
    return F.arrow_udf(parse_batch, return_type)(documents)
