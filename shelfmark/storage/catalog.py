"""A catalog of named Parquet tables under one root directory.

Each table is a schema and a list of Parquet directories, tracked in a small versioned JSON index.
Spark always writes to a new directory, and the rows become visible only when the next index version
is committed. As a result, table updates are atomic even if a job fails, a DataFrame keeps reading
the snapshot it was created from, and nothing is ever overwritten. Only one job should write to a
catalog at a time.
"""

import json
import re
import threading
from collections.abc import Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.errors import CatalogError, RejectedInput
from shelfmark.operators.selection import quoted_col, empty_dataframe
from shelfmark.runtime import run_concurrently
from shelfmark.schemas import CATALOG_TABLES
from shelfmark.storage.folders import Folder, make_unique_path


class TableChange(NamedTuple):
    """A staged Parquet directory that, once committed, appends to or overwrites a table."""

    table: str
    folder: str | None
    schema: StructType
    replaces: bool = False


class Catalog:
    """The tables under `root`. A new catalog starts with the standard tables, all empty.

    The catalog also stores checkpoint markers (`marks`): small JSON values that a job commits
    atomically with its data so that it can tell what has completed after a restart.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._lock = threading.RLock()
        self._version = 0
        self._index: dict[str, dict] = {
            "tables": {
                name: _empty_table_entry(schema)
                for name, schema in CATALOG_TABLES.items()
            },
            "marks": {},
        }

    def exists(self) -> bool:
        """Check whether the catalog has at least one commit."""
        return self._folder.exists(_index_file_path(1))

    def tables(self) -> list[str]:
        """Return the names of all tables."""
        return list(self._latest()["tables"])

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._entry(table)["schema"])

    def folders(self, table: str) -> list[str]:
        """Return the table's Parquet directories, for use by external readers."""
        return list(self._entry(table)["folders"])

    def revision(self, table: str) -> int:
        """Return the number of changes committed to the table."""
        return self._entry(table)["revision"]

    def mark(self, key: str) -> Any:
        """Return the checkpoint marker committed under `key`, or None."""
        return self._latest()["marks"].get(key)

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot; later commits don't affect the result."""
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        if not entry["folders"]:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*entry["folders"])

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that references catalog tables by name.

        The SQL is wrapped as a subquery, so only queries can run, and no temp views are left behind.
        """
        tokens = set(re.findall(r"\w+", query.lower()))
        tables = {
            name: self.read(name) for name in self.tables() if name.lower() in tokens
        }
        body = query.strip().removesuffix(";")
        if not tables:
            return self.spark.sql(f"({body}\n)")
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{t_{name}}})" for name in tables)
        escaped_body = body.replace("{", "{{").replace("}", "}}")
        bindings = {f"t_{name}": df for name, df in tables.items()}
        return self.spark.sql(f"WITH {ctes} ({escaped_body}\n)", **bindings)

    def initialize(self) -> None:
        """Commit a new catalog's empty tables and their schemas. No-op if the catalog exists."""
        if not self.exists():
            self.commit()

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if table not in self.tables():
            self.commit(TableChange(table, None, schema))

    def add_columns(self, table: str, columns: StructType) -> None:
        """Add columns to a table's schema; existing rows are null in the new columns."""
        if columns.fields:
            self.commit(
                TableChange(table, None, StructType([*self.schema(table), *columns]))
            )

    def appending(
        self, table: str, df: DataFrame, rows_per_file: int = 0
    ) -> TableChange:
        """Stage an append to a table, optionally limiting the number of rows per file."""
        return self._write(
            table, conform_to_schema(df, self.schema(table)), False, rows_per_file
        )

    def appending_all(self, tables: Mapping[str, DataFrame]) -> list[TableChange]:
        """Stage appends to several tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.appending, *item) for item in tables.items()]
        )

    def reloading(self, table: str, df: DataFrame) -> TableChange:
        """Stage an overwrite of a table's data, keeping its schema."""
        return self._write(table, conform_to_schema(df, self.schema(table)), True)

    def replacing(self, table: str, df: DataFrame) -> TableChange:
        """Stage an overwrite of a table's data and schema."""
        return self._write(table, df, True)

    def adopting(self, table: str, path: str) -> TableChange:
        """Stage an overwrite that points a table at existing Parquet files without copying them."""
        return TableChange(
            table, Folder(self.spark, path).path, self.schema(table), replaces=True
        )

    def append(self, table: str, df: DataFrame, rows_per_file: int = 0) -> None:
        """Append rows to a table."""
        self.commit(self.appending(table, df, rows_per_file))

    def reload(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's data, keeping its schema."""
        self.commit(self.reloading(table, df))

    def reload_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in one atomic commit, so that their keys stay consistent."""
        writes = [partial(self.reloading, table, df) for table, df in tables.items()]
        self.commit(*run_concurrently(self.spark, writes))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's data and schema."""
        self.commit(self.replacing(table, df))

    def compact(self, table: str) -> None:
        """Compact a table fragmented by appends into one directory of evenly sized files."""
        self.reload(table, self.read(table).hint("rebalance"))

    def commit(
        self, *changes: TableChange, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit changes and checkpoint markers. A marker set to None is removed."""
        with self._lock:
            index = self._latest()
            version = self._version + 1
            tables = dict(index["tables"])
            for table, folder, schema, overwrite in changes:
                previous_entry = tables.get(table, _empty_table_entry(schema))
                retained_folders = [] if overwrite else previous_entry["folders"]
                tables[table] = {
                    "schema": schema.toNullable().jsonValue(),
                    "folders": (
                        [*retained_folders, folder] if folder else retained_folders
                    ),
                    "revision": previous_entry["revision"] + 1,
                }
            merged_marks = {**index["marks"], **(marks or {})}
            retained_marks = {
                key: value for key, value in merged_marks.items() if value is not None
            }
            index_json = json.dumps({"tables": tables, "marks": retained_marks})
            try:
                self._folder.create_text(_index_file_path(version), index_json)
            except FileExistsError as error:
                raise CatalogError(f"Another job is writing to {self.root}.") from error
            self._version, self._index = version, json.loads(index_json)

    def _write(
        self, table: str, df: DataFrame, overwrite: bool, rows_per_file: int = 0
    ) -> TableChange:
        folder = make_unique_path(
            f"{self.root}/data", re.sub(r"[^A-Za-z0-9]", "_", table).strip("_")
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        return TableChange(table, folder, df.schema, overwrite)

    def _entry(self, table: str) -> dict:
        tables = self._latest()["tables"]
        if table not in tables:
            raise CatalogError(f"No table {table} in {self.root}.")
        return tables[table]

    def _latest(self) -> dict[str, dict]:
        with self._lock:
            if self._folder.exists(_index_file_path(self._version + 1)):
                self._version = self._folder.count("index")
                self._index = json.loads(
                    self._folder.read_text(_index_file_path(self._version))
                )
            return self._index


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`. Missing columns are null; unknown ones raise."""
    if unknown_columns := [name for name in df.columns if name not in schema.names]:
        raise RejectedInput(f"The table has no column {', '.join(unknown_columns)}.")
    input_columns = set(df.columns)
    return df.select(
        *[
            (quoted_col(field.name) if field.name in input_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def _empty_table_entry(schema: StructType) -> dict:
    return {"schema": schema.jsonValue(), "folders": [], "revision": 0}


def _index_file_path(version: int) -> str:
    return f"index/{version:010d}.json"
