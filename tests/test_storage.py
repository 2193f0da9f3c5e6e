"""Tests for the catalog, exports, databases and the shared scratch directory."""

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from shelfmark.errors import CatalogError, RejectedInput
from shelfmark.runtime import get_shared_folder
from shelfmark.schemas import LONG, TEXT, schema_of
from shelfmark.storage.catalog import Catalog
from shelfmark.storage.exports import read_export, write_tsv
from shelfmark.storage.keyed import KeyedTable
from tests.helpers import assert_same_rows, read_exported_lines, make_df, to_local_path


def terms(spark, *term_ids):
    return make_df(spark, "term_name string, id int", [(f"t{n}", n) for n in term_ids])


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reload_preserves_schema_and_replace_overwrites_it(spark, empty_catalog):
    empty_catalog.append("term", terms(spark, 1))
    empty_catalog.reload("term", terms(spark, 2))
    assert_same_rows(empty_catalog.read("term"), [(2, "t2", None)])
    empty_catalog.replace("term", terms(spark, 3))
    assert_same_rows(empty_catalog.read("term"), [("t3", 3)])
    with pytest.raises(RejectedInput, match="no column term_name"):
        empty_catalog.append("tool", terms(spark, 4))
    with pytest.raises(CatalogError):
        empty_catalog.read("absent")


def test_reads_are_snapshot_isolated(spark, empty_catalog):
    reader = Catalog(spark, empty_catalog.root)
    empty_catalog.append("term", terms(spark, 1))
    snapshot_df = reader.read("term")
    staged_change = empty_catalog.reloading("term", terms(spark, 2))
    assert (ids(reader.read("term")), reader.mark("done")) == ([1], None)
    empty_catalog.commit(staged_change, marks={"done": True})
    assert (ids(reader.read("term")), reader.mark("done"), ids(snapshot_df)) == (
        [2],
        True,
        [1],
    )


def test_failed_write_leaves_all_tables_unchanged(spark, empty_catalog):
    empty_catalog.append("term", terms(spark, 1))
    failing_df = spark.range(100).where(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        empty_catalog.reload_together({"term": terms(spark, 2), "tool": failing_df})
    assert (ids(empty_catalog.read("term")), ids(empty_catalog.read("tool"))) == (
        [1],
        [],
    )


def test_append_limits_rows_per_file_and_compaction_preserves_rows(
    spark, empty_catalog
):
    empty_catalog.append("term", terms(spark, 0))
    empty_catalog.append(
        "term", terms(spark, *range(1, 11)).coalesce(1), rows_per_file=3
    )
    assert len(empty_catalog.read("term").inputFiles()) == 5
    empty_catalog.compact("term")
    assert len(empty_catalog.folders("term")) == 1
    assert ids(empty_catalog.read("term")) == list(range(11))


def test_sql_resolves_catalog_tables_without_leaking_temp_views(spark, catalog):
    views_before = spark.catalog.listTables()
    query = "WITH t AS (SELECT * FROM Tool) SELECT min(id), '{x}' FROM t -- lowest"
    assert_same_rows(catalog.sql(query), [(2, "{x}")])
    assert_same_rows(catalog.sql("SELECT '{';"), [("{",)])
    assert spark.catalog.listTables() == views_before


@pytest.mark.parametrize(
    "statement", ["DROP TABLE tool", "INSERT INTO tool SELECT * FROM tool", "SET a=b"]
)
def test_sql_rejects_non_query_statements(catalog, statement):
    with pytest.raises(AnalysisException):
        catalog.sql(statement)


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, empty_catalog):
    table = KeyedTable(
        "counts", schema_of(key=TEXT, n=LONG), ["key"], upserts_per_compaction=2
    )
    for n in range(4):
        updates_df = make_df(spark, table.schema, [("hot", -n), (f"once {n}", n)])
        empty_catalog.commit(table.upserting(empty_catalog, updates_df))
    expected = [("hot", -3), *[(f"once {n}", n) for n in range(4)]]
    assert_same_rows(table.read(empty_catalog), expected)
    assert len(empty_catalog.folders("counts")) == 2


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(8)

    def random_text():
        return "".join(rng.choices("a \t\n\r\"\\#'\0é🧬", k=rng.randint(1, 5)))

    rows = [(random_text(), n, random_text()) for n in range(5_000)]
    schema = schema_of(a=TEXT, n=LONG, b=TEXT)
    export_dir = str(tmp_path / "export")
    write_tsv(make_df(spark, schema, rows), export_dir)
    assert_same_rows(read_export(spark, export_dir, schema), rows)
    headers, lines = read_exported_lines(export_dir)
    assert headers == {("a", "n", "b")}
    assert_same_rows(lines, [(a, str(n), b) for a, n, b in rows])


def test_empty_export_has_header_and_cannot_be_overwritten(empty_catalog, tmp_path):
    export_dir = str(tmp_path / "export")
    write_tsv(empty_catalog.read("term"), export_dir)
    assert read_exported_lines(export_dir) == (
        {("id", "term_name", "term_description")},
        [],
    )
    with pytest.raises(AnalysisException):
        write_tsv(empty_catalog.read("tool"), export_dir)


def test_shared_folder_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "/")
    assert to_local_path(get_shared_folder(spark)).is_relative_to(
        to_local_path(checkpoint_dir)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
