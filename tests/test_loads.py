"""Tests for the stored output and idempotency of loads and updates."""

import os

import pytest

from shelfmark.errors import RejectedInput
from shelfmark.plans import (
    dataset_updates,
    datasets,
    inference,
    ingest,
    input_quality,
    loading,
    rebuild,
    repairs,
    repositories,
    screening,
    tools,
)
from shelfmark.queries.dimensions import scan_with_inferred_types
from shelfmark.queries.snapshot import Snapshot
from shelfmark.sources import files
from shelfmark.sources.remote import Service
from shelfmark.storage.catalog import Catalog
from tests import brute_force
from tests.handmade import TEXT_FILES, WORKBOOKS
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    read_exported_lines,
    make_df,
    to_local_path,
    make_search_reply,
    make_summary_reply,
    make_tsv_sheets,
    tsv,
    write_files,
)


@pytest.fixture(scope="module")
def plain(handmade_folder):
    return brute_force.SnapshotTables(handmade_folder)


@pytest.mark.parametrize(
    ("load", "inputs", "table", "skipped"),
    [
        (tools.load_tools, files.TOOL_WORKBOOKS, "tool", 2),
        (repositories.load_repositories, files.REPOSITORY_WORKBOOKS, "repository", 1),
        (loading.load_scripts, files.SCRIPT_WORKBOOKS, "script", 0),
    ],
)
def test_workbook_loads_are_idempotent(
    handmade, catalog, plain, load, inputs, table, skipped
):
    for _ in range(2):
        load(catalog, handmade.workbooks(inputs))
    assert_same_rows(catalog.read(table), getattr(brute_force, load.__name__)(plain))
    assert catalog.read(f"skipped_{table}_file").count() == skipped


def test_dataset_files_are_merged_and_loaded(handmade, catalog, plain):
    merged_df = datasets.merge_datasets(handmade.tsv(files.SOURCE_DATASET_FILES))
    assert_same_rows(merged_df, brute_force.merge_datasets(plain))
    datasets.load_datasets(catalog, handmade.tsv(files.APPROVED_DATASET_FILES))
    assert_same_rows(catalog.read("dataset"), brute_force.load_datasets(plain))


def test_analysis_rows_preserve_source_lineage(handmade, plain):
    analyses_df = screening.extract_analysis_rows(handmade.tsv(files.ANALYSIS_FILES))
    assert_same_rows(analyses_df, brute_force.scan_analysis_files(plain))


def test_incremental_load_skips_already_loaded_files(spark, catalog):
    initial_files = {"a": "script_name\nx\nx\n"}
    for input_files in (
        initial_files,
        {"a": "script_name\nedited\n", "b": "sample_count\n3.0\n"},
    ):
        loading.load_processed_datasets(catalog, make_tsv_sheets(spark, input_files))
    expected = [(None, "x", None, None)] * 2 + [(None, None, None, 3)]
    assert_same_rows(catalog.read("processed_dataset"), expected)


def test_undeclared_columns_of_processed_files_are_passed_through(spark, catalog):
    input_files = {
        "a": tsv(["path", "n.b"], "12"),
        "b": tsv(["Path", "", "path", "path"], "3456"),
    }
    for path, text in input_files.items():
        loading.load_processed_datasets(catalog, make_tsv_sheets(spark, {path: text}))
    stored_df = catalog.read("processed_dataset")
    assert stored_df.columns[4:] == ["n.b", "path", "Path_", "column #2", "path #4"]
    expected = [("2", "1", None, None, None), (None, "5", "3", "4", "6")]
    assert_same_rows([row[4:] for row in stored_df.collect()], expected)


def test_unparseable_cells_are_detected_using_each_folders_schema(spark):
    text = tsv(["script_fk", "day", "sample_count"], ["7.5", "soon", "2017-01-01"])
    sheets = make_tsv_sheets(
        spark,
        {f"{dir_name}/a": text for dir_name in ("featured", "processed", "analyses")},
    )
    expected = [
        ("featured/a", "script_fk"),
        ("featured/a", "day"),
        ("processed/a", "sample_count"),
    ]
    assert_same_rows(
        input_quality.find_unparseable_cells(sheets).select("path", "column_name"),
        expected,
    )


def test_schema_inference_creates_one_table_per_layout_without_data_loss(
    spark, empty_catalog
):
    header = ["Path", "code", "code", "", "n"]
    ids = [str(10**19 + n) for n in range(10)]
    input_files = {
        "wide": tsv(header, *[["x", "007", key, "2.5", "1"] for key in ids]),
        "part": tsv(["n"], ["many", "beyond"]),
        "other": tsv(["n", "flag"], ["one", "true"]),
    }
    table_names = inference.load_with_inferred_types(
        empty_catalog, "any", make_tsv_sheets(spark, input_files)
    )
    wide_df, other_df = map(empty_catalog.read, table_names)
    assert wide_df.columns == [
        "path",
        "row_no",
        "path_",
        "n",
        "code",
        "code_3",
        "column_4",
    ]
    assert wide_df.schema["path_"].metadata == {"comment": "Path"}
    expected_rows = [
        ("wide", n, "x", 1, "007", key, 2.5) for n, key in enumerate(ids, 1)
    ]
    assert_same_rows(wide_df, [*expected_rows, ("part", 1, *[None] * 5)])
    assert_same_rows(other_df, [("other", 1, "one", True)])
    malformed_cells = [
        ("any_1", "part", 1, "n", "many"),
        ("any_1", "part", 1, None, "beyond"),
    ]
    assert_same_rows(empty_catalog.read("any_misfit"), malformed_cells)


def test_inferred_tables_preserve_non_null_cell_count(spark, folder, tables):
    columns_df = scan_with_inferred_types(spark, folder).where(
        "column_name NOT IN ('path', 'row_no')"
    )
    data_columns = columns_df.where(
        "table_name <> 'input_misfit' OR column_name = 'text'"
    ).collect()
    rows = tables.file_rows("tsv_file", ".*") + tables.file_rows("workbook", ".*")
    non_null_count = sum(cell is not None for row in rows for cell in row.values())
    assert sum(column.filled_rows for column in data_columns) == non_null_count


def test_infers_key_and_date_types_despite_malformed_cells(spark, large_folder):
    columns = scan_with_inferred_types(spark, large_folder).collect()
    assert {row.data_type for row in columns if row.column_name.endswith("_fk")} == {
        "bigint"
    }
    assert {row.data_type for row in columns if row.column_name.endswith("day")} == {
        "date"
    }


def test_rebuild_resumes_and_reruns_only_stale_targets(spark, tmp_path, monkeypatch):
    input_root = write_files(tmp_path / "input", WORKBOOKS | TEXT_FILES)

    def run_rebuild(target="load_datasets"):
        return rebuild.rebuild_catalog(
            Catalog(spark, str(tmp_path / "catalog")), target, input_root
        )

    with pytest.raises(RejectedInput, match="Unknown target"):
        run_rebuild("everything")
    assert not (tmp_path / "catalog").exists()
    assert run_rebuild("load_tools") == ["load_tools"]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Catalog, "reload", lambda *_: 1 / 0)
        run_rebuild()
    assert run_rebuild() == ["load_datasets"]
    assert run_rebuild() == []
    os.utime(tmp_path / "input/repositories/a/r.xlsx", (1, 1))
    assert run_rebuild() == ["load_repositories"]


def test_build_dataset_table_is_idempotent(handmade, catalog, plain, tmp_path):
    input_dfs = [
        handmade[name] for name in ("submission", "lookup_reply", "portal_reply")
    ]
    for _ in range(2):
        export_path = datasets.build_dataset_table(catalog, *input_dfs, str(tmp_path))
    expected = brute_force.build_dataset_table(plain)
    assert_same_rows(catalog.read("dataset"), expected)
    expected_lines = [[str(cell or "") for cell in row[1:-1]] for row in expected]
    assert_same_rows(read_exported_lines(export_path)[1], expected_lines)


def test_valid_and_rejected_listing_rows_are_written_separately(
    spark, handmade, tmp_path
):
    repositories.split_listing_rows(handmade["repository_page"], str(tmp_path))
    valid_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("kept", "rejected")
    )
    assert set(to_multiset(valid_df.select("reject_reason"))) == {(None,)}
    assert set(to_multiset(rejected_df.select("reject_reason"))) == {
        ("no_link",),
        ("no_icon",),
        ("no_cell",),
    }


def test_register_repositories_is_idempotent(handmade, catalog):
    sheets = handmade.workbooks(files.REPOSITORY_WORKBOOKS)
    first_df, second_df = (
        repositories.register_repositories(catalog, sheets) for _ in range(2)
    )
    assert_same_rows(second_df, [(*row[:3], False) for row in first_df.collect()])
    assert catalog.read("repository").count() == handmade["repository"].count() + 3


def test_upsert_portal_datasets_is_idempotent(handmade, catalog):
    first_df = dataset_updates.upsert_portal_datasets(catalog, handmade["portal_reply"])
    second_df = dataset_updates.upsert_portal_datasets(
        catalog, handmade["portal_reply"]
    )
    assert_same_rows(
        second_df, [(*row[:-1], "unchanged") for row in first_df.collect()]
    )
    assert_same_rows(catalog.read("dataset"), first_df.drop("action"))


def test_backfill_updates_only_text_columns_of_returned_rows(handmade, catalog):
    backfilled_rows = dataset_updates.backfill_annotations(
        catalog, handmade["lookup_reply"]
    ).collect()
    by_id = {row.id: row for row in backfilled_rows}
    expected = [
        (*by_id.get(row.id, row)[:5], *row[5:]) for row in handmade["dataset"].collect()
    ]
    assert list(by_id) == [2]
    assert_same_rows(catalog.read("dataset"), expected)


def test_resync_refetches_once_per_run_without_data_loss(
    spark, handmade, catalog, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)
    submissions_df = make_df(
        spark, "source_file string, dataset_accession string", ["fX", ("f", "GSE0")]
    )

    def resync(run_id, title):
        def fake_archive(request):
            call_count.add(1)
            response_bodies = {
                "search": make_search_reply(7),
                "summary": make_summary_reply(title=title),
            }
            return (
                None
                if request["request_key"] == "GDS9"
                else response_bodies[request["endpoint"]]
            )

        call_count.value, export_dir = 0, str(tmp_path / title)
        dataset_updates.resync_archive_datasets(
            catalog, run_id, submissions_df, Service(fake_archive), export_dir
        )
        return call_count.value, [
            row[2:4] for row in sorted(catalog.read("dataset").collect())
        ]

    texts_before = [row[2:4] for row in sorted(handmade["dataset"].collect())]
    runs = [("may", "A", 6, "A"), ("may", "B", 0, "A"), ("june", "C", 6, "C")]
    for run_id, title, expected_calls, expected_title in runs:
        expected_texts = [
            (expected_title, row[1]) if n in (0, 1, 3, 8) else row
            for n, row in enumerate(texts_before)
        ]
        assert resync(run_id, title) == (expected_calls, expected_texts)
    exported_lines = read_exported_lines(next((tmp_path / "C").iterdir()))[1]
    assert sorted(line[:3] for line in exported_lines) == [
        ["f", "GSE0", "C"],
        ["f", "X", ""],
    ]


def test_quarantine_moves_all_orphans_without_data_loss(handmade, catalog):
    assert not repairs.quarantine_orphans(catalog).isEmpty()
    for table in ("canned_analysis", "canned_analysis_metadata"):
        quarantined_df = (
            catalog.read(f"quarantined_{table}").dropna(subset="reason").drop("reason")
        )
        assert_same_rows(catalog.read(table).union(quarantined_df), handmade[table])
    assert_same_rows(
        catalog.read("dataset").select("id"), handmade["dataset"].select("id")
    )
    revision = catalog.revision("dataset")
    assert (
        repairs.find_orphan_keys(catalog).isEmpty()
        and repairs.quarantine_orphans(catalog).isEmpty()
    )
    assert catalog.revision("dataset") == revision


def test_ingest_does_not_recreate_merged_accessions(spark, large_folder):
    snapshot = Snapshot(spark, large_folder)
    catalog = snapshot.catalog()
    repairs.merge_duplicate_datasets(catalog)
    removed_df = snapshot["dataset"].join(
        catalog.read("dataset"), "dataset_accession", "left_anti"
    )
    submissions_df = removed_df.select("dataset_accession").where(
        "dataset_accession NOT IN ('', '-')"
    )
    created_df, keyed_df = ingest.ensure_datasets(
        catalog, submissions_df, snapshot["lookup_reply"]
    )
    matched_df = keyed_df.join(
        catalog.read("dataset").selectExpr("id AS dataset_fk"), "dataset_fk"
    )
    assert created_df.isEmpty() and matched_df.count() == submissions_df.count() > 0


def test_rekeyed_analyses_keep_their_accession(handmade, catalog):
    from_clause = "canned_analysis a JOIN dataset d ON d.id = dataset_fk"
    query = f"SELECT a.id, dataset_accession FROM {from_clause}"
    before_df = catalog.sql(query).where("dataset_accession IN ('GSE1', 'PQL-1')")
    dataset_updates.reload_and_rekey_datasets(
        catalog, handmade.tsv(files.APPROVED_DATASET_FILES)
    )
    assert_same_rows(catalog.sql(query), before_df)
    unmatched_count = catalog.read("stranded_analysis").count()
    assert (
        unmatched_count + before_df.count() == catalog.read("canned_analysis").count()
    )


@pytest.mark.parametrize(
    ("repair", "table", "removed", "mended"),
    [
        (repairs.merge_duplicate_terms, "term", {4}, set()),
        (repairs.remove_reloaded_analyses, "canned_analysis", {2, 10}, set()),
        (repairs.merge_duplicate_datasets, "dataset", {2, 3, 6, 8}, {5, 99}),
    ],
)
def test_repairs_are_idempotent_and_add_no_orphans(
    handmade, catalog, repair, table, removed, mended
):
    def get_orphan_keys():
        return set(to_multiset(repairs.find_orphan_keys(catalog).drop("row_count")))

    def read_table_contents():
        return [
            to_multiset(catalog.read(name))
            for name in (table, "canned_analysis_metadata")
        ]

    expected_orphans = get_orphan_keys() - {
        ("dataset.repository_fk", key) for key in mended
    }
    repair(catalog)
    removed_df = handmade[table].join(catalog.read(table), "id", "left_anti")
    assert ({row.id for row in removed_df.collect()}, get_orphan_keys()) == (
        removed,
        expected_orphans,
    )
    repaired_contents = read_table_contents()
    repair(catalog)
    assert read_table_contents() == repaired_contents
    assert to_local_path(f"{handmade.folder}/{table}.parquet").is_file()
