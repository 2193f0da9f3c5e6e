"""Tests for screening, staging, publishing and the remote requests made during ingestion."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from shelfmark.errors import CatalogError, RejectedInput
from shelfmark.operators.joins import distinct_keys
from shelfmark.plans import (
    annotations,
    datasets,
    fetching,
    ingest,
    repairs,
    screening,
    upload,
)
from shelfmark.plans.publishing import AUDITED_TABLES, Batch, resume_interrupted_publish
from shelfmark.schemas import METADATA
from shelfmark.sources.files import ANALYSIS_FILES
from shelfmark.sources.remote import Service
from shelfmark.storage.catalog import Catalog
from tests import brute_force
from tests.handmade import BIG_ID
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    read_exported_lines,
    make_df,
    to_local_path,
    make_search_reply,
    make_summary_reply,
)


def get_row_counts(catalog):
    return [catalog.read(table).count() for table in AUDITED_TABLES]


def one_row_each(spark):
    """Return a minimal batch plan with one row per audited table."""
    single_row_df = spark.range(1)
    return {
        **dict.fromkeys(AUDITED_TABLES[:3], single_row_df),
        "canned_analysis_metadata": single_row_df.toDF("canned_analysis_fk"),
    }


@pytest.fixture
def staged(spark, empty_catalog):
    return Batch(empty_catalog, "first").stage(partial(one_row_each, spark))


def test_missing_column_raises_before_any_write(handmade, empty_catalog):
    submissions_df = handmade["submission"].drop("canned_analysis_title")
    with pytest.raises(RejectedInput, match="Missing columns: canned_analysis_title"):
        ingest.ingest(empty_catalog, "batch", submissions_df, handmade["lookup_reply"])
    assert not to_local_path(empty_catalog.root).exists()


def test_screening_drops_rows_with_null_in_extra_column(handmade):
    submissions_df = handmade["submission"].withColumn(
        "remark", F.when(F.col("row_id") == 0, "x")
    )
    assert_same_rows(
        screening.screen_submissions(submissions_df, handmade["tool"]).accepted.select(
            "row_id"
        ),
        [(0,)],
    )


def test_validation_errors_list_invalid_values(handmade):
    with pytest.raises(RejectedInput, match="catalog: , eclair, plotter , zapper$"):
        screening.check_tools(
            handmade["submission"], handmade["tool"], raise_on_unknown=True
        )
    with pytest.raises(
        RejectedInput, match=r"metadata\].*lacking.txt has \[tool_name, Metadata\]"
    ):
        screening.validate_files(handmade.tsv(ANALYSIS_FILES), raise_on_invalid=True)
    accessions_df = distinct_keys(handmade["submission"], "dataset_accession")
    with pytest.raises(
        RejectedInput, match="failed:  GSE1, GSE4, GSE5, GSE7, GSE8, NA"
    ):
        annotations.annotate_strict(
            accessions_df, handmade["lookup_reply"], raise_on_failure=True
        )


def test_prefiltering_large_reply_log_preserves_annotations(handmade, monkeypatch):
    monkeypatch.setattr(annotations, "LONG_LOG_BYTES", 0)
    accessions_df = distinct_keys(handmade["submission"], "dataset_accession")
    expected = brute_force.annotate_accessions(
        brute_force.SnapshotTables(handmade.folder)
    )
    assert_same_rows(
        annotations.annotate(accessions_df, handmade["lookup_reply"]), expected
    )


def test_ingest_is_idempotent_matches_audit_export_and_adds_no_orphans(
    handmade, catalog
):
    orphans_before = to_multiset(repairs.find_orphan_keys(catalog))
    for _ in range(2):
        batch = ingest.ingest(
            catalog, "batch", handmade["submission"], handmade["lookup_reply"]
        )
    for table in AUDITED_TABLES:
        added_rows = to_multiset(batch.rows(table))
        assert (
            added_rows
            and to_multiset(catalog.read(table))
            == to_multiset(handmade[table]) + added_rows
        )
        headers, lines = read_exported_lines(f"{batch.audit_folder}/{table}")
        assert headers == {tuple(catalog.schema(table).names)}
        assert_same_rows(
            lines, [["" if v is None else str(v) for v in row] for row in added_rows]
        )
    assert to_multiset(repairs.find_orphan_keys(catalog)) == orphans_before
    reject_reasons = dict(
        catalog.read("rejected_file").select("source_file", "reason").collect()
    )
    assert reject_reasons == {
        "unknown-tools": "unknown_tool",
        "trailing-text": "bad_metadata",
        "list": "bad_metadata",
    }


def test_added_metadata_count_reflects_stored_rows(spark, handmade, catalog):
    table = "canned_analysis_metadata"
    submissions_df = handmade["submission"].where("row_id = 3")
    catalog.append(
        table, make_df(spark, METADATA, [(BIG_ID + 1, 1, "dangling until now")])
    )
    before_df = catalog.read(table)
    batch = ingest.ingest(
        catalog, "batch", submissions_df, handmade["lookup_reply"], audit=False
    )

    def get_analysis_with_count():
        added_df = ingest.get_ingested_analyses(catalog)
        return ingest.with_added_metadata_count(
            added_df, catalog.read(table), before_df
        ).first()

    assert (get_analysis_with_count().id, get_analysis_with_count().metadata_rows) == (
        BIG_ID + 1,
        3,
    )
    catalog.reload(table, before_df)
    assert (
        get_analysis_with_count().metadata_rows == 0
        and not to_local_path(batch.audit_folder).exists()
    )


def test_ingest_fetches_only_new_accessions(handmade, catalog):
    for attempt in ("stopped", "restarted"):
        ingest.stage(
            catalog, attempt, handmade["submission"], handmade.archive(), audit=False
        )
    request_keys = [row.request_key for row in catalog.read("fetched_reply").collect()]
    assert sorted(request_keys) == ["200", "300", "900", "GSE2", "GSE3", "GSE6"]


def test_ids_start_at_one_and_unicode_can_be_preserved(handmade, empty_catalog):
    empty_catalog.append("tool", handmade["tool"])
    submissions_df = handmade["submission"].where("row_id = 3")
    plan = ingest.plan_ingest(
        empty_catalog, submissions_df, handmade["lookup_reply"], ascii_only=False
    )
    assert_same_rows(plan["term"], [(1, "", ""), (2, "dose_m", ""), (3, "n", "")])
    expected = [(1, 1, "1.50"), (1, 2, "5 µM"), (1, 3, None)]
    assert_same_rows(plan["canned_analysis_metadata"], expected)
    assert_same_rows(plan["dataset"].select("id", "repository_fk"), [(1, None)])


def test_ensure_datasets_and_ensure_terms_are_idempotent(handmade, catalog):
    accepted_df = screening.screen_submissions(
        handmade["submission"], handmade["tool"]
    ).accepted
    first, second = (
        ingest.ensure_datasets(catalog, accepted_df, handmade["lookup_reply"])
        for _ in range(2)
    )
    assert second.created.count() == 0
    assert_same_rows(second.keyed_rows, first.keyed_rows.dropna())
    created_counts = [
        ingest.ensure_terms(catalog, accepted_df).where("created").count()
        for _ in range(2)
    ]
    assert created_counts == [
        catalog.read("term").count() - handmade["term"].count(),
        0,
    ]


def test_ingest_files_reports_added_row_counts_and_skips_loaded_files(
    handmade, catalog
):
    counts_before = get_row_counts(catalog)
    sheets = handmade.tsv(ANALYSIS_FILES)
    reference_tables = brute_force.SnapshotTables(handmade.folder)
    run_ingest = partial(ingest.ingest_files, catalog, sheets, handmade["lookup_reply"])
    outcomes = run_ingest().collect()
    assert_same_rows(outcomes, brute_force.ingest_analysis_files(reference_tables))
    assert_same_rows(run_ingest(), [row for row in outcomes if row.status != "loaded"])
    assert get_row_counts(catalog)[2:] == [
        counts_before[2] + sum(row.analyses_added for row in outcomes),
        counts_before[3] + sum(row.metadata_added for row in outcomes),
    ]


def test_discard_removes_staged_batch_and_its_files(staged):
    audit_dir = to_local_path(staged.audit_folder)
    assert (staged.state, audit_dir.exists(), get_row_counts(staged.catalog)) == (
        "staged",
        True,
        [0] * 4,
    )
    staged.discard()
    assert (staged.state, audit_dir.parent.exists()) == ("unknown", False)
    with pytest.raises(CatalogError, match="No batch"):
        staged.publish()


def test_discard_from_another_run_unstages_batch_but_keeps_files(spark, staged):
    audit_dir = to_local_path(staged.audit_folder)
    unused_path = Batch(Catalog(spark, staged.catalog.root), "first").discard()
    assert (staged.state, audit_dir.exists(), to_local_path(unused_path)) == (
        "unknown",
        True,
        audit_dir.parent,
    )


def test_interrupted_publish_resumes_from_persisted_state(spark, staged):
    staged.publish(through="term")
    reopened_catalog = Catalog(spark, staged.catalog.root)
    assert (staged.state, get_row_counts(reopened_catalog)) == (
        "publishing",
        [1, 1, 0, 0],
    )
    with pytest.raises(CatalogError, match="half published"):
        Batch(reopened_catalog, "second").stage(partial(one_row_each, spark))
    for _ in range(2):
        resume_interrupted_publish(reopened_catalog)
        staged.publish()
    assert (staged.state, get_row_counts(reopened_catalog)) == ("published", [1] * 4)
    with pytest.raises(CatalogError, match="cannot be discarded"):
        staged.discard()


def test_publish_raises_on_id_conflict_with_concurrent_batch(spark, staged):
    Batch(staged.catalog, "second").stage(partial(one_row_each, spark)).publish()
    with pytest.raises(CatalogError, match="changed after batch first was staged"):
        staged.publish()
    assert get_row_counts(staged.catalog) == [1] * 4


def test_each_missing_accession_is_fetched_once(spark, catalog):
    call_count = spark.sparkContext.accumulator(0)
    response_bodies = {
        "search": make_search_reply(7),
        "summary": make_summary_reply(title="Found"),
    }

    def fake_archive(request, failing_key):
        call_count.add(1)
        return (
            None
            if request["request_key"] == failing_key
            else response_bodies[request["endpoint"]]
        )

    def fetch(failing_key=None, **options):
        call_count.value = 0
        service = Service(partial(fake_archive, failing_key=failing_key))
        status_df = fetching.fetch_missing_accessions(
            catalog, accessions_df, service, **options
        )
        return sorted(row.status for row in status_df.collect()), call_count.value

    accessions = ["GSE1", "GSE50", "GSE50", "GDS51", "GSE52", "gse53", None]
    accessions_df = make_df(
        spark, "dataset_accession string", [(name,) for name in accessions]
    )
    assert fetch(failing_key="GSE52") == (["fetched", "fetched", "search_failed"], 4)
    assert fetch() == (["fetched", "fetched", "search_failed"], 0)
    assert fetch(retry_failed=True) == (["fetched"] * 3, 1)
    annotated_df = annotations.annotate(
        accessions_df.distinct(), catalog.read("fetched_reply")
    )
    assert annotated_df.where("title = 'Found'").count() == 3


def test_fetched_portal_pages_are_parsed_as_datasets(spark):
    def fake_portal(request):
        return json.dumps({"results": {"documents": [{"datasetid": request["url"]}]}})

    urls_df = make_df(spark, "url string", [("one",), ("one",), ("two",)])
    datasets_df = datasets.datasets_from_portal(
        fetching.fetch_portal_replies(urls_df, Service(fake_portal))
    )
    assert_same_rows(datasets_df.select("dataset_accession"), [("one",), ("two",)])


def test_interrupted_upload_keeps_replies_from_completed_request_batches(
    handmade, catalog, monkeypatch
):
    service = Service(upload.count_cells, requests_per_wave=40)
    run_upload = partial(
        upload.upload_analyses, catalog, handmade["submission"], service, batch_rows=2
    )

    def append_and_interrupt(table, df):
        Catalog.append(catalog, table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "append", append_and_interrupt)
        run_upload()
    assert 0 < catalog.read("upload_reply").count() < 69
    assert run_upload().dropna().count() == catalog.read("upload_reply").count() == 69
    revision = catalog.revision("upload_reply")
    run_upload()
    assert catalog.revision("upload_reply") == revision


def test_splitting_large_files_across_tasks_preserves_upload_requests(
    handmade, monkeypatch
):
    expected = upload.build_upload_requests(
        handmade["submission"], batch_rows=7
    ).collect()
    monkeypatch.setattr(upload, "_ROWS_PER_TASK", 9)
    assert_same_rows(
        upload.build_upload_requests(handmade["submission"], batch_rows=7), expected
    )


def test_upload_retries_only_failed_batches_with_same_request_key(handmade, catalog):
    def send(attempt, request):
        if attempt == "first" and request["source_file"] == "good":
            raise ConnectionError("down")
        return attempt

    for attempt, num_partitions in (("first", 1), ("second", 3)):
        submissions_df = handmade["submission"].repartition(num_partitions)
        uploaded_df = upload.upload_analyses(
            catalog, submissions_df, Service(partial(send, attempt))
        )
    assert [
        row.source_file for row in uploaded_df.collect() if row.reply != "first"
    ] == ["good"]
    assert (
        distinct_keys(catalog.read("upload_reply"), "request_key").count()
        == uploaded_df.count()
    )
