"""Tests for streaming jobs under restarts, batch replays and late-arriving data."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import functions as F

from shelfmark.plans.ingest import get_ingested_analyses
from shelfmark.schemas import ANALYSIS_COLUMNS
from shelfmark.sources.remote import Service
from shelfmark.storage.catalog import Catalog
from shelfmark.streaming import analyses, folders, replies
from shelfmark.streaming.runner import run_batches, stream_table
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    to_local_path,
    make_search_reply,
    make_summary_reply,
    tsv,
    write_files,
)


def drop_last_checkpoint_commit(catalog):
    """Simulate a crash between the catalog commit and the stream's checkpoint commit."""
    commits_dir = next(to_local_path(catalog.root).glob("streams/*/commits"))
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.glob(f"*{last_batch_id}*"):
        file.unlink()


def run_stream_with_replay(catalog, df, batch_filters, run_stream, input_dir):
    """Restart the stream for each filtered batch of `df`, forcing Spark to replay the first."""
    for batch_index, condition in enumerate(batch_filters):
        df.where(condition).write.parquet(str(input_dir / f"delivery-{batch_index}"))
        stream_df = stream_table(catalog.spark, str(input_dir), df.schema)
        run_stream(Catalog(catalog.spark, catalog.root), stream_df)
        if batch_index == 0:
            drop_last_checkpoint_commit(catalog)


def test_each_path_is_loaded_once_regardless_of_age_or_edits(
    empty_catalog, tmp_path, monkeypatch
):
    def write_and_ingest(files):
        root = write_files(tmp_path / "input", files)
        if "analyses/_old" in files:
            os.utime(f"{root}/analyses/_old", (1, 1))
        analyses.receive_files(empty_catalog, root)

    monkeypatch.setattr(folders, "FILES_PER_COMMIT", 2)
    invalid_files = {"analyses/lacking": "a\n1", "analyses/empty": ""}
    write_and_ingest({"elsewhere/a": "nothing has arrived yet"})
    write_and_ingest(
        {"analyses/a": tsv(ANALYSIS_COLUMNS, "x", "1234567"), **invalid_files}
    )
    drop_last_checkpoint_commit(empty_catalog)
    write_and_ingest(
        dict.fromkeys(["analyses/a", "analyses/_old"], tsv(ANALYSIS_COLUMNS, "abcdefg"))
    )
    revision = empty_catalog.revision(analyses.RECEIVED_TABLE)
    write_and_ingest({})
    expected = [("analyses/a", 2, *"1234567"), ("analyses/_old", 1, *"abcdefg")]
    assert_same_rows(empty_catalog.read(analyses.RECEIVED_TABLE), expected)
    assert_same_rows(
        empty_catalog.read(analyses.SKIPPED_FILES_TABLE).select("path"),
        zip(invalid_files),
    )
    assert empty_catalog.revision(analyses.RECEIVED_TABLE) == revision


def test_running_watcher_ingests_completed_files_into_catalog(catalog, tmp_path):
    bodies = {
        "search": make_search_reply(7),
        "summary": make_summary_reply(title="Fetched"),
    }
    archive_service = Service(lambda request: bodies[request["endpoint"]])
    text = tsv(ANALYSIS_COLUMNS, ["GSE77", "mapper", *"1234", '{"new": 1}'])
    root = write_files(
        tmp_path / "input", {f"analyses/{name}.inprogress": text for name in "abc"}
    )
    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(
            analyses.watch_into_catalog, catalog, root, archive_service, "1 second"
        )
        deadline = time.monotonic() + 120
        for revision, name in enumerate("ab"):
            os.rename(f"{root}/analyses/{name}.inprogress", f"{root}/analyses/{name}")
            while (
                catalog.revision("file_outcome") == revision
                and time.monotonic() < deadline
            ):
                assert not watch_future.done(), watch_future.result()
                time.sleep(0.2)
        for query in catalog.spark.streams.active:
            query.stop()
        watch_future.result()
    ingested_df = get_ingested_analyses(catalog)
    expected = [("analyses/a", "Fetched"), ("analyses/b", "Fetched")]
    assert_same_rows(ingested_df.select("source_file", "dataset_title"), expected)
    assert ingested_df.select("dataset_fk").distinct().count() == 1
    assert catalog.read("fetched_reply").count() == 2


def test_later_batches_reuse_created_datasets_and_terms(handmade, catalog, tmp_path):
    original_df = handmade["submission"].where("source_file IN ('good', 'list')")
    overrides = {
        "source_file": F.concat("source_file", F.lit("2")),
        "row_id": F.col("row_id") + 1_000,
    }
    run_stream = partial(analyses.ingest_submissions, replies=handmade["lookup_reply"])
    df = original_df.union(original_df.withColumns(overrides))
    run_stream_with_replay(
        catalog, df, ["row_id >= 1000", "row_id < 1000"], run_stream, tmp_path / "inbox"
    )

    ingested = get_ingested_analyses(catalog).collect()
    assert len({row.id for row in ingested}) == len(ingested) == 16
    assert len({row.dataset_fk for row in ingested}) == len(
        {row.dataset_accession for row in ingested}
    )
    new_term_names = [
        row.term_name for row in catalog.read("term").where("id > 9").collect()
    ]
    assert sorted(new_term_names) == ["", "a", "a ", "dose_m", "list", "n"]
    assert catalog.read("rejected_file").count() == 2
    assert len(list(to_local_path(catalog.root).glob("index/*.json"))) == 3


def test_backlog_is_processed_in_batches_of_whole_files(spark, empty_catalog, tmp_path):
    df = spark.range(30, numPartitions=3)
    batch_sizes = []
    df.write.parquet(str(tmp_path / "inbox"))
    stream_df = stream_table(
        spark, str(tmp_path / "inbox"), df.schema, bytes_per_batch=1
    )
    run_batches(
        empty_catalog,
        "backlog",
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == [10, 10, 10]


def test_late_rows_are_counted_by_event_date(handmade, catalog, tmp_path):
    df = handmade["submission"]
    batch_filters = ["row_id > 20", "row_id <= 20"]
    run_stream_with_replay(
        catalog, df, batch_filters, analyses.count_daily_coverage, tmp_path / "inbox"
    )
    counts_df = catalog.read(analyses.DAILY_COVERAGE_TABLE)
    assert_same_rows(
        counts_df,
        analyses.compute_daily_counts(df, handmade["tool"], handmade["dataset"]),
    )
    assert counts_df.groupBy().sum().first() == (137, 2, 4, 130)


def test_annotations_handle_out_of_order_summaries(handmade, catalog, tmp_path):
    id_batches = [[0, 2, 4, 6, 14, 18], [1, 3, 5, *range(7, 13)], [13, 15, 16, 17]]
    df = handmade["lookup_reply"]
    run_stream = replies.track_annotations
    run_stream_with_replay(
        catalog,
        df,
        map(F.col("reply_id").isin, id_batches),
        run_stream,
        tmp_path / "inbox",
    )
    expected = brute_force.stream_annotations(
        brute_force.SnapshotTables(handmade.folder)
    )
    assert_same_rows(replies.ANNOTATIONS.read(catalog), expected)


def test_late_portal_replies_are_counted_but_do_not_overwrite(
    handmade, catalog, tmp_path
):
    df = handmade["portal_reply"]
    run_stream = replies.track_portal_datasets
    run_stream_with_replay(
        catalog, df, ["reply_id <> 1", "reply_id = 1"], run_stream, tmp_path / "inbox"
    )
    expected = brute_force.stream_portal_datasets(
        brute_force.SnapshotTables(handmade.folder)
    )
    assert_same_rows(replies.PORTAL_DATASETS.read(catalog), expected)
