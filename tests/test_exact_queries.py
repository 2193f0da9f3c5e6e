"""Tests for every deterministic query against its SQL or brute-force reference implementation."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfmark.queries import (
    browsing,
    datasets,
    dimensions,
    ingests,
    insights,
    repairs,
    submissions,
)
from shelfmark.runtime import materialize
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_same_rows

SQL_REFERENCE_QUERIES = {
    browsing.analysis_documents: browsing.DOCUMENTS_SQL,
    browsing.metadata_facets: browsing.FACETS_SQL,
    browsing.pivot_metadata: browsing.PIVOTED_METADATA_SQL,
    browsing.query_catalog: browsing.FEATURABLE_DATASETS_SQL,
    browsing.search_by_keywords: browsing.KEYWORD_MATCHES_SQL,
    browsing.search_by_metadata: browsing.METADATA_MATCHES_SQL,
    datasets.datasets_from_portal: datasets.PORTAL_DATASETS_SQL,
    ingests.ensure_terms: ingests.USED_TERMS_SQL,
    ingests.export_ingest_audit: ingests.AUDIT_SUMMARY_SQL,
    ingests.ingest_analyses: ingests.ADDED_ANALYSES_SQL,
    ingests.publish_or_discard: ingests.PHASE_COUNTS_SQL,
    ingests.resume_publish: ingests.PUBLISHED_ANALYSES_SQL,
    insights.related_tools: insights.RELATED_TOOLS_SQL,
    insights.usage_by_repository_and_tool: insights.USAGE_SQL,
    repairs.merge_duplicate_datasets: repairs.MERGED_DATASETS_SQL,
    repairs.merge_duplicate_terms: repairs.MERGED_METADATA_SQL,
    repairs.orphan_keys: repairs.ORPHAN_KEYS_SQL,
    repairs.quarantine_orphans: repairs.QUARANTINED_ROWS_SQL,
    repairs.remove_reloaded_analyses: repairs.RELOADED_ANALYSES_SQL,
    repairs.resolve_duplicate_datasets: repairs.DATASET_GROUPS_SQL,
    repairs.unused_catalog_rows: repairs.UNUSED_ROWS_SQL,
    submissions.check_tools: submissions.TOOL_CHECK_SQL,
    submissions.coverage_counts: submissions.COVERAGE_SQL,
    submissions.find_resubmissions: submissions.RESUBMISSIONS_SQL,
    submissions.first_seen_accessions: submissions.FIRST_SEEN_SQL,
    submissions.lookup_all_matches: submissions.ALL_MATCHES_SQL,
    submissions.missing_key_report: submissions.MISSING_KEYS_SQL,
    submissions.rejected_submissions: submissions.REJECTED_FILES_SQL,
}

BRUTE_FORCE_QUERIES = [
    datasets.annotate_accessions,
    datasets.annotate_accessions_strict,
    datasets.archive_lookup_health,
    datasets.backfill_annotations,
    datasets.build_dataset_table,
    datasets.dataset_source_conflicts,
    datasets.datasets_from_analyses,
    datasets.fetch_missing_accessions,
    datasets.rekey_after_reload,
    datasets.resync_archive_datasets,
    datasets.summary_items,
    datasets.upsert_portal_datasets,
    dimensions.build_repositories,
    dimensions.register_repositories,
    dimensions.scan_listing_rows,
    dimensions.suggest_tool_names,
    dimensions.tool_reload_changes,
    dimensions.unreadable_cells,
    ingests.ensure_datasets,
    ingests.ingest_with_fetch,
    ingests.normalize_metadata,
    insights.related_dataset_hops,
    submissions.ascii_loss_report,
    submissions.explode_metadata,
    submissions.validate_analysis_files,
]


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. Small queries are latency-bound, so run concurrently."""
    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    queries = dict.fromkeys(test.callspec.params["query"] for test in selected_tests)

    def run_query(query):
        return materialize(query(spark, folder))

    pool = ThreadPoolExecutor(5)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_REFERENCE_QUERIES)
def test_query_matches_reference_sql(results, folder, query):
    assert_matches_sql(results[query].result(), folder, SQL_REFERENCE_QUERIES[query])


@pytest.mark.parametrize("query", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(results, tables, query):
    assert_same_rows(
        results[query].result(), getattr(brute_force, query.__name__)(tables)
    )


def test_centrality_matches_brute_force(spark, folder, tables):
    rows = insights.rank_datasets_and_tools(spark, folder).collect()
    scores = {row[:3]: row.score for row in rows}
    assert len(scores) == len(rows)
    assert scores == pytest.approx(
        brute_force.rank_datasets_and_tools(tables), rel=1e-11, abs=0
    )


def test_upload_payloads_preserve_row_order_per_file(spark, folder, tables):
    expected = []
    for source_file, rows in brute_force.group_by(
        tables["submission"], lambda r: r["source_file"]
    ).items():
        for start in range(0, len(rows), 100):
            batch = dict(enumerate(rows[start : start + 100], start))
            payload = {
                c: {i: r[c] for i, r in batch.items()}
                for c in brute_force.ANALYSIS_COLUMNS
            }
            non_null_count = sum(
                cell is not None
                for cells in payload.values()
                for cell in cells.values()
            )
            expected.append(
                (
                    source_file,
                    start // 100,
                    len(batch),
                    json.dumps(payload),
                    str(non_null_count),
                )
            )
    uploads = submissions.upload_analyses(spark, folder).collect()
    assert_same_rows(
        [(*r[:3], json.dumps(json.loads(r.payload)), r.reply) for r in uploads],
        expected,
    )
