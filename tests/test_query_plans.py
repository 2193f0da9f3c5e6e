"""Physical plan tests for predicate pushdown, column pruning and redundant parsing."""

import re

import pytest

from shelfmark.plans import featured
from shelfmark.queries import browsing, datasets, dimensions, insights, submissions
from tests.helpers import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure({"maxMetadataStringLength": "1000"})


def test_scans_use_predicate_pushdown_and_column_pruning(handmade):
    candidates_df = featured.get_featurable_datasets(
        handmade["canned_analysis"], handmade["dataset"]
    )
    scans = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: (\S+)", get_executed_plan(candidates_df)
    )
    assert sorted(scans) == [
        ("IsNotNull(dataset_fk)", "struct<dataset_fk:bigint>"),
        (
            "IsNotNull(dataset_title), IsNotNull(id)",
            "struct<id:bigint,dataset_title:string>",
        ),
    ]


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (submissions.explode_metadata, "from_json("),
        (submissions.ascii_loss_report, "from_json("),
        (submissions.coverage_counts, "from_json("),
        (datasets.summary_items, "ArrowEvalPython"),
        (datasets.annotate_accessions, "_record_id("),
        (datasets.annotate_accessions, "_named_items("),
        (dimensions.tool_reload_changes, "ArrowEvalPython"),
    ],
)
def test_each_document_is_parsed_once(spark, handmade_folder, query, parser):
    assert get_executed_plan(query(spark, handmade_folder)).count(parser) == 1


@pytest.mark.parametrize(
    "query",
    [
        browsing.search_by_keywords,
        browsing.search_by_metadata,
        dimensions.suggest_tool_names,
        insights.usage_by_repository_and_tool,
        submissions.find_resubmissions,
        submissions.validate_analysis_files,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, handmade_folder, query
):
    plan = get_executed_plan(query(spark, handmade_folder))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
