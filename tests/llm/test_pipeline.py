"""End-to-end tests of the five pipeline stages, using synthetic documents with a case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfmark.llm.documents import DOCUMENT_COLUMNS
from shelfmark.runtime import materialize_as_table
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

LEAKED_TEXT = generate_text("benchmark", 30)
CLEAN_DOCS = [
    (100 + n, generate_text(100 - n, 120), "aa", "large" if n % 9 else "small")
    for n in range(90)
]
FOREIGN_LANGUAGE_DOC = (200, generate_text(200, 80, "cc"), None, "large")
NEAR_DUPLICATE_DOC = (201, replace_words(CLEAN_DOCS[0][1], 50), "aa", "large")
CONTAMINATED_DOC = (202, f"{generate_text(2_000)} {LEAKED_TEXT}", "aa", "large")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *EDGE_CASE_ROWS,
        *CLEAN_DOCS,
        FOREIGN_LANGUAGE_DOC,
        NEAR_DUPLICATE_DOC,
        CONTAMINATED_DOC,
    ]
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    benchmark_df = make_df(
        spark, "item_id long, text string", [(1, LEAKED_TEXT), (None, None)]
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, inputs, request):
    docs_df, stage_input_ids = spark.read.parquet(f"{inputs}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input_ids.append(Counter(row.doc_id for row in docs_df.collect()))
        docs_df = materialize_as_table(stage(spark, docs_df, inputs))
        assert docs_df.columns == DOCUMENT_COLUMNS
        docs_df = with_conflicting_columns(docs_df)
    assert set(stage_input_ids[0] - stage_input_ids[1]) == {
        1,
        2,
        3,
        7,
        FOREIGN_LANGUAGE_DOC[0],
    }
    assert stage_input_ids[1] - stage_input_ids[2] == {4: 1, NEAR_DUPLICATE_DOC[0]: 1}
    assert stage_input_ids[2] - stage_input_ids[3] == {CONTAMINATED_DOC[0]: 1}
    source_counts = to_multiset(docs_df.select("source"))
    assert source_counts["small",] > 0.2 * source_counts["large",]

    request.getfixturevalue("losing_shuffle_output")
    sequences_df = corpus_pipeline.run(spark, inputs)
    segments_df = sequences_df.selectExpr("inline(arrays_zip(doc_ids, doc_offsets))")
    assert to_multiset(
        segments_df.where("doc_offsets = 0").select("doc_ids")
    ) == to_multiset(docs_df.select("doc_id"))


def test_empty_input_produces_no_sequences(spark, inputs):
    docs_df = spark.read.parquet(f"{inputs}/documents.parquet").where("doc_id = 404")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_as_table(stage(spark, docs_df, inputs))
    assert docs_df.isEmpty() and "input_ids" in docs_df.columns
