"""Tests that results are unchanged when shuffle output is lost during a job."""

import pytest

from shelfmark import runtime
from shelfmark.plans import ingest
from shelfmark.queries import ingests
from tests.helpers import assert_matches_sql


@pytest.mark.usefixtures("losing_shuffle_output")
def test_ingest_ids_are_deterministic_after_shuffle_output_loss(
    handmade, configure, monkeypatch
):
    configure(
        {
            "autoBroadcastJoinThreshold": "-1",
            "adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ingest, "COLUMNAR_BYTES", -1)
    added_df = ingests.ingest_analyses(handmade.spark, handmade.folder)
    assert_matches_sql(added_df, handmade.folder, ingests.ADDED_ANALYSES_SQL)
