"""End-to-end tests of the catalog lifecycle through the CLI."""

import json

import pytest

from shelfmark.cli import main
from tests.handmade import REPOSITORY_PAGES, TEXT_FILES, WORKBOOKS
from tests.helpers import read_exported_lines, to_local_path, write_files

OFFLINE_ARGS = ("--in-flight", 0)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, *args, status=0):
        assert (
            main([command, str(tmp_path / "catalog"), *map(str, args)], spark) == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_rebuild_stage_publish_and_refresh_featured_end_to_end(run, tmp_path):
    input_dir = write_files(tmp_path / "input", WORKBOOKS | TEXT_FILES)
    assert "ran: load_tools\n" in run("rebuild", input_dir, "--target", "load_tools")
    assert "exports:" in run("stage", input_dir, "june", *OFFLINE_ARGS)
    assert "No batch july" in run("publish", "july", status=1)
    run("publish", "june")
    assert "2020-01-02" in run(
        "refresh-featured", tmp_path / "calendars", "--start", "2020-01-01"
    )

    from_clause = "featured_analysis JOIN canned_analysis ON id = canned_analysis_fk"
    run(
        "sql",
        f"SELECT count(*) AS n FROM {from_clause}",
        "--output",
        tmp_path / "result",
    )
    assert read_exported_lines(tmp_path / "result") == ({("n",)}, [["122"]])


def test_rejected_review_removes_staged_files_and_watch_still_ingests(
    run, tmp_path, monkeypatch
):
    input_dir = write_files(tmp_path / "input", WORKBOOKS)
    assert "dangling_rows" in run(
        "build", input_dir, tmp_path / "calendars", *OFFLINE_ARGS
    )
    write_files(input_dir, TEXT_FILES)
    monkeypatch.setattr("builtins.input", lambda prompt: "no")
    export_path = (
        run("review", input_dir, "june", *OFFLINE_ARGS)
        .splitlines()[0]
        .removeprefix("exports: ")
    )
    assert (
        not to_local_path(export_path).parent.exists()
        and to_local_path(export_path).parent.parent.exists()
    )
    run("watch", input_dir, *OFFLINE_ARGS)
    assert "|122|" in run("sql", "SELECT count(*) AS n FROM canned_analysis")


def test_command_output_can_be_used_as_next_command_input(run, tmp_path):
    input_dir = write_files(
        tmp_path / "input", {"analyses/a": "dataset_accession\nGSE1\nGSE1\nX\n"}
    )
    run(
        "list-datasets",
        input_dir,
        *OFFLINE_ARGS,
        "--output",
        f"{input_dir}/datasets/submitted-datasets.txt",
    )
    run("merge-datasets", input_dir, "--output", f"{input_dir}/datasets/datasets.txt")
    run("rebuild", input_dir)
    run("sql", "SELECT dataset_accession FROM dataset", "--output", tmp_path / "result")
    assert sorted(read_exported_lines(tmp_path / "result")[1]) == [["GSE1"], ["X"]]


def test_append_commands_populate_target_tables(run, tmp_path):
    input_dir = write_files(tmp_path / "input", TEXT_FILES)
    for command in ("load-processed", "load-featured", "receive"):
        run(command, input_dir)
    run("compact", "featured_tool")
    tables = ["processed_dataset", "featured_tool", "received_analysis"]
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM {table}) AS {table}" for table in tables
    )
    run("sql", f"SELECT {count_exprs}", "--output", tmp_path / "result")
    assert read_exported_lines(tmp_path / "result")[1] == [["3", "4", "135"]]


def test_service_commands_use_given_url(run, tmp_path):
    # Stub the services with local files containing fake responses.
    response = json.dumps({"results": {"documents": [{"datasetid": "PQL-77"}]}})
    input_dir = write_files(
        tmp_path, {"analyses/a": "tool_name\nx\n", "reply": response}
    )
    reachable_url = (tmp_path / "reply").as_uri()
    unreachable_url = (tmp_path / "absent").as_uri()
    assert "PQL-77" in run("list-portal-datasets", reachable_url)
    assert "analyses/a" in run("upload", input_dir, unreachable_url)
    assert "analyses/a" not in run("upload", input_dir, reachable_url)


def test_user_errors_exit_with_error_message(run, tmp_path):
    assert "no catalog" in run("sql", "SELECT * FROM tool", status=1)
    assert "FileNotFoundError" in run("rebuild", tmp_path / "nowhere", status=1)
    assert "exists already" in run("sql", "SELECT 1", "--output", tmp_path, status=1)
    assert "ParseException" in run("sql", "DROP TABLE tool", status=1)


def test_scrapes_pages_with_invalid_utf8(run, tmp_path):
    input_dir = write_files(
        tmp_path / "input", {"pages/1.htm": b"\xff" + REPOSITORY_PAGES[0].encode()}
    )
    assert "Twice" in run("scrape-repositories", input_dir)
