"""Tests for file, HTML page and remote service readers. The malformed inputs are synthetic."""

import gc
import gzip
import io
import os
import random
import urllib.request

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfmark.runtime import materialize
from shelfmark.schemas import LONG, PORTAL_REPLY, TEXT, schema_of
from shelfmark.sources import file_tasks, portal
from shelfmark.sources.files import FileSet, list_files
from shelfmark.sources.listings import extract_listing_rows, find_unreadable_pages
from shelfmark.sources.remote import Service, http_call
from shelfmark.sources.sheets import infer_schema, get_typed_rows, find_invalid_files
from shelfmark.sources.tsv import listed_tsv
from shelfmark.sources.workbooks import parse_workbooks
from tests import plain_readers as read
from tests.helpers import (
    assert_same_rows,
    make_workbook_sheets,
    make_df,
    make_raw_workbook,
    make_tsv_sheets,
    tsv,
    make_workbook,
    write_files,
)

ABC = schema_of(a=TEXT, b=TEXT, c=TEXT)


@pytest.mark.parametrize("seconds_per_walk", [60, 0])
def test_list_files_returns_all_matching_files(
    spark, tmp_path, monkeypatch, seconds_per_walk
):
    monkeypatch.setattr(file_tasks, "_SECONDS_PER_WALK", seconds_per_walk)
    matching = {
        "in/x-d.txt": "1",
        "in/a=1/b c+%41é/y-d.txt": "2",
        "in/z/empty-d.txt": "",
    }
    matching |= {"in/_a/.b/_-d.txt": "3", "in/.-d.txt": "4"}
    excluded = {"in/d.txt": "", "in/x-d_txt": "3", "inn/x-d.txt": "4"}
    root = write_files(tmp_path / "my root", matching | excluded)
    file_set = FileSet("in", "*-d.txt")
    contents_df = list_files(spark, root, file_set).contents()
    assert_same_rows(
        contents_df, [(path, text.encode(), None) for path, text in matching.items()]
    )
    paths_df = make_df(spark, "path string", [(path,) for path in matching | excluded])
    assert_same_rows(
        paths_df.where(file_set.contains(F.col("path"))), [(path,) for path in matching]
    )
    assert list_files(spark, root, FileSet("absent")).contents().count() == 0
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{root}/typo", file_set)


def test_list_files_skips_marker_and_in_progress_files(spark, tmp_path):
    names = ["a", "_SUCCESS", ".a.crc", "_temporary/0/b", "c.inprogress", "d._COPYING_"]
    root = write_files(tmp_path, {f"in/{name}": "1" for name in names})
    assert_same_rows(
        list_files(spark, root, FileSet("in")).files.select("path"), [("in/a",)]
    )


def test_fingerprint_depends_only_on_matching_files(spark, tmp_path):
    def write_and_fingerprint(files):
        return list_files(
            spark, write_files(tmp_path, files), FileSet("in")
        ).fingerprint()

    initial = write_and_fingerprint({"in/a": "1"})
    assert write_and_fingerprint({"other/b": "2"}) == initial
    os.utime(tmp_path / "in/a", (1, 1))
    assert (
        len(
            {
                initial,
                write_and_fingerprint({}),
                write_and_fingerprint({"in/empty": ""}),
            }
        )
        == 3
    )


def test_columns_are_resolved_by_header_name(spark):
    files = {
        "one": '\N{BYTE ORDER MARK}"b"\ta\r\n\r\n"x\t""y""\r\n"\tNA\n \n1\t2\tbeyond',
        "two": 'c\tb\n{"k": "v"}\t"NULL"\n\t\n',
    }
    expected = [
        ("one", 1, None, 'x\t"y"\r\n', None),
        ("one", 2, None, " ", None),
        ("one", 3, "2", "1", None),
        ("two", 1, None, None, '{"k": "v"}'),
        ("two", 2, None, None, None),
    ]
    assert_same_rows(get_typed_rows(make_tsv_sheets(spark, files), ABC), expected)


@pytest.mark.parametrize("piece_bytes", [10**6, 150, 1])
def test_tsv_parsing_is_independent_of_split_size(spark, tmp_path, piece_bytes):
    rng = random.Random(7)

    def random_text(length):
        return "".join(
            rng.choices(["x", "é", " ", '"', '"', "\t", "\n", "\r\n"], k=length)
        )

    rows = [
        [random_text(rng.choice([0, 3, 6, 6, 250])) for _ in range(3)] for _ in range(8)
    ]
    files = {
        "in/lf [1].txt": tsv("abc", *rows),
        "in/crlf.txt": "\n" + tsv("cba", *rows, ending="\r\n").removesuffix("\r\n"),
        "in/stray.txt": f'a\tb\tc\n{random_text(1_500)}x"x',
        "in/small.txt": "a\n1",
        "in/unclosed.txt": 'a\n\N{BYTE ORDER MARK}\n"x\n\ny\n',
        "in/packed.txt.gz": tsv("abc", *rows),
        "in/blank.txt": "\n\r\n",
    }
    expected = [
        (path, row_number, *[row.get(name) for name in "abc"])
        for path, text in files.items()
        for row_number, row in enumerate(read.read_tsv(text)[1], 1)
    ]
    files["in/lf [1].txt"] = "\N{BYTE ORDER MARK}" + files["in/lf [1].txt"]
    files["in/packed.txt.gz"] = gzip.compress(files["in/packed.txt.gz"].encode())
    files |= {"in/cut.gz": files["in/packed.txt.gz"][:-20], "in/return.txt": "a\n2\r"}
    expected.append(("in/return.txt", 1, "2\r", None, None))
    listing = list_files(spark, write_files(tmp_path, files), FileSet("in"))
    sheets_df = materialize(listed_tsv(listing, piece_bytes=piece_bytes))
    assert_same_rows(get_typed_rows(sheets_df, ABC), expected)
    errors = {
        path: text.split(":")[0]
        for path, text in find_invalid_files(sheets_df, ["a"]).collect()
    }
    assert errors == {"in/cut.gz": "unreadable", "in/blank.txt": "missing columns"}


def test_oversized_workbook_is_reported(spark, tmp_path):
    root = write_files(tmp_path, {"in/a.xlsx": make_workbook(["a"], ["1"])})
    sheets_df = parse_workbooks(
        list_files(spark, root, FileSet("in")).contents(max_bytes=100)
    )
    assert_same_rows(
        find_invalid_files(sheets_df),
        [("in/a.xlsx", "unreadable: larger than 100 bytes")],
    )


def test_parses_all_workbook_cell_types(spark):
    strings_xml = "<si><t>a</t></si><si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c t="str"><v>b</v></c>'
        '<c r="AB1" t="inlineStr"><is><t>c</t></is></c></row>'
        '<row r="3"><c r="A3"/></row>'
        '<row r="9"><c r="A9" t="s"><v>1</v></c><c r="AB9"><v>0</v></c></row>'
        '<row><c t="b"><v>0</v></c><c t="e"><v>#N/A</v></c></row>'
    )
    sheets_df = make_workbook_sheets(
        spark, {"book": make_raw_workbook(rows_xml, strings_xml)}
    )
    expected = [("book", 1, "rich ", None, "0"), ("book", 2, "false", None, None)]
    assert_same_rows(get_typed_rows(sheets_df, ABC), expected)


def test_corrupt_workbook_yields_no_rows_and_is_reported(spark):
    truncated_xml = (
        '<row r="1"><c><v>1</v></c></row><row r="2"><c><v>2</v></c></row><row'
    )
    files = {
        "zip": b"PK",
        "xml": make_raw_workbook(truncated_xml),
        "lacking": make_workbook(["b"]),
    }
    sheets_df = make_workbook_sheets(spark, files | {"fine": make_workbook(["a"])})
    errors = {
        path: text.split(":")[0]
        for path, text in find_invalid_files(sheets_df, ["a"]).collect()
    }
    assert errors == {
        "zip": "unreadable",
        "xml": "unreadable",
        "lacking": "missing columns",
    }
    assert get_typed_rows(sheets_df, ABC).count() == 0


def test_schema_inference_scans_all_rows_of_all_files(spark):
    header = ["whole", "real", "day", "flag", "mixed", "empty", "code", "long"]
    files = {
        "a": tsv(header, *[["1", "1", "2017-01-01", "true", "1", "NA", "1", "1"]] * 50),
        "b": tsv(
            header, ["2.0", "2.5", "", "FALSE", "2017-01-01", "", "007", "1" * 20]
        ),
    }
    assert infer_schema(make_tsv_sheets(spark, files)).simpleString() == (
        "struct<whole:bigint,real:double,day:date,flag:boolean,mixed:string,empty:string,"
        "code:string,long:string>"
    )


def test_listing_parser_tolerates_missing_end_tags(spark):
    html = "<table><tr><td><img src=i><a>A<td>one<tr></p><td><a>B</a><td>two"
    df = extract_listing_rows(
        make_df(spark, schema_of(page_id=LONG, html=TEXT), [(1, html)])
    )
    assert_same_rows(
        df, [(1, 1, "A", "i", "one", None), (1, 2, "B", None, "two", "no_icon")]
    )


def test_unparseable_page_is_reported(spark):
    pages_df = make_df(
        spark, "page_id long, html string", [(1, f"&#{'1' * 5_000};"), (2, None)]
    )
    assert extract_listing_rows(pages_df).isEmpty()
    assert_same_rows(find_unreadable_pages(pages_df).select("page_id"), [(1,)])


def test_unreadable_portal_replies_are_reported(handmade):
    unreadable_df = portal.find_unreadable_replies(handmade["portal_reply"])
    assert sorted(row.reply_id for row in unreadable_df.collect()) == [5, 6, 8, 9]


def test_duplicate_portal_json_key_keeps_last_value(spark):
    body = '{"results": {"documents": [{"datasetid": "a", "datasetid": 1.50}]}}'
    records_df = portal.get_records_with_accession(
        make_df(spark, PORTAL_REPLY, [(1, None, body)])
    )
    assert [row.dataset_accession for row in records_df.collect()] == ["1.50"]


def test_service_limits_concurrency_retries_and_records_failures(spark):
    attempted_ids = set()

    def flaky_call(request):
        if request["id"] == 0 or request["id"] not in attempted_ids:
            attempted_ids.add(request["id"])
            raise TimeoutError("slow")
        return str(TaskContext.get().partitionId())

    service = Service(flaky_call, max_in_flight=2, attempts=2, retry_seconds=0)
    replies = service.answer(spark.range(50), "id").collect()
    assert {row.body for row in replies} == {"0", "1", None}
    assert [(row.id, row.error) for row in replies if row.error] == [
        (0, "TimeoutError: slow")
    ]


def test_service_limits_buffered_requests_and_sends_full_payloads(spark):
    def report_request_stats(request):
        return f"{len(request['payload'])} {count_buffered_requests()}"

    def count_buffered_requests():
        return sum(type(obj) is dict and "payload" in obj for obj in gc.get_objects())

    payload_size = F.when(F.col("id") == 7, 6_000_000).otherwise(1_000_000)
    # The garbage collector only tracks dicts that hold a container, so add an array column.
    columns = {"payload": F.repeat(F.lit("x"), payload_size), "tracked": F.array("id")}
    requests_df = spark.newSession().range(30).withColumns(columns)
    replies = (
        Service(report_request_stats, max_in_flight=1)
        .answer(requests_df, "id")
        .collect()
    )
    sent_sizes, buffered_counts = zip(
        *(map(int, row.body.split()) for row in sorted(replies)), strict=True
    )
    assert list(sent_sizes) == [6_000_000 if n == 7 else 1_000_000 for n in range(30)]
    assert 1 <= max(buffered_counts) <= 6


def test_http_call_sends_get_or_post(monkeypatch):
    def fake_urlopen(request, timeout):
        line = f"{request.get_method()} {request.full_url} {request.get_header('Idempotency-key')}"
        return io.BytesIO(line.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_call({"url": "https://a.example/"}) == "GET https://a.example/ None"
    post_response = http_call(
        {"payload": "{}", "request_key": "k"}, "https://b.example/"
    )
    assert post_response == "POST https://b.example/ k"
