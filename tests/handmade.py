"""A small snapshot with an edge case for every rule. All data, even the malformed, is synthetic."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq

from shelfmark.plans.tools import TOOL_HEADERS
from shelfmark.schemas import (
    ANALYSIS_COLUMNS,
    CATALOG_TABLES,
    DATASET_FILE,
    INPUT_TABLES,
)
from tests.helpers import (
    make_arrow_table,
    make_search_reply,
    make_summary_reply,
    tsv,
    make_workbook,
)

NBSP = "\N{NO-BREAK SPACE}"
BIG_ID = 2**53 + 1
SPECIAL_CHARS_TEXT = ' tab\t"quoted" 5% back\\slash\r\nµ 🧬 '

TOOLS = [
    (3, "Plotter", "icon", "home", "plots", "shot", date(2016, 1, 1)),
    (2, "plotter"),
    (5, "Éclair"),
    (7, None),
    (9, "Mapper", "icon", "home", "maps", "shot"),
    (11, "Napper"),
]
REPOSITORIES = [
    (21, "GENE EXPRESSION OMNIBUS"),
    (20, f"Gene{NBSP}Expression{NBSP}Omnibus"),
    (27, "Portal"),
    (30, None),
    (31, ""),
]
TERMS = [
    (1, "Organism"),
    (4, "organism"),
    (5, "direction"),
    (6, "normalized"),
    (7, None),
    (8, None),
    (9, "score"),
]
DATASETS = [
    (1, "GSE1", "Liver expression", "mice", "url/1", 20, date(2016, 2, 29)),
    (2, "GSE1", None, None, "url/2", 20),
    (3, "gse1", "-", "-", "-", 99),
    (4, "GSE4", "", "", "", None),
    (6, None, "EXPRESSION of livers", None, "url/2", 27),
    (7, "PQL-1", "Old", "kept?", "-", 27),
    (8, "PQL-1", "New", None, "link", 5),
    (9, "GDS9", None, "only a summary", "gse1", 20),
    (10, "GSE5", None, None, None, 20),
    (BIG_ID, "-", SPECIAL_CHARS_TEXT, None, None, 20),
]
ANALYSES = [
    (1, 1, 2, "result/a", "Liver", SPECIAL_CHARS_TEXT, "p"),
    (2, 1, 2, "result/a", "Liver", SPECIAL_CHARS_TEXT, "p"),
    (3, 1, 2, "result/a", "Liver", SPECIAL_CHARS_TEXT, "p"),
    (5, 4, 9, "result/a", "liver-expression", "NA", ""),
    (6, 4, 3, "result/b", None, None, None),
    (7, 6, 9, "result/b", "deliver", "", "NULL"),
    (8, 777, 888, "result/b", "x", "y", "z"),
    (9, None, None, None, None, None, None),
    (10, None, None, None, None, None, None),
    (11, None, None, "", None, None, None),
    (12, 7, 5, "", "éliver", "expression1", None),
    (13, 1, 9, "", "t", "d", None),
    (14, 1, 5, None, "t", "d", None),
    (BIG_ID, BIG_ID, 7, "result/c", "t", "d" * 40_000, "p"),
]
METADATA = [
    *[(analysis_id, 1, "Mouse ") for analysis_id in (1, 1, 2, 3, 5)],
    *[(analysis_id, 5, "UP") for analysis_id in (1, 2, 3, 5)],
    (1, 4, "Mouse "),
    (2, 4, "Mouse "),
    (3, 4, None),
    (5, 6, "False"),
    (5, 4, "rat"),
    (6, 4, ""),
    (6, 7, "unnamed"),
    (6, 8, "unnamed"),
    (7, 555, "LIVER"),
    (404, 1, "human"),
    *[
        (8, 9, text)
        for text in ("1", "-2.5", "3e2", "1e999", "NaN", " 4", "5\n", "+6", ".5")
    ],
]


def _make_submission_row(accession, tool, metadata, url="result/new", title="title"):
    return accession, tool, url, title, "description", "preview", metadata


SUBMITTED_FILES = {
    "good": [
        _make_submission_row(
            "GSE1", "PLOTTER", '{"Organism": "rat", "organism": "mouse"}', "result/a"
        ),
        _make_submission_row(
            "GSE2",
            "éCLAIR",
            '{"dose_µm": "5 µM", "組織": 1.50, "n": null}',
            title=SPECIAL_CHARS_TEXT,
        ),
        _make_submission_row(
            "GSE2",
            "éclair",
            json.dumps({"list": [1e-05, "µ🧬", {"a": True}], "é": "🧬"}),
        ),
        _make_submission_row("LDS-9", "mapper", "{}"),
        _make_submission_row("GSE3", "mapper", '{"a": 1, "a": "1", "A ": 2}'),
        _make_submission_row(" GSE1", "mapper", ' {"":""} '),
        _make_submission_row("GSE6", "mapper", "{}"),
        _make_submission_row("NA", "mapper", "{}"),
        _make_submission_row("GSE7", "no such tool", "{broken", url=None),
        _make_submission_row(None, None, None),
    ],
    "unknown-tools": [
        _make_submission_row("GSE8", "zapper", '{"rejected": 1}'),
        _make_submission_row("GSE8", "Eclair", "{broken"),
        _make_submission_row("PQL-1", "plotter ", "{}"),
        _make_submission_row("GDS9", "", "{}"),
    ],
    "trailing-text": [_make_submission_row("GSE4", "mapper", '{"a": 1} x')],
    "list": [
        _make_submission_row("GSE2", "mapper", "[1]"),
        _make_submission_row("GSE5", "mapper", "{}"),
    ],
    "many-missing": [
        _make_submission_row(f"X{n}", "mapper", f'{{"k{n}": {n}}}') for n in range(120)
    ],
}


def _build_submissions():
    rows = [
        (name, row) for name, file_rows in SUBMITTED_FILES.items() for row in file_rows
    ]
    return [
        (3 * index, name, datetime(2017, 3, 1 + len(name) % 3, 23, 59), *row)
        for index, (name, row) in enumerate(rows)
    ]


NESTED_ITEMS_XML = (
    '<Item Name="Samples">lead<Item Name="title">nested</Item>tail</Item><Item>x</Item>'
)
DOCTYPE = (
    '<?xml version="1.0"?><!DOCTYPE Result SYSTEM "https://nowhere.example/a.dtd">'
)
LOOKUP_REPLIES = [
    ("search", "GSE1", 2, DOCTYPE + make_search_reply(100, 200)),
    ("search", "GSE1", 1, make_search_reply(200)),
    ("search", "GSE2", 1, make_search_reply(100)),
    ("search", "GSE2", 1, make_search_reply(200)),
    ("search", "GSE3", 1, make_search_reply(300)),
    ("search", "GSE4", 1, make_search_reply(100)),
    ("search", "GSE4", 3, make_search_reply(100) + "trailing"),
    ("search", "GSE5", 1, "<Result><IdList/><IdList><Id>100</Id></IdList></Result>"),
    ("search", "GSE6", 1, make_search_reply(900)),
    ("search", "GSE7", 1, None),
    ("search", "GSE8", 1, make_search_reply(800)),
    ("search", "GDS9", 1, make_search_reply(900)),
    ("search", "LDS-9", 1, make_search_reply(100)),
    (
        "summary",
        "100",
        2,
        make_summary_reply(NESTED_ITEMS_XML, title=" café &quot;5%&quot; ", taxon=""),
    ),
    ("summary", "100", 1, make_summary_reply(title="outdated")),
    (
        "summary",
        "200",
        1,
        make_summary_reply('<Item Name="title">µ</Item>', title="t", summary=" "),
    ),
    (
        "summary",
        "300",
        1,
        make_summary_reply(title="t", summary="", gdsType="<![CDATA[a<b]]>"),
    ),
    ("summary", "800", 1, make_summary_reply(title="cut off")[:-4]),
    ("summary", "900", 1, make_summary_reply(summary="NA")),
]


def _make_portal_reply(*records):
    return json.dumps({"results": {"documents": records}})


PORTAL_REPLIES = [
    (
        5,
        _make_portal_reply(
            dict(datasetid="PQL-1", datasetname="New", description=None, ldplink="link")
        ),
    ),
    (
        1,
        _make_portal_reply(
            {"datasetid": "PQL-1", "datasetname": "late"}, {"datasetid": "GSE3"}
        ),
    ),
    (
        2,
        _make_portal_reply(
            {"datasetid": "PQL-2"},
            {"datasetid": "PQL-2", "datasetname": SPECIAL_CHARS_TEXT},
        ),
    ),
    (
        2,
        _make_portal_reply(
            {}, {"datasetid": None}, {"datasetid": ""}, {"x": {"datasetid": "nested"}}
        ),
    ),
    (2, _make_portal_reply({"datasetid": "-", "description": ""})),
    (3, _make_portal_reply({"datasetid": "PQL-3"}, {"datasetid": "PQL-4"})[:-2]),
    (3, _make_portal_reply({"datasetid": "PQL-5"}) + "}"),
    (3, _make_portal_reply()),
    (3, '{"error": "later"}'),
    (3, None),
    (
        4,
        _make_portal_reply(
            {"datasetid": "PQL-6"},
            5,
            None,
            '{"datasetid": 1}',
            [],
            {"datasetid": "PQL-7"},
        ),
    ),
]

REPOSITORY_PAGES = [
    "<a>Home</a><!-- <table><tr><td>no</td></tr></table> --><TABLE><tr><th>Name</th></tr>"
    "<TR><td><IMG alt='a > b' SRC='../i/./a&amp;b.png'></td><td><a><b>B</b>&nbsp;bank</a></td>"
    "<td>x<table><tr><td>inner</td></tr></table></td></TR>"
    "<tr><td><img><img src=x></td><td><a>No icon</a></td></tr>"
    "<tr><th><img src=x><a>No cell</a></th></tr>"
    "<tr><td><img src=1></td><td><a>Twice</a></td><td>first</td></tr></table>"
    "<table><tr><td><img src=x><a>Second table</a></td></tr></table>",
    None,
    "<p>No table <![ x]></p>",
    "<![foo bar]><table><tr><td><img src=m></td><td><a>Marked<![ x]></a></td></tr></table>",
    "<table><tr><td><img src=2></td><td><a>Twice</a><a>other</a></td><td></td></tr>"
    "<tr><td><img src=''></td><td><a></a> a<!-- c -->b </td></tr></table>",
]

WORKBOOKS = {
    "tools/a/t.xlsx": make_workbook(
        [*TOOL_HEADERS, "category"],
        [3, "Plotter", "icon", "home", "plots", "shot"],
        [9, "Mapper", "icon", "home", "maps", "shot"],
        [],
        [7.5, " padded ", "", None, "NA"],
        [None] * 6 + ["only a category"],
    ),
    "tools/b/t.xlsx": make_workbook(
        list(TOOL_HEADERS)[::-1], [None, "d", "h", "icon", "M", 9.0], [None] * 5 + [40]
    ),
    "tools/c/t.xlsx": make_workbook(["id", "url"], [1, "lacks headers"]),
    "tools/d/t.xlsx": make_workbook(list(TOOL_HEADERS), [1, "cut off"])[:200],
    "repositories/a/r.xlsx": make_workbook(
        ["repository_name", "id"],
        ["gene expression omnibus", 1],
        [f"New{NBSP}One", 1],
        [None, 2],
    ),
    "repositories/B/r.xlsx": make_workbook(
        ["repository_name"], ["NEW ONE"], ["Åland"], ["portal "]
    ),
    "repositories/c/r.xlsx": b"",
    "scripts/b/s.xlsx": make_workbook(
        ["id", "script_name"], [9, "same"], [9, "same"], [4]
    ),
    "scripts/a/s.xlsx": make_workbook(["script_url", "script_name"], ["u", "first"]),
    "scripts/_c/.s.xlsx": make_workbook(
        ["script_name"], ["a_x000D_b _x005F_x000D_ _xD83E__xDDEC_"]
    ),
}

TEXT_FILES = {
    **{
        f"analyses/a b+%20é/{name}-canned_analyses.txt": tsv(ANALYSIS_COLUMNS, *rows)
        for name, rows in SUBMITTED_FILES.items()
    },
    "analyses/b/extra.v2.txt": tsv(
        ["remark", *ANALYSIS_COLUMNS],
        ["fine", *_make_submission_row("GSE2", "mapper", '{"b": 1, "B": 2, "c": 3}')],
        ["N/A", *_make_submission_row("GSE2", "unknown", "{}")],
        [],
        ["short", "GSE2"],
        ending="\r\n",
    ),
    "analyses/_c/.y-canned_analyses.txt": tsv(
        ANALYSIS_COLUMNS, _make_submission_row("GSE8", "mapper", "{}")
    ),
    "analyses/b/part-00001-canned_analyses.txt": tsv(
        ["tool_name", "day"], ["mapper", "soon"]
    ),
    "analyses/b/empty.txt": "",
    "analyses/b/header.txt": "\t".join(ANALYSIS_COLUMNS),
    "analyses/b/lacking.txt": "tool_name\tMetadata\nmapper\t{}\n\t\n",
    "datasets/a/x-datasets.txt": tsv(
        DATASET_FILE.names,
        ["GSE1", "", "d", "u", "20.0"],
        ["NA", "a"],
        ["gse1", "t", "", "", "7.5"],
    ),
    "datasets/b/y-datasets.txt": tsv(
        ["dataset_title", "dataset_accession"],
        [SPECIAL_CHARS_TEXT, "GSE1"],
        ["b", ""],
        ["z", "GSE1"],
    ),
    "datasets/b/datasets.txt": tsv(
        ["dataset_accession"], ["GSE1"], ["NULL"], ["PQL-1"]
    ),
    "datasets/B/datasets.txt": tsv(
        DATASET_FILE.names, ["GSE1", SPECIAL_CHARS_TEXT, "d", "u", "x"]
    ),
    "featured/a/featured-analysis.txt": tsv(
        ["day", "canned_analysis_fk"],
        *[["2016-02-27", key] for key in ("1", "1.0", "404", "7.5")],
        ["2016-03-01", str(BIG_ID)],
        ["2017-02-30", "2"],
    ),
    "featured/a/featured-dataset.v2.txt": tsv(
        ["dataset_fk", "day"],
        ["1", "2017-12-31"],
        ["4", "2018-1-5"],
        ["soon", "2019-01-01"],
    ),
    "featured/a/featured-tool.txt": tsv(
        ["tool_fk", "start_day", "end_day"],
        ["NA", "2016-01-01", "2016-01-03"],
        ["2", "2016-02-27", "2016-03-02"],
        ["3", "2016-01-02", "2016-01-02"],
        ["3", "2016-01-05", "2016-01-02"],
    ),
    "processed/a/processed_datasets.txt": tsv(
        ["sample_count", "script_name"], ["12.0", "s"], ["12.0", "s"], ["many", ""]
    ),
}


def write_handmade_snapshot(folder):
    """Write the tables as Parquet files and return the folder's path."""
    timestamp = datetime(2017, 1, 1)
    tables = {
        "tool": TOOLS,
        "repository": REPOSITORIES,
        "term": TERMS,
        "dataset": DATASETS,
        "canned_analysis": ANALYSES,
        "canned_analysis_metadata": METADATA,
        "submission": _build_submissions(),
        "lookup_reply": [
            (reply_id, endpoint, key, timestamp.replace(day=day), body)
            for reply_id, (endpoint, key, day, body) in enumerate(LOOKUP_REPLIES)
        ],
        "portal_reply": [
            (reply_id, timestamp.replace(day=day), body)
            for reply_id, (day, body) in enumerate(PORTAL_REPLIES)
        ],
        "repository_page": list(enumerate(REPOSITORY_PAGES)),
        "workbook": [(path, timestamp, content) for path, content in WORKBOOKS.items()],
        "tsv_file": [
            (path, timestamp, content) for path, content in TEXT_FILES.items()
        ],
    }
    for name, rows in tables.items():
        schema = INPUT_TABLES.get(name) or CATALOG_TABLES[name]
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)
