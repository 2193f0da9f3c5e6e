"""Plain Python reference implementations that compute each job's expected output row by row."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests import plain_readers as read

GEO_REPOSITORY_NAME = "gene expression omnibus"
GEO_LANDING_URL = "https://www.ncbi.nlm.nih.gov/geo/query/acc.cgi?acc="
EUTILS_BASE_URL = "https://eutils.ncbi.nlm.nih.gov/entrez/eutils/"
LOAD_DATE = date(2017, 5, 22)
DATASET_TEXT_COLUMNS = ["dataset_title", "dataset_description", "dataset_landing_url"]
ANALYSIS_COLUMNS = [
    "dataset_accession",
    "tool_name",
    *[
        f"canned_analysis_{suffix}"
        for suffix in ("url", "title", "description", "preview_url")
    ],
    "metadata",
]
TOOL_HEADERS = {
    "tool_name": "name < 20 characters including spaces",
    "tool_icon_url": "icon_url",
    "tool_homepage_url": "url",
    "tool_description": "description < 80 charcaters including spaces",
    "tool_screenshot_url": "tool_screenshot_url",
}


def cells(row, columns):
    return tuple(row.get(name) for name in columns)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_metadata_terms(metadata):
    return {
        read.strip_non_ascii(key).lower(): value
        for key, value in read.parse_json_members(metadata) or []
    }


def loose(name):
    return name and name.lower().replace("\N{NO-BREAK SPACE}", " ")


class SnapshotTables:
    """Lazily loaded snapshot tables, each a list of dicts sorted by its first column."""

    def __init__(self, folder):
        self._folder = folder
        self._tables = {}

    def __getitem__(self, name):
        if name not in self._tables:
            table = pq.read_table(f"{self._folder}/{name}.parquet")
            self._tables[name] = table.sort_by(table.column_names[0]).to_pylist()
        return self._tables[name]

    def replacing(self, **tables):
        snapshot = SnapshotTables(self._folder)
        snapshot._tables = self._tables | tables
        return snapshot

    def values(self, table, column):
        return {row[column] for row in self[table]} - {None}

    def next_id(self, table):
        return max(self.values(table, "id"), default=0) + 1

    def files(self, table, pattern):
        parse = read.read_tsv if table == "tsv_file" else read.read_workbook
        matching_files = [
            file for file in self[table] if re.fullmatch(pattern, file["path"])
        ]
        return [(file["path"], *parse(file["content"])) for file in matching_files]

    def file_rows(self, table, pattern):
        return [row for _, _, rows in self.files(table, pattern) for row in rows]

    @cached_property
    def tool_names(self):
        return {name.lower() for name in self.values("tool", "tool_name")}

    def problem(self, rows):
        if any(row["tool_name"].lower() not in self.tool_names for row in rows):
            return "unknown_tool"
        if any(read.parse_json_members(row["metadata"]) is None for row in rows):
            return "bad_metadata"
        return None

    @cached_property
    def accepted(self):
        complete_rows = [row for row in self["submission"] if None not in row.values()]
        rows_by_file = group_by(complete_rows, lambda row: row["source_file"])
        valid_files = {
            name for name, rows in rows_by_file.items() if not self.problem(rows)
        }
        return [row for row in complete_rows if row["source_file"] in valid_files]

    @cached_property
    def latest(self):
        replies = sorted(self["lookup_reply"], key=lambda reply: reply["fetched_at"])
        return {
            (reply["endpoint"], reply["request_key"]): reply["body"]
            for reply in replies
        }

    def look_up(self, accession):
        record_id = read.first_id(self.latest.get(("search", accession)))
        return record_id, read.named_items(self.latest.get(("summary", record_id)))

    def annotation(self, accession):
        """Return the title, summary and landing URL, or None if the lookup fails."""
        items = self.look_up(accession)[1]
        if accession[:3] not in ("GSE", "GDS") or items is None:
            return None
        if ("title", None) in items or ("summary", None) in items:
            return None
        texts = cells(dict(items), ["title", "summary"])
        return (
            *[t and read.strip_non_ascii(t).replace('"', "'") for t in texts],
            GEO_LANDING_URL + accession,
        )

    def portal_records(self, order_by):
        for reply in sorted(self["portal_reply"], key=lambda reply: reply[order_by]):
            try:
                records = json.loads(reply["body"])["results"]["documents"]
            except (TypeError, ValueError, KeyError):
                continue
            for record in (
                element if isinstance(element, dict) else {} for element in records
            ):
                texts = [
                    record.get(f, "-")
                    for f in ("datasetname", "description", "ldplink")
                ]
                yield reply, record, tuple(texts)


def _tool_rows(tables):
    for _, header, rows in tables.files("workbook", "tools/.*"):
        if {"id", *TOOL_HEADERS.values()} <= set(header):
            yield from [
                (read.whole(r["id"]), *cells(r, TOOL_HEADERS.values())) for r in rows
            ]


def load_tools(tables):
    return [(*row, LOAD_DATE) for row in _tool_rows(tables)]


def tool_reload_changes(tables):
    new_tools = {row[0]: row[1:] for row in _tool_rows(tables) if row[0] is not None}
    old_tools = {row["id"]: cells(row, TOOL_HEADERS) for row in tables["tool"]}
    usage_counts = Counter(row["tool_fk"] for row in tables["canned_analysis"])
    for tool_id in new_tools.keys() | old_tools.keys():
        if tool_id not in old_tools:
            yield tool_id, "added", None, None, new_tools[tool_id][0], usage_counts[
                tool_id
            ]
        elif tool_id not in new_tools:
            yield tool_id, "removed", None, old_tools[tool_id][0], None, usage_counts[
                tool_id
            ]
        elif changed_columns := [
            n
            for i, n in enumerate(TOOL_HEADERS)
            if old_tools[tool_id][i] != new_tools[tool_id][i]
        ]:
            yield tool_id, "changed", ", ".join(changed_columns), old_tools[tool_id][
                0
            ], new_tools[tool_id][0], usage_counts[tool_id]


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def suggest_tool_names(tables):
    rows_with_tool = [
        row for row in tables["submission"] if row["tool_name"] is not None
    ]
    tools = [
        cells(t, ["id", "tool_name"])
        for t in tables["tool"]
        if t["tool_name"] is not None
    ]
    for name, rows in group_by(
        rows_with_tool, lambda row: row["tool_name"].lower()
    ).items():
        if name not in tables.tool_names:
            distance, *closest_tool = min(
                (edit_distance(name, tool[1].lower()), *tool) for tool in tools
            )
            file_count = len({row["source_file"] for row in rows})
            yield name, len(rows), file_count, *(
                [*closest_tool, distance] if distance <= 2 else [None] * 3
            )


def load_repositories(tables):
    columns = [
        f"repository_{suffix}"
        for suffix in ("name", "description", "homepage_url", "icon_url")
    ]
    rows = tables.file_rows("workbook", "repositories/.*")
    return [
        (read.whole(row.get("id")), *cells(row, columns), LOAD_DATE) for row in rows
    ]


def register_repositories(tables):
    names = [
        row.get("repository_name")
        for row in tables.file_rows("workbook", "repositories/.*")
    ]
    existing = group_by(tables["repository"], lambda row: loose(row["repository_name"]))
    next_id = tables.next_id("repository")
    for key, spellings in sorted(group_by(filter(None, names), loose).items()):
        if key in existing:
            yield key, existing[key][0]["id"], existing[key][0][
                "repository_name"
            ], False
        else:
            yield key, next_id, spellings[0], True
            next_id += 1


def load_scripts(tables):
    columns = [
        f"script_{suffix}" for suffix in ("name", "language", "url", "description")
    ]
    rows = tables.file_rows("workbook", "scripts/.*")
    return [(script_id, *cells(row, columns)) for script_id, row in enumerate(rows, 1)]


def scan_listing_rows(tables):
    for page in tables["repository_page"]:
        for position, row in enumerate(read.parse_listing_rows(page["html"]), 1):
            reason = (
                ["no_link", "no_icon", "no_cell"][row.index(None)]
                if None in row
                else None
            )
            yield page["page_id"], position, *row, reason


def build_repositories(tables):
    latest_by_name = {
        row[2]: row[3:5] for row in scan_listing_rows(tables) if row[5] is None
    }
    for repository_id, (name, (icon, description)) in enumerate(
        sorted(latest_by_name.items()), 1
    ):
        yield repository_id, name, description, "", icon.replace(
            "./", "https://datamed.org/"
        )


def _dataset_rows(tables, pattern):
    for row in tables.file_rows("tsv_file", pattern):
        texts = cells(row, ["dataset_accession", *DATASET_TEXT_COLUMNS])
        yield *texts, read.whole(row.get("repository_fk"))


def merge_datasets(tables):
    rows = _dataset_rows(tables, r"datasets/.*-datasets\.txt")
    return [group[0] for group in group_by(rows, lambda row: row[0]).values()]


def dataset_source_conflicts(tables):
    rows = _dataset_rows(tables, r"datasets/.*-datasets\.txt")
    for accession, group in group_by(rows, lambda row: row[0]).items():
        for index, field in enumerate(DATASET_TEXT_COLUMNS, 1):
            first_value = group[0][index]
            conflicts = [row[index] for row in group if row[index] != first_value]
            if conflicts and accession is not None:
                alternative = next(filter(None, conflicts), None)
                yield accession, field, len(set(conflicts)) + 1, first_value, len(
                    conflicts
                ), alternative


def load_datasets(tables):
    rows = _dataset_rows(tables, r"datasets/(.*/)?datasets\.txt")
    return [(dataset_id, *row, LOAD_DATE) for dataset_id, row in enumerate(rows, 1)]


def rekey_after_reload(tables):
    new_ids = {
        row[1]: row[0] for row in reversed(load_datasets(tables)) if row[1] is not None
    }
    accessions = {row["id"]: row["dataset_accession"] for row in tables["dataset"]}
    for analysis in tables["canned_analysis"]:
        old_id = analysis["dataset_fk"]
        new_id = new_ids.get(accessions.get(old_id))
        status = "rekeyed" if new_id else "lost" if old_id in accessions else "orphan"
        yield analysis["id"], old_id, new_id, status


def summary_items(tables):
    for reply in tables["lookup_reply"]:
        if reply["endpoint"] == "summary":
            for position, item in enumerate(read.named_items(reply["body"]) or [], 1):
                yield reply["reply_id"], position, reply["request_key"], *item


def archive_lookup_health(tables):
    groups = group_by(
        tables["lookup_reply"], lambda r: (r["fetched_at"].date(), r["endpoint"])
    )
    for (day, endpoint), replies in groups.items():
        bodies = [reply["body"] for reply in replies if reply["body"] is not None]
        parsed = list(
            map(read.first_id if endpoint == "search" else read.named_items, bodies)
        )
        yield day, endpoint, len(replies), len(replies) - len(bodies), parsed.count(
            None
        )


def annotate_accessions(tables):
    for accession in tables.values("submission", "dataset_accession"):
        repository = GEO_REPOSITORY_NAME if accession[:3] in ("GSE", "GDS") else ""
        yield accession, *(tables.annotation(accession) or [""] * 3), repository


def annotate_accessions_strict(tables):
    for accession in tables.values("submission", "dataset_accession"):
        record_id, items = tables.look_up(accession)
        if items is None:
            yield accession, *[None] * 6, "summary" if record_id else "search"
        else:
            texts = cells(dict(items), ["title", "summary", "taxon", "gdsType"])
            yield accession, *texts, GEO_LANDING_URL + accession, GEO_REPOSITORY_NAME, None


def stream_annotations(tables):
    for endpoint, accession in tables.latest:
        if endpoint == "search":
            record_id, items = tables.look_up(accession)
            yield accession, record_id, *cells(dict(items or []), ["title", "summary"])


def fetch_missing_accessions(tables):
    known_accessions = tables.values("dataset", "dataset_accession")
    for accession in (
        tables.values("submission", "dataset_accession") - known_accessions
    ):
        if accession[:3] in ("GSE", "GDS"):
            search_body = tables.latest.get(("search", accession))
            record_id = read.first_id(search_body)
            summary_body = tables.latest.get(("summary", record_id))
            statuses = ["search_failed", "no_id", "summary_failed", "fetched"]
            yield (
                accession,
                f"{EUTILS_BASE_URL}esearch.fcgi?db=gds&term={accession}%5BAccession%20ID%5D",
                record_id,
                record_id and f"{EUTILS_BASE_URL}esummary.fcgi?db=gds&id={record_id}",
                summary_body,
                statuses[[search_body, record_id, summary_body, None].index(None)],
            )


def datasets_from_analyses(tables):
    rows = sorted(tables["submission"], key=lambda row: row["source_file"])
    distinct_pairs = dict.fromkeys(
        cells(row, ["source_file", "dataset_accession"]) for row in rows
    )
    for file, accession in distinct_pairs:
        if accession is not None:
            texts = tables.annotation(accession) or [None] * 3
            yield file, accession, *[text or None for text in texts], 20


def build_dataset_table(tables):
    rows = [row[1:] for row in datasets_from_analyses(tables)]
    rows += [
        (r.get("datasetid", "-"), *t, 27)
        for _, r, t in tables.portal_records("reply_id")
    ]
    normalized_rows = [
        [None if cell in read.NULL_TOKENS else cell for cell in row] for row in rows
    ]
    groups = group_by(normalized_rows, lambda row: row[0]).values()
    return [
        (dataset_id, *group[0], LOAD_DATE) for dataset_id, group in enumerate(groups, 1)
    ]


def stream_portal_datasets(tables):
    records_by_accession = group_by(
        tables.portal_records("fetched_at"), lambda entry: entry[1].get("datasetid")
    )
    for accession, records in records_by_accession.items():
        if accession:
            fetch_dates = [reply["fetched_at"].date() for reply, _, _ in records]
            yield accession, *records[-1][2], min(fetch_dates), max(fetch_dates), len(
                records
            )


def upsert_portal_datasets(tables):
    latest = {row[0]: row[1:4] for row in stream_portal_datasets(tables)}
    for row in tables["dataset"]:
        texts = latest.get(row["dataset_accession"], cells(row, DATASET_TEXT_COLUMNS))
        action = "unchanged" if texts == cells(row, DATASET_TEXT_COLUMNS) else "updated"
        yield row["id"], row["dataset_accession"], *texts, row["repository_fk"], row[
            "date"
        ], action
    new_accessions = sorted(
        latest.keys() - tables.values("dataset", "dataset_accession")
    )
    for dataset_id, accession in enumerate(new_accessions, tables.next_id("dataset")):
        yield dataset_id, accession, *latest[accession], 27, LOAD_DATE, "inserted"


def backfill_annotations(tables):
    for row in tables["dataset"]:
        texts = not row["dataset_title"] and tables.annotation(
            row["dataset_accession"] or ""
        )
        if texts and texts[0] is not None:
            yield row["id"], row["dataset_accession"], *texts


def ensure_datasets(tables):
    geo_repository_ids = [
        row["id"]
        for row in tables["repository"]
        if loose(row["repository_name"]) == GEO_REPOSITORY_NAME
    ]
    referenced_accessions = {row["dataset_accession"] for row in tables.accepted}
    new_accessions = sorted(
        referenced_accessions - tables.values("dataset", "dataset_accession")
    )
    for dataset_id, accession in enumerate(new_accessions, tables.next_id("dataset")):
        repository_fk = (
            min(geo_repository_ids, default=None)
            if accession[:3] in ("GSE", "GDS")
            else None
        )
        yield dataset_id, accession, *(
            tables.annotation(accession) or [""] * 3
        ), repository_fk


def ingest_with_fetch(tables):
    columns = ["id", "dataset_accession", *DATASET_TEXT_COLUMNS, "repository_fk"]
    existing_rows = [cells(row, columns) for row in reversed(tables["dataset"])]
    datasets = {row[1]: (*row, "known") for row in existing_rows}
    for row in ensure_datasets(tables):
        outcome = "annotated" if row[4] else "failed"
        datasets[row[1]] = *row, (
            outcome if row[1][:3] in ("GSE", "GDS") else "not_archive"
        )
    for analysis_id, row in enumerate(
        tables.accepted, tables.next_id("canned_analysis")
    ):
        dataset = datasets[row["dataset_accession"]]
        yield row["row_id"], analysis_id, *dataset, len(
            parse_metadata_terms(row["metadata"])
        )


def resync_archive_datasets(tables):
    existing = group_by(tables["dataset"], lambda row: row["dataset_accession"])
    for accession in tables.values("submission", "dataset_accession") | (
        existing.keys() - {None}
    ):
        if accession[:3] in ("GSE", "GDS"):
            texts = [
                text or None for text in tables.annotation(accession) or [None] * 3
            ]
            updates = {
                name: text
                for name, text in zip(DATASET_TEXT_COLUMNS, texts, strict=True)
                if text
            }
            updated_count = sum(row | updates != row for row in existing[accession])
            yield accession, bool(updates), *texts, len(
                existing[accession]
            ), updated_count


def get_accepted_file_rows(tables):
    loaded_paths = {
        path for path, status, *_ in ingest_analysis_files(tables) if status == "loaded"
    }
    for path, row_no, *values in ingest_new_files(tables):
        if path in loaded_paths:
            row = dict(zip(ANALYSIS_COLUMNS, values, strict=True))
            yield {"source_file": path, "row_id": row_no, **row}


def build_expected_tables(tables):
    """Return the expected tables of a catalog built from raw files, excluding random calendars."""
    base_tables = {
        "tool": load_tools(tables),
        "repository": load_repositories(tables),
        "dataset": load_datasets(tables),
        "script": load_scripts(tables),
        "processed_dataset": list(load_processed_datasets(tables)),
    }

    def build_lookup_rows(table, name):
        rows = sorted(
            (row for row in base_tables[table] if row[0] is not None),
            key=lambda row: row[0],
        )
        return [{"id": row[0], name: row[1]} for row in rows]

    snapshot = tables.replacing(
        tool=build_lookup_rows("tool", "tool_name"),
        repository=build_lookup_rows("repository", "repository_name"),
        dataset=build_lookup_rows("dataset", "dataset_accession"),
        term=[],
        canned_analysis=[],
    )
    snapshot = snapshot.replacing(submission=list(get_accepted_file_rows(snapshot)))
    tool_ids = {
        (tool["tool_name"] or "").lower(): tool["id"] for tool in snapshot["tool"][::-1]
    }
    terms = sorted(
        {
            name
            for row in snapshot.accepted
            for name in parse_metadata_terms(row["metadata"])
        }
    )
    return base_tables | {
        "dataset": base_tables["dataset"]
        + [(*row, None) for row in ensure_datasets(snapshot)],
        "term": [(term_id, name, "") for term_id, name in enumerate(terms, 1)],
        "canned_analysis": [
            (
                *keys[1:3],
                tool_ids[row["tool_name"].lower()],
                *cells(row, ANALYSIS_COLUMNS[2:6]),
            )
            for keys, row in zip(
                ingest_with_fetch(snapshot), snapshot.accepted, strict=True
            )
        ],
        "canned_analysis_metadata": list(normalize_metadata(snapshot)),
    }


def normalize_metadata(tables):
    named_terms = [
        term for term in reversed(tables["term"]) if term["term_name"] is not None
    ]
    term_ids = {term["term_name"].lower(): term["id"] for term in named_terms}
    parsed_metadata = [parse_metadata_terms(row["metadata"]) for row in tables.accepted]
    new_terms = sorted(
        {name for terms in parsed_metadata for name in terms} - term_ids.keys()
    )
    term_ids |= {
        name: term_id for term_id, name in enumerate(new_terms, tables.next_id("term"))
    }
    for analysis_id, terms in enumerate(
        parsed_metadata, tables.next_id("canned_analysis")
    ):
        for name, value in terms.items():
            yield analysis_id, term_ids[name], read.strip_non_ascii(
                read.to_json_text(value)
            )


def explode_metadata(tables):
    for row in tables["submission"]:
        for key, value in dict(read.parse_json_members(row["metadata"]) or []).items():
            yield row["row_id"], key, read.get_json_type(value), read.to_json_text(
                value
            )


def ascii_loss_report(tables):
    entries = [
        e
        for row in tables["submission"]
        for e in parse_metadata_terms(row["metadata"]).items()
    ]
    non_ascii_counts = Counter(
        (k, v) for k, v in entries if isinstance(v, str) and not v.isascii()
    )
    for (name, value), count in non_ascii_counts.items():
        yield name, value, read.strip_non_ascii(value), len(value) - len(
            read.strip_non_ascii(value)
        ), count


def scan_analysis_files(tables):
    for path, _, rows in tables.files("tsv_file", "analyses/.*"):
        stem = path.split("/")[-1].rsplit(".", 1)[0]
        for row_no, row in enumerate(rows, 1):
            yield path, row_no, stem, *cells(row, [*ANALYSIS_COLUMNS, "remark"])


def validate_analysis_files(tables):
    for path, header, rows in tables.files("tsv_file", "analyses/.*"):
        missing_columns = [name for name in ANALYSIS_COLUMNS if name not in header]
        incomplete_rows = [row for row in rows if None in row.values()]
        null_columns = [
            {name for name in row if row[name] is None} for row in incomplete_rows
        ]
        extra_only_count = sum(
            columns.isdisjoint(ANALYSIS_COLUMNS) for columns in null_columns
        )
        column_lists = ", ".join(missing_columns), ", ".join(header)
        yield path, not missing_columns, *column_lists, len(rows), len(
            null_columns
        ), extra_only_count


def ingest_new_files(tables):
    for path, header, rows in tables.files("tsv_file", "analyses/.*"):
        for row_no, row in enumerate(rows, 1):
            if set(ANALYSIS_COLUMNS) <= set(header) and None not in row.values():
                yield path, row_no, *cells(row, ANALYSIS_COLUMNS)


def ingest_analysis_files(tables):
    for path, header, rows in tables.files("tsv_file", "analyses/.*"):
        complete_rows = [row for row in rows if None not in row.values()]
        if not set(ANALYSIS_COLUMNS) <= set(header):
            yield path, "missing_columns", len(rows), 0, 0
        elif rejection_reason := tables.problem(complete_rows):
            yield path, rejection_reason, len(rows), 0, 0
        else:
            entry_count = sum(
                len(parse_metadata_terms(row["metadata"])) for row in complete_rows
            )
            yield path, "loaded", len(rows), len(complete_rows), entry_count


def load_processed_datasets(tables):
    for row in tables.file_rows("tsv_file", "processed/.*"):
        texts = cells(row, ["dataset_accession", "script_name", "processed_url"])
        yield *texts, read.whole(row.get("sample_count"))


def load_featured(tables):
    for path, _, rows in tables.files("tsv_file", "featured/.*"):
        for row in rows:
            yield (
                path.split("/")[-1].split(".")[0].replace("-", "_"),
                *map(
                    read.whole,
                    cells(row, ["canned_analysis_fk", "dataset_fk", "tool_fk"]),
                ),
                *map(read.day, cells(row, ["day", "start_day", "end_day"])),
            )


def unreadable_cells(tables):
    for path, _, rows in tables.files("tsv_file", "(datasets|featured|processed)/.*"):
        for row_no, row in enumerate(rows, 1):
            for name, text in row.items():
                parsers = {"fk": read.whole, "count": read.whole, "day": read.day}
                if text and parsers.get(name.split("_")[-1], str)(text) is None:
                    yield path, row_no, name, text


def date_range(start, count):
    return [start + timedelta(days=offset) for offset in range(count)]


def featured_tool_days(tables):
    for path, _, rows in tables.files(
        "tsv_file", r"featured/(.*/)?featured-tool\.[^/]*"
    ):
        for row_no, row in enumerate(rows, 1):
            tool_fk = read.whole(row.get("tool_fk"))
            start, end = map(read.day, cells(row, ["start_day", "end_day"]))
            if None not in (tool_fk, start, end):
                yield from [
                    (path, row_no, d, tool_fk)
                    for d in date_range(start, (end - start).days)
                ]


def get_calendar_entries(tables, calendar):
    fk_index = {"analysis": 1, "dataset": 2}[calendar]
    rows = [row for row in load_featured(tables) if row[0] == f"featured_{calendar}"]
    return [
        (row[4], row[fk_index]) for row in rows if None not in (row[4], row[fk_index])
    ]


def audit_featured_days(tables):
    for calendar, table in (("analysis", "canned_analysis"), ("dataset", "dataset")):
        ids = tables.values(table, "id")
        by_day = group_by(
            get_calendar_entries(tables, calendar), lambda entry: entry[0]
        )
        for day in (
            date_range(min(by_day), (max(by_day) - min(by_day)).days + 1)
            if by_day
            else []
        ):
            keys = {key for _, key in by_day[day]}
            status = ["gap", "single", "clash"][min(len(keys), 2)]
            yield calendar, day, len(by_day[day]), len(keys), len(keys - ids), status


def breadth_first_search(start, memberships):
    """Return (node, distance, parent) for each node reachable from `start`.

    `memberships` holds (node, group) pairs; nodes in the same group are adjacent.
    """
    neighbours = defaultdict(set)
    for group in group_by(memberships, lambda membership: membership[1]).values():
        for node, _ in group:
            neighbours[node] |= {neighbour for neighbour, _ in group}
    visited, frontier = {start: (0, None)}, [start]
    while frontier:
        next_frontier = []
        for node in sorted(frontier):
            for neighbour in neighbours[node] - visited.keys():
                visited[neighbour] = visited[node][0] + 1, node
                next_frontier.append(neighbour)
        frontier = next_frontier
    return [
        (node, *distance_and_parent) for node, distance_and_parent in visited.items()
    ]


def related_dataset_hops(tables):
    rows = [
        cells(row, ["dataset_fk", "canned_analysis_url"])
        for row in tables["canned_analysis"]
    ]
    counts = Counter(dataset for dataset, _ in rows if dataset is not None)
    start = min(counts, key=lambda dataset: (-counts[dataset], dataset))
    return breadth_first_search(
        start, {row for row in rows if row[0] is not None and row[1]}
    )


def page_rank(edges, iterations=20):
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in adjacent_nodes)
            for node, adjacent_nodes in neighbours.items()
        }
    return {(*node, len(neighbours[node])): score for node, score in scores.items()}


def rank_datasets_and_tools(tables):
    pairs = {cells(row, ["dataset_fk", "tool_fk"]) for row in tables["canned_analysis"]}
    return page_rank(
        (("dataset", p[0]), ("tool", p[1])) for p in pairs if None not in p
    )
