"""Executor-side helpers for listing directories and reading files through PyArrow filesystems."""

import gzip
import io
import re
import time
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

COMPRESSED_SUFFIX = ".gz"
# Spark and Hadoop marker, staging and checksum files, plus files that are still being written.
IGNORED_FILE_PATTERN = (
    r"(?s)_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|.*\._COPYING_|.*\.inprogress"
)

# A null size denotes a directory that has not been listed yet.
ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "piece": pa.int64(),
        "content": pa.binary(),
        "error": pa.string(),
    }
)

_SECONDS_PER_WALK = 1.0
_BATCH_BYTES = 8 * 1024 * 1024
_ROW_BYTES = 1024


def open_root(root: str) -> fs.FileSystem:
    """Return a filesystem rooted at the given Hadoop URI."""
    filesystem, base_path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", root), safe=":/@")
    )
    return fs.SubTreeFileSystem(base_path, filesystem)


def walk(system: fs.FileSystem, folders: Iterable[dict]) -> Iterator[dict]:
    """Recursively list the files under each folder's `path`.

    Once the time budget is spent, remaining subdirectories are yielded for other tasks to list.
    """
    deadline = time.monotonic() + _SECONDS_PER_WALK
    for folder in folders:
        pending = [folder["path"]]
        while pending:
            entries = system.get_file_info(
                fs.FileSelector(pending.pop(), allow_not_found=True)
            )
            for entry in entries:
                if re.fullmatch(IGNORED_FILE_PATTERN, entry.base_name):
                    continue
                if entry.is_file:
                    yield {
                        "path": entry.path,
                        "size": entry.size,
                        "modified": entry.mtime_ns,
                    }
                elif entry.type == fs.FileType.Directory:
                    pending.append(entry.path)
            if time.monotonic() >= deadline:
                yield from ({"path": path} for path in pending)
                break


def read_whole(
    system: fs.FileSystem, files: Iterable[dict], max_bytes: int
) -> Iterator[dict]:
    """Yield each file's `content`, or an `error` if its `size` exceeds `max_bytes`."""
    for file in files:
        if file["size"] > max_bytes:
            yield {"path": file["path"], "error": f"larger than {max_bytes} bytes"}
        else:
            with system.open_input_file(file["path"]) as stream:
                yield {"path": file["path"], "content": stream.read()}


def read_lines(
    system: fs.FileSystem, pieces: Iterable[dict], piece_bytes: int
) -> Iterator[dict]:
    """Yield the lines that start within each chunk. For a gzip file, yield all of its chunks."""
    for chunk in pieces:
        with io.BufferedReader(system.open_input_file(chunk["path"])) as stream:
            if chunk["path"].endswith(COMPRESSED_SUFFIX):
                yield from _read_gzip_chunks(
                    chunk["path"], gzip.open(stream), piece_bytes
                )
            elif content := _read_line_range(
                stream, chunk["piece"] * piece_bytes, piece_bytes
            ):
                yield {**chunk, "content": content}


def to_arrow_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of a few megabytes each."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        row_bytes = _ROW_BYTES + len(row.get("content", b""))
        if buffer and buffer_bytes + row_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
        buffer.append(row)
        buffer_bytes += row_bytes
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_line_range(stream: io.BufferedReader, start: int, length: int) -> bytes:
    if start:
        stream.seek(start - 1)
        length -= len(stream.readline(length + 1)) - 1
    return stream.read(length - 1) + stream.readline() if length > 0 else b""


def _read_gzip_chunks(
    path: str, stream: gzip.GzipFile, piece_bytes: int
) -> Iterator[dict]:
    chunk_index = 0
    try:
        while content := stream.read(piece_bytes) + stream.readline():
            yield {"path": path, "piece": chunk_index, "content": content}
            chunk_index += 1
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        yield {
            "path": path,
            "piece": chunk_index,
            "error": f"{type(error).__name__}: {error}",
        }
