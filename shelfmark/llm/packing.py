"""Pack token IDs into fixed-length sequences using best-fit decreasing (Ding et al., ICML 2024).

Unlike concatenate-and-chunk, this splits a document only if it exceeds the sequence length. Each
task packs its own partition in pools of bounded size. No shuffle is needed, and the input order is
preserved across pools.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.llm.documents import select_texts_for_udf
from shelfmark.llm.tokenizing import Tokenizer, Vocabulary

_SEQUENCE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "sequence": pa.int64(),
        "id_bytes": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_rows": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)
_TOKENS_PER_BATCH = 1 << 19
# Per-segment overhead counted toward the pool size, so many tiny documents can't exhaust memory.
_SEGMENT_OVERHEAD_TOKENS = 64


class _Segment(NamedTuple):
    doc_id: int | None
    doc_row: int
    offset: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize each `text`, append the end token, and pack the IDs into sequences of `length`.

    Returns one row per `shard` and `sequence`. `input_ids` and `position_ids` each hold `length`
    unsigned little-endian integers of `id_bytes` bytes. Segment `i` spans `cu_seqlens[i]` to
    `cu_seqlens[i + 1]`, and positions restart at 0 for each segment. The rest of the sequence is
    padded with end tokens at position 0. Segment `i` starts at token `doc_offsets[i]` of document
    `doc_ids[i]`, which was input row `doc_rows[i]` of the shard. This allows every document to be
    reconstructed, even if document IDs are null or duplicated.

    Null or empty text produces only the end token. Duplicate rows are all packed, and segments of
    equal length are packed in input order. Other columns are ignored, and empty input produces
    empty output.
    """
    if length < 1:
        raise ValueError("A row must hold at least one token.")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        [vocabulary.suffix, vocabulary.content]
    )
    end_token = vocabulary.end_token

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            packer = _SequencePacker(
                Vocabulary(*broadcast_vocab.value, end_token).load(),
                length,
                pool_tokens,
            )
            yield from packer.pack(chain([first_batch], batches))

    texts = select_texts_for_udf(docs, F.col("doc_id").cast("long"))
    return texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of item indices, placing items longest first into the tightest bin that fits."""
    bins: list[list[int]] = []
    capacity_tree = _CapacitySegmentTree(capacity)
    for item_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        remaining, bin_index = capacity_tree.take(lengths[item_index]) or (
            capacity,
            len(bins),
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item_index)
        if remaining > lengths[item_index]:
            capacity_tree.put(remaining - lengths[item_index], bin_index)
    return bins


class _CapacitySegmentTree:
    """Segment tree over remaining bin capacity. Each node stores the maximum in its range.

    There is one leaf per capacity value rather than per bin, so a search is O(log(capacity)).
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, remaining: int, bin_index: int) -> None:
        self._bins.setdefault(remaining, []).append(bin_index)
        self._set(remaining, remaining)

    def take(self, required: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin and return (remaining capacity, index), or None if none fits."""
        if self._most[1] < required:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < required)
        remaining = node - self._leaves
        bin_index = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return remaining, bin_index

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        self._most[node] = value
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


class _SequencePacker:
    def __init__(self, tokenizer: Tokenizer, length: int, pool_tokens: int) -> None:
        self._tokenizer = tokenizer
        self._length = length
        self._pool_tokens = pool_tokens
        self._type = np.dtype(
            "<u2" if max(tokenizer.size, length) <= 1 << 16 else "<u4"
        )
        self._positions = np.arange(length).astype(self._type)
        self._shard = TaskContext.get().partitionId()
        self._sequence_numbers = count()

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, token_count = [], 0
        for segment in self._segments(batches):
            pool.append(segment)
            token_count += len(segment.ids) + _SEGMENT_OVERHEAD_TOKENS
            if token_count >= self._pool_tokens:
                yield from self._pack_pool(pool)
                pool, token_count = [], 0
        yield from self._pack_pool(pool)

    def _segments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_Segment]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for doc_row, (doc_id, text) in enumerate(rows):
            encoded = self._tokenizer.encode(text.as_py())
            token_ids = np.full(len(encoded) + 1, self._tokenizer.end_id, self._type)
            token_ids[:-1] = encoded
            for offset in range(0, len(token_ids), self._length):
                yield _Segment(
                    doc_id.as_py(),
                    doc_row,
                    offset,
                    token_ids[offset : offset + self._length],
                )

    def _pack_pool(self, pool: list[_Segment]) -> Iterator[pa.RecordBatch]:
        # Bins are created longest item first. Sort by input index to avoid length bias in training order.
        bins = sorted(
            best_fit_decreasing([len(segment.ids) for segment in pool], self._length)
        )
        batch_size = max(1, _TOKENS_PER_BATCH // self._length)
        for start in range(0, len(bins), batch_size):
            rows = [
                self._row([pool[i] for i in indices])
                for indices in bins[start : start + batch_size]
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    def _row(self, segments: list[_Segment]) -> dict:
        input_ids = np.full(self._length, self._tokenizer.end_id, self._type)
        position_ids = np.zeros(self._length, self._type)
        cu_seqlens = [0, *accumulate(len(segment.ids) for segment in segments)]
        for segment, (start, end) in zip(segments, pairwise(cu_seqlens), strict=True):
            input_ids[start:end] = segment.ids
            position_ids[start:end] = self._positions[: end - start]
        return {
            "shard": self._shard,
            "sequence": next(self._sequence_numbers),
            "id_bytes": self._type.itemsize,
            "input_ids": input_ids.tobytes(),
            "position_ids": position_ids.tobytes(),
            "cu_seqlens": cu_seqlens,
            "doc_ids": [segment.doc_id for segment in segments],
            "doc_rows": [segment.doc_row for segment in segments],
            "doc_offsets": [segment.offset for segment in segments],
        }
