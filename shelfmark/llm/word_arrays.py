"""Words and word windows of a run of texts as flat arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 2 * 1024 * 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about 2 MB of `text`, to bound working memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // _CHUNK_BYTES)) + 1
        for start, stop in pairwise([0, *cuts, batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


class EncodedWords(NamedTuple):
    """Text `i` consists of the `vocabulary` entries `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split at ASCII white space. Later steps then look at each distinct word only once."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(filled).dictionary_encode()
    bounds = lengths_to_offsets(filled)[pieces.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` of every pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def hash_strings(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine. No word may hold a space."""
    # Python splits one joined string far faster than Arrow converts many short ones.
    as_one = pa.ListArray.from_arrays([0, len(words)], words)
    joined = (
        pc.binary_join(as_one, pa.scalar(" ", words.type))[0].as_buffer().to_pybytes()
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, joined.split(b" ")), np.uint64, len(words)
    )


class WindowHashes(NamedTuple):
    """Text `i` has the window `hashes[bounds[i]:bounds[i + 1]]`, in order of their first word."""

    hashes: np.ndarray
    bounds: np.ndarray


def hash_windows(words: np.ndarray, bounds: np.ndarray, width: int) -> WindowHashes:
    """Hash each run of `width` word hashes. A shorter text is one window; an empty one has none."""
    lengths = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(lengths)) * width
    size = len(words) + len(lengths) * width
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = words
    hashes = np.zeros(size, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + size]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return WindowHashes(
        hashes[concat_ranges(starts, counts)].view(np.int64), lengths_to_offsets(counts)
    )


def hash_slices(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash these runs of word hashes, in a time that doesn't depend on their lengths."""
    powers = np.cumprod(np.full(len(words), _ODD_MULTIPLIER))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    inverse = np.uint64(pow(int(_ODD_MULTIPLIER), -1, 1 << 64))
    hashes = (sums[starts + lengths] - sums[starts]) * inverse ** starts.astype(
        np.uint64
    )
    return (hashes ^ hashes >> np.uint64(32)).view(np.int64)
