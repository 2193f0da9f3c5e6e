"""Column expressions for arrays of spans (`kind`, `start`, `end`) with zero-based code point offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import bind_once

_BLOCK_SIZE = 1024


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind, as a column named `n_<kind>`."""
    return (
        F.size(F.filter(spans, lambda s: s["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def redact(text: Column, spans: Column, mask: str = "█") -> Column:
    """Replace each character covered by a span with `mask`, preserving all offsets."""

    def apply_mask(blocks: Column) -> Column:
        def render_segment(bounds: Column) -> Column:
            visible_start, mask_start, end = (bounds[str(i)] for i in range(3))
            mask_start = F.greatest(visible_start, mask_start)
            return F.concat(
                _slice_blocks(blocks, visible_start, mask_start),
                F.repeat(F.lit(mask), end - mask_start),
            )

        # With starts and ends sorted independently, text is visible only from an end to the next start.
        starts, ends = (
            F.array_append(F.sort_array(spans[field]), F.length(text))
            for field in ("start", "end")
        )
        bounds = F.arrays_zip(
            F.array_prepend(F.sort_array(spans["end"]), 0), starts, ends
        )
        return F.array_join(F.transform(bounds, render_segment), "")

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    return F.when(F.size(spans) == 0, text).otherwise(bind_once(blocks, apply_mask))


def _slice_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return a substring of text split into blocks. A plain `substr` would scan from the beginning."""
    first_block = F.floor(start / _BLOCK_SIZE).cast("int")
    covering_blocks = F.slice(
        blocks, first_block + 1, F.ceil(end / _BLOCK_SIZE).cast("int") - first_block
    )
    return F.array_join(covering_blocks, "").substr(
        start % _BLOCK_SIZE + 1, end - start
    )
