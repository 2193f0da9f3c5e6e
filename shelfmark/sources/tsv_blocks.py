"""Parse large TSV files in parallel, with support for multiline quoted cells.

Whether a chunk starts inside a quoted cell depends on all preceding chunks. Each chunk is therefore
parsed for both cases, one summary row per chunk is used to resolve which applies, and records that
span chunks are reassembled. The grammar is the same one used for whole files.

The quote state is 0 outside quotes and 1 inside. Pairs of results are indexed by the chunk's
starting state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.evaluation import evaluate_once
from shelfmark.functions.tab_separated import split_cells, split_records, strip_bom
from shelfmark.operators.joins import lookup
from shelfmark.operators.selection import union_by_name
from shelfmark.runtime import materialize, materialize_and_measure


def parse_chunked_records(files_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Parse file chunks into `path`, `header`, `row_no`, `record` and `error` columns.

    A corrupt file yields only its header row.
    """
    chunk_states = materialize_and_measure(_resolve_chunk_states(chunks_df))
    valid_states_df = chunk_states.join_side.where(F.col("error").isNull()).drop(
        "error"
    )
    records_df = materialize(
        _explode_records(lookup(chunks_df, valid_states_df, ["path", "piece"], "inner"))
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("piece", "record")))[
        "record"
    ]
    grouped_fragments = records_df.where("is_part").groupBy("path", "row_no")
    reassembled_df = grouped_fragments.agg(
        F.array_join(sorted_fragments, "").alias("record")
    )
    complete_df = reassembled_df.union(
        records_df.where(~F.col("is_part")).select(reassembled_df.columns)
    )

    errors_df = chunk_states.rows.select("path", "error").distinct()
    header_records_df = complete_df.where(F.col("row_no") == 0)
    header = F.coalesce(split_cells(F.col("record")), F.array()).alias("header")
    file_info_df = files_df.join(errors_df, "path", "left").join(
        header_records_df, "path", "left"
    )
    headers = materialize_and_measure(file_info_df.select("path", header, "error"))
    data_df = lookup(complete_df.where(F.col("row_no") > 0), headers.join_side, "path")
    return union_by_name([headers.rows.withColumn("row_no", F.lit(0)), data_df])


def _split_records(state: Column) -> Column:
    """Split a chunk into records, prepending an opening quote if it starts inside quotes."""
    text = F.col("content").cast("string")
    text = F.when(F.col("piece") == 0, strip_bom(text)).otherwise(text)
    return split_records(F.concat(F.repeat(F.lit('"'), state), text))


def _ends_inside_quotes(record: Column) -> Column:
    """Check whether a record ends inside a quoted cell.

    Chunks end on line boundaries, and a record keeps its trailing newline only inside quotes.
    """
    return F.coalesce(record.endswith("\n"), F.lit(False))


def _resolve_chunk_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's starting `state`, `records_before` offset and file-level `error`.

    A chunk preserves the quote state, flips it, or resets it to a constant. The starting state is
    therefore the value of the last reset, toggled once for each flip since.
    """

    def summarize_records(records: Column) -> Column:
        end_state = _ends_inside_quotes(F.try_element_at(records, F.lit(-1))).cast(
            "int"
        )
        return F.struct(F.size(records).alias("count"), end_state.alias("end_state"))

    summaries = F.transform(
        F.transform(F.lit([0, 1]), _split_records), summarize_records
    )
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end_if_unquoted, end_if_quoted = (
        F.col("cases.end_state")[state] for state in (0, 1)
    )
    flips, state = F.col("flips"), F.col("state")
    reset = F.when(end_if_unquoted == end_if_quoted, end_if_unquoted - flips)
    last_reset = F.coalesce(
        F.last(reset, ignorenulls=True).over(preceding_window), F.lit(0)
    )
    records_before = F.sum(F.get("cases.count", state) - state).over(preceding_window)
    return (
        chunks_df.select(
            "path", "piece", "error", evaluate_once(summaries).alias("cases")
        )
        .withColumn(
            "flips", F.count_if(end_if_unquoted > end_if_quoted).over(preceding_window)
        )
        .withColumn("state", ((last_reset + flips) % 2).cast("int"))
        .select(
            "path",
            "piece",
            "state",
            F.coalesce(records_before, F.lit(0)).alias("records_before"),
            F.max("error").over(file_window).alias("error"),
        )
    )


def _explode_records(chunks_df: DataFrame) -> DataFrame:
    state, record = F.col("state"), F.col("record")
    is_continuation = F.col("index") < state
    return chunks_df.select(
        "*", F.posexplode(_split_records(state)).alias("index", "record")
    ).select(
        "path",
        "piece",
        (F.col("records_before") + F.col("index") - state).cast("int").alias("row_no"),
        F.when(is_continuation, F.substr(record, F.lit(2)))
        .otherwise(record)
        .alias("record"),
        (is_continuation | _ends_inside_quotes(record)).alias("is_part"),
    )
