"""Round-trip tests for sequence packing: pack token IDs, then unpack and decode them."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmark.llm import queries
from shelfmark.llm.packing import best_fit_decreasing, pack_documents
from shelfmark.llm.token_files import as_matrix, write_matrices, write_packed
from shelfmark.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    generate_text,
    get_vocabulary_path,
    with_conflicting_columns,
)


def unpack_sequences(sequences, tokenizer):
    """Return a Counter of decoded (doc_id, text) pairs; validate padding, positions and offsets."""
    input_ids = as_matrix(sequences)
    position_ids = as_matrix(sequences, "position_ids")
    segments_by_doc = defaultdict(dict)
    for row_index, row in enumerate(
        sequences.drop(["input_ids", "position_ids"]).to_pylist()
    ):
        token_count = row["cu_seqlens"][-1]
        assert (input_ids[row_index, token_count:] == tokenizer.end_id).all()
        assert not position_ids[row_index, token_count:].any()
        sources = zip(row["doc_ids"], row["doc_rows"], row["doc_offsets"], strict=True)
        for (start, end), (*doc_key, offset) in zip(
            pairwise(row["cu_seqlens"]), sources, strict=True
        ):
            assert list(position_ids[row_index, start:end]) == list(range(end - start))
            segments_by_doc[*doc_key, row["shard"]][offset] = input_ids[
                row_index, start:end
            ].tolist()
    decoded_docs = Counter()
    for (doc_id, *_), segments_by_offset in segments_by_doc.items():
        tokens = []
        while segments_by_offset:
            tokens += segments_by_offset.pop(len(tokens))
        assert tokens.index(tokenizer.end_id) == len(tokens) - 1
        decoded_docs[doc_id, tokenizer.decode(tokens[:-1])] += 1
    return decoded_docs


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        loads
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_vocabulary_formats_round_trip_with_special_tokens_as_plain_text(spark, name):
    vocabulary = Vocabulary.read(get_vocabulary_path(name))
    texts = ["<|endoftext|> </s>", "é 🧬", *(generate_text(n, n) for n in range(40))]
    sequences_df = pack_documents(
        make_documents_df(spark, texts), vocabulary, length=32, pool_tokens=900
    )
    assert unpack_sequences(sequences_df.toArrow(), vocabulary.load()) == Counter(
        enumerate(texts)
    )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    vocabulary = Vocabulary.read()
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    write_packed(pack_documents(docs_df, vocabulary), str(tmp_path / "packed"))
    actual = unpack_sequences(pq.read_table(tmp_path / "packed"), vocabulary.load())
    assert actual == Counter(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert write_packed(
        pack_documents(docs_df.limit(0), vocabulary), str(tmp_path / "no")
    ).isEmpty()


def test_splits_only_documents_exceeding_sequence_length(spark):
    texts = [" a" * (token_count - 1) for token_count in (8, 9, 16, 5, 3, 7)]
    docs_df = make_documents_df(spark, texts).coalesce(1)
    rows = pack_documents(docs_df, Vocabulary.read(), length=8).collect()
    assert [row.doc_ids for row in rows] == [[0], [1], [2], [2], [3, 4], [5, 1]]
    assert [row.cu_seqlens for row in rows[-2:]] == [[0, 5, 8], [0, 7, 8]]


def test_tiktoken_and_json_vocabularies_produce_same_token_ids():
    tiktoken_tokenizer, json_tokenizer = (
        Vocabulary.read(get_vocabulary_path(f"byte_bpe_50k.{suffix}")).load()
        for suffix in ("tiktoken", "json")
    )
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\N{NO-BREAK SPACE}",
        "\x1c",
        "it",
        "'s",
        "é",
        "42",
        "!",
        "🧬",
    ]
    for text in ("".join(rng.choices(fragments, k=12)) for _ in range(3_000)):
        assert tiktoken_tokenizer.encode(text).tolist() == json_tokenizer.encode(text)


def test_npy_files_match_packed_sequences(spark, configure, tmp_path):
    configure({"execution.arrow.maxRecordsPerBatch": "5"})
    docs_df = make_documents_df(
        spark, [generate_text(n, n) for n in range(40)]
    ).coalesce(2)
    sequences_df = pack_documents(docs_df, Vocabulary.read(), length=32)
    manifest = sorted(
        write_matrices(sequences_df, str(tmp_path / "npy"), file_bytes=2_000).collect()
    )

    def load_column(column):
        paths = [tmp_path / f"npy/{name}.{column}.npy" for name, _ in manifest]
        return [row for path in paths for row in np.load(path, mmap_mode="r").tolist()]

    table = sequences_df.toArrow()
    assert (
        len(manifest) > 2 and sum(row.sequences for row in manifest) == table.num_rows
    )
    assert load_column("input_ids") == as_matrix(table).tolist()
    assert load_column("position_ids") == as_matrix(table, "position_ids").tolist()
    assert [sorted(set(row)) for row in load_column("cu_seqlens")] == table[
        "cu_seqlens"
    ].to_pylist()
    assert write_matrices(sequences_df.limit(0), str(tmp_path / "none")).isEmpty()


def test_sample_documents_round_trip_with_low_padding(spark):
    sequences = queries.packed_tokens(spark, get_test_data_dir()).toArrow()
    expected = Counter(
        (row["doc_id"], row["text"]) for row in read_test_rows("documents")
    )
    assert unpack_sequences(sequences, Vocabulary.read().load()) == expected
    token_count = sum(
        boundaries[-1] for boundaries in sequences["cu_seqlens"].to_pylist()
    )
    assert token_count > 0.97 * as_matrix(sequences).size
