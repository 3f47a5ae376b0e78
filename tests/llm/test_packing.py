from itertools import groupby
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainshed.llm import queries
from rainshed.llm.packing import (
    OpenBins,
    Shards,
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_place_selects_best_fit_bin(case):
    capacity, lengths = case
    bins, bin_loads = OpenBins(capacity), []
    for length in lengths:
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_index, offset = bins.place(length)
        bin_loads += [] if best_fit_load else [0]
        assert offset == bin_loads[bin_index] == best_fit_load
        bin_loads[bin_index] += length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        OpenBins(8).place(9)


def split_into_chunks(token_ids, capacity):
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    spans = enumerate((max(end - capacity, 0), end) for end in ends)
    return [
        (index, start, end - start, np.array(token_ids[start:end], "<u4").tobytes())
        for index, (start, end) in spans
    ]


def sequence_sizes(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = []
    for _, pieces in groupby(
        collect_rows(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        sizes.append(0)
        for _, offset, length in pieces:
            assert offset == sizes[-1]
            sizes[-1] += length
    return sizes


@pytest.mark.parametrize("shards", [1, 3])
def test_packing_preserves_all_tokens_and_is_near_optimal(
    spark, encoder, plain_ids, shards
):
    rng = Random(4)
    texts = [generate_text(rng, rng.randrange(1, 60)) for _ in range(600)]
    rows = with_edge_case_rows(
        [*texts, "a" + " a" * 62, "a" + " a" * 63, generate_text(rng, 20_000)]
    )
    packed_df = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), encoder, 64),
        64,
        Shards(shards),
    )

    expected = sort_rows(
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in split_into_chunks(plain_ids(text), 64)
    )
    assert (
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    )
    sizes = sequence_sizes(packed_df)
    assert max(sizes) <= 64 and len(sizes) <= 1.015 * ceil(sum(sizes) / 64)


def test_sequences_concatenate_pieces_and_break_ties_by_doc_id(
    spark, encoder, plain_ids
):
    pieces_df = split_into_pieces(
        make_documents_df(spark, [(3, "b"), (2, "a"), (1, "c d e")]), encoder, 8
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "0 AS shard", "'old' AS offset", "1 AS row"),
        8,
        Shards(1),
    )
    [(_, token_ids, doc_ids, lengths)] = collect_rows(assemble_sequences(packed_df))
    assert (doc_ids, lengths) == ([1, 2, 3], [4, 2, 2])
    assert np.frombuffer(token_ids, "<u4").tolist() == plain_ids("c d e") + plain_ids(
        "a"
    ) + plain_ids("b")


def test_only_skewed_ids_are_salted_by_partition(spark):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS doc_id"
    pieces_df = spark.range(1_200, numPartitions=12).selectExpr(
        doc_id_expr, "0 AS piece", "5L AS length"
    )
    shards = Shards.sized_for(pieces_df, 100)
    assert (shards.count, set(shards.crowded)) == (12, {-1, None})
    assert (
        max(collect_values(pieces_df.groupBy(shards.of_piece()).count(), "count")) < 120
    )

    unskewed_df = pieces_df.filter("doc_id > 0")
    assignments = (
        df.select("doc_id", shards.of_piece())
        for df in (unskewed_df, unskewed_df.repartition(5))
    )
    assert collect_rows(next(assignments)) == collect_rows(next(assignments))


def test_empty_input(spark, encoder):
    documents_df = make_documents_df(spark, [])
    assert (
        collect_rows(
            pack_pieces(
                split_into_pieces(documents_df, encoder, 8),
                8,
                Shards.sized_for(documents_df),
            )
        )
        == []
    )


def test_query_reports_checksums(spark, small_snapshot, small_corpus, plain_ids):
    packed_df = queries.packed_pieces(spark, small_snapshot)
    assert collect_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(
        (row["doc_id"], *metadata, crc32(token_ids))
        for row in small_corpus["documents"].to_pylist()
        for *metadata, token_ids in split_into_chunks(plain_ids(row["text"]), 1024)
    )
    assert max(sequence_sizes(packed_df)) == 1024
