import struct
import zlib
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from stintwise.llm.bin_search import best_fit_decreasing, pack_lengths
from stintwise.llm.packing import (
    DocumentTokenizer,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from stintwise.llm.tasks import read_vocabulary
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    sort_null_safe,
    create_df,
    edge_case_documents,
)


def reference_pieces(
    vocabulary_bytes: bytes, rows: list[tuple], capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_buffer(vocabulary_bytes)
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    struct.pack(f"<{len(piece_tokens)}I", *piece_tokens),
                )
            )
    return pieces


def validated_sequence_lengths(packed_pieces: list, capacity: int) -> dict[int, int]:
    """Return the token count per sequence, asserting that there are no gaps, overlaps or overflows."""
    sequence_lengths: dict[int, int] = {}
    for piece in sorted(packed_pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    assert best_fit_decreasing(lengths, 10).max() == 2
    assert list(np.bincount(pack_lengths(lengths, 10), lengths)) == [10, 10]


@pytest.mark.parametrize("seed", range(4))
def test_no_move_or_swap_improves_sum_of_squared_bin_loads(seed):
    lengths = np.random.default_rng(seed).integers(230, 520, 200)
    bins = pack_lengths(lengths, 1000)
    assert (
        np.bincount(bins, lengths).max() <= 1000
        and bins.max() < best_fit_decreasing(lengths, 1000).max()
    )
    bin_contents = [
        lengths[bins == bin_id].tolist() for bin_id in range(bins.max() + 1)
    ]
    for bin_a, bin_b in permutations(bin_contents, 2):
        for outgoing_length in {
            sum(subset) for size in (0, 1, 2) for subset in combinations(bin_a, size)
        }:
            for load_delta in (item - outgoing_length for item in bin_b):
                new_max_load = max(sum(bin_a) + load_delta, sum(bin_b) - load_delta)
                assert new_max_load > 1000 or new_max_load <= max(
                    sum(bin_a), sum(bin_b)
                )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_edge_case_documents_are_split_packed_and_assembled_losslessly(spark, name):
    vocabulary_bytes = read_vocabulary(spark, name)
    docs_df = create_df(spark, edge_case_documents(), DOCUMENT_SCHEMA).withColumn(
        "length", lit("clash")
    )
    pieces_df = split_into_pieces(
        docs_df, DocumentTokenizer(vocabulary_bytes), end_id=1, capacity=500
    )
    packed_df = pack_pieces(pieces_df, capacity=500, shard_pieces=100)
    result = packed_df.collect()
    assert sort_null_safe(row[:5] for row in result) == sort_null_safe(
        reference_pieces(vocabulary_bytes, edge_case_documents(), 500)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: row.n_tokens for sequence_id, row in sequences.items()
    } == validated_sequence_lengths(result, 500)
    for piece in result:
        assert sequences[piece.sequence_id].token_ids.startswith(
            piece.token_ids, 4 * piece.offset
        )


def test_packing_is_independent_of_partitioning_and_skips_invalid_lengths(spark):
    lengths = [None, 0, 101, *np.random.default_rng(1).integers(1, 100, 300).tolist()]
    pieces_df = create_df(spark, list(enumerate(lengths)), "shard long, length long")
    first, second = (
        sorted(pack_pieces(df.withColumn("offset", lit("clash")), 100, 80).collect())
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert first == second and {row[2:] for row in first[:3]} == {(None, None)}
    validated_sequence_lengths(first[3:], 100)


def test_heavily_duplicated_piece_is_distributed_across_shards(spark):
    distinct_pieces = enumerate(np.random.default_rng(2).integers(1, 100, 400).tolist())
    pieces = [*distinct_pieces, *[(None, 7)] * 400]
    packed_pieces = pack_pieces(
        create_df(spark, pieces, "doc_id long, length long"), 100, 100
    ).collect()
    assert sort_null_safe(row[:2] for row in packed_pieces) == sort_null_safe(pieces)
    validated_sequence_lengths(packed_pieces, 100)
    assert np.bincount([row.sequence_id % 8 for row in packed_pieces]).max() < 150
