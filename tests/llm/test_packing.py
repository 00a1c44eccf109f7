import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_texts, add_conflicting_columns
from tests.support import assert_rows_equal, create_df, table_to_rows
from tickloom.llm import queries
from tickloom.llm.cutting_stock import (
    select_length_classes,
    plan_patterns,
    solve_relaxation,
)
from tickloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tickloom.llm.tables import get_vocabulary_path
from tickloom.llm.transducer import pack_ids


def _expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            yield id, start, len(ids[start : start + capacity]), len(ids), pack_ids(
                ids[start : start + capacity]
            )


def _check_layout_and_get_padding_ratio(packed_df, capacity):
    """Assert that sequences are numbered from 0 and packed contiguously, and return the padding ratio."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        table_to_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    return 1 - sum(seq_lengths.values()) / (capacity * len(seq_lengths))


def test_column_generation_finds_optimum_missed_by_first_fit():
    # First-fit decreasing needs 11,000 sequences for this input.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    patterns, amounts = solve_relaxation(sizes, demand, 100)
    np.testing.assert_allclose(amounts @ patterns, demand, atol=0.01)
    assert sum(count for _, count in plan_patterns(sizes, demand, 100)) == 9000


@pytest.mark.parametrize(
    ("pieces", "scale"), [(1, 1), (40, 1), (5000, 1), (5000, 10**8)]
)
def test_plan_meets_demand_exactly_with_low_waste(pieces, scale):
    lengths = (
        np.random.default_rng(pieces).lognormal(5, 1, pieces).astype(int) % 1024 + 1
    )
    sizes = select_length_classes(np.bincount(lengths), 64)
    demand = np.bincount(np.searchsorted(sizes, lengths)) * scale
    plan = plan_patterns(sizes, demand, 1024)
    assert len(sizes) <= 64 and all(pattern @ sizes <= 1024 for pattern, _ in plan)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()
    assert sum(count for _, count in plan) <= 1.005 * (demand @ sizes) / 1024 + 2


@pytest.mark.parametrize(
    "vocabulary", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def test_edge_case_rows_match_reference_tokenizer(spark, vocabulary):
    rows = [*enumerate(edge_case_texts()), (None, "no id"), (1, "twice"), (1, "twice")]
    path = get_vocabulary_path(vocabulary)
    assert_rows_equal(
        tokenize_and_split(documents(spark, rows), path, 2, 512),
        _expected_pieces(rows, path, 512),
    )


def test_packing_ties_and_duplicates_is_independent_of_partitioning(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, 1, 2, i]), rng.choice([7, 7, 7, 64, rng.randint(1, 64)]))
        for i in range(900)
    ]
    pieces_df = add_conflicting_columns(
        create_df(spark, "doc_id bigint, tokens int", rows)
    )
    pieces_df = pieces_df.withColumn("length", pieces_df["tokens"])
    packed_df = pack_pieces(pieces_df, 64)
    assert Counter(table_to_rows(packed_df.select("doc_id", "length"))) == Counter(rows)
    assert _check_layout_and_get_padding_ratio(packed_df, 64) < 0.05
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(5), 64), table_to_rows(packed_df)
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(create_df(spark, "length int", [(3,), (length,)]), 8)


def test_sequences_concatenate_pieces_in_order_and_pad_right(spark):
    pieces_df = create_df(
        spark,
        "length int, ids binary",
        [(2, pack_ids([1, 2])), (3, pack_ids([3, 4, 5]))],
    )
    assert_rows_equal(
        assemble_sequences(pack_pieces(pieces_df, 6), 9, 6),
        [(0, pack_ids([3, 4, 5, 1, 2, 9]), 5, [0, 3])],
    )


def test_empty_input_returns_no_pieces(spark):
    assert_rows_equal(queries.packing_layout(documents(spark, [])), [])


def test_sample_corpus_is_fully_packed_with_low_padding(spark, data_root):
    rows = table_to_rows(
        pq.read_table(
            data_root / "sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = _expected_pieces(
        rows, get_vocabulary_path(queries.WORD_TOKENIZER_FILE), 4096
    )
    packed_df = queries.packed_pieces(spark, str(data_root / "sf0.01"))
    actual_df = packed_df.select("doc_id", "start", "length", "doc_tokens", "ids_crc32")
    assert_rows_equal(actual_df, [(*piece, crc32(ids)) for *piece, ids in expected])
    assert _check_layout_and_get_padding_ratio(packed_df, 4096) < 0.015
