import os
import random
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_texts,
    generate_text,
)
from tests.support import assert_rows_equal, table_to_rows
from tickloom.llm import queries
from tickloom.llm.repeats import ShardingConfig, remove_repeats
from tickloom.llm.suffix_array import permuted_lcp_array, build_suffix_array


def _assert_suffix_and_lcp_arrays(text):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffixes], suffixes)
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60), st.integers(1, 4))
def test_induced_sorting_matches_naive_sort(symbols, repeats):
    _assert_suffix_and_lcp_arrays(bytes(symbols) * repeats)


@pytest.mark.parametrize(
    "text",
    [generate_text(random.Random(1), 1500), "a" * 900 + "b" * 400, "abaab" * 300],
    ids=len,
)
def test_induced_sorting_handles_long_and_repetitive_texts(text):
    _assert_suffix_and_lcp_arrays(text.encode())


def _brute_force_remove_repeats(rows, width=50):
    """Yield the ID, removed spans and remaining bytes of each row."""
    ranked_docs = [
        (float("inf") if id is None else id, id, (text or "").encode())
        for id, text in rows
    ]
    min_rank = {}
    for rank, _, text in sorted(ranked_docs, key=lambda row: row[0]):
        for start in range(len(text) - width + 1):
            min_rank.setdefault(text[start : start + width], rank)
    for rank, id, text in ranked_docs:
        mask = [False] * len(text)
        for start in range(len(text) - width + 1):
            if min_rank[text[start : start + width]] < rank:
                mask[start : start + width] = [True] * width
        removed_runs = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(text)), mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield id, [
            {"start": offsets[0], "end": offsets[-1] + 1} for offsets in removed_runs
        ], kept_bytes


def _generate_corpus():
    rng = random.Random(2)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 30)
    phrase = generate_text(rng, 40)[:44]
    texts = [
        *edge_case_texts(),
        *edge_case_texts(),
        "a" * 49,
        "a" * 50,
        passage[:40],
        passage[40:],
    ]
    texts += [original] * 12 + [
        replace_random_words(rng, original, 4) for _ in range(25)
    ]
    texts += [
        generate_text(rng, 9) + rng.choice([passage, phrase]) + generate_text(rng, 9)
        for _ in range(60)
    ]
    texts += [(generate_text(rng, 20) + " ") * 3]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    duplicate_text = generate_text(rng, 20)
    null_id_text = generate_text(rng, 20)
    return [
        *rows,
        (5, duplicate_text),
        (5, duplicate_text),
        (5, passage),
        (None, original),
        (None, null_id_text),
        (None, null_id_text),
    ]


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(40_000, 500, 2, 20)),
        (13, ShardingConfig()),
    ],
)
def test_remove_repeats_matches_brute_force_regardless_of_sharding(
    spark, width, sharding
):
    result_df = remove_repeats(
        documents(spark, _generate_corpus()), width, sharding=sharding
    )
    expected = [
        (*row, "clash")
        for row in _brute_force_remove_repeats(_generate_corpus(), width)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "removed", "kept_bytes", "to"), expected
    )


def test_handles_very_long_periodic_texts(spark):
    rows = [(1, "ab" * 5_000_000), (2, "<" + "ba" * 5_000_000 + ">")]
    result_df = remove_repeats(documents(spark, rows)).selectExpr(
        "doc_id", "length(kept_text)", "size(removed)"
    )
    assert_rows_equal(result_df, [(1, 10_000_000, 0), (2, 2, 1)])


def test_partial_utf8_character_is_dropped_from_kept_text(spark):
    result_df = remove_repeats(
        documents(spark, [(1, "0123456789é"), (2, "<0123456789è>")]), min_bytes=8
    )
    assert_rows_equal(
        result_df.filter("doc_id = 2").select("kept_bytes", "kept_text"),
        [(b"<\xa8>", "<>")],
    )


def test_empty_input_returns_no_repeats(spark):
    assert_rows_equal(remove_repeats(documents(spark, [])), [])


def test_sample_corpus_report_matches_brute_force(spark, data_root):
    rows = table_to_rows(
        pq.read_table(
            data_root / "sf0.001/documents.parquet", columns=["doc_id", "text"]
        )
    )
    report_df = queries.repeated_passages(spark, str(data_root / "sf0.001"))
    expected = [
        (id, len(kept_bytes), len(spans))
        for id, spans, kept_bytes in _brute_force_remove_repeats(rows)
    ]
    assert_rows_equal(
        report_df.selectExpr("doc_id", "n_bytes - n_removed", "n_spans"), expected
    )
