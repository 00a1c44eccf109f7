import random
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal, assert_tables_equal, create_df, run_sql
from tickloom.catalog import load_sql_definition
from tickloom.llm import queries
from tickloom.llm.vector_search import (
    ApproximationFile,
    quantize_vector,
    top_inner_products,
)


def _create_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "vec_id bigint, vector array<bigint>", rows)
    )


def _brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vectors[id])), id)
            for id in vectors
            if id != query_id
        ]
        yield from (
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(sorted(scores)[:k], start=1)
        )


@pytest.mark.parametrize(("cell_bits", "block_bytes"), [(5, 8 << 20), (1, 6000)])
def test_top_k_is_exact_with_ties_duplicates_and_invalid_rows(
    spark, cell_bits, block_bytes
):
    rng = random.Random(1)
    vectors = {
        id: [rng.randint(-4, 4) for _ in range(6)] if id % 3 else [4] * 6
        for id in range(-100, 300)
    }
    vectors |= {
        300: [],
        301: [0] * 6,
        302: [1, 2],
        303: [1] * 9,
        304: [2**30 + 1, 1],
        305: [2**30 + 1, 2],
    }
    ignored_rows = [
        (400, None),
        (401, [1, None]),
        (None, [9] * 6),
        (402, [2**40]),
        (302, [1, 2]),
        (302, [7, 7]),
    ]
    vectors_df = _create_vectors_df(spark, [*vectors.items(), *ignored_rows])
    query_ids = [id for id in vectors if id >= 200]
    result_df = top_inner_products(
        vectors_df.filter("vec_id >= 200"),
        vectors_df,
        5,
        cell_bits=cell_bits,
        block_bytes=block_bytes,
    )
    assert_rows_equal(result_df, _brute_force_top_k(vectors, query_ids, 5))


def test_approximation_file_bounds_all_scores_and_prunes_most_reads():
    vectors = np.random.default_rng(2).normal(0, 32, (5000, 64)).astype(np.int64)
    va_file = ApproximationFile.build(np.arange(len(vectors)), vectors, cell_bits=5)
    for query_id, (lower_bounds, upper_bounds) in enumerate(
        va_file.bounds(vectors[:20])
    ):
        scores = vectors @ vectors[query_id]
        _, top_scores, num_reads = va_file.refine(
            query_id, vectors[query_id], lower_bounds, upper_bounds, 5
        )
        assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
        assert (
            top_scores.tolist() == sorted(np.delete(scores, query_id), reverse=True)[:5]
            and num_reads < len(vectors) / 10
        )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    pair_df = _create_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = _create_vectors_df(spark, [])
    assert_rows_equal(
        top_inner_products(pair_df, pair_df), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert_rows_equal(top_inner_products(pair_df, empty_df), [])
    assert_rows_equal(top_inner_products(empty_df, pair_df), [])


def test_quantization_floors_components_and_nulls_invalid_values(spark):
    embeddings_df = create_df(
        spark, "embedding array<float>", [([0.5, -0.001, nan, inf, None, 1e30],)]
    )
    assert_rows_equal(
        embeddings_df.select(quantize_vector(F.col("embedding"), 256)),
        [([128, -1, None, None, None, None],)],
    )


def test_sample_embeddings_match_reference_sql(spark, data_root):
    expected = run_sql(
        load_sql_definition("nearest_vectors", ["tickloom.llm"]), data_root / "sf0.01"
    )
    assert_tables_equal(
        queries.nearest_vectors(spark, str(data_root / "sf0.01")), expected
    )
