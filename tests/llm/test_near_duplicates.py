import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_texts,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    busiest_task,
    configured,
    table_to_rows,
    shuffled,
)
from tickloom.llm import linking, queries
from tickloom.llm.linking import TilingConfig
from tickloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tickloom.llm.odd_sketches import SimilarityConfig


def _reference_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def _brute_force_groups(rows):
    shingles = {id: _reference_shingles(text) for id, text in rows}
    component = {id: id for id in shingles}
    for left, right in combinations([id for id in shingles if shingles[id]], 2):
        overlap = len(shingles[left] & shingles[right])
        if 100 * overlap >= 75 * (len(shingles[left]) + len(shingles[right]) - overlap):
            low, high = sorted([component[left], component[right]])
            component = {
                id: low if root == high else root for id, root in component.items()
            }
    return [
        (id, len(shingles[id]), component[id], component[id] == id) for id in shingles
    ]


def _make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def _generate_corpus():
    rng = random.Random(3)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    texts = [
        *edge_case_texts(),
        *edge_case_texts(),
        "One two",
        "ONE\ttwo ",
        "one two one",
        "É",
        "é",
    ]
    texts += [original] * 5 + [
        replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(90)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(6, 25))}" for _ in range(40)]
    texts += [
        _make_numbered_words("chain", start, start + 104) for start in range(0, 300, 12)
    ]
    texts += [
        _make_numbered_words("on", 0, 79),
        _make_numbered_words("on", 0, 104),
        _make_numbered_words("below", 0, 78),
        _make_numbered_words("below", 0, 104),
    ]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(members=12)])
def test_groups_match_brute_force(spark, tiling):
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, _generate_corpus()), tiling=tiling),
        _brute_force_groups(_generate_corpus()),
    )


@pytest.mark.parametrize("own_words", [50, 22])
def test_shared_footer_does_not_trigger_all_pairs_comparison(spark, own_words):
    footer = _make_numbered_words("footer", 0, 104)
    rows = [
        (id, f"{_make_numbered_words(f'own{id}_', 0, own_words)} {footer}")
        for id in range(600)
    ]
    rows += [(600 + id, f"changed {rows[id][1]}") for id in range(3)]
    with mock.patch.object(linking, "_connect", wraps=linking._connect) as connect_spy:
        groups_df = find_near_duplicate_groups(
            documents(spark, rows), tiling=TilingConfig(members=16)
        )
    assert_rows_equal(groups_df, _brute_force_groups(rows))
    cross_tile_dfs = [
        call.args[0] for call in connect_spy.call_args_list if call.kwargs["across"]
    ]
    assert cross_tile_dfs and all(
        df.filter("leads").select("node").distinct().count() <= 6
        for df in cross_tile_dfs
    )


def test_small_clusters_with_shared_footer_skip_cross_tile_comparison(spark):
    footer = _make_numbered_words("footer", 0, 104)
    rows = [
        (id, f"copy{id} {_make_numbered_words(f'own{id // 3}_', 0, 100)} {footer}")
        for id in range(2100)
    ]
    with mock.patch.object(linking, "_connect", wraps=linking._connect) as connect_spy:
        groups_df = find_near_duplicate_groups(
            documents(spark, rows), tiling=TilingConfig(members=16)
        )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        [(id, id - id % 3) for id, _ in rows],
    )
    cross_tile_dfs = [
        call.args[0] for call in connect_spy.call_args_list if call.kwargs["across"]
    ]
    assert [df.count() for df in cross_tile_dfs] == [0]


def test_large_duplicate_groups_do_not_cause_task_skew(spark, large_data_plans):
    rows = [(id, _make_numbered_words("exact", 0, 60)) for id in range(2000)]
    rows += [
        (id, f"copy{id} {_make_numbered_words('near', 0, 60)}")
        for id in range(2000, 4000)
    ]
    with busiest_task(spark) as busiest:
        groups_df = find_near_duplicate_groups(
            documents(spark, rows), tiling=TilingConfig(members=32)
        )
        assert_rows_equal(
            groups_df.groupBy("component_id").count(), [(0, 2000), (2000, 2000)]
        )
    assert busiest.share < 0.35


def test_sample_corpus_groups_match_brute_force(spark, data_root):
    rows = table_to_rows(
        pq.read_table(
            data_root / "sf0.001/documents.parquet", columns=["doc_id", "text"]
        )
    )
    assert_rows_equal(
        queries.near_duplicates(spark, str(data_root / "sf0.001")),
        _brute_force_groups(rows),
    )


@pytest.mark.parametrize(("shared", "tolerance"), [(1000, 0), (950, 0.02), (750, 0.04)])
def test_odd_sketch_error_decreases_with_similarity(shared, tolerance):
    config = SimilarityConfig()
    texts = [
        _make_numbered_words(f"w{pair}_", 0, size + 4)
        for pair in range(60)
        for size in (1000, shared)
    ]
    sketches = config.signatures(pa.array(texts)).field("sketch").to_pylist()
    sketches = np.array([np.frombuffer(sketch, np.uint64) for sketch in sketches])
    errors = config.estimate(sketches[::2], sketches[1::2]) - shared / 1000
    assert np.sqrt(np.mean(errors**2)) <= tolerance


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, large_data_plans):
    text = _make_numbered_words("w", 0, 50)
    other_text = _make_numbered_words("v", 0, 50)
    rows = [
        (2, text),
        *[(1, text + " more")] * 2,
        (None, text),
        (3, None),
        (4, None),
        (5, "z"),
        (5, other_text),
    ]
    docs_df = documents(spark, [*rows, (6, "Z")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, text + " more"), (None, text), (3, None), (4, None), (5, other_text)],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])


def test_lsh_bands_of_unrelated_texts_are_shuffled_once(spark):
    rows = [(id, _make_numbered_words(f"text{id}-", 0, 12)) for id in range(400)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffled(
        spark
    ) as shuffle_metrics:
        assert_rows_equal(
            find_near_duplicate_groups(documents(spark, rows)),
            [(id, 8, id, True) for id, _ in rows],
        )
    assert shuffle_metrics.rows < 1.5 * SimilarityConfig().bands * len(rows)
