import random
from base64 import b64encode
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, table_to_rows
from tickloom.llm import queries
from tickloom.llm.language import (
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)

NORTH = "sk rø dt ja ul".split()
SOUTH = "ño ca lla si ue".split()
TRAINING_ROWS = [
    ("north", generate_text(random.Random(1), 300, NORTH)),
    ("south", generate_text(random.Random(2), 300, SOUTH)),
]


def _train_model(spark, rows, **options):
    return train_language_model(
        add_conflicting_columns(create_df(spark, "lang string, text string", rows)),
        **options,
    )


def _iter_contexts(text, order):
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield padded[pos], [padded[pos - depth : pos] for depth in range(order, -1, -1)]


def _reference_code_length(training_text, text, order):
    """Return the code length in bits under byte-level prediction by partial matching (escape method C, exclusions)."""
    counts_by_context, bits = defaultdict(Counter), 0
    for byte, contexts in _iter_contexts(training_text, order):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for byte, contexts in _iter_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [1, 3, 6])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(spark, order):
    model = _train_model(
        spark,
        [*TRAINING_ROWS, (None, "unlabelled"), ("south", None), ("empty", "")],
        order=order,
    )
    texts = [
        generate_text(random.Random(3), 40, NORTH + SOUTH),
        *edge_case_texts()[1:6],
    ]
    expected = [
        [
            _reference_code_length(training_text, text, order)
            for _, training_text in TRAINING_ROWS
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)
    for context in (b" skulsk", b"zzzzzsk", b"zzzzzzz"):
        ngrams = np.array(
            [
                int.from_bytes(context[-order:] + bytes([byte]), "little")
                for byte in range(256)
            ]
        )
        assert np.exp2(-model.trees["north"].bits(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    rng = random.Random(4)
    model = _train_model(spark, TRAINING_ROWS)
    mixed_text = generate_text(rng, 3000, NORTH) + generate_text(rng, 400_000, SOUTH)
    docs = documents(
        spark,
        [
            (1, mixed_text),
            (None, "skrø"),
            (None, "skrø"),
            (2, None),
            (3, ""),
            (4, "12 ?! 😀"),
        ],
    )
    expected = [
        (1, "south", 1),
        *[(None, "north", 1)] * 2,
        *[(id, "und", 0) for id in (2, 3, 4)],
    ]
    assert_rows_equal(
        identify_language(docs, model).select(
            "doc_id", "lang_pred", F.round("score").cast("int")
        ),
        expected,
    )
    filtered_df = filter_by_language_confidence(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(1, "clash"), (None, "clash"), (None, "clash")],
    )


def test_ties_resolve_alphabetically_and_are_filtered_out(spark):
    model = _train_model(spark, [(label, "same text") for label in "cab"])
    docs = documents(spark, [(1, "text")])
    assert_rows_equal(
        identify_language(docs, model).select("lang_pred", "score"), [("a", 1 / 3)]
    )
    assert_rows_equal(filter_by_language_confidence(docs, model), [])


def test_noise_and_unseen_languages_are_filtered_out(spark):
    rng = random.Random(5)
    model = _train_model(spark, TRAINING_ROWS)
    # The noise is synthetic test data.
    outliers = [
        "Это совсем другой язык. " * 9,
        "これは別の言語です。" * 9,
        b64encode(rng.randbytes(300)).decode(),
    ]
    docs = documents(
        spark,
        enumerate(
            [
                generate_text(rng, 40, NORTH),
                f"{generate_text(rng, 40, SOUTH)} 東京",
                *outliers,
            ]
        ),
    )
    assert_rows_equal(identify_language(docs, model).filter("score < 0.5"), [])
    assert_rows_equal(
        filter_by_language_confidence(docs, model).select("doc_id"), [(0,), (1,)]
    )
    bit_rates_df = identify_language(
        documents(spark, [(1, "skrø"), (2, None)]), model
    ).select("doc_id", "bits_per_byte")
    assert_rows_equal(
        bit_rates_df,
        [(1, _reference_code_length(TRAINING_ROWS[0][1], "skrø", 3) / 5), (2, None)],
    )


def test_undertrained_language_does_not_reject_text_as_noise(spark):
    model = _train_model(spark, [("north", "ABC DEF")])
    docs = documents(spark, [(1, TRAINING_ROWS[0][1])])
    assert_rows_equal(
        identify_language(docs, model).select(F.col("bits_per_byte") > 8), [(True,)]
    )
    assert_rows_equal(
        filter_by_language_confidence(docs, model).select("doc_id"), [(1,)]
    )


def test_ngram_limit_is_shared_across_labels(spark):
    rows = [(f"label{i}", "skrø " * 50 + TRAINING_ROWS[1][1]) for i in range(40)]
    model = _train_model(spark, rows, model_grams=1000)
    assert list(model.trees) == sorted(label for label, _ in rows)
    assert sum(len(tree._levels[-1].paths) for tree in model.trees.values()) <= 1000


def test_pruned_model_keeps_frequent_ngrams(spark):
    rows = [("north", "skrø " * 50 + TRAINING_ROWS[1][1])]
    pruned_bits = _train_model(spark, rows, max_grams=30).code_lengths(
        pa.array(["skrø " * 20, TRAINING_ROWS[1][1]])
    )
    full_bits = _train_model(spark, rows).code_lengths(
        pa.array(["skrø " * 20, TRAINING_ROWS[1][1]])
    )
    assert pruned_bits[0, 0] < 30 and pruned_bits[1, 0] > full_bits[1, 0]


def test_large_model_matches_unpruned_reference(spark):
    # Synthetic noise with about 120,000 distinct n-grams.
    training_text = b64encode(random.Random(6).randbytes(90_000)).decode()
    bits = _train_model(spark, [("noise", training_text)]).code_lengths(
        pa.array([training_text[:2000]])
    )
    assert bits[0, 0] == pytest.approx(
        _reference_code_length(training_text, training_text[:2000], 3)
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = _train_model(spark, [])
    assert_rows_equal(
        identify_language(documents(spark, [(1, "text")]), model).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    assert_rows_equal(identify_language(documents(spark, []), model), [])


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    predictions_df = queries.predicted_languages(spark, str(data_root / "sf0.01"))
    held_out_df = predictions_df.filter("held_out").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id"
    )
    matches = [
        is_correct
        for (is_correct,) in table_to_rows(held_out_df.selectExpr("lang = lang_pred"))
    ]
    assert len(matches) > 100 and np.mean(matches) > 0.95
