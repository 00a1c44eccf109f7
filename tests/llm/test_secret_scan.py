"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import random
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from math import erfc, log, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_texts, generate_text
from tests.support import assert_rows_equal, create_df, table_to_rows
from tickloom.llm import queries
from tickloom.llm.randomness import ENCODINGS, run_randomness_tests
from tickloom.llm.secret_scan import (
    compute_rejection_cutoffs,
    find_secrets,
    redact_secrets,
)

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_RULES = [
    ("assign", _ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
_BASE62 = string.ascii_letters + string.digits


def _reference_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _collect_spans_by_text(spark, texts):
    results = table_to_rows(
        find_secrets(documents(spark, [(None, text) for text in texts])).select(
            "text", "secrets"
        )
    )
    assert len(results) == len(texts)
    return {text: [tuple(span.values()) for span in spans] for text, spans in results}


def test_patterns_match_python_regex_on_edge_cases_and_dense_matches(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_Key",
        "paſſword",
        ": ",
        *'=" 😀\nx',
        "AKIA",
        "0123456789AB",
        "abcdef0123456789",
    ]
    texts = [
        *edge_case_texts(),
        *edge_case_texts(),
        "token=token: abcdefgh",
        "secret=12345678 " * 3000,
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    for text, spans in _collect_spans_by_text(spark, texts).items():
        assert [
            span for span in spans if span[0] != "random"
        ] == _reference_pattern_spans(text)


def test_randomness_tests_match_reference_formulas(spark):
    def two_sided_log_p(z_score):
        return log(erfc(abs(z_score) / sqrt(2)))

    def expected_log_p_values(token):
        n = len(token)
        symbols = [_BASE62.index(character) for character in token]
        class_probs = np.array([26, 26, 10]) / 62
        chi_squared = sum(
            (symbols.count(symbol) - n / 62) ** 2 / (n / 62) for symbol in range(62)
        )
        uniformity_z = ((chi_squared / 61) ** (1 / 3) - 1 + 2 / 549) / sqrt(2 / 549)
        classes = [symbol // 26 for symbol in symbols]
        p_pair = sum(class_probs**2)
        p_triple = sum(class_probs**3)
        excess_runs = len(list(groupby(classes))) - 1 - (n - 1) * (1 - p_pair)
        return {
            "symbols": log(erfc(uniformity_z / sqrt(2)) / 2),
            "classes": -sum(
                (np.bincount(classes, minlength=3) - n * class_probs) ** 2
                / (n * class_probs)
            )
            / 2,
            "runs": two_sided_log_p(
                excess_runs
                / sqrt(
                    (n - 1) * p_pair * (1 - p_pair)
                    + 2 * (n - 2) * (p_triple - p_pair**2)
                )
            ),
            "serial": two_sided_log_p(
                sum((a - 30.5) * (b - 30.5) for a, b in pairwise(symbols))
                / 320.25
                / sqrt(n - 1)
            ),
        }

    tokens = [
        "".join(random.Random(2).choices(_BASE62, k=40)),
        "getCustomerAccountById2",
        _BASE62,
    ]
    result_df = create_df(spark, "token string", zip(tokens)).select(
        "token", run_randomness_tests(F.col("token"))["tests"]
    )
    for token, log_p_values in table_to_rows(result_df):
        assert log_p_values == pytest.approx(expected_log_p_values(token), abs=0.01)


def test_detects_random_keys_in_every_encoding_and_ignores_long_words(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(encoding.alphabet, k=length))
        for encoding in ENCODINGS
        for length in range(24, 74)
    ]
    words = [
        generate_text(rng, 12, "ka lo mi re su".split()).replace(" ", separator)
        for separator in ("", "-", "_", "/") * 100
    ]
    words += ["AbstractSingletonProxyFactoryBean", "DONAUDAMPFSCHIFFFAHRTSKAPITAEN"]
    words += [_BASE62, "x1" * 20, "1234567890" * 3]
    spans = _collect_spans_by_text(spark, [f"é {token}." for token in keys + words])
    detection_counts = Counter(
        ("random", 2, 2 + len(key)) in spans[f"é {key}."] for key in keys
    )
    assert detection_counts[True] > 0.98 * len(keys)
    assert [word for word in words if spans[f"é {word}."]] == []


def test_detects_keys_embedded_in_mixed_encoding_tokens(spark):
    rng = random.Random(5)
    base62_key = "".join(rng.choices(_BASE62, k=36))
    word = "AbstractSingletonProxyFactoryBean"
    url_safe_key, base64_key = (
        f"{base62_key[:12]}{first}{base62_key[12:24]}{second}{base62_key[24:]}"
        for first, second in ("-_", "+/")
    )
    key_by_text = {
        f"é host.com/my-app/{key}": key for key in (base62_key, url_safe_key)
    } | {f"é old_{base64_key}-v2": base64_key}
    spans = _collect_spans_by_text(spark, [*key_by_text, f"host.com/my-app/{word}"])
    for text, key in key_by_text.items():
        assert (
            spans[text].count(("random", text.index(key), text.index(key) + len(key)))
            == 1
        )
    assert spans[f"host.com/my-app/{word}"] == []
    redacted_rows = table_to_rows(
        redact_secrets(documents(spark, enumerate(key_by_text))).select("text")
    )
    assert all(
        text.count("[SECRET]") == 1 and base62_key[:12] not in text
        for (text,) in redacted_rows
    )


def test_computes_benjamini_hochberg_cutoff_per_length_class(spark):
    rng = random.Random(4)
    biases = {24: [8] * 150 + [0] * 10, 64: [2] * 20 + [0] * 150, 200: [0] * 30}
    tokens = [
        "".join(rng.choices(_BASE62 + "aeiou" * bias, k=length))
        for length in biases
        for bias in biases[length]
    ]
    df = create_df(spark, "text string", zip(tokens))
    log_p_rows = table_to_rows(
        df.select(F.length("text"), run_randomness_tests(F.col("text"))["log_p"])
    )
    expected = {}
    for length_class, length in {9: 24, 12: 64, 15: 200}.items():
        buckets = sorted(
            (
                int(-20 * log_p)
                for token_length, log_p in log_p_rows
                if token_length == length
            ),
            reverse=True,
        )
        for rank, bucket in enumerate(buckets, start=1):
            if -bucket / 20 <= log(0.001 * rank / len(buckets)):
                expected[length_class] = bucket
    assert (
        compute_rejection_cutoffs(df.union(df.limit(5)), 0.001) == expected
        and expected[9] < expected[12]
    )


def test_redaction_merges_overlapping_secrets_and_preserves_clean_rows(spark):
    digest, access_key = "0f" * 20, "AKIA" + "X" * 16
    docs_df = documents(
        spark,
        [
            (1, f'😀 token = "{digest}" and {access_key}'),
            (2, f"{access_key}é"),
            (3, None),
            (None, "clean"),
        ],
    )
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    expected = [(1, '😀 #" and #'), (2, "#é"), (3, None), (None, "clean")]
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "secrets"),
        [(*row, "clash") for row in expected],
    )


def test_empty_input_returns_no_secrets(spark):
    assert_rows_equal(find_secrets(documents(spark, [])), [])


def test_sample_corpus_report_matches_reference_without_python_udfs(
    spark, data_root, capsys
):
    report_df = queries.secret_spans(spark, str(data_root / "sf0.01"))
    expected = []
    for id, text in table_to_rows(
        pq.read_table(
            data_root / "sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    ):
        spans = _reference_pattern_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in _RULES]
        expected.append(
            (
                id,
                *counts,
                sha256(
                    ",".join("%s:%d:%d" % span for span in spans).encode()
                ).hexdigest(),
            )
        )
    assert_rows_equal(report_df.drop("spans"), expected)
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
