"""Tests for PII detection and sanitisation. All names, addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256
from math import log2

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
from tests.support import assert_rows_equal, busiest_task, table_to_rows
from tickloom.llm import queries
from tickloom.llm.personal_data import find_identifiers
from tickloom.llm.sanitising import (
    SanitisationPolicy,
    compute_disclosure_scores,
    sanitise,
)


def _extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def _is_valid_card_number(value):
    luhn_digits = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(_extract_digits(value)))
    )
    return (
        13 <= len(_extract_digits(value)) <= 19
        and sum(_extract_digits(luhn_digits)) % 10 == 0
    )


_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
]


def _reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in _RULES
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (é٣",
                "b@c.d",
                "1.2.",
                "255",
                "256",
                "007",
                "+1 555 ",
                "41111111 11111111",
            ]
        )
    )
)
def test_identifiers_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        (span.kind, span.start, span.end) for span in find_identifiers(text)
    ] == _reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    assert [
        span.kind
        for span in find_identifiers(f"{'a' * 10**6} {'1' * 10**5}.2.3.4 @ x@y.z")
    ] == ["email"]


def _generate_corpus():
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 60)} the Zebulon of Oakton zq@mail.example {generate_text(rng, 60)}"
        for _ in range(8)
    ]
    texts += [
        "the Zebulon of Oakton",
        *(f"the north of {generate_text(rng, 100)}" for _ in range(247)),
    ]
    return list(enumerate(texts))


def test_disclosure_score_is_pmi_divided_by_entity_information_content(spark):
    scores_df = compute_disclosure_scores(documents(spark, _generate_corpus())).filter(
        "term IN ('zebulon', 'the')"
    )
    pmi = log2((8 / 256) / (8 / 256 * 9 / 256))
    entity = "email:zq@mail.example"
    assert_rows_equal(
        scores_df, [(entity, "zebulon", 8, pmi, pmi / 5), (entity, "the", 8, 0.0, 0.0)]
    )


def test_disclosing_terms_are_generalised_or_redacted_even_when_entity_is_absent(
    spark, either_plan
):
    policy = SanitisationPolicy(
        broader={
            "oakton": "oakshire",
            "oakshire": "north",
            "north": "land",
            "land": "north",
        }
    )
    rows = [*_generate_corpus(), *((None, text) for text in edge_case_texts())]
    results = table_to_rows(
        sanitise(documents(spark, rows), policy).select(
            "doc_id", "text", "sanitised", "spans", "terms"
        )
    )
    changed = {
        id: (sanitised, spans)
        for id, text, sanitised, spans, _ in results
        if sanitised != (text or "") or spans
    }
    assert len(results) == len(rows) and {row[-1] for row in results} == {"clash"}
    assert sorted(changed) == list(range(9))
    assert " the [TERM] of north [EMAIL] " in changed[0][0]
    spans = [
        {"kind": "term", "start": 4, "end": 11},
        {"kind": "term", "start": 15, "end": 21},
    ]
    assert changed[8] == ("the [TERM] of north", spans)


def test_duplicate_texts_and_frequent_words_do_not_cause_task_skew(
    spark, large_data_plans
):
    rows = [*_generate_corpus(), *((id, "the") for id in range(1000, 31_000))]
    with busiest_task(spark) as busiest:
        changed_df = sanitise(documents(spark, rows)).filter("sanitised != text")
        assert_rows_equal(changed_df.select("doc_id"), zip(range(9)))
    assert busiest.share < 0.35


def test_duplicates_do_not_inflate_disclosure_scores(spark):
    rng = random.Random(2)
    page = f"{generate_text(rng, 150)} zq@mail.example {generate_text(rng, 150)}"
    texts = (
        [page] * 30
        + [replace_random_words(rng, page, 2) for _ in range(60)]
        + [generate_text(rng, 50) for _ in range(200)]
    )
    assert_rows_equal(
        sanitise(documents(spark, enumerate(texts)))
        .selectExpr("explode(spans.kind)")
        .distinct(),
        [("email",)],
    )


@pytest.mark.parametrize(
    ("original", "changes"),
    [(0, 0), (0, 1), (8, 0)],
    ids=["exact", "near", "no entity"],
)
def test_duplicating_a_document_does_not_change_spans(spark, original, changes):
    rng, rows = random.Random(3), _generate_corpus()
    duplicates = [
        (id, replace_random_words(rng, rows[original][1], changes))
        for id in range(1000, 2000)
    ]
    baseline_spans = dict(
        table_to_rows(sanitise(documents(spark, rows)).select("doc_id", "spans"))
    )
    actual_spans = dict(
        table_to_rows(
            sanitise(documents(spark, rows + duplicates)).select("doc_id", "spans")
        )
    )
    assert [span["kind"] for span in baseline_spans[0]] == ["email", "term", "term"]
    assert {id: actual_spans[id] for id in baseline_spans} == baseline_spans
    assert all(
        any(span["kind"] == "term" for span in actual_spans[id]) for id, _ in duplicates
    )


def test_near_duplicate_group_uses_union_of_member_terms_and_entities(spark):
    rng = random.Random(4)
    pages = [generate_text(rng, 100) for _ in range(24)]
    texts = pages + [
        f"{page} {suffix}"
        for page in pages[:3]
        for suffix in ("one", "two Zebulon", "Zebulon zq@mail.example")
    ]
    scores_df = compute_disclosure_scores(documents(spark, enumerate(texts))).filter(
        "term = 'zebulon'"
    )
    assert_rows_equal(
        scores_df, [("email:zq@mail.example", "zebulon", 3, log2(24 / 3), 1.0)]
    )


def test_protected_terms_and_correlated_terms_are_redacted(spark):
    texts = [f"case {number} has dragonpox, takes scalezol" for number in range(4)] + [
        "SCALEZOL! +1 555 010 1.2.3.4"
    ]
    texts += [f"case {number % 4} has rest, takes tea" for number in range(200)]
    texts += [f"note {number}" for number in range(196)]
    sanitised_df = sanitise(
        documents(spark, enumerate(texts)), SanitisationPolicy(protected={"dragonpox"})
    ).filter("doc_id IN (3, 4, 5)")
    expected = [
        "case 3 has [TERM], takes [TERM]",
        "[TERM]! [PHONE]",
        "case 0 has rest, takes tea",
    ]
    assert_rows_equal(sanitised_df.select("sanitised"), zip(expected))


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(sanitise(documents(spark, [])), [])


def test_sample_corpus_report_matches_reference_without_flagging_clean_documents(
    spark, data_root
):
    expected = []
    for id, text in table_to_rows(
        pq.read_table(
            data_root / "sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    ):
        spans = _reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in _RULES]
        digest = sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append((id, *counts, digest, bool(spans)))
    report_df = queries.personal_data_spans(spark, str(data_root / "sf0.01"))
    assert_rows_equal(report_df.withColumn("spans", report_df["spans"] != ""), expected)
