import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    edge_case_texts,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, table_to_rows
from tickloom.scratch import materialize


def _create_docs_df(spark, rows):
    rows_with_metadata = [
        (id, text, None if id == 7 else "xx", None, text and len(text) or 0)
        for id, text in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return add_conflicting_columns(create_df(spark, schema, rows_with_metadata))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    clean_text = generate_text(rng, 5000)
    near_duplicate = f"{replace_random_words(rng, original, 2)}:{passage}"
    texts = [
        f"{original}:{passage}",
        None,
        "123 ?!",
        near_duplicate,
        f"A{passage}B " + "ka " * 9,
    ]
    # The password is synthetic test data.
    rows = [*enumerate(texts), (5, "ka lo password=hunter2hunter2 mi"), (7, clean_text)]
    docs_df = source_df = _create_docs_df(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert (
            docs_df.dtypes == source_df.dtypes
            and docs_df.filter("n_chars != length(text) OR row != 'clash'").isEmpty()
        )
        stage_outputs.append(dict(table_to_rows(docs_df.select("doc_id", "text"))))
    assert [sorted(output) for output in stage_outputs] == [
        [0, 3, 4, 5, 7],
        *[[0, 4, 5, 7]] * 3,
    ]
    assert stage_outputs[-1] == {
        0: texts[0],
        4: "AB " + "ka " * 9,
        5: "ka lo [SECRET] mi",
        7: clean_text,
    }

    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)),
        table_to_rows(corpus_pipeline.pack(spark, docs_df, str(tmp_path))),
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [3, 5, 6, 7, 9, 9, None]),
        ("near_dedup", [*range(8), 9, None]),
        ("suffix_dedup", [*range(8), 9, 9, None]),
        ("secret_scan", [*range(8), 9, 9, None]),
        ("packing", [*range(8), 9, 9, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = _create_docs_df(
        spark,
        [*enumerate(edge_case_texts()), (9, "twice"), (9, "twice"), (None, "no id")],
    )
    result_df = stage(spark, docs_df, str(tmp_path))
    assert_rows_equal(
        (result_df.filter("start = 0") if name == "packing" else result_df).select(
            "doc_id"
        ),
        zip(kept_ids),
    )
    empty_result_df = stage(spark, _create_docs_df(spark, []), str(tmp_path))
    assert empty_result_df.isEmpty() and empty_result_df.dtypes == result_df.dtypes
