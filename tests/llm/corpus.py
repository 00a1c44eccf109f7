"""Helpers for generating small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Intermediate and output column names used by the operators. Added as dummy columns to test for name collisions.
CONFLICTING_COLUMNS = (
    "id row node root group kept to c0 ids spans secrets score lang_pred removed kept_text length start offset class "
    "rank sequence_id result terms size block task others count"
).split()


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = "ka lo mi re su té na vo pi dü".split(),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, empty, whitespace-only, short, special-character, single-long-word and very long texts."""
    special_chars = (
        "İǅß ΟΔΟΣ 日本語 😀‍👩 é  \x00\x1c\x85 ﻿<|endoftext|> it's 12½\r\n\x0b\x0c  "
    )
    return [
        None,
        "",
        " \t\n",
        "x",
        "?! 42",
        special_chars,
        "a" * 20_000,
        generate_text(random.Random(0), 50_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, plus dummy columns with conflicting names."""
    return add_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.dotted name"], F.lit("clash"))
    )
