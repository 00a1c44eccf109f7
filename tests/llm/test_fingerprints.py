import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import documents, edge_case_texts, generate_text
from tests.support import assert_rows_equal, create_df, table_to_rows
from tickloom.llm.arrays import flatten_texts, mix64
from tickloom.llm.fingerprints import (
    ChunkingConfig,
    containment,
    fingerprint,
    fingerprint_to_hex,
)


def _reference_chunks(text, config=ChunkingConfig()):
    gear_table = mix64(np.arange(256)).tolist()
    chunk = bytearray()
    gear_hash = 0
    for byte in (text or "").encode():
        chunk.append(byte)
        gear_hash = (2 * gear_hash + gear_table[byte]) % 2**16
        threshold = (
            2**16 // (2 * config.target)
            if len(chunk) < config.target
            else 2**18 // config.target
        )
        if (
            len(chunk) == config.most
            or len(chunk) >= config.least
            and gear_hash < threshold
        ):
            yield bytes(chunk)
            chunk, gear_hash = bytearray(), 0
    if chunk:
        yield bytes(chunk)


def test_fingerprints_match_reference_chunker(spark):
    def compute_expected_hex(text):
        chunk_hashes = [
            xxh3_64_intdigest(chunk) >> 16 << 16 | len(chunk)
            for chunk in _reference_chunks(text)
        ]
        return "".join(
            f"{value:016x}"
            for value in sorted(set(chunk_hashes), key=lambda value: value ^ 2**63)
        )

    rows = [*enumerate(edge_case_texts()), (None, "twice"), (None, "twice")]
    hex_df = documents(spark, rows).select(
        "doc_id", fingerprint_to_hex(fingerprint(F.col("text")))
    )
    assert_rows_equal(hex_df, [(id, compute_expected_hex(text)) for id, text in rows])


def test_chunk_sizes_are_close_to_target():
    sizes = np.diff(
        ChunkingConfig().cuts(
            *flatten_texts(pa.array([generate_text(random.Random(1), 30_000)]))
        )
    )
    assert 36 < sizes.mean() < 50 and sizes.std() < sizes.mean() / 2


def test_containment_is_shift_resistant_and_proportional_to_overlap(spark):
    rng = random.Random(2)
    text = generate_text(rng, 3000)
    other_text = generate_text(rng, 3000)
    cases = [
        (text, text, 1.0),
        (text, f"!{other_text[:777]}{text}{other_text}", 1.0),
        (text + other_text, text, 0.5),
        (text, other_text, 0.0),
        (None, "", 1.0),
        ("", text, 0.0),
        (text, None, 0.0),
    ]
    df = create_df(spark, "part string, whole string, expected double", cases)
    result_df = df.select(
        containment(fingerprint(F.col("part")), fingerprint(F.col("whole"))), "expected"
    )
    assert all(
        actual == pytest.approx(expected, abs=0.03)
        for actual, expected in table_to_rows(result_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(documents(spark, []).select(fingerprint(F.col("text"))), [])
