import random
from codecs import getincrementaldecoder
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_texts, generate_text
from tests.support import assert_rows_equal, create_df, table_to_rows
from tickloom.llm import queries
from tickloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    StreamDecoder,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_ranks,
)
from tickloom.llm.tables import get_vocabulary_path
from tickloom.llm.transducer import MergeTransducer, pack_ids
from tickloom.llm.utf8_stream import Utf8StreamDecoder

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_vocabulary_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(params=["in one step", "in two steps"])
def there_and_back(request, ranks):
    if request.param == "in one step":
        return lambda docs: encode_and_decode(docs, ranks)
    return lambda docs: decode_ids(encode_texts(docs, ranks), ranks)


def _build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_ids(encoding.encode_ordinary(text or ""))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1)),
)
def test_transducer_matches_tiktoken_for_arbitrary_merges(merges, words):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, merges)])
    }
    transducer = MergeTransducer(ranks, max_transitions=20)
    reference_encode = _build_reference_encoder(ranks)
    assert [transducer.encode(word.encode()) for word in words] == [
        reference_encode(word) for word in words
    ]


def test_transducer_emits_tokens_with_bounded_lookahead(ranks):
    transducer = MergeTransducer(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    state = pending_bytes = 0
    for byte in (
        generate_text(random.Random(1), 500).replace(" ", "") + "a" * 500 + "." * 500
    ).encode():
        state, ids = transducer.feed(state, bytes([byte]))
        pending_bytes += 1 - sum(
            token_lengths[rank] for rank in np.frombuffer(ids, "<u4")
        )
        assert pending_bytes <= 2 * max(token_lengths.values())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=4,
        ).map(bytes)
    )
)
def test_streaming_utf8_decode_matches_batch_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_decoder_emits_character_on_its_last_token(ranks):
    data = "a😀é".encode()
    reference_decoder = getincrementaldecoder("utf-8")()
    chunks = StreamDecoder(ranks).decode(
        np.array([ranks[bytes([byte])]]) for byte in data
    )
    assert list(chunks) == [
        *(reference_decoder.decode(bytes([byte])) for byte in data),
        "",
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, there_and_back):
    rng = random.Random(2)
    unicode_text = "".join(
        chr(code_point) + rng.choice(["", " ", "s", "1", "."])
        for code_point in range(0x3000)
    )
    rows = [
        *enumerate(edge_case_texts()),
        (None, unicode_text),
        (1, "twice"),
        (1, "twice"),
    ]
    encode = _build_reference_encoder(ranks)
    decoded_df = there_and_back(documents(spark, rows))
    assert_rows_equal(
        decoded_df.select("doc_id", "ids", "decoded"),
        [(id, encode(text), text or "") for id, text in rows],
    )


def test_decode_handles_null_unknown_and_truncated_ids(spark, ranks):
    ids_df = create_df(
        spark,
        "ids binary",
        [(None,), (pack_ids([2**32 - 1]),), (pack_ids([ranks[b"a"], ranks[b"\xc3"]]),)],
    )
    assert_rows_equal(
        decode_ids(ids_df, ranks).select("decoded"), [("",), ("�",), ("a�",)]
    )


def test_round_trip_encodes_each_text_once(spark, there_and_back, capsys):
    there_and_back(documents(spark, [(1, "text")])).select("ids", "decoded").explain()
    assert capsys.readouterr().out.count("(text#") == 1


def test_empty_input_returns_no_rows(spark, there_and_back):
    assert_rows_equal(there_and_back(documents(spark, [])), [])


def test_token_digests_match_reference_on_sample_corpus(spark, data_root, ranks):
    rows = table_to_rows(
        pq.read_table(
            data_root / "sf0.001/documents.parquet", columns=["doc_id", "text"]
        )
    )
    encode = _build_reference_encoder(ranks)
    expected = [
        (
            id,
            len(encode(text)) // 4,
            sha256(encode(text)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for id, text in rows
    ]
    assert_rows_equal(
        queries.token_digests(spark, str(data_root / "sf0.001")), expected
    )
