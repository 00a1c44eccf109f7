"""Queries that apply each operator to a full corpus table and return a compact summary of the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import personal_data, secret_scan
from tickloom.llm.byte_bpe import encode_and_decode, read_ranks
from tickloom.llm.language import identify_language, train_language_model
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.near_duplicates import find_near_duplicate_groups
from tickloom.llm.packing import tokenize_and_split, pack_pieces
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.sanitising import sanitise
from tickloom.llm.spans import format_spans
from tickloom.llm.tables import load_corpus, get_vocabulary_path
from tickloom.llm.vector_search import quantize_vector, top_inner_products

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def _span_summary_columns(spans: Column, pattern_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the span count per pattern kind, a digest of those spans, and the list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    counts = [
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in pattern_kinds
    ]
    digest = F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")]


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans in each document that contain personal identifiers or terms that could identify a person."""
    sanitised_df = sanitise(
        load_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return sanitised_df.select(
        "doc_id", *_span_summary_columns(F.col("spans"), personal_data.IDENTIFIER_KINDS)
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page with boilerplate removed."""
    pages = extract_main_text(load_corpus(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans in each document that contain keys, tokens or passwords."""
    secrets_df = secret_scan.find_secrets(load_corpus(spark, sf_dir, "documents"))
    return secrets_df.select(
        "doc_id",
        *_span_summary_columns(F.col("secrets"), list(secret_scan.SECRET_PATTERNS)),
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""
    ranks = read_ranks(get_vocabulary_path(BYTE_RANKS_FILE))
    decoded_df = encode_and_decode(load_corpus(spark, sf_dir, "documents"), ranks)
    return decoded_df.select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(load_corpus(spark, sf_dir, "documents"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from model training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = load_corpus(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    return remove_repeats(
        load_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (n_bytes := F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")).alias(
            "n_bytes"
        ),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, with vectors quantised to 1/256."""
    embeddings = load_corpus(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 4,096-token sequences."""
    return packing_layout(load_corpus(spark, sf_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packing layout of ``docs``. Token ids are replaced by a checksum to avoid shuffling them."""
    pieces = tokenize_and_split(
        docs, get_vocabulary_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )
