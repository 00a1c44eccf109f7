"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns and keep ``n_chars`` in sync with the text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.language import filter_by_language_confidence, train_language_model
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.queries import packing_layout
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.secret_scan import redact_secrets
from tickloom.llm.tables import load_corpus
from tickloom.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled documents and drop documents it cannot confidently classify.

    Drops texts that are null, empty, contain no letters, or cannot be compressed under any trained language. A null
    label alone does not drop a row, but if no rows are labelled, no language is learned and the result is empty.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster. Rows with no words or no id are retained."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document. Preserves all rows and null texts."""
    passthrough_struct = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", passthrough_struct.alias("others"))
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    columns = [
        (text if name == "text" else deduped_df["others"][name]).alias(name)
        for name in docs.columns
    ]
    return _update_char_count(deduped_df.select(*columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and passwords with a placeholder. Preserves all rows; text without secrets is unchanged."""
    return _update_char_count(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, one output row per segment. Null text becomes a single EOS token."""
    return packing_layout(docs)


def _update_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_copies),
    ("suffix_dedup", cut_repeats),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet on shared storage."""
    docs = load_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
