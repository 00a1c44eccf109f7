"""Helpers for loading and partitioning corpus tables and locating vocabulary files."""

import os

from pyspark.sql import DataFrame, GroupedData, SparkSession

from tickloom.filesystem import StoragePath, require_path_exists
from tickloom.sources.tables import require_columns

# Required columns for each table, id column first. Extra columns pass through.
CORPUS_TABLES = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# A table below this size may well be a single row group, which only one task can read.
_SMALL_TABLE_BYTES = 24 << 20

_TASKS_PER_PARTITION = 4


def load_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``. Repartition a small table across all cores, as processing far outweighs the shuffle."""
    path = f"{data_dir}/{table}.parquet"
    require_path_exists(spark, path)
    df = spark.read.parquet(path)
    require_columns(df, CORPUS_TABLES[table], table)
    if StoragePath(spark, path).size() < _SMALL_TABLE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_by_partition_id(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by an integer column in [0, ``num_groups``). Round-robin partitioning of groups is more even than hashing."""
    return df.repartitionById(
        min(num_groups, _TASKS_PER_PARTITION * get_shuffle_partitions(df)), id_col
    ).groupBy(id_col)


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
